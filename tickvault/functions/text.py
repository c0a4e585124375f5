"""String column helpers."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    substr,
    substring,
    upper,
)


def placeholder_symbol(asset_id: Column | str) -> Column:
    """Derive a backfill quote's placeholder symbol from the asset id prefix, since price history has no symbols."""
    return substring(asset_id, 1, 3)


def placeholder_name(asset_id: Column | str) -> Column:
    """Derive a backfill quote's placeholder name: the asset id with only its first character in upper case."""
    return concat(upper(substring(asset_id, 1, 1)), lower(substr(asset_id, lit(2))))


def extract_partition_value(path: Column | str, key: str) -> Column:
    """Extract the value of the first ``key=value`` segment in a path, or null if there is none."""
    return get(regexp_extract_all(path, lit(rf"(?:\A|/){key}=([^/]*)")), 0)


def matches_selection(column: str, allowed_values: Collection[str] | None) -> Column:
    """Build an exact-match filter. ``None`` matches all rows and an empty collection matches none."""
    return (
        lit(True) if allowed_values is None else col(column).isin(list(allowed_values))
    )


def string_array_literal(values: Collection[str]) -> Column:
    """Build a deduplicated ``array<string>`` literal that keeps its type when empty."""
    return lit(list(dict.fromkeys(values))).cast("array<string>")
