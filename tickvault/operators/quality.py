"""Data quality checks for the quote table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, expr, inline, when

from tickvault.schemas import NUMBER_FIELDS, QUOTE_FIELDS, QuoteField

# Maps each rule name to its violation condition. A condition that evaluates to null is not a violation.
CONSISTENCY_RULES = {
    "missing_asset_id": "asset_id IS NULL",
    "missing_price": "price_usd IS NULL",
    "negative_price": "price_usd < 0",
    "low_above_high": "low_24h > high_24h",
    "supply_above_total": "total_supply > 0 AND circulating_supply > total_supply",
}


def profile_columns(quotes: DataFrame) -> DataFrame:
    """Count nulls, zeros and negative values in each of the fourteen quote columns in a single pass."""
    profiles_sql = ", ".join(_column_profile_sql(field) for field in QUOTE_FIELDS)
    return quotes.agg(expr(f"array({profiles_sql})").alias("lines")).select(
        inline("lines")
    )


def violates_rules(rules: dict[str, str] = CONSISTENCY_RULES) -> Column:
    """Build a predicate that is true when a quote violates any rule. Null means no violation."""
    return expr(" OR ".join(f"({condition})" for condition in rules.values()))


def split_by_rules(
    quotes: DataFrame, rules: dict[str, str] = CONSISTENCY_RULES
) -> tuple[DataFrame, DataFrame]:
    """Split quotes into valid and invalid rows, listing each invalid row's violations in a ``rules`` column."""
    violations = array_compact(
        array(*(when(expr(condition), name) for name, condition in rules.items()))
    )
    is_invalid = violates_rules(rules)
    return quotes.where(~is_invalid.eqNullSafe(True)), quotes.where(
        is_invalid
    ).withColumn("rules", violations)


def _column_profile_sql(field: QuoteField) -> str:
    column = field.column
    zeros, negatives = (
        f"count_if({column} {comparison})" if field in NUMBER_FIELDS else "NULL"
        for comparison in ("= 0", "< 0")
    )
    return (
        f"struct('{column}' AS column_name, count(*) AS total_rows, count_if({column} IS NULL) AS nulls, "
        f"{zeros} AS zeros, {negatives} AS negatives)"
    )
