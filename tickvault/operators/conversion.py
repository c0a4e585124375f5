"""Convert and validate envelope elements as rows of the quote table.

Each conversion returns one row per element, with the fourteen typed values and a ``problem`` column: null if the
row is valid, otherwise the first failing wire ``field`` and a ``reason``. An invalid element never affects other
elements. Numbers are rounded half away from zero using their decimal digits, never their binary representation.
"""

from collections.abc import Iterable, Iterator, Sequence
from decimal import Context, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    posexplode,
    posexplode_outer,
    regexp_replace,
    struct,
    to_json,
    trim,
    when,
)

from tickvault.execution import once
from tickvault.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, to_decimal_sql
from tickvault.functions.times import parse_time
from tickvault.functions.variants import int_sql, is_number_sql
from tickvault.schemas import (
    DECIMAL_FIELDS,
    JSON_QUOTE_SCHEMA,
    NUMBER_FIELDS,
    QUOTE_VALUE_COLUMNS,
    RANK_FIELD,
    TEXT_FIELDS,
    QuoteField,
)

# A validation check: a SQL failure condition, and the field and reason to report when it is true.
_Check = tuple[str, QuoteField | None, str]

# Prefix that tags a string as an encoded high-precision JSON number.
_LONG_NUMBER_PREFIX = "#number:"


def preserve_number_precision(message: Column) -> Column:
    """Preprocess raw message text so that ``quotes_from_json`` does not lose numeric precision.

    The JSON parser reads scientific notation as a double, which guarantees only 15 significant digits. Quote
    values in that notation with more digits are rewritten as tagged strings.
    """
    field_pattern = "|".join(field.wire for field in DECIMAL_FIELDS)
    number_pattern = r"-?(?=[\d.]{16})(?:0|[1-9]\d*+)(?:\.\d++)?[eE][+-]?\d+"
    tagged = regexp_replace(
        message,
        rf'("(?:{field_pattern})"\s*:\s*)({number_pattern})',
        f'$1"{_LONG_NUMBER_PREFIX}$2"',
    )
    # Few messages contain such a number, and this pre-check costs a fifth as much as matching the field names at
    # every quotation mark.
    return when(message.rlike(r":\s*+-?+[\d.]{16,}+[eE]"), tagged).otherwise(message)


def quotes_from_json(
    decoded: DataFrame, keep: Sequence[str], zero_fill: bool = False
) -> DataFrame:
    """Convert the variant elements of ``raw_data`` to quotes. ``content`` holds the JSON of invalid elements.

    By default, any value in a numeric field that is not a JSON number becomes null. With ``zero_fill``, missing,
    null or empty values become 0, quoted numbers are cast, and other non-numeric values are reported in ``problem``.

    A message with no elements produces one row with a null ``pos`` and the message's status as the reason.
    """
    build_number_sql = _zero_filled_number_sql if zero_fill else _cast_number_sql
    problem_sql = f"if(pos IS NULL, struct(NULL AS field, status AS reason), {_first_failed_check_sql(_json_checks(zero_fill))})"
    untagged_json = regexp_replace(
        to_json("element"), f'"{_LONG_NUMBER_PREFIX}([^"]*)"', "$1"
    )
    return (
        decoded.select(
            *keep, "status", posexplode_outer("raw_data").alias("pos", "element")
        )
        .withColumn("quote", once(col("element").try_cast(JSON_QUOTE_SCHEMA)))
        .selectExpr(
            "*",
            *(
                f"to_json(quote.{field.wire}) AS {field.wire}_json"
                for field in NUMBER_FIELDS
            ),
        )
        .selectExpr(
            "*",
            *(f"quote.{field.wire} AS {field.column}" for field in TEXT_FIELDS),
            *(
                f"{build_number_sql(field)} AS {field.column}"
                for field in NUMBER_FIELDS
            ),
        )
        .withColumn("problem", once(expr(problem_sql)))
        .select(
            *keep,
            "pos",
            *QUOTE_VALUE_COLUMNS,
            "problem",
            when(col("problem").isNotNull(), untagged_json).alias("content"),
        )
    )


def quotes_from_lake(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert the typed elements of lake documents, preserving nulls and using ``fetched_at`` as the ingestion time."""
    problem_sql = _first_failed_check_sql(_lake_checks())
    return documents.select(
        "doc_id", "fetched_at", *keep, posexplode("raw_data").alias("pos", "quote")
    ).selectExpr(
        "doc_id",
        "pos",
        *keep,
        *(f"quote.{field.wire} AS {field.column}" for field in TEXT_FIELDS),
        *(
            f"{to_decimal_sql(f'quote.{f.wire}', f.type)} AS {f.column}"
            for f in DECIMAL_FIELDS
        ),
        f"quote.{RANK_FIELD.wire} AS {RANK_FIELD.column}",
        "fetched_at AS ingestion_timestamp",
        f"{problem_sql} AS problem",
        "if(problem IS NULL, NULL, to_json(quote)) AS content",
    )


def quotes_from_flat_records(records: DataFrame) -> DataFrame:
    """Convert the second provider's price-only records to quotes. Unparseable prices become null."""
    price_field = DECIMAL_FIELDS[0]
    checks = [
        ("ingestion_timestamp IS NULL", None, "unreadable_time"),
        *_length_checks(),
        (
            f"{price_field.column} IS NULL AND digits IS NOT NULL",
            price_field,
            "overflow",
        ),
    ]
    return records.select(
        "doc_id",
        struct("id", "symbol", "name", "priceusd", "ingestion_timestamp").alias(
            "quote"
        ),
        when(col("priceusd").rlike(rf"\A{DECIMAL_PATTERN}\z"), trim("priceusd")).alias(
            "digits"
        ),
        parse_time(trim("ingestion_timestamp"), "T").alias("ingestion_timestamp"),
    ).selectExpr(
        "doc_id",
        "0 AS pos",
        *(f"quote.{field.wire} AS {field.column}" for field in TEXT_FIELDS),
        f"{_cast_text_sql('digits', price_field)} AS {price_field.column}",
        "ingestion_timestamp",
        f"{_first_failed_check_sql(checks)} AS problem",
        "if(problem IS NULL, NULL, to_json(quote)) AS content",
    )


def find_rejected_positions() -> Column:
    """Return the positions of invalid elements in a lake document's ``raw_data`` without converting any elements."""
    is_invalid_sql = " OR ".join(condition for condition, _, _ in _lake_checks())
    return expr(
        f"array_compact(transform(raw_data, (quote, pos) -> if({is_invalid_sql}, pos, NULL)))"
    )


def accepted(converted: DataFrame) -> DataFrame:
    return converted.where(col("problem").isNull()).drop("problem", "content")


def rejected(converted: DataFrame, *keys: str) -> DataFrame:
    return converted.where(col("problem").isNotNull()).select(
        *keys, "pos", "asset_id", "problem.*", "content"
    )


def _cast_number_sql(field: QuoteField) -> str:
    """Build SQL that casts a JSON number to the column's type, yielding null for non-numbers and on overflow."""
    if field is RANK_FIELD:
        return int_sql(f"quote.{field.wire}")
    # Numbers in scientific notation were parsed as doubles, unless they were tagged as high-precision.
    json_col = f"{field.wire}_json"
    exact_cast = f"try_cast({json_col} AS {field.type.simpleString()})"
    tagged_cast = _cast_text_sql(
        f"""substr(btrim({json_col}, '"'), {len(_LONG_NUMBER_PREFIX) + 1})""", field
    )
    return f"""CASE
        WHEN {json_col} = 'null' THEN NULL
        WHEN {_is_long_number(field)} THEN {tagged_cast}
        WHEN contains({json_col}, 'E') THEN {to_decimal_sql(f"try_cast({json_col} AS double)", field.type)}
        ELSE {exact_cast}
    END"""


def _zero_filled_number_sql(field: QuoteField) -> str:
    """Like ``_cast_number_sql``, but default missing values to 0, accept quoted numbers and truncate fractional ranks."""
    json_col = f"{field.wire}_json"
    is_rank = field is RANK_FIELD
    quoted_cast = _cast_text_sql(f"""btrim({json_col}, '" ')""", field)
    return f"""CASE
        WHEN {json_col} IS NULL OR {json_col} IN ('null', '""') THEN cast(0 AS {field.type.simpleString()})
        WHEN {_is_quoted_number(field)} THEN {quoted_cast}
        ELSE {f"try_cast(try_cast({json_col} AS decimal(38, 28)) AS int)" if is_rank else _cast_number_sql(field)}
    END"""


def _cast_text_sql(text_sql: str, field: QuoteField) -> str:
    # Special-case zero, since a cast to decimal would treat "0e50" as an overflow.
    return f"try_cast(if(try_cast({text_sql} AS double) = 0, '0', {text_sql}) AS {field.type.simpleString()})"


def _is_long_number(field: QuoteField) -> str:
    return f"""startswith({field.wire}_json, '"{_LONG_NUMBER_PREFIX}')"""


def _is_quoted_number(field: QuoteField) -> str:
    json_col = f"{field.wire}_json"
    pattern = INTEGER_PATTERN if field is RANK_FIELD else DECIMAL_PATTERN
    return f"""(startswith({json_col}, '"') AND {json_col} RLIKE r'^"{pattern}"$')"""


def _length_checks() -> Iterator[_Check]:
    for field in TEXT_FIELDS:
        yield f"length(quote.{field.wire}) > {field.max_length}", field, "too_long"


def _json_checks(zero_fill: bool) -> Iterator[_Check]:
    if zero_fill:
        yield "quote IS NULL", None, "not_object"
    yield from _length_checks()
    for field in NUMBER_FIELDS if zero_fill else DECIMAL_FIELDS:
        is_null = f"{field.column} IS NULL"
        is_number = (
            f"{is_number_sql(f'quote.{field.wire}')} OR {_is_long_number(field)}"
        )
        yield f"{is_null} AND ({is_number})", field, "overflow"
        if zero_fill:
            yield f"{is_null} AND {_is_quoted_number(field)}", field, "overflow"
            yield is_null, field, "not_number"


def _lake_checks() -> Iterator[_Check]:
    yield from _length_checks()
    for field in DECIMAL_FIELDS:
        # Spark orders NaN above infinity.
        yield f"abs(quote.{field.wire}) >= double('inf')", field, "not_finite"
        yield f"abs(quote.{field.wire}) >= {_overflow_threshold(field)!r}D", field, "overflow"


def _overflow_threshold(field: QuoteField) -> float:
    """Return the smallest magnitude that overflows the column's decimal type after rounding."""
    integer_digits = field.type.precision - field.type.scale
    return float(
        Context(prec=38).subtract(
            10**integer_digits, Decimal("0.5").scaleb(-field.type.scale)
        )
    )


def _first_failed_check_sql(checks: Iterable[_Check]) -> str:
    branches = (
        f"WHEN {condition} THEN struct({repr(field.wire) if field else 'NULL'} AS field, '{reason}' AS reason)"
        for condition, field, reason in checks
    )
    return f"CASE {' '.join(branches)} END"
