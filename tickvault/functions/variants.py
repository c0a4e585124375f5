"""Strict JSON parsing using Spark's variant type.

``from_json`` is too lenient for provider data: it returns partial results for truncated input, ignores trailing
content after the first value, and does not distinguish quoted from unquoted numbers when parsing decimals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tickvault.execution import once


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Parse ``text`` into ``output_col`` using the DDL ``schema``.

    The result is null unless the input is exactly one complete JSON value of the expected type. Nested values that do
    not match the schema are set to null individually. Field names are case-sensitive.
    """
    # The parser stops after the first value. To detect truncation or trailing content, wrap the text in an array
    # with its hash as a sentinel, and check that the sentinel is parsed as the second element.
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    is_complete = try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    return (
        df.withColumn("_sealed", once(wrapped))
        .withColumn(
            output_col,
            once(when(is_complete, try_variant_get("_sealed", "$[0]", schema))),
        )
        .drop("_sealed")
    )


def json_type(variant: Column) -> Column:
    """Return a variant's JSON type name: null, boolean, number, string, array or object."""
    spark_type = substring_index(schema_of_variant(variant), "<", 1)
    type_mapping = expr(
        "map('VOID', 'null', 'BOOLEAN', 'boolean', 'STRING', 'string', 'ARRAY', 'array', 'OBJECT', 'object')"
    )
    return coalesce(try_element_at(type_mapping, spark_type), lit("number"))


def is_number_sql(variant: str) -> str:
    """Build a SQL predicate that checks whether a variant is a JSON number. Quoted numbers do not match."""
    return f"substring_index(schema_of_variant({variant}), '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"


def double_sql(variant: str) -> str:
    """Build SQL that casts a JSON number to a double, returning null for any other type."""
    return f"if({is_number_sql(variant)}, try_cast({variant} AS double), NULL)"


def int_sql(variant: str) -> str:
    """Build SQL that casts a JSON integer to a 32-bit int, returning null on overflow or for any other type."""
    return (
        f"if(schema_of_variant({variant}) = 'BIGINT', try_cast({variant} AS int), NULL)"
    )
