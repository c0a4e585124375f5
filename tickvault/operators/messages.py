"""Encode, decode and monitor topic messages.

Each message holds an envelope as a UTF-8 JSON object: ``{_id, source, fetched_at, data_points, raw_data}``.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    octet_length,
    percentile_approx,
    posexplode,
    regexp_replace,
    sequence,
    shiftright,
    struct,
    to_json,
    transform,
    try_validate_utf8,
    when,
)

from tickvault.execution import once
from tickvault.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    format_time,
    micros_between,
    parse_time,
)
from tickvault.functions.variants import double_sql, int_sql, with_parsed_json
from tickvault.operators.conversion import preserve_number_precision
from tickvault.operators.series import SeriesSpec, with_running_aggregate

# Schema of the element fields used by price monitoring.
PRICE_ELEMENT = "struct<id string, symbol string, current_price variant, price_change_percentage_24h variant>"

_KEEP_NULLS = {"ignoreNullFields": "false"}
_OFFSET_SLICE_BITS = 16


def with_message_value(documents: DataFrame) -> DataFrame:
    """Serialize each lake document into a message ``value`` column.

    The provider's raw JSON is used when available, preserving unknown fields and numeric precision.
    """
    elements = transform(
        "raw_data",
        lambda quote: quote.withField(
            "ingestion_timestamp", format_time(quote.ingestion_timestamp, " ")
        ),
    )
    raw_json_columns = [col("raw_json")] if "raw_json" in documents.columns else []
    raw_data = coalesce(*raw_json_columns, to_json(elements, _KEEP_NULLS), lit("null"))
    header = struct(
        col("doc_id").alias("_id"),
        "source",
        format_time(col("fetched_at"), " ").alias("fetched_at"),
        "data_points",
    )
    unclosed_header = regexp_replace(to_json(header, _KEEP_NULLS), r"\}\z", "")
    payload = concat(unclosed_header, lit(',"raw_data":'), raw_data, lit("}"))
    return documents.withColumn("value", payload.cast("binary"))


def decode_messages(messages: DataFrame, element: str = "variant") -> DataFrame:
    """Decode messages, adding ``status``, the header fields and ``raw_data``, an array of the DDL type ``element``.

    The status is ``undecodable`` if the value is not a complete UTF-8 JSON object, and otherwise ``no_list``,
    ``empty`` or ``ok``. A missing or unparseable header field becomes null without affecting the others.
    """
    schema = f"struct<_id string, source string, fetched_at string, data_points variant, raw_data array<{element}>>"
    envelope = col("_envelope")
    status = (
        when(envelope.isNull(), "undecodable")
        .when(envelope["raw_data"].isNull(), "no_list")
        .when(array_size(envelope["raw_data"]) == 0, "empty")
        .otherwise("ok")
    )
    payload = try_validate_utf8(col("value").cast("string"))
    messages_with_text = messages.withColumn(
        "_text",
        once(preserve_number_precision(payload)) if element == "variant" else payload,
    )
    return with_parsed_json(
        messages_with_text, "_envelope", col("_text"), schema
    ).select(
        *messages.columns,
        status.alias("status"),
        envelope["_id"].alias("doc_id"),
        envelope["source"].alias("source"),
        envelope["fetched_at"].alias("fetched_at_text"),
        parse_time(envelope["fetched_at"], " ").alias("fetched_at"),
        expr(int_sql("_envelope.data_points")).alias("data_points"),
        envelope["raw_data"].alias("raw_data"),
    )


def message_headers(messages: DataFrame) -> DataFrame:
    """Apply ``decode_messages`` and replace ``raw_data`` with its length, ``elements``."""
    decoded = decode_messages(messages, element="boolean")
    return decoded.withColumn("elements", array_size("raw_data")).drop("raw_data")


def explode_prices(decoded: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode messages decoded with ``PRICE_ELEMENT`` into one row per element. Numbers remain unrounded doubles."""
    return decoded.select(
        *passthrough_columns, posexplode("raw_data").alias("pos", "quote")
    ).select(
        *passthrough_columns,
        "pos",
        col("quote.id").alias("asset_id"),
        "quote.symbol",
        expr(double_sql("quote.current_price")).alias("current_price"),
        expr(double_sql("quote.price_change_percentage_24h")).alias(
            "change_percent_24h"
        ),
    )


def extract_price_readings(messages: DataFrame) -> DataFrame:
    """Extract prices from messages, dropping those without an asset id or fetch timestamp."""
    timestamped_messages = decode_messages(messages, PRICE_ELEMENT).where(
        col("fetched_at").isNotNull()
    )
    return explode_prices(timestamped_messages, "message_id", "fetched_at").where(
        col("asset_id").isNotNull()
    )


def compute_ingestion_latency(messages: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute fetch-to-publish latency per source and hour. Quantiles have a relative rank error of 1/``accuracy``."""
    quantiles = percentile_approx("delay", [0.5, 0.95], accuracy)
    return (
        message_headers(messages)
        .where(col("source").isNotNull() & col("fetched_at").isNotNull())
        .withColumn("delay", micros_between("fetched_at", "published_at") / 1e6)
        .groupBy("source", floor_time("published_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            F.max("delay").alias("max_seconds"),
            quantiles[0].alias("p50_seconds"),
            quantiles[1].alias("p95_seconds"),
        )
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report the offset range, gap count, missing offset count and largest gap per topic partition."""
    offset = col("topic_offset")
    series_spec = SeriesSpec(
        ["topic_partition"], ["topic_offset"], shiftright(offset, _OFFSET_SLICE_BITS)
    )
    offsets = messages.select("topic_partition", offset).distinct()
    gap_size = coalesce(offset - col("previous") - 1, lit(0))
    return (
        with_running_aggregate(
            offsets, series_spec, "previous", F.max, offset, exclusive=True
        )
        .groupBy("topic_partition")
        .agg(
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            count_if(gap_size > 0).alias("gaps"),
            F.sum(gap_size).alias("missing"),
            F.max(gap_size).alias("largest_gap"),
        )
    )


def compute_topic_throughput(
    messages: DataFrame, length: timedelta = 10 * MINUTE, slide: timedelta = MINUTE
) -> DataFrame:
    """Compute message count, bytes and maximum offset per topic partition and sliding window of ``published_at``.

    Messages are pre-aggregated per slide interval, so only those totals are exploded into the overlapping windows.
    """
    if length % slide:
        raise ValueError("the window length must be a multiple of its slide")
    slide_totals = messages.groupBy(
        "topic_partition", floor_time("published_at", slide).alias("slide_start")
    ).agg(
        count("*").alias("messages"),
        F.sum(coalesce(octet_length("value"), lit(0))).alias("bytes"),
        F.max("topic_offset").alias("max_offset"),
    )
    return combine_throughput(
        slide_totals.withColumn("window_start", _explode_window_starts(length, slide))
    )


def combine_throughput(parts: DataFrame) -> DataFrame:
    """Merge partial throughput aggregates computed from disjoint sets of messages."""
    return parts.groupBy("topic_partition", "window_start").agg(
        F.sum("messages").alias("messages"),
        F.sum("bytes").alias("bytes"),
        F.max("max_offset").alias("max_offset"),
    )


def _explode_window_starts(length: timedelta, slide: timedelta) -> Column:
    start = col("slide_start")
    return explode(sequence(start - lit(length - slide), start, lit(slide)))
