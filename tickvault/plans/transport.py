"""Plans that stream lake data through the topic into the quote table and analyse the topic's messages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    col,
    desc_nulls_first,
    from_json,
    get,
    lit,
    octet_length,
    when,
)

from tickvault.execution import run_concurrently, is_local, work_folder
from tickvault.functions.times import DAY, to_timestamp_column
from tickvault.jobs import recovery
from tickvault.jobs.dashboard import read_panel
from tickvault.operators import conversion, messages
from tickvault.operators.ranking import top_n_per_group
from tickvault.plans.clock import RESUMED_AT, SUBSCRIBED_AT
from tickvault.schemas import QUOTE_VALUE_COLUMNS
from tickvault.sources.databases import Database, DatabaseQuotes, embedded_database
from tickvault.sources.datasets import (
    read_payloads,
    read_rows,
    read_table,
    stream_table,
)
from tickvault.sources.sqlite import SqliteQuotes
from tickvault.sources.tables import StartingPosition, overwrite_table
from tickvault.sources.topics import FolderTopic
from tickvault.sources.warehouse import next_quote_id, open_quote_table
from tickvault.streaming import deduplication, loading, summaries

_LOADED_COLUMNS = ("message_id", "pos", *QUOTE_VALUE_COLUMNS, "ingestion_timestamp")
_MESSAGE_OUTLINE = "_id string, source string, fetched_at string, data_points int, raw_data array<struct<id string>>"


def relay_lake_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all lake documents to the topic and return each message with its decoded fields."""
    work_dir = work_folder(spark, "relay")
    documents = stream_table(spark, data_dir, "lake_documents", work_dir)
    loading.relay_lake(
        documents, f"{work_dir}/topic", f"{work_dir}/progress", every=None
    )
    payload = col("value").cast("string")
    published = read_rows(spark, f"{work_dir}/topic").select(
        payload, from_json(payload, _MESSAGE_OUTLINE).alias("message")
    )
    return published.select(
        col("message._id").alias("doc_id"),
        "message.source",
        col("message.fetched_at").alias("fetched_at_text"),
        "message.data_points",
        array_size("message.raw_data").alias("elements"),
        get("message.raw_data.id", 0).alias("first_asset_id"),
        "value",
    )


def stream_quotes_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic into the quote table and return its rows, leaving unknown numeric values null."""
    work_dir = work_folder(spark, "load")
    loading.load_quotes(
        stream_table(spark, data_dir, "topic_messages", work_dir),
        f"{work_dir}/quotes",
        f"{work_dir}/progress",
    )
    return read_rows(spark, f"{work_dir}/quotes").select(*_LOADED_COLUMNS)


def drain_quotes_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the whole topic into the quote table and return its rows, filling missing numeric values with zero."""
    work_dir = work_folder(spark, "drain")
    loading.drain_quotes(
        stream_table(spark, data_dir, "topic_messages", work_dir),
        f"{work_dir}/quotes",
        f"{work_dir}/progress",
    )
    return read_rows(spark, f"{work_dir}/quotes").select(*_LOADED_COLUMNS)


def stream_quotes_to_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Stream the whole topic into a database's quote table and return its rows.

    The default database needs no server: embedded Derby in local mode, or SQLite in the shared folder on a cluster.
    """
    work_dir = work_folder(spark, "database")
    topic = stream_table(spark, data_dir, "topic_messages", work_dir)
    if database or is_local(spark):
        quote_table = DatabaseQuotes(
            spark, database or embedded_database(spark, f"{work_dir}/files"), "quotes"
        )
    else:
        quote_table = SqliteQuotes(spark, f"{work_dir}/quotes.db", "quotes")
    loading.load_quotes_to_database(
        topic, quote_table, f"{work_dir}/quarantine", f"{work_dir}/progress"
    )
    return quote_table.read()


def subscribe_from_position(
    spark: SparkSession, data_dir: str, opened_at: datetime = SUBSCRIBED_AT
) -> DataFrame:
    """Return the messages consumed by subscriptions opened at ``opened_at`` from the earliest and latest offsets."""
    work_dir = work_folder(spark, "subscriptions")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    published = read_table(spark, data_dir, "topic_messages")

    def consume_messages(start_position: StartingPosition) -> DataFrame:
        output_path = f"{work_dir}/{start_position}/messages"
        checkpoint_dir = f"{work_dir}/{start_position}/progress"
        loading.store_messages(
            topic.subscribe(checkpoint_dir, start_position), output_path, checkpoint_dir
        )
        return read_rows(spark, output_path).select(
            lit(start_position).alias("subscription"), "*"
        )

    is_backlog = col("published_at") < to_timestamp_column(opened_at)
    for batch_filter in (is_backlog, ~is_backlog):
        topic.table().append(published.where(batch_filter))
        earliest, latest = run_concurrently(
            spark,
            lambda: consume_messages("earliest"),
            lambda: consume_messages("latest"),
        )
    return (
        earliest.union(latest)
        .withColumn("bytes", octet_length("value").cast("bigint"))
        .drop("value")
    )


def backfill_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RESUMED_AT,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Backfill a copy of the quote table and return the price chart data, by default for the last seven days."""
    work_dir = work_folder(spark, "recovery")
    paths = recovery.PlatformPaths(
        *(f"{work_dir}/{name}" for name in recovery.PlatformPaths._fields)
    )
    quotes = read_table(spark, data_dir, "quotes")
    quote_table = open_quote_table(spark, paths.table)
    quote_table.append(quotes)
    histories = read_payloads(spark, data_dir, "history_responses")
    recovery.recover(
        histories,
        paths,
        now,
        assets=None,
        start=start or (end or now) - 7 * DAY,
        end=end,
    )
    old_id = when(col("id") < next_quote_id(quote_table), col("id")).alias("old_id")
    return read_panel(spark, paths.dashboard, "history").select(
        old_id, "asset_id", "time", "value", "metric"
    )


def republish_and_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one republish-and-drain cycle on a copy of the topic and return its counts per source."""
    work_dir = work_folder(spark, "cycle")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    topic.table().append(read_table(spark, data_dir, "topic_messages"))
    documents = read_table(spark, data_dir, "lake_documents")
    return loading.republish_and_drain(
        documents, topic.location, f"{work_dir}/quotes", f"{work_dir}/progress"
    )


def listings_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load listing responses end to end into a quote table and return each poll's top five quotes by market cap."""
    work_dir = work_folder(spark, "chain")
    responses = stream_table(spark, data_dir, "listing_responses", work_dir)
    loading.listings_to_quotes(
        responses,
        f"{work_dir}/lake",
        f"{work_dir}/topic",
        f"{work_dir}/quotes",
        f"{work_dir}/progress",
    )
    sort_order = [
        desc_nulls_first("market_cap_usd"),
        asc_nulls_last("asset_id"),
        "doc_id",
        "pos",
    ]
    return top_n_per_group(
        read_rows(spark, f"{work_dir}/quotes"), ["ingestion_timestamp"], sort_order, 5
    ).select("ingestion_timestamp", "position", "asset_id", "name", "market_cap_usd")


def decode_message_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's envelope header and a status indicating whether it contains quotes."""
    return messages.message_headers(
        read_payloads(spark, data_dir, "topic_messages")
    ).select(
        "message_id",
        "status",
        "doc_id",
        "source",
        "fetched_at",
        "data_points",
        "elements",
    )


def rejected_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the elements that the zero-fill loader would reject, without loading any quotes."""
    decoded = messages.decode_messages(read_payloads(spark, data_dir, "topic_messages"))
    converted = conversion.quotes_from_json(
        decoded.where(col("status") == "ok"), ["message_id"], zero_fill=True
    )
    return overwrite_table(
        conversion.rejected(converted, "message_id"), work_folder(spark, "quarantine")
    ).drop("content")


def stream_deduplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's messages by document ID and return the loaded prices."""
    work_dir = work_folder(spark, "first-copies")
    topic = stream_table(spark, data_dir, "topic_messages", work_dir, in_order=True)
    deduplication.load_documents_once(
        topic, f"{work_dir}/prices", f"{work_dir}/progress"
    )
    return read_rows(spark, f"{work_dir}/prices")


def stream_upsert_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic, upsert each asset's latest price and return the serving table."""
    work_dir = work_folder(spark, "serving")
    topic = stream_table(spark, data_dir, "topic_messages", work_dir)
    summaries.upsert_latest_prices(topic, f"{work_dir}/latest", f"{work_dir}/progress")
    return read_rows(spark, f"{work_dir}/latest").select(
        "asset_id",
        "fetched_at",
        "message_id",
        "symbol",
        "current_price",
        "change_percent_24h",
    )


def stream_topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic and return message and byte counts per partition over ten-minute sliding windows."""
    work_dir = work_folder(spark, "throughput")
    topic = stream_table(spark, data_dir, "topic_messages", work_dir)
    summaries.keep_topic_throughput(
        topic, f"{work_dir}/windows", f"{work_dir}/progress"
    )
    return summaries.read_throughput(spark, f"{work_dir}/windows")


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each partition for offset gaps, which indicate lost messages."""
    return messages.audit_offsets(read_table(spark, data_dir, "topic_messages"))


def approx_ingestion_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median, tail and maximum fetch-to-publish latency per source and hour."""
    return messages.compute_ingestion_latency(
        read_payloads(spark, data_dir, "topic_messages")
    )
