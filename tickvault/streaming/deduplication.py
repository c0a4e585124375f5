"""Streaming jobs that deduplicate records regardless of how late a duplicate arrives."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    lit,
    pmod,
    regexp_extract,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickvault.execution import run_concurrently, materialize, spread
from tickvault.operators.joins import prune_to_batch_keys
from tickvault.operators.logs import LINE_KEY, label_lines
from tickvault.operators.messages import PRICE_ELEMENT, decode_messages, explode_prices
from tickvault.sources.landed import add_line_numbers
from tickvault.sources.tables import TableLayout, LoadId, Table, get_companion_location
from tickvault.streaming.batches import for_each_batch, for_each_range

LOG_LAYOUT = TableLayout(
    day_of="filed_on", sort=("job", "dag_id", "task_id", *LINE_KEY)
)

# Lines with no date in their text or path are hashed by path into this many day partitions, starting at 1970-01-01.
_UNDATED_PARTITION_COUNT = 64


def load_documents_once(
    messages: DataFrame, table: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate messages by document id, keeping the first, and append their prices.

    Previously seen ids are stored in ``<table>_seen``; messages without an id go to ``<table>_quarantine``.
    """
    return for_each_range(
        messages,
        progress,
        lambda batch_df, load: _append_deduplicated_messages(batch_df, table, load),
        every,
    )


def ingest_logs(
    lines: DataFrame, table: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Append labelled, deduplicated log lines to a table partitioned by day and sorted by workflow and task.

    ``lines`` must have a ``line_no`` column or come from ``landed.stream_log_files``. The partition date ``filed_on``
    comes from the line's timestamp, falling back to the date in its path.
    """

    def append_new_lines(batch_df: DataFrame, load: LoadId) -> None:
        log_table = Table(batch_df.sparkSession, table, LOG_LAYOUT)
        numbered_df = (
            batch_df.distinct()
            if "line_no" in batch_df.columns
            else add_line_numbers(batch_df)
        )
        new_df = label_lines(numbered_df).withColumn(
            "filed_on", _derive_partition_date()
        )
        if not log_table.is_empty:
            # A duplicate has the same partition date as its original, so only the batch's partitions need checking.
            new_df = materialize(new_df)
            new_df = new_df.join(
                prune_to_batch_keys(
                    log_table.read(log_table.days_of(new_df)), new_df, LINE_KEY
                ),
                LINE_KEY,
                "anti",
            )
        log_table.append(new_df, load)

    return for_each_batch(lines, progress, append_new_lines, every)


def _derive_partition_date() -> Column:
    path_date = regexp_extract("path", r"[12]\d{3}-\d\d-\d\d", 0).try_cast("date")
    hash_bucket_date = date_from_unix_date(
        pmod(F.hash("path"), lit(_UNDATED_PARTITION_COUNT))
    )
    return coalesce(to_date("logged_at"), path_date, hash_bucket_date)


def _append_deduplicated_messages(
    messages: DataFrame, table: str, load: LoadId
) -> None:
    spark = messages.sparkSession
    seen_ids_table = Table(
        spark, get_companion_location(table, "seen"), TableLayout(sort=("doc_id",))
    )
    if seen_ids_table.has(load):
        return
    has_id = col("doc_id").isNotNull()
    decoded_df = materialize(
        decode_messages(spread(messages), PRICE_ELEMENT).select(
            "message_id",
            "status",
            "doc_id",
            "raw_data",
            when(~has_id, col("value")).alias("value"),
        )
    )
    first_seen_df = materialize(
        decoded_df.where(has_id)
        .groupBy("doc_id")
        .agg(F.min("message_id").alias("message_id"))
    )
    if not seen_ids_table.is_empty:
        # Ids sort by arrival time, so this lower bound lets Parquet skip nearly all older ids.
        recent_ids_df = seen_ids_table.read().where(
            col("doc_id") >= first_seen_df.agg(F.min("doc_id")).scalar()
        )
        first_seen_df = materialize(
            first_seen_df.join(
                prune_to_batch_keys(recent_ids_df, first_seen_df, ["doc_id"]),
                "doc_id",
                "anti",
            )
        )

    prices_df = explode_prices(
        decoded_df.join(first_seen_df, "message_id", "semi"), "doc_id", "message_id"
    ).select("doc_id", "pos", "message_id", "asset_id", "current_price")
    reason = when(col("status") == "undecodable", "undecodable").otherwise("no_id")
    quarantine_df = decoded_df.where(~has_id).select(
        "message_id", reason.alias("reason"), "value"
    )
    run_concurrently(
        spark,
        lambda: Table(spark, table).append(prices_df, load),
        lambda: Table(spark, get_companion_location(table, "quarantine")).append(
            quarantine_df, load
        ),
    )
    # Commit the seen ids last so that a replayed batch does not treat its own ids as duplicates.
    seen_ids_table.append(first_seen_df, load)
