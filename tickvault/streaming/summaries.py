"""Summary tables maintained incrementally by streaming jobs.

Each batch is aggregated independently. All merges are associative and commutative, so arrival order and batch
boundaries do not affect the result. Candles, throughput and totals are stored as partial aggregates, so a batch
writes only its own results; the corresponding ``read_*`` functions merge them on read.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from tickvault.execution import materialize, spread
from tickvault.jobs.bars import update_hourly_bars
from tickvault.operators.feeds import (
    union_provider_prices,
    combine_totals,
    compute_interval_spread,
)
from tickvault.operators.gaps import build_activity_spans, merge_spans
from tickvault.operators.messages import (
    combine_throughput,
    extract_price_readings,
    compute_topic_throughput,
)
from tickvault.operators.quotes import TIME_COLUMN, filter_asset_quotes
from tickvault.operators.ranking import last_per_group
from tickvault.rules import STALL_LOOKBACK
from tickvault.sources.tables import TableLayout, LoadId, Table
from tickvault.streaming.batches import for_each_batch

_SPAN_COLUMNS = ("asset_id", "first_at", "last_at", "rows")
_SESSION_COLUMNS = ("asset_id", "session_start", "session_end", "quotes")


def upsert_latest_prices(
    messages: DataFrame, table: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest price per asset. Backfills and redelivered polls never overwrite a newer price."""

    def upsert_batch(batch_df: DataFrame, load: LoadId) -> None:
        prices_df = extract_price_readings(spread(batch_df)).where(
            col("current_price").isNotNull()
        )
        prices_table = Table(
            batch_df.sparkSession, table, TableLayout(sort=("asset_id",))
        )
        combined_df = (
            prices_table.read().unionByName(prices_df)
            if prices_table.exists
            else prices_df
        )
        prices_table.replace(
            last_per_group(
                combined_df, ["asset_id"], ["fetched_at", "message_id", "pos"]
            ),
            load=load,
        )

    return for_each_batch(messages, progress, upsert_batch, every)


def keep_hourly_candles(
    quotes: DataFrame, table: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly OHLC candles per asset for ``bars.read_bars``. A late quote updates the candle for its hour."""
    prices_df = quotes.select("id", "asset_id", TIME_COLUMN, "price_usd")
    return for_each_batch(
        prices_df,
        progress,
        lambda batch_df, load: update_hourly_bars(batch_df, table, load),
        every,
    )


def keep_topic_throughput(
    messages: DataFrame, table: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Maintain message and byte counts per topic partition over a ten-minute sliding window."""

    def append_throughput(batch_df: DataFrame, load: LoadId) -> None:
        throughput_table = Table(
            batch_df.sparkSession,
            table,
            TableLayout(day_of="window_start", sort=("window_start",)),
        )
        throughput_table.append(
            compute_topic_throughput(batch_df), load, combine_throughput
        )

    return for_each_batch(messages, progress, append_throughput, every)


def read_throughput(spark: SparkSession, table: str) -> DataFrame:
    """Read and merge the partial aggregates written by ``keep_topic_throughput``."""
    return combine_throughput(Table(spark, table).read())


def maintain_provider_totals(
    quotes: DataFrame,
    records: DataFrame,
    table: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain both providers' totals per asset and poll interval; ``read_provider_spread`` reads the result.

    Each provider is aggregated separately, so individual prices are never joined and neither stream waits for the other.
    """

    def append_totals(batch_df: DataFrame, load: LoadId) -> None:
        totals_table = Table(
            batch_df.sparkSession,
            table,
            TableLayout(day_of="interval_start", sort=("asset_id",)),
        )
        totals_table.append(combine_totals(batch_df), load, combine_totals)

    return for_each_batch(
        union_provider_prices(quotes, records), progress, append_totals, every
    )


def read_provider_spread(spark: SparkSession, table: str) -> DataFrame:
    """Return the providers' mean prices and their ratio from the totals written by ``maintain_provider_totals``."""
    return compute_interval_spread(combine_totals(Table(spark, table).read()))


def maintain_sessions(
    quotes: DataFrame,
    table: str,
    progress: str,
    every: str | None = None,
    session_gap: timedelta = STALL_LOOKBACK,
) -> StreamingQuery:
    """Sessionize each asset's quotes by inactivity gap. A late quote may merge two sessions."""

    def merge_sessions(batch_df: DataFrame, load: LoadId) -> None:
        sessions_table = Table(
            batch_df.sparkSession,
            table,
            TableLayout(day_of="session_end", sort=("asset_id",)),
        )
        spans_df = build_activity_spans(
            batch_df, ["asset_id"], TIME_COLUMN, session_gap
        )
        days = []
        if not sessions_table.is_empty:
            spans_df = materialize(spans_df)
            days = _find_candidate_session_days(sessions_table, spans_df, session_gap)
            spans_df = spans_df.unionByName(
                sessions_table.read(days).select(*_SESSION_COLUMNS).toDF(*_SPAN_COLUMNS)
            )
        sessions_table.replace(
            merge_spans(spans_df, ["asset_id"], session_gap)
            .select(*_SPAN_COLUMNS)
            .toDF(*_SESSION_COLUMNS),
            days,
            load,
        )

    return for_each_batch(
        filter_asset_quotes(quotes).select("asset_id", TIME_COLUMN),
        progress,
        merge_sessions,
        every,
    )


def _find_candidate_session_days(
    sessions_table: Table, spans_df: DataFrame, session_gap: timedelta
) -> list[date]:
    """Return the partition dates (session end dates) of stored sessions that the new spans could extend."""
    first_day = spans_df.agg(to_date(F.min("first_at") - lit(session_gap))).first()[0]
    if first_day is None:
        return []
    latest_start = spans_df.agg(F.max("last_at") + lit(session_gap)).scalar()
    return sessions_table.days_of(
        sessions_table.read(sessions_table.days(first_day)).where(
            col("session_start") <= latest_start
        )
    )
