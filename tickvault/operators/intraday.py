"""Intraday price analytics per asset: OHLC bars, rolling highs and lows, price drops and anomalies."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    last,
    least,
    lit,
    log2,
    max_by,
    shiftright,
    struct,
    to_date,
    try_divide,
    unix_micros,
    when,
)

from tickvault.execution import lookup, materialize, get_shuffle_partitions
from tickvault.functions.numbers import percent_change
from tickvault.functions.times import DAY, HOUR, floor_time, micros
from tickvault.operators.joins import join_summary
from tickvault.operators.quotes import (
    LOAD_ORDER,
    TIME_COLUMN,
    filter_asset_quotes,
    deduplicate_by_timestamp,
)
from tickvault.operators.series import PRECEDING_FRAME, CUMULATIVE_FRAME

# The median histogram uses price bands 0.07 percent wide. Fewer than 82,000 bands cover all possible prices.
_BANDS_PER_DOUBLING = 1024

_SLICE = ["asset_id", "slice"]

# Maximum quotes per slice sent to a single task without pre-aggregation (a few megabytes).
_MAX_SLICE_QUOTES = 10_000


def build_ohlc_bars(quotes: DataFrame, period_column: str, start: Column) -> DataFrame:
    """Build OHLC bars with quote counts per asset and period, storing the period's ``start`` in ``period_column``.

    ``opened`` and ``closed`` hold the opening and closing quotes so that bars can be merged later.
    """
    single_quote_bars = filter_asset_quotes(quotes, "price_usd").select(
        "asset_id",
        start.alias(period_column),
        *(col("price_usd").alias(name) for name in ("high", "low")),
        *(
            struct(*LOAD_ORDER, "price_usd").alias(name)
            for name in ("opened", "closed")
        ),
        lit(1).alias("quotes"),
    )
    return merge_ohlc_bars(single_quote_bars, period_column)


def merge_ohlc_bars(bars: DataFrame, period_column: str) -> DataFrame:
    """Merge bars computed from disjoint sets of quotes, regardless of arrival order."""
    return bars.groupBy("asset_id", period_column).agg(
        F.min("opened")["price_usd"].alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("closed")["price_usd"].alias("close"),
        F.sum("quotes").alias("quotes"),
        F.min("opened").alias("opened"),
        F.max("closed").alias("closed"),
    )


def compute_rolling_metrics(
    quotes: DataFrame, length: timedelta = DAY, slice_length: timedelta = HOUR
) -> DataFrame:
    """Compute each quote's high and low over the trailing ``length``, and its change from the price as of frame start.

    A sliding window would rescan the whole frame for every quote. To keep the work linear and process an asset's
    slices in parallel, each frame is assembled from three parts:

    - the quote's own slice, up to the quote;
    - the rest of the slice in which the frame starts, as copies shifted forward by ``length`` (``is_echo``);
    - one summary of the full slices between those two.

    Quotes are shuffled once, by slice, to compute their metrics. Time slicing cannot split duplicate timestamps, so
    a skewed slice is first reduced to representative prices per timestamp. Its metrics are then joined back to its
    quotes, using a join that Spark can split across tasks.
    """
    if length % slice_length:
        raise ValueError("the length must be a multiple of the slice length")
    priced_quotes = filter_asset_quotes(quotes, "price_usd").select(
        "id",
        "asset_id",
        TIME_COLUMN,
        "price_usd",
        floor_time(TIME_COLUMN, slice_length).alias("slice"),
    )
    summaries = materialize(_summarise_slices(priced_quotes, length))
    skewed_slices = lookup(
        summaries.where(col("quotes") > _MAX_SLICE_QUOTES).select(_SLICE)
    )
    unskewed_quotes = priced_quotes.join(skewed_slices, _SLICE, "anti").drop("slice")
    skewed_quotes = priced_quotes.join(skewed_slices, _SLICE, "semi").drop("slice")
    events = _with_frame_end_copies(
        unskewed_quotes.unionByName(_select_representative_prices(skewed_quotes)),
        length,
        slice_length,
    )
    events = events.unionByName(_summaries_to_events(summaries, slice_length))

    unskewed_metrics = _compute_frame_metrics(
        events.join(skewed_slices, _SLICE, "anti"), _estimate_partition_count(summaries)
    )
    skewed_metrics = _compute_frame_metrics(
        events.join(skewed_slices, _SLICE, "semi"),
        get_shuffle_partitions(quotes.sparkSession),
    )
    timestamp_metrics = skewed_metrics.where(col("id").isNotNull()).drop(
        "id", "price_usd"
    )
    metrics = unskewed_metrics.unionByName(
        join_summary(skewed_quotes, timestamp_metrics, ["asset_id", TIME_COLUMN])
    )
    change = percent_change(col("price_usd"), col("base_price"))
    return metrics.select(
        "id", "asset_id", "high", "low", "base_price", change.alias("change_percent")
    )


def detect_price_drops(
    quotes: DataFrame, threshold_percent: int | Decimal = 10, lookback: timedelta = HOUR
) -> DataFrame:
    """Find timestamps where a price is strictly more than ``threshold_percent`` below its peak over ``lookback``."""
    events = _with_frame_end_copies(
        deduplicate_by_timestamp(filter_asset_quotes(quotes, "price_usd"), "price_usd"),
        lookback,
        lookback,
    )
    slice_window = Window.partitionBy("asset_id", "slice")
    current_slice_peak = F.max(_original_value("price_usd")).over(
        slice_window.orderBy("at").rowsBetween(*PRECEDING_FRAME)
    )
    previous_slice_peak = F.max(_copied_value("price_usd")).over(
        slice_window.orderBy(desc("at"), desc("is_echo")).rowsBetween(*CUMULATIVE_FRAME)
    )
    price = col("price_usd")
    peak = col("peak_price")
    return (
        events.withColumn(
            "peak_price", greatest(current_slice_peak, previous_slice_peak)
        )
        .where(~col("is_echo") & (price * 100 < peak * (100 - threshold_percent)))
        .select(
            "asset_id",
            col("at").alias(TIME_COLUMN),
            price,
            peak,
            (-percent_change(price, peak)).alias("drop_percent"),
        )
    )


def compute_daily_medians(quotes: DataFrame) -> DataFrame:
    """Compute ``median_price``, the exact lower median of each asset's positive prices per day.

    A histogram locates the price band containing the median, so only that band's distinct prices are sorted.
    """
    group_keys = ["asset_id", "day"]
    price_counts = (
        filter_asset_quotes(quotes, "price_usd")
        .groupBy("asset_id", to_date(TIME_COLUMN).alias("day"), "price_usd")
        .count()
        .withColumn("band", floor(log2("price_usd") * _BANDS_PER_DOUBLING))
    )
    day_window = Window.partitionBy(*group_keys)
    median_rank = shiftright(F.sum("count").over(day_window) + 1, 1)
    count_below_band = F.sum("count").over(day_window.orderBy("band")) - col("count")
    median_bands = (
        price_counts.groupBy(*group_keys, "band")
        .agg(F.sum("count").alias("count"))
        .withColumn("place", median_rank - count_below_band)
        .where(col("place").between(1, col("count")))
        .drop("count")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_keys).orderBy("price_usd")
    )
    return (
        join_summary(price_counts, median_bands, [*group_keys, "band"])
        .withColumn("reached", cumulative_count)
        .where(col("place").between(col("reached") - col("count") + 1, col("reached")))
        .select(*group_keys, col("price_usd").alias("median_price"))
    )


def detect_price_anomalies(
    quotes: DataFrame, tolerance: Decimal = Decimal("0.25")
) -> DataFrame:
    """Find bad ticks: a ``negative`` price, or a ``spike`` or ``dip`` beyond ``tolerance`` from the daily median."""
    price = col("price_usd")
    median = col("median_price")
    anomaly_kind = (
        when(price < 0, "negative")
        .when(price > median * (1 + tolerance), "spike")
        .when(price < median * (1 - tolerance), "dip")
    )
    return (
        filter_asset_quotes(quotes)
        .where(price != 0)
        .select("id", "asset_id", to_date(TIME_COLUMN).alias("day"), price)
        .join(lookup(compute_daily_medians(quotes)), ["asset_id", "day"], "left")
        .select("id", "asset_id", price, median, anomaly_kind.alias("kind"))
        .where(col("kind").isNotNull())
    )


def _with_frame_end_copies(
    prices: DataFrame, length: timedelta, slice_length: timedelta
) -> DataFrame:
    """Emit each row at its own timestamp, plus a copy (``is_echo``) at the end of the last frame containing it."""
    event_time = when(col("is_echo"), col(TIME_COLUMN) + lit(length)).otherwise(
        col(TIME_COLUMN)
    )
    return (
        prices.withColumn("is_echo", explode(lit([False, True])))
        .withColumns({"at": event_time, "slice": floor_time(event_time, slice_length)})
        .drop(TIME_COLUMN)
    )


def _summarise_slices(priced_quotes: DataFrame, length: timedelta) -> DataFrame:
    """Compute each slice's size, the high and low of the full slices in its frames, and the last pre-frame price."""
    asset_window = Window.partitionBy("asset_id").orderBy(unix_micros("slice"))
    full_slices_window = asset_window.rangeBetween(-micros(length) + 1, -1)
    pre_frame_window = asset_window.rangeBetween(
        Window.unboundedPreceding, -micros(length) - 1
    )
    orderable_price = when(
        col(TIME_COLUMN).isNotNull() & col("id").isNotNull(), col("price_usd")
    )
    return (
        priced_quotes.groupBy(_SLICE)
        .agg(
            count("*").alias("quotes"),
            approx_count_distinct(TIME_COLUMN, rsd=0.2).alias("instants"),
            F.max("price_usd").alias("high"),
            F.min("price_usd").alias("low"),
            max_by(orderable_price, struct(*LOAD_ORDER)).alias("last"),
        )
        # Prevent Spark from coalescing partitions: summaries are small, but their sliding windows are expensive.
        .repartition(get_shuffle_partitions(priced_quotes.sparkSession), "asset_id")
        .select(
            *_SLICE,
            "quotes",
            "instants",
            F.max("high").over(full_slices_window).alias("high"),
            F.min("low").over(full_slices_window).alias("low"),
            last("last", ignorenulls=True).over(pre_frame_window).alias("last"),
        )
    )


def _estimate_partition_count(summaries: DataFrame) -> int:
    """Scale the partition count by quotes per timestamp so that duplicates do not inflate the sort tasks."""
    unskewed_slices = summaries.where(col("quotes") <= _MAX_SLICE_QUOTES)
    slice_count, duplication_factor = unskewed_slices.agg(
        count("*"), try_divide(F.sum("quotes"), F.sum("instants"))
    ).first()
    default_partitions = get_shuffle_partitions(summaries.sparkSession)
    return max(
        default_partitions,
        min(slice_count, default_partitions * round(duplication_factor or 1)),
    )


def _summaries_to_events(summaries: DataFrame, slice_length: timedelta) -> DataFrame:
    """Convert slice summaries to ``is_echo`` events.

    The last price is placed before all quotes in the slice. The high and low are placed after them, so they apply
    to every quote's frame.
    """
    previous_slice = col("slice") - lit(slice_length)
    next_slice = col("slice") + lit(slice_length)
    stack_sql = "stack(3, 0, before, last, NULL, after, high, NULL, after, low) AS (id, at, price_usd)"
    return (
        summaries.withColumns({"before": previous_slice, "after": next_slice})
        .selectExpr(*_SLICE, "true AS is_echo", stack_sql)
        .where(col("price_usd").isNotNull())
    )


def _select_representative_prices(priced_quotes: DataFrame) -> DataFrame:
    """Keep the last price per asset and timestamp, plus the high and low if different. Only the last has an id."""
    timestamp_prices = priced_quotes.groupBy("asset_id", TIME_COLUMN).agg(
        F.max("price_usd").alias("high"),
        F.min("price_usd").alias("low"),
        max_by("price_usd", "id").alias("last"),
    )
    stack_sql = "stack(3, 0, last, NULL, nullif(high, last), NULL, nullif(low, last)) AS (id, price_usd)"
    return timestamp_prices.selectExpr("asset_id", TIME_COLUMN, stack_sql).where(
        "id IS NOT NULL OR price_usd IS NOT NULL"
    )


def _compute_frame_metrics(events: DataFrame, num_partitions: int) -> DataFrame:
    """Return each quote in ``events`` with the ``high``, ``low`` and ``base_price`` of its frame.

    ``events`` must contain complete slices. An event with a null id counts towards the high and low, but is never
    used as the base price.
    """
    slice_window = Window.partitionBy(_SLICE)
    # Both range frames include all rows tied on the current timestamp.
    preceding_window = slice_window.orderBy("at")
    following_window = slice_window.orderBy(desc("at"))
    # In this order, the first shifted copy after a quote is the latest one at or before its timestamp.
    latest_first_window = slice_window.orderBy(desc("at"), "is_echo", desc("id"))
    next_copied_price = expr(
        "lead(if(is_echo AND id IS NOT NULL, price_usd, NULL)) IGNORE NULLS"
    )
    copied_price = _copied_value("price_usd")
    return (
        # Repartition first to keep the derived window columns out of the shuffle.
        events.repartition(num_partitions, *_SLICE)
        .withColumn("base_price", next_copied_price.over(latest_first_window))
        .withColumns(
            {
                "high": F.max(copied_price).over(following_window),
                "low": F.min(copied_price).over(following_window),
            }
        )
        .where(~col("is_echo"))
        .select(
            "id",
            "asset_id",
            col("at").alias(TIME_COLUMN),
            "price_usd",
            greatest("high", F.max("price_usd").over(preceding_window)).alias("high"),
            least("low", F.min("price_usd").over(preceding_window)).alias("low"),
            "base_price",
        )
    )


def _original_value(column: str) -> Column:
    return when(~col("is_echo"), col(column))


def _copied_value(column: str) -> Column:
    return when(col("is_echo"), col(column))
