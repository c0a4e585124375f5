"""Cross-asset market analytics: dominance, breadth, daily rankings, risk profiles and pre-aggregated statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    percentile_approx,
    sequence,
    stddev_samp,
    to_date,
    try_divide,
    when,
    xxhash64,
)

from tickvault.functions.numbers import exact_mean
from tickvault.operators.joins import join_summary
from tickvault.operators.quotes import (
    TIME_COLUMN,
    filter_asset_quotes,
    get_last_quote_per_day,
    deduplicate_by_timestamp,
)
from tickvault.operators.ranking import top_n_per_group

# 2**15 registers give a standard error of 0.6 percent.
_HLL_LG_CONFIG_K = 15


def compute_dominance_share(quotes: DataFrame) -> DataFrame:
    """Compute each asset's percentage of the total market cap per snapshot."""
    market_caps = deduplicate_by_timestamp(
        filter_asset_quotes(quotes, "market_cap_usd"), "market_cap_usd"
    )
    totals = market_caps.groupBy(TIME_COLUMN).agg(
        F.sum("market_cap_usd").alias("total_cap_usd")
    )
    share = 100 * col("market_cap_usd").cast("double") / col("total_cap_usd")
    return join_summary(market_caps, totals, [TIME_COLUMN]).select(
        TIME_COLUMN,
        "asset_id",
        "market_cap_usd",
        "total_cap_usd",
        share.alias("share_percent"),
    )


def compute_breadth(quotes: DataFrame) -> DataFrame:
    """Compute market breadth, total market cap and cap-weighted change per snapshot.

    Assets are counted by their 24-hour change: non-negative (``green``), negative (``red``) or null (``unbanded``).
    """
    market_cap = col("market_cap_usd")
    change = col("change_percent_24h")
    return (
        deduplicate_by_timestamp(
            filter_asset_quotes(quotes, "market_cap_usd"),
            "market_cap_usd",
            "change_percent_24h",
        )
        .groupBy(TIME_COLUMN)
        .agg(
            count_if(change >= 0).alias("green"),
            count_if(change < 0).alias("red"),
            count_if(change.isNull()).alias("unbanded"),
            F.sum(market_cap).alias("total_cap_usd"),
            (
                F.sum(market_cap * change).cast("double")
                / F.sum(when(change.isNotNull(), market_cap))
            ).alias("weighted_change"),
        )
    )


def rank_daily_market_caps(quotes: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top assets by closing market cap, with their position on the previous calendar day."""
    closing_caps = get_last_quote_per_day(
        filter_asset_quotes(quotes, "market_cap_usd"), "market_cap_usd"
    )
    asset_window = Window.partitionBy("asset_id").orderBy("day")
    ranked_previous_day = lag("day").over(asset_window) == date_sub("day", 1)
    return top_n_per_group(
        closing_caps, ["day"], [desc("market_cap_usd"), "asset_id"], top_n
    ).select(
        "day",
        "position",
        "asset_id",
        "market_cap_usd",
        when(ranked_previous_day, lag("position").over(asset_window)).alias(
            "previous_position"
        ),
    )


def rank_daily_movers(quotes: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank each day's best (``gainer``) and worst (``loser``) assets by their last non-null 24-hour change."""
    change = col("change_percent_24h")
    changes = get_last_quote_per_day(
        filter_asset_quotes(quotes, "market_cap_usd").where(change.isNotNull()),
        "change_percent_24h",
    )
    changes_by_side = changes.withColumn("side", explode(lit(["gainer", "loser"])))
    sort_key = when(col("side") == "gainer", -change).otherwise(change)
    return top_n_per_group(
        changes_by_side, ["day", "side"], [sort_key, "asset_id"], top_n
    ).select("day", "side", "position", "asset_id", "change_percent_24h")


def compute_volatility_risk(quotes: DataFrame, max_rank: int = 10) -> DataFrame:
    """Compute each asset's volatility and worst drawdown from its all-time high while in the top ``max_rank``."""
    top_ranked_quotes = filter_asset_quotes(quotes).where(
        col("rank").between(1, max_rank)
    )
    change = col("change_percent_24h")
    return (
        deduplicate_by_timestamp(
            top_ranked_quotes, "change_percent_24h", "ath_change_percentage"
        )
        .groupBy("asset_id")
        .agg(
            count(change).alias("observations"),
            exact_mean(F.abs(change)).alias("mean_abs_change"),
            stddev_samp(change).alias("change_stddev"),
            F.min("ath_change_percentage").alias("worst_ath_distance"),
        )
    )


def estimate_change_quantiles(quotes: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p05, p50 and p95 of each asset's 24-hour change, with a relative rank error of 1/``accuracy``."""
    quantiles = percentile_approx("change_percent_24h", [0.05, 0.5, 0.95], accuracy)
    return (
        filter_asset_quotes(quotes, "market_cap_usd")
        .where(col("change_percent_24h").isNotNull())
        .groupBy("asset_id")
        .agg(
            count("*").alias("observations"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p05", "p50", "p95"])
            ),
        )
    )


def estimate_daily_distinct_counts(quotes: DataFrame) -> DataFrame:
    """Estimate distinct asset and document counts per day and per trailing week.

    HyperLogLog sketches are built once per day and unioned for the weekly counts, so no ids are shuffled.
    """
    sketch_columns = {"assets": "asset_id", "documents": "doc_id"}
    sketches = quotes.groupBy(to_date(TIME_COLUMN).alias("sketched_day")).agg(
        count("*").alias("quotes"),
        *(_hll_sketch(column).alias(name) for name, column in sketch_columns.items()),
    )
    is_same_day = col("day") == col("sketched_day")
    return (
        sketches.withColumn(
            "day", explode(sequence("sketched_day", date_add("sketched_day", 6)))
        )
        .groupBy("day")
        .agg(
            F.max(when(is_same_day, col("quotes"))).alias("quotes"),
            *(
                F.max(when(is_same_day, hll_sketch_estimate(name))).alias(name)
                for name in sketch_columns
            ),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_7d")
                for name in sketch_columns
            ),
        )
        .where(col("quotes").isNotNull())
    )


def cube(quotes: DataFrame) -> DataFrame:
    """Compute counts and change statistics for all combinations of day, asset and rank tier.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for day, 2 for asset and 1 for tier. Quotes are
    pre-aggregated to the finest grain, so only those aggregates are expanded into the eight grouping sets.
    """
    rank = col("rank")
    tier = (
        when(rank.between(1, 10), "top10")
        .when(rank.between(11, 100), "top100")
        .otherwise("other")
    )
    base_aggregates = quotes.groupBy(
        to_date(TIME_COLUMN).alias("day"), "asset_id", tier.alias("tier")
    ).agg(
        count("*").alias("quotes"),
        count("change_percent_24h").alias("changes"),
        F.sum("change_percent_24h").alias("change_sum"),
        F.min("change_percent_24h").alias("min_change"),
        F.max("change_percent_24h").alias("max_change"),
    )
    measures = {
        "quotes": F.sum("quotes"),
        "assets": count_distinct("asset_id"),
        "mean_change": try_divide(F.sum("change_sum").cast("double"), F.sum("changes")),
        "min_change": F.min("min_change"),
        "max_change": F.max("max_change"),
    }
    return (
        base_aggregates.cube("day", "asset_id", "tier")
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("rolled_up", "day", "asset_id", "tier", *measures)
    )


def _hll_sketch(column: str) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _HLL_LG_CONFIG_K
    )
