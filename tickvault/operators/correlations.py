"""Asset correlations and correlation-based clustering.

The correlation matrix is computed in tiles. Assets are hash-partitioned into blocks, and each task multiplies
the daily return matrices of two blocks, so observation pairs are never shuffled or materialized as rows.
Memory per task depends on the block size and the number of days, not on the total number of assets.
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    date_sub,
    explode,
    greatest,
    lag,
    least,
    lit,
    log,
    pmod,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from tickvault.execution import materialize
from tickvault.operators.components import connected_components
from tickvault.operators.joins import join_summary
from tickvault.operators.quotes import (
    TIME_COLUMN,
    get_daily_closes,
    filter_asset_quotes,
    deduplicate_by_timestamp,
)

BENCHMARK_ASSET = "bitcoin"
BLOCK_SIZE = 500

# Pickle the tile functions by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_benchmark_correlation(
    quotes: DataFrame, benchmark: str = BENCHMARK_ASSET
) -> DataFrame:
    """Correlate each asset's 24-hour change with the benchmark's. The result is null if either is constant."""
    valid_quotes = filter_asset_quotes(quotes).where(
        col("change_percent_24h").isNotNull()
    )
    changes = deduplicate_by_timestamp(
        valid_quotes, "change_percent_24h"
    ).withColumnRenamed("change_percent_24h", "own")
    benchmark_changes = changes.where(col("asset_id") == benchmark).select(
        TIME_COLUMN, col("own").alias("base")
    )
    both_vary = (F.min("own") < F.max("own")) & (F.min("base") < F.max("base"))
    correlation = try_divide(
        covar_pop("own", "base"), stddev_pop("own") * stddev_pop("base")
    )
    return (
        join_summary(
            changes.where(col("asset_id") != benchmark),
            benchmark_changes,
            [TIME_COLUMN],
        )
        .groupBy("asset_id")
        .agg(
            count("*").alias("pairs"), when(both_vary, correlation).alias("correlation")
        )
    )


def compute_return_correlations(
    quotes: DataFrame, min_days: int = 30, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Correlate daily log returns over the overlapping days of each asset pair with at least ``min_days`` in common."""
    return _group_into_tiles(
        _build_return_series(quotes), min_days, block_size
    ).applyInPandas(
        lambda tile: _correlate_tile(tile, min_days),
        "asset_a string, asset_b string, days bigint, correlation double",
    )


def find_correlation_clusters(
    quotes: DataFrame,
    threshold: float = 0.7,
    min_days: int = 30,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster assets into connected components, where an edge is a correlation of at least ``threshold``.

    A cluster's id is its minimum asset id. Instead of emitting edges, each tile emits every asset's degree and
    local component root, so output per tile stays linear even for a fully connected graph.
    """
    series = _build_return_series(quotes)
    tile_components = materialize(
        _group_into_tiles(series, min_days, block_size).applyInPandas(
            lambda tile: _summarise_links(_correlate_tile(tile, min_days, threshold)),
            "node string, peer string, links bigint",
        )
    )
    clusters = (
        series.select(col("asset_id").alias("node"))
        .join(
            tile_components.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(connected_components(tile_components), "node", "left")
        .select(
            col("node").alias("asset_id"),
            coalesce("root", "node").alias("cluster_id"),
            coalesce("links", lit(0)).alias("links"),
        )
    )
    sizes = clusters.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return join_summary(clusters, sizes, ["cluster_id"]).select(
        "asset_id", "cluster_id", "cluster_size", "links"
    )


def _build_return_series(quotes: DataFrame) -> DataFrame:
    """Collect log ``returns`` between consecutive calendar days, and their ``days``, for each asset with a close."""
    day_window = Window.partitionBy("asset_id").orderBy("day")
    log_return = log(col("close").cast("double") / lag("close").over(day_window))
    point = struct(unix_date("day").alias("days"), log_return.alias("returns"))
    return materialize(
        get_daily_closes(quotes)
        .withColumn(
            "point", when(lag("day").over(day_window) == date_sub("day", 1), point)
        )
        .groupBy("asset_id")
        .agg(collect_list("point").alias("points"))
        .select("asset_id", "points.days", "points.returns")
    )


def _group_into_tiles(series: DataFrame, min_days: int, block_size: int) -> GroupedData:
    series = series.where(array_size("days") >= max(min_days, 1))
    num_blocks = max(1, math.ceil(series.count() / block_size))
    return (
        series.withColumn("block", pmod(xxhash64("asset_id"), lit(num_blocks)))
        .withColumn("other", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumns(
            {
                "row_block": least("block", "other"),
                "column_block": greatest("block", "other"),
            }
        )
        .groupBy("row_block", "column_block")
    )


def _correlate_tile(
    tile: pd.DataFrame, min_days: int, threshold: float | None = None
) -> pd.DataFrame:
    """Compute the Pearson correlation of each asset pair in a tile over the pair's overlapping days.

    If ``threshold`` is given, only pairs with a correlation at or above it are returned.
    """
    returns, observed_mask = _to_dense_matrix(tile)
    rows = np.flatnonzero(tile.block == tile.row_block)
    columns = np.flatnonzero(tile.block == tile.column_block)
    x = returns[rows]
    mask_x = observed_mask[rows]
    y = returns[columns].T
    mask_y = observed_mask[columns].T

    overlap_days = mask_x @ mask_y
    pair_mask = overlap_days >= max(min_days, 1)
    if np.array_equal(rows, columns):
        pair_mask = np.triu(pair_mask, 1)
    sum_x = x @ mask_y
    sum_y = mask_x @ y
    sum_sq_x = x**2 @ mask_y
    sum_sq_y = mask_x @ y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_dev_x = sum_sq_x - sum_x**2 / overlap_days
        sum_sq_dev_y = sum_sq_y - sum_y**2 / overlap_days
        correlation = (x @ y - sum_x * sum_y / overlap_days) / np.sqrt(
            sum_sq_dev_x * sum_sq_dev_y
        )

    # The subtractions above suffer catastrophic cancellation when a series is nearly constant over the overlapping
    # days, so recompute those pairs.
    unstable_mask = pair_mask & (
        (sum_sq_dev_x < 1e-4 * sum_sq_x) | (sum_sq_dev_y < 1e-4 * sum_sq_y)
    )
    for i in np.flatnonzero(unstable_mask.any(axis=1)):
        unstable_cols = np.flatnonzero(unstable_mask[i])
        correlation[i, unstable_cols] = _centred_correlations(
            x[i], y.T[unstable_cols], mask_x[i] * mask_y.T[unstable_cols] > 0
        )

    if threshold is not None:
        pair_mask &= correlation >= threshold
    i, j = np.nonzero(pair_mask)
    asset_ids, asset_codes = np.unique(tile.asset_id.to_numpy(), return_inverse=True)
    a = asset_codes[rows[i]]
    b = asset_codes[columns[j]]
    return pd.DataFrame(
        {
            "asset_a": asset_ids[np.minimum(a, b)],
            "asset_b": asset_ids[np.maximum(a, b)],
            "days": overlap_days[i, j].astype(np.int64),
            "correlation": correlation[i, j].clip(-1, 1),
        }
    )


def _centred_correlations(
    series: np.ndarray, other_series: np.ndarray, overlap_mask: np.ndarray
) -> np.ndarray:
    """Correlate one series with many, centring each pair on its overlapping days. Gives NaN if either is constant."""

    def subtract_mean(values: np.ndarray) -> np.ndarray:
        # Shift by one of the series' own values first, so that a constant series becomes exactly zero.
        shifted = (
            values
            - np.take_along_axis(values, overlap_mask.argmax(axis=1)[:, None], axis=1)
        ) * overlap_mask
        return (
            shifted
            - shifted.sum(axis=1, keepdims=True)
            / overlap_mask.sum(axis=1, keepdims=True)
        ) * overlap_mask

    a = subtract_mean(np.broadcast_to(series, other_series.shape))
    b = subtract_mean(other_series)
    with np.errstate(invalid="ignore"):
        return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def _to_dense_matrix(tile: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Build an asset-by-day matrix of returns and a 0/1 mask of observed values.

    Returns are centred on each asset's median, so a constant series is exactly 0.
    """
    unique_days, columns = np.unique(
        np.concatenate(tile.days.to_numpy()), return_inverse=True
    )
    rows = np.repeat(np.arange(len(tile)), tile.days.map(len))
    returns = np.full((len(tile), len(unique_days)), np.nan)
    returns[rows, columns] = np.concatenate(tile.returns.to_numpy())
    centred = returns - np.nanmedian(returns, axis=1, keepdims=True)
    return np.nan_to_num(centred), (~np.isnan(returns)).astype(float)


def _summarise_links(edges: pd.DataFrame) -> pd.DataFrame:
    """Return each linked asset's degree as ``links`` and the minimum asset id in its component as ``peer``."""
    src, asset_ids = pd.factorize(pd.concat([edges.asset_a, edges.asset_b]), sort=True)
    dst = np.roll(src, len(edges))
    labels = np.arange(len(asset_ids))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return pd.DataFrame(
        {"node": asset_ids, "peer": asset_ids[labels], "links": np.bincount(src)}
    )
