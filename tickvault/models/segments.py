"""Asset risk segmentation based on volatility, market cap and distance from the all-time high."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    log,
    stddev_pop,
    when,
)

from tickvault.execution import run_concurrently, materialize
from tickvault.functions.numbers import exact_mean
from tickvault.operators.quotes import filter_asset_quotes
from tickvault.sources.versions import VersionedFolder

FEATURES = ("mean_abs_change", "mean_log_cap", "mean_ath_distance")
MODEL_FILE = "segments.json"

_ASSETS_PER_PARTITION = 100_000
_LOG_FIXED_POINT_SCALE = 1e14


def compute_risk_features(quotes: DataFrame) -> DataFrame:
    """Compute per-asset means over live quotes. Sums are exact, so identical histories give identical features."""
    log_cap_fixed_point = (
        (log("market_cap_usd") * _LOG_FIXED_POINT_SCALE)
        .cast("bigint")
        .cast("decimal(20, 0)")
    )
    return (
        filter_asset_quotes(quotes, "market_cap_usd")
        .where(
            col("change_percent_24h").isNotNull()
            & col("ath_change_percentage").isNotNull()
        )
        .groupBy("asset_id")
        .agg(
            exact_mean(F.abs("change_percent_24h")).alias("mean_abs_change"),
            (exact_mean(log_cap_fixed_point) / _LOG_FIXED_POINT_SCALE).alias(
                "mean_log_cap"
            ),
            exact_mean(col("ath_change_percentage")).alias("mean_ath_distance"),
        )
    )


def segment_assets(
    quotes: DataFrame, model_path: str, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Cluster assets on their standardised risk features with k-means, and save the centroids and scaler parameters.

    Keeps the lowest-cost model of ``num_runs`` seeded runs. Segments are numbered from least to most volatile.
    """
    features = materialize(compute_risk_features(quotes))
    num_assets, scaling = _fit_scaler(features)
    scaled_cols = [
        (col(name) - params["mean"]) * params["factor"]
        for name, params in scaling.items()
    ]
    centroids = (
        _fit_best_centroids(features, scaled_cols, num_assets, num_segments, num_runs)
        if num_assets
        else []
    )

    versions = VersionedFolder(quotes.sparkSession, model_path)
    with versions.next_version() as staging_dir:
        versions.write_json(
            f"{staging_dir}/{MODEL_FILE}", {"scaling": scaling, "centres": centroids}
        )

    distances = array(
        *(
            sum((x - c) ** 2 for x, c in zip(scaled_cols, centroid, strict=True))
            for centroid in centroids
        )
    )
    distances = distances.cast("array<double>")
    return features.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def _fit_best_centroids(
    features: DataFrame,
    scaled_cols: list[Column],
    num_assets: int,
    k: int,
    num_runs: int,
) -> list[list]:
    # Initial centroids are sampled by row position, so partitioning and row order must be deterministic.
    ordered = features.repartition(
        num_assets // _ASSETS_PER_PARTITION + 1, "asset_id"
    ).sortWithinPartitions("asset_id")
    vectors = materialize(
        ordered.select(array_to_vector(array(*scaled_cols)).alias("features"))
    )
    fit_tasks = (
        partial(KMeans(k=k, seed=seed).fit, vectors) for seed in range(num_runs)
    )
    best_model = min(
        run_concurrently(features.sparkSession, *fit_tasks),
        key=lambda model: _round_for_determinism(model.summary.trainingCost),
    )
    return sorted(
        centroid.round(9).tolist() for centroid in best_model.clusterCenters()
    )


def _fit_scaler(features: DataFrame) -> tuple[int, dict[str, dict[str, float]]]:
    """Return the asset count and the mean and scale factor that standardise each feature (factor 0 if constant)."""
    stat_exprs = (
        array(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))
        for name in FEATURES
    )
    num_assets, *stats = features.agg(count("*"), *stat_exprs).first()
    return num_assets, {
        name: {
            "mean": _round_for_determinism(mean or 0),
            "factor": _round_for_determinism(1 / stddev) if stddev else 0.0,
        }
        for name, (mean, stddev) in zip(FEATURES, stats, strict=True)
    }


def _round_for_determinism(value: float) -> float:
    """Round to 9 significant digits, since the trailing digits of distributed sums vary between runs."""
    return float(f"{value:.9g}")
