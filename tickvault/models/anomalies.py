"""Anomaly detection for quotes, based on each asset's joint distribution of price, volume and market cap.

Each asset gets a Gaussian profile of three log features: price, supply implied by market cap and price, and turnover.
A wrong price or market cap breaks the strong correlation between the two even when the value looks plausible on its
own. A profile holds only means and covariances, so fitting is a simple aggregation, even with data skewed by asset.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    expr,
    least,
    lit,
    log,
    sqrt,
    var_pop,
    when,
)

from tickvault.execution import lookup
from tickvault.operators.quotes import TIME_COLUMN, filter_asset_quotes
from tickvault.sources.tables import overwrite_table

FEATURES = ("log_price", "log_supply", "log_turnover")
_MEASURES = ("price_usd", "volume_24h_usd", "market_cap_usd")

# Mahalanobis distance thresholds. A 3D Gaussian exceeds them once in 150 and once in 65,000 samples, respectively.
_TRIM_DISTANCE = 3.5
ANOMALY_DISTANCE = 5.0

# Allow 2% noise in every feature, so that rounding differences in a pegged asset are not flagged as anomalies.
_VARIANCE_REGULARIZATION = 0.02**2


def fit_profiles(quotes: DataFrame, model: str) -> DataFrame:
    """Fit and save each asset's profile. A second pass refits without the outliers found by the first."""
    features_df = _with_features(quotes)
    inliers = _with_score(features_df, _fit(features_df)).where(
        col("score") <= _TRIM_DISTANCE
    )
    return overwrite_table(_fit(inliers), model)


def score_quotes(
    quotes: DataFrame, profiles: DataFrame, threshold: float = ANOMALY_DISTANCE
) -> DataFrame:
    """Compute each quote's ``score``: its Mahalanobis distance from the asset's profile over its non-null features.

    ``is_anomaly`` is true if the score exceeds the threshold, or if price, volume or market cap is negative. ``reason``
    flags a negative value (``impossible_value``) or explains a null score (``no_values`` or ``no_profile``).
    """
    has_negative_value = (least(*_MEASURES) < 0).eqNullSafe(True)
    reason = (
        when(has_negative_value, "impossible_value")
        .when(coalesce(*FEATURES).isNull(), "no_values")
        .when(col("score").isNull(), "no_profile")
    )
    is_anomaly = has_negative_value | (col("score") > threshold).eqNullSafe(True)
    return _with_score(_with_features(quotes), profiles).select(
        "id",
        "asset_id",
        TIME_COLUMN,
        "score",
        is_anomaly.alias("is_anomaly"),
        reason.alias("reason"),
    )


def _with_features(quotes: DataFrame) -> DataFrame:
    """Add the log feature columns. A feature is null unless all of its inputs are positive."""
    log_price, log_volume, log_cap = map(log, _MEASURES)
    return quotes.withColumns(
        dict(
            zip(
                FEATURES,
                [log_price, log_cap - log_price, log_volume - log_cap],
                strict=True,
            )
        )
    )


def _fit(features_df: DataFrame) -> DataFrame:
    """Fit profiles on quotes with all features. Assets with no such quotes fall back to per-feature mean and variance."""
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in FEATURES))

    def mean(name: str) -> Column:
        return coalesce(avg(when(is_complete, col(name))), avg(name))

    def covariance(a: str, b: str) -> Column:
        return coalesce(
            covar_pop(when(is_complete, col(a)), b), var_pop(a) if a == b else lit(0.0)
        )

    return (
        filter_asset_quotes(features_df)
        .groupBy("asset_id")
        .agg(
            count(coalesce(*FEATURES)).alias("observations"),
            array(*map(mean, FEATURES)).alias("means"),
            array(
                *(
                    covariance(a, b)
                    for a, b in combinations_with_replacement(FEATURES, 2)
                )
            ).alias("covariances"),
        )
    )


def _with_score(features_df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the ``score`` column. A null feature is ignored by treating it as equal to its mean and uncorrelated."""
    deviations = [
        col(name) - col("means")[index] for index, name in enumerate(FEATURES)
    ]
    is_present = [deviation.isNotNull() for deviation in deviations]
    pairs = enumerate(combinations_with_replacement(is_present, 2))
    terms = {
        f"_offset{index}": coalesce(deviation, lit(0.0))
        for index, deviation in enumerate(deviations)
    }
    terms |= {
        f"_covariance{n}": when(a & b, col("covariances")[n]).otherwise(0.0)
        for n, (a, b) in pairs
    }
    joined = features_df.join(lookup(profiles), "asset_id", "left").withColumns(terms)
    score = when(
        coalesce(*deviations).isNotNull(), _mahalanobis_distance(*map(col, terms))
    )
    return joined.withColumn("score", score).drop(*terms)


def _mahalanobis_distance(
    x: Column, y: Column, z: Column, *covariances: Column
) -> Column:
    """Compute the distance as the L2 norm of the standardized residuals, conditioning each feature on the previous ones."""
    xx, xy, xz, yy, yz, zz = covariances
    xx, yy, zz = (variance + _VARIANCE_REGULARIZATION for variance in (xx, yy, zz))

    y, z = y - x * xy / xx, z - x * xz / xx
    yy, yz, zz = yy - xy * xy / xx, yz - xy * xz / xx, zz - xz * xz / xx
    z, zz = z - y * yz / yy, zz - yz * yz / yy
    return sqrt(x**2 / xx + y**2 / yy + z**2 / zz)
