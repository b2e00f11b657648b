"""Correlation of every numeric profile feature with the failure label, per cluster.

Profiles are unpivoted into ``(cluster, feature, value, label)`` rows and
aggregated once by ``(cluster, feature)``: one pass covers all features, and
with only clusters x features groups the aggregation is combined map-side
almost entirely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failcast import config
from failcast.operators.profiles import numeric_features


def _long(profiles: DataFrame, features: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    return profiles.select("cluster", F.col("label").cast("double").alias("label"), F.explode(pairs).alias("_p")).select(
        "cluster", "label", "_p.feature", "_p.value"
    )


def feature_coverage(
    profiles: DataFrame,
    features: Sequence[str] | None = None,
    min_rows: int = config.MIN_CORR_ROWS,
    min_distinct: int = config.MIN_CORR_DISTINCT,
) -> DataFrame:
    """Per cluster and feature: profiles, non-NULL values, coverage and eligibility."""
    features = list(features or numeric_features())
    if min_distinct != 2:
        raise ValueError("only the two-distinct-values rule is supported")
    stats = _long(profiles, features).groupBy("cluster", "feature").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("value").alias("n_valid"),
        (F.min("value") < F.max("value")).alias("_varies"),
    )
    return stats.select(
        "cluster",
        "feature",
        "n_rows",
        "n_valid",
        (F.col("n_valid") / F.col("n_rows")).alias("coverage"),
        ((F.col("n_valid") >= min_rows) & F.coalesce(F.col("_varies"), F.lit(False))).alias("eligible"),
    )


def correlation_study(
    profiles: DataFrame,
    features: Sequence[str] | None = None,
    min_rows: int = config.MIN_CORR_ROWS,
) -> DataFrame:
    """Full ranking of eligible features by absolute Pearson correlation with the label.

    Correlation uses only the rows where the feature is non-NULL, for the
    label's spread as well. It is NULL when the label is constant there.
    Rank 1 is the largest absolute correlation; NULLs last; ties (to 12
    decimals) by name.
    """
    features = list(features or numeric_features())
    rows = _long(profiles, features)
    valid = F.col("value").isNotNull()
    y = F.when(valid, F.col("label"))
    stats = rows.groupBy("cluster", "feature").agg(
        F.count(F.lit(1)).alias("_n_rows"),
        F.count("value").alias("n_valid"),
        (F.min("value") < F.max("value")).alias("_varies"),
        F.covar_samp("value", y).alias("_cov"),
        F.stddev_samp("value").alias("_sx"),
        F.stddev_samp(y).alias("_sy"),
    )
    eligible = stats.where((F.col("n_valid") >= min_rows) & F.coalesce(F.col("_varies"), F.lit(False)))
    corr = F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))
    ranked = eligible.select(
        "cluster",
        "feature",
        F.when(F.col("_sy") > 0, corr).otherwise(F.lit(None).cast("double")).alias("corr_with_label"),
        "n_valid",
        (F.col("n_valid") / F.col("_n_rows")).alias("coverage"),
    )
    # Rank on |corr| rounded to 12 decimals: features with mathematically equal
    # correlations (one a multiple of the other) tie and fall back to the name.
    strength = F.round(F.abs("corr_with_label"), 12)
    w = Window.partitionBy("cluster").orderBy(strength.desc_nulls_last(), F.col("feature").asc())
    return ranked.withColumn("rank", F.row_number().over(w).cast("int"))


def top_features(ranking: DataFrame, n: int = config.TOP_N) -> DataFrame:
    """The ``n`` best-ranked features of each cluster."""
    return ranking.where(F.col("rank") <= n)


def watch_list(ranking: DataFrame, names: Sequence[str] = config.WATCH_LIST) -> DataFrame:
    """Where suspected outcome proxies stand in the full ranking."""
    return ranking.where(F.col("feature").isin(*names))
