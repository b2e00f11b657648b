"""How far the model inputs of jobs to be scored have moved from those of the training jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failcast import config
from failcast.operators.running import sorted_blocks, with_earlier

_KEYS = ["cluster", "feature"]


def _value_counts(train: DataFrame, scoring: DataFrame, features: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Rows of either side per cluster, feature and value; numbers equal to 12 decimals are one value."""

    def value(name: str):
        text = F.col(name) if name in categorical else F.lit(None)
        number = F.lit(None) if name in categorical else F.round(F.col(name).cast("double"), 12)
        return F.struct(F.lit(name).alias("feature"), number.cast("double").alias("number"), text.cast("string").alias("text"))

    def side(rows: DataFrame, in_train: bool) -> DataFrame:
        return rows.select("cluster", F.lit(in_train).alias("in_train"), F.explode(F.array(*[value(f) for f in features])).alias("v"))

    return (
        side(train, True)
        .unionByName(side(scoring, False))
        .groupBy("cluster", "v.feature", "v.number", "v.text")
        .agg(F.count_if("in_train").alias("train"), F.count_if(~F.col("in_train")).alias("score"))
    )


def feature_drift(
    spark: SparkSession,
    train: DataFrame,
    scoring: DataFrame,
    clusters: DataFrame,
    features: Sequence[str],
    categorical: Sequence[str] = config.CATEGORICAL,
) -> DataFrame:
    """One row per cluster and feature: values, missing shares and drift between 0 and 1.

    Numbers use the largest gap between the two cumulative distributions
    (Kolmogorov-Smirnov), texts half the summed gap between their shares (total variation).
    """
    order = ["number", "text"]
    counts = sorted_blocks(spark, _value_counts(train, scoring, features, categorical), _KEYS, order, "value-counts")
    present = F.coalesce(F.col("number").cast("string"), F.col("text")).isNotNull()
    totals = counts.groupBy(*_KEYS).agg(
        *[F.coalesce(F.sum(F.when(present, F.col(s))), F.lit(0)).alias(f"n_{s}") for s in ("train", "score")],
        *[F.sum(s).alias(f"rows_{s}") for s in ("train", "score")],
    )
    running = with_earlier(counts.where(present), _KEYS, order, {"train_below": ("sum", F.col("train")), "score_below": ("sum", F.col("score"))})
    # The totals have one row per cluster and feature.
    shares = running.join(F.broadcast(totals), _KEYS)
    gap = F.abs(F.try_divide("train", "n_train") - F.try_divide("score", "n_score"))
    gap_below = F.abs(
        F.try_divide(F.col("train_below") + F.col("train"), F.col("n_train"))
        - F.try_divide(F.col("score_below") + F.col("score"), F.col("n_score"))
    )
    drift = shares.groupBy(*_KEYS).agg(
        F.when(F.col("feature").isin(*categorical), F.sum(gap) / 2).otherwise(F.max(gap_below)).alias("drift")
    )
    grid = clusters.select("cluster", F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))
    missing = [F.try_divide(F.col(f"rows_{s}") - F.col(f"n_{s}"), F.col(f"rows_{s}")).alias(f"missing_{s}") for s in ("train", "score")]
    return grid.join(totals, _KEYS, "left").join(drift, _KEYS, "left").select(
        *_KEYS, *[F.coalesce(f"n_{s}", F.lit(0)).cast("long").alias(f"n_{s}") for s in ("train", "score")], *missing, "drift"
    )
