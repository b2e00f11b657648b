"""Average precision (area under the precision-recall step curve), per cluster.

``ap = sum over distinct scores s, descending, of pos(s) * precision(s) / P``
where ``precision(s)`` counts every row scored at least ``s``. Equal scores
form one threshold.

The exact form needs, for every distinct score, the counts of all rows
scored at or above it: a running sum over the score order. Rows with the same
score are collapsed first, so the input is read once and a hot score costs one
row. The distinct scores are then sorted into blocks by their own distribution, and
each block is summed up in a task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failcast.operators.running import sorted_blocks, with_earlier


def _bucket(score: str, buckets: int) -> F.Column:
    """Monotone bucket of a score in [0, 1]; values outside clamp to the end buckets."""
    s = F.least(F.greatest(F.col(score), F.lit(0.0)), F.lit(1.0))
    return F.least(F.floor(s * F.lit(float(buckets))), F.lit(buckets - 1)).cast("int")


def _summary(steps: DataFrame, clusters: DataFrame, name: str) -> DataFrame:
    """One row per cluster of ``clusters`` from ``steps``: rows ``_n``, positives ``_p`` and ``_term`` of each threshold."""
    totals = steps.groupBy("cluster").agg(F.sum("_n").alias("n_val"), F.sum("_p").alias("n_pos"), F.sum("_term").alias("_sum"))
    out = clusters.select("cluster").join(totals, "cluster", "left")
    n_val, n_pos = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("n_val", "n_pos"))
    defined = (n_pos > 0) & (n_pos < n_val)
    return out.select("cluster", n_val.alias("n_val"), n_pos.alias("n_pos"), F.when(defined, F.col("_sum") / n_pos.cast("double")).alias(name))


def average_precision(
    scored: DataFrame, clusters: DataFrame, score: str = "score", label: str = "label", buckets: int | None = None
) -> DataFrame:
    """Exact average precision per cluster of ``clusters``; NULL unless both labels occur.

    ``scored`` has ``cluster``, a score and a 0/1 label. Rows without a score rank last.
    The distinct scores are summed up in ``buckets`` blocks, or as many as Spark chooses; the result is the same.
    """
    # The negative score sorts the highest first; NaN is above all numbers.
    last_first = F.coalesce(-F.col(score).cast("double"), F.lit(float("nan"))).alias("_s")
    per_score = scored.where("cluster is not null").groupBy("cluster", last_first).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col(label) == 1).alias("_p")
    )
    blocks = sorted_blocks(scored.sparkSession, per_score, ["cluster"], ["_s"], "distinct-scores", buckets)
    above = with_earlier(blocks, ["cluster"], ["_s"], {"_n_above": ("sum", F.col("_n")), "_p_above": ("sum", F.col("_p"))})
    precision = (F.col("_p_above") + F.col("_p")) / (F.col("_n_above") + F.col("_n"))
    return _summary(above.withColumn("_term", F.col("_p") * precision), clusters, "ap")


def binned_average_precision(
    scored: DataFrame,
    clusters: DataFrame,
    score: str = "score",
    label: str = "label",
    buckets: int = 10_000,
) -> DataFrame:
    """Average precision with scores rounded down to ``1/buckets``, each bucket one threshold.

    Only a per-bucket count table is ranked, so the cost does not depend on
    the number of distinct scores.
    """
    per_bucket = scored.groupBy("cluster", _bucket(score, buckets).alias("_b")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col(label) == 1).alias("_p")
    )
    upto = Window.partitionBy("cluster").orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, 0)
    term = F.col("_p") * (F.sum("_p").over(upto) / F.sum("_n").over(upto))
    return _summary(per_bucket.withColumn("_term", term), clusters, "ap_approx")


def macro_average_precision(per_cluster: DataFrame, ap: str = "ap") -> DataFrame:
    """Unweighted mean of the per-cluster values; NULL as soon as one of them is NULL."""
    return per_cluster.agg(
        F.count(F.lit(1)).alias("n_clusters"),
        F.count(F.col(ap)).alias("n_defined"),
        F.avg(ap).alias("_m"),
    ).select(
        "n_clusters",
        "n_defined",
        F.when((F.col("n_defined") == F.col("n_clusters")) & (F.col("n_clusters") > 0), F.col("_m"))
        .otherwise(F.lit(None).cast("double"))
        .alias("macro_ap"),
    )
