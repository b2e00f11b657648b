"""What to do about predicted failures: alerts that miss few of them, and what stopping jobs early would save."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failcast import config
from failcast.functions.columns import deadline, micros_between
from failcast.operators.running import sorted_blocks, with_earlier


def alert_thresholds(validation: DataFrame, clusters: Sequence[str], miss_rate: float = 0.1) -> DataFrame:
    """Per cluster the probability from which on to raise an alert, so that a failing job is missed with at most ``miss_rate``.

    Failing validation jobs calibrate it: the threshold is the k-th smallest of
    their n probabilities, with k = ``miss_rate`` (n + 1) rounded down, and NULL where k is 0.
    """
    spark = validation.sparkSession
    failing = validation.where("label = 1 and cluster is not null").select("cluster", "jid", "probability")
    order = ["probability", "jid"]
    ranked = with_earlier(sorted_blocks(spark, failing, ["cluster"], order, "failing-scores"), ["cluster"], order, {"before": ("sum", F.lit(1))})
    counts = {r["cluster"]: r["count"] for r in ranked.groupBy("cluster").count().collect()}  # one row per cluster
    sizes = [(c, counts.get(c, 0), math.floor(Fraction(str(miss_rate)) * (counts.get(c, 0) + 1))) for c in clusters]
    sizes = F.broadcast(spark.createDataFrame(sizes, "cluster string, n_calibration long, k long"))
    chosen = ranked.join(sizes, "cluster").where("before = k - 1").select("cluster", F.col("probability").alias("threshold"))
    return sizes.join(chosen, "cluster", "left").select("cluster", "n_calibration", "threshold")


def guaranteed_alerts(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Each score with its cluster's threshold; without a score or threshold only an alert keeps the promise."""
    alert = F.coalesce(F.col("failure_probability") >= F.col("threshold"), F.lit(True))
    return scores.join(F.broadcast(thresholds), "cluster", "left").select(
        "row_id", "cluster", "failure_probability", F.coalesce("n_calibration", F.lit(0).cast("long")).alias("n_calibration"), "threshold", alert.alias("alert")
    )


def early_stop_savings(
    validation: DataFrame, profiles: DataFrame, readings: DataFrame, ranges: DataFrame, thresholds: Sequence[int] = tuple(range(10, 100, 10)),
    pct: float = config.WINDOW_PCT,
) -> DataFrame:
    """Node-hours saved and wasted per cluster if jobs were stopped at their deadline from a probability on."""
    key = ["cluster", "jid"]
    ends = readings.groupBy(*key).agg(F.min("end_time").alias("end_time"))
    jobs = validation.join(profiles.select(*key, "start_time", "timelimit_min", "nhosts"), key).join(ends, key)
    jobs = jobs.withColumn("deadline", deadline(pct, "start_time", "timelimit_min")).where("nhosts is not null and end_time > deadline")
    hours = lambda a, b: F.col("nhosts") * micros_between(a, b) / F.lit(3.6e9)
    jobs = jobs.withColumns({"left": hours("deadline", "end_time"), "spent": hours("start_time", "deadline")})
    levels = F.explode(F.array(*(F.lit(t) for t in thresholds))).alias("threshold_pct")
    stopped, failed = F.col("probability") >= F.col("threshold_pct") / 100, F.col("label") == 1
    total = lambda condition, value: F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0.0))
    sums = jobs.select("*", levels).groupBy("threshold_pct", "cluster").agg(
        F.count("*").alias("n_running"), total(failed, "left").alias("hours_at_stake"), F.count_if(stopped).alias("n_stopped"),
        total(stopped & failed, "left").alias("hours_saved"), total(stopped & (F.col("label") == 0), "spent").alias("hours_wasted"),
    )
    every = ranges.select("cluster", levels).join(sums, ["threshold_pct", "cluster"], "left").fillna(0)
    gain = F.col("hours_saved") - F.col("hours_wasted")
    first = F.row_number().over(Window.partitionBy("cluster").orderBy(gain.desc(), F.desc("threshold_pct"))) == 1
    return every.select(
        F.col("threshold_pct").cast("int").alias("threshold_pct"), "cluster", "n_running", "hours_at_stake", "n_stopped", "hours_saved", "hours_wasted",
        (first & (gain > 0)).alias("best"),
    )
