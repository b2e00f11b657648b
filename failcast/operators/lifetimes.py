"""When jobs ran and how they ended: jobs behind a reused id, and the risk of failing by run time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failcast import config
from failcast.functions.columns import calendar_days_between, in_early_window, label_of, micros_between

KEY = ["cluster", "jid"]
_FIRST_KNOWN = ("submit_time", "end_time", "account", "username", "exitcode")


def job_runs(readings: DataFrame, days: int = config.REUSE_SPAN_DAYS, pct: float = config.WINDOW_PCT) -> DataFrame:
    """The separate jobs behind each job id, numbered by start.

    A start more than ``days`` calendar days after the id's previous one begins
    another job. Readings are summed up per start first, so only one row per start is put in order.
    """
    starts = readings.where("start_time is not null").groupBy(*KEY, "start_time").agg(
        *(F.min(c).alias(c) for c in _FIRST_KNOWN), F.count("*").alias("n_readings"), F.count_if(in_early_window(pct)).alias("n_rows_in_window")
    )
    in_order = Window.partitionBy(*KEY).orderBy("start_time")
    gap = calendar_days_between(F.lag("start_time").over(in_order), F.col("start_time"))
    numbered = starts.withColumn("new", F.coalesce(gap > days, F.lit(True)).cast("int")).withColumn("run", F.sum("new").over(in_order).cast("int"))
    runs = numbered.groupBy(*KEY, "run").agg(
        F.min("start_time").alias("first_start"), F.max("start_time").alias("last_start"), *(F.min(c).alias(c) for c in _FIRST_KNOWN),
        F.sum("n_readings").alias("n_readings"), F.sum("n_rows_in_window").alias("n_rows_in_window"),
    )
    return runs.select(*KEY, "run", "first_start", "last_start", *_FIRST_KNOWN, label_of(F.col("exitcode")).alias("label"), "n_readings", "n_rows_in_window")


def failure_hazard(readings: DataFrame) -> DataFrame:
    """The risk of failing in each hour of run time, per cluster.

    Completed jobs leave the risk set as failed ones do; jobs that still run or ended
    otherwise are censored at their last known hour. ``failed_by_then`` is the share expected to have failed.
    """
    jobs = readings.groupBy(*KEY).agg(
        F.min("exitcode").alias("exitcode"), F.min("start_time").alias("start_time"), F.min("end_time").alias("end_time"), F.max("time").alias("last_time")
    )
    label = F.when(F.col("end_time").isNotNull(), label_of(F.col("exitcode")))
    ended = jobs.withColumn("stop", F.coalesce("end_time", "last_time")).where("stop >= start_time")
    hour = F.floor(micros_between("start_time", "stop") / F.lit(3_600_000_000)).alias("hour")
    counts = ended.select("cluster", hour, label.alias("label")).groupBy("cluster", "hour").agg(
        F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("n_failed"), F.count_if(F.col("label") == 0).alias("n_completed"),
        F.count_if(F.col("label").isNull()).alias("n_censored"),
    )
    # One row per cluster and hour is left, however many jobs there are.
    in_order = Window.partitionBy("cluster").orderBy("hour")
    risk = counts.withColumn("n_at_risk", F.sum("n").over(Window.partitionBy("cluster").orderBy(F.desc("hour"))))
    risk = risk.withColumn("hazard", F.col("n_failed") / F.col("n_at_risk"))
    staying = 1 - (F.col("n_failed") + F.col("n_completed")) / F.col("n_at_risk")
    before = F.coalesce(F.product(staying).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    risk = risk.withColumn("failing", before * F.col("hazard"))
    return risk.select(
        "cluster", "hour", "n_at_risk", "n_failed", "n_completed", "n_censored", "hazard", F.sum("failing").over(in_order).alias("failed_by_then")
    )
