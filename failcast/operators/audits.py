"""Data audits of the telemetry export.

Each audit is one or two grouped aggregations. Groups keyed by a few values
(cluster, lag, state) are combined map-side before the shuffle, so a hot
key costs no more than a cold one.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failcast import config
from failcast.functions.columns import (
    calendar_days_between,
    elapsed_micros,
    epoch_micros,
    file_hour,
    label_of,
    state_class,
    window_offset_micros,
)

log = logging.getLogger("failcast")

KEY = ("cluster", "jid")


def key_spans(readings: DataFrame, reuse_days: int = config.REUSE_SPAN_DAYS) -> DataFrame:
    """Earliest and latest start and distinct submissions of every job id."""
    spans = readings.groupBy(*KEY).agg(
        F.min("start_time").alias("min_start"),
        F.max("start_time").alias("max_start"),
        F.count_distinct("submit_time").alias("n_distinct_submits"),
    )
    span = calendar_days_between(F.col("min_start"), F.col("max_start"))
    return spans.select(
        *KEY,
        "min_start",
        "max_start",
        "n_distinct_submits",
        span.cast("int").alias("span_days"),
        F.coalesce(span > F.lit(reuse_days), F.lit(False)).alias("suspicious"),
    )


def key_reuse_audit(readings: DataFrame, reuse_days: int = config.REUSE_SPAN_DAYS) -> DataFrame:
    """Per cluster: job ids, ids whose starts lie more than ``reuse_days`` apart, widest span."""
    spans = key_spans(readings, reuse_days)
    return spans.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.count_if(F.col("suspicious")).alias("suspicious_jobs"),
        F.max("span_days").cast("long").alias("max_span_days"),
    ).withColumn("safe", F.col("suspicious_jobs") == 0)


def warn_unsafe_keys(audit_rows: Sequence) -> None:
    """Log a warning for every cluster whose job ids are reused. Advisory only."""
    for r in audit_rows:
        if not r["safe"]:
            log.warning(
                "cluster %s: %d of %d job ids span more than %d days (max %s); "
                "grouping by id merges unrelated jobs",
                r["cluster"], r["suspicious_jobs"], r["total_jobs"], config.REUSE_SPAN_DAYS, r["max_span_days"],
            )


def job_outcomes(readings: DataFrame) -> DataFrame:
    """Each job's final state, how the labelling rule treats it, and its label."""
    per_job = readings.groupBy(*KEY).agg(F.min("exitcode").alias("exitcode"))
    return per_job.select(
        *KEY,
        "exitcode",
        state_class(F.col("exitcode")).alias("state_class"),
        label_of(F.col("exitcode")).alias("label"),
    )


def outcome_state_counts(readings: DataFrame) -> DataFrame:
    """Jobs and their readings per cluster and final state."""
    per_job = readings.groupBy(*KEY).agg(F.min("exitcode").alias("state"), F.count(F.lit(1)).alias("n"))
    return per_job.groupBy("cluster", "state").agg(
        F.count(F.lit(1)).alias("n_jobs"), F.sum("n").alias("n_readings")
    ).select("cluster", "state", state_class(F.col("state")).alias("state_class"), "n_jobs", "n_readings")


def late_arrival_report(readings: DataFrame) -> DataFrame:
    """Readings per whole-hour lag between their file's hour and their own hour."""
    hour = lambda t: F.floor(epoch_micros(t) / F.lit(3_600_000_000))
    lag = hour("_file_hour") - hour("time")
    tagged = readings.select("cluster", "jid", "time", file_hour("source_file").alias("_file_hour"))
    return tagged.select("cluster", "jid", lag.alias("lag_hours")).groupBy("cluster", "lag_hours").agg(
        F.count(F.lit(1)).alias("n_readings"), F.count_distinct("jid").alias("n_jobs")
    )


def source_file_inventory(readings: DataFrame) -> DataFrame:
    """One row per hourly source file: cluster, hour, folder depth, rows, jobs and time range."""
    per_file = readings.groupBy("source_file", "cluster").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("jid").alias("n_jobs"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
    )
    depth = (F.length("source_file") - F.length(F.regexp_replace("source_file", "/", ""))).cast("int")
    return per_file.select(
        "source_file",
        "cluster",
        file_hour("source_file").alias("file_hour"),
        depth.alias("depth"),
        "n_rows",
        "n_jobs",
        "min_time",
        "max_time",
    )


def duplicate_reading_report(readings: DataFrame) -> DataFrame:
    """Repeated rows per cluster: identical rows, and one reading delivered in several files.

    Identical rows collapse first (with their multiplicity), then the copies
    of a reading across files. Both passes share one shuffle, by the columns that
    tell most readings apart. NULL equals NULL and NaN equals NaN in Spark's grouping.
    """
    all_cols = readings.columns
    reading_cols = [c for c in all_cols if c != "source_file"]
    together = readings.repartition("cluster", "jid", "time", "host")
    rows = together.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("_c"))
    per_reading = rows.groupBy(*reading_cols).agg(F.sum("_c").alias("_n"), F.count(F.lit(1)).alias("_files"))
    return per_reading.groupBy("cluster").agg(
        F.sum("_n").alias("n_rows"),
        F.sum("_files").alias("n_distinct_rows"),
        F.count(F.lit(1)).alias("n_distinct_readings"),
        F.count_distinct(F.when(F.col("_n") > 1, F.col("jid"))).alias("n_jobs_with_repeats"),
    )


def window_edge_report(readings: DataFrame, pct: float = config.WINDOW_PCT) -> DataFrame:
    """Readings per cluster before the start, in the window, on the deadline and after it."""
    e = elapsed_micros()
    o = window_offset_micros(pct)
    has_window = F.col("time").isNotNull() & F.col("start_time").isNotNull() & F.col("timelimit").isNotNull()
    return readings.select("cluster", "time", "start_time", "timelimit").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(~has_window).alias("n_no_window"),
        F.count_if(has_window & (e < 0)).alias("n_before_start"),
        F.count_if(has_window & (e <= o)).alias("n_in_window"),
        F.count_if(has_window & (e == o)).alias("n_on_deadline"),
        F.count_if(has_window & (e > o)).alias("n_after_deadline"),
    )


def shared_jid_report(readings: DataFrame) -> DataFrame:
    """Job ids that occur in more than one cluster."""
    per_id = readings.groupBy("jid").agg(
        F.array_sort(F.collect_set("cluster")).alias("clusters"), F.count(F.lit(1)).alias("n_readings")
    )
    return per_id.select("jid", "clusters", F.size("clusters").alias("n_clusters"), "n_readings").where(
        F.col("n_clusters") >= 2
    )


def sparse_profile_report(kept_readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per cluster, profiles whose spread or trend is undefined or ambiguous.

    ``kept_readings`` are the in-window readings that built ``profiles``.
    Readings are first counted per job and time, so the latest time and the
    number of readings at it come from a per-job aggregate of small rows.
    """
    per_time = kept_readings.groupBy("cluster", "jid", "time").agg(F.count(F.lit(1)).alias("_c"))
    per_job = per_time.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_n_times"),
        F.max(F.struct(F.col("time").alias("t"), F.col("_c").alias("c"))).getField("c").alias("_at_last"),
    )
    joined = profiles.select(*KEY, "n_rows_in_window", "value_cpuuser_std").join(per_job, list(KEY), "left")
    return joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_profiles"),
        F.count_if(F.col("n_rows_in_window") == 1).alias("n_one_reading"),
        F.count_if(F.col("_n_times") == 1).alias("n_one_time"),
        F.count_if(F.col("_at_last") > 1).alias("n_tie_at_last"),
        F.count_if(F.col("value_cpuuser_std").isNull()).alias("n_cpu_std_null"),
    )


__all__ = [
    "key_spans",
    "key_reuse_audit",
    "warn_unsafe_keys",
    "job_outcomes",
    "outcome_state_counts",
    "late_arrival_report",
    "source_file_inventory",
    "duplicate_reading_report",
    "window_edge_report",
    "shared_jid_report",
    "sparse_profile_report",
]


def unique_readings(readings: DataFrame) -> DataFrame:
    """Each reading once, however many files delivered it.

    Rows that agree in everything but ``source_file`` are copies: the smallest
    path stays, and ``n_copies`` says how many rows it stands for.
    """
    keys = [c for c in readings.columns if c != "source_file"]
    return readings.groupBy(*keys).agg(F.min("source_file").alias("source_file"), F.count(F.lit(1)).alias("n_copies"))
