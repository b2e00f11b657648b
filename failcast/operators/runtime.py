"""Typical run time of similar earlier jobs, and profiles over windows sized by it.

Readings are first collapsed to one row per job. A job's peers share its
cluster, account, queue and core count and ended before it started; the
lower median of their run times comes from an exact order-statistic
computation that splits every peer key into bounded tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failcast import config
from failcast.functions.columns import elapsed_micros, epoch_micros, in_early_window, micros_between, window_micros_per_minute
from failcast.operators import profiles
from failcast.operators.peer_median import prefix_lower_medians

PEER_KEY = ("cluster", "account", "queue", "ncores")


def job_runtimes(readings: DataFrame) -> DataFrame:
    """One row per job: peer key, start, end and run time in minutes (fractional)."""
    per_job = readings.groupBy("cluster", "jid").agg(
        F.min("account").alias("account"),
        F.min("queue").alias("queue"),
        F.min("ncores").alias("ncores"),
        F.min("start_time").alias("start_time"),
        F.min("end_time").alias("end_time"),
    )
    return per_job.withColumn(
        "runtime_min", micros_between("start_time", "end_time") / F.lit(60_000_000.0)
    )


def typical_runtime(readings: DataFrame) -> DataFrame:
    """Per job with a start: number of earlier finished peers and their lower-median run time.

    Peers share cluster, account, queue and core count (all non-NULL) and
    ended strictly before the job started. The order statistic is computed
    exactly by :func:`failcast.operators.peer_median.prefix_lower_medians`,
    which never holds a whole peer key in one task.
    """
    jobs = job_runtimes(readings).where(F.col("start_time").isNotNull())
    micros = lambda c: epoch_micros(c).cast("double")
    rows = jobs.select(
        "cluster", "jid", "account", "queue", "ncores", "start_time",
        micros("start_time").alias("s"), micros("end_time").alias("e"), F.col("runtime_min").alias("r"),
    )
    has_key = F.col("account").isNotNull() & F.col("queue").isNotNull() & F.col("ncores").isNotNull()
    medians = prefix_lower_medians(rows.where(has_key).select(*PEER_KEY, "jid", "s", "e", "r"), PEER_KEY)
    keyed = rows.where(has_key).select("cluster", "jid", "start_time").join(
        medians.select("cluster", "jid", "n_history", F.col("median").alias("typical_runtime_min")), ["cluster", "jid"]
    )
    alone = rows.where(~has_key).select(
        "cluster", "jid", "start_time", F.lit(0).cast("long").alias("n_history"), F.lit(None).cast("double").alias("typical_runtime_min")
    )
    return keyed.unionByName(alone)


def salted_job_join(readings: DataFrame, per_job: DataFrame, salt: int = 32) -> DataFrame:
    """Left-join one-row-per-job values onto readings without a hot job landing in one task.

    A single job may hold a large share of all readings. Each reading gets a
    salt from a hash of its own content, each job row is copied once per
    salt value, and the join runs on ``(cluster, jid, salt)``; the copies
    cost ``salt`` rows per job, the readings are not copied. Their table looks as
    small as before the copying, so the join says itself that it is no broadcast.
    """
    salted = readings.withColumn("_salt", F.pmod(F.xxhash64("time", "host", "source_file"), F.lit(salt)).cast("int"))
    copies = per_job.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
    return salted.join(copies.hint("merge"), ["cluster", "jid", "_salt"], "left").drop("_salt")


def adaptive_window_profiles(
    readings: DataFrame,
    typical: DataFrame,
    pct: float = config.WINDOW_PCT,
) -> DataFrame:
    """Labelled profiles whose window is pct% of the typical peer run time.

    A job's window length in minutes is the smaller of its time limit and its
    peers' typical run time; without history it falls back to the time limit.
    ``window_min`` records the length used.
    """
    win = typical.select("cluster", "jid", F.col("typical_runtime_min").alias("_typ"))
    per_minute = window_micros_per_minute(pct)
    # No window is longer than the flat one, so later readings needn't reach the join.
    early = profiles.kept_labelled_readings(readings.where(F.col("timelimit").isNull() | in_early_window(pct)))
    tagged = salted_job_join(early, win).withColumn(
        "_win_min", F.least(F.col("timelimit").cast("double"), F.coalesce(F.col("_typ"), F.col("timelimit").cast("double")))
    )
    inside = elapsed_micros() <= F.col("_win_min") * F.lit(float(per_minute))
    prof = profiles.aggregate_profiles(tagged.where(inside), True)
    limit = F.col("timelimit_min").cast("double")
    return (
        prof.join(win.hint("merge"), ["cluster", "jid"], "left")
        .withColumn("window_min", F.least(limit, F.coalesce(F.col("_typ"), limit)))
        .drop("_typ")
    )
