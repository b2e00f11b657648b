"""Per-job profiles of the early part of each job's run.

A profile is one fixed-shape row per job ``(cluster, jid)``: static request
attributes, reading counts, and for every signal its mean, max, min,
sample standard deviation, last value and least-squares trend over the
readings taken no later than ``start_time + pct% of timelimit``.

The whole profile is a single ``groupBy("cluster", "jid").agg(...)``: every
aggregate is algebraic, so Spark combines partial results map-side before
the shuffle and a job with a huge number of readings never lands whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failcast import config
from failcast.functions.columns import (
    deadline,
    elapsed_micros,
    epoch_seconds,
    in_early_window,
    label_of,
    nan_to_null,
    seconds_between,
    window_offset_micros,
)

KEY = ("cluster", "jid")
ATTRIBUTES = ("start_time", "submit_time", "timelimit_min", "nhosts", "ncores", "account", "queue")
COUNTS = ("n_rows_in_window", "n_hosts_in_window")

_X = "_t_sec"  # reading time in epoch seconds, for the trend
_HOST_METHODS = ("set", "distinct")


def signal_feature_names(signals: Sequence[str] = config.SIGNALS, aggregates: Sequence[str] = config.AGGREGATES) -> list[str]:
    """Names of the signal features, signal-major: ``<signal>_<aggregate>``."""
    return [f"{s}_{a}" for s in signals for a in aggregates]


def profile_columns(labelled: bool, signals=config.SIGNALS, aggregates=config.AGGREGATES) -> list[str]:
    """Column order of a profile table."""
    head = ["cluster", "jid"] + (["exitcode"] if labelled else []) + list(ATTRIBUTES) + list(COUNTS)
    tail = (["label"] if labelled else []) + ["wait_time_sec"]
    return head + signal_feature_names(signals, aggregates) + tail


def numeric_features(signals=config.SIGNALS, aggregates=config.AGGREGATES) -> list[str]:
    """The numeric profile columns other than the label, in profile order."""
    return ["timelimit_min", "nhosts", "ncores", *COUNTS, *signal_feature_names(signals, aggregates), "wait_time_sec"]


def model_feature_columns(signals=config.SIGNALS, aggregates=config.AGGREGATES) -> list[str]:
    """Model inputs in profile order: every profile column but keys and outcomes."""
    cols = profile_columns(True, signals, aggregates)
    return [c for c in cols if c not in config.NON_FEATURES]


def signal_aggregate(signal: str, aggregate: str) -> Column:
    """One summary of one signal over the non-NULL readings of a group.

    NaN ranks above every number (Spark's ordering); a NaN result becomes NULL.
    """
    v = F.col(signal)
    if aggregate == "mean":
        out = F.avg(v)
    elif aggregate == "max":
        out = F.max(v)
    elif aggregate == "min":
        out = F.min(v)
    elif aggregate == "std":
        out = F.stddev_samp(v)
    elif aggregate == "last":
        # Latest time that has a value; among readings at that time the greatest value.
        out = F.max(F.when(v.isNotNull(), F.struct(F.col("time").alias("t"), v.alias("v")))).getField("v")
    elif aggregate == "slope":
        # NULL unless at least two distinct times carry a value.
        out = F.regr_slope(v, F.col(_X))
    else:
        raise ValueError(f"unknown aggregate {aggregate!r}")
    return nan_to_null(out).alias(f"{signal}_{aggregate}")


def host_count(method: str = "set") -> Column:
    """Exact number of distinct non-NULL hosts.

    ``set`` keeps the (bounded) host set of a job in the aggregation buffer
    and avoids the extra shuffle of a distinct aggregate; ``distinct`` lets
    the planner expand it.
    """
    if method == "set":
        return F.size(F.collect_set("host")).cast("long")
    if method == "distinct":
        return F.count_distinct("host")
    raise ValueError(f"host count method must be one of {_HOST_METHODS}")


def job_aggregates(
    labelled: bool,
    signals: Sequence[str] = config.SIGNALS,
    aggregates: Sequence[str] = config.AGGREGATES,
    host_method: str = "set",
) -> list[Column]:
    """The aggregate expressions of one profile row, in profile order."""
    aggs = []
    if labelled:
        aggs.append(F.min("exitcode").alias("exitcode"))
    aggs += [
        F.min("start_time").alias("start_time"),
        F.min("submit_time").alias("submit_time"),
        F.min("timelimit").alias("timelimit_min"),
        F.min("nhosts").alias("nhosts"),
        F.min("ncores").alias("ncores"),
        F.min("account").alias("account"),
        F.min("queue").alias("queue"),
        F.count(F.lit(1)).alias("n_rows_in_window"),
        host_count(host_method).alias("n_hosts_in_window"),
    ]
    aggs += [signal_aggregate(s, a) for s in signals for a in aggregates]
    return aggs


def _needed_columns(labelled: bool, signals: Sequence[str]) -> list[str]:
    base = ["cluster", "jid", "time", "start_time", "submit_time", "timelimit", "nhosts", "ncores", "account", "queue", "host"]
    return base + (["exitcode"] if labelled else []) + list(signals)


def early_window_readings(readings: DataFrame, pct: float = config.WINDOW_PCT) -> DataFrame:
    """Readings no later than each job's early-window deadline (no lower bound)."""
    return readings.where(in_early_window(pct))


def kept_labelled_readings(readings: DataFrame, dropped_states: Sequence[str] = config.DROPPED_STATES) -> DataFrame:
    """Drop readings whose outcome is NULL or a dropped state, before grouping."""
    return readings.where(F.col("exitcode").isNotNull() & ~F.col("exitcode").isin(*dropped_states))


def aggregate_profiles(
    windowed: DataFrame,
    labelled: bool,
    signals: Sequence[str] = config.SIGNALS,
    aggregates: Sequence[str] = config.AGGREGATES,
    extra_keys: Sequence[str] = (),
    host_method: str = "set",
    positive_states: Sequence[str] = config.POSITIVE_STATES,
    negative_states: Sequence[str] = config.NEGATIVE_STATES,
    drop_unlabelled: bool = True,
) -> DataFrame:
    """Group in-window readings (with ``cluster``) into profile rows.

    With ``drop_unlabelled=False`` labelled jobs whose state is neither a
    failure nor a success keep their row with a NULL label, so that an
    incremental consumer can delete them.
    """
    keys = [*extra_keys, *KEY]
    needed = list(dict.fromkeys([*extra_keys, *_needed_columns(labelled, signals)]))
    rows = windowed.select(*needed).withColumn(_X, epoch_seconds("time"))
    prof = rows.groupBy(*keys).agg(*job_aggregates(labelled, signals, aggregates, host_method))
    if labelled:
        prof = prof.withColumn("label", label_of(F.col("exitcode"), positive_states, negative_states))
        if drop_unlabelled:
            prof = prof.where(F.col("label").isNotNull())
    prof = prof.withColumn("wait_time_sec", seconds_between("submit_time", "start_time"))
    return prof.select(*extra_keys, *profile_columns(labelled, signals, aggregates))


def leakage_guard(df: DataFrame, banned: Sequence[str] = config.BANNED_COLUMNS, exempt: Sequence[str] = ()) -> DataFrame:
    """Fail if a banned outcome column (other than an exempt one) is present."""
    leaked = [c for c in df.columns if c in banned and c not in exempt]
    if leaked:
        raise ValueError(f"outcome columns leaked into a feature table: {leaked}")
    return df


def labelled_profiles(
    readings: DataFrame,
    pct: float = config.WINDOW_PCT,
    settings: config.ForecastSettings = config.ForecastSettings(),
    host_method: str = "set",
) -> DataFrame:
    """One profile per labelled job, with its outcome and 0/1 failure label.

    ``readings`` carry a ``cluster`` column. Readings with a NULL or dropped
    outcome are removed before grouping; jobs whose outcome is neither a
    failure nor a success state are removed after it.
    """
    kept = kept_labelled_readings(early_window_readings(readings, pct), settings.dropped_states)
    prof = aggregate_profiles(
        kept,
        True,
        settings.signals,
        settings.aggregates,
        host_method=host_method,
        positive_states=settings.positive_states,
        negative_states=settings.negative_states,
    )
    return leakage_guard(prof, exempt=(config.LABEL_SOURCE,))


def unlabelled_profiles(
    readings: DataFrame,
    pct: float = config.WINDOW_PCT,
    settings: config.ForecastSettings = config.ForecastSettings(),
    host_method: str = "set",
) -> DataFrame:
    """One profile per scoring job; no outcome filter, no outcome columns."""
    prof = aggregate_profiles(
        early_window_readings(readings, pct), False, settings.signals, settings.aggregates, host_method=host_method
    )
    return leakage_guard(prof)


def sweep_readings(readings: DataFrame, pcts: Sequence[float]) -> DataFrame:
    """Each reading once per window percentage whose window contains it.

    Windows are nested, so one scan feeds every percentage: a reading is
    repeated only for the windows it falls into.
    """
    elapsed = elapsed_micros()
    tagged = F.filter(
        F.array(*[F.struct(F.lit(float(p)).alias("p"), window_offset_micros(p).alias("o")) for p in pcts]),
        lambda w: elapsed <= w["o"],
    )
    return readings.select("*", F.explode(tagged).alias("_w")).select(
        F.col("_w.p").alias("window_pct"), *readings.columns
    )


def window_sweep_profiles(
    readings: DataFrame,
    pcts: Sequence[float] = config.SWEEP_PCTS,
    settings: config.ForecastSettings = config.ForecastSettings(),
    host_method: str = "set",
) -> DataFrame:
    """Labelled profiles at several window percentages in one pass, keyed by ``window_pct``."""
    kept = kept_labelled_readings(sweep_readings(readings, pcts), settings.dropped_states)
    prof = aggregate_profiles(
        kept,
        True,
        settings.signals,
        settings.aggregates,
        extra_keys=("window_pct",),
        host_method=host_method,
        positive_states=settings.positive_states,
        negative_states=settings.negative_states,
    )
    return leakage_guard(prof, exempt=(config.LABEL_SOURCE,))


def cancelled_as_negative_profiles(
    readings: DataFrame,
    pct: float = config.WINDOW_PCT,
    settings: config.ForecastSettings = config.ForecastSettings(),
) -> DataFrame:
    """Labelled profiles that keep plain ``CANCELLED`` jobs as non-failures."""
    s = config.ForecastSettings(
        dropped_states=tuple(x for x in settings.dropped_states if x != "CANCELLED"),
        negative_states=tuple(dict.fromkeys([*settings.negative_states, "CANCELLED"])),
        positive_states=settings.positive_states,
        signals=settings.signals,
        aggregates=settings.aggregates,
    )
    return labelled_profiles(readings, pct, s)


def signal_grid_long(
    readings: DataFrame,
    pct: float = config.WINDOW_PCT,
    signals: Sequence[str] = config.SIGNALS,
) -> DataFrame:
    """Early-window summaries in long form: one row per job and signal.

    The signals are first stacked into ``(signal, value)`` rows so that any
    number of signals share one aggregation, keyed by ``(cluster, jid,
    signal)``; a job with no value of a signal still gets its row.
    """
    w = early_window_readings(readings, pct).select("cluster", "jid", "time", *signals)
    stacked = w.select(
        "cluster",
        "jid",
        "time",
        epoch_seconds("time").alias(_X),
        F.explode(F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).alias("value")) for s in signals])).alias("_s"),
    ).select("cluster", "jid", "time", _X, "_s.signal", F.col("_s.value").alias("value"))
    v = F.col("value")
    return stacked.groupBy("cluster", "jid", "signal").agg(
        F.count(v).alias("n_valid"),
        nan_to_null(F.avg(v)).alias("mean"),
        nan_to_null(F.max(v)).alias("max"),
        nan_to_null(F.min(v)).alias("min"),
        nan_to_null(F.stddev_samp(v)).alias("std"),
        nan_to_null(F.max(F.when(v.isNotNull(), F.struct(F.col("time").alias("t"), v.alias("v")))).getField("v")).alias("last"),
        nan_to_null(F.regr_slope(v, F.col(_X))).alias("slope"),
    )


def signal_last(readings: DataFrame, pct: float = config.WINDOW_PCT, signals: Sequence[str] = config.SIGNALS) -> DataFrame:
    """Last in-window value of every signal per job, and the latest in-window time."""
    w = early_window_readings(readings, pct).select("cluster", "jid", "time", *signals)
    return w.groupBy(*KEY).agg(*[signal_aggregate(s, "last") for s in signals], F.max("time").alias("last_time"))


def signal_slope(readings: DataFrame, pct: float = config.WINDOW_PCT, signals: Sequence[str] = config.SIGNALS) -> DataFrame:
    """Least-squares trend per second of every signal over each job's early window."""
    w = early_window_readings(readings, pct).select("cluster", "jid", "time", *signals).withColumn(_X, epoch_seconds("time"))
    return w.groupBy(*KEY).agg(*[signal_aggregate(s, "slope") for s in signals])


def job_window_counts(readings: DataFrame, pct: float = config.WINDOW_PCT, host_method: str = "set") -> DataFrame:
    """In-window reading and host counts next to all readings of each job."""
    inside = in_early_window(pct)
    hosts = F.when(inside, F.col("host"))
    if host_method == "set":
        n_hosts = F.size(F.collect_set(hosts)).cast("long")
    else:
        n_hosts = F.count_distinct(hosts)
    return (
        readings.select("cluster", "jid", "time", "start_time", "timelimit", "host")
        .groupBy(*KEY)
        .agg(
            F.count_if(inside).alias("n_rows_in_window"),
            n_hosts.alias("n_hosts_in_window"),
            F.count(F.lit(1)).alias("n_rows_total"),
        )
        .where(F.col("n_rows_in_window") > 0)
    )


def approx_hosts_in_window(readings: DataFrame, pct: float = config.WINDOW_PCT, rsd: float = 0.02) -> DataFrame:
    """In-window reading count (exact) and host count (HyperLogLog++ sketch) per job.

    The sketch has a fixed size per job, so the buffer stays bounded however
    many hosts a job spans.
    """
    w = early_window_readings(readings, pct).select("cluster", "jid", "host")
    return w.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_rows_in_window"),
        F.approx_count_distinct("host", rsd).alias("n_hosts_approx"),
    )


def job_deadlines(readings: DataFrame, pct: float = config.WINDOW_PCT) -> DataFrame:
    """Each job's early-window decision point and its number of readings."""
    per_job = readings.groupBy(*KEY).agg(
        F.min("start_time").alias("start_time"),
        F.min("timelimit").alias("timelimit"),
        F.count(F.lit(1)).alias("n_readings"),
    )
    return per_job.select("cluster", "jid", "start_time", "timelimit", deadline(pct).alias("deadline"), "n_readings")


def job_attributes(readings: DataFrame) -> DataFrame:
    """Static request attributes per job: the smallest non-NULL value of each."""
    return readings.groupBy(*KEY).agg(
        F.min("submit_time").alias("submit_time"),
        F.min("start_time").alias("start_time"),
        F.min("timelimit").alias("timelimit_min"),
        F.min("nhosts").alias("nhosts"),
        F.min("ncores").alias("ncores"),
        F.min("account").alias("account"),
        F.min("queue").alias("queue"),
        F.size(F.collect_set("account")).cast("long").alias("n_accounts"),
    )


def queue_wait_times(readings: DataFrame) -> DataFrame:
    """Seconds each job waited between submission and start."""
    per_job = readings.groupBy(*KEY).agg(
        F.min("queue").alias("queue"),
        F.min("submit_time").alias("submit_time"),
        F.min("start_time").alias("start_time"),
    )
    return per_job.withColumn("wait_time_sec", seconds_between("submit_time", "start_time"))
