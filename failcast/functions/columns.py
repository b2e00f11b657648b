"""Column expressions shared by every job.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from failcast import config

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def cluster_of(
    path: Column | str = "source_file",
    suffixes: Sequence[tuple[str, str]] = config.CLUSTER_SUFFIXES,
    default: str = config.DEFAULT_CLUSTER,
) -> Column:
    """Cluster of a reading from the name of the file that delivered it.

    The suffix is compared as literal text (an underscore is not a wildcard).
    """
    path = F.col(path) if isinstance(path, str) else path
    expr = None
    for name, suffix in suffixes:
        cond = path.endswith(F.lit(suffix))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def window_micros_per_minute(pct: float) -> int:
    """Microseconds of early window per requested minute, as an exact integer."""
    per_minute = Fraction(str(pct)) * 600_000
    if per_minute.denominator != 1:
        raise ValueError(f"window percentage {pct} is finer than one microsecond per minute")
    return int(per_minute)


def micros_between(earlier: str, later: str) -> Column:
    """Whole microseconds from one zone-less timestamp to another; NULL if either is NULL.

    Subtraction compares the clock readings as they are. ``timestampdiff`` would
    first place them in the session's time zone, which shifts readings in the hour that a clock change skips.
    """
    gap = f"({later} - {earlier})"
    return F.expr(
        f"extract(DAY FROM {gap}) * 86400000000 + extract(HOUR FROM {gap}) * 3600000000"
        f" + extract(MINUTE FROM {gap}) * 60000000L + CAST(extract(SECOND FROM {gap}) * 1000000 AS BIGINT)"
    )


def epoch_micros(t: str = "time") -> Column:
    """Microseconds since 1970 of a zone-less timestamp."""
    return micros_between(EPOCH_NTZ, t)


def elapsed_micros(start: str = "start_time", t: str = "time") -> Column:
    """Microseconds from ``start`` to ``t``; negative before the start."""
    return micros_between(start, t)


def window_offset_micros(pct: float, timelimit: str = "timelimit") -> Column:
    """Length of the early window in microseconds for a limit in minutes."""
    return F.col(timelimit) * F.lit(window_micros_per_minute(pct))


def in_early_window(pct: float = config.WINDOW_PCT) -> Column:
    """True when a reading is no later than start + pct% of the time limit.

    There is no lower bound: readings before the start count. NULL time,
    start_time or timelimit give NULL, which drops the row in a filter.
    """
    return F.col("time") <= deadline(pct)


def deadline(pct: float = config.WINDOW_PCT, start: str = "start_time", timelimit: str = "timelimit") -> Column:
    """The early-window deadline as a timestamp without zone."""
    k = window_micros_per_minute(pct)
    return F.expr(f"timestampadd(MICROSECOND, {timelimit} * {k}, {start})")


def epoch_seconds(t: str = "time") -> Column:
    """Seconds since 1970 with microsecond fractions, for a zone-less timestamp."""
    return epoch_micros(t) / F.lit(1_000_000.0)


def seconds_between(earlier: str, later: str) -> Column:
    """``later - earlier`` in seconds, fractions kept; NULL if either is NULL."""
    return micros_between(earlier, later) / F.lit(1_000_000.0)


def calendar_days_between(earlier: Column, later: Column) -> Column:
    """Midnights crossed between two instants (23:59 to 00:01 two days on is 2)."""
    return F.datediff(F.to_date(later), F.to_date(earlier))


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values pass unchanged."""
    return F.nanvl(c, F.lit(None).cast("double"))


def state_class(
    state: Column,
    positive: Sequence[str] = config.POSITIVE_STATES,
    negative: Sequence[str] = config.NEGATIVE_STATES,
    dropped: Sequence[str] = config.DROPPED_STATES,
) -> Column:
    """How the labelling rule treats a scheduler state (exact, case-sensitive)."""
    return (
        F.when(state.isNull(), F.lit("missing"))
        .when(state.isin(*positive), F.lit("positive"))
        .when(state.isin(*negative), F.lit("negative"))
        .when(state.isin(*dropped), F.lit("dropped"))
        .otherwise(F.lit("unknown"))
    )


def label_of(
    state: Column,
    positive: Sequence[str] = config.POSITIVE_STATES,
    negative: Sequence[str] = config.NEGATIVE_STATES,
) -> Column:
    """1 for a failure state, 0 for a success state, NULL otherwise."""
    return (
        F.when(state.isin(*positive), F.lit(1))
        .when(state.isin(*negative), F.lit(0))
        .otherwise(F.lit(None))
        .cast("int")
    )


def row_id(cluster: str = "cluster", jid: str = "jid") -> Column:
    """Prediction id ``<cluster>_<jid>``."""
    return F.concat(F.col(cluster), F.lit("_"), F.col(jid))


def cluster_of_row_id(rid: Column | str = "row_id", clusters: Sequence[str] = config.CLUSTERS) -> Column:
    """Cluster whose name plus ``_`` starts a prediction id; NULL when none does."""
    rid = F.col(rid) if isinstance(rid, str) else rid
    expr = None
    # Longer names first so that no cluster name shadows another it prefixes.
    for name in sorted(clusters, key=len, reverse=True):
        cond = rid.startswith(F.lit(name + "_"))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def jid_of_row_id(rid: str = "row_id", cluster: str = "cluster") -> Column:
    """The job id part of a prediction id of a known cluster."""
    return F.expr(f"substr({rid}, length({cluster}) + 2)")


def standin_score(n_rows: str = "n_rows_in_window", ncores: str = "ncores") -> Column:
    """Deterministic score with many ties, used to exercise assembly and metrics.

    ((n_rows * 7 + ncores) mod 100) / 100 with a NULL core count read as 0.
    """
    return F.pmod(F.col(n_rows) * 7 + F.coalesce(F.col(ncores), F.lit(0)), F.lit(100)) / F.lit(100.0)


def file_hour(path: Column | str = "source_file") -> Column:
    """Hour of an hourly file, from ``<yyyy-mm-dd>T<hh>`` in its last path component."""
    path = F.col(path) if isinstance(path, str) else path
    stamp = F.regexp_extract(F.substring_index(path, "/", -1), r"^(\d{4}-\d{2}-\d{2}T\d{2})", 1)
    return F.to_timestamp_ntz(F.nullif(stamp, F.lit("")), F.lit("yyyy-MM-dd'T'HH"))
