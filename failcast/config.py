"""Default settings of the failure forecast.

Every function of the library takes these as arguments; the values here are
only the defaults. They describe the monitoring export of three compute
clusters and the labelling policy of the forecast.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Cluster of a reading, from the end of its hourly file name. A file whose
# name ends in none of the suffixes belongs to the default cluster.
CLUSTER_SUFFIXES: tuple[tuple[str, str], ...] = (
    ("S", "_S.parquet"),
    ("C", "_C.parquet"),
)
DEFAULT_CLUSTER = "Anvil"
CLUSTERS: tuple[str, ...] = ("S", "C", "Anvil")

# Scheduler end states: failures, the success state, and states removed
# before a job is profiled. Any other state drops the job after grouping.
POSITIVE_STATES: tuple[str, ...] = ("FAILED", "TIMEOUT", "NODE_FAIL")
NEGATIVE_STATES: tuple[str, ...] = ("COMPLETED",)
DROPPED_STATES: tuple[str, ...] = ("CANCELLED",)

# Outcome columns that must never become features; the first is the label source.
LABEL_SOURCE = "exitcode"
BANNED_COLUMNS: tuple[str, ...] = ("exitcode", "end_time")

# Share of the requested wall time (percent) that counts as "early".
WINDOW_PCT = 10.0
SWEEP_PCTS: tuple[float, ...] = (5.0, 10.0, 15.0, 20.0)

# Telemetry signals and the per-job summaries taken of each, signal-major.
SIGNALS: tuple[str, ...] = (
    "value_cpuuser",
    "value_gpu",
    "value_memused",
    "value_memused_minus_diskcache",
    "value_nfs",
    "value_block",
)
AGGREGATES: tuple[str, ...] = ("mean", "max", "min", "std", "last", "slope")

# Default training and validation ranges of job start dates, inclusive.
SPLIT_RANGES: tuple[tuple[str, str, str, str, str], ...] = (
    ("S", "2013-02-01", "2016-12-31", "2017-01-01", "2017-03-31"),
    ("C", "2015-05-01", "2016-12-31", "2017-01-01", "2017-03-31"),
    ("Anvil", "2022-07-01", "2023-02-28", "2023-03-01", "2023-03-31"),
)
MIN_TRUSTED_VAL_ROWS = 500
HOLDOUT_DAYS = 60

# A job id whose starts lie more than this many calendar days apart is reused.
REUSE_SPAN_DAYS = 2

# Correlation study: minimum rows and distinct values, report length, and the
# features suspected of proxying the outcome.
MIN_CORR_ROWS = 30
MIN_CORR_DISTINCT = 2
TOP_N = 15
WATCH_LIST: tuple[str, ...] = ("n_rows_in_window", "wait_time_sec", "n_hosts_in_window")

# Profile columns that are keys or outcomes, not model inputs.
NON_FEATURES: tuple[str, ...] = ("cluster", "jid", "exitcode", "start_time", "submit_time", "label")
CATEGORICAL: tuple[str, ...] = ("account", "queue")

# Boosted trees: number of trees, depth, learning rate.
GBT_TREES = 300
GBT_DEPTH = 6
GBT_STEP = 0.05


@dataclass(frozen=True)
class ForecastSettings:
    """What a forecast run takes as early readings, failures and validation data, with the defaults above."""

    positive_states: tuple[str, ...] = POSITIVE_STATES
    negative_states: tuple[str, ...] = NEGATIVE_STATES
    dropped_states: tuple[str, ...] = DROPPED_STATES
    window_pct: float = WINDOW_PCT
    signals: tuple[str, ...] = SIGNALS
    aggregates: tuple[str, ...] = AGGREGATES
    min_trusted_val_rows: int = MIN_TRUSTED_VAL_ROWS
    holdout_days: int = HOLDOUT_DAYS
    unused_inputs: tuple[str, ...] = ()  # profile columns that the models don't see

    def __post_init__(self) -> None:
        for name, known in (("signals", SIGNALS), ("aggregates", AGGREGATES)):
            if unknown := set(getattr(self, name)) - set(known):
                raise ValueError(f"unknown {name}: {sorted(unknown)}")


# Settings worth comparing: each name with what it changes.
SETTING_VARIANTS: dict[str, dict[str, object]] = {
    "default": {},
    "cancelled_negative": {"dropped_states": (), "negative_states": (*NEGATIVE_STATES, "CANCELLED")},
    "no_suspects": {"unused_inputs": ("n_rows_in_window", "wait_time_sec")},
    "lean": {"window_pct": 15.0, "signals": ("value_cpuuser", "value_memused"), "aggregates": ("mean", "max", "last"), "holdout_days": 30},
}

# Backtest: number of past periods and their length in days.
BACKTEST_FOLDS = 3
BACKTEST_DAYS = 60


def default_split_rows() -> list[tuple[str, _dt.date, _dt.date, _dt.date, _dt.date]]:
    """The default split ranges as typed rows."""
    d = _dt.date.fromisoformat
    return [(c, d(a), d(b), d(e), d(f)) for c, a, b, e, f in SPLIT_RANGES]
