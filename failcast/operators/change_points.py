"""When a job's behaviour shifts: each signal cut into stretches of steady level."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failcast import config
from failcast.session import ship_package

#: Costs this close, as a share of the series' whole cost, count as equal.
_SAME = 1e-10


def _cuts(last_cut: list[int], end: int) -> list[int]:
    """Starts of the segments of the best division that ends at ``end``, in order."""
    starts = []
    while end > 0:
        end = last_cut[end]
        starts.append(end)
    return starts[::-1]


def segment_starts(x: np.ndarray, weight: float = 3.0) -> list[int]:
    """Where the segments of the cheapest division of ``x`` start.

    The cost is the squared distance from the segments' means plus, for each
    segment, ``weight * ln(n)`` times the noise, estimated from successive
    differences. Of equally cheap divisions the one with fewer segments wins,
    then the one with earlier cuts. A start that can't become best any more is dropped.
    """
    n = len(x)
    noise = float(np.sum(np.diff(x) ** 2)) / (2 * (n - 1)) if n > 1 else 0.0
    # A mean of equal numbers can be off by its last digit; that is no noise.
    if not noise > (1e-12 * np.abs(x).max()) ** 2 or not np.isfinite(noise):
        return [0]
    penalty = weight * np.log(n) * noise
    centred = x - x.mean()
    sums, squares = np.r_[0.0, np.cumsum(centred)], np.r_[0.0, np.cumsum(centred**2)]
    same = _SAME * (squares[-1] + penalty)

    best, parts, last_cut = np.zeros(n + 1), np.zeros(n + 1, np.int64), [0] * (n + 1)
    starts = np.zeros(1, np.int64)
    for end in range(1, n + 1):
        apart = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        costs = best[starts] + apart
        lowest = costs.min()
        tied = starts[costs <= lowest + same]
        if len(tied) > 1:
            tied = tied[parts[tied] == parts[tied].min()]
        cut = int(tied[0]) if len(tied) == 1 else min((int(s) for s in tied), key=lambda s: [*_cuts(last_cut, s), s])
        best[end], parts[end], last_cut[end] = lowest + penalty, parts[cut] + 1, cut
        starts = np.append(starts[costs <= best[end] + same], end)
    return _cuts(last_cut, n)


def _segments(series: pd.Series) -> pd.Series:
    def divide(x: np.ndarray) -> list[dict]:
        x = np.asarray(x, float)
        starts = segment_starts(x)
        return [{"first": a, "last": b - 1, "level": float(x[a:b].mean())} for a, b in zip(starts, [*starts[1:], len(x)])]

    return series.map(divide)


def signal_change_points(readings: DataFrame, signals: Sequence[str] = config.SIGNALS) -> DataFrame:
    """The stretches of steady level of every job's signals, in time order.

    Readings are first averaged over the hosts at each time, so a job's series
    is as long as its run has sampling ticks, however many nodes it has.
    Signals without a usable value have no row.
    """
    ship_package(readings.sparkSession)
    segments = F.pandas_udf(_segments, "array<struct<first:int,last:int,level:double>>")
    usable = [F.avg(F.when(~F.isnan(s), F.col(s))).alias(s) for s in signals]
    ticks = readings.where("time is not null").groupBy("cluster", "jid", "time").agg(*usable)
    jobs = ticks.groupBy("cluster", "jid").agg(F.array_sort(F.collect_list(F.struct("time", *signals))).alias("ticks"))

    def points(signal: str):
        known = F.filter("ticks", lambda t: t[signal].isNotNull())
        return F.struct(F.lit(signal).alias("signal"), known["time"].alias("times"), known[signal].alias("x"))

    series = jobs.select("cluster", "jid", F.explode(F.array(*map(points, signals))).alias("s")).select("cluster", "jid", "s.*").where(F.size("x") > 0)
    divided = series.select("cluster", "jid", "signal", "times", F.posexplode(segments("x")).alias("place", "part"))
    return divided.select(
        "cluster", "jid", "signal", (F.col("place") + 1).alias("segment"),
        F.get("times", F.col("part.first")).alias("from_time"), F.get("times", F.col("part.last")).alias("to_time"),
        (F.col("part.last") - F.col("part.first") + 1).cast("long").alias("n_times"), F.col("part.level").alias("level"),
    )
