"""Scoring profiles emitted once, when each job's early window has closed in event time.

Readings stream in from hourly files. The event-time watermark follows the
reading times (minus an allowed lateness for rows delivered in a later
hourly file). Each job keeps a small, fixed-size row of mergeable
statistics (counts, means, co-moments, extremes, last value, host set);
when the watermark passes the job's deadline the profile is emitted and
the row dropped, so state holds only jobs whose window is still open. A job
id that is used again with another start or time limit is another job. Jobs are
dealt into groups that share a state, so that one call updates many of them at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from failcast import config
from failcast.functions.columns import deadline, epoch_micros, epoch_seconds, row_id, window_micros_per_minute
from failcast.operators import models, profiles
from failcast.session import ship_package
from failcast.sources.telemetry import UNLABELLED_SCHEMA
from failcast.streaming import upsert
from failcast.streaming.profiles_stream import reading_stream

# Per signal: n, mean, m2, min, max, last time, last value, mean of x, Cxx, Cxy, first and last time.
_NONE_YET = np.array([0.0, 0.0, 0.0, math.inf, -math.inf, -math.inf, math.nan, 0.0, 0.0, 0.0, math.inf, -math.inf])
_JOB = ["cluster", "jid", "start_us", "timelimit"]
_NUMBERS, _TEXTS = ["submit_us", "nhosts", "ncores"], ["account", "queue"]

#: Groups of jobs that share a state. A table's checkpoint relies on this number.
GROUPS = 128
#: The open jobs of a group and their (job, host) pairs as Arrow tables, and the statistics, jobs by signals, as doubles.
STATE_SCHEMA = "jobs binary, hosts binary, stats binary"


def _output_schema() -> T.StructType:
    fields = [
        T.StructField("cluster", T.StringType()),
        T.StructField("jid", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("submit_time", T.TimestampNTZType()),
        T.StructField("timelimit_min", T.LongType()),
        T.StructField("nhosts", T.LongType()),
        T.StructField("ncores", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("queue", T.StringType()),
        T.StructField("n_rows_in_window", T.LongType()),
        T.StructField("n_hosts_in_window", T.LongType()),
    ]
    fields += [T.StructField(c, T.DoubleType()) for c in profiles.signal_feature_names()]
    fields.append(T.StructField("wait_time_sec", T.DoubleType()))
    return T.StructType(fields)


@dataclass
class _OpenJobs:
    """The jobs of one group whose window is open: a row each in ``jobs`` and ``stats``, which ``hosts`` refers to by number."""

    jobs: pd.DataFrame
    hosts: pd.DataFrame
    stats: np.ndarray

    def pack(self) -> tuple[bytes, bytes, bytes]:
        tables = [pa.Table.from_pandas(t, preserve_index=False) for t in (self.jobs, self.hosts)]
        packed = []
        for table in tables:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as writer:
                writer.write_table(table)
            packed.append(sink.getvalue().to_pybytes())
        return packed[0], packed[1], self.stats.tobytes()

    @staticmethod
    def unpack(state: tuple) -> "_OpenJobs":
        jobs, hosts = (pa.ipc.open_stream(bytes(b)).read_pandas() for b in state[:2])
        return _OpenJobs(jobs, hosts, np.frombuffer(bytes(state[2])).reshape(len(jobs), len(config.SIGNALS), len(_NONE_YET)))

    def where(self, chosen: np.ndarray) -> "_OpenJobs":
        number = np.cumsum(chosen) - 1
        hosts = self.hosts[chosen[self.hosts["job"].to_numpy()]]
        return _OpenJobs(self.jobs[chosen], hosts.assign(job=number[hosts["job"].to_numpy()]), self.stats[chosen])


def _statistics(job: np.ndarray, n_jobs: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The statistics of one signal for each job, from its values ``y`` at the times ``x``."""
    out = np.tile(_NONE_YET, (n_jobs, 1))
    if not len(job):
        return out
    order = np.lexsort((y, x, job))  # latest time last, then greatest value (NaN highest)
    job, x, y = job[order], x[order], y[order]
    first = np.flatnonzero(np.r_[True, job[1:] != job[:-1]])
    last = np.r_[first[1:], len(job)] - 1
    n = last - first + 1
    total = lambda v: np.add.reduceat(v, first)
    mean, mean_x = total(y) / n, total(x) / n
    dy, dx = y - np.repeat(mean, n), x - np.repeat(mean_x, n)
    least = np.fmin.reduceat(y, first)
    columns = (
        n, mean, total(dy * dy), np.where(np.isnan(least), math.inf, least), np.maximum.reduceat(y, first), x[last], y[last],
        mean_x, total(dx * dx), total(dx * dy), x[first], x[last],
    )
    out[job[first]] = np.stack(columns, axis=1)
    return out


def _merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The statistics of two sets of readings taken together (Chan et al.), for any number of jobs and signals."""
    na, ma, m2a, mna, mxa, lta, lva, xa, cxxa, cxya, t0a, t1a = np.moveaxis(a, -1, 0)
    nb, mb, m2b, mnb, mxb, ltb, lvb, xb, cxxb, cxyb, t0b, t1b = np.moveaxis(b, -1, 0)
    n = np.maximum(na + nb, 1)
    dy, dx, w = mb - ma, xb - xa, na * nb / n
    later = (ltb > lta) | ((ltb == lta) & (np.isnan(lvb) | (lvb > lva)))
    both = (
        na + nb, ma + dy * nb / n, m2a + m2b + dy * dy * w, np.minimum(mna, mnb), np.maximum(mxa, mxb), np.maximum(lta, ltb), np.where(later, lvb, lva),
        xa + dx * nb / n, cxxa + cxxb + dx * dx * w, cxya + cxyb + dx * dy * w, np.minimum(t0a, t0b), np.maximum(t1a, t1b),
    )
    return np.where((na == 0)[..., None], b, np.where((nb == 0)[..., None], a, np.stack(both, axis=-1)))


def _with_readings(known: _OpenJobs | None, readings: pd.DataFrame, watermark_ms: int) -> _OpenJobs:
    """The open jobs after some more readings. Each job's attributes are the smallest that it was seen with."""
    n_known = len(known.jobs) if known else 0
    # Readings within the allowed lateness may follow their job's deadline; the job then closes as soon as the watermark moves.
    new = readings[[*_JOB, *_NUMBERS, *_TEXTS]].assign(n_rows=1, close_ms=np.maximum(readings["deadline_ms"], watermark_ms + 1))
    rows = pd.concat([known.jobs, new], ignore_index=True) if known else new.reset_index(drop=True)
    grouped = rows.groupby(_JOB, sort=False)
    job = grouped.ngroup().to_numpy()
    jobs = grouped.agg({c: "min" for c in _NUMBERS} | {"n_rows": "sum", "close_ms": "max"}).reset_index()
    for c in _TEXTS:
        seen = pd.DataFrame({"job": job, "value": rows[c].astype(object)}).dropna().drop_duplicates().sort_values("value").drop_duplicates("job")
        jobs[c] = seen.set_index("job")["value"].reindex(range(len(jobs))).astype(object)
    hosts = pd.DataFrame({"job": job[n_known:], "host": readings["host"].to_numpy(dtype=object)}).dropna()
    stats = np.tile(_NONE_YET, (len(jobs), len(config.SIGNALS), 1))
    if known:
        hosts = pd.concat([known.hosts.assign(job=job[known.hosts["job"].to_numpy()]), hosts])
        stats[job[:n_known]] = known.stats
    x = readings["_x"].to_numpy(dtype="float64")
    with np.errstate(invalid="ignore", over="ignore"):
        added = []
        for s in config.SIGNALS:
            # NULL and NaN both arrive as NaN in pandas; the flag computed in
            # Spark tells them apart, so NaN readings keep their NaN semantics.
            present = ~readings[f"_null_{s}"].to_numpy(dtype=bool)
            added.append(_statistics(job[n_known:][present], len(jobs), x[present], readings[s].to_numpy(dtype="float64", na_value=np.nan)[present]))
        return _OpenJobs(jobs, hosts.drop_duplicates(), _merge(stats, np.stack(added, axis=1)))


def _profiles(closed: _OpenJobs) -> pd.DataFrame:
    jobs = closed.jobs.reset_index(drop=True)
    whole = lambda c: jobs[c].astype("Int64")
    time = lambda c: pd.to_datetime(whole(c), unit="us")
    out = {
        "cluster": jobs["cluster"], "jid": jobs["jid"], "start_time": time("start_us"), "submit_time": time("submit_us"),
        "timelimit_min": whole("timelimit"), "nhosts": whole("nhosts"), "ncores": whole("ncores"), "account": jobs["account"], "queue": jobs["queue"],
        "n_rows_in_window": jobs["n_rows"], "n_hosts_in_window": np.bincount(closed.hosts["job"], minlength=len(jobs)),
    }
    with np.errstate(invalid="ignore", divide="ignore"):
        for k, s in enumerate(config.SIGNALS):
            n, mean, m2, least, most, _, last, _, cxx, cxy, t0, t1 = closed.stats[:, k].T
            values = {
                "mean": np.where(n > 0, mean, np.nan), "max": most, "min": least, "std": np.where(n > 1, np.sqrt(m2 / (n - 1)), np.nan), "last": last,
                "slope": np.where((n > 1) & (t1 > t0) & (cxx > 0), cxy / cxx, np.nan),
            }
            out |= {f"{s}_{a}": np.where(np.isfinite(v), v, np.nan) for a, v in values.items()}
    out["wait_time_sec"] = (jobs["start_us"] - jobs["submit_us"]) / 1e6
    return pd.DataFrame(out)[[f.name for f in _output_schema()]]


def _update(_, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a group's new readings to its open jobs, and close those whose deadline the watermark has passed."""
    watermark_ms = state.getCurrentWatermarkMs()
    known = _OpenJobs.unpack(state.get) if state.exists else None
    if not state.hasTimedOut:
        for readings in batches:
            if len(readings):
                known = _with_readings(known, readings, watermark_ms)
    if known is None:
        return
    closed = (known.jobs["close_ms"] < watermark_ms).to_numpy()
    if closed.all():
        state.remove()
    else:
        still_open = known.where(~closed)
        state.update(still_open.pack())
        state.setTimeoutTimestamp(int(still_open.jobs["close_ms"].min()))
    if closed.any():
        yield _profiles(known.where(closed))


def deadline_closed_stream(readings: DataFrame, pct: float = config.WINDOW_PCT, lateness: str = "3 hours") -> DataFrame:
    """Streaming scoring profiles, each emitted once after its deadline passes the watermark."""
    ship_package(readings.sparkSession)
    k = window_micros_per_minute(pct)
    windowed = profiles.early_window_readings(readings, pct).select(
        "cluster", "jid", "host", "timelimit", "nhosts", "ncores", "account", "queue", *config.SIGNALS,
        *[F.col(s).isNull().alias(f"_null_{s}") for s in config.SIGNALS],
        F.col("time").cast("timestamp").alias("_event"),
        epoch_seconds("time").alias("_x"),
        epoch_micros("start_time").alias("start_us"),
        epoch_micros("submit_time").alias("submit_us"),
        F.floor((epoch_micros("start_time") + F.col("timelimit") * k) / 1000).cast("long").alias("deadline_ms"),
        F.pmod(F.xxhash64("cluster", "jid"), F.lit(GROUPS)).alias("_group"),
    )
    return (
        windowed.withWatermark("_event", lateness)
        .groupBy("_group")
        .applyInPandasWithState(_update, _output_schema(), STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    )


def start_deadline_closed_profiles(
    spark: SparkSession,
    source_dir: str,
    table: str,
    pct: float = config.WINDOW_PCT,
    files_per_batch: int = 1,
    lateness: str = "3 hours",
) -> StreamingQuery:
    """Start (or resume) emitting closed-window profiles into a Parquet table."""
    readings = reading_stream(spark, source_dir, UNLABELLED_SCHEMA, files_per_batch)
    out = deadline_closed_stream(readings, pct, lateness)
    return (
        out.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{table}/rows")
        .option("checkpointLocation", f"{table}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def start_live_predictions(
    spark: SparkSession,
    source_dir: str,
    table: str,
    fitted: dict[str, models.ClusterModel],
    pct: float = config.WINDOW_PCT,
    files_per_batch: int = 1,
    lateness: str = "3 hours",
) -> StreamingQuery:
    """Start (or resume) scoring every job once, when its early window has closed.

    Each batch publishes its own folder in ``table`` at most once, so a stop neither
    loses nor repeats a prediction.
    """
    closed = deadline_closed_stream(reading_stream(spark, source_dir, UNLABELLED_SCHEMA, files_per_batch), pct, lateness)

    def write(batch: DataFrame, batch_id: int) -> None:
        scored = models.score_all(batch, fitted).select(
            row_id().alias("row_id"), "cluster", "jid", "start_time", "timelimit_min",
            deadline(pct, timelimit="timelimit_min").alias("deadline"), F.col("probability").alias("failure_probability"),
        )
        upsert.write_once(scored, table, "rows", batch_id)

    query = closed.writeStream.outputMode("append").option("checkpointLocation", f"{table}/_checkpoint").foreachBatch(write)
    return query.trigger(availableNow=True).start()


__all__ = ["deadline_closed_stream", "start_deadline_closed_profiles", "start_live_predictions"]
