"""The finished jobs that began most like a new one.

Past jobs are dealt into cells around centres of their scaled profiles. A new job
looks into the cells nearest to it, and into more of them while it lacks neighbours.
Distances are always exact; only a neighbour in a cell that wasn't opened can be missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failcast.operators import profiles
from failcast.session import ship_package
from failcast.sources import store

#: Past jobs that a cell holds on average, greatest number of cells in a cluster, and profiles that place each centre.
CELL_ROWS, MOST_CELLS, SAMPLE = 500, 4096, 40
#: Cells that a new job opens first, and past or new jobs of a cell that are compared in one task.
OPENED, TOGETHER = 8, 5_000
_PAIR = "cluster string, jid string, past_jid string, distance double, exitcode string, label int"


def scaled(past: DataFrame, new: DataFrame, inputs: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Both tables with ``x``: the inputs scaled by the cluster's past jobs; 0 where unknown or constant there."""
    summary = past.groupBy("cluster").agg(
        *(F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("std"), (F.min(c) < F.max(c)).alias("varies")).alias(f"_{c}") for c in inputs)
    )

    def x_of(c: str) -> Column:
        s = F.col(f"_{c}")
        return F.coalesce(F.when(s["varies"], (F.col(c) - s["mean"]) / s["std"]), F.lit(0.0))

    x = F.array(*map(x_of, inputs)).alias("x")
    place = lambda df, *keep: df.join(F.broadcast(summary), "cluster").select("cluster", "jid", *keep, x)  # a row per cluster
    return place(past, "end_time", "exitcode", "label"), place(new, "start_time")


def _centres(past: DataFrame) -> dict[str, np.ndarray]:
    """Centres of each cluster's cells, placed on at most ``SAMPLE * MOST_CELLS`` of its past jobs."""
    centres = {}
    for cluster, n in past.groupBy("cluster").count().collect():  # a row per cluster
        cells = min(max(1, n // CELL_ROWS), MOST_CELLS)
        own = past.where(F.col("cluster") == cluster)
        if cells == 1:
            centres[cluster] = np.zeros((1, len(own.first()["x"])))
            continue
        share = min(1.0, SAMPLE * cells / n)
        sample = own.where(F.pmod(F.xxhash64("jid"), F.lit(1_000_000)) < int(share * 1_000_000)).select(array_to_vector("x").alias("features"))
        centres[cluster] = np.array(KMeans(k=cells, maxIter=8, initMode="random", seed=1).fit(sample.cache()).clusterCenters())
        sample.unpersist()
    return centres


def _in_cells(jobs: DataFrame, centres: dict[str, np.ndarray], first: int, last: int) -> DataFrame:
    """A row for each job and each of its nearest cells from place ``first`` to ``last - 1``, as ``cell``."""
    shared = jobs.sparkSession.sparkContext.broadcast(centres)  # at most MOST_CELLS centres per cluster

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for cluster, rows in batch.groupby("cluster"):
                c = shared.value[cluster]
                for at in range(0, len(rows), 1000):
                    part = rows.iloc[at : at + 1000]
                    x = np.stack(part["x"].to_numpy())
                    near = np.argsort((c**2).sum(axis=1) - 2 * x @ c.T, axis=1, kind="stable")[:, first:last]
                    yield part.assign(cell=list(near.astype(np.int32))).explode("cell").astype({"cell": "int32"})

    return jobs.mapInPandas(place, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in jobs.schema) + ", cell int")


def _nearest(new: pd.DataFrame, past: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``past`` that ended before each of ``new`` started; ties by job id."""
    found = []
    if len(new) and len(past):
        past = past.sort_values("jid", ignore_index=True)
        px, ended = np.stack(past["x"].to_numpy()).T.copy(), past["end_time"].to_numpy()
        for at in range(0, len(new), 100):
            part = new.iloc[at : at + 100]
            apart = np.zeros((len(part), len(past)))
            # Differences, not products: equal profiles are exactly equally far, so ties stay ties.
            for mine, theirs in zip(np.stack(part["x"].to_numpy()).T, px):
                apart += (mine[:, None] - theirs) ** 2
            apart[~(ended < part["start_time"].to_numpy()[:, None])] = np.inf
            limit = np.partition(apart, min(k, len(past)) - 1, axis=1)[:, min(k, len(past)) - 1]
            for row, (d, most) in enumerate(zip(apart, limit)):
                near = np.flatnonzero((d <= most) & np.isfinite(d))
                near = near[np.argsort(d[near], kind="stable")][:k]
                found.append(pd.DataFrame({
                    "cluster": part["cluster"].iloc[row], "jid": part["jid"].iloc[row], "past_jid": past["jid"].to_numpy()[near],
                    "distance": np.sqrt(d[near]), "exitcode": past["exitcode"].to_numpy()[near], "label": past["label"].to_numpy()[near],
                }))
    return pd.concat(found) if found else pd.DataFrame(columns=["cluster", "jid", "past_jid", "distance", "exitcode", "label"])


def _compare(new: DataFrame, past: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest past jobs of each new one within each cell; both sides of a full cell are split over tasks."""
    key = ["cluster", "cell"]
    parts = lambda df, name: df.groupBy(*key).agg(F.ceil(F.count("*") / TOGETHER).cast("int").alias(name))
    split = F.broadcast(parts(new, "new_parts").join(parts(past, "past_parts"), key))  # a row per cell
    own = lambda n: F.pmod(F.xxhash64("jid"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    here = new.join(split, key).withColumn("a", own("new_parts")).withColumn("b", every("past_parts")).drop("new_parts", "past_parts")
    there = past.join(split, key).withColumn("b", own("past_parts")).withColumn("a", every("new_parts")).drop("new_parts", "past_parts")
    by = [*key, "a", "b"]
    return here.groupBy(*by).cogroup(there.groupBy(*by)).applyInPandas(lambda n, p: _nearest(n, p, k), _PAIR)


def similar_past_jobs(spark: SparkSession, past: DataFrame, new: DataFrame, k: int = 10, inputs: Sequence[str] | None = None, opened: int = OPENED) -> DataFrame:
    """The ``k`` nearest past jobs of each new job among those of its cluster that ended before it started.

    ``past`` and ``new`` are profiles, ``past`` with each job's ``end_time``. A
    job with fewer than ``k`` neighbours in the cells it opened opens twice as
    many more, until it has ``k`` or all are open.
    """
    ship_package(spark)

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = store.fresh_dir(spark, name)
        store.publish(spark, df, path)
        return spark.read.schema(df.schema).parquet(path)

    past, new = scaled(past, new, inputs or profiles.numeric_features())
    past = stored(past.where("end_time is not null"), "past-jobs")
    new = stored(new.where("start_time is not null"), "new-jobs")
    centres = _centres(past)
    new = new.where(F.col("cluster").isin(list(centres)))
    dealt = stored(_in_cells(past, centres, 0, 1), "past-jobs-in-cells")
    most, first, last = max(map(len, centres.values()), default=0), 0, opened
    found: list[DataFrame] = []
    while first < most:
        found.append(stored(_compare(_in_cells(new, centres, first, last), dealt, k), "similar-jobs"))
        enough = reduce(DataFrame.unionByName, found).groupBy("cluster", "jid").count().where(F.col("count") >= k)
        new = new.join(enough, ["cluster", "jid"], "left_anti")
        if last >= most or new.isEmpty():
            break
        first, last = last, min(most, last + 2 * (last - first))
    pairs = reduce(DataFrame.unionByName, found, spark.createDataFrame([], _PAIR))
    rank = F.row_number().over(Window.partitionBy("cluster", "jid").orderBy("distance", "past_jid"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.concat_ws("_", "cluster", "jid").alias("row_id"), "rank", "past_jid", "distance", "exitcode", "label"
    )
