"""Load that other jobs put on a job's nodes while its early window is open."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failcast import config
from failcast.functions.columns import deadline, epoch_micros, nan_to_null

KEY = ["dataset", "cluster", "jid"]
#: Length of the pieces by which windows and readings of a node meet.
_HOUR = 3_600_000_000


def node_neighbour_load(labelled: DataFrame, scoring: DataFrame, pct: float = config.WINDOW_PCT) -> DataFrame:
    """One row per job with a deadline and a node: its nodes and what other jobs did on them until the deadline.

    Windows are cut into hours, and a window's hour meets only that hour's
    readings of the node, so a busy node is shared between tasks.
    """
    columns = ["cluster", "jid", "time", "start_time", "timelimit", "host", "value_cpuuser", "value_memused"]
    readings = labelled.select(F.lit("labelled").alias("dataset"), *columns).unionByName(scoring.select(F.lit("scoring").alias("dataset"), *columns))
    jobs = readings.groupBy(*KEY).agg(F.min("start_time").alias("start_time"), F.min("timelimit").alias("timelimit"))
    jobs = jobs.select(*KEY, "start_time", deadline(pct).alias("deadline")).where("deadline is not null")
    # A node counts if its first reading for the job lies in the window.
    nodes = readings.where("host is not null").groupBy(*KEY, "host").agg(F.min("time").alias("first")).join(jobs, KEY).where("first <= deadline")
    hour = lambda c: F.floor(epoch_micros(c) / F.lit(_HOUR))
    # A deadline before the start leaves no window, so no neighbours.
    hours = F.when(F.col("deadline") >= F.col("start_time"), F.sequence(hour("start_time"), hour("deadline")))
    windows = nodes.select("dataset", "cluster", F.col("jid").alias("own"), "host", "start_time", "deadline", F.explode(hours).alias("hour"))
    others = readings.where("host is not null").select("cluster", "host", "jid", "time", "value_cpuuser", "value_memused", hour("time").alias("hour"))
    met = windows.join(others, ["cluster", "host", "hour"]).where("jid <> own and time between start_time and deadline")
    sums = [f(c).alias(f"{n}_{c}") for c in ("value_cpuuser", "value_memused") for n, f in (("s", F.sum), ("n", F.count))]
    # Readings are summed per neighbour and node first: few rows are left for the counts of distinct ones.
    pairs = met.groupBy("dataset", "cluster", F.col("own").alias("jid"), "host", F.col("jid").alias("other")).agg(*sums)
    mean = lambda c: nan_to_null(F.try_divide(F.sum(f"s_{c}"), F.sum(f"n_{c}")))
    load = pairs.groupBy(*KEY).agg(
        F.size(F.collect_set("host")).cast("long").alias("n_shared_nodes"), F.size(F.collect_set("other")).cast("long").alias("n_neighbours"),
        mean("value_cpuuser").alias("neighbour_cpu_mean"), mean("value_memused").alias("neighbour_memused_mean"),
    )
    counted = nodes.groupBy(*KEY).agg(F.count("*").alias("n_nodes"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return counted.join(load, KEY, "left").select(
        *KEY, "n_nodes", zero("n_shared_nodes"), zero("n_neighbours"), "neighbour_cpu_mean", "neighbour_memused_mean"
    )
