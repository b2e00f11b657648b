"""Running totals over several blocks, failure histories, merged runs and compact trees, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from failcast.operators import predictions
from failcast.operators.running import BLOCK, sorted_blocks, with_earlier
from failcast.plans import jobs
from failcast.sources.telemetry import TELEMETRY_SCHEMA

DAY = dt.datetime(2017, 1, 5)


@pytest.fixture
def many_blocks(spark):
    """Keep every range block, however small, so that keys spread over several."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def reading(**values):
    return tuple({"time": DAY, "source_file": "2017-01/2017-01-05T00_S.parquet", **values}.get(f) for f in TELEMETRY_SCHEMA.fieldNames())


def readings(spark, rows, schema=TELEMETRY_SCHEMA):
    df = spark.createDataFrame(rows, TELEMETRY_SCHEMA).select(*schema.fieldNames())
    return df.withColumn("cluster", F.lit("S"))


def test_running_totals_of_a_hot_key(spark, many_blocks):
    rng = random.Random(5)
    rows = [("hot" if i % 10 else "rare", i, rng.randint(0, 99)) for i in range(400)]
    blocks = sorted_blocks(spark, spark.createDataFrame(rows, "k string, i int, v int"), ["k"], ["i"], "test-running")
    assert blocks.where("k = 'hot'").select(BLOCK).distinct().count() > 2
    out = with_earlier(blocks, ["k"], ["i"], {"total": ("sum", F.col("v")), "top": ("max", F.col("v"))}).collect()
    assert len(out) == len(rows)
    for r in out:
        earlier = [v for k, i, v in rows if k == r.k and i < r.i]
        assert (r.total, r.top) == (sum(earlier), max(earlier, default=None))


def test_first_run_wins(spark):
    required = spark.createDataFrame([("S_1", 0.0), ("S_1", 0.0), ("S_2", 0.0), ("X_9", 0.0)], "row_id string, failure_probability double")
    rates = spark.createDataFrame([("S", 0.25)], "cluster string, base_rate double")
    runs = [("S_1", "b", 0.9), ("S_1", "a", 0.1), ("S_7", "a", 0.5)]
    merged = predictions.merge_runs(required, spark.createDataFrame(runs, "row_id string, run string, failure_probability double"), rates)
    assert sorted(map(tuple, merged.collect())) == [("S_1", 0.1, 2), ("S_2", 0.25, 0)]


def test_compact_tree_keeps_each_reading_once(spark, tmp_path):
    rows = [reading(jid="1", host="n1", value_gpu=float("nan")), reading(jid="1", host="n2"), reading(jid=None)]
    delivered = spark.createDataFrame(rows, TELEMETRY_SCHEMA).drop("source_file")
    for folder in ("2017-01", "2017-01/again/deeper"):
        delivered.coalesce(1).write.parquet(f"{tmp_path}/{folder}/files")
    out = jobs.compact_readings(spark, str(tmp_path)).collect()
    assert sorted(r.n_copies for r in out) == [2, 2, 2]
    assert all(r.source_file.startswith("2017-01/again/") for r in out)


def test_compact_tree_shuffles_its_readings_once(spark, many_blocks, tmp_path, monkeypatch):
    rows = [reading(jid=str(i), host="n1", time=None if i % 10 == 0 else DAY + dt.timedelta(days=i % 60)) for i in range(300)]
    delivered = spark.createDataFrame(rows, TELEMETRY_SCHEMA).drop("source_file")
    for folder in ("2017-01", "2017-02"):
        delivered.coalesce(1).write.parquet(f"{tmp_path}/{folder}/files")
    plans, publish = [], jobs.store.publish

    def noting(spark, df, path, partition_by=()):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        publish(spark, df, path, partition_by)

    monkeypatch.setattr(jobs.store, "publish", noting)
    out = jobs.compact_readings(spark, str(tmp_path), rows_per_file=50)
    assert sorted((r.jid, r.n_copies) for r in out.collect()) == sorted((str(i), 2) for i in range(300))
    # Bringing copies together takes no second shuffle by all their columns.
    assert not [line for line in plans[0].splitlines() if "Exchange" in line and "host#" in line]
    assert len(out.inputFiles()) > out.select("cluster", F.trunc("time", "month")).distinct().count()
