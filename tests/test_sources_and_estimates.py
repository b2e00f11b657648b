"""File-tree scans, estimates against their exact counterparts, and upsert deletions."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from failcast.functions.columns import standin_score
from failcast.operators import metrics, profiles
from failcast.plans import jobs, tables
from failcast.sources import store
from failcast.sources.telemetry import TELEMETRY_SCHEMA, scan_parquet_tree, with_cluster


def test_scan_tree_relative_paths_and_clusters(spark):
    """Files at several depths, a look-alike suffix and a non-Parquet file (all made up)."""
    root = tempfile.mkdtemp(prefix="tree-")
    base = dt.datetime(2016, 3, 1, 10, 0)
    schema = "time timestamp_ntz, start_time timestamp_ntz, timelimit bigint, jid string, exitcode string, value_cpuuser double"
    layout = {
        "2016-03/2016-03-01T10_S.parquet": "1",
        "2016-03/redo/2016-03-01T11_S.parquet": "1",
        "2016-03/2016-03-01T10_C.parquet": "1",
        "2016-03/2016-03-01T10.parquet": "1",
        "2016-03/2016-03-01T10aXS.parquet": "2",
    }
    for rel, jid in layout.items():
        df = spark.createDataFrame([(base, base, 100, jid, "COMPLETED", 1.0)], schema)
        df.coalesce(1).write.parquet(f"{root}/staging/{rel}")
        part = [p for p in os.listdir(f"{root}/staging/{rel}") if p.endswith(".parquet")][0]
        target = f"{root}/tree/{rel}"
        os.makedirs(target.rsplit("/", 1)[0], exist_ok=True)
        shutil.copy(f"{root}/staging/{rel}/{part}", target)
    with open(f"{root}/tree/2016-03/notes.txt", "w") as fh:
        fh.write("not telemetry")
    readings = with_cluster(scan_parquet_tree(spark, f"{root}/tree", TELEMETRY_SCHEMA))
    got = sorted((r["cluster"], r["jid"], r["source_file"]) for r in readings.collect())
    assert got == sorted(
        [
            ("S", "1", "2016-03/2016-03-01T10_S.parquet"),
            ("S", "1", "2016-03/redo/2016-03-01T11_S.parquet"),
            ("C", "1", "2016-03/2016-03-01T10_C.parquet"),
            ("Anvil", "1", "2016-03/2016-03-01T10.parquet"),
            ("Anvil", "2", "2016-03/2016-03-01T10aXS.parquet"),
        ]
    )
    prof = profiles.labelled_profiles(readings).where("cluster = 'S'").collect()
    assert len(prof) == 1 and prof[0]["n_rows_in_window"] == 2


def test_approx_hosts_within_bounds(spark, sf001):
    approx = jobs.approx_hosts_in_window(spark, sf001)
    exact = profiles.job_window_counts(tables.scoring_readings(spark, sf001))
    joined = approx.join(exact.select("cluster", "jid", F.col("n_hosts_in_window").alias("exact")), ["cluster", "jid"], "full_outer")
    rows = joined.collect()
    assert rows and all(r["n_hosts_approx"] is not None and r["exact"] is not None for r in rows)
    for r in rows:
        assert abs(r["n_hosts_approx"] - r["exact"]) <= 0.15 * r["exact"]
        assert (r["n_hosts_approx"] == 0) == (r["exact"] == 0)


def test_binned_ap_close_to_exact(spark, sf001):
    split = jobs.final_split(spark, sf001).where("split = 'val'")
    ranges = tables.split_ranges(spark, sf001)
    scored = split.select("cluster", "label", (standin_score() * 0.97 + F.rand(7) * 0.03).alias("score")).cache()
    exact = {r["cluster"]: r["ap"] for r in metrics.average_precision(scored, ranges).collect()}
    approx = {r["cluster"]: r["ap_approx"] for r in metrics.binned_average_precision(scored, ranges).collect()}
    assert exact.keys() == approx.keys()
    for c in exact:
        if exact[c] is None:
            assert approx[c] is None
        else:
            assert approx[c] == pytest.approx(exact[c], abs=0.005)


def test_csv_round_trip_keeps_codes_as_text(spark):
    """Prediction CSV written as one file and read back with a declared schema (made-up ids)."""
    from failcast.sources import store
    from failcast.sources.telemetry import read_csv, read_required_ids_csv

    df = spark.createDataFrame([("S_007", 0.25), ("C_1", 0.5), ("Anvil_60000001", None)], "row_id string, failure_probability double")
    path = tempfile.mkdtemp(prefix="csv-") + "/predictions.csv"
    store.write_single_csv(spark, df, path)
    with open(path) as fh:
        assert fh.readline().strip() == "row_id,failure_probability"
    back = read_required_ids_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    accounts = spark.createDataFrame([("007",), ("b",)], "account string")
    apath = tempfile.mkdtemp(prefix="csv-") + "/accounts.csv"
    store.write_single_csv(spark, accounts, apath)
    assert {r["account"] for r in read_csv(spark, apath, accounts.schema).collect()} == {"007", "b"}


def test_duplicate_report_shuffles_readings_once(spark, sf001):
    from failcast.operators import audits
    from failcast.plans import tables

    plan = audits.duplicate_reading_report(tables.labelled_readings(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange" in line]
    assert sum("REPARTITION_BY_COL" in line for line in shuffles) == 1
    assert not any("value_nfs" in line for line in shuffles)


def test_partitioned_tables_are_written_unsorted(spark, tmp_path, monkeypatch):
    name, seen, plain = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    before = spark.conf.get(name, None)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *a: seen.append(spark.conf.get(name)) or plain(*a))
    rows = spark.range(100).selectExpr("id", "id % 12 AS part")
    store.publish(spark, rows, str(tmp_path / "table"), ("part",))
    assert int(seen[0]) > 1 and spark.conf.get(name, None) == before
    written = spark.read.parquet(str(tmp_path / "table"))
    assert sorted(map(tuple, written.select("id", "part").collect())) == [(i, i % 12) for i in range(100)]
