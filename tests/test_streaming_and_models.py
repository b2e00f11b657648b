"""Streaming and incremental profiles equal batch profiles; models score and round-trip."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from failcast.operators import models, runtime
from failcast.plans import jobs, tables
from failcast.plans.forecast import ForecastRun


def _land(spark, path, schema, n=3):
    out = tempfile.mkdtemp(prefix="landing-")
    rows = spark.read.schema(schema).parquet(path)
    for i in range(n):
        rows.where(F.pmod(F.hash("source_file"), F.lit(n)) == i).coalesce(1).write.parquet(f"{out}/part-{i}")
    return out


def test_typical_runtime_brute_force(spark, data_root):
    """The sweep agrees with a direct computation over all peer pairs of a small table."""
    odd = f"{data_root}/odd"
    readings = tables.labelled_readings(spark, odd)
    got = {(r["cluster"], r["jid"]): (r["n_history"], r["typical_runtime_min"]) for r in runtime.typical_runtime(readings).collect()}
    jobs_ = runtime.job_runtimes(readings).where(F.col("start_time").isNotNull()).collect()
    for j in jobs_[:200]:
        peers = sorted(
            p["runtime_min"]
            for p in jobs_
            if p["jid"] != j["jid"] and p["cluster"] == j["cluster"] and j["account"] is not None and p["account"] == j["account"]
            and p["queue"] == j["queue"] and p["ncores"] == j["ncores"] and j["queue"] is not None and j["ncores"] is not None
            and p["end_time"] is not None and p["runtime_min"] is not None and p["end_time"] < j["start_time"]
        )
        want = peers[(len(peers) + 1) // 2 - 1] if peers else None
        n, med = got[(j["cluster"], j["jid"])]
        assert n == len(peers)
        assert med == (pytest.approx(want) if want is not None else None)


def test_models_score_and_round_trip(spark, sf001):
    params = models.BoostParams(trees=3, depth=2)
    run = ForecastRun(spark, sf001, run_dir=tempfile.mkdtemp(prefix="run-"), params=params)
    preds = run.run()
    required = tables.required_ids(spark, sf001).select("row_id").distinct().count()
    assert preds.count() == required
    assert preds.where("failure_probability IS NULL OR failure_probability < 0 OR failure_probability > 1").count() == 0
    fitted = run.models()
    folder = tempfile.mkdtemp(prefix="models-")
    models.save_models(spark, list(fitted.values()), folder)
    again = models.load_models(spark, folder)
    prof = run.unlabelled_profiles()
    a = models.score_profiles(prof, fitted).withColumnRenamed("failure_probability", "a")
    b = models.score_profiles(prof, again).withColumnRenamed("failure_probability", "b")
    joined = a.join(b, ["row_id", "cluster"])
    assert joined.count() == a.count() and joined.where("a <> b").count() == 0
    manifest = run.manifest().collect()
    assert {m["cluster"] for m in manifest} == {"S", "C", "Anvil"}
    assert all("exitcode" not in m["feature_cols"] for m in manifest)


def test_peer_medians_on_a_hot_key(spark):
    """One key with many jobs, repeated run times and jobs that end before they start (made up)."""
    import random

    from failcast.operators.peer_median import prefix_lower_medians

    rnd = random.Random(11)
    rows = []
    for i in range(600):
        s = float(rnd.randrange(0, 10_000))
        r = float(rnd.choice([5, 5, 5, 7, 60, 60, 120, rnd.randrange(1, 500)]))
        e = s + r if i % 50 else s - 3.0  # every 50th job ends before it starts
        if i % 97 == 0:
            e, r = None, None  # no end: never a peer
        rows.append(("k1", "S", f"j{i}", s, e, r))
    rows.append(("k2", "S", "lonely", 5.0, None, None))
    df = spark.createDataFrame(rows, "acct string, cluster string, jid string, s double, e double, r double")
    got = {r["jid"]: (r["n_history"], r["median"]) for r in prefix_lower_medians(df, ["acct", "cluster"]).collect()}
    assert len(got) == len(rows)
    for acct, _, jid, s, _, _ in rows:
        peers = sorted(p[5] for p in rows if p[0] == acct and p[2] != jid and p[4] is not None and p[5] is not None and p[4] < s)
        want = peers[(len(peers) + 1) // 2 - 1] if peers else None
        assert got[jid] == (len(peers), want), jid
