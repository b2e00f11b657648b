"""Laws of the queries whose output has no reference SQL."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from failcast import config
from failcast.operators import metrics, models, profiles, runtime
from failcast.plans import jobs, tables
from failcast.plans.forecast import ForecastRun
from failcast.sources.telemetry import UNLABELLED_SCHEMA
from failcast.streaming import deadline_stream


@pytest.fixture(scope="module")
def small_run(spark, sf001):
    return ForecastRun(spark, sf001, run_dir=tempfile.mkdtemp(prefix="run-"), params=models.BoostParams(trees=3, depth=2))


def test_validation_scores_reproduce_the_manifest_ap(spark, small_run):
    fitted = small_run.models()
    val = small_run.split().where("split = 'val'")
    parts = [
        models.predict(m.model, val.where(F.col("cluster") == c), m.features, config.CATEGORICAL).select(
            "cluster", "label", F.col("probability").alias("score")
        )
        for c, m in fitted.items()
        if m.model is not None
    ]
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    ap = {r["cluster"]: r["ap"] for r in metrics.average_precision(scored, small_run.ranges()).collect()}
    for c, m in fitted.items():
        assert (ap[c] is None and m.val_auprc is None) or ap[c] == pytest.approx(m.val_auprc, abs=1e-12)


def test_class_weights_are_exact(spark, sf001):
    from failcast.plans import model_jobs

    params = models.BoostParams(trees=3, depth=2)
    got = {r["cluster"]: r for r in model_jobs.class_weighted_training(spark, sf001, params).collect()}
    split = jobs.final_split(spark, sf001).where("split = 'train'")
    for r in split.groupBy("cluster").agg(F.count_if(F.col("label") == 0).alias("neg"), F.count_if(F.col("label") == 1).alias("pos")).collect():
        g = got[r["cluster"]]
        assert g["n_train"] == r["neg"] + r["pos"] and g["n_pos"] == r["pos"]
        assert g["pos_weight"] == (pytest.approx(r["neg"] / r["pos"]) if r["pos"] else None)
        assert g["val_auprc"] is None or 0.0 <= g["val_auprc"] <= 1.0


def test_adaptive_window_without_history_is_the_flat_window(spark, sf001):
    readings = tables.labelled_readings(spark, sf001)
    typical = runtime.typical_runtime(readings)
    adaptive = runtime.adaptive_window_profiles(readings, typical)
    flat = profiles.labelled_profiles(readings)
    no_history = typical.where("n_history = 0").select("cluster", "jid")
    a = adaptive.join(no_history, ["cluster", "jid"]).drop("window_min")
    b = flat.join(no_history, ["cluster", "jid"])
    pa = a.select(*b.columns).toPandas().sort_values(["cluster", "jid"]).reset_index(drop=True)
    pb = b.toPandas().sort_values(["cluster", "jid"]).reset_index(drop=True)
    assert len(pa) == len(pb) > 0
    for c in pb.columns:
        if pb[c].dtype.kind == "f":
            assert np.allclose(pa[c].to_numpy(float), pb[c].to_numpy(float), rtol=1e-6, atol=1e-9, equal_nan=True), c
        else:
            assert (pa[c].astype(str) == pb[c].astype(str)).all(), c
    limits = adaptive.join(no_history, ["cluster", "jid"]).where("window_min <> CAST(timelimit_min AS DOUBLE)")
    assert limits.count() == 0


def test_adaptive_windows_broadcast_no_table_of_jobs(spark, sf001):
    readings = tables.labelled_readings(spark, sf001)
    typical = tables.materialize(spark, runtime.typical_runtime(readings), "typical-runtime")
    plan = runtime.adaptive_window_profiles(readings, typical)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_deadline_stream_agrees_with_batch(spark, data_root):
    odd = f"{data_root}/odd"
    landing = tempfile.mkdtemp(prefix="landing-")
    rows = spark.read.schema(UNLABELLED_SCHEMA).parquet(f"{odd}/judge_telemetry.parquet")
    rows.coalesce(1).write.parquet(f"{landing}/all")
    table = tempfile.mkdtemp(prefix="closed-")
    deadline_stream.start_deadline_closed_profiles(spark, landing, table).awaitTermination()
    got = spark.read.parquet(f"{table}/rows").toPandas().set_index(["cluster", "jid"])
    want = jobs.build_unlabelled_profiles(spark, odd).toPandas().set_index(["cluster", "jid"])
    # An id used for two jobs gives one closed profile for each; the batch profile covers both.
    early = profiles.early_window_readings(tables.scoring_readings(spark, odd))
    starts = early.groupBy("cluster", "jid").agg(F.count_distinct("start_time", "timelimit").alias("n")).where("n > 1").collect()
    reused = got.index.isin([(r["cluster"], r["jid"]) for r in starts])
    assert (got[reused].groupby(level=[0, 1])["n_rows_in_window"].sum() == want["n_rows_in_window"].reindex(got[reused].index.unique())).all()
    got = got[~reused]
    assert len(got) > 0 and got.index.is_unique and set(got.index) <= set(want.index)
    same = want.loc[got.index]
    assert (got["n_rows_in_window"] == same["n_rows_in_window"]).all()
    for c in profiles.signal_feature_names() + ["n_hosts_in_window", "wait_time_sec"]:
        x, y = got[c].astype(float).to_numpy(), same[c].astype(float).to_numpy()
        assert np.allclose(x, y, rtol=1e-6, atol=1e-9, equal_nan=True), c


def test_window_sweep_evaluation_sizes_follow_the_split(spark, sf001):
    from failcast.operators import splits
    from failcast.plans import model_jobs

    params = models.BoostParams(trees=2, depth=2)
    got = model_jobs.window_sweep_evaluation(spark, sf001, pcts=(5.0, 20.0), params=params).collect()
    ranges = tables.split_ranges(spark, sf001)
    readings = tables.labelled_readings(spark, sf001)
    for pct in (5.0, 20.0):
        parts = splits.assign_parts(profiles.labelled_profiles(readings, pct), ranges)
        sizes = {(r["cluster"], r["part"]): r["count"] for r in parts.groupBy("cluster", "part").count().collect()}
        for r in [g for g in got if g["window_pct"] == pct]:
            assert r["n_train"] == sizes.get((r["cluster"], "train"), 0)
            assert r["n_val"] == sizes.get((r["cluster"], "val"), 0)
    for cluster in {g["cluster"] for g in got}:
        rows = [g for g in got if g["cluster"] == cluster]
        assert sum(g["best"] for g in rows) == (1 if any(g["val_auprc"] is not None for g in rows) else 0)


def test_hyperparameter_search_marks_one_best(spark, sf001):
    from failcast.plans import model_jobs

    got = model_jobs.hyperparameter_search(spark, sf001, grid=((2, 2, 0.1), (3, 2, 0.1))).collect()
    for cluster in {g["cluster"] for g in got}:
        rows = [g for g in got if g["cluster"] == cluster]
        assert len(rows) == 2
        best = [g for g in rows if g["best"]]
        defined = [g["val_auprc"] for g in rows if g["val_auprc"] is not None]
        assert len(best) == (1 if defined else 0)
        if defined:
            assert best[0]["val_auprc"] == max(defined)


def test_forecast_run_resumes_without_rebuilding(spark, sf001):
    import os

    run_dir = tempfile.mkdtemp(prefix="resume-")
    params = models.BoostParams(trees=2, depth=2)
    first = ForecastRun(spark, sf001, run_dir=run_dir, params=params)
    first.labelled_profiles()
    first.split_parts()
    stamp = os.path.getmtime(f"{first.root}/split_parts/_STAGE_DONE")
    # A stop in the middle of a stage leaves only an attempt folder behind (made up here).
    os.makedirs(f"{first.model_root}/models.attempt-stopped/model")
    resumed = ForecastRun(spark, sf001, run_dir=run_dir, params=params)
    preds = sorted(map(tuple, resumed.run().collect()))
    assert os.path.getmtime(f"{first.root}/split_parts/_STAGE_DONE") == stamp
    again = sorted(map(tuple, ForecastRun(spark, sf001, run_dir=run_dir, params=params).run().collect()))
    assert preds == again and len(preds) == tables.required_ids(spark, sf001).select("row_id").distinct().count()
    with open(resumed.prediction_file().replace("file:", "")) as fh:
        assert fh.readline().strip() == "row_id,failure_probability"
