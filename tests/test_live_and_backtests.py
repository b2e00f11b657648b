"""Streams with late files and reused ids, live scoring, backtests and compared settings."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from failcast import config
from failcast.operators import models, profiles
from failcast.plans import jobs, model_jobs, tables
from failcast.plans.forecast import ForecastRun
from failcast.sources.telemetry import UNLABELLED_SCHEMA
from failcast.streaming import deadline_stream

SMALL = models.BoostParams(trees=2, depth=2)


@pytest.fixture(scope="module")
def landed(spark, data_root):
    """Readings in three files by time, then one with the oldest readings again."""
    folder = tempfile.mkdtemp(prefix="landing-")
    rows = spark.read.schema(UNLABELLED_SCHEMA).parquet(f"{data_root}/odd/judge_telemetry.parquet")
    parts = rows.where("time is not null").withColumn("part", F.ntile(3).over(Window.orderBy(F.to_date("time")))).persist()
    for i, part in enumerate((1, 2, 3, 1)):
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{folder}/{i}")
    return folder


def test_late_files_neither_stop_nor_repeat_closed_profiles(spark, data_root, landed):
    table = tempfile.mkdtemp(prefix="closed-")
    for _ in range(2):  # a restart changes nothing
        deadline_stream.start_deadline_closed_profiles(spark, landed, table).awaitTermination()
    got = spark.read.parquet(f"{table}/rows").toPandas()
    assert len(got) and not got.duplicated(["cluster", "jid", "start_time", "timelimit_min"]).any()
    want = jobs.build_unlabelled_profiles(spark, f"{data_root}/odd").toPandas()
    both = got.merge(want, on=["cluster", "jid", "start_time", "timelimit_min"], suffixes=("", "_batch"))
    both = both[both["n_rows_in_window"] == both["n_rows_in_window_batch"]]
    assert len(both) > 0.9 * len(got)
    for c in profiles.signal_feature_names():
        x, y = both[c].astype(float), both[f"{c}_batch"].astype(float)
        assert np.allclose(x, y, rtol=1e-6, atol=1e-9, equal_nan=True), c


def test_reused_ids_and_readings_behind_the_watermark(spark):
    """Made-up readings: job 1 runs twice, years apart; job 2's last reading comes after its window and within the lateness."""
    folder, table, t = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="closed-"), dt.datetime
    files = [
        [("1", t(2017, 4, 1), t(2017, 4, 1, 0, 5)), ("2", t(2017, 4, 1), t(2017, 4, 1, 0, 5))],
        [("3", t(2017, 4, 1, 4), t(2017, 4, 1, 4, 5))],
        [("2", t(2017, 4, 1), t(2017, 4, 1, 0, 59)), ("1", t(2019, 4, 1), t(2019, 4, 1, 0, 5))],
        [("2", t(2017, 4, 1), t(2017, 4, 1, 0, 30)), ("4", t(2021, 4, 1), t(2021, 4, 1, 0, 5))],
    ]
    for i, rows in enumerate(files):
        df = spark.createDataFrame(rows, "jid string, start_time timestamp_ntz, time timestamp_ntz")
        fixed = {"timelimit": F.lit(600), "source_file": F.lit("2017-04/2017-04-01T00_S.parquet"), "value_nfs": F.lit(1.0)}
        known = df.withColumns(fixed)
        full = [known[f.name].cast(f.dataType) if f.name in known.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in UNLABELLED_SCHEMA]
        known.select(*full).coalesce(1).write.parquet(f"{folder}/{i}")
    deadline_stream.start_deadline_closed_profiles(spark, folder, table).awaitTermination()
    got = sorted((r["jid"], r["start_time"].year, r["n_rows_in_window"]) for r in spark.read.parquet(f"{table}/rows").collect())
    assert [g[:2] for g in got] == [("1", 2017), ("1", 2019), ("2", 2017), ("3", 2017)]


def test_live_predictions_equal_batch_scores(spark, sf001, data_root, landed):
    fitted = ForecastRun(spark, sf001, params=SMALL).models()
    fitted["S"].model = None
    table = tempfile.mkdtemp(prefix="live-")
    for _ in range(2):
        deadline_stream.start_live_predictions(spark, landed, table, fitted).awaitTermination()
    got = spark.read.parquet(f"{table}/rows").toPandas()
    assert len(got) and not got.duplicated(["cluster", "jid", "start_time", "timelimit_min"]).any()
    assert (got["failure_probability"].isna() == (got["cluster"] == "S")).all()
    assert (got["deadline"] == got["start_time"] + got["timelimit_min"] * np.timedelta64(6, "s")).all()
    batch = models.score_profiles(jobs.build_unlabelled_profiles(spark, f"{data_root}/odd"), fitted).toPandas()
    both = got.dropna().merge(batch, on="row_id", suffixes=("", "_batch"))
    assert np.isclose(both["failure_probability"], both["failure_probability_batch"]).mean() > 0.9


def test_all_models_score_the_profiles_in_one_pass(spark, sf001):
    run = ForecastRun(spark, sf001, params=SMALL)
    scored = models.score_all(run.unlabelled_profiles(), run.models())
    assert scored._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    want = {(r["cluster"], r["row_id"]): r["failure_probability"] for r in run.scores().collect()}
    got = {(r["cluster"], f"{r['cluster']}_{r['jid']}"): r["probability"] for r in scored.collect()}
    assert want and got == want


def test_many_jobs_share_a_state(spark):
    """Made-up readings of 2,000 jobs: they are closed by few calls, each with the values that its own readings give."""
    import pandas as pd

    class State:
        exists = hasTimedOut = False
        getCurrentWatermarkMs = staticmethod(lambda: 1_000)
        setTimeoutTimestamp = staticmethod(lambda ms: None)
        remove = staticmethod(lambda: None)

        def update(self, packed):
            self.exists, self.get = True, packed

    n = 2_000
    rows = pd.DataFrame({"cluster": "S", "jid": [str(i // 2) for i in range(2 * n)], "start_us": 0, "timelimit": 10, "deadline_ms": 500, "submit_us": 0})
    rows = rows.assign(nhosts=1, ncores=1, account="a", queue=None, host=[str(i % 2) for i in range(2 * n)], _x=[float(i % 2) for i in range(2 * n)])
    rows = rows.assign(**{s: [float(i) for i in range(2 * n)] for s in config.SIGNALS}, **{f"_null_{s}": False for s in config.SIGNALS})
    state = State()
    assert list(deadline_stream._update((1,), iter([rows[::2], rows[1::2]]), state)) == []
    state.hasTimedOut, state.getCurrentWatermarkMs = True, lambda: 2_000
    (closed,) = deadline_stream._update((1,), iter([]), state)
    assert len(closed) == n and (closed["n_rows_in_window"] == 2).all() and (closed["n_hosts_in_window"] == 2).all()
    first = 2.0 * closed["jid"].astype(int)
    assert np.allclose(closed["value_nfs_mean"], first + 0.5) and np.allclose(closed["value_nfs_slope"], 1) and (closed["value_nfs_last"] == first + 1).all()


def test_backtest_sizes(spark, sf001):
    got = {(r["cluster"], r["fold"]): r for r in model_jobs.rolling_backtest(spark, sf001, params=SMALL).collect()}
    prof = jobs.build_labelled_profiles(spark, sf001).select("cluster", "start_time", "label").toPandas()
    ranges = tables.split_ranges(spark, sf001).collect()
    assert len(got) == 3 * len(ranges)
    for r in ranges:
        first, last = (dt.datetime.combine(r[c], dt.time()) for c in ("train_start", "train_end"))
        for fold in (1, 2, 3):
            cutoff = last - dt.timedelta(days=60 * fold)
            rows = prof[(prof["cluster"] == r["cluster"]) & prof["start_time"].between(first, last)]
            val = rows[(rows["start_time"] > cutoff) & (rows["start_time"] <= cutoff + dt.timedelta(days=60))]
            row = got[r["cluster"], fold]
            assert row["cutoff"] == cutoff
            assert (row["n_train"], row["n_val"], row["n_pos"]) == ((rows["start_time"] <= cutoff).sum(), len(val), val["label"].sum())
            assert (row["val_auprc"] is None) == (val["label"].nunique() < 2 or row["n_train"] == 0)


def test_compared_settings(spark, sf001):
    got = model_jobs.compare_forecast_settings(spark, sf001, params=SMALL).toPandas().set_index(["setting", "cluster"]).sort_index()
    assert got.groupby("setting")["n_features"].first().to_dict() == {"default": 44, "cancelled_negative": 44, "no_suspects": 42, "lean": 14}
    for name, build in (("default", jobs.labelled_profiles), ("cancelled_negative", jobs.cancelled_as_negative_profiles)):
        want = build(spark, sf001).groupBy("cluster").count().toPandas().set_index("cluster")["count"]
        assert got.loc[name]["n_profiles"].to_dict() == want.to_dict()
    assert (got["n_scored"] + got["n_fallback"]).groupby("cluster").nunique().eq(1).all()
    assert got.loc["no_suspects"]["n_train"].equals(got.loc["default"]["n_train"])


@pytest.mark.parametrize("changes", [{"windw_pct": 5.0}, {"signals": ("value_x",)}, {"aggregates": ("median",)}])
def test_unknown_settings_are_rejected(changes):
    with pytest.raises((TypeError, ValueError)):
        config.ForecastSettings(**changes)


def test_model_roundtrip_uses_the_models_in_memory(spark, sf001):
    run = ForecastRun(spark, sf001, params=SMALL)
    fitted = run.fitted_models()
    assert run.fitted_models() is fitted
    reread = run.models()
    assert all(reread[m.cluster].model is not m.model for m in fitted)
