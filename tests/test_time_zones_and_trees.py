"""Readings around clock changes, in nested folders, and runs whose settings or inputs change."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from failcast import config
from failcast.functions import columns
from failcast.operators import models, profiles
from failcast.plans import jobs, tables
from failcast.plans.forecast import ForecastRun


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    # 02:30 doesn't exist in New York on that day.
    rows = [(dt.datetime(2017, 3, 12, 1), dt.datetime(2017, 3, 12, 2, 30, 0, 5), 900)]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(rows, "start_time timestamp_ntz, time timestamp_ntz, timelimit long")
        got = df.select(columns.elapsed_micros(), columns.micros_between("time", "start_time"), columns.epoch_seconds(), columns.in_early_window(10.0)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got[0] == 90 * 60_000_000 + 5 and got[1] == -got[0]
    assert got[2] == dt.datetime(2017, 3, 12, 2, 30, 0, 5, dt.timezone.utc).timestamp()
    assert got[3] is False  # five microseconds late


def test_nested_tree_gives_the_same_profiles(spark, sf001):
    folder = tempfile.mkdtemp(prefix="tree-")
    readings = spark.read.parquet(f"{sf001}/telemetry.parquet")
    # One folder per delivery; a part of each month lies a level deeper.
    readings.where("pmod(hash(source_file), 2) = 0").write.parquet(f"{folder}/telemetry.parquet/2017-01")
    readings.where("pmod(hash(source_file), 2) = 1").write.parquet(f"{folder}/telemetry.parquet/2017-01/again/deeper")
    flat, nested = (jobs.build_labelled_profiles(spark, d).select("cluster", "jid", "n_rows_in_window", "label") for d in (sf001, folder))
    assert sorted(map(tuple, flat.collect())) == sorted(map(tuple, nested.collect()))


def test_hourly_files_without_a_file_column_are_named_by_their_path(spark, sf001):
    folder = tempfile.mkdtemp(prefix="hourly-")
    spark.read.parquet(f"{sf001}/telemetry.parquet").drop("source_file").limit(5).write.parquet(f"{folder}/telemetry.parquet/2017-01")
    names = {r[0] for r in tables.labelled_readings(spark, folder).select("source_file").collect()}
    assert names and all(n.startswith("2017-01/part-") for n in names)


def test_settings_change_the_run_and_share_nothing_stale(spark, sf001):
    folder = tempfile.mkdtemp(prefix="runs-")
    count = lambda **kw: ForecastRun(spark, sf001, run_dir=folder, **kw).labelled_profiles().agg(F.sum("n_rows_in_window"), F.count("*")).first()
    assert count(pct=5.0)[0] < count(pct=20.0)[0]
    assert count()[1] > count(settings=config.ForecastSettings(positive_states=("FAILED",)))[1]
    holdout = [
        ForecastRun(spark, sf001, run_dir=folder, settings=config.ForecastSettings(holdout_days=d, min_trusted_val_rows=10**9)).split_parts().where("part = 'val'").count()
        for d in (30, 200)
    ]
    assert holdout[0] < holdout[1]


def test_runs_with_other_models_share_profiles(spark, sf001):
    folder = tempfile.mkdtemp(prefix="shared-")
    a, b = (ForecastRun(spark, sf001, run_dir=folder, params=models.BoostParams(trees=t)) for t in (1, 2))
    assert a.root == b.root and a.model_root != b.model_root


def test_categories_stay_categories_with_few_rows(spark):
    features, levels = ["queue", "ncores"], 12
    rows = [(f"q{i}", 1, i % 2) for i in range(levels)]
    train = spark.createDataFrame(rows, "queue string, ncores long, label int")
    model, _ = models.fit_cluster(train, features, ["queue"], models.BoostParams(trees=5, depth=3, rows_per_task=3))
    scored = models.predict(model, train, features, ["queue"]).select("label", "probability").collect()
    # Labels alternate along the order of the names, which three ordered cuts can't follow.
    assert all((r["probability"] > 0.5) == bool(r["label"]) for r in scored)


def test_outcome_columns_are_refused_in_profiles(spark):
    df = spark.createDataFrame([(1, "FAILED")], "jid int, exitcode string")
    assert profiles.leakage_guard(df, exempt=("exitcode",)) is df
    with pytest.raises(ValueError):
        profiles.leakage_guard(df)
