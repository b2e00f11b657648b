"""Hand-worked cases for the edges of the profile, split, metric and assembly rules.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from failcast.operators import audits, correlation, metrics, predictions, profiles, splits
from failcast.sources.telemetry import TELEMETRY_SCHEMA, read_split_ranges, with_cluster

T0 = dt.datetime(2016, 5, 1, 12, 0, 0)


def reading(jid="1", minute=0.0, host="a", value=None, exitcode="COMPLETED", timelimit=100, start=T0, file="2016-05/2016-05-01T12_S.parquet", **kw):
    row = {f.name: None for f in TELEMETRY_SCHEMA.fields}
    row.update(
        time=start + dt.timedelta(minutes=minute) if start is not None else T0,
        start_time=start,
        submit_time=(start - dt.timedelta(seconds=30)) if start is not None else None,
        timelimit=timelimit,
        nhosts=2,
        ncores=32,
        account="007",
        queue="normal",
        host=host,
        jid=jid,
        exitcode=exitcode,
        value_cpuuser=value,
        source_file=file,
    )
    row.update(kw)
    return tuple(row[f.name] for f in TELEMETRY_SCHEMA.fields)


def frame(spark, rows):
    return with_cluster(spark.createDataFrame(rows, TELEMETRY_SCHEMA))


def test_profile_window_edges(spark):
    # timelimit 100 minutes gives a 10-minute window; the reading at minute 11 is outside.
    rows = [
        reading(minute=-1, host="a", value=1.0),
        reading(minute=0, host="a", value=2.0),
        reading(minute=5, host="a", value=4.0),
        reading(minute=5, host="b", value=6.0),
        reading(minute=10, host="a", value=None),
        reading(minute=11, host="c", value=99.0),
    ]
    p = profiles.labelled_profiles(frame(spark, rows)).collect()
    assert len(p) == 1
    r = p[0]
    assert r["n_rows_in_window"] == 5
    assert r["n_hosts_in_window"] == 2
    assert r["value_cpuuser_mean"] == pytest.approx(3.25)
    assert r["value_cpuuser_min"] == 1.0 and r["value_cpuuser_max"] == 6.0
    assert r["value_cpuuser_std"] == pytest.approx(2.217356, abs=1e-6)
    assert r["value_cpuuser_last"] == 6.0
    assert r["value_cpuuser_slope"] == pytest.approx(0.010705, abs=1e-6)
    assert r["label"] == 0 and r["wait_time_sec"] == 30.0


def test_sparse_jobs_and_labels(spark):
    rows = [
        reading(jid="one", minute=1, value=3.0),
        reading(jid="late", minute=50, value=3.0),
        reading(jid="nolimit", minute=1, value=3.0, timelimit=None),
        reading(jid="acct", minute=1, value=1.0, account=None),
        reading(jid="acct", minute=2, value=2.0, account="x9"),
        reading(jid="cancel", minute=1, value=1.0, exitcode="CANCELLED"),
        reading(jid="null", minute=1, value=1.0, exitcode=None),
        reading(jid="lower", minute=1, value=1.0, exitcode="failed"),
    ]
    df = frame(spark, rows)
    lab = {r["jid"]: r for r in profiles.labelled_profiles(df).collect()}
    assert set(lab) == {"one", "acct"}
    assert lab["one"]["value_cpuuser_std"] is None and lab["one"]["value_cpuuser_slope"] is None
    assert lab["one"]["value_gpu_mean"] is None
    assert lab["acct"]["account"] == "x9"
    unl = {r["jid"] for r in profiles.unlabelled_profiles(df.drop("exitcode", "end_time")).collect()}
    assert {"cancel", "null", "lower", "one", "acct"} <= unl and "late" not in unl and "nolimit" not in unl


def test_nan_ranks_highest_and_becomes_null(spark):
    rows = [reading(minute=1, value=1.0), reading(minute=2, value=float("nan")), reading(minute=2, value=5.0)]
    r = profiles.labelled_profiles(frame(spark, rows)).collect()[0]
    assert r["value_cpuuser_max"] is None and r["value_cpuuser_mean"] is None
    assert r["value_cpuuser_min"] == 1.0
    assert r["value_cpuuser_last"] is None


def test_cluster_suffix_is_literal(spark):
    rows = [
        reading(jid="1", file="m1/a_S.parquet", minute=1, value=1.0),
        reading(jid="1", file="m2/x/b_S.parquet", minute=2, value=2.0),
        reading(jid="1", file="m1/c_C.parquet", minute=1, value=1.0),
        reading(jid="1", file="m1/d.parquet", minute=1, value=1.0),
        reading(jid="2", file="m1/aXS.parquet", minute=1, value=1.0),
    ]
    got = {(r["cluster"], r["jid"]): r["n_rows_in_window"] for r in profiles.labelled_profiles(frame(spark, rows)).collect()}
    assert got == {("S", "1"): 2, ("C", "1"): 1, ("Anvil", "1"): 1, ("Anvil", "2"): 1}


def test_key_reuse_counts_midnights(spark):
    rows = [
        reading(jid="1", start=dt.datetime(2016, 1, 1, 0, 0)),
        reading(jid="1", start=dt.datetime(2016, 1, 3, 23, 59)),
        reading(jid="2", start=dt.datetime(2016, 1, 1, 23, 59)),
        reading(jid="2", start=dt.datetime(2016, 1, 4, 0, 1)),
    ]
    spans = {r["jid"]: r["span_days"] for r in audits.key_spans(frame(spark, rows)).collect()}
    assert spans == {"1": 2, "2": 3}
    a = audits.key_reuse_audit(frame(spark, rows)).collect()[0]
    assert (a["total_jobs"], a["suspicious_jobs"], a["max_span_days"], a["safe"]) == (2, 1, 3, False)


def _profiles_for_split(spark, starts_labels):
    return spark.createDataFrame(
        [("S", str(i), s, l) for i, (s, l) in enumerate(starts_labels)],
        "cluster string, jid string, start_time timestamp_ntz, label int",
    )


def test_split_edges(spark):
    ranges = read_split_ranges(spark)
    starts = [
        dt.datetime(2016, 11, 1, 0, 0, 0),
        dt.datetime(2016, 11, 1, 0, 0, 1),
        dt.datetime(2016, 12, 31, 0, 0, 0),
        dt.datetime(2016, 12, 31, 0, 0, 1),
        None,
    ]
    parts = splits.assign_parts(_profiles_for_split(spark, [(s, 0) for s in starts]), ranges)
    got = {r["jid"]: r["part"] for r in parts.collect()}
    assert got == {"0": "train", "1": "val", "2": "val", "3": "unassigned", "4": "no_start"}


@pytest.mark.parametrize(
    "n_val, labels, source",
    [(499, (0, 1), "fallback"), (500, (0, 1), "official"), (500, (1,), "fallback")],
)
def test_validation_gate(spark, n_val, labels, source):
    rows = [(dt.datetime(2017, 2, 1), labels[i % len(labels)]) for i in range(n_val)]
    gate = splits.validation_gate(_profiles_for_split(spark, rows), read_split_ranges(spark))
    assert gate.where("cluster = 'S'").collect()[0]["source"] == source


def test_overlapping_ranges_rejected():
    row = {"cluster": "S", "train_start": dt.date(2016, 1, 1), "train_end": dt.date(2016, 6, 1), "val_start": dt.date(2016, 5, 1), "val_end": dt.date(2016, 7, 1)}
    with pytest.raises(ValueError):
        splits.check_ranges([row])


def test_average_precision_ties(spark):
    scored = spark.createDataFrame(
        [("S", 0.9, 1), ("S", 0.8, 0), ("S", 0.8, 1), ("S", 0.4, 0), ("S", 0.2, 1)], "cluster string, score double, label int"
    )
    clusters = spark.createDataFrame([("S",), ("C",)], "cluster string")
    got = {r["cluster"]: r["ap"] for r in metrics.average_precision(scored, clusters, buckets=2).collect()}
    assert got["S"] == pytest.approx(34 / 45) and got["C"] is None
    binned = {r["cluster"]: r["ap_approx"] for r in metrics.binned_average_precision(scored, clusters).collect()}
    assert binned["S"] == pytest.approx(34 / 45)
    macro = metrics.macro_average_precision(metrics.average_precision(scored, clusters)).collect()[0]
    assert macro["n_clusters"] == 2 and macro["n_defined"] == 1 and macro["macro_ap"] is None


def test_assembly_and_coverage(spark):
    required = spark.createDataFrame([("S_1",), ("S_1",), ("S_2",), ("C_1",)], "row_id string")
    scores = spark.createDataFrame([("S_1", 0.9), ("S_9", 0.1)], "row_id string, failure_probability double")
    rates = spark.createDataFrame([("S", 0.25), ("C", 0.1)], "cluster string, base_rate double")
    got = {r["row_id"]: r["failure_probability"] for r in predictions.assemble_predictions(required, scores, rates).collect()}
    assert got == {"S_1": 0.9, "S_2": 0.25, "C_1": 0.1}
    assembled = predictions.assemble_predictions(required, scores, rates)
    predictions.require_full_coverage(predictions.coverage_check(required, assembled).collect())
    more = required.union(spark.createDataFrame([("X_1",)], "row_id string"))
    with pytest.raises(RuntimeError):
        predictions.require_full_coverage(predictions.coverage_check(more, predictions.assemble_predictions(more, scores, rates)).collect())


def test_correlation_rules(spark):
    rows = []
    for i in range(40):
        label = i % 2
        rows.append(("S", label, float(-label), 1.0, float(label) if i < 29 else None, float(label) if i < 30 else None))
    df = spark.createDataFrame(rows, "cluster string, label int, neg double, const double, few double, enough double")
    got = {r["feature"]: r for r in correlation.correlation_study(df, ["neg", "const", "few", "enough"]).collect()}
    assert set(got) == {"neg", "enough"}
    assert got["neg"]["corr_with_label"] == pytest.approx(-1.0) and got["neg"]["coverage"] == 1.0
    assert got["enough"]["corr_with_label"] == pytest.approx(1.0) and got["enough"]["coverage"] == 0.75


def test_leakage_guard():
    from failcast.operators.models import guard_model_inputs

    with pytest.raises(ValueError):
        guard_model_inputs(["ncores", "exitcode"])
    with pytest.raises(ValueError):
        guard_model_inputs(["end_time"])


def test_tiny_cluster_with_many_levels_still_trains(spark):
    """Fewer training rows than account levels (made-up rows)."""
    from failcast.operators import models

    rows = [("S", str(i), f"acct{i}", "q", i % 2, float(i), "train") for i in range(4)]
    rows.append(("S", "9", "acct9", "q", 1, 2.0, "val"))
    split = spark.createDataFrame(rows, "cluster string, jid string, account string, queue string, label int, ncores double, split string")
    fitted = models.train_and_evaluate(split, ["S"], models.BoostParams(trees=2, depth=2), features=["ncores", "account"], parallel=False)[0]
    assert fitted.model is not None and fitted.n_train == 4
    probs = [r["probability"] for r in models.predict(fitted.model, split, fitted.features, ("account",)).collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
