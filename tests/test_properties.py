"""Laws of the early-window profile, checked on generated readings (all made up)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from failcast.operators import profiles
from failcast.sources.telemetry import TELEMETRY_SCHEMA, with_cluster

T0 = dt.datetime(2016, 5, 1, 12, 0)
COLS = [f.name for f in TELEMETRY_SCHEMA.fields]

reading = st.fixed_dictionaries(
    {
        "jid": st.sampled_from(["1", "2", "3"]),
        "file": st.sampled_from(["a_S.parquet", "b_C.parquet", "c.parquet"]),
        "minute": st.integers(min_value=-5, max_value=40),
        "host": st.sampled_from(["h1", "h2", None]),
        "value": st.one_of(st.none(), st.floats(min_value=-1e3, max_value=1e3, allow_nan=False)),
        "state": st.sampled_from(["COMPLETED", "FAILED", "CANCELLED", None]),
    }
)


def _row(r, timelimit=100):
    row = dict.fromkeys(COLS)
    row.update(
        time=T0 + dt.timedelta(minutes=r["minute"]),
        start_time=T0,
        submit_time=T0,
        timelimit=timelimit,
        jid=r["jid"],
        host=r["host"],
        exitcode=r["state"],
        value_cpuuser=r["value"],
        source_file=r["file"],
    )
    return tuple(row[c] for c in COLS)


def _profiles(spark, rows, pct=10.0):
    df = with_cluster(spark.createDataFrame(rows, TELEMETRY_SCHEMA))
    return sorted(tuple(r) for r in profiles.labelled_profiles(df, pct).collect())


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(reading, min_size=1, max_size=25), st.lists(reading, max_size=10))
def test_readings_after_the_deadline_never_matter(spark, rows, late):
    # timelimit 100 minutes: the window ends at minute 10; late readings sit after it.
    base = [_row(r) for r in rows]
    after = [_row({**r, "minute": 11 + abs(r["minute"])}) for r in late]
    assert _profiles(spark, base) == _profiles(spark, base + after)


@SETTINGS
@given(st.lists(reading, min_size=1, max_size=25))
def test_wider_windows_keep_jobs_and_rows(spark, rows):
    df = with_cluster(spark.createDataFrame([_row(r) for r in rows], TELEMETRY_SCHEMA))
    sweep = profiles.window_sweep_profiles(df, (5.0, 10.0, 20.0)).select("window_pct", "cluster", "jid", "n_rows_in_window").collect()
    seen = {}
    for r in sweep:
        seen.setdefault((r["cluster"], r["jid"]), {})[r["window_pct"]] = r["n_rows_in_window"]
    for counts in seen.values():
        pcts = sorted(counts)
        assert pcts == [p for p in (5.0, 10.0, 20.0) if p >= pcts[0]]
        assert [counts[p] for p in pcts] == sorted(counts[p] for p in pcts)


@SETTINGS
@given(st.lists(reading, min_size=1, max_size=25), st.randoms())
def test_row_order_does_not_matter(spark, rows, rnd):
    base = [_row(r) for r in rows]
    shuffled = base[:]
    rnd.shuffle(shuffled)
    a = _profiles(spark, base)
    b = _profiles(spark, shuffled)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            assert u == v or (isinstance(u, float) and abs(u - v) <= 1e-9 * max(1.0, abs(u)))


def test_cluster_changes_stay_in_their_cluster(spark):
    rows = [_row({"jid": "1", "file": f, "minute": 1, "host": "h1", "value": 1.0, "state": "COMPLETED"}) for f in ("a_S.parquet", "b_C.parquet")]
    before = {r["cluster"]: r for r in profiles.labelled_profiles(with_cluster(spark.createDataFrame(rows, TELEMETRY_SCHEMA))).collect()}
    rows.append(_row({"jid": "1", "file": "a_S.parquet", "minute": 2, "host": "h2", "value": 9.0, "state": "COMPLETED"}))
    after = {r["cluster"]: r for r in profiles.labelled_profiles(with_cluster(spark.createDataFrame(rows, TELEMETRY_SCHEMA))).collect()}
    assert after["C"] == before["C"] and after["S"] != before["S"]


def test_training_precedes_validation(spark, sf001):
    from failcast.plans import jobs

    split = jobs.final_split(spark, sf001)
    rows = split.groupBy("cluster").agg(
        F.max(F.when(F.col("split") == "train", F.col("start_time"))).alias("last_train"),
        F.min(F.when(F.col("split") == "val", F.col("start_time"))).alias("first_val"),
    ).collect()
    assert rows
    for r in rows:
        if r["last_train"] is not None and r["first_val"] is not None:
            assert r["last_train"] < r["first_val"]


def test_labelled_and_unlabelled_profiles_agree(spark, sf001):
    """Jobs whose readings all carry a kept outcome get the same features either way."""
    from failcast.plans import tables

    readings = tables.labelled_readings(spark, sf001)
    clean = readings.groupBy("cluster", "jid").agg(
        F.count_if(F.col("exitcode").isNull() | (F.col("exitcode") == "CANCELLED")).alias("bad")
    ).where("bad = 0").select("cluster", "jid")
    lab = profiles.labelled_profiles(readings).join(clean, ["cluster", "jid"])
    unl = profiles.unlabelled_profiles(readings.drop("exitcode", "end_time")).join(clean, ["cluster", "jid"])
    cols = profiles.profile_columns(False)
    a = lab.select(*cols).toPandas().sort_values(["cluster", "jid"]).reset_index(drop=True)
    b = unl.join(lab.select("cluster", "jid"), ["cluster", "jid"]).select(*cols).toPandas().sort_values(["cluster", "jid"]).reset_index(drop=True)
    assert len(a) == len(b) > 0
    for c in cols:
        if a[c].dtype.kind == "f":
            assert (((a[c] - b[c]).abs() <= 1e-9 * (1 + a[c].abs())) | (a[c].isna() & b[c].isna())).all(), c
        else:
            assert (a[c].astype(str) == b[c].astype(str)).all(), c


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([0.1, 0.2, 0.25, 0.5, 0.9, 0.95]), st.integers(0, 1)), min_size=1, max_size=40))
def test_average_precision_matches_direct_computation(spark, pairs):
    from failcast.operators import metrics

    scored = spark.createDataFrame([("S", s, y) for s, y in pairs], "cluster string, score double, label int")
    got = metrics.average_precision(scored, spark.createDataFrame([("S",)], "cluster string"), buckets=4).collect()[0]["ap"]
    pos = sum(y for _, y in pairs)
    if pos == 0 or pos == len(pairs):
        assert got is None
        return
    total = 0.0
    for s in sorted({s for s, _ in pairs}, reverse=True):
        at = [y for t, y in pairs if t == s]
        above = [y for t, y in pairs if t >= s]
        total += sum(at) * sum(above) / len(above)
    assert abs(got - total / pos) < 1e-12
