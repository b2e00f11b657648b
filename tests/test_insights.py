"""Profile versions, percentiles, boosted trees, reasons and decisions against plain versions."""

from __future__ import annotations

import itertools
import math
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from failcast import session
from failcast.functions.columns import file_hour
from failcast.operators import boosting, decisions, metrics, models, predictions, profiles, quantiles, reasons, versions
from failcast.plans import tables
from helpers import assert_same


@pytest.fixture(scope="module")
def scoring(spark, data_root):
    return tables.scoring_readings(spark, f"{data_root}/odd").cache()


def test_versions_are_the_profiles_of_what_was_delivered(scoring):
    every = versions.profiles_as_known_at(scoring).cache()
    hours = [r[0] for r in every.select("known_from").distinct().orderBy("known_from").collect()]
    for hour in (hours[0], hours[len(hours) // 2], hours[-1]):
        then = every.where((F.col("known_from") <= F.lit(hour)) & (F.col("known_until").isNull() | (F.col("known_until") > F.lit(hour))))
        want = profiles.unlabelled_profiles(scoring.where(file_hour("source_file") <= F.lit(hour)))
        assert_same(then.drop("known_from", "known_until").toPandas(), want.toPandas())


def test_percentiles_of_merged_summaries(scoring):
    hourly = quantiles.hourly_summaries(scoring)
    got = quantiles.period_quantiles(hourly, F.lit("all").alias("period")).toPandas()
    values = scoring.select("cluster", "value_cpuuser", "value_block").toPandas()
    for r in got[got.signal.isin(["value_cpuuser", "value_block"])].itertuples():
        x = values.loc[values.cluster == r.cluster, r.signal].dropna().to_numpy()
        assert r.n == len(x) and r.p05 <= r.p50 <= r.p95 <= r.p99
        for name, q in quantiles.SHARES.items():
            found = getattr(r, name)
            assert (x < found).mean() <= q + 0.01 and (x <= found).mean() >= q - 0.01


@pytest.fixture(scope="module")
def jobs(spark):
    rng = np.random.default_rng(4)
    n = 600
    size, load, queue = rng.integers(0, 9, n).astype(float), rng.normal(size=n), rng.choice(["a", "b", "c", "d"], n)
    label = ((load > 0) ^ np.isin(queue, ["a", "c"])) | (size == 3)
    frame = pd.DataFrame({"cluster": "S", "jid": map(str, range(n)), "size": size, "load": load, "queue": queue, "label": label.astype(int)})
    rows = [tuple(None if v is np.nan or v != v else v for v in r) for r in frame.itertuples(index=False)]
    odd = [("S", "x", None, None, None, 1), ("S", "y", None, float("nan"), "new", 0)]
    return spark.createDataFrame([*rows, *odd], "cluster string, jid string, size double, load double, queue string, label int")


INPUTS = ["size", "load", "queue"]


def test_trees_learn_and_several_tasks_agree(jobs, spark, tmp_path):
    one, many = (boosting.fit_trees(jobs, INPUTS, ["queue"], F.lit(1.0), 40, 4, 0.3, rows) for rows in (10**6, 100))
    a, b = (jobs.select("jid", "label", m.probability(jobs).alias("p")).toPandas() for m in (one, many))
    assert ((a.p > 0.5) == (a.label == 1)).mean() > 0.97
    assert np.abs(a.p - b.set_index("jid").loc[a.jid].p.to_numpy()).max() < 0.05
    one.save(spark, str(tmp_path / "model"))
    again = boosting.Trees.load(spark, str(tmp_path / "model"))
    assert (jobs.select(again.probability(jobs).alias("p")).toPandas().p == a.p).all()


def test_reasons_are_shapley_values(jobs):
    """Compared with all subsets of known inputs, each tree followed by hand."""
    model = boosting.fit_trees(jobs, INPUTS, ["queue"], F.lit(1.0), 6, 3, 0.5, 10**6)
    rows = jobs.limit(20).toPandas()
    bins = model.binning.bins(rows)
    n_rows = model.nodes["n_rows"].to_numpy()

    def value(node, x, known):
        i = model.input[node]
        if i < 0:
            return model.value[node]
        left, right = model.left[node], model.right[node]
        if i in known:
            return value(left if model.goes_left(np.array(node), x[i]) else right, x, known)
        return (n_rows[left] * value(left, x, known) + n_rows[right] * value(right, x, known)) / n_rows[node]

    base, got = reasons.contributions(model, bins)
    total = lambda x, known: sum(value(r, x, known) for r in model.roots)
    assert math.isclose(base, total(bins[0], ()))
    for x, row in zip(bins, got):
        for i in range(3):
            orders = list(itertools.permutations(range(3)))
            want = sum(total(x, {*o[: o.index(i)], i}) - total(x, set(o[: o.index(i)])) for o in orders) / len(orders)
            assert math.isclose(row[i], want, abs_tol=1e-9)
    out = reasons.prediction_reasons(jobs, "S", model)
    assert out.count() == 3 * jobs.count() and reasons.prediction_reasons(jobs, "C", model).count() == 0


def test_alerts_miss_few_failures(spark):
    rows = [("S", str(i), 1, i / 100) for i in range(40)] + [("S", "n", 0, 0.0), ("C", "1", 1, 0.5)]
    validation = spark.createDataFrame(rows, "cluster string, jid string, label int, probability double")
    limits = decisions.alert_thresholds(validation, ["S", "C", "Anvil"])
    assert {r["cluster"]: tuple(r)[1:] for r in limits.collect()} == {"S": (40, 0.03), "C": (1, None), "Anvil": (0, None)}
    scores = spark.createDataFrame([("a", "S", 0.03), ("b", "S", 0.02), ("c", "S", None), ("d", "C", 0.0)], "row_id string, cluster string, failure_probability double")
    assert {r["row_id"]: r["alert"] for r in decisions.guaranteed_alerts(scores, limits).collect()} == {"a": True, "b": False, "c": True, "d": True}


def test_average_precision_with_ties_and_missing_scores(spark):
    rows = [("S", 0.9, 1), ("S", 0.8, 0), ("S", 0.8, 1), ("S", 0.4, 0), ("S", 0.2, 1), ("C", None, 1), ("C", 0.1, 0)]
    clusters = spark.createDataFrame([("S",), ("C",), ("Anvil",)], "cluster string")
    got = {r["cluster"]: tuple(r)[1:] for r in metrics.average_precision(spark.createDataFrame(rows, "cluster string, score double, label int"), clusters).collect()}
    assert got["S"][:2] == (5, 3) and math.isclose(got["S"][2], 34 / 45)
    assert got["C"] == (2, 1, 0.5) and got["Anvil"] == (0, 0, None)


def test_repeated_scores_give_one_prediction(spark):
    required = spark.createDataFrame([("S_1",), ("S_1",), ("S_2",)], "row_id string")
    scores = spark.createDataFrame([("S_1", 0.4), ("S_1", 0.2), ("S_1", None), ("S_9", 0.1)], "row_id string, failure_probability double")
    rates = spark.createDataFrame([("S", 0.3)], "cluster string, base_rate double")
    got = predictions.assemble_predictions(required, scores, rates).collect()
    assert sorted((r["row_id"], r["failure_probability"], r["origin"]) for r in got) == [("S_1", 0.2, "model"), ("S_2", 0.3, "fallback")]


def test_siblings_share_the_counting(monkeypatch):
    """Made-up bins: with many rows, half of a split node's rows at most are counted again, and the trees stay the same."""
    rng = np.random.default_rng(5)
    inputs = ("a", "b", "c")
    binning = boosting.Binning(inputs, {c: [float(i) for i in range(14)] for c in inputs}, {})
    bins = rng.integers(0, 16, (4_000, 3)).astype(np.uint8)
    label = (bins[:, 0] + bins[:, 1] + rng.normal(0, 4, len(bins)) > 15).astype(float)
    plain, counted = boosting._sums, []
    monkeypatch.setattr(boosting, "_sums", lambda columns, sizes, rows, *rest: counted.append(len(rows)) or plain(columns, sizes, rows, *rest))
    grown = []
    for many in (10**9, 1):
        monkeypatch.setattr(boosting, "MANY_ROWS", many)
        grown.append((boosting.grow_trees(bins, label, np.ones(len(bins)), binning, 3, 4, 0.1, lambda x: x), sum(counted)))
        counted.clear()
    (all_rows, n_all), (shared, n_shared) = grown
    assert n_shared < 0.75 * n_all
    assert all_rows["input"].equals(shared["input"]) and all_rows["n_rows"].equals(shared["n_rows"])
    assert np.allclose(all_rows["value"], shared["value"])


def test_reasons_are_worked_out_on_all_cores(spark):
    """Made-up jobs in a single file."""
    binning = boosting.Binning(("a",), {"a": [1.0]}, {})
    bins = np.array([[1], [2]] * 20)
    trees = boosting.Trees(binning, boosting.grow_trees(bins, bins[:, 0] - 1.0, np.ones(40), binning, 2, 1, 0.1, lambda x: x))
    jobs = spark.createDataFrame([("S", str(i), float(i % 3)) for i in range(200)], "cluster string, jid string, a double").coalesce(1)
    got = reasons.prediction_reasons(jobs, "S", trees)
    assert got.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert got.count() == 200


def test_inputs_counted_together_give_the_same_sums(monkeypatch):
    """Made-up bins of inputs with few and with many levels."""
    rng = np.random.default_rng(6)
    sizes = np.array([2, 300, 256, 2, 40, 256])
    columns = np.stack([rng.integers(0, s, 5_000) for s in sizes]).astype(np.uint16)
    rows, n_in = rng.permutation(5_000)[:4_000], np.array([3_000, 0, 900, 100])
    g, h = rng.normal(size=5_000), rng.random(5_000)
    plain = boosting._sums(columns, sizes, rows, n_in, g, h)
    monkeypatch.setattr(boosting, "JOINED_ROWS", 500)
    joined = boosting._join_inputs(columns, sizes)
    assert len(joined) < len(sizes) and sorted(i for inputs, _ in joined for i in inputs) == list(range(len(sizes)))
    assert np.allclose(boosting._sums(columns, sizes, rows, n_in, g, h, joined), plain)


def test_a_few_million_rows_need_no_exchange(jobs, monkeypatch):
    """No exchange of a second each, that is: the tasks share the rows, as one alone would take the longer the more there are."""
    binning, _ = boosting.find_binning(jobs, INPUTS, ["queue"])
    monkeypatch.setattr(boosting, "find_binning", lambda *_: (binning, 3_000_000))
    barriers, plain = [], type(jobs).mapInPandas
    monkeypatch.setattr(type(jobs), "mapInPandas", lambda self, f, schema, barrier=False: barriers.append(barrier) or plain(self, f, schema, barrier))
    models.fit_cluster(jobs, ["size", "load", "queue"], ["queue"], models.BoostParams(trees=1, depth=2))
    assert barriers == [True]


def test_tasks_that_exchange_files_grow_the_same_trees(tmp_path):
    """Made-up bins, dealt to three tasks, which leave only the files of their last two exchanges."""
    rng = np.random.default_rng(7)
    binning = boosting.Binning(("a", "b"), {"a": [float(i) for i in range(14)]}, {"b": list("vwxyz")})
    bins = np.stack([rng.integers(0, 16, 3_000), rng.integers(0, 6, 3_000)], axis=1).astype(np.uint8)
    label = (bins[:, 0] + 3 * (bins[:, 1] % 2) + rng.normal(0, 3, len(bins)) > 10).astype(float)
    alone = boosting.grow_trees(bins, label, np.ones(len(bins)), binning, 5, 4, 0.1, lambda x: x)

    def task(k):
        add, mine = boosting._sum_by_files(str(tmp_path / "sums"), k, 3), slice(k, None, 3)
        return boosting.grow_trees(bins[k::3], label[k::3], np.ones(1_000), binning, 5, 4, 0.1, add, mine)

    start = time.monotonic()
    with ThreadPoolExecutor(3) as pool:
        grown = list(pool.map(task, range(3)))
    assert time.monotonic() - start < 10  # 40 exchanges
    for nodes in grown:
        assert nodes[["tree", "node", "input", "goes_left", "n_rows"]].equals(alone[["tree", "node", "input", "goes_left", "n_rows"]])
        assert np.allclose(nodes["value"], alone["value"])
    assert len(list((tmp_path / "sums").iterdir())) == 6


def test_threads_ship_the_package_once(spark, monkeypatch):
    written, plain = [], session._package_zip
    monkeypatch.setattr(session, "_shipped", set())
    monkeypatch.setattr(session, "_package_zip", lambda: written.append(time.sleep(0.2)) or plain())
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(session.ship_package, [spark] * 4))
    assert len(written) == 1
