"""Change points, shrunken rates and similar jobs against plain versions."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from failcast.operators import change_points, profiles, similar_jobs
from failcast.plans import insight_jobs, tables


def _cheapest(x, weight=3.0):
    """Every division of a short series, cheapest first; ties by number of segments, then earliest cuts."""
    n = len(x)
    noise = sum((b - a) ** 2 for a, b in zip(x, x[1:])) / (2 * (n - 1)) if n > 1 else 0.0
    best = None
    for count in range(n):
        for cuts in itertools.combinations(range(1, n), count):
            edges = [0, *cuts, n]
            cost = sum(float(((x[a:b] - x[a:b].mean()) ** 2).sum()) for a, b in zip(edges, edges[1:])) + (count + 1) * weight * math.log(n) * noise
            if best is None or cost < best[0] - 1e-9:
                best = (cost, edges[:-1])
    return best[1]


def test_pruned_search_equals_all_divisions():
    rng = np.random.default_rng(8)
    for _ in range(400):
        n = int(rng.integers(1, 12))
        x = rng.integers(0, 4, n).astype(float) if rng.random() < 0.6 else np.repeat(rng.normal(size=3) * 9, 4)[:n] + rng.normal(size=n)
        for weight in (0.3, 3.0):
            assert change_points.segment_starts(x, weight) == _cheapest(x, weight), x


def test_steady_and_long_series():
    assert change_points.segment_starts(np.array([0.1 + 0.2, 0.3, 0.3])) == [0]
    levels = np.repeat([5.0, 50.0, 5.0], 4000) + np.random.default_rng(1).normal(size=12000)
    assert change_points.segment_starts(levels) == [0, 4000, 8000]


def test_segments_cover_every_usable_time(spark, data_root):
    readings = tables.labelled_readings(spark, f"{data_root}/odd")
    got = change_points.signal_change_points(readings).toPandas()
    rows = readings.select("cluster", "jid", "time", "value_cpuuser", "value_block").toPandas()
    for signal in ("value_cpuuser", "value_block"):
        x = rows.dropna(subset=[signal, "time"]).groupby(["cluster", "jid", "time"])[signal].mean()
        for key, series in x.groupby(level=[0, 1]):
            own = got[(got.cluster == key[0]) & (got.jid == key[1]) & (got.signal == signal)].sort_values("segment")
            starts = change_points.segment_starts(series.to_numpy())
            assert own.segment.tolist() == list(range(1, len(starts) + 1)) and own.n_times.sum() == len(series)
            assert own.from_time.tolist() == [series.index[s][2] for s in starts]
            assert np.allclose(own.level, [p.mean() for p in np.split(series.to_numpy(), starts[1:])])


def _plain_likelihood(n, k, a, b):
    rising = lambda x, c: math.lgamma(x + c) - math.lgamma(x)
    return sum(rising(a, y) + rising(b, m - y) - rising(a + b, m) for m, y in zip(n, k))


@pytest.mark.parametrize("cell_rows", [similar_jobs.CELL_ROWS, 8])
def test_similar_jobs_against_all_pairs(spark, sf001, monkeypatch, cell_rows):
    monkeypatch.setattr(similar_jobs, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(similar_jobs, "TOGETHER", 60)
    got = insight_jobs.similar_past_jobs(spark, sf001).toPandas()
    ends = tables.labelled_readings(spark, sf001).groupBy("cluster", "jid").agg(F.min("end_time").alias("end_time"))
    past = profiles.labelled_profiles(tables.labelled_readings(spark, sf001)).join(ends, ["cluster", "jid"]).toPandas()
    new = profiles.unlabelled_profiles(tables.scoring_readings(spark, sf001)).toPandas()
    inputs, hits, total = profiles.numeric_features(), 0, 0
    assert len(inputs) == 42
    for cluster, mine in new.groupby("cluster"):
        own = past[past.cluster == cluster].sort_values("jid")
        x, q = own[inputs].astype(float), mine[inputs].astype(float)
        std = x.std(ddof=0).where(x.min() < x.max())
        x, q = (((t - own[inputs].astype(float).mean()) / std).fillna(0).to_numpy() for t in (x, q))
        for row, start, jid in zip(q, mine.start_time, mine.jid):
            d = np.where(own.end_time < start, np.sqrt(((x - row) ** 2).sum(axis=1)), np.inf)
            want = {own.jid.iloc[i]: d[i] for i in np.argsort(d, kind="stable")[:10] if np.isfinite(d[i])}
            found = got[got.row_id == f"{cluster}_{jid}"].sort_values("rank")
            assert found["rank"].tolist() == list(range(1, len(want) + 1))
            assert np.allclose(found.distance, [d[own.jid.to_numpy() == p].item() for p in found.past_jid], atol=1e-6)
            hits, total = hits + len(want.keys() & set(found.past_jid)), total + len(want)
    assert total and hits >= 0.9 * total
