"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from failcast.plans import insight_jobs, jobs, runtime_jobs
from helpers import SQL_DIR, assert_same, reference

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _job(name):
    for module in (jobs, runtime_jobs, insight_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, sf001, name):
    actual = _job(name)(spark, sf001).toPandas()
    assert_same(actual, reference(sf001, name))
