"""Every SQL-checkable job equals its DuckDB statement on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

import peakline.catalog as catalog
from peakline.oracles import all_sql
from sqlcheck import compare

JOBS = sorted(n for n in all_sql() if hasattr(catalog, n))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    problems = compare(getattr(catalog, name)(spark, data_dir), data_dir, all_sql()[name])
    assert not problems, "\n".join(problems)
