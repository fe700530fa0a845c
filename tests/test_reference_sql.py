"""Every query with reference SQL gives the same rows in Spark and in DuckDB."""

from __future__ import annotations

import os

import pytest

from tests.compare import differences
from tests.conftest import data_dir
from trendwell.plans import jobs
from trendwell.plans.reference_sql import REFERENCE_SQL

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, path)
    problem = differences(df, path, REFERENCE_SQL[name])
    assert problem is None, f"{name} on {folder}: {problem}"
