"""Every job that has reference SQL gives the same rows as DuckDB running that SQL.

The SQL files live beside the code of each job; DuckDB runs them over the
same Parquet tables, registered as views under their own names.
"""

from __future__ import annotations

import pytest

from compare import data_folder, diff_rows
from ranscope import jobs
from ranscope.reference_sql import load_reference_sql

SQL = load_reference_sql()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, scale):
    job = getattr(jobs, name)
    folder = data_folder(scale)
    report = diff_rows(job(spark, folder), SQL[name], folder)
    assert report == "", f"{name} at {scale}: {report}"
