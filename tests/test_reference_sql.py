"""Every job that has reference SQL returns what the SQL returns, in DuckDB."""

import os

import pytest

import oracle
from conftest import data_dir
from tagwright.plans import model_jobs, queries, reference_sql, reports
from tagwright.streaming import queries as stream_queries

MODULES = (queries, reports, model_jobs, stream_queries)


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, folder, name):
    path = data_dir(folder)
    if not os.path.exists(os.path.join(path, "question_posts.parquet")):
        pytest.skip(f"no question tables in {folder}")
    con = oracle.duck(path)
    problems = oracle.compare(job(name)(spark, path), con, reference_sql.load(name))
    assert not problems, problems
