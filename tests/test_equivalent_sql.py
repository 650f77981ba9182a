"""Check that every job with an equivalent SQL query matches DuckDB's result for that query."""

import pytest

from reknock.catalog import equivalent_sql, jobs
from tests.compare import assert_same_table, run_sql
from tests.plans import run_with_plans, find_unscalable_operators

parametrize_jobs = pytest.mark.parametrize(
    "job",
    [pytest.param(job, id=name) for name, job in jobs().items() if equivalent_sql(job)],
)


def check(job, spark, data_dir):
    result, plans = run_with_plans(lambda: job(spark, data_dir))
    assert_same_table(result.toArrow(), run_sql(data_dir, equivalent_sql(job)))
    assert not find_unscalable_operators(plans)


@parametrize_jobs
def test_matches_sql_on_sample_tables(job, spark, sample_data):
    check(job, spark, str(sample_data / "sf0.01"))


@parametrize_jobs
def test_matches_sql_on_edge_cases_with_large_table_plans(
    job, spark, awkward_dir, as_if_large
):
    check(job, spark, awkward_dir)


@parametrize_jobs
def test_matches_sql_on_empty_tables(job, spark, empty_dir):
    check(job, spark, empty_dir)
