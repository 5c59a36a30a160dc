"""Tests that each job with an exact expected result matches its DuckDB reference query."""

import pytest

from tests.restatements import REFERENCE_QUERIES
from tests.support import simulate_large_data, assert_matches_sql

parametrize_all_jobs = pytest.mark.parametrize(
    "job", REFERENCE_QUERIES, ids=lambda job: job.__name__
)


@parametrize_all_jobs
def test_generated_tables(spark, sample, job):
    assert_matches_sql(job(spark, sample), sample, REFERENCE_QUERIES[job])


@parametrize_all_jobs
def test_edge_case_tables_on_large_data_code_paths(spark, awkward, job):
    with simulate_large_data(spark):
        assert_matches_sql(job(spark, awkward), awkward, REFERENCE_QUERIES[job])


@parametrize_all_jobs
def test_empty_tables(spark, empty, job):
    assert_matches_sql(job(spark, empty), empty, REFERENCE_QUERIES[job])
