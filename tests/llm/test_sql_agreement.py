"""Test that the jobs match their reference SQL queries on the sample corpus."""

import pytest

from millrace.llm import jobs, jobs_sql
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.apply_quality_rules, jobs_sql.QUALITY_RULE_VERDICTS),
        (jobs.group_near_duplicates, jobs_sql.NEAR_DUPLICATE_GROUPS),
        (jobs.compress_embeddings, jobs_sql.VECTOR_CODES),
        (jobs.collapse_periodic_runs, jobs_sql.PERIODIC_RUNS),
    ],
    ids=["quality rules", "near duplicates", "vector codes", "periodic runs"],
)
def test_job_matches_reference_sql(spark, medium_dir, job, statement):
    assert_matches_sql(job(spark, medium_dir), medium_dir, statement)
