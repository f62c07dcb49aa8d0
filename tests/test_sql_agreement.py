"""Tests that each job with a reference SQL query matches that query's result in DuckDB."""

from functools import partial

import pytest

from millrace.plans import (
    compression,
    compression_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    incremental,
    incremental_sql,
    preparation,
    preparation_sql,
    text_data,
    text_data_sql,
)
from millrace.session import session_settings
from tests.helpers import TINY_LIMITS, assert_same_table, run_sql, run_concurrently

SQL_MODULES = {
    preparation: preparation_sql,
    features: features_sql,
    incremental: incremental_sql,
    evaluation: evaluation_sql,
    text_data: text_data_sql,
    compression: compression_sql,
}

CASES = {
    name.lower(): (getattr(job_module, name.lower()), query)
    for job_module, sql_module in SQL_MODULES.items()
    for name, query in vars(sql_module).items()
    if name.isupper() and not name.startswith("_") and hasattr(job_module, name.lower())
}


@pytest.fixture(scope="module")
def results(request, spark, medium_dir, awkward_dir):
    """Run each selected case in Spark and DuckDB, on the sample data or on the edge-case data with tiny limits."""

    def run_case(name, tables):
        (job, query), session = CASES[name], spark.newSession()
        data_dir, limits = (
            (medium_dir, {}) if tables == "sample" else (awkward_dir, TINY_LIMITS)
        )
        with session_settings(session, limits):
            return job(session, data_dir).toArrow(), run_sql(data_dir, query)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    return run_concurrently(
        {
            (case["name"], case["tables"]): partial(run_case, **case)
            for case in selected_cases
        }
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(results, name, tables):
    assert_same_table(*results[name, tables].result())
