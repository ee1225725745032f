"""Tests comparing jobs with exact results to DuckDB SQL on sample, edge-case and empty tables."""

import inspect

import pytest
from rostermill.operators.imputation import NothingToImputeFrom
from rostermill.plans import (
    rejects,
)
from rostermill.streaming import jobs as streaming
from rostermill.streaming import jobs_sql as streaming_sql
from tests.support import AS_OF, assert_matches_sql


def test_stream_upsert_projects_matches_sql_except_generated_ids(spark, any_data):
    projects_df = streaming.stream_upsert_projects(spark, any_data).drop("project_id")
    assert_matches_sql(
        projects_df, streaming_sql.STREAMED_PROJECTS_WITHOUT_IDS, any_data
    )


def test_stream_prepare_employees_matches_sql(spark, populated_data):
    prepared_df = streaming.stream_prepare_employees(spark, populated_data, as_of=AS_OF)
    assert_matches_sql(prepared_df, streaming_sql.PREPARED_FEED_ROWS, populated_data)


def test_stream_prepare_employees_fails_without_stored_salaries(spark, empty_data):
    with pytest.raises(NothingToImputeFrom):
        streaming.stream_prepare_employees(spark, empty_data)
