"""Streaming jobs that process all available feed data in a directory and return their output table.

When rerun with the same ``output_dir``, a job resumes from its checkpoint. To process a landing
directory continuously, pass ``read_feed_stream`` and a handler to ``increments.start`` instead.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rostermill.core.parallel import map_concurrently
from rostermill.hr.schema import ASSIGNMENT_BATCH, EMPLOYEE_BATCH, PROJECT_BATCH
from rostermill.sources.store import Store
from rostermill.streaming.increments import process_available, union_feeds, replay_feed
from rostermill.streaming.loads import (
    AssignmentInserts,
    EmployeeInserts,
    ProjectUpserts,
)
from rostermill.streaming.reports import (
    DailyIssueCounts,
    EmployeePreprocessor,
    LiveSalaries,
)


def stream_insert_employees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new employees from the feed and quarantine invalid rows."""
    store = Store(spark, output_dir, data_dir)
    handler = EmployeeInserts(store)
    process_available(
        store, "insert-employees", replay_feed(store, data_dir, EMPLOYEE_BATCH), handler
    )
    return handler.employees.read()


def stream_upsert_projects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert projects from the feed. Late-arriving rows never overwrite newer ones."""
    store = Store(spark, output_dir, data_dir)
    handler = ProjectUpserts(store)
    process_available(
        store, "upsert-projects", replay_feed(store, data_dir, PROJECT_BATCH), handler
    )
    return handler.projects.read()


def stream_insert_assignments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert assignments from the feed, deferring those whose employee has not arrived yet."""
    store = Store(spark, output_dir, data_dir)
    handler = AssignmentInserts(store)
    feed_specs = ASSIGNMENT_BATCH, EMPLOYEE_BATCH
    assignments, employees = map_concurrently(
        spark, lambda spec: replay_feed(store, data_dir, spec), feed_specs
    )
    combined_feed = union_feeds(assignments=assignments, employees=employees)
    process_available(store, "insert-assignments", combined_feed, handler)
    return handler.pairs.read()


def stream_prepare_employees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Clean, featurize and scale incoming rows using statistics fitted once on the stored table."""
    store = Store(spark, output_dir, data_dir)
    handler = EmployeePreprocessor(store, as_of)
    process_available(
        store,
        "prepare-employees",
        replay_feed(store, data_dir, EMPLOYEE_BATCH),
        handler,
    )
    return handler.prepared.read()


def stream_daily_issue_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count invalid employee feed rows by entry date and sender, including late-arriving rows."""
    store = Store(spark, output_dir, data_dir)
    handler = DailyIssueCounts(store)
    process_available(
        store,
        "daily-issue-counts",
        replay_feed(store, data_dir, EMPLOYEE_BATCH),
        handler,
    )
    return handler.days.read()


def stream_salary_by_department_position(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the average salary by department and position as hires and corrections arrive."""
    store = Store(spark, output_dir, data_dir)
    handler = LiveSalaries(store)
    process_available(
        store, "live-salaries", replay_feed(store, data_dir, EMPLOYEE_BATCH), handler
    )
    return handler.report.read().drop("salary_sum")
