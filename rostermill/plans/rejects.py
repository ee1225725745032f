"""Dry runs that report the rows a load would reject or skip, without modifying target tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.core.scratch import materialize
from rostermill.functions.numbers import to_long
from rostermill.hr import feeds
from rostermill.hr.quality import find_unapplied_corrections
from rostermill.hr.schema import (
    ASSIGNMENT_BATCH,
    DEPARTMENTS,
    EMPLOYEE_BATCH,
    EMPLOYEES,
    PROJECT_BATCH,
    PROJECTS,
    STORED_TABLES,
)
from rostermill.operators.columns import labelled_union
from rostermill.operators.joins import join_group_summary, flag_key_exists
from rostermill.operators.validation import CheckedBatch, violation_counts
from rostermill.sources.loader import count_batch_rows
from rostermill.sources.store import Store
from rostermill.sources.tables import read_feed, read_table, read_tables


def find_employee_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine employee rows that would fail the load and return them with batch row counts."""
    feed = read_feed(spark, data_dir, EMPLOYEE_BATCH)
    employees, departments = read_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    rejects = feeds.get_rejected_employees(
        feeds.validate_employee_feed(feed, departments), employees
    )
    quarantined = Store(spark, output_dir).publish("quarantined_employee_rows", rejects)
    failed_batch_rows = join_group_summary(
        feed, quarantined.select("batch_id").distinct(), ["batch_id"], "left_semi"
    )
    return join_group_summary(
        quarantined, count_batch_rows(failed_batch_rows), ["batch_id"]
    ).select(
        "row_seq",
        "batch_id",
        "employee_id",
        "name",
        "department_id",
        "reason",
        "batch_rows",
    )


def find_project_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine missing, unparseable or out-of-range project values that would fail the load."""
    rejects = CheckedBatch(
        read_table(spark, data_dir, PROJECT_BATCH), PROJECTS
    ).rejects()
    quarantined = Store(spark, output_dir).publish("quarantined_project_rows", rejects)
    raw_values = F.map_from_arrays(
        F.lit(PROJECTS.sent_columns), F.array(*PROJECTS.sent_columns)
    )
    raw_value = raw_values[F.col("column_name")].alias("sent_value")
    return quarantined.select("row_seq", "batch_id", "column_name", "reason", raw_value)


def find_assignment_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine assignments with a null or unmatched foreign key.

    Unmatched employee IDs that appear in the employee feed get the reason ``awaiting_load``.
    """
    feed = read_feed(spark, data_dir, ASSIGNMENT_BATCH)
    employees, projects, employee_feed = read_tables(
        spark, data_dir, EMPLOYEES, PROJECTS, EMPLOYEE_BATCH
    )
    rejects = feeds.validate_assignment_feed(feed, employees, projects).rejects()
    incoming_ids = materialize(
        employee_feed.selectExpr("employee_id AS sent_id").distinct()
    )
    join_key = to_long(F.col("employee_id"), feed.schema["employee_id"].dataType)
    flagged = flag_key_exists(
        rejects.withColumn("sent_id", join_key), incoming_ids, "sent_id", "announced"
    )
    reason = F.expr(
        "if(column_name = 'employee_id' AND announced, 'awaiting_load', reason)"
    )
    classified = flagged.withColumn("reason", reason).select(*rejects.columns)
    quarantined = Store(spark, output_dir).publish(
        "quarantined_assignment_rows", classified
    )
    return quarantined.drop("entered_at", "role_on_project")


def skipped_employee_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates that an insert-only load skips, one row per differing value."""
    return find_unapplied_corrections(
        *read_tables(spark, data_dir, EMPLOYEES, EMPLOYEE_BATCH)
    )


def check_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows violating each primary-key, unique, not-null and foreign-key constraint.

    Parquet does not enforce constraints, so run this on tables written outside the load jobs.
    """
    dfs = read_tables(spark, data_dir, *STORED_TABLES)
    tables = {spec.name: df for spec, df in zip(STORED_TABLES, dfs)}
    counts = {
        t.name: violation_counts(tables[t.name], t, tables) for t in STORED_TABLES
    }
    return labelled_union(counts, "table_name")
