"""Validation and loading of the HR feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.core.parallel import map_concurrently
from rostermill.core.scratch import materialize
from rostermill.hr.rules import EMPLOYEE_CLEANER
from rostermill.hr.schema import (
    ASSIGNMENT_BATCH,
    DEPARTMENTS,
    EMPLOYEE_BATCH,
    EMPLOYEE_PROJECTS,
    EMPLOYEES,
    PROJECTS,
    STORED_TABLES,
)
from rostermill.operators.columns import add_missing_columns, coerce, conform_to_schema
from rostermill.operators.joins import flag_key_exists
from rostermill.operators.merging import get_new_rows
from rostermill.operators.ordering import SlicedWindow
from rostermill.operators.validation import CheckedBatch
from rostermill.sources.loader import Loader, count_batch_rows
from rostermill.sources.store import Store

# Only employee loads clamp numbers that overflow; the other loads reject them.
CLAMPED_COLUMNS = ("employee_id", "salary", "department_id")

# All input tables that determine the result of each insert.
EMPLOYEE_LOAD_TABLES = (EMPLOYEE_BATCH, EMPLOYEES, DEPARTMENTS)
ASSIGNMENT_LOAD_TABLES = (ASSIGNMENT_BATCH, EMPLOYEE_PROJECTS, EMPLOYEES, PROJECTS)


def create_tables(store: Store) -> None:
    """Create any missing HR tables as empty tables, leaving existing ones unchanged."""
    map_concurrently(
        store.spark, lambda spec: store.table(spec).create(), STORED_TABLES
    )


def migrate_employees(employees: DataFrame) -> DataFrame:
    """Idempotently migrate any version of the employee table to the current schema."""
    backfilled_df = add_missing_columns(employees, EMPLOYEES.defaults)
    return conform_to_schema(
        coerce(backfilled_df, EMPLOYEES, clamped=["salary"]), EMPLOYEES
    )


def validate_employee_feed(feed: DataFrame, departments: DataFrame) -> CheckedBatch:
    """Parse and clamp an employee feed, and validate it against the departments table."""
    return CheckedBatch(
        feed, EMPLOYEES, {DEPARTMENTS.name: departments}, CLAMPED_COLUMNS
    )


def validate_assignment_feed(
    feed: DataFrame, employees: DataFrame, projects: DataFrame
) -> CheckedBatch:
    """Validate an assignment feed against the employees and projects tables."""
    parents = {EMPLOYEES.name: employees, PROJECTS.name: projects}
    return CheckedBatch(feed, EMPLOYEE_PROJECTS, parents)


def get_rejected_employees(
    validated: CheckedBatch, existing_df: DataFrame
) -> DataFrame:
    """Return rows with a null id and new employees with an unknown department, once each.

    The load skips existing employees, so their departments are not validated.
    """
    is_missing_id = F.col("reason").startswith("employee_id")
    return validated.bad_rows(skipping=existing_df).withColumns(
        {
            "column_name": F.when(is_missing_id, "employee_id").otherwise(
                "department_id"
            ),
            "reason": F.when(is_missing_id, "null_employee_id").otherwise(
                "unknown_department"
            ),
        }
    )


def load_departments(
    loader: Loader, feed: DataFrame, ids_above: Column | None = None
) -> DataFrame:
    """Upsert departments by name."""
    validated = CheckedBatch(feed, DEPARTMENTS)
    accepted_df = loader.accept(DEPARTMENTS, validated.rows(), validated.rejects())
    return loader.upsert(DEPARTMENTS, accepted_df, ids_above)


def load_projects(loader: Loader, feed: DataFrame) -> DataFrame:
    """Upsert projects by name."""
    validated = CheckedBatch(feed, PROJECTS)
    return loader.upsert(
        PROJECTS, loader.accept(PROJECTS, validated.rows(), validated.rejects())
    )


def load_employees(loader: Loader, feed: DataFrame) -> DataFrame:
    """Insert new employees without cleaning them.

    Source systems cannot know ids generated by this run, so only pre-existing departments are valid.
    """
    validated = validate_employee_feed(feed, loader.before(DEPARTMENTS))
    rejected_df = get_rejected_employees(validated, loader.before(EMPLOYEES))
    return loader.insert(
        EMPLOYEES, loader.accept(EMPLOYEES, validated.rows(), rejected_df)
    )


def load_cleaned_employees(loader: Loader, feed: DataFrame) -> DataFrame:
    """Clean the feed using per-batch statistics, then insert new employees.

    A batch with no valid salary to impute from is rejected.
    """
    usable_df = EMPLOYEE_CLEANER.keep_usable(feed)
    deduped_df = materialize(
        usable_df.select("batch_id", "row_seq", "start_date", "salary").distinct()
    )
    batch_stats_df = EMPLOYEE_CLEANER.fit_groups(deduped_df, ["batch_id"])
    cleaned_df = EMPLOYEE_CLEANER.apply_groups(feed, batch_stats_df, ["batch_id"])

    departments = loader.before(DEPARTMENTS)
    invalid_df = get_rejected_employees(
        validate_employee_feed(feed, departments), loader.before(EMPLOYEES)
    )
    non_imputable_df = feed.join(
        batch_stats_df.filter("fill_salary IS NOT NULL"), "batch_id", "left_anti"
    )
    error_columns = {
        "column_name": F.lit("salary"),
        "reason": F.lit("no_usable_salary"),
    }
    rejected_df = invalid_df.unionByName(
        non_imputable_df.withColumns(error_columns)
    ).distinct()
    accepted_df = loader.accept(
        EMPLOYEES, validate_employee_feed(cleaned_df, departments).rows(), rejected_df
    )
    return loader.insert(EMPLOYEES, accepted_df)


def load_assignments(loader: Loader, feed: DataFrame) -> DataFrame:
    """Insert new assignments, which may reference employees inserted by this run."""
    employees = loader.store.table(EMPLOYEES).read()
    validated = validate_assignment_feed(feed, employees, loader.before(PROJECTS))
    accepted_df = loader.accept(
        EMPLOYEE_PROJECTS, validated.rows(), validated.rejects()
    )
    return loader.insert(EMPLOYEE_PROJECTS, accepted_df)


def audit_employee_batches(
    feed: DataFrame, employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Dry-run the employee load and return each batch's status and row counts."""
    validated = validate_employee_feed(feed, departments)
    rejected_batches_df = materialize(
        get_rejected_employees(validated, employees).select("batch_id").distinct()
    )
    keys_df = validated.rows().select("employee_id", "row_seq", "batch_id")
    accepted_df = keys_df.join(rejected_batches_df, "batch_id", "left_anti")
    inserted_df = get_new_rows(employees, accepted_df, EMPLOYEES.key, "row_seq")
    insert_counts_df = inserted_df.groupBy("batch_id").agg(
        F.count("*").alias("rows_inserted")
    )
    batch_sizes_df = flag_key_exists(
        count_batch_rows(feed), rejected_batches_df, "batch_id", "refused"
    )
    batches_df = batch_sizes_df.join(insert_counts_df, "batch_id", "left").fillna(
        {"rows_inserted": 0}
    )
    window = SlicedWindow(["batch_id"])
    running_totals_df = window.running_total(
        window.slice(batches_df), F.col("rows_inserted"), "so_far"
    )
    existing_count = employees.agg(F.count("*")).scalar()
    return running_totals_df.withColumn(
        "rows_after", existing_count + F.col("so_far")
    ).selectExpr(
        "batch_id",
        "NOT refused AS accepted",
        "batch_rows",
        "rows_inserted",
        "if(refused, 0, batch_rows - rows_inserted) AS rows_skipped",
        "rows_after - rows_inserted AS rows_before",
        "rows_after",
    )
