"""Jobs that create the HR tables and load the feeds into them.

A load starts from the tables in ``output_dir``, falling back to those in ``data_dir`` if there are
none yet. An interrupted load resumes when rerun. If its feed has new files, or another load has
modified a table it depends on, it starts a new run against the current tables.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.core.parallel import run_concurrently, map_concurrently
from rostermill.core.scratch import materialize
from rostermill.core.spec import TableSpec
from rostermill.hr import acquisition, feeds, uploads, views
from rostermill.hr.schema import (
    ACQUIRED_TABLES,
    ASSIGNMENT_BATCH,
    DEPARTMENT_BATCH,
    DEPARTMENTS,
    EMPLOYEE_BATCH,
    EMPLOYEE_UPLOADS,
    EMPLOYEES,
    FEEDS,
    LEGACY_EMPLOYEES,
    PROJECT_BATCH,
    PROJECTS,
    STORED_TABLES,
)
from rostermill.hr.synthetic import build_seed_department_feed
from rostermill.operators.columns import union_all
from rostermill.operators.history import build_version_history
from rostermill.operators.merging import assign_ids, apply_changes
from rostermill.operators.profiling import column_counts
from rostermill.operators.validation import CheckedBatch
from rostermill.sources.loader import SOURCE_SEQ, open_loader
from rostermill.sources.store import Store
from rostermill.sources.tables import (
    read_raw_table,
    read_feed,
    read_feeds,
    read_table,
    read_tables,
)


def create_hr_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the four HR tables, populate empty ones from ``data_dir``, and profile their columns."""
    store = Store(spark, output_dir)

    def populate_if_empty(spec: TableSpec) -> None:
        table = store.table(spec)
        if table.read().isEmpty():
            table.replace(read_table(spark, data_dir, spec))

    def describe_table(spec: TableSpec) -> DataFrame:
        column = F.col("column_name")
        return column_counts(store.table(spec).read()).select(
            F.lit(spec.name).alias("table_name"),
            column,
            "ordinal",
            "data_type",
            column.isin(*spec.key).alias("is_key"),
            column.isin(*filter(spec.is_required, spec.columns)).alias("is_required"),
            "row_count",
            "non_null_count",
        )

    feeds.create_tables(store)
    map_concurrently(spark, populate_if_empty, STORED_TABLES)
    # Every downstream job starts by repeating this call; the returned counts show it drops no rows.
    feeds.create_tables(store)
    return union_all(map(describe_table, STORED_TABLES))


def seed_departments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the five seed departments into the departments table."""
    loader = open_loader(
        spark, data_dir, output_dir, "starter-departments", DEPARTMENTS
    )
    return feeds.load_departments(loader, build_seed_department_feed(spark))


def upsert_departments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert department batches by name: update location and budget, or insert with a new id.

    A batch is rejected if it has a null field or a budget outside the int32 range. The latest
    accepted row for each name is kept.
    """
    loader = open_loader(
        spark, data_dir, output_dir, "upsert", DEPARTMENT_BATCH, DEPARTMENTS
    )
    feed = read_feed(spark, data_dir, DEPARTMENT_BATCH)
    return feeds.load_departments(loader, feed)


def upsert_projects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert project batches by name, after parsing their dates and budgets.

    A batch is rejected if a required value is missing, unparseable or out of range. The latest
    accepted row for each name is kept, and a null end date in it overwrites the stored value.
    """
    loader = open_loader(spark, data_dir, output_dir, "upsert", PROJECT_BATCH, PROJECTS)
    feed = read_feed(spark, data_dir, PROJECT_BATCH)
    return feeds.load_projects(loader, feed)


def insert_employees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the first row for each new employee, parsed and clamped but not cleaned.

    A batch is rejected if it has a row without an id or a new employee in an unknown department.
    """
    loader = open_loader(
        spark, data_dir, output_dir, "insert", *feeds.EMPLOYEE_LOAD_TABLES
    )
    feed = read_feed(spark, data_dir, EMPLOYEE_BATCH)
    return feeds.load_employees(loader, feed)


def clean_and_insert_employees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and insert employees, imputing with each batch's median and most frequent date."""
    loader = open_loader(
        spark, data_dir, output_dir, "clean-and-insert", *feeds.EMPLOYEE_LOAD_TABLES
    )
    feed = read_feed(spark, data_dir, EMPLOYEE_BATCH)
    return feeds.load_cleaned_employees(loader, feed)


def insert_assignments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new employee-project assignments, rejecting batches with a null or unknown id."""
    loader = open_loader(
        spark, data_dir, output_dir, "insert", *feeds.ASSIGNMENT_LOAD_TABLES
    )
    feed = read_feed(spark, data_dir, ASSIGNMENT_BATCH)
    return feeds.load_assignments(loader, feed)


def load_all_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all four feeds in dependency order and write combined audit and rejected-row reports."""
    loader = open_loader(
        spark, data_dir, output_dir, "load-all", *FEEDS, *STORED_TABLES
    )
    source_feeds = read_feeds(spark, data_dir, *FEEDS)
    departments, employees, projects, assignments = source_feeds

    def load_departments_and_employees() -> None:
        feeds.load_departments(loader, departments)
        feeds.load_employees(loader, employees)

    def get_rejected_rows(spec: TableSpec) -> DataFrame:
        return loader.output(spec, "rejects").select(
            F.lit(spec.name).alias("table_name"),
            "row_seq",
            "batch_id",
            "column_name",
            "reason",
            F.to_json(
                F.struct(*spec.sent_columns), {"ignoreNullFields": "false"}
            ).alias("sent"),
        )

    def publish_union(name: str, dfs: Iterable[DataFrame]) -> DataFrame:
        return loader.store.publish(name, union_all(dfs), loader.run_id)

    run_concurrently(
        spark,
        load_departments_and_employees,
        lambda: feeds.load_projects(loader, projects),
    )
    feeds.load_assignments(loader, assignments)
    _, audit = run_concurrently(
        spark,
        lambda: publish_union("load_rejects", map(get_rejected_rows, STORED_TABLES)),
        lambda: publish_union(
            "load_audit", map(loader.audit, STORED_TABLES, source_feeds)
        ),
    )
    return audit


def load_text_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load office uploads with string ids, salaries and dates into employees and assignments.

    Each office's date format is inferred from its own rows. An unparseable employee id, a new
    employee in an unknown department, or an unparseable or unknown project id causes only that
    batch to be rejected. Returns every employee with their project count after the load.
    """
    loader = open_loader(
        spark, data_dir, output_dir, "uploads", EMPLOYEE_UPLOADS, *STORED_TABLES
    )
    employees, assignments = uploads.load_uploads(
        loader, read_feed(spark, data_dir, EMPLOYEE_UPLOADS)
    )
    project_counts = assignments.groupBy("employee_id").agg(
        F.count("*").alias("project_count")
    )
    return employees.join(project_counts, "employee_id", "left").fillna(
        {"project_count": 0}
    )


def merge_acquired_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge an acquired company's unvalidated tables into the store and return all assignments.

    Invalid and duplicate rows are quarantined individually. Departments and projects are matched by
    name and their source ids are remapped. Existing employees and assignments are never updated.
    """
    loader = open_loader(
        spark, data_dir, output_dir, "merge", *ACQUIRED_TABLES, *STORED_TABLES
    )
    acquired = read_tables(spark, data_dir, *ACQUIRED_TABLES)
    departments, employees, projects, assignments = acquisition.merge_acquired_tables(
        loader, *acquired
    )
    return views.join_assignment_details(
        assignments, employees.drop(SOURCE_SEQ), departments, projects, SOURCE_SEQ
    )


def migrate_legacy_employees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the legacy export and the employee table to the current employee schema.

    ``is_dirty`` is added as false only if the column is missing. Salaries become integers or null.
    """
    store = Store(spark, output_dir)

    def migrate(spec: TableSpec) -> DataFrame:
        migrated = feeds.migrate_employees(read_raw_table(spark, data_dir, spec))
        published = store.publish(f"{spec.name}_migrated", migrated)
        return published.select(F.lit(spec.name).alias("source_table"), "*")

    return union_all(map_concurrently(spark, migrate, [LEGACY_EMPLOYEES, EMPLOYEES]))


def assign_project_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential surrogate keys to new projects in first-seen order; keep existing ids."""
    existing_keys = read_table(spark, data_dir, PROJECTS).select(
        "project_name", "project_id"
    )
    named_rows = read_table(spark, data_dir, PROJECT_BATCH).filter(
        "project_name IS NOT NULL"
    )
    distinct_names = named_rows.groupBy("project_name").agg(
        F.min("row_seq").alias("first_row_seq")
    )
    assigned_keys = assign_ids(
        distinct_names, existing_keys, PROJECTS.unique, "project_id", "first_row_seq"
    )
    unmatched_defaults = {
        "is_new": F.lit(False),
        "first_row_seq": F.lit(None).cast("long"),
    }
    return apply_changes(
        existing_keys.withColumns(unmatched_defaults), assigned_keys, PROJECTS.key
    )


def audit_employee_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows inserted and skipped per employee batch, with table row counts before and after."""
    tables = read_tables(spark, data_dir, EMPLOYEE_BATCH, EMPLOYEES, DEPARTMENTS)
    return feeds.audit_employee_batches(*tables)


def project_change_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 project history, retaining every version the upsert would overwrite."""
    existing_projects = read_table(spark, data_dir, PROJECTS)
    checked_batch = CheckedBatch(read_table(spark, data_dir, PROJECT_BATCH), PROJECTS)
    rejected_batch_ids = materialize(
        checked_batch.rejects().select("batch_id").distinct()
    )
    project_rows = union_all(
        [
            existing_projects,
            checked_batch.rows().join(rejected_batch_ids, "batch_id", "left_anti"),
        ]
    )
    tracked_columns = ["project_type", "start_date", "end_date", "budget"]
    history = build_version_history(
        project_rows, PROJECTS.unique, "row_seq", tracked_columns
    )
    return Store(spark, output_dir).publish("project_history", history)
