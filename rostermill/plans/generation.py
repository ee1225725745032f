"""Seeded synthetic employee generation and fault injection, sized to match the stored table."""

from pyspark.sql import DataFrame, SparkSession

from rostermill.hr import feeds, synthetic, views
from rostermill.hr.schema import DEPARTMENTS, EMPLOYEES
from rostermill.sources.loader import Loader, to_single_batch_feed
from rostermill.sources.store import Store
from rostermill.sources.tables import read_table

SEED = 42
DIRTY_FRACTION = 0.2


def _row_count(spark: SparkSession, data_dir: str, rows: int | None) -> int:
    return read_table(spark, data_dir, EMPLOYEES).count() if rows is None else rows


def generate_employees(
    spark: SparkSession, data_dir: str, rows: int | None = None, seed: int = SEED
) -> DataFrame:
    """Generate valid employees in existing departments; ``rows`` defaults to the stored count."""
    row_count = _row_count(spark, data_dir, rows)
    departments = read_table(spark, data_dir, DEPARTMENTS)
    return synthetic.generate_valid_employees(spark, row_count, departments, seed)


def mark_dirty(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Flag a random sample of exactly 20% of the employees for fault injection."""
    employee_ids = read_table(spark, data_dir, EMPLOYEES).select("employee_id")
    return synthetic.mark_dirty_rows(employee_ids, DIRTY_FRACTION, seed)


def inject_faults(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Corrupt each row flagged dirty with nulls, an invalid salary, date or title, or all of them."""
    return synthetic.corrupt_dirty_rows(read_table(spark, data_dir, EMPLOYEES), seed)


def generate_and_load_employees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Populate a new store with synthetic employees: generate, corrupt 20%, clean and insert.

    Departments are copied from ``data_dir``, but employees are not. The job is idempotent: a rerun
    generates the same rows and inserts nothing.
    """
    row_count = _row_count(spark, data_dir, rows)
    departments = read_table(spark, data_dir, DEPARTMENTS)
    store = Store(spark, output_dir)
    store.table(DEPARTMENTS).create(departments)
    feeds.create_tables(store)

    stored_departments = store.table(DEPARTMENTS).read()
    dirty_employees = synthetic.generate_dirty_employees(
        spark, row_count, stored_departments, DIRTY_FRACTION, seed
    )
    batch = to_single_batch_feed(dirty_employees, "employee_id")
    feeds.load_employees(
        Loader(store), views.apply_cleaning_rules(batch).select(*batch.columns)
    )
    return store.table(EMPLOYEES).read()
