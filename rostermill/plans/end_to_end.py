"""Restartable end-to-end pipeline: load, validate, prepare and report."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.core.filesystem import short_digest
from rostermill.core.parallel import run_concurrently
from rostermill.hr import feeds, pay, quality, views
from rostermill.hr.schema import (
    DEPARTMENT_BATCH,
    DEPARTMENTS,
    EMPLOYEE_BATCH,
    EMPLOYEES,
)
from rostermill.operators import profiling
from rostermill.operators.cleaning import ANY_ISSUE, issue_columns
from rostermill.operators.columns import make_struct, stack, union_all
from rostermill.operators.merging import max_id
from rostermill.operators.summaries import merge_aggregates, partial_aggregates
from rostermill.sources.loader import Loader, open_loader
from rostermill.sources.store import Store
from rostermill.sources.tables import read_feeds, read_tables

_AVERAGED_COLUMNS = ("years_of_service", "salary_scaled")


def hr_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Load departments and employees, validate and clean them, build features and write all reports.

    Rows are loaded raw and cleaned once, together with the existing rows, so the data quality
    reports reflect the source data. A rerun with the same directories skips outputs already
    written. Returns headcount, issue count, salary and tenure per department and position.
    """
    feed_specs = DEPARTMENT_BATCH, EMPLOYEE_BATCH
    loader = open_loader(
        spark, data_dir, output_dir, "end-to-end", *feed_specs, DEPARTMENTS, EMPLOYEES
    )
    _load_feeds(loader, *read_feeds(spark, data_dir, *feed_specs))

    # Reports are generated once per combination of the two table states and the as-of date.
    store, as_of = loader.store, as_of or date.today()
    employees = store.table(EMPLOYEES)
    departments = store.table(DEPARTMENTS)
    step_id = short_digest(employees.state(), departments.state(), str(as_of))
    return _write_reports(
        store,
        _prepare_analysis_table(
            store, employees.read(), departments.read(), as_of, step_id
        ),
        step_id,
    )


def write_all_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Validate and prepare the stored employees and write all reports, without loading any feeds."""
    employees, departments = read_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    store = Store(spark, output_dir)
    return _write_reports(
        store, _prepare_analysis_table(store, employees, departments, as_of)
    )


def _load_feeds(
    loader: Loader, department_feed: DataFrame, employee_feed: DataFrame
) -> None:
    """Create missing tables, upsert the departments and insert the employees."""
    feeds.create_tables(loader.store)
    # Include ids referenced by employees so a new department never matches an orphaned foreign key.
    max_department_id = max_id(
        union_all(map(loader.before, (DEPARTMENTS, EMPLOYEES))), "department_id"
    )
    # Employees are validated against the pre-run departments, so both loads can run concurrently.
    run_concurrently(
        loader.store.spark,
        lambda: feeds.load_departments(loader, department_feed, max_department_id),
        lambda: feeds.load_employees(loader, employee_feed),
    )


def _prepare_analysis_table(
    store: Store,
    employees: DataFrame,
    departments: DataFrame,
    as_of: date | None,
    step_id: str | None = None,
) -> DataFrame:
    """Write the pre-cleaning quality checks and the analysis table, and return that table."""
    checks = quality.checks_before_cleaning(employees, departments)

    def prepare() -> DataFrame:
        return views.prepared(employees, departments, as_of)

    _, prepared = run_concurrently(
        store.spark,
        lambda: store.publish("checks_before_cleaning", checks, step_id),
        lambda: store.publish("prepared_employees", prepare, step_id),
    )
    return prepared


def _write_reports(
    store: Store, prepared: DataFrame, step_id: str | None = None
) -> DataFrame:
    """Write all reports concurrently and return the overview.

    Only the profiling reports scan the prepared rows. The rest use one small pre-aggregated table.
    """

    def make_publish_task(
        name: str, build_report: Callable[[DataFrame], DataFrame], source: DataFrame
    ) -> Callable:
        return lambda: store.publish(name, lambda: build_report(source), step_id)

    def write_aggregate_reports() -> DataFrame:
        cells = store.publish("report_cells", _cells(prepared), step_id)
        overview, *_ = run_concurrently(
            store.spark,
            make_publish_task("department_position_overview", _overview, cells),
            make_publish_task("top_positions", pay.best_paid_positions, cells),
            make_publish_task(
                "salary_by_position_year", pay.position_year_matrix, cells
            ),
            make_publish_task(
                "nulls_after_cleaning", partial(_null_counts, prepared.columns), cells
            ),
            make_publish_task(
                "ranked_issues", partial(quality.ranked_issues, count=_total), cells
            ),
            lambda: pay.publish_department_matrix(store, lambda: cells, step_id),
        )
        return overview

    def write_numeric_and_date_profiles() -> None:
        get_profiles = cache(lambda: profiling.describe_numbers_and_dates(prepared))
        store.publish("numeric_description", lambda: get_profiles()[0], step_id)
        store.publish("temporal_description", lambda: get_profiles()[1], step_id)

    write_categorical_profile = make_publish_task(
        "categorical_description", profiling.describe_labels, prepared
    )
    return run_concurrently(
        store.spark,
        write_aggregate_reports,
        write_numeric_and_date_profiles,
        write_categorical_profile,
    )[0]


def _cells(prepared: DataFrame) -> DataFrame:
    """Pre-aggregate salary, feature sums, issues and nulls by department, position and start year."""
    return partial_aggregates(
        prepared,
        "salary",
        ["department_name", "location", "position", "start_year"],
        *(F.sum(name).alias(name) for name in _AVERAGED_COLUMNS),
        *(
            F.count_if(flag).alias(flag)
            for flag in (*issue_columns(prepared), ANY_ISSUE)
        ),
        *(
            F.count_if(F.isnull(name)).alias(f"nulls_in_{name}")
            for name in prepared.columns
        ),
    )


def _total(counts: Column | str) -> Column:
    return F.coalesce(F.sum(counts), F.lit(0))


def _null_counts(columns: Sequence[str], cells: DataFrame) -> DataFrame:
    counts = (
        make_struct(column_name=name, null_count=_total(f"nulls_in_{name}"))
        for name in columns
    )
    return cells.select(stack(counts))


def _overview(cells: DataFrame) -> DataFrame:
    group_keys = ["department_name", "position", "location"]
    totals = (F.sum(name).alias(name) for name in (ANY_ISSUE, *_AVERAGED_COLUMNS))
    return merge_aggregates(
        cells.filter("department_name IS NOT NULL"), "salary", group_keys, *totals
    ).select(
        *group_keys,
        F.col("row_count").alias("employee_count"),
        F.col(ANY_ISSUE).alias("issue_count"),
        "avg_salary",
        *(
            (F.col(name) / F.col("row_count")).alias(f"avg_{name}")
            for name in _AVERAGED_COLUMNS
        ),
    )
