"""Salary and staffing reports. Jobs use cleaned salaries and positions unless noted otherwise."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rostermill.core.parallel import run_concurrently
from rostermill.core.scratch import materialize
from rostermill.hr import feeds, pay, salary_summary, staffing, views
from rostermill.hr.rules import EMPLOYEE_CLEANER
from rostermill.hr.schema import (
    DEPARTMENTS,
    EMPLOYEE_BATCH,
    EMPLOYEE_PROJECTS,
    EMPLOYEES,
    PROJECTS,
)
from rostermill.operators.summaries import summarize
from rostermill.sources.loader import open_loader
from rostermill.sources.store import DataFrameSource, Store
from rostermill.sources.tables import read_feed, read_table, read_tables


def _pay_with_start_year(spark: SparkSession, data_dir: str) -> DataFrame:
    employees = read_table(spark, data_dir, EMPLOYEES)
    cleaned = EMPLOYEE_CLEANER.only("start_date", "salary").clean(employees)
    return pay.preaggregate_salaries(views.with_tenure(cleaned), "start_year")


def _pay_with_department(spark: SparkSession, data_dir: str) -> DataFrame:
    employees, departments = read_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    cleaned = views.with_departments(views.with_clean_salary(employees), departments)
    return pay.preaggregate_salaries(cleaned, "department_name")


def _staffing_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, EMPLOYEE_PROJECTS, EMPLOYEES, PROJECTS)


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raw salaries by raw position and start year to show the impact of dirty data."""
    employees = read_table(spark, data_dir, EMPLOYEES).dropna(
        subset=["position", "start_date"]
    )
    summary = summarize(
        views.with_tenure(employees), "salary", ["position", "start_year"]
    )
    return summary.withColumnRenamed("row_count", "employee_count")


def top_positions_by_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the twelve positions with the highest mean salary."""
    cleaned = views.with_clean_salary(read_table(spark, data_dir, EMPLOYEES))
    return pay.best_paid_positions(pay.preaggregate_salaries(cleaned))


def mean_by_position_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean salary by position and start year, omitting empty groups."""
    return pay.mean_salary_by(
        _pay_with_start_year(spark, data_dir), "position", "start_year"
    )


def mean_by_department_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean salary by department and position, omitting empty groups."""
    partial_aggs = _pay_with_department(spark, data_dir).filter(
        "department_name IS NOT NULL"
    )
    return pay.mean_salary_by(partial_aggs, "department_name", "position")


def pivot_position_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the matrix of mean salary by position and start year, for a grouped bar chart."""
    matrix = pay.position_year_matrix(_pay_with_start_year(spark, data_dir))
    return Store(spark, output_dir).publish("salary_by_position_year", matrix)


def pivot_department_position(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dense matrix of mean salary by department and position, for a heatmap."""
    partial_aggs = _pay_with_department(spark, data_dir)
    return pay.publish_department_matrix(
        Store(spark, output_dir), lambda: materialize(partial_aggs)
    )


def salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a salary histogram, counting imputed values separately because they form a spike."""
    return pay.compute_salary_histogram(read_table(spark, data_dir, EMPLOYEES))


def salary_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each valid salary against the same position, overall and within its department."""
    return pay.compute_salary_benchmarks(read_table(spark, data_dir, EMPLOYEES))


def hiring_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hires, cumulative headcount and mean valid salary by department and start year."""
    return pay.summarize_hiring_cohorts(
        *read_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    )


def department_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payroll with budget by department, by location and in total."""
    return pay.compare_payroll_to_budget(
        *read_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    )


def project_staffing_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each salary evenly across the employee's projects and compare cost with budget."""
    return staffing.compute_staff_costs(*_staffing_tables(spark, data_dir))


def salary_by_project_type_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize staffing and salary by project type and role."""
    return staffing.summarize_pay_by_type_and_role(*_staffing_tables(spark, data_dir))


def employee_project_load(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Count total, active and peak concurrent projects to find idle and overloaded employees."""
    return staffing.compute_workloads(*_staffing_tables(spark, data_dir), as_of)


def refresh_salary_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the employee feed and incrementally refresh the report by position and start year.

    Returns the report before and after the load. The summary of stored employees is recomputed
    only if no previous run saved one for exactly the same table state.
    """
    loader = open_loader(
        spark, data_dir, output_dir, "insert", *feeds.EMPLOYEE_LOAD_TABLES
    )
    feed = read_feed(spark, data_dir, EMPLOYEE_BATCH)
    store = loader.store
    employees = loader.store.table(EMPLOYEES)

    def publish(summary: DataFrameSource, state: str) -> tuple[DataFrame, DataFrame]:
        saved = store.publish("salary_summary", summary, state)
        return saved, store.publish(
            "salary_report", lambda: salary_summary.build_summary_report(saved), state
        )

    snapshot = loader.before(EMPLOYEES)
    state = employees.state(before=loader.run_id)
    (summary, before), _ = run_concurrently(
        spark,
        lambda: publish(lambda: salary_summary.summary_of(snapshot), state),
        lambda: feeds.load_employees(loader, feed),
    )
    inserted = loader.changes(EMPLOYEES)
    _, after = publish(
        lambda: salary_summary.update_summary(summary, inserted), loader.run_id
    )

    join_keys = ["position", "start_year"]
    before = before.toDF(*join_keys, "count_before", "avg_before")
    joined = before.join(
        after.toDF(*join_keys, "count_after", "avg_after"), join_keys, "full"
    )
    count_cols = ["count_before", "count_after"]
    return joined.fillna(0, count_cols).select(
        *join_keys, *count_cols, "avg_before", "avg_after"
    )
