"""Employee data quality jobs: detect issues, trace their sources and measure cleaning impact."""

from pyspark.sql import DataFrame, SparkSession

from rostermill.hr import quality
from rostermill.hr.identity import find_duplicate_employee_groups
from rostermill.hr.rules import EMPLOYEE_CLEANER, ISSUE_FLAGS
from rostermill.hr.schema import DEPARTMENTS, EMPLOYEE_BATCH, EMPLOYEES
from rostermill.operators.cleaning import ANY_ISSUE
from rostermill.operators.profiling import confusion_counts
from rostermill.sources.store import Store
from rostermill.sources.tables import read_table, read_tables


def check_before_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls, duplicate IDs and out-of-range salaries before cleaning."""
    return quality.checks_before_cleaning(
        *read_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    )


def flag_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing and out-of-range values in the employees table without modifying them."""
    flagged = EMPLOYEE_CLEANER.flag(read_table(spark, data_dir, EMPLOYEES))
    return flagged.select(*EMPLOYEES.columns, *ISSUE_FLAGS, ANY_ISSUE)


def rank_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the employees with each data issue and rank the issues by frequency."""
    return quality.ranked_issues(flag_issues(spark, data_dir))


def issue_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employee rows for each combination of issue flags."""
    return quality.count_issue_combinations(flag_issues(spark, data_dir))


def flags_against_dirty_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each issue flag's precision and recall against the ``is_dirty`` label."""
    return confusion_counts(
        flag_issues(spark, data_dir), [*ISSUE_FLAGS, ANY_ISSUE], "is_dirty"
    )


def issue_rates_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of missing, unparseable or out-of-range values per source system."""
    return quality.compute_error_rates_by_sender(
        read_table(spark, data_dir, EMPLOYEE_BATCH)
    )


def cleaning_change_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an audit log with the old value, new value and reason for each cleaning change."""
    change_log = quality.build_change_log(read_table(spark, data_dir, EMPLOYEES))
    return Store(spark, output_dir).publish("cleaning_change_log", change_log)


def imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw, valid-only and post-imputation salary statistics for each position."""
    return quality.measure_imputation_effect(read_table(spark, data_dir, EMPLOYEES))


def duplicate_person_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people with multiple IDs by transitive matching across the employees table and feed."""
    return find_duplicate_employee_groups(
        *read_tables(spark, data_dir, EMPLOYEES, EMPLOYEE_BATCH)
    )
