"""Table cleaning, imputation, feature engineering and scaling jobs. No job drops rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.functions.numbers import non_finite_to_null
from rostermill.hr import views
from rostermill.hr.identity import fuzzy_match_titles
from rostermill.hr.pay import impute_salary_by_position
from rostermill.hr.rules import (
    EMPLOYEE_CLEANER,
    FALLBACK_START_DATE,
    MIN_START_DATE,
    MAX_START_DATE,
    UNKNOWN,
)
from rostermill.hr.schema import (
    DEPARTMENTS,
    EMPLOYEE_BATCH,
    EMPLOYEE_PROJECTS,
    EMPLOYEES,
    JOB_TITLES,
    LEGACY_EMPLOYEES,
    PROJECTS,
)
from rostermill.operators import imputation, scaling
from rostermill.operators.cleaning import (
    Cleaner,
    DateRule,
    Impute,
    NumberRule,
    Rule,
    TextRule,
)
from rostermill.operators.profiling import null_counts
from rostermill.sources.store import Store
from rostermill.sources.tables import read_raw_table, read_table, read_tables

PROJECT_RULES = (
    TextRule(column="project_type", title_case=True, flag_missing=False),
    NumberRule(column="budget", low=1, impute=Impute.MEDIAN, flag_missing=False),
    DateRule(column="end_date", low=MIN_START_DATE, high=MAX_START_DATE),
)


def clean_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and clean the names, titles, start dates and salaries in the employees table.

    Missing text becomes 'Unknown' and titles are title-cased. Missing or out-of-range values are
    imputed from the valid ones, using the median for salaries and the mode for start dates. Extra
    columns are preserved, and any ``issue_`` column among them counts towards ``has_any_issue``.
    """
    return views.apply_cleaning_rules(read_raw_table(spark, data_dir, EMPLOYEES))


def clean_employee_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw employee feed, whose salaries and dates are strings, as a single table."""
    return views.apply_cleaning_rules(read_raw_table(spark, data_dir, EMPLOYEE_BATCH))


def prepare_employees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write the analysis table of cleaned employees with department, tenure and scaled salary.

    Tenure is computed at ``as_of``, today by default. Also writes the null counts after cleaning.
    """
    employees, departments = read_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    store = Store(spark, output_dir)
    prepared = store.publish(
        "prepared_employees", views.prepared(employees, departments, as_of)
    )
    store.publish("nulls_after_cleaning", null_counts(prepared))
    return prepared


def clean_projects_by_rules(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = PROJECT_RULES
) -> DataFrame:
    """Clean the projects using ``rules``, also flagging end dates that precede the start date."""
    ends_before_start = F.coalesce(
        F.col("end_date") < F.col("start_date"), F.lit(False)
    )
    projects = read_raw_table(spark, data_dir, PROJECTS)
    return Cleaner(rules).clean(
        projects.withColumn("issue_end_before_start", ends_before_start)
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing legacy salaries with the exact median, then truncate all to integers."""
    salaries = read_table(spark, data_dir, LEGACY_EMPLOYEES).select(
        "employee_id", "salary"
    )
    imputed_df = imputation.impute_median(salaries, "salary")
    return imputed_df.withColumn("salary", F.col("salary").try_cast("long"))


def impute_start_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and out-of-range start dates with the mode of the valid dates."""
    start_dates = read_table(spark, data_dir, EMPLOYEES).select(
        "employee_id", "start_date"
    )
    cleaned_df = EMPLOYEE_CLEANER.only("start_date").keep_usable(start_dates)
    return imputation.impute_mode(
        cleaned_df, "start_date", fallback=FALLBACK_START_DATE
    )


def impute_mode_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing assignment roles with the most frequent role on the same project."""
    assignments = read_table(spark, data_dir, EMPLOYEE_PROJECTS)
    return imputation.impute_mode(
        assignments, "role_on_project", ["project_id"], UNKNOWN
    )


def impute_median_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid salaries with the position median, or else the overall median."""
    return impute_salary_by_position(read_table(spark, data_dir, EMPLOYEES))


def add_tenure_features(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Add start year and years of service to the employees as stored, without cleaning."""
    start_dates = read_table(spark, data_dir, EMPLOYEES).select(
        "employee_id", "start_date"
    )
    return views.with_tenure(start_dates, as_of)


def scale_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale uncleaned legacy salaries to [0, 1], globally and within each raw position value."""
    legacy = read_table(spark, data_dir, LEGACY_EMPLOYEES)
    salaries = legacy.select(
        "employee_id", "position", non_finite_to_null(F.col("salary")).alias("salary")
    )
    scaled = scaling.scale_min_max(salaries, "salary", "salary_scaled")
    scaled_by_position = scaling.scale_min_max(
        scaled, "salary", "salary_scaled_in_position", ["position"]
    )
    return scaled_by_position.drop("position")


def match_titles_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match titles to the catalog, correcting minor typos and flagging unlisted titles."""
    return fuzzy_match_titles(*read_tables(spark, data_dir, EMPLOYEES, JOB_TITLES))
