"""Joined, cleaned and feature-engineered views of the stored tables, used by all analyses."""

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.functions.dates import to_date, years_since
from rostermill.hr.rules import EMPLOYEE_CLEANER, ISSUE_FLAGS, SALARY_RULE
from rostermill.operators.cleaning import ANY_ISSUE, FittedStats
from rostermill.operators.scaling import scale_between

EMPLOYEE_FIELDS = (
    "employee_id",
    "name",
    "position",
    "start_date",
    "salary",
    "is_dirty",
)
DEPARTMENT_FIELDS = ("department_name", "location", "budget")


def with_departments(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Add each employee's department name, location and budget, or nulls if there is no match."""
    joined_df = employees.join(departments, "department_id", "left")
    return joined_df.select(*EMPLOYEE_FIELDS, *DEPARTMENT_FIELDS)


def join_assignment_details(
    assignments: DataFrame,
    employees: DataFrame,
    departments: DataFrame,
    projects: DataFrame,
    *extra_cols: str,
) -> DataFrame:
    """Return assignments with employee, department and project details, plus ``extra_cols``.

    Assignments whose employee or project does not exist are dropped.
    """
    project_details = projects.selectExpr(
        "project_id", "project_name", "project_type", "budget AS project_budget"
    )
    output_cols = (
        *EMPLOYEE_FIELDS,
        "department_name",
        *project_details.columns[1:],
        "role_on_project",
    )
    # Join projects last to keep their names out of the shuffle on employee_id.
    return (
        assignments.join(employees, "employee_id")
        .join(
            departments.select("department_id", "department_name"),
            "department_id",
            "left",
        )
        .join(project_details, "project_id")
        .select(*output_cols, *extra_cols)
    )


def apply_cleaning_rules(
    employees: DataFrame, fitted_stats: Mapping[str, FittedStats] | None = None
) -> DataFrame:
    """Apply all cleaning rules to typed or string columns and append the seven issue flags."""
    cleaned_df = EMPLOYEE_CLEANER.apply(
        employees, fitted_stats or EMPLOYEE_CLEANER.fit(employees)
    )
    flags = [*ISSUE_FLAGS, ANY_ISSUE]
    return cleaned_df.select(
        *(name for name in cleaned_df.columns if name not in flags), *flags
    )


def with_clean_salary(employees: DataFrame) -> DataFrame:
    """Clean only the salary column and flag replaced values in ``was_imputed``."""
    cleaner = EMPLOYEE_CLEANER.only("salary")
    parsed_df = cleaner.parse(employees)
    flagged_df = parsed_df.withColumn(
        "was_imputed", SALARY_RULE.usable(F.col("salary")).isNull()
    )
    return cleaner.clean(flagged_df).select(*flagged_df.columns)


def with_tenure(employees: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add ``start_year`` and ``years_of_service`` at ``as_of`` (default today)."""
    start_date = F.col("start_date")
    source_type = employees.schema["start_date"].dataType
    parsed_df = employees.withColumn("start_date", to_date(start_date, source_type))
    return parsed_df.withColumns(
        {
            "start_year": F.year(start_date),
            "years_of_service": years_since(start_date, as_of),
        }
    )


def build_employee_features(
    employees: DataFrame,
    fitted_stats: Mapping[str, FittedStats],
    as_of: date | None = None,
) -> DataFrame:
    """Clean employees and add tenure and ``salary_scaled`` in a single projection.

    Median imputation does not change the range of the valid salaries, so scaling can reuse the
    fitted bounds without another pass over the data.
    """
    salary_stats = fitted_stats["salary"]
    bounds = (
        None if bound is None else math.trunc(bound)
        for bound in (salary_stats.low, salary_stats.high)
    )
    scaled_salary = scale_between(F.col("salary"), *bounds)
    return with_tenure(apply_cleaning_rules(employees, fitted_stats), as_of).withColumn(
        "salary_scaled", scaled_salary
    )


def prepared(
    employees: DataFrame, departments: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Build the analysis table, with tenure measured at ``as_of`` (default today)."""
    fitted_stats = EMPLOYEE_CLEANER.fit(employees)
    return build_employee_features(
        with_departments(employees, departments), fitted_stats, as_of
    )
