"""Project staffing reports. Assignments count only if both the employee and the project exist."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.core.scratch import materialize
from rostermill.hr.pay import MAX_DISTINCT_SALARIES
from rostermill.hr.rules import clean_label
from rostermill.hr.views import with_clean_salary
from rostermill.operators.intervals import in_hot_group, overlap_counts
from rostermill.operators.joins import join_group_summary
from rostermill.operators.quantiles import group_distribution, median_of_distribution


def compute_staff_costs(
    assignments: DataFrame, employees: DataFrame, projects: DataFrame
) -> DataFrame:
    """Compute team size and cost per project, splitting each cleaned salary evenly by project."""
    matched_assignments = assignments.join(
        projects.select("project_id"), "project_id", "left_semi"
    )
    salary_shares = (
        matched_assignments.groupBy("employee_id")
        .agg(F.count("*").alias("projects"))
        .join(with_clean_salary(employees), "employee_id")
        .selectExpr("employee_id", "department_id", "salary / projects AS share")
    )
    team_totals = (
        join_group_summary(assignments, salary_shares, ["employee_id"], "inner")
        .groupBy("project_id")
        .agg(
            F.count("*").alias("team_size"),
            F.count_distinct("department_id").alias("department_count"),
            F.sum("share").alias("staff_cost"),
        )
    )
    return (
        projects.select("project_id", "project_name", "budget")
        .join(team_totals, "project_id", "left")
        .fillna(0, ["team_size", "department_count", "staff_cost"])
        .withColumn(
            "cost_to_budget", F.expr("if(budget > 0, staff_cost / budget, NULL)")
        )
    )


def summarize_pay_by_type_and_role(
    assignments: DataFrame, employees: DataFrame, projects: DataFrame
) -> DataFrame:
    """Summarize assignments, employees, projects and cleaned salary by normalized type and role."""
    group_keys = ["project_type", "role_on_project"]
    project_types = projects.select(
        "project_id", clean_label(F.col("project_type")).alias("project_type")
    )
    salaries = with_clean_salary(employees).select("employee_id", "salary")
    enriched_df = materialize(
        assignments.join(salaries, "employee_id")
        .join(project_types, "project_id")
        .withColumn("role_on_project", clean_label(F.col("role_on_project")))
    )
    group_stats = enriched_df.groupBy(*group_keys).agg(
        F.count("*").alias("assignment_count"),
        F.count_distinct("employee_id").alias("employee_count"),
        F.count_distinct("project_id").alias("project_count"),
        F.avg("salary").alias("avg_salary"),
    )
    distribution = group_distribution(
        enriched_df, "salary", group_keys, MAX_DISTINCT_SALARIES
    )
    medians = distribution.groupBy(*group_keys).agg(
        median_of_distribution().alias("median_salary")
    )
    return group_stats.join(medians, group_keys)


def compute_workloads(
    assignments: DataFrame,
    employees: DataFrame,
    projects: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Count each employee's projects: total, active on ``as_of`` (default today) and at peak."""
    intervals = assignments.join(
        projects.select("project_id", "start_date", "end_date"), "project_id"
    )
    group_keys = ["employee_id"]
    as_of_date = as_of or date.today()
    counts = overlap_counts(
        intervals,
        group_keys,
        "start_date",
        "end_date",
        as_of_date,
        in_hot_group(assignments, group_keys),
    )
    return (
        employees.select("employee_id")
        .join(
            counts.withColumnRenamed("range_count", "project_count"),
            "employee_id",
            "left",
        )
        .fillna(0, ["project_count", "running_count", "peak_count"])
    )
