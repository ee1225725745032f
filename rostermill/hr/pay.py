"""Salary reports.

Every input here may contain raw or cleaned positions. Reports that only need aggregates normalize
titles after pre-aggregation, once per distinct spelling.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostermill.core.literals import create_literal_df
from rostermill.core.scratch import materialize
from rostermill.hr.rules import (
    EMPLOYEE_CLEANER,
    MAX_SALARY,
    MIN_SALARY,
    SALARY_RULE,
    START_DATE_RULE,
    START_YEARS,
    UNKNOWN,
    clean_label,
)
from rostermill.hr.views import with_clean_salary
from rostermill.operators.columns import make_struct, stack, union_all
from rostermill.operators.joins import join_group_summary
from rostermill.operators.ordering import top_rows
from rostermill.operators.quantiles import group_distribution, median_of_distribution
from rostermill.operators.summaries import (
    DenseMatrix,
    merge_aggregates,
    partial_aggregates,
)
from rostermill.sources.store import Store

NUM_TOP_POSITIONS = 12
SALARY_BAND_WIDTH = 10000

# Valid salaries are integers in a fixed range, which bounds their cardinality in any group.
MAX_DISTINCT_SALARIES = MAX_SALARY - MIN_SALARY + 1

_BY_CLEAN_POSITION = {"position": clean_label}


def preaggregate_salaries(cleaned_df: DataFrame, *keys: str) -> DataFrame:
    """Compute partial salary aggregates by position and ``keys`` for the reports below."""
    return partial_aggregates(cleaned_df, "salary", ["position", *keys])


def best_paid_positions(parts: DataFrame, n: int = NUM_TOP_POSITIONS) -> DataFrame:
    """Return the ``n`` positions with the highest mean salary, breaking ties by name."""
    positions = merge_aggregates(
        parts, "salary", ["position"], relabel=_BY_CLEAN_POSITION
    )
    positions = positions.withColumnRenamed("row_count", "employee_count").drop(
        "salary_count"
    )
    return top_rows(positions, [-F.col("avg_salary"), "position"], n, "place")


def mean_salary_by(parts: DataFrame, *keys: str) -> DataFrame:
    """Compute ``employee_count`` and ``avg_salary`` by ``keys``, which must include position."""
    aggregated_df = merge_aggregates(parts, "salary", keys, relabel=_BY_CLEAN_POSITION)
    return aggregated_df.select(
        *keys, F.col("row_count").alias("employee_count"), "avg_salary"
    )


def position_year_matrix(parts: DataFrame) -> DataFrame:
    """Pivot mean salary to a row per position and a column per start year; empty cells are 0."""
    # A single range shuffle covers the aggregation, the pivot and the final sort.
    normalized_df = parts.withColumn("position", clean_label(F.col("position")))
    cells = merge_aggregates(
        normalized_df.repartitionByRange("position"),
        "salary",
        ["position", "start_year"],
    )
    year_cols = (
        F.expr(
            f"coalesce(max(if(start_year = {year}, avg_salary, NULL)), 0) AS y{year}"
        )
        for year in START_YEARS
    )
    return cells.groupBy("position").agg(*year_cols).sortWithinPartitions("position")


def publish_department_matrix(
    store: Store, parts: Callable[[], DataFrame], step: str | None = None
) -> DataFrame:
    """Write mean salary by department and position in long and wide format; return the long one.

    Empty cells are 0. Employees without a department add an 'Unknown' row to the matrix but are
    excluded from the means. ``parts`` returns the materialized output of
    ``preaggregate_salaries`` and is called at most once.
    """

    @cache
    def get_matrix() -> DenseMatrix:
        cells = mean_salary_by(parts(), "department_name", "position")
        return DenseMatrix(cells, "department_name", "position", "avg_salary", UNKNOWN)

    table_name = "salary_by_department_position"
    long_df = store.publish(table_name, lambda: get_matrix().long(), step)
    store.publish(f"{table_name}_wide", lambda: get_matrix().wide(long_df), step)
    return long_df


def compute_salary_histogram(employees: DataFrame) -> DataFrame:
    """Compute a histogram of cleaned salaries, counting observed and imputed values separately."""
    lower_bounds = range(MIN_SALARY, MAX_SALARY, SALARY_BAND_WIDTH)
    lower_bound = F.least(
        F.col("salary") - (F.col("salary") - MIN_SALARY) % SALARY_BAND_WIDTH,
        F.lit(lower_bounds[-1]),
    )
    counts = (
        with_clean_salary(employees)
        .groupBy(lower_bound.alias("low"), "was_imputed")
        .count()
    )
    placeholder_df = create_literal_df(
        employees.sparkSession, [(MIN_SALARY, 0)], "low int, count long"
    )

    def count_employees_where(condition: str) -> Column:
        return F.expr(f"sum(if({condition}, count, 0))")

    # Replicate the small set of counts across all bands so that empty bands also get a row.
    bands = union_all([counts, placeholder_df]).withColumn(
        "band_low", F.explode(F.lit(list(lower_bounds)))
    )
    return bands.groupBy("band_low").agg(
        (F.col("band_low") + SALARY_BAND_WIDTH).alias("band_high"),
        count_employees_where("low = band_low AND NOT was_imputed").alias(
            "observed_count"
        ),
        count_employees_where("low = band_low AND was_imputed").alias("imputed_count"),
        F.try_divide(count_employees_where("low <= band_low"), F.sum("count")).alias(
            "cumulative_share"
        ),
    )


def _with_valid_salary(employees: DataFrame) -> DataFrame:
    """Normalize positions and set invalid salaries to null."""
    cleaned_cols = {
        "position": clean_label(F.col("position")),
        "salary": SALARY_RULE.usable(F.col("salary")),
    }
    return employees.withColumns(cleaned_cols)


def impute_salary_by_position(employees: DataFrame) -> DataFrame:
    """Impute missing or invalid salaries with the position median, or else the overall median."""
    overall_median = EMPLOYEE_CLEANER.only("salary").fit(employees)["salary"].fill
    salaries = _with_valid_salary(employees)
    distribution = group_distribution(
        salaries, "salary", ["position"], MAX_DISTINCT_SALARIES
    )
    medians = distribution.groupBy("position").agg(
        median_of_distribution().alias("median")
    )
    salary_source = F.when(F.isnotnull("salary"), "own").when(
        F.isnotnull("median"), "position"
    )
    return join_group_summary(salaries, medians, ["position"]).select(
        "employee_id",
        "position",
        F.coalesce("salary", "median", F.lit(overall_median))
        .cast("int")
        .alias("salary"),
        salary_source.otherwise("overall").alias("salary_source"),
    )


def compute_salary_benchmarks(employees: DataFrame) -> DataFrame:
    """Benchmark each valid salary against its position, overall and within its department.

    Ranks are derived from counts per salary, which avoids sorting all the rows of a position.
    """
    salaries = _with_valid_salary(employees).filter("salary IS NOT NULL")
    distribution = materialize(
        group_distribution(salaries, "salary", ["position"], MAX_DISTINCT_SALARIES)
    )
    medians = distribution.groupBy("position").agg(
        median_of_distribution().alias("position_median")
    )
    team_totals = salaries.groupBy("position", "department_id").agg(
        F.sum("salary").alias("team_pay"), F.count("department_id").alias("team_size")
    )
    ranked_df = salaries.join(
        distribution.withColumnRenamed("low", "salary"), ["position", "salary"], "left"
    )
    enriched_df = join_group_summary(
        ranked_df, team_totals.join(medians, "position"), ["position", "department_id"]
    )
    return enriched_df.selectExpr(
        "employee_id",
        "position",
        "salary",
        "position_median",
        "salary / position_median AS ratio_to_median",
        "below / greatest(total - 1, 1) AS share_paid_less",
        "if(team_size > 1, (team_pay - salary) / (team_size - 1), NULL) AS peer_mean",
    )


def compare_payroll_to_budget(
    employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Roll up cleaned payroll and budget by department and location, plus unassigned and total."""
    department_payroll = (
        with_clean_salary(employees)
        .groupBy("department_id")
        .agg(
            F.count("*").alias("employee_count"),
            F.count_if("was_imputed").alias("imputed_count"),
            F.sum("salary").alias("payroll"),
        )
    )
    rollup_levels = [
        make_struct(level="department", label=F.col("department_name")),
        make_struct(level="location", label=F.col("location")),
        make_struct(level="unassigned", label=F.when(F.isnull("department_name"), "*")),
        make_struct(level="total", label="*"),
    ]
    metric_cols = ["employee_count", "imputed_count", "payroll", "budget"]
    stacked_df = department_payroll.join(departments, "department_id", "full").select(
        stack(rollup_levels), *metric_cols
    )
    required_rows = [("unassigned", "*"), ("total", "*")]
    required_df = create_literal_df(
        employees.sparkSession, required_rows, "level string, label string"
    )
    return (
        union_all([stacked_df.filter("label IS NOT NULL"), required_df])
        .groupBy("level", "label")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_cols))
        .withColumn("payroll_to_budget", F.try_divide("payroll", "budget"))
    )


def summarize_hiring_cohorts(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Compute hire count and mean valid salary for every department and valid start year."""
    start_year = F.year(START_DATE_RULE.usable(F.col("start_date"))).alias("start_year")
    cohorts = employees.groupBy("department_id", start_year).agg(
        F.count("*").alias("hires"),
        F.avg(SALARY_RULE.usable(F.col("salary"))).alias("avg_salary"),
    )
    department_years = departments.withColumn(
        "start_year", F.explode(F.lit(START_YEARS))
    )
    dense_cohorts = department_years.join(
        cohorts, ["department_id", "start_year"], "left"
    ).fillna({"hires": 0})
    department_window = Window.partitionBy("department_id").orderBy("start_year")
    return dense_cohorts.select(
        "department_name",
        "start_year",
        "hires",
        F.sum("hires").over(department_window).alias("cumulative_hires"),
        "avg_salary",
        (F.col("avg_salary") / F.lag("avg_salary").over(department_window)).alias(
            "salary_ratio"
        ),
    )
