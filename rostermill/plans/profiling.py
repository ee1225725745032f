"""Exact and approximate data profiling: row counts, nulls, duplicates and distributions."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.core.parallel import map_concurrently
from rostermill.core.spec import TableSpec
from rostermill.functions.dates import to_utc_date
from rostermill.hr import views
from rostermill.hr.quality import count_nulls_by_stage
from rostermill.hr.rules import EMPLOYEE_CLEANER, UNKNOWN, clean_label
from rostermill.hr.schema import (
    ASSIGNMENT_BATCH,
    DEPARTMENTS,
    EMPLOYEE_BATCH,
    EMPLOYEE_PROJECTS,
    EMPLOYEES,
    FEEDS,
    PROJECTS,
    BASE_TABLES,
    STORED_TABLES,
)
from rostermill.operators import profiling, sketches
from rostermill.operators.columns import labelled_union, union_all
from rostermill.operators.summaries import distinct_labels
from rostermill.sources.store import Store
from rostermill.sources.tables import read_raw_table, read_table, read_tables

QUARTILE_RANK_ERROR = 0.001
FREQUENT_SHARE = 0.01
FREQUENT_COUNT_ERROR = 0.0005


def _profile_all_tables(
    spark: SparkSession, data_dir: str, profile: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    def profile_table(spec: TableSpec) -> tuple[str, DataFrame]:
        return spec.name, profile(read_raw_table(spark, data_dir, spec))

    return labelled_union(
        dict(map_concurrently(spark, profile_table, BASE_TABLES)), "table_name"
    )


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts for each HR table."""
    return _profile_all_tables(spark, data_dir, profiling.shape)


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count for each column of every HR table."""
    return _profile_all_tables(spark, data_dir, profiling.column_counts)


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the employee feed at each stage: raw, parsed, range-checked and cleaned."""
    return count_nulls_by_stage(read_table(spark, data_dir, EMPLOYEE_BATCH))


def count_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate load keys and redelivered rows in each feed without deduplicating it."""
    counts = {}
    for spec, target, feed in zip(
        FEEDS, STORED_TABLES, read_tables(spark, data_dir, *FEEDS)
    ):
        key_counts = profiling.duplicate_counts(feed, target.unique or target.key)
        redeliveries = profiling.duplicate_counts(feed, ["row_seq"]).select(
            "duplicate_rows"
        )
        counts[spec.name] = key_counts.withColumn(
            "repeated_deliveries", redeliveries.scalar()
        )
    return labelled_union(counts, "table_name")


def describe_numeric(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return summary statistics and exact quartiles for the prepared employees' numeric columns."""
    employees, departments = read_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    return profiling.describe_numbers(views.prepared(employees, departments, as_of))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and the mode for the prepared employees' string and boolean columns."""
    employees, departments = read_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    # Only numeric and date columns are imputed, so categorical columns need no fitted values.
    cleaned = EMPLOYEE_CLEANER.apply(
        views.with_departments(employees, departments), fitted={}
    )
    return profiling.describe_labels(cleaned)


def describe_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, range, mean and exact quartiles for stored and cleaned date columns."""
    employees, projects = read_tables(spark, data_dir, EMPLOYEES, PROJECTS)
    start_dates = employees.selectExpr("start_date AS stored", "start_date")
    comparison = (
        EMPLOYEE_CLEANER.only("start_date")
        .clean(start_dates)
        .select(*start_dates.columns)
    )
    date_dfs = [
        comparison.toDF("employees.start_date", "cleaned.start_date"),
        projects.select("start_date", "end_date").toDF(
            "projects.start_date", "projects.end_date"
        ),
    ]
    return union_all(map_concurrently(spark, profiling.describe_dates, date_dfs))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enumerate the distinct stored names and positions, mapping null positions to 'Unknown'."""
    employees = read_table(spark, data_dir, EMPLOYEES)
    null_labels = {"name": None, "position": UNKNOWN}

    def get_distinct_values(column: str) -> DataFrame:
        labels = distinct_labels(employees, column, "value_no", null_labels[column])
        return labels.withColumnRenamed(column, "value")

    value_dfs = map_concurrently(spark, get_distinct_values, null_labels)
    return labelled_union(dict(zip(null_labels, value_dfs)), "column_name")


def approx_salary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's salary quartiles per position and overall, within 0.1% rank error."""
    feed = EMPLOYEE_CLEANER.only("salary").parse(
        read_table(spark, data_dir, EMPLOYEE_BATCH)
    )
    normalized = feed.select(clean_label(F.col("position")).alias("position"), "salary")
    salaries = sketches.limit_partitions(normalized)
    agg_exprs = [
        F.count("salary").alias("n"),
        *sketches.quantile_estimates(
            F.col("salary"), profiling.QUARTILES, QUARTILE_RANK_ERROR
        ),
    ]
    quartiles_by_level = {
        "position": salaries.groupBy("position").agg(*agg_exprs).filter("n > 0"),
        "all": salaries.agg(F.lit("*").alias("position"), *agg_exprs),
    }
    return labelled_union(quartiles_by_level, "level")


def approx_distinct_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the assignment feed's distinct employees, projects and pairs per day and overall.

    Daily HyperLogLog sketches are written first, then merged into the overall row without
    rescanning the feed.
    """
    employee = F.col("employee_id")
    project = F.col("project_id")
    pair_hash = F.when(
        employee.isNotNull() & project.isNotNull(), F.xxhash64(employee, project)
    )
    sketch_cols = {"employees": employee, "projects": project, "pairs": pair_hash}
    period = F.coalesce(
        to_utc_date(F.col("entered_at")).cast("string"), F.lit("undated")
    )
    feed = read_table(spark, data_dir, ASSIGNMENT_BATCH)
    daily_sketches = feed.groupBy(period.alias("period")).agg(
        F.count("*").alias("row_count"),
        *(
            sketches.distinct_sketch(column).alias(name)
            for name, column in sketch_cols.items()
        ),
    )
    store = Store(spark, output_dir)
    daily = store.publish("daily_assignment_sketches", daily_sketches)
    overall = daily.agg(
        F.lit("all").alias("period"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in sketch_cols),
    )
    estimates = (
        sketches.distinct_estimate(F.col(c)).alias(f"distinct_{c}") for c in sketch_cols
    )
    distinct_counts = daily.unionByName(overall).select(
        "period", "row_count", *estimates
    )
    return store.publish("distinct_assignment_counts", distinct_counts)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys and placeholders: values with a frequency of at least 1% in a feed column."""
    assignments, employees = read_tables(
        spark, data_dir, ASSIGNMENT_BATCH, EMPLOYEE_BATCH
    )

    def find_frequent(feed: DataFrame, *columns: str) -> DataFrame:
        values_by_column = {
            column: sketches.frequent_values(
                feed, column, FREQUENT_SHARE, FREQUENT_COUNT_ERROR
            )
            for column in columns
        }
        return labelled_union(values_by_column, "column_name")

    values_by_table = {
        ASSIGNMENT_BATCH.name: find_frequent(assignments, *EMPLOYEE_PROJECTS.columns),
        EMPLOYEE_BATCH.name: find_frequent(
            employees, "name", "position", "start_date", "salary"
        ),
    }
    return labelled_union(values_by_table, "table_name")
