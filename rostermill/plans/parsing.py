"""Jobs that parse raw text and numbers and report the results alongside the source values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.core.scratch import materialize
from rostermill.functions import text
from rostermill.functions.dates import ISO_DATE_FORMAT
from rostermill.functions.numbers import (
    INT32_MAX,
    INT32_MIN,
    clamp,
    is_out_of_range,
    parse_number,
)
from rostermill.hr.feeds import CLAMPED_COLUMNS
from rostermill.hr.rules import SALARY_RULE
from rostermill.hr.schema import EMPLOYEE_BATCH, EMPLOYEES, PROJECT_BATCH
from rostermill.operators.columns import coerce, labelled_union, select_where, union_all
from rostermill.operators.date_layouts import infer_dates, parse_dates
from rostermill.operators.joins import join_group_summary
from rostermill.sources.tables import read_table, read_tables

DATE_LAYOUTS = (ISO_DATE_FORMAT, "yyyy/MM/dd", "dd.MM.yyyy", "MM/dd/yyyy", "yyyyMMdd")


def _with_parsed_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, EMPLOYEE_BATCH).withColumnRenamed(
        "salary", "salary_text"
    )
    return feed.withColumn("salary", parse_number(F.col("salary_text")))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse salary strings in decimal or scientific notation; anything else becomes null."""
    outcome = F.when(F.isnull("salary_text"), "missing").when(
        F.isnull("salary"), "failed"
    )
    return _with_parsed_salary(spark, data_dir).select(
        "row_seq", "salary_text", "salary", outcome.otherwise("parsed").alias("outcome")
    )


def filter_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows whose salary parses but is outside the valid range."""
    salary = F.col("salary")
    violated_bound = (
        F.when(salary < SALARY_RULE.low, "low").otherwise("high").alias("side")
    )
    columns = (
        "row_seq",
        "employee_id",
        "name",
        "position",
        "salary_text",
        "salary",
        violated_bound,
    )
    return select_where(
        _with_parsed_salary(spark, data_dir), SALARY_RULE.is_invalid(salary), *columns
    )


def coerce_date(
    spark: SparkSession, data_dir: str, layouts: Sequence[str] = DATE_LAYOUTS
) -> DataFrame:
    """Parse start dates with the first matching format in ``layouts``; null if none matches."""
    feed = read_table(spark, data_dir, EMPLOYEE_BATCH)
    raw_dates = feed.select("row_seq", F.col("start_date").alias("start_date_text"))
    parsed = parse_dates(raw_dates, "start_date_text", layouts)
    return parsed.withColumnRenamed("parsed_date", "start_date")


def infer_date_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dates in the employee and project feeds using formats inferred from the data.

    Returns one row per feed row and date column. Formats are inferred per column and, for employees,
    per sender. ``status`` and ``confidence`` indicate how reliably an ambiguous date was resolved.
    """
    employees, projects = read_tables(spark, data_dir, EMPLOYEE_BATCH, PROJECT_BATCH)
    unpivot_names = "column_name", "date_text"
    dates_by_table = {
        EMPLOYEE_BATCH.name: employees.unpivot(
            ["row_seq", "sender"], "start_date", *unpivot_names
        ),
        PROJECT_BATCH.name: projects.unpivot(
            "row_seq", ["start_date", "end_date"], *unpivot_names
        ),
    }
    raw_dates = labelled_union(dates_by_table, "table_name")
    return infer_dates(raw_dates, "date_text", ["table_name", "column_name", "sender"])


def clamp_int32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp ids and salary to the int32 range and count the resulting employee id collisions."""
    feed = read_table(spark, data_dir, EMPLOYEE_BATCH)
    raw_id = F.col("employee_id")
    # Ids only collide at a bound, so two distinct counts of the few ids at or beyond one suffice.
    ids_per_key = F.when(raw_id.isNotNull(), 1)
    for at_limit in (raw_id <= INT32_MIN, raw_id >= INT32_MAX):
        distinct_id_count = feed.filter(at_limit).agg(F.count_distinct(raw_id)).scalar()
        ids_per_key = F.when(at_limit, distinct_id_count).otherwise(ids_per_key)
    overflow_flags = (
        is_out_of_range(F.col(name), INT32_MIN, INT32_MAX) for name in CLAMPED_COLUMNS
    )
    return coerce(feed, EMPLOYEES).select(
        "row_seq",
        *(clamp(F.col(name)).cast("int").alias(name) for name in CLAMPED_COLUMNS),
        F.greatest(*overflow_flags).alias("was_clamped"),
        ids_per_key.alias("ids_sharing_key"),
    )


def normalize_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and title-case each distinct job title, and count raw variants per normalized title."""
    tables = read_tables(spark, data_dir, EMPLOYEES, EMPLOYEE_BATCH)
    raw_titles = union_all(
        table.select(F.col("position").alias("raw_position")) for table in tables
    )
    position = text.normalize_title(F.col("raw_position")).alias("position")
    title_counts = (
        raw_titles.dropna()
        .groupBy("raw_position")
        .agg(position, F.count("*").alias("row_count"))
    )
    titles = materialize(title_counts)
    variant_counts = titles.groupBy("position").agg(F.count("*").alias("spellings"))
    return join_group_summary(titles, variant_counts, ["position"])
