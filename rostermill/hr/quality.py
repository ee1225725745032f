"""Reports on employee data quality and the effects of cleaning."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.hr.rules import (
    EMPLOYEE_CLEANER,
    ISSUE_FLAGS,
    SALARY_RULE,
    UNKNOWN,
    clean_label,
)
from rostermill.hr.schema import EMPLOYEES
from rostermill.hr.views import with_clean_salary, with_departments
from rostermill.operators.cleaning import Cleaner, issue_columns
from rostermill.operators.columns import (
    coerce,
    normalize_nulls,
    quoted,
    make_struct,
    stack,
)
from rostermill.operators.merging import last_per_key
from rostermill.operators.ordering import top_rows
from rostermill.operators.profiling import duplicate_counts

VALUE_ERROR_TYPES = ("missing", "unreadable", "out_of_range")


def _with_original_values(df: DataFrame) -> DataFrame:
    """Snapshot each row's current values in an ``original`` struct that later steps preserve."""
    return df.withColumn("original", F.struct("*"))


def checks_before_cleaning(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Count rows, nulls and non-nulls per column, duplicate ids and out-of-range salaries."""

    def build_check(check_name: str, col_name: str, count_expr: Column) -> Column:
        return make_struct(check_name=check_name, column_name=col_name, n=count_expr)

    joined_df = with_departments(employees, departments)
    row_count = F.count("*")
    checks = [
        build_check("rows", "*", row_count),
        *(build_check("non_null", name, F.count(name)) for name in joined_df.columns),
        *(
            build_check("null", name, row_count - F.count(name))
            for name in joined_df.columns
        ),
        build_check(
            "out_of_range",
            "salary",
            F.count_if(SALARY_RULE.is_invalid(F.col("salary"))),
        ),
    ]
    duplicate_check = build_check("duplicates", "employee_id", F.col("duplicate_rows"))
    duplicate_check_df = duplicate_counts(employees, ["employee_id"]).select(
        stack([duplicate_check])
    )
    return normalize_nulls(joined_df).select(stack(checks)).union(duplicate_check_df)


def ranked_issues(
    flagged: DataFrame, count: Callable[[Column], Column] = F.count_if
) -> DataFrame:
    """Rank issue flags by the number of affected employees, breaking ties by name.

    Args:
        count: aggregate function that computes the employee count from an ``issue_`` column.
    """
    flags = issue_columns(flagged)
    counts = (
        make_struct(issue=flag, employee_count=count(F.col(quoted(flag))))
        for flag in flags
    )
    sort_keys = [-F.col("employee_count"), "issue"]
    return top_rows(flagged.select(stack(counts)), sort_keys, len(flags), "place")


def count_issue_combinations(flagged: DataFrame) -> DataFrame:
    """Count all employees and those labelled dirty for each combination of issue flags."""
    combinations = flagged.groupBy(*ISSUE_FLAGS).agg(
        F.count("*").alias("employee_count"),
        F.count_if("is_dirty").alias("dirty_count"),
    )
    total_count = flagged.agg(F.count("*")).scalar()
    return combinations.withColumn("share", F.col("employee_count") / total_count)


def count_nulls_by_stage(
    feed: DataFrame, cleaner: Cleaner = EMPLOYEE_CLEANER
) -> DataFrame:
    """Count nulls per employee column at each stage: raw, parsed, range-checked and cleaned."""

    def build_null_counts(name: str) -> Column:
        raw = parsed = validated = F.col("original")[name]
        if rule := cleaner.rules.get(name):
            parsed = F.col("parsed")[name]
            validated = rule.usable(parsed)
        return make_struct(
            column_name=name,
            nulls_sent=F.count_if(raw.isNull()),
            nulls_parsed=F.count_if(parsed.isNull()),
            nulls_checked=F.count_if(validated.isNull()),
            nulls_cleaned=F.count_if(F.isnull(name)),
        )

    parsed_feed = cleaner.parse(_with_original_values(feed))
    cleaned_df = cleaner.clean(
        parsed_feed.withColumn("parsed", F.struct(*cleaner.rules))
    )
    return cleaned_df.select(
        stack(build_null_counts(name) for name in EMPLOYEES.columns)
    )


def flag_feed_errors(feed: DataFrame) -> DataFrame:
    """Return each feed row's ingestion metadata, sender and ``<error_type>_<column>`` flags."""
    flags = []
    for name, rule in EMPLOYEE_CLEANER.rules.items():
        raw, parsed = F.col("original")[name], F.col(name)
        conditions = (
            raw.isNull(),
            raw.isNotNull() & parsed.isNull(),
            rule.is_invalid(parsed),
        )
        flags += [
            cond.alias(f"{error_type}_{name}")
            for error_type, cond in zip(VALUE_ERROR_TYPES, conditions)
        ]
    sender = F.coalesce("sender", F.lit(UNKNOWN)).alias("sender")
    parsed_feed = EMPLOYEE_CLEANER.parse(_with_original_values(feed))
    return parsed_feed.select("row_seq", "entered_at", sender, *flags)


def has_error(error_type: str) -> Column:
    """Return whether a row from ``flag_feed_errors`` has ``error_type`` in any column."""
    return reduce(
        operator.or_, (F.col(f"{error_type}_{name}") for name in EMPLOYEE_CLEANER.rules)
    )


def compute_error_rates_by_sender(feed: DataFrame) -> DataFrame:
    """Report missing, unparseable and out-of-range values per sender and column.

    Duplicate rows are counted once.
    """

    def build_error_counts(name: str) -> Column:
        counts = {
            f"{error_type}_count": F.count_if(f"{error_type}_{name}")
            for error_type in VALUE_ERROR_TYPES
        }
        return make_struct(column_name=name, row_count=F.count("*"), **counts)

    # Project rows down to their flags first, so the deduplication shuffles less data.
    deduplicated_df = flag_feed_errors(feed).drop("entered_at").distinct()
    column_stats = F.array(
        *(build_error_counts(name) for name in EMPLOYEE_CLEANER.rules)
    ).alias("columns")
    total_errors = sum(F.col(f"{error_type}_count") for error_type in VALUE_ERROR_TYPES)
    sender_stats = (
        deduplicated_df.groupBy("sender")
        .agg(column_stats)
        .select("sender", F.inline("columns"))
    )
    return sender_stats.withColumn("fault_rate", total_errors / F.col("row_count"))


def build_change_log(employees: DataFrame) -> DataFrame:
    """List every change made by cleaning, with old and new values as strings and the reason."""

    def build_change_entry(name: str, has_range: bool) -> Column:
        old_value = F.col("original")[name]
        new_value = F.col(name)
        reason = F.when(old_value.isNull(), "missing").otherwise(
            "out_of_range" if has_range else "normalized"
        )
        entry = make_struct(
            column_name=name,
            old_value=old_value.cast("string"),
            new_value=new_value.cast("string"),
            reason=reason,
        )
        return F.when(~old_value.eqNullSafe(new_value), entry)

    changes = stack(
        build_change_entry(name, rule.has_range)
        for name, rule in EMPLOYEE_CLEANER.rules.items()
    )
    cleaned_df = EMPLOYEE_CLEANER.clean(_with_original_values(employees))
    return cleaned_df.select("employee_id", changes).filter("column_name IS NOT NULL")


def measure_imputation_effect(employees: DataFrame) -> DataFrame:
    """Compare the mean and standard deviation of raw, valid and cleaned salaries per position."""
    cleaned_df = with_clean_salary(employees.withColumn("raw", F.col("salary")))
    stages = {
        "raw": F.col("raw"),
        "valid": SALARY_RULE.usable(F.col("raw")),
        "cleaned": F.col("salary"),
    }
    agg_exprs = []
    for stage, salary in stages.items():
        agg_exprs += [
            F.avg(salary).alias(f"{stage}_mean"),
            F.stddev(salary).alias(f"{stage}_std"),
        ]
    return cleaned_df.groupBy(clean_label(F.col("position")).alias("position")).agg(
        F.count("*").alias("employee_count"),
        F.count_if("was_imputed").alias("imputed_count"),
        *agg_exprs,
    )


def find_unapplied_corrections(employees: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the values that differ between each stored employee and their latest feed row."""

    def build_diff_entry(name: str) -> Column:
        stored_value = F.col("stored")[name]
        entry = make_struct(
            column_name=name,
            row_seq=F.col("row_seq"),
            stored_value=stored_value.cast("string"),
            sent_value=F.col("original")[name].cast("string"),
        )
        return F.when(~stored_value.eqNullSafe(F.col(name)), entry)

    latest_df = last_per_key(
        feed.select("row_seq", *EMPLOYEES.columns), EMPLOYEES.key, "row_seq"
    )
    stored_df = employees.select("employee_id", F.struct("*").alias("stored"))
    joined_df = coerce(
        _with_original_values(latest_df).join(stored_df, "employee_id"), EMPLOYEES
    )
    differences = stack(
        build_diff_entry(name) for name in EMPLOYEES.columns if name != "employee_id"
    )
    return joined_df.select("employee_id", differences).filter(
        "column_name IS NOT NULL"
    )
