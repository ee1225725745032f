"""An additive, incrementally updated employee summary for the position and start-year report.

Aggregates of cleaned rows would go stale, because new employees change the median salary and the
most frequent start date used to impute older rows. The summary therefore keeps missing and invalid
values as nulls, alongside counts per valid salary and start date, and imputes only at report time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.hr.rules import EMPLOYEE_CLEANER, FALLBACK_START_DATE, clean_label
from rostermill.operators.imputation import NothingToImputeFrom, most_frequent

_GROUP_KEYS = ("grain", "position", "start_year", "salary", "start_date")
_SUM_COLUMNS = ("employee_count", "salary_count", "salary_sum")


def summary_of(employees: DataFrame) -> DataFrame:
    """Summarize stored employees in one scan, at three grains: 'cell', 'salary' and 'date'."""
    validated_df = EMPLOYEE_CLEANER.only("start_date", "salary").keep_usable(employees)
    prepared_df = validated_df.withColumns(
        {"start_year": F.year("start_date"), "pay": F.col("salary")}
    )
    grain = F.when(F.grouping("salary") == 0, "salary").when(
        F.grouping("start_date") == 0, "date"
    )
    grouping_sets = [["position", "start_year"], ["salary"], ["start_date"]]
    aggregated_df = prepared_df.groupingSets(grouping_sets, *_GROUP_KEYS[1:]).agg(
        grain.otherwise("cell").alias("grain"),
        F.count("*").alias("employee_count"),
        F.count("pay").alias("salary_count"),
        F.coalesce(F.sum("pay"), F.lit(0)).alias("salary_sum"),
    )
    position = F.when(F.col("grain") == "cell", clean_label(F.col("position")))
    return _merge_partial_aggregates(aggregated_df.withColumn("position", position))


def update_summary(summary: DataFrame, new_employees: DataFrame) -> DataFrame:
    """Merge newly loaded employees into the summary without rescanning existing ones."""
    return _merge_partial_aggregates(summary.unionByName(summary_of(new_employees)))


def build_summary_report(summary: DataFrame) -> DataFrame:
    """Compute ``employee_count`` and mean cleaned salary per cleaned position and start year."""
    median_salary, mode_start_date = _compute_imputation_values(summary)
    imputed_count = F.col("employee_count") - F.col("salary_count")
    start_year = F.coalesce("start_year", F.lit(mode_start_date.year)).alias(
        "start_year"
    )
    payroll = F.sum(
        F.col("salary_sum") + imputed_count * F.lit(median_salary).cast("long")
    )
    return (
        summary.filter("grain = 'cell'")
        .groupBy("position", start_year)
        .agg(
            F.sum("employee_count").alias("employee_count"),
            (payroll / F.sum("employee_count")).alias("avg_salary"),
        )
    )


def _merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*_GROUP_KEYS).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def _compute_imputation_values(summary: DataFrame) -> tuple:
    """Return the median salary and the most frequent start date.

    The valid ranges bound the size of the aggregation buffers.
    """
    weighted_df = summary.withColumn(
        "starters", F.expr("if(start_date IS NULL, 0, employee_count)")
    )
    row_count, median_salary, mode_start_date = weighted_df.agg(
        F.count("*"),
        F.percentile("salary", 0.5, F.col("employee_count")),
        most_frequent("start_date", "starters"),
    ).first()
    if row_count and median_salary is None:
        raise NothingToImputeFrom("salary")
    return median_salary, mode_start_date or FALLBACK_START_DATE
