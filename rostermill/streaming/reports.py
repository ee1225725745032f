"""Incremental preprocessing and reporting for the employee feed."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.core.literals import create_literal_df
from rostermill.core.spec import TableSpec
from rostermill.functions.dates import to_utc_date
from rostermill.hr.quality import VALUE_ERROR_TYPES, flag_feed_errors, has_error
from rostermill.hr.rules import EMPLOYEE_CLEANER, clean_label
from rostermill.hr.schema import DEPARTMENTS, EMPLOYEES
from rostermill.hr.views import build_employee_features
from rostermill.operators.cleaning import FittedStats
from rostermill.operators.columns import conform_to_schema
from rostermill.operators.imputation import NothingToImputeFrom
from rostermill.operators.merging import last_per_key
from rostermill.sources.store import Store
from rostermill.streaming.increments import Increment

FITTED_STATISTICS = TableSpec(
    "fitted_statistics",
    {
        "median": "double",
        "min_salary": "double",
        "max_salary": "double",
        "start_date": "date",
    },
)

PREPARED_FEED = TableSpec(
    "prepared_employee_feed",
    {
        "row_seq": "bigint",
        "employee_id": "bigint",
        "name": "string",
        "position": "string",
        "start_date": "date",
        "salary": "int",
        "has_any_issue": "boolean",
        "start_year": "int",
        "years_of_service": "double",
        "salary_scaled": "double",
    },
    key=("row_seq",),
)

_DAILY_KEY_COLUMNS = {"entry_date": "date", "sender": "string"}
_DAILY_COUNT_COLUMNS = (
    "row_count",
    *(f"{error_type}_rows" for error_type in VALUE_ERROR_TYPES),
    "faulty_rows",
)
COUNTED_ROWS = TableSpec(
    "counted_rows",
    {
        "row_seq": "bigint",
        **_DAILY_KEY_COLUMNS,
        **dict.fromkeys(_DAILY_COUNT_COLUMNS, "tinyint"),
    },
    key=("row_seq",),
)
DAILY_ISSUES = TableSpec(
    "daily_issue_counts",
    {**_DAILY_KEY_COLUMNS, **dict.fromkeys(_DAILY_COUNT_COLUMNS, "bigint")},
    key=tuple(_DAILY_KEY_COLUMNS),
)

# Sum salaries as decimals so that retracting a salary leaves no rounding error.
_SALARY_GROUP_COLUMNS = {"department_name": "string", "position": "string"}
_SALARY_AGG_COLUMNS = {
    "employee_count": "bigint",
    "salary_count": "bigint",
    "salary_sum": "decimal(38,12)",
}
CURRENT_RECORDS = TableSpec(
    "current_pay_records",
    {
        "employee_id": "bigint",
        "row_seq": "bigint",
        **_SALARY_GROUP_COLUMNS,
        "salary": "decimal(18,12)",
    },
    key=("employee_id",),
)
LIVE_SALARIES = TableSpec(
    "live_salary_by_department_position",
    {**_SALARY_GROUP_COLUMNS, **_SALARY_AGG_COLUMNS, "avg_salary": "double"},
    key=tuple(_SALARY_GROUP_COLUMNS),
)


class EmployeePreprocessor:
    """Cleans, featurizes and scales incoming rows using statistics from the stored employees.

    The statistics are fitted once and persisted, so preprocessing is consistent across restarts.
    """

    def __init__(self, store: Store, as_of: date | None = None):
        self.as_of = as_of
        self.prepared = store.table(PREPARED_FEED)

        def fit_stats() -> DataFrame:
            stats = EMPLOYEE_CLEANER.fit(store.table(EMPLOYEES).read())
            if stats["salary"].fill is None:
                raise NothingToImputeFrom("salary")
            row = (*stats["salary"], stats["start_date"].fill)
            return create_literal_df(store.spark, [row], FITTED_STATISTICS.ddl)

        stats_table = store.table(FITTED_STATISTICS)
        stats_table.create(fit_stats)
        *salary_stats, start_date_fill = stats_table.read().first()
        self.fitted = {
            "salary": FittedStats(*salary_stats),
            "start_date": FittedStats(start_date_fill),
        }

    def __call__(self, increment: Increment) -> None:
        prepared_df = conform_to_schema(
            build_employee_features(increment.rows, self.fitted, self.as_of),
            PREPARED_FEED,
        )
        increment.append_once(self.prepared, prepared_df)


class DailyIssueCounts:
    """Counts invalid rows by UTC entry date and sender, updating past dates when rows arrive late."""

    def __init__(self, store: Store):
        self.counted = store.table(COUNTED_ROWS)
        self.days = store.table(DAILY_ISSUES)

    def __call__(self, increment: Increment) -> None:
        error_flags = {
            f"{error_type}_rows": has_error(error_type)
            for error_type in VALUE_ERROR_TYPES
        }
        count_exprs = {
            "row_count": F.lit(1),
            **error_flags,
            "faulty_rows": F.greatest(*error_flags.values()),
        }
        flagged_df = flag_feed_errors(increment.rows.filter("entered_at IS NOT NULL"))
        counts_df = flagged_df.withColumns(
            {"entry_date": to_utc_date(F.col("entered_at")), **count_exprs}
        )
        new_counts_df = increment.append_once(
            self.counted, conform_to_schema(counts_df, COUNTED_ROWS)
        )

        combined_df = self.days.read(before=increment.step).unionByName(
            new_counts_df.drop("row_seq")
        )
        totals_df = combined_df.groupBy(*_DAILY_KEY_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in _DAILY_COUNT_COLUMNS)
        )
        self.days.replace(totals_df, increment.step)


class LiveSalaries:
    """Maintains the average salary by department and position as hires and corrections arrive.

    A correction retracts the employee's previous record from its group and adds the new one, so
    only the employees in the current increment need to be aggregated.
    """

    def __init__(self, store: Store):
        self.store = store
        self.records = store.table(CURRENT_RECORDS)
        self.report = store.table(LIVE_SALARIES)
        initial_df = store.table(EMPLOYEES).read().withColumn("row_seq", F.lit(None))
        self.records.create(self._as_records(initial_df))
        self.report.create(
            _aggregate_salaries(_compute_salary_deltas(self.records.read(), F.lit(1)))
        )

    def __call__(self, increment: Increment) -> None:
        step = increment.step
        key_cols = list(CURRENT_RECORDS.key)
        incoming_df = increment.rows.select(
            "row_seq", *key_cols, "position", "salary", "department_id"
        )
        latest_df = self._as_records(
            last_per_key(incoming_df.dropna(subset=key_cols), key_cols, "row_seq")
        )
        existing_df = increment.narrow(
            self.records.all_versions(before=step), incoming_df.select(*key_cols)
        )
        existing_keys_df = existing_df.selectExpr(
            "employee_id AS held_id", "row_seq AS held_seq"
        )
        is_superseded = F.expr("held_id = employee_id AND held_seq >= row_seq")
        newer_df = latest_df.join(existing_keys_df, is_superseded, "left_anti")
        upserted_df = self.records.upsert(newer_df, step)

        # Wrap row_seq in a struct so that initial records (null row_seq) rank below any feed record.
        outdated_df = existing_df.join(upserted_df, key_cols, "left_semi").withColumn(
            "age", F.struct("row_seq")
        )
        retracted_df = last_per_key(outdated_df, key_cols, "age").drop("age")
        changes_df = upserted_df.withColumn("sign", F.lit(1)).union(
            retracted_df.withColumn("sign", F.lit(-1))
        )
        previous_totals_df = self.report.read(before=step).drop("avg_salary")
        self.report.replace(
            _aggregate_salaries(
                previous_totals_df.union(
                    _compute_salary_deltas(changes_df, F.col("sign"))
                )
            ),
            step,
        )

    def _as_records(self, employees_df: DataFrame) -> DataFrame:
        cleaned_df = EMPLOYEE_CLEANER.only("salary").keep_usable(employees_df)
        departments_df = self.store.table(DEPARTMENTS).read()
        return conform_to_schema(
            cleaned_df.join(departments_df, "department_id", "left"), CURRENT_RECORDS
        )


def _compute_salary_deltas(records_df: DataFrame, sign: Column) -> DataFrame:
    """Compute count and salary deltas per group, subtracting records where ``sign`` is -1."""
    deltas_df = (
        records_df.filter("department_name IS NOT NULL")
        .groupBy(*_SALARY_GROUP_COLUMNS)
        .agg(
            F.sum(sign).alias("employee_count"),
            F.sum(F.when(F.isnotnull("salary"), sign).otherwise(0)).alias(
                "salary_count"
            ),
            F.sum(F.when(sign > 0, F.col("salary")).otherwise(-F.col("salary"))).alias(
                "salary_sum"
            ),
        )
    )
    return deltas_df.withColumn("position", clean_label(F.col("position")))


def _aggregate_salaries(partial_aggs_df: DataFrame) -> DataFrame:
    totals_df = partial_aggs_df.groupBy(*_SALARY_GROUP_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _SALARY_AGG_COLUMNS)
    )
    avg_salary = F.try_divide(F.col("salary_sum").cast("double"), F.col("salary_count"))
    return totals_df.filter("employee_count > 0").withColumn("avg_salary", avg_salary)
