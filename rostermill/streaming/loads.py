"""Streaming loads. Invalid rows are quarantined individually, since a batch may never be complete.

Each handler reads only the key columns of stored tables and writes only the rows it changes.
Tables include ``source_row_seq`` to distinguish late-arriving rows from newer ones.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.core.parallel import run_concurrently
from rostermill.core.spec import TableSpec
from rostermill.hr.feeds import validate_employee_feed, get_rejected_employees
from rostermill.hr.schema import (
    ASSIGNMENT_BATCH,
    DEPARTMENTS,
    EMPLOYEE_BATCH,
    EMPLOYEE_PROJECTS,
    EMPLOYEES,
    PROJECT_BATCH,
    PROJECTS,
)
from rostermill.operators.columns import union_all
from rostermill.operators.joins import flag_key_exists
from rostermill.operators.merging import assign_ids, first_per_key, max_id, last_per_key
from rostermill.operators.validation import CheckedBatch
from rostermill.sources.loader import SOURCE_SEQ
from rostermill.sources.store import Store, Table
from rostermill.streaming.increments import Increment

# A row with a null source sequence predates the stream, so it counts as the earliest.
_EXISTING_IS_EARLIER = f"held_seq IS NULL OR held_seq <= {SOURCE_SEQ}"

ARRIVED_EMPLOYEES = TableSpec(
    "arrived_employees", {"employee_id": "bigint"}, ("employee_id",)
)
ASSIGNMENT_STATUS = replace(
    EMPLOYEE_PROJECTS.with_columns(source_row_seq="bigint", status="string"),
    name="assignment_status",
)


def _traced(store: Store, spec: TableSpec) -> Table:
    return store.table(spec.with_columns(source_row_seq="bigint"))


def _get_quarantine_table(store: Store, feed_spec: TableSpec) -> Table:
    return store.table(
        replace(
            feed_spec.with_columns(reason="string"), name=f"{feed_spec.name}_quarantine"
        )
    )


def _select_candidate_rows(checked_batch: CheckedBatch, spec: TableSpec) -> DataFrame:
    return checked_batch.good_rows().select(
        *spec.sent_columns, F.col("row_seq").alias(SOURCE_SEQ)
    )


def _drop_superseded_rows(
    candidates_df: DataFrame,
    existing_df: DataFrame,
    key_cols: Sequence[str],
    condition: str,
) -> DataFrame:
    """Drop candidates with a key match in ``existing_df`` that meets ``condition`` (SQL on ``held_seq``).

    Rows are only replaced by higher-precedence rows, so ``existing_df`` may include old versions.
    """
    existing_keys_df = existing_df.select(*key_cols, SOURCE_SEQ).toDF(
        *(f"held_{name}" for name in key_cols), "held_seq"
    )
    key_conditions = [F.col(name) == F.col(f"held_{name}") for name in key_cols]
    return candidates_df.join(
        existing_keys_df, [*key_conditions, F.expr(condition)], "left_anti"
    )


class EmployeeInserts:
    """Stores the earliest valid row for each new employee. Pre-existing employees never change."""

    def __init__(self, store: Store):
        self.store = store
        self.employees = _traced(store, EMPLOYEES)
        self.quarantine = _get_quarantine_table(store, EMPLOYEE_BATCH)

    def __call__(self, increment: Increment) -> None:
        key_cols = EMPLOYEES.key
        checked_batch = validate_employee_feed(
            increment.rows, self.store.table(DEPARTMENTS).read()
        )
        stored_df = self.employees.all_versions(before=increment.step)
        rejected_df = get_rejected_employees(
            checked_batch, stored_df.filter(F.isnull(SOURCE_SEQ))
        )
        earliest_df = first_per_key(
            _select_candidate_rows(checked_batch, EMPLOYEES), key_cols, SOURCE_SEQ
        )
        existing_df = increment.narrow(
            stored_df, checked_batch.rows().select(*key_cols)
        )
        changes_df = _drop_superseded_rows(
            earliest_df, existing_df, key_cols, _EXISTING_IS_EARLIER
        )
        run_concurrently(
            self.store.spark,
            lambda: increment.append_once(self.quarantine, rejected_df),
            lambda: self.employees.upsert(changes_df, increment.step),
        )


class ProjectUpserts:
    """Upserts the latest valid row for each project. Assigned IDs never change."""

    def __init__(self, store: Store):
        self.store = store
        self.projects = _traced(store, PROJECTS)
        self.quarantine = _get_quarantine_table(store, PROJECT_BATCH)

    def __call__(self, increment: Increment) -> None:
        natural_key = PROJECTS.unique
        checked_batch = CheckedBatch(increment.rows, PROJECTS)
        stored_df = self.projects.all_versions(before=increment.step)
        existing_df = increment.narrow(stored_df, increment.rows.select(*natural_key))
        first_seq = F.min(SOURCE_SEQ).alias("first_seq")
        latest_df = last_per_key(
            _select_candidate_rows(checked_batch, PROJECTS),
            natural_key,
            SOURCE_SEQ,
            first_seq,
        )
        newer_df = _drop_superseded_rows(
            latest_df, existing_df, natural_key, f"held_seq >= {SOURCE_SEQ}"
        )

        def build_changes() -> DataFrame:
            existing_ids_df = existing_df.select(*natural_key, "project_id").distinct()
            last_id = max_id(stored_df, "project_id")
            return assign_ids(
                newer_df,
                existing_ids_df,
                natural_key,
                "project_id",
                "first_seq",
                last_id,
            )

        run_concurrently(
            self.store.spark,
            lambda: increment.append_once(self.quarantine, checked_batch.bad_rows()),
            lambda: self.projects.upsert(build_changes, increment.step),
        )


class AssignmentInserts:
    """Inserts new assignments, deferring those whose employee has not arrived yet.

    Expects a union of the assignment and employee feeds, tagged ``assignments`` and ``employees``.
    ``pairs`` tracks the status of each new employee-project pair: inserted, waiting or released.
    """

    def __init__(self, store: Store):
        self.store = store
        self.assignments = _traced(store, EMPLOYEE_PROJECTS)
        self.pairs = store.table(ASSIGNMENT_STATUS)
        self.arrived = store.table(ARRIVED_EMPLOYEES)
        self.quarantine = _get_quarantine_table(store, ASSIGNMENT_BATCH)

    def __call__(self, increment: Increment) -> None:
        # Each of these may filter two tables, and Spark does not reuse broadcasts of cached data.
        assignment_keys_df = (
            self._check(increment).rows().select(*EMPLOYEE_PROJECTS.key)
        )
        employee_ids_df = increment.rows.select("employee_id")
        with increment.cached("feed", *ASSIGNMENT_BATCH.columns) as cached_increment:
            self._apply(cached_increment, assignment_keys_df, employee_ids_df)

    def _apply(
        self,
        increment: Increment,
        assignment_keys_df: DataFrame,
        employee_ids_df: DataFrame,
    ) -> None:
        checked_batch = self._check(increment)
        # Run before starting the threads, or each would repeat the project lookup and fill the cache.
        rejected_df = checked_batch.bad_rows()
        new_employee_ids_df = self._record_arrivals(increment)

        def insert_assignments() -> None:
            changes_df = self._changes(
                increment, checked_batch, assignment_keys_df, new_employee_ids_df
            )
            pairs_df = self._with_status(increment, changes_df, employee_ids_df)
            written_df = self.pairs.upsert(pairs_df, increment.step)
            self.assignments.upsert(
                written_df.filter("status <> 'waiting'"), increment.step
            )

        run_concurrently(
            self.store.spark,
            lambda: increment.append_once(self.quarantine, rejected_df),
            insert_assignments,
        )

    def _check(self, increment: Increment) -> CheckedBatch:
        incoming_df = increment.rows.filter("feed = 'assignments'").select(
            *ASSIGNMENT_BATCH.columns
        )
        projects_df = self.store.table(PROJECTS).read()
        return CheckedBatch(
            incoming_df, EMPLOYEE_PROJECTS, {PROJECTS.name: projects_df}
        )

    def _record_arrivals(self, increment: Increment) -> DataFrame:
        incoming_ids_df = (
            increment.rows.filter("feed = 'employees'").select("employee_id").dropna()
        )
        existing_ids_df = increment.narrow(
            self.arrived.read(before=increment.step), incoming_ids_df
        )
        new_ids_df = incoming_ids_df.distinct().join(
            existing_ids_df, "employee_id", "left_anti"
        )
        return self.arrived.append(new_ids_df, increment.step)

    def _changes(
        self,
        increment: Increment,
        checked_batch: CheckedBatch,
        assignment_keys_df: DataFrame,
        new_employee_ids_df: DataFrame,
    ) -> DataFrame:
        """Return the earliest row for each pair that is new, received an earlier row, or is released."""
        key_cols = EMPLOYEE_PROJECTS.key
        tracked_df = self.pairs.all_versions(before=increment.step)
        initial_df = self.assignments.all_versions(before=increment.step).filter(
            F.isnull(SOURCE_SEQ)
        )
        existing_df = increment.narrow(
            union_all([initial_df, tracked_df]), assignment_keys_df
        )

        released_df = tracked_df.filter("status = 'waiting'").join(
            new_employee_ids_df, "employee_id", "left_semi"
        )
        candidates_df = union_all(
            [_select_candidate_rows(checked_batch, EMPLOYEE_PROJECTS), released_df]
        )
        earliest_df = first_per_key(
            candidates_df, key_cols, SOURCE_SEQ, F.expr("count(status) > 0 AS freed")
        )
        return _drop_superseded_rows(
            earliest_df,
            existing_df,
            key_cols,
            f"NOT freed AND ({_EXISTING_IS_EARLIER})",
        )

    def _with_status(
        self, increment: Increment, pairs_df: DataFrame, employee_ids_df: DataFrame
    ) -> DataFrame:
        for flag_col, table in (
            ("stored", self.store.table(EMPLOYEES)),
            ("arrived", self.arrived),
        ):
            existing_ids_df = increment.narrow(
                table.read().select("employee_id"), employee_ids_df
            )
            pairs_df = flag_key_exists(
                pairs_df, existing_ids_df, "employee_id", flag_col
            )
        status = F.when(F.col("stored"), "inserted").when(F.col("arrived"), "released")
        return pairs_df.withColumn("status", status.otherwise("waiting"))
