"""Row-level validation of a batch against a table's declared constraints."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.core.scratch import materialize
from rostermill.core.spec import TableSpec
from rostermill.functions.numbers import INT32_MAX, INT32_MIN, is_out_of_range
from rostermill.operators.columns import (
    coerce,
    columns_to_coerce,
    quoted,
    make_struct,
    select_where,
    stack,
    union_all,
)
from rostermill.operators.joins import is_large, flag_key_exists, prefilter_by_keys
from rostermill.operators.profiling import count_where, duplicate_counts

MISSING = "missing"
UNREADABLE = "unreadable"
OUT_OF_RANGE = "out_of_range"
UNKNOWN = "unknown"


def violation_counts(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per declared constraint of a stored table, with its violating row count."""

    def build_result(
        kind: str, columns: Column | str, counts: DataFrame, violations: Column
    ) -> DataFrame:
        row = make_struct(
            constraint_kind=kind, column_names=columns, violations=violations
        )
        return counts.select(stack([row]))

    null_conditions = {
        name: F.isnull(name) for name in spec.columns if spec.is_required(name)
    }
    null_counts = count_where(df, null_conditions, "column_name", "n")
    checks = [build_result("not_null", F.col("column_name"), null_counts, F.col("n"))]
    for kind, key in (("primary_key", spec.key), ("unique", spec.unique)):
        if key:
            duplicates = duplicate_counts(df, key)
            checks.append(
                build_result(kind, ", ".join(key), duplicates, F.col("duplicate_rows"))
            )
    for name, parent in spec.foreign_keys.items():
        key_counts = df.groupBy(name).agg(F.count(name).alias("n"))
        orphans = key_counts.join(parents[parent].select(name), name, "left_anti")
        checks.append(
            build_result("foreign_key", name, orphans, F.coalesce(F.sum("n"), F.lit(0)))
        )
    return union_all(checks)


class CheckedBatch:
    """A batch coerced to a table's schema and validated against its constraints.

    A value is invalid if it is required but is null in the input (``missing``) or fails to parse
    (``unreadable``), if it overflows a 32-bit column (``out_of_range``), or if it is a foreign
    key with no match in its parent table (``unknown``).

    Args:
        parents: parent tables by name. Foreign keys whose parent is omitted are not validated.
        clamped: columns that are clamped to the 32-bit range instead of being rejected.
    """

    def __init__(
        self,
        batch: DataFrame,
        spec: TableSpec,
        parents: Mapping[str, DataFrame] | None = None,
        clamped: Sequence[str] = (),
    ):
        self._spec = spec
        self._clamped = clamped
        coerced_cols = {*columns_to_coerce(batch, spec), *clamped}
        self._sent = {
            name: f"_sent_{name}" if name in coerced_cols else name
            for name in batch.columns
        }
        raw_copies = {self._sent[name]: F.col(name) for name in sorted(coerced_cols)}
        self._coerced = coerce(batch.withColumns(raw_copies), spec, clamped)
        self._parents = {
            column: parents[table]
            for column, table in spec.foreign_keys.items()
            if table in (parents or {})
        }

    def rows(self) -> DataFrame:
        """Return all rows, valid or not, cast to the table's types."""
        return self._coerced.select(*self._in_stored_types())

    def good_rows(self) -> DataFrame:
        """Return the valid rows, cast to the table's types."""
        return select_where(
            self._with_faults, ~self._any_fault(), *self._in_stored_types()
        )

    def bad_rows(self, skipping: DataFrame | None = None) -> DataFrame:
        """Return deduplicated invalid rows with their raw values and a ``reason`` column.

        ``reason`` lists the row's violations, e.g. 'budget missing'. Rows whose coerced key
        occurs in ``skipping`` are excluded.
        """
        violations = (
            F.concat(F.lit(f"{name} "), f"_fault_{name}")
            for name in self._spec.sent_columns
        )
        reason = F.concat_ws(", ", *violations).alias("reason")
        if skipping is None:
            return self._bad_as_sent(reason).distinct()
        join_keys = {f"_key_{name}": F.col(name) for name in self._spec.key}
        coerced_key = [value.alias(name) for name, value in join_keys.items()]
        invalid_df = self._bad_as_sent(reason, *coerced_key)
        excluded_keys = prefilter_by_keys(
            skipping, self._coerced.select(*self._spec.key)
        ).select(*coerced_key)
        return (
            invalid_df.join(excluded_keys, list(join_keys), "left_anti")
            .drop(*join_keys)
            .distinct()
        )

    def rejects(self) -> DataFrame:
        """Return deduplicated raw rows, one per invalid ``column_name``, with its ``reason``."""
        columns = self._spec.sent_columns
        violations = stack(
            make_struct(column_name=c, reason=F.col(f"_fault_{c}")) for c in columns
        )
        invalid_df = self._bad_as_sent(*(f"_fault_{name}" for name in columns))
        return (
            invalid_df.select(*map(quoted, self._sent), violations)
            .filter("reason IS NOT NULL")
            .distinct()
        )

    def _bad_as_sent(self, *extra_cols: Column | str) -> DataFrame:
        raw_cols = (
            F.col(quoted(raw_name)).alias(name) for name, raw_name in self._sent.items()
        )
        return select_where(
            self._with_faults, self._any_fault(), *raw_cols, *extra_cols
        )

    @cached_property
    def _with_faults(self) -> DataFrame:
        flagged_df = self._coerced
        for column, parent in self._parents.items():
            flagged_df = self._mark_unknown(flagged_df, column, parent)
        return flagged_df.withColumns(
            {f"_fault_{c}": self._fault(c) for c in self._spec.sent_columns}
        )

    def _mark_unknown(self, df: DataFrame, column: str, parent: DataFrame) -> DataFrame:
        """Flag orphaned foreign keys. For a large parent, shuffle only distinct keys, not rows."""
        flag_col = f"_unknown_{column}"
        if is_large(parent.select(column)):
            batch_keys = self._coerced.select(column)
            orphan_keys = batch_keys.distinct().join(
                prefilter_by_keys(parent, batch_keys), column, "left_anti"
            )
            return flag_key_exists(df, materialize(orphan_keys), column, flag_col)
        flagged_df = flag_key_exists(df, parent, column, flag_col)
        return flagged_df.withColumn(flag_col, F.isnotnull(column) & ~F.col(flag_col))

    def _fault(self, name: str) -> Column:
        value, reasons = F.col(name), []
        if self._spec.is_required(name):
            reasons.append(F.when(F.isnull(self._sent[name]), MISSING))
            reasons.append(F.when(value.isNull(), UNREADABLE))
        if self._spec.columns[name] == "int" and name not in self._clamped:
            reasons.append(
                F.when(is_out_of_range(value, INT32_MIN, INT32_MAX), OUT_OF_RANGE)
            )
        if name in self._parents:
            reasons.append(F.when(F.col(f"_unknown_{name}"), UNKNOWN))
        return F.coalesce(*reasons, F.lit(None).cast("string"))

    def _any_fault(self) -> Column:
        return F.coalesce(
            *(f"_fault_{name}" for name in self._spec.sent_columns)
        ).isNotNull()

    def _in_stored_types(self) -> list[Column]:
        types = self._spec.columns
        return [
            (
                F.col(name).try_cast(types[name]).alias(name)
                if name in types
                else F.col(quoted(name))
            )
            for name in self._sent
        ]
