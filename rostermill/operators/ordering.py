"""Row numbers, running totals and lag/lead without sorting a table or group in a single task.

Rows are range-partitioned into *slices*, each processed by its own task. Values needed across
slice boundaries are shared through a table with at most one row per slice. Its size is bounded by
the number of partitions regardless of the data, so it is safe to broadcast.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rostermill.core.literals import create_literal_df
from rostermill.core.scratch import materialize
from rostermill.operators.joins import join_null_safe

# monotonically_increasing_id stores the position within the partition in its low 33 bits.
_POSITION_MASK = 2**33 - 1


def number_rows(
    df: DataFrame, order_cols: Sequence[str], output_col: str = "row_no"
) -> DataFrame:
    """Add a global 1-based row number, ascending by ``order_cols``, which should have no ties."""
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_index": F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK),
    }
    indexed_df = (
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns(position_cols)
    )
    # Range bounds are sampled, so partition assignments are only stable once materialized.
    indexed_df = materialize(indexed_df)
    slice_sizes = dict(indexed_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (slice_sizes.get(i, 0) for i in range(max(slice_sizes, default=0))), initial=1
    )
    row_number = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice] + _index"
    )
    return indexed_df.withColumn(output_col, row_number).drop(*position_cols)


def number_across_parts(
    df: DataFrame, part_col: str, index_col: str, output_col: str
) -> DataFrame:
    """Convert a file label and a zero-based index within that file into a global row number."""
    sizes_df = df.groupBy(part_col).agg(F.count("*").alias("_offset"))
    part_sizes = sorted(sizes_df.collect())
    offsets = accumulate((size for _, size in part_sizes), initial=0)
    offsets_df = create_literal_df(
        df.sparkSession, zip((p[0] for p in part_sizes), offsets), sizes_df.schema
    )
    numbered_df = df.join(F.broadcast(offsets_df), part_col)
    numbered_df = numbered_df.withColumn(
        output_col, F.col("_offset") + F.col(index_col) + 1
    )
    return numbered_df.drop(part_col, index_col, "_offset")


def top_rows(
    df: DataFrame, order_cols: Sequence[Column | str], n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows in ascending ``order_cols`` order, numbered from 1.

    Negate a sort key for descending order. Each task emits only its local top ``n`` rows, and only
    the final ``n`` are collected into an array.
    """
    sort_keys = F.struct(*order_cols).alias("keys")
    top_df = df.orderBy(*order_cols).limit(n)
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(sort_keys, F.struct("*").alias("row")))
    )
    ranked_df = top_df.agg(sorted_rows.alias("rows")).select(F.posexplode("rows"))
    return ranked_df.select((F.col("pos") + 1).alias(output_col), "col.row.*")


@dataclass(frozen=True)
class SlicedWindow:
    """Window functions over groups that may be too large for one task.

    Call ``slice`` once, apply any window methods to its result or a filtered copy of it, then call
    ``finish`` to drop the helper columns. ``order`` should have no ties within a group.
    """

    order: Sequence[str]
    by: Sequence[str] = ()

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows and materialize them to keep the slice boundaries stable."""
        partitioned_df = df.repartitionByRange(*self.by, *self.order)
        return materialize(
            partitioned_df.withColumns(
                {"_slice": F.spark_partition_id(), "_all": F.lit(0)}
            )
        )

    def finish(self, sliced_df: DataFrame) -> DataFrame:
        """Drop the helper columns."""
        return sliced_df.drop("_slice", "_all")

    def running_total(
        self, sliced_df: DataFrame, amount: Column, output_col: str
    ) -> DataFrame:
        """Add the per-group cumulative sum of a non-null ``amount``, including the current row."""
        cumulative_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        preceding_window = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        partial_df = sliced_df.withColumn(
            output_col, F.sum(amount).over(cumulative_window)
        )
        joined_df = self._carry(
            sliced_df, partial_df, F.sum(amount), F.sum("_edge").over(preceding_window)
        )
        total = F.col(output_col) + F.coalesce("_carried", F.lit(0))
        return joined_df.withColumn(output_col, total).drop("_carried")

    def previous(
        self, sliced_df: DataFrame, value: Column, output_col: str
    ) -> DataFrame:
        """Add ``value`` from the previous row in the group (lag), or null for the first row."""
        return self._neighbour(sliced_df, value, output_col, F.lag, F.max_by)

    def following(
        self, sliced_df: DataFrame, value: Column, output_col: str
    ) -> DataFrame:
        """Add ``value`` from the next row in the group (lead), or null for the last row."""
        return self._neighbour(sliced_df, value, output_col, F.lead, F.min_by)

    def _neighbour(
        self,
        sliced_df: DataFrame,
        value: Column,
        output_col: str,
        offset_fn: Callable,
        boundary_fn: Callable,
    ) -> DataFrame:
        # Wrap in a struct to distinguish a null value in the adjacent row from no adjacent row.
        wrapped_value = F.struct(value.alias("value"))
        partial_df = sliced_df.withColumn(
            output_col, offset_fn(wrapped_value).over(self._within_slice())
        )
        boundary_value = boundary_fn(wrapped_value, F.struct(*self.order))
        joined_df = self._carry(
            sliced_df,
            partial_df,
            boundary_value,
            offset_fn("_edge").over(self._across_slices()),
        )
        return joined_df.withColumn(
            output_col, F.coalesce(output_col, "_carried")["value"]
        ).drop("_carried")

    def _carry(
        self,
        sliced_df: DataFrame,
        partial_df: DataFrame,
        slice_agg: Column,
        carry_expr: Column,
    ) -> DataFrame:
        """Join carry-over values for groups that span slices, broadcasting one row per boundary."""
        join_keys = [*self._group(), "_slice"]
        summary_df = sliced_df.groupBy(*join_keys).agg(slice_agg.alias("_edge"))
        carry_df = summary_df.select(*join_keys, carry_expr.alias("_carried")).filter(
            "_carried IS NOT NULL"
        )
        return join_null_safe(partial_df, F.broadcast(carry_df), join_keys)

    def _group(self) -> Sequence[str]:
        return self.by or ["_all"]

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy("_slice", *self.by).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self._group()).orderBy("_slice")
