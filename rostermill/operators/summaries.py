"""Grouped summaries and the matrices built from them."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.core.literals import create_literal_df
from rostermill.operators.ordering import number_rows


def partial_aggregates(
    df: DataFrame, column: str, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute per-group partials that ``merge_aggregates`` can roll up, plus ``extra_aggs``."""
    return df.groupBy(*by).agg(
        F.count("*").alias("_rows"),
        F.count(column).alias("_values"),
        F.sum(F.col(column).cast("double")).alias("_sum"),
        F.min(column).alias("_min"),
        F.max(column).alias("_max"),
        *extra_aggs,
    )


def merge_aggregates(
    partials_df: DataFrame,
    column: str,
    by: Sequence[str],
    *extra_aggs: Column,
    relabel: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Merge partial aggregates into final statistics for each group.

    Returns ``row_count``, ``<column>_count``, ``avg_<column>``, ``min_<column>`` and
    ``max_<column>``, plus ``extra_aggs``.

    ``relabel`` normalizes group keys, which can merge groups. It runs on the partial aggregates,
    so expensive text normalization runs per distinct key instead of per input row.
    """
    normalized_keys = {
        name: normalize(F.col(name)) for name, normalize in (relabel or {}).items()
    }
    return (
        partials_df.withColumns(normalized_keys)
        .groupBy(*by)
        .agg(
            F.sum("_rows").alias("row_count"),
            F.sum("_values").alias(f"{column}_count"),
            F.try_divide(F.sum("_sum"), F.sum("_values")).alias(f"avg_{column}"),
            F.min("_min").alias(f"min_{column}"),
            F.max("_max").alias(f"max_{column}"),
            *extra_aggs,
        )
    )


def summarize(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute the ``merge_aggregates`` statistics directly from unaggregated rows."""
    return merge_aggregates(partial_aggregates(df, column, by), column, by)


def distinct_labels(
    df: DataFrame, column: str, index_col: str, null_label: object = None
) -> DataFrame:
    """Number the sorted distinct values from 1. Nulls become ``null_label``, or else are dropped."""
    labels = df.select(F.coalesce(column, F.lit(null_label)).alias(column))
    return number_rows(
        labels.filter(F.col(column).isNotNull()).distinct(), [column], index_col
    )


class DenseMatrix:
    """A dense matrix built from sparse cells, with both axes sorted in ascending order.

    Missing cells are filled with 0. If a cell has a null label, its other label is kept on the
    axis but its value is dropped. Labels are collected once, since the wide format uses them as
    column names. ``cells`` is re-evaluated for each format, so it should be cheap to compute.
    """

    def __init__(
        self,
        cells: DataFrame,
        row: str,
        column: str,
        value: str,
        null_row_label: object = None,
    ):
        self._cells = cells
        self._row = row
        self._column = column
        self._value = value
        axes = F.coalesce(row, F.lit(null_row_label)), F.col(column)
        axis_labels = cells.agg(
            *(F.sort_array(F.collect_set(axis)) for axis in axes)
        ).first()
        self._row_labels = axis_labels[0]
        self._columns = list(enumerate(axis_labels[1], 1))

    def long(self) -> DataFrame:
        """Return one row per label pair, with 1-based ``row_no`` and ``column_no``."""
        row = self._row
        column = self._column
        types = dict(self._cells.dtypes)
        schema = f"column_no int, {column} {types[column]}"
        columns_df = create_literal_df(self._cells.sparkSession, self._columns, schema)
        row_labels = F.lit(self._row_labels).cast(f"array<{types[row]}>")
        grid = columns_df.select("*", F.posexplode(row_labels).alias("row_no", row))
        return grid.join(self._cells, [row, column], "left").select(
            row,
            column,
            (F.col("row_no") + 1).alias("row_no"),
            "column_no",
            F.coalesce(self._value, F.lit(0)).alias(self._value),
        )

    def wide(self, long_df: DataFrame | None = None) -> DataFrame:
        """Pivot to one row per sorted row label and one column per column label, with no limit.

        Args:
            long_df: a materialized copy of the long format, to avoid recomputing it.
        """
        pivot_values = [index for index, _ in self._columns]
        # Range partitioning lets the pivot and the sort share a single shuffle.
        partitioned_df = (
            self.long() if long_df is None else long_df
        ).repartitionByRange(self._row)
        matrix = (
            partitioned_df.groupBy(self._row)
            .pivot("column_no", pivot_values)
            .max(self._value)
        )
        return matrix.sortWithinPartitions(self._row).toDF(
            *_column_names(self._row, self._columns)
        )


def _column_names(row: str, labels: Sequence[tuple[int, object]]) -> list[str]:
    """Build column names, appending the index to empty labels and case-insensitive duplicates."""
    names = {row.casefold(): row}
    for index, label in labels:
        name = str(label)
        while not name or name.casefold() in names:
            name = f"{name}#{index}"
        names[name.casefold()] = name
    return list(names.values())
