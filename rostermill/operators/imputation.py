"""Median and mode imputation of missing values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.functions.numbers import non_finite_to_null
from rostermill.operators.joins import join_group_summary
from rostermill.operators.quantiles import exact_median


class NothingToImputeFrom(ValueError):
    """Raised when a non-empty column has no valid values to impute from."""

    def __init__(self, column: str):
        super().__init__(f"Column {column} has no usable value to impute from")


def most_frequent(value: str, count: str) -> Column:
    """Aggregate value counts to the most frequent value, choosing the smallest on ties."""
    return F.min_by(value, F.struct(-F.col(count), value))


def _value_counts(df: DataFrame, column: str, group_cols: Sequence[str]) -> DataFrame:
    """Count non-null values, filtering after aggregation to avoid evaluating the column twice."""
    return (
        df.groupBy(*group_cols, column)
        .agg(F.count(column).alias("_count"))
        .filter("_count > 0")
    )


def group_modes(
    df: DataFrame, column: str, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Return the mode of each group that has non-null values, choosing the smallest on ties.

    Spark's ``mode`` buffers all of a group's distinct values, whereas this buffers only one.
    """
    return (
        _value_counts(df, column, group_cols)
        .groupBy(*group_cols)
        .agg(most_frequent(column, "_count").alias(output_col))
    )


def mode(df: DataFrame, column: str) -> object | None:
    """Return the most frequent non-null value (the smallest on ties), or None if there is none."""
    top_row = _value_counts(df, column, ()).orderBy(F.desc("_count"), column).first()
    return top_row[column] if top_row else None


def impute_mode(
    df: DataFrame, column: str, group_cols: Sequence[str] = (), fallback: object = None
) -> DataFrame:
    """Fill nulls with the group's mode, or ``fallback`` if it has none, and add ``was_imputed``."""
    if group_cols:
        df = join_group_summary(
            df, group_modes(df, column, group_cols, "_mode"), group_cols
        )
    else:
        df = df.withColumn("_mode", F.lit(mode(df, column)))
    imputed_value = F.coalesce(column, "_mode", F.lit(fallback))
    return df.withColumns(
        {column: imputed_value, "was_imputed": F.col(column).isNull()}
    ).drop("_mode")


def impute_median(df: DataFrame, column: str) -> DataFrame:
    """Fill null, NaN and infinite values with the exact median of the finite values.

    Adds ``was_imputed`` and ``median_<column>``.
    """
    cleaned_df = df.withColumn(column, non_finite_to_null(F.col(column).cast("double")))
    median = exact_median(cleaned_df, column)
    if median is None and not df.isEmpty():
        raise NothingToImputeFrom(column)
    fill_value = F.lit(median).cast("double")
    return cleaned_df.withColumns(
        {
            column: F.coalesce(column, fill_value),
            "was_imputed": F.col(column).isNull(),
            f"median_{column}": fill_value,
        }
    )
