"""Min-max scaling. MLlib's scaler needs vectors and maps a constant column to 0.5, not 0."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.functions.numbers import non_finite_to_null
from rostermill.operators.joins import join_group_summary


def scale_between(
    value: Column, low: Column | float | None, high: Column | float | None
) -> Column:
    """Return ``(value - low) / (high - low)``, unclipped, dividing by 1 if the bounds are equal."""
    lower_bound = F.lit(low).cast("double")
    value_range = F.lit(high).cast("double") - lower_bound
    return (value - lower_bound) / F.when(value_range == 0, 1.0).otherwise(value_range)


def scale_min_max(
    df: DataFrame, column: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_col`` with ``column`` scaled to [0, 1], globally or within each group.

    Null, NaN and infinite values become null and do not affect the bounds. Null keys form a group.
    """
    value = non_finite_to_null(F.col(column).cast("double"))
    bounds = df.groupBy(*by).agg(
        F.min(value).alias("_low"), F.max(value).alias("_high")
    )
    if not by:
        return df.withColumn(output_col, scale_between(value, *bounds.first()))
    scaled = scale_between(value, F.col("_low"), F.col("_high"))
    return (
        join_group_summary(df, bounds, by)
        .withColumn(output_col, scaled)
        .drop("_low", "_high")
    )
