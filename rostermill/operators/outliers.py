"""Iterative outlier removal within groups (sigma clipping)."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.core.scratch import materialize
from rostermill.operators.columns import union_all
from rostermill.operators.joins import join_null_safe


def clip_outliers(
    df: DataFrame, column: str, group_cols: Sequence[str], num_stddevs: float = 3.0
) -> DataFrame:
    """Drop values over ``num_stddevs`` standard deviations from the group mean until convergence.

    ``column`` must contain 32-bit integers. For each group with a non-null value, returns
    ``<column>_count``, ``kept_count``, ``rounds`` (iterations that removed values), ``kept_min``,
    ``kept_max`` and ``kept_mean``.

    The table is scanned once to build value counts. A group's retained values always form a single
    interval, so each iteration keeps only the in-bounds counts of groups that have not converged.
    """
    if num_stddevs < 1:
        raise ValueError("Less than one deviation could drop every value of a group")
    non_null_df = df.filter(F.col(column).isNotNull())
    value_counts = non_null_df.groupBy(*group_cols, F.col(column).alias("_value")).agg(
        F.count("*").alias("_size")
    )
    retained_df = materialize(value_counts).withColumn(
        "_initial", F.lit(None).cast("long")
    )
    has_outliers = F.expr("kept_min < _low OR kept_max > _high")
    converged_dfs = []
    while True:
        group_stats = materialize(_compute_bounds(retained_df, group_cols, num_stddevs))
        converged_dfs.append(
            group_stats.filter(~has_outliers).withColumn(
                "rounds", F.lit(len(converged_dfs))
            )
        )
        bounds_df = group_stats.filter(has_outliers).select(
            *group_cols, "_initial", "_low", "_high"
        )
        if bounds_df.isEmpty():
            break
        unconverged_df = join_null_safe(
            retained_df.drop("_initial"), bounds_df, group_cols, "inner"
        )
        retained_df = materialize(
            unconverged_df.filter("_value BETWEEN _low AND _high").drop("_low", "_high")
        )
    initial_count = F.col("_initial").alias(f"{column}_count")
    return union_all(converged_dfs).select(
        *group_cols,
        initial_count,
        "kept_count",
        "rounds",
        "kept_min",
        "kept_max",
        "kept_mean",
    )


def _compute_bounds(
    retained_df: DataFrame, group_cols: Sequence[str], num_stddevs: float
) -> DataFrame:
    """Compute each group's summary statistics and clipping bounds, ``_low`` and ``_high``.

    Sums are exact decimals, centred on an integer pivot near the mean before being cast to double.
    Floating point only locates the integer nearest each bound, which is then checked exactly.
    """
    value_sql = "CAST(_value AS DECIMAL(10))"
    group_stats = retained_df.groupBy(*group_cols).agg(
        F.sum("_size").alias("kept_count"),
        F.coalesce(F.max("_initial"), F.sum("_size")).alias("_initial"),
        F.min("_value").alias("kept_min"),
        F.max("_value").alias("kept_max"),
        F.expr(f"sum({value_sql} * _size)").alias("_sum"),
        F.expr(f"sum({value_sql} * {value_sql} * _size)").alias("_squares"),
    )
    n, total = F.col("kept_count"), F.col("_sum")
    pivot = F.expr("CAST(_sum div kept_count AS DECIMAL(10))")
    centred_cols = {
        "kept_mean": total.cast("double") / n,
        "_pivot": pivot,
        "_sum": total - pivot * n,
        "_squares": F.col("_squares") - pivot * (2 * total - pivot * n),
    }
    centred_sum = total.cast("double")
    sum_squares = F.col("_squares").cast("double")
    margin = num_stddevs * F.sqrt(
        (sum_squares - centred_sum * centred_sum / n) / F.greatest(n - 1, F.lit(1))
    )

    def get_bound(sign: int) -> Column:
        nearest = F.rint(F.col("kept_mean") + sign * margin).cast("long")
        return F.when(_is_within_bounds(nearest, num_stddevs), nearest).otherwise(
            nearest - sign
        )

    bounds_df = group_stats.withColumns(centred_cols).withColumns(
        {"_low": get_bound(-1), "_high": get_bound(1)}
    )
    return bounds_df.drop("_pivot", "_sum", "_squares")


def _is_within_bounds(value: Column, num_stddevs: float) -> Column:
    """Check ``(n * d - s)**2 * (n - 1) <= k**2 * n * (n * q - s**2)`` using integer arithmetic.

    Here d is the value, s the sum and q the sum of squares, all centred on the pivot. This expands
    to ``n**2 * leading_coeff + lower_terms <= 0``, where ``lower_terms`` fits in a decimal for up
    to 10**12 rows. If the first term overflows, its sign determines the result.
    """
    a, b = (Fraction(str(num_stddevs)) ** 2).as_integer_ratio()
    n, s, q = (
        F.col(name).cast("decimal(38)") for name in ("kept_count", "_sum", "_squares")
    )
    d = value - F.col("_pivot")
    leading_coeff = b * (n - 1) * d * d - a * q - 2 * b * d * s
    lower_terms = 2 * b * n * d * s + (b * (n - 1) + a * n) * s * s
    return (
        F.coalesce(
            F.try_add(F.try_multiply(n * n, leading_coeff), lower_terms), leading_coeff
        )
        <= 0
    )
