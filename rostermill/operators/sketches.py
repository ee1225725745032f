"""Single-pass approximate aggregates using Spark's mergeable, bounded-size sketches."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers take 16 KB at most and give a relative standard error of 0.8%.
REGISTER_BITS = 14

MAX_PARTIAL_SUMMARIES = 8192


def limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count, since a single task merges the sketches from all partitions."""
    return df.coalesce(MAX_PARTIAL_SUMMARIES)


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch that can be persisted."""
    return F.hll_sketch_agg(value, REGISTER_BITS)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate the distinct count from a HyperLogLog sketch.

    The estimate of an unmerged sketch depends on insertion order. Merging the sketch with
    itself makes the estimate depend only on the set of values.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def quantile_estimates(
    value: Column, probabilities: Mapping[str, float], error: float
) -> list[Column]:
    """Return one approximate quantile aggregate per named probability.

    Each estimate is a value from the data, with a rank error of at most ``error * n``.
    """
    estimates = F.percentile_approx(
        value, list(probabilities.values()), math.ceil(1 / error)
    )
    return [estimates[i].alias(name) for i, name in enumerate(probabilities)]


def frequent_values(
    df: DataFrame, column: str, min_support: float, error: float
) -> DataFrame:
    """Return values with a relative frequency of at least ``min_support`` in ``n`` non-null rows.

    ``estimated_count`` is off by at most ``error * n``. There are no false negatives, and no
    value below ``min_support - 2 * error`` is reported. Raw values are never shuffled.
    """
    if not 0 < 2 * error < min_support:
        raise ValueError("The error must be positive and below half of the share")
    # The frequent-items sketch has a count error of at most 3.5 * n / (number of items tracked).
    items_tracked = math.ceil(3.5 / error)
    top_k = math.ceil(1 / (min_support - 2 * error))
    top_k_args = F.lit(top_k), F.lit(max(items_tracked, top_k))
    summary = limit_partitions(df.filter(F.isnotnull(column))).agg(
        F.count("*").alias("n"),
        F.call_function("approx_top_k", F.col(column), *top_k_args).alias("top"),
    )
    return (
        summary.select("n", F.inline("top"))
        .filter(F.col("count") >= (min_support - error) * F.col("n"))
        .selectExpr("CAST(item AS STRING) AS value", "n", "count AS estimated_count")
    )
