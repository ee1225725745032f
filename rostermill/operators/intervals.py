"""Date range overlap counts, using a sweep line over endpoints instead of a self-join."""

from collections.abc import Sequence
from datetime import date
from statistics import median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostermill.operators.columns import make_struct, stack, union_all

# Roughly the number of days in 25 years. Pre-aggregating by day only helps groups with more rows.
HOT_GROUP_ROWS = 10_000

_BUCKETS = 1024


def in_hot_group(df: DataFrame, group_cols: Sequence[str]) -> Column:
    """Return a predicate on ``group_cols`` that matches the hot (skewed) groups of ``df``.

    Rows are counted per hash bucket to avoid shuffling keys, so the predicate also matches small
    groups that share a bucket with a hot one.
    """
    bucket = F.pmod(F.xxhash64(*group_cols), F.lit(_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    median_size = median(
        bucket_sizes.get(bucket_id, 0) for bucket_id in range(_BUCKETS)
    )
    hot_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > median_size + HOT_GROUP_ROWS
    ]
    return bucket.isin(hot_buckets) if hot_buckets else F.lit(False)


def overlap_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    start_col: str,
    end_col: str,
    as_of: date,
    is_hot: Column | None = None,
) -> DataFrame:
    """Compute ``range_count``, ``running_count``, ``peak_count`` and ``peak_date`` per group.

    ``running_count`` is the number of ranges active on ``as_of``, and ``peak_date`` is the earliest
    date with the most active ranges. Both endpoints are inclusive, a null end is open-ended, and a
    range that ends before it starts is never active. Ranges are shuffled once, then exploded into
    start and end events. Hot groups are instead pre-aggregated by day, so their window size is
    bounded by the number of days rather than the number of ranges.

    Args:
        is_hot: ``in_hot_group`` predicate from a DataFrame that is cheaper to count than ``df``.
    """
    is_hot = in_hot_group(df, group_cols) if is_hot is None else is_hot
    ranges = df.select(
        *group_cols,
        F.unix_date(start_col).alias("_first"),
        F.unix_date(end_col).alias("_last"),
    )
    start_day = F.col("_first")
    end_day = F.col("_last")
    delta = (F.coalesce(end_day, start_day) >= start_day).cast("int")
    endpoints = [
        make_struct(day=start_day, change=delta, ranges=1),
        make_struct(day=end_day + 1, change=-delta, ranges=0),
    ]
    daily_totals = (
        ranges.select(*group_cols, stack(endpoints))
        .groupBy(*group_cols, "day")
        .agg(F.sum("change").alias("change"), F.sum("ranges").alias("ranges"))
    )
    # Each row is either a range or a daily total, so the structs for the other kind have a null day.
    events = (
        union_all([ranges.filter(~is_hot), daily_totals.filter(is_hot)])
        .repartition(*group_cols)
        .select(*group_cols, stack([*endpoints, F.struct("day", "change", "ranges")]))
        .filter("day IS NOT NULL")
    )
    # A range frame includes all events on the same day, regardless of row order.
    cumulative_window = (
        Window.partitionBy(*group_cols)
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    has_occurred = F.col("day") <= F.unix_date(F.lit(as_of))
    peak_count = F.max("running")
    peak_day = F.max_by("day", F.struct("running", -F.col("day")))
    return (
        events.withColumn("running", F.sum("change").over(cumulative_window))
        .groupBy(*group_cols)
        .agg(
            F.sum("ranges").alias("range_count"),
            F.sum(F.when(has_occurred, F.col("change")).otherwise(0)).alias(
                "running_count"
            ),
            peak_count.alias("peak_count"),
            F.when(peak_count > 0, F.date_from_unix_date(peak_day)).alias("peak_date"),
        )
    )
