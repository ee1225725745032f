"""Exact quantiles that never load a whole column, or all of a group's values, into one task.

Spark's ``median`` and ``percentile`` keep every distinct value in a single aggregation buffer.
Here, column quantiles use iterative histogram refinement, and groups are first aggregated to
value counts.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rostermill.operators.columns import quoted, make_struct, stack
from rostermill.operators.joins import join_group_summary
from rostermill.operators.ordering import SlicedWindow

# Histogram sizes. These bound what each pass collects to the driver, regardless of row count.
BUCKETS_PER_DOUBLING = 64
BUCKETS_PER_SPAN = 2048

# Maximum number of distinct values per group to process in a single window partition.
MAX_WINDOW_ROWS = 1_000_000


class _Bucket(NamedTuple):
    """A histogram bucket of ``size`` values of a column, preceded by ``below`` smaller values."""

    column: int
    low: float
    high: float
    size: int
    below: int = 0
    mean: float | None = None
    variance: float | None = None

    def holds(self, rank: int) -> bool:
        return self.below <= rank < self.below + self.size

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank`` if the bucket bounds determine it, otherwise None."""
        if rank == self.below or self.low == self.high:
            return self.low
        return self.high if rank == self.below + self.size - 1 else None

    def bucket(self, value: Column) -> Column:
        """Return a key that splits this bucket into at most about ``BUCKETS_PER_SPAN`` buckets."""
        if self.size <= BUCKETS_PER_SPAN:
            return value
        if isinstance(self.low, int):
            return F.shiftright(
                value, ((self.high - self.low) // BUCKETS_PER_SPAN).bit_length()
            )
        width = max(
            self.high / BUCKETS_PER_SPAN - self.low / BUCKETS_PER_SPAN, math.ulp(0)
        )
        # Division by a power of two is exact, so adjacent floats can still be separated.
        return F.rint(value / 2.0 ** math.ceil(math.log2(width)))


def _compute_histograms(
    df: DataFrame,
    entries: Iterable[Column],
    offsets: Sequence[int],
    with_moments: bool = False,
) -> list[_Bucket]:
    """Aggregate each row's ``(histogram, column, bucket, value)`` entries into buckets.

    Histogram i starts at rank ``offsets[i]``. Null and NaN values are ignored.
    """
    valid_df = df.select(stack(entries)).filter(
        "value IS NOT NULL AND NOT isnan(value)"
    )
    agg_funcs = [F.min, F.max, F.count, *([F.avg, F.var_pop] if with_moments else [])]
    buckets_df = valid_df.groupBy("histogram", "column", "bucket").agg(
        *(f("value") for f in agg_funcs)
    )
    ranks, buckets = list(offsets), []
    for histogram, column, low, high, size, *moments in sorted(
        buckets_df.drop("bucket").collect()
    ):
        buckets.append(_Bucket(column, low, high, size, ranks[histogram], *moments))
        ranks[histogram] += size
    return buckets


def _bucket_by_magnitude(
    df: DataFrame, values: Sequence[Column], with_moments: bool
) -> list[_Bucket]:
    """Run the first pass with log-scale buckets, which need no known range and handle outliers."""
    exponent_offset = math.log2(math.ulp(0)) - 1

    def build_entry(column: int, value: Column) -> Column:
        magnitude = F.log2(F.abs(value.cast("double"))) - exponent_offset
        bucket = F.signum(value) * F.rint(magnitude * BUCKETS_PER_DOUBLING)
        return make_struct(histogram=column, column=column, bucket=bucket, value=value)

    return _compute_histograms(
        df, starmap(build_entry, enumerate(values)), [0] * len(values), with_moments
    )


def _refine_buckets(
    df: DataFrame, values: Sequence[Column], buckets: Sequence[_Bucket]
) -> list[_Bucket]:
    """Compute a finer histogram for each bucket, reading only the columns they belong to."""
    cases_by_column = defaultdict(list)
    for index, parent in enumerate(buckets):
        value = values[parent.column]
        entry = make_struct(
            histogram=index,
            column=parent.column,
            bucket=parent.bucket(value),
            value=value,
        )
        cases_by_column[parent.column].append(
            F.when(value.between(parent.low, parent.high), entry)
        )
    return _compute_histograms(
        df,
        starmap(F.coalesce, cases_by_column.values()),
        [parent.below for parent in buckets],
    )


def _values_at_ranks(
    df: DataFrame,
    columns: Sequence[str],
    get_ranks: Callable[[int], Iterable[int]],
    with_moments: bool = False,
) -> list[tuple[list[_Bucket], dict[int, float]]]:
    """Return each column's initial histogram and values at the zero-based ranks ``get_ranks(n)``.

    Each pass is a scan with map-side aggregation that narrows every unresolved rank to one
    histogram bucket, so most columns need two or three passes. Raw values are never shuffled.
    """
    all_integral = all(
        isinstance(df.schema[name].dataType, IntegralType) for name in columns
    )
    values = [
        F.col(quoted(name)).cast("long" if all_integral else "double")
        for name in columns
    ]
    buckets = _bucket_by_magnitude(df, values, with_moments)
    histograms = [
        [bucket for bucket in buckets if bucket.column == i]
        for i in range(len(columns))
    ]
    counts = (sum(bucket.size for bucket in histogram) for histogram in histograms)
    results = [dict.fromkeys(get_ranks(n) if n else ()) for n in counts]
    while True:
        unresolved = []
        for bucket in buckets:
            values_by_rank = results[bucket.column]
            updates = {
                rank: bucket.value_at(rank)
                for rank in values_by_rank
                if bucket.holds(rank)
            }
            values_by_rank.update(updates)
            if None in updates.values():
                unresolved.append(bucket)
        if not unresolved:
            return list(zip(histograms, results))
        buckets = _refine_buckets(df, values, unresolved)


def value_at_rank(df: DataFrame, column: str, rank: int) -> float | None:
    """Return the value at a zero-based rank of a numeric column in ascending order."""
    [(_, values_by_rank)] = _values_at_ranks(df, [column], lambda n: [rank])
    return values_by_rank.get(rank)


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return each column's quantiles, linearly interpolated at position ``p * (n - 1)``.

    Null and NaN are ignored; a column without values returns None for every probability ``p``.
    """
    return {
        column: quantiles
        for column, _, quantiles in _search_quantiles(df, columns, probabilities, False)
    }


def moments_and_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, tuple]:
    """Return each column's count, mean and sample stddev, followed by its ``exact_quantiles``.

    The moments are computed with the initial histogram, so they need no extra scan.
    """

    def combine_moments(buckets: list[_Bucket]) -> tuple:
        n = sum(bucket.size for bucket in buckets)
        mean = sum(bucket.mean * bucket.size for bucket in buckets) / n if n else None
        sum_squares = sum(
            (b.variance + (b.mean - mean) * (b.mean - mean)) * b.size for b in buckets
        )
        return n, mean, math.sqrt(sum_squares / (n - 1)) if n > 1 else None

    results = _search_quantiles(df, columns, probabilities, True)
    return {
        column: (*combine_moments(buckets), *quantiles)
        for column, buckets, quantiles in results
    }


def _search_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    with_moments: bool,
) -> Iterator[tuple[str, list[_Bucket], list[float | None]]]:
    def get_bounding_ranks(n: int) -> list[int]:
        return [
            round_fn(p * (n - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(position: float, values_by_rank: dict[int, float]) -> float:
        lower = values_by_rank[math.floor(position)]
        upper = values_by_rank[math.ceil(position)]
        weight = position - math.floor(position)
        return lower if lower == upper else lower * (1 - weight) + upper * weight

    results = _values_at_ranks(df, columns, get_bounding_ranks, with_moments)
    for column, (buckets, values_by_rank) in zip(columns, results):
        n = sum(bucket.size for bucket in buckets)
        yield column, buckets, [
            interpolate(p * (n - 1), values_by_rank) if n else None
            for p in probabilities
        ]


def exact_median(df: DataFrame, column: str) -> float | None:
    """Return the median of a numeric column, averaging the two middle values for an even count."""
    return exact_quantiles(df, [column], [0.5])[column][0]


def group_distribution(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    max_distinct: float = math.inf,
    whole_units: bool = False,
) -> DataFrame:
    """Return each group's cumulative frequency distribution, one row per distinct non-null value.

    The columns are ``by``, ``low`` and ``high`` (the value), ``size`` (its count), ``below``
    (the count of lower values) and ``total``.

    Args:
        max_distinct: upper bound on the output rows per group, derived from the values' type and
            range. Above ``MAX_WINDOW_ROWS``, groups are split with ``SlicedWindow``.
        whole_units: bin values with the same integer part into one row, from ``low`` to ``high``.
    """
    value = F.col(column)
    counts = (
        df.filter(value.isNotNull())
        .groupBy(*by, (value.cast("long") if whole_units else value).alias("_bucket"))
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.count("*").alias("size"),
        )
        .drop("_bucket")
    )
    if max_distinct <= MAX_WINDOW_ROWS:
        ordered_window = Window.partitionBy(*by).orderBy("low")
        running_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        size = F.sum("size")
        ranked = counts.withColumns(
            {"below": size.over(running_window), "total": size.over(full_window)}
        )
    else:
        window = SlicedWindow(["low"], by)
        sliced = window.slice(counts)
        totals = sliced.groupBy(*by).agg(F.sum("size").alias("total"))
        ranked = window.finish(window.running_total(sliced, F.col("size"), "below"))
        ranked = join_group_summary(ranked, totals, by)
    return ranked.withColumn("below", F.col("below") - F.col("size"))


def median_of_distribution() -> Column:
    """Return an aggregate expression for a group's median over ``group_distribution`` rows.

    With ``whole_units``, the integer part of the result is still exact. If the two middle values
    share a bin, so does their mean; otherwise they are one bin's ``high`` and the next's ``low``.
    """
    lower = F.max(F.when(F.col("below") * 2 < F.col("total"), F.col("high")))
    upper = F.max(F.when(F.col("below") * 2 <= F.col("total"), F.col("low")))
    return (lower.cast("double") + upper) / 2
