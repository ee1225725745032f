"""Test distributed quantiles against NumPy."""

import math
import random
import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rostermill.core.literals import create_literal_df
from rostermill.operators import quantiles
from rostermill.operators.quantiles import (
    exact_quantiles,
    group_distribution,
    median_of_distribution,
    value_at_rank,
)
from rostermill.operators.sampling import flag_exact_sample
from tests.support import collect_sorted_rows

PROBABILITIES = [0, 0.01, 0.25, 0.5, 0.75, 1]
RNG = random.Random(7)
COLUMNS = {
    "cents": [round(RNG.gauss(1e5, 2e4), 2) for _ in range(3000)],
    "hot value": [RNG.choice([5.0, RNG.uniform(0, 10)]) for _ in range(3000)],
    "all magnitudes": [
        RNG.choice([-1, 0, 1]) * 10 ** RNG.uniform(-320, 308) for _ in range(3000)
    ],
    "neighbouring doubles": [
        1e15 + RNG.randrange(900) * math.ulp(1e15) for _ in range(3000)
    ],
    "tiny": [RNG.randrange(5000, 5040) * math.ulp(0) for _ in range(3000)],
}


@pytest.fixture(
    params=[4, quantiles.BUCKETS_PER_SPAN], ids=["many passes", "few passes"]
)
def any_histogram_size(request, monkeypatch):
    monkeypatch.setattr(quantiles, "BUCKETS_PER_SPAN", request.param)


def test_quantiles_of_several_columns_are_exact(spark, any_histogram_size):
    schema = ", ".join(f"`{name}` double" for name in COLUMNS)
    df = create_literal_df(spark, zip(*COLUMNS.values()), schema).repartition(3)
    actual = exact_quantiles(df, list(COLUMNS), PROBABILITIES)
    for name, values in COLUMNS.items():
        expected = np.quantile(values, PROBABILITIES)
        assert actual[name] == pytest.approx(expected, rel=4e-16, abs=math.ulp(0)), name


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.just(math.nan) | st.floats(-1e9, 1e9), max_size=12))
def test_median_ignores_missing_values(spark, values):
    valid_values = [
        value for value in values if value is not None and not math.isnan(value)
    ]
    median = quantiles.exact_median(
        create_literal_df(spark, zip(values), "x double"), "x"
    )
    assert median == (
        pytest.approx(statistics.median(valid_values)) if valid_values else None
    )


def test_value_at_rank_distinguishes_integers_beyond_double_precision(
    spark, any_histogram_size
):
    values = sorted([2**62 + offset for offset in range(500)] + [-(2**63), 2**63 - 1])
    df = create_literal_df(spark, zip(values), "x long")
    for rank in (0, 1, 123, 501):
        assert value_at_rank(df, "x", rank) == values[rank]


@pytest.mark.parametrize("max_distinct", [100, math.inf], ids=["windowed", "sliced"])
@pytest.mark.parametrize("whole_units", [False, True])
def test_group_medians(spark, many_partitions, max_distinct, whole_units):
    rng = random.Random(3)
    sizes = {None: 400, **{str(size): size for size in range(1, 30)}}
    groups = {
        key: [round(rng.uniform(-4, 9), 1) for _ in range(n)]
        for key, n in sizes.items()
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_literal_df(spark, rows, "key string, x double")

    distribution_df = group_distribution(df, "x", ["key"], max_distinct, whole_units)
    medians = dict(
        distribution_df.groupBy("key").agg(median_of_distribution()).collect()
    )

    normalize = math.trunc if whole_units else float
    expected = {
        key: normalize(statistics.median(values)) for key, values in groups.items()
    }
    assert {key: normalize(median) for key, median in medians.items()} == expected


@pytest.mark.parametrize(
    "rows, fraction, marked",
    [(10, 0.25, 2), (14, 0.25, 4), (2, 0.2, 0), (0, 0.5, 0), (7, 1, 7)],
)
def test_sample_size_is_exact_and_rounds_half_to_even(spark, rows, fraction, marked):
    assert (
        flag_exact_sample(spark.range(rows), "id", fraction, 1, "hit")
        .filter("hit")
        .count()
        == marked
    )


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    def collect_sample(df, seed):
        return collect_sorted_rows(
            flag_exact_sample(df, "id", 0.2, seed, "hit").filter("hit")
        )

    ids_df = spark.range(5000)
    assert (
        collect_sample(ids_df, 1)
        == collect_sample(ids_df.repartition(13), 1)
        != collect_sample(ids_df, 2)
    )
