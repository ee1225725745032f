"""Test that sketch estimates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rostermill.operators import sketches
from rostermill.plans import profiling, shared_sql
from tests.support import fetch_sql_rows


def test_quartile_estimates_are_observed_salaries_within_rank_error(spark, any_data):
    groups = defaultdict(list, {("all", "*"): []})
    columns = shared_sql.title("position"), shared_sql.number("salary")
    sql = f"SELECT {', '.join(columns)} FROM employee_batch"
    for position, salary in fetch_sql_rows(f"{sql} ORDER BY 2", any_data):
        if salary is not None:
            groups["position", position].append(salary)
            groups["all", "*"].append(salary)

    rows = profiling.approx_salary_quartiles(spark, any_data).collect()
    assert {row[:2]: row.n for row in rows} == {
        key: len(values) for key, values in groups.items()
    }
    for row in filter(lambda row: row.n, rows):
        salaries = groups[row[:2]]
        assert row.p25 <= row.p50 <= row.p75
        for probability, estimate in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert estimate in salaries
            assert bisect_left(salaries, estimate) <= (probability + 0.002) * row.n + 1
            assert bisect_right(salaries, estimate) >= (probability - 0.002) * row.n - 1


def test_distinct_estimates_are_within_tolerance(spark, any_data):
    counts_sql = """count(*), count(DISTINCT employee_id), count(DISTINCT project_id),
                count(DISTINCT employee_id || ' ' || project_id) FROM assignment_batch"""
    day_sql = "coalesce((entered_at AT TIME ZONE 'UTC')::DATE::VARCHAR, 'undated')"
    sql = f"SELECT {day_sql}, {counts_sql} GROUP BY 1 UNION ALL SELECT 'all', {counts_sql}"
    exact_counts = {period: counts for period, *counts in fetch_sql_rows(sql, any_data)}

    rows = profiling.approx_distinct_profile(spark, any_data).collect()
    assert {row.period: row.row_count for row in rows} == {
        p: n for p, (n, *_) in exact_counts.items()
    }
    for row in rows:
        for estimate, expected in zip(
            row[2:], exact_counts[row.period][1:], strict=True
        ):
            assert abs(estimate - expected) <= (
                max(0.05 * expected, 2) if expected else 0
            )


@pytest.mark.parametrize("size", [300, 1600, 200_000])
def test_distinct_estimate_ignores_order_duplicates_and_partitioning(spark, size):
    ids_df = spark.range(0, size, numPartitions=1)
    input_dfs = [
        ids_df,
        spark.range(size - 1, -1, -1, 1),
        ids_df.union(ids_df),
        ids_df.repartition(40),
    ]
    estimate_expr = sketches.distinct_estimate(sketches.distinct_sketch(F.col("id")))
    [actual] = {df.agg(estimate_expr).first()[0] for df in input_dfs}
    assert actual == pytest.approx(size, rel=0.03)


def assert_frequent_items(rows, counts, min_support, relative_error):
    n = counts.total()
    assert {row.value for row in rows} >= {
        value for value in counts if counts[value] >= min_support * n
    }
    for row in rows:
        assert (
            row.n == n and counts[row.value] >= (min_support - 2 * relative_error) * n
        )
        assert abs(row.estimated_count - counts[row.value]) <= relative_error * n


def test_frequent_feed_values_are_within_error_bounds(spark, any_data):
    rows = profiling.approx_frequent_values(spark, any_data).collect()
    columns_by_table = {
        "assignment_batch": ["employee_id", "project_id", "role_on_project"],
        "employee_batch": ["name", "position", "start_date", "salary"],
    }
    for table, columns in columns_by_table.items():
        for column in columns:
            values = fetch_sql_rows(f"SELECT {column}::VARCHAR FROM {table}", any_data)
            counts = Counter(value for [value] in values if value is not None)
            frequent_items = [row for row in rows if row[:2] == (table, column)]
            assert_frequent_items(frequent_items, counts, 0.01, 0.0005)


def test_detects_value_at_support_threshold_among_many_rare_values(spark):
    expected_counts = {0: 3000, 1: 100_000, 2: 2300}
    value_sql = "if(id % 100 = 0, 0, if(id <= 101010, 1, if(id > 297676, 2, id)))"
    df = spark.range(300_000).selectExpr(f"{value_sql} AS value")
    counts = Counter({str(key): n for key, n in df.groupBy("value").count().collect()})
    assert {key: counts[str(key)] for key in expected_counts} == expected_counts
    frequent_items_df = sketches.frequent_values(df, "value", 0.01, 0.001)
    assert_frequent_items(frequent_items_df.collect(), counts, 0.01, 0.001)
