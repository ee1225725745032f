"""Test the invariants of synthetic data generation and fault injection."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rostermill.hr import synthetic, views
from rostermill.hr.rules import MIN_START_DATE, MAX_START_DATE
from rostermill.hr.schema import DEPARTMENTS, EMPLOYEES
from rostermill.plans import generation
from rostermill.sources.store import Store
from rostermill.sources.tables import read_table, read_tables
from tests import awkward
from tests.support import assert_same_rows, collect_sorted_rows


def assert_within_binomial_bounds(successes, trials, prob):
    assert (
        abs(successes - trials * prob) <= 5 * math.sqrt(trials * prob * (1 - prob)) + 1
    )


def assert_uniform(values, categories):
    counts = Counter(values)
    assert counts.keys() == set(categories)
    for count in counts.values():
        assert_within_binomial_bounds(count, counts.total(), 1 / len(categories))


def test_generated_employees_are_valid_and_uniform(spark, sample_data):
    generated_df = generation.generate_employees(spark, sample_data)
    rows = generated_df.collect()
    employees_df, departments_df = read_tables(
        spark, sample_data, EMPLOYEES, DEPARTMENTS
    )
    department_ids = [row.department_id for row in departments_df.collect()]

    assert generated_df.dtypes == list(EMPLOYEES.columns.items())
    assert len({row.employee_id for row in rows}) == len(rows) == employees_df.count()
    assert all(
        100000 <= row.employee_id <= 999999 and row.is_dirty is False for row in rows
    )
    assert views.apply_cleaning_rules(generated_df).filter("has_any_issue").isEmpty()
    assert_uniform([row.position for row in rows], synthetic.POSITIONS)
    assert_uniform([row.department_id for row in rows], department_ids)
    assert_uniform([row.start_date.year for row in rows], range(2015, 2025))
    assert_uniform([(row.salary - 60000) * 10 // 140001 for row in rows], range(10))


@pytest.mark.parametrize("count, last_id", [(900_000, 999_999), (1_000_003, 1_100_002)])
def test_ids_are_unique_and_range_expands_only_when_exhausted(spark, count, last_id):
    id_col = F.col("employee_id")
    stats_df = synthetic.generate_valid_employees(spark, count).agg(
        F.count_distinct(id_col),
        F.min(id_col),
        F.max(id_col),
        F.min("start_date"),
        F.max("start_date"),
    )
    assert stats_df.first() == (count, 100_000, last_id, MIN_START_DATE, MAX_START_DATE)


def test_generation_depends_on_the_seed_but_not_on_parallelism(spark, configure):
    def generate(num_partitions, seed):
        configure({"spark.sql.leafNodeDefaultParallelism": str(num_partitions)})
        return collect_sorted_rows(synthetic.generate_dirty_employees(spark, seed=seed))

    assert generate(1, 42) == generate(7, 42) != generate(7, 43)


def test_default_dataset_is_20_percent_dirty_and_only_dirty_rows_are_flagged(spark):
    rows = views.apply_cleaning_rules(
        synthetic.generate_dirty_employees(spark)
    ).collect()
    assert len(rows) == 500 and sum(row.is_dirty for row in rows) == 100
    assert all(row.department_id is None for row in rows)
    assert all(row.is_dirty for row in rows if row.has_any_issue)
    # Invalid titles are never flagged, and a few 'missing' rows have no fields set to null.
    assert_within_binomial_bounds(
        sum(row.has_any_issue for row in rows), 100, (4 - 0.4**4) / 5
    )


def test_dirty_flags_are_uniformly_distributed_across_ids(spark, sample_data):
    flags = [
        dirty
        for _, dirty in sorted(generation.mark_dirty(spark, sample_data).collect())
    ]
    assert sum(flags) == round(0.2 * len(flags))
    bucket_size = len(flags) // 10
    for start in range(0, len(flags), bucket_size):
        assert_within_binomial_bounds(
            sum(flags[start : start + bucket_size]), bucket_size, 0.2
        )


def test_corrupted_values_match_fault_kind(spark):
    is_dirty = F.nullif(F.col("employee_id") % 5, F.lit(0)) > 1
    valid_df = synthetic.generate_valid_employees(spark, 20000).withColumn(
        "is_dirty", is_dirty
    )
    originals = {row.employee_id: row for row in valid_df.collect()}
    rows = synthetic.corrupt_dirty_rows(valid_df.repartition(5)).collect()

    assert all((row.fault_kind is not None) == bool(row.is_dirty) for row in rows)
    assert_uniform(
        [row.fault_kind for row in rows if row.is_dirty], synthetic.CORRUPTION_TYPES
    )
    replacements = {
        "name": ((), ()),
        "position": (("title", "mixed"), synthetic.INVALID_TITLES),
        "start_date": (("date", "mixed"), synthetic.INVALID_DATES),
        "salary": (("salary", "mixed"), synthetic.INVALID_SALARIES),
    }
    for kind in (None, *synthetic.CORRUPTION_TYPES):
        group = [row for row in rows if row.fault_kind == kind]
        for field, (kinds, invalid_values) in replacements.items():
            if kind in kinds:
                assert_uniform([row[field] for row in group], invalid_values)
                continue
            changed = [
                row[field]
                for row in group
                if row[field] != originals[row.employee_id][field]
            ]
            if kind in ("missing", "mixed"):
                assert set(changed) == {None}
                assert_within_binomial_bounds(len(changed), len(group), 0.6)
            else:
                assert not changed


def test_generated_load_is_clean_and_idempotent(spark, small_data, tmp_path):
    loaded_df = generation.generate_and_load_employees(spark, small_data, tmp_path)
    rows = loaded_df.collect()
    count = read_table(spark, small_data, EMPLOYEES).count()

    assert len({row.employee_id for row in rows}) == len(rows) == count
    assert sum(row.is_dirty for row in rows) == round(0.2 * count)
    assert all(None not in row for row in rows)
    assert views.apply_cleaning_rules(loaded_df).filter("has_any_issue").isEmpty()
    valid_titles = {title.title() for title in synthetic.POSITIONS}
    assert all(row.is_dirty for row in rows if row.position not in valid_titles)

    row_counts = Store(spark, tmp_path).report("employees_row_counts")
    assert row_counts.read().collect() == [(0, count)]
    reloaded_df = generation.generate_and_load_employees(spark, small_data, tmp_path)
    assert collect_sorted_rows(reloaded_df) == collect_sorted_rows(loaded_df)
    assert row_counts.read().collect() == [(count, count)]


def test_mark_dirty_and_inject_faults_handle_edge_case_rows(spark, awkward_data):
    flags = [dirty for _, dirty in generation.mark_dirty(spark, awkward_data).collect()]
    assert Counter(flags) == {True: 4, False: 14}

    rows = generation.inject_faults(spark, awkward_data).collect()
    unchanged_rows = [row for row in awkward.EMPLOYEES if not row[-1]]
    assert len(rows) == len(awkward.EMPLOYEES)
    assert_same_rows(
        [row[:-1] for row in rows if row.fault_kind is None], unchanged_rows
    )


def test_empty_table_generates_no_rows(spark, empty_data):
    assert generation.generate_and_load_employees(spark, empty_data).isEmpty()
