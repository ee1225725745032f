"""Tests for load outputs, idempotency, recovery from interruptions and malformed feeds."""

from dataclasses import replace
from unittest.mock import Mock

import pytest

from rostermill.hr import feeds, salary_summary
from rostermill.hr.schema import (
    ASSIGNMENT_BATCH,
    DEPARTMENTS,
    EMPLOYEE_BATCH,
    EMPLOYEES,
    FEEDS,
    LEGACY_EMPLOYEES,
    STORED_TABLES,
)
from rostermill.plans import loading, reports
from rostermill.plans.end_to_end import hr_end_to_end
from rostermill.plans.rejects import find_assignment_rejects
from rostermill.sources.loader import Loader
from rostermill.sources.store import Store, Table
from rostermill.sources.tables import read_table, read_tables
from tests import awkward
from tests.support import (
    assert_same_rows,
    assert_same_stores,
    collect_sorted_rows,
    write_data,
    write_file,
)

LOADS = (
    feeds.load_departments,
    feeds.load_employees,
    feeds.load_projects,
    feeds.load_assignments,
)


def make_employee_row(row_seq, employee_id, salary, start_date="2022-02-02"):
    """Build a synthetic employee feed row in its own batch."""
    return (
        row_seq,
        row_seq,
        None,
        employee_id,
        "Vi",
        "Chef",
        start_date,
        salary,
        1,
        False,
        "portal",
    )


def test_all_missing_columns_are_reported_before_any_write(spark, tmp_path):
    data_dir = write_data(tmp_path / "data", **awkward.TABLES)
    columns = {
        c: dtype
        for c, dtype in EMPLOYEE_BATCH.columns.items()
        if c not in ("salary", "is_dirty")
    }
    incomplete_spec = replace(EMPLOYEE_BATCH, columns=columns)
    write_file(tmp_path / "data" / "employee_batch.parquet", incomplete_spec, [])
    with pytest.raises(ValueError, match="salary, is_dirty"):
        loading.insert_employees(spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_employee_load_writes_table_rejects_and_counts(spark, awkward_data, tmp_path):
    result_df = loading.insert_employees(spark, awkward_data, tmp_path)
    store = Store(spark, tmp_path)

    suffixes = ["", "_refused_batches", "_rejects", "_row_counts"]
    assert store.names() == [f"employees{suffix}" for suffix in suffixes]
    stored_df = store.report("employees").read().drop("inserted_row_seq")
    assert stored_df.dtypes == list(EMPLOYEES.columns.items())
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        result_df.drop("source_row_seq")
    )
    assert store.report("employees_row_counts").read().collect() == [
        (18, result_df.count())
    ]
    rejects_df = store.report("employees_rejects").read()
    assert collect_sorted_rows(
        rejects_df.select("row_seq", "salary", "department_id", "reason")
    ) == [
        (20, "81,250", 99, "null_employee_id"),
        (30, "NaN", 3 * awkward.INT_MAX, "unknown_department"),
        (70, "70000", 10, "unknown_department"),
    ]


def test_batch_without_usable_salary_is_rejected_with_reason(
    spark, awkward_data, tmp_path
):
    loading.clean_and_insert_employees(spark, awkward_data, tmp_path)
    rejected_batches_df = (
        Store(spark, tmp_path).report("employees_refused_batches").read()
    )
    assert (
        dict(rejected_batches_df.select("batch_id", "reasons").collect())[5]
        == "no_usable_salary"
    )


def test_reloading_feeds_with_new_run_id_is_idempotent(spark, awkward_data, tmp_path):
    store = Store(spark, tmp_path, awkward_data)
    # Batches 6 and 7 reference IDs generated by the first run, so a second run would accept them.
    feed_dfs = [
        df.filter("batch_id < 6") for df in read_tables(spark, awkward_data, *FEEDS)
    ]

    def load_and_collect_tables(run_id):
        for load, feed_df in zip(LOADS, feed_dfs):
            load(Loader(store, run_id), feed_df)
        return [collect_sorted_rows(store.table(spec).read()) for spec in STORED_TABLES]

    assert load_and_collect_tables("first") == load_and_collect_tables("second")


def test_new_feed_is_loaded_incrementally(spark, tmp_path):
    for feed in (
        [make_employee_row(1, 500, "70000")],
        [make_employee_row(2, 500, "1"), make_employee_row(3, 501, "80000")],
    ):
        data_dir = write_data(
            tmp_path / "data", departments=awkward.DEPARTMENTS, employee_batch=feed
        )
        result_df = loading.insert_employees(spark, data_dir, tmp_path / "out")
    loaded_df = result_df.select("employee_id", "salary", "source_row_seq")
    assert collect_sorted_rows(loaded_df) == [(500, 70000, None), (501, 80000, 3)]


def test_rejected_assignment_loads_once_its_employee_exists(spark, tmp_path):
    stored_tables = {"departments": awkward.DEPARTMENTS, "projects": awkward.PROJECTS}
    feed_tables = {
        "employee_batch": [make_employee_row(1, 500, "1")],
        "assignment_batch": [(1, 1, None, 500, 7, "")],
    }
    data_dir = write_data(tmp_path / "data", **stored_tables, **feed_tables)
    output_dir = tmp_path / "out"
    assert (
        collect_sorted_rows(loading.insert_assignments(spark, data_dir, output_dir))
        == []
    )
    loading.insert_employees(spark, data_dir, output_dir)
    assert collect_sorted_rows(
        loading.insert_assignments(spark, data_dir, output_dir)
    ) == [(500, 7, "", 1)]


def test_replaying_earlier_feed_returns_full_current_table(spark, tmp_path):
    def write_input(name, employee_id):
        return write_data(
            tmp_path / name,
            departments=awkward.DEPARTMENTS[:1],
            department_batch=[(1, 1, None, name, "", 0)],
            employee_batch=[make_employee_row(1, employee_id, "70000")],
        )

    first_dir = write_input("A", 500)
    second_dir = write_input("B", 501)
    for data_dir in (first_dir, second_dir, first_dir):
        employees_df = loading.insert_employees(spark, data_dir, tmp_path / "employees")
        departments_df = loading.upsert_departments(
            spark, data_dir, tmp_path / "departments"
        )
    assert collect_sorted_rows(
        employees_df.select("employee_id", "source_row_seq")
    ) == [(500, None), (501, None)]
    actions = dict(departments_df.select("department_name", "action").collect())
    assert actions == {"Ledger": "kept", "A": "updated", "B": "kept"}


def test_string_ids_load_and_unparseable_id_rejects_only_its_batch(spark, tmp_path):
    data_dir = write_data(
        tmp_path, departments=awkward.DEPARTMENTS, projects=awkward.PROJECTS
    )
    string_id_feeds = {
        EMPLOYEE_BATCH.name: [
            make_employee_row(1, " 500.0", "70000"),
            make_employee_row(2, "abc", "70000"),
        ],
        ASSIGNMENT_BATCH.name: [
            (1, 1, None, "5e2", 7, "Lead"),
            (2, 2, None, "abc", 7, "Lead"),
        ],
    }
    for spec in (EMPLOYEE_BATCH, ASSIGNMENT_BATCH):
        string_id_spec = spec.with_columns(employee_id="string")
        write_file(
            tmp_path / f"{spec.name}.parquet",
            string_id_spec,
            string_id_feeds[spec.name],
        )

    assert collect_sorted_rows(
        read_table(spark, data_dir, EMPLOYEE_BATCH)[["employee_id"]]
    ) == [(500,), (None,)]
    predicted_rejects_df = find_assignment_rejects(spark, data_dir).select(
        "employee_id", "reason"
    )
    assert collect_sorted_rows(predicted_rejects_df) == [
        ("5e2", "awaiting_load"),
        ("abc", "unreadable"),
    ]
    assert collect_sorted_rows(
        loading.insert_employees(spark, data_dir, data_dir)[["employee_id"]]
    ) == [(500,)]
    assert collect_sorted_rows(
        loading.insert_assignments(spark, data_dir, data_dir)
    ) == [(500, 7, "Lead", 1)]
    for name in ("employees_rejects", "employee_projects_rejects"):
        assert collect_sorted_rows(
            Store(spark, data_dir).report(name).read()[["employee_id"]]
        ) == [("abc",)]


def test_interrupted_load_is_recomputed_after_intervening_load(
    spark, tmp_path, monkeypatch
):
    def write_input(name, *rows):
        return write_data(
            tmp_path / name, departments=awkward.DEPARTMENTS, employee_batch=rows
        )

    data_dir = write_input(
        "stopped",
        make_employee_row(1, 500, "70000"),
        make_employee_row(2, 501, "70000"),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", Mock(side_effect=InterruptedError))
        loading.insert_employees(spark, data_dir, tmp_path / "out")
    loading.insert_employees(
        spark,
        write_input("other", make_employee_row(3, 500, "80000")),
        tmp_path / "out",
    )

    resumed_df = loading.insert_employees(spark, data_dir, tmp_path / "out")
    assert collect_sorted_rows(resumed_df.select("employee_id", "salary")) == [
        (500, 80000),
        (501, 70000),
    ]


def test_rows_loaded_into_input_directory_are_visible_to_jobs(spark, tmp_path):
    data_dir = write_data(tmp_path, **awkward.TABLES)
    original_bytes = (tmp_path / "employees.parquet").read_bytes()
    loaded_df = loading.insert_employees(spark, data_dir, tmp_path.as_uri())
    assert collect_sorted_rows(
        read_table(spark, data_dir, EMPLOYEES)
    ) == collect_sorted_rows(loaded_df.drop("source_row_seq"))
    assert collect_sorted_rows(
        loading.insert_employees(spark, data_dir, data_dir)
    ) == collect_sorted_rows(loaded_df)
    assert (tmp_path / "employees.parquet").read_bytes() == original_bytes


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table employees"):
        read_table(spark, tmp_path, EMPLOYEES)


def test_seed_departments_get_the_first_ids(spark, tmp_path):
    loading.seed_departments(spark, tmp_path / "nothing", tmp_path / "out")
    stored_df = Store(spark, tmp_path / "out").table(DEPARTMENTS).read()
    assert collect_sorted_rows(stored_df)[2] == (3, "Security", "Toronto", 1800000)


def test_employee_migration_is_idempotent(spark, awkward_data):
    migrated_df = feeds.migrate_employees(
        read_table(spark, awkward_data, LEGACY_EMPLOYEES)
    )
    assert collect_sorted_rows(
        feeds.migrate_employees(migrated_df)
    ) == collect_sorted_rows(migrated_df)


@pytest.mark.parametrize(
    "job",
    [
        loading.load_all_tables,
        loading.load_text_uploads,
        loading.merge_acquired_store,
        hr_end_to_end,
        reports.refresh_salary_report,
    ],
    ids=lambda job: job.__name__,
)
def test_run_interrupted_after_every_write_matches_uninterrupted_run(
    spark, awkward_data, tmp_path, run_with_stops, job
):
    uninterrupted_df = job(spark, awkward_data, tmp_path / "unbroken")
    resumed_result = run_with_stops(
        lambda: job(spark, awkward_data, tmp_path / "resumed")
    )
    assert_same_rows(resumed_result, uninterrupted_df.collect())
    assert_same_stores(spark, tmp_path / "resumed", tmp_path / "unbroken")


def test_end_to_end_writes_every_report(spark, small_data, tmp_path):
    hr_end_to_end(spark, small_data, tmp_path)
    expected_counts = {
        "employees_row_counts": 1,
        "checks_before_cleaning": 21,
        "nulls_after_cleaning": 19,
        "numeric_description": 6,
        "categorical_description": 12,
        "temporal_description": 1,
        "top_positions": 12,
        "ranked_issues": 6,
    }
    store = Store(spark, tmp_path)
    assert {
        name: store.report(name).read().count() for name in expected_counts
    } == expected_counts
    position_count = (
        store.report("prepared_employees").read().select("position").distinct().count()
    )
    assert store.report("salary_by_position_year").read().count() == position_count
    assert (
        len(store.report("salary_by_department_position_wide").read().columns)
        == position_count + 1
    )


def test_second_refresh_summarizes_only_the_inserted_rows(spark, tmp_path, monkeypatch):
    stored_tables = {"departments": awkward.DEPARTMENTS, "employees": awkward.EMPLOYEES}
    first_feed = [make_employee_row(i, 500 + i, "190000") for i in range(6)]
    second_feed = [
        make_employee_row(i, 500 + i, "195000", "2023-03-03") for i in range(6, 20)
    ]
    first_dir = write_data(tmp_path / "a", **stored_tables, employee_batch=first_feed)
    reports.refresh_salary_report(spark, first_dir, tmp_path / "out")

    summarized_counts = []
    original_summary_of = salary_summary.summary_of

    def count_and_summarize(employees_df):
        summarized_counts.append(employees_df.count())
        return original_summary_of(employees_df)

    monkeypatch.setattr(salary_summary, "summary_of", count_and_summarize)
    second_dir = write_data(tmp_path / "b", **stored_tables, employee_batch=second_feed)
    reports.refresh_salary_report(spark, second_dir, tmp_path / "out")
    incremental_df = reports.refresh_salary_report(spark, second_dir, tmp_path / "out")
    assert summarized_counts == [len(second_feed)]

    combined_dir = write_data(
        tmp_path / "c", **stored_tables, employee_batch=first_feed + second_feed
    )
    full_refresh_df = reports.refresh_salary_report(spark, combined_dir)
    columns = ["position", "start_year", "count_after", "avg_after"]
    assert_same_rows(
        incremental_df.select(*columns).dropna(),
        full_refresh_df.select(*columns).dropna().collect(),
    )
