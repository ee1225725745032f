"""Test job output tables against hand-computed expected values. All rows are synthetic."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rostermill.hr.quality import count_nulls_by_stage
from rostermill.hr.rules import POSITION_RULE, SALARY_RULE, START_DATE_RULE
from rostermill.hr.schema import (
    DEPARTMENTS,
    EMPLOYEE_BATCH,
    EMPLOYEE_PROJECTS,
    EMPLOYEES,
    PROJECTS,
)
from rostermill.operators.cleaning import Cleaner, TextRule
from rostermill.operators.imputation import NothingToImputeFrom
from rostermill.plans import cleaning, loading, profiling, rejects, reports
from rostermill.plans.end_to_end import hr_end_to_end
from rostermill.sources.store import Store
from rostermill.sources.tables import read_table
from tests import awkward
from tests.support import AS_OF, assert_same_rows, collect_sorted_rows, write_data

PROJECT_FAULTS = [
    (20, "project_name", "missing"),
    (20, "project_type", "missing"),
    (20, "start_date", "missing"),
    (20, "budget", "missing"),
    (30, "start_date", "unreadable"),
    (30, "budget", "out_of_range"),
    (31, "start_date", "unreadable"),
    (31, "budget", "unreadable"),
]
EMPLOYEE_FAULTS = [
    (20, "employee_id", "null_employee_id"),
    (30, "department_id", "unknown_department"),
    (70, "department_id", "unknown_department"),
]
ASSIGNMENT_FAULTS = [
    (20, "employee_id", "missing"),
    (20, "project_id", "missing"),
    (60, "employee_id", "unknown"),
    (60, "project_id", "unknown"),
    (61, "employee_id", "unknown"),
    (62, "project_id", "unknown"),
]
FAULT_COLUMNS = ("row_seq", "column_name", "reason")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "out")


def read_report(store, name, *columns):
    return store.report(name).read().select(*columns or "*")


def read_rows_in_file_order(store, name):
    files = sorted(max(Path(store.root, name).iterdir()).glob("*.parquet"))
    return [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ]


def test_dry_runs_quarantine_invalid_rows_with_raw_values(spark, awkward_data, store):
    rejects.find_employee_rejects(spark, awkward_data, store.root)
    rejects.find_project_rejects(spark, awkward_data, store.root)
    rejects.find_assignment_rejects(spark, awkward_data, store.root)
    pending_faults = [
        (row_seq, "employee_id", "awaiting_load") for row_seq in (39, 40, 41, 51, 62)
    ]
    expected = {
        "employee": EMPLOYEE_FAULTS,
        "project": PROJECT_FAULTS,
        "assignment": ASSIGNMENT_FAULTS + pending_faults,
    }
    for entity, faults in expected.items():
        raw_rows_by_seq = {row[0]: row for row in awkward.TABLES[f"{entity}_batch"]}
        rows = [(*raw_rows_by_seq[row_seq], *fault) for row_seq, *fault in faults]
        quarantine_df = read_report(store, f"quarantined_{entity}_rows")
        assert_same_rows(
            quarantine_df.select(*quarantine_df.columns[:-2], *FAULT_COLUMNS[1:]), rows
        )


def test_full_load_writes_rejects_and_tables(spark, awkward_data, store):
    loading.load_all_tables(spark, awkward_data, store.root)
    missing_value_faults = [
        (60, column, "missing") for column in DEPARTMENTS.sent_columns
    ]
    unknown_employee_faults = [
        (row_seq, "employee_id", "unknown") for row_seq in (39, 40, 41)
    ]
    faults = {
        "departments": [(50, "budget", "out_of_range"), *missing_value_faults],
        "employees": EMPLOYEE_FAULTS,
        "projects": PROJECT_FAULTS,
        "employee_projects": ASSIGNMENT_FAULTS + unknown_employee_faults,
    }
    for table, expected in faults.items():
        assert_same_rows(
            read_report(store, f"{table}_rejects", *FAULT_COLUMNS), expected
        )
    all_faults = [
        (table, *fault) for table, expected in faults.items() for fault in expected
    ]
    assert_same_rows(
        read_report(store, "load_rejects", "table_name", *FAULT_COLUMNS), all_faults
    )
    raw_record = json.loads(
        read_report(store, "load_rejects").filter("row_seq = 50").first().sent
    )
    assert raw_record == {
        "department_name": "Oversized",
        "location": "Refused",
        "budget": 2**31,
    }

    start_date = date(2022, 1, 1)
    expected_projects = [
        (1, "Atlas", "Research", date(2020, 1, 1), None, 1000),
        *awkward.PROJECTS[1:],
        (21, "", "", start_date, date(2021, 1, 1), -(2**31)),
        (22, "Comet", "Upkeep", start_date, None, -1),
        (23, "Atlas ", "Upkeep", start_date, None, 0),
    ]
    assert_same_rows(store.table(PROJECTS).read(), expected_projects)
    new_assignments = [(2, 1, None), (3, 1, "Accepted later"), (100, 7, "New hire")]
    assert_same_rows(
        store.table(EMPLOYEE_PROJECTS).read(),
        awkward.EMPLOYEE_PROJECTS + new_assignments,
    )


def test_uploads_load_employees_and_assignments_and_report_raw_rejects(
    spark, awkward_data, store
):
    loaded_df = loading.load_text_uploads(spark, awkward_data, store.root)
    new_employees = [
        (500, "Wen", "Chef", date(2021, 3, 4), 70001, None, None),
        (awkward.INT_MAX, "Wen", "Chef", date(2021, 4, 3), 70001, 5, None),
        (-3, "Wen", "Chef", date(2021, 3, 15), 70001, 2, None),
    ]
    assert_same_rows(store.table(EMPLOYEES).read(), awkward.EMPLOYEES + new_employees)
    new_assignments = [
        (500, 7, "First"),
        (1, 20, "New pair of a stored employee"),
        (-3, 2, None),
    ]
    assert_same_rows(
        store.table(EMPLOYEE_PROJECTS).read(),
        awkward.EMPLOYEE_PROJECTS + new_assignments,
    )
    project_counts = dict(loaded_df.select("employee_id", "project_count").collect())
    assert (
        project_counts[1],
        project_counts[500],
        project_counts[awkward.INT_MAX],
    ) == (5, 1, 0)
    assert collect_sorted_rows(
        read_report(store, "employees_rejects", "employee_id", "project_id", "reason")
    ) == [
        ("502", "tbd", "unreadable"),
        ("503", "1e30", "unknown"),
        ("504", None, "unknown_department"),
        ("abc", None, "null_employee_id"),
    ]
    assert collect_sorted_rows(read_report(store, "employees_row_counts")) == [(18, 21)]


def test_merge_remaps_ids_and_is_idempotent(spark, tmp_path, store):
    def run_merge(run_name):
        data_dir = write_data(tmp_path / run_name, **awkward.TABLES)
        loading.merge_acquired_store(spark, data_dir, store.root)
        return [collect_sorted_rows(store.table(spec).read()) for spec in table_specs]

    table_specs = (DEPARTMENTS, EMPLOYEES, PROJECTS, EMPLOYEE_PROJECTS)
    departments, employees, projects, assignments = merged = run_merge("first")
    upserted = [(1, "Ledger", "Quillmark", 3), (11, "Legal", "Zephmoor", 4)]
    assert_same_rows(departments, awkward.DEPARTMENTS[1:] + upserted)
    new_employees = [
        (600, "Xia", "chef", date(1970, 1, 1), -1, 11, True),
        (601, "Yul", *[None] * 5),
    ]
    assert_same_rows(employees, awkward.EMPLOYEES + new_employees)
    start_date = date(2022, 1, 1)
    upserted = [
        (1, "Atlas", "Last", start_date, None, 2),
        (100, "Atlas ", "New", start_date, None, 3),
    ]
    assert_same_rows(projects, awkward.PROJECTS[1:] + upserted)
    assert_same_rows(
        assignments, [*awkward.EMPLOYEE_PROJECTS, (600, 1, "First"), (601, 100, None)]
    )

    assert collect_sorted_rows(read_report(store, "departments_id_mapping")) == [
        (1, 11),
        (2, 1),
        (3, 11),
    ]
    assert collect_sorted_rows(read_report(store, "projects_id_mapping")) == [
        (1, 100),
        (7, 1),
        (8, 1),
    ]
    row_counts = [
        read_report(store, f"{spec.name}_row_counts").first() for spec in table_specs
    ]
    assert row_counts == [(5, 6), (18, 20), (6, 7), (11, 13)]
    assert collect_sorted_rows(
        read_report(store, "acquired_quarantine", "table_name", "row_seq", "reason")
    ) == [
        ("acquired_departments", 1, "location missing"),
        ("acquired_departments", 3, "repeated key"),
        ("acquired_departments", 6, "department_id missing"),
        ("acquired_departments", 7, "department_name missing, budget missing"),
        ("acquired_employee_projects", 4, "repeated key"),
        ("acquired_employee_projects", 6, "employee_id unknown"),
        ("acquired_employee_projects", 7, "project_id unknown"),
        ("acquired_employee_projects", 8, "employee_id missing, project_id missing"),
        ("acquired_employees", 2, "department_id unknown"),
        ("acquired_employees", 4, "repeated key"),
        ("acquired_employees", 6, "employee_id missing"),
        ("acquired_projects", 4, "start_date missing"),
    ]
    assert run_merge("second") == merged


def test_end_to_end_reports_have_expected_values_and_order(
    spark, tmp_path, store, many_partitions
):
    start_date = date(2021, 1, 1)
    data_dir = write_data(
        tmp_path / "data",
        departments=[(1, "Ledger", "Norvessa", 10), (2, "Audit", "Eskadell", 20)],
        employees=[
            (1, "Ana", "pilot", start_date, 100000, 1, False),
            (2, "Ana", "Pilot ", date(2017, 1, 1), 200000, 1, False),
            (3, None, "chef", start_date, 5, 2, True),
        ],
        employee_batch=[
            (1, 1, None, 4, "Dee", "baker", None, "6e4", None, None, "portal")
        ],
    )
    overview_df = hr_end_to_end(spark, data_dir, store.root, AS_OF)

    assert_same_rows(
        overview_df,
        [
            ("Audit", "Chef", "Eskadell", 1, 1, 100000.0, 4.0, 2 / 7),
            ("Ledger", "Pilot", "Norvessa", 2, 0, 150000.0, 6.0, 9 / 14),
        ],
    )
    assert read_rows_in_file_order(store, "top_positions") == [
        (1, "Pilot", 2, 150000, 100000, 200000),
        (2, "Chef", 1, 100000, 100000, 100000),
        (3, "Baker", 1, 60000, 60000, 60000),
    ]
    assert read_rows_in_file_order(store, "ranked_issues") == [
        (1, "issue_invalid_salary", 1),
        (2, "issue_missing_name", 1),
        (3, "issue_missing_start_date", 1),
        (4, "issue_invalid_start_date", 0),
        (5, "issue_missing_position", 0),
        (6, "issue_missing_salary", 0),
    ]
    assert read_rows_in_file_order(store, "salary_by_position_year") == [
        ("Baker", 0, 0, 0, 0, 0, 0, 60000, 0, 0, 0),
        ("Chef", 0, 0, 0, 0, 0, 0, 100000, 0, 0, 0),
        ("Pilot", 0, 0, 200000, 0, 0, 0, 100000, 0, 0, 0),
    ]
    assert read_rows_in_file_order(store, "salary_by_department_position_wide") == [
        ("Audit", 0, 100000, 0),
        ("Ledger", 0, 0, 150000),
        ("Unknown", 0, 0, 0),
    ]
    null_counts = dict(
        read_report(store, "nulls_after_cleaning").filter("null_count > 0").collect()
    )
    assert null_counts == dict.fromkeys(
        ["is_dirty", "department_name", "location", "budget"], 1
    )
    checks = {
        row[:2]: row.n for row in read_report(store, "checks_before_cleaning").collect()
    }
    assert checks["rows", "*"] == 4 and checks["duplicates", "employee_id"] == 0
    assert checks["null", "name"] == checks["out_of_range", "salary"] == 1

    def get_column_stats(report, column):
        return (
            read_report(store, f"{report}_description")
            .filter(f"column_name = '{column}'")
            .first()
        )

    stddev = pytest.approx((10700e6 / 3) ** 0.5)
    assert get_column_stats("numeric", "salary")[1:] == (
        4,
        115e3,
        stddev,
        6e4,
        9e4,
        1e5,
        125e3,
        2e5,
    )
    assert get_column_stats("categorical", "name")[1:] == (4, 3, "Ana", 2)
    assert get_column_stats("temporal", "start_date")[1:4] == (
        4,
        date(2017, 1, 1),
        start_date,
    )


def test_position_year_pivot_is_written_in_sorted_order(
    spark, small_data, store, many_partitions
):
    pivot_df = reports.pivot_position_year(spark, small_data, store.root)
    assert read_rows_in_file_order(store, "salary_by_position_year") == sorted(
        pivot_df.collect()
    )


def test_wide_pivot_overwrites_single_table_regardless_of_column_count(
    spark, tmp_path, store
):
    for num_positions in (1003, 3):
        employees = [
            (i, "Vi", f"P{i:04}", None, 60000 + i, 1, False)
            for i in range(num_positions)
        ]
        data_dir = write_data(
            tmp_path / "data", departments=awkward.DEPARTMENTS, employees=employees
        )
        reports.pivot_department_position(spark, data_dir, store.root)

        long_table, wide_table = store.names()
        assert (long_table, wide_table) == (
            "salary_by_department_position",
            f"{long_table}_wide",
        )
        assert read_report(store, wide_table).columns[1:] == [
            row[2] for row in employees
        ]
        assert read_rows_in_file_order(store, wide_table) == [
            ("Ledger", *range(60000, 60000 + num_positions))
        ]


def test_years_of_service_uses_current_date_by_default(spark, awkward_data):
    employee = (
        cleaning.prepare_employees(spark, awkward_data)
        .filter("employee_id = 1")
        .first()
    )
    assert employee.years_of_service == round(
        (date.today() - employee.start_date).days / 365.25, 2
    )


def test_null_profile_counts_nulls_remaining_after_cleaning(
    spark, awkward_data, tmp_path
):
    cleaner = Cleaner(
        [TextRule(column="name"), POSITION_RULE, START_DATE_RULE, SALARY_RULE]
    )
    profile_df = count_nulls_by_stage(
        read_table(spark, awkward_data, EMPLOYEE_BATCH), cleaner
    )
    null_counts = dict(profile_df.select("column_name", "nulls_cleaned").collect())
    assert (null_counts["name"], null_counts["position"], null_counts["salary"]) == (
        1,
        0,
        0,
    )

    non_imputable_data = write_data(
        tmp_path, employee_batch=awkward.EMPLOYEE_BATCH[4:5]
    )
    with pytest.raises(NothingToImputeFrom):
        profiling.profile_nulls(spark, non_imputable_data)
