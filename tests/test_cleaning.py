"""Tests for the cleaning rules against hand-computed results. All people are fictional."""

from datetime import date
from math import inf, nan

import pytest

from rostermill.core.literals import create_literal_df
from rostermill.hr import views
from rostermill.hr.rules import EMPLOYEE_CLEANER, ISSUE_FLAGS
from rostermill.hr.schema import EMPLOYEES
from rostermill.operators.cleaning import (
    Cleaner,
    DateRule,
    Impute,
    NumberRule,
    TextRule,
)
from rostermill.operators.imputation import NothingToImputeFrom, impute_median
from rostermill.operators.scaling import scale_min_max
from rostermill.plans import cleaning, reports
from rostermill.sources.tables import read_table
from tests.support import (
    AS_OF,
    assert_same_rows,
    collect_sorted_rows,
    write_data,
    write_file,
)

EMPLOYEE_ROWS = [
    (1, "Ana", "ML Engineer", date(2015, 1, 1), 60000, 1, False),
    (2, "Ben", "  data analyst ", date(2024, 12, 31), 200000, 1, False),
    (3, None, None, None, None, 2, True),
    (4, "Dee", "Data Analyst", date(2020, 6, 15), 59999, 2, True),
    (5, "Eli", "ML Engineer", date(2014, 12, 31), 70001, 1, True),
    (6, "Fay", "Chef", date(2020, 6, 15), 80002, None, True),
    (7, None, "Pilot", date(2025, 1, 1), 200001, 2, True),
    (8, "Hal", "front-end dev", date(2018, 3, 1), 65000, 2, False),
    (9, "", "Data Analyst", date(2018, 3, 1), 90000, 1, False),
]


def clean_column(spark, column, values, data_type="string"):
    df = create_literal_df(spark, zip(values), f"{column} {data_type}")
    return (
        EMPLOYEE_CLEANER.only(column)
        .clean(df)
        .select(column, "has_any_issue")
        .collect()
    )


def test_employee_features_match_hand_computed_values(spark):
    employees_df = create_literal_df(spark, EMPLOYEE_ROWS, EMPLOYEES.ddl)
    rows = views.build_employee_features(
        employees_df, EMPLOYEE_CLEANER.fit(employees_df), AS_OF
    ).collect()

    # The median valid salary is 75001.5, and 2018-03-01 is the earlier of two dates tied for mode.
    mode_date = date(2018, 3, 1)
    assert [
        (*row[1:5], row.years_of_service, round(row.salary_scaled, 6)) for row in rows
    ] == [
        ("Ana", "Ml Engineer", date(2015, 1, 1), 60000, 10.0, 0.0),
        ("Ben", "Data Analyst", date(2024, 12, 31), 200000, 0.0, 1.0),
        ("Unknown", "Unknown", mode_date, 75001, 6.84, 0.10715),
        ("Dee", "Data Analyst", date(2020, 6, 15), 75001, 4.55, 0.10715),
        ("Eli", "Ml Engineer", mode_date, 70001, 6.84, 0.071436),
        ("Fay", "Chef", date(2020, 6, 15), 80002, 4.55, 0.142871),
        ("Unknown", "Pilot", mode_date, 75001, 6.84, 0.10715),
        ("Hal", "Front-End Dev", mode_date, 65000, 6.84, 0.035714),
        ("", "Data Analyst", mode_date, 90000, 6.84, 0.214286),
    ]
    assert {
        flag: [row.employee_id for row in rows if row[flag]] for flag in ISSUE_FLAGS
    } == {
        "issue_missing_name": [3, 7],
        "issue_missing_position": [3],
        "issue_missing_start_date": [3],
        "issue_missing_salary": [3],
        "issue_invalid_salary": [4, 7],
        "issue_invalid_start_date": [5, 7],
    }
    assert [row.employee_id for row in rows if row.has_any_issue] == [3, 4, 5, 7]


def test_recleaning_preserves_values_and_clears_flags(spark, populated_data):
    cleaned_df = views.apply_cleaning_rules(
        read_table(spark, populated_data, EMPLOYEES)
    )
    recleaned_df = views.apply_cleaning_rules(cleaned_df)
    assert collect_sorted_rows(
        recleaned_df.select(*EMPLOYEES.columns)
    ) == collect_sorted_rows(cleaned_df.select(*EMPLOYEES.columns))
    assert recleaned_df.filter("has_any_issue").isEmpty()


def test_unparseable_salary_is_imputed_without_a_flag(spark):
    cleaned_rows = clean_column(spark, "salary", ["abc", "70000.9", "1e5"])
    assert cleaned_rows == [(85000, False), (70000, False), (100000, False)]


def test_nan_is_missing_and_infinity_is_invalid(spark):
    df = create_literal_df(spark, zip([nan, inf, 70000.5]), "salary double")
    assert EMPLOYEE_CLEANER.only("salary").clean(df).collect() == [
        (70000, True, False, True),
        (70000, False, True, True),
        (70000, False, False, False),
    ]


def test_dates_fall_back_to_default_when_none_is_valid(spark):
    cleaned_rows = clean_column(spark, "start_date", ["2030-01-01", None])
    assert cleaned_rows == [(date(2019, 1, 1), True)] * 2


def test_non_string_names_are_cast_to_string(spark):
    assert clean_column(spark, "name", [7, None], "int") == [
        ("7", False),
        ("Unknown", True),
    ]


@pytest.mark.parametrize(
    "job",
    [
        cleaning.clean_employees,
        cleaning.impute_median_by_position,
        reports.refresh_salary_report,
    ],
    ids=lambda job: job.__name__,
)
def test_jobs_fail_with_rows_but_no_valid_salary(spark, tmp_path, job):
    with pytest.raises(NothingToImputeFrom, match="salary"):
        job(spark, write_data(tmp_path, employees=EMPLOYEE_ROWS[2:4]))


def test_median_imputation_fails_without_finite_values(spark):
    with pytest.raises(NothingToImputeFrom):
        impute_median(create_literal_df(spark, zip([nan, None, inf]), "x double"), "x")


def test_extra_columns_are_preserved_and_custom_flags_count_as_issues(spark, tmp_path):
    extended_spec = EMPLOYEES.with_columns(note="string", issue_own="boolean")
    rows = [(*EMPLOYEE_ROWS[0], "a", True), (*EMPLOYEE_ROWS[1], "b", None)]
    write_file(tmp_path / "employees.parquet", extended_spec, rows)
    cleaned_df = cleaning.clean_employees(spark, tmp_path)
    assert collect_sorted_rows(cleaned_df.select("note", "has_any_issue")) == [
        ("a", True),
        ("b", False),
    ]


def test_error_lists_all_missing_rule_columns(spark):
    with pytest.raises(ValueError, match="position, start_date, salary"):
        EMPLOYEE_CLEANER.clean(create_literal_df(spark, [("Ana",)], "name string"))


def test_conflicting_rules_are_rejected():
    with pytest.raises(ValueError, match="only one rule"):
        Cleaner([TextRule(column="a"), DateRule(column="a")])
    with pytest.raises(ValueError, match="median"):
        DateRule(column="a", impute=Impute.MEDIAN)


def test_open_ended_range_flags_without_imputing(spark):
    dates_df = create_literal_df(
        spark, zip([date(2019, 1, 1), date(2999, 1, 1)]), "day date"
    )
    rule = DateRule(column="day", low=date(2020, 1, 1), flag_missing=False)
    cleaned_df = Cleaner([rule]).clean(dates_df)
    assert cleaned_df.collect() == [
        (date(2019, 1, 1), True, True),
        (date(2999, 1, 1), False, False),
    ]


def test_groups_are_cleaned_with_their_own_statistics(spark, many_partitions):
    rules = [
        NumberRule(column="amount", low=0, impute=Impute.MEDIAN, fill=-1),
        TextRule(column="unit", impute=Impute.MODE),
    ]
    rows = [
        ("a", 1.9, "kg"),
        ("a", 4.3, "g"),
        ("a", -7.0, None),
        (None, 100.0, "t"),
        (None, None, None),
        ("bare", None, None),
    ]
    df = create_literal_df(spark, rows, "site string, amount double, unit string")
    cleaner = Cleaner(rules)
    group_stats = cleaner.fit_groups(df, ["site"])
    cleaned_df = cleaner.apply_groups(df, group_stats, ["site"]).select(*df.columns)
    expected = [
        ("a", 1, "kg"),
        ("a", 4, "g"),
        ("a", 3, "g"),
        (None, 100, "t"),
        (None, 100, "t"),
    ]
    assert_same_rows(cleaned_df, [*expected, ("bare", -1, None)])


def test_fractional_values_are_preserved_when_configured(spark):
    cleaner = Cleaner(
        [NumberRule(column="price", low=0, impute=Impute.MEDIAN, whole=False)]
    )
    rows = [(1, price) for price in ("1.25", "1.5", "1.75", "1.875", "free")]
    df = create_literal_df(spark, rows, "shop int, price string")
    by_shop_df = cleaner.apply_groups(df, cleaner.fit_groups(df, ["shop"]), ["shop"])
    for cleaned_df in (cleaner.clean(df), by_shop_df):
        assert sorted(row.price for row in cleaned_df.collect()) == [
            1.25,
            1.5,
            1.625,
            1.75,
            1.875,
        ]


def test_constant_column_scales_to_zero(spark):
    scaled_df = scale_min_max(
        create_literal_df(spark, zip([5, 5, None]), "x int"), "x", "scaled"
    )
    assert [row.scaled for row in scaled_df.collect()] == [0, 0, None]
