"""Validation and cleaning rules for employee records."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from rostermill.functions.text import normalize_title
from rostermill.operators.cleaning import (
    Cleaner,
    DateRule,
    Impute,
    NumberRule,
    TextRule,
)

# Valid ranges (inclusive) and defaults for missing values.
MIN_SALARY = 60000
MAX_SALARY = 200000
MIN_START_DATE = date(2015, 1, 1)
MAX_START_DATE = date(2024, 12, 31)
FALLBACK_START_DATE = date(2019, 1, 1)
UNKNOWN = "Unknown"

START_YEARS = list(range(MIN_START_DATE.year, MAX_START_DATE.year + 1))

NAME_RULE = TextRule(column="name", fill=UNKNOWN)
POSITION_RULE = TextRule(column="position", fill=UNKNOWN, title_case=True)
START_DATE_RULE = DateRule(
    column="start_date",
    low=MIN_START_DATE,
    high=MAX_START_DATE,
    impute=Impute.MODE,
    fill=FALLBACK_START_DATE,
)
SALARY_RULE = NumberRule(
    column="salary", low=MIN_SALARY, high=MAX_SALARY, impute=Impute.MEDIAN
)

EMPLOYEE_CLEANER = Cleaner([NAME_RULE, POSITION_RULE, START_DATE_RULE, SALARY_RULE])

ISSUE_FLAGS = (
    "issue_missing_name",
    "issue_missing_position",
    "issue_missing_start_date",
    "issue_missing_salary",
    "issue_invalid_salary",
    "issue_invalid_start_date",
)


def clean_label(text: Column) -> Column:
    """Normalize a position, role or type for reports: title case, with 'Unknown' for null."""
    return normalize_title(F.coalesce(text, F.lit(UNKNOWN)))
