"""DuckDB SQL equivalents of the jobs in ``quality``."""

from rostermill.plans.shared_sql import (
    CLEANED_EMPLOYEES,
    FLAGGED_EMPLOYEES,
    FLAGGED_FEED,
    DEDUPLICATED_FLAGGED_FEED,
    FLAGS,
    VALID_SALARY,
    VALID_START,
    join_departments,
    strip,
    union,
)

_JOINED_COLUMNS = "employee_id name position start_date salary is_dirty department_name location budget"
_CLEANED_COLUMNS = ("name", "position", "start_date", "salary")
_INVALID = {"start_date": "issue_invalid_start_date", "salary": "issue_invalid_salary"}

_CHECKS = [
    ("rows", "*", "count(*)"),
    *(("non_null", name, f"count({name})") for name in _JOINED_COLUMNS.split()),
    *(("null", name, f"count(*) - count({name})") for name in _JOINED_COLUMNS.split()),
    ("duplicates", "employee_id", "count(*) - count(DISTINCT employee_id)"),
    ("out_of_range", "salary", f"count(*) FILTER (NOT {VALID_SALARY})"),
]

CHECKS_BEFORE_CLEANING = union(
    f"SELECT '{check}' AS check_name, '{name}' AS column_name, {expr} AS n FROM {join_departments()}"
    for check, name, expr in _CHECKS
)

EMPLOYEE_FLAGS = f"SELECT * FROM {FLAGGED_EMPLOYEES}"

_ISSUE_COUNTS = union(
    f"SELECT '{flag}' AS issue, count(*) FILTER ({flag}) AS employee_count FROM {FLAGGED_EMPLOYEES}"
    for flag in FLAGS.split(", ")
)

RANKED_ISSUES = f"""
    SELECT (row_number() OVER (ORDER BY employee_count DESC, issue))::INT AS place, *
    FROM ({_ISSUE_COUNTS})"""

ISSUE_COMBINATIONS = f"""
    SELECT {FLAGS}, count(*) AS employee_count, count(*) FILTER (is_dirty) AS dirty_count,
           count(*) / (SELECT count(*) FROM employees) AS share
    FROM {FLAGGED_EMPLOYEES} GROUP BY {FLAGS}"""

FLAG_ACCURACY = union(f"""SELECT '{flag}' AS flag,
               count(*) FILTER ({flag} AND is_dirty) AS flagged_dirty,
               count(*) FILTER ({flag} AND NOT is_dirty) AS flagged_clean,
               count(*) FILTER (NOT {flag} AND is_dirty) AS unflagged_dirty,
               count(*) FILTER (NOT {flag} AND NOT is_dirty) AS unflagged_clean,
               count(*) FILTER ({flag} AND is_dirty IS NULL) AS flagged_unlabelled,
               avg(is_dirty::INT) FILTER ({flag}) AS flag_precision,
               avg({flag}::INT) FILTER (is_dirty) AS flag_recall
        FROM {FLAGGED_EMPLOYEES}""" for flag in [*FLAGS.split(", "), "has_any_issue"])

ISSUE_RATES_BY_SENDER = union(
    f"""SELECT coalesce(sender, 'Unknown') AS sender, '{name}' AS column_name,
               count(*) AS row_count,
               count(*) FILTER (issue_missing_{name}) AS missing_count,
               count(*) FILTER ({name} IS NULL AND NOT issue_missing_{name}) AS unreadable_count,
               count(*) FILTER ({_INVALID.get(name, "false")}) AS out_of_range_count,
               (missing_count + unreadable_count + out_of_range_count) / row_count AS fault_rate
        FROM {DEDUPLICATED_FLAGGED_FEED} GROUP BY 1""" for name in _CLEANED_COLUMNS
)

CLEANING_CHANGES = union(
    f"""SELECT employee_id, '{name}' AS column_name, employees.{name}::VARCHAR AS old_value,
               repaired.{name}::VARCHAR AS new_value,
               CASE WHEN employees.{name} IS NULL THEN 'missing'
                    WHEN {name in _INVALID} THEN 'out_of_range' ELSE 'normalized' END AS reason
        FROM employees JOIN {CLEANED_EMPLOYEES} repaired USING (employee_id)
        WHERE employees.{name} IS DISTINCT FROM repaired.{name}"""
    for name in _CLEANED_COLUMNS
)

IMPUTATION_EFFECT = f"""
    SELECT position, count(*) AS employee_count, count(*) - count(usable) AS imputed_count,
           avg(raw) AS raw_mean, stddev_samp(raw) AS raw_std,
           avg(usable) AS valid_mean, stddev_samp(usable) AS valid_std,
           avg(salary) AS cleaned_mean, stddev_samp(salary) AS cleaned_std
    FROM {CLEANED_EMPLOYEES}
    JOIN (SELECT employee_id, salary AS raw, if({VALID_SALARY}, salary, NULL) AS usable
          FROM employees) USING (employee_id)
    GROUP BY position"""

DUPLICATE_PERSON_GROUPS = f"""
    WITH RECURSIVE sightings AS (
        SELECT DISTINCT employee_id, lower({strip("name")}) AS person, start_date
        FROM (SELECT employee_id, name, start_date FROM employees
              UNION ALL SELECT employee_id, name, start_date FROM {FLAGGED_FEED})
        WHERE person NOT IN ('', 'unknown') AND {VALID_START}),
    links AS (
        SELECT DISTINCT one.employee_id AS a, other.employee_id AS b
        FROM sightings one JOIN sightings other USING (person, start_date) WHERE a <> b),
    reached AS (
        FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a)
    SELECT a AS employee_id, min(b) AS group_id, count(*) AS group_size FROM reached GROUP BY a"""
