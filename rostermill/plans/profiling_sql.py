"""DuckDB SQL equivalents of the exact (non-approximate) jobs in ``profiling``."""

from rostermill.plans.shared_sql import (
    CLEANED_EMPLOYEES,
    FLAGGED_FEED,
    FLAGS,
    PREPARED_EMPLOYEES,
    TABLE_COLUMNS,
    described_columns,
    union,
)

TABLE_SHAPES = union(f"""SELECT '{table}' AS table_name, count(*) AS row_count,
               {len(columns.split())} AS column_count
        FROM {table}""" for table, columns in TABLE_COLUMNS.items())

COLUMN_PROFILE = union(map(described_columns, TABLE_COLUMNS))


def _null_counts_sql(name: str) -> str:
    invalid_flag = (
        f"issue_invalid_{name}" if name in ("salary", "start_date") else "false"
    )
    is_filled = name in ("name", "position", "salary", "start_date")
    return f"""
    SELECT '{name}' AS column_name,
           (SELECT count(*) - count({name}) FROM employee_batch) AS nulls_sent,
           count(*) - count({name}) AS nulls_parsed,
           count(*) FILTER ({name} IS NULL OR {invalid_flag}) AS nulls_checked,
           count(*) FILTER ({name} IS NULL AND NOT {is_filled}) AS nulls_cleaned
    FROM {FLAGGED_FEED}"""


NULLS_BY_STAGE = union(map(_null_counts_sql, TABLE_COLUMNS["employees"].split()))

_LOAD_KEYS = {
    "department_batch": "department_name",
    "employee_batch": "employee_id",
    "project_batch": "project_name",
    "assignment_batch": "employee_id, project_id",
}

DUPLICATE_COUNTS = union(
    f"""SELECT '{feed}' AS table_name, (SELECT count(*) FROM {feed}) AS row_count,
               count(*) AS distinct_keys, coalesce(sum(n - 1), 0)::BIGINT AS duplicate_rows,
               count(*) FILTER (n > 1) AS repeated_keys, coalesce(max(n), 0) AS max_rows_per_key,
               (SELECT count(*) - count(DISTINCT row_seq) FROM {feed}) AS repeated_deliveries
        FROM (SELECT count(*) AS n FROM {feed} GROUP BY {key})"""
    for feed, key in _LOAD_KEYS.items()
)

_NUMERIC_STATS = union(
    f"""SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
               min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
               quantile_cont(x, 0.75) AS p75, max(x) AS max_value
        FROM (SELECT {name}::DOUBLE AS x FROM analysis)"""
    for name in "employee_id salary budget start_year years_of_service salary_scaled".split()
)

NUMERIC_DESCRIPTION = f"WITH analysis AS {PREPARED_EMPLOYEES} {_NUMERIC_STATS}"

_CATEGORICAL_COLUMNS = (
    f"name, position, is_dirty, department_name, location, {FLAGS}, has_any_issue"
)

_CATEGORICAL_STATS = union(
    f"""SELECT '{name}' AS column_name, coalesce(sum(size), 0)::BIGINT AS n,
               count(*) AS distinct_count, first(x ORDER BY size DESC, x) AS top_value,
               max(size) AS top_count
        FROM (SELECT {name}::VARCHAR AS x, count(*) AS size FROM analysis
              WHERE {name} IS NOT NULL GROUP BY x)"""
    for name in _CATEGORICAL_COLUMNS.split(", ")
)

CATEGORICAL_DESCRIPTION = f"WITH analysis AS {PREPARED_EMPLOYEES} {_CATEGORICAL_STATS}"

_DATE_QUERIES = {
    "employees.start_date": "SELECT start_date FROM employees",
    "projects.start_date": "SELECT start_date FROM projects",
    "projects.end_date": "SELECT end_date FROM projects",
    "cleaned.start_date": f"SELECT start_date FROM {CLEANED_EMPLOYEES}",
}

TEMPORAL_DESCRIPTION = union(
    f"""SELECT '{name}' AS column_name, count(d) AS n, min(d) AS min_date, max(d) AS max_date,
               avg(x) AS mean_day, quantile_cont(x, 0.25) AS p25_day,
               quantile_cont(x, 0.5) AS p50_day, quantile_cont(x, 0.75) AS p75_day
        FROM (SELECT d, (d - DATE '1970-01-01')::DOUBLE AS x FROM ({query}) dates(d))"""
    for name, query in _DATE_QUERIES.items()
)

DISTINCT_LABELS = """
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY value) AS value_no
    FROM (SELECT 'name' AS column_name, name AS value FROM employees WHERE name IS NOT NULL
          UNION SELECT 'position', coalesce(position, 'Unknown') FROM employees)"""
