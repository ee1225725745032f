"""Building blocks for the DuckDB reference queries that define each job's expected output.

The SQL runs over views named after the tables. It is kept simple and deliberately shares no
constants with the Spark code, so the tests compare two independent implementations of each rule.
"""

from collections.abc import Iterable

_WHITESPACE = r"[\s\v\pZ\x{1c}-\x{1f}\x{85}]"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"

CLOCK_TIME = r"[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
AS_OF = "DATE '2025-01-01'"
VALID_SALARY = "salary BETWEEN 60000 AND 200000"
VALID_START = "start_date BETWEEN DATE '2015-01-01' AND DATE '2024-12-31'"
IN_INT32_RANGE = "BETWEEN -2147483648 AND 2147483647"
FLAGS = (
    "issue_missing_name, issue_missing_position, issue_missing_start_date, issue_missing_salary, "
    "issue_invalid_salary, issue_invalid_start_date"
)

_FEED_METADATA_COLUMNS = "row_seq batch_id entered_at"
_EMPLOYEE_COLUMNS = "employee_id name position start_date salary department_id"
_PROJECT_COLUMNS = "project_name project_type start_date end_date budget"
TABLE_COLUMNS = {
    "departments": "department_id department_name location budget",
    "employees": f"{_EMPLOYEE_COLUMNS} is_dirty",
    "projects": f"project_id {_PROJECT_COLUMNS}",
    "employee_projects": "employee_id project_id role_on_project",
    "department_batch": f"{_FEED_METADATA_COLUMNS} department_name location budget",
    "employee_batch": f"{_FEED_METADATA_COLUMNS} {_EMPLOYEE_COLUMNS} is_dirty sender",
    "project_batch": f"{_FEED_METADATA_COLUMNS} {_PROJECT_COLUMNS}",
    "assignment_batch": f"{_FEED_METADATA_COLUMNS} employee_id project_id role_on_project",
    "legacy_employees": _EMPLOYEE_COLUMNS,
    "job_titles": "title title_family",
}


def strip(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE}+|{_WHITESPACE}+$', '', 'g')"


def title(expr: str) -> str:
    """Return SQL that trims and title-cases a string, replacing null with 'Unknown'."""
    tokens = f"regexp_extract_all({strip(expr)}, '[{_CASED}]+|[^{_CASED}]+')"
    title_cased = (
        f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"
    )
    return f"if({expr} IS NULL, 'Unknown', coalesce({title_cased}, ''))"


def number(expr: str) -> str:
    """Return SQL that parses decimal or scientific notation to a finite double, else null."""
    parsed = f"try_cast(trim({expr}) AS DOUBLE)"
    matches_format = (
        rf"regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return f"CASE WHEN {matches_format} AND isfinite({parsed}) THEN {parsed} END"


def day(expr: str) -> str:
    """Return SQL that parses yyyy-MM-dd with an optional time to a date, or null if invalid."""
    parsed = f"try_cast(left(trim({expr}), 10) AS DATE)"
    matches_format = (
        rf"regexp_full_match({expr}, ' *\d{{4}}-\d\d-\d\d({CLOCK_TIME})? *')"
    )
    return f"CASE WHEN {matches_format} AND year({parsed}) > 0 THEN {parsed} END"


def clamp(expr: str) -> str:
    """Return SQL that clamps a number to the signed 32-bit integer range."""
    return f"if({expr} IS NULL, NULL, least(greatest({expr}, -2147483648), 2147483647))"


def union(queries: Iterable[str]) -> str:
    """Combine queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def described_columns(table: str) -> str:
    """Return SQL that profiles each column: ordinal, data type, row count and non-null count."""
    return union(
        f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {ordinal} AS ordinal,
                   CASE typeof(min({name}))
                        WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                        ELSE lower(typeof(min({name}))) END AS data_type,
                   count(*) AS row_count,
                   count({name}) FILTER (typeof({name}) <> 'DOUBLE' OR {name}::VARCHAR <> 'nan')
                       AS non_null_count
            FROM {table}"""
        for ordinal, name in enumerate(TABLE_COLUMNS[table].split(), 1)
    )


def with_issue_flags(
    table: str, salary_expr: str = "salary", start_date_expr: str = "start_date"
) -> str:
    """Parse salary and start date with the given expressions and add the seven issue flags."""
    return f"""(
    SELECT *, list_bool_or([{FLAGS}]) AS has_any_issue FROM (
        SELECT *, coalesce(NOT {VALID_SALARY}, false) AS issue_invalid_salary,
               coalesce(NOT {VALID_START}, false) AS issue_invalid_start_date
        FROM (SELECT * REPLACE ({salary_expr} AS salary, {start_date_expr} AS start_date),
                     t.name IS NULL AS issue_missing_name,
                     t.position IS NULL AS issue_missing_position,
                     t.start_date IS NULL AS issue_missing_start_date,
                     t.salary IS NULL AS issue_missing_salary
              FROM {table} t)))"""


def with_cleaned_values(flagged_table: str, within: str = "0") -> str:
    """Clean a ``with_issue_flags`` result, imputing from statistics grouped by ``within``."""
    return f"""(
    WITH grouped AS (SELECT *, {within} AS grp FROM {flagged_table}),
    medians AS (
        SELECT grp, median(salary::DOUBLE) AS middle
        FROM grouped WHERE {VALID_SALARY} GROUP BY grp),
    modes AS (
        SELECT grp, start_date AS usual FROM grouped WHERE {VALID_START} GROUP BY grp, start_date
        QUALIFY row_number() OVER (PARTITION BY grp ORDER BY count(*) DESC, start_date) = 1)
    SELECT grouped.* EXCLUDE (grp) REPLACE (
        coalesce(name, 'Unknown') AS name,
        {title("position")} AS position,
        if({VALID_START}, start_date, coalesce(usual, DATE '2019-01-01')) AS start_date,
        trunc(if({VALID_SALARY}, salary, middle))::INT AS salary)
    FROM grouped LEFT JOIN medians USING (grp) LEFT JOIN modes USING (grp))"""


def join_departments(
    employees: str = "employees", departments: str = "departments"
) -> str:
    """Return SQL that left-joins employees to their departments."""
    return f"""(
    SELECT employee_id, name, position, start_date, salary, is_dirty,
           department_name, location, budget
    FROM {employees} LEFT JOIN {departments} USING (department_id))"""


TENURE = f"""year(start_date)::INT AS start_year,
    round(({AS_OF} - start_date) / 365.25::DOUBLE, 2) + 0.0::DOUBLE AS years_of_service"""


def prepared(joined_table: str) -> str:
    """Clean a ``join_departments`` result and add tenure and min-max scaled salary."""
    return f"""(
    SELECT *, {TENURE},
           coalesce((salary - min(salary) OVER ())
                    / nullif(max(salary) OVER () - min(salary) OVER (), 0), 0) AS salary_scaled
    FROM {with_cleaned_values(with_issue_flags(joined_table))})"""


def filter_accepted_batches(validated_feed: str) -> str:
    """Return SQL that drops every batch containing a row flagged ``bad``."""
    return (
        f"(FROM {validated_feed} QUALIFY NOT bool_or(bad) OVER (PARTITION BY batch_id))"
    )


def with_inserted_employees(source: str) -> str:
    """Return SQL for the existing employees plus the earliest ``source`` row for each new id."""
    return f"""(
    SELECT *, NULL::BIGINT AS source_row_seq FROM employees
    UNION ALL
    SELECT employee_id, name, position, start_date, salary, department_id, is_dirty, row_seq
    FROM {source} ANTI JOIN employees USING (employee_id)
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY row_seq) = 1)"""


def checked_employees(parsed_feed: str) -> str:
    """Clamp a parsed employee feed's ids and salary to int32 and flag invalid rows as ``bad``."""
    return f"""(
    SELECT *, employee_id IS NULL OR (
               employee_id NOT IN (SELECT employee_id FROM employees)
               AND department_id IS NOT NULL
               AND department_id NOT IN (SELECT department_id FROM departments)) AS bad
    FROM (SELECT * REPLACE ({clamp("employee_id")} AS employee_id,
                            ({clamp("round(salary)")})::INT AS salary,
                            {clamp("department_id")} AS department_id)
          FROM {parsed_feed}))"""


FLAGGED_EMPLOYEES = with_issue_flags("employees")
CLEANED_EMPLOYEES = with_cleaned_values(FLAGGED_EMPLOYEES)
PREPARED_EMPLOYEES = prepared(join_departments())

FLAGGED_FEED = with_issue_flags("employee_batch", number("salary"), day("start_date"))
DEDUPLICATED_FLAGGED_FEED = f"(SELECT DISTINCT * FROM {FLAGGED_FEED})"
CHECKED_EMPLOYEE_FEED = checked_employees(DEDUPLICATED_FLAGGED_FEED)
LOADED_EMPLOYEES = with_inserted_employees(
    filter_accepted_batches(CHECKED_EMPLOYEE_FEED)
)

CHECKED_DEPARTMENT_FEED = f"""(
    SELECT *, department_name IS NULL OR location IS NULL
              OR NOT coalesce(budget {IN_INT32_RANGE}, false) AS bad
    FROM (SELECT DISTINCT * FROM department_batch))"""

CHECKED_PROJECT_FEED = f"""(
    SELECT *, project_name IS NULL OR project_type IS NULL OR start_date IS NULL
              OR NOT coalesce(budget {IN_INT32_RANGE}, false) AS bad
    FROM (SELECT DISTINCT * REPLACE ({day("start_date")} AS start_date,
                                     {day("end_date")} AS end_date,
                                     round({number("budget")}) AS budget)
          FROM project_batch))"""
