"""DuckDB SQL equivalents of the jobs in ``loading``."""

from rostermill.plans.shared_sql import (
    CHECKED_DEPARTMENT_FEED,
    CHECKED_EMPLOYEE_FEED,
    CHECKED_PROJECT_FEED,
    CLOCK_TIME,
    DEDUPLICATED_FLAGGED_FEED,
    LOADED_EMPLOYEES,
    filter_accepted_batches,
    checked_employees,
    clamp,
    with_cleaned_values,
    described_columns,
    number,
    strip,
    union,
    with_inserted_employees,
)


def _upsert_sql(entity: str, source: str, value_columns: str) -> str:
    """Build a query for the ``<entity>s`` table after upserting ``source`` on ``<entity>_name``."""
    return f"""
    WITH latest AS (
        SELECT *, min(row_seq) OVER (PARTITION BY {entity}_name) AS first_seq FROM {source}
        QUALIFY row_seq = max(row_seq) OVER (PARTITION BY {entity}_name))
    SELECT *, 'kept' AS action FROM {entity}s ANTI JOIN latest USING ({entity}_name)
    UNION ALL
    SELECT {entity}_id, {entity}_name, {value_columns}, 'updated'
    FROM latest JOIN (SELECT {entity}_id, {entity}_name FROM {entity}s) USING ({entity}_name)
    UNION ALL
    SELECT (SELECT coalesce(max({entity}_id), 0) FROM {entity}s)
               + row_number() OVER (ORDER BY first_seq),
           {entity}_name, {value_columns}, 'inserted'
    FROM latest ANTI JOIN {entity}s USING ({entity}_name)"""


def _checked_assignments(employees: str) -> str:
    return f"""(
    SELECT *, NOT coalesce(employee_id IN (SELECT employee_id FROM {employees})
                           AND project_id IN (SELECT project_id FROM projects), false) AS bad
    FROM (SELECT DISTINCT * FROM assignment_batch))"""


def _with_assignments(employees: str) -> str:
    return f"""
    SELECT *, NULL::BIGINT AS source_row_seq FROM employee_projects
    UNION ALL
    SELECT employee_id, project_id, role_on_project, row_seq
    FROM {filter_accepted_batches(_checked_assignments(employees))}
    ANTI JOIN employee_projects USING (employee_id, project_id)
    QUALIFY row_number() OVER (PARTITION BY employee_id, project_id ORDER BY row_seq) = 1"""


def _audit_sql(
    table: str, checked_feed: str, load_query: str, action_expr: str = "action"
) -> str:
    return f"""
    WITH sent AS (
        SELECT *, bool_or(bad) OVER (PARTITION BY batch_id) AS refused FROM {checked_feed}),
    loaded AS (SELECT {action_expr} AS action FROM ({load_query}))
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before,
           count(*) AS batch_rows,
           count(DISTINCT batch_id) FILTER (refused) AS batches_refused,
           count(*) FILTER (refused) AS rows_refused,
           (SELECT count(*) FROM loaded WHERE action = 'inserted') AS rows_inserted,
           (SELECT count(*) FROM loaded WHERE action = 'updated') AS rows_updated,
           (SELECT count(*) FROM loaded) AS rows_after
    FROM sent"""


_STORED_TABLES = ("departments", "employees", "projects", "employee_projects")

STORED_COLUMNS = f"""
    SELECT table_name, column_name, ordinal, data_type,
           ordinal <= if(table_name = 'employee_projects', 2, 1) AS is_key,
           is_key OR (table_name IN ('departments', 'projects') AND column_name <> 'end_date')
               AS is_required,
           row_count, non_null_count
    FROM ({union(map(described_columns, _STORED_TABLES))})"""

# Seed departments: name, location and budget.
_SEED_DEPARTMENT_ROWS = """(
    FROM (VALUES (1, 'Data & Analytics', 'Toronto', 1500000),
                 (2, 'Cloud & Infrastructure', 'Waterloo', 2200000),
                 (3, 'Security', 'Toronto', 1800000),
                 (4, 'Software Engineering', 'Kitchener', 2600000),
                 (5, 'IT Operations', 'Cambridge', 1200000))
         starters(row_seq, department_name, location, budget))"""

SEEDED_DEPARTMENTS = _upsert_sql(
    "department", _SEED_DEPARTMENT_ROWS, "location, budget"
)

UPSERTED_DEPARTMENTS = _upsert_sql(
    "department",
    filter_accepted_batches(CHECKED_DEPARTMENT_FEED),
    "location, budget::INT",
)

UPSERTED_PROJECTS = _upsert_sql(
    "project",
    filter_accepted_batches(CHECKED_PROJECT_FEED),
    "project_type, start_date, end_date, budget::INT",
)

EMPLOYEES_AFTER_LOAD = f"SELECT * FROM {LOADED_EMPLOYEES}"

_CLEANED_BATCHES = f"""(
    SELECT * REPLACE (bad OR salary IS NULL AS bad)
    FROM {checked_employees(with_cleaned_values(DEDUPLICATED_FLAGGED_FEED, within="batch_id"))})"""

EMPLOYEES_AFTER_CLEANED_LOAD = f"SELECT * FROM {with_inserted_employees(filter_accepted_batches(_CLEANED_BATCHES))}"

ASSIGNMENTS_AFTER_LOAD = _with_assignments("employees")

_INSERT_ACTION = "if(source_row_seq IS NULL, 'kept', 'inserted')"

LOAD_AUDIT = union(
    [
        _audit_sql("departments", CHECKED_DEPARTMENT_FEED, UPSERTED_DEPARTMENTS),
        _audit_sql(
            "employees", CHECKED_EMPLOYEE_FEED, EMPLOYEES_AFTER_LOAD, _INSERT_ACTION
        ),
        _audit_sql("projects", CHECKED_PROJECT_FEED, UPSERTED_PROJECTS),
        _audit_sql(
            "employee_projects",
            _checked_assignments(LOADED_EMPLOYEES),
            _with_assignments(LOADED_EMPLOYEES),
            _INSERT_ACTION,
        ),
    ]
)

MIGRATED_EMPLOYEES = f"""
    SELECT 'legacy_employees' AS source_table,
           * REPLACE (if(isnan(salary), NULL, {clamp("round(salary)")})::INT AS salary),
           false AS is_dirty
    FROM legacy_employees
    UNION ALL SELECT 'employees', * FROM employees"""

PROJECT_KEYS = """
    WITH sent AS (
        SELECT project_name, min(row_seq) AS first_row_seq FROM project_batch
        WHERE project_name IS NOT NULL GROUP BY project_name)
    SELECT project_name, project_id, false AS is_new, first_row_seq
    FROM projects LEFT JOIN sent USING (project_name)
    UNION ALL
    SELECT project_name,
           (SELECT coalesce(max(project_id), 0) FROM projects)
               + row_number() OVER (ORDER BY first_row_seq),
           true, first_row_seq
    FROM sent ANTI JOIN projects USING (project_name)"""

EMPLOYEE_BATCH_AUDIT = f"""
    WITH batches AS (
        SELECT batch_id, NOT bool_or(bad) AS accepted, count(*) AS batch_rows,
               count(source_row_seq) AS rows_inserted
        FROM {CHECKED_EMPLOYEE_FEED} sent
        LEFT JOIN {LOADED_EMPLOYEES} loaded ON source_row_seq = row_seq
        GROUP BY batch_id),
    running AS (
        SELECT *, ((SELECT count(*) FROM employees)
                   + sum(rows_inserted) OVER (ORDER BY batch_id))::BIGINT AS rows_after
        FROM batches)
    SELECT batch_id, accepted, batch_rows, rows_inserted,
           if(accepted, batch_rows - rows_inserted, 0) AS rows_skipped,
           rows_after - rows_inserted AS rows_before, rows_after
    FROM running"""

PROJECT_VERSIONS = f"""
    WITH lined_up AS (
        SELECT project_name, project_type, start_date, end_date, budget, NULL::BIGINT AS row_seq
        FROM projects
        UNION ALL
        SELECT project_name, project_type, start_date, end_date, budget::INT, row_seq
        FROM {filter_accepted_batches(CHECKED_PROJECT_FEED)}),
    changes AS (
        FROM lined_up
        QUALIFY (project_type, start_date, end_date, budget)
            IS DISTINCT FROM lag((project_type, start_date, end_date, budget))
            OVER (PARTITION BY project_name ORDER BY row_seq NULLS FIRST))
    SELECT project_name, (row_number() OVER sending)::INT AS version_no,
           project_type, start_date, end_date, budget, row_seq AS from_row_seq,
           lead(row_seq) OVER sending AS to_row_seq, to_row_seq IS NULL AS is_current
    FROM changes
    WINDOW sending AS (PARTITION BY project_name ORDER BY row_seq NULLS FIRST)"""

_UPLOAD_DATE_CTES = rf"""
    sent AS (
        SELECT DISTINCT *, regexp_replace({strip("start_date")}, '{CLOCK_TIME}$', '') AS day_text
        FROM employee_uploads),
    readings AS (
        SELECT row_seq, sender, preference, regexp_replace(day_text, '\d', '', 'g') AS separators,
               if(separators = '', regexp_replace(day_text, compact, '\1 \2 \3'), day_text)
                   .regexp_extract_all('\d+') AS fields,
               try_cast(fields[y] || '-' || fields[m] || '-' || fields[d] AS DATE) AS reading
        FROM sent, (VALUES (0, 1, 2, 3, '(....)(..)(..)'), (1, 3, 1, 2, '(..)(..)(....)'),
                           (2, 3, 2, 1, '(..)(..)(....)')) orders(preference, y, m, d, compact)
        WHERE regexp_full_match(day_text, '\d{{8}}|\d+[-/.]\d+[-/.]\d+') AND year(reading) > 0
          AND len(fields[y]) = 4 AND len(fields[m]) <= 2 AND len(fields[d]) <= 2),
    votes AS (
        SELECT sender, preference, separators, count(*) AS n
        FROM (FROM readings QUALIFY count(*) OVER (PARTITION BY row_seq) = 1) GROUP BY ALL),
    days AS (
        SELECT row_seq, arg_max(reading, (coalesce(n, 0), -r.preference)) AS reading
        FROM readings r LEFT JOIN votes v ON r.sender IS NOT DISTINCT FROM v.sender
            AND r.preference = v.preference AND r.separators = v.separators
        GROUP BY row_seq)"""

_PARSED_UPLOADS = f"""(
    SELECT * REPLACE (round({number("employee_id")}) AS employee_id,
                      round({number("department_id")}) AS department_id,
                      round({number("project_id")}) AS project_id,
                      {number("salary")} AS salary, reading AS start_date),
           sent.project_id IS NOT NULL AS names_project
    FROM sent LEFT JOIN days USING (row_seq))"""

EMPLOYEES_AFTER_UPLOADS = f"""
    WITH {_UPLOAD_DATE_CTES},
    checked AS (
        SELECT * REPLACE (
            employee_id::BIGINT AS employee_id, department_id::BIGINT AS department_id,
            bad OR names_project AND NOT coalesce(
                project_id IN (SELECT project_id FROM projects), false) AS bad)
        FROM {checked_employees(_PARSED_UPLOADS)}),
    pairs AS (
        SELECT employee_id, project_id FROM employee_projects
        UNION SELECT employee_id, project_id::BIGINT FROM {filter_accepted_batches("checked")} WHERE names_project)
    SELECT *, (SELECT count(*) FROM pairs WHERE employee_id = loaded.employee_id) AS project_count
    FROM {with_inserted_employees(filter_accepted_batches("checked"))} loaded"""


def _first_per_key(source: str, key: str, condition: str) -> str:
    return f"""(
    FROM {source} WHERE {condition}
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY {key}))"""


_HAS_REQUIRED_FIELDS = "COLUMNS(lambda c: c <> 'end_date') IS NOT NULL"
_HAS_DEPARTMENT = """employee_id IS NOT NULL AND (
    department_id IS NULL OR department_id IN (SELECT department_id FROM their_departments))"""
_HAS_EMPLOYEE_AND_PROJECT = """employee_id IN (SELECT employee_id FROM their_employees)
    AND project_id IN (SELECT project_id FROM their_projects)"""
_ASSIGNMENTS_WITH_PROJECT_NAME = f"""(
    SELECT pair.row_seq, employee_id, project_name, role_on_project
    FROM {_first_per_key("acquired_employee_projects", "employee_id, project_id", _HAS_EMPLOYEE_AND_PROJECT)} pair
    JOIN their_projects USING (project_id))"""

# Surrogate keys are not part of the output, so rows are matched by name instead.
ASSIGNMENTS_AFTER_MERGE = f"""
    WITH their_departments AS {_first_per_key("acquired_departments", "department_id", _HAS_REQUIRED_FIELDS)},
    their_projects AS {_first_per_key("acquired_projects", "project_id", _HAS_REQUIRED_FIELDS)},
    their_employees AS {_first_per_key("acquired_employees", "employee_id", _HAS_DEPARTMENT)},
    staff AS (
        SELECT e.*, department_name FROM employees e LEFT JOIN departments USING (department_id)
        UNION ALL
        SELECT e.* EXCLUDE (row_seq), department_name
        FROM their_employees e LEFT JOIN their_departments USING (department_id)
        ANTI JOIN employees USING (employee_id)),
    work AS (
        FROM (FROM their_projects UNION ALL BY NAME FROM projects)
        QUALIFY row_number() OVER (PARTITION BY project_name ORDER BY row_seq DESC NULLS LAST) = 1),
    pairs AS (
        FROM (FROM {_ASSIGNMENTS_WITH_PROJECT_NAME}
              UNION ALL SELECT NULL, employee_id, project_name, role_on_project
              FROM employee_projects JOIN projects USING (project_id))
        QUALIFY row_number() OVER (
            PARTITION BY employee_id, project_name ORDER BY row_seq NULLS FIRST) = 1)
    SELECT employee_id, name, position, staff.start_date, salary, is_dirty, department_name,
           project_name, project_type, budget AS project_budget, role_on_project,
           pairs.row_seq AS source_row_seq
    FROM pairs JOIN staff USING (employee_id) JOIN work USING (project_name)"""
