"""DuckDB reference queries for each streaming job's output after all input is processed."""

from rostermill.plans.shared_sql import (
    CHECKED_EMPLOYEE_FEED,
    CHECKED_PROJECT_FEED,
    DEDUPLICATED_FLAGGED_FEED,
    TENURE,
    VALID_SALARY,
    VALID_START,
    title,
    with_inserted_employees,
)

_VALID_EMPLOYEE_ROWS = f"(FROM {CHECKED_EMPLOYEE_FEED} WHERE NOT bad)"

STREAMED_EMPLOYEES = f"SELECT * FROM {with_inserted_employees(_VALID_EMPLOYEE_ROWS)}"

# Generated IDs depend on arrival order, so they are excluded.
STREAMED_PROJECTS_WITHOUT_IDS = f"""
    FROM (SELECT * EXCLUDE (project_id), NULL::BIGINT AS source_row_seq FROM projects
          UNION ALL
          SELECT project_name, project_type, start_date, end_date, budget::INT, row_seq
          FROM {CHECKED_PROJECT_FEED} WHERE NOT bad)
    QUALIFY row_number()
        OVER (PARTITION BY project_name ORDER BY source_row_seq DESC NULLS LAST) = 1"""

STREAMED_ASSIGNMENTS = """
    SELECT employee_id, project_id, role_on_project, row_seq AS source_row_seq,
           CASE WHEN employee_id IN (SELECT employee_id FROM employees) THEN 'inserted'
                WHEN employee_id IN (SELECT employee_id FROM employee_batch) THEN 'released'
                ELSE 'waiting' END AS status
    FROM assignment_batch
    SEMI JOIN projects USING (project_id)
    ANTI JOIN employee_projects USING (employee_id, project_id)
    WHERE employee_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id, project_id ORDER BY row_seq) = 1"""

PREPARED_FEED_ROWS = f"""
    WITH fitted AS (
        SELECT median(salary::DOUBLE) AS middle, min(salary) AS low,
               greatest(max(salary) - min(salary), 1) AS width
        FROM employees WHERE {VALID_SALARY}),
    usual AS (
        SELECT start_date FROM employees WHERE {VALID_START}
        GROUP BY start_date ORDER BY count(*) DESC, start_date LIMIT 1)
    SELECT *, {TENURE},
           (salary - (SELECT low FROM fitted)) / (SELECT width FROM fitted) AS salary_scaled
    FROM (SELECT row_seq, employee_id, coalesce(name, 'Unknown') AS name,
                 {title("position")} AS position,
                 if({VALID_START}, start_date, coalesce((FROM usual), DATE '2019-01-01'))
                     AS start_date,
                 trunc(if({VALID_SALARY}, salary, (SELECT middle FROM fitted)))::INT AS salary,
                 has_any_issue
          FROM {DEDUPLICATED_FLAGGED_FEED})"""

DAILY_FAULT_COUNTS = f"""
    SELECT (entered_at AT TIME ZONE 'UTC')::DATE AS entry_date,
           coalesce(sender, 'Unknown') AS sender,
           count(*) AS row_count, count(*) FILTER (missing) AS missing_rows,
           count(*) FILTER (unreadable) AS unreadable_rows,
           count(*) FILTER (invalid) AS out_of_range_rows,
           count(*) FILTER (missing OR unreadable OR invalid) AS faulty_rows
    FROM (SELECT *, issue_invalid_salary OR issue_invalid_start_date AS invalid,
                 issue_missing_name OR issue_missing_position OR issue_missing_start_date
                     OR issue_missing_salary AS missing,
                 (salary IS NULL AND NOT issue_missing_salary)
                     OR (start_date IS NULL AND NOT issue_missing_start_date) AS unreadable
          FROM {DEDUPLICATED_FLAGGED_FEED})
    WHERE entered_at IS NOT NULL GROUP BY 1, 2"""

CURRENT_SALARY_AGGREGATES = f"""
    WITH records AS (
        FROM (SELECT employee_id, position, salary, department_id, NULL AS row_seq FROM employees
              UNION ALL
              SELECT employee_id, position, salary, department_id, row_seq
              FROM {DEDUPLICATED_FLAGGED_FEED} WHERE employee_id IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY row_seq DESC NULLS LAST) = 1)
    SELECT department_name, position, count(*) AS employee_count,
           count(*) FILTER ({VALID_SALARY}) AS salary_count,
           avg(salary) FILTER ({VALID_SALARY}) AS avg_salary
    FROM (SELECT * REPLACE ({title("position")} AS position) FROM records)
    JOIN departments USING (department_id)
    GROUP BY ALL"""
