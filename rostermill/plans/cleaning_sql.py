"""DuckDB reference queries for the jobs in ``cleaning``."""

from rostermill.plans.shared_sql import (
    CLEANED_EMPLOYEES,
    FLAGGED_FEED,
    PREPARED_EMPLOYEES,
    TENURE,
    VALID_SALARY,
    with_cleaned_values,
    strip,
    title,
)

CLEANED_EMPLOYEE_TABLE = f"SELECT * FROM {CLEANED_EMPLOYEES}"

CLEANED_EMPLOYEE_FEED = f"SELECT * FROM {with_cleaned_values(FLAGGED_FEED)}"

ANALYSIS_TABLE = f"SELECT * FROM {PREPARED_EMPLOYEES}"

CLEANED_PROJECTS = f"""
    SELECT *, issue_end_before_start OR issue_invalid_budget OR issue_missing_end_date
              OR issue_invalid_end_date AS has_any_issue
    FROM (
        SELECT * REPLACE (
                   {title("project_type")} AS project_type,
                   if(budget >= 1, budget,
                      (SELECT trunc(median(budget::DOUBLE))::INT FROM projects WHERE budget >= 1))
                       AS budget),
               coalesce(end_date < start_date, false) AS issue_end_before_start,
               given.budget < 1 AS issue_invalid_budget,
               end_date IS NULL AS issue_missing_end_date,
               coalesce(year(end_date) NOT BETWEEN 2015 AND 2024, false) AS issue_invalid_end_date
        FROM projects given)"""

MEDIAN_IMPUTED_SALARIES = """
    SELECT employee_id, trunc(coalesce(pay, median(pay) OVER ()))::BIGINT AS salary,
           pay IS NULL AS was_imputed, median(pay) OVER () AS median_salary
    FROM (SELECT employee_id, if(isfinite(salary), salary, NULL) AS pay FROM legacy_employees)"""

MODE_IMPUTED_START_DATES = f"""
    SELECT employee_id, start_date,
           issue_missing_start_date OR issue_invalid_start_date AS was_imputed
    FROM {CLEANED_EMPLOYEES}"""

MODE_IMPUTED_ROLES = """
    WITH modes AS (
        SELECT project_id, role_on_project AS usual FROM employee_projects
        WHERE role_on_project IS NOT NULL GROUP BY project_id, role_on_project
        QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY count(*) DESC, usual) = 1)
    SELECT employee_id, project_id,
           coalesce(given.role_on_project, usual, 'Unknown') AS role_on_project,
           given.role_on_project IS NULL AS was_imputed
    FROM employee_projects given LEFT JOIN modes USING (project_id)"""

SALARIES_IMPUTED_BY_POSITION = f"""
    SELECT employee_id, position,
           trunc(coalesce(pay, median(pay) OVER peers, median(pay) OVER ()))::INT AS salary,
           CASE WHEN pay IS NOT NULL THEN 'own' WHEN count(pay) OVER peers > 0 THEN 'position'
                ELSE 'overall' END AS salary_source
    FROM (SELECT employee_id, {title("position")} AS position,
                 if({VALID_SALARY}, salary::DOUBLE, NULL) AS pay
          FROM employees)
    WINDOW peers AS (PARTITION BY position)"""

TENURE_FEATURES = f"SELECT employee_id, start_date, {TENURE} FROM employees"

SCALED_SALARIES = """
    SELECT employee_id, salary,
           (salary - min(salary) OVER ())
               / coalesce(nullif(max(salary) OVER () - min(salary) OVER (), 0), 1) AS salary_scaled,
           (salary - min(salary) OVER peers)
               / coalesce(nullif(max(salary) OVER peers - min(salary) OVER peers, 0), 1)
               AS salary_scaled_in_position
    FROM (SELECT * REPLACE (if(isfinite(salary), salary, NULL) AS salary) FROM legacy_employees)
    WINDOW peers AS (PARTITION BY position)"""

# DuckDB's levenshtein works on bytes, so re-encode both strings with one byte per code point.
MATCHED_TITLES = f"""
    WITH pairs AS (
        SELECT position, title, title_family,
               regexp_extract_all(lower({strip("position")}), '(?s).') AS sent,
               regexp_extract_all(lower({strip("title")}), '(?s).') AS listed
        FROM (SELECT DISTINCT position FROM employees) JOIN job_titles
          ON abs(length({strip("position")}) - length({strip("title")})) <= 2),
    measured AS (
        SELECT *, levenshtein(
            array_to_string([chr(1 + coalesce(list_position(listed, c), 0)) FOR c IN sent], ''),
            array_to_string([chr(1 + list_position(listed, c)) FOR c IN listed], '')
        )::INT AS distance
        FROM pairs),
    closest AS (
        FROM measured WHERE distance <= 2
        QUALIFY row_number() OVER (PARTITION BY position ORDER BY distance, title) = 1)
    SELECT employee_id, position,
           CASE WHEN position IS NULL THEN 'missing' WHEN distance = 0 THEN 'listed'
                WHEN distance > 0 THEN 'near' ELSE 'unlisted' END AS status,
           title, title_family, distance
    FROM employees LEFT JOIN closest USING (position)"""
