"""DuckDB SQL equivalents of the jobs in ``reports``."""

from rostermill.plans.shared_sql import (
    AS_OF,
    CLEANED_EMPLOYEES,
    LOADED_EMPLOYEES,
    PREPARED_EMPLOYEES,
    VALID_SALARY,
    with_cleaned_values,
    with_issue_flags,
    title,
)

_IS_IMPUTED = "(issue_missing_salary OR issue_invalid_salary)"

RAW_SALARY_GROUPS = """
    SELECT position, year(start_date)::INT AS start_year, count(*) AS employee_count,
           count(salary) AS salary_count, avg(salary) AS avg_salary,
           min(salary) AS min_salary, max(salary) AS max_salary
    FROM employees WHERE position IS NOT NULL AND start_date IS NOT NULL GROUP BY ALL"""

BEST_PAID_POSITIONS = f"""
    SELECT (row_number() OVER (ORDER BY avg(salary) DESC, position))::INT AS place, position,
           count(*) AS employee_count, avg(salary) AS avg_salary,
           min(salary) AS min_salary, max(salary) AS max_salary
    FROM {CLEANED_EMPLOYEES} GROUP BY position ORDER BY place LIMIT 12"""


def _means_by_year(cleaned_table: str) -> str:
    return f"""
    SELECT position, year(start_date)::INT AS start_year, count(*) AS employee_count,
           avg(salary) AS avg_salary
    FROM {cleaned_table} GROUP BY ALL"""


POSITION_YEAR_MEANS = _means_by_year(CLEANED_EMPLOYEES)

DEPARTMENT_POSITION_MEANS = f"""
    SELECT department_name, position, count(*) AS employee_count, avg(salary) AS avg_salary
    FROM {CLEANED_EMPLOYEES} JOIN departments USING (department_id) GROUP BY ALL"""

_YEAR_COLUMNS = ", ".join(
    f"coalesce(avg(salary) FILTER (year(start_date) = {year}), 0) AS y{year}"
    for year in range(2015, 2025)
)

POSITION_YEAR_MATRIX = f"""
    SELECT position, {_YEAR_COLUMNS} FROM {CLEANED_EMPLOYEES} GROUP BY position ORDER BY position"""

DEPARTMENT_POSITION_MATRIX = f"""
    WITH analysis AS {PREPARED_EMPLOYEES},
    cells AS (
        SELECT department_name, unnest((SELECT list(DISTINCT position) FROM analysis)) AS position
        FROM (SELECT DISTINCT coalesce(department_name, 'Unknown') AS department_name
              FROM analysis))
    SELECT department_name, position,
           (dense_rank() OVER (ORDER BY department_name))::INT AS row_no,
           (dense_rank() OVER (ORDER BY position))::INT AS column_no,
           coalesce(avg_salary, 0) AS avg_salary
    FROM cells LEFT JOIN ({DEPARTMENT_POSITION_MEANS}) USING (department_name, position)"""

SALARY_BANDS = f"""
    SELECT low::INT AS band_low, (low + 10000)::INT AS band_high,
           count(salary) FILTER (NOT {_IS_IMPUTED}) AS observed_count,
           count(salary) FILTER ({_IS_IMPUTED}) AS imputed_count,
           sum(count(salary)) OVER (ORDER BY low) / nullif((SELECT count(*) FROM employees), 0)
               AS cumulative_share
    FROM range(60000, 200000, 10000) bands(low)
    LEFT JOIN {CLEANED_EMPLOYEES} ON low = least(salary // 10000, 19) * 10000
    GROUP BY low"""

PAY_BENCHMARKS = f"""
    SELECT employee_id, position, salary,
           median(salary::DOUBLE) OVER (PARTITION BY position) AS position_median,
           salary / position_median AS ratio_to_median,
           percent_rank() OVER (PARTITION BY position ORDER BY salary) AS share_paid_less,
           (sum(salary) OVER team - salary)
               / nullif(greatest(count(department_id) OVER team - 1, 0), 0) AS peer_mean
    FROM (SELECT * REPLACE ({title("position")} AS position) FROM employees WHERE {VALID_SALARY})
    WINDOW team AS (PARTITION BY position, department_id)"""

COHORTS = f"""
    WITH cohorts AS (
        SELECT department_name, start_year::INT AS start_year, count(employee_id) AS hires,
               avg(salary) FILTER ({VALID_SALARY}) AS avg_salary
        FROM (SELECT *, unnest(range(2015, 2025)) AS start_year FROM departments) calendar
        LEFT JOIN employees
          ON employees.department_id = calendar.department_id AND year(start_date) = start_year
        GROUP BY ALL)
    SELECT department_name, start_year, hires,
           (sum(hires) OVER by_year)::BIGINT AS cumulative_hires,
           avg_salary, avg_salary / lag(avg_salary) OVER by_year AS salary_ratio
    FROM cohorts WINDOW by_year AS (PARTITION BY department_name ORDER BY start_year)"""

_PAYROLL_SUMS = """
    coalesce(sum(people), 0)::BIGINT AS employee_count,
    coalesce(sum(replaced), 0)::BIGINT AS imputed_count,
    coalesce(sum(paid), 0)::BIGINT AS payroll, coalesce(sum(budget), 0)::BIGINT AS budget"""

PAYROLL_AGAINST_BUDGET = f"""
    WITH units AS (
        FROM departments FULL JOIN (
            SELECT department_id, count(*) AS people, count(*) FILTER ({_IS_IMPUTED}) AS replaced,
                   sum(salary) AS paid
            FROM {CLEANED_EMPLOYEES} GROUP BY department_id) USING (department_id))
    SELECT *, payroll / nullif(budget, 0) AS payroll_to_budget FROM (
        SELECT 'department' AS level, department_name AS label, {_PAYROLL_SUMS}
        FROM units WHERE department_name IS NOT NULL GROUP BY department_name
        UNION ALL
        SELECT 'location', location, {_PAYROLL_SUMS}
        FROM units WHERE location IS NOT NULL GROUP BY location
        UNION ALL SELECT 'unassigned', '*', {_PAYROLL_SUMS} FROM units WHERE department_name IS NULL
        UNION ALL SELECT 'total', '*', {_PAYROLL_SUMS} FROM units)"""

_STAFFING_ROWS = f"""(
    SELECT employee_id, project_id, department_id, salary, project_type, role_on_project
    FROM employee_projects JOIN {CLEANED_EMPLOYEES} USING (employee_id)
    JOIN projects USING (project_id))"""

STAFF_COSTS = f"""
    SELECT project_id, project_name, budget, count(employee_id) AS team_size,
           count(DISTINCT department_id) AS department_count, coalesce(sum(part), 0) AS staff_cost,
           if(budget > 0, staff_cost / budget, NULL) AS cost_to_budget
    FROM projects LEFT JOIN (
        SELECT *, salary / count(*) OVER (PARTITION BY employee_id) AS part FROM {_STAFFING_ROWS}
    ) USING (project_id)
    GROUP BY project_id, project_name, budget"""

PAY_BY_TYPE_AND_ROLE = f"""
    SELECT project_type, role_on_project, count(*) AS assignment_count,
           count(DISTINCT employee_id) AS employee_count,
           count(DISTINCT project_id) AS project_count,
           avg(salary) AS avg_salary, median(salary::DOUBLE) AS median_salary
    FROM (SELECT * REPLACE ({title("project_type")} AS project_type,
                            {title("role_on_project")} AS role_on_project)
          FROM {_STAFFING_ROWS})
    GROUP BY ALL"""

WORKLOADS = f"""
    WITH terms AS (
        SELECT employee_id, project_id, start_date, coalesce(end_date, DATE 'infinity') AS end_date
        FROM employee_projects JOIN projects USING (project_id)),
    peaks AS (
        SELECT starts.employee_id, count(*) AS peak_count, starts.start_date AS peak_date
        FROM (SELECT DISTINCT employee_id, start_date FROM terms) starts
        JOIN terms ON starts.employee_id = terms.employee_id
                  AND starts.start_date BETWEEN terms.start_date AND terms.end_date
        GROUP BY starts.employee_id, starts.start_date
        QUALIFY row_number() OVER (
            PARTITION BY starts.employee_id ORDER BY count(*) DESC, starts.start_date) = 1)
    SELECT employee_id, count(project_id) AS project_count,
           count(*) FILTER ({AS_OF} BETWEEN terms.start_date AND end_date) AS running_count,
           coalesce(max(peak_count), 0) AS peak_count, max(peak_date) AS peak_date
    FROM employees LEFT JOIN terms USING (employee_id) LEFT JOIN peaks USING (employee_id)
    GROUP BY employee_id"""

MEANS_BEFORE_AND_AFTER_LOAD = f"""
    SELECT position, start_year, coalesce(earlier.employee_count, 0) AS count_before,
           coalesce(later.employee_count, 0) AS count_after,
           earlier.avg_salary AS avg_before, later.avg_salary AS avg_after
    FROM ({POSITION_YEAR_MEANS}) earlier
    FULL JOIN ({_means_by_year(with_cleaned_values(with_issue_flags(LOADED_EMPLOYEES)))}) later
    USING (position, start_year)"""
