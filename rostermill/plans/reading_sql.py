"""DuckDB SQL equivalents of the jobs in ``reading``."""

from rostermill.plans.shared_sql import join_departments

DEPARTMENTS_BY_ID = "SELECT * FROM departments ORDER BY department_id"

EMPLOYEES_WITH_DEPARTMENTS = f"SELECT * FROM {join_departments()} ORDER BY employee_id"

ASSIGNMENT_DETAILS = """
    SELECT employee_id, name, position, employees.start_date, salary, is_dirty, department_name,
           project_name, project_type, projects.budget AS project_budget, role_on_project
    FROM projects
    JOIN employee_projects USING (project_id)
    JOIN employees USING (employee_id)
    LEFT JOIN departments USING (department_id)"""

FIRST_EMPLOYEES = f"""
    SELECT (row_number() OVER (ORDER BY employee_id))::INT AS row_no, *
    FROM {join_departments()} ORDER BY employee_id LIMIT 5"""

NUMBERED_PROJECTS = (
    "SELECT row_number() OVER (ORDER BY project_id) AS row_no, * FROM projects"
)
