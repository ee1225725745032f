"""DuckDB SQL equivalents of the jobs in ``end_to_end``."""

from rostermill.plans.loading_sql import UPSERTED_DEPARTMENTS
from rostermill.plans.shared_sql import LOADED_EMPLOYEES, join_departments, prepared


def _overview_sql(employees: str, departments: str) -> str:
    return f"""
    SELECT department_name, position, location, count(*) AS employee_count,
           count(*) FILTER (has_any_issue) AS issue_count, avg(salary) AS avg_salary,
           avg(years_of_service) AS avg_years_of_service, avg(salary_scaled) AS avg_salary_scaled
    FROM {prepared(join_departments(employees, departments))}
    WHERE department_name IS NOT NULL GROUP BY ALL"""


_PREEXISTING_DEPARTMENTS = f"(FROM ({UPSERTED_DEPARTMENTS}) WHERE action <> 'inserted')"

OVERVIEW_AFTER_LOAD = _overview_sql(LOADED_EMPLOYEES, _PREEXISTING_DEPARTMENTS)

OVERVIEW_AS_STORED = _overview_sql("employees", "departments")
