"""DuckDB SQL equivalents of the jobs in ``rejects``."""

from rostermill.plans.shared_sql import (
    CHECKED_EMPLOYEE_FEED,
    IN_INT32_RANGE,
    day,
    number,
    union,
)

EMPLOYEE_REJECTS = f"""
    SELECT row_seq, batch_id, employee_id, name, department_id,
           if(employee_id IS NULL, 'null_employee_id', 'unknown_department') AS reason,
           count(*) OVER (PARTITION BY batch_id) AS batch_rows
    FROM (SELECT DISTINCT * FROM employee_batch)
    QUALIFY row_seq IN (SELECT row_seq FROM {CHECKED_EMPLOYEE_FEED} WHERE bad)"""

_PROJECT_CHECKS = {
    "project_name": "",
    "project_type": "",
    "start_date": f"WHEN {day('start_date')} IS NULL THEN 'unreadable'",
    "budget": f"""WHEN {number("budget")} IS NULL THEN 'unreadable'
                  WHEN NOT round({number("budget")}) {IN_INT32_RANGE} THEN 'out_of_range'""",
}

PROJECT_REJECTS = union(
    f"""SELECT DISTINCT row_seq, batch_id, '{name}' AS column_name,
               CASE WHEN {name} IS NULL THEN 'missing' {extra_checks} END AS reason, {name} AS sent_value
        FROM project_batch WHERE reason IS NOT NULL"""
    for name, extra_checks in _PROJECT_CHECKS.items()
)

ASSIGNMENT_REJECTS = """
    WITH sent AS (SELECT DISTINCT row_seq, batch_id, employee_id, project_id FROM assignment_batch)
    SELECT *, 'employee_id' AS column_name,
           CASE WHEN employee_id IS NULL THEN 'missing'
                WHEN employee_id IN (SELECT employee_id FROM employee_batch) THEN 'awaiting_load'
                ELSE 'unknown' END AS reason
    FROM sent ANTI JOIN employees USING (employee_id)
    UNION ALL
    SELECT *, 'project_id', if(project_id IS NULL, 'missing', 'unknown')
    FROM sent ANTI JOIN projects USING (project_id)"""

_COMPARISON_EXPRESSIONS = {
    "name": "sent.name",
    "position": "sent.position",
    "start_date": day("sent.start_date"),
    "salary": f"round({number('sent.salary')})",
    "department_id": "sent.department_id",
    "is_dirty": "sent.is_dirty",
}

DROPPED_CORRECTIONS = union(
    f"""SELECT employee_id, '{name}' AS column_name, row_seq,
               employees.{name}::VARCHAR AS stored_value, sent.{name}::VARCHAR AS sent_value
        FROM employees
        JOIN (FROM employee_batch
              QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY row_seq DESC) = 1) sent
        USING (employee_id)
        WHERE employees.{name} IS DISTINCT FROM {expr}"""
    for name, expr in _COMPARISON_EXPRESSIONS.items()
)


def _violations_sql(
    table: str, required: str, keys: dict[str, str], foreign_keys: dict[str, str]
) -> str:
    checks = [
        ("not_null", name, f"count(*) - count({name})") for name in required.split()
    ]
    checks += [
        (kind, key, f"count(*) - count(DISTINCT row({key}))")
        for kind, key in keys.items()
    ]
    checks += [
        (
            "foreign_key",
            name,
            f"count({name}) FILTER ({name} NOT IN (SELECT {name} FROM {parent}))",
        )
        for name, parent in foreign_keys.items()
    ]
    return union(
        f"""SELECT '{table}' AS table_name, '{kind}' AS constraint_kind,
                   '{columns}' AS column_names, {expr} AS violations FROM {table}"""
        for kind, columns, expr in checks
    )


CONSTRAINT_VIOLATIONS = union(
    [
        _violations_sql(
            "departments",
            "department_id department_name location budget",
            {"primary_key": "department_id", "unique": "department_name"},
            {},
        ),
        _violations_sql(
            "employees",
            "employee_id",
            {"primary_key": "employee_id"},
            {"department_id": "departments"},
        ),
        _violations_sql(
            "projects",
            "project_id project_name project_type start_date budget",
            {"primary_key": "project_id", "unique": "project_name"},
            {},
        ),
        _violations_sql(
            "employee_projects",
            "employee_id project_id",
            {"primary_key": "employee_id, project_id"},
            {"employee_id": "employees", "project_id": "projects"},
        ),
    ]
)
