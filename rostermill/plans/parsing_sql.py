"""DuckDB SQL equivalents of the jobs in ``parsing``."""

from rostermill.plans.shared_sql import (
    CLOCK_TIME,
    IN_INT32_RANGE,
    VALID_SALARY,
    clamp,
    number,
    title,
)

_PARSED = f"""(
    SELECT * REPLACE ({number("salary")} AS salary), sent.salary AS salary_text
    FROM employee_batch sent)"""

PARSED_SALARIES = f"""
    SELECT row_seq, salary_text, salary,
           CASE WHEN salary_text IS NULL THEN 'missing' WHEN salary IS NULL THEN 'failed'
                ELSE 'parsed' END AS outcome
    FROM {_PARSED}"""

OUT_OF_RANGE_SALARIES = f"""
    SELECT row_seq, employee_id, name, position, salary_text, salary,
           if(salary < 60000, 'low', 'high') AS side
    FROM {_PARSED} WHERE NOT {VALID_SALARY}"""

PARSED_DATES = rf"""
    WITH shaped AS (
        SELECT row_seq, start_date AS start_date_text, trim(start_date, ' ') AS t,
               CASE WHEN regexp_full_match(t, '\d{{4}}-\d\d-\d\d({CLOCK_TIME})?')
                        THEN ['yyyy-MM-dd', t[1:4], t[6:7], t[9:10]]
                    WHEN regexp_full_match(t, '\d{{4}}/\d\d/\d\d')
                        THEN ['yyyy/MM/dd', t[1:4], t[6:7], t[9:10]]
                    WHEN regexp_full_match(t, '\d\d\.\d\d\.\d{{4}}')
                        THEN ['dd.MM.yyyy', t[7:10], t[4:5], t[1:2]]
                    WHEN regexp_full_match(t, '\d\d/\d\d/\d{{4}}')
                        THEN ['MM/dd/yyyy', t[7:10], t[1:2], t[4:5]]
                    WHEN regexp_full_match(t, '\d{{8}}')
                        THEN ['yyyyMMdd', t[1:4], t[5:6], t[7:8]] END AS parts
        FROM employee_batch)
    SELECT row_seq, start_date_text,
           try_cast(nullif(parts[2], '0000') || '-' || parts[3] || '-' || parts[4] AS DATE)
               AS start_date,
           if(start_date IS NULL, NULL, parts[1]) AS layout
    FROM shaped"""

CLAMPED_NUMBERS = f"""
    WITH sent AS (
        SELECT row_seq, employee_id AS id, round(salary) AS pay, department_id AS unit
        FROM {_PARSED})
    SELECT row_seq, ({clamp("id")})::INT AS employee_id, ({clamp("pay")})::INT AS salary,
           ({clamp("unit")})::INT AS department_id,
           NOT coalesce(id {IN_INT32_RANGE} AND pay {IN_INT32_RANGE} AND unit {IN_INT32_RANGE}, true)
               AS was_clamped,
           nullif(count(DISTINCT id) OVER (PARTITION BY {clamp("id")}), 0) AS ids_sharing_key
    FROM sent"""

TITLE_SPELLINGS = f"""
    SELECT *, count(*) OVER (PARTITION BY position) AS spellings FROM (
        SELECT raw_position, {title("raw_position")} AS position, row_count FROM (
            SELECT position AS raw_position, count(*) AS row_count
            FROM (SELECT position FROM employees UNION ALL SELECT position FROM employee_batch)
            WHERE position IS NOT NULL GROUP BY position))"""
