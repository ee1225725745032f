"""DuckDB SQL equivalents of the jobs in ``modelling`` that can be expressed in SQL."""

from rostermill.plans.shared_sql import title

CLIPPED_SALARIES = f"""
    WITH RECURSIVE kept AS (
        SELECT {title("position")} AS position, salary, 0 AS step
        FROM employees WHERE salary IS NOT NULL
        UNION ALL
        SELECT position, salary, step + 1 FROM (
            SELECT *,
                   abs(salary - avg(salary) OVER peers) > 3 * stddev_samp(salary) OVER peers AS far
            FROM kept WINDOW peers AS (PARTITION BY position))
        QUALIFY bool_or(far) OVER (PARTITION BY position) AND NOT far)
    SELECT position, max(count(*)) OVER (PARTITION BY position) AS salary_count,
           count(*) AS kept_count, step AS rounds,
           min(salary) AS kept_min, max(salary) AS kept_max, avg(salary) AS kept_mean
    FROM kept GROUP BY position, step
    QUALIFY step = max(step) OVER (PARTITION BY position)"""
