"""Test the physical plan properties that let jobs scale to very large tables."""

import re
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rostermill.hr.schema import DEPARTMENTS, EMPLOYEES, PROJECTS
from rostermill.hr.staffing import compute_workloads
from rostermill.hr.views import join_assignment_details
from rostermill.operators import joins
from rostermill.operators.intervals import in_hot_group
from rostermill.plans import (
    cleaning,
    generation,
    loading,
    loading_sql,
    modelling,
    parsing,
    profiling,
    reports,
)
from rostermill.sources.tables import read_tables
from rostermill.streaming import jobs, jobs_sql
from tests.support import assert_matches_sql, assert_scalable, physical_plan


def test_plan_check_rejects_cross_joins_and_unpartitioned_windows(spark):
    df = spark.range(10, numPartitions=2)
    row_number = F.row_number().over(Window.orderBy("id"))
    for unscalable_df in (
        df.join(df),
        df.select(row_number),
        df.coalesce(1).select(row_number),
    ):
        with pytest.raises(AssertionError):
            assert_scalable([physical_plan(unscalable_df)])


@pytest.mark.parametrize(
    "job",
    [
        parsing.infer_date_layouts,
        profiling.approx_salary_quartiles,
        profiling.approx_distinct_profile,
        profiling.approx_frequent_values,
        generation.generate_and_load_employees,
        modelling.salary_effects_model,
        modelling.impute_salary_by_model,
        modelling.dirty_row_classifier,
        modelling.employee_segments,
    ],
    ids=lambda job: job.__name__,
)
def test_jobs_without_sql_have_scalable_plans(spark, small_data, plans, job):
    job(spark, small_data).collect()
    assert_scalable(plans)


@pytest.mark.parametrize(
    "job",
    [cleaning.clean_employees, cleaning.impute_median, generation.mark_dirty],
    ids=lambda job: job.__name__,
)
def test_fitted_values_are_applied_without_a_shuffle_or_join(spark, small_data, job):
    assert "Exchange" not in physical_plan(job(spark, small_data))


def test_report_prunes_unused_columns(spark, small_data, plans):
    reports.top_positions_by_salary(spark, small_data).collect()
    read_schemas = set(re.findall(r"ReadSchema: struct<(.*)>", "\n".join(plans)))
    assert read_schemas == {"salary:int", "position:string,salary:int"}


@pytest.fixture
def shuffled_joins(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            # Scale Spark's AQE thresholds down to the size of the test data.
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
        }
    )


def test_assignment_join_splits_skewed_project_partition(
    spark, awkward_data, shuffled_joins
):
    base_employees_df, departments_df, base_projects_df = read_tables(
        spark, awkward_data, EMPLOYEES, DEPARTMENTS, PROJECTS
    )

    def replicate_row(row, key_col, num_rows):
        literals = {name: F.lit(value) for name, value in row.asDict().items()}
        return (
            spark.range(num_rows)
            .withColumns(literals | {key_col: F.col("id")})
            .drop("id")
        )

    employees_df = replicate_row(base_employees_df.first(), "employee_id", 150_000)
    projects_df = replicate_row(base_projects_df.first(), "project_id", 1000)
    assignments_df = employees_df.selectExpr(
        "employee_id",
        "if(employee_id % 3 = 0, 7, employee_id % 1000) AS project_id",
        "md5(string(employee_id)) AS role_on_project",
    )
    joined_df = join_assignment_details(
        assignments_df, employees_df, departments_df, projects_df
    )
    partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max("role_on_project")
    )
    partition_sizes = [size for _, size, _ in partition_stats_df.collect()]
    assert sum(partition_sizes) == 150_000 and max(partition_sizes) < 15_000


def test_group_summary_join_splits_skewed_partition_without_broadcast(
    spark, shuffled_joins
):
    df = spark.range(150_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, NULL, id % 1000) AS key", "md5(string(id)) AS payload"
    )
    joined_df = joins.join_group_summary(df, df.groupBy("key").count(), ["key"])
    partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("count"), F.max("payload")
    )
    partition_sizes = [size for _, size, _ in partition_stats_df.collect()]
    assert sum(partition_sizes) == 150_000 and max(partition_sizes) < 15_000


def get_shuffle_keys(df):
    plan = re.sub(r"#\d+L?", "", physical_plan(df))
    return sorted(re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan))


def test_workloads_shuffle_dated_assignments_once(spark, small_data, shuffled_joins):
    workloads_df = reports.employee_project_load(spark, small_data)
    assert get_shuffle_keys(workloads_df) == [
        "employee_id",
        "employee_id",
        "project_id",
        "project_id",
    ]


def test_workloads_preaggregate_by_day_only_for_hot_keys(spark, shuffled_joins):
    assignments_df = spark.range(60_000).selectExpr(
        "if(id % 5 = 0, 0, id) AS employee_id", "id AS project_id"
    )
    projects_df = assignments_df.selectExpr(
        "project_id",
        "date_add(DATE '2020-01-01', int(project_id % 3)) AS start_date",
        "DATE '2020-01-02' AS end_date",
    )
    assert (
        12_000
        <= assignments_df.filter(in_hot_group(assignments_df, ["employee_id"])).count()
        < 12_200
    )

    workloads_df = compute_workloads(
        assignments_df,
        spark.range(2).toDF("employee_id"),
        projects_df,
        date(2020, 1, 1),
    )
    assert "employee_id, day" in get_shuffle_keys(workloads_df)
    peak_date = date(2020, 1, 2)
    assert sorted(workloads_df.collect()) == [
        (0, 12_000, 4000, 8000, peak_date),
        (1, 1, 0, 1, peak_date),
    ]


LOADS = {
    loading.load_all_tables: loading_sql.LOAD_AUDIT,
    jobs.stream_insert_employees: jobs_sql.STREAMED_EMPLOYEES,
    jobs.stream_insert_assignments: jobs_sql.STREAMED_ASSIGNMENTS,
    jobs.stream_daily_issue_counts: jobs_sql.DAILY_FAULT_COUNTS,
    jobs.stream_salary_by_department_position: jobs_sql.CURRENT_SALARY_AGGREGATES,
}


@pytest.mark.parametrize("small_feed", [True, False], ids=["small feed", "large feed"])
@pytest.mark.parametrize("job", LOADS, ids=lambda job: job.__name__)
def test_load_into_large_tables_broadcasts_keys_only_for_small_feeds(
    spark, awkward_data, many_partitions, plans, monkeypatch, job, small_feed
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 100 if small_feed else -1)
    assert_matches_sql(job(spark, awkward_data), LOADS[job], awkward_data)
    assert any("BroadcastHashJoin [xxhash64" in plan for plan in plans) == small_feed
