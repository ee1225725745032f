"""Merge the four HR tables of an acquired company whose system enforced no constraints.

Employee ids identify the same people in both systems. Department and project ids are local to
each system, so those rows are matched by name and their foreign key references are remapped.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.core.parallel import run_concurrently
from rostermill.core.scratch import materialize
from rostermill.core.spec import TableSpec
from rostermill.hr.schema import DEPARTMENTS, EMPLOYEE_PROJECTS, EMPLOYEES, PROJECTS
from rostermill.operators.columns import union_all
from rostermill.operators.merging import first_per_key, max_id
from rostermill.operators.validation import CheckedBatch
from rostermill.sources.loader import Loader


def merge_acquired_tables(
    loader: Loader,
    departments: DataFrame,
    employees: DataFrame,
    projects: DataFrame,
    assignments: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Merge the acquired tables, parent tables first, and return the four merged tables.

    Also writes ``acquired_quarantine``, ``departments_id_mapping`` and ``projects_id_mapping``.
    """
    spark, quarantine_dfs = loader.store.spark, []

    def validate(spec: TableSpec, df: DataFrame, **parents: DataFrame) -> DataFrame:
        valid_df, rejected_df = _split_valid_and_rejected(spec, df, parents)
        quarantine_dfs.append(rejected_df)
        return valid_df

    departments, projects = run_concurrently(
        spark,
        lambda: validate(DEPARTMENTS, departments),
        lambda: validate(PROJECTS, projects),
    )
    employees = validate(EMPLOYEES, employees, departments=departments)
    assignments = validate(
        EMPLOYEE_PROJECTS, assignments, employees=employees, projects=projects
    )

    (departments, department_id_map), (projects, project_id_map), _ = run_concurrently(
        spark,
        lambda: _upsert_by_name(loader, DEPARTMENTS, departments, referrer=EMPLOYEES),
        lambda: _upsert_by_name(loader, PROJECTS, projects, referrer=EMPLOYEE_PROJECTS),
        lambda: loader.store.publish(
            "acquired_quarantine", union_all(quarantine_dfs), loader.run_id
        ),
    )
    employees = loader.insert(
        EMPLOYEES, _remap_foreign_key(employees, department_id_map, "department_id")
    )
    employee_projects = loader.insert(
        EMPLOYEE_PROJECTS, _remap_foreign_key(assignments, project_id_map, "project_id")
    )
    return departments, employees, projects, employee_projects


def _split_valid_and_rejected(
    spec: TableSpec, df: DataFrame, parents: dict[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the first valid row per key, and all other rows with their table and reject reason."""
    source_spec = replace(spec, unique=(), required=(*spec.unique, *spec.required))
    validated = CheckedBatch(df, source_spec, parents)
    valid_df = materialize(first_per_key(validated.good_rows(), spec.key, "row_seq"))
    duplicates_df = validated.good_rows().join(valid_df, "row_seq", "left_anti")
    rejected_df = validated.bad_rows().unionByName(
        duplicates_df.withColumn("reason", F.lit("repeated key"))
    )
    return valid_df, rejected_df.select(
        F.lit(f"acquired_{spec.name}").alias("table_name"),
        "row_seq",
        "reason",
        F.to_json(F.struct(*spec.columns), {"ignoreNullFields": "false"}).alias("sent"),
    )


def _upsert_by_name(
    loader: Loader, spec: TableSpec, df: DataFrame, referrer: TableSpec
) -> tuple[DataFrame, DataFrame]:
    """Upsert by name; return the merged table and the published source-to-target id mapping."""
    [id_column] = spec.key
    # Include the referencing table so that new ids cannot collide with orphaned foreign keys.
    max_existing_id = max_id(union_all(map(loader.before, (spec, referrer))), id_column)
    merged_df = loader.upsert(spec, df, max_existing_id, from_feed=False)
    source_ids_df = df.select(*spec.unique, F.col(id_column).alias("local_id"))
    mapping_df = source_ids_df.join(merged_df, list(spec.unique)).select(
        "local_id", id_column
    )
    return merged_df, loader.publish(spec, "id_mapping", mapping_df)


def _remap_foreign_key(
    df: DataFrame, mapping_df: DataFrame, foreign_key: str
) -> DataFrame:
    source_df = df.withColumnRenamed(foreign_key, "local_id")
    return source_df.join(mapping_df, "local_id", "left").drop("local_id")
