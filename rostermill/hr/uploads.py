"""Office uploads: spreadsheet rows with an employee and an optional project, all as strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.core.scratch import materialize
from rostermill.core.spec import TableSpec
from rostermill.hr.feeds import validate_employee_feed, get_rejected_employees
from rostermill.hr.schema import DEPARTMENTS, EMPLOYEE_PROJECTS, EMPLOYEES, PROJECTS
from rostermill.operators.date_layouts import infer_dates
from rostermill.operators.validation import CheckedBatch
from rostermill.sources.loader import Loader

# Constraints for rows that reference a project.
_PROJECT_REFERENCE = TableSpec(
    "project_reference",
    {"project_id": "bigint"},
    required=("project_id",),
    foreign_keys={"project_id": PROJECTS.name},
)


def load_uploads(loader: Loader, uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert new employees, then new assignments, and return both tables after the load.

    A batch loads into both tables or neither, and its invalid rows go to ``employees_rejects``.
    Each office's date format is inferred from all its deduplicated rows, including rejected ones.
    """
    deduplicated_df = materialize(uploads.distinct())
    departments = loader.before(DEPARTMENTS)
    parent_tables = {PROJECTS.name: loader.before(PROJECTS)}
    rejected_employees = get_rejected_employees(
        validate_employee_feed(deduplicated_df, departments), loader.before(EMPLOYEES)
    )
    project_refs = CheckedBatch(
        deduplicated_df.filter("project_id IS NOT NULL"),
        _PROJECT_REFERENCE,
        parent_tables,
    )
    rejected_df = rejected_employees.unionByName(project_refs.rejects())

    parsed_df = infer_dates(deduplicated_df, "start_date", ["sender"])
    parsed_df = parsed_df.withColumn("start_date", F.col("parsed_date")).select(
        *deduplicated_df.columns
    )
    typed_df = CheckedBatch(
        validate_employee_feed(parsed_df, departments).rows(), _PROJECT_REFERENCE
    ).rows()
    accepted_df = materialize(loader.accept(EMPLOYEES, typed_df, rejected_df))
    employees = loader.insert(EMPLOYEES, accepted_df)
    return employees, loader.insert(
        EMPLOYEE_PROJECTS, accepted_df.filter("project_id IS NOT NULL")
    )
