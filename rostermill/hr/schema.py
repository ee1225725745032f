"""Schemas for the stored HR tables, their input feeds and auxiliary tables."""

from rostermill.core.spec import TableSpec

DEPARTMENTS = TableSpec(
    "departments",
    {
        "department_id": "bigint",
        "department_name": "string",
        "location": "string",
        "budget": "int",
    },
    key=("department_id",),
    unique=("department_name",),
    required=("location", "budget"),
)

# Employees are stored as received, without range checks, so cleaning can report invalid values.
EMPLOYEES = TableSpec(
    "employees",
    {
        "employee_id": "bigint",
        "name": "string",
        "position": "string",
        "start_date": "date",
        "salary": "int",
        "department_id": "bigint",
        "is_dirty": "boolean",
    },
    key=("employee_id",),
    foreign_keys={"department_id": "departments"},
    defaults={"is_dirty": False},
)

PROJECTS = TableSpec(
    "projects",
    {
        "project_id": "bigint",
        "project_name": "string",
        "project_type": "string",
        "start_date": "date",
        "end_date": "date",
        "budget": "int",
    },
    key=("project_id",),
    unique=("project_name",),
    required=("project_type", "start_date", "budget"),
)

EMPLOYEE_PROJECTS = TableSpec(
    "employee_projects",
    {"employee_id": "bigint", "project_id": "bigint", "role_on_project": "string"},
    key=("employee_id", "project_id"),
    foreign_keys={"employee_id": "employees", "project_id": "projects"},
)

# In dependency order: parent tables come before the tables that reference them.
STORED_TABLES = (DEPARTMENTS, EMPLOYEES, PROJECTS, EMPLOYEE_PROJECTS)


def _build_feed_spec(name: str, /, **columns: str) -> TableSpec:
    """Build a feed spec from ``columns`` plus the ingestion metadata columns.

    ``row_seq`` is the order in which rows were sent; rows with the same value are duplicates.
    """
    metadata_cols = {
        "row_seq": "bigint",
        "batch_id": "bigint",
        "entered_at": "timestamp",
    }
    bigint_cols = tuple(
        column for column, data_type in columns.items() if data_type == "bigint"
    )
    required_cols = "row_seq", "batch_id"
    return TableSpec(
        name, metadata_cols | columns, required=required_cols, loosely_typed=bigint_cols
    )


DEPARTMENT_BATCH = _build_feed_spec(
    "department_batch", department_name="string", location="string", budget="bigint"
)

EMPLOYEE_BATCH = _build_feed_spec(
    "employee_batch",
    employee_id="bigint",
    name="string",
    position="string",
    start_date="string",
    salary="string",
    department_id="bigint",
    is_dirty="boolean",
    sender="string",
)

PROJECT_BATCH = _build_feed_spec(
    "project_batch",
    project_name="string",
    project_type="string",
    start_date="string",
    end_date="string",
    budget="string",
)

ASSIGNMENT_BATCH = _build_feed_spec(
    "assignment_batch",
    employee_id="bigint",
    project_id="bigint",
    role_on_project="string",
)

# In the order of STORED_TABLES.
FEEDS = (DEPARTMENT_BATCH, EMPLOYEE_BATCH, PROJECT_BATCH, ASSIGNMENT_BATCH)

# Spreadsheet rows uploaded by offices; all ids, numbers and dates arrive as strings.
EMPLOYEE_UPLOADS = _build_feed_spec(
    "employee_uploads",
    employee_id="string",
    name="string",
    position="string",
    start_date="string",
    salary="string",
    department_id="string",
    is_dirty="boolean",
    project_id="string",
    role_on_project="string",
    sender="string",
)


def _build_acquired_spec(stored: TableSpec) -> TableSpec:
    """Build an acquired company's table spec, with no constraints. ``row_seq`` is write order."""
    return TableSpec(f"acquired_{stored.name}", {"row_seq": "bigint", **stored.columns})


# In the order of STORED_TABLES.
ACQUIRED_TABLES = tuple(map(_build_acquired_spec, STORED_TABLES))

LEGACY_EMPLOYEES = TableSpec(
    "legacy_employees",
    {
        "employee_id": "bigint",
        "name": "string",
        "position": "string",
        "start_date": "date",
        "salary": "double",
        "department_id": "bigint",
    },
    key=("employee_id",),
)

JOB_TITLES = TableSpec(
    "job_titles",
    {"title": "string", "title_family": "string"},
    key=("title",),
    required=("title_family",),
)

# Every data directory contains BASE_TABLES; ALL_TABLES also includes the optional inputs.
BASE_TABLES = (*STORED_TABLES, *FEEDS, LEGACY_EMPLOYEES, JOB_TITLES)
ALL_TABLES = (*BASE_TABLES, EMPLOYEE_UPLOADS, *ACQUIRED_TABLES)
