"""Seeded synthetic test data: valid employees and the errors typical of real feeds.

Every value is a deterministic function of the seed and the row, so the output is the same on any
cluster and after any retry.
"""

import math
import random
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.core.literals import create_literal_df
from rostermill.functions.draws import KeyedRandom
from rostermill.hr.rules import MIN_START_DATE, MAX_START_DATE, MAX_SALARY, MIN_SALARY
from rostermill.hr.schema import EMPLOYEES
from rostermill.operators.columns import conform_to_schema
from rostermill.operators.ordering import number_rows
from rostermill.operators.sampling import flag_exact_sample

# Job titles for valid employees.
POSITIONS = (
    "Data Analyst",
    "Data Engineer",
    "ML Engineer",
    "Software Developer",
    "Cloud Engineer",
    "DevOps Engineer",
    "Cybersecurity Analyst",
    "IT Support Specialist",
    "Database Administrator",
    "QA Engineer",
    "Systems Analyst",
    "Network Administrator",
)

# Corruption types, the values they inject, and the probability that a field is set to null.
CORRUPTION_TYPES = ("missing", "salary", "date", "title", "mixed")
INVALID_TITLES = ("Chef", "Cashier", "Delivery Driver", "Nurse", "Teacher", "Pilot")
INVALID_SALARIES = (-5000, 0, 45000, 350000, 2000000)
INVALID_DATES = (date(2010, 5, 1), date(2025, 12, 31), date(2030, 1, 1))
NULL_PROBABILITY = 0.6

# Seed departments for a new store: name, location and budget.
SEED_DEPARTMENTS = (
    ("Data & Analytics", "Toronto", 1500000),
    ("Cloud & Infrastructure", "Waterloo", 2200000),
    ("Security", "Toronto", 1800000),
    ("Software Engineering", "Kitchener", 2600000),
    ("IT Operations", "Cambridge", 1200000),
)

# Ids have six digits unless the row count exceeds the size of that range.
MIN_EMPLOYEE_ID = 100000
MAX_SIX_DIGIT_ID = 999999

# A generated name takes one syllable from each group, with a space after the second.
_NAME_SYLLABLES = (
    "Al Bren Cor Dar El Fen Gal Hes Ily Jor Kes Lum Mir Nov Or Pell",
    "a an ela en ia ic o wyn",
    "Ash Brack Cald Dun Ever Farr Gold Holl Iver Kett Lark Marsh Nord Oak Pem Quill",
    "berg by croft dale ford ley ton wick",
)


def build_seed_department_feed(spark: SparkSession) -> DataFrame:
    """Return the seed departments as a single batch, ready to be upserted."""
    rows = [(row_seq, 1, *fields) for row_seq, fields in enumerate(SEED_DEPARTMENTS, 1)]
    schema = "row_seq long, batch_id long, department_name string, location string, budget long"
    return create_literal_df(spark, rows, schema)


def _permute_id(index: Column, count: int, seed: int) -> Column:
    """Map each index to a unique id, using a stride coprime to the size of the id range."""
    range_size = max(count, MAX_SIX_DIGIT_ID - MIN_EMPLOYEE_ID + 1)
    rng = random.Random(seed)
    max_stride = min(range_size, 2**62 // range_size)
    stride = rng.randrange(max_stride // 4, max_stride)
    while math.gcd(stride, range_size) != 1:
        stride += 1
    return (index * stride + rng.randrange(range_size)) % range_size + MIN_EMPLOYEE_ID


def generate_valid_employees(
    spark: SparkSession,
    count: int,
    departments: DataFrame | None = None,
    seed: int = 42,
) -> DataFrame:
    """Generate ``count`` valid employees with unique ids, spread evenly over any ``departments``."""
    rng = KeyedRandom(F.col("id"), seed)
    syllables = [
        rng.choice(f"name{i}", options.split())
        for i, options in enumerate(_NAME_SYLLABLES)
    ]
    employees = spark.range(count).withColumns(
        {
            "employee_id": _permute_id(F.col("id"), count, seed),
            "name": F.concat(*syllables[:2], F.lit(" "), *syllables[2:]),
            "position": rng.choice("position", POSITIONS),
            "start_date": rng.day("start_date", MIN_START_DATE, MAX_START_DATE),
            "salary": rng.integer("salary", MIN_SALARY, MAX_SALARY),
            "is_dirty": F.lit(False),
        }
    )
    num_departments = 0 if departments is None else departments.count()
    if not num_departments:
        return conform_to_schema(
            employees.withColumn("department_id", F.lit(None)), EMPLOYEES
        )
    department_lookup = number_rows(
        departments.select("department_id"), ["department_id"], "choice"
    )
    assigned_df = employees.withColumn(
        "choice", rng.integer("department", 1, num_departments)
    )
    return conform_to_schema(
        assigned_df.join(department_lookup, "choice", "left"), EMPLOYEES
    )


def mark_dirty_rows(
    employees: DataFrame, fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Set ``is_dirty`` on exactly ``fraction`` of the rows, rounding the count half to even."""
    return flag_exact_sample(employees, "employee_id", fraction, seed, "is_dirty")


def corrupt_dirty_rows(employees: DataFrame, seed: int = 42) -> DataFrame:
    """Corrupt each row marked ``is_dirty`` in one of five ways, recorded in ``fault_kind``."""
    rng = KeyedRandom(F.col("employee_id"), seed)
    corruption_type = F.col("fault_kind")

    def inject_nulls(column: str, *target_types: str) -> Column:
        should_nullify = corruption_type.isin(*target_types) & rng.chance(
            f"blank {column}", NULL_PROBABILITY
        )
        return F.when(should_nullify, None).otherwise(F.col(column))

    def corrupt_column(column: str, target_type: str, invalid_values: tuple) -> Column:
        invalid_value = rng.choice(f"wrong {column}", invalid_values)
        return F.when(
            corruption_type.isin(target_type, "mixed"), invalid_value
        ).otherwise(inject_nulls(column, "missing"))

    sampled_type = F.when(F.col("is_dirty"), rng.choice("fault", CORRUPTION_TYPES))
    return employees.withColumn("fault_kind", sampled_type).withColumns(
        {
            "name": inject_nulls("name", "missing", "mixed"),
            "position": corrupt_column("position", "title", INVALID_TITLES),
            "start_date": corrupt_column("start_date", "date", INVALID_DATES),
            "salary": corrupt_column("salary", "salary", INVALID_SALARIES),
        }
    )


def generate_dirty_employees(
    spark: SparkSession,
    count: int = 500,
    departments: DataFrame | None = None,
    dirty_fraction: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Generate ``count`` employees, with exactly ``dirty_fraction`` marked dirty and corrupted."""
    valid_df = generate_valid_employees(spark, count, departments, seed)
    return corrupt_dirty_rows(
        mark_dirty_rows(valid_df, dirty_fraction, seed), seed
    ).drop("fault_kind")
