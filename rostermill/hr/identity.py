"""Entity resolution: fuzzy job title matching and duplicate employee detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.functions.text import normalize_for_comparison
from rostermill.hr.rules import EMPLOYEE_CLEANER, UNKNOWN
from rostermill.operators.columns import select_where, union_all
from rostermill.operators.components import find_linked_groups
from rostermill.operators.fuzzy import find_fuzzy_matches
from rostermill.operators.joins import join_group_summary

MAX_TITLE_EDIT_DISTANCE = 2


def fuzzy_match_titles(employees: DataFrame, job_titles: DataFrame) -> DataFrame:
    """Find each employee's closest approved title within two edits, ignoring case and padding."""
    normalized_df = employees.withColumn(
        "text", normalize_for_comparison(F.col("position"))
    )
    catalog_df = job_titles.withColumn(
        "entry", normalize_for_comparison(F.col("title"))
    )
    matches_df = find_fuzzy_matches(
        normalized_df, "text", catalog_df, "entry", MAX_TITLE_EDIT_DISTANCE
    )
    best_match = F.min(F.struct("distance", "title", "title_family")).alias("best")
    status = (
        F.when(F.isnull("position"), "missing")
        .when(F.col("best.distance") == 0, "listed")
        .when(F.isnotnull("best"), "near")
        .otherwise("unlisted")
    )
    return join_group_summary(
        normalized_df, matches_df.groupBy("text").agg(best_match), ["text"]
    ).select(
        "employee_id",
        "position",
        status.alias("status"),
        "best.title",
        "best.title_family",
        "best.distance",
    )


def find_duplicate_employee_groups(*employee_dfs: DataFrame) -> DataFrame:
    """Group ids linked directly or transitively by rows with the same name and valid start date."""
    date_cleaner = EMPLOYEE_CLEANER.only("start_date")
    normalized_name = normalize_for_comparison(F.col("name")).alias("name")
    records_df = union_all(
        date_cleaner.keep_usable(df).select(
            "employee_id", normalized_name, "start_date"
        )
        for df in employee_dfs
    )
    is_complete = F.isnotnull("employee_id") & F.isnotnull("start_date")
    matchable_df = select_where(
        records_df, is_complete & ~F.col("name").isin("", UNKNOWN.lower()), "*"
    )
    return find_linked_groups(matchable_df, "employee_id", ["name", "start_date"])
