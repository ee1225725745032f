"""Keyed inserts and upserts as pure functions of a target table and a batch.

Deduplication uses ``min_by`` and ``max_by``, which aggregate on the map side, so each task
shuffles only one row per key regardless of the number of duplicates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.operators.joins import prefilter_by_keys
from rostermill.operators.ordering import number_rows


def _one_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    select_row: Callable[[Column], Column],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    non_key_values = F.struct(*(name for name in df.columns if name not in key_cols))
    deduplicated_df = df.groupBy(*key_cols).agg(
        select_row(non_key_values).alias("_row"), *extra_aggs
    )
    return deduplicated_df.select("*", "_row.*").drop("_row")


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the lowest ``order_col`` per key, plus any extra per-key aggregates."""
    return _one_per_key(df, key_cols, lambda row: F.min_by(row, order_col), extra_aggs)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``order_col`` per key, plus any extra per-key aggregates."""
    return _one_per_key(df, key_cols, lambda row: F.max_by(row, order_col), extra_aggs)


def get_new_rows(
    target_df: DataFrame, batch_df: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Return the rows for an insert-only load: the first row of each key not in the target."""
    existing_keys = prefilter_by_keys(target_df, batch_df.select(*key_cols)).select(
        *key_cols
    )
    return first_per_key(batch_df, key_cols, order_col).join(
        existing_keys, list(key_cols), "left_anti"
    )


def apply_changes(
    target_df: DataFrame, changes_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return ``target_df`` upserted with ``changes_df``, which must have one row per key."""
    unchanged_df = target_df.join(
        changes_df.select(*key_cols), list(key_cols), "left_anti"
    )
    return unchanged_df.select(*target_df.columns).unionByName(
        changes_df.select(*target_df.columns)
    )


def max_id(df: DataFrame, id_col: str) -> Column:
    """Return the maximum id in ``df`` as a scalar subquery, defaulting to 0."""
    return df.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()


def assign_ids(
    df: DataFrame,
    target_df: DataFrame,
    key_cols: Sequence[str],
    id_col: str,
    order_col: str,
    id_offset: Column | None = None,
) -> DataFrame:
    """Add the surrogate key ``id_col`` and ``is_new`` to rows that are unique on ``key_cols``.

    Rows that match the target reuse the existing id. New rows get consecutive ids in ascending
    ``order_col`` order, starting after ``id_offset``, which defaults to the target's maximum id.
    """
    joined_df = df.join(target_df.select(*key_cols, id_col), list(key_cols), "left")
    flagged_df = joined_df.withColumn("_is_stored", F.isnotnull(id_col))
    # New rows sort first, so their row numbers start at 1.
    numbered_df = number_rows(flagged_df, ["_is_stored", order_col], "_place")
    id_offset = max_id(target_df, id_col) if id_offset is None else id_offset
    keyed_df = numbered_df.withColumn(
        id_col, F.coalesce(id_col, id_offset + F.col("_place"))
    )
    return keyed_df.withColumn("is_new", ~F.col("_is_stored")).drop(
        "_is_stored", "_place"
    )


def get_upsert_rows(
    target_df: DataFrame,
    batch_df: DataFrame,
    key_cols: Sequence[str],
    id_col: str,
    order_col: str,
    id_offset: Column | None = None,
) -> DataFrame:
    """Return the rows to upsert: the latest row per natural key, with its id and ``is_new``.

    New keys are assigned ids in order of first appearance.
    """
    latest_df = last_per_key(
        batch_df, key_cols, order_col, F.min(order_col).alias("_first")
    )
    return assign_ids(latest_df, target_df, key_cols, id_col, "_first", id_offset).drop(
        "_first"
    )
