"""SCD Type 2 version history, built from a sequence of full-row snapshots per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.core.scratch import materialize
from rostermill.operators.ordering import SlicedWindow


def build_version_history(
    df: DataFrame, key_cols: Sequence[str], order_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Create a version for each key's first row and for every change in ``tracked_cols``.

    Nulls in ``order_col`` sort first. The result has ``version_no`` (starting at 1),
    ``from_<order_col>``, ``to_<order_col>`` (the start of the next version) and ``is_current``.
    Hot keys are split across multiple tasks.
    """
    window = SlicedWindow([order_col], key_cols)
    tracked_values = F.struct(*tracked_cols)
    sliced_df = window.slice(df.select(*key_cols, order_col, *tracked_cols).distinct())
    lagged_df = window.previous(sliced_df, tracked_values, "_previous")
    changes = materialize(
        lagged_df.filter(~tracked_values.eqNullSafe(F.col("_previous"))).drop(
            "_previous"
        )
    )
    numbered_df = window.running_total(changes, F.lit(1), "version_no")
    versions = window.following(numbered_df, F.col(order_col), f"to_{order_col}")
    return versions.select(
        *key_cols,
        F.col("version_no").cast("int"),
        *tracked_cols,
        F.col(order_col).alias(f"from_{order_col}"),
        f"to_{order_col}",
        F.col(f"to_{order_col}").isNull().alias("is_current"),
    )
