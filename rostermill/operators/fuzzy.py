"""Edit-distance matching as an equi-join.

If a string is within d edits of a catalog entry, at least one of the entry's d + 1 consecutive
segments appears unchanged in the string near its original position (Li, Deng, Wang and Feng,
"Pass-Join", VLDB 2011). Joining on segments therefore finds every match without a cross join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.core.scratch import materialize

_SEGMENT_JOIN_KEY = ["_length", "_piece_no", "_piece"]


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _extract_segment(
    text: Column, num_segments: int, offset: Column | int = 0
) -> Column:
    """Slice ``text`` at segment ``_piece_no`` of a ``_length``-character entry, plus ``offset``."""
    start, end = (
        F.floor(F.col("_length") * (F.col("_piece_no") + step) / num_segments).cast(
            "int"
        )
        for step in (0, 1)
    )
    in_bounds = (start + offset >= 0) & (end + offset <= F.length(text))
    return F.when(in_bounds, text.substr(start + offset + 1, end - start))


def find_fuzzy_matches(
    df: DataFrame,
    text_col: str,
    catalog_df: DataFrame,
    entry_col: str,
    max_distance: int,
) -> DataFrame:
    """Match each distinct ``text_col`` value to all catalog entries within ``max_distance`` edits.

    Returns ``text_col``, the catalog's columns and ``distance``, the Levenshtein distance to
    ``entry_col`` measured in code points.
    """
    num_segments = max_distance + 1
    segment_index = (
        catalog_df.withColumn("_length", F.length(entry_col))
        .withColumn("_piece_no", _explode_range(0, max_distance))
        .withColumn("_piece", _extract_segment(F.col(entry_col), num_segments))
    )
    length = F.length(text_col)
    # Some unchanged segment i is preceded by at most i edits, so shifts of -i to i are enough.
    probes = (
        materialize(df.select(text_col).distinct())
        .withColumn(
            "_length", _explode_range(length - max_distance, length + max_distance)
        )
        .filter("_length >= 0")
        .withColumn("_piece_no", _explode_range(0, max_distance))
        .withColumn("_shift", _explode_range(-F.col("_piece_no"), F.col("_piece_no")))
        .withColumn(
            "_piece", _extract_segment(F.col(text_col), num_segments, F.col("_shift"))
        )
    )
    distance = F.levenshtein(text_col, entry_col, max_distance).alias("distance")
    candidates = probes.join(segment_index, _SEGMENT_JOIN_KEY).select(
        text_col, *catalog_df.columns, distance
    )
    return candidates.filter("distance >= 0").distinct()
