"""Partition the pairwise comparisons within a bucket of any size into tiles of bounded size.

One side of a bucket is hashed into ``tile_rows`` blocks and the other into ``tile_columns``
blocks. Each block is replicated along its grid row or column, so every pair occurs in exactly one
tile and a skewed bucket is spread across many tasks. Most buckets fit in a single tile.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_KEY = ("bucket", "tile_row", "tile_column")


def block_count(n_records: Column, block_size: int) -> Column:
    """Return the number of blocks needed to hold ``n_records``."""
    return F.ceil(n_records / block_size).cast("int")


def replicate_along_rows(df: DataFrame, key: str) -> DataFrame:
    """Replicate each record to every tile of the grid row that its ``key`` hashes to."""
    return _replicate_to_tiles(df, key, own="tile_row", across="tile_column")


def replicate_along_columns(df: DataFrame, key: str) -> DataFrame:
    """Replicate each record to every tile of the grid column that its ``key`` hashes to."""
    return _replicate_to_tiles(df, key, own="tile_column", across="tile_row")


def union_tile_sides(
    row_side: DataFrame, column_side: DataFrame, key: str
) -> DataFrame:
    """Replicate both sides to their tiles and union them, flagging the row side with ``in_row``."""
    rows = replicate_along_rows(row_side, key).withColumn("in_row", F.lit(True))
    return rows.unionByName(
        replicate_along_columns(column_side, key).withColumn("in_row", F.lit(False))
    )


def _replicate_to_tiles(df: DataFrame, key: str, own: str, across: str) -> DataFrame:
    block_index = F.pmod(F.xxhash64(key), F.col(f"{own}s")).cast("int")
    replica_index = F.explode(F.sequence(F.lit(0), F.col(f"{across}s") - 1))
    replicated = df.withColumn(own, block_index).withColumn(across, replica_index)
    return replicated.drop("tile_rows", "tile_columns")
