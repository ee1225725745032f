"""Helpers for exports that are globally sorted when read in file name order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.operators.ordering import number_across_parts

# Spark zero-pads part numbers to five digits; beyond that, file names sort out of order.
MAX_FILES = 100_000


def range_partition_by_key(
    df: DataFrame, key: Sequence[str], num_files: int | None = None
) -> DataFrame:
    """Range-partition and sort by ``key`` so consecutive files hold consecutive key ranges."""
    num_files = min(num_files or _get_shuffle_partitions(df.sparkSession), MAX_FILES)
    return df.repartitionByRange(num_files, *key).sortWithinPartitions(*key)


def with_row_number(df: DataFrame, output_column: str = "row_no") -> DataFrame:
    """Add a 1-based row number to a Parquet scan in file order, without a shuffle."""
    position_columns = {
        "_file": F.col("_metadata.file_name"),
        "_index": F.col("_metadata.row_index"),
    }
    return number_across_parts(
        df.withColumns(position_columns), "_file", "_index", output_column
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
