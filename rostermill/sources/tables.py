"""Read declared tables from a data directory.

Each table is stored as ``<name>.parquet``, either a file or a directory. The data directory may
also be the root of a ``Store``, in which case committed writes take precedence over those files.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rostermill.core import filesystem
from rostermill.core.parallel import map_concurrently
from rostermill.core.spec import TableSpec
from rostermill.operators.columns import conform_to_schema
from rostermill.sources.store import Store, table_path


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table with its declared schema, or raise an error listing all missing columns.

    Extra columns are dropped, and columns with a declared default are optional.
    """
    table = Store(spark, data_dir).table(spec)
    if not table.exists():
        raise FileNotFoundError(f"There is no table {spec.name} in {data_dir}")
    return table.read()


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read several tables with ``read_table``, listing their files concurrently."""
    return map_concurrently(spark, partial(read_table, spark, data_dir), specs)


def read_raw_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table's committed data if any, otherwise its source files with their own schema."""
    table = Store(spark, data_dir).table(spec)
    return (
        table.read()
        if table.is_written()
        else spark.read.parquet(table_path(data_dir, spec))
    )


def read_feed(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Like ``read_table``, but leave loosely typed columns uncast so loads can report raw values."""
    raw_df = read_raw_table(spark, data_dir, spec)
    raw_types = {
        name: data_type
        for name, data_type in raw_df.dtypes
        if name in spec.loosely_typed
    }
    return conform_to_schema(
        raw_df, replace(spec, columns={**spec.columns, **raw_types}, loosely_typed=())
    )


def read_feeds(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read several feeds with ``read_feed``, listing their files concurrently."""
    return map_concurrently(spark, partial(read_feed, spark, data_dir), specs)


def compute_input_id(spark: SparkSession, data_dir: str, *specs: TableSpec) -> str:
    """Fingerprint the tables' source files to distinguish a rerun from new input.

    Call this before reading the tables, so a file that arrives in between still changes the next id.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    paths = (table_path(data_dir, spec) for spec in specs)
    files_df = reader.load([path for path in paths if filesystem.exists(spark, path)])
    [digest] = files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return filesystem.short_digest(str(digest))
