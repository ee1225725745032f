"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rostermill.core import filesystem

_scoped_temp_dirs: ContextVar[list[str] | None] = ContextVar(
    "short_lived_folders", default=None
)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks share the driver's disk and memory."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="rostermill-")
    sc.setCheckpointDir(temp_dir)
    filesystem.delete_dir_on_exit(spark, temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below ``<spark.checkpoint.dir>/rostermill/<application id>``."""
    app_id = spark.sparkContext.applicationId
    dir_name = f"{prefix}-{uuid.uuid4().hex}"
    return filesystem.join(_get_checkpoint_dir(spark), "rostermill", app_id, dir_name)


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, Parquet
    supports column pruning and gives Spark accurate sizes for choosing a join strategy. The
    output goes to a new, randomly named directory that is deleted when the enclosing
    ``short_lived_scratch`` block exits, or otherwise on application exit. ``options`` are passed
    to the Parquet writer.
    """
    scratch_dir = new_scratch_path(df.sparkSession, "scratch")
    df.write.options(**options).mode("errorifexists").parquet(scratch_dir)
    if (scoped_dirs := _scoped_temp_dirs.get()) is None:
        filesystem.delete_dir_on_exit(df.sparkSession, scratch_dir)
    else:
        scoped_dirs.append(scratch_dir)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that ``materialize`` created inside the block."""
    scoped_dirs: list[str] = []
    token = _scoped_temp_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for scratch_dir in scoped_dirs:
            filesystem.delete_dir(spark, scratch_dir)
