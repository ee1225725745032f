"""Shuffle file cleanup for multi-step operators."""

from collections.abc import Callable
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def frees_shuffles(operator: Callable) -> Callable:
    """Decorate an operator so that Spark deletes each step's shuffle files when the step finishes.

    Intended for operators that materialize their intermediate results. Their shuffle files are
    never read again, but would otherwise fill executor disks until the next garbage collection.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args: Any, **kwargs: Any) -> Any:
        conf = df.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
        conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            return operator(df, *args, **kwargs)
        finally:
            conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)

    return wrapper
