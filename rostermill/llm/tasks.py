"""Helpers for running Python code in Spark tasks on Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import batched, chain, groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

_ROWS_PER_BATCH = 1024
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 2**20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to about 1 MiB for jobs that run inside this context.

    A Python worker needs many times a text batch's size in memory, and retains much of it across
    later jobs. Rows above the limit are not split. An existing session setting takes precedence.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_BYTES_SETTING, _SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES_SETTING)


def map_texts(
    text: Column | str, func: Callable[[Iterator[str]], Iterable[Any]], return_type: str
) -> Column:
    """Map each text to one value of ``return_type`` using an Arrow UDF.

    ``func`` takes a batch of texts and returns their values in order. Null texts are passed as
    empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(list(func(text.as_py() or "" for text in texts)), arrow_type)

    # Mark the UDF nondeterministic so Spark does not evaluate it for both a filter and the output.
    return F.arrow_udf(apply, return_type).asNondeterministic()(F.make_valid_utf8(text))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    output_schema: str,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply ``func`` to each group's key and non-key values, producing rows of ``output_schema``.

    Unlike ``applyInArrow``, this streams each group with negligible per-group overhead. Arrays
    are passed as NumPy arrays. Columns must not contain nulls, and callers must bound group sizes.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(output_schema))
    key_count = len(keys)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                columns = batch.slice(start, _ROWS_PER_BATCH).columns
                yield from zip(
                    *(c.to_numpy(zero_copy_only=False).tolist() for c in columns)
                )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(iter_rows(batches), lambda row: row[:key_count])
        results = (func(key, (row[key_count:] for row in rows)) for key, rows in groups)
        for chunk in batched(chain.from_iterable(results), _ROWS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    keys_first = df.select(*keys, *(name for name in df.columns if name not in keys))
    grouped = keys_first.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return grouped.mapInArrow(apply, output_schema)
