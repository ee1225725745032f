"""Read feeds as streams and apply each increment (micro-batch) to a store exactly once.

Rows can arrive arbitrarily late and must still be processed, so no watermark can evict state.
State is therefore kept in the store's Parquet tables rather than on executors: it can grow
unbounded, survives executor loss, and is read with regular adaptive joins.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rostermill.core import filesystem
from rostermill.core.scratch import short_lived_scratch
from rostermill.core.spec import TableSpec
from rostermill.operators.columns import union_all
from rostermill.operators.joins import is_large, prefilter_by_keys
from rostermill.sources.store import Store, Table
from rostermill.sources.tables import compute_input_id, read_table

# Default micro-batch size limits, which also bound the work reprocessed after a failure.
MAX_INCREMENT_BYTES = 16 * 2**30
MAX_INCREMENT_ROWS = 500_000_000
MIN_INCREMENTS = 3

_CHUNK_ROWS = 1_000_000


@dataclass(frozen=True)
class FeedStream:
    """A streaming DataFrame and its source directories, which identify its checkpoint."""

    rows: DataFrame
    folders: tuple[str, ...]


@dataclass(frozen=True)
class Increment:
    """The rows of one micro-batch and the step id used for all of its writes.

    Spark retries an incomplete micro-batch with the same rows and step id. A handler gets
    exactly-once semantics by reading snapshots from before the step and writing with its id.
    """

    rows: DataFrame
    step: str

    @contextmanager
    def cached(self, *columns: str) -> Iterator["Increment"]:
        """Yield this increment projected to ``columns``, persisted to executor disk until exit.

        Spark does not push filters or projections into a micro-batch, so each use of ``rows`` fully
        decodes its files. The first action populates the cache; let it finish before others start.
        """
        cached_df = self.rows.select(*columns).persist(StorageLevel.DISK_ONLY)
        try:
            yield Increment(cached_df, self.step)
        finally:
            cached_df.unpersist()

    def narrow(self, existing_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Apply ``prefilter_by_keys`` with keys from this micro-batch, reusing its row count."""
        return prefilter_by_keys(existing_df, keys_df, lambda: self._extent.size)

    def append_once(self, table: Table, df: DataFrame) -> DataFrame:
        """Append and return the distinct rows of ``df`` whose ``row_seq`` is not yet in ``table``."""
        seen_df = table.read(before=self.step).select("row_seq")
        if is_large(seen_df):
            # Rows arrive roughly in order, so this filter skips most of the older files.
            in_range = F.col("row_seq").between(self._extent.low, self._extent.high)
            seen_df = self.narrow(seen_df.filter(in_range), self.rows.select("row_seq"))
        return table.append(
            df.distinct().join(seen_df, "row_seq", "left_anti"), self.step
        )

    @cached_property
    def _extent(self) -> Row:
        agg_exprs = "count(*) AS size", "min(row_seq) AS low", "max(row_seq) AS high"
        return self.rows.selectExpr(*agg_exprs).first()


IncrementHandler = Callable[[Increment], None]


def read_feed_stream(
    spark: SparkSession,
    source_dir: str,
    spec: TableSpec,
    increment_bytes: int = MAX_INCREMENT_BYTES,
) -> FeedStream:
    """Stream existing and newly arriving Parquet files from a directory.

    The files must have the declared types. Each micro-batch reads at most ``increment_bytes``,
    unless a single file exceeds that limit.
    """
    return _read_parquet_stream(
        spark, source_dir, spec, maxBytesPerTrigger=increment_bytes
    )


def replay_feed(
    store: Store,
    data_dir: str,
    spec: TableSpec,
    increment_rows: int = MAX_INCREMENT_ROWS,
) -> FeedStream:
    """Replay a feed from a data directory in micro-batches of at most ``increment_rows`` rows.

    Regardless of its file layout and types, the feed is first staged in the store, once per input
    version, as bounded-size files with the declared schema. A feed that would fit into fewer than
    ``MIN_INCREMENTS`` micro-batches is still split into that many.
    """
    spark = store.spark
    input_id = compute_input_id(store.spark, data_dir, spec)
    feed_df = read_table(spark, data_dir, spec)
    row_count = max(feed_df.count(), 1)
    increment_rows = min(increment_rows, math.ceil(row_count / MIN_INCREMENTS))
    rows_per_file = min(increment_rows, _CHUNK_ROWS)
    staging_table = store.report(f"_{spec.name}_pieces")
    num_partitions = math.ceil(row_count / _CHUNK_ROWS)
    staging_table.replace(
        feed_df.coalesce(num_partitions), input_id, maxRecordsPerFile=rows_per_file
    )
    max_files = increment_rows // rows_per_file
    return _read_parquet_stream(
        spark, staging_table.folder_of(input_id), spec, maxFilesPerTrigger=max_files
    )


def _read_parquet_stream(
    spark: SparkSession, source_dir: str, spec: TableSpec, **rate_limits: int
) -> FeedStream:
    reader = spark.readStream.schema(spec.ddl).options(**rate_limits)
    return FeedStream(
        reader.parquet(source_dir, recursiveFileLookup=True), (source_dir,)
    )


def union_feeds(**streams: FeedStream) -> FeedStream:
    """Union streams under one checkpoint, tagging each row's source in the ``feed`` column."""
    tagged_dfs = (
        stream.rows.withColumn("feed", F.lit(name)) for name, stream in streams.items()
    )
    source_dirs = tuple(path for stream in streams.values() for path in stream.folders)
    return FeedStream(union_all(tagged_dfs), source_dirs)


def start(
    store: Store,
    name: str,
    stream: FeedStream,
    handler: IncrementHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that runs ``handler`` per micro-batch, resuming from the store's checkpoint.

    With a trigger ``interval`` such as ``'5 minutes'``, the query runs until stopped. Otherwise
    it terminates after processing all available data.
    """
    spark_context = store.spark.sparkContext

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        # Epoch ids restart at 0 for each new checkpoint; its new query id keeps step ids unique.
        query_id = spark_context.getLocalProperty("sql.streaming.queryId")
        # The query runs in a cloned session, so the caller's settings are unaffected.
        batch_df.sparkSession.conf.set(
            "spark.sql.adaptive.forceOptimizeSkewedJoin", True
        )
        # Cached blocks are already compressed; per-column encoding would cost as much as it saves.
        batch_df.sparkSession.conf.set(
            "spark.sql.inMemoryColumnarStorage.compressed", False
        )
        with short_lived_scratch(store.spark):
            handler(Increment(batch_df, f"{query_id}-{epoch_id}"))

    checkpoint_name = f"{name}-{filesystem.short_digest(*stream.folders)}"
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.rows.writeStream.foreachBatch(process_batch)
        .option(
            "checkpointLocation",
            filesystem.join(store.root, "_checkpoints", checkpoint_name),
        )
        .trigger(**trigger)
        .start()
    )


def process_available(
    store: Store, name: str, stream: FeedStream, handler: IncrementHandler
) -> None:
    """Process all available data, blocking until the query terminates."""
    query = start(store, name, stream, handler)
    try:
        query.awaitTermination()
    finally:
        query.stop()
