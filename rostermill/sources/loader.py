"""Load validated feeds into the tables of a store.

A feed is a table of incoming rows with a sequence number, ``row_seq``, and a load request id,
``batch_id``. Each batch loads atomically. A load writes the following, in order:

* ``<table>_rejects``: the invalid rows as received, with their rejection reasons;
* ``<table>_refused_batches``: the batches that contain those rows;
* the target table;
* ``<table>_row_counts``: its row counts before and after the load.

Writes are idempotent per run id, so an interrupted run resumes at the first missing write.

Written rows also carry lineage columns, which are hidden when reading with the declared schema:
``inserted_row_seq`` for inserts, ``source_row_seq`` and ``action`` for upserts. Streaming jobs
compare the same ``source_row_seq``, so a late-arriving row cannot overwrite a loaded one.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.core.filesystem import short_digest
from rostermill.core.scratch import materialize
from rostermill.core.spec import TableSpec
from rostermill.operators.columns import labelled_union, union_all
from rostermill.operators.joins import flag_key_exists
from rostermill.operators.merging import apply_changes, get_new_rows, get_upsert_rows
from rostermill.sources.store import DataFrameSource, Store, Table
from rostermill.sources.tables import compute_input_id

SOURCE_SEQ = "source_row_seq"
_INSERTED_SEQ = "inserted_row_seq"


def to_single_batch_feed(
    df: DataFrame, order_column: str, batch_id: int = 1
) -> DataFrame:
    """Convert ``df`` to a feed; the unique integer ``order_column`` resolves key conflicts.

    The feed is materialized so that validation and loading see the same rows.
    """
    metadata = {
        "row_seq": F.col(order_column).cast("long"),
        "batch_id": F.lit(batch_id).cast("long"),
    }
    return materialize(df.withColumns(metadata))


def count_batch_rows(feed_df: DataFrame) -> DataFrame:
    """Return ``batch_rows`` per ``batch_id``, counting duplicate deliveries once."""
    return feed_df.groupBy("batch_id").agg(
        F.count_distinct("row_seq").alias("batch_rows")
    )


def summarize_rejected_batches(rejects_df: DataFrame) -> DataFrame:
    """Return the error count and distinct rejection reasons (a small set) per rejected batch."""
    reasons = F.array_join(F.array_sort(F.collect_set("reason")), ", ")
    return rejects_df.groupBy("batch_id").agg(
        F.count("*").alias("faults"), reasons.alias("reasons")
    )


class Loader:
    """Loads tables for a single run. Reuse a ``run_id`` to resume, or omit it for a new run."""

    def __init__(self, store: Store, run_id: str | None = None):
        self.store = store
        self.run_id = run_id or uuid.uuid4().hex
        self._written: dict[str, DataFrame] = {}

    def before(self, spec: TableSpec) -> DataFrame:
        """Read the table snapshot from before this run, even if the run has since modified it."""
        return self.store.table(spec).read(before=self.run_id)

    def output(self, spec: TableSpec, report_type: str) -> DataFrame:
        """Return the ``<table>_<report_type>`` report written by this run."""
        name = f"{spec.name}_{report_type}"
        if name not in self._written:
            path = self.store.report(name).folder_of(self._step(spec))
            self._written[name] = self.store.spark.read.parquet(path)
        return self._written[name]

    def changes(self, spec: TableSpec) -> DataFrame:
        """Return the rows inserted or updated by this run, with an ``action`` column."""
        table = self._traced(spec)
        written_df = self.store.spark.read.schema(table.spec.ddl).parquet(
            table.folder_of(self.run_id)
        )
        if spec.unique:
            return written_df.filter("action <> 'kept'").drop(SOURCE_SEQ)
        return written_df.drop(_INSERTED_SEQ).withColumn("action", F.lit("inserted"))

    def accept(
        self, spec: TableSpec, df: DataFrame, rejects_df: DataFrame
    ) -> DataFrame:
        """Publish the rejected rows and batches, and return the rows of the accepted batches."""
        published_df = self.publish(spec, "rejects", rejects_df)
        rejected_batches_df = self.publish(
            spec, "refused_batches", summarize_rejected_batches(published_df)
        )
        return df.join(rejected_batches_df.select("batch_id"), "batch_id", "left_anti")

    def insert(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Append the row with the lowest ``row_seq`` for each new key; existing rows are unchanged.

        Returns the loaded table with ``source_row_seq``, which is null for pre-existing rows.
        """
        existing_df = self.before(spec)
        incoming_df = df.select(*spec.columns, F.col("row_seq").alias(_INSERTED_SEQ))
        self.store.table(spec).consolidate()
        inserted_df = self._traced(spec).append(
            lambda: get_new_rows(existing_df, incoming_df, spec.key, _INSERTED_SEQ),
            self.run_id,
        )
        self._record_row_counts(spec, existing_df)
        return union_all(
            [existing_df, inserted_df.withColumnRenamed(_INSERTED_SEQ, SOURCE_SEQ)]
        )

    def upsert(
        self,
        spec: TableSpec,
        df: DataFrame,
        id_lower_bound: Column | None = None,
        from_feed: bool = True,
    ) -> DataFrame:
        """Upsert the row with the highest ``row_seq`` per natural key, assigning ids to new keys.

        Returns the written table with ``action``: inserted, updated or kept.

        Args:
            from_feed: whether ``row_seq`` comes from the table's own feed. If not, it cannot be
                used to detect late-arriving feed rows and is not stored.
        """
        table, [id_column] = self._traced(spec), spec.key
        existing_df = table.read(before=self.run_id).withColumn("action", F.lit("kept"))

        def merge_changes() -> DataFrame:
            incoming_df = df.select(*spec.sent_columns, "row_seq")
            latest_df = get_upsert_rows(
                existing_df,
                incoming_df,
                spec.unique,
                id_column,
                "row_seq",
                id_lower_bound,
            )
            lineage_columns = {
                SOURCE_SEQ: F.col("row_seq") if from_feed else F.lit(None),
                "action": F.when(F.col("is_new"), "inserted").otherwise("updated"),
            }
            return apply_changes(
                existing_df, latest_df.withColumns(lineage_columns), spec.unique
            )

        written_df = table.replace(merge_changes, self.run_id)
        self._record_row_counts(spec, existing_df)
        return written_df.drop(SOURCE_SEQ)

    def publish(
        self, spec: TableSpec, report_type: str, rows: DataFrameSource
    ) -> DataFrame:
        """Write the ``<table>_<report_type>`` report once per run and return the written rows."""
        name = f"{spec.name}_{report_type}"
        self._written[name] = self.store.publish(name, rows, self._step(spec))
        return self._written[name]

    def audit(self, spec: TableSpec, feed_df: DataFrame) -> DataFrame:
        """Return a single row of audit metrics for this run's load of a table."""
        batches_df = flag_key_exists(
            count_batch_rows(feed_df),
            self.output(spec, "refused_batches"),
            "batch_id",
            "refused",
        )
        metric_dfs = [
            self.output(spec, "row_counts"),
            batches_df.selectExpr(
                "batch_rows",
                "int(refused) AS batches_refused",
                "if(refused, batch_rows, 0) AS rows_refused",
            ),
            self.changes(spec).selectExpr(
                "int(action = 'inserted') AS rows_inserted",
                "int(action = 'updated') AS rows_updated",
            ),
        ]
        metric_names = [
            "rows_before",
            "batch_rows",
            "batches_refused",
            "rows_refused",
            "rows_inserted",
            "rows_updated",
            "rows_after",
        ]
        totals = (
            F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_names
        )
        return union_all(metric_dfs).select(
            F.lit(spec.name).alias("table_name"), *totals
        )

    def _step(self, spec: TableSpec) -> str:
        """Tie the step id to the table version so another run's write invalidates stale reports."""
        version = self.store.table(spec).state(before=self.run_id)
        return f"{self.run_id}-on-{short_digest(version)}"

    def _traced(self, spec: TableSpec) -> Table:
        if spec.unique:
            return self.store.table(
                spec.with_columns(**{SOURCE_SEQ: "bigint"}, action="string")
            )
        return self.store.table(spec.with_columns(**{_INSERTED_SEQ: "bigint"}))

    def _record_row_counts(self, spec: TableSpec, before_df: DataFrame) -> None:
        snapshots = {
            "rows_before": before_df,
            "rows_after": self.store.table(spec).read(),
        }
        counts = (F.count_if(F.col("state") == name).alias(name) for name in snapshots)
        self.publish(
            spec, "row_counts", labelled_union(snapshots, "state").agg(*counts)
        )


def open_loader(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    job_name: str,
    *inputs: TableSpec,
) -> Loader:
    """Create a loader that resumes the job's last run if its dependencies are unchanged.

    ``inputs`` are the feeds and the tables that the job validates against or writes. New files for
    any of them, or a write to one by another run, start a new run on the current tables.
    Without ``output_dir`` a new store is created, so there is no previous run to resume.
    """
    store = Store(spark, output_dir, data_dir)
    if not output_dir:
        return Loader(store)
    run_prefix = f"{job_name}-{compute_input_id(spark, data_dir, *inputs)}"
    tables = (
        source.table(spec)
        for source in (store, store.base)
        if source
        for spec in inputs
    )
    return Loader(
        store,
        f"{run_prefix}-{short_digest(*(t.state_apart_from(run_prefix) for t in tables))}",
    )
