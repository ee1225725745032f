"""A job's output store: versioned Parquet tables with atomic, idempotent writes.

Each write goes to a new numbered directory, ``<root>/<table>/<number>.<kind>.<step>.<attempt>``,
and is committed only when Spark adds the ``_SUCCESS`` marker. Nothing is renamed, overwritten or
deleted, so this is also safe on object stores. Each write has a *step* id; a step that has already
committed to a table is skipped, which lets jobs resume. A table supports one writer at a time.
"""

import logging
import re
import uuid
from collections.abc import Callable
from functools import cache, cached_property
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.core import filesystem
from rostermill.core.literals import create_empty_df
from rostermill.core.scratch import new_scratch_path
from rostermill.core.spec import TableSpec
from rostermill.operators.columns import add_missing_columns, conform_to_schema
from rostermill.operators.merging import last_per_key, apply_changes

log = logging.getLogger(__name__)

# A DataFrame to write, or a factory that is called only if the step has not yet committed.
DataFrameSource = DataFrame | Callable[[], DataFrame]

# A table is compacted once readers would have to combine more directories than this.
MAX_LIVE_PARTS = 256

_INITIAL_STEP = "initial"
_REWRITE_PREFIX = "rewrite-"
_STEP_PATTERN = r"[\w-]+"
_PART_NAME_PATTERN = re.compile(rf"(\d+)\.(full|append|upsert)\.({_STEP_PATTERN})\.\w+")


def table_path(data_dir: str, spec: TableSpec) -> str:
    """Return the path of a table's source data, either a Parquet file or a directory."""
    return filesystem.join(data_dir, f"{spec.name}.parquet")


class _Part(NamedTuple):
    number: int
    kind: str
    step: str
    path: str


class Table:
    """A versioned table in a store. Without a ``spec``, no schema is enforced."""

    def __init__(self, store: "Store", name: str, spec: TableSpec | None = None):
        self.spark = store.spark
        self.spec = spec
        self.path = filesystem.join(store.root, name)
        self._store = store

    def is_written(self) -> bool:
        """Return whether the table has a committed write in this store."""
        return bool(self._parts())

    def exists(self) -> bool:
        """Return whether the table exists as committed writes, source files or a base store table."""
        return self.is_written() or self._origin is not None

    def create(self, rows: DataFrameSource | None = None) -> None:
        """Create the table if it does not exist, either from ``rows`` or empty."""
        if not self.exists():
            self.replace(self._initial_rows if rows is None else rows, _INITIAL_STEP)

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the step ``before``."""
        parts = self._live_parts(before)
        upsert_parts = [part for part in parts if part.kind == "upsert"]
        base_df = self._scan([part for part in parts if part.kind != "upsert"])
        if not upsert_parts:
            return base_df
        if self.spec is None:
            raise ValueError(
                f"{self.path} holds upserts, so open it with Store.table and its key"
            )
        changes_df = self._scan(upsert_parts)
        if len(upsert_parts) > 1:
            relative_path = F.substring_index(F.col("_metadata.file_path"), "/", -2)
            versioned_df = changes_df.withColumn(
                "_part", F.substring_index(relative_path, ".", 1).cast("long")
            )
            changes_df = last_per_key(versioned_df, self.spec.key, "_part")
        return apply_changes(base_df, changes_df, self.spec.key)

    def all_versions(self, before: str | None = None) -> DataFrame:
        """Return the rows of ``read`` plus some superseded by upserts, avoiding a join."""
        return self._scan(self._live_parts(before))

    def state(self, before: str | None = None) -> str:
        """Return the last step that changed the data, as a version id for ``read(before)``."""
        parts = takewhile(lambda part: part.step != before, self._parts())
        steps = [
            part.step for part in parts if not part.step.startswith(_REWRITE_PREFIX)
        ]
        return steps[-1] if steps else _INITIAL_STEP

    def state_apart_from(self, prefix: str) -> str:
        """Return ``state``, ignoring steps whose ids start with ``prefix``."""
        steps = [
            p.step
            for p in self._parts()
            if not p.step.startswith((_REWRITE_PREFIX, prefix))
        ]
        return steps[-1] if steps else _INITIAL_STEP

    def folder_of(self, step: str) -> str:
        """Return the directory of plain Parquet files written by a committed step."""
        for part in self._parts():
            if part.step == step:
                return part.path
        raise FileNotFoundError(f"Step {step} has written nothing to {self.path}")

    def replace(
        self, rows: DataFrameSource, step: str | None = None, **options: object
    ) -> DataFrame:
        """Replace the table's contents using the writer ``options`` and return the written rows."""
        return self._write("full", rows, step, **options)

    def append(self, rows: DataFrameSource, step: str | None = None) -> DataFrame:
        """Append ``rows``, whose keys must be new, and return the written rows."""
        self.consolidate()
        return self._write("append", rows, step)

    def upsert(self, rows: DataFrameSource, step: str | None = None) -> DataFrame:
        """Upsert ``rows`` by key (merge-on-read) and return the written rows."""
        self.consolidate()
        return self._write("upsert", rows, step)

    def consolidate(self) -> None:
        """Compact the table into one part if it has too many or the store has no copy yet."""
        live_parts = self._live_parts(None)
        if len(live_parts) >= MAX_LIVE_PARTS or (not live_parts and self._origin):
            self.replace(self.read, f"{_REWRITE_PREFIX}{uuid.uuid4().hex[:12]}")

    def superseded_folders(self) -> list[str]:
        """List directories the current snapshot no longer needs, for use by a retention policy."""
        live_parts = self._live_parts(None)
        return [part.path for part in self._parts() if part not in live_parts]

    @cached_property
    def _origin(self) -> Callable[[], DataFrame] | None:
        """A reader for the data that predates this store's first write to the table, if any."""
        if self.spec is None:
            return None
        source_path = table_path(self._store.root, self.spec)
        base = self._store.base
        if filesystem.exists(self.spark, source_path):
            return lambda: self._store.read_delivered(source_path)
        return (
            base.table(self.spec).read
            if base and base.table(self.spec).exists()
            else None
        )

    @cached_property
    def _initial_rows(self) -> DataFrame:
        if self._origin:
            return conform_to_schema(
                add_missing_columns(self._origin(), self.spec.defaults), self.spec
            )
        if self.spec is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return create_empty_df(self.spark, self.spec.ddl)

    def _parts(self) -> list[_Part]:
        parts = []
        for name in filesystem.list_committed_dirs(self.spark, self.path):
            if match := _PART_NAME_PATTERN.fullmatch(name):
                number, kind, step = match.groups()
                parts.append(
                    _Part(int(number), kind, step, filesystem.join(self.path, name))
                )
        return parts

    def _live_parts(self, before: str | None) -> list[_Part]:
        parts = list(takewhile(lambda part: part.step != before, self._parts()))
        last_full_index = max(
            (i for i, part in enumerate(parts) if part.kind == "full"), default=0
        )
        return parts[last_full_index:]

    def _scan(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return self._initial_rows
        reader = self.spark.read.schema(self.spec.ddl) if self.spec else self.spark.read
        return reader.parquet(*(part.path for part in parts))

    def _write(
        self, kind: str, rows: DataFrameSource, step: str | None, **options: object
    ) -> DataFrame:
        attempt_id = uuid.uuid4().hex[:12]
        step = step or attempt_id
        if not re.fullmatch(_STEP_PATTERN, step):
            raise ValueError(
                f"A step name may hold only letters, digits, _ and -: {step!r}"
            )
        parts = self._parts()
        if committed_parts := [part for part in parts if part.step == step]:
            log.info("Already written: %s", committed_parts[0].path)
            return self._scan(committed_parts)
        df = rows if isinstance(rows, DataFrame) else rows()
        df = conform_to_schema(df, self.spec) if self.spec else df
        number = parts[-1].number + 1 if parts else 1
        path = filesystem.join(self.path, f"{number:010d}.{kind}.{step}.{attempt_id}")
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.options(**options).parquet(path)
        log.info("Wrote %s", path)
        return self.spark.read.schema(df.schema).parquet(path)


class Store:
    """A directory of versioned tables and reports.

    Args:
        root: output directory; defaults to a new one under the shared checkpoint directory. A
            table with no writes yet is initialized from ``<root>/<table>.parquet`` if it exists.
        base_dir: fallback directory to initialize tables from. Its tables are read-only and are
            copied into this store on first write.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, base_dir: str | None = None
    ):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark, "store"))
        has_separate_base = base_dir and not filesystem.is_same_path(
            spark, base_dir, self.root
        )
        self.base = Store(spark, base_dir) if has_separate_base else None
        self.read_delivered = cache(lambda path: spark.read.parquet(path))
        self._tables: dict[tuple[str, str], Table] = {}

    def names(self) -> list[str]:
        """List the tables and reports that have committed writes."""
        return filesystem.list_committed_dirs(self.spark, self.root, depth=2)

    def table(self, spec: TableSpec) -> Table:
        """Return a table that enforces the declared schema on read and write."""
        return self._tables.setdefault(
            (spec.name, spec.ddl), Table(self, spec.name, spec)
        )

    def report(self, name: str) -> Table:
        """Return a table with no declared schema."""
        return Table(self, name)

    def publish(
        self, name: str, rows: DataFrameSource, step: str | None = None
    ) -> DataFrame:
        """Write a new version of a report and return the written rows."""
        return self.report(name).replace(rows, step)
