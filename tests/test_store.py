"""Test the output store, exports and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rostermill.core.literals import create_literal_df
from rostermill.core.scratch import materialize, new_scratch_path
from rostermill.core.spec import TableSpec
from rostermill.sources import store as store_module
from rostermill.sources.store import Store
from tests.support import collect_sorted_rows, write_file

ITEMS = TableSpec("items", {"id": "bigint", "label": "string"}, key=("id",))


@pytest.fixture
def items(spark):
    return lambda *rows: create_literal_df(spark, rows, ITEMS.ddl)


@pytest.fixture
def table(spark, tmp_path):
    return Store(spark, tmp_path).table(ITEMS)


def test_replace_append_and_upsert_apply_in_order(table, items):
    table.replace(items((9, "dropped")))
    table.replace(items((1, "a"), (2, "b")))
    table.append(items((3, "c")))
    table.upsert(items((2, "first"), (4, "d")), "middle")
    table.upsert(items((2, None)))
    assert collect_sorted_rows(table.read()) == [
        (1, "a"),
        (2, None),
        (3, "c"),
        (4, "d"),
    ]
    assert collect_sorted_rows(table.read(before="middle")) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]
    assert table.all_versions().count() == 6


def test_committed_step_is_skipped_on_retry(table, items):
    table.append(items((1, "a")), "load")
    retry_df = table.append(lambda: pytest.fail("the step ran twice"), "load")
    assert (
        collect_sorted_rows(retry_df) == collect_sorted_rows(table.read()) == [(1, "a")]
    )


def test_failed_write_leaves_the_table_intact(spark, table, items):
    table.replace(items((1, "a")))
    failing_expr = F.when(F.col("id") == 99, F.raise_error("disk on fire")).otherwise(
        "x"
    )
    with pytest.raises(PySparkException, match="disk on fire"):
        table.replace(spark.range(100).withColumn("label", failing_expr), "risky")
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    table.replace(items((2, "b")), "risky")
    assert collect_sorted_rows(table.read()) == [(2, "b")]


def test_read_ignores_uncommitted_directory(table, items):
    table.replace(items((1, "a")))
    write_file(
        Path(table.path, "0000000002.full.killed.x", "part-0.parquet"),
        ITEMS,
        [(2, "b")],
    )
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_create_preserves_existing_table(table, items):
    table.create()
    assert table.exists() and table.read().dtypes == list(ITEMS.columns.items())
    table.append(items((1, "a")))
    table.create()
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_base_table_is_copy_on_write(spark, tmp_path, items):
    write_file(tmp_path / "base" / "items.parquet", ITEMS, [(1, "a")])
    table = Store(spark, tmp_path / "out", tmp_path / "base").table(ITEMS)
    table.create()
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    assert not (tmp_path / "out").exists()
    table.append(items((2, "b")))
    assert collect_sorted_rows(Store(spark, tmp_path / "out").table(ITEMS).read()) == [
        (1, "a"),
        (2, "b"),
    ]


def test_repeated_upserts_trigger_compaction(table, items, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_LIVE_PARTS", 3)
    for i in range(7):
        table.upsert(items((0, str(i)), (i + 1, "new")), f"step{i}")
    assert collect_sorted_rows(table.read()) == [
        (0, "6"),
        *((i, "new") for i in range(1, 8)),
    ]
    assert collect_sorted_rows(table.read(before="step5"))[0] == (0, "4")
    active_dirs = {
        str(Path(file.removeprefix("file://")).parent)
        for file in table.read().inputFiles()
    }
    assert len(active_dirs) <= 3 and active_dirs.isdisjoint(table.superseded_folders())
    assert table.state() == "step6" and table.state(before="step5") == "step4"


def make_fake_session(master, conf):
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "scratch").startswith(
        "hdfs:///shared/rostermill/app/scratch-"
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session("yarn", {}), "scratch")


def test_materialized_rows_are_stable_across_actions(spark):
    materialized_df = materialize(
        spark.range(20).withColumn("at", F.current_timestamp())
    )
    assert collect_sorted_rows(materialized_df) == collect_sorted_rows(materialized_df)
