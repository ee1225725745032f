"""Tests for the JDBC source and sink, using an embedded database."""

import pytest
from py4j.protocol import Py4JJavaError

from rostermill.core.literals import create_literal_df
from rostermill.core.spec import TableSpec
from rostermill.sources.jdbc import Database, open_database
from tests.support import assert_same_rows

ITEMS = TableSpec(
    "items", {"id": "bigint", "size": "int", "label": "string"}, key=("id",)
)
ROWS = [(id_, id_ % 7 or None, [None, "", " x "][id_ % 3]) for id_ in range(-20, 80)]


@pytest.fixture
def database(spark):
    with open_database(spark) as db:
        yield db


def test_configured_jdbc_driver_is_loaded_before_connecting(spark, database):
    settings = {"url": database._url, **database._options}
    with pytest.raises(Py4JJavaError, match="ClassNotFoundException"):
        Database(spark, settings | {"driver": "org.example.Absent"}).create_table(ITEMS)
    derby_driver = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    Database(spark, settings | {"driver": derby_driver}).create_table(ITEMS)
    assert database.read_table("items").isEmpty()


@pytest.mark.parametrize("cuts", [[], [3], [3, 3, 5], [-100, 2, 4, 100]])
def test_partitioned_read_returns_each_row_exactly_once(spark, database, cuts):
    database.append(create_literal_df(spark, ROWS, ITEMS.ddl), ITEMS)
    result_df = database.read_query("SELECT * FROM items", "size", cuts)
    assert result_df.rdd.getNumPartitions() == len(set(cuts)) + 1
    assert_same_rows(result_df, ROWS)


def test_append_retry_after_partial_commit_writes_each_row_once(
    spark, database, monkeypatch
):
    append_missing = Database._append_missing
    failures = []

    def commit_half_then_fail(self, df, spec):
        if failures:
            return append_missing(self, df, spec)
        append_missing(self, df.filter("id < 30"), spec)
        # Write the committed rows again to simulate Spark retrying a lost task.
        with pytest.raises(Py4JJavaError, match="duplicate key") as exc_info:
            df.filter("id < 30").write.jdbc(
                self._url, spec.name, "append", self._options
            )
        failures.append(exc_info.value)
        raise exc_info.value

    monkeypatch.setattr(Database, "_append_missing", commit_half_then_fail)
    database.append(create_literal_df(spark, ROWS, ITEMS.ddl), ITEMS)
    assert failures
    assert_same_rows(database.read_table("items"), ROWS)
