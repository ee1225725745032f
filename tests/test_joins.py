"""Tests for join helpers. A table is large if its size estimate exceeds the broadcast threshold."""

import pytest

from rostermill.operators.joins import is_large, prefilter_by_keys


@pytest.mark.parametrize(
    ("rows", "threshold", "expected"),
    [
        (100, "800", False),
        (101, "800b", True),
        (1000, "8k", False),
        (1100, "8KB", True),
        (10**6, "10m", False),
        (10**12, "1g", True),
        (2**62, "1t", True),
        (1, "-1", True),
    ],
)
def test_is_large_handles_broadcast_threshold_units(
    spark, configure, rows, threshold, expected
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    assert is_large(spark.range(rows)) is expected


@pytest.mark.parametrize(("sent", "kept"), [(10, 5), (100, 5), (101, 100)])
def test_prefilter_is_skipped_when_key_hashes_exceed_table_size(
    spark, many_partitions, sent, kept
):
    keys_df = spark.range(sent).selectExpr("id % 5 AS id")
    assert prefilter_by_keys(spark.range(100), keys_df).count() == kept
