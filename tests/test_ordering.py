"""Test SlicedWindow and the operators built on it against plain Python references."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from rostermill.core.literals import create_literal_df
from rostermill.operators.history import build_version_history
from rostermill.operators.merging import assign_ids
from rostermill.operators.ordering import SlicedWindow, number_rows, top_rows
from rostermill.operators.summaries import DenseMatrix
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_skewed_rows():
    """Generate rows where about half share one hot key, so that it spans several slices."""
    rng = random.Random(5)
    keys = [rng.choice(["hot", rng.choice([None, "a", "b", "z"])]) for _ in range(400)]
    return [(key, seq, rng.choice([None, 1, 1, 1, 2])) for seq, key in enumerate(keys)]


def group_by_key(rows):
    return {key: [row for row in rows if row[0] == key] for key, *_ in rows}


def test_rows_are_numbered_in_code_point_order(spark):
    words = {
        f"{letter}{number}" for letter in "aZé😀\uffee" for number in range(60)
    } | {""}
    numbered_df = number_rows(
        create_literal_df(spark, zip(words), "word string").repartition(5), ["word"]
    )
    assert_same_rows(numbered_df, zip(sorted(words), range(1, 1000)))


def test_top_rows_returns_all_rows_when_limit_exceeds_row_count(spark):
    top_df = top_rows(spark.range(3), [-F.col("id")], 5, "place")
    assert top_df.collect() == [(1, 2), (2, 1), (3, 0)]


def test_sliced_window_functions_work_across_slice_boundaries(spark):
    rows = make_skewed_rows()
    window = SlicedWindow(["seq"], ["key"])
    df = window.slice(
        create_literal_df(spark, rows, "key string, seq long, value long")
    )
    assert df.filter("key = 'hot'").select("_slice").distinct().count() > 2

    df = window.running_total(df, F.col("seq"), "total")
    df = window.previous(df, F.col("value"), "before")
    df = window.following(df, F.col("value"), "after")

    expected = []
    for group in group_by_key(rows).values():
        keys, seqs, values = zip(*group)
        expected += zip(
            keys, seqs, values, accumulate(seqs), [None, *values], [*values[1:], None]
        )
    assert_same_rows(window.finish(df), expected)


@pytest.mark.parametrize(
    "steady", [False, True], ids=["changing", "steady over whole slices"]
)
def test_new_version_starts_when_tracked_value_changes(spark, steady):
    rows = [
        (key, seq, int(seq > 390) if steady else value)
        for key, seq, value in make_skewed_rows()
    ]
    rows.insert(0, ("hot", None, 0))
    df = create_literal_df(spark, rows + rows[:50], "key string, seq long, value long")

    expected = []
    for key, group in group_by_key(rows).items():
        start_rows = [next(run) for _, run in groupby(group, key=lambda row: row[2])]
        end_seqs = [seq for _, seq, _ in start_rows[1:]] + [None]
        for version, ((_, seq, value), end_seq) in enumerate(
            zip(start_rows, end_seqs), 1
        ):
            expected.append((key, version, value, seq, end_seq, end_seq is None))
    assert_same_rows(build_version_history(df, ["key"], "seq", ["value"]), expected)


def test_new_ids_are_consecutive_in_first_seen_order(spark):
    existing_df = create_literal_df(
        spark, [("kept", 2), ("n7", 40)], "name string, id long"
    )
    incoming_df = create_literal_df(
        spark, [(f"n{i}", -i) for i in range(100)], "name string, seq long"
    )
    new_indices = [i for i in reversed(range(100)) if i != 7]
    expected = [(f"n{i}", -i, new_id, True) for new_id, i in enumerate(new_indices, 41)]
    result_df = assign_ids(incoming_df, existing_df, ["name"], "id", "seq")
    assert_same_rows(result_df, [*expected, ("n7", -7, 40, False)])


def test_wide_matrix_maps_labels_to_valid_column_names(spark):
    labels = ["", "ROW", "a.b", "c`d", "e", "f"]
    cells = [("x", label, value) for value, label in enumerate(labels, 1)] + [
        (None, "e", 9)
    ]
    df = create_literal_df(spark, cells, "row string, label string, value double")
    wide_df = DenseMatrix(df, "row", "label", "value", "none").wide()

    assert wide_df.columns == ["row", "#1", "ROW#2", *labels[2:]]
    assert wide_df.collect() == [("none", 0, 0, 0, 0, 0, 0), ("x", 1, 2, 3, 4, 5, 6)]
