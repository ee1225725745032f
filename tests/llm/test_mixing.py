"""Tests for source mixing: exact targets, even upsampling and source distribution across shards."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rostermill.llm import jobs
from rostermill.llm.mixing import (
    mix_blocks,
    reconstruct_sampled_documents,
    permute_index,
    compute_source_targets,
    word_count,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_df, read_table_rows
from tests.support import assert_same_rows, assert_scalable, collect_sorted_rows

SIZES_SCHEMA = "doc_id long, source string, size long"
TARGETS_SCHEMA = "source string, target double"


def compute_expected_targets(sizes, weights):
    budget, targets = 1.5 * sum(sizes.values()), {}
    while True:
        uncapped_sources = sizes.keys() - targets.keys()
        scale = (budget - sum(targets.values())) / sum(
            weights[s] for s in uncapped_sources
        )
        capped = {
            s: 2.0 * sizes[s]
            for s in uncapped_sources
            if scale * weights[s] > 2 * sizes[s]
        }
        if not capped:
            return targets | {s: scale * weights[s] for s in uncapped_sources}
        targets |= capped


def test_source_mix_job_meets_targets_without_python_udfs(spark, small_data, plans):
    docs = {doc["doc_id"]: doc for doc in read_table_rows(small_data, "documents")}
    sizes, sampled_sizes = Counter(), Counter()
    for doc in docs.values():
        sizes[doc["source"]] += len(doc["text"].encode().split())
    targets = compute_expected_targets(
        sizes, dict(zip(sorted(sizes), [3, 1, 2] * len(sizes)))
    )

    rows = jobs.source_mix(spark, small_data).collect()
    assert_scalable(plans)
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        source = docs[row.doc_id]["source"]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_sizes[source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    sizes = {
        "tiny": 1,
        "small": 100,
        "mid": 420,
        "large": 1000,
        None: 3000,
        "void": 0,
        "off": 9,
    }
    weights = {
        "tiny": 3,
        "small": 1,
        "mid": 1,
        "large": 1,
        None: 3,
        "void": 2,
        "off": 0,
    }
    rows = [
        (source, size, weights[source] or None, "old") for source, size in sizes.items()
    ]
    sources_df = make_df(
        spark, rows, "source string, source_size long, weight int, target string"
    )
    result_df = compute_source_targets(sources_df, 1.5, 2).select("source", "target")
    assert_same_rows(result_df, compute_expected_targets(sizes, weights).items())


def test_blocks_are_full_unique_per_epoch_and_distributed_across_shards(
    spark, many_partitions
):
    rng = random.Random(1)
    sources = ["hot", "hot", "cold", None]
    rows = [
        (i, rng.choice(sources), rng.choice([0, 3, 40, 90, None])) for i in range(600)
    ]
    rows += [(600, "hot", 5000), (601, "short", 3), (602, "unwanted", 50)]
    docs_df = make_df(spark, rows, SIZES_SCHEMA).selectExpr(
        "*", "0 AS block", "0 AS key"
    )
    targets = {"hot": 20_001, "cold": 1003, None: 5000, "short": 5}
    targets_df = make_df(spark, [*targets.items(), ("absent", 9)], TARGETS_SCHEMA)
    mixed_df = mix_blocks(docs_df, targets_df, block_length=16, blocks_per_shard=200)

    sampled_sizes = Counter()
    token_counts = Counter()
    slots = defaultdict(list)
    for span in mixed_df.collect():
        sampled_sizes[span.source] += span.length
        assert span.start + span.length <= rows[span.doc_id][2]
        token_counts.update(
            (span.doc_id, span.epoch, span.start + i) for i in range(span.length)
        )
        slots[span.shard, span.slot, span.source] += range(
            span.offset, span.offset + span.length
        )
    assert sampled_sizes == targets and set(token_counts.values()) == {1}
    assert all(
        sorted(offsets) == list(range(len(offsets))) for offsets in slots.values()
    )
    assert sum(len(offsets) != 16 for offsets in slots.values()) <= 2 * len(targets)
    assert len({slot[:2] for slot in slots}) == len(slots)
    hot_per_shard = Counter(
        shard for shard, _, source in slots if source == "hot" and shard < 7
    )
    assert (
        all(130 < count < 177 for count in hot_per_shard.values())
        and len(set(hot_per_shard.values())) > 1
    )

    rerun_df = mix_blocks(
        docs_df.repartition(5), targets_df, block_length=16, blocks_per_shard=200
    )
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(mixed_df)


def test_permute_index_is_bijective_and_depends_on_key(spark):
    rows = [
        (size, key, i) for size in (1, 2, 7, 500) for key in (1, 2) for i in range(size)
    ]
    indices_df = make_df(spark, rows, "size long, key long, i long")
    permuted_df = indices_df.select(
        "*", permute_index(F.col("i"), F.col("size"), F.col("key"))
    )
    orders = defaultdict(list)
    for size, key, _, index in sorted(permuted_df.collect()):
        orders[size, key].append(index)
    assert all(
        sorted(order) == list(range(size)) for (size, _), order in orders.items()
    )
    assert orders[500, 1] != orders[500, 2]
    assert len({b - a for a, b in zip(orders[500, 1], orders[500, 1][1:])}) > 250


def test_reconstructs_one_text_per_epoch_from_sampled_words(spark):
    rows = [
        (1, " a b\nc  d e", "x"),
        (None, "f g", "y"),
        (3, "not drawn", "z"),
        (4, None, "z"),
    ]
    docs_df = make_df(spark, rows, "doc_id long, text string, spans string")
    assert docs_df.select(word_count("text")).collect() == [(5,), (2,), (2,), (0,)]
    span_rows = [
        (1, 0, 0, 2),
        (1, 0, 2, 3),
        (1, 1, 4, 1),
        (1, 1, 1, 2),
        (None, 0, 0, 1),
    ]
    spans_df = make_df(
        spark, span_rows, "doc_id long, epoch long, start long, length long"
    )
    spans_df = spans_df.selectExpr("*", "if(doc_id = 1, 5, 2) AS size", "0 AS position")
    assert_same_rows(
        reconstruct_sampled_documents(docs_df, spans_df),
        [rows[0], (1, "b\nc  e", "x"), (None, "f ", "y")],
    )


def test_rows_with_duplicate_or_null_ids_are_each_counted_once(spark, tmp_path):
    rows = [(1, "a b c", "en", "s", 5)] * 3 + [(2, "d " * 1000, "en", "t", 2000)] * 9
    rows += [(None, "x y", "en", "s", 3), (None, "w x y z", "en", "s", 7), (None,) * 5]
    make_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = sorted(
        jobs.source_mix(spark, str(tmp_path)).select("size", "taken").collect()
    )
    assert actual[:6] == [(0, 0), (2, 4), (3, 6), (3, 6), (3, 6), (4, 8)]
    assert len(actual) == len(rows) and all(
        1000 <= row.taken <= 2000 for row in actual[6:]
    )
    assert sum(row.taken for row in actual) == pytest.approx(1.5 * 9015, abs=0.5)


def test_reconstructs_only_sampled_copies_of_duplicate_rows(spark):
    docs_df = make_df(
        spark, [(1, "s", 3)] * 20 + [(None, "s", 3)] * 2 + [(2, "s", 3)], SIZES_SCHEMA
    )
    spans_df = mix_blocks(
        docs_df, make_df(spark, [("s", 25.0)], TARGETS_SCHEMA), block_length=4
    )
    rows = reconstruct_sampled_documents(
        docs_df.withColumn("text", F.lit("a b c")), spans_df
    ).collect()
    assert sum(len(row.text.split()) for row in rows) == 25


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, None, None)]], ids=["no rows", "no words"]
)
def test_empty_input_returns_no_spans(spark, rows):
    _, targets_df, spans_df = jobs.sample_source_mix(
        make_df(spark, rows, DOCUMENTS_SCHEMA)
    )
    assert spans_df.collect() == [] and not targets_df.agg(F.sum("target")).first()[0]
