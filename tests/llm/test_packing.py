"""Tests that packing preserves all tokens, respects capacity and nearly minimizes sequence count."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rostermill.llm import jobs
from rostermill.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from rostermill.llm.packing_plan import (
    pack_best_fit_decreasing,
    enumerate_patterns,
    fit_repeats,
    plan_sequences,
)
from tests.llm.corpus import make_df, make_documents_df, generate_text, read_table_rows
from tests.support import assert_same_rows, collect_sorted_rows


def split_into_chunks(ids, capacity):
    stops = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
    return [
        (max(stop - capacity, 0), ids[max(stop - capacity, 0) : stop]) for stop in stops
    ]


def count_contiguous_sequences(rows, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def count_planned_sequences(plan):
    return sum(pattern.repeats for pattern in plan)


def test_packing_job_is_lossless_and_near_optimal(spark, sample_data, encode):
    packed_rows = jobs.packed_documents(spark, sample_data).collect()
    expected = [
        (
            doc["doc_id"],
            chunk_index,
            start,
            len(ids),
            zlib.crc32(np.array(ids, "<u4").tobytes()),
        )
        for doc in read_table_rows(sample_data, "documents")
        for chunk_index, (start, ids) in enumerate(
            split_into_chunks([*encode(doc["text"]), 0], 2048)
        )
    ]
    assert_same_rows([row[:5] for row in packed_rows], expected)
    min_sequences = math.ceil(sum(row.length for row in packed_rows) / 2048)
    assert count_contiguous_sequences(packed_rows, 2048) <= min_sequences * 1.005


def test_sequences_contain_every_chunk_of_edge_case_documents(
    spark, encode, many_partitions
):
    rng = random.Random(1)
    texts = [
        None,
        "",
        generate_text(rng, 3000),
        *(" a" * count for count in (14, 15, 16, 31)),
    ]
    rows = [*enumerate(texts), *[(9, "the same row")] * 40, (None, "no id")]
    docs_df = make_df(spark, rows, "doc_id long, text string").selectExpr(
        "*", "0 AS ids", "0 AS key"
    )

    chunk_counts = Counter()
    for sequence in assemble_sequences(
        pack_pieces(tokenize_and_chunk(docs_df, 16), 16)
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) <= 16
        chunk_counts.update(
            tuple(chunk) for chunk in np.split(ids, sequence.offsets[1:])
        )
    chunked_docs = (split_into_chunks([*encode(text), 0], 16) for _, text in rows)
    assert chunk_counts == Counter(
        tuple(ids) for chunks in chunked_docs for _, ids in chunks
    )


def test_packing_is_independent_of_partitioning_and_leaves_invalid_lengths_unassigned(
    spark, many_partitions
):
    rows = [(i, i % 7 + 1, "old") for i in range(100)] + [
        (0, n, "old") for n in (None, 0, 11)
    ]
    chunks_df = make_df(spark, rows, "rank int, length int, offset string")
    packed_df = pack_pieces(chunks_df, 10)
    assert packed_df.columns == ["rank", "length", "sequence_id", "offset"]
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_pieces(chunks_df.repartition(5), 10)
    )
    assert packed_df.filter("sequence_id IS NULL AND offset IS NULL").count() == 3
    assert count_contiguous_sequences(packed_df.dropna().collect(), 10) == 40


def test_token_ids_are_written_only_once(spark, monkeypatch):
    original_write = DataFrameWriter.parquet
    schemas = []

    def record_and_write(writer, path):
        schemas.append(writer._df.schema.simpleString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    packed_df = pack_pieces(
        make_df(spark, [(1, b"abcd")] * 3, "length int, ids binary"), 3
    )
    assert sorted((row.ids, row.offset) for row in packed_df.collect()) == [
        (b"abcd", offset) for offset in range(3)
    ]
    assert sum("ids:binary" in schema for schema in schemas) == 1
    assert any(path.endswith(".zstd.parquet") for path in packed_df.inputFiles())


@pytest.mark.parametrize("own_size, most", [(None, 1_200_000), ("200000", 300_000)])
def test_chunks_are_computed_in_small_arrow_batches(spark, configure, own_size, most):
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure({config_key: own_size} if own_size else {})
    batch_size_col = F.arrow_udf(batch_bytes, "long")(
        F.expr("rpad(string(id), 10000, ' word')")
    )
    chunks_df = spark.range(0, 500, numPartitions=1).select(
        F.lit(1).alias("length"), batch_size_col
    )
    batch_sizes = [row[1] for row in pack_pieces(chunks_df, 10).collect()]
    assert len(batch_sizes) == 500 and max(batch_sizes) < most
    assert spark.conf.get(config_key, None) == own_size


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_and_chunk(make_documents_df(spark, [])))
        ).collect()
        == []
    )


@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=24)
)
@settings(deadline=None, max_examples=40)
def test_plan_covers_histogram_exactly(counts):
    planned_counts = Counter()
    for runs, repeats in plan_sequences(np.array([0, *counts])):
        assert repeats > 0 and sum(length * count for length, count in runs) <= len(
            counts
        )
        for length, count in runs:
            planned_counts[length] += count * repeats
    assert planned_counts == +Counter(dict(enumerate(counts, 1)))


def test_enumerates_all_exact_fit_patterns_of_observed_lengths():
    histogram = np.array([0, *(length % 5 for length in range(1, 25))])
    lengths = [*np.flatnonzero(histogram)[::-1], 0]
    expected = [p for p in combinations_with_replacement(lengths, 3) if sum(p) == 24]
    assert sorted(map(tuple, enumerate_patterns(histogram).T)) == sorted(expected)


def test_least_squares_finds_optimal_packing_that_best_fit_misses():
    histogram = np.zeros(101, np.int64)
    histogram[[45, 35, 20, 40, 30]] = 600, 600, 600, 600, 1200
    _, repeats = fit_repeats(enumerate_patterns(histogram), histogram)
    assert repeats.sum() == pytest.approx(1200, abs=0.1)
    assert (
        count_planned_sequences(plan_sequences(histogram))
        == 1200
        < count_planned_sequences(pack_best_fit_decreasing(histogram))
    )
