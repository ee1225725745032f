"""Tests for MinHash deduplication against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from rostermill.llm import clusters, jobs, jobs_sql, near_duplicates
from rostermill.llm.minhash import BATCH_SIZE, MinHash
from rostermill.llm.near_duplicates import drop_near_duplicates, duplicate_groups
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    make_df,
    lowest_reached,
    make_documents_df,
    generate_text,
    generate_words,
)
from tests.support import assert_same_rows


def shingles(text, width):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def cluster_by_brute_force(texts, width):
    shingle_sets = [shingles(text, width) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    roots = lowest_reached(range(len(texts)), edges)
    return [(i, len(shingle_sets[i]), roots[i], roots[i] == i) for i in roots]


def apply_random_edits(rng, words, num_edits):
    edited = list(words)
    for index in rng.sample(range(len(edited)), num_edits):
        [edited[index]] = generate_words(rng, 1, "north")
    return " ".join(edited)


def test_duplicate_groups_match_brute_force(spark, many_partitions, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SIDE", 16)
    monkeypatch.setattr(near_duplicates, "_SHINGLES_HELD", 400)
    rng = random.Random(1)
    base, chain, long_doc, passage = (
        generate_words(rng, count) for count in (80, 300, 30_000, 40)
    )
    boundary_words = [f"w{i}" for i in range(11)]
    texts = [
        *(apply_random_edits(rng, base, rng.randint(0, 7)) for _ in range(120)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 200, 8)),
        *(
            " ".join(passage + generate_words(rng, rng.randint(3, 12)))
            for _ in range(60)
        ),
        *(generate_text(rng, 50) for _ in range(20)),
        *(apply_random_edits(rng, long_doc, 500) for _ in range(2)),
        # Bigram Jaccard similarities of 8/10 (exactly the threshold) and 6/8 (below it).
        *(" ".join(boundary_words[:count]) for count in (11, 9, 7)),
        *(
            None,
            None,
            "",
            " \t\n",
            "One",
            "one",
            "É",
            "é",
            "a\xa0b",
            "a\x1cb",
            "A\x0b\x0cB",
            "a b",
        ),
        *("la " * count for count in (2, 50)),
    ]
    rng.shuffle(texts)
    result_df = duplicate_groups(
        make_documents_df(spark, texts), MinHash(shingle_words=2)
    )
    assert_same_rows(result_df, cluster_by_brute_force(texts, 2))


def test_near_duplicate_job_matches_reference_sql(spark, small_data):
    result_df = jobs.near_duplicate_documents(spark, small_data)
    assert_matches_corpus_sql(result_df, jobs_sql.DOCUMENT_GROUPS_SQL, small_data)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(2)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    retained = [
        (1, text),
        (4, None),
        (5, None),
        (None, text),
        (None, text),
        (6, "z"),
        (8, "few words"),
    ]
    dropped = [
        (1, text),
        (2, text.upper().replace("Ñ", "ñ")),
        (3, f"{text} more"),
        (6, other_text),
    ]
    rows = [
        (*row, "a", "b", "c")
        for row in [*retained, *dropped, (7, other_text), (9, "Few  words")]
    ]
    docs_df = make_df(
        spark, rows, "doc_id long, text string, id string, kept string, row string"
    )
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert_same_rows(result_df, rows[: len(retained)])


def test_empty_input_returns_no_groups(spark):
    assert duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_each_batch_prunes_exactly_when_posterior_falls_below_miss_probability():
    minhash = MinHash(miss_probability=1e-4)
    for batch, limit in enumerate(minhash.mismatch_limits, 1):
        num_compared = batch * BATCH_SIZE
        assert minhash.posterior(num_compared - limit, num_compared) >= 1e-4
        assert minhash.posterior(num_compared - limit - 1, num_compared) < 1e-4
    bands, rows = minhash.banding()
    assert (1 - 0.8**rows) ** bands <= 1e-4


@pytest.mark.parametrize("shared, own, survivors", [(80, 10, 300), (40, 30, 0)])
def test_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(
    spark, shared, own, survivors
):
    def make_text(pair, side):
        return " ".join(
            f"{pair}-{i}-{side * (i >= shared)}" for i in range(shared + own)
        )

    minhash = MinHash(shingle_words=1)
    docs_df = make_documents_df(
        spark, [make_text(pair, side) for side in "ab" for pair in range(300)]
    )
    _, sketches = zip(
        *sorted(docs_df.select("doc_id", minhash.sketch("text")).collect())
    )
    _, _, bands, signatures = map(np.array, zip(*sketches))
    a, b = minhash.survivors(signatures, np.arange(300), np.arange(300, 600))
    assert len(a) == survivors and (bands[a] == bands[b]).any(axis=1).all()


@pytest.mark.parametrize(
    "options", [{"threshold": 0}, {"shingle_words": 0}, {"threshold": 0.01}]
)
def test_rejects_invalid_parameters(options):
    with pytest.raises(ValueError):
        MinHash(**options).banding()


def test_connected_components_merge_across_tasks(spark, many_partitions, monkeypatch):
    monkeypatch.setattr(clusters, "LINKS_PER_TASK", 40)
    rng = random.Random(3)
    nodes = rng.sample(range(-500, 500), 150)
    edges = [pair for pair in zip(nodes, nodes[1:]) if rng.random() < 0.95]
    rng.shuffle(edges)
    expected = lowest_reached({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        clusters.find_connected_components(make_df(spark, edges, "a long, b long")),
        expected.items(),
    )
    assert dict(zip(*clusters.find_component_roots(*np.array(edges).T))) == expected
