"""Tests comparing token counts and IDs with the tokenizers library."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from rostermill.llm import jobs, tokens
from rostermill.llm.tokens import count_tokens, find_single_token_strings, token_ids
from tests.llm.corpus import make_df, make_documents_df, generate_text, read_table_rows
from tests.support import assert_same_rows, physical_plan

# Edge-case fragments used to generate random texts.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u200b\0'!.sStdm1²é试😀\u0301\U00011f04\U0010ffff",
    *(
        "  ",
        " ",
        "'",
        "re",
        "ll",
        "ve",
        "'s",
        "the",
        " the",
        "<|endoftext|>",
        "<|endof",
        "2024",
    ),
]


@pytest.mark.parametrize("at_once", [1_000_000, 20])
def test_counts_and_ids_match_library_on_edge_cases(
    spark, encode, monkeypatch, at_once
):
    monkeypatch.setattr(tokens, "_CHARACTERS_AT_ONCE", at_once)
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(4000)]
    texts += [None, "", generate_text(rng, at_once // 5), "a" * 30_000, " " * 5000]
    texts += ["it'", "s", "we'r", "e"]
    counts_df = count_tokens(make_documents_df(spark, texts)).withColumn(
        "ids", token_ids(spark, "text")
    )
    for row in counts_df.drop("text").collect():
        text = texts[row.doc_id]
        expected_ids = encode(text)
        assert np.frombuffer(row.ids, "<u4").tolist() == expected_ids, repr(text)
        assert (row.n_tokens, row.n_bytes) == (
            len(expected_ids),
            len((text or "").encode()),
        )


def test_sample_documents_are_counted_without_a_shuffle(spark, sample_data, encode):
    counts_df = jobs.document_token_counts(spark, sample_data)
    assert "Exchange" not in physical_plan(counts_df)
    docs = read_table_rows(sample_data, "documents")
    sizes = [
        (doc["doc_id"], len(doc["text"].encode()), len(encode(doc["text"])))
        for doc in docs
    ]
    assert_same_rows(counts_df, [(*row, row[2] > 512) for row in sizes])


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token(spark, tmp_path):
    vocabulary = {
        token: i for i, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    assert set(find_single_token_strings(tokenizer)) == {b"a", b"b", b"c", b"ab", b"bc"}

    tokenizer.save(str(tmp_path / "unsplit.json"))
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_documents_df(spark, []), tmp_path / "unsplit.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "tiny.json"))
    counts_df = count_tokens(
        make_documents_df(spark, ["abc", "bc"]), tmp_path / "tiny.json"
    )
    assert_same_rows(counts_df.select("text", "n_tokens"), [("abc", 2), ("bc", 1)])


def test_preserves_rows_and_other_columns(spark):
    docs_df = make_df(
        spark, [(None, "Hello", "old")] * 2, "doc_id long, text string, n_tokens string"
    )
    assert count_tokens(docs_df).collect() == [(None, "Hello", 1, 5)] * 2
    assert count_tokens(make_documents_df(spark, [])).collect() == []


def test_invalid_utf8_counts_as_replacement_character(spark, encode):
    docs_df = spark.range(1).select(F.unhex(F.lit("61FF")).cast("string").alias("text"))
    assert count_tokens(docs_df).first().n_tokens == len(
        encode("a\N{REPLACEMENT CHARACTER}")
    )
