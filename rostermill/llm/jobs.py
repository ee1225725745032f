"""Corpus jobs, each applying one operator to a full table in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding, label), each stored as ``<table>.parquet``.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.core import filesystem
from rostermill.core.scratch import materialize
from rostermill.llm.cross_polytope import CrossPolytopeLSH
from rostermill.llm.embeddings import duplicate_vectors
from rostermill.llm.language import fit_languages, identify_languages
from rostermill.llm.minhash import MinHash
from rostermill.llm.mixing import (
    mix_blocks,
    compute_source_targets,
    count_sampled_tokens,
    word_count,
)
from rostermill.llm.near_duplicates import duplicate_groups
from rostermill.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from rostermill.llm.page_templates import deduce_templates, extract_main_text
from rostermill.llm.pii import replace_personal_data
from rostermill.llm.secret_scan import DEFAULT_RULES, scan_secrets
from rostermill.llm.simhash import to_hex, count_near_duplicates, compute_fingerprints
from rostermill.llm.tokens import count_tokens
from rostermill.operators.joins import join_group_summary
from rostermill.operators.ordering import number_rows

log = logging.getLogger(__name__)

TOKEN_LIMIT = 512

# Weights are assigned round-robin to sources sorted by name. The sources share a total budget of
# BUDGET_RATIO times the corpus size.
SOURCE_WEIGHTS = [3, 1, 2]
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2

SURROGATE_KEY_SETTING = "spark.rostermill.surrogates.secret"
_PUBLIC_TRIAL_KEY = "rostermill trial"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(filesystem.join(data_dir, f"{table}.parquet"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with word-bigram Jaccard similarity of at least 0.8.

    The first document in each cluster is marked ``kept``.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return duplicate_groups(docs, MinHash(shingle_words=2, threshold=0.8))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few 2048-token sequences as possible."""
    return build_packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents and return each sequence's token ids and chunk offsets."""
    chunks = tokenize_and_chunk(read_corpus_table(spark, data_dir, "documents"))
    return assemble_sequences(pack_pieces(chunks))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over 512 tokens."""
    token_counts = count_tokens(read_corpus_table(spark, data_dir, "documents"))
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return token_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from every web page."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    articles = extract_main_text(pages, deduce_templates(pages))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash and count the other documents within Hamming distance 3."""
    fingerprints = materialize(
        compute_fingerprints(read_corpus_table(spark, data_dir, "documents"))
    )
    return count_near_duplicates(fingerprints, radius=3).withColumn(
        "fingerprint", to_hex(F.col("fingerprint"))
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in each document.

    The counts and ``base_sha256`` cover plaintext secrets; ``spans`` also includes encoded ones.
    The span of an assignment runs from its keyword to the end of its value.
    """

    def format_spans(spans_col: str) -> Column:
        formatted = F.transform(
            spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter("plain", lambda span: span["kind"] == kind)).cast("long")

    rules = [rule._replace(whole_match=True) for rule in DEFAULT_RULES]
    scanned = scan_secrets(read_corpus_table(spark, data_dir, "documents"), rules)
    plaintext_secrets = F.filter("secrets", lambda span: F.size(span["encodings"]) == 0)
    return scanned.withColumn("plain", plaintext_secrets).select(
        "doc_id",
        *(count_secrets(rule.kind).alias(f"n_{rule.kind}") for rule in rules),
        F.sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every document with consistent surrogate values."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized = replace_personal_data(docs, get_surrogate_key(spark))
    return pseudonymized.selectExpr(
        "doc_id", "text", "bigint(size(entity_kinds)) AS n_replaced"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on two thirds of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    predictions = identify_languages(docs, fit_languages(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the sources by weight and count the words sampled from each document."""
    sizes, targets, spans = sample_source_mix(
        read_corpus_table(spark, data_dir, "documents")
    )
    sampled_counts = join_group_summary(
        count_sampled_tokens(sizes, spans), targets, ["source"]
    )
    return sampled_counts.select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors with the same label and cosine similarity of at least 0.98.

    The first vector in each cluster is marked ``kept``.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return duplicate_vectors(vectors, CrossPolytopeLSH(threshold=0.98), label="label")


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed position of each document chunk, with a checksum instead of token ids."""
    chunks = tokenize_and_chunk(docs).withColumn("ids", F.crc32("ids"))
    return pack_pieces(chunks.withColumnRenamed("ids", "ids_crc32"))


def sample_source_mix(
    docs: DataFrame, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the per-document word counts, per-source targets and sampled spans."""
    sizes = materialize(docs.select(key, "source", word_count("text").alias("size")))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = number_rows(
        sources.withColumn("is_null", F.isnull("source")), ["is_null", "source"]
    )
    weight = F.lit(SOURCE_WEIGHTS)[(F.col("row_no") - 1) % len(SOURCE_WEIGHTS)]
    weighted = numbered.select("source", "source_size", weight.alias("weight"))
    targets = compute_source_targets(weighted, BUDGET_RATIO, MAX_EPOCHS)
    return sizes, targets, mix_blocks(sizes, targets, key=key)


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the configured pseudonymization secret, or a public fallback for trial use only."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can trace the surrogates", SURROGATE_KEY_SETTING
        )
    return key or _PUBLIC_TRIAL_KEY
