"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last return the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.core.scratch import materialize
from rostermill.llm.jobs import sample_source_mix, read_corpus_table, get_surrogate_key
from rostermill.llm.language import fit_languages, identify_languages
from rostermill.llm.minhash import MinHash
from rostermill.llm.mixing import reconstruct_sampled_documents
from rostermill.llm.near_duplicates import drop_near_duplicates
from rostermill.llm.packing import tokenize_and_chunk, pack_pieces
from rostermill.llm.pii import replace_personal_data
from rostermill.llm.tasks import small_batches

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match no labelled language, and fill null labels."""
    accepted_df = identify_languages(docs, fit_languages(docs)).filter("NOT rejected")
    return accepted_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id."""
    minhash = MinHash(shingle_words=5, threshold=0.8)
    with small_batches(spark):
        return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), minhash)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values without dropping any rows."""
    return _with_char_count(
        replace_personal_data(docs.select(*DOCUMENT_COLUMNS), get_surrogate_key(spark))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight.

    A document keeps its id and appears once per epoch that samples it, containing only the words
    sampled in that epoch. Unsampled documents and documents with no words are dropped.
    """
    # Hash the full row to distinguish documents with null or duplicate ids.
    key = F.struct("doc_id", F.xxhash64(*DOCUMENT_COLUMNS).alias("row_hash"))
    keyed_df = docs.select(*DOCUMENT_COLUMNS, key.alias("key"))
    _, _, spans_df = sample_source_mix(keyed_df, "key")
    return _with_char_count(reconstruct_sampled_documents(keyed_df, spans_df, "key"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences; return one row per chunk with its token ``ids``.

    ``assemble_sequences`` needs only this result to concatenate the chunks into sequences.
    """
    return pack_pieces(tokenize_and_chunk(docs)).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("pii", pseudonymise),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )
