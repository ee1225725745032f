"""64-bit SimHash fingerprints and near-duplicate search, using only built-in expressions.

See Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", WWW 2007.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.core.scratch import materialize
from rostermill.llm import tiles
from rostermill.llm.shuffles import frees_shuffles
from rostermill.operators.joins import join_group_summary

FINGERPRINT_BITS = 64
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
MAX_TERM_WEIGHT = 16

# Number of fingerprints on each side of a tile.
TILE_SIDE = 512

# Bits i and i + 32 are accumulated in the two 32-bit lanes of one sum. A text's total weight is
# less than its length, which is below 2**31, so a lane cannot overflow.
_HALF_BITS = FINGERPRINT_BITS // 2
_LANE_LOW_BITS = 1 << _HALF_BITS | 1


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """Return each document's ``keys`` and the SimHash ``fingerprint`` of its full text.

    Each bit is a weighted majority vote over the hashes of the distinct lower-cased terms. A term's
    weight is its length, capped at ``MAX_TERM_WEIGHT``. Length is a proxy for rarity that, unlike
    corpus frequency, keeps fingerprints comparable across corpora and runs.

    Ties produce a 0 bit, so a text that is null or has no terms has fingerprint 0. Rows with equal
    keys, including null keys, are aggregated into one fingerprint. Other columns are not read, and
    empty input produces an empty result. Only one row of partial sums per document is shuffled.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    terms = F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)
    )
    doc_terms = docs.select(*keys, F.explode_outer(terms)).toDF(*key_aliases, "term")
    weight = F.least(F.coalesce(F.length("term"), F.lit(0)), F.lit(MAX_TERM_WEIGHT))
    doc_terms = doc_terms.select(
        *key_aliases, F.xxhash64("term").alias("hash"), weight.alias("weight")
    )

    bit_pairs = (
        F.shiftrightunsigned("hash", i).bitwiseAND(_LANE_LOW_BITS)
        for i in range(_HALF_BITS)
    )
    packed_sums = F.array(*(F.sum(pair * F.col("weight")) for pair in bit_pairs))
    totals = doc_terms.groupBy(*key_aliases).agg(
        packed_sums.alias("ayes"), F.sum("weight").alias("total")
    )

    def compute_majority_bits(packed_sum: Column, bit_idx: Column) -> Column:
        low = packed_sum.bitwiseAND(2**_HALF_BITS - 1)
        high = F.shiftright(packed_sum, _HALF_BITS)
        bits = [(2 * lane > F.col("total")).cast("long") for lane in (low, high)]
        return F.call_function(
            "shiftleft", bits[0] + F.shiftleft(bits[1], _HALF_BITS), bit_idx
        )

    zero = F.lit(0).cast("long")
    fingerprint = F.reduce(
        F.transform("ayes", compute_majority_bits), zero, lambda a, b: a.bitwiseOR(b)
    )
    return totals.select(*key_aliases, fingerprint).toDF(*keys, "fingerprint")


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 if identical, about 0.5 for unrelated texts."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def build_table_masks(radius: int, key_blocks: int) -> list[int]:
    """Return the key bits of each permuted table as signed 64-bit masks.

    The bits are split into ``radius + key_blocks`` blocks, and each combination of ``key_blocks``
    blocks forms one table's key. Fingerprints within the radius match on at least one key.
    """
    num_blocks = radius + key_blocks
    if radius < 0 or key_blocks < 1 or num_blocks > FINGERPRINT_BITS:
        raise ValueError(
            f"No tables exist for radius {radius} and {key_blocks} key blocks"
        )
    blocks = [
        2 ** (FINGERPRINT_BITS * (i + 1) // num_blocks)
        - 2 ** (FINGERPRINT_BITS * i // num_blocks)
        for i in range(num_blocks)
    ]
    masks = map(sum, combinations(blocks, key_blocks))
    return [
        mask - 2**FINGERPRINT_BITS if mask >> (FINGERPRINT_BITS - 1) else mask
        for mask in masks
    ]


@frees_shuffles
def near_fingerprints(
    prints: DataFrame, radius: int = 3, key_blocks: int = 3
) -> DataFrame:
    """For each distinct non-null ``fingerprint``, find all others within the Hamming ``radius``.

    ``near`` lists them as structs of ``fingerprint`` and its row count, ``copies``. List length is
    bounded, so a fingerprint may have several rows; each neighbour appears in exactly one.
    """
    masks = F.array(
        *(F.lit(mask).cast("long") for mask in build_table_masks(radius, key_blocks))
    )
    fingerprint_counts = prints.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    fingerprint_counts = materialize(
        fingerprint_counts.agg(F.count("*").alias("copies"))
    )
    entries = fingerprint_counts.select("*", F.explode(masks).alias("mask"))
    entries = entries.withColumn("bucket", F.expr("fingerprint & mask"))

    bucket_sizes = entries.groupBy("mask", "bucket").count().filter("count > 1")
    grid_size = tiles.block_count(F.col("count"), TILE_SIDE)
    grids = bucket_sizes.select(
        "mask", "bucket", grid_size.alias("tile_rows"), grid_size.alias("tile_columns")
    )
    candidates = materialize(
        join_group_summary(entries, grids, ["mask", "bucket"], "inner")
    )

    join_keys = ["mask", *tiles.TILE_KEY]
    block = F.collect_list(F.struct("fingerprint", "copies")).alias("block")
    blocks = (
        tiles.replicate_along_columns(candidates, "fingerprint")
        .groupBy(*join_keys)
        .agg(block)
    )

    def is_first_near_match(candidate: Column) -> Column:
        diff_bits = candidate["fingerprint"].bitwiseXOR(F.col("fingerprint"))
        first_mask = F.get(
            F.filter(masks, lambda mask: diff_bits.bitwiseAND(mask) == 0), 0
        )
        return F.bit_count(diff_bits).between(1, radius) & (first_mask == F.col("mask"))

    probes = tiles.replicate_along_rows(candidates, "fingerprint").join(
        blocks, join_keys
    )
    matches = probes.filter(F.exists("block", is_first_near_match))
    return matches.select(
        "fingerprint", F.filter("block", is_first_near_match).alias("near")
    )


def count_near_duplicates(
    prints: DataFrame, radius: int = 3, key_blocks: int = 3
) -> DataFrame:
    """Add ``n_near``, the number of other rows with a ``fingerprint`` within the Hamming ``radius``.

    The count is 0 for a null fingerprint and replaces any existing ``n_near`` column. ``prints`` is
    read several times, so it should be materialized.
    """
    neighbours = near_fingerprints(prints, radius, key_blocks)
    near_counts = neighbours.selectExpr(
        "fingerprint", "reduce(near, 0L, (n, it) -> n + it.copies) AS rows"
    )
    exact_counts = prints.filter("fingerprint IS NOT NULL").select(
        "fingerprint", F.lit(1)
    )
    totals = (
        near_counts.union(exact_counts)
        .groupBy("fingerprint")
        .agg((F.sum("rows") - 1).alias("n_near"))
    )
    return join_group_summary(prints.drop("n_near"), totals, ["fingerprint"]).fillna(
        0, ["n_near"]
    )
