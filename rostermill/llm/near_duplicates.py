"""Near-duplicate document detection using MinHash with sequential Bayesian verification.

1. Texts with identical word sequences are deduplicated before the search.
2. Texts whose signatures match in a band share an LSH *bucket*.
3. Each text is compared with a few *pivots*, the lowest ids in its buckets. This takes linear time
   and connects nearly all members of a group, regardless of its size.
4. Only buckets that still contain multiple groups are searched exhaustively, and only for
   cross-group pairs. A pair within a group cannot change the result.

Steps 3 and 4 run on tiles of bounded size. Within a tile, candidates are pruned one signature batch
at a time, and the rest are verified on their full shingle sets. Candidate pairs stay local to the
tile; only edges that merge groups are emitted. Bucket sizes and candidates per text are not capped.
"""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.core.scratch import materialize
from rostermill.llm import tiles
from rostermill.llm.clusters import find_connected_components, with_components
from rostermill.llm.minhash import MinHash
from rostermill.llm.shuffles import frees_shuffles
from rostermill.llm.tasks import map_groups
from rostermill.operators.joins import join_group_summary

# Number of texts on each side of a tile.
TILE_SIDE = 512
MAX_PIVOTS = 3

_SHINGLES_HELD = 500_000
_MAX_RANK = 2**63 - 1

# Assigns a text to a tile. Each row-side text is paired with every column-side text of higher
# rank, unless the two already match in a band before ``band``.
_TILE_ASSIGNMENT_SCHEMA = "bucket long, tile_row long, tile_column long, id long, in_row boolean, rank long, band int"


@frees_shuffles
def duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer ``key``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the lowest key in the row's connected component, and that document is kept.
    Texts are never truncated. Texts that are null or have no words match nothing. Rows with a null
    key also match nothing, and are kept with a null ``component_id``. Rows that share a key are
    treated as one document that can match on any of their texts, and each gets an output row.
    Other columns are not read, and empty input produces an empty result.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketched = texts.select("id", minhash.sketch("text").alias("sketch"))
    sketches = materialize(sketched.select("id", "sketch.*"))

    eligible = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    sketch_aggs = (
        F.first(name).alias(name) for name in eligible.drop("id", "digest").columns
    )
    deduplicated = materialize(
        eligible.groupBy("digest").agg(F.min("id").alias("id"), *sketch_aggs)
    )
    exact_matches = eligible.alias("copy").join(
        deduplicated.alias("original"), "digest"
    )
    exact_edges = exact_matches.selectExpr("original.id AS a", "copy.id AS b").filter(
        "a <> b"
    )

    buckets = _find_shared_buckets(deduplicated)
    candidates = (
        deduplicated.drop("digest").join(buckets, "id", "left_semi").join(texts, "id")
    )
    candidates = materialize(candidates)
    groups = find_connected_components(
        _verify_candidates(_assign_pivot_tiles(buckets), candidates, minhash)
    )
    assignments = _filter_candidates(
        _assign_cross_group_tiles(buckets, groups), candidates, minhash
    )
    cross_group_edges = _verify_candidates(assignments, candidates, minhash)

    edges = exact_edges.union(groups).union(cross_group_edges)
    return with_components(
        sketches.select("id", "n_shingles"), edges
    ).withColumnRenamed("id", key)


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the lowest-key row of each ``duplicate_groups`` group, with all its columns.

    If several rows share that key, one whose text sorts last is kept. All null-key rows are kept.
    """
    kept_keys = duplicate_groups(docs, minhash, key, text).filter("kept").select(key)
    grouped = docs.join(kept_keys, key, "left_semi").groupBy(key)
    row = F.max_by(F.struct(docs["*"]), F.struct(text))
    return (
        grouped.agg(row.alias("row")).select("row.*").union(docs.filter(F.isnull(key)))
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``id``, ``band``, ``bucket`` and ``pivot`` (lowest id) for multi-document buckets."""
    entries = sketches.select("id", F.posexplode("bands").alias("band", "bucket"))
    id_ranges = entries.groupBy("bucket").agg(
        F.min("id").alias("pivot"), F.max("id").alias("last")
    )
    pivots = id_ranges.filter("pivot < last").drop("last")
    return materialize(join_group_summary(entries, pivots, ["bucket"], "inner"))


def _assign_pivot_tiles(buckets: DataFrame) -> DataFrame:
    """Build tile assignments that pair each text with the most frequent pivots of its buckets."""
    counts = (
        buckets.filter("id <> pivot").repartition("id").groupBy("id", "pivot").count()
    )
    ranked_pivots = F.sort_array(F.collect_list(F.struct(-F.col("count"), "pivot")))[
        "pivot"
    ]
    top_pivots = counts.groupBy("id").agg(
        F.slice(ranked_pivots, 1, MAX_PIVOTS).alias("pivots")
    )
    pairs = top_pivots.selectExpr(
        "explode(pivots) AS bucket", "id"
    ).sortWithinPartitions("bucket")
    # Split a hot pivot's texts into blocks by row id. Materializing keeps the generated ids stable.
    block = F.expr(f"monotonically_increasing_id() DIV {TILE_SIDE}")
    pairs = materialize(pairs.withColumns({"tile_row": F.lit(0), "tile_column": block}))
    assignments = pairs.selectExpr(
        *tiles.TILE_KEY, "stack(2, bucket, true, id, false) AS (id, in_row)"
    )
    return assignments.distinct().withColumns({"rank": F.col("id"), "band": F.lit(0)})


def _assign_cross_group_tiles(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Build tile assignments covering every pair that shares a bucket but not a group.

    A bucket's largest group, its *core*, is assigned only to the column side of the grid, so the
    cost of a huge group with a few non-members is linear in its size.
    """
    labelled = buckets.join(groups, "id", "left").select(
        "id", "band", "bucket", F.coalesce("component_id", "id").alias("component")
    )
    sizes = labelled.groupBy("bucket", "component").count()
    grids = sizes.groupBy("bucket").agg(
        F.max_by("component", "count").alias("core"),
        tiles.block_count(F.sum("count") - F.max("count"), TILE_SIDE).alias(
            "tile_rows"
        ),
        tiles.block_count(F.sum("count"), TILE_SIDE).alias("tile_columns"),
    )
    members = join_group_summary(
        labelled, grids.filter("tile_rows > 0"), ["bucket"], "inner"
    )
    rank = F.expr(f"if(component = core, {_MAX_RANK}, component)")
    members = materialize(members.withColumn("rank", rank))
    return tiles.union_tile_sides(members.filter("component <> core"), members, "id")


def _filter_candidates(
    assignments: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep the assignments that belong to an unpruned pair, so only their texts are shuffled."""
    rows = _with_sketches(assignments, candidates).drop("text")
    return map_groups(
        rows, tiles.TILE_KEY, partial(_filter_tile, minhash), _TILE_ASSIGNMENT_SCHEMA
    )


def _verify_candidates(
    assignments: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges ``(a, b)`` spanning the ranks that similar pairs connect within each tile."""
    rows = _with_sketches(assignments, candidates)
    return map_groups(
        rows, tiles.TILE_KEY, partial(_verify_tile, minhash), "a long, b long"
    )


def _with_sketches(assignments: DataFrame, candidates: DataFrame) -> DataFrame:
    return assignments.join(candidates, "id").select(
        *tiles.TILE_KEY,
        *("id", "in_row", "rank", "band", "n_shingles", "signature"),
        F.slice("bands", 1, F.col("band")).alias("earlier_bands"),
        F.make_valid_utf8("text").cast("binary").alias("text"),
    )


def _find_candidate_pairs(
    minhash: MinHash, rows: list[tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's candidate pairs that pass the sequential test."""
    in_row, ranks, _, sizes, signatures, earlier_bands = map(
        np.array, zip(*(row[1:7] for row in rows))
    )
    a = np.flatnonzero(in_row)[:, None]
    b = np.flatnonzero(~in_row)
    i, j = np.nonzero(
        (ranks[a] < ranks[b]) & minhash.may_be_similar(sizes[a], sizes[b])
    )
    a, b = minhash.survivors(signatures, a[i, 0], b[j])
    for buckets in earlier_bands.T:
        if not len(a):
            break
        is_new = buckets[a] != buckets[b]
        a, b = a[is_new], b[is_new]
    return a, b


def _filter_tile(
    minhash: MinHash, tile: tuple, members: Iterator[tuple]
) -> Iterator[tuple]:
    rows = list(members)
    return (
        (*tile, *rows[i][:4]) for i in np.union1d(*_find_candidate_pairs(minhash, rows))
    )


def _verify_tile(
    minhash: MinHash, tile: tuple, members: Iterator[tuple]
) -> Iterator[tuple]:
    rows = list(members)
    ids, _, ranks, _, sizes, _, _, texts = zip(*rows)
    a, b = _find_candidate_pairs(minhash, rows)
    # To bound memory, cache one side's shingle sets a chunk at a time and stream the other side.
    chunks = (np.cumsum(sizes) // _SHINGLES_HELD)[a]
    groups = np.array(ranks)
    for chunk in np.unique(chunks):
        row_shingles = cache(lambda i: minhash.shingles(texts[i]))
        pair_mask = np.zeros((len(rows), len(rows)), bool)
        pair_mask[b[chunks == chunk], a[chunks == chunk]] = True
        for j in np.flatnonzero(pair_mask.any(axis=1)):
            col_shingles = cache(partial(minhash.shingles, texts[j]))
            for i in np.flatnonzero(pair_mask[j] & (groups != groups[j])).tolist():
                if groups[i] != groups[j] and minhash.are_similar(
                    row_shingles(i), col_shingles()
                ):
                    groups[groups == groups[j]] = groups[i]
                    yield ids[i], ids[j]
