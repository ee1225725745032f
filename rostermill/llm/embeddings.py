"""Cluster near-duplicate embeddings.

Identical vectors are deduplicated first. Each distinct vector is indexed in one cross-polytope
bucket per table and queries that bucket plus a few more. Query vectors are compared with indexed
vectors by exact cosine similarity, in tiles, and a pair is counted only in the first table where
it collides. A tile emits counts and one edge per vector instead of all pairs, so its output does
not grow quadratically with cluster size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.core.scratch import materialize
from rostermill.llm import tiles
from rostermill.llm.clusters import find_component_roots, with_components
from rostermill.llm.cross_polytope import CrossPolytopeLSH, rescale_vectors
from rostermill.llm.shuffles import frees_shuffles
from rostermill.llm.tasks import map_groups
from rostermill.operators.joins import join_group_summary

# Number of vectors on each side of a tile.
TILE_SIDE = 512


@frees_shuffles
def duplicate_vectors(
    df: DataFrame,
    hashing: CrossPolytopeLSH = CrossPolytopeLSH(),
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = None,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each integer ``key``.

    ``n_links`` counts the other vectors whose double-precision cosine similarity meets the
    threshold. ``component_id`` is the smallest key in the connected component, and that vector is
    marked ``kept``. Only vectors with the same length, and the same ``label`` if given, are compared.

    A vector is invalid and has no links if it is null, empty or zero, contains a null or
    non-finite element, or has a null key or label. Duplicate keys produce one result, using the
    maximum valid vector. Other columns are not read, and empty input returns an empty result.
    """
    label_col = F.col(label) if label else F.lit(0)
    is_valid = (
        F.isnotnull(key) & label_col.isNotNull() & _is_finite_nonzero(F.col(vector))
    )
    point = F.when(
        is_valid, F.struct(label_col.alias("label"), F.col(vector).alias("vector"))
    )
    by_key = df.groupBy(F.col(key).cast("long").alias("id"))
    rows = materialize(by_key.agg(F.max(point).alias("point")))
    valid_rows = rows.filter("point IS NOT NULL")

    [dimension] = valid_rows.agg(F.max(F.size("point.vector"))).first()
    probes = hashing.probe_lists("point.vector", hashing.tables_needed(dimension or 1))
    distinct = valid_rows.groupBy("point").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    hashed_vectors = materialize(distinct.withColumn("probes", probes))
    matches = materialize(_find_similar_vectors(hashed_vectors, hashing))

    link_totals = matches.groupBy("id").agg(F.sum("links").alias("links"))
    counts_by_point = hashed_vectors.join(link_totals, "id", "left").selectExpr(
        "point", "id AS original", "coalesce(links, 0) + copies - 1 AS n_links"
    )
    members = materialize(valid_rows.join(counts_by_point, "point").drop("point"))
    edges = (
        matches.select("id", "root")
        .union(members.select("id", "original"))
        .toDF("a", "b")
    )
    invalid_rows = rows.filter("point IS NULL").select("id", F.lit(0))
    link_counts = members.select("id", "n_links").union(invalid_rows)
    return with_components(link_counts, edges.filter("a <> b")).withColumnRenamed(
        "id", key
    )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity, so this rules out both.
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(vector, lambda value: value != 0)


def _find_similar_vectors(
    hashed_vectors: DataFrame, hashing: CrossPolytopeLSH
) -> DataFrame:
    """Return each matched vector's ``id``, ``links`` count and component ``root``, per tile."""
    exploded = hashed_vectors.select(
        "id", "point", F.posexplode("probes").alias("place", "cell")
    )
    table = F.expr(f"place DIV {hashing.probes}").cast("int")
    entries = exploded.select(
        "id",
        table.alias("table"),
        F.xxhash64("point.label", F.size("point.vector"), table, "cell").alias(
            "bucket"
        ),
        (F.col("place") % hashing.probes == 0).alias("at_home"),
    )
    grids = entries.groupBy("bucket").agg(
        tiles.block_count(F.count("*"), TILE_SIDE).alias("tile_rows"),
        tiles.block_count(F.count_if("at_home"), TILE_SIDE).alias("tile_columns"),
        F.expr("min(id) < max(id) FILTER (WHERE at_home)").alias("has_pair"),
    )
    candidates = join_group_summary(
        entries, grids.filter("has_pair").drop("has_pair"), ["bucket"], "inner"
    )
    candidates = materialize(candidates)

    tiled = tiles.union_tile_sides(candidates, candidates.filter("at_home"), "id")
    members = tiled.join(hashed_vectors, "id").select(
        *tiles.TILE_KEY,
        F.xxhash64("point.label", F.size("point.vector")).alias("scope"),
        "in_row",
        "id",
        "copies",
        "point.vector",
        F.slice("probes", 1, F.col("table") * hashing.probes).alias("earlier_probes"),
    )
    verify = partial(_verify_tile, hashing)
    return map_groups(
        members, [*tiles.TILE_KEY, "scope"], verify, "id long, links long, root long"
    )


def _verify_tile(
    hashing: CrossPolytopeLSH, tile: tuple, rows: Iterator[tuple]
) -> Iterator[tuple]:
    query_rows, indexed_rows = [], []
    for is_query, *member in rows:
        (query_rows if is_query else indexed_rows).append(member)
    if not (query_rows and indexed_rows):
        return
    query_ids, query_copies, query_vectors, query_probes = map(
        np.array, zip(*query_rows)
    )
    indexed_ids, indexed_copies, indexed_vectors, indexed_probes = map(
        np.array, zip(*indexed_rows)
    )

    query_vectors = rescale_vectors(query_vectors)
    indexed_vectors = rescale_vectors(indexed_vectors)
    norms = np.outer(
        np.linalg.norm(query_vectors, axis=1), np.linalg.norm(indexed_vectors, axis=1)
    )
    is_similar = query_vectors @ indexed_vectors.T / norms >= hashing.threshold
    query_pos, indexed_pos = np.nonzero(is_similar & (query_ids[:, None] < indexed_ids))
    for start in range(0, query_probes.shape[1], hashing.probes):
        if not len(query_pos):
            return
        probed_buckets = query_probes[query_pos, start : start + hashing.probes]
        is_new = (probed_buckets != indexed_probes[indexed_pos, start, None]).all(
            axis=1
        )
        query_pos = query_pos[is_new]
        indexed_pos = indexed_pos[is_new]

    linked_ids, roots = find_component_roots(
        query_ids[query_pos], indexed_ids[indexed_pos]
    )
    link_counts = np.zeros(len(linked_ids), np.int64)
    np.add.at(
        link_counts,
        np.searchsorted(linked_ids, query_ids[query_pos]),
        indexed_copies[indexed_pos],
    )
    np.add.at(
        link_counts,
        np.searchsorted(linked_ids, indexed_ids[indexed_pos]),
        query_copies[query_pos],
    )
    yield from zip(linked_ids.tolist(), link_counts.tolist(), roots.tolist())
