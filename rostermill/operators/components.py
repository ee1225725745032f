"""Connected components by randomized contraction.

In each pass every node merges into the lowest-ranked node among itself and its neighbours. The
graph shrinks by a constant factor in expectation, so even a long chain takes a logarithmic number
of passes (Boegeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.core.scratch import materialize
from rostermill.functions.draws import KeyedRandom
from rostermill.operators.joins import join_group_summary


def find_linked_groups(
    df: DataFrame, node_col: str, link_cols: Sequence[str]
) -> DataFrame:
    """Group integer ids that are linked, directly or transitively, by equal ``link_cols`` values.

    Returns ``node_col``, ``group_id`` (the group's minimum id) and ``group_size`` for groups of two
    or more. Each id is linked only to the minimum id with the same values, so the edge count is
    linear in the number of rows rather than quadratic.
    """
    nodes = materialize(df.select(node_col, *link_cols))
    id_bounds = nodes.groupBy(*link_cols).agg(
        F.min(node_col).alias("a"), F.max(node_col).alias("_highest")
    )
    min_ids = id_bounds.filter("a < _highest").drop("_highest")
    edges = join_group_summary(nodes, min_ids, link_cols, "inner").select(
        "a", F.col(node_col).alias("b")
    )
    components = connected_components(edges)
    groups = components.groupBy("root").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        join_group_summary(components, groups, ["root"])
        .drop("root")
        .withColumnRenamed("node", node_col)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` to its component ``root``, given integer edges ``(a, b)``."""
    edges = _normalize_edges(edges)
    root_mappings = []
    while not edges.isEmpty():
        root_mapping = _merge_neighbours(edges, pass_no=len(root_mappings))
        root_mappings.append(root_mapping)
        for endpoint in ("a", "b"):
            edges = edges.join(root_mapping.toDF(endpoint, "root"), endpoint).drop(
                endpoint
            )
            edges = edges.withColumnRenamed("root", endpoint)
        edges = _normalize_edges(edges)

    roots = root_mappings.pop() if root_mappings else edges.toDF("node", "root")
    while root_mappings:
        resolved_df = root_mappings.pop().join(
            roots.toDF("root", "final"), "root", "left"
        )
        roots = materialize(
            resolved_df.select("node", F.coalesce("final", "root").alias("root"))
        )
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_edges.distinct())


def _merge_neighbours(edges: DataFrame, pass_no: int) -> DataFrame:
    """Map each node to its ``root`` for this pass.

    The first pass ranks by id, which immediately contracts star graphs centred on their minimum
    id. Later rankings are random, and each is used for two passes, enough to contract any star.
    """

    def rank(name: str) -> Column:
        return (
            KeyedRandom(F.col(name), (pass_no + 1) // 2).bits("rank")
            if pass_no
            else F.col(name)
        )

    lower_ranked = F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), lower_ranked.alias("offer")
    )
    return materialize(
        candidates.groupBy("node").agg(F.min_by("offer", rank("offer")).alias("root"))
    )
