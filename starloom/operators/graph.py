"""Connected components of a large undirected graph with DataFrame joins and aggregations.

The alternating large-star / small-star algorithm (Kiveris, Lattanzi, Mirrokni,
Rastogi, Vassilvitskii, "Connected Components in MapReduce and Beyond", SoCC
2014) rewires edges until every component is a star whose centre is its
smallest node. Each round is two aggregations and two joins; the edge set is
checkpointed every round so lineage stays short. No group of edges is ever
collected: a node of huge degree only contributes to a ``min`` aggregate,
which Spark combines per task before the shuffle.

Equality-based links (same text, same key) should be given as edges from each
member to a node for the shared value rather than as all member pairs, which
keeps the edge count linear in the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _oriented(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Undirected edges as ``(lo, hi)`` with ``lo < hi``, self loops removed."""
    return edges.select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi")).where(F.col("lo") != F.col("hi"))


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        e.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    )
    m = both.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m"))
    out = both.join(m, "u").where(F.col("v") > F.col("u")).select("v", "m")
    return _oriented(out, "v", "m")  # repeats go at the end of the round


def _small_star(e: DataFrame) -> DataFrame:
    # Every edge as (u, v) with v < u: u's smaller neighbours.
    oriented = e.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    m = oriented.groupBy("u").agg(F.min("v").alias("m"))
    to_min = oriented.join(m, "u").select("v", "m")
    centre = m.select(F.col("u").alias("v"), "m")
    return _oriented(to_min.unionByName(centre), "v", "m").distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every leaf (``hi``) has one centre (``lo``) and no leaf is itself a centre."""
    sides = e.select(F.col("hi").alias("n"), F.lit(1).alias("as_leaf")).unionByName(
        e.select(F.col("lo").alias("n"), F.lit(0).alias("as_leaf"))
    )
    per_node = sides.groupBy("n").agg(F.sum("as_leaf").alias("centres"), F.min("as_leaf").alias("only_leaf"))
    unsettled = (F.col("centres") > 1) | ((F.col("centres") > 0) & (F.col("only_leaf") == 0))
    return per_node.where(unsettled).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node; ``component`` is the smallest node id of its component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst``. Node
    ids are any orderable type (strings compare by code point). Requires a
    checkpoint folder on the session (see ``starloom.session.checkpoint_dir``).
    """
    e = _oriented(edges, "src", "dst").distinct().checkpoint()
    while not _is_star_forest(e):
        e = _small_star(_large_star(e)).checkpoint()
    leaf_to_centre = e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    all_nodes = nodes.select("node").unionByName(edges.select(F.col("src").alias("node"))).unionByName(
        edges.select(F.col("dst").alias("node"))
    ).distinct()
    return all_nodes.join(leaf_to_centre, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
