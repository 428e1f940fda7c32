"""Cluster near-duplicate links into connected components.

Exact duplicates are first collapsed into a single node so that they are never compared with each other. The alternating
large-star/small-star algorithm (Kiveris et al., 2014) then finds the connected components in a small number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrank.operators.joins import lookup_join
from kinrank.session import materialise


def collapse_duplicates(members: DataFrame, *shared_columns: str) -> DataFrame:
    """Deduplicate by ``digest``, returning one row each with ``node``, ``first_id``, ``copies`` and ``shared_columns``.

    Nodes are numbered in order of their smallest member ``id``. Rows with a null digest are dropped.
    """
    grouped = members.filter(F.col("digest").isNotNull()).groupBy("digest")
    nodes = grouped.agg(
        F.min("id").alias("first_id"),
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in shared_columns),
    )
    sorted_nodes = nodes.orderBy(F.asc_nulls_last("first_id"), "digest")
    return materialise(sorted_nodes.withColumn("node", F.monotonically_increasing_id()))


def expand_duplicates(
    members: DataFrame, nodes: DataFrame, roots: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Add ``component_id`` and ``n_links`` to every member, using the nodes' roots and partial link counts.

    A member's exact duplicates also count as links. Members with a null digest have no links.
    """
    root_ids = nodes.select(
        F.col("node").alias("root"), F.col("first_id").alias("root_id")
    )
    link_totals = link_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_stats = nodes.join(
        lookup_join(roots, root_ids, ["root"]), "node", "left"
    ).join(link_totals, "node", "left")
    node_stats = node_stats.select(
        "digest",
        F.coalesce("root_id", "first_id").alias("component_id"),
        (F.col("copies") - 1 + F.nvl("n_links", F.lit(0))).alias("n_links"),
    )
    labelled = lookup_join(
        members, materialise(node_stats.filter(F.col("n_links") > 0)), ["digest"]
    )
    return labelled.withColumns(
        {
            "component_id": F.nvl("component_id", "id"),
            "n_links": F.nvl("n_links", F.lit(0)),
        }
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in ``(node, other)`` links. A component's root is its smallest node."""
    edges = materialise(_orient_edges(links, "node", "other"))
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)))
    return edges


def _orient_edges(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    without_self_loops = links.filter(F.col(src_col) != F.col(dst_col))
    return without_self_loops.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("smallest"))
        .withColumnRenamed("node", "root")
    )
    rewired = lookup_join(edges, min_neighbours, ["root"]).withColumn(
        "smallest", F.nvl("smallest", "root")
    )
    return _orient_edges(rewired, "node", "smallest")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    rewired_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return _orient_edges(
        lookup_join(edges, min_neighbours, ["node"]).withColumn("moved", rewired_node),
        "moved",
        "smallest",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select("node", F.lit(True).alias("has_root")).union(
        edges.select("root", F.lit(False))
    )
    node_flags = endpoints.groupBy("node").agg(
        (F.max("has_root") & (F.count("*") > 1)).alias("is_inner")
    )
    return node_flags.filter("is_inner").count() == 0
