"""Blocked pairwise comparison of nodes. Each task handles one tile, a pair of blocks (panels) of bounded size.

Instead of emitting pairs, a tile reports each node's link count and a representative of its local component. That is
enough to compute global link counts and connected components, and keeps the output linear in the number of nodes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_REPORT_SCHEMA = "node bigint, other bigint, n_links bigint"


def assign_tiles(rows: DataFrame) -> DataFrame:
    """Add the ``tile`` key for each row's ``panel`` and ``partner`` panel, and flags for the row's side of the tile.

    In a diagonal tile, every row is on both sides. Each pair of nodes is compared in at most one tile.
    """
    panel, partner = F.col("panel"), F.col("partner")
    tile = F.struct(
        F.least(panel, partner).alias("low"), F.greatest(panel, partner).alias("high")
    )
    return rows.withColumns(
        {"tile": tile, "left": panel <= partner, "right": panel >= partner}
    )


def split_tile_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a tile's left rows and right rows."""
    return np.flatnonzero(tile["left"].to_numpy()), np.flatnonzero(
        tile["right"].to_numpy()
    )


def build_tile_report(tile: pa.Table, link_mask: np.ndarray) -> pa.Table:
    """Summarise a left-by-right link matrix as ``TILE_REPORT_SCHEMA`` rows, one per node with at least one link."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    adjacency[np.ix_(*split_tile_sides(tile))] = link_mask
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    n_links = adjacency @ copies
    return pa.table(
        {
            "node": nodes,
            "other": nodes[find_local_roots(nodes, adjacency)],
            "n_links": n_links,
        }
    ).filter(n_links > 0)


def find_local_roots(nodes: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return, for each row of an adjacency matrix, the index of the smallest node in its connected component."""
    order = np.argsort(nodes)
    ranks = np.argsort(order)
    roots = np.arange(len(nodes))
    src, dst = (ranks[endpoints] for endpoints in np.nonzero(adjacency))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return order[roots[ranks]]
