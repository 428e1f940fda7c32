"""Near-duplicate vector detection with NN-descent (Dong, Charikar and Li, 2011).

Each vector keeps a short list of the nearest neighbours found so far. The lists are initialised from the cells (hash
buckets) of a few random-hyperplane LSH tables. Each round then compares vectors that share a neighbour, until the lists
converge. All pairs in a cell are compared regardless of its size, in tiles of bounded size. A *link* is a pair whose
cosine similarity meets the threshold. A list that contains only links is saturated, and its size is doubled. Vectors
that saturate the maximum list size are marked ``crowded`` and compared exhaustively, in tiles, with the other crowded
vectors in their component, so the list size never truncates the results.

Recall is estimated in two ways, both with a fixed sample size. An audit compares a sample of vectors with all others in
one scan. In addition, *probes* (sampled vectors rotated to just within the threshold) are added to the search, so any
dataset has known links to find. Probe recall is logged after every step, and more tables are added only while recall is
too low. Probes are excluded from the output, and every reported link is computed in double precision.
"""

from __future__ import annotations

import logging
import math
import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinrank.functions.vectors import from_matrix
from kinrank.llm.components import (
    connected_components,
    collapse_duplicates,
    expand_duplicates,
)
from kinrank.llm.tiles import (
    TILE_REPORT_SCHEMA,
    assign_tiles,
    find_local_roots,
    build_tile_report,
    split_tile_sides,
)
from kinrank.operators.joins import lookup_join
from kinrank.session import materialise, temporary_scratch

logger = logging.getLogger(__name__)

# Target vectors per LSH cell, and target miss rate for pairs at the threshold when adding more tables.
SEED_CELL_ROWS = 256
SEED_MISS_RATE = 0.005

# A round over all changed lists runs only if it will find at least this fraction of the missing probes.
MIN_ROUND_GAIN = 0.3

# Approximate maximum size of a panel: the block of vectors a task handles on either side of a comparison.
PANEL_ROWS = 1024

# Angle between a probe and its source vector, as a fraction of the threshold angle.
PROBE_ANGLE = 0.995

# Similarity floor for a list that still accepts any neighbour; lower than any cosine.
NO_THRESHOLD = -2.0

# A neighbour list entry. A null cosine marks a connectivity edge, which only records that the two nodes are in the same
# component. A node is crowded if its links saturate the maximum list size.
EDGES_SCHEMA = "node bigint, other bigint, cosine double, crowded boolean"

# Edges record the step that found them: 0 for the latest tables, then one per round. Older edges get this value.
SETTLED = -1

RECALL_COLUMNS = ("audited_recall", "probe_recall")


@dataclass(frozen=True)
class Descent:
    """Configuration for the NN-descent search.

    Neighbour lists start with ``n_neighbours`` entries from ``start_tables`` LSH tables and grow to ``max_neighbours``.
    Recall is estimated from about ``audit_rows`` distinct vectors and about ``n_probes`` probes. While either recall is
    below ``min_recall`` the search is extended, up to ``max_attempts`` attempts in total. An ``exact`` search puts all
    vectors in one cell instead: it finds every link, but takes quadratic time.
    """

    threshold: float = 0.95
    n_neighbours: int = 8
    max_neighbours: int = 64
    audit_rows: int = 1024
    min_recall: float = 0.99
    max_attempts: int = 4
    seed: int = 0
    n_probes: int = 256
    exact: bool = False
    start_tables: int = 2


def link_vectors(embeddings: DataFrame, settings: Descent = Descent()) -> DataFrame:
    """Cluster ``(vec_id, embedding)`` rows into connected components of near-duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id``, ``kept`` and the ``RECALL_COLUMNS`` for each input row.

    Two vectors are linked if their cosine similarity is at least the threshold. ``component_id`` is the smallest id in
    the component, and the row with that id is kept. ``audited_recall`` is the mean fraction of true links found for the
    audited vectors that have any, excluding exact duplicates, or null if none do. ``probe_recall`` is the fraction of
    probe links found. A warning is issued if either recall stays too low.

    A vector that is null, empty or zero, or contains a null or non-finite element, has no links, and vectors of
    different dimensions are never linked. Each row counts separately: duplicate rows link to each other, and a row with
    a null id never supplies a ``component_id`` and is not kept. Ties in a neighbour list go to the lower id. Other
    columns are ignored, and empty input gives empty output.
    """
    if (
        not 0 < settings.threshold < 1
        or not 1 <= settings.n_neighbours <= settings.max_neighbours
    ):
        raise ValueError(
            "threshold must lie between 0 and 1, and n_neighbours between 1 and max_neighbours"
        )
    if min(settings.audit_rows, settings.n_probes, settings.start_tables) < 1:
        raise ValueError("audit_rows, n_probes and start_tables must be at least 1")
    # Float vectors are shuffled as float32 and only upcast to double in the tasks that compare them.
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    digest = F.struct(
        F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
    )
    members = embeddings.select(
        F.col("vec_id").alias("id"),
        F.when(_is_valid_vector(vector), digest).alias("digest"),
        vector.alias("vector"),
    )
    with temporary_scratch(embeddings.sparkSession) as materialise_result:
        nodes = collapse_duplicates(members, "vector")
        roots, counts, recalls = _search(nodes, settings)
        labelled = materialise_result(
            expand_duplicates(members.drop("vector"), nodes, roots, counts)
        )

    is_kept = F.nvl(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept")
    recall_columns = (
        F.lit(recall).cast("double").alias(name)
        for name, recall in zip(RECALL_COLUMNS, recalls)
    )
    return labelled.select(
        F.col("id").alias("vec_id"), "n_links", "component_id", is_kept, *recall_columns
    )


def _search(
    nodes: DataFrame, settings: Descent
) -> tuple[DataFrame, DataFrame, tuple[float | None, float | None]]:
    """Run the search and return the component roots, the link counts, and the final audited and probe recalls."""
    sample = _sample_nodes(nodes, settings.audit_rows, settings.seed)
    probes = _build_probes(nodes, settings)
    all_nodes = nodes.select("node", "vector").union(probes)
    graph = None
    n_planes = math.ceil(math.log2(max(all_nodes.count() / SEED_CELL_ROWS, 2)))
    table_ids = range(settings.start_tables)
    for attempts_left in reversed(range(max(settings.max_attempts, 1))):
        previous_graph = (
            None if graph is None else graph.withColumn("step", F.lit(SETTLED))
        )
        graph = _refine_graph(
            previous_graph,
            _build_lsh_cells(all_nodes, settings, n_planes, table_ids),
            all_nodes,
            settings,
        )
        graph, probe_recall = _descend(
            all_nodes,
            graph,
            probes,
            settings,
            _measure_probe_recall(probes, graph, f"{table_ids.stop} tables"),
        )
        worst_recall = 1.0 if probe_recall is None else probe_recall
        if worst_recall >= settings.min_recall or not attempts_left:
            extra_table_ids = range(
                table_ids.stop, _tables_needed(1.0, n_planes, settings)
            )
            graph = _search_dense_cells(
                all_nodes, graph, settings, n_planes, extra_table_ids
            )
            roots, counts = _keep_links(graph, nodes, settings)
            recalls = _audit(sample, nodes, counts, settings.threshold), probe_recall
            if (
                worst_recall := min(
                    recall for recall in (*recalls, 1.0) if recall is not None
                )
            ) >= settings.min_recall:
                break
        table_ids = range(
            table_ids.stop,
            table_ids.stop + _tables_needed(1 - worst_recall, n_planes, settings),
        )
    else:
        warnings.warn(
            f"the audit found only {worst_recall:.1%} of its links; an exact search misses none",
            stacklevel=3,
        )
    return roots, counts, recalls


def _is_valid_vector(vector: Column) -> Column:
    # Spark orders NaN above infinity, so it fails this comparison too.
    return F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )


def _tables_needed(miss_rate: float, n_planes: int, settings: Descent) -> int:
    """Return how many more tables (at least 1) reduce ``miss_rate`` at the threshold to ``SEED_MISS_RATE``."""
    collision_prob = (1 - math.acos(settings.threshold) / math.pi) ** n_planes
    return max(
        math.ceil(
            math.log(SEED_MISS_RATE / max(miss_rate, SEED_MISS_RATE))
            / math.log1p(-collision_prob)
        ),
        1,
    )


def _build_lsh_cells(
    nodes: DataFrame, settings: Descent, n_planes: int, table_ids: range
) -> DataFrame:
    """Return ``(cell, node)`` rows that bucket the vectors by their hyperplane signature in each LSH table."""
    if settings.exact:
        return nodes.select(F.size("vector").alias("cell"), "node")

    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, unit_vectors in _iter_panels(batches):
            dim = unit_vectors.shape[1]
            rngs = (
                np.random.default_rng([settings.seed, 2, table_id])
                for table_id in table_ids
            )
            planes = np.hstack([rng.standard_normal((dim, n_planes)) for rng in rngs])
            hashes = (unit_vectors @ planes > 0).reshape(-1, n_planes) @ (
                1 << np.arange(n_planes)
            )
            signatures = pa.ListArray.from_arrays(
                np.arange(len(rows) + 1) * len(table_ids), hashes
            )
            yield pa.record_batch(
                {
                    "node": rows["node"],
                    "width": np.full(len(rows), dim),
                    "patterns": signatures,
                }
            )

    hashed = nodes.select("node", "vector").mapInArrow(
        compute_signatures, "node long, width long, patterns array<long>"
    )
    exploded = hashed.select(
        "node", "width", F.posexplode("patterns").alias("table", "pattern")
    )
    return exploded.select(
        F.xxhash64("width", "table", "pattern").alias("cell"), "node"
    )


def _descend(
    nodes: DataFrame,
    graph: DataFrame,
    probes: DataFrame,
    settings: Descent,
    probe_recall: float | None,
) -> tuple[DataFrame, float | None]:
    """Compare neighbours of neighbours until the lists converge. Return the graph and the updated probe recall.

    The pivots of a round are the nodes that gained a close neighbour, meaning one within twice the threshold angle. If
    there are none and probes are still missing, all nodes with changed lists may become pivots. That shuffles every
    vector many times and does not help on unstructured data, so the number of probes it would find is checked first.
    """
    is_close = F.col("cosine") >= 2 * settings.threshold**2 - 1
    last_round = last_full_round = SETTLED
    while True:
        neighbours = graph.where(F.col("cosine").isNotNull())
        max_steps = (
            neighbours.where("not crowded")
            .agg(F.max("step"), F.max(F.when(is_close, F.col("step"))))
            .first()
        )
        latest_step, latest_close_step = (
            last_round if step is None else max(step, last_round) for step in max_steps
        )
        if latest_close_step > last_round:
            cells = _build_neighbour_cells(
                neighbours, is_close & (F.col("step") > last_round)
            )
        elif probe_recall is None or 1 - probe_recall <= SEED_MISS_RATE:
            return graph, probe_recall
        else:
            cells = _build_neighbour_cells(neighbours, F.col("step") > last_full_round)
            last_full_round = latest_step
            if _reachable_probe_fraction(probes, graph, cells) < MIN_ROUND_GAIN:
                return graph, probe_recall
        graph, last_round = (
            _refine_graph(graph, cells.distinct(), nodes, settings, latest_step + 1),
            latest_step,
        )
        probe_recall = _measure_probe_recall(probes, graph, "a round of descent")


def _build_neighbour_cells(neighbours: DataFrame, is_new_edge: Column) -> DataFrame:
    """Return ``(cell, node)`` rows, with duplicates, grouping each pivot with its forward and reverse neighbours.

    Pivots whose neighbourhoods have the same MinHash tend to overlap heavily, so they share a cell.
    """
    min_hash = F.min(F.least(F.xxhash64("node"), F.xxhash64("other"))).alias("cell")
    pivots = neighbours.where("not crowded").groupBy(F.col("node").alias("centre"))
    pivots = materialise(
        pivots.agg(min_hash, F.max(is_new_edge).alias("gained")).where("gained")
    )
    symmetric_edges = neighbours.selectExpr(
        "stack(2, node, other, other, node) as (centre, node)"
    )
    return (
        lookup_join(symmetric_edges, pivots, ["centre"], "inner")
        .select("cell", "node")
        .union(pivots.select("cell", "centre"))
    )


def _reachable_probe_fraction(
    probes: DataFrame, graph: DataFrame, cells: DataFrame
) -> float:
    """Return the fraction of missing probes that share a cell with their source vector."""
    missing = materialise(
        probes.select("node").join(_found_probes(graph), "node", "left_anti")
    )
    endpoints = missing.selectExpr(
        "node as probe", "explode(array(node, -1 - node)) as node"
    )
    endpoint_counts = (
        lookup_join(cells, endpoints, ["node"], "inner")
        .groupBy("probe", "cell")
        .agg(F.count_distinct("node").alias("n_ends"))
    )
    return endpoint_counts.where("n_ends = 2").select("probe").distinct().count() / max(
        missing.count(), 1
    )


def _search_dense_cells(
    nodes: DataFrame,
    graph: DataFrame,
    settings: Descent,
    n_planes: int,
    table_ids: range,
) -> DataFrame:
    """Search the cells of extra LSH tables that contain a crowded node, since crowded nodes are never pivots."""
    crowded_nodes = graph.where("crowded").select("node")
    if settings.exact or not table_ids or crowded_nodes.isEmpty():
        return graph
    cells = materialise(_build_lsh_cells(nodes, settings, n_planes, table_ids))
    dense_cells = materialise(
        cells.join(crowded_nodes, "node", "left_semi").select("cell").distinct()
    )
    return _refine_graph(
        graph, lookup_join(cells, dense_cells, ["cell"], "left_semi"), nodes, settings
    )


def _refine_graph(
    graph: DataFrame | None,
    cells: DataFrame,
    nodes: DataFrame,
    settings: Descent,
    step: int = 0,
) -> DataFrame:
    """Compare all vectors that share a cell and merge the new edges, tagged with ``step``, into the graph.

    A node with a full list gets a similarity ``floor``, which prunes candidates worse than all its current neighbours.
    Small cells are sent to Python in bundles. The lists of nodes outside the cells are copied without re-ranking.
    """
    if graph is None:
        cells = materialise(cells.withColumn("floor", F.lit(NO_THRESHOLD)))
    else:
        floor = F.when(
            F.count("cosine") >= settings.n_neighbours,
            F.least(F.min("cosine"), F.lit(settings.threshold)),
        )
        floors = graph.groupBy("node").agg(floor.alias("floor"))
        cells = materialise(
            cells.join(floors, "node", "left").fillna(NO_THRESHOLD, "floor")
        )
    shared_bundle = F.pmod(F.xxhash64("cell"), F.lit(cells.count() // PANEL_ROWS + 1))
    bundle = F.when(F.col("tile.high") == 0, shared_bundle).otherwise(F.col("cell"))
    tiles = _cell_tiles(cells, nodes).withColumns(
        {"bundle": bundle, "width": F.size("vector")}
    )
    bundles = tiles.groupBy("bundle", "width", "tile")
    new_edges = bundles.applyInArrow(
        lambda rows: _compare_tiles(rows, settings), EDGES_SCHEMA
    ).withColumn("step", F.lit(step))
    if graph is None:
        return materialise(_select_top_neighbours(new_edges, settings))
    affected_edges, unaffected_edges = (
        graph.join(cells.select("node"), "node", how)
        for how in ("left_semi", "left_anti")
    )
    return materialise(
        _select_top_neighbours(
            new_edges.unionByName(affected_edges), settings
        ).unionByName(unaffected_edges)
    )


def _select_top_neighbours(candidates: DataFrame, settings: Descent) -> DataFrame:
    """Keep each node's connectivity edges and nearest neighbours, deduplicated to the earliest ``step``."""
    node_window = Window.partitionBy("node")
    is_link = F.col("cosine") >= settings.threshold
    edges = candidates.repartition("node").groupBy(
        "node", "other", F.col("cosine").isNull()
    )
    edges = edges.agg(
        F.max("cosine").alias("cosine"),
        F.min("step").alias("step"),
        F.max("crowded").alias("crowded"),
    )
    ranked = edges.select(
        "node",
        "other",
        "cosine",
        "step",
        F.row_number()
        .over(node_window.orderBy(F.desc("cosine"), "other"))
        .alias("rank"),
        F.count_if(is_link).over(node_window).alias("n_links"),
        F.max("crowded").over(node_window).alias("crowded"),
    )
    n_links = F.least("n_links", F.lit(settings.max_neighbours)).cast("int")
    is_crowded = F.col("crowded") | (n_links == settings.max_neighbours)
    is_top_neighbour = (
        F.col("rank") <= F.lit(_neighbour_list_sizes(settings))[n_links]
    ) & (is_link | ~is_crowded)
    selected = ranked.where(F.col("cosine").isNull() | is_top_neighbour)
    return selected.select(
        "node", "other", "cosine", "step", is_crowded.alias("crowded")
    )


def _cell_tiles(cells: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign vectors to tiles so that every pair sharing a cell is compared. Large cells are split into panels.

    A cluster of near-duplicates produces a large cell in every LSH table. To avoid repeating those comparisons, each
    node's largest cell is its ``home``, where nodes with the same home are compared. In each cell, the largest group of
    nodes sharing a different home (the guests) gets separate panels. These are compared with the cell's other (host)
    panels, but not with each other.
    """
    large_cells = materialise(
        cells.groupBy("cell")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > PANEL_ROWS)
    )
    cell_vectors = lookup_join(cells, nodes.select("node", "vector"), ["node"], "inner")
    panel = partner = F.lit(0)
    if not large_cells.isEmpty():
        members = lookup_join(cells, large_cells, ["cell"], "inner")
        home_cells = materialise(
            members.groupBy("node").agg(
                F.max(F.struct("size", "cell"))["cell"].alias("home")
            )
        )
        home_groups = members.join(home_cells, "node").groupBy(
            "cell", "size", F.col("home").alias("party")
        )
        home_groups = home_groups.agg(
            F.count_if(F.col("home") != F.col("cell")).alias("n_guests")
        )
        layouts = home_groups.groupBy("cell", "size").agg(
            F.max(F.struct("n_guests", "party")).alias("largest")
        )
        layouts = materialise(layouts.select("cell", "size", "largest.*"))
        cell_vectors = lookup_join(
            lookup_join(cell_vectors, home_cells, ["node"], keys_as_in=cells),
            layouts,
            ["cell"],
            keys_as_in=cells,
        )

        is_guest = (F.col("home") == F.col("party")) & (F.col("n_guests") > 0)
        n_host_panels = F.nvl(
            F.ceil((F.col("size") - F.col("n_guests")) / PANEL_ROWS), F.lit(1)
        )
        n_guest_panels = F.nvl(F.ceil(F.col("n_guests") / PANEL_ROWS), F.lit(0))
        node_hash = F.xxhash64("node")
        panel = F.when(
            is_guest, n_host_panels + F.pmod(node_hash, n_guest_panels)
        ).otherwise(F.pmod(node_hash, n_host_panels))
        n_partners = F.when(is_guest, n_host_panels).otherwise(
            n_host_panels + n_guest_panels
        )
        cell_vectors = cell_vectors.where(n_host_panels > 0)
        partner = F.explode(F.sequence(F.lit(0), n_partners - 1))
    assignments = cell_vectors.select(
        *cells.columns, "vector", panel.alias("panel"), partner.alias("partner")
    )
    return assign_tiles(assignments).drop("panel", "partner")


def _neighbour_list_sizes(settings: Descent) -> np.ndarray:
    """Return list sizes indexed by link count. The size doubles while saturated, up to ``max_neighbours``."""
    n_links = np.arange(settings.max_neighbours + 1)
    doublings = np.ceil(np.log2(n_links // settings.n_neighbours + 1)).astype(np.int64)
    return np.minimum(settings.n_neighbours << doublings, settings.max_neighbours)


def _compare_tiles(bundle: pa.Table, settings: Descent) -> pa.Table:
    """Return the edges (``EDGES_SCHEMA``) found in a bundle of tiles, each from a different cell."""
    bundle = bundle.sort_by([("cell", "ascending"), ("node", "ascending")])
    columns = [
        _normalize_rows(bundle["vector"]),
        *(bundle[name].to_numpy() for name in ("node", "floor", "left", "right")),
    ]
    cell_offsets = np.unique(bundle["cell"].to_numpy(), return_index=True)[1]
    tiles = zip(*(np.split(column, cell_offsets[1:]) for column in columns))
    edge_batches = [
        edges for tile in tiles for edges in _iter_tile_edges(*tile, settings)
    ]
    nodes, neighbours, cosines, is_crowded = map(np.concatenate, zip(*edge_batches))
    return pa.table(
        {
            "node": nodes,
            "other": neighbours,
            "cosine": pa.array(cosines, from_pandas=True),
            "crowded": is_crowded,
        }
    )


def _iter_tile_edges(
    unit_vectors: np.ndarray,
    nodes: np.ndarray,
    floors: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    settings: Descent,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield connectivity edges to the tile's local roots, then each node's nearest neighbours on the opposite side.

    A crowded node gets only the connectivity edge, as its links are counted separately. Probes never connect components.
    """
    left = np.flatnonzero(left)
    right = np.flatnonzero(right)
    cosines = unit_vectors[left] @ unit_vectors[right].T
    directions = [(left, right, cosines)]
    if np.array_equal(left, right):
        np.fill_diagonal(cosines, -np.inf)
    else:
        directions.append((right, left, cosines.T))
    adjacency, (rows, cols) = np.zeros((len(nodes), len(nodes)), bool), np.nonzero(
        cosines >= settings.threshold
    )
    adjacency[left[rows], right[cols]] = True
    n_links = np.count_nonzero(adjacency | adjacency.T, axis=1)
    is_crowded = n_links >= settings.max_neighbours

    roots = find_local_roots(nodes, adjacency & (nodes >= 0) & (nodes >= 0)[:, None])
    needs_root_edge = (roots != np.arange(len(nodes))) | is_crowded
    yield nodes[needs_root_edge], nodes[roots[needs_root_edge]], np.full(
        needs_root_edge.sum(), np.nan
    ), is_crowded[needs_root_edge]
    for src, dst, scores in directions:
        uncrowded = src[~is_crowded[src]]
        scores = scores[~is_crowded[src]]
        if scores.size:
            is_top_k = _top_k_mask(
                scores, _neighbour_list_sizes(settings)[n_links[uncrowded]]
            )
            rows, cols = np.nonzero(is_top_k & (scores >= floors[uncrowded, None]))
            yield nodes[uncrowded[rows]], nodes[dst[cols]], scores[
                rows, cols
            ], np.zeros(len(rows), bool)


def _top_k_mask(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a mask of the ``counts[i]`` highest values in each row ``i``. Ties go to the lowest column index."""
    kth_largest = np.sort(values)[
        np.arange(len(values)), -np.minimum(counts, values.shape[1]), None
    ]
    mask = values >= kth_largest
    for row in np.flatnonzero((n_selected := np.count_nonzero(mask, axis=1)) > counts):
        mask[
            row,
            np.flatnonzero(values[row] == kth_largest[row])[
                counts[row] - n_selected[row] :
            ],
        ] = False
    return mask


def _keep_links(
    graph: DataFrame, nodes: DataFrame, settings: Descent
) -> tuple[DataFrame, DataFrame]:
    """Return the connected component roots of the link graph and each node's link count, excluding probes."""
    graph = graph.where(F.col("node") >= 0)
    is_link = (F.col("cosine") >= settings.threshold) & (F.col("other") >= 0)
    roots = connected_components(graph.where(is_link | F.col("cosine").isNull()))

    # A link with an uncrowded endpoint is in that endpoint's list. Links between crowded nodes are counted in tiles.
    links = graph.where(is_link & ~F.col("crowded")).selectExpr(
        "stack(2, node, other, other, node) as (node, other)"
    )
    copy_counts = nodes.select(
        F.col("node").alias("other"), F.col("copies").alias("n_links")
    )
    counts = lookup_join(
        links.distinct(), copy_counts, ["other"], keys_as_in=links
    ).select("node", "n_links")
    crowded_nodes = graph.where("crowded").select("node")
    if not crowded_nodes.isEmpty():
        crowded_vectors = nodes.join(crowded_nodes, "node", "left_semi").join(
            roots, "node", "left"
        )
        crowded_vectors = materialise(
            crowded_vectors.select(
                "node", "copies", "vector", F.nvl("root", "node").alias("root")
            )
        )
        counts = counts.union(
            _count_exact_links(crowded_vectors, settings.threshold).select(
                "node", "n_links"
            )
        )
    return roots, materialise(
        counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    )


def _count_exact_links(crowded_vectors: DataFrame, threshold: float) -> DataFrame:
    def count_tile_links(tile: pa.Table) -> pa.Table:
        unit_vectors, (left, right) = _normalize_rows(tile["vector"]), split_tile_sides(
            tile
        )
        return build_tile_report(
            tile, unit_vectors[left] @ unit_vectors[right].T >= threshold
        )

    panel_counts = crowded_vectors.groupBy("root").agg(
        F.ceil(F.count("*") / PANEL_ROWS).alias("n_panels")
    )
    assignments = lookup_join(crowded_vectors, panel_counts, ["root"]).withColumn(
        "panel", F.pmod(F.xxhash64("node"), "n_panels")
    )
    tiles = assign_tiles(
        assignments.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.col("n_panels") - 1))
        )
    )
    return tiles.groupBy("root", "tile").applyInArrow(
        count_tile_links, TILE_REPORT_SCHEMA
    )


def _sample_nodes(nodes: DataFrame, n_rows: int, seed: int) -> DataFrame:
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), "digest"), F.lit(max(nodes.count(), 1))
    )
    return nodes.where(hash_bucket < n_rows)


def _build_probes(nodes: DataFrame, settings: Descent) -> DataFrame:
    """Return ``(node, vector)`` rows for rotated copies of sampled vectors. Node ``n``'s probe has id ``-1 - n``."""
    angle = PROBE_ANGLE * math.acos(settings.threshold)

    def rotate_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, unit_vectors in _iter_panels(batches):
            node_ids = rows["node"].to_numpy()
            orthogonal = np.array(
                [
                    np.random.default_rng([settings.seed, 1, node]).normal(
                        size=len(unit_vectors.T)
                    )
                    for node in node_ids
                ]
            )
            orthogonal -= (orthogonal * unit_vectors).sum(
                axis=1, keepdims=True
            ) * unit_vectors
            orthogonal /= np.maximum(
                np.linalg.norm(orthogonal, axis=1, keepdims=True), np.finfo(float).tiny
            )
            rotated = math.cos(angle) * unit_vectors + math.sin(angle) * orthogonal
            yield pa.record_batch(
                {"node": -1 - node_ids, "vector": from_matrix(rotated)}
            )

    sampled = _sample_nodes(nodes, settings.n_probes, settings.seed).select(
        "node", "vector"
    )
    probes = sampled.mapInArrow(rotate_vectors, "node bigint, vector array<double>")
    return materialise(
        probes.withColumn("vector", F.col("vector").cast(dict(nodes.dtypes)["vector"]))
    )


def _found_probes(graph: DataFrame) -> DataFrame:
    """Return the probes that have their source vector as a neighbour or are crowded."""
    return (
        graph.where("node < 0 and (other = -1 - node or crowded)")
        .select("node")
        .distinct()
    )


def _measure_probe_recall(
    probes: DataFrame, graph: DataFrame, step_name: str
) -> float | None:
    """Log and return the probe recall after the named step. Return None if there are no probes."""
    n_found = _found_probes(graph).count()
    n_probes = probes.count()
    logger.info(
        "after %s, %d of %d planted links are found", step_name, n_found, n_probes
    )
    return round(n_found / n_probes, 9) if n_probes else None


def _audit(
    sample: DataFrame, nodes: DataFrame, counts: DataFrame, threshold: float
) -> float | None:
    """Return the mean recall of a bounded sample against a brute-force scan, or None if the sample has no links."""
    sample_table = sample.select("node", "vector").toArrow().combine_chunks()
    panels = [
        (rows["node"].to_numpy(), unit_vectors)
        for rows, unit_vectors in _iter_panels(sample_table.to_batches())
    ]
    broadcast_queries = nodes.sparkSession.sparkContext.broadcast(panels)

    def count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, unit_vectors in _iter_panels(batches):
            for query_ids, query_vectors in broadcast_queries.value:
                if query_vectors.shape[1] == unit_vectors.shape[1]:
                    links = (query_vectors @ unit_vectors.T >= threshold) & (
                        query_ids[:, None] != rows["node"].to_numpy()
                    )
                    n_true = links @ rows["copies"].to_numpy()
                    yield pa.record_batch({"node": query_ids, "n_true": n_true}).filter(
                        n_true > 0
                    )

    partial_counts = nodes.select("node", "copies", "vector").mapInArrow(
        count_links, "node bigint, n_true bigint"
    )
    ground_truth = (
        partial_counts.groupBy("node")
        .agg(F.sum("n_true").alias("n_true"))
        .join(counts, "node", "left")
    )
    recall = ground_truth.agg(
        F.round(F.avg(F.nvl("n_links", F.lit(0)) / F.col("n_true")), 9)
    ).first()[0]
    broadcast_queries.destroy()
    return recall


def _iter_panels(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield panels of up to ``PANEL_ROWS`` rows of the same dimension, along with their L2-normalised vectors."""
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        for dim in np.unique(dims):
            rows = batch.filter(dims == dim)
            for start in range(0, len(rows), PANEL_ROWS):
                panel = rows.slice(start, PANEL_ROWS)
                yield panel, _normalize_rows(panel["vector"])


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = (
        pc.list_flatten(vectors)
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(vectors), -1)
    )
    # Scale by the largest absolute value first to avoid overflow and underflow when squaring.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
