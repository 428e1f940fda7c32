"""An exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

If ``A`` is the document-by-shingle incidence matrix, ``A Aᵀ`` holds the overlap of every document pair. Nearly all
overlaps fall below the bounds implied by the set sizes and are never computed:

1. Prefix filtering: two sets that reach the threshold ``t`` share one of the ``size - ceil(t * size) + 1`` rarest
   shingles of each. These prefixes come from corpus-wide document frequencies of the columns of ``A``. Most documents
   share no prefix column and are pruned. Any column order gives the same links, so a bounded list of very frequent
   columns is simply ordered last. These are never shuffled, so a footer common to all documents causes no skew.
2. Identical sets are deduplicated. The remaining rows are partitioned into bounded-size panels of similar rows.
3. A row is compared with another panel only if they share a prefix column and pass the size filter. Each tile (a pair
   of panels) is multiplied in one task, in strips of columns, and the summed overlaps are checked against the threshold.
4. Unless link counts are requested, a large group of near-duplicates is first connected through a few hub rows, with
   one tile per panel. Rows connected by this pass are not compared again.

Each tile emits per-node results rather than pairs. Shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrank.llm.batches import (
    lengths_to_offsets,
    pack,
    assign_ranges,
    run_start_mask,
    unique_with_offsets,
    split_words,
    iter_text_chunks,
    unpack,
    hash_windows,
    hash_words,
)
from kinrank.llm.components import (
    connected_components,
    collapse_duplicates,
    expand_duplicates,
)
from kinrank.llm.text import filter_by_keys, prepare_texts_for_arrow
from kinrank.llm.tiles import (
    TILE_REPORT_SCHEMA,
    assign_tiles,
    build_tile_report,
    split_tile_sides,
)
from kinrank.operators.joins import lookup_join
from kinrank.session import materialise, temporary_scratch

# Bytes of text per shingle hash range. This bounds the memory of the task that counts the range's columns.
RANGE_BYTES = 12 << 20
MIN_RANGES = 64

# A shingle is frequent if at least MIN_SCOUTED sampled documents contain it. The list is broadcast, at 8 bytes per entry.
SCOUTED_SHARE = 1 / 128
MIN_SCOUTED = 8
MAX_FREQUENT = 1 << 20

# Approximate limits on the number of rows and shingles in a panel; whichever is reached first applies.
PANEL_ROWS = 1024
MAX_ENTRIES_PER_PANEL = 1 << 19
STRIP_COLUMNS = 2048

# Similar rows spanning more than LARGE_GROUP_PANELS panels form a large group. Up to N_HUBS of them go to all its panels.
LARGE_GROUP_PANELS = 2
N_HUBS = 8

# Salt a large group's panels across this many lists to keep each list short.
PANEL_LISTS = 64

# A bucket holds one document block's entries in one column range. One bucket per block also lists the block's documents.
MEMBER_SCHEMA = "id bigint, text_hash bigint, digest binary, n_shingles bigint, frequent array<bigint>, n_spare bigint"
BUCKET_SCHEMA = f"block bigint, range bigint, members array<struct<{MEMBER_SCHEMA}>>, rows binary, cells binary"


def link_documents(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, count_links: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and, with ``count_links``, ``n_links`` for each document.

    A document's shingle set holds its distinct word ``n``-grams, with A to Z lowercased; a shorter text is one shingle.
    Two documents are linked if their Jaccard similarity is at least ``threshold``, compared exactly as a fraction.
    ``n_links`` counts the other directly linked rows, and ``component_id`` is the smallest id in the connected component.
    Counting links is quadratic in the size of a near-duplicate group; disabling it does not change the components.

    Texts that are null or have no words are never linked, and long texts are not truncated. Rows are treated
    individually: duplicate rows link to each other, and a row with a null id is linked as usual but never supplies the
    component id. Other columns are ignored, and empty input produces empty output.
    """
    linked = _link_rows(docs, n, threshold, count_links).withColumnRenamed(
        "id", "doc_id"
    )
    return linked.select(
        "doc_id", "n_shingles", "component_id", *(["n_links"] if count_links else [])
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each component found by ``link_documents``.

    Duplicate rows are reduced to one. If several distinct texts share a component's smallest id, all of them are kept.
    """
    linked = _link_rows(docs, n, threshold, count_links=False).filter(
        F.col("n_links") > 0
    )
    is_canonical = F.col("id").eqNullSafe(F.col("component_id")).alias("stays")
    decisions = linked.groupBy(
        F.struct("id", "text_hash").alias("key"), is_canonical
    ).count()
    decisions = materialise(decisions.filter("not stays or count > 1"))

    key = F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash")
    )
    unique_docs = filter_by_keys(docs, key, decisions.select("key"), "left_anti")
    duplicate_keys = decisions.filter("stays").select("key")
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_keys(docs, key, duplicate_keys).dropDuplicates(["doc_id", "text"])
    )


def build_shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words, text_indices = split_words(pc.ascii_lower(texts))
    n_words = np.bincount(text_indices, minlength=len(texts))
    # Zero-pad each text so that one shorter than n words still fills a window.
    padded = np.zeros(len(text_indices) + (n - 1) * len(texts), np.uint64)
    padded[np.arange(len(text_indices)) + (n - 1) * text_indices] = hash_words(words)
    windows = hash_windows(padded, n)

    n_windows = np.maximum(n_words - n + 1, n_words > 0)
    sorted_hashes = (
        np.sort(windows[start : start + count])
        for start, count in zip(lengths_to_offsets(n_words + n - 1), n_windows)
    )
    sets = [hashes[run_start_mask(hashes)] for hashes in sorted_hashes]
    return np.concatenate([windows[:0], *sets]), lengths_to_offsets(
        [len(shingles) for shingles in sets]
    )


def _link_rows(
    docs: DataFrame, n: int, threshold: float, count_links: bool
) -> DataFrame:
    """Assign each row a component. Without ``count_links``, a positive ``n_links`` only indicates that a link exists."""
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be at least 1, and threshold above 0 and at most 1")
    bound = Fraction(threshold).limit_denominator(1_000_000)
    texts = prepare_texts_for_arrow(docs).toDF("id", "text")

    with temporary_scratch(docs.sparkSession) as materialise_outside:
        members = _with_rare_columns(texts, n, bound)
        nodes = collapse_duplicates(members, "n_shingles", "columns")
        rows, pass_reports = _assign_panels(_assign_anchors(nodes)), []
        large_groups = rows.filter(F.col("n_panels") > LARGE_GROUP_PANELS)
        if not count_links and not large_groups.isEmpty():
            pass_reports.append(
                _multiply_tiles(
                    _route_through_hubs(large_groups), nodes, texts, n, bound
                )
            )
            rows = _assign_panels(
                _regroup_by_root(rows, connected_components(pass_reports[0]))
            )
        pass_reports.append(
            _multiply_tiles(_routes(rows, bound), nodes, texts, n, bound)
        )
        reports = reduce(DataFrame.union, pass_reports)
        roots = connected_components(reports)
        return materialise_outside(
            expand_duplicates(members.drop("columns"), nodes, roots, reports)
        )


def _compute_digests(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    sets = (shingles[start:stop] for start, stop in pairwise(offsets.tolist()))
    return pa.array(
        [xxhash.xxh3_128_digest(hashes) if len(hashes) else None for hashes in sets],
        pa.binary(),
    )


def _distinct_shingle_sets(texts: DataFrame, n: int) -> DataFrame:
    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles, offsets = build_shingle_sets(chunk["text"], n)
            yield pa.record_batch(
                {
                    "digest": _compute_digests(shingles, offsets),
                    "set": pack(shingles, offsets),
                }
            )

    return (
        texts.select("text")
        .mapInArrow(shingle_batches, "digest binary, set binary")
        .dropDuplicates(["digest"])
    )


def _find_frequent_shingles(texts: DataFrame, n: int) -> pa.Array:
    """Return up to ``MAX_FREQUENT`` frequent shingles, in descending order of sampled document frequency."""

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles, doc_freqs = np.unique(
                build_shingle_sets(chunk["text"], n)[0], return_counts=True
            )
            yield pa.record_batch(
                {"shingle": shingles.view(np.int64), "height": doc_freqs}
            )

    partial_counts = (
        texts.select("text")
        .sample(SCOUTED_SHARE, seed=0)
        .mapInArrow(count_shingles, "shingle bigint, height bigint")
    )
    frequent = (
        partial_counts.groupBy("shingle")
        .agg(F.sum("height").alias("height"))
        .filter(F.col("height") >= MIN_SCOUTED)
    )
    return (
        frequent.orderBy(F.desc("height"), "shingle")
        .limit(MAX_FREQUENT)
        .toArrow()["shingle"]
        .combine_chunks()
    )


def _with_rare_columns(texts: DataFrame, n: int, bound: Fraction) -> DataFrame:
    """Return each document's id, hashes, set size and the prefix ``columns`` it shares with other documents.

    A column id combines a hash range with 32 more bits of the shingle hash. A collision only makes it look less rare.
    """
    n_ranges = max(
        MIN_RANGES,
        math.ceil(
            (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / RANGE_BYTES
        ),
    )
    frequent = texts.sparkSession.sparkContext.broadcast(
        _find_frequent_shingles(texts, n)
    )

    def build_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, chunk in enumerate(
            iter_text_chunks(batches), TaskContext.get().partitionId() << 32
        ):
            yield _bucket_by_range(
                block, *_build_block_entries(chunk, n, frequent.value, bound), n_ranges
            )

    # Buckets refer to documents by position within a block. Sort so that a retried task produces the same blocks.
    sorted_texts = texts.withColumn(
        "text_hash", F.xxhash64("text")
    ).sortWithinPartitions("id", "text_hash")
    buckets = sorted_texts.mapInArrow(build_buckets, BUCKET_SCHEMA)
    counted = buckets.groupBy("range").applyInArrow(
        _count_columns, f"{BUCKET_SCHEMA}, heights binary"
    )
    prefixes = counted.groupBy("block").applyInArrow(
        _select_rarest_columns, f"{MEMBER_SCHEMA}, columns array<long>"
    )
    members = materialise(
        prefixes.withColumn("columns", F.concat("columns", "frequent")).drop(
            "frequent", "n_spare"
        )
    )
    frequent.destroy()
    return members


def _build_block_entries(
    chunk: pa.RecordBatch, n: int, frequent: pa.Array, bound: Fraction
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return a block's ``MEMBER_SCHEMA`` rows, plus the row index and shingle of each entry not in ``frequent``.

    A set's prefix omits its ``min_overlap - 1`` most frequent columns, where ``min_overlap`` is the smallest overlap that
    can form a link. Each member lists the frequent columns left in its prefix and how many other columns it can omit.
    """
    shingles, offsets = build_shingle_sets(chunk["text"], n)
    sizes = np.diff(offsets)
    columns = shingles.view(np.int64)
    rows = np.repeat(np.arange(len(chunk), dtype=np.uint32), sizes)
    ranks = pc.index_in(columns, frequent).fill_null(-1).to_numpy()
    is_frequent = ranks >= 0
    n_spare = np.maximum(-(-sizes * bound.numerator // bound.denominator) - 1, 0)
    members = {
        "id": chunk["id"],
        "text_hash": chunk["text_hash"],
        "digest": _compute_digests(shingles, offsets),
        "n_shingles": sizes,
        "frequent": _drop_most_frequent(
            rows[is_frequent], columns[is_frequent], -ranks[is_frequent], n_spare
        ),
        "n_spare": np.maximum(
            n_spare - np.bincount(rows[is_frequent], minlength=len(chunk)), 0
        ),
    }
    return pa.record_batch(members), rows[~is_frequent], shingles[~is_frequent]


def _bucket_by_range(
    block: int,
    members: pa.RecordBatch,
    rows: np.ndarray,
    shingles: np.ndarray,
    n_ranges: int,
) -> pa.RecordBatch:
    range_ids = assign_ranges(shingles, n_ranges)
    order = np.argsort(range_ids.astype(np.min_scalar_type(n_ranges)), kind="stable")
    ranges, offsets = (
        unique_with_offsets(range_ids[order])
        if len(order)
        else ([block % n_ranges], np.zeros(2, int))
    )
    member_counts = len(members) * (
        np.arange(len(ranges))
        == xxhash.xxh3_64_intdigest(str(block).encode()) % len(ranges)
    )
    return pa.record_batch(
        {
            "block": np.full(len(ranges), block),
            "range": ranges,
            "members": pa.ListArray.from_arrays(
                lengths_to_offsets(member_counts), members.to_struct_array()
            ),
            "rows": pack(rows[order], offsets),
            "cells": pack(shingles.astype(np.uint32)[order], offsets),
        }
    )


def _count_columns(parcels: pa.Table) -> pa.Table:
    """Add the document frequency of each entry's column as ``heights``, and drop columns that occur only once."""
    cells, offsets = unpack(parcels["cells"], np.uint32)
    by_column = np.sort(cells.astype(np.int64) << 32 | np.arange(len(cells)))
    counts = np.diff(unique_with_offsets(by_column >> 32)[1])
    doc_freqs = np.empty(len(cells), np.uint32)
    doc_freqs[by_column.astype(np.uint32)] = np.repeat(counts, counts)
    shared_indices = np.flatnonzero(doc_freqs > 1)
    entries = {
        "rows": unpack(parcels["rows"], np.uint32)[0],
        "cells": cells,
        "heights": doc_freqs,
    }
    shared_entries = {
        name: pack(values[shared_indices], np.searchsorted(shared_indices, offsets))
        for name, values in entries.items()
    }
    return pa.table(
        {
            **{name: parcels[name] for name in ("block", "range", "members")},
            **shared_entries,
        }
    )


def _select_rarest_columns(parcels: pa.Table) -> pa.Table:
    """Add each member's prefix ``columns``. Unshared shingles are the rarest, so only shared ones are trimmed."""
    members = pa.Table.from_struct_array(pc.list_flatten(parcels["members"]))
    rows, offsets = unpack(parcels["rows"], np.uint32)
    doc_freqs = unpack(parcels["heights"], np.uint32)[0]
    columns = (
        np.repeat(parcels["range"].to_numpy() << 32, np.diff(offsets))
        | unpack(parcels["cells"], np.uint32)[0]
    )
    return members.append_column(
        "columns",
        _drop_most_frequent(rows, columns, doc_freqs, members["n_spare"].to_numpy()),
    )


def _drop_most_frequent(
    rows: np.ndarray, columns: np.ndarray, heights: np.ndarray, n_spare: np.ndarray
) -> pa.Array:
    """Return each row's list of columns without its ``n_spare`` most frequent ones, as ranked by ``heights``."""
    prefix_lengths = np.maximum(np.bincount(rows, minlength=len(n_spare)) - n_spare, 0)
    candidates = np.flatnonzero(prefix_lengths[rows])
    order = candidates[
        np.lexsort((columns[candidates], heights[candidates], rows[candidates]))
    ]
    ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
    return pa.ListArray.from_arrays(
        lengths_to_offsets(prefix_lengths),
        columns[order[ranks < prefix_lengths[rows[order]]]],
    )


def _assign_anchors(nodes: DataFrame) -> DataFrame:
    """Return the candidate nodes with their shared ``columns``, an ``anchor``, and ``root`` set to the node itself.

    The anchor is the most frequent prefix column, which near-duplicates usually have in common. Partitioning by it
    leaves each row with few partner panels.
    """
    entries = nodes.select(
        "node", "n_shingles", F.explode(F.array_distinct("columns")).alias("column")
    )
    doc_freqs = (
        entries.groupBy("column")
        .agg(F.count("*").alias("height"))
        .filter(F.col("height") > 1)
    )
    by_node = lookup_join(entries, doc_freqs, ["column"], "inner").groupBy(
        "node", "n_shingles", F.col("node").alias("root")
    )
    anchor = F.max(F.struct("height", "column"))["column"]
    return materialise(
        by_node.agg(anchor.alias("anchor"), F.collect_list("column").alias("columns"))
    )


def _fractional_panel_count() -> Column:
    return F.greatest(
        F.count("*") / PANEL_ROWS, F.sum("n_shingles") / MAX_ENTRIES_PER_PANEL
    )


def _assign_panels(anchored: DataFrame) -> DataFrame:
    """Add ``n_panels`` for each row's anchor, and hash the row to one of those panels as ``panel``."""
    panel_counts = materialise(
        anchored.groupBy("anchor").agg(
            F.ceil(_fractional_panel_count()).alias("n_panels")
        )
    )
    panel = F.xxhash64("anchor", F.pmod(F.xxhash64("node"), "n_panels"))
    return lookup_join(anchored, panel_counts, ["anchor"]).withColumn("panel", panel)


def _route_through_hubs(large_groups: DataFrame) -> DataFrame:
    """Route each panel and its group's hubs to one tile. Hubs have few unique shingles, so are likely the originals."""
    hub_candidates = large_groups.groupBy(
        "anchor", "n_panels", F.pmod(F.xxhash64("node"), F.lit(N_HUBS))
    )
    hubs = hub_candidates.agg(
        F.min(F.struct(-F.size("columns"), "node"))["node"].alias("node")
    )
    hub_replicas = hubs.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.col("n_panels") - 1))
    )
    assignments = large_groups.select("node", "panel").union(
        hub_replicas.select("node", F.xxhash64("anchor", "number"))
    )
    return assignments.distinct().withColumn("partner", F.col("panel"))


def _regroup_by_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Update each row's root. A component that fills at least half a panel gets a dedicated anchor and panels."""
    with_roots = rows.drop("root", "n_panels", "panel").join(roots, "node", "left")
    with_roots = materialise(with_roots.withColumn("root", F.nvl("root", "node")))
    large_components = (
        with_roots.groupBy("root")
        .agg(_fractional_panel_count().alias("filled"))
        .filter(F.col("filled") >= 0.5)
    )
    with_new_anchors = lookup_join(
        with_roots,
        large_components.select("root", F.xxhash64("root").alias("own")),
        ["root"],
    )
    return materialise(
        with_new_anchors.withColumn("anchor", F.nvl("own", "anchor")).drop("own")
    )


def _routes(rows: DataFrame, bound: Fraction) -> DataFrame:
    """Pair each row's ``panel`` with every ``partner`` panel that may contain a match with a different root."""
    entries = materialise(
        rows.select(
            "node", "n_shingles", "root", "panel", F.explode("columns").alias("column")
        )
    )
    size, root = F.col("n_shingles"), F.col("root")
    partners = entries.groupBy("column", F.col("panel").alias("partner")).agg(
        F.min(size).alias("smallest"),
        F.max(size).alias("largest"),
        F.when(F.min(root) == F.max(root), F.min(root)).alias("only_root"),
    )
    not_too_large = size * bound.numerator <= F.col("largest") * bound.denominator
    not_too_small = size * bound.denominator >= F.col("smallest") * bound.numerator

    # Group single-root panels by root so that rows already in that component can skip whole lists.
    panel_list = F.collect_list(F.struct("partner", "smallest", "largest")).alias(
        "panels"
    )
    partner_lists = partners.groupBy(
        "column", "only_root", F.pmod("partner", F.lit(PANEL_LISTS)).alias("lot")
    ).agg(panel_list)
    unconnected = lookup_join(entries, partner_lists, ["column"], "inner").filter(
        ~root.eqNullSafe(F.col("only_root"))
    )
    candidates = unconnected.select(
        "node", "n_shingles", "panel", F.inline("panels")
    ).filter(not_too_large & not_too_small)
    return candidates.select("node", "panel", "partner").distinct()


def _multiply_tiles(
    routes: DataFrame, nodes: DataFrame, texts: DataFrame, n: int, bound: Fraction
) -> DataFrame:
    """Shuffle each routed node's shingle set to its tiles, multiply them and return the tile reports."""
    routes = materialise(
        routes.join(nodes.select("node", "digest", "first_id", "copies"), "node")
    )
    sets = _distinct_shingle_sets(
        filter_by_keys(texts, F.col("id"), routes.select("first_id")), n
    )
    tiles = assign_tiles(routes.join(sets, "digest")).select(
        "tile", "left", "right", "node", "copies", "set"
    )
    return materialise(
        tiles.groupBy("tile").applyInArrow(
            lambda tile: _multiply(tile, bound), TILE_REPORT_SCHEMA
        )
    )


def _multiply(tile: pa.Table, bound: Fraction) -> pa.Table:
    shingles, offsets = unpack(tile["set"], np.uint64)
    sizes = np.diff(offsets)
    order = np.argsort(shingles)

    # Build a compressed sparse column (CSC) layout. Skip single-entry columns, which contribute to no overlap.
    column_counts = np.diff(unique_with_offsets(shingles[order])[1])
    rows = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(column_counts > 1, column_counts)
    ]
    column_counts = column_counts[column_counts > 1]
    column_offsets = lengths_to_offsets(column_counts)

    left, right = split_tile_sides(tile)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(column_counts), STRIP_COLUMNS):
        strip_counts = column_counts[start : start + STRIP_COLUMNS]
        strip = np.zeros((len(sizes), len(strip_counts)), np.float32)
        strip[
            rows[column_offsets[start] : column_offsets[start + len(strip_counts)]],
            np.repeat(np.arange(len(strip_counts)), strip_counts),
        ] = 1
        overlaps += (strip[left] @ strip[right].T).astype(np.int64)

    unions = sizes[left, None] + sizes[right] - overlaps
    return build_tile_report(
        tile, overlaps * bound.denominator >= unions * bound.numerator
    )
