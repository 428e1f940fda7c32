"""Exact Jaccard similarity of sets: for given pairs, all pairs above a threshold, and top-k nearest neighbours."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinrank.operators.joins import lookup_join, many_to_many_join
from kinrank.operators.matching import best_matches
from kinrank.operators.overlap import (
    ID_PAIR,
    with_other_prefix,
    lookup_both_ids,
    fingerprints,
    set_sizes,
    shared_elements_for_pairs,
    with_set_sizes,
)
from kinrank.operators.ranking import first_n, top_n
from kinrank.operators.similarity import TANIMOTO
from kinrank.session import materialise

SIZED_PAIR_COLUMNS = [*ID_PAIR, "size", "other_size"]
NEAREST_COLUMNS = ["id", "rnk", "other_id", "n_common", "jaccard"]

# Maximum size of a set that may be collected into a single array.
SMALL_SET = 1024

# Elements are ordered from rare to common in buckets: this many per doubling of frequency, each subdivided by hash.
STEPS_PER_DOUBLING = 16
HASH_SPLITS = 64

# Relative tolerance on the overlap bounds, so that rounding errors never prune a valid pair.
BOUND_TOLERANCE = 1e-9

# To find a set's score lower bound, probe this fraction of its elements and verify this many candidates per match.
FIRST_SHARE, LIKELY_PER_MATCH = 1 / 3, 2

# Subtracted from the score lower bound, because scores that agree to nine decimals count as ties.
LOWER_BOUND_TOLERANCE = 1e-8

# An element that occurs in more sets than this is treated as a hot key.
MAX_AUDIENCE = 2048

# The prefix join is used only if the number of potential pairs is within the absolute limit or the per-row limit.
JOINED_PAIRS, JOINED_PAIRS_PER_ROW = 2_000_000, 2

# Number of 64-bit words in each set's bitmap.
BITMAP_WORDS = 2


def jaccard_pairs(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute ``(id, other_id, size, other_size, n_common, jaccard)`` for each distinct pair in ``pairs``.

    An unknown id is treated as the empty set, and the Jaccard index of two empty sets is null.
    """
    return verify(with_set_sizes(pairs, sets), sets)


def verify(
    sized_pairs: DataFrame, sets: DataFrame, queries: DataFrame | None = None
) -> DataFrame:
    """Add ``n_common`` and ``jaccard`` to distinct pairs with set sizes. ``id`` is looked up in ``queries`` if given.

    Two small sets are intersected as arrays. A large set is never collected into an array; the other set's elements
    are looked up in it instead.
    """
    both_small = F.greatest("size", "other_size") <= SMALL_SET
    query_arrays = None if queries is None else collect_small_sets(queries)
    verified = verify_arrays(
        lookup_both_ids(
            sized_pairs.filter(both_small), collect_small_sets(sets), query_arrays
        ),
        *SIZED_PAIR_COLUMNS,
    )

    large_pairs = sized_pairs.filter(~both_small)
    if not large_pairs.isEmpty():
        shared_elements = shared_elements_for_pairs(
            large_pairs, sets, queries
        ).unionByName(large_pairs, allowMissingColumns=True)
        verified = verified.union(
            _with_jaccard(
                shared_elements.groupBy(*SIZED_PAIR_COLUMNS).agg(
                    F.count("element").alias("n_common")
                )
            )
        )
    return verified


def verify_arrays(pairs: DataFrame, *kept: str) -> DataFrame:
    """Return ``kept``, ``n_common`` and ``jaccard`` for pairs with set sizes, ``elements`` and ``other_elements``."""
    n_common = F.nvl(
        F.array_size(F.array_intersect("elements", "other_elements")), F.lit(0)
    )
    return _with_jaccard(pairs.withColumn("n_common", n_common.cast("bigint"))).select(
        *kept, "n_common", "jaccard"
    )


def collect_small_sets(sets: DataFrame) -> DataFrame:
    """Collect each set of at most ``SMALL_SET`` elements into an array, as ``(id, elements)``."""
    large_set_ids = set_sizes(sets).filter(F.col("size") > SMALL_SET).select("id")
    return (
        lookup_join(sets, large_set_ids, ["id"], "left_anti")
        .groupBy("id")
        .agg(F.collect_list("element").alias("elements"))
    )


def nearest_sets(sets: DataFrame, n: int = 10) -> DataFrame:
    """Find each set's exact top ``n`` overlapping sets, as ``(id, rnk, other_id, n_common, jaccard)``.

    This is a top-k set similarity join (Xiao et al., 2009). For each set, a few candidates found through its rarest
    elements are verified first, and the n-th best score becomes its lower bound (``floor``). A better match must share
    an element of the set's prefix and have a similar size; the higher the bound, the shorter the prefix and the
    narrower the size range. Sets whose prefix contains a hot element fall back to ``operators.matching``, which never
    joins on one. All sets use that fallback when overlap is so dense that the pairs would far exceed the input size,
    because it does not shuffle pairs.
    """
    sized_sets = materialise(lookup_join(sets, set_sizes(sets), ["id"]))
    if _has_dense_overlap(sized_sets):
        return _nearest_via_matching(sized_sets, sized_sets, n)
    ordered = materialise(_order_by_element_frequency(sized_sets))
    is_hot = F.col("audience") > MAX_AUDIENCE
    size = F.col("size")
    remaining = F.col("remaining")
    inverted_index = with_other_prefix(
        ordered.filter(~is_hot).select(*sized_sets.columns, "remaining"), "element"
    )

    def verify_top_n(candidates: DataFrame) -> DataFrame:
        verified = verify(materialise(candidates.select(*SIZED_PAIR_COLUMNS)), sets)
        return top_n(verified, n, ["id"], score="jaccard", ties="other_id")

    rarest_elements = ordered.filter(
        ~is_hot & (remaining > (1 - FIRST_SHARE) * size)
    ).withColumn("floor", F.lit(0.0))
    heuristic_score = F.col("n_seen") / (size + F.col("other_size"))
    seed_pairs = first_n(
        _met_in_prefix(rarest_elements, inverted_index),
        LIKELY_PER_MATCH * n,
        ["id"],
        [heuristic_score.desc(), "other_id"],
    )
    lower_bounds = (
        verify_top_n(seed_pairs)
        .filter(F.col("rnk") == n)
        .select("id", (F.col("jaccard") - LOWER_BOUND_TOLERANCE).alias("floor"))
    )

    with_bounds = lookup_join(ordered, materialise(lower_bounds), ["id"]).fillna(
        0, "floor"
    )
    prefixes = with_bounds.filter(remaining >= F.col("floor") * size)
    prefix_stats = prefixes.groupBy("id").agg(
        F.count("*").alias("n_prefix"), F.bool_or(is_hot).alias("meets_crowd")
    )
    prefix_stats = materialise(prefix_stats)
    candidate_pairs = _met_in_prefix(
        lookup_join(prefixes, prefix_stats.filter("not meets_crowd"), ["id"], "inner"),
        inverted_index,
        "n_prefix",
    )
    # Any further shared element must come after the prefix of one set and after the last match in the other.
    max_suffix_overlap = F.least(size - F.col("n_prefix"), F.col("other_remaining") - 1)
    max_overlap = F.least(F.col("n_seen") + max_suffix_overlap, "other_size")
    neighbours = verify_top_n(
        candidate_pairs.filter(
            max_overlap >= F.col("floor") * (size + F.col("other_size") - max_overlap)
        )
    ).select(*NEAREST_COLUMNS)

    if prefix_stats.filter("meets_crowd").isEmpty():
        return neighbours
    fallback_sets = materialise(
        lookup_join(
            sized_sets,
            prefix_stats.filter("meets_crowd").select("id"),
            ["id"],
            "left_semi",
        )
    )
    return neighbours.union(_nearest_via_matching(fallback_sets, sized_sets, n))


def prefix_candidates(sized_sets: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs with set sizes by prefix filtering (Xiao et al., 2008), with no false negatives.

    With elements ordered from rare to common, the overlap of two sets is bounded by the number of elements remaining
    in either from their first shared element on. Similar sets must therefore share a rare element in their prefixes,
    and frequent elements are excluded from the join. A bitmap filter (Sandes et al., 2020) then prunes most of the
    joined pairs immediately.
    """
    min_overlap_ratio = threshold / (1 + threshold) * (1 - BOUND_TOLERANCE)
    size = F.col("size")
    other_size = F.col("other_size")
    ordered = _order_by_element_frequency(sized_sets).drop("audience")
    bitmaps = _build_bitmaps(sized_sets)
    prefixes = materialise(
        ordered.filter(F.col("remaining") >= min_overlap_ratio * (1 + threshold) * size)
    )
    probe_prefixes = materialise(lookup_join(prefixes, bitmaps, ["id"], "inner"))
    index_prefixes = with_other_prefix(
        probe_prefixes.filter(F.col("remaining") >= min_overlap_ratio * 2 * size),
        "element",
    )

    candidates = many_to_many_join(
        probe_prefixes, index_prefixes, ["element"], grouped_by=["id"]
    )
    is_canonical_order = (other_size < size) | (
        (other_size == size) & (F.col("other_id") < F.col("id"))
    )
    positional_filter = F.least("remaining", "other_remaining") >= min_overlap_ratio * (
        size + other_size
    )
    hamming_distance = sum(
        F.expr(f"bit_count({word} ^ other_{word})")
        for word in bitmaps.drop("id").columns
    )
    bitmap_filter = hamming_distance <= (1 - 2 * min_overlap_ratio) * (
        size + other_size
    )
    return (
        candidates.filter(is_canonical_order & positional_filter & bitmap_filter)
        .select(*SIZED_PAIR_COLUMNS)
        .distinct()
    )


def similar_pairs(
    sets: DataFrame,
    threshold: float = 0.5,
    propose: Callable[[DataFrame, float], DataFrame] = prefix_candidates,
) -> DataFrame:
    """Return ``(id, other_id, n_common, jaccard)`` for pairs at or above the threshold, with ``id < other_id``.

    Identical sets are deduplicated before the search, keeping the lowest id. ``propose`` takes the deduplicated sets as
    ``(id, element, size)`` rows and returns distinct candidate pairs with set sizes, which are then verified. The
    default has no false negatives.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    set_fingerprints = fingerprints(sets)
    canonical_ids = set_fingerprints.groupBy("fingerprint").agg(
        F.min("id").alias("leader")
    )
    id_mapping = materialise(
        lookup_join(set_fingerprints, canonical_ids, ["fingerprint"]).select(
            "id", "leader", "size"
        )
    )
    is_canonical = F.col("id") == F.col("leader")

    distinct_sets = materialise(
        lookup_join(
            sets, id_mapping.filter(is_canonical).select("id", "size"), ["id"], "inner"
        )
    )
    verified = verify(
        materialise(propose(distinct_sets, threshold)), distinct_sets.drop("size")
    )
    cross_group_pairs = verified.filter(F.col("jaccard") >= threshold).select(
        *ID_PAIR, "n_common", "jaccard"
    )
    within_group_pairs = (
        id_mapping.filter(~is_canonical)
        .select("leader", "leader", "size", F.lit(1.0))
        .toDF(*cross_group_pairs.columns)
        .distinct()
    )
    return _expand_to_duplicates(
        materialise(cross_group_pairs.union(within_group_pairs)),
        id_mapping.drop("size"),
    )


def _has_dense_overlap(sets: DataFrame) -> bool:
    frequency = F.col("count")
    pairs_per_element = F.when(
        frequency <= MAX_AUDIENCE, frequency * (frequency - 1)
    ).otherwise(0)
    n_rows, n_pairs = (
        sets.groupBy("element")
        .count()
        .agg(F.sum(frequency), F.sum(pairs_per_element))
        .first()
    )
    return bool(n_rows) and n_pairs > max(JOINED_PAIRS, JOINED_PAIRS_PER_ROW * n_rows)


def _nearest_via_matching(
    query_sets: DataFrame, target_sets: DataFrame, n: int
) -> DataFrame:
    queries, targets = (
        side.withColumnRenamed("size", "value") for side in (query_sets, target_sets)
    )
    matches = best_matches(
        queries, with_other_prefix(targets, "element"), TANIMOTO, n, skip_self=True
    )
    return matches.withColumnRenamed("score", "jaccard").select(*NEAREST_COLUMNS)


def _build_bitmaps(sets: DataFrame) -> DataFrame:
    """Build a bitmap per id in which each element flips one bit. Hamming distance is at most symmetric difference."""
    bit_index = F.pmod(F.xxhash64("element"), F.lit(64 * BITMAP_WORDS)).cast("int")
    xor_exprs = [
        f"bit_xor(if(bit div 64 = {word}, shiftleft(1L, bit % 64), 0L))"
        for word in range(BITMAP_WORDS)
    ]
    words = [
        F.expr(xor_expr).alias(f"word_{word}")
        for word, xor_expr in enumerate(xor_exprs)
    ]
    return materialise(sets.withColumn("bit", bit_index).groupBy("id").agg(*words))


def _order_by_element_frequency(sized_sets: DataFrame) -> DataFrame:
    """Add each element's frequency (``audience``) and its set's element count from its bucket on (``remaining``)."""
    frequency = F.count("*")
    hash_split = F.pmod(F.hash("element"), F.lit(HASH_SPLITS))
    bucket = F.floor(F.log2(frequency) * STEPS_PER_DOUBLING) * HASH_SPLITS + hash_split
    element_buckets = sized_sets.groupBy("element").agg(
        frequency.alias("audience"), bucket.alias("step")
    )
    bucketed = lookup_join(sized_sets, element_buckets, ["element"])
    # Pre-aggregating by bucket keeps the window partition small even for a very large set.
    remaining = F.sum("count").over(Window.partitionBy("id").orderBy(F.desc("step")))
    suffix_counts = (
        bucketed.groupBy("id", "step")
        .count()
        .select("id", "step", remaining.alias("remaining"))
    )
    return bucketed.join(suffix_counts, ["id", "step"]).drop("step")


def _met_in_prefix(prefixes: DataFrame, offered: DataFrame, *carried: str) -> DataFrame:
    """Return pairs that pass the size filter for the first set's ``floor``, with the prefix overlap as ``n_seen``."""
    joined = many_to_many_join(
        prefixes.select("id", "element", "size", "floor", *carried),
        offered,
        ["element"],
        ["id"],
    )
    size_filter = F.least("size", "other_size") >= F.col("floor") * F.greatest(
        "size", "other_size"
    )
    pairs = joined.filter(size_filter & (F.col("id") != F.col("other_id"))).groupBy(
        *SIZED_PAIR_COLUMNS, "floor", *carried
    )
    return pairs.agg(
        F.count("*").alias("n_seen"), F.min("other_remaining").alias("other_remaining")
    )


def _expand_to_duplicates(canonical_pairs: DataFrame, copies: DataFrame) -> DataFrame:
    pairs = canonical_pairs.withColumnsRenamed(
        {"id": "leader", "other_id": "other_leader"}
    )
    pairs = many_to_many_join(
        pairs, copies, ["leader"], grouped_by=["leader", "other_leader"]
    )
    pairs = many_to_many_join(
        pairs, with_other_prefix(copies), ["other_leader"], grouped_by=["id"]
    )
    unique_pairs = pairs.filter(
        (F.col("leader") != F.col("other_leader")) | (F.col("id") < F.col("other_id"))
    )
    return unique_pairs.select(
        F.least(*ID_PAIR).alias("id"),
        F.greatest(*ID_PAIR).alias("other_id"),
        "n_common",
        "jaccard",
    )


def _with_jaccard(pairs: DataFrame) -> DataFrame:
    union_size = F.col("size") + F.col("other_size") - F.col("n_common")
    return pairs.withColumn("jaccard", F.try_divide("n_common", union_size))
