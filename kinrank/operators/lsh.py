"""Locality-sensitive hashing (Indyk and Motwani, 1998) over bands of MinHash signatures.

An index is a table ``(id, band, bucket)``, where the bucket is the band's slice of the signature. Sets with Jaccard
index ``s`` share a bucket with probability ``1 - (1 - s ** band_width) ** n_bands``. Spark's ``MinHashLSH`` is not used
because it only supports a band width of one.

A very frequent element causes skew: one bucket per band collects all the small sets that contain it. Buckets are never
truncated; the searches that verify their candidates use exact pruning to avoid a full self-join of such a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrank.operators import grid, jaccard, minhash
from kinrank.operators.joins import fits_broadcast, lookup_join, many_to_many_join
from kinrank.operators.matching import best_matches
from kinrank.operators.overlap import ID_PAIR, with_other_prefix, lookup_both_ids
from kinrank.operators.ranking import top_n
from kinrank.operators.similarity import TANIMOTO
from kinrank.session import materialise

BUCKET_KEY = ["band", "bucket"]

# Maximum bucket size for which all pairs are verified without pruning.
SMALL_BUCKET = 1024

# Approximate number of index entries per verification task.
ENTRIES_PER_TASK = 100_000


@dataclass(frozen=True)
class BandingConfig:
    """MinHash signature and banding settings. An index and its queries must use the same settings."""

    n_hashes: int = 27
    band_width: int = 3
    hash_family: str = "murmur3"

    def __post_init__(self) -> None:
        if self.band_width < 1:
            raise ValueError(f"band_width must be at least 1, not {self.band_width}")

    def sign(self, members: DataFrame) -> DataFrame:
        """Compute ``(id, signature)`` from ``(id, element)`` rows."""
        return minhash.signatures(members, self.n_hashes, self.hash_family)

    def index(self, signed: DataFrame) -> DataFrame:
        """Explode ``signature`` into one row per zero-based ``band`` and its ``bucket``, keeping a short last band."""
        bands = _bands(F.lit(self.band_width))
        return signed.select("*", F.posexplode(bands).alias(*BUCKET_KEY)).drop(
            "signature"
        )


def with_bucket_sizes(index: DataFrame) -> DataFrame:
    """Add ``n_members``, the number of ids in the entry's bucket."""
    shared_buckets = (
        index.groupBy(*BUCKET_KEY)
        .agg(F.count("*").alias("n_members"))
        .filter(F.col("n_members") > 1)
    )
    return (
        lookup_join(index, shared_buckets, BUCKET_KEY)
        .fillna(1, "n_members")
        .select(*index.columns, "n_members")
    )


def candidates(index: DataFrame, queries: DataFrame) -> DataFrame:
    """Return ``(query_id, id, n_bands)`` for indexed ids that share a bucket with a query, including self-matches."""
    collisions = many_to_many_join(
        queries.withColumnRenamed("id", "query_id"),
        index,
        BUCKET_KEY,
        grouped_by=["query_id"],
    )
    return collisions.groupBy("query_id", "id").agg(
        F.count("*").cast("int").alias("n_bands")
    )


def candidate_pairs(index: DataFrame) -> DataFrame:
    """Return unverified ``(id, other_id, n_bands)`` pairs that share a bucket, with ``id < other_id``."""
    return (
        candidates(index, index)
        .toDF(*ID_PAIR, "n_bands")
        .filter(F.col("id") < F.col("other_id"))
    )


def similar_pairs(
    sets: DataFrame, threshold: float = 0.5, banding: BandingConfig = BandingConfig()
) -> DataFrame:
    """Return ``(id, other_id, n_common, jaccard)`` for LSH candidates whose exact similarity meets the threshold."""
    return jaccard.similar_pairs(
        sets, threshold, propose=partial(_generate_candidates, banding)
    )


def nearest_sets(
    sets: DataFrame,
    n: int = 10,
    banding: BandingConfig = BandingConfig(),
    queries: DataFrame | None = None,
) -> DataFrame:
    """Return ``(id, rnk, other_id, n_common, jaccard)`` for each set's ``n`` nearest neighbours that share a bucket.

    The overall top ``n`` is a subset of the per-bucket top ``n``, so each large bucket gets a separate exact search.
    If ``queries`` is given, neighbours are found for those sets instead of the indexed ones.
    """
    index = materialise(banding.index(_signatures_with_size(sets, banding)))
    query_index = (
        index
        if queries is None
        else materialise(banding.index(_signatures_with_size(queries, banding)))
    )
    large_buckets = _find_large_buckets(index)

    small_bucket_entries = lookup_join(index, large_buckets, BUCKET_KEY, "left_anti")
    if queries is None and not fits_broadcast(sets):
        scored_pairs = _top_pairs_per_bucket(
            small_bucket_entries, sets, n, n_entries=index.count()
        )
    else:
        scored_pairs = _verify_candidates(
            many_to_many_join(
                query_index,
                with_other_prefix(small_bucket_entries, *BUCKET_KEY),
                BUCKET_KEY,
                grouped_by=["id"],
            ),
            sets,
            queries,
        )

    if not large_buckets.isEmpty():
        # Each (query, large bucket) pair is searched under a surrogate key, so the results may include self-matches.
        query_entries = lookup_join(query_index, large_buckets, BUCKET_KEY, "left_semi")
        query_entries = materialise(
            query_entries.withColumn("ask", F.monotonically_increasing_id())
        )
        query_sets = _bucket_scoped_sets(
            sets if queries is None else queries, query_entries, "ask"
        )
        target_sets = _bucket_scoped_sets(
            sets, lookup_join(index, large_buckets, BUCKET_KEY, "left_semi"), "id"
        )
        matches = best_matches(
            query_sets, with_other_prefix(target_sets, "element"), TANIMOTO, n + 1
        ).withColumnRenamed("id", "ask")
        matches = matches.join(query_entries.select("ask", "id"), "ask").filter(
            F.col("id") != F.col("other_id")
        )
        scored_pairs = scored_pairs.union(matches.select(*ID_PAIR, "n_common", "score"))
    neighbours = top_n(
        scored_pairs.repartition("id").distinct(),
        n,
        ["id"],
        score="jaccard",
        ties="other_id",
    )
    return neighbours.select("id", "rnk", "other_id", "n_common", "jaccard")


def band_sweep(
    sets: DataFrame,
    pairs: DataFrame,
    widths: Sequence[int],
    n_hashes: int = 27,
    threshold: float = 0.5,
) -> DataFrame:
    """Compute bucket statistics over all sets and candidate counts over the given non-self pairs, per ``band_width``.

    Returns ``(band_width, n_bands, n_buckets, largest_bucket, n_candidates, n_similar, n_found)``.
    """
    width = F.col("band_width")
    signatures = materialise(minhash.signatures(sets, n_hashes))
    entries = grid.for_each(signatures, band_width=widths)
    entries = entries.select(width, F.posexplode(_bands(width)).alias(*BUCKET_KEY))
    bucket_sizes = entries.groupBy(width, *BUCKET_KEY).count().groupBy(width)
    bucket_stats = bucket_sizes.agg(
        F.count("*").alias("n_buckets"), F.max("count").alias("largest_bucket")
    )

    exact_scores = jaccard.jaccard_pairs(
        sets, pairs.filter(F.col("id") != F.col("other_id"))
    )
    exact_scores = materialise(
        exact_scores.filter(F.least("size", "other_size") > 0).select(
            *ID_PAIR, "jaccard"
        )
    )
    pairs_by_width = grid.for_each(
        lookup_both_ids(exact_scores, signatures), band_width=widths
    )
    is_similar = F.col("jaccard") >= threshold
    pair_stats = pairs_by_width.withColumn("candidate", _shares_bucket(width)).groupBy(
        width
    )
    pair_stats = pair_stats.agg(
        F.count_if("candidate").alias("n_candidates"),
        F.count_if(is_similar).alias("n_similar"),
        F.count_if(is_similar & F.col("candidate")).alias("n_found"),
    )
    summary = grid.complete(
        bucket_stats.join(pair_stats, "band_width", "left"), band_width=widths
    )
    return summary.select(
        width,
        F.ceil(n_hashes / width).cast("int").alias("n_bands"),
        *summary.columns[1:],
    )


def _verify_candidates(
    met: DataFrame, sets: DataFrame, queries: DataFrame | None = None
) -> DataFrame:
    pairs = materialise(
        met.filter(F.col("id") != F.col("other_id"))
        .select(*jaccard.SIZED_PAIR_COLUMNS)
        .distinct()
    )
    return jaccard.verify(pairs, sets, queries).select(*ID_PAIR, "n_common", "jaccard")


def _top_pairs_per_bucket(
    entries: DataFrame, sets: DataFrame, n: int, n_entries: int
) -> DataFrame:
    """Return verified pairs that include each set's top ``n`` per bucket. A pair may appear once per band.

    Small sets are shuffled once per bucket instead of once per pair, and only their top pairs are shuffled onward.
    """
    n_cores = sets.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * math.ceil((n_entries + 1) / ENTRIES_PER_TASK / n_cores)
    bucketed_sets = entries.join(
        jaccard.collect_small_sets(sets).hint("merge"), "id"
    ).repartition(n_tasks, *BUCKET_KEY)
    collisions = bucketed_sets.join(
        with_other_prefix(bucketed_sets, *BUCKET_KEY).hint("merge"), BUCKET_KEY
    ).filter(F.col("id") != F.col("other_id"))
    scored_pairs = jaccard.verify_arrays(collisions, *BUCKET_KEY, *ID_PAIR)
    top_pairs = top_n(
        scored_pairs, n, [*BUCKET_KEY, "id"], score="jaccard", ties="other_id"
    ).drop(*BUCKET_KEY, "rnk")

    large_set_entries = entries.filter(F.col("size") > jaccard.SMALL_SET)
    if large_set_entries.isEmpty():
        return top_pairs
    large_set_pairs = many_to_many_join(
        large_set_entries,
        with_other_prefix(entries, *BUCKET_KEY),
        BUCKET_KEY,
        grouped_by=["id"],
    ).select(*jaccard.SIZED_PAIR_COLUMNS)
    return top_pairs.union(
        _verify_candidates(
            large_set_pairs.union(
                large_set_pairs.select("other_id", "id", "other_size", "size")
            ),
            sets,
        )
    )


def _band_starts(width: Column) -> Column:
    return F.sequence(F.lit(1), F.size("signature"), width)


def _bands(width: Column) -> Column:
    return F.transform(
        _band_starts(width), lambda start: F.slice("signature", start, width)
    )


def _shares_bucket(width: Column) -> Column:
    def band_matches(start: Column) -> Column:
        return F.slice("signature", start, width) == F.slice(
            "other_signature", start, width
        )

    return F.exists(_band_starts(width), band_matches)


def _signatures_with_size(sets: DataFrame, banding: BandingConfig) -> DataFrame:
    return minhash.signatures(
        sets, banding.n_hashes, banding.hash_family, count_as="size"
    )


def _find_large_buckets(index: DataFrame) -> DataFrame:
    return materialise(
        index.groupBy(*BUCKET_KEY)
        .count()
        .filter(F.col("count") > SMALL_BUCKET)
        .drop("count")
    )


def _generate_candidates(
    banding: BandingConfig, sized_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return pairs that share a bucket, with their set sizes. Large buckets are pruned by prefix filtering."""
    signatures = materialise(_signatures_with_size(sized_sets, banding))
    index = banding.index(signatures)
    large_buckets = _find_large_buckets(index)

    small_bucket_entries = lookup_join(index, large_buckets, BUCKET_KEY, "left_anti")
    is_ordered = F.struct("other_size", "other_id") < F.struct("size", "id")
    pairs = (
        small_bucket_entries.join(
            with_other_prefix(small_bucket_entries, *BUCKET_KEY), BUCKET_KEY
        )
        .filter(is_ordered)
        .select(*jaccard.SIZED_PAIR_COLUMNS)
    )
    if not large_buckets.isEmpty():
        large_bucket_ids = lookup_join(
            index, large_buckets, BUCKET_KEY, "left_semi"
        ).select("id")
        prefix_pairs = jaccard.prefix_candidates(
            lookup_join(sized_sets, large_bucket_ids, ["id"], "left_semi"), threshold
        )
        prefix_pairs = lookup_both_ids(
            materialise(prefix_pairs), signatures.drop("size")
        )
        pairs = pairs.union(
            prefix_pairs.filter(_shares_bucket(F.lit(banding.band_width))).select(
                *pairs.columns
            )
        )
    return pairs.distinct()


def _bucket_scoped_sets(sets: DataFrame, members: DataFrame, owner: str) -> DataFrame:
    """Return the sets of the given index entries, prefixing elements so they only match within a band and bucket."""
    scoped_element = F.concat_ws(
        ":", "band", F.col("bucket").cast("array<string>"), "element"
    )
    scoped_sets = lookup_join(sets, members, ["id"], "inner").select(
        owner, scoped_element, "size"
    )
    return materialise(scoped_sets.toDF("id", "element", "value"))
