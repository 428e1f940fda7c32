"""MinHash signatures (Broder, 1997): the minimum hash of a set's elements for each seed.

The probability that two signatures match at a given position equals the Jaccard index of their sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrank.functions.hashing import seeded_hashes
from kinrank.operators import grid
from kinrank.operators.jaccard import jaccard_pairs
from kinrank.operators.joins import repartition_with_salt, prefilter_by_broadcast
from kinrank.operators.overlap import ID_PAIR, with_other_prefix, lookup_both_ids
from kinrank.session import materialise


def signatures(
    members: DataFrame,
    n_hashes: int = 27,
    hash_family: str = "murmur3",
    count_as: str | None = None,
) -> DataFrame:
    """Compute ``(id, signature)`` from ``(id, element)`` rows, which may repeat. ``count_as`` adds a row count column.

    Rows are shuffled before hashing, while they are still narrow. Salting splits large sets into partial aggregations.
    """
    members = repartition_with_salt(members.select("id", "element"), ["id"])
    hashed = members.select(
        "id", seeded_hashes(F.col("element"), n_hashes, hash_family).alias("hashes")
    )
    min_hashes_sql = ", ".join(f"min(hashes[{seed}])" for seed in range(n_hashes))
    count_columns = [F.count("*").alias(count_as)] if count_as else []
    return hashed.groupBy("id").agg(
        *count_columns, F.expr(f"array({min_hashes_sql})").alias("signature")
    )


def changed_signatures(stored: DataFrame, additions: DataFrame) -> DataFrame:
    """Merge the signatures of added elements, returning ``(id, signature, old_signature)`` where new or changed."""
    joined = additions.join(
        with_other_prefix(prefilter_by_broadcast(stored, additions, ["id"]), "id"),
        "id",
        "left",
    )
    merged_signature = F.zip_with(
        "signature",
        F.coalesce("other_signature", "signature"),
        lambda new, old: F.least(new, old),
    )
    changed = joined.filter(~merged_signature.eqNullSafe(F.col("other_signature")))
    return changed.select("id", merged_signature, "other_signature").toDF(
        "id", "signature", "old_signature"
    )


def count_matching_positions(signature: Column, other_signature: Column) -> Column:
    """Count the positions at which two signatures are equal."""
    return F.array_size(
        F.array_remove(
            F.zip_with(signature, other_signature, lambda a, b: a == b), False
        )
    )


def estimate_jaccard(
    members: DataFrame, pairs: DataFrame, n_hashes: int = 10
) -> DataFrame:
    """Return two Jaccard estimates per distinct ``(id, other_id)`` pair, both null if either set is empty.

    ``by_position`` is the fraction of matching positions, which is unbiased. ``as_sets`` is the Jaccard index of the
    signatures' values, which tends to underestimate.
    """
    signature_pairs = _with_signatures(
        pairs.select(*ID_PAIR).dropna().distinct(), members, n_hashes
    )
    left = F.col("signature")
    right = F.col("other_signature")
    set_estimate = F.array_size(F.array_intersect(left, right)) / F.array_size(
        F.array_union(left, right)
    )
    positional_estimate = count_matching_positions(left, right) / n_hashes
    return signature_pairs.select(
        *ID_PAIR,
        positional_estimate.alias("by_position"),
        set_estimate.alias("as_sets"),
    )


def accuracy_sweep(
    sets: DataFrame, pairs: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Return ``(n_hashes, n_pairs, rmse, max_error)`` of the positional estimate, skipping pairs with an empty set."""
    exact_scores = jaccard_pairs(sets, pairs).filter(F.least("size", "other_size") > 0)
    signature_pairs = _with_signatures(
        materialise(exact_scores.select(*ID_PAIR, "jaccard")), sets, max(lengths)
    )
    length = F.col("n_hashes")
    estimate = (
        count_matching_positions(
            F.slice("signature", 1, length), F.slice("other_signature", 1, length)
        )
        / length
    )
    errors = grid.for_each(signature_pairs, n_hashes=lengths).select(
        length, (estimate - F.col("jaccard")).alias("error")
    )
    summary = errors.groupBy("n_hashes").agg(
        F.count("*").alias("n_pairs"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.max(F.abs("error")).alias("max_error"),
    )
    return grid.complete(summary, n_hashes=lengths)


def _with_signatures(pairs: DataFrame, members: DataFrame, n_hashes: int) -> DataFrame:
    referenced_ids = pairs.select(F.explode(F.array(*ID_PAIR)).alias("id"))
    return lookup_both_ids(
        pairs,
        materialise(
            signatures(
                prefilter_by_broadcast(members, referenced_ids, ["id"]), n_hashes
            )
        ),
    )
