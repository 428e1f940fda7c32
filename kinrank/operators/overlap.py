"""Set tables and pairwise set intersections.

A *set table* has one ``(id, element)`` row per member and an optional ``value`` column. Sets are never collected into
arrays, so a single set can be as large as the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrank.operators.joins import lookup_join, many_to_many_join
from kinrank.operators.ranking import first_n
from kinrank.session import materialise

ID_PAIR = ["id", "other_id"]


def to_memberships(
    df: DataFrame, owner: str = "user_id", element: str = "item_id"
) -> DataFrame:
    """Select ``(id, element)``, dropping rows where either is null. Duplicates are kept."""
    return df.select(F.col(owner).alias("id"), F.col(element).alias("element")).dropna()


def build_set_table(
    df: DataFrame, owner: str = "user_id", element: str = "item_id"
) -> DataFrame:
    """Build and materialise the set table of each owner's distinct elements."""
    return materialise(to_memberships(df, owner, element).distinct())


def set_sizes(sets: DataFrame) -> DataFrame:
    """Return ``(id, size)`` for each set."""
    return sets.groupBy("id").agg(F.count("*").alias("size"))


def fingerprints(sets: DataFrame, owner: str = "id") -> DataFrame:
    """Return each owner's ``size`` and an order-independent 128-bit ``fingerprint`` of its rows."""
    content_columns = [name for name in sets.columns if name != owner]
    hash_halves = [
        F.bit_xor(F.xxhash64(F.lit(seed), *content_columns)).alias(f"half_{seed}")
        for seed in (0, 1)
    ]
    return sets.groupBy(owner).agg(
        F.count("*").alias("size"), F.struct(*hash_halves).alias("fingerprint")
    )


def limit_duplicate_sets(sets: DataFrame, n: int, owner: str = "id") -> DataFrame:
    """Keep the ``n`` lowest ids in each group of identical sets, since the rest would always lose the tie-break."""
    retained_ids = first_n(
        fingerprints(sets, owner), n, ["fingerprint"], [owner]
    ).select(owner)
    return materialise(lookup_join(sets, retained_ids, [owner], "left_semi"))


def with_other_prefix(df: DataFrame, *join_keys: str) -> DataFrame:
    """Prefix every column except ``join_keys`` with ``other_``, for the right side of a self-join."""
    return df.toDF(
        *[name if name in join_keys else f"other_{name}" for name in df.columns]
    )


def lookup_both_ids(
    pairs: DataFrame, table: DataFrame, left_table: DataFrame | None = None
) -> DataFrame:
    """Look up ``id`` and ``other_id`` in a table that is unique on ``id``. If given, ``left_table`` is used for ``id``."""
    left_enriched = lookup_join(
        pairs, table if left_table is None else left_table, ["id"]
    )
    return lookup_join(
        left_enriched, with_other_prefix(table), ["other_id"], keys_as_in=pairs
    )


def all_shared_elements(sets: DataFrame) -> DataFrame:
    """Return one row per shared element of every pair with ``id < other_id``, including both sets' values."""
    joined = many_to_many_join(
        sets, with_other_prefix(sets, "element"), ["element"], grouped_by=["id"]
    )
    return joined.filter(F.col("id") < F.col("other_id"))


def with_set_sizes(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the distinct non-null ``(id, other_id)`` pairs with ``size`` and ``other_size`` (0 for unknown ids)."""
    sized_pairs = lookup_both_ids(
        pairs.select(*ID_PAIR).dropna().distinct(), set_sizes(sets)
    )
    return materialise(
        sized_pairs.fillna(0, ["size", "other_size"]).select(
            *ID_PAIR, "size", "other_size"
        )
    )


def shared_elements_for_pairs(
    sized_pairs: DataFrame, sets: DataFrame, queries: DataFrame | None = None
) -> DataFrame:
    """Return one row per shared element of each pair. If ``queries`` is given, ``id`` refers to a set in that table.

    The smaller set probes the larger one, so the cost per pair is bounded by the smaller set. As a result, ``value``
    comes from the smaller set and ``other_value`` from the larger.
    """

    def set_key(id_column: str, is_query: bool) -> Column:
        return (
            F.col(id_column)
            if queries is None
            else F.struct(
                F.col(id_column).alias("id"), F.lit(is_query).alias("is_query")
            )
        )

    members = sets.withColumn("id", set_key("id", False))
    if queries is not None:
        members = members.unionByName(queries.withColumn("id", set_key("id", True)))
    members = members.withColumnRenamed("id", "member")

    left_key = set_key("id", True)
    right_key = set_key("other_id", False)
    left_is_smaller = F.col("size") <= F.col("other_size")
    smaller_key = F.when(left_is_smaller, left_key).otherwise(right_key)
    larger_key = F.when(left_is_smaller, right_key).otherwise(left_key)
    probes = many_to_many_join(
        sized_pairs.withColumns({"member": smaller_key, "other_member": larger_key}),
        members,
        ["member"],
        ID_PAIR,
    )
    shared_elements = lookup_join(
        probes,
        with_other_prefix(members, "element"),
        ["other_member", "element"],
        "inner",
    )
    return shared_elements.drop("member", "other_member")
