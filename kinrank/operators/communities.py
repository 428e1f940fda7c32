"""Partition ids into groups of bounded weight that share most of their elements, such as users with similar tastes.

An element's data is sent once to each group that needs it. With hash partitioning, that quickly approaches one copy per
membership; with these groups, it is a few copies per element. Communities come from one round of label propagation
(Raghavan et al., 2007). They affect only data placement, never results, and data with no community structure is
distributed as evenly as with hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrank.operators.joins import lookup_join
from kinrank.operators.ordering import with_running_totals
from kinrank.session import materialise

# Each id's elements are hashed into this many buckets, and the most popular element of each bucket is sampled.
SAMPLED_ELEMENTS_PER_ID = 6

# Elements more popular than this span communities, so they are excluded from sampling.
MAX_POPULARITY = 4096


def assign_groups(
    memberships: DataFrame, popularity: Column, weight: Column, capacity: float
) -> DataFrame:
    """Return ``(id, group)`` for each id in the ``(id, element)`` rows. ``weight`` is an aggregate over an id's rows.

    Groups are numbered from 0 and each has a total weight of about ``capacity``. A community of up to half that weight
    is never split. An id with a null weight gets a null group.
    """
    labelled = materialise(_propagate_labels(memberships, popularity, weight))
    community_weights = labelled.groupBy("community").agg(
        F.sum("weight").alias("total")
    )
    offsets = materialise(
        with_running_totals(community_weights, ["community"], {"start": F.col("total")})
    )
    n_splits = F.greatest(F.ceil(2 * F.col("total") / capacity), F.lit(1))
    position = (
        F.col("start") + F.pmod(F.xxhash64("id"), n_splits) * F.col("total") / n_splits
    )
    group = F.when(
        F.isnotnull("weight"), F.floor(position / capacity).cast("int")
    ).alias("group")
    return materialise(
        lookup_join(labelled, offsets, ["community"], "inner").select("id", group)
    )


def group_users(ratings: DataFrame, weight: Column, capacity: float) -> DataFrame:
    """Return ``(user_id, group)``, using ``assign_groups`` to group users by the items they rated."""
    memberships = ratings.select("user_id", "item_id").toDF("id", "element")
    with_counts = lookup_join(
        memberships, materialise(memberships.groupBy("element").count()), ["element"]
    )
    return assign_groups(
        with_counts, F.col("count"), weight, capacity
    ).withColumnRenamed("id", "user_id")


def _propagate_labels(
    memberships: DataFrame, popularity: Column, weight: Column
) -> DataFrame:
    """Assign each id a community with one round of label propagation over its sampled elements (``marks``).

    An id's initial label is its most popular sampled element. Each sampled element then takes the most frequent label
    among its ids, and each id takes the most frequent label among its sampled elements.
    """
    element_hash = F.pmod(F.xxhash64("element"), F.lit(1 << 32))
    sample_key = F.when(
        popularity <= MAX_POPULARITY,
        F.shiftleft(popularity.cast("bigint"), 32) + element_hash,
    )
    top_per_bucket = [
        F.max(F.when(F.col("mark") % SAMPLED_ELEMENTS_PER_ID == bucket, F.col("mark")))
        for bucket in range(SAMPLED_ELEMENTS_PER_ID)
    ]
    grouped_by_id = memberships.withColumn("mark", sample_key).groupBy("id")
    samples = grouped_by_id.agg(
        weight.cast("double").alias("weight"),
        F.array_compact(F.array(*top_per_bucket)).alias("marks"),
    )

    edges = materialise(samples).selectExpr(
        "id", "weight", "array_max(marks) community", "explode_outer(marks) mark"
    )
    element_labels = materialise(
        _most_frequent_community(edges.dropna(subset="mark"), "mark")
    )
    votes = lookup_join(edges.drop("community"), element_labels, ["mark"]).repartition(
        "id"
    )
    return _most_frequent_community(votes, "id", "weight").fillna(0, "community")


def _most_frequent_community(votes: DataFrame, *key_cols: str) -> DataFrame:
    vote_counts = votes.groupBy(*key_cols, "community").count()
    return vote_counts.groupBy(*key_cols).agg(
        F.max(F.struct("count", "community"))["community"].alias("community")
    )
