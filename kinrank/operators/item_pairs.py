"""Build and incrementally update the table of item-to-item rating differences used by Slope One.

A *pair table* has a row ``(item_i, item_j, n, sum_diff, mean_diff)`` for each ordered pair of items: ``n`` users rated
both, and ``sum_diff`` is the sum of their rating of ``item_j`` minus that of ``item_i``. Sums are stored alongside
means because they can be updated incrementally and stay exact for integer ratings.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from kinrank.operators.communities import group_users
from kinrank.operators.joins import (
    fits_broadcast,
    lookup_join,
    many_to_many_join,
    prefilter_by_keys,
)
from kinrank.operators.overlap import with_other_prefix
from kinrank.operators.ratings import USER_ITEM_KEY
from kinrank.session import materialise

ITEM_PAIR = ["item_i", "item_j"]
PAIR_TABLE_COLUMNS = [*ITEM_PAIR, "n", "sum_diff", "mean_diff"]
OLD_SUM_COLUMNS = ["old_n", "old_sum_diff"]

# Target number of pairs generated per task, where possible from users in the same community.
PAIRS_PER_GROUP = 2_000_000

# The pairs of a user with more ratings than this are distributed across many tasks.
MAX_GROUPED_PROFILE = 2000


def item_differences(ratings: DataFrame) -> DataFrame:
    """Count users per ordered item pair and rating difference, as ``(item_i, item_j, diff, n_users)``."""
    diff_counts = (
        _compute_differences(ratings)
        .groupBy(*ITEM_PAIR, "diff")
        .agg(F.count("*").alias("n_users"))
    )
    return _add_reversed_pairs(diff_counts, negate=["diff"])


def count_item_differences(ratings: DataFrame) -> DataFrame:
    """Build the pair table from the current ratings. No minimum support is applied."""
    sums = (
        _compute_differences(ratings)
        .groupBy(*ITEM_PAIR)
        .agg(F.count("*").alias("n"), F.sum("diff").alias("sum_diff"))
    )
    return _with_mean_diff(_add_reversed_pairs(sums, negate=["sum_diff"]))


def add_users_to_pairs(
    pairs: DataFrame, ratings: DataFrame, target_pairs: DataFrame
) -> DataFrame:
    """Return the pair table rows for ``target_pairs`` with a few users added, without generating their other pairs."""
    left, right = _self_join_sides(ratings)
    target_pairs = target_pairs.filter(F.col("item_i") != F.col("item_j"))
    user_pairs = lookup_join(target_pairs, left, ["item_i"], "inner").join(
        right, ["user_id", "item_j"]
    )
    deltas = user_pairs.select(
        *ITEM_PAIR, F.lit(1), F.col("rating_j") - F.col("rating_i")
    )
    existing = pairs.join(target_pairs, ITEM_PAIR, "left_semi").select(
        *ITEM_PAIR, "n", "sum_diff"
    )
    return _with_mean_diff(_sum_by_pair(existing.union(deltas)))


def mean_diff() -> Column:
    """Return the expression that derives a pair table's ``mean_diff`` from ``sum_diff`` and ``n``."""
    return F.try_divide("sum_diff", "n")


def filter_item_pair(pairs: DataFrame, item_i: int, item_j: int) -> DataFrame:
    """Filter a pair table or differences table to one ordered pair. The predicate is pushed down to the scan."""
    return pairs.filter((F.col("item_i") == item_i) & (F.col("item_j") == item_j))


def compute_pair_deltas(stored_ratings: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the deltas to ``n`` and ``sum_diff`` from applying ``changes`` to ``stored_ratings``.

    ``changes`` holds new ratings with the ``old_rating`` that each replaces, or null for inserts. Only pairs involving
    a changed rating are generated, so the cost scales with the batch size rather than the full history.
    """
    rating = _widen_for_sum(changes, "rating")
    old_rating = _widen_for_sum(changes, "old_rating")
    changed = changes.filter(~rating.eqNullSafe(old_rating)).select(
        *USER_ITEM_KEY, rating.alias("new"), old_rating.alias("old")
    )
    unchanged = lookup_join(
        stored_ratings, changed.select("user_id").distinct(), ["user_id"], "left_semi"
    )
    unchanged = unchanged.join(changed, USER_ITEM_KEY, "left_anti").select(
        *USER_ITEM_KEY, rating.alias("new"), rating.alias("old")
    )
    profiles = with_other_prefix(materialise(changed.union(unchanged)), "user_id")

    item_id = F.col("item_id")
    other_item_id = F.col("other_item_id")
    pairs = many_to_many_join(changed, profiles, ["user_id"], grouped_by=["item_id"])
    # Drop self-pairs, and deduplicate pairs of two changed ratings, which the join produces in both orders.
    pairs = pairs.filter(
        F.col("other_new").eqNullSafe(F.col("other_old")) | (item_id < other_item_id)
    )
    old_diff = F.col("other_old") - F.col("old")
    deltas = pairs.select(
        item_id.alias("item_i"),
        other_item_id.alias("item_j"),
        old_diff.isNull().cast("int").alias("n"),
        (F.col("other_new") - F.col("new") - F.nvl(old_diff, F.lit(0))).alias(
            "sum_diff"
        ),
    )
    return _sum_by_pair(_add_reversed_pairs(deltas, negate=["sum_diff"])).filter(
        (F.col("n") != 0) | (F.col("sum_diff") != 0)
    )


def apply_pair_deltas(pairs: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply the output of ``compute_pair_deltas`` and return the affected rows with ``OLD_SUM_COLUMNS`` (0 if new)."""
    old_sums = (
        prefilter_by_keys(pairs, deltas, ITEM_PAIR)
        .select(*ITEM_PAIR, "n", "sum_diff")
        .toDF(*ITEM_PAIR, *OLD_SUM_COLUMNS)
    )
    joined = deltas.join(old_sums, ITEM_PAIR, "left").fillna(0, OLD_SUM_COLUMNS)
    totals = joined.withColumns(
        {name: F.col(name) + F.col(f"old_{name}") for name in ("n", "sum_diff")}
    )
    return _with_mean_diff(totals).select(*PAIR_TABLE_COLUMNS, *OLD_SUM_COLUMNS)


def reverse_pairs(pairs: DataFrame) -> DataFrame:
    """Return the given pair table rows with the items swapped and the differences negated."""
    return pairs.selectExpr(
        "item_j", "item_i", "n", "0 - sum_diff", "0 - mean_diff"
    ).toDF(*PAIR_TABLE_COLUMNS)


def _widen_for_sum(rows: DataFrame, column: str) -> Column:
    return F.col(column).cast(
        "bigint" if isinstance(rows.schema[column].dataType, IntegralType) else "double"
    )


def _self_join_sides(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    widened = ratings.select(*USER_ITEM_KEY, _widen_for_sum(ratings, "rating"))
    return widened.toDF("user_id", "item_i", "rating_i"), widened.toDF(
        "user_id", "item_j", "rating_j"
    )


def _compute_differences(ratings: DataFrame) -> DataFrame:
    """Compute each user's rating differences for ``item_i < item_j``. Reversed pairs are added after aggregation.

    Users in the same community rate the same pairs, so co-locating them in one task lets partial aggregation combine
    most pairs before the shuffle.
    """
    if fits_broadcast(ratings.select(*USER_ITEM_KEY, "rating")):
        return _differences_via_self_join(ratings)
    valid_ratings = ratings.select(
        *USER_ITEM_KEY, _widen_for_sum(ratings, "rating").alias("rating")
    ).dropna(subset=USER_ITEM_KEY)
    profile_size = F.count("*")
    estimated_pairs = F.when(
        profile_size <= MAX_GROUPED_PROFILE, profile_size * profile_size / 2
    )
    pairs_per_user = materialise(
        valid_ratings.groupBy("user_id").agg(estimated_pairs.alias("work"))
    )
    total_pairs, n_heavy_users = pairs_per_user.agg(
        F.sum("work"), F.count_if(F.isnull("work"))
    ).first()
    if (total_pairs or 0) <= PAIRS_PER_GROUP:
        return _differences_via_self_join(valid_ratings)

    parallelism = ratings.sparkSession.sparkContext.defaultParallelism
    n_groups = parallelism * math.ceil(total_pairs / PAIRS_PER_GROUP / parallelism)
    user_groups = group_users(
        valid_ratings, estimated_pairs, total_pairs / n_groups
    ).filter(F.isnotnull("group"))
    grouped = (
        lookup_join(valid_ratings, user_groups, ["user_id"], "inner")
        .repartitionById(n_groups, "group")
        .groupBy("group", "user_id")
    )
    profiles = grouped.agg(
        F.sort_array(F.collect_list(F.struct("item_id", "rating"))).alias("profile")
    )
    pairs = profiles.withColumn("i", F.explode("profile")).select(
        "i", F.explode("profile").alias("j")
    )
    pairs = pairs.filter("i.item_id < j.item_id").selectExpr(
        "i.item_id", "j.item_id", "j.rating - i.rating"
    )
    if n_heavy_users:
        heavy_users = materialise(pairs_per_user.filter(F.isnull("work")))
        pairs = pairs.union(
            _differences_via_self_join(
                materialise(
                    lookup_join(valid_ratings, heavy_users, ["user_id"], "left_semi")
                )
            )
        )
    return pairs.toDF(*ITEM_PAIR, "diff")


def _differences_via_self_join(ratings: DataFrame) -> DataFrame:
    left, right = _self_join_sides(ratings)
    pairs = many_to_many_join(left, right, ["user_id"], grouped_by=["item_i"]).filter(
        F.col("item_i") < F.col("item_j")
    )
    return pairs.select(
        *ITEM_PAIR, (F.col("rating_j") - F.col("rating_i")).alias("diff")
    )


def _add_reversed_pairs(pairs: DataFrame, negate: Sequence[str]) -> DataFrame:
    overrides = {
        "item_i": F.col("item_j"),
        "item_j": F.col("item_i"),
        **{name: 0 - F.col(name) for name in negate},
    }
    reversed_columns = [
        overrides.get(name, F.col(name)).alias(name) for name in pairs.columns
    ]
    return pairs.select(
        F.inline(F.array(F.struct(*pairs.columns), F.struct(*reversed_columns)))
    )


def _sum_by_pair(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*ITEM_PAIR).agg(
        F.sum("n").alias("n"), F.sum("sum_diff").alias("sum_diff")
    )


def _with_mean_diff(sums: DataFrame) -> DataFrame:
    return sums.withColumn("mean_diff", mean_diff())
