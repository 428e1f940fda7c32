"""Weighted Slope One (Lemire and Maclachlan, 2005).

Each other user who rated items ``i`` and ``j`` contributes one estimate for ``j``: the target user's rating of ``i``
plus the other user's rating difference between the two. ``score`` is the mean of all estimates and ``support`` is their
count. The differences are pre-aggregated in a pair table (``operators.item_pairs``).

The pair table grows quadratically with profile length, so the few very *long* profiles are excluded from it. A long
profile that shares ``c`` items with the target user contributes ``c`` estimates for each of its items, which sum to
``c`` times its rating plus the user's total offset on the shared items. Its contribution to every score can therefore
be computed exactly without generating pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrank.functions.link_sums import Numbers, Scorer, safe_divide
from kinrank.operators.item_pairs import (
    ITEM_PAIR,
    count_item_differences,
    add_users_to_pairs,
)
from kinrank.operators.joins import (
    lookup_join,
    prefilter_by_broadcast,
    many_to_many_join,
)
from kinrank.operators.matching import best_matches
from kinrank.operators.ranking import top_n
from kinrank.operators.ratings import USER_ITEM_KEY
from kinrank.session import materialise

RECOMMENDATION_COLUMNS = ["user_id", "rnk", "item_id", "score", "support"]

# A profile is long if it exceeds both thresholds: its rating count, and the pairs it generates per training rating.
MIN_LONG_PROFILE = 2000
LONG_PAIRS_PER_RATING = 4

# Every user is compared with every long profile, so cap their number. Any others go into the pair table as usual.
MAX_LONG_PROFILES = 4

# A link's estimate is the user's rating plus the mean difference. A zero-weight link contributes no estimate, and a
# negative-weight link can raise a score by an unbounded amount.
PREDICTION_EXPRS = (
    "rating / weight",
    "CASE WHEN n > 0 THEN sum_diff / n ELSE double(if(n < 0, 'inf', '-inf')) END",
)


class Model(NamedTuple):
    """A fitted model: the pair table excluding ``long_users``, and the training ``ratings`` with their profiles."""

    pairs: DataFrame
    ratings: DataFrame
    long_users: Sequence[int] = ()

    def long_profiles(self) -> DataFrame:
        """Return the ratings that are excluded from the pair table."""
        return self.ratings.filter(is_user_in(self.long_users)).select(
            *USER_ITEM_KEY, "rating"
        )

    def complete_for(self, required_pairs: DataFrame) -> DataFrame:
        """Return a pair table in which at least ``required_pairs`` cover all users, including ``long_users``."""
        if not self.long_users:
            return self.pairs
        return add_users_to_pairs(
            self.pairs,
            self.long_profiles(),
            materialise(required_pairs.toDF(*ITEM_PAIR).distinct()),
        )


def is_user_in(users: Sequence[int]) -> Column:
    """Return a predicate that is true when ``user_id`` is in the given short list."""
    return F.col("user_id").isin(list(users))


def find_long_profile_users(ratings: DataFrame) -> list[int]:
    """Return the ids of the users whose item pairs would dominate the pair table."""
    sizes = ratings.groupBy("user_id").count().filter(F.col("count") > MIN_LONG_PROFILE)
    longest = (
        sizes.orderBy(F.desc("count"), "user_id").limit(MAX_LONG_PROFILES).collect()
    )
    n_ratings = ratings.count() if longest else 0
    return [
        user_id
        for user_id, size in longest
        if size * size > LONG_PAIRS_PER_RATING * n_ratings
    ]


def fit(ratings: DataFrame) -> Model:
    """Fit a Slope One model on current ratings."""
    long_users = find_long_profile_users(ratings)
    return Model(
        materialise(count_item_differences(ratings.filter(~is_user_in(long_users)))),
        ratings,
        long_users,
    )


def candidates(model: Model, profiles: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the estimate that each of a user's rated items contributes for the requested item.

    Adds ``rated_item_id``, its ``given_rating``, the ``candidate`` estimate and its weight ``n`` to the request rows.
    """
    estimate = (F.col("given_rating") + F.col("sum_diff") / F.col("n")).alias(
        "candidate"
    )
    pairs = model.complete_for(
        _with_rated_items(requests, profiles).select("rated_item_id", "item_id")
    )
    joined = _join_via_profiles(pairs, profiles, requests)
    return joined.select(
        *requests.columns, "rated_item_id", "given_rating", estimate, "n"
    )


def predict(model: Model, profiles: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``score`` and ``support`` to distinct user-item requests. Requests with no estimates get null and 0."""
    score = F.try_divide("total", "support").alias("score")
    return _sum_predictions(model, profiles, requests).select(
        *requests.columns, score, "support"
    )


def recommend(
    model: Model, profiles: DataFrame, n: int = 10, exclude_rated: bool = True
) -> DataFrame:
    """Recommend the top ``n`` items for each profile, whether or not it was in the training data.

    Returns ``(user_id, rnk, item_id, score, support)``. Scores are not clamped to the rating scale.
    """
    queries = profiles.select(*USER_ITEM_KEY, "rating", F.lit(1)).toDF(
        "id", "element", "rating", "weight"
    )
    links = model.pairs.select(*ITEM_PAIR, "n", "sum_diff").toDF(
        "element", "other_id", "n", "sum_diff"
    )
    if exclude_rated:
        # Flag rated items with zero-weight self-links to avoid another join over all candidates.
        links = links.union(
            profiles.select("item_id")
            .distinct()
            .select("item_id", "item_id", F.lit(0), F.lit(0))
        )
    elif model.long_users:
        # An item must not contribute to its own score, so negative-weight self-links cancel long profiles' estimates.
        rater_counts = model.long_profiles().groupBy("item_id").count()
        links = links.union(
            rater_counts.select("item_id", "item_id", -F.col("count"), F.lit(0))
        )
    if model.long_users:
        queries, links = _add_long_profile_links(model, profiles, queries, links)
    matches = best_matches(
        queries,
        links,
        Scorer(_link_terms, _unrated_score, suggestion=PREDICTION_EXPRS),
        n,
    )
    recommendations = matches.select(
        "id", "rnk", "other_id", "score", F.col("support").cast("bigint")
    )
    return recommendations.toDF(*RECOMMENDATION_COLUMNS)


def recommend_with_holdout(
    model: Model, observed: DataFrame, holdout: DataFrame, n: int
) -> DataFrame:
    """Recommend from ``observed`` ratings as if each user's own ``holdout`` ratings had been excluded from training.

    A user contributes only to the scores of their own held-out items: one estimate equal to the true rating per
    observed item. Subtracting that contribution gives the same recommendations as fitting one model per user.
    """
    observed_counts = observed.groupBy("user_id").agg(F.count("*").alias("n_visible"))
    holdout_with_counts = materialise(
        holdout.select(*USER_ITEM_KEY, "rating").join(observed_counts, "user_id")
    )
    support = F.col("support") - F.col("n_visible")
    score = F.try_divide(F.col("total") - F.col("n_visible") * F.col("rating"), support)
    corrected = _sum_predictions(model, observed, holdout_with_counts).filter(
        support > 0
    )
    corrected = corrected.select(
        *USER_ITEM_KEY, score.alias("score"), support.alias("support")
    )

    max_holdout_size = (
        holdout_with_counts.groupBy("user_id").count().agg(F.max("count")).first()[0]
        or 0
    )
    non_holdout = (
        recommend(model, observed, n + max_holdout_size)
        .join(holdout_with_counts, USER_ITEM_KEY, "left_anti")
        .drop("rnk")
    )
    return top_n(non_holdout.unionByName(corrected), n).select(*RECOMMENDATION_COLUMNS)


def _link_terms(
    rating: Numbers, weight: Numbers, n: Numbers, sum_diff: Numbers
) -> dict[str, Numbers]:
    return {
        "total": rating * n + weight * sum_diff,
        "support": weight * n,
        "rated": n == 0,
    }


def _unrated_score(
    n_common: Numbers, total: Numbers, support: Numbers, rated: Numbers
) -> tuple[Numbers, Numbers]:
    return safe_divide(total, support), (n_common > 0) & (support > 0) & (rated == 0)


def _add_long_profile_links(
    model: Model, profiles: DataFrame, queries: DataFrame, links: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add each long profile as a synthetic element that links overlapping users to all of its items."""
    long_ratings = _long_profile_ratings(model)
    profile_key = F.concat(F.lit("profile "), "rater")
    queries, links = (
        df.withColumn("element", F.col("element").cast("string"))
        for df in (queries, links)
    )
    return (
        queries.union(
            _long_profile_offsets(model, profiles).select(
                "user_id", profile_key, "offset", "n_shared"
            )
        ),
        links.union(
            long_ratings.select(profile_key, "item_id", F.lit(1), "their_rating")
        ),
    )


def _sum_predictions(
    model: Model, profiles: DataFrame, requests: DataFrame
) -> DataFrame:
    """Aggregate the estimates for each request into their sum (``total``) and count (``support``)."""
    is_long_user = is_user_in(model.long_users)
    weighted_cols = [
        *requests.columns,
        F.col("given_rating").cast("double") * F.col("n") + F.col("sum_diff"),
        "n",
    ]
    partial_sums = requests.select(
        "*", F.lit(0.0).alias("total"), F.lit(0).alias("support")
    )
    partial_sums = partial_sums.union(
        _join_via_profiles(
            model.pairs, profiles, requests.filter(~is_long_user)
        ).select(*weighted_cols)
    )
    if model.long_users:
        long_user_inputs = profiles.filter(is_long_user), requests.filter(is_long_user)
        partial_sums = partial_sums.union(
            _join_via_pairs(model.pairs, *long_user_inputs).select(*weighted_cols)
        )
        partial_sums = partial_sums.union(
            _predict_from_long_profiles(model, profiles, requests)
        )
    return partial_sums.groupBy(*requests.columns).agg(
        F.sum("total").alias("total"), F.sum("support").alias("support")
    )


def _join_via_profiles(
    pairs: DataFrame, profiles: DataFrame, requests: DataFrame
) -> DataFrame:
    """Join each request to the user's rated items that are paired with the requested item."""
    links = prefilter_by_broadcast(_to_item_links(pairs), requests, ["item_id"])
    return _with_rated_items(requests, profiles).join(
        links, ["rated_item_id", "item_id"]
    )


def _join_via_pairs(
    pairs: DataFrame, profiles: DataFrame, requests: DataFrame
) -> DataFrame:
    """Like ``_join_via_profiles``, but join the item's pairs first, as they are fewer than a long profile's items."""
    return lookup_join(_to_item_links(pairs), requests, ["item_id"], "inner").join(
        _to_rated_items(profiles), ["user_id", "rated_item_id"]
    )


def _predict_from_long_profiles(
    model: Model, profiles: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the sum and count of estimates per request and long profile, excluding any from the item itself."""
    joined = lookup_join(requests, _long_profile_ratings(model), ["item_id"], "inner")
    joined = lookup_join(
        joined, _long_profile_offsets(model, profiles), ["user_id", "rater"], "inner"
    )
    joined = joined.join(
        _to_rated_items(profiles).withColumnRenamed("rated_item_id", "item_id"),
        USER_ITEM_KEY,
        "left",
    )
    total = (
        F.col("offset")
        + F.col("n_shared") * F.col("their_rating")
        - F.nvl("given_rating", F.lit(0))
    )
    return joined.select(
        *requests.columns,
        total,
        F.col("n_shared") - F.isnotnull("given_rating").cast("int"),
    )


def _long_profile_offsets(model: Model, profiles: DataFrame) -> DataFrame:
    """Return the co-rated item count and summed rating difference (user minus rater) per user and long profile."""
    co_rated = lookup_join(
        profiles.select(*USER_ITEM_KEY, "rating"),
        _long_profile_ratings(model),
        ["item_id"],
        "inner",
    )
    offset = F.sum(F.col("rating") - F.col("their_rating")).alias("offset")
    return materialise(
        co_rated.groupBy("user_id", "rater").agg(F.count("*").alias("n_shared"), offset)
    )


def _long_profile_ratings(model: Model) -> DataFrame:
    return (
        model.long_profiles()
        .select(*USER_ITEM_KEY, F.col("rating").cast("double"))
        .toDF("rater", "item_id", "their_rating")
    )


def _with_rated_items(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each request to the user's other rated items.

    The pair table has no self-pairs, and dropping them here keeps a hot item from skewing that join key downstream.
    """
    joined = many_to_many_join(
        requests, _to_rated_items(profiles), ["user_id"], grouped_by=requests.columns
    )
    return joined.filter(F.col("rated_item_id") != F.col("item_id"))


def _to_rated_items(profiles: DataFrame) -> DataFrame:
    return profiles.select(*USER_ITEM_KEY, "rating").toDF(
        "user_id", "rated_item_id", "given_rating"
    )


def _to_item_links(pairs: DataFrame) -> DataFrame:
    return pairs.select(*ITEM_PAIR, "n", "sum_diff").toDF(
        "rated_item_id", "item_id", "n", "sum_diff"
    )
