"""Derive current ratings and user profiles from rating event logs.

The algorithms expect *current ratings*: ``(user_id, item_id, rating)`` without nulls and with one row per pair.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrank.functions.numeric import is_finite
from kinrank.operators.joins import (
    lookup_join,
    prefilter_by_broadcast,
    prefilter_by_keys,
)
from kinrank.operators.ranking import get_latest_records
from kinrank.session import materialise

USER_ITEM_KEY = ["user_id", "item_id"]

# Deduplication order: keep the latest rating per pair, breaking ties within a second by the highest rating.
VOTE_ORDER = ("ts", "rating")

# Preference files have no timestamp, so deduplication keeps the last line.
LINE_ORDER = ("line_no",)

MAX_ID = 2**63 - 1


def has_null(df: DataFrame) -> Column:
    """Return a predicate that is true for rows with a null in any column."""
    return reduce(operator.or_, [F.isnull(name) for name in df.columns])


def get_incomplete_rows(df: DataFrame) -> DataFrame:
    """Return the rows that contain at least one null."""
    return df.filter(has_null(df))


def current_ratings(rating_log: DataFrame) -> DataFrame:
    """Return the latest rating for each user-item pair in a ``(user_id, item_id, rating, ts)`` log."""
    return get_latest_records(
        rating_log.select(*USER_ITEM_KEY, "rating", "ts").dropna(),
        USER_ITEM_KEY,
        VOTE_ORDER,
    )


def get_valid_preferences(preferences: DataFrame) -> DataFrame:
    """Return the preference rows with non-null ids and a finite rating."""
    return preferences.dropna(subset=USER_ITEM_KEY).filter(is_finite(F.col("rating")))


def current_preferences(preferences: DataFrame) -> DataFrame:
    """Return the last valid rating for each user-item pair in ``(line_no, user_id, item_id, rating)``."""
    valid_df = get_valid_preferences(preferences).select(
        *USER_ITEM_KEY, "rating", "line_no"
    )
    return get_latest_records(valid_df, USER_ITEM_KEY, LINE_ORDER).drop("line_no")


def to_implicit_feedback(ratings: DataFrame) -> DataFrame:
    """Return the distinct non-null user-item pairs, ignoring rating values."""
    return ratings.select(*USER_ITEM_KEY).dropna().distinct()


def get_rating_upserts(
    stored: DataFrame, batch: DataFrame, order_by: tuple[str, ...] = VOTE_ORDER
) -> DataFrame:
    """Return the current ratings in ``batch`` that are new or supersede stored ones, with their ``old_rating``."""
    existing = prefilter_by_keys(stored, batch, USER_ITEM_KEY)
    existing = existing.select(
        *USER_ITEM_KEY,
        F.col("rating").alias("old_rating"),
        F.struct(*order_by).alias("old_order"),
    )
    joined = batch.join(existing, USER_ITEM_KEY, "left")
    return joined.filter(
        F.isnull("old_rating") | (F.struct(*order_by) > F.col("old_order"))
    ).drop("old_order")


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return one ``(request_id, user_id, item_id)`` row per scoring request, dropping duplicate deliveries."""
    return requests.select("request_id", *USER_ITEM_KEY).distinct()


def score_distinct_pairs(
    requests: DataFrame, score_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Score each distinct user-item pair once and join the results back to the requests. Null ids get null results."""
    scores = materialise(score_fn(to_implicit_feedback(requests)))
    return lookup_join(requests, scores, USER_ITEM_KEY).select(
        *requests.columns, *scores.drop(*USER_ITEM_KEY).columns
    )


def exclude_rated(candidates: DataFrame, ratings: DataFrame) -> DataFrame:
    """Filter out the candidate items that the user has already rated."""
    rated = to_implicit_feedback(
        prefilter_by_broadcast(ratings, candidates, USER_ITEM_KEY)
    )
    return lookup_join(candidates, rated, USER_ITEM_KEY, "left_anti").select(
        *candidates.columns
    )


def user_profiles(ratings: DataFrame) -> DataFrame:
    """Return one row per user with ``n_items``, the ``item_ids`` in ascending order and the matching ``item_ratings``.

    This layout is for export only. The algorithms use one row per rating, so a profile never has to fit in one row.
    """
    profile = F.sort_array(F.collect_list(F.struct("item_id", "rating")))
    grouped = ratings.groupBy("user_id").agg(
        F.count("*").alias("n_items"), profile.alias("profile")
    )
    return grouped.select(
        "user_id",
        "n_items",
        F.col("profile.item_id").alias("item_ids"),
        F.col("profile.rating").alias("item_ratings"),
    )


def rated_items(rating_log: DataFrame, users: DataFrame) -> DataFrame:
    """Return the number of rating events and the sorted distinct rated items for each of the given users."""
    users = users.select("user_id").dropna().distinct()
    event_counts = (
        prefilter_by_broadcast(
            rating_log.select(*USER_ITEM_KEY).dropna(), users, ["user_id"]
        )
        .groupBy(*USER_ITEM_KEY)
        .count()
    )
    event_counts = lookup_join(event_counts, users, ["user_id"], "left_semi")
    per_user = event_counts.unionByName(users, allowMissingColumns=True).groupBy(
        "user_id"
    )
    return per_user.agg(
        F.nvl(F.sum("count"), F.lit(0)).alias("n_ratings"),
        F.count("item_id").alias("n_items"),
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
    )


def rating_matrix(ratings: DataFrame) -> DataFrame:
    """Return sparse matrix rows ``(user_id, width, indices, entries)`` with item ids as column indices.

    Items whose id is not a valid column index are dropped. Plain arrays are used because the width may exceed 32 bits.
    """
    valid_df = ratings.filter(F.col("item_id").between(0, MAX_ID - 1))
    width = valid_df.agg(F.max("item_id") + 1).scalar()
    return user_profiles(valid_df).select(
        "user_id",
        width.alias("width"),
        F.col("item_ids").alias("indices"),
        F.col("item_ratings").cast("array<double>").alias("entries"),
    )
