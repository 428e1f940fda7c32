"""Rating error and retrieval metrics (Herlocker et al., 2004) for the output of any recommender."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrank.functions.numeric import round_for_ranking
from kinrank.operators.joins import lookup_join
from kinrank.operators.ranking import first_n
from kinrank.operators.ratings import USER_ITEM_KEY
from kinrank.session import materialise


class RelevanceSplit(NamedTuple):
    """The evaluated users' ratings, split into recommender input (``visible``) and ground truth (``relevant``)."""

    visible: DataFrame
    relevant: DataFrame


def squared_error() -> Column:
    """Return the squared difference between ``score`` and ``rating``."""
    error = F.col("score") - F.col("rating")
    return error * error


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``score`` and add the squared error against ``rating`` as ``sq_error``."""
    return predictions.filter(F.isnotnull("score")).withColumn(
        "sq_error", squared_error()
    )


def error_summary(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``(n_test, n_scored, sse, rmse, rmse_all)`` from rows with a ``rating`` and a nullable ``score``.

    ``rmse`` covers scored rows only. ``rmse_all`` treats unscored rows as having zero error, so it is biased in favour
    of recommenders with low coverage.
    """
    sse = F.nvl(F.sum(squared_error()), F.lit(0.0))
    return predictions.groupBy(*by).agg(
        F.count("*").alias("n_test"),
        F.count("score").alias("n_scored"),
        sse.alias("sse"),
        F.sqrt(F.try_divide(sse, F.count("score"))).alias("rmse"),
        F.sqrt(F.try_divide(sse, F.count("*"))).alias("rmse_all"),
    )


def relevant_items(ratings: DataFrame, at: int = 5, min_ratings: int = 2) -> DataFrame:
    """Return each user's relevant items as ``(user_id, rnk, item_id, rating, threshold)``.

    These are the top ``at`` items rated at least one sample standard deviation above the user's mean rating.
    """
    threshold = round_for_ranking(F.avg("rating") + F.stddev_samp("rating")).alias(
        "threshold"
    )
    user_thresholds = (
        ratings.groupBy("user_id")
        .agg(threshold, F.count("*").alias("n"))
        .filter(F.col("n") >= min_ratings)
    )
    candidates = lookup_join(ratings, user_thresholds, ["user_id"], "inner").filter(
        round_for_ranking(F.col("rating")) >= F.col("threshold")
    )
    top_items = first_n(candidates, at, ["user_id"], [F.desc("rating"), "item_id"])
    return top_items.select("user_id", "rnk", "item_id", "rating", "threshold")


def hold_out_relevant_items(ratings: DataFrame, at: int = 5) -> RelevanceSplit:
    """Split the ratings of every user who has relevant items and at least ``2 * at`` ratings."""
    relevant = materialise(
        relevant_items(ratings, at, min_ratings=2 * at).select(*USER_ITEM_KEY, "rating")
    )
    eval_ratings = lookup_join(
        ratings, relevant.select("user_id"), ["user_id"], "left_semi"
    )
    return RelevanceSplit(
        materialise(eval_ratings.join(relevant, USER_ITEM_KEY, "left_anti")), relevant
    )


def mark_hits(recommendations: DataFrame, held_out: DataFrame) -> DataFrame:
    """Add a ``hit`` flag that is true if the user has a held-out rating for the recommended item."""
    joined = recommendations.join(
        held_out.select(*USER_ITEM_KEY, F.lit(True).alias("hit")), USER_ITEM_KEY, "left"
    )
    return joined.select(*recommendations.columns, F.isnotnull("hit").alias("hit"))


def retrieval_metrics_per_user(
    recommendations: DataFrame, relevant: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``(user_id, n_relevant, n_recommended, n_hits, ndcg)`` for every user with relevant items.

    Gain is binary. The ideal ranking has a hit at each of the first ``min(n_relevant, n_recommended)`` ranks, so
    ``ndcg`` is null for users without recommendations. Both inputs must have the ``by`` columns.
    """
    join_keys = [*by, *USER_ITEM_KEY]
    ground_truth = relevant.select(*join_keys, F.lit(True).alias("wanted"))
    hit_rank = F.when(F.col("wanted"), F.col("rnk"))
    per_user = (
        recommendations.select(*join_keys, "rnk")
        .join(ground_truth, join_keys, "full")
        .groupBy(*by, "user_id")
    )
    counts = per_user.agg(
        F.count("wanted").cast("int").alias("n_relevant"),
        F.count("rnk").cast("int").alias("n_recommended"),
        F.count(hit_rank).cast("int").alias("n_hits"),
        F.nvl(F.sum(_dcg_discount(hit_rank)), F.lit(0.0)).alias("gain"),
    )
    ideal_ranks = F.sequence(F.lit(1), F.least("n_relevant", "n_recommended"))
    ideal_dcg = F.aggregate(
        ideal_ranks, F.lit(0.0), lambda acc, rank: acc + _dcg_discount(rank)
    )
    ndcg = F.when(F.col("n_recommended") > 0, F.col("gain") / ideal_dcg)
    return counts.filter(F.col("n_relevant") > 0).withColumn("ndcg", ndcg).drop("gain")


def retrieval_summary(
    user_metrics: DataFrame, ratings: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Average per-user metrics into ``(n_users, n_reached, precision, recall, fall_out, ndcg, reach, f1)``.

    Precision and nDCG exclude users without recommendations. Fall-out is measured against all items in ``ratings``.
    """
    n_hits = F.col("n_hits")
    n_recommended = F.col("n_recommended")
    n_relevant = F.col("n_relevant")
    n_items = ratings.agg(F.count_distinct("item_id")).scalar()
    user_metrics = user_metrics.withColumn(
        "fall_out", F.try_divide(n_recommended - n_hits, n_items - n_relevant)
    )
    precision = F.avg(F.try_divide(n_hits, n_recommended))
    recall = F.avg(n_hits / n_relevant)
    return user_metrics.groupBy(*by).agg(
        F.count("*").alias("n_users"),
        F.count_if(n_recommended > 0).alias("n_reached"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.avg("fall_out").alias("fall_out"),
        F.avg("ndcg").alias("ndcg"),
        F.avg((n_recommended > 0).cast("int")).alias("reach"),
        F.try_divide(2 * precision * recall, precision + recall).alias("f1"),
    )


def _dcg_discount(rank: Column) -> Column:
    return 1 / F.log2(rank + 1)
