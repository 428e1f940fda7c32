"""Popularity baseline: recommend the items rated by the most other users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrank.operators.joins import lookup_join
from kinrank.operators.ordering import with_running_totals
from kinrank.operators.ranking import top_n
from kinrank.operators.ratings import USER_ITEM_KEY
from kinrank.session import materialise


def recommend_most_rated(ratings: DataFrame, profiles: DataFrame, n: int) -> DataFrame:
    """Return ``(user_id, rnk, item_id, score)`` for each profile's ``n`` unseen items most rated by *other* users.

    A user's own items displace at most ``n_own`` entries of the global ranking, so only its top ``n_own + n`` are read.
    """
    rater_counts = ratings.groupBy("item_id").agg(F.count("*").alias("n_raters"))
    ranking = materialise(
        with_running_totals(
            rater_counts, [F.desc("n_raters"), "item_id"], {"place": F.lit(1)}
        )
    )

    interactions = ratings.select(*USER_ITEM_KEY, F.lit(1).alias("counted")).union(
        profiles.select(*USER_ITEM_KEY, F.lit(0))
    )
    user_items = interactions.groupBy(*USER_ITEM_KEY).agg(
        F.max("counted").alias("counted"), (F.min("counted") == 0).alias("in_profile")
    )
    users = (
        user_items.groupBy("user_id")
        .agg(F.count("*").alias("n_own"), F.max("in_profile").alias("served"))
        .filter("served")
    )
    rank_positions = materialise(
        users.selectExpr("user_id", f"explode(sequence(0, n_own + {n - 1})) as place")
    )

    candidates = (
        lookup_join(rank_positions, ranking, ["place"], "inner")
        .join(user_items, USER_ITEM_KEY, "left")
        .filter("in_profile is not true")
    )
    scored = candidates.withColumn(
        "score", (F.col("n_raters") - F.nvl("counted", F.lit(0))).cast("double")
    )
    return top_n(scored.filter("score > 0"), n).select(
        "user_id", "rnk", "item_id", "score"
    )
