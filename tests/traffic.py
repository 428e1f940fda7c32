"""Helpers for generating synthetic ratings and measuring shuffle writes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kinrank.session import materialise


def generate_clustered_profiles(
    n_clusters: int, n_users: int, n_items: int, n_rated: int
) -> dict[int, dict[int, float]]:
    """Generate rating profiles keyed by user ID.

    Each cluster has ``n_users`` users, who each rate ``n_rated`` of that cluster's ``n_items`` items.
    User and item IDs are assigned to clusters at random.
    """
    rng = np.random.default_rng(7)
    cluster_items = rng.permutation(n_clusters * n_items).reshape(n_clusters, n_items)
    return {
        user: {
            item: float(rng.integers(1, 6))
            for item in rng.permutation(cluster_items[cluster])[:n_rated].tolist()
        }
        for user, cluster in enumerate(
            rng.permutation(n_clusters * n_users) % n_clusters
        )
    }


def create_ratings_df(
    spark: SparkSession, profiles: dict[int, dict[int, float]]
) -> DataFrame:
    """Convert user profiles to a materialised DataFrame of current ratings."""
    rows = [
        (user, item, rating)
        for user, profile in profiles.items()
        for item, rating in profile.items()
    ]
    return materialise(
        spark.createDataFrame(
            pa.table(list(map(list, zip(*rows))), ["user_id", "item_id", "rating"])
        )
    )


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the number of shuffle bytes written while it runs."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before
