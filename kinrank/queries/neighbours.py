"""Queries for user similarity, nearest neighbours and user-based collaborative filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinrank.operators import similarity, user_cf
from kinrank.operators.ratings import (
    current_preferences,
    current_ratings,
    deduplicate_requests,
)
from kinrank.plans import neighbours as jobs
from kinrank.session import materialise, new_scratch_folder
from kinrank.sources.tables import read_table


def similarity_euclidean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Euclidean similarity of each pair of panel users with a co-rated item."""
    return similarity.user_similarities(
        _load_panel_preferences(spark, sf_dir), "euclidean"
    )


def similarity_pearson(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Pearson similarity of each pair of panel users with a co-rated item."""
    return similarity.user_similarities(
        _load_panel_preferences(spark, sf_dir), "pearson"
    )


def similarity_spearman(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Spearman similarity of each pair of panel users with a co-rated item."""
    return similarity.user_similarities(
        _load_panel_preferences(spark, sf_dir), "spearman"
    )


def similarity_tanimoto(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Tanimoto similarity of each pair of panel users with a co-rated item."""
    return similarity.user_similarities(
        _load_panel_preferences(spark, sf_dir), "tanimoto"
    )


def pair_similarities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute all four similarity measures for the requested user pairs from the rating log."""
    return similarity.compare_pairs(
        _load_current_ratings(spark, sf_dir), read_table(spark, sf_dir, "user_pairs")
    )


def nearest_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each panel user's ten nearest neighbours by Euclidean similarity."""
    return jobs.nearest_users(
        read_table(spark, sf_dir, "preferences"), new_scratch_folder(spark)
    )


def nearest_raters_pearson(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's ten nearest neighbours by Pearson correlation over the full rating log."""
    return similarity.nearest_users(_load_current_ratings(spark, sf_dir), "pearson")


def user_cf_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each request with the user's known preference, or else a prediction from ten Euclidean neighbours."""
    return user_cf.fit(_load_panel_preferences(spark, sf_dir)).predict(
        deduplicate_requests(read_table(spark, sf_dir, "score_requests"))
    )


def user_cf_recommend_pearson(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five items, with titles, to each panel user using ten Pearson neighbours."""
    preferences_df = read_table(spark, sf_dir, "preferences")
    films_df = read_table(spark, sf_dir, "films")
    return jobs.user_cf_recommend(
        preferences_df, new_scratch_folder(spark), films_df, measure="pearson"
    )


def user_cf_serve_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five items, with titles, to each requesting user using ten precomputed Euclidean neighbours."""
    model_dir = new_scratch_folder(spark)
    films_df = read_table(spark, sf_dir, "films")
    jobs.nearest_users(read_table(spark, sf_dir, "preferences"), model_dir)
    return jobs.user_cf_serve_users(
        read_table(spark, sf_dir, "score_requests"), model_dir, films_df
    )


def user_cf_recommend_raters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five items to each user in the full rating log using an exact search for ten Euclidean neighbours."""
    return user_cf.fit(_load_current_ratings(spark, sf_dir)).recommend(5)


def boolean_cf_recommend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five items, with titles, to each panel user from implicit feedback, ignoring rating values."""
    preferences_df = read_table(spark, sf_dir, "preferences")
    films_df = read_table(spark, sf_dir, "films")
    return jobs.boolean_cf_recommend(
        preferences_df, new_scratch_folder(spark), films_df
    )


def _load_panel_preferences(spark: SparkSession, sf_dir: str) -> DataFrame:
    return materialise(current_preferences(read_table(spark, sf_dir, "preferences")))


def _load_current_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return materialise(current_ratings(read_table(spark, sf_dir, "ratings")).drop("ts"))
