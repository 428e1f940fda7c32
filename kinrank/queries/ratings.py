"""Queries over the rating log and the preference panel: train/test splits, user profiles, titles and relevant items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrank.operators import evaluation, ratings, splits
from kinrank.operators.catalog import get_latest_titles, add_current_titles, with_titles
from kinrank.operators.ranking import first_n
from kinrank.plans import ratings as jobs
from kinrank.session import materialise, new_scratch_folder
from kinrank.sources.tables import read_table

HOLDOUT_SEED = 1


def split_by_fold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each complete rating to a fold and to the train or test split."""
    return jobs.split_by_fold(
        read_table(spark, sf_dir, "ratings"), new_scratch_folder(spark)
    )


def count_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rating log's total rows, train rows, test rows and rows containing nulls."""
    return splits.count_by_split(read_table(spark, sf_dir, "ratings"))


def random_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample 10% of users and split their preferences 90/10 into train and test sets."""
    preferences_df = ratings.current_preferences(
        read_table(spark, sf_dir, "preferences")
    )
    return splits.random_holdout(
        preferences_df, train_share=0.9, user_share=0.1, seed=HOLDOUT_SEED
    )


def boolean_preferences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert valid preferences to implicit-feedback user-item pairs, ignoring rating values."""
    return ratings.to_implicit_feedback(
        ratings.get_valid_preferences(read_table(spark, sf_dir, "preferences"))
    )


def user_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the current ratings into one row per user."""
    return ratings.user_profiles(
        ratings.current_ratings(read_table(spark, sf_dir, "ratings"))
    )


def rated_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the items rated by each user that appears in ``user_pairs``."""
    users_df = read_table(spark, sf_dir, "user_pairs").select(
        F.explode(F.array("user_id", "other_id")).alias("user_id")
    )
    return ratings.rated_items(read_table(spark, sf_dir, "ratings"), users_df)


def ratings_with_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each row of the rating log to its item's latest title."""
    ratings_df = read_table(spark, sf_dir, "ratings")
    return with_titles(
        ratings_df, get_latest_titles(read_table(spark, sf_dir, "films"))
    ).select(*ratings_df.columns, "title")


def exclude_rated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the complete scoring requests whose user has never rated the requested item."""
    requests_df = ratings.deduplicate_requests(
        read_table(spark, sf_dir, "score_requests").dropna(subset=ratings.USER_ITEM_KEY)
    )
    return ratings.exclude_rated(requests_df, read_table(spark, sf_dir, "ratings"))


def top_rated_per_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's ten highest-rated items with their titles."""
    ratings_df = ratings.current_ratings(read_table(spark, sf_dir, "ratings"))
    top_rated_df = first_n(ratings_df, 10, ["user_id"], [F.desc("rating"), "item_id"])
    return add_current_titles(top_rated_df, read_table(spark, sf_dir, "films")).select(
        "user_id", "rnk", "item_id", "rating", "title"
    )


def rating_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current ratings as sparse matrix rows, using item IDs as column indices."""
    return jobs.export_rating_matrix(
        read_table(spark, sf_dir, "ratings"), new_scratch_folder(spark)
    )


def relevant_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return up to five top-rated items per panel user that count as relevant for evaluation."""
    return evaluation.relevant_items(
        materialise(
            ratings.current_preferences(read_table(spark, sf_dir, "preferences"))
        )
    )


def merge_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the new batch and return the current ratings with the merge outcome for each user-item pair."""
    output = new_scratch_folder(spark)
    jobs.upsert_ratings(read_table(spark, sf_dir, "ratings"), output, "history")
    return jobs.merge_ratings(read_table(spark, sf_dir, "new_ratings"), output, "new")
