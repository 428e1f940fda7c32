"""Queries that ingest raw rating and catalogue files, including end-to-end recommendation pipelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinrank.plans import factors, ingest, neighbours, similar_users, slope_one
from kinrank.session import new_scratch_folder
from kinrank.sources.formats import DOUBLE_COLON
from kinrank.sources.tables import table_path
from kinrank.sources.text import read_lines


def load_rating_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the valid rating lines into typed rows with their folds, without deduplicating."""
    return ingest.load_rating_files(
        _read_raw_lines(spark, sf_dir, "rating_lines"), new_scratch_folder(spark)
    )


def validate_rating_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each invalid rating line with its rejection reason and the field that failed validation."""
    return ingest.validate_rating_files(
        _read_raw_lines(spark, sf_dir, "rating_lines"), new_scratch_folder(spark)
    )


def split_rating_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the train, test and quarantined lines in each file."""
    return ingest.split_rating_files(
        _read_raw_lines(spark, sf_dir, "rating_lines"), new_scratch_folder(spark)
    )


def load_preference_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the rating lines leniently as preferences, keeping the last line for each user-item pair."""
    return ingest.load_preference_files(
        _read_raw_lines(spark, sf_dir, "rating_lines"), new_scratch_folder(spark)
    )


def load_item_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load one title per item from the pipe-delimited catalogue."""
    return ingest.load_catalog(
        _read_raw_lines(spark, sf_dir, "catalog_lines"), new_scratch_folder(spark)
    )


def load_movie_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load one title per item from the double-colon-delimited catalogue."""
    return ingest.load_catalog(
        _read_raw_lines(spark, sf_dir, "movie_lines"),
        new_scratch_folder(spark),
        DOUBLE_COLON,
    )


def merge_catalogs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the movie catalogue into the item catalogue and return each title with its merge outcome."""
    output = new_scratch_folder(spark)
    ingest.merge_catalog(
        _read_raw_lines(spark, sf_dir, "catalog_lines"), output, "items"
    )
    return ingest.merge_catalog(
        _read_raw_lines(spark, sf_dir, "movie_lines"), output, "movies", DOUBLE_COLON
    )


def slope_one_titles_from_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten Slope One recommendations, with titles, for each user in the rating files."""
    return slope_one.slope_one_titles_from_files(
        *_read_rating_and_catalog_lines(spark, sf_dir), new_scratch_folder(spark)
    )


def user_cf_titles_from_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five items, with titles, to each user in the preference files using ten Euclidean neighbours."""
    return neighbours.user_cf_titles_from_files(
        *_read_rating_and_catalog_lines(spark, sf_dir), new_scratch_folder(spark)
    ).drop("n_raters")


def als_titles_from_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit ALS on the rating files and return each training user's top three titles, including already rated items."""
    return factors.als_titles_from_files(
        *_read_rating_and_catalog_lines(spark, sf_dir), new_scratch_folder(spark)
    )


def lsh_candidates_from_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all pairs of users in the rating files that share an LSH bucket."""
    return similar_users.lsh_candidates_from_files(
        _read_raw_lines(spark, sf_dir, "rating_lines"), new_scratch_folder(spark)
    )


def _read_raw_lines(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read raw files stored as a table of numbered lines. ``read_lines`` also accepts a directory of text files."""
    return read_lines(spark, table_path(sf_dir, table_name))


def _read_rating_and_catalog_lines(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_raw_lines(spark, sf_dir, "rating_lines"), _read_raw_lines(
        spark, sf_dir, "catalog_lines"
    )
