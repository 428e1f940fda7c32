"""Streaming queries. Each runs a job until all files of its input table are processed and returns the stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrank.operators import bloom
from kinrank.plans import factors, membership
from kinrank.queries.bloom import OVERSIZED_BITS_PER_TITLE
from kinrank.queries.similar_sets import build_lsh_index_folder
from kinrank.queries.slope_one import fitted_folder
from kinrank.session import new_scratch_folder
from kinrank.sources.store import load
from kinrank.sources.tables import read_table, stream_table, table_path
from kinrank.sources.text import stream_lines
from kinrank.streaming import maintain, scoring


def stream_load_rating_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the rating lines and return the valid records, labelled with their train or test split."""
    output_dir = new_scratch_folder(spark)
    maintain.stream_load_rating_files(
        stream_lines(spark, table_path(sf_dir, "rating_lines")), output_dir
    )
    train, test = (
        load(spark, f"{output_dir}/{split}").withColumn("split", F.lit(split))
        for split in ("train", "test")
    )
    return train.union(test).drop("fold")


def stream_current_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest rating for each user and item in the rating stream."""
    output_dir = new_scratch_folder(spark)
    maintain.stream_current_ratings(stream_table(spark, sf_dir, "ratings"), output_dir)
    return load(spark, f"{output_dir}/ratings")


def stream_slope_one_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a Slope One model from the preference stream."""
    output_dir = new_scratch_folder(spark)
    maintain.stream_slope_one_model(
        stream_table(spark, sf_dir, "preferences"), output_dir
    )
    return load(spark, f"{output_dir}/model")


def stream_slope_one_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each streamed request with a stored Slope One model fitted on the rating log."""
    model_dir = fitted_folder(spark, sf_dir)
    output_dir = new_scratch_folder(spark)
    scoring.stream_slope_one_scoring(
        stream_table(spark, sf_dir, "score_requests"), model_dir, output_dir
    )
    return load(spark, f"{output_dir}/answers")


def stream_als_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each streamed request with a stored ALS model fitted on all ratings."""
    model_dir = new_scratch_folder(spark)
    output_dir = new_scratch_folder(spark)
    factors.als_fit(read_table(spark, sf_dir, "ratings"), model_dir, all_folds=True)
    scoring.stream_als_scoring(
        stream_table(spark, sf_dir, "score_requests"), model_dir, output_dir
    )
    return load(spark, f"{output_dir}/answers")


def stream_bloom_add(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the streamed titles to a Bloom filter pre-sized from the catalogue and return its bit array words."""
    output_dir = new_scratch_folder(spark)
    shape = bloom.compute_shape(
        membership.titles_to_elements(read_table(spark, sf_dir, "films")),
        OVERSIZED_BITS_PER_TITLE,
    )
    maintain.stream_bloom_add(
        stream_table(spark, sf_dir, "title_probes"), output_dir, shape
    )
    return membership.read_filter_words(spark, output_dir)


def stream_minhash_signatures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the MinHash signature of each user in the rating stream."""
    output_dir = new_scratch_folder(spark)
    maintain.stream_minhash_signatures(
        stream_table(spark, sf_dir, "ratings"), output_dir
    )
    return load(spark, f"{output_dir}/signatures")


def stream_lsh_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the indexed users who share a bucket with each streamed profile after all its ratings have arrived."""
    output_dir = new_scratch_folder(spark)
    maintain.stream_lsh_candidates(
        stream_table(spark, sf_dir, "new_ratings"),
        build_lsh_index_folder(spark, sf_dir),
        output_dir,
    )
    return load(spark, f"{output_dir}/candidates")
