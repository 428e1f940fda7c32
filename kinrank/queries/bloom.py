"""Bloom filter queries over catalogue titles and rated user-item pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinrank.operators import bloom
from kinrank.plans import membership as jobs
from kinrank.session import new_scratch_folder
from kinrank.sources.tables import read_table

# Allocate four times the default number of bits to leave capacity for later inserts.
OVERSIZED_BITS_PER_TITLE = 32


def bloom_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a Bloom filter of catalogue titles (five hashes, eight bits per title) and return its bitset words."""
    return jobs.bloom_build(
        read_table(spark, sf_dir, "films"), new_scratch_folder(spark)
    )


def bloom_contains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each probe title might be in the stored Bloom filter of catalogue titles."""
    folder = new_scratch_folder(spark)
    jobs.bloom_build(read_table(spark, sf_dir, "films"), folder)
    return jobs.bloom_contains(read_table(spark, sf_dir, "title_probes"), folder)


def bloom_add(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the probe titles to an oversized Bloom filter of catalogue titles and return its bitset words."""
    folder = new_scratch_folder(spark)
    jobs.bloom_build(
        read_table(spark, sf_dir, "films"), folder, OVERSIZED_BITS_PER_TITLE
    )
    return jobs.bloom_add(read_table(spark, sf_dir, "title_probes"), folder, "probes")


def bloom_error_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the title filter's set bits and false positives for three filter sizes and four hash counts."""
    members_df, probes_df = (
        jobs.titles_to_elements(read_table(spark, sf_dir, table_name))
        for table_name in ("films", "title_probes")
    )
    sweep_df = bloom.error_sweep(
        members_df, probes_df, bits_per_element=(4, 8, 16), hash_counts=(1, 3, 5, 7)
    )
    return sweep_df.withColumnRenamed("bits_per_element", "bits_per_title")


def bloom_screen_rated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each complete scoring request against a stored Bloom filter of already rated user-item pairs."""
    folder = new_scratch_folder(spark)
    jobs.bloom_build_rated(read_table(spark, sf_dir, "ratings"), folder)
    return jobs.bloom_screen_rated(read_table(spark, sf_dir, "score_requests"), folder)
