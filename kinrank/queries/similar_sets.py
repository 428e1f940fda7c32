"""Set similarity queries over rated items: exact Jaccard search, MinHash signatures and the LSH index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinrank.operators import jaccard, lsh, minhash
from kinrank.operators.catalog import get_latest_titles, with_titles
from kinrank.operators.overlap import build_set_table, to_memberships
from kinrank.plans import similar_users as jobs
from kinrank.session import new_scratch_folder
from kinrank.sources.tables import read_table


def jaccard_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact Jaccard index of the rated items for each requested user pair."""
    similarities = jaccard.jaccard_pairs(
        _load_user_item_sets(spark, sf_dir), _load_requested_pairs(spark, sf_dir)
    )
    return similarities.withColumnsRenamed(
        {"id": "user_id", "size": "n_user", "other_size": "n_other"}
    )


def jaccard_similar_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all user pairs whose rated items have a Jaccard index of at least 0.5."""
    return jaccard.similar_pairs(
        _load_user_item_sets(spark, sf_dir), 0.5
    ).withColumnRenamed("id", "user_id")


def jaccard_nearest_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each user's ten nearest neighbours by the exact Jaccard index of their rated items."""
    return jaccard.nearest_sets(
        _load_user_item_sets(spark, sf_dir), 10
    ).withColumnRenamed("id", "user_id")


def jaccard_related_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each item, find the ten items with the most similar set of raters and add their titles."""
    related_items = jaccard.nearest_sets(_load_item_user_sets(spark, sf_dir), 10)
    related_items = related_items.withColumnsRenamed(
        {"id": "item_id", "other_id": "other_item_id"}
    )
    return with_titles(
        related_items,
        get_latest_titles(read_table(spark, sf_dir, "films")),
        "other_item_id",
        "other_title",
    )


def minhash_signatures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a MinHash signature of length 27 for each user's rated items."""
    return jobs.minhash_signatures(
        read_table(spark, sf_dir, "ratings"), new_scratch_folder(spark)
    )


def minhash_item_signatures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each item's raters and compute their MinHash signature of length 27."""
    return minhash.signatures(
        _load_item_user_sets(spark, sf_dir), count_as="n_users"
    ).withColumnRenamed("id", "item_id")


def minhash_pair_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each requested pair's Jaccard index by comparing signatures of length 10 by position and as sets."""
    memberships = to_memberships(read_table(spark, sf_dir, "ratings"))
    return minhash.estimate_jaccard(
        memberships, _load_requested_pairs(spark, sf_dir), 10
    ).withColumnRenamed("id", "user_id")


def minhash_accuracy_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the MinHash estimation error for the requested pairs at four signature lengths."""
    return minhash.accuracy_sweep(
        _load_user_item_sets(spark, sf_dir),
        _load_requested_pairs(spark, sf_dir),
        (10, 27, 50, 100),
    )


def minhash_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the new batch into the stored signatures and return them with the number of changed positions."""
    folder = new_scratch_folder(spark)
    jobs.minhash_signatures(read_table(spark, sf_dir, "ratings"), folder)
    return jobs.minhash_merge(read_table(spark, sf_dir, "new_ratings"), folder, "new")


def lsh_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's nine LSH buckets, with the number of users in each."""
    return lsh.with_bucket_sizes(
        jobs.lsh_index(read_table(spark, sf_dir, "ratings"), new_scratch_folder(spark))
    )


def lsh_query_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the indexed users who share a bucket with each profile in the new batch."""
    return jobs.lsh_query(
        read_table(spark, sf_dir, "new_ratings"), build_lsh_index_folder(spark, sf_dir)
    )


def lsh_lookup_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each user with a score request, look up the other users who share a bucket in the stored index."""
    return jobs.lsh_lookup_users(
        read_table(spark, sf_dir, "score_requests"),
        build_lsh_index_folder(spark, sf_dir),
    )


def lsh_index_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the new batch to the stored index and return the inserted or updated entries."""
    return jobs.lsh_index_update(
        read_table(spark, sf_dir, "new_ratings"),
        build_lsh_index_folder(spark, sf_dir),
        "new",
    )


def lsh_similar_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the user pairs that share a bucket and have an exact Jaccard index of at least 0.5."""
    return lsh.similar_pairs(
        _load_user_item_sets(spark, sf_dir), 0.5
    ).withColumnRenamed("id", "user_id")


def lsh_band_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For band widths 1 to 6, report bucket sizes and how many requested pairs are candidates or similar."""
    return lsh.band_sweep(
        _load_user_item_sets(spark, sf_dir),
        _load_requested_pairs(spark, sf_dir),
        range(1, 7),
    )


def lsh_neighbour_recommend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five items per user from the ten most similar users who share a bucket with them."""
    return jobs.lsh_neighbour_recommend(
        read_table(spark, sf_dir, "ratings"), new_scratch_folder(spark)
    ).drop("n_holders")


def build_lsh_index_folder(spark: SparkSession, sf_dir: str) -> str:
    """Build an LSH index of the users in ``ratings`` and return its folder."""
    folder = new_scratch_folder(spark)
    jobs.lsh_index(read_table(spark, sf_dir, "ratings"), folder)
    return folder


def _load_user_item_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return build_set_table(read_table(spark, sf_dir, "ratings"))


def _load_item_user_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return build_set_table(
        read_table(spark, sf_dir, "ratings"), owner="item_id", element="user_id"
    )


def _load_requested_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "user_pairs").withColumnRenamed("user_id", "id")
