"""Jobs that maintain MinHash signatures and a banded LSH index over each user's rated items."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrank.operators import lsh, minhash, user_cf
from kinrank.operators.changes import with_change_column
from kinrank.operators.lsh import BUCKET_KEY, BandingConfig
from kinrank.operators.overlap import to_memberships
from kinrank.operators.ratings import to_implicit_feedback
from kinrank.plans import ingest
from kinrank.plans.publish import publish
from kinrank.session import materialise
from kinrank.sources.store import KeyedTable, AppendOnlyTable, save

USER_KEY = ["user_id"]


def minhash_signatures(
    ratings: DataFrame, output: str, n_hashes: int = 27, hash_family: str = "murmur3"
) -> DataFrame:
    """Compute the MinHash signature of each user's set of rated items.

    Writes ``signatures``.
    """
    signatures_df = minhash.signatures(to_memberships(ratings), n_hashes, hash_family)
    return _signature_table(
        ratings.sparkSession, output, n_hashes, hash_family
    ).replace(_rename_id_to_user_id(signatures_df))


def minhash_merge(
    new_ratings: DataFrame,
    output: str,
    batch: str,
    n_hashes: int = 27,
    hash_family: str = "murmur3",
) -> DataFrame:
    """Incrementally update the stored signatures and return all of them with their number of changed positions.

    Updates ``signatures`` without reading earlier ratings.
    """
    table = upsert_signatures(new_ratings, output, batch, n_hashes, hash_family)
    n_changed = n_hashes - F.nvl(
        minhash.count_matching_positions(F.col("signature"), F.col("old_signature")),
        F.lit(0),
    )
    return with_change_column(
        table.read(),
        table.changes(batch).withColumn("n_changed", n_changed),
        USER_KEY,
        "n_changed",
        0,
    )


def lsh_index(
    ratings: DataFrame, output: str, banding: BandingConfig = BandingConfig()
) -> DataFrame:
    """Build an LSH index that assigns each user to one bucket per band.

    Writes ``signatures``, and ``index`` with its hash count and band width.
    """
    signatures_df = minhash_signatures(
        ratings, output, banding.n_hashes, banding.hash_family
    )
    return _index_table(ratings.sparkSession, output, banding).replace(
        banding.index(signatures_df)
    )


def lsh_index_update(new_ratings: DataFrame, output: str, batch: str) -> DataFrame:
    """Add new users to a stored LSH index, update existing users' buckets and return the changed entries.

    Updates ``signatures`` and ``index``.
    """
    spark = new_ratings.sparkSession
    banding = read_banding_config(spark, output)
    index_table = _index_table(spark, output, banding)
    changed_signatures_df = refresh_signatures(new_ratings, output, batch, banding)
    old_bucket = F.slice(
        "old_signature", F.col("band") * banding.band_width + 1, banding.band_width
    )
    entries_df = (
        banding.index(changed_signatures_df)
        .withColumn("old_bucket", old_bucket)
        .drop("old_signature")
    )
    upserts_df = entries_df.filter(~F.col("bucket").eqNullSafe(F.col("old_bucket")))
    stale_df = upserts_df.withColumn("bucket", F.col("old_bucket")).filter(
        F.isnotnull("bucket")
    )
    index_table.upsert(upserts_df, batch, clear=stale_df, notes=["old_bucket"])
    return index_table.changes(batch).select(
        "user_id", "band", "old_bucket", F.col("bucket").alias("new_bucket")
    )


def lsh_query(new_ratings: DataFrame, model: str) -> DataFrame:
    """Query a stored LSH index with incoming user profiles and return their candidate neighbours."""
    banding = read_banding_config(new_ratings.sparkSession, model)
    return lookup_candidates(
        materialise(_rename_id_to_user_id(banding.sign(to_memberships(new_ratings)))),
        model,
    )


def lsh_lookup_users(users: DataFrame, model: str) -> DataFrame:
    """Return candidate neighbours for the given users from a stored LSH index, without reading any ratings.

    Only the partitions containing these users' signatures and buckets are read. Null and unknown user IDs produce
    no rows, duplicate IDs are ignored and self-matches are excluded.
    """
    spark = users.sparkSession
    user_ids_df = materialise(users.select(*USER_KEY).dropna().distinct())
    banding = read_banding_config(spark, model)
    stored_df = _signature_table(
        spark, model, banding.n_hashes, banding.hash_family
    ).read(like=user_ids_df)
    signatures_df = materialise(stored_df.join(user_ids_df, USER_KEY, "left_semi"))
    return lookup_candidates(signatures_df, model).filter(
        F.col("query_id") != F.col("user_id")
    )


def lsh_candidates_from_files(
    rating_lines: DataFrame, output: str, banding: BandingConfig = BandingConfig()
) -> DataFrame:
    """Build an LSH index from raw rating files and return all pairs of users that share a bucket.

    Writes the loaded ratings, the quarantined lines, ``signatures``, ``index`` and ``candidate_pairs``.
    """
    index_df = lsh_index(
        ingest.load_rating_files(rating_lines, output), output, banding
    )
    return save(
        _rename_id_to_user_id(lsh.candidate_pairs(_rename_user_id_to_id(index_df))),
        f"{output}/candidate_pairs",
    )


def lsh_neighbour_recommend(
    ratings: DataFrame,
    output: str,
    films: DataFrame | None = None,
    banding: BandingConfig = BandingConfig(),
    n_neighbours: int = 10,
    n: int = 5,
) -> DataFrame:
    """Recommend items to every user in a rating log using approximate nearest neighbours found with LSH.

    Writes ``recommendations``.
    """
    model = user_cf.fit_lsh(
        materialise(to_implicit_feedback(ratings)), banding, n_neighbours
    )
    return publish(model.recommend_boolean(n), output, films)


def upsert_signatures(
    ratings: DataFrame, output: str, batch: str, n_hashes: int, hash_family: str
) -> KeyedTable:
    """Upsert a batch as in ``minhash_merge`` and return the table. The batch's change log records ``old_signature``."""
    table = _signature_table(
        ratings.sparkSession, output, n_hashes, hash_family
    ).resumed()
    memberships_df = to_memberships(ratings)
    batch_signatures_df = minhash.signatures(memberships_df, n_hashes, hash_family)
    stored_df = (
        _rename_user_id_to_id(table.read(like=_rename_id_to_user_id(memberships_df)))
        if table.exists()
        else batch_signatures_df.limit(0)
    )
    table.upsert(
        _rename_id_to_user_id(
            minhash.changed_signatures(stored_df, batch_signatures_df)
        ),
        batch,
        notes=["old_signature"],
    )
    return table


def refresh_signatures(
    ratings: DataFrame, output: str, batch: str, banding: BandingConfig
) -> DataFrame:
    """Merge a batch into the stored signatures and return the users whose signature changed.

    Each row has the ``old_signature`` from before the batch and the current signature. If the batch is being
    replayed, a later batch may already have lowered the current signature's hash values.
    """
    hash_settings = banding.n_hashes, banding.hash_family
    is_replay = _signature_table(
        ratings.sparkSession, output, *hash_settings
    ).has_applied(batch)
    table = upsert_signatures(ratings, output, batch, *hash_settings)
    changes_df = table.changes(batch)
    return (
        table.read(like=changes_df).join(changes_df.drop("signature"), USER_KEY)
        if is_replay
        else changes_df
    )


def lookup_candidates(signatures_df: DataFrame, folder: str) -> DataFrame:
    """Return ``(query_id, user_id, n_bands)`` candidates for ``(user_id, signature)`` rows.

    Only the matching partitions of the stored index are read.
    """
    banding = read_banding_config(signatures_df.sparkSession, folder)
    query_buckets_df = banding.index(
        _rename_user_id_to_id(signatures_df.select("user_id", "signature"))
    )
    index_df = _index_table(signatures_df.sparkSession, folder, banding).read(
        like=query_buckets_df
    )
    return _rename_id_to_user_id(
        lsh.candidates(_rename_user_id_to_id(index_df), query_buckets_df)
    )


def read_banding_config(spark: SparkSession, folder: str) -> BandingConfig:
    """Read the banding configuration of a stored LSH index."""
    return BandingConfig(**AppendOnlyTable(spark, f"{folder}/index").settings())


def _signature_table(
    spark: SparkSession, folder: str, n_hashes: int, hash_family: str
) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{folder}/signatures",
        USER_KEY,
        settings={"n_hashes": n_hashes, "hash_family": hash_family},
    )


def _index_table(
    spark: SparkSession, folder: str, banding: BandingConfig
) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{folder}/index",
        USER_KEY + BUCKET_KEY,
        settings=asdict(banding),
        looked_up_by=BUCKET_KEY,
    )


def _rename_id_to_user_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", "user_id")


def _rename_user_id_to_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("user_id", "id")
