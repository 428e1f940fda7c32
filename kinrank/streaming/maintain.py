"""Streaming jobs that incrementally update stored tables.

State is kept in the tables themselves and there is no watermark, so late data is never dropped. Each job applies the
same update as its batch counterpart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kinrank.operators import bloom
from kinrank.operators.bloom import BloomShape
from kinrank.operators.ranking import get_latest_records
from kinrank.operators.ratings import LINE_ORDER, USER_ITEM_KEY, get_valid_preferences
from kinrank.plans import ingest, membership, similar_users, slope_one
from kinrank.plans.ratings import upsert_ratings
from kinrank.session import materialise
from kinrank.sources.formats import parse_ratings
from kinrank.sources.store import KeyedTable, AppendOnlyTable
from kinrank.sources.text import number_lines
from kinrank.streaming.runner import MicroBatch, run_stream

# Size of the line number range reserved for each micro-batch of text files.
LINES_PER_BATCH = 10**12


def stream_load_rating_files(
    rating_lines: DataFrame, output: str, every: str | None = None
) -> None:
    """Ingest a stream of rating lines with exactly-once semantics.

    Appends to ``train``, ``test`` and ``quarantine``.
    """

    def ingest_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if "line_no" not in batch_df.columns:
            batch_df = number_lines(batch_df, first=batch.number * LINES_PER_BATCH + 1)
        for table_name, df in ingest.route_lines(
            materialise(parse_ratings(batch_df, need_time=True))
        ).items():
            AppendOnlyTable(batch_df.sparkSession, f"{output}/{table_name}").append(
                df, batch.name
            )

    run_stream(rating_lines, output, ingest_batch, every)


def stream_current_ratings(
    ratings: DataFrame, output: str, every: str | None = None
) -> None:
    """Upsert the latest rating for each user and item.

    Updates ``ratings`` and ``set_aside``.
    """
    run_stream(
        ratings,
        output,
        lambda batch_df, batch: upsert_ratings(batch_df, output, batch.name),
        every,
    )


def stream_slope_one_model(
    preferences: DataFrame, output: str, every: str | None = None
) -> None:
    """Incrementally update a Slope One model from new and revised preferences.

    Updates ``model`` and ``ratings``.
    """

    def update_model(batch_df: DataFrame, batch: MicroBatch) -> None:
        latest_df = get_latest_records(
            get_valid_preferences(batch_df).select(
                *USER_ITEM_KEY, "rating", *LINE_ORDER
            ),
            USER_ITEM_KEY,
            LINE_ORDER,
        )
        slope_one.apply_votes(latest_df, output, batch.name, LINE_ORDER)

    run_stream(preferences, output, update_model, every)


def stream_bloom_add(
    title_probes: DataFrame, output: str, shape: BloomShape, every: str | None = None
) -> None:
    """Maintain a Bloom filter of the titles seen so far.

    Updates ``filter``.
    """

    def update_filter(batch_df: DataFrame, batch: MicroBatch) -> None:
        membership.merge_filter(
            bloom.build(membership.titles_to_elements(batch_df), shape),
            shape,
            output,
            batch.name,
        )

    run_stream(title_probes, output, update_filter, every)


def stream_minhash_signatures(
    ratings: DataFrame,
    output: str,
    n_hashes: int = 27,
    hash_family: str = "murmur3",
    every: str | None = None,
) -> None:
    """Incrementally update each user's MinHash signature.

    Updates ``signatures``.
    """

    def update_signatures(batch_df: DataFrame, batch: MicroBatch) -> None:
        similar_users.upsert_signatures(
            batch_df, output, batch.name, n_hashes, hash_family
        )

    run_stream(ratings, output, update_signatures, every)


def stream_lsh_candidates(
    new_ratings: DataFrame, model: str, output: str, every: str | None = None
) -> None:
    """Refresh similar-user candidates from a stored LSH index as new ratings arrive.

    Updates ``signatures`` and ``candidates``. Candidates that no longer match a user's updated profile are deleted.
    """
    banding = similar_users.read_banding_config(new_ratings.sparkSession, model)

    def update_candidates(batch_df: DataFrame, batch: MicroBatch) -> None:
        changed_df = similar_users.refresh_signatures(
            batch_df, output, batch.name, banding
        )
        table = KeyedTable(batch_df.sparkSession, f"{output}/candidates", ["query_id"])
        query_users_df = changed_df.withColumnRenamed("user_id", "query_id")
        table.upsert(
            similar_users.lookup_candidates(changed_df, model),
            batch.name,
            clear=query_users_df,
        )

    run_stream(new_ratings, output, update_candidates, every)
