"""Streaming results match a single batch run despite out-of-order rows, micro-batching and interruptions."""

from __future__ import annotations

import random

import pytest

from kinrank.operators import bloom, item_pairs, minhash, ratings
from kinrank.operators.overlap import to_memberships
from kinrank.plans import membership, similar_users
from kinrank.sources.store import load
from kinrank.sources.tables import stream_parquet
from kinrank.sources.text import stream_lines
from kinrank.streaming import maintain
from tests.compare import assert_rows
from tests.data import create_df, odd_tables, write_parquet_file


@pytest.fixture
def table(spark):
    return lambda name: create_df(spark, odd_tables()[name], name)


@pytest.fixture
def feed(spark, tmp_path, stop_before_writing):
    """Stream a table as three files in random row order: a clean run, a failure before the last write, a restart."""

    def run_stream(name, job, last_output_table):
        rows = random.Random(1).sample(odd_tables()[name], len(odd_tables()[name]))
        input_dir = tmp_path / "inbox"

        def write_file_and_run(part):
            write_parquet_file(input_dir / f"{part}.parquet", rows[part::3], name)
            job(stream_parquet(spark, str(input_dir), name, files_per_batch=1))

        write_file_and_run(0)
        with stop_before_writing(last_output_table):
            write_file_and_run(1)
        write_file_and_run(2)

    return run_stream


def test_text_lines_are_loaded_exactly_once(
    spark, tmp_path, output, stop_before_writing
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_file_and_run(user):
        (input_dir / f"{user}.tsv").write_text(
            f"{user}\t1\t5\t10\n{user}\t1\t5\t10\n{user}\t2\t4\t-1\n{user}\t3\t3\n"
        )
        maintain.stream_load_rating_files(stream_lines(spark, str(input_dir)), output)

    write_file_and_run(1)
    with stop_before_writing("quarantine"):
        write_file_and_run(2)
    write_file_and_run(3)
    train_df, test_df, quarantine_df = (
        load(spark, f"{output}/{name}") for name in ("train", "test", "quarantine")
    )
    assert [row.user_id for row in train_df.orderBy("line_no").collect()] == [
        1,
        1,
        2,
        2,
        3,
        3,
    ]
    assert train_df.union(test_df).select("line_no").distinct().count() == 9
    assert_rows(
        quarantine_df.select("file_name", "raw_line"),
        [(f"{user}.tsv", f"{user}\t3\t3") for user in (1, 2, 3)],
    )


def test_current_ratings_match_batch(spark, table, feed, output):
    feed(
        "ratings",
        lambda stream: maintain.stream_current_ratings(stream, output),
        "ratings",
    )
    assert_rows(
        load(spark, f"{output}/ratings"),
        ratings.current_ratings(table("ratings")).collect(),
    )
    assert_rows(
        load(spark, f"{output}/set_aside"),
        ratings.get_incomplete_rows(table("ratings")).collect(),
    )


def test_slope_one_model_matches_batch(spark, table, feed, output):
    feed(
        "preferences",
        lambda stream: maintain.stream_slope_one_model(stream, output),
        "ratings",
    )
    expected_df = item_pairs.count_item_differences(
        ratings.current_preferences(table("preferences"))
    )
    assert_rows(load(spark, f"{output}/model"), expected_df.collect(), tolerance=1e-9)


def test_bloom_filter_matches_batch(spark, table, feed, output):
    shape = bloom.BloomShape(5000)
    feed(
        "title_probes",
        lambda stream: maintain.stream_bloom_add(stream, output, shape),
        "filter",
    )
    expected_df = bloom.build(
        membership.titles_to_elements(table("title_probes")), shape
    )
    assert_rows(load(spark, f"{output}/filter"), expected_df.collect())


def test_minhash_signatures_match_batch(spark, table, feed, output):
    feed(
        "ratings",
        lambda stream: maintain.stream_minhash_signatures(stream, output),
        "signatures",
    )
    assert_rows(
        load(spark, f"{output}/signatures"),
        minhash.signatures(to_memberships(table("ratings"))).collect(),
    )


def test_stale_candidates_from_partial_profiles_are_retracted(
    spark, table, feed, tmp_path, output
):
    index_path = f"{tmp_path}/index"
    similar_users.lsh_index(table("ratings"), index_path)
    feed(
        "new_ratings",
        lambda stream: maintain.stream_lsh_candidates(stream, index_path, output),
        "candidates",
    )
    assert_rows(
        load(spark, f"{output}/candidates"),
        similar_users.lsh_query(table("new_ratings"), index_path).collect(),
    )
