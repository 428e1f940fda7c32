"""Incremental table updates match a full rebuild, even when interrupted at any write and retried."""

from __future__ import annotations

import pytest

from kinrank.operators import bloom
from kinrank.plans import membership, similar_users
from kinrank.plans.ratings import merge_ratings, split_by_fold
from kinrank.sources.store import PARTITIONS_SETTING, load
from tests.compare import assert_rows
from tests.data import TINY_PROFILES, create_df, odd_tables
from tests.partitions import only_partitions_of

HISTORY = [
    (user, item, rating, 100)
    for user, profile in TINY_PROFILES.items()
    for item, rating in profile.items()
]
CHANGED = [(1, 1, 1, 200)]
ADDED = [(1, 4, 2, 200), (1, 5, 3, 200)]
LATE = [(2, 1, 5, 50)]
NEWCOMER = [(9, 2, 4, 200)]
INCOMPLETE = [(3, 1, None, 200)]
BATCH = CHANGED + ADDED + LATE + NEWCOMER + INCOMPLETE


@pytest.fixture
def log(spark):
    return lambda rows: create_df(spark, rows, "ratings")


@pytest.fixture
def n_partitions(spark, request):
    original_value = spark.conf.get(PARTITIONS_SETTING)
    spark.conf.set(PARTITIONS_SETTING, request.param)
    yield
    spark.conf.set(PARTITIONS_SETTING, original_value)


def test_split_quarantines_incomplete_rows(spark, log, output):
    split_by_fold(log([(1, 1, 1, 7), (1, 1, 1, -1), *INCOMPLETE]), output)
    assert_rows(load(spark, f"{output}/train"), [(1, 1, 1, 7, 7, "train")])
    assert_rows(load(spark, f"{output}/test"), [(1, 1, 1, -1, 9, "test")])
    assert_rows(load(spark, f"{output}/set_aside"), INCOMPLETE)


def test_merge_ratings_is_idempotent(spark, log, output, stop_before_writing):
    merge_ratings(log(HISTORY), output, "history")
    with stop_before_writing("ratings"):
        merge_ratings(log(BATCH), output, "batch")
    expected = [(*row, "updated") for row in CHANGED] + [
        (*row, "inserted") for row in ADDED + NEWCOMER
    ]
    for _ in range(2):
        assert_rows(
            merge_ratings(log(BATCH), output, "batch").filter("outcome <> 'unchanged'"),
            expected,
        )
    assert_rows(load(spark, f"{output}/set_aside"), INCOMPLETE)
    assert (
        merge_ratings(log(BATCH), output, "renamed")
        .filter("outcome <> 'unchanged'")
        .isEmpty()
    )


@pytest.mark.parametrize("n_partitions", [24], indirect=True)
def test_profile_query_prunes_index_partitions(spark, log, output, n_partitions):
    ratings_df = log(odd_tables()["ratings"])
    similar_users.lsh_index(ratings_df, output)
    expected = (
        similar_users.lsh_query(ratings_df, output).filter("query_id = 5").collect()
    )
    assert len(expected) > 1
    with only_partitions_of(spark, f"{output}/index", "user_id = 5"):
        assert_rows(
            similar_users.lsh_query(ratings_df.filter("user_id = 5"), output), expected
        )


@pytest.mark.parametrize("n_partitions", [24], indirect=True)
def test_user_lookup_prunes_signature_and_index_partitions(
    spark, log, output, n_partitions
):
    ratings_df = log(odd_tables()["ratings"])
    similar_users.lsh_index(ratings_df, output)
    expected = (
        similar_users.lsh_query(ratings_df, output)
        .filter("query_id = 5 and user_id != 5")
        .collect()
    )
    assert expected
    user_ids_df = create_df(spark, [(5,), (5,), (None,)], "user_id bigint")
    assert similar_users.lsh_lookup_users(
        create_df(spark, [(987654321,)], "user_id bigint"), output
    ).isEmpty()
    with only_partitions_of(spark, f"{output}/index", "user_id = 5"):
        with only_partitions_of(spark, f"{output}/signatures", "user_id = 5"):
            assert_rows(similar_users.lsh_lookup_users(user_ids_df, output), expected)


@pytest.mark.parametrize(
    "build, add, tables",
    [
        (similar_users.minhash_signatures, similar_users.minhash_merge, ["signatures"]),
        (
            similar_users.lsh_index,
            similar_users.lsh_index_update,
            ["signatures", "index"],
        ),
    ],
)
def test_batch_name_can_be_reused_after_rebuild(
    spark, log, tmp_path, output, build, add, tables
):
    build(log(HISTORY), output)
    add(log(ADDED), output, "batch")
    build(log(HISTORY), output)
    report_df = add(log(BATCH), output, "batch")

    build(log(HISTORY), f"{tmp_path}/fresh")
    assert_rows(report_df, add(log(BATCH), f"{tmp_path}/fresh", "batch").collect())
    build(log(HISTORY + BATCH), f"{tmp_path}/whole")
    for table in tables:
        assert_rows(
            load(spark, f"{output}/{table}"),
            load(spark, f"{tmp_path}/whole/{table}").collect(),
        )


def test_batch_can_be_reapplied_after_bloom_filter_rebuild(spark, output):
    initial_df = create_df(spark, [("One",)], "title string")
    added_df = create_df(spark, [(1, "Two")], "title_probes")
    for bits_per_title in (256, 1024):
        membership.bloom_build(initial_df, output, bits_per_title)
        assert_rows(membership.bloom_contains(added_df, output), [(1, False)])
        membership.bloom_add(added_df, output, "batch")
        assert_rows(membership.bloom_contains(added_df, output), [(1, True)])


def test_index_update_leaves_no_stale_buckets(
    spark, log, tmp_path, output, stop_before_writing
):
    similar_users.lsh_index(log(HISTORY), output)
    for table in ("signatures", "index"):
        with stop_before_writing(table):
            similar_users.lsh_index_update(log(BATCH), output, "batch")
    later_batch = [(1, item, 3, 300) for item in range(10, 20)]
    similar_users.lsh_index_update(log(later_batch), output, "later")
    for _ in range(2):
        similar_users.lsh_index_update(log(BATCH), output, "batch")
    rebuilt_df = similar_users.lsh_index(
        log(HISTORY + BATCH + later_batch), f"{tmp_path}/rebuilt"
    )
    assert_rows(load(spark, f"{output}/index"), rebuilt_df.collect())
    with pytest.raises(ValueError, match="was written with"):
        similar_users.minhash_merge(log(BATCH), output, "shorter", n_hashes=10)


def test_bloom_filter_update_is_idempotent_and_rejects_shape_mismatch(spark, output):
    initial_df, added_df = (
        create_df(spark, [(title,)], "title string") for title in ("One", "Two")
    )
    membership.bloom_build(initial_df, output, bits_per_title=256)
    shape = membership.read_filter_shape(spark, output)
    expected_df = bloom.build(
        membership.titles_to_elements(initial_df.union(added_df)), shape
    )
    for _ in range(2):
        updated_df = membership.bloom_add(added_df, output, "batch")
        assert_rows(updated_df.select("word_idx", "bits"), expected_df.collect())
        assert not updated_df.filter("changed").isEmpty()
    for mismatched_shape in (bloom.BloomShape(128), bloom.BloomShape(256, n_hashes=3)):
        with pytest.raises(ValueError, match="was written with"):
            membership.merge_filter(expected_df, mismatched_shape, output, "other")
