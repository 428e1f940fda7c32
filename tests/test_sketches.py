"""Tests for hashing, Bloom filters, MinHash, LSH banding and exact set similarity search."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinrank.functions.hashing import seeded_hashes
from kinrank.operators import bloom, jaccard, lsh, minhash
from kinrank.queries.bloom import bloom_screen_rated
from kinrank.session import materialise
from tests.compare import assert_rows
from tests.data import EDGE_CASE_TITLES, create_df, odd_tables

SETS_SCHEMA = "id bigint, element bigint"


def test_murmur3_matches_spark_bundled_guava(spark):
    texts = [title for title in EDGE_CASE_TITLES if title is not None] + [
        "1",
        "12",
        "405",
        "a\U0001f600",
        "\0",
    ]
    hashed_df = create_df(spark, list(zip(texts * 2)), "text string").select(
        "text", seeded_hashes(F.col("text"), 3)
    )
    guava = spark._jvm.com.google.common.hash.Hashing
    for text, hashes in hashed_df.collect():
        assert hashes == [
            guava.murmur3_32_fixed(seed).hashUnencodedChars(text).asInt()
            for seed in range(3)
        ]


def test_eight_bit_filter_has_false_positive(spark):
    shape = bloom.BloomShape(m=8, n_hashes=5)
    filter_df = bloom.build(
        create_df(spark, [("Indiana Jones",), (None,)], "element string"), shape
    )
    assert_rows(filter_df, [(0, 0b10001011)])
    expected = [
        ("Indiana Jones", True),
        ("The Fugitive", False),
        ("Bogus (1996)", True),
        (None, None),
    ]
    assert_rows(
        bloom.contains(filter_df, shape, create_df(spark, expected, "element string")),
        expected,
    )


def test_small_filter_lookup_avoids_shuffle_and_matches_large_filter_path(
    spark, request
):
    elements_df = spark.range(3000).selectExpr("id", "nullif(id, 2999) AS element")
    shape = bloom.BloomShape(4001)
    filter_df = materialise(bloom.build(elements_df.filter("id < 1000"), shape))
    map_side_df = bloom.contains(filter_df, shape, elements_df)
    plan = map_side_df._jdf.queryExecution().sparkPlan()
    while plan.nodeName() in ("Project", "ArrowEvalPython"):
        plan = plan.child()
    assert plan.nodeName() == "Range"

    map_side_rows = map_side_df.collect()
    assert {row.maybe for row in map_side_rows if row.id >= 1000} == {True, False, None}
    request.getfixturevalue("as_if_large")
    assert_rows(bloom.contains(filter_df, shape, elements_df), map_side_rows)


def test_filter_exceeding_hash_range_warns_and_sets_bits_modulo_size(spark):
    with pytest.warns(UserWarning, match="xxhash64"):
        shape = bloom.BloomShape(m=2**33)
    title_df = create_df(spark, [("A title",)], "element string")
    hashes = title_df.select(seeded_hashes(F.col("element"), 5)).first()[0]
    filter_df = bloom.build(title_df, shape)
    set_bits = {
        64 * index + bit
        for index, bits in filter_df.collect()
        for bit in range(64)
        if bits >> bit & 1
    }
    assert set_bits == {value % 2**33 for value in hashes} and max(set_bits) > 2**32
    assert_rows(bloom.contains(filter_df, shape, title_df), [("A title", True)])


def test_filter_exceeding_32_bit_range_works_with_xxhash64(spark):
    shape = bloom.BloomShape(2**40, hash_family="xxhash64")
    elements_df = spark.range(200).toDF("element")
    result_df = bloom.contains(
        bloom.build(elements_df.filter("element < 100"), shape), shape, elements_df
    )
    assert_rows(result_df, [(element, element < 100) for element in range(200)])


def test_false_positive_rate_matches_theory(spark):
    elements_df = spark.range(30_000).toDF("element")
    members_df = elements_df.filter("element < 10000")
    shape = bloom.compute_shape(members_df, bits_per_element=8, hash_family="xxhash64")
    positives_df = bloom.contains(
        bloom.build(members_df, shape), shape, elements_df
    ).filter("maybe")
    counts = dict(positives_df.groupBy(F.col("element") < 10_000).count().collect())
    assert counts[True] == 10_000
    assert counts[False] / 20_000 == pytest.approx((1 - np.exp(-5 / 8)) ** 5, abs=0.005)


def test_screening_flags_all_rated_requests_with_few_false_positives(spark, odd_folder):
    rated_pairs = {row[:2] for row in odd_tables()["ratings"]}
    requests = {row[:3] for row in odd_tables()["score_requests"] if None not in row}
    results = bloom_screen_rated(spark, odd_folder).collect()
    assert sorted(row[:3] for row in results) == sorted(requests)
    assert all(row.maybe_rated for row in results if row[1:3] in rated_pairs)
    assert (
        np.mean([row.maybe_rated for row in results if row[1:3] not in rated_pairs])
        < 0.1
    )


def test_signature_contains_signed_minimum_per_seed(spark):
    signatures_df = minhash.signatures(
        create_df(spark, [(7, 1), (7, 12), (7, 405), (7, 12)], SETS_SCHEMA), 2
    )
    assert_rows(signatures_df, [(7, [-1080463394, -1678170837])])


def test_bands_match_by_position_including_partial_last_band(spark):
    signatures = [(1, [1, 2, 3, 4, 5]), (2, [9, 9, 8, 8, 5]), (3, [3, 4, 1, 2, 7])]
    index_df = lsh.BandingConfig(5, 2).index(
        create_df(spark, signatures, "id bigint, signature array<int>")
    )
    assert_rows(
        lsh.candidates(index_df, index_df.filter("id = 1")), [(1, 1, 3), (1, 2, 1)]
    )


@pytest.mark.parametrize("threshold", [0.2, 2 / 3, 0.7, 1.0])
def test_similar_pairs_match_brute_force(spark, threshold):
    rng = np.random.default_rng(2)
    sets = {
        set_id: {0, *rng.integers(14, size=rng.integers(14)).tolist()}
        for set_id in range(70)
    }
    df = create_df(
        spark,
        [
            (set_id, element)
            for set_id, elements in sets.items()
            for element in elements
        ],
        SETS_SCHEMA,
    )
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]
    expected = [
        (a, b, overlap, overlap / union)
        for a, b, overlap, union in overlaps
        if overlap / union >= threshold
    ]
    assert_rows(jaccard.similar_pairs(df, threshold), expected)
