"""Test profiles, comparisons and parameter sweeps against hand-computed values, or plain Python for larger cases."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from functools import cache, partial
from statistics import fmean, stdev

import pytest

from kinrank.queries import bloom, neighbours, ratings, similar_sets
from tests import brute_force, data
from tests.compare import assert_rows

# User 1 updates a rating, user 2 has a timestamp tie and a duplicate row, and user 3 has a null rating.
RATING_LOG = [
    *[(1, 10, 1, 3), (1, 10, 5, 18), (1, 20, 3, 1), (1, 30, 4, 2)],
    *[
        (2, 10, 2, 5),
        (2, 10, 4, 5),
        (2, 20, 2, 9),
        (2, 30, 0, 4),
        (2, 40, 5, -1),
        (2, 40, 5, -1),
    ],
    *[(3, 40, 2, 7), (3, 50, None, 7), (None, 60, 3, 7), (4, None, 3, 7)],
]
ITEM_SETS_BY_USER = {1: {10, 20, 30}, 2: {10, 20, 30, 40}, 3: {40, 50}}
KNOWN_PAIRS = [(1, 2), (2, 1), (2, 3), (1, 3), (3, 3)]
TITLES = ["Alpha", "alpha", "", "Été"]
PROBES = [f"Film {number}" for number in range(40)]
SIZES = range(1, 10)

euclidean = partial(brute_force.similarity, measure="euclidean")
tanimoto = partial(brute_force.similarity, measure="tanimoto")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    requests = [
        (1, 1, 10, 0),
        (2, 1, 40, 0),
        (2, 1, 40, 0),
        (3, 1, 40, None),
        (4, 3, 50, 0),
        (5, 9, 60, 0),
    ]
    tables = {
        "ratings": RATING_LOG,
        "user_pairs": [*KNOWN_PAIRS, (1, 2), (1, 9), (None, 4)],
        "score_requests": [*requests, (6, None, 60, 0)],
        "films": [
            (line, 1, title) for line, title in enumerate([*TITLES, "Alpha", None])
        ],
        "title_probes": list(enumerate([*PROBES, *PROBES, "Alpha", None])),
    }
    return data.write_data_folder(tmp_path_factory.mktemp("worked"), tables)


@pytest.fixture(scope="module")
def murmur(spark):
    """Return a function that computes MurmurHash3 of a value's string form, using Spark's bundled Guava."""
    guava = spark._jvm.com.google.common.hash.Hashing
    return cache(
        lambda seed, value: guava.murmur3_32_fixed(seed)
        .hashUnencodedChars(str(value))
        .asInt()
    )


@pytest.fixture(scope="module")
def signatures(murmur):
    return {
        user: [min(murmur(seed, item) for item in items) for seed in range(100)]
        for user, items in ITEM_SETS_BY_USER.items()
    }


def test_count_ratings_counts_rows_per_split(spark, folder):
    assert_rows(ratings.count_ratings(spark, folder), [(14, 7, 4, 3)])


def test_profiles_and_matrix_rows_contain_latest_valid_ratings(spark, folder):
    expected = {
        1: ([10, 20, 30], [5, 3, 4]),
        2: ([10, 20, 30, 40], [4, 2, 0, 5]),
        3: ([40], [2]),
    }
    profiles = ratings.user_profiles(spark, folder).collect()
    assert sorted(map(tuple, profiles)) == [
        (user, len(profile[0]), *profile) for user, profile in expected.items()
    ]
    matrix = ratings.rating_matrix(spark, folder).collect()
    assert sorted(map(tuple, matrix)) == [
        (user, 41, *profile) for user, profile in expected.items()
    ]


def test_null_rating_still_marks_item_as_rated(spark, folder):
    expected = [
        (1, 4, 3, [10, 20, 30]),
        (2, 6, 4, [10, 20, 30, 40]),
        (3, 2, 2, [40, 50]),
        (4, 0, 0, []),
        (9, 0, 0, []),
    ]
    assert sorted(map(tuple, ratings.rated_items(spark, folder).collect())) == expected
    assert_rows(
        ratings.exclude_rated(spark, folder), [(2, 1, 40), (3, 1, 40), (5, 9, 60)]
    )


def test_pair_similarities_match_hand_computed_values(spark, folder):
    """Users 1 and 2 rated 5, 3, 4 and 4, 2, 0: differences 1, 1, 4, centred 1, -1, 0 and 2, 0, -2, ranks 312 and 321."""
    pair_1_2_metrics = (3, 1 / (1 + math.sqrt(6)), 0.5, 0.5, 0.75)
    no_overlap_metrics = (0, None, None, None, None)
    expected = [
        (1, 2, *pair_1_2_metrics),
        (2, 1, *pair_1_2_metrics),
        (1, 3, *no_overlap_metrics),
        (1, 9, *no_overlap_metrics),
    ]
    expected += [(2, 3, 1, 0.25, None, None, 0.25), (3, 3, 1, 1.0, None, None, 1.0)]
    assert_rows(neighbours.pair_similarities(spark, folder), expected)


def overlap(one, other):
    return len({*one} & {*other}) / len({*one} | {*other})


def agreement(one, other):
    return fmean(left == right for left, right in zip(one, other, strict=True))


def root_mean_square(errors):
    return math.sqrt(fmean(error**2 for error in errors)) if errors else None


def test_minhash_estimates_and_error_metrics(spark, folder, signatures):
    def compute_estimates(measure, n):
        return [
            measure(signatures[user_a][:n], signatures[user_b][:n])
            for user_a, user_b in KNOWN_PAIRS
        ]

    expected = [
        (*pair, *estimates)
        for pair, *estimates in zip(
            KNOWN_PAIRS,
            compute_estimates(agreement, 10),
            compute_estimates(overlap, 10),
        )
    ]
    assert_rows(
        similar_sets.minhash_pair_estimates(spark, folder),
        [*expected, (1, 9, None, None)],
    )

    exact_jaccard = [0.75, 0.75, 0.2, 0.0, 1.0]
    errors_by_length = {
        n: [
            abs(estimate - exact)
            for estimate, exact in zip(compute_estimates(agreement, n), exact_jaccard)
        ]
        for n in (10, 27, 50, 100)
    }
    expected = [
        (n, 5, root_mean_square(errors), max(errors))
        for n, errors in errors_by_length.items()
    ]
    assert_rows(similar_sets.minhash_accuracy_sweep(spark, folder), expected)


def test_lsh_buckets_and_candidates_by_band_width(spark, folder, signatures):
    expected, similar_pairs = [], {(1, 2), (2, 1)}
    for width, n_bands in zip(range(1, 7), (27, 14, 9, 7, 6, 5)):
        starts = range(0, 27, width)
        buckets = {
            user: {(start, *signature[:27][start : start + width]) for start in starts}
            for user, signature in signatures.items()
        }
        sizes = Counter(
            bucket for user_buckets in buckets.values() for bucket in user_buckets
        )
        candidates = {
            (user_a, user_b)
            for user_a, user_b in KNOWN_PAIRS
            if user_a != user_b and buckets[user_a] & buckets[user_b]
        }
        expected.append(
            (
                width,
                n_bands,
                len(sizes),
                max(sizes.values()),
                len(candidates),
                2,
                len(candidates & similar_pairs),
            )
        )
    assert_rows(similar_sets.lsh_band_sweep(spark, folder), expected)


def test_bloom_fill_and_false_positives_by_filter_size(spark, folder, murmur):
    def build_expected_row(bits_per_title, n_hashes):
        n_bits = 4 * bits_per_title
        bits = {
            title: {murmur(seed, title) % n_bits for seed in range(n_hashes)}
            for title in (*TITLES, *PROBES)
        }
        set_bits = set().union(*map(bits.get, TITLES))
        return (
            bits_per_title,
            n_hashes,
            n_bits,
            len(set_bits),
            40,
            sum(bits[title] <= set_bits for title in PROBES),
        )

    expected = [
        build_expected_row(bits_per_title, n_hashes)
        for bits_per_title in (4, 8, 16)
        for n_hashes in (1, 3, 5, 7)
    ]
    assert_rows(bloom.bloom_error_sweep(spark, folder), expected)
    assert expected[0][-1] > 0


@cache
def panel():
    """Build user profiles from the valid rows of the edge-case preferences table."""
    profiles = {}
    for _, user, item, rating in sorted(data.odd_tables()["preferences"]):
        if None not in (user, item, rating) and math.isfinite(rating):
            profiles.setdefault(user, {})[item] = rating
    return profiles


def best(scores, n):
    non_null = {key: score for key, score in scores.items() if score is not None}
    return {
        key: non_null[key]
        for key in sorted(non_null, key=lambda key: (-round(non_null[key], 9), key))[:n]
    }


def find_nearest_neighbours(user, own, profiles, similarity, n):
    return best(
        {
            other: similarity(own, other_profile)
            for other, other_profile in profiles.items()
            if other != user
        },
        n,
    )


def weighted_mean(item, neighbour_sims, profiles):
    weighted_ratings = [
        (profiles[other][item], sim)
        for other, sim in neighbour_sims.items()
        if item in profiles[other]
    ]
    return fmean(*zip(*weighted_ratings)) if len(weighted_ratings) > 1 else None


def summed_similarity(item, neighbour_sims, profiles):
    return sum(sim for other, sim in neighbour_sims.items() if item in profiles[other])


def cosine(own, other):
    dot_product = sum(own[item] * other[item] for item in own.keys() & other.keys())
    return (
        dot_product / math.hypot(*own.values()) / math.hypot(*other.values())
        if dot_product > 0
        else None
    )


def held_out_error(similarity, n=10, leak_test_data=False):
    """Return ``(n_test, n_scored, rmse)`` for the deterministic 70/30 train/test split."""
    train, test_rows = {}, []
    for user, profile in panel().items():
        for item, rating in profile.items():
            if hashlib.md5(f"{user}:{item}".encode()).hexdigest() < "b333":
                train.setdefault(user, {})[item] = rating
            else:
                test_rows.append((user, item, rating))
    profiles = {user: panel()[user] for user in train} if leak_test_data else train
    neighbours_by_user = {
        user: find_nearest_neighbours(user, profile, profiles, similarity, n)
        for user, profile in profiles.items()
    }
    predictions = [
        (weighted_mean(item, neighbours_by_user.get(user, {}), train), rating)
        for user, item, rating in test_rows
    ]
    errors = [score - rating for score, rating in predictions if score is not None]
    return len(test_rows), len(errors), root_mean_square(errors)


def get_relevant_items(own):
    threshold = round(fmean(own.values()) + stdev(own.values()), 9)
    return set(
        best(
            {
                item: rating
                for item, rating in own.items()
                if round(rating, 9) >= threshold
            },
            5,
        )
    )


def evaluate_retrieval(get_relevant, recommend):
    """Yield ``(user_id, n_relevant, n_recommended, n_hits, ndcg)``, holding out one user's relevant items at a time."""
    for user, profile in panel().items():
        if len(profile) >= 10 and (relevant := get_relevant(profile)):
            recommended = recommend(
                user,
                {
                    item: rating
                    for item, rating in profile.items()
                    if item not in relevant
                },
            )
            gains = [
                1 / math.log2(position + 2) for position in range(len(recommended))
            ]
            hit_gains = [
                gain for gain, item in zip(gains, recommended) if item in relevant
            ]
            ndcg = sum(hit_gains) / sum(gains[: len(relevant)]) if recommended else None
            yield user, len(relevant), len(recommended), len(hit_gains), ndcg
