"""Tests for phrase mining against brute-force n-gram counts."""

from __future__ import annotations

import re
from collections import Counter
from itertools import groupby

import pytest

from kinrank.llm import phrases, queries
from kinrank.llm.phrases import (
    PhraseMiningConfig,
    rank_collocations,
    mine_frequent_phrases,
)
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_documents,
    generate_text,
    read_stored_rows,
)


def create_multilingual_df(spark, rows, clashing=False):
    return create_documents_df(spark, rows, clashing).withColumnRenamed(
        "source", "lang"
    )


def count_ngrams(rows, max_words=3) -> Counter:
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return counts


def expected_frequent(rows, config):
    counts = count_ngrams(rows, config.max_words).items()
    return sort_rows(
        (lang, " ".join(words), freq, len(words))
        for (lang, words), freq in counts
        if freq >= config.min_count
    )


def expected_collocations(rows, config=PhraseMiningConfig(), n=2000):
    counts = count_ngrams(rows, config.max_words)
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= config.min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), freq in candidates.items()
        for start in range(len(words))
        for end in range(start, len(words) + 1)
        if end - start < len(words)
        and 100 * freq >= 50 * counts[lang, words[start:end]]
    }
    scored = []
    for (lang, words), freq in candidates.items():
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, left, right = min(
            (10**6 * freq * freq // (x * y), k, x, y)
            for k, (x, y) in enumerate(split_counts)
        )
        if (lang, words) not in subsumed:
            scored.append(
                (lang, " ".join(words), freq, left, right, counts[lang, ()], score)
            )
    scored.sort(key=lambda row: (row[0], -row[6], -row[2], row[1].encode()))
    by_language = (
        list(group)[:n] for _, group in groupby(scored, key=lambda row: row[0])
    )
    return sort_rows(
        (row[0], rank, *row[1:])
        for group in by_language
        for rank, row in enumerate(group, 1)
    )


@pytest.mark.parametrize("sample_rate, n_passes", [(0.0, 3), (0.3, 3), (1.0, 1)])
def test_sample_rate_affects_pass_count_but_not_result(spark, sample_rate, n_passes):
    rows = [(seed, generate_text(seed, 300), "ab"[seed % 2]) for seed in range(40)]
    rows += [
        (100 + seed, f"Rare{seed} and{seed} bound{seed}. " * 3, "a")
        for seed in range(12)
    ]
    config = PhraseMiningConfig(min_count=3, sample_rate=sample_rate)
    actual = mine_frequent_phrases(
        create_multilingual_df(spark, rows), config
    ).collect()
    assert sort_rows(row[:4] for row in actual) == expected_frequent(rows, config)
    assert max(row.found_in_pass for row in actual) == n_passes


def test_edge_case_documents_with_large_table_plans(
    spark, as_if_large_corpus, monkeypatch
):
    limits = {
        "RANGE_BYTES": 100_000,
        "PENDING_COUNTS": 50,
        "MAX_FILTER_WORDS": 40,
        "PILES_PER_MERGE": 4,
    }
    for name, value in limits.items():
        monkeypatch.setattr(phrases, name, value)
    rows = [
        *edge_case_documents(),
        (1, "la la la la la\tLA  la,la la!Été\x0bÉté été x " * 3, "und"),
    ]
    config = PhraseMiningConfig(min_count=2, max_words=4)
    frequent = mine_frequent_phrases(
        create_multilingual_df(spark, rows, clashing=True).repartition(3), config
    )
    assert sort_rows(frequent.drop("found_in_pass")) == expected_frequent(rows, config)
    assert sort_rows(rank_collocations(frequent, n=25)) == expected_collocations(
        rows, config, n=25
    )


def test_collocations_match_worked_example(spark):
    rows = [
        (
            1,
            "New York City. " * 10 + "new york! " * 11 + "Old york, old town; city",
            None,
        )
    ]
    actual = rank_collocations(
        mine_frequent_phrases(create_multilingual_df(spark, rows))
    )
    # "new york city" subsumes "york city" but not "new york", as it covers only 10 of the latter's 21 occurrences.
    assert sort_rows(actual) == [
        ("und", 1, "new york", 21, 21, 22, 57, 954545),
        ("und", 2, "new york city", 10, 21, 11, 57, 432900),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 3 * 10**14 + 7
    left = 9 * 10**14 + 1
    right = 4 * 10**14 + 3
    counts = [
        ("en", "", 10**16, 0),
        ("en", "x", left, 1),
        ("en", "y", right, 1),
        ("en", "x y", freq, 2),
    ]
    frequent = spark.createDataFrame(
        counts, "lang string, phrase string, count long, n_words int"
    )
    assert rank_collocations(frequent).first().score == 10**6 * freq * freq // (
        left * right
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " .", "en"), (3, "one", "de")]]
)
def test_empty_or_single_word_input_returns_no_collocations(spark, rows):
    assert rank_collocations(
        mine_frequent_phrases(create_multilingual_df(spark, rows))
    ).isEmpty()


def test_top_collocations_on_sample_data(spark, sample_folder):
    expected = expected_collocations(
        read_stored_rows(sample_folder, columns=("doc_id", "text", "lang"))
    )
    assert (
        expected
        and sort_rows(queries.top_collocations(spark, sample_folder)) == expected
    )
