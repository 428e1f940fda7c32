"""Test the Bloom filter language model against exact in-memory n-gram counts."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from kinrank.llm import bloom_lm, queries
from kinrank.llm.bloom_lm import build_filter, fit_language_model, probe_filter
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    split_lowercase_words,
    edge_case_documents,
    generate_text,
    read_stored_rows,
)

END_TOKEN = None


def ngrams(text, order):
    """Return the n-grams ending at each token, shortest first."""
    tokens = (END_TOKEN, *split_lowercase_words(text), END_TOKEN)
    return [
        [tokens[end - n : end] for n in range(1, min(order, end) + 1)]
        for end in range(2, len(tokens) + 1)
    ]


def expected_scores(train_rows, rows, order):
    counts = Counter(
        gram
        for _, text, *_ in train_rows
        for grams in ngrams(text, order)
        for gram in grams
    )
    normalizer = sum(count + 1 for gram, count in counts.items() if len(gram) == 1) + 1

    def quantized_count(gram):
        return counts[gram] and 1.5 * 2 ** (counts[gram].bit_length() - 1) - 0.5

    def smoothed_log_prob(grams):
        probability = (quantized_count(grams[0]) + 1) / normalizer
        for gram in grams[1:]:
            prior = bloom_lm.PRIOR_COUNT + bloom_lm.PRIOR_SHARE * quantized_count(
                gram[:-1]
            )
            probability = (quantized_count(gram) + prior * probability) / (
                quantized_count(gram[:-1]) + prior
            )
        return math.log10(probability)

    for doc_id, text, *_ in rows:
        unigram_counts = [counts[grams[0]] for grams in ngrams(text, order)]
        base_score = sum(
            math.log10((count + 1) / normalizer) for count in unigram_counts
        )
        yield doc_id, len(unigram_counts), sum(
            map(bool, unigram_counts)
        ), base_score, sum(map(smoothed_log_prob, ngrams(text, order)))


def assert_scores(actual, expected, tolerance):
    for row, expected_row in zip(sort_rows(actual), sort_rows(expected), strict=True):
        assert row[:4] == (*expected_row[:3], pytest.approx(expected_row[3], rel=1e-12))
        assert row[4] == pytest.approx(expected_row[4], **tolerance)


def test_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    counts = np.append(rng.zipf(1.7, 20_000), [0] * 20_000)
    filter_words = build_filter(keys[:20_000], counts[:20_000], bits_per_entry=12)
    levels = probe_filter(
        filter_words, keys, np.zeros(40_000, int), np.full(40_000, len(filter_words))
    )
    excess = levels - np.array([int(count).bit_length() for count in counts])
    assert excess.min() == 0 and np.mean(excess > 0) < 0.02


@pytest.mark.parametrize("order", [1, 3])
def test_broadcast_and_range_partitioned_scores_match_on_edge_cases(
    spark, as_if_large_corpus, monkeypatch, order
):
    monkeypatch.setattr(bloom_lm, "MIN_RANGES", 3)
    monkeypatch.setattr(bloom_lm, "RANGE_BYTES", 20_000)
    rows = edge_case_documents()
    docs = create_documents_df(spark, rows, clashing=True)
    train_rows = rows[1::2]
    model = fit_language_model(
        create_documents_df(spark, train_rows, clashing=True),
        order,
        bits_per_entry=2000,
    )

    scored = sort_rows(model.score(docs))
    assert_scores(scored, expected_scores(train_rows, rows, order), {"rel": 1e-5})
    assert sort_rows(model.score(docs, max_broadcast_bytes=0)) == scored


def test_range_partitioned_scoring_shuffles_texts_once(spark):
    docs = create_documents_df(
        spark, [(doc_id, generate_text(doc_id, 50)) for doc_id in range(20)]
    )
    scored = fit_language_model(docs).score(docs, max_broadcast_bytes=0)
    assert len(scored.collect()) == 20
    plan = (
        scored._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert "ReusedExchange" in plan and plan.count("_zipped_blocks") == 1


def test_word_order_affects_score_but_not_base_score(spark):
    text = generate_text(1, 200)
    model = fit_language_model(
        create_documents_df(
            spark, [(doc_id, generate_text(doc_id % 10, 200)) for doc_id in range(100)]
        )
    )
    original, reordered = sort_rows(
        model.score(
            create_documents_df(spark, [(1, text), (2, " ".join(sorted(text.split())))])
        )
    )
    assert (
        original[3] == pytest.approx(reordered[3]) and original[4] > reordered[4] + 100
    )


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    model = fit_language_model(create_documents_df(spark, []))
    for broadcast_limit in (-1, 1000):
        assert sort_rows(
            model.score(create_documents_df(spark, [(1, "two words")]), broadcast_limit)
        ) == [(1, 3, 0, 0.0, 0.0)]
        assert model.score(create_documents_df(spark, []), broadcast_limit).isEmpty()


def test_language_model_scores_query_on_sample_data(spark, sample_folder):
    rows = read_stored_rows(sample_folder)
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scored = queries.language_model_scores(spark, sample_folder).collect()

    assert {row.doc_id for row in scored if not row.held_out} == {
        row[0] for row in train_rows
    }
    assert {row.train_tokens for row in scored} == {
        sum(row.n_tokens for row in scored if not row.held_out)
    }
    actual = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score, row.score)
        for row in scored
    ]
    assert_scores(
        actual, expected_scores(train_rows, rows, 2), {"rel": 0.04, "abs": 10}
    )
