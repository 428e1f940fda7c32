"""Test automaton-based search against brute-force BM25 scoring of every item-document pair."""

from __future__ import annotations

import math
import pickle
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from kinrank.llm import lexical_search, queries
from kinrank.llm.lexical_search import RankingConfig, TermAutomaton, search
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_documents,
    generate_text,
    read_stored_rows,
)


def create_items_df(spark, rows, clashing=False):
    return create_documents_df(spark, rows, clashing).withColumnRenamed(
        "doc_id", "item_id"
    )


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").encode().lower().decode(),
    )


def expected_rankings(docs, items, n=10, k1=8, b=90):
    doc_term_counts = [
        (row[0], Counter(extract_terms(row[1])))
        for row in docs
        if extract_terms(row[1])
    ]
    n_docs = len(doc_term_counts)
    n_terms = sum(tf.total() for _, tf in doc_term_counts)
    doc_freq = Counter(term for _, tf in doc_term_counts for term in tf)
    terms_by_item = defaultdict(set)
    for item_id, text in items:
        terms_by_item[item_id].update(extract_terms(text))

    def score(terms, tf):
        length_norm = 100 - b + b * tf.total() * n_docs // n_terms
        weights = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1))
            )
            for term in terms & set(tf)
        }
        return sum(
            weight * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term, weight in weights.items()
        )

    rows = []
    for item_id, terms in terms_by_item.items():
        ranked = sorted(
            (-score(terms, tf), doc_id is None, doc_id or 0, doc_id)
            for doc_id, tf in doc_term_counts
        )
        rows += [
            (item_id, rank, row[3], -row[0])
            for rank, row in enumerate(ranked[:n], 1)
            if row[0]
        ]
    return sort_rows(rows)


def test_matches_only_whole_terms_including_at_text_boundaries():
    automaton = TermAutomaton.of(pa.array([["he", "she"], ["hers", "he", "é"]]))
    matches, lengths = automaton.scan(
        pa.array(["He he,HE ushers", "h", "e", None, "she_hers É é ée"])
    )
    assert list(zip(*matches)) == [(0, 0, 3), (4, 1, 1), (4, 2, 1), (4, 3, 1)]
    assert lengths.tolist() == [4, 1, 1, 0, 5]


def test_broadcast_automaton_does_not_require_package_on_workers(spark, monkeypatch):
    payloads = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: payloads.append(value) or broadcast(value),
    )
    items = spark.createDataFrame([(1, "word")], "item_id bigint, text string")
    assert (
        lexical_search.search(
            create_documents_df(spark, [(1, "word"), (2, "other")]), items
        ).count()
        == 1
    )
    assert payloads and b"kinrank" not in pickle.dumps(payloads)


def test_score_matches_hand_computed_example(spark):
    docs = create_documents_df(spark, [(1, "red fox red"), (2, "blue"), (3, "")])
    # n_docs = 2, n_terms = 4, IDF weight = floor(1000 ln 2) = 693, and length_norm = 10 + 90 * 3 * 2 // 4 = 145.
    assert sort_rows(search(docs, create_items_df(spark, [(7, "Red, red!")]))) == [
        (7, 1, 1, 693 * (2 * 10**9 // 3160))
    ]


@pytest.mark.parametrize(
    "ranking", [RankingConfig(), RankingConfig(n=2, k1_tenths=12, b_percent=0)], ids=str
)
def test_edge_case_rankings_match_reference_across_blocks_and_slices(
    spark, as_if_large_corpus, monkeypatch, ranking
):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 200)
    monkeypatch.setattr(lexical_search, "SLICE_PAIRS", 100)
    docs = [*edge_case_documents(), *((900 - i, "Tied text", "web") for i in range(30))]
    items = [(seed, generate_text(seed, 12)) for seed in range(2, 8)] + [
        (20, "ONE école"),
        (20, "two"),
        (21, None),
        (22, "?"),
    ]
    items += [
        (None, "tied"),
        (23, "😀😀 漢字、かな。 it's bytes"),
        (24, "unheard"),
        (25, "x" * 20_000),
        (26, generate_text(2, 60)),
    ]
    actual = search(
        create_documents_df(spark, docs, clashing=True).repartition(3),
        create_items_df(spark, items, clashing=True),
        ranking,
    )
    assert sort_rows(actual) == expected_rankings(
        docs, items, ranking.n, ranking.k1_tenths, ranking.b_percent
    )


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_returns_no_matches_when_either_input_has_no_terms(spark, docs, items):
    actual = search(create_documents_df(spark, docs), create_items_df(spark, items))
    assert actual.isEmpty() and actual.columns == ["item_id", "rank", "doc_id", "score"]


def test_benchmark_matches_query_on_sample_data(spark, sample_folder):
    items = read_stored_rows(sample_folder, "benchmark", ("item_id", "text"))
    expected = expected_rankings(read_stored_rows(sample_folder), items)
    assert sort_rows(queries.benchmark_matches(spark, sample_folder)) == expected
