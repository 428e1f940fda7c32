"""Test text statistics against a pure-Python reference, and line-cleaning rules on pages with synthetic junk lines."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from kinrank.llm import queries
from kinrank.llm.line_cleaning import clean_documents, evaluate_documents
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    preserves_conflicting_columns,
    edge_case_documents,
    generate_text,
    read_stored_rows,
    split_words,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
JUNK = {
    "navigation": ["Home | News | Sport | About us", "» Back to top"],
    "boilerplate": [
        "This site uses cookies.",
        "© Nobody. All rights reserved.",
        "So " + "so " * 15 + "good.",
    ],
    "punctuation": [
        "a heading without an end",
        "win!!! a$$$ prize### now***.",
        "READ THIS BEFORE IT IS TOO LATE.",
    ],
}


def expected_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_edge_case_counts_match_reference(spark, as_if_large_corpus):
    ngram = "a b c d e f g h"
    repetitive_texts = [
        f"{ngram} x {ngram}",
        f"{ngram} {ngram.upper()}",
        ngram,
        "a " * 8,
        "a " * 9,
        "<l>\n<l>\n \n \n<l>\r\n",
    ]
    rows = [
        *edge_case_documents(),
        *((900 + i, text, None) for i, text in enumerate(repetitive_texts)),
    ]
    evaluated = evaluate_documents(
        create_documents_df(spark, rows, clashing=True).withColumn(
            "kept", F.lit("theirs")
        )
    ).collect()

    assert sort_rows(
        [row[name] for name in COUNT_COLUMNS] for row in evaluated
    ) == sort_rows(expected_counts(i, t) for i, t, _ in rows)
    assert preserves_conflicting_columns(evaluated) and not any(
        row.kept and row.base_failed for row in evaluated
    )
    assert {
        (row.clean_text, row.lost_share, row.kept) for row in evaluated if not row.text
    } == {("", 0.0, False)}


def test_removes_junk_lines_and_drops_only_documents_above_max_loss(spark):
    junk = "\n".join(line for lines in JUNK.values() for line in lines)
    article = f"{generate_text(1, 90)}\n\n{generate_text(2, 90)}"
    docs = create_documents_df(
        spark,
        [
            (1, f"{junk}\n{article}", "web"),
            (2, f"{junk}\n{generate_text(3, 9)}", "web"),
            (3, article, "web"),
        ],
    )

    removed_counts = evaluate_documents(docs).filter("doc_id = 1").first().removed_lines
    assert removed_counts.asDict() == {rule: len(lines) for rule, lines in JUNK.items()}
    assert sort_rows(clean_documents(docs)) == [
        (1, article, "web"),
        (3, article, "web"),
    ]


def test_evaluates_synthetic_pages_built_from_labelled_lines(spark):
    rng, rows, expected = random.Random(0), [], []
    junk = [(line, rule) for rule, lines in JUNK.items() for line in lines]
    for doc_id in range(300):
        valid_lines = [
            generate_text(rng.randrange(12), 9) for _ in range(rng.randrange(7))
        ] + rng.choices(["", " \t"], k=2)
        lines = [
            *((line, None) for line in valid_lines),
            *rng.choices(junk, k=rng.randrange(14)),
        ]
        rng.shuffle(lines)
        text = "\n".join(line for line, _ in lines)
        clean_text = "\n".join(line for line, rule in lines if not rule)
        removed_counts = tuple(
            sum(violated_rule == rule for _, violated_rule in lines) for rule in JUNK
        )
        loss_fraction = (len(text) - len(clean_text)) / len(text)
        failed = expected_counts(doc_id, text)[-1]
        rows.append((doc_id, text))
        expected.append(
            (
                doc_id,
                clean_text,
                *removed_counts,
                loss_fraction,
                failed,
                not failed and loss_fraction <= 0.5,
            )
        )

    columns = (
        "doc_id",
        "clean_text",
        "removed_lines.*",
        "lost_share",
        "base_failed",
        "kept",
    )
    assert sort_rows(
        evaluate_documents(create_documents_df(spark, rows)).select(*columns)
    ) == sort_rows(expected)
    assert {row[-2:] for row in expected} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_max_loss_is_inclusive_with_custom_rules(spark):
    line = " ".join(f"w{i:02}" for i in range(25))
    docs = create_documents_df(
        spark, [(length, f"{line}\n{'#' * length}") for length in (98, 99)]
    )
    cleaned = clean_documents(
        docs, max_loss=0.5, rules={"comment": lambda line: line.startswith("#")}
    )
    assert sort_rows(cleaned) == [(98, line, None)]


def test_empty_input_returns_no_rows(spark):
    assert clean_documents(create_documents_df(spark, [])).isEmpty()


def test_line_quality_query_matches_sample_labels(spark, sample_folder):
    evaluated = queries.line_quality(spark, sample_folder).collect()
    assert sort_rows(row[:7] for row in evaluated) == sort_rows(
        expected_counts(i, t) for i, t, _ in read_stored_rows(sample_folder)
    )

    quality_labels = dict(
        read_stored_rows(sample_folder, "labels", ("doc_id", "quality"))
    )
    for label, min_agreement in ((1, 0.99), (0, 0.9)):
        matches = [
            row.kept == label
            for row in evaluated
            if quality_labels.get(row.doc_id) == label and not row.base_failed
        ]
        assert sum(matches) >= min_agreement * len(matches) > 0
