"""Tests for learner optimality conditions and classifier accuracy on held-out texts with synthetic corruption."""

from __future__ import annotations

import math
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinrank.llm import queries
from kinrank.llm.learners import (
    Condition,
    TrainingSample,
    fit_boosted_trees,
    fit_lasso_logistic,
    sigmoid,
)
from kinrank.llm.rule_ensemble import Rule, RuleEnsemble, fit_rule_ensemble
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    preserves_conflicting_columns,
    edge_case_documents,
    generate_text,
    read_stored_rows,
    split_words,
)

CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: (text[:60] + " ") * 9,
)


def generate_labelled_rows(doc_ids):
    """Return ``(doc_id, text, label)`` rows, a quarter of them corrupted and labelled 0."""
    texts = {doc_id: generate_text(doc_id, 30 + doc_id % 200) for doc_id in doc_ids}
    return [
        (n, text, 1) if n % 4 else (n, CORRUPTIONS[n % 3](text), 0)
        for n, text in texts.items()
    ]


def create_labels_df(spark, rows):
    return spark.createDataFrame(
        [(row[0], row[-1]) for row in rows], "doc_id bigint, label int"
    )


def test_lasso_converges_and_drops_irrelevant_features():
    rng = np.random.default_rng(0)
    features = (rng.random((3000, 12)) < 0.4).astype(float)
    labels = (
        rng.random(3000) < sigmoid(3 * features[:, 0] - 2 * features[:, 1])
    ).astype(float)
    intercept, weights = fit_lasso_logistic(features, labels, penalty=0.02)

    gradient = (sigmoid(intercept + features @ weights) - labels) @ features / 3000
    assert np.flatnonzero(weights).tolist() == [0, 1] and np.all(
        np.abs(gradient[2:]) <= 0.02
    )
    assert gradient[:2] == pytest.approx([-0.02, 0.02], abs=1e-4)


def test_boosted_trees_learn_interaction_and_match_sql_predictions(spark):
    features = np.random.default_rng(1).random((400, 2))
    sample = TrainingSample(
        ("x", "y"),
        features,
        ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(float),
    )
    trees = fit_boosted_trees(
        sample, n_trees=20, depth=3, rate=0.5, rows_per_tree=300, features_per_tree=2
    )
    margins = sum(tree.predict(sample) for tree in trees)
    assert np.mean((margins > 0) == sample.labels) > 0.98

    sql_margins = spark.createDataFrame(features, ["x", "y"]).selectExpr(
        " + ".join(tree.sql() for tree in trees)
    )
    assert [row[0] for row in sql_margins.collect()] == pytest.approx(margins)


def test_ensemble_fit_on_bounded_sample_is_sparse_and_generalises(spark):
    training = generate_labelled_rows(range(600))
    held_out = generate_labelled_rows(range(600, 900))
    docs = create_documents_df(spark, [row[:2] for row in training])
    model = fit_rule_ensemble(docs, create_labels_df(spark, training), max_rows=400)
    assert 0 < len(model.rules) <= 12 and all(
        len(rule.conditions) <= 3 for rule in model.rules
    )
    assert model == fit_rule_ensemble(
        docs.repartition(5), create_labels_df(spark, training[::-1]), max_rows=400
    )

    accepted = {
        row.doc_id
        for row in model.accept(
            create_documents_df(spark, [row[:2] for row in held_out]), 0.7
        ).collect()
    }
    assert (
        np.mean([(doc_id in accepted) == label for doc_id, _, label in held_out]) > 0.98
    )


def reference_features(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_words = len(words)
    n_chars = sum(map(len, words))

    def count_chars(characters):
        return sum(map(text.count, characters))

    return {
        "words": n_words,
        "word_length": n_chars / max(n_words, 1),
        "words_per_line": n_words / max(len(lines), 1),
        "words_per_sentence": n_words / max(count_chars(".!?"), 1),
        "distinct_word_share": len(set(words)) / max(n_words, 1),
        "repeated_word_share": len(repeated) / max(n_words, 1),
        "repeated_line_share": (len(lines) - len(set(lines))) / max(len(lines), 1),
        "symbol_share": count_chars("#*$%&|<>") / max(n_chars, 1),
        "mark_share": count_chars(string.punctuation) / max(n_chars, 1),
        "capital_share": count_chars(string.ascii_uppercase) / max(n_chars, 1),
        "digit_share": count_chars(string.digits) / max(n_chars, 1),
    }


def test_scores_match_reference_implementation(spark):
    rows = [
        *edge_case_documents(),
        *(row[:2] for row in generate_labelled_rows(range(40))),
        (99, "Same line\nSame line\nanother"),
    ]
    features = [reference_features(row[1] or "") for row in rows]
    conditions = [
        Condition(name, float(np.mean([values[name] for values in features])), True)
        for name in features[0]
    ]
    rules = [
        Rule((condition,), (-1.3) ** -index)
        for index, condition in enumerate(conditions)
    ]
    rules.append(Rule((conditions[2], conditions[4]._replace(above=False)), 0.4))

    def reference_score(values):
        matched = (
            rule
            for rule in rules
            if all(
                (values[name] > threshold) == above
                for name, threshold, above in rule.conditions
            )
        )
        return 1 / (1 + math.exp(0.5 - sum(rule.weight for rule in matched)))

    scored = (
        RuleEnsemble(-0.5, tuple(rules), 1)
        .score(create_documents_df(spark, rows))
        .collect()
    )
    assert [row.score for row in scored] == pytest.approx(
        list(map(reference_score, features))
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    rows = generate_labelled_rows(range(200))
    results = []
    is_held_out = [zlib.crc32(str(row[0]).encode()) % 4 == 2 for row in rows]
    for flipped in (False, True):
        labels = [
            (row[0], row[2] ^ (flipped and held_out))
            for row, held_out in zip(rows, is_held_out)
        ]
        create_documents_df(spark, [row[:2] for row in rows]).write.parquet(
            f"{tmp_path}/{flipped}/documents.parquet"
        )
        create_labels_df(spark, labels).toDF("doc_id", "quality").write.parquet(
            f"{tmp_path}/{flipped}/labels.parquet"
        )
        results.append(
            sorted(queries.quality_scores(spark, f"{tmp_path}/{flipped}").collect())
        )
    assert (
        results[0] == results[1] and [row.held_out for row in results[0]] == is_held_out
    )


def test_scoring_handles_edge_case_documents_and_labels(spark, as_if_large_corpus):
    rows = edge_case_documents()
    docs = create_documents_df(spark, rows, clashing=True).withColumn(
        "score", F.lit("theirs")
    )
    labels = [(doc_id, int(len(text or "") > 200)) for doc_id, text, _ in rows] + [
        (1, None),
        (1, 7),
        (12345, 1),
    ]
    scored = (
        fit_rule_ensemble(docs, create_labels_df(spark, labels)).score(docs).collect()
    )

    assert sort_rows(row[:3] for row in scored) == sort_rows(
        rows
    ) and preserves_conflicting_columns(scored)
    assert all(0 <= row.score <= 1 for row in scored)
    assert len({(row.text or "", row.score) for row in scored}) == len(
        {text or "" for _, text, _ in rows}
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0), (1, 1)], 1 / 3)]
)
def test_falls_back_to_prior_with_fewer_than_two_classes(spark, labels, score):
    docs = create_documents_df(spark, [(1, "Some text."), (2, None)])
    model = fit_rule_ensemble(docs, create_labels_df(spark, labels))
    assert [row.score for row in model.score(docs).collect()] == pytest.approx(
        [score, score]
    )
    assert model.score(create_documents_df(spark, [])).isEmpty()


def test_quality_scores_predict_held_out_labels_on_sample_data(spark, sample_folder):
    scored = queries.quality_scores(spark, sample_folder).collect()
    labels = dict(read_stored_rows(sample_folder, "labels", ("doc_id", "quality")))
    assert len(scored) == len(read_stored_rows(sample_folder)) and all(
        row.predicted == (row.score >= 0.7) for row in scored
    )
    held_out = [
        row for row in scored if row.held_out and labels.get(row.doc_id) is not None
    ]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) >= 0.9
