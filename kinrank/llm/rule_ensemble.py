"""An interpretable quality classifier made of a short list of weighted rules (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees are trained on the statistics of labelled texts. Every path from a root is a candidate rule, and
a lasso logistic regression selects a sparse subset. The model compiles to one column expression, so scoring a corpus
takes a single scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrank.llm.learners import (
    Condition,
    TrainingSample,
    fit_boosted_trees,
    fit_lasso_logistic,
)
from kinrank.llm.statistics import text_statistics
from kinrank.llm.text import limit_arrow_batch_size, flatten_row_struct, text_or_empty
from kinrank.session import materialise

# Each feature is a (numerator, denominator) pair of text statistics. A denominator of None gives the raw count.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "words_per_sentence": ("n_words", "n_sentence_marks"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


@dataclass(frozen=True)
class Rule:
    """A rule that adds ``weight`` to the log-odds of a text that meets all its ``conditions``."""

    conditions: tuple[Condition, ...]
    weight: float

    def sql(self) -> str:
        """Return the rule's contribution as a SQL expression over the ``FEATURES`` columns."""
        return f"if({' and '.join(condition.sql() for condition in self.conditions)}, {self.weight!r}D, 0D)"


@dataclass(frozen=True)
class RuleEnsemble:
    """A classifier fitted on ``n_examples`` rows. Scores depend only on the untruncated text; null counts as empty."""

    intercept: float
    rules: tuple[Rule, ...]
    n_examples: int

    def probability(self) -> Column:
        """Return the probability of label 1 as an expression over the ``FEATURES`` columns."""
        margin = " + ".join(
            [f"{self.intercept!r}D", *(rule.sql() for rule in self.rules)]
        )
        return 1 / (1 + F.exp(-F.expr(margin)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 to every row, including duplicates, replacing any existing column of that name.

        Empty input produces empty output.
        """
        return flatten_row_struct(_with_features(docs), {"score": self.probability()})

    def accept(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least ``threshold``, with their columns unchanged."""
        return (
            _with_features(docs).filter(self.probability() >= threshold).select("row.*")
        )


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    n_trees: int = 40,
    depth: int = 3,
    penalty: float = 1e-3,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a classifier that predicts the 0/1 ``label`` in ``labels`` from the text with the same ``doc_id``.

    Training uses a seeded sample of at most ``max_rows`` labelled documents, whose features are collected to the
    driver. A higher ``penalty`` selects fewer rules, and ``depth`` is the maximum number of conditions per rule.

    Null ids, null labels and labels without a document are ignored. Duplicate ids count once, with their lowest label.
    With fewer than two classes, the model has no rules and predicts the smoothed base rate of label 1 for every text.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = materialise(
        matched_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(
            max_rows
        )
    )
    features = _with_features(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    )
    examples = (
        features.groupBy("row.doc_id")
        .agg(F.min(F.array("row.label", *FEATURES)).alias("values"))
        .collect()
    )

    matrix = np.array([row["values"] for row in sorted(examples)], float).reshape(
        -1, 1 + len(FEATURES)
    )
    return _learn_rules(
        TrainingSample(tuple(FEATURES), matrix[:, 1:], matrix[:, 0]),
        n_trees,
        depth,
        penalty,
        seed,
    )


def _learn_rules(
    sample: TrainingSample, n_trees: int, depth: int, penalty: float, seed: int
) -> RuleEnsemble:
    # Subsample rows and features to diversify the trees, which gives the lasso more candidate rules.
    n_rows = len(sample.labels)
    rows_per_tree = math.ceil(min(0.75 * n_rows, 100 + 12 * math.sqrt(n_rows)))
    trees = fit_boosted_trees(
        sample, n_trees, depth, 0.1, rows_per_tree, 2 * len(FEATURES) // 3, seed
    )

    # Deduplicate paths that select the same rows or their exact complement, keeping the shortest.
    candidates = {}
    for path in sorted((path for tree in trees for path in tree.paths()), key=len):
        mask = np.all([sample.holds(condition) for condition in path], axis=0)
        candidates.setdefault(np.packbits(mask ^ mask[0]).tobytes(), (path, mask))

    design_matrix = (
        np.array([mask for _, mask in candidates.values()])
        .reshape(len(candidates), n_rows)
        .T
    )
    intercept, weights = fit_lasso_logistic(design_matrix, sample.labels, penalty)
    rules = (
        Rule(path, float(weight))
        for (path, _), weight in zip(candidates.values(), weights)
        if weight
    )
    return RuleEnsemble(
        intercept, tuple(sorted(rules, key=lambda rule: -abs(rule.weight))), n_rows
    )


def _with_features(docs: DataFrame) -> DataFrame:
    def build_feature(numerator: str, denominator: str | None) -> Column:
        return F.col("counts")[numerator] / (
            F.greatest(F.col("counts")[denominator], F.lit(1)) if denominator else 1
        )

    limit_arrow_batch_size(docs.sparkSession)
    with_counts = docs.select(
        F.struct("*").alias("row"), text_statistics(text_or_empty()).alias("counts")
    )
    return with_counts.select(
        "row",
        *(build_feature(*fields).alias(name) for name, fields in FEATURES.items()),
    )
