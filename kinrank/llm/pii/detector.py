"""Classification of candidate spans with boosted trees, and redaction of the detected PII.

The trees are fitted once on a bounded sample and compiled to a SQL expression. Detection and redaction are then
row-level operations, so a corpus is scanned once with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrank.llm.learners import (
    TrainingSample,
    Tree,
    fit_boosted_trees,
    fit_lasso_logistic,
    sigmoid,
)
from kinrank.llm.pii.candidates import (
    FEATURES,
    PII_KINDS,
    between,
    featurize_spans,
    split_into_pages,
    propose,
    prefix_scan,
)
from kinrank.llm.text import let, flatten_row_struct, text_or_empty

# One in this many groups of examples is held out from training, to calibrate the scores and tune the thresholds.
CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class PiiDetector:
    """Fitted trees, a linear calibration from their margin to log-odds, and a probability threshold per PII kind."""

    trees: tuple[Tree, ...]
    intercept: float
    slope: float
    thresholds: Mapping[str, float]

    def find(self, docs: DataFrame) -> DataFrame:
        """Add a ``spans`` column: structs of ``kind``, ``start``, ``end``, ``certain`` and ``probability``.

        Spans are sorted by start, then by kind in ``PII_KINDS`` order. ``certain`` marks email addresses, IPv4
        addresses, card numbers and international phone numbers that pass validation; these are always kept, even if
        they overlap. Any other span is kept if the model accepts it and no other accepted span contains it.

        Null or empty text has no spans, and long text is never truncated. Rows are processed independently, regardless
        of IDs or duplicates. An existing ``spans`` column is overwritten, and empty input returns an empty
        DataFrame.
        """
        return flatten_row_struct(self._with_spans(docs), {"spans": F.col("spans")})

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span that ``find`` detects in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping spans are merged and use the first span's placeholder. Everything else, including null text, is
        left unchanged.
        """

        def redact_text(spans: Column) -> Column:
            return F.when(
                F.size(spans) > 0, _replace(F.col("row.text"), spans)
            ).otherwise(F.col("row.text"))

        return flatten_row_struct(
            self._with_spans(docs), {"text": let(F.col("spans"), redact_text)}
        )

    def evaluate(self, examples: DataFrame) -> DataFrame:
        """Compute ``n_true``, ``n_found``, ``precision`` and ``recall`` per ``kind`` against fully labelled ``spans``.

        A prediction is correct if its kind, start and end all match. Metrics with a zero denominator are null.
        """
        normalise_sql = "transform(coalesce({}, array()), span -> struct(span.kind, int(span.start), int(span.end)))"
        paired = self._with_spans(examples).select(
            *map(F.expr, map(normalise_sql.format, ("row.spans", "spans")))
        )
        spans = paired.toDF("truth", "found").withColumn(
            "span", F.explode_outer(F.array_union("truth", "found"))
        )
        is_true, is_found = (
            F.array_contains(column, F.col("span")) for column in ("truth", "found")
        )
        n_true, n_found, n_correct = map(
            F.count_if, (is_true, is_found, is_true & is_found)
        )
        return (
            spans.filter("span is not null")
            .groupBy("span.kind")
            .agg(
                n_true.alias("n_true"),
                n_found.alias("n_found"),
                F.try_divide(n_correct, n_found).alias("precision"),
                F.try_divide(n_correct, n_true).alias("recall"),
            )
        )

    def _with_spans(self, docs: DataFrame) -> DataFrame:
        thresholds = F.create_map(
            *(F.lit(item) for entry in self.thresholds.items() for item in entry)
        )
        accepted = F.filter(
            self._scored, lambda span: span["probability"] >= thresholds[span["kind"]]
        )
        return _with_candidates(docs).withColumn(
            "spans", _drop_contained_spans(accepted)
        )

    @cached_property
    def _scored(self) -> Column:
        """The candidate ``spans`` with probabilities. Parsing the trees as SQL would use too much driver heap."""

        def score_span(span: Column) -> Column:
            margin = _balanced_sum(
                [tree.column(span["features"]) for tree in self.trees]
            )
            calibrated = 1 / (
                1 + F.exp(-(F.lit(self.intercept) + F.lit(self.slope) * margin))
            )
            probability = (
                F.when(span["certain"], 1.0).otherwise(calibrated).alias("probability")
            )
            return F.struct(
                *(
                    span[name].alias(name)
                    for name in ("kind", "start", "end", "certain")
                ),
                probability,
            )

        return F.transform("spans", score_span)


def fit_detector(
    examples: DataFrame,
    max_candidates: int = 20_000,
    n_trees: int = 40,
    depth: int = 5,
    miss_cost: float = 4.0,
    seed: int = 0,
    family: str = "text",
) -> PiiDetector:
    """Fit a detector on ``examples``: ``text`` with all its true ``spans`` (structs of ``kind``, ``start``, ``end``).

    Features for a seeded sample of at most ``max_candidates`` candidates are collected to the driver. A candidate is
    positive if it exactly matches a true span. Scores are calibrated on held-out texts with Platt scaling, and each
    kind gets the threshold with the lowest held-out cost, where one false negative costs ``miss_cost`` false positives.
    With no examples, only ``certain`` spans are detected.

    Examples with the same value in the ``family`` column are held out together. For template-generated examples, pass
    the template column so that the thresholds are tuned on templates not seen in training.
    """

    def matches_candidate(span: Column) -> Column:
        return (
            (span["kind"] == F.col("kind"))
            & (span["start"] == F.col("start"))
            & (span["end"] == F.col("end"))
        )

    spans = (
        _with_candidates(examples)
        .select("row", F.inline_outer("spans"))
        .filter("not certain")
    )
    label = F.coalesce(F.exists("row.spans", matches_candidate), F.lit(False)).alias(
        "label"
    )
    labelled = spans.select(
        F.xxhash64(F.lit(seed), F.col("row")[family]).alias("lot"),
        "kind",
        "features",
        label,
    )
    rows = labelled.orderBy(*labelled.columns).limit(max_candidates).collect()

    features = np.array([tuple(row.features) for row in rows], float).reshape(
        -1, len(FEATURES)
    )
    sample = TrainingSample(
        tuple(FEATURES), features, np.array([row.label for row in rows], float)
    )
    is_held_out = np.array([row.lot % CALIBRATION_FOLDS == 0 for row in rows], bool)
    trees = fit_boosted_trees(
        sample.rows(~is_held_out),
        n_trees,
        depth,
        0.3,
        len(rows) // 2,
        len(FEATURES),
        seed,
    )

    held_out = sample.rows(is_held_out)
    kinds = np.array([row.kind for row in rows], str)[is_held_out]
    margins = sum(tree.predict(held_out) for tree in trees)
    intercept, (slope,) = fit_lasso_logistic(margins, held_out.labels, penalty=1e-3)
    probabilities = sigmoid(intercept + slope * margins)
    thresholds = {
        kind: find_min_cost_threshold(
            probabilities[kinds == kind], held_out.labels[kinds == kind], miss_cost
        )
        for kind in PII_KINDS
    }
    return PiiDetector(tuple(trees), intercept, float(slope), thresholds)


def find_min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the midpoint between adjacent probabilities with the lowest error cost, or 1 if no label is positive."""
    if not labels.any():
        return 1.0
    values, inverse = np.unique(probabilities, return_inverse=True)
    rejection_costs = np.bincount(inverse, np.where(labels == 1, miss_cost, -1.0))
    n_rejected = np.append(0, rejection_costs.cumsum()).argmin()
    return float(np.concatenate([[0], values, [1]])[n_rejected : n_rejected + 2].mean())


def _with_candidates(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct("*").alias("row"), _candidates_expr().alias("spans"))


@cache
def _candidates_expr() -> Column:
    """Build the candidate spans expression. It is cached because it is large and never changes."""
    return featurize_spans(let(text_or_empty(), propose))


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum the terms as a balanced tree, keeping the expression depth logarithmic."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _sort_spans(spans: Column, *keys: str) -> Column:
    def with_sort_keys(span: Column) -> Column:
        sort_exprs = {
            "start": span["start"],
            "kind": F.array_position(F.lit(list(PII_KINDS)), span["kind"]),
            "longest": -span["end"],
            "certain": ~span["certain"],
            "likeliest": -span["probability"],
        }
        return F.struct(
            *(sort_exprs[key].alias(key) for key in keys), span.alias("span")
        )

    return F.sort_array(F.transform(spans, with_sort_keys))["span"]


def _running_max_end(spans: Column) -> Column:
    """For spans sorted by start, return the maximum end offset before each span, followed by the overall maximum."""
    return F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))


def _drop_contained_spans(spans: Column) -> Column:
    def keep_outermost(sorted_spans: Column) -> Column:
        return let(
            _running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, i: span["certain"] | (span["end"] > max_ends[i]),
            ),
        )

    outermost_spans = let(
        _sort_spans(spans, "start", "longest", "certain", "likeliest", "kind"),
        keep_outermost,
    )
    return _sort_spans(outermost_spans, "start", "kind")


def _replace(text: Column, spans: Column) -> Column:
    def rebuild_text(pages: Column, max_ends: Column) -> Column:
        def render_segment(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            gap = between(pages, max_ends[i], span["start"])
            return F.when(span["start"] >= max_ends[i], F.concat(gap, placeholder))

        tail = between(pages, F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), tail)

    return let(
        split_into_pages(text),
        lambda pages: let(
            _running_max_end(spans), lambda max_ends: rebuild_text(pages, max_ends)
        ),
    )
