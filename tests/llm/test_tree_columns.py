"""Tests that the PII detector evaluates its trees without generating SQL strings."""

from __future__ import annotations

import numpy as np
import pytest

from kinrank.llm.learners import Condition, Tree, sigmoid
from kinrank.llm.pii.candidates import PII_KINDS
from kinrank.llm.pii.detector import PiiDetector


def test_evaluates_trees_without_parsing_sql(spark, monkeypatch):
    monkeypatch.delattr(Tree, "sql")
    trees = [
        Tree(0.0, Condition("n_digits", 8.5, above), Tree(2.0), Tree(-0.5))
        for above in (True, False)
    ]
    detector = PiiDetector(tuple(trees), 0.25, 2.0, dict.fromkeys(PII_KINDS, 0.5))
    # The SSN is synthetic.
    spans = (
        detector.find(spark.createDataFrame([("ssn 123-45-6789",)], "text string"))
        .first()
        .spans
    )
    assert [span.probability for span in spans] == pytest.approx(
        sigmoid(np.array([3.25]))
    )
