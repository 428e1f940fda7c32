"""Experiment comparisons retain each variant's result and clean up its intermediate files."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

from kinrank.plans import experiments
from kinrank.session import materialise
from tests.compare import assert_rows


def test_run_variants_keeps_results_and_deletes_intermediate_files(spark):
    intermediate_files = []

    def run_variant():
        model = materialise(spark.range(1))
        intermediate_files.extend(model.inputFiles())
        return model

    results_df = experiments._run_variants(
        spark.range(1), "name", dict.fromkeys("abc", run_variant)
    )
    assert intermediate_files and not any(
        Path(urlparse(file).path).exists() for file in intermediate_files
    )
    assert_rows(results_df, [(name, 0) for name in "abc"])
