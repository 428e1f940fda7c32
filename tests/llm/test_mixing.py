"""Test source targets against iterative redistribution, and samples against targets and inclusion probabilities."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from kinrank.llm import queries
from kinrank.llm.mixing import (
    MixConfig,
    allocate_copies,
    cyclic_source_weights,
    mix_corpus,
)
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    preserves_conflicting_columns,
    edge_case_documents,
    read_stored_rows,
    split_words,
)


def expected_redistributed_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets, budget = {}, sum(sizes.values())
    while capped_sources := [
        s for s in weights if budget * weights[s] / sum(weights.values()) > 3 * sizes[s]
    ]:
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return sizes, targets | {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def assert_meets_targets(allocations, rows):
    sizes, targets = expected_redistributed_targets(rows)
    assert sort_rows((row.doc_id, row.size) for row in allocations) == sort_rows(
        (i, len(split_words(t))) for i, t, _ in rows
    )
    by_source = defaultdict(list)
    for row in allocations:
        by_source[row.source].append(row)
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
    for source, source_rows in by_source.items():
        copies = [row.copies for row in source_rows]
        assert max(copies) <= min(3, min(copies) + 1)
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )


def test_edge_case_documents_meet_capped_targets_regardless_of_partitioning(
    spark, as_if_large_corpus
):
    rows = [*edge_case_documents(), (900, "", "wordless")]
    docs = create_documents_df(spark, rows, clashing=True).withColumn(
        "size", F.lit("theirs")
    )
    weights = cyclic_source_weights(docs, (5, 2, 1))
    allocations = allocate_copies(docs, weights).collect()
    assert_meets_targets(allocations, rows)

    mixed = mix_corpus(docs.repartition(7), weights).collect()
    assert sort_rows(row[:3] for row in mixed) == sort_rows(
        row[:3] for row in allocations for _ in range(row.copies)
    )
    assert preserves_conflicting_columns(allocations + mixed) and {
        row.size for row in mixed
    } == {"theirs"}


def test_sampling_rates_match_inclusion_probabilities(spark):
    rows = [
        (doc_id, "two words", "web" if doc_id < 6000 else "unweighted")
        for doc_id in range(6100)
    ]
    priority = F.lit([1, 3, 100])[(F.col("doc_id") % 3).cast("int")]
    config = MixConfig(share=3600 / 6100, priority=lambda size: priority)
    weights = spark.createDataFrame(
        [("web", 1.0), ("absent", 9.0)], "source string, weight double"
    )
    allocations = allocate_copies(
        create_documents_df(spark, rows), weights, config
    ).collect()

    assert sum(row.copies for row in allocations) == 3600 and not any(
        row.copies for row in allocations if row.doc_id >= 6000
    )
    for remainder, probability in enumerate((0.2, 0.6, 1.0)):
        group_rows = [
            row
            for row in allocations
            if row.doc_id % 3 == remainder and row.source == "web"
        ]
        assert [row.inclusion for row in group_rows] == pytest.approx(
            [probability] * 2000
        )
        assert sum(row.copies for row in group_rows) / 2000 == pytest.approx(
            probability, abs=0.03
        )


def test_allocations_match_reference_pareto_sampling(spark):
    rows = [
        (doc_id, "word " * (1 + doc_id * doc_id % 90), "web") for doc_id in range(400)
    ]
    docs = create_documents_df(spark, rows).withColumn(
        "hash", F.xxhash64(F.lit(0), "doc_id", "text")
    )
    allocations = allocate_copies(
        docs, cyclic_source_weights(docs, (1,)), MixConfig(share=1.6)
    ).collect()

    budget = 0.6 * sum(row.size for row in allocations)
    scale = budget / sum(math.log1p(row.size) * row.size for row in allocations)

    def pareto_rank(row):
        uniform = row.hash % 2**64 / 2**64
        inclusion = scale * math.log1p(row.size)
        return uniform / (1 - uniform) / (inclusion / (1 - inclusion))

    for row in sorted(allocations, key=pareto_rank):
        assert row.copies == 1 + (row.size / 2 < budget)
        budget -= row.size


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    assert mix_corpus(docs, cyclic_source_weights(docs, (1,))).isEmpty()


def test_source_mix_query_on_sample_data(spark, sample_folder):
    allocations = queries.source_mix(spark, sample_folder).collect()
    assert_meets_targets(allocations, read_stored_rows(sample_folder))
    assert all(row.taken == row.copies * row.size for row in allocations)
