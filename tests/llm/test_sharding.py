"""Tests that sharding balances bytes, tokens and rows, co-locates duplicate texts, and assigns contiguous slots."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinrank.llm import queries, sharding
from kinrank.llm.sharding import (
    assign_shards,
    assign_slots,
    place_by_dot_product,
    write_shards,
)
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    preserves_conflicting_columns,
    edge_case_documents,
    generate_text,
    read_stored_rows,
    split_words,
)


def shard_imbalance(rows, measure, n_shards):
    """Return the difference between the largest and smallest shard loads as a fraction of the mean load."""
    loads = np.bincount(
        [row.shard for row in rows], [measure(row) for row in rows], n_shards
    )
    return np.ptp(loads) / loads.mean()


def has_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    return all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_placement_maximises_dot_product_of_demand_and_remaining_capacity():
    capacities = np.array([[10.0, 1.0], [6.0, 9.0]])
    assert place_by_dot_product(
        np.array([[1.0, 5.0], [5.0, 0.0]]), capacities
    ).tolist() == [1, 0]
    assert place_by_dot_product(np.array([[7.0, 9.0]]), capacities).tolist() == [0]


def test_balances_bytes_tokens_and_rows_across_lanes(spark, monkeypatch):
    monkeypatch.setattr(sharding, "LANE_GROUPS_PER_SHARD", 128)
    rows = [
        (n, f"{n} " + ("w" * (1 + n % 9) + " ") * (1 + n * n % 97)) for n in range(4000)
    ]
    rows += [(5000 + n, generate_text(n % 3, 200)) for n in range(90)]
    assigned = assign_shards(create_documents_df(spark, rows), 4).collect()

    assert shard_imbalance(assigned, lambda row: len(row.text.encode()) + 1, 4) < 0.005
    assert (
        shard_imbalance(assigned, lambda row: len(split_words(row.text)), 4) < 0.03
        and shard_imbalance(assigned, lambda row: 1, 4) < 0.03
    )
    assert len({(row.text, row.shard) for row in assigned}) == len(
        {row.text for row in assigned}
    )
    assert sort_rows(
        assign_shards(create_documents_df(spark, rows).repartition(5), 4)
    ) == sort_rows(assigned)


@pytest.mark.parametrize("n_copies", [60, 70, 700])
def test_duplicates_share_a_shard_regardless_of_count(spark, n_copies):
    rows = [
        (doc_id, f"{max(doc_id, n_copies - 1):04} equally long")
        for doc_id in range(1000)
    ]
    assigned = assign_shards(create_documents_df(spark, rows), 16).collect()
    (hot_shard,) = {row.shard for row in assigned if row.doc_id < n_copies}
    loads = np.bincount([row.shard for row in assigned], minlength=16)
    assert (
        loads[hot_shard] <= max(n_copies, 63)
        and np.ptp(np.delete(loads, hot_shard)) <= 1
    )


def test_single_lane_matches_sequential_bin_packing(spark):
    texts = [generate_text(index % 40, 30 + 7 * (index % 40)) for index in range(55)]
    sizes = {
        text: np.array([len(text.encode()) + 1, len(split_words(text)), 1])
        * texts.count(text)
        for text in texts
    }
    demands = {text: size / sum(sizes.values()) for text, size in sizes.items()}

    capacities = [np.full(3, 1 / 4) for _ in range(4)]
    expected = {}
    for text in sorted(demands, key=lambda text: -demands[text].sum()):
        demand, unassigned = demands[text], sum(
            demands[other] for other in demands.keys() - expected.keys()
        )
        candidates = [
            shard
            for shard in range(4)
            if capacities[shard][0] + sharding.BYTE_TOLERANCE / 4 >= demand[0]
        ]
        least_loaded = max(range(4), key=lambda shard: capacities[shard][0])
        shard = max(
            candidates,
            key=lambda shard: (capacities[shard] / unassigned) @ (demand / unassigned),
            default=least_loaded,
        )
        capacities[shard], expected[text] = capacities[shard] - demand, shard
    assert {
        row.text: row.shard
        for row in assign_shards(
            create_documents_df(spark, list(enumerate(texts))), 4
        ).collect()
    } == expected


def test_assigns_and_writes_all_edge_case_documents(spark, as_if_large_corpus, output):
    rows = edge_case_documents()
    sharded = assign_slots(
        assign_shards(
            create_documents_df(spark, rows, clashing=True).withColumn(
                "shard", F.lit("theirs")
            ),
            3,
        )
    )
    assigned = sharded.collect()
    assert sort_rows(row[:3] for row in assigned) == sort_rows(rows)
    assert (
        {row.shard for row in assigned} == {0, 1, 2}
        and has_contiguous_slots(assigned)
        and preserves_conflicting_columns(assigned)
    )

    write_shards(sharded, output)
    stored = spark.read.parquet(output).select("doc_id", "text", "shard")
    assert sort_rows(stored) == sort_rows(
        (row.doc_id, row.text, row.shard) for row in assigned
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_slots(assign_shards(create_documents_df(spark, []), 4)).isEmpty()


def test_balanced_shards_on_sample_data(spark, sample_folder):
    assigned = queries.balanced_shards(spark, sample_folder).collect()
    encoded = [
        (doc_id, (text or "").encode())
        for doc_id, text, _ in read_stored_rows(sample_folder)
    ]
    assert sort_rows(row[:4] for row in assigned) == sort_rows(
        (i, len(d) + 1, zlib.crc32(d), "bytes") for i, d in encoded
    )
    assert shard_imbalance(
        assigned, lambda row: row.size, 16
    ) < 0.03 and has_contiguous_slots(assigned)
