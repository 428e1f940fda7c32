"""Test NN-descent against a brute-force all-pairs comparison."""

from __future__ import annotations

import logging
import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kinrank.llm import nn_descent, queries
from kinrank.llm.nn_descent import RECALL_COLUMNS, Descent, link_vectors
from tests.llm.corpus import sort_rows, read_stored_rows
from tests.llm.links import components_and_degrees


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")


def generate_clustered_vectors(cluster_sizes, noise, seed=0):
    """Return shuffled ``(vec_id, embedding)`` rows, sampled around one random centre per cluster."""
    rng = np.random.default_rng(seed)
    centres = np.repeat(
        rng.standard_normal((len(cluster_sizes), 32)), cluster_sizes, axis=0
    )
    return list(
        enumerate(
            rng.permutation(
                centres + noise * rng.standard_normal(centres.shape)
            ).tolist()
        )
    )


def expected_links(rows):
    ids = [row[0] for row in rows]
    matrix = np.array([row[1] for row in rows])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    node_stats = components_and_degrees(
        ids, np.argwhere(np.triu(matrix @ matrix.T >= 0.95, 1))
    )
    return sort_rows(
        (vec_id, n_links, root, vec_id == root)
        for vec_id, (root, n_links) in zip(ids, node_stats)
    )


def test_finds_pairs_near_threshold_without_false_positives(spark):
    rows = generate_clustered_vectors([*[1] * 1500, *[2] * 300, 5, 12, 40], noise=0.22)
    actual = sort_rows(link_vectors(create_embeddings_df(spark, rows)))
    expected = expected_links(rows)
    assert all(
        row[1] <= expected_row[1] and row[2] >= expected_row[2]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.99 * sum(row[1] for row in expected) > 400
    assert actual[0][4] >= 0.99


def test_link_counts_are_exact_for_clusters_exceeding_max_neighbours(
    spark, as_if_large_corpus, monkeypatch
):
    monkeypatch.setattr(nn_descent, "PANEL_ROWS", 48)
    monkeypatch.setattr(nn_descent, "SEED_CELL_ROWS", 8)
    rows = generate_clustered_vectors([*[1] * 60, 2, 3, 7, 20, 130], noise=0.1)
    rows += [(1000 + i, vector) for i, (_, vector) in enumerate(rows[:30] * 2)]
    linked = link_vectors(
        create_embeddings_df(spark, rows), Descent(n_neighbours=2, max_neighbours=8)
    )
    assert sort_rows(linked.drop(*RECALL_COLUMNS)) == expected_links(rows)


def test_multi_panel_component_retains_leaf_nodes_and_single_bridge(spark, monkeypatch):
    monkeypatch.setattr(nn_descent, "PANEL_ROWS", 24)
    rng, axes = np.random.default_rng(0), np.eye(32)

    def rotate(degrees, axis):
        return (
            math.cos(math.radians(degrees)) * axes[0]
            + math.sin(math.radians(degrees)) * axes[axis]
        )

    # Links span at most 18 degrees. Both bridge endpoints exceed max_neighbours, and each spoke ends in a leaf node.
    clusters = np.repeat(
        [rotate(0, 1), rotate(39, 1)], [300, 100], axis=0
    ) + 0.002 * rng.standard_normal((400, 32))
    bridge = [rotate(13, 1), rotate(26, 1)]
    spokes = [rotate(degrees, axis) for axis in range(2, 22) for degrees in (10, 23)]
    rows = list(enumerate(rng.permutation([*clusters, *bridge, *spokes]).tolist()))
    expected = expected_links(rows)
    assert {row[2] for row in expected} == {0} and sum(
        row[1] == 1 for row in expected
    ) == 20
    linked = link_vectors(
        create_embeddings_df(spark, rows), Descent(n_neighbours=2, max_neighbours=8)
    )
    assert sort_rows(linked.drop(*RECALL_COLUMNS)) == expected


def test_bounded_tiles_cover_all_pairs_in_overlapping_cells(
    spark, as_if_large_corpus, monkeypatch
):
    monkeypatch.setattr(nn_descent, "PANEL_ROWS", 16)
    cells = [
        range(120),
        range(120),
        range(20, 100),
        range(60, 150),
        range(110, 190),
        range(185, 195),
        range(200, 240),
    ]
    members = spark.createDataFrame(
        [(cell, node) for cell, cell_nodes in enumerate(cells) for node in cell_nodes],
        ["cell", "node"],
    )
    nodes = spark.range(240).select(
        F.col("id").alias("node"), F.array(F.lit(1.0)).alias("vector")
    )
    side_aggs = (
        F.collect_list(F.when(F.col(side), F.col("node"))).alias(side)
        for side in ("left", "right")
    )
    tiles = (
        nn_descent._cell_tiles(members, nodes)
        .groupBy("cell", "tile")
        .agg(*side_aggs)
        .collect()
    )
    covered_pairs = {
        frozenset(pair) for tile in tiles for pair in product(tile.left, tile.right)
    }
    assert covered_pairs == {
        frozenset(pair)
        for cell_nodes in cells
        for pair in product(cell_nodes, cell_nodes)
    }
    assert max(len(side) for tile in tiles for side in (tile.left, tile.right)) <= 32
    assert {tile.cell for tile in tiles} == {1, 3, 4, 5, 6}


def test_descent_improves_poor_seeding_and_audit_reports_recall(spark, monkeypatch):
    monkeypatch.setattr(nn_descent, "SEED_CELL_ROWS", 4)
    monkeypatch.setattr(nn_descent, "SEED_MISS_RATE", 0.5)
    rows = generate_clustered_vectors([12] * 60, noise=0.17)
    with pytest.warns(UserWarning, match="the audit found only"):
        actual = sort_rows(
            link_vectors(
                create_embeddings_df(spark, rows),
                Descent(min_recall=1.01, max_attempts=1),
            )
        )
    recall = np.mean(
        [
            row[1] / expected_row[1]
            for row, expected_row in zip(actual, expected_links(rows))
            if expected_row[1]
        ]
    )
    assert actual[0][4] == pytest.approx(recall) and recall > 0.9

    monkeypatch.setattr(
        nn_descent,
        "_descend",
        lambda nodes, graph, probes, config, probe_recall: (graph, probe_recall),
    )
    with pytest.warns(UserWarning, match="the audit found only"):
        seed_only = link_vectors(
            create_embeddings_df(spark, rows), Descent(max_attempts=1)
        ).first()
    assert (
        seed_only.audited_recall < 0.9 and seed_only.probe_recall < actual[0][5] - 0.1
    )


def run_search_with_logs(spark, caplog, rows, config=Descent()):
    """Run the search and return its sorted rows and a ``(step, probe recall)`` pair for each logged step."""
    with caplog.at_level(logging.INFO, nn_descent.__name__):
        actual = sort_rows(
            link_vectors(create_embeddings_df(spark, rows), config).drop(
                *RECALL_COLUMNS
            )
        )
    steps = [
        record.args for record in caplog.records if record.name == nn_descent.__name__
    ]
    return actual, [(step, n_found / n_probes) for step, n_found, n_probes in steps]


def test_default_descent_finds_links_missed_by_two_hash_tables(spark, caplog):
    rows = generate_clustered_vectors([10] * 400, noise=0.22)
    actual, steps = run_search_with_logs(spark, caplog, rows)
    expected = expected_links(rows)
    assert all(
        row[1] <= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.99 * sum(row[1] for row in expected)
    assert steps[0][0] == "2 tables" and {step for step, _ in steps[1:]} == {
        "a round of descent"
    }
    assert steps[0][1] < 0.9 and steps[-1][1] >= 0.99


def test_unclustered_data_adds_hash_tables_and_descent_avoids_full_shuffle(
    spark, caplog, monkeypatch
):
    cell_tiles = nn_descent._cell_tiles
    shuffle_sizes = []
    monkeypatch.setattr(nn_descent, "SEED_CELL_ROWS", 4)
    monkeypatch.setattr(
        nn_descent,
        "_cell_tiles",
        lambda *args: shuffle_sizes.append(args[0].count()) or cell_tiles(*args),
    )
    _, steps = run_search_with_logs(
        spark,
        caplog,
        generate_clustered_vectors([1] * 4000, noise=0),
        Descent(n_probes=64, n_neighbours=4),
    )
    assert (
        steps[0][1] < 0.9
        and sum(step.endswith("tables") for step, _ in steps) > 1
        and steps[-1][1] >= 0.99
    )
    assert (
        max(
            n_rows
            for n_rows, (step, _) in zip(shuffle_sizes, steps, strict=True)
            if step.endswith("descent")
        )
        < 4000
    )


def test_estimates_descent_gain_from_neighbour_lists(spark):
    """Probe -1 has already found node 0. Probe -2 shares a neighbour with node 1, but -3 shares none with node 2."""
    edges = [(-1, 0), (-2, 7), (7, 1), (-3, 8), (9, 2)]
    graph = spark.createDataFrame(edges, "node bigint, other bigint").withColumn(
        "crowded", F.lit(False)
    )
    cells = nn_descent._build_neighbour_cells(graph, F.lit(True))
    assert (
        nn_descent._reachable_probe_fraction(
            spark.range(-3, 0).toDF("node"), graph, cells
        )
        == 0.5
    )


def test_top_k_mask_matches_stable_sort():
    rng = np.random.default_rng(0)
    values = rng.integers(4, size=(200, 9)).astype(float)
    counts = rng.integers(1, 12, size=200)
    ranks = np.argsort(np.argsort(-values, kind="stable"))
    assert np.array_equal(
        nn_descent._top_k_mask(values, counts), ranks < counts[:, None]
    )


def test_floats_are_compared_in_double_precision():
    floats = pa.array([[1.0, 1e-4], [1.0, 0.0]], pa.list_(pa.float32()))
    first, second = nn_descent._normalize_rows(floats)
    assert 1 - first @ second == pytest.approx(5e-9, rel=1e-5)


def test_audit_detects_missing_link(spark, monkeypatch):
    rows = generate_clustered_vectors([*[1] * 400, 2, 2], noise=0.05)
    dropped_id = next(row[2] for row in expected_links(rows) if row[1])
    keep_links = nn_descent._keep_links

    def drop_one_link_count(graph, nodes, config):
        roots, counts = keep_links(graph, nodes, config)
        return roots, counts.join(
            nodes.filter(F.col("first_id") == dropped_id), "node", "left_anti"
        )

    monkeypatch.setattr(nn_descent, "_keep_links", drop_one_link_count)
    with pytest.warns(UserWarning, match="the audit found only 75.0%"):
        assert (
            link_vectors(
                create_embeddings_df(spark, rows), Descent(max_attempts=1)
            ).first()[4]
            == 0.75
        )


def test_probes_estimate_recall_and_audit_scans_one_small_sample_when_no_links_exist(
    spark, monkeypatch
):
    audit, sample_sizes = nn_descent._audit, []
    monkeypatch.setattr(
        nn_descent,
        "_audit",
        lambda sample, *args: sample_sizes.append(sample.count())
        or audit(sample, *args),
    )
    config = Descent(audit_rows=16, min_recall=0.9)
    linked = link_vectors(
        create_embeddings_df(spark, generate_clustered_vectors([1] * 2000, noise=0)),
        config,
    )
    assert (
        dict(linked.dtypes)["audited_recall"] == "double"
        and len(sample_sizes) == 1
        and sample_sizes[0] <= 32
    )
    actual = linked.collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(
        (vec_id, 0, vec_id, True, None) for vec_id in range(2000)
    )
    assert actual[0].probe_recall > 0.97


def test_probes_do_not_merge_components_and_exact_search_has_full_recall(
    spark, monkeypatch
):
    """Neighbours on this circle are 20 degrees apart, so each probe matches two vectors that do not match each other."""
    monkeypatch.setattr(nn_descent, "SEED_CELL_ROWS", 0.001)
    monkeypatch.setattr(nn_descent, "SEED_MISS_RATE", 0.99)
    angles = np.radians([*range(0, 300, 20), 310, 328])
    rows = list(enumerate(np.column_stack([np.cos(angles), np.sin(angles)]).tolist()))
    actual = sort_rows(
        link_vectors(
            create_embeddings_df(spark, rows), Descent(exact=True, max_attempts=1)
        )
    )
    assert actual == [(*row, 1.0, 1.0) for row in expected_links(rows)]


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [1e300, 1e299]),
        (2, [1e300, 1e299]),
        (None, [1e-310, 0.0]),
        (3, [1.0, 0.0, 0.0]),
    ]
    embeddings = create_embeddings_df(spark, [*rows, *enumerate(invalid_vectors, 10)])
    linked = link_vectors(
        embeddings.withColumns(
            {"node": F.lit("theirs"), "vector": F.lit(0), "id": F.lit(0)}
        )
    )
    assert sort_rows(linked.drop(*RECALL_COLUMNS)) == sort_rows(
        [
            (1, 3, 1, True),
            (2, 3, 1, False),
            (2, 3, 1, False),
            (None, 3, 1, False),
            (3, 0, 3, True),
        ]
        + [(vec_id, 0, vec_id, True) for vec_id in range(10, 17)]
    )


def test_empty_input_returns_no_rows(spark):
    assert link_vectors(create_embeddings_df(spark, [])).isEmpty()


def test_near_duplicate_vectors_query_on_sample_data(spark, sample_folder):
    expected = expected_links(
        read_stored_rows(sample_folder, "embeddings", ("vec_id", "embedding"))
    )
    assert (
        sort_rows(
            queries.near_duplicate_vectors(spark, sample_folder).drop(*RECALL_COLUMNS)
        )
        == expected
    )
