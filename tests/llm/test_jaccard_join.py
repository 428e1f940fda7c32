"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import uuid
from fractions import Fraction

import pyarrow.compute as pc
import pytest

from kinrank.llm import jaccard_join, queries
from kinrank.llm.components import connected_components
from kinrank.llm.jaccard_join import drop_near_duplicates, link_documents
from tests.llm.corpus import (
    make_near_duplicate,
    create_documents_df,
    sort_rows,
    preserves_conflicting_columns,
    edge_case_documents,
    generate_text,
    read_stored_rows,
)
from tests.llm.links import components_and_degrees, expected_document_components


def make_near_duplicate_clusters():
    """Build near-duplicates above and below each threshold, a transitive chain, and texts sharing a long passage."""
    passage = generate_text(50, 60)
    long_text = " ".join(f"w{i}" for i in range(400))
    texts = [
        make_near_duplicate(generate_text(cluster_seed, 90), seed, seed % 5)
        for cluster_seed in (51, 52)
        for seed in range(40)
    ]
    texts += [
        " ".join(long_text.split()[start : start + 100]) for start in range(0, 120, 4)
    ]
    texts += [f"{passage} {generate_text(seed, seed % 30)}" for seed in range(60, 100)]
    random.Random(0).shuffle(texts)
    return [(1000 + i, text, "web") for i, text in enumerate(texts)]


@pytest.mark.parametrize("n, threshold", [(3, "0.9"), (5, "0.8"), (1, "0.5")])
def test_links_are_exact_across_many_small_tiles(
    spark, as_if_large_corpus, monkeypatch, n, threshold
):
    monkeypatch.setattr(jaccard_join, "MIN_RANGES", 3)
    monkeypatch.setattr(jaccard_join, "PANEL_ROWS", 6)
    monkeypatch.setattr(jaccard_join, "STRIP_COLUMNS", 32)
    rows = [*edge_case_documents(), *make_near_duplicate_clusters()]
    linked = link_documents(
        create_documents_df(spark, rows, clashing=True), n, float(threshold)
    )
    assert sort_rows(linked) == sort_rows(
        expected_document_components(rows, n, Fraction(threshold))
    )


def spy_on_task(monkeypatch, output_dir, function_name, measure):
    """Patch a task function to record ``measure(table)`` on each call. Return a function that reads the values."""
    original = getattr(jaccard_join, function_name)
    output_dir.mkdir()

    def spy(table, *args):
        (output_dir / uuid.uuid4().hex).write_text(str(measure(table)))
        return original(table, *args)

    monkeypatch.setattr(jaccard_join, function_name, spy)
    return lambda: [int(path.read_text()) for path in output_dir.iterdir()]


@pytest.mark.parametrize(
    "n, threshold, max_frequent", [(3, "0.9", 1000), (5, "0.8", 70)]
)
def test_components_are_exact_with_frequent_shingles_and_large_clusters(
    spark, as_if_large_corpus, monkeypatch, n, threshold, max_frequent
):
    overrides = {
        "SCOUTED_SHARE": 0.5,
        "MIN_SCOUTED": 3,
        "MAX_FREQUENT": max_frequent,
        "MIN_RANGES": 3,
        "PANEL_ROWS": 4,
    }
    for name, value in {**overrides, "N_HUBS": 1}.items():
        monkeypatch.setattr(jaccard_join, name, value)
    rows = [*edge_case_documents(), *make_near_duplicate_clusters()]
    linked = link_documents(
        create_documents_df(spark, rows, clashing=True),
        n,
        float(threshold),
        count_links=False,
    )
    assert sort_rows(linked) == sort_rows(
        row[:3] for row in expected_document_components(rows, n, Fraction(threshold))
    )


def test_shared_footer_does_not_skew_counting_tasks(spark, monkeypatch, tmp_path):
    def count_entries(table):
        return pc.sum(pc.binary_length(table["cells"])).as_py() // 4

    read_task_sizes = spy_on_task(
        monkeypatch, tmp_path / "ranges", "_count_columns", count_entries
    )
    rows = [(i, f"a{i} b{i} all rights are reserved") for i in range(6000)]
    assert (
        link_documents(create_documents_df(spark, rows), n=3, threshold=0.9)
        .filter("n_links > 0")
        .isEmpty()
    )
    assert sum(read_task_sizes()) == 2 * len(rows) and max(read_task_sizes()) < 300


def test_tile_count_scales_linearly_with_cluster_size(spark, monkeypatch, tmp_path):
    """Each near-duplicate matches only the original (Jaccard similarity 40/44). The last document matches nothing."""
    monkeypatch.setattr(jaccard_join, "PANEL_ROWS", 16)
    original = " ".join(f"w{i}" for i in range(40))
    n_tiles = {}
    for size in (320, 640):
        rows = [(i, f"{original} a{i} b{i} c{i} d{i}") for i in range(size - 2)]
        rows += [(size, original), (size + 1, original.replace("w0 w1 w2", "x y z"))]
        with monkeypatch.context() as patch:
            read_tile_sizes = spy_on_task(patch, tmp_path / str(size), "_multiply", len)
            linked = link_documents(
                create_documents_df(spark, rows), n=1, threshold=0.9, count_links=False
            )
        assert sort_rows(linked.groupBy("component_id").count()) == [
            (0, size - 1),
            (size + 1, 1),
        ]
        n_tiles[size] = len(read_tile_sizes())
    assert 20 <= n_tiles[320] <= 41 and 40 <= n_tiles[640] <= 81


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "k l m n o p q r s"),
        (4, "k l m n o p q r"),
    ]
    linked = link_documents(create_documents_df(spark, rows), n=1, threshold=0.9)
    assert sort_rows(linked) == [
        (1, 10, 1, 1),
        (2, 9, 1, 1),
        (3, 9, 3, 0),
        (4, 8, 4, 0),
    ]


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (5, text, "a"),
        (3, make_near_duplicate(text, 0, 1), "b"),
        (9, text.replace(" ", "\n"), "c"),
        (None, text, "d"),
    ]
    rows += [(7, other_text, "e")] * 2 + [
        (8, None, "f"),
        (10, None, "f"),
        (None, generate_text(3, 9), "g"),
        (9, "Own", "h"),
    ]
    deduplicated = drop_near_duplicates(
        create_documents_df(spark, rows, clashing=True)
    ).collect()
    assert sort_rows(row[:3] for row in deduplicated) == sort_rows(
        [rows[1], *rows[5:]]
    ) and preserves_conflicting_columns(deduplicated)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_produces_no_links(spark, rows):
    assert sort_rows(link_documents(create_documents_df(spark, rows))) == [
        (doc_id, 0, doc_id, 0) for doc_id, _ in rows
    ]


def test_connected_components_on_path_and_star_graphs(spark, as_if_large_corpus):
    nodes = random.Random(1).sample(range(120), 120)
    links = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[61], node) for node in nodes[61:110]),
    ]
    roots = connected_components(
        spark.createDataFrame(links, "node bigint, other bigint")
    )
    expected = components_and_degrees(range(120), links)
    assert sort_rows(roots) == sort_rows(
        (node, root) for node, (root, _) in enumerate(expected) if node != root
    )


def test_near_duplicate_texts_query_on_sample_data(spark, sample_folder):
    expected = expected_document_components(
        read_stored_rows(sample_folder), 3, Fraction(9, 10)
    )
    assert sort_rows(queries.near_duplicate_texts(spark, sample_folder)) == sort_rows(
        row[:3] for row in expected
    )
    assert sort_rows(
        link_documents(queries.read_corpus_table(spark, sample_folder), 3, 0.9)
    ) == sort_rows(expected)
