"""Tests for stored tables and scratch space."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from kinrank.session import (
    run_in_parallel,
    materialise,
    get_shared_folder,
    temporary_scratch,
)
from kinrank.sources.store import KeyedTable, AppendOnlyTable, load
from tests.compare import assert_rows
from tests.data import create_df
from tests.partitions import only_partitions_of


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, pairs, "id bigint, value string")


def test_upsert_replaces_all_rows_per_key_and_reports_changes(spark, rows, output):
    table = KeyedTable(spark, output, ["id"])
    table.replace(rows((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    updates_df = rows((1, "e"), (4, None)).selectExpr("*", "id * 10 AS note")
    table.upsert(updates_df, "change", clear=rows((1, None), (2, None)), notes=["note"])
    assert_rows(load(spark, output), [(1, "e"), (3, "d"), (4, None)])
    assert_rows(table.changes("change"), [(1, "e", 10), (4, None, 40)])
    assert_rows(
        spark.read.parquet(output).select("id", "value"),
        [(1, "e"), (3, "d"), (4, None)],
    )


def test_batch_replay_is_idempotent_after_later_batches(spark, rows, output):
    table = KeyedTable(spark, output, ["id"])
    for batch_id in (0, 1, 2, 3, 4, 1):
        table.upsert(
            rows((0, str(batch_id)), (batch_id + 1, "own")), f"batch-{batch_id}"
        )
    assert_rows(table.read(), [(0, "4"), *[(key, "own") for key in range(1, 6)]])
    assert_rows(table.changes("batch-1"), [(0, "1"), (2, "own")])


def test_small_batch_reads_and_rewrites_only_affected_partition(spark, rows, output):
    table = KeyedTable(spark, output, ["id"], n_partitions=8)
    records = {key: str(key) for key in range(200)}
    table.replace(rows(*records.items()))
    updates_df = rows((7, "changed"))
    initial_files = set(Path(output).glob("*/_part=*/*.parquet"))

    with only_partitions_of(spark, output, "id = 7"):
        assert (7, "7") in table.read(like=create_df(spark, [(7,)], "id int")).collect()
        table.upsert(updates_df, "change")
    assert len(initial_files - set(Path(output).glob("*/_part=*/*.parquet"))) == 1

    table.upsert(rows(), "nothing")
    assert table.changes("nothing").isEmpty() and table.read(like=rows()).isEmpty()
    assert_rows(load(spark, output), (records | {7: "changed"}).items())
    table.upsert(rows(), "removal", clear=rows(*records.items()))
    assert load(spark, output).isEmpty()


@pytest.mark.parametrize(
    "last_step", ["replaced/_part=1", "build=1/_part=1", "_applied/change"]
)
def test_interrupted_upsert_rejects_reads_until_retried(
    spark, rows, output, stop_before_writing, last_step
):
    table = KeyedTable(spark, output, ["id"])
    updates = [(key, "new") for key in range(30)]
    table.replace(rows(*[(key, "old") for key in range(20)]))
    with stop_before_writing("output", batch=last_step):
        table.upsert(rows(*updates), "change")
    with pytest.raises(RuntimeError, match="run it again"):
        load(spark, output)
    table.upsert(rows(*updates), "change")
    assert_rows(load(spark, output), updates)


def test_rebuild_keeps_previous_data_until_committed(
    spark, rows, output, stop_before_writing
):
    table = KeyedTable(spark, output, ["id"])
    original_df = table.replace(rows((1, "a")))
    with stop_before_writing("output"):
        table.replace(rows((2, "b")))
    assert_rows(table.read(), [(1, "a")])
    assert_rows(table.replace(rows((2, "b"))), [(2, "b")])
    assert_rows(original_df, [(1, "a")])


def test_uncommitted_append_is_invisible_to_table_and_parquet_readers(
    spark, rows, output, stop_before_writing
):
    table = AppendOnlyTable(spark, output)
    table.append(rows((1, "a")), "first")
    with stop_before_writing("output"):
        table.append(rows((2, "b")), "second")
    assert_rows(table.read(), [(1, "a")])
    table.append(rows((2, "b")), "second")
    assert_rows(spark.read.parquet(output).select("id", "value"), [(1, "a"), (2, "b")])


def test_invalid_table_operations_raise(spark, rows, output):
    with pytest.raises(FileNotFoundError):
        load(spark, output)
    table = KeyedTable(spark, output, ["id"], settings={"size": 1})
    table.replace(rows((1, "a")))
    with pytest.raises(ValueError, match="was written with"):
        KeyedTable(spark, output, ["id"], settings={"size": 2}).upsert(
            rows((1, "b")), "other"
        )
    with pytest.raises(ValueError, match="has the columns"):
        table.upsert(create_df(spark, [(1, 2)], "id bigint, value int"), "other")
    with pytest.raises(ValueError, match="batch name"):
        AppendOnlyTable(spark, output).append(rows((1, "b")), "../elsewhere")


def test_scratch_tables_are_written_to_shared_folder(spark, rows):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialise(rows((1, "a"))).inputFiles()
    )


def test_temporary_scratch_removes_only_its_own_tables(spark, rows):
    retained_df = materialise(rows((1, "a")))
    with temporary_scratch(spark):
        (temp_df,) = run_in_parallel(spark, lambda: materialise(retained_df))
        files = [Path(urlparse(path).path) for path in temp_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert_rows(retained_df, [(1, "a")])


def test_cluster_session_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
