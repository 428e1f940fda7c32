"""Shuffle files are cleaned up after a write completes."""

from __future__ import annotations

import time
from pathlib import Path

from kinrank.session import SHUFFLE_CLEANUP_SETTING, materialise
from kinrank.sources.store import KeyedTable


def test_scratch_and_table_writes_remove_shuffle_files_and_restore_session_config(
    spark, output
):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    df = materialise(spark.range(1000).repartition(2, "id"))
    table = KeyedTable(spark, output, ["id"])
    table.replace(df)
    deadline = time.monotonic() + 2
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - initial_files
    assert (
        table.read().count() == 1000
        and spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    )
