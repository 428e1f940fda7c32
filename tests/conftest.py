"""Shared fixtures: the Spark session, data directories, threshold overrides and fault injection."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from kinrank.operators import jaccard, joins, lsh, matching, slope_one, tree_search
from kinrank.session import build_session
from kinrank.sources.files import FileStore
from tests import data

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"

# Test tables are tiny, so overhead dominates. Use few partitions, small memory pages and only the C1 JIT compiler.
SETTINGS = {
    "spark.default.parallelism": "2",
    "spark.sql.shuffle.partitions": "2",
    "spark.kinrank.tablePartitions": "3",
    "spark.driver.memory": "2g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.ui.retainedExecutions": "1",
    "spark.sql.maxPlanStringLength": "4096",
    "spark.sql.ui.explainMode": "simple",
    "spark.buffer.pageSize": "1m",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", SETTINGS)
    # Fail any test in which a join loses its condition and becomes an implicit cross join.
    session.conf.set("spark.sql.crossJoin.enabled", False)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return data.write_data_folder(tmp_path_factory.mktemp("odd"), data.odd_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return data.write_data_folder(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(data.odd_tables(), [])
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Lower the thresholds so that a few hundred rows trigger the query plans for large, skewed tables."""
    monkeypatch.setattr(joins, "PIECE_ROWS", 8)
    monkeypatch.setattr(matching, "LINKS_PER_GROUP", 900)
    monkeypatch.setattr(matching, "MAX_LINKS_PER_QUERY", 400)
    monkeypatch.setattr(matching, "HUB_LINKS_PER_ROW", 0)
    monkeypatch.setattr(matching, "HUB_SHARE", 0.1)
    monkeypatch.setattr(matching, "SHORTLIST_FACTOR", 2)
    monkeypatch.setattr(slope_one, "MIN_LONG_PROFILE", 14)
    monkeypatch.setattr(slope_one, "LONG_PAIRS_PER_RATING", 0)
    monkeypatch.setattr(jaccard, "SMALL_SET", 12)
    monkeypatch.setattr(jaccard, "MAX_AUDIENCE", 25)
    monkeypatch.setattr(lsh, "SMALL_BUCKET", 14)
    monkeypatch.setattr(tree_search, "TILE_TARGETS", 8)
    spark.conf.set(BROADCAST_THRESHOLD_SETTING, -1)
    yield
    spark.conf.unset(BROADCAST_THRESHOLD_SETTING)


@pytest.fixture
def stop_before_writing(monkeypatch: pytest.MonkeyPatch) -> Callable:
    """Return a context manager that fails the job just before it commits a write to the named table."""
    original_rename = FileStore.rename

    @contextmanager
    def inject_failure(table: str, batch: str = "") -> Iterator[None]:
        def rename_or_fail(files: FileStore, name: str, new_name: str) -> None:
            if files.root.endswith(f"/{table}") and new_name.endswith(batch):
                raise OSError("stopped by the test")
            original_rename(files, name, new_name)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(FileStore, "rename", rename_or_fail)
            yield

    return inject_failure
