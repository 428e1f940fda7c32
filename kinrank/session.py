"""SparkSession setup and shared scratch storage that survives executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_active_write_counts: Counter[SparkSession] = Counter()
_write_count_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("kinrank").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="kinrank-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str = "output") -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    return f"{get_shared_folder(spark)}/kinrank-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write in this block, unless the session already configures it.

    By default, shuffle files remain until the driver runs garbage collection, so a series of writes fills the disks.
    """
    with _write_count_lock:
        if (
            manages_setting := spark in _active_write_counts
            or spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        ):
            _active_write_counts[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        with _write_count_lock:
            if manages_setting:
                _active_write_counts[spark] -= 1
                if not _active_write_counts[spark]:
                    del _active_write_counts[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def materialise(rows: DataFrame, row_group_bytes: int | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read them back, so they are computed only once.

    This truncates the lineage, survives executor loss, and gives the planner an actual size for join selection.
    For wide rows, a small ``row_group_bytes`` limits how much each task buffers when writing and reading.
    """
    path = _scratch_path(rows.sparkSession)
    with dropping_shuffles(rows.sparkSession):
        rows.write.options(
            **{"parquet.block.size": row_group_bytes} if row_group_bytes else {}
        ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise_in_buckets(
    rows: DataFrame, n_buckets: int, *key: str, in_place: bool = False
) -> DataFrame:
    """Materialise ``rows`` as a bucketed table, so joins and aggregations on ``key`` avoid shuffling it.

    The catalogue entry is dropped once the table is loaded, but its files remain. ``in_place`` skips the repartition
    before the write; use it when each partition already holds one bucket.
    """
    spark = rows.sparkSession
    table_name = f"kinrank_scratch_{uuid.uuid4().hex}"
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = (
        (rows if in_place else rows.repartition(n_buckets, *key))
        .write.bucketBy(n_buckets, *key)
        .sortBy(*key)
    )
    with dropping_shuffles(spark):
        writer.saveAsTable(table_name, format="parquet", path=_scratch_path(spark))
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def temporary_scratch(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Redirect ``materialise`` to a temporary folder that is deleted when the block exits.

    Yields a function that materialises a DataFrame in the enclosing scope, so it remains available after the block.
    """
    folder = new_scratch_folder(spark, "scratch")
    outer_context = copy_context()
    token = _scratch_scope.set(folder)
    try:
        yield lambda rows: outer_context.run(materialise, rows)
    finally:
        _scratch_scope.reset(token)
        _remove_scratch(spark, folder)


@contextmanager
def rolling_scratch(
    spark: SparkSession,
) -> Iterator[tuple[Callable[[], None], Callable[[DataFrame], DataFrame]]]:
    """Provide ``temporary_scratch`` for iterative jobs in which each step reads only the previous step's tables.

    Yields two functions. The first starts a new step and deletes the tables from two steps earlier; tables written
    before the first step are kept. The second materialises a DataFrame that remains available after the block.
    """
    with temporary_scratch(spark) as materialise_outside:
        folder, step_folders = _scratch_scope.get(), []

        def begin_step() -> None:
            if len(step_folders) > 1:
                _remove_scratch(spark, step_folders.pop(0))
            step_folders.append(f"{folder}/{uuid.uuid4().hex}")
            _scratch_scope.set(step_folders[-1])

        yield begin_step, materialise_outside


def run_in_parallel(
    spark: SparkSession, *tasks: Callable[[], T], workers: int = 4
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    pool = ThreadPoolExecutor(workers)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def _remove_scratch(spark: SparkSession, folder: str) -> None:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


def _scratch_path(spark: SparkSession) -> str:
    scope = _scratch_scope.get()
    return (
        f"{scope}/{uuid.uuid4().hex}" if scope else new_scratch_folder(spark, "scratch")
    )
