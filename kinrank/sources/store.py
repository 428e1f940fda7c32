"""Parquet tables with atomic, idempotent writes.

A table is a plain Parquet directory that Spark reads and prunes natively. A table with lookup columns is partitioned
by their hash, so a lookup scans only the matching partitions, and an upsert rewrites only the affected ones.

Writes are atomic: data is written to a hidden staging directory and committed with a rename. They are also idempotent:
each leaves a commit marker directory named after its batch, so a replayed batch is skipped. Replacing the contents
creates a new *build* (table version) next to the old one, with a fresh batch history. No files are overwritten or
deleted.

Like Spark's streaming checkpoints, this requires atomic renames and a single writer application per table.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinrank.operators.joins import join_batch
from kinrank.session import dropping_shuffles, run_in_parallel
from kinrank.sources.files import FileStore

BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9_-]+")
METADATA_FILE = "_table.json"
BATCH, PARTITION = "_batch", "_part"

# The partition count is fixed when a build is created. It defaults to one per core, with a floor of MIN_PARTITIONS.
PARTITIONS_SETTING = "spark.kinrank.tablePartitions"
MIN_PARTITIONS = 16

_table_init_lock = threading.Lock()


class StoredTable(ABC):
    """Base class for Parquet tables, hash-partitioned by the ``looked_up_by`` columns if any are given.

    ``settings`` are saved in the table metadata and must match for rows to be added to an existing table.
    ``derived`` defines columns that are computed from the others after the write shuffle, to reduce shuffled data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: Mapping[str, Any] | None = None,
        looked_up_by: Sequence[str] = (),
        n_partitions: int | None = None,
        derived: Mapping[str, Column] | None = None,
    ):
        self._spark = spark
        self._files = FileStore(spark, path)
        self._derived = dict(derived or {})
        self._settings = dict(settings or {})
        self._looked_up_by = list(looked_up_by)
        self._n_partitions = n_partitions

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._build_number() > 0

    def batches(self) -> list[str]:
        """Return the names of the batches committed to the current build."""
        marker_dir, _, prefix = self._marker("").rpartition("/")
        return [
            name.removeprefix(prefix)
            for name in self._files.names(marker_dir)
            if name.startswith(prefix)
        ]

    def has_applied(self, batch_name: str) -> bool:
        """Return whether the batch has been committed to the current build."""
        return self._files.exists(self._marker(batch_name))

    def in_build(self, batch_name: str) -> str:
        """Return a build-scoped batch name for downstream tables, which changes when this table is replaced."""
        return f"{batch_name}-{max(self._build_number(), 1)}"

    def settings(self) -> dict[str, Any]:
        """The settings that the table was written with."""
        return self._description()["settings"]

    def require_same_settings(self) -> None:
        """Fail if the table exists and was written with other settings than this object has."""
        if self.exists() and self.settings() != self._settings:
            raise ValueError(
                f"{self._files.root} was written with {self.settings()}, not with {self._settings}"
            )

    def read(self, like: DataFrame | None = None) -> DataFrame:
        """Read the table. If ``like`` is given, prune to the partitions that its lookup keys hash to."""
        metadata = self._description()
        if (
            like is None
            or not metadata["looked_up_by"]
            or metadata["n_partitions"] == 1
        ):
            return self._scan(metadata)
        return self._scan(metadata, _collect_partition_ids(like, metadata))

    def read_if_any(self, like: DataFrame) -> DataFrame:
        """Return ``read(like)``, or an empty DataFrame with the schema of ``like`` if the table does not exist."""
        return self.read(like) if self.exists() else like.limit(0)

    def replace(self, rows: DataFrame, batch_name: str = "first") -> DataFrame:
        """Replace the table contents with ``rows`` and return the stored table."""
        staging_dir = _staging_name(batch_name)
        metadata = self._new_description(rows)
        self._write_first(rows, staging_dir, batch_name, metadata)
        self._begin_build(staging_dir, metadata)
        return self.read()

    def _build_number(self) -> int:
        builds = (
            name.removeprefix("build=")
            for name in self._files.names()
            if name.startswith("build=")
        )
        return max(map(int, builds), default=0)

    def _build(self) -> str:
        return f"build={self._build_number()}"

    @abstractmethod
    def _marker(self, batch_name: str) -> str:
        """Return the path of the directory that marks a batch as committed."""

    def _description(self) -> dict[str, Any]:
        if not self.exists():
            raise FileNotFoundError(f"no table at {self._files.root}")
        return json.loads(self._files.read_text(f"{self._build()}/{METADATA_FILE}"))

    def _new_description(self, rows: DataFrame) -> dict[str, Any]:
        default_partitions = max(
            self._spark.sparkContext.defaultParallelism, MIN_PARTITIONS
        )
        return {
            "schema": rows.schema.jsonValue(),
            "settings": self._settings,
            "looked_up_by": self._looked_up_by,
            "n_partitions": self._n_partitions
            or int(self._spark.conf.get(PARTITIONS_SETTING, str(default_partitions))),
        }

    def _begin_build(self, staging_dir: str, metadata: dict[str, Any]) -> None:
        self._files.write_text(f"{staging_dir}/{METADATA_FILE}", json.dumps(metadata))
        self._files.rename(staging_dir, f"build={self._build_number() + 1}")

    def _prepare_for(self, rows: DataFrame) -> dict[str, Any]:
        """Create the table if it does not exist, validate the settings and schema, and return the table metadata."""
        with _table_init_lock:
            if not self.exists():
                self._begin_build(_staging_name("empty"), self._new_description(rows))
        self.require_same_settings()
        metadata = self._description()
        if (
            stored_schema := StructType.fromJson(metadata["schema"]).simpleString()
        ) != rows.schema.simpleString():
            raise ValueError(
                f"{self._files.root} has the columns {stored_schema}, not {rows.schema.simpleString()}"
            )
        return metadata

    def _scan(
        self, metadata: dict[str, Any], partition_ids: list[int] | None = None
    ) -> DataFrame:
        build_dir = self._build()
        if pending := self._files.names(f"{build_dir}/_pending"):
            raise RuntimeError(
                f"{self._files.root} is taking the batch {pending[0]}; if that stopped, run it again"
            )
        schema = StructType.fromJson(metadata["schema"]).add(PARTITION, "integer")
        df = self._spark.read.schema(schema).parquet(self._files.path(build_dir))
        return (
            df
            if partition_ids is None
            else df.filter(F.col(PARTITION).isin(partition_ids))
        ).drop(BATCH, PARTITION)

    @abstractmethod
    def _write_first(
        self,
        rows: DataFrame,
        staging_dir: str,
        batch_name: str,
        metadata: dict[str, Any],
    ) -> None:
        """Write the first batch of a new build to its staging directory."""

    def _write(
        self, rows: DataFrame, output_dir: str, metadata: dict[str, Any]
    ) -> None:
        writer = rows.write
        if metadata["looked_up_by"]:
            # Rebalance to split skewed partitions, and sort so that lookups can also skip most Parquet pages.
            rebalanced_df = rows.withColumn(PARTITION, _partition_expr(metadata)).hint(
                "rebalance", PARTITION
            )
            sorted_df = rebalanced_df.sortWithinPartitions(
                PARTITION, *metadata["looked_up_by"]
            )
            writer = sorted_df.withColumns(self._derived).write.partitionBy(PARTITION)
        with dropping_shuffles(rows.sparkSession):
            writer.parquet(self._files.path(output_dir))


class AppendOnlyTable(StoredTable):
    """An append-only table that stores each batch in its own partition."""

    def append(self, rows: DataFrame, batch_name: str) -> None:
        """Append ``rows``, unless the batch has already been committed."""
        staging_dir = _staging_name(batch_name)
        metadata = self._prepare_for(rows)
        if not self.has_applied(batch_name):
            self._write(rows, staging_dir, metadata)
            self._files.rename(staging_dir, self._marker(batch_name))

    def _marker(self, batch_name: str) -> str:
        return f"{self._build()}/{BATCH}={batch_name}"

    def _write_first(
        self,
        rows: DataFrame,
        staging_dir: str,
        batch_name: str,
        metadata: dict[str, Any],
    ) -> None:
        self._write(rows, f"{staging_dir}/{BATCH}={batch_name}", metadata)


class KeyedTable(StoredTable):
    """A table that supports upserts. Its lookup columns are a subset of ``key``, by default the first column.

    Each batch leaves two directories: ``changes`` holds its input rows, and ``replaced`` holds the superseded
    partitions, which are never read again. As with any partition overwrite, a DataFrame that was read before an upsert
    must be reloaded after it.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], **options: Any
    ):
        super().__init__(spark, path, **{"looked_up_by": key[:1], **options})
        self._key = list(key)

    def resumed(self) -> KeyedTable:
        """Complete the partition swap of any pending upsert and return this table. Only the writer may call this."""
        build_dir, files = self._build(), self._files
        for batch_name in files.names(f"{build_dir}/_pending"):
            pending_dir = f"{build_dir}/_pending/{batch_name}"
            for name in files.names(f"{pending_dir}/merged"):
                if name.startswith(f"{PARTITION}="):
                    if files.exists(f"{build_dir}/{name}"):
                        files.rename(
                            f"{build_dir}/{name}", f"{pending_dir}/replaced/{name}"
                        )
                    files.rename(f"{pending_dir}/merged/{name}", f"{build_dir}/{name}")
            files.rename(pending_dir, self._marker(batch_name))
        return self

    def upsert(
        self,
        rows: DataFrame,
        batch_name: str,
        clear: DataFrame | None = None,
        notes: Sequence[str] = (),
    ) -> None:
        """Upsert ``rows``, replacing all stored rows with the same keys, unless the batch has already been committed.

        Stored rows whose key is in ``clear`` are deleted too. The ``notes`` columns are written only to the change log.
        """
        staging_dir = _staging_name(batch_name)
        metadata = self.resumed()._prepare_for(rows.drop(*notes))
        if self.has_applied(batch_name):
            return
        changes_path = self._files.path(f"{staging_dir}/changes")
        affected_partitions = []
        with dropping_shuffles(rows.sparkSession):
            rows.write.parquet(changes_path)
        merged_df = updates_df = (
            self._spark.read.schema(rows.schema).parquet(changes_path).drop(*notes)
        )
        if self._files.exists(self._marker("")):
            keys_df = (
                updates_df.select(*self._key)
                if clear is None
                else updates_df.select(*self._key).union(clear.select(*self._key))
            )
            affected_partitions = _collect_partition_ids(keys_df, metadata)
            merged_df = updates_df.unionByName(
                join_batch(
                    self._scan(metadata, affected_partitions),
                    keys_df,
                    self._key,
                    "left_anti",
                )
            )
        self._write(merged_df, f"{staging_dir}/merged", metadata)
        # A partition whose rows were all deleted must still be replaced, so give it an empty directory.
        for partition_id in affected_partitions:
            self._files.make_folder(f"{staging_dir}/merged/{PARTITION}={partition_id}")
        self._files.rename(staging_dir, f"{self._build()}/_pending/{batch_name}")
        self.resumed()

    def changes(self, batch_name: str) -> DataFrame:
        """Return the change log of a batch: the upsert's input rows, including the ``notes`` columns."""
        return self._spark.read.parquet(
            self._files.path(f"{self._marker(batch_name)}/changes")
        )

    def _marker(self, batch_name: str) -> str:
        return f"{self._build()}/_applied/{batch_name}"

    def _write_first(
        self,
        rows: DataFrame,
        staging_dir: str,
        batch_name: str,
        metadata: dict[str, Any],
    ) -> None:
        self._write(rows, staging_dir, metadata)
        self._files.make_folder(f"{staging_dir}/_applied/{batch_name}")


def save(rows: DataFrame, path: str, **settings: Any) -> DataFrame:
    """Replace the contents of the table at ``path`` with ``rows`` and return the stored table."""
    return AppendOnlyTable(rows.sparkSession, path, settings).replace(rows)


def save_tables(output_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write several tables under ``output_dir`` in parallel and return the stored tables by name."""
    spark = next(iter(tables.values())).sparkSession
    stored_dfs = run_in_parallel(
        spark,
        *[partial(save, df, f"{output_dir}/{name}") for name, df in tables.items()],
    )
    return dict(zip(tables, stored_dfs))


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read the current build of the table at ``path``."""
    return AppendOnlyTable(spark, path).read()


def _staging_name(batch_name: str) -> str:
    if not BATCH_NAME_PATTERN.fullmatch(batch_name):
        raise ValueError(
            f"a batch name consists of letters, digits, '-' and '_', unlike {batch_name!r}"
        )
    return f"_draft-{batch_name}-{uuid.uuid4().hex}"


def _partition_expr(metadata: dict[str, Any]) -> Column:
    schema = StructType.fromJson(metadata["schema"]).toNullable()
    lookup_cols = (
        F.col(name).cast(schema[name].dataType) for name in metadata["looked_up_by"]
    )
    return F.pmod(F.xxhash64(*lookup_cols), F.lit(metadata["n_partitions"])).cast("int")


def _collect_partition_ids(rows: DataFrame, metadata: dict[str, Any]) -> list[int]:
    return rows.agg(F.collect_set(_partition_expr(metadata))).first()[0]
