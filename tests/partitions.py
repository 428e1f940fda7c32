"""Test helper for verifying partition pruning on a stored table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def only_partitions_of(
    spark: SparkSession, table: str, condition: str
) -> Iterator[None]:
    """Temporarily corrupt every partition with no rows matching ``condition``, so that reading it fails."""
    matching_partitions = {
        f"_part={row[0]}"
        for row in spark.read.parquet(table).filter(condition).select("_part").collect()
    }
    files = Path(table).glob("*/_part=*/*.parquet")
    backups = {
        file: file.read_bytes()
        for file in files
        if file.parent.name not in matching_partitions
    }
    assert matching_partitions and backups
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in backups.items():
        file.write_bytes(content)
