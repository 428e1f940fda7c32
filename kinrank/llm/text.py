"""Column expressions, DataFrame helpers and settings shared by all corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrank.llm.batches import CHUNK_BYTES

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Broadcast up to this many join keys to avoid shuffling the document texts.
MAX_BROADCAST_KEYS = 1_000_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the whitespace-separated words in a text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it for every array element."""
    return F.transform(F.array(value), body)[0]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``CHUNK_BYTES``, unless a limit is already configured.

    Several copies of each batch are held outside the executor heap, and Spark's default limit is meant for short rows.
    Sessions from ``build_session`` already have this limit and are never modified.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, CHUNK_BYTES)


def prepare_texts_for_arrow(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` with the types and batch size that this package's Arrow tasks expect."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def filter_by_keys(
    docs: DataFrame, key: Column, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep documents whose ``key`` is in the single-column ``keys``, or drop them with ``left_anti``. Null-safe."""
    keys = keys.toDF("wanted")
    if keys.count() <= MAX_BROADCAST_KEYS:
        keys = F.broadcast(keys)
    keyed = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return keyed.join(keys, F.col("key").eqNullSafe(F.col("wanted")), how).select(
        "row.*"
    )


def flatten_row_struct(rows: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Expand the ``row`` struct into columns and add ``new_columns``, replacing fields of the same name.

    Operators wrap the caller's columns in this struct during joins to avoid name collisions with internal columns.
    """
    row = F.col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")
