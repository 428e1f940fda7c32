"""Change reports that compare two snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrank.operators.joins import join_batch, prefilter_by_broadcast


def with_previous_values(
    after: DataFrame, before: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add ``old``: a struct of the previous values for the row's key, or null if the key is new."""
    previous = prefilter_by_broadcast(before, after, key_cols).select(
        *key_cols, F.struct(*before.drop(*key_cols).columns).alias("old")
    )
    return after.join(previous, list(key_cols), "left")


def with_outcome(
    after: DataFrame, before: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add ``outcome``: ``inserted``, ``updated`` or ``unchanged``. Values are compared with null-safe equality."""
    is_unchanged = F.col("old") == F.struct(*before.drop(*key_cols).columns)
    outcome = (
        F.when(F.isnull("old"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return (
        with_previous_values(after, before, key_cols)
        .withColumn("outcome", outcome)
        .drop("old")
    )


def with_change_column(
    df: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    col_name: str,
    default: Any,
) -> DataFrame:
    """Left join ``col_name`` from a batch's ``changes`` onto a table, filling nulls with ``default``."""
    joined = join_batch(df, changes.select(*key_cols, col_name), key_cols, "left")
    return joined.select(*df.columns, F.nvl(col_name, F.lit(default)).alias(col_name))
