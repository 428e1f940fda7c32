"""Top-N selection and deduplication within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinrank.functions.numeric import round_for_ranking


def first_n(
    df: DataFrame, n: int, partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rnk``.

    Spark applies the limit within each partition before the shuffle, so a large group never lands in a single task.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn("rnk", row_number).filter(F.col("rnk") <= n)


def top_n(
    df: DataFrame,
    n: int,
    partition_by: Sequence[str] = ("user_id",),
    score: str = "score",
    ties: str = "item_id",
) -> DataFrame:
    """Return the ``n`` highest-scoring rows of each group.

    Scores are compared at nine decimal places, and ties are broken by the ``ties`` column in ascending order.
    """
    return first_n(df, n, partition_by, [round_for_ranking(F.col(score)).desc(), ties])


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` values.

    If ``count_as`` is set, add a column of that name with the number of input rows per key.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    count_exprs = {count_as: F.count("*").alias(count_as)} if count_as else {}
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("_winner"), *count_exprs.values()
    )
    return latest.select(
        *[name if name in keys else f"_winner.{name}" for name in df.columns],
        *count_exprs,
    )
