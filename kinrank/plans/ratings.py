"""Jobs that persist the rating log in the formats used for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrank.operators import splits
from kinrank.operators.changes import with_change_column
from kinrank.operators.ratings import (
    USER_ITEM_KEY,
    current_ratings,
    get_incomplete_rows,
    rating_matrix,
    get_rating_upserts,
)
from kinrank.session import run_in_parallel, materialise
from kinrank.sources.store import KeyedTable, AppendOnlyTable, save, save_tables


def split_by_fold(ratings: DataFrame, output: str) -> DataFrame:
    """Assign each rating to a fold and to the train or test split.

    Writes ``train`` and ``test``, and quarantines rows containing nulls in ``set_aside``.
    """
    labelled_df = splits.split_by_fold(ratings.dropna())
    split_dfs = {
        split_name: labelled_df.filter(labelled_df["split"] == split_name)
        for split_name in ("train", "test")
    }
    saved_tables = save_tables(
        output, **split_dfs, set_aside=get_incomplete_rows(ratings)
    )
    return saved_tables["train"].union(saved_tables["test"])


def export_rating_matrix(ratings: DataFrame, output: str) -> DataFrame:
    """Export the current ratings as a sparse matrix with one row per user.

    Writes ``matrix``.
    """
    return save(
        rating_matrix(materialise(current_ratings(ratings).drop("ts"))),
        f"{output}/matrix",
    )


def merge_ratings(ratings: DataFrame, output: str, batch: str) -> DataFrame:
    """Upsert a batch into the ratings table and return the merge outcome for every user-item pair.

    Updates ``ratings`` and ``set_aside``. Late-arriving and replayed rows do not overwrite the stored rating.
    """
    table = upsert_ratings(ratings, output, batch)
    outcome = F.when(F.isnull("old_rating"), "inserted").otherwise("updated")
    return with_change_column(
        table.read(),
        table.changes(batch).withColumn("outcome", outcome),
        USER_ITEM_KEY,
        "outcome",
        "unchanged",
    )


def upsert_ratings(ratings: DataFrame, output: str, batch: str) -> KeyedTable:
    """Upsert a batch as in ``merge_ratings`` and return the table. The batch's change log records ``old_rating``."""
    table = ratings_table(ratings.sparkSession, output).resumed()
    latest_df = current_ratings(ratings)
    upserts_df = get_rating_upserts(table.read_if_any(like=latest_df), latest_df)
    run_in_parallel(
        ratings.sparkSession,
        lambda: table.upsert(upserts_df, batch, notes=["old_rating"]),
        lambda: quarantine_rows(get_incomplete_rows(ratings), output, batch),
    )
    return table


def ratings_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of current ratings under ``output``, which uses the user as its lookup key."""
    return KeyedTable(spark, f"{output}/ratings", USER_ITEM_KEY)


def quarantine_rows(invalid_df: DataFrame, output: str, batch: str) -> None:
    """Append a batch's invalid rows to the ``set_aside`` quarantine table."""
    spark = invalid_df.sparkSession
    AppendOnlyTable(spark, f"{output}/set_aside").append(
        invalid_df, ratings_table(spark, output).in_build(batch)
    )
