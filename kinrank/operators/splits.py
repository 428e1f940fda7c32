"""Train/test splits. Each row is assigned from its own values, so splits are deterministic and need no shuffle."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrank.operators.ratings import current_ratings, has_null
from kinrank.session import materialise

N_FOLDS = 10
TRAINING_FOLDS = 8

# Sampling uses the first four hex digits of an MD5 hash, so other tools can reproduce it.
SAMPLING_HEX_DIGITS = 4


class Split(NamedTuple):
    """The training and test sets of a split."""

    train: DataFrame
    test: DataFrame


def assign_fold(ratings: DataFrame) -> DataFrame:
    """Add ``fold``: the timestamp modulo 10, from 0 to 9 even for negative timestamps."""
    return ratings.withColumn("fold", F.pmod("ts", F.lit(N_FOLDS)).cast("int"))


def split_by_fold(ratings: DataFrame) -> DataFrame:
    """Add ``fold`` and ``split``: folds 0 to 7 are ``train``, 8 and 9 are ``test``."""
    return assign_fold(ratings).withColumn(
        "split", _split_label(F.col("fold") < TRAINING_FOLDS)
    )


def random_holdout(
    ratings: DataFrame,
    train_share: float = 0.7,
    user_share: float = 1.0,
    seed: int | None = None,
) -> DataFrame:
    """Sample ``user_share`` of users and add ``split``: ``train`` for ``train_share`` of their rows, else ``test``."""
    sampled = ratings.filter(_is_sampled(user_share, seed, "user_id"))
    return sampled.withColumn(
        "split", _split_label(_is_sampled(train_share, seed, "user_id", "item_id"))
    )


def sides(labelled_df: DataFrame) -> Split:
    """Separate a DataFrame into training and test sets by its ``split`` column."""
    return Split(
        *[
            labelled_df.filter(F.col("split") == label).drop("split")
            for label in Split._fields
        ]
    )


def materialise_split(labelled_df: DataFrame) -> Split:
    """Return the training and test ratings, materialised because models read them repeatedly."""
    return sides(
        materialise(labelled_df.select("user_id", "item_id", "rating", "split"))
    )


def split_log_by_fold(rating_log: DataFrame) -> Split:
    """Deduplicate a rating log to current ratings and split them by fold."""
    return materialise_split(split_by_fold(current_ratings(rating_log)))


def count_by_split(rating_log: DataFrame) -> DataFrame:
    """Split a rating log by fold and return one row of counts: ``(n_rows, n_train, n_test, n_incomplete)``."""
    label = F.when(has_null(rating_log), "incomplete").otherwise(F.col("split"))
    counts = [
        F.count_if(label == name).alias(f"n_{name}")
        for name in ("train", "test", "incomplete")
    ]
    return split_by_fold(rating_log).agg(F.count("*").alias("n_rows"), *counts)


def _split_label(is_train: Column) -> Column:
    return F.when(is_train, "train").when(~is_train, "test")


def _is_sampled(fraction: float, seed: int | None, *key_cols: str) -> Column:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share lies between 0 and 1, unlike {fraction}")
    if fraction == 1:
        return F.lit(True)
    hash_input = F.concat_ws(":", F.lit(seed).cast("string"), *key_cols)
    hash_bucket = F.conv(
        F.substring(F.md5(hash_input), 1, SAMPLING_HEX_DIGITS), 16, 10
    ).cast("int")
    return hash_bucket < round(fraction * 16**SAMPLING_HEX_DIGITS)
