"""Assemble numeric columns into matrix rows with a ``features`` vector."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrank.functions.numeric import is_finite


def column_names(df: DataFrame, columns: Sequence[str | int]) -> list[str]:
    """Resolve columns given by name or zero-based index to their names."""
    return [
        df.columns[column] if isinstance(column, int) else column for column in columns
    ]


def assemble(df: DataFrame, columns: Sequence[str | int]) -> DataFrame:
    """Replace the given columns with a ``features`` vector, keeping only rows where all of them are finite."""
    names = column_names(df, columns)
    vector = F.array(*[F.col(name).cast("double") for name in names])
    return df.filter(_all_finite(names)).withColumn("features", vector).drop(*names)


def get_invalid_rows(df: DataFrame, columns: Sequence[str | int]) -> DataFrame:
    """Return the rows that ``assemble`` filters out."""
    return df.filter(~_all_finite(column_names(df, columns)))


def from_array_column(df: DataFrame, column: str, width: int) -> DataFrame:
    """Use an array column as ``features``, keeping only rows where it has exactly ``width`` values, all finite."""
    valid_df = df.filter((F.size(column) == width) & F.forall(column, is_finite))
    return valid_df.withColumn(
        column, F.col(column).cast("array<double>")
    ).withColumnRenamed(column, "features")


def expand_vector_column(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Replace a vector column with one named column per element."""
    return df.withColumns(
        {name: F.get(column, index) for index, name in enumerate(names)}
    ).drop(column)


def slice_rows(
    df: DataFrame, start: int, stop: int, complement: bool = False
) -> DataFrame:
    """Return the rows with ``start <= row_id < stop``, or those outside that range if ``complement`` is set."""
    in_range = (F.col("row_id") >= start) & (F.col("row_id") < stop)
    return df.filter(~in_range if complement else in_range)


def _all_finite(names: Sequence[str]) -> Column:
    return reduce(operator.and_, [is_finite(F.col(name)) for name in names])
