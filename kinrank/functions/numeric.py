"""Small numeric expressions shared by the operators."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare scores at nine decimal places so that floating-point summation order cannot affect a ranking.
RANKING_SCALE = 1e9


def is_finite(value: Column) -> Column:
    """Return true unless the value is null, NaN or infinite. Spark sorts NaN above infinity."""
    return value.isNotNull() & (F.abs(value.cast("double")) < math.inf)


def round_for_ranking(value: Column) -> Column:
    """Round to nine decimal places, avoiding the decimal arithmetic that makes ``round`` slow."""
    return F.rint(value * RANKING_SCALE) / RANKING_SCALE


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
