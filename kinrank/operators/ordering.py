"""Running totals over tables and groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from kinrank.session import materialise


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each entry in ``totals`` with its sum over the preceding rows of the same ``by`` group.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned and summed within each
    partition, and only the partition totals are accumulated across a group. The ``by`` columns must not be null.
    """
    partitioned = materialise(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    keys = [*by, "_range"]
    group_window = Window.partitionBy(*by).orderBy("_range")
    partition_window = Window.partitionBy(*keys).orderBy(*order_by)

    partition_totals = partitioned.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    offsets = partition_totals.select(
        *keys,
        *(
            _sum_preceding(F.col(name), group_window).alias(f"_{name}")
            for name in totals
        ),
    )
    running_totals = (
        (F.col(f"_{name}") + _sum_preceding(value, partition_window)).alias(name)
        for name, value in totals.items()
    )
    return partitioned.join(offsets, keys).select(*df.columns, *running_totals)


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
