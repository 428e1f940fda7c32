"""Balance shards by bytes, tokens and rows using dot-product vector bin packing (Panigrahy et al., 2011).

Identical texts form a group, whose demand is its share of the corpus in each of the three measures. Groups are assigned
largest first. Among the shards with enough byte capacity, each group goes to the one whose remaining capacity has the
highest dot product with its demand.

The heuristic is sequential, so it is parallelised over hash buckets (lanes) of a few thousand groups, each with its own
share of the remaining capacity. Groups are processed in tiers of decreasing demand. The tier with the largest demands
fits in one bucket, and each later tier uses the capacity left by earlier ones, so small groups offset the imbalance
from large ones. Only per-shard loads are collected to the driver between tiers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrank.llm.text import flatten_row_struct, text_or_empty, word_count
from kinrank.operators.joins import lookup_join
from kinrank.operators.ordering import with_running_totals
from kinrank.session import materialise

MEASURES = ("bytes", "tokens", "rows")
LANE_GROUPS_PER_SHARD = 256

# Demands within a tier differ by at most this factor, so no group exceeds its bucket's share of a shard.
TIER_RATIO = 64

# A shard may exceed its byte capacity by this fraction, which lets the smallest documents balance the row counts.
BYTE_TOLERANCE = 0.002


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    tokens: Column | None = None,
    carry: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Return the ``carry`` columns of every document with its ``shard``, from 0 to ``n_shards - 1``.

    A document's size is its UTF-8 byte length plus one, and ``tokens`` defaults to its word count. Identical texts
    always share a shard. If they, or one very long text, exceed an even share of the bytes, the remaining documents
    are spread evenly over the other shards.

    Null text is treated as empty and a null token count as 0. Duplicate rows and rows with null ids are all assigned.
    Ties go to the lowest shard, and the result does not depend on the partitioning. Any existing ``shard`` column is
    replaced, and empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    text = text_or_empty()
    rows = docs.select(
        F.struct(*carry).alias("row"),
        F.unhex(F.sha2(text, 256)).alias("group"),
        (F.octet_length(text).cast("long") + 1).alias("bytes"),
        F.greatest(
            word_count(text) if tokens is None else tokens.cast("long"), F.lit(0)
        ).alias("tokens"),
        F.lit(1).alias("rows"),
    )
    groups = materialise(rows.groupBy("group").agg(*_sum_measures()))
    totals = np.array(
        [total or 1 for total in groups.agg(*_sum_measures()).first()], float
    )
    assigned = lookup_join(
        rows.select("row", "group"), _place_groups(groups, totals, n_shards), ["group"]
    )
    return flatten_row_struct(assigned, {"shard": F.col("shard")})


def assign_slots(sharded: DataFrame) -> DataFrame:
    """Add ``slot``, the zero-based row number within each shard, ordered by ``doc_id`` with nulls first."""
    rows = materialise(sharded.select(F.struct("*").alias("row"), "shard", "doc_id"))
    return flatten_row_struct(
        with_running_totals(rows, ["doc_id"], {"slot": F.lit(1)}, by=["shard"]),
        {"slot": F.col("slot")},
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to the new directory ``path``, with files and rows in slot order."""
    ordered = sharded.repartitionByRange("shard", "doc_id").sortWithinPartitions(
        "shard", "doc_id"
    )
    ordered.write.partitionBy("shard").parquet(path)


def place_by_dot_product(demands: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Assign each row of ``demands`` to a bin, given one ``capacity`` row per bin. The first measure is a constraint.

    Measures are normalised by the total unassigned demand, so a measure with little demand left has more weight. An
    item that fits in no bin goes to the bin with the most remaining capacity in the first measure.
    """
    capacity = capacity.copy()
    bins = np.empty(len(demands), np.int32)
    order = np.argsort(-demands.sum(axis=1), kind="stable")
    slack = BYTE_TOLERANCE * capacity[:, 0]
    remaining_demand = demands[order][::-1].cumsum(axis=0)[::-1]
    for item, scale in zip(
        order, np.where(remaining_demand > 0, remaining_demand, 1) ** -2.0
    ):
        demand = demands[item]
        fits = capacity[:, 0] + slack >= demand[0]
        bins[item] = (
            np.where(fits, capacity @ (demand * scale), -np.inf)
            if fits.any()
            else capacity[:, 0]
        ).argmax()
        capacity[bins[item]] -= demand
    return bins


def _place_groups(groups: DataFrame, totals: np.ndarray, n_shards: int) -> DataFrame:
    groups_per_bucket = LANE_GROUPS_PER_SHARD * n_shards
    demand = F.greatest(*(F.col(name) / total for name, total in zip(MEASURES, totals)))
    tiered = groups.withColumn(
        "tier",
        F.greatest(
            F.ceil(-F.log(float(TIER_RATIO), demand * groups_per_bucket)), F.lit(0)
        ),
    )

    capacity = np.full((n_shards, len(MEASURES)), 1 / n_shards)
    tier_assignments = []
    for tier, n_groups in sorted(tiered.groupBy("tier").count().collect()) or [(0, 0)]:
        n_buckets = math.ceil(n_groups / groups_per_bucket) if tier else 1
        tier_assignments.append(
            _place_tier(
                tiered.filter(F.col("tier") == tier), n_buckets, totals, capacity
            )
        )
        for shard, *load in (
            tier_assignments[-1].groupBy("shard").agg(*_sum_measures()).collect()
        ):
            capacity[shard] -= load / totals
    return reduce(lambda acc, df: acc.union(df), tier_assignments).select(
        "group", "shard"
    )


def _place_tier(
    groups: DataFrame, n_buckets: int, totals: np.ndarray, capacity: np.ndarray
) -> DataFrame:
    free_capacity = np.maximum(capacity, np.finfo(float).tiny)
    capacity_shares = free_capacity / free_capacity.sum(axis=0)

    def place_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.select(["group", *MEASURES]).sort_by("group")
        demands = (
            np.column_stack([bucket[name].to_numpy() for name in MEASURES]) / totals
        )
        return bucket.append_column(
            "shard",
            pa.array(
                place_by_dot_product(demands, capacity_shares * demands.sum(axis=0))
            ),
        )

    schema = "group binary, bytes bigint, tokens bigint, rows bigint, shard int"
    buckets = groups.groupBy(F.pmod(F.xxhash64("group"), F.lit(n_buckets)))
    return materialise(buckets.applyInArrow(place_bucket, schema))


def _sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in MEASURES]
