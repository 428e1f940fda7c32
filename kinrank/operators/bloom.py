"""Bloom filters (Bloom, 1970) stored as tables of 64-bit words, so that a filter need not fit on a single machine."""

from __future__ import annotations

import operator
import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrank.functions.hashing import seeded_hashes
from kinrank.operators import grid
from kinrank.operators.joins import broadcast_limit, lookup_join, prefilter_by_broadcast
from kinrank.session import materialise

WORD_BITS = 64


@dataclass(frozen=True)
class BloomShape:
    """A filter's size ``m`` in bits and its hash settings. Only filters with the same shape can be merged."""

    m: int
    n_hashes: int = 5
    hash_family: str = "murmur3"

    def __post_init__(self) -> None:
        if self.m < 0:
            raise ValueError(f"a filter cannot have {self.m} bits")
        if self.hash_family == "murmur3" and self.m > 2**32:
            warnings.warn(
                "a 32-bit hash reaches only 2**32 of the bits; prefer the xxhash64 family",
                stacklevel=3,
            )


def compute_shape(
    elements: DataFrame,
    bits_per_element: int,
    n_hashes: int = 5,
    hash_family: str = "murmur3",
    multiple_of: int = 1,
) -> BloomShape:
    """Size a filter by the number of distinct non-null values in the ``element`` column."""
    m = elements.agg(F.count_distinct("element")).first()[0] * bits_per_element
    return BloomShape(m + -m % multiple_of, n_hashes, hash_family)


def build(elements: DataFrame, shape: BloomShape) -> DataFrame:
    """Build a filter from the non-null ``element`` values and return its non-zero words as ``(word_idx, bits)``."""
    bits = _explode_bit_positions(elements.select("element").dropna(), shape).dropna(
        subset="word_idx"
    )
    return bits.groupBy("word_idx").agg(F.bit_or("bit").alias("bits"))


def changed_words(words: DataFrame, additions: DataFrame) -> DataFrame:
    """Return the words that change when a filter of the same shape is merged in, with their new bits."""
    old_words = prefilter_by_broadcast(
        words, additions, ["word_idx"]
    ).withColumnRenamed("bits", "old_bits")
    joined = additions.join(old_words, "word_idx", "left").fillna(0, "old_bits")
    merged_bits = F.col("bits").bitwiseOR(F.col("old_bits"))
    return joined.filter(merged_bits != F.col("old_bits")).select(
        "word_idx", merged_bits.alias("bits")
    )


def contains(words: DataFrame, shape: BloomShape, probes: DataFrame) -> DataFrame:
    """Add ``maybe`` to distinct probe rows: false if their ``element`` is definitely absent, null if it is null.

    A filter within the session's broadcast limit is broadcast as one bit array. Otherwise, the probes are joined to
    its words.
    """
    if 0 < shape.m // 8 <= broadcast_limit(probes.sparkSession):
        return _probe_per_row(words, shape, probes)
    probe_bits = lookup_join(_explode_bit_positions(probes, shape), words, ["word_idx"])
    is_set = F.nvl("bits", F.lit(0)).bitwiseAND(F.nvl("bit", F.lit(0))) != 0
    return probe_bits.groupBy(*probes.columns).agg(
        F.bool_and(F.when(F.isnotnull("element"), is_set)).alias("maybe")
    )


def error_sweep(
    elements: DataFrame,
    probes: DataFrame,
    bits_per_element: Sequence[int],
    hash_counts: Sequence[int],
) -> DataFrame:
    """Count the set bits and false positives of a filter for each size and hash count.

    Returns ``(bits_per_element, n_hashes, m, bits_set, n_absent, n_false_positive)``. Every element is hashed once.
    Filters of the same size share a table that stores the lowest seed that sets each bit.
    """
    combined = (
        elements.select("element", F.lit(True).alias("held"))
        .union(probes.select("element", F.lit(False)))
        .dropna()
    )
    distinct = combined.groupBy("element").agg(F.bool_or("held").alias("held"))
    hashed = materialise(
        distinct.withColumn("hashes", seeded_hashes(F.col("element"), max(hash_counts)))
    )
    n_present, n_absent = hashed.agg(
        F.count_if("held"), F.count_if(~F.col("held"))
    ).first()

    m = F.col("bits_per_element") * F.lit(n_present).cast("bigint")
    grid_keys = ["bits_per_element", "n_hashes"]
    bits = grid.for_each(hashed, bits_per_element=bits_per_element)
    bits = bits.select("*", F.posexplode("hashes").alias("seed", "hash"))
    bits = bits.withColumn("position", _bit_position(F.col("hash"), m)).dropna(
        subset="position"
    )
    filters = (
        bits.filter("held")
        .groupBy("bits_per_element", "position")
        .agg(F.min("seed").alias("set_by"))
    )
    is_set = F.nvl(F.col("set_by") < F.col("n_hashes"), F.lit(False))
    set_bit_counts = (
        grid.for_each(filters, n_hashes=hash_counts)
        .groupBy(*grid_keys)
        .agg(F.count_if(is_set).alias("bits_set"))
    )

    probe_bits = bits.filter(~F.col("held")).join(
        filters, ["bits_per_element", "position"], "left"
    )
    probe_bits = grid.for_each(probe_bits, n_hashes=hash_counts).filter(
        F.col("seed") < F.col("n_hashes")
    )
    probe_results = probe_bits.groupBy(*grid_keys, "element").agg(
        F.bool_and(is_set).alias("maybe")
    )
    false_positives = probe_results.groupBy(*grid_keys).agg(
        F.count_if("maybe").alias("n_false_positive")
    )

    summary = grid.complete(
        set_bit_counts.join(false_positives, grid_keys, "left"),
        bits_per_element=bits_per_element,
        n_hashes=hash_counts,
    )
    n_absent_col = F.lit(n_absent).cast("bigint").alias("n_absent")
    return summary.select(
        *grid_keys, m.alias("m"), "bits_set", n_absent_col, "n_false_positive"
    )


def _probe_per_row(words: DataFrame, shape: BloomShape, probes: DataFrame) -> DataFrame:
    zero_words = words.sparkSession.range(
        shape.m // WORD_BITS + 1, numPartitions=1
    ).select("id", F.lit(0).cast("bigint"))
    grouped_words = (
        words.select("word_idx", "bits")
        .union(zero_words)
        .coalesce(1)
        .groupBy("word_idx")
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("word_idx", "bits")))["bits"]
    bit_array = (
        grouped_words.agg(F.bit_or("bits").alias("bits")).agg(sorted_words).scalar()
    )

    def is_set(seed: int) -> Column:
        position = _bit_position(F.col("_hashes")[seed], F.lit(shape.m))
        return (
            F.getbit(
                bit_array[F.floor(position / WORD_BITS)],
                (position % WORD_BITS).cast("int"),
            )
            == 1
        )

    hashed = probes.withColumn(
        "_hashes", seeded_hashes(F.col("element"), shape.n_hashes, shape.hash_family)
    )
    might_contain = F.when(
        F.isnotnull("element"),
        reduce(operator.and_, map(is_set, range(shape.n_hashes))),
    )
    return hashed.select(*probes.columns, might_contain.alias("maybe"))


def _bit_position(hash_value: Column, m: Column) -> Column:
    """Map a hash to a bit position, or to null if the filter has zero bits."""
    return F.pmod(hash_value, F.nullif(m.cast("bigint"), F.lit(0)))


def _explode_bit_positions(df: DataFrame, shape: BloomShape) -> DataFrame:
    """Explode each row into one row per hash, with its ``word_idx`` and the ``bit`` mask within that word."""
    hashes = seeded_hashes(F.col("element"), shape.n_hashes, shape.hash_family)
    hashed = df.withColumn("hashes", hashes).select(
        *df.columns, F.explode_outer("hashes").alias("hash")
    )
    positions = hashed.withColumn(
        "position", _bit_position(F.col("hash"), F.lit(shape.m))
    )
    return positions.select(
        *df.columns,
        F.expr(f"position div {WORD_BITS}").alias("word_idx"),
        F.expr(f"shiftleft(1L, int(position % {WORD_BITS}))").alias("bit"),
    )
