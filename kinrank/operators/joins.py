"""Skew-resistant equi-joins that stay balanced when one key holds a large share of the rows.

Each join has two strategies. A side within the session's broadcast threshold is broadcast, which makes skew harmless.
Otherwise, skewed keys are detected by counting and then salted. The count scans its input a second time, so pass
tables or cheap projections of them. Salts are derived from a hash of the row's content, never at random, so a retried
task sends every row to the same partition.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FractionalType, MapType, StructType

# A key with more rows than this is split into salt buckets of about this size.
PIECE_ROWS = 2048
MAX_SALT_BUCKETS = 16384

# The list of skewed keys is capped because it is broadcast. Any key beyond the cap holds under 0.01% of the rows.
MAX_SKEWED_KEYS = 10_000

# Bloom filter sizing: keys per 64-bit word, maximum word count (32 MB), and bits that each key sets in its word.
KEYS_PER_WORD = 10
MAX_SIEVE_WORDS = 1 << 22
BITS_PER_KEY = 2


def broadcast_limit(spark: SparkSession) -> int:
    """The bytes that ``spark.sql.autoBroadcastJoinThreshold`` allows."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the planner's size estimate for ``rows`` is within the broadcast threshold. Triggers no job."""
    size_bytes = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size_bytes <= broadcast_limit(rows.sparkSession)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_as_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, where any key may be skewed, to a lookup ``table`` with only a few rows per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. When chaining lookups, pass the original DataFrame
    as ``keys_as_in`` so that skew detection does not recompute the earlier joins.
    """
    on = list(on)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), on, how)
    skewed_keys = _find_skewed_keys(
        rows if keys_as_in is None else keys_as_in, on, "_pieces"
    )
    return (
        _add_salt(rows, skewed_keys, on)
        .join(_replicate_per_salt(table, skewed_keys, on), [*on, "_piece"], how)
        .drop("_piece")
    )


def lookup_packed(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    pack: Callable[[DataFrame, list[str]], DataFrame],
    tasks: int,
) -> DataFrame:
    """Run an inner ``lookup_join`` on ``table`` aggregated by ``pack`` to one row per key, shuffling it only once."""
    on, salted_keys = list(on), [*on, "_piece"]
    skewed_keys = _find_skewed_keys(rows, on, "_pieces")
    packed = pack(
        _replicate_per_salt(table, skewed_keys, on).repartition(tasks, *salted_keys),
        salted_keys,
    )
    return (
        _add_salt(rows, skewed_keys, on)
        .repartition(tasks, *salted_keys)
        .join(packed.hint("merge"), salted_keys)
        .drop("_piece")
    )


def prefilter_by_broadcast(
    table: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop rows of a large table that cannot match a small batch of keys, if a broadcast semi-join is possible."""
    keys = keys.select(*on)
    if fits_broadcast(table) or not fits_broadcast(keys):
        return table
    return table.join(F.broadcast(keys.distinct()), list(on), "left_semi").select(
        *table.columns
    )


def prefilter_by_keys(
    table: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Like ``prefilter_by_broadcast``, but eagerly build a Bloom filter if the keys are too large to broadcast."""
    may_match = _build_bloom_predicate(table, keys, list(on))
    return (
        prefilter_by_broadcast(table, keys, on)
        if may_match is None
        else table.filter(may_match)
    )


def join_batch(
    table: DataFrame, batch: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join a large table to a batch (``left`` or ``left_anti``), skipping the shuffle for rows that cannot match."""
    on = list(on)
    may_match = _build_bloom_predicate(table, batch, on)
    if may_match is None:
        return table.join(batch, on, how)
    return (
        table.filter(may_match)
        .join(batch, on, how)
        .unionByName(table.filter(~may_match), allowMissingColumns=True)
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], grouped_by: Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join, whose output may be far larger than its inputs.

    If ``right`` is broadcast, ``left`` is first repartitioned by ``grouped_by``, the caller's aggregation keys, so the
    output needs no shuffle. Otherwise skewed keys are salted on both sides, forming a grid of separately joined tiles.
    """
    on, spark = list(on), left.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Set partition counts explicitly, or AQE would coalesce partitions based on their small size before the join.
    if fits_broadcast(right):
        # At the configured count, Spark may drop this shuffle in favour of an earlier one, which AQE can still coalesce.
        n_partitions = (
            2 * parallelism if parallelism == shuffle_partitions else parallelism
        )
        return left.repartition(n_partitions, *grouped_by).join(F.broadcast(right), on)

    right = prefilter_by_broadcast(right, left, on)
    left_skewed_keys = _find_skewed_keys(left, on, "_height")
    right_skewed_keys = _find_skewed_keys(right, on, "_width")
    salted_keys = [*on, "_row", "_column"]
    n_partitions = max(parallelism, shuffle_partitions)

    def salt_and_repartition(
        side: DataFrame, left_salt: Column, right_salt: Column
    ) -> DataFrame:
        with_salt_counts = side.join(left_skewed_keys, on, "left").join(
            right_skewed_keys, on, "left"
        )
        return with_salt_counts.select(
            *side.columns, left_salt.alias("_row"), right_salt.alias("_column")
        ).repartition(n_partitions, *salted_keys)

    salted_left = salt_and_repartition(
        left, _row_salt(left, "_height"), _explode_salts("_width")
    )
    salted_right = salt_and_repartition(
        right, _explode_salts("_height"), _row_salt(right, "_width")
    )
    return salted_left.join(salted_right.hint("merge"), salted_keys).drop(
        "_row", "_column"
    )


def repartition_with_salt(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Repartition by key, salting skewed keys, ahead of an aggregation whose state is wider than the input rows."""
    if fits_broadcast(rows):
        return rows.repartition(*on)
    with_salt_counts = rows.join(
        _find_skewed_keys(rows, list(on), "_pieces"), list(on), "left"
    )
    return with_salt_counts.repartition(*on, _row_salt(rows, "_pieces")).select(
        *rows.columns
    )


def _build_bloom_predicate(
    table: DataFrame, keys: DataFrame, on: list[str]
) -> Column | None:
    """Build a blocked Bloom filter predicate (Putze et al., 2007) with no false negatives and few false positives.

    Return ``None`` if either side can be broadcast, if equal keys may hash differently, or if most rows would pass.
    """
    keys = keys.select(*on)
    if (
        fits_broadcast(table)
        or fits_broadcast(keys)
        or keys.dtypes != table.select(*on).dtypes
    ):
        return None
    n_keys = keys.count()
    if n_keys > 64 * MAX_SIEVE_WORDS or 2 * n_keys > table.count():
        return None

    n_words = min(math.ceil((n_keys + 1) / KEYS_PER_WORD), MAX_SIEVE_WORDS)
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(F.shiftright(key_hash, 6 * BITS_PER_KEY), F.lit(n_words)).cast(
        "int"
    )
    one = F.lit(1).cast("bigint")
    shifts = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (F.call_function("shiftleft", one, shift) for shift in shifts),
    )
    word_indices, word_values = (
        keys.groupBy(word_index).agg(F.bit_or(mask)).toArrow().columns
    )
    words = np.zeros(n_words, np.int64)
    words[word_indices.to_numpy()] = word_values.to_numpy()
    broadcast_words = table.sparkSession.sparkContext.broadcast(words)

    @F.arrow_udf("bigint")
    def lookup_words(indices: pa.Array) -> pa.Array:
        return pa.array(broadcast_words.value[indices.to_numpy()])

    return lookup_words(word_index).bitwiseAND(mask) == mask


def _find_skewed_keys(rows: DataFrame, on: list[str], pieces: str) -> DataFrame:
    key_counts = (
        rows.groupBy(*on)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > PIECE_ROWS)
    )
    top_keys = key_counts.orderBy(F.desc("_rows"), *on).limit(MAX_SKEWED_KEYS)
    n_salts = F.least(F.ceil(F.col("_rows") / PIECE_ROWS), F.lit(MAX_SALT_BUCKETS))
    return F.broadcast(top_keys.select(*on, n_salts.cast("int").alias(pieces)))


def _add_salt(rows: DataFrame, crowded: DataFrame, on: list[str]) -> DataFrame:
    """Add a salt column. Rows with a null key never match, so they are spread over the maximum number of buckets."""
    n_salts = F.when(
        reduce(operator.or_, map(F.isnull, on)), MAX_SALT_BUCKETS
    ).otherwise(F.col("_pieces"))
    with_salt_counts = rows.join(crowded, on, "left").withColumn("_pieces", n_salts)
    return with_salt_counts.select(
        *rows.columns, _row_salt(rows, "_pieces").alias("_piece")
    )


def _replicate_per_salt(
    table: DataFrame, crowded: DataFrame, on: list[str]
) -> DataFrame:
    return table.join(crowded, on, "left").select(
        *table.columns, _explode_salts("_pieces").alias("_piece")
    )


def _row_salt(rows: DataFrame, pieces: str) -> Column:
    return F.pmod(
        F.xxhash64(*_deterministic_fields(rows.schema)), F.nvl(pieces, F.lit(1))
    ).cast("int")


def _deterministic_fields(schema: StructType) -> Iterator[str]:
    """Yield field paths, skipping fractional, array and map types, whose last digits or order can change on retry."""
    for field in schema:
        escaped_name = field.name.replace("`", "``")
        if isinstance(field.dataType, StructType):
            yield from (
                f"`{escaped_name}`.{nested_path}"
                for nested_path in _deterministic_fields(field.dataType)
            )
        elif not isinstance(field.dataType, (FractionalType, ArrayType, MapType)):
            yield f"`{escaped_name}`"


def _explode_salts(pieces: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.nvl(pieces, F.lit(1)) - 1))
