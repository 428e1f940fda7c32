"""Jobs that maintain Bloom filters of titles and rated pairs, and test membership using only the stored filters."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrank.operators import bloom
from kinrank.operators.bloom import BloomShape
from kinrank.operators.changes import with_change_column
from kinrank.operators.ratings import USER_ITEM_KEY, deduplicate_requests
from kinrank.sources.store import KeyedTable, AppendOnlyTable

# Number of bits per partition of a stored filter.
PARTITION_BITS = 1 << 28


def bloom_build(
    films: DataFrame,
    output: str,
    bits_per_title: int = 8,
    n_hashes: int = 5,
    hash_family: str = "murmur3",
) -> DataFrame:
    """Build a Bloom filter of all catalogue titles, sized by the title count.

    Writes ``filter`` with its size and hash settings.
    """
    return _build_and_write_filter(
        titles_to_elements(films),
        bloom.compute_shape(
            titles_to_elements(films), bits_per_title, n_hashes, hash_family
        ),
        output,
    )


def bloom_add(title_probes: DataFrame, output: str, batch: str) -> DataFrame:
    """Add titles to a stored filter, and return all its words with a ``changed`` flag.

    Updates ``filter``.
    """
    spark = title_probes.sparkSession
    shape = read_filter_shape(spark, output)
    merge_filter(
        bloom.build(titles_to_elements(title_probes), shape), shape, output, batch
    )
    changes = (
        _filter_table(spark, output, shape)
        .changes(batch)
        .withColumn("changed", F.lit(True))
    )
    return with_change_column(
        read_filter_words(spark, output), changes, ["word_idx"], "changed", False
    )


def bloom_contains(title_probes: DataFrame, model: str) -> DataFrame:
    """Check whether each probed title may be present in a stored filter."""
    results = _probe_stored_filter(
        title_probes.select("probe_id", F.col("title").alias("element")), model
    )
    return results.withColumnRenamed("maybe", "maybe_known")


def bloom_build_rated(
    ratings: DataFrame, output: str, bits_per_pair: int = 8, n_hashes: int = 5
) -> DataFrame:
    """Build a Bloom filter of the rated user-item pairs, using 64-bit hashes because it grows with the rating log.

    Writes ``filter`` with its size and hash settings.
    """
    pairs = _with_pair_element(ratings)
    return _build_and_write_filter(
        pairs,
        bloom.compute_shape(
            pairs, bits_per_pair, n_hashes, "xxhash64", bloom.WORD_BITS
        ),
        output,
    )


def bloom_screen_rated(score_requests: DataFrame, model: str) -> DataFrame:
    """Flag the requests that may already be rated, using a stored filter instead of the rating log."""
    results = _probe_stored_filter(
        _with_pair_element(deduplicate_requests(score_requests)), model
    )
    return results.withColumnRenamed("maybe", "maybe_rated")


def merge_filter(words: DataFrame, shape: BloomShape, output: str, batch: str) -> None:
    """Merge a filter into the stored filter, creating it if it does not exist. Fails if the shapes differ."""
    table = _filter_table(words.sparkSession, output, shape).resumed()
    table.upsert(bloom.changed_words(table.read_if_any(like=words), words), batch)


def read_filter_shape(spark: SparkSession, base_path: str) -> BloomShape:
    """Read the size and hash settings of a stored filter."""
    return BloomShape(**AppendOnlyTable(spark, f"{base_path}/filter").settings())


def read_filter_words(spark: SparkSession, base_path: str) -> DataFrame:
    """Read the non-zero words of a stored filter as ``(word_idx, bits, m)``."""
    shape = read_filter_shape(spark, base_path)
    return _with_filter_size(_filter_table(spark, base_path, shape).read(), shape)


def titles_to_elements(df: DataFrame) -> DataFrame:
    """Select ``title`` as the ``element`` column used by the Bloom filter operators."""
    return df.select(F.col("title").alias("element"))


def _filter_table(spark: SparkSession, base_path: str, shape: BloomShape) -> KeyedTable:
    n_partitions = shape.m // PARTITION_BITS + 1
    return KeyedTable(
        spark,
        f"{base_path}/filter",
        ["word_idx"],
        settings=asdict(shape),
        n_partitions=n_partitions,
    )


def _build_and_write_filter(
    elements: DataFrame, shape: BloomShape, output: str
) -> DataFrame:
    return _with_filter_size(
        _filter_table(elements.sparkSession, output, shape).replace(
            bloom.build(elements, shape)
        ),
        shape,
    )


def _probe_stored_filter(probes: DataFrame, base_path: str) -> DataFrame:
    shape = read_filter_shape(probes.sparkSession, base_path)
    return bloom.contains(
        _filter_table(probes.sparkSession, base_path, shape).read(), shape, probes
    ).drop("element")


def _with_filter_size(words: DataFrame, shape: BloomShape) -> DataFrame:
    return words.withColumn("m", F.lit(shape.m).cast("bigint"))


def _with_pair_element(df: DataFrame) -> DataFrame:
    return df.dropna(subset=USER_ITEM_KEY).withColumn(
        "element", F.concat_ws(":", *USER_ITEM_KEY)
    )
