"""Read text files as numbered lines: ``(line_no, file_name, raw_line)``.

In several formats a later line overrides an earlier one, so line order must be preserved. Files are ordered by path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinrank.session import materialise
from kinrank.sources.tables import batch_limit_options, read_parquet, stream_parquet

TEXT_SCHEMA = "value string"

# Encodings that Spark can decode and that have a single-byte line terminator, which keeps files splittable.
ENCODINGS = ("UTF-8", "ISO-8859-1", "US-ASCII")


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read the text files at ``path`` as numbered lines. A ``.parquet`` path must hold already numbered lines."""
    if _is_parquet_path(path):
        return read_parquet(spark, path, "rating_lines")
    return number_lines(
        _with_file_metadata(spark.read.schema(TEXT_SCHEMA).text(path), encoding)
    )


def stream_lines(
    spark: SparkSession,
    path: str,
    encoding: str = "UTF-8",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream lines from incoming files. For text files, the caller must apply ``number_lines`` to each micro-batch."""
    if _is_parquet_path(path):
        return stream_parquet(spark, path, "rating_lines", files_per_batch)
    reader = spark.readStream.schema(TEXT_SCHEMA).options(
        **batch_limit_options(files_per_batch)
    )
    return _with_file_metadata(reader.text(path), encoding)


def number_lines(lines_df: DataFrame, first: int = 1) -> DataFrame:
    """Assign line numbers in file order without a global sort. The input must come directly from a file scan.

    A task reads a file split sequentially, so ids within a split are consecutive. Only the line counts, one row per
    split, are sorted and summed to get each split's offset.
    """
    split_key = ["file_path", "split_start"]
    scanned_df = materialise(
        lines_df.withColumn("scan_id", F.monotonically_increasing_id())
    )
    split_sizes_df = scanned_df.groupBy(*split_key).agg(
        F.min("scan_id").alias("first_id"), F.count("*").alias("n_lines")
    )
    lines_before = F.sum("n_lines").over(Window.orderBy(*split_key)) - F.col("n_lines")
    offsets_df = split_sizes_df.select(
        *split_key, (lines_before + first - F.col("first_id")).alias("shift")
    )
    line_no = (F.col("scan_id") + F.col("shift")).alias("line_no")
    return scanned_df.join(materialise(offsets_df), split_key).select(
        line_no, "file_name", "raw_line"
    )


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _with_file_metadata(text_df: DataFrame, encoding: str) -> DataFrame:
    if encoding.upper() not in ENCODINGS:
        raise ValueError(f"unsupported encoding {encoding!r}; choose from {ENCODINGS}")
    raw = F.col("value")
    line = (
        F.make_valid_utf8(raw)
        if encoding.upper() == "UTF-8"
        else F.decode(raw.cast("binary"), encoding)
    )
    return text_df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_name").alias("file_name"),
        line.alias("raw_line"),
    )
