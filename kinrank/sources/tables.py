"""Input table schemas, with batch and streaming readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kinrank.sources.files import FileStore

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating int, ts bigint"
LINES_SCHEMA = "line_no bigint, file_name string, raw_line string"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "new_ratings": RATINGS_SCHEMA,
    "preferences": "line_no bigint, user_id bigint, item_id bigint, rating double",
    "rating_lines": LINES_SCHEMA,
    "catalog_lines": LINES_SCHEMA,
    "movie_lines": LINES_SCHEMA,
    "films": "line_no bigint, item_id bigint, title string",
    "score_requests": "request_id bigint, user_id bigint, item_id bigint, ts bigint",
    "user_pairs": "user_id bigint, other_id bigint",
    "title_probes": "probe_id bigint, title string",
    "specimens": (
        "row_id bigint, sepal_length double, sepal_width double, petal_length double, petal_width double, "
        "species string"
    ),
    "point_cloud": "row_id bigint, x double, y double",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet data at any path with the schema of the named table."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, table_name), table_name)


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select and cast the columns of ``df`` to match the schema of the named table."""
    return df.to(StructType.fromDDL(SCHEMAS[table_name]))


def stream_parquet(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet directory or a single file with the schema of the named table."""
    if FileStore(spark, path).is_file():
        # The file source requires a directory or a glob, so build a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**batch_limit_options(files_per_batch))
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream the named table from ``data_dir``."""
    return stream_parquet(spark, table_path(data_dir, table_name), table_name)


def batch_limit_options(files_per_batch: int | None) -> dict[str, int]:
    """Return the file source options that limit the number of files per micro-batch."""
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
