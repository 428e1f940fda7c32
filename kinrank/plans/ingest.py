"""Jobs that parse raw text lines into typed tables. Invalid lines are quarantined with their file name and raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrank.operators import splits
from kinrank.operators.catalog import get_latest_titles
from kinrank.operators.changes import with_change_column, with_outcome
from kinrank.operators.ranking import get_latest_records
from kinrank.operators.ratings import LINE_ORDER, USER_ITEM_KEY
from kinrank.session import run_in_parallel, materialise
from kinrank.sources.formats import (
    PIPE,
    get_valid_records,
    parse_catalog,
    parse_preferences,
    parse_ratings,
    get_rejected_lines,
)
from kinrank.sources.store import KeyedTable, AppendOnlyTable, save, save_tables


class InvalidLineError(ValueError):
    """Raised when a load in strict mode encounters an invalid line."""


def first_lines(lines: DataFrame, n: int = 1) -> DataFrame:
    """Return the first ``n`` lines of the input text files, to preview their format."""
    return lines.orderBy("line_no").limit(n)


def load_rating_files(
    rating_lines: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Load tab-separated rating files into a typed table, assigning each row to a fold.

    Writes ``ratings`` and ``quarantine``. In strict mode, an invalid line fails the job before anything is written.
    """
    parsed = parse_ratings(rating_lines)
    if strict and (
        invalid_line := get_rejected_lines(parsed).orderBy("line_no").first()
    ):
        raise InvalidLineError(
            f"line {invalid_line.line_no}, in {invalid_line.file_name}, is {invalid_line.reason}: {invalid_line.raw_line!r}"
        )
    return save_tables(
        output,
        ratings=splits.assign_fold(get_valid_records(parsed)),
        quarantine=get_rejected_lines(parsed),
    )["ratings"]


def validate_rating_files(rating_lines: DataFrame, output: str) -> DataFrame:
    """Report every invalid rating line, with the rejection reason and the field that failed validation.

    Writes ``faults``.
    """
    return save(get_rejected_lines(parse_ratings(rating_lines)), f"{output}/faults")


def split_rating_files(rating_lines: DataFrame, output: str) -> DataFrame:
    """Split rating files into train and test sets by the last digit of the timestamp, and return line counts per file.

    Writes ``train``, ``test`` and ``quarantine``.
    """
    parsed = materialise(parse_ratings(rating_lines, need_time=True))
    save_tables(output, **route_lines(parsed))
    split_label = F.when(F.isnull("reason"), F.col("split")).otherwise("rejected")
    counts = [
        F.count_if(F.col("side") == name).alias(f"n_{name}")
        for name in ("train", "test", "rejected")
    ]
    labelled = splits.split_by_fold(parsed).select(
        "file_name", split_label.alias("side")
    )
    return labelled.groupBy("file_name").agg(F.count("*").alias("n_lines"), *counts)


def route_lines(parsed: DataFrame) -> dict[str, DataFrame]:
    """Route every parsed rating line to exactly one of ``train``, ``test`` and ``quarantine``."""
    return {
        **splits.sides(splits.split_by_fold(get_valid_records(parsed)))._asdict(),
        "quarantine": get_rejected_lines(parsed),
    }


def load_current_ratings(
    rating_lines: DataFrame, output: str, need_time: bool = False
) -> DataFrame:
    """Load tab-separated rating files and deduplicate by user and item, keeping the last line.

    Writes ``ratings`` and ``quarantine``.
    """
    parsed = parse_ratings(rating_lines, need_time)
    latest = get_latest_records(
        get_valid_records(parsed), USER_ITEM_KEY, LINE_ORDER
    ).withColumn("rating", F.col("rating").cast("double"))
    return save_tables(output, ratings=latest, quarantine=get_rejected_lines(parsed))[
        "ratings"
    ]


def load_preference_files(rating_lines: DataFrame, output: str) -> DataFrame:
    """Load comma- or tab-separated preference files and deduplicate by user and item, keeping the last line.

    Writes ``preferences`` and ``quarantine``. Comments and empty lines are skipped, not quarantined.
    """
    parsed = parse_preferences(rating_lines)
    latest = get_latest_records(
        get_valid_records(parsed).select(*USER_ITEM_KEY, "rating", "line_no"),
        USER_ITEM_KEY,
        LINE_ORDER,
        count_as="n_lines",
    )
    return save_tables(
        output, preferences=latest, quarantine=get_rejected_lines(parsed)
    )["preferences"]


def load_catalog(
    catalog_lines: DataFrame, output: str, separator: str = PIPE
) -> DataFrame:
    """Load catalogue files and deduplicate by item id, keeping the title from the last line.

    Writes ``catalog`` and ``catalog_quarantine``.
    """
    parsed = parse_catalog(catalog_lines, separator)
    return save_tables(
        output,
        catalog=get_latest_titles(get_valid_records(parsed)),
        catalog_quarantine=get_rejected_lines(parsed),
    )["catalog"]


def merge_catalog(
    catalog_lines: DataFrame, output: str, batch: str, separator: str = PIPE
) -> DataFrame:
    """Upsert catalogue files into the stored titles, and report the outcome for every item.

    Updates ``titles`` and ``title_quarantine``.
    """
    spark = catalog_lines.sparkSession
    key = ["item_id"]
    parsed = parse_catalog(catalog_lines, separator)
    table = KeyedTable(spark, f"{output}/titles", key).resumed()
    titles = get_latest_titles(get_valid_records(parsed)).select("item_id", "title")
    changed = with_outcome(titles, table.read_if_any(like=titles), key).filter(
        F.col("outcome") != "unchanged"
    )
    run_in_parallel(
        spark,
        lambda: table.upsert(changed, batch, notes=["outcome"]),
        lambda: AppendOnlyTable(spark, f"{output}/title_quarantine").append(
            get_rejected_lines(parsed), batch
        ),
    )
    return with_change_column(
        table.read(), table.changes(batch), key, "outcome", "unchanged"
    )
