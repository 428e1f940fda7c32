"""Line parsers for rating, preference and catalogue files.

Each parser preserves the line number, file name and raw text, and adds the typed fields and a rejection ``reason``
that is null for valid lines. Fields are not trimmed or unquoted.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrank.functions.parsing import is_integer, parse_decimal, parse_integer

LINE_COLUMNS = ("line_no", "file_name", "raw_line")
RATING_FIELDS = ("user_id", "item_id", "rating", "ts")

# The field separators of the two catalogue formats.
PIPE = "|"
DOUBLE_COLON = "::"


def parse_ratings(lines: DataFrame, need_time: bool = False) -> DataFrame:
    """Parse tab-separated integers: user, item, rating and an optional timestamp. Trailing tabs are allowed.

    ``reason`` is ``blank``, ``too_few_fields``, ``not_integer`` or ``out_of_range``. For the last two, ``field_no`` is
    the 1-based position of the first invalid field.
    """
    min_fields = 4 if need_time else 3
    fields = F.split(F.rtrim("raw_line", F.lit("\t")), "\t")
    first_non_integer = F.array_position(F.transform(fields, is_integer), False)
    first_out_of_range = F.array_position(
        F.transform(fields, lambda field: F.isnull(parse_integer(field))), True
    )
    # Fast path: one regex accepts typical lines, whose numbers are too short to overflow. Others are checked per field.
    matches_fast_path = F.col("raw_line").rlike(
        rf"\A[0-9]{{1,18}}(\t[0-9]{{1,18}}){{{min_fields - 1},3}}\z"
    )
    error = (
        F.when(matches_fast_path, None)
        .when(_is_blank(), _error_struct("blank"))
        .when(F.size(fields) < min_fields, _error_struct("too_few_fields"))
        .when(first_non_integer > 0, _error_struct("not_integer", first_non_integer))
        .when(first_out_of_range > 0, _error_struct("out_of_range", first_out_of_range))
    )
    typed_columns = [
        F.get("fields", position).try_cast("bigint").alias(name)
        for position, name in enumerate(RATING_FIELDS)
    ]
    validated_df = lines.withColumns({"fields": fields, "fault": error})
    return validated_df.select(
        *LINE_COLUMNS, *typed_columns, "fault.reason", "fault.field_no"
    )


def parse_preferences(lines: DataFrame) -> DataFrame:
    """Parse a user, item and possibly fractional rating, separated by tabs or commas. Extra fields are ignored.

    Empty lines and comment lines starting with ``#`` are skipped.
    """
    line, fields = F.col("raw_line"), F.col("fields")
    fields_df = lines.filter((line != "") & ~line.startswith("#")).withColumn(
        "fields", F.split(line, "[\t,]", 4)
    )
    typed_df = fields_df.withColumns(
        {
            "user_id": parse_integer(F.get(fields, 0)),
            "item_id": parse_integer(F.get(fields, 1)),
            "rating": parse_decimal(F.get(fields, 2)),
        }
    )
    reason = (
        F.when(F.size(fields) < 3, "too_few_fields")
        .when(F.isnull("user_id") | F.isnull("item_id"), "bad_id")
        .when(F.isnull("rating"), "bad_rating")
    )
    return typed_df.select(
        *LINE_COLUMNS, "user_id", "item_id", "rating", reason.alias("reason")
    )


def parse_catalog(lines: DataFrame, separator: str = PIPE) -> DataFrame:
    """Parse an item id and a title. Extra fields are ignored, and a missing or empty title becomes null."""
    fields = F.split("raw_line", re.escape(separator), 3)
    typed_df = lines.select(
        *LINE_COLUMNS,
        parse_integer(F.get(fields, 0)).alias("item_id"),
        F.nullif(F.get(fields, 1), F.lit("")).alias("title"),
    )
    return typed_df.withColumn(
        "reason", F.when(_is_blank(), "blank").when(F.isnull("item_id"), "bad_id")
    )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the line number and typed fields of each valid line."""
    return parsed_df.filter(F.isnull("reason")).drop(
        "file_name", "raw_line", "reason", "field_no"
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text and rejection reason."""
    return parsed_df.filter(F.isnotnull("reason")).drop(*RATING_FIELDS, "title")


def _is_blank() -> Column:
    return F.isnull("raw_line") | (F.btrim("raw_line", F.lit(" \t")) == "")


def _error_struct(reason: str, field_no: Column | None = None) -> Column:
    return F.struct(
        F.lit(reason).alias("reason"), F.lit(field_no).cast("int").alias("field_no")
    )
