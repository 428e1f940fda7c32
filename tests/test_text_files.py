"""Tests for ingesting text files from disk. All input lines, including the malformed ones, are synthetic."""

from __future__ import annotations

import gzip

import pytest

from kinrank.plans import ingest
from kinrank.sources.formats import DOUBLE_COLON
from kinrank.sources.store import AppendOnlyTable, load
from kinrank.sources.text import read_lines
from tests.compare import assert_rows


@pytest.fixture
def lines_of(spark, tmp_path_factory):
    def create_lines_df(*contents: bytes, encoding: str = "UTF-8"):
        input_dir = tmp_path_factory.mktemp("text")
        for file_index, content in enumerate(contents):
            (input_dir / f"{file_index}.txt").write_bytes(content)
        return read_lines(spark, str(input_dir), encoding)

    return create_lines_df


def test_lines_are_numbered_in_reading_order_across_splits_and_files(spark, tmp_path):
    lines = [f"line {line_no}" for line_no in range(1, 901)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:100]))
    (tmp_path / "b.txt").write_bytes("\r\n".join(lines[100:800]).encode())
    (tmp_path / "c.txt.gz").write_bytes(gzip.compress("\n".join(lines[800:]).encode()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        lines_df = read_lines(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows(lines_df.drop("file_name"), enumerate(lines, start=1))
    assert_rows(ingest.first_lines(lines_df), [(1, "a.txt", "line 1")])


def test_rating_lines_are_loaded_or_quarantined_exactly_once_after_rerun(
    spark, lines_of, output
):
    lines_df = lines_of(
        b"1\t2\t3\t109\n\n1\t2\t3\t109\n",
        b"007\t+2\t5\t\t\n1\t2\t3.5\t4\n1\t2\t3\t-1\n",
    )
    ingest.load_rating_files(lines_df, output)
    loaded_df = ingest.load_rating_files(lines_df, output)
    assert_rows(
        loaded_df,
        [
            (1, 1, 2, 3, 109, 9),
            (3, 1, 2, 3, 109, 9),
            (4, 7, 2, 5, None, None),
            (6, 1, 2, 3, -1, 9),
        ],
    )
    assert_rows(
        load(spark, f"{output}/quarantine"),
        [
            (2, "0.txt", "", "blank", None),
            (5, "1.txt", "1\t2\t3.5\t4", "not_integer", 3),
        ],
    )


def test_strict_load_reports_first_invalid_line_and_writes_nothing(
    spark, lines_of, output
):
    with pytest.raises(
        ingest.InvalidLineError, match="line 2, in 0.txt, is too_few_fields"
    ):
        ingest.load_rating_files(lines_of(b"1\t2\t3\n1\t2\nx\n"), output, strict=True)
    assert not AppendOnlyTable(spark, f"{output}/ratings").exists()
    assert (
        ingest.load_rating_files(lines_of(b"1\t2\t3\n"), output, strict=True).count()
        == 1
    )


def test_timestamps_ending_in_eight_or_nine_go_to_test_split(spark, lines_of, output):
    content = "".join(f"1\t2\t3\t{ts}\n" for ts in range(100, 110)) + "1\t2\t3\n"
    assert_rows(
        ingest.split_rating_files(lines_of(content.encode()), output),
        [("0.txt", 11, 8, 2, 1)],
    )
    assert_rows(load(spark, f"{output}/train").select("ts"), zip(range(100, 108)))
    assert_rows(load(spark, f"{output}/test").select("ts"), [(108,), (109,)])
    assert_rows(
        load(spark, f"{output}/quarantine").select("line_no", "reason"),
        [(11, "too_few_fields")],
    )


def test_preference_load_keeps_last_duplicate_and_skips_comments(
    spark, lines_of, output
):
    lines_df = lines_of(b"# header\n1,2,3.5\n\n1,x,2\n", b"01\t2\t1.5\tanything\n")
    assert_rows(ingest.load_preference_files(lines_df, output), [(1, 2, 1.5, 5, 2)])
    assert_rows(load(spark, f"{output}/quarantine"), [(4, "0.txt", "1,x,2", "bad_id")])


def test_catalog_load_respects_encoding_and_preserves_quotes(spark, lines_of, output):
    content = '1|Café|x\n2|"Open quote|y\n3|Old\n3|\nid|title\n'.encode("latin-1")
    titles_df = ingest.load_catalog(lines_of(content, encoding="ISO-8859-1"), output)
    assert_rows(
        titles_df, [(1, "Café", 1, 1), (2, '"Open quote', 2, 1), (3, None, 4, 2)]
    )
    assert_rows(
        load(spark, f"{output}/catalog_quarantine"),
        [(5, "0.txt", "id|title", "bad_id")],
    )
    assert (
        ingest.first_lines(lines_of(content)).first().raw_line
        == "1|Caf\N{REPLACEMENT CHARACTER}|x"
    )
    with pytest.raises(ValueError, match="unsupported encoding"):
        lines_of(content, encoding="UTF-16")


def test_catalog_merge_is_idempotent_after_interruption(
    spark, lines_of, output, stop_before_writing
):
    ingest.merge_catalog(lines_of(b"1|Same\n2|Old\n3|\n4|Kept\n"), output, "first")
    updates_df = lines_of(b"1::Same\n2::\n3::\n5::New | one\nbad\n")
    with stop_before_writing("titles"):
        ingest.merge_catalog(updates_df, output, "second", DOUBLE_COLON)
    expected = [
        (1, "Same", "unchanged"),
        (2, None, "updated"),
        (3, None, "unchanged"),
        (4, "Kept", "unchanged"),
    ]
    for _ in range(2):
        merged_df = ingest.merge_catalog(updates_df, output, "second", DOUBLE_COLON)
        assert_rows(merged_df, [*expected, (5, "New | one", "inserted")])
    assert load(spark, f"{output}/title_quarantine").count() == 1
