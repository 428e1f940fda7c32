"""Tests for running jobs by name from the CLI. All files and titles are synthetic."""

from __future__ import annotations

import pytest

from kinrank import cli
from kinrank.operators.als import AlsSettings
from kinrank.sources.store import AppendOnlyTable, load
from tests.compare import assert_rows
from tests.data import TINY_PROFILES, write_parquet_file


@pytest.fixture
def run(spark, monkeypatch, output):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda command: cli.main([*command.split(), "--output", output])


@pytest.fixture
def files(tmp_path):
    (tmp_path / "ratings").mkdir()
    for user, profile in TINY_PROFILES.items():
        lines = [f"{user}\t{item}\t{rating}\t100\n" for item, rating in profile.items()]
        (tmp_path / "ratings" / f"{user}.tsv").write_text("".join(lines))
    (tmp_path / "items.txt").write_text("4|Café Harbour|x\n", encoding="latin-1")
    return f"--rating-lines {tmp_path}/ratings --catalog-lines {tmp_path}/items.txt --encoding ISO-8859-1"


@pytest.mark.parametrize("job", cli.JOBS)
def test_help_prints_job_description(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job, "--help"])
    assert exc_info.value.code == 0
    assert cli.JOBS[job].__doc__.split()[0] in capsys.readouterr().out


@pytest.mark.parametrize(
    "job", ["slope_one_titles_from_files", "user_cf_titles_from_files"]
)
def test_builds_recommendations_with_titles_from_files(
    spark, run, files, output, capsys, job
):
    run(f"{job} {files} --n 1")
    recommendations = load(spark, f"{output}/recommendations")
    assert_rows(
        recommendations.filter("user_id = 1").select("rnk", "item_id", "title"),
        [(1, 4, "Café Harbour")],
    )
    assert "Café Harbour" in capsys.readouterr().out


def test_refresh_recommendations_reads_streaming_output(
    spark, run, files, tmp_path, output
):
    run(
        f"stream_load_rating_files --rating-lines {tmp_path}/ratings --files-per-batch 4"
    )
    run(f"refresh_recommendations --new-ratings {output}/train --batch monday")
    batch = write_parquet_file(tmp_path / "batch.parquet", [(1, 4, 5, 200)], "ratings")
    run(f"refresh_recommendations --new-ratings {batch} --batch tuesday")
    assert_rows(
        load(spark, f"{output}/recommendations")
        .filter("user_id = 1")
        .select("item_id"),
        [(5,)],
    )
