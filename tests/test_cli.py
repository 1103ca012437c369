"""Test the command-line interface and the job catalog."""

from pathlib import Path

import pytest

import citeflow
from citeflow import catalog, cli
from tests.building import ticket, write_tables
from tests.comparing import collect_rows


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog.discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_every_sql_file_has_matching_job():
    sql_files = Path(citeflow.__file__).parent.glob("*/sql/*.sql")
    assert {sql_file.stem for sql_file in sql_files} <= set(catalog.discover_jobs())


def test_run_passes_options_and_policy_to_job(spark, tmp_path):
    times = ["2026-01-01", "2026-01-02", "2022-03-04"]
    data_dir = write_tables(
        tmp_path, tickets=[ticket(ticket_time=time) for time in times]
    )
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "run",
            "top_months",
            data_dir,
            "--set",
            "k=1",
            "--as-of",
            "2026-06-01",
            "--save",
            output_path,
        ]
    )
    assert collect_rows(spark.read.parquet(output_path)) == [(1, "20261", 2026, 1, 2)]


def test_run_prints_result_by_default(spark, small_dir, capsys):
    cli.main(["run", "quality_summary", small_dir])
    assert "quality_score" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job", "data"],
        ["top_months", "data", "--set", "colour=1"],
        ["top_months", "data", "--set", "k"],
        ["top_months", "data", "--output-dir", "out"],
        ["top_months", "data", "--as-of", "1999-01-01"],
    ],
)
def test_invalid_arguments_are_rejected_before_job_runs(arguments, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments])
    assert "error:" in capsys.readouterr().err
