"""Tests for the command-line interface."""

import pytest

from tests.support import assert_matches_sql
from wardtally import cli
from wardtally.catalog import get_commands


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(get_commands()) <= set(capsys.readouterr().out.split())


def test_query_result_is_printed_unless_output_is_set(
    spark, awkward_dir, tmp_path, capsys
):
    cli.main(["deaths_by_month", "--input", awkward_dir])
    assert "|Dec" in capsys.readouterr().out

    cli.main(["deaths_by_month", "--input", awkward_dir, "--output", str(tmp_path)])
    assert not capsys.readouterr().out
    output_df = spark.read.parquet(f"{tmp_path}/deaths_by_month")
    assert_matches_sql(output_df, "deaths_by_month", awkward_dir)


def test_stream_respects_files_per_batch_option(awkward_dir, tmp_path):
    path_args = ["--input", awkward_dir, "--output", str(tmp_path)]
    cli.main(["stream_lab_upsert", *path_args, "--files-per-batch", "2"])
    assert len(list(tmp_path.glob("current_results/manifests/*.json"))) == 2


@pytest.mark.parametrize(
    "arguments",
    [
        ["profiling_report", "--input", "in"],
        ["deaths_by_month", "--input", "in", "--conf", "x"],
    ],
)
def test_incomplete_arguments_are_rejected(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)
