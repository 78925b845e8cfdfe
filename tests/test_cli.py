"""Tests for the command-line interface."""

import inspect
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from leadsieve import cli


def test_every_job_requires_only_an_input_folder():
    parser = cli.build_parser()
    for name, job in cli.discover_jobs().items():
        options = vars(parser.parse_args([name, "export"]))
        assert (options.pop("job"), options.pop("result")) == (job, None)
        inspect.signature(job).bind("session", **options)


def test_result_is_printed_or_written_but_never_overwritten(
    spark, dirty_folder, tmp_path, capsys
):
    cli.main(["off_value_share", dirty_folder])
    assert "lesson_cost" in capsys.readouterr().out

    argv = [
        "distinct_examples",
        dirty_folder,
        "--count",
        "2",
        "--result",
        str(tmp_path / "examples"),
    ]
    cli.main(argv)
    assert (
        spark.read.parquet(str(tmp_path / "examples"))
        .groupBy()
        .max("example_number")
        .first()[0]
        == 2
    )
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(argv)
