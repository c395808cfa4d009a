import pytest

from fieldmarts import cli, jobs
from fieldmarts.plans.logistics.sql import MART_LOGISTICS
from fieldmarts.sources.workspace import Workspace
from tests.support import assert_matches_sql


def test_help_lists_every_job():
    assert all(name in cli.build_parser().format_help() for name in jobs.__all__)


def test_job_accepts_parameters_as_cli_options(spark, tiny, tmp_path, capsys):
    cli.main(
        [
            "derive_targets",
            "--source",
            tiny,
            "--target",
            str(tmp_path),
            "--since",
            "2025-03-31",
        ],
        spark,
    )
    assert "2025-03-31" in capsys.readouterr().out
    assert (
        Workspace(spark, tmp_path)
        .tables.read("derived_targets")
        .select("target_date")
        .distinct()
        .count()
        == 1
    )


def test_stream_result_is_written_to_output_path(spark, tiny, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "stream_logistics_mart",
            "--source",
            tiny,
            "--files-per-batch",
            "1",
            "--output",
            output_path,
        ],
        spark,
    )
    assert_matches_sql(spark.read.parquet(output_path), tiny, MART_LOGISTICS)


def test_source_option_is_required():
    with pytest.raises(SystemExit):
        cli.main(["top_wells"])
