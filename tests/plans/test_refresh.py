import pytest
from pyspark.errors import AnalysisException

from fieldmarts import jobs
from fieldmarts.ml import flow
from fieldmarts.plans.publishing import refresh
from fieldmarts.plans.publishing.sql import FULL_REFRESH, MART_STATEMENTS
from fieldmarts.sources.workspace import Workspace
from tests.support import assert_matches_sql, assert_rows_equal, connect_duckdb


def stop(*_):
    raise OSError("stopped")


def assert_marts_match_source(spark, target, source):
    published = Workspace(spark, target).marts.snapshot()
    for name, statement in MART_STATEMENTS.items():
        assert_matches_sql(published.read(name), source, statement)


def test_refresh_writes_nothing_when_source_is_unreadable(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        jobs.full_refresh(spark, tmp_path / "absent", tmp_path / "target")
    assert list(tmp_path.iterdir()) == []


def test_refresh_stops_on_failure_and_resumes_from_failed_stage(
    spark, tiny, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(refresh, "publish_marts", stop)
        jobs.full_refresh(spark, tiny, tmp_path, run_id="monday")
    assert not (tmp_path / "models").exists()

    monkeypatch.setattr(refresh, "export_tables", stop)
    assert_matches_sql(
        jobs.full_refresh(spark, tiny, tmp_path, run_id="monday"), tiny, FULL_REFRESH
    )
    for other_run_id in ("tuesday", None):
        with pytest.raises(OSError, match="stopped"):
            jobs.full_refresh(spark, tiny, tmp_path, run_id=other_run_id)


def test_schema_qualifier_is_stripped_only_from_table_names(spark, tiny):
    sql = "SELECT 'raw.wells' AS text, count(raw.well_id) -- the well's count\nFROM RAW.Wells raw"
    assert_rows_equal(
        jobs.sql_over_marts(spark, tiny, sql=sql),
        [("raw.wells", len(connect_duckdb(tiny).table("wells")))],
    )
