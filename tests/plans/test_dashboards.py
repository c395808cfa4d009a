"""Tests that dashboards and ad hoc SQL queries read from published tables."""

import pytest
from pyspark.errors import AnalysisException

from fieldmarts import jobs
from fieldmarts.sources.lake import Lake
from tests import datasets
from tests.support import assert_rows_equal, timestamp_at, connect_duckdb

MISSING_SOURCE = "no such source"


@pytest.fixture
def no_raw_tables(spark):
    spark.sql("DROP NAMESPACE IF EXISTS raw CASCADE")


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT count(*) FROM `raw`.`wells` WHERE status = 'active'",
        "/* the well's rows */ SELECT count(*) FROM raw.wells WHERE status = 'active'",
        "SELECT count(raw.wells.well_id) FROM raw . wells JOIN Wells w USING (well_id) WHERE w.status = 'active'",
        "WITH mart_failures AS (TABLE wells) SELECT count_if(status IN ('active', 'mart_logistics')) FROM mart_failures",
    ],
)
def test_table_identifier_variants_resolve_without_publishing_unreferenced_marts(
    spark, tiny, tmp_path, no_raw_tables, sql
):
    expected = (
        connect_duckdb(tiny)
        .sql("SELECT count(*) FROM wells WHERE status = 'active'")
        .fetchall()
    )
    assert_rows_equal(jobs.sql_over_marts(spark, tiny, tmp_path, sql), expected)
    assert not any(tmp_path.iterdir()) and not any(
        map(spark.catalog.tableExists, ("wells", "raw.wells"))
    )


def test_sql_over_lake_handles_empty_tables(spark, tmp_path, no_raw_tables):
    jobs.lake_export(
        spark,
        datasets.write_source(tmp_path, telemetry=[{"id": 1, "ts": timestamp_at()}]),
        tmp_path,
    )
    sql = "SELECT id FROM raw.telemetry UNION ALL SELECT id FROM raw.production"
    assert_rows_equal(
        jobs.sql_over_marts(spark, Lake(tmp_path / "raw"), sql=sql), [(1,)]
    )


def test_unknown_table_raises_analysis_exception(spark, tiny):
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        jobs.sql_over_marts(spark, tiny, sql="SELECT * FROM marts.wells")
