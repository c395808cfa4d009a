"""Streaming ingestion of daily production reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import sum_or_zero
from fieldmarts.plans.production.late_reports import upsert_reports
from fieldmarts.schemas import PRODUCTION, PRODUCTION_INBOX, WELLS
from fieldmarts.session import create_small_dataframe
from fieldmarts.sources.files import Location
from fieldmarts.sources.tables import check_file_schemas, with_file_path
from fieldmarts.sources.warehouse import Release
from fieldmarts.sources.workspace import Target
from fieldmarts.streaming.runner import CATCH_UP, Pace, Stream

TOTALS_TABLE = "production_totals"


def upsert_reports_and_refresh_totals(
    release: Release, new_rows: DataFrame, reports: DataFrame, wells: DataFrame
) -> None:
    """Upsert source rows and reports into the stored table, and recompute totals for the affected days only."""
    affected_days = upsert_reports(release, new_rows, reports, wells)
    totals = (
        release.read(PRODUCTION.name, affected_days)
        .groupBy("prod_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count("report_id").alias("reported_rows"),
            sum_or_zero("oil_tons").alias("total_oil_tons"),
            sum_or_zero("water_tons").alias("total_water_tons"),
        )
    )
    if TOTALS_TABLE in release:
        totals = totals.unionByName(
            release.read(TOTALS_TABLE).where(~F.col("prod_date").isin(affected_days))
        )
    release.replace(TOTALS_TABLE, totals)


def stream_production_totals(
    spark: SparkSession, source: Location, target: Target = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Upsert production reports as they arrive and maintain the uncleaned daily totals.

    Each run first loads any new rows from the source production table.
    """
    stream = Stream(spark, "production_totals", source, target, pace)
    report_stream = with_file_path(stream.arriving(PRODUCTION_INBOX))
    empty_production, empty_reports = (
        create_small_dataframe(spark, [], table.schema)
        for table in (PRODUCTION, PRODUCTION_INBOX)
    )
    with stream.tables.release() as startup_release:
        new_rows = startup_release.unseen(
            PRODUCTION.name, stream.standing(PRODUCTION), PRODUCTION.key
        )
        if not new_rows.isEmpty():
            upsert_reports_and_refresh_totals(
                startup_release, new_rows, empty_reports, stream.standing(WELLS)
            )

    def upsert_batch(release: Release, reports: DataFrame) -> None:
        upsert_reports_and_refresh_totals(
            release,
            empty_production,
            check_file_schemas(reports, PRODUCTION_INBOX),
            stream.standing(WELLS),
        )

    return stream.maintain(report_stream, upsert_batch).read(TOTALS_TABLE)
