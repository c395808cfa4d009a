"""Parse raw gauge messages into typed readings and quarantine invalid messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fieldmarts.functions.numeric import all_of, finite
from fieldmarts.functions.strict_json import (
    as_type,
    is_json_object,
    raw_values,
    value_type,
    variant_values,
)
from fieldmarts.operators.constraints import with_parent_match
from fieldmarts.operators.frames import union_all
from fieldmarts.schemas import (
    DEFAULTS,
    GAUGE_MEASURES,
    TELEMETRY,
    TELEMETRY_FEED,
    TEXT,
    WELLS,
    Table,
)
from fieldmarts.session import run_in_parallel
from fieldmarts.sources.lake import Lake, collect_distinct_days
from fieldmarts.sources.scratch import materialize
from fieldmarts.sources.tables import Source, read_table
from fieldmarts.sources.workspace import Target, Workspace

ACCEPTED = "accepted"
FIELDS = TELEMETRY.columns[1:]

READINGS = Table(
    "telemetry",
    StructType([TELEMETRY_FEED.schema["message_id"], *TELEMETRY.schema[1:]]),
    "ts",
)
QUARANTINE = Table(
    "quarantine",
    StructType([*TELEMETRY_FEED.schema, StructField("reason", TEXT)]),
    "received_at",
)

# The only accepted timestamp format. Spark's cast accepts many more, but it does reject invalid dates.
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def parse_messages(feed: DataFrame) -> DataFrame:
    """Parse the payload into typed columns and add a schema violation `reason`, null for valid messages."""
    payload = F.col("payload")
    parsed = (
        feed.withColumns(
            {
                "message": variant_values(payload, FIELDS),
                "raw": raw_values(payload, FIELDS),
            }
        )
        .withColumns(
            {
                f"{name}_type": value_type(F.col("message")[name], F.col("raw")[name])
                for name in FIELDS
            }
        )
        .withColumns(_typed_fields())
    )
    is_valid = all_of(
        F.col(name).isNotNull()
        | F.coalesce(F.col(f"{name}_type") == "VOID", F.lit(True))
        for name in FIELDS
    )
    reason = (
        F.when(~is_json_object(payload), "malformed")
        .when(F.col("ts").isNull(), "bad_ts")
        .when(~is_valid, "bad_value")
    )
    return parsed.select(*feed.columns, *FIELDS, reason.alias("reason"))


def validate_messages(feed: DataFrame, wells: DataFrame) -> DataFrame:
    """Deduplicate and parse messages, also rejecting those that reference an unknown well."""
    parsed = with_parent_match(
        parse_messages(feed.distinct()), wells, "well_id", "known"
    )
    unknown_well_reason = F.when(
        F.col("well_id").isNotNull() & ~F.col("known"), "unknown_well"
    )
    return parsed.withColumn("reason", F.coalesce("reason", unknown_well_reason)).drop(
        "known"
    )


def ingest_messages(feed: DataFrame, wells: DataFrame, lake: Lake) -> None:
    """Append each message to the readings or quarantine table, skipping those already in either.

    Ingestion is idempotent: the output tables track what was processed, so a retry after a failure at
    any point appends only what is missing. Duplicates are identical rows and map to the same date
    partitions, so only those partitions are scanned.
    """
    spark = feed.sparkSession
    validated = materialize(validate_messages(feed, wells))
    ingested_ids = [
        lake.read_days(
            spark, table, collect_distinct_days(validated, table.time_column)
        ).select("message_id")
        for table in (READINGS, QUARANTINE)
        if lake.days(spark, table)
    ]
    if ingested_ids:
        validated = materialize(
            validated.join(union_all(ingested_ids), "message_id", "left_anti")
        )
    run_in_parallel(
        spark,
        lambda: lake.append(validated.where(F.col("reason").isNull()), READINGS),
        lambda: lake.append(validated.where(F.col("reason").isNotNull()), QUARANTINE),
    )


def read_ingested_messages(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read all ingested messages with their `outcome`. Payload fields are null for rejected messages."""
    readings, rejected = (
        lake.read_days(spark, table, lake.days(spark, table))
        for table in (READINGS, QUARANTINE)
    )
    return union_all(
        [
            readings.select("message_id", F.lit(ACCEPTED).alias("outcome"), *FIELDS),
            rejected.select("message_id", F.col("reason").alias("outcome")),
        ]
    )


def telemetry_feed_load(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load the gauge feed into date-partitioned readings and quarantine tables and return each message's outcome."""
    lake = Workspace(spark, target).feed
    ingest_messages(
        read_table(spark, source, TELEMETRY_FEED),
        read_table(spark, source, WELLS),
        lake,
    )
    return read_ingested_messages(spark, lake)


def _typed_fields() -> dict[str, Column]:
    """Build a typed column for each payload field. Values with the wrong JSON type become null."""

    def extract_field(name: str, data_type: str, *allowed_types: str) -> Column:
        return F.when(
            F.col(f"{name}_type").isin(*allowed_types),
            as_type(F.col("message")[name], data_type),
        )

    ts_string = extract_field("ts", "string", "STRING")
    is_omitted = F.col("downtime_min_type").isNull()
    return {
        "well_id": extract_field("well_id", "string", "STRING"),
        "ts": F.when(
            ts_string.rlike(_TIME_PATTERN), ts_string.try_cast("timestamp_ntz")
        ),
        **{
            name: finite(extract_field(name, "double", "BIGINT", "DECIMAL", "DOUBLE"))
            for name in GAUGE_MEASURES
        },
        "downtime_min": extract_field("downtime_min", "int", "BIGINT").when(
            is_omitted, DEFAULTS["downtime_min"]
        ),
    }
