"""Schemas, keys and constraints for the input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()

# Columns that are NOT NULL in every table that has them, in addition to the table's primary key.
REQUIRED_COLUMNS = (
    "well_name",
    "field_name",
    "prod_date",
    "ts",
    "target_date",
    "daily_flow_tpd",
    "pump_id",
    "failure_ts",
    "route_id",
    "driver_id",
    "delivery_date",
)

# Maximum string length per column, in Unicode code points.
MAX_LENGTHS = {
    "well_id": 16,
    "pump_id": 16,
    "status": 32,
    "route_id": 32,
    "driver_id": 32,
    "weather": 32,
    "well_name": 64,
    "field_name": 64,
    "failure_type": 64,
}

ACTIVE = "active"

# Default values for columns missing from the input. Explicit nulls are never replaced.
DEFAULTS = {"status": ACTIVE, "downtime_min": 0, "delay_hours": 0.0}


@dataclass(frozen=True)
class Table:
    """A table definition. The first column is the primary key; `unique` is an optional unique key."""

    name: str
    schema: StructType
    time_column: str | None = None
    unique: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def required(self) -> list[str]:
        return [
            name
            for name in self.columns
            if name == self.key or name in REQUIRED_COLUMNS
        ]

    @property
    def max_lengths(self) -> dict[str, int]:
        return {name: MAX_LENGTHS[name] for name in self.columns if name in MAX_LENGTHS}

    @property
    def names_a_well(self) -> bool:
        """Whether `well_id` is a foreign key to the wells table."""
        return "well_id" in self.columns[1:]


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


WELLS = Table(
    "wells",
    _build_schema(
        well_id=TEXT,
        well_name=TEXT,
        field_name=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
        depth_m=INT,
        status=TEXT,
    ),
)

PRODUCTION = Table(
    "production",
    _build_schema(
        id=BIGINT,
        well_id=TEXT,
        prod_date=DATE,
        oil_tons=DOUBLE,
        water_tons=DOUBLE,
        gas_m3=DOUBLE,
    ),
    time_column="prod_date",
    unique=("well_id", "prod_date"),
)

TELEMETRY = Table(
    "telemetry",
    _build_schema(
        id=BIGINT,
        well_id=TEXT,
        ts=TIME,
        flow_rate_tpd=DOUBLE,
        pressure_bar=DOUBLE,
        temperature_c=DOUBLE,
        power_kw=DOUBLE,
        downtime_min=INT,
    ),
    time_column="ts",
)

WELL_TARGETS = Table(
    "well_targets",
    _build_schema(id=BIGINT, well_id=TEXT, target_date=DATE, daily_flow_tpd=DOUBLE),
    time_column="target_date",
    unique=("well_id", "target_date"),
)

PUMP_SENSORS = Table(
    "pump_sensors",
    _build_schema(
        id=BIGINT,
        pump_id=TEXT,
        well_id=TEXT,
        ts=TIME,
        vibration_mm_s=DOUBLE,
        temperature_c=DOUBLE,
        current_a=DOUBLE,
        rpm=DOUBLE,
    ),
    time_column="ts",
)

PUMP_FAILURES = Table(
    "pump_failures",
    _build_schema(
        failure_id=BIGINT,
        pump_id=TEXT,
        well_id=TEXT,
        failure_ts=TIME,
        failure_type=TEXT,
    ),
    time_column="failure_ts",
)

DELIVERIES = Table(
    "deliveries",
    _build_schema(
        delivery_id=BIGINT,
        route_id=TEXT,
        driver_id=TEXT,
        delivery_date=DATE,
        distance_km=DOUBLE,
        volume_m3=DOUBLE,
        cost_usd=DOUBLE,
        delay_hours=DOUBLE,
        weather=TEXT,
    ),
    time_column="delivery_date",
)

SENSOR_ADJUSTMENTS = Table(
    "sensor_adjustments",
    _build_schema(
        adjustment_id=BIGINT,
        well_id=TEXT,
        start_ts=TIME,
        end_ts=TIME,
        vibration_offset=DOUBLE,
        temperature_offset=DOUBLE,
        current_offset=DOUBLE,
    ),
)

TELEMETRY_FEED = Table(
    "telemetry_feed",
    _build_schema(message_id=BIGINT, received_at=TIME, payload=TEXT),
    time_column="received_at",
)

PRODUCTION_INBOX = Table(
    "production_inbox",
    _build_schema(
        report_id=BIGINT,
        well_id=TEXT,
        prod_date=DATE,
        oil_tons=DOUBLE,
        water_tons=DOUBLE,
        gas_m3=DOUBLE,
        received_at=TIME,
    ),
    time_column="received_at",
    unique=("well_id", "prod_date"),
)

DELIVERY_INBOX = Table(
    "delivery_inbox",
    StructType([field for field in DELIVERIES.schema if field.name != "delay_hours"]),
    time_column="delivery_date",
)
PUMPS = Table(
    "pumps",
    _build_schema(pump_id=TEXT, well_id=TEXT, installed_ts=TIME, retired_ts=TIME),
)
PUMP_REPAIRS = Table(
    "pump_repairs",
    _build_schema(repair_id=BIGINT, pump_id=TEXT, started_ts=TIME, finished_ts=TIME),
    time_column="started_ts",
)

RAW_TABLES = (
    WELLS,
    PRODUCTION,
    TELEMETRY,
    WELL_TARGETS,
    PUMP_SENSORS,
    PUMP_FAILURES,
    DELIVERIES,
)
LANDING_TABLES = (SENSOR_ADJUSTMENTS, TELEMETRY_FEED, PRODUCTION_INBOX, DELIVERY_INBOX)
MAINTENANCE_TABLES = (PUMPS, PUMP_REPAIRS)

PRODUCTION_AMOUNTS = ("oil_tons", "water_tons", "gas_m3")
GAUGE_MEASURES = ("flow_rate_tpd", "pressure_bar", "temperature_c", "power_kw")
PUMP_MEASURES = ("vibration_mm_s", "temperature_c", "current_a", "rpm")
DELIVERY_MEASURES = ("distance_km", "volume_m3", "cost_usd", "delay_hours")
