"""Streaming vibration alerts on pump readings, both per reading and sessionized into episodes."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldmarts.functions.temporal import hours, period_number
from fieldmarts.operators.statistics import SummaryStats
from fieldmarts.plans.pumps.alarms import VIBRATION, compute_fleet_baseline, with_alarm
from fieldmarts.schemas import PUMP_SENSORS, WELLS
from fieldmarts.sources.files import Location
from fieldmarts.sources.lake import collect_distinct_days
from fieldmarts.sources.scratch import materialize
from fieldmarts.sources.warehouse import Release
from fieldmarts.sources.workspace import Target
from fieldmarts.streaming.runner import CATCH_UP, Pace, Stream

EPISODES_TABLE = "alert_episodes"
EPISODE_GAP_HOURS = 6
NUM_SALT_BUCKETS = 16

_BASELINE = "vibration_baseline"


def read_alarm_stream(stream: Stream) -> DataFrame:
    """Return a stream of anomalous readings, using a baseline computed on the first run and reused afterwards."""
    with stream.tables.release() as release:
        if not release.marks.get(_BASELINE, {}).get("count"):
            release.marks[_BASELINE] = asdict(
                compute_fleet_baseline(stream.standing(PUMP_SENSORS))
            )
    return with_alarm(
        stream.arriving(PUMP_SENSORS), SummaryStats(**release.marks[_BASELINE])
    ).where("is_anomaly")


def with_field_name(alarms: DataFrame, wells: DataFrame) -> DataFrame:
    """Add the well's `field_name`. The join is salted because streams can't rely on AQE to handle skew."""
    salted_wells = wells.select(
        "well_id",
        "field_name",
        F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1))).alias("salt"),
    )
    salted_alarms = alarms.withColumn(
        "salt", F.pmod(F.hash("id"), F.lit(NUM_SALT_BUCKETS))
    )
    return salted_alarms.join(salted_wells, ["well_id", "salt"], "left").drop("salt")


def merge_episodes(episodes: DataFrame) -> DataFrame:
    """Merge each pump's episodes that overlap or are at most `EPISODE_GAP_HOURS` apart."""
    pump_window = Window.partitionBy("pump_id").orderBy("first_ts", "last_ts")
    prev_max_ts = F.max("last_ts").over(
        pump_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        episodes.withColumn(
            "is_apart", F.col("first_ts") > prev_max_ts + hours(EPISODE_GAP_HOURS)
        )
        .withColumn("episode", F.count_if("is_apart").over(pump_window))
        .groupBy("pump_id", "episode")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("alarms").alias("alarms"),
            F.max("peak_vibration").alias("peak_vibration"),
        )
        .drop("episode")
    )


def sessionize_alarms(alarms: DataFrame) -> DataFrame:
    """Group alarms into episodes.

    A pump's alarms within one `EPISODE_GAP_HOURS` time bucket always belong to the same episode, so
    they are pre-aggregated. This limits the window function's input to four rows per pump per day.
    """
    partial_episodes = alarms.groupBy(
        "pump_id", period_number("ts", EPISODE_GAP_HOURS)
    ).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("alarms"),
        F.max(VIBRATION).alias("peak_vibration"),
    )
    return merge_episodes(partial_episodes)


def add_alarms(release: Release, alarms: DataFrame) -> None:
    """Apply new alarms to the episodes table, creating, extending or merging episodes as needed.

    Episodes are partitioned by end date. Those that ended more than `EPISODE_GAP_HOURS` before the
    earliest new alarm can't change, so their partitions are pruned. Only episodes of pumps with new
    alarms are merged, and only partitions with inserted or deleted episodes are rewritten.
    """
    episodes = sessionize_alarms(alarms)
    if EPISODES_TABLE in release:
        new_episodes = materialize(episodes)
        cutoff_date = new_episodes.agg(
            (F.min("first_ts") - hours(EPISODE_GAP_HOURS)).cast("date")
        ).collect()[0][0]
        recent_days = [
            day
            for day in release.partitions(EPISODES_TABLE)
            if cutoff_date and day >= str(cutoff_date)
        ]
        existing = materialize(
            release.read(EPISODES_TABLE, recent_days).join(
                new_episodes, "pump_id", "left_semi"
            )
        )
        merged = materialize(merge_episodes(existing.unionByName(new_episodes)))
        deletes = existing.subtract(merged)
        inserts = merged.subtract(existing)
        partition_rows = release.take_partitions(
            EPISODES_TABLE, collect_distinct_days(deletes.union(inserts), "last_ts")
        )
        episodes = partition_rows.join(
            deletes, ["pump_id", "first_ts"], "left_anti"
        ).unionByName(inserts)
    release.replace_partitions(EPISODES_TABLE, episodes, F.col("last_ts").cast("date"))


def stream_vibration_alerts(
    spark: SparkSession, source: Location, target: Target = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Append an alert, with the well's field name, for each vibration outlier against the fleet baseline."""
    stream = Stream(spark, "vibration_alerts", source, target, pace)
    alerts = with_field_name(read_alarm_stream(stream), stream.standing(WELLS))
    columns = ["id", "pump_id", "well_id", "ts", VIBRATION, "vibration_z", "field_name"]
    return stream.append(alerts.select(columns), "alerts")


def stream_alert_episodes(
    spark: SparkSession, source: Location, target: Target = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain a table of vibration episodes, so that consecutive alarms raise a single ticket."""
    stream = Stream(spark, "alert_episodes", source, target, pace)
    return stream.maintain(
        read_alarm_stream(stream).select("pump_id", "ts", VIBRATION), add_alarms
    ).read(EPISODES_TABLE)
