from fieldmarts import jobs
from fieldmarts.ml import failure
from fieldmarts.sources.workspace import Workspace
from tests.support import get_executed_plan


def test_latest_readings_are_limited_before_shuffle_and_deduplicated(spark, tmp_path):
    readings_df = spark.range(200).selectExpr(
        "id",
        "IF(id < 2, 'new', 'old') AS pump_id",
        "make_timestamp_ntz(2025, 3, 1, 0, INT(id / 4), 0) AS ts",
        *[
            f"id / 200 AS {name}"
            for name in ("vibration_mm_s", "temperature_c", "risk_score")
        ],
        "id % 2 AS is_anomaly_iso",
    )
    duplicated_df = readings_df.selectExpr(
        "*", "explode(sequence(1, 5)) AS failure"
    ).repartition(3)
    Workspace(spark, tmp_path).marts.publish(failure.PREDICTIONS, duplicated_df)
    latest_df = jobs.latest_scored_readings(
        spark, tmp_path / "unread", tmp_path, count=3
    )
    assert "WindowGroupLimit" in get_executed_plan(latest_df).rpartition("Exchange")[2]
    actual = sorted(
        (row.pump_id, row.reading_number, row.id) for row in latest_df.collect()
    )
    assert actual == [
        ("new", 1, 0),
        ("new", 2, 1),
        ("old", 1, 197),
        ("old", 2, 198),
        ("old", 3, 199),
    ]
