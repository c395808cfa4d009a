from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fieldmarts.session import create_small_dataframe
from fieldmarts.sources.warehouse import Warehouse
from tests.support import assert_rows_equal

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "a folder with spaces")


def test_publish_overwrites_data_and_schema(spark, warehouse):
    warehouse.publish("mart", spark.range(5).withColumn("old", F.lit("x")))
    warehouse.publish("mart", spark.range(0).toDF("new"))
    assert warehouse.read("mart").dtypes == [("new", "bigint")]
    assert warehouse.read("mart").isEmpty()


def test_failed_release_commits_no_changes(spark, warehouse):
    warehouse.publish("first", spark.range(1))
    with pytest.raises(Exception, match="broken"), warehouse.release() as release:
        release.replace("first", spark.range(2))
        release.marks["position"] = 1
        assert warehouse.read("first").count() == 1
        release.replace(
            "second", spark.range(1).select(F.raise_error(F.lit("broken")).cast("int"))
        )
    assert (warehouse.snapshot().tables, warehouse.snapshot().marks) == (["first"], {})
    assert warehouse.read("first").count() == 1


def test_snapshot_is_isolated_from_later_releases(spark, warehouse):
    warehouse.publish("mart", spark.range(1))
    old_snapshot = warehouse.snapshot()
    warehouse.publish("mart", spark.range(2))
    assert (old_snapshot.read("mart").count(), warehouse.read("mart").count()) == (1, 2)


def test_second_concurrent_commit_fails(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.release() as pending_release:
        pending_release.replace("mart", spark.range(1))
        warehouse.publish("mart", spark.range(2))
    assert warehouse.read("mart").count() == 2


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    def upsert(*rows):
        with warehouse.release() as release:
            release.upsert(
                "t",
                create_small_dataframe(spark, rows, "day date, k int, v int"),
                ["day", "k"],
                F.col("day"),
            )
        return release

    first_release = upsert((MONDAY, 1, 1), (TUESDAY, 1, 1), (TUESDAY, 2, 1))
    second_release = upsert((TUESDAY, 2, None), (TUESDAY, 3, 2))
    assert_rows_equal(
        warehouse.read("t"),
        [(MONDAY, 1, 1), (TUESDAY, 1, 1), (TUESDAY, 2, None), (TUESDAY, 3, 2)],
    )
    assert second_release.folders("t", [MONDAY]) == first_release.folders("t", [MONDAY])
    assert warehouse.superseded(keep_releases=1) == []


def test_superseded_versions_are_listed_but_not_deleted(spark, warehouse):
    locations = []
    for row_count in range(3):
        warehouse.publish("mart", spark.range(row_count))
        locations.append(warehouse.snapshot().location("mart"))
    with warehouse.release() as release:
        release.replace("mart", spark.range(9))
        assert warehouse.superseded(keep_releases=2) == locations[:1]
    assert all(Path(location).is_dir() for location in locations)


def test_reading_unpublished_table_raises_error_with_table_name(warehouse):
    with pytest.raises(LookupError, match="mart_production has not been published"):
        warehouse.read("mart_production")
