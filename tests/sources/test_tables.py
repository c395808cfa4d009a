from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldmarts.schemas import WELL_TARGETS
from fieldmarts.session import map_in_parallel
from fieldmarts.sources import files
from fieldmarts.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    get_scratch_root,
    scratch_scope,
)
from fieldmarts.sources.tables import SchemaError, check_source, read_table
from tests.datasets import arrow_table


def create_stub_session(master, checkpoint_dir):
    return SimpleNamespace(
        conf={CHECKPOINT_SETTING: checkpoint_dir},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_missing_and_mistyped_columns_are_reported(spark, tmp_path):
    pq.write_table(
        pa.table({"id": [1], "well_id": [2]}), tmp_path / "well_targets.parquet"
    )
    with pytest.raises(
        SchemaError, match="well_id is bigint, not string; target_date is missing"
    ):
        check_source(spark, tmp_path, [WELL_TARGETS])


def test_int32_ids_are_widened(spark, tmp_path):
    int32_table = arrow_table(WELL_TARGETS, [{"id": 7}]).set_column(
        0, "id", pa.array([7], pa.int32())
    )
    pq.write_table(int32_table, tmp_path / "well_targets.parquet")
    check_source(spark, tmp_path, [WELL_TARGETS])
    assert read_table(spark, tmp_path, WELL_TARGETS).first().id == 7


def test_intermediate_results_are_written_to_shared_checkpoint_dir(spark):
    assert (
        get_scratch_root(create_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared/fieldmarts"
    )
    assert all(
        get_scratch_root(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_tables_materialized_within_it(spark):
    existing_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = [
            materialize(existing_df),
            *map_in_parallel(spark, materialize, [existing_df]),
        ]
    assert not any(
        files.exists(spark, file) for df in scoped_dfs for file in df.inputFiles()
    )
    assert existing_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(create_stub_session(master, None))
