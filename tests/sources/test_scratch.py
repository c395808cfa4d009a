import pytest

from fieldmarts.sources.scratch import materialize, materialize_result
from tests.support import list_checkpoint_tables


def test_nested_materialization_keeps_only_outermost_result(spark):
    existing_df = materialize(spark.range(10))
    tables_before = list_checkpoint_tables(spark)

    def materialize_even_ids():
        return materialize_result(
            spark, lambda: materialize(existing_df).where("id % 2 = 0")
        )

    result_df = materialize_result(
        spark, lambda: materialize_even_ids().where("id > 4")
    )
    assert len(list_checkpoint_tables(spark) - tables_before) == 1
    assert (
        sorted(row.id for row in result_df.collect()) == [6, 8]
        and existing_df.count() == 10
    )


def test_failed_build_cleans_up_intermediate_tables(spark):
    def materialize_and_fail():
        materialize(spark.range(3))
        raise ValueError("stopped")

    tables_before = list_checkpoint_tables(spark)
    with pytest.raises(ValueError, match="stopped"):
        materialize_result(spark, materialize_and_fail)
    assert list_checkpoint_tables(spark) == tables_before
