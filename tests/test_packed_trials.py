"""Tests that the packed table shared by large trials is read in partitions of bounded size."""

import pytest
from pyspark.sql.functions import spark_partition_id
from starcast.models.boosting import BoostingSettings
from tests.test_packed_boosting import force_packing

SINGLE_TREE_SETTINGS = BoostingSettings(
    trees=1, max_depth=2, row_share=1.0, feature_share=1.0
)


def examples(spark, num_rows: int):
    features_expr = (
        "array(double(id % 61), double(id % 2), 1D, double(id % 47)) AS features"
    )
    return spark.range(0, num_rows, 1, 1).selectExpr(
        "id % 2 + id % 47 / 20 AS stars", features_expr
    )


@pytest.mark.parametrize("size", [4_000, 16_000])
def test_packed_partition_size_stays_bounded_as_table_grows(spark, monkeypatch, size):
    force_packing(monkeypatch)
    monkeypatch.setattr("starcast.models.bins.BYTES_PER_TASK", 6000)
    blocks_df = (
        SINGLE_TREE_SETTINGS.binning().pack_table(examples(spark, size)).in_even_tasks()
    )
    partition_sizes = [
        n for _, n in blocks_df.groupBy(spark_partition_id()).sum("size").collect()
    ]
    assert sum(partition_sizes) == size
    assert max(partition_sizes) <= 600
