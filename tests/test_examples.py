"""Tests for limits on the training rows the estimator loads per task and at once."""

import threading
import time

import pytest
from pyspark.sql.functions import spark_partition_id

from starcast.models.boosting import BoostingSettings, RatingModel
from starcast.models.examples import ROWS_PER_TASK, write_examples
from starcast.session import session_settings


def test_training_partitions_do_not_exceed_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr("starcast.models.examples.ROWS_PER_TASK", 100)
    settings = BoostingSettings(trees=1, max_depth=1)
    partition_sizes = []
    estimator_cls = type(settings.regressor())
    original_fit = estimator_cls.fit

    def record_sizes_and_fit(self, df):
        partition_sizes.extend(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(self, df)

    monkeypatch.setattr(estimator_cls, "fit", record_sizes_and_fit)
    columns = "double(id % 5) AS stars", "array(double(id % 5)) AS features"
    examples = write_examples(spark.range(0, 1000, 1, 1).selectExpr(*columns))
    original_open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "128m"}):
        RatingModel.fit(examples, "x", (), settings)
    assert partition_sizes == [100] * 10
    assert spark.conf.get("spark.sql.files.openCostInBytes") == original_open_cost
