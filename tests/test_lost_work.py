"""Tests that results are deterministic when Spark recomputes partitions after executor loss."""

import threading
from contextlib import contextmanager

import pytest
from starcast.operators.joins import Salting
from tests.support import collect_sorted_rows


@contextmanager
def losing_cached_blocks(spark):
    """Repeatedly evict all cached RDDs and yield a list of the partition count of each eviction."""
    jvm_sc = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    evicted_counts = []

    def evict_until_stopped() -> None:
        while not stop_event.wait(0.3):
            for rdd_info in jvm_sc.getRDDStorageInfo():
                jvm_sc.env().blockManager().master().removeRdd(rdd_info.id(), True)
                evicted_counts.append(rdd_info.numCachedPartitions())

    eviction_thread = threading.Thread(target=evict_until_stopped)
    eviction_thread.start()
    try:
        yield evicted_counts
    finally:
        stop_event.set()
        eviction_thread.join()


def test_salting_is_deterministic_across_task_retries(spark):
    df = spark.range(0, 900, 1, 4).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "id / 7 AS x"
    )
    retried_df = df.sortWithinPartitions("x", ascending=False).withColumn(
        "x", df.x + 1e-12
    )
    salting = Salting(df, ["key"])
    salted_rows = collect_sorted_rows(salting.scatter(df).drop("x"))
    assert len({salt for *_, salt in salted_rows}) > 1
    assert collect_sorted_rows(salting.scatter(retried_df).drop("x")) == salted_rows
