"""Shared test helpers."""

import io
import math
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from starcast.sources.dataset import SCHEMAS

# Disable automatic broadcast joins so that operators choose their scale-out plans for any input.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as 'sf0.001'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(dataset_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            if (path := Path(dataset_dir) / f"{table}.parquet").exists():
                connection.read_parquet(str(path)).create_view(table)
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted((tuple(row) for row in df.collect()), key=_row_sort_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_row_sort_key,
    )


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with exact values first, so rounding error cannot reorder distinct rows."""
    exact_values = [value for value in row if not isinstance(value, (float, list))]
    floats = [value for value in row if isinstance(value, float)]
    return (
        [(type(v).__name__, v) for v in exact_values],
        [round(v, 6) for v in floats],
        floats,
    )


def _is_close(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(ours, (list, tuple)) and isinstance(theirs, (list, tuple)):
        return len(ours) == len(theirs) and all(map(_is_close, ours, theirs))
    return ours == theirs


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list, filled on exit with the final plan of each query or write run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_execution_count() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsCount()

    def iter_latest_executions() -> Iterator:
        return (
            status_store.executionsList(offset, 1).head()
            for offset in reversed(range(get_execution_count()))
        )

    plans = []
    baseline_id = next(
        (execution.executionId() for execution in iter_latest_executions()), -1
    )
    yield plans
    executions = takewhile(
        lambda execution: execution.executionId() > baseline_id,
        iter_latest_executions(),
    )
    plans.extend(execution.physicalPlanDescription() for execution in executions)


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list, filled on exit with the shuffle write row count of each stage in the block."""
    jvm_sc = spark.sparkContext._jsc.sc()

    def iter_latest_stages() -> Iterator:
        jvm_sc.listenerBus().waitUntilEmpty()
        quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            jvm_sc.statusStore()
            .stageList(None, False, False, quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    counts = []
    baseline_id = next((stage.stageId() for stage in iter_latest_stages()), -1)
    yield counts
    stages = takewhile(
        lambda stage: stage.stageId() > baseline_id, iter_latest_stages()
    )
    counts.extend(stage.shuffleWriteRecords() for stage in stages)


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the DataFrame's largest partition."""
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()
