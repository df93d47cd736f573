"""DataFrame size estimation and the shared size check that guards every explicit broadcast."""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache, reduce, wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

_MIN_BYTES_PER_TASK = 48 * 2**10
_SLOT_BYTES = 8
_PLAN_CACHE_SIZE = 256


def estimate_input_bytes(frame: DataFrame) -> int:
    """Estimate the on-disk size of the DataFrame's inputs; very large if any size is unknown.

    Files are compressed, so this reflects scan cost rather than in-memory size.
    """
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    sizes = {}
    for index in range(leaves.size()):
        leaf = leaves.apply(index)
        sizes[leaf.semanticHash()] = int(str(leaf.stats().sizeInBytes()))
    return sum(sizes.values())


@dataclass(frozen=True)
class _Plan:
    """Cache key that is equal for DataFrames with equivalent query plans over the same files."""

    identity: tuple
    frame: DataFrame = field(compare=False)

    @classmethod
    def of(cls, frame: DataFrame) -> "_Plan":
        plan_hash = frame._jdf.queryExecution().optimizedPlan().semanticHash()
        app_id = frame.sparkSession.sparkContext.applicationId
        return cls(
            (app_id, plan_hash, frame.schema.json(), estimate_input_bytes(frame)), frame
        )


def once_per_plan(measure: Callable) -> Callable:
    """Memoize a small DataFrame statistic by query plan, so repeat calls trigger no Spark job."""

    @lru_cache(_PLAN_CACHE_SIZE)
    def measure_cached(plan: _Plan, *args):
        return measure(plan.frame, *args)

    @wraps(measure)
    def wrapper(frame: DataFrame, *args):
        return measure_cached(_Plan.of(frame), *args)

    return wrapper


@once_per_plan
def table_bytes(frame: DataFrame) -> int:
    """Estimate the DataFrame's in-memory size by evaluating it and summing its row sizes."""
    row_bytes = _estimate_value_bytes(struct("*"), frame.schema)
    return frame.agg(F.sum(row_bytes)).first()[0] or 0


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    slot_bytes = lit(_SLOT_BYTES).cast("bigint")
    if isinstance(dtype, StructType):
        variable_fields = [f for f in dtype if _is_variable_width(f.dataType)]
        fixed_bytes = slot_bytes * (1 + len(dtype) - len(variable_fields))
        field_sizes = (
            _estimate_value_bytes(value[f.name], f.dataType) for f in variable_fields
        )
        return reduce(lambda acc, size: acc + size, field_sizes, fixed_bytes)
    if isinstance(dtype, MapType):
        key_bytes = _estimate_value_bytes(map_keys(value), ArrayType(dtype.keyType))
        return key_bytes + _estimate_value_bytes(
            map_values(value), ArrayType(dtype.valueType)
        )
    if not isinstance(dtype, ArrayType):
        data_bytes = octet_length(value)
    elif _is_variable_width(dtype.elementType):
        data_bytes = aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
        )
    else:
        data_bytes = slot_bytes * array_size(value)
    return slot_bytes + coalesce(data_bytes, lit(0))


def _is_variable_width(dtype: DataType) -> bool:
    return isinstance(dtype, (StringType, BinaryType, ArrayType, MapType, StructType))


def is_broadcastable(frame: DataFrame) -> bool:
    """Whether the frame's rows fit within `spark.sql.autoBroadcastJoinThreshold`.

    A frame that reads more than that is not computed just to be measured and counts as large, so
    materialize a small aggregate of a large table first. With the threshold at -1 nothing is small.
    """
    threshold = _get_broadcast_threshold(frame)
    return estimate_input_bytes(frame) <= threshold and table_bytes(frame) <= threshold


def increase_parallelism(frame: DataFrame) -> DataFrame:
    """Repartition a small input, typically one or two splits, before expensive per-row work."""
    input_bytes = estimate_input_bytes(frame)
    num_tasks = min(
        frame.sparkSession.sparkContext.defaultParallelism,
        input_bytes // _MIN_BYTES_PER_TASK,
    )
    return (
        frame.repartition(num_tasks)
        if num_tasks > 1 and input_bytes <= _get_broadcast_threshold(frame)
        else frame
    )


def _get_broadcast_threshold(frame: DataFrame) -> int:
    return (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
