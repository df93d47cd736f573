"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from starcast.llm.tables import working_tables
from starcast.llm.tasks import map_batches
from starcast.operators.joins import lookup_join

# Number of edges a task buffers before merging them.
_MAX_EDGES_IN_MEMORY = 2**20


def connected_components(df: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `component_id`, the smallest node in its component.

    `df` is an edge list with two integer columns. Each iteration contracts a partition's edges
    into stars, then applies pointer jumping. These are the small-star and large-star steps of
    Kiveris et al. (2014), so the number of iterations is logarithmic in the path length.
    """
    endpoints = [col(name).cast("bigint") for name in df.columns]
    # Sort so that a retried task merges the same batches of edges.
    edges = _merge_within_partitions(
        df.select(*endpoints).sortWithinPartitions(*df.columns)
    )
    with working_tables(df.sparkSession) as tables:
        forest = None
        while True:
            partitioned = edges.repartition("node").sortWithinPartitions("node")
            forest, previous = (
                tables.write(_merge_within_partitions(partitioned), "forest"),
                forest,
            )
            tables.release(previous)
            if _is_star_forest(forest):
                return tables.keep(forest).withColumnRenamed("parent", "component_id")
            grandparents = (
                forest.groupBy("node")
                .agg(F.min("parent"))
                .toDF("parent", "grandparent")
            )
            new_parent = coalesce("grandparent", "parent").alias("parent")
            edges = lookup_join(forest, grandparents, "parent").select(
                "node", new_parent
            )


def _is_star_forest(forest: DataFrame) -> bool:
    """Return whether every node has exactly one parent and every parent is a root."""
    occurrences = forest.select("node").union(forest.select("parent").distinct())
    return occurrences.groupBy("node").count().filter(col("count") > 1).count() == 0


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    def build_stars(buffer: list[np.ndarray]) -> list[np.ndarray]:
        nodes, endpoints = np.unique(np.hstack(buffer), return_inverse=True)
        parents = nodes[label_components(len(nodes), *endpoints.reshape(2, -1))]
        return [nodes[parents != nodes], parents[parents != nodes]]

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        buffer, n_edges = [], 0
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            if (n_edges := n_edges + batch.num_rows) >= _MAX_EDGES_IN_MEMORY:
                yield build_stars(buffer)
                buffer, n_edges = [], 0
        if buffer:
            yield build_stars(buffer)

    return map_batches(edges, merge_batches, "node bigint, parent bigint")


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in `range(n_nodes)` with the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
