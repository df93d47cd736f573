"""Gradient boosting for tables too large for Spark ML, which caches several objects per row.

The algorithm is the same: trees grow level by level from histograms of all sampled rows, and the
result is a Spark ML model. However, rows are cached as blocks of packed bins, about a tenth of the
size, and distributed evenly across cores. Only the smaller of two sibling nodes is aggregated; the
other's histogram is derived by subtraction from the parent's. Tasks build partial histograms, Spark
reduces them, and the driver receives only the aggregates.

Aggregates are stored as complex numbers, so a single addition updates both the residual sum (real
part) and the row count (imaginary part).
"""

import json
import math
from collections.abc import Iterator
from functools import partial
from operator import add
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.serializers import CPickleSerializer
from pyspark.sql import DataFrame, Row, SparkSession

from starcast.models.bins import CODES, PackedExamples, Packing
from starcast.session import create_local_dataframe
from starcast.storage.files import Location
from starcast.storage.scratch import create_scratch_folder
from starcast.storage.shipping import settle_worker

if TYPE_CHECKING:
    from starcast.models.boosting import BoostingSettings

_TREES_PER_CHECKPOINT = 10
_MOST_COLLECTED = 32

_MODEL_PARAMS = {
    "featuresCol": "_features",
    "labelCol": "stars",
    "predictionCol": "_value",
    "impurity": "variance",
}
_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
    "numCategories: int>>"
)


class _Split(NamedTuple):
    """A split of `node`: feature bins up to `last_bin` go to `left`, the rest to `left + 1`."""

    node: int
    feature: int
    last_bin: int
    left: int
    gain: float


class _Tree(NamedTuple):
    splits: list[_Split]
    totals: np.ndarray
    weight: float


class _Targets(NamedTuple):
    """A block's residuals, with `drawn` marking the rows sampled for the next tree."""

    block: int
    residuals: np.ndarray
    held_out: np.ndarray
    drawn: np.ndarray | None = None


def fit_histogram_gbt(
    examples: PackedExamples, settings: "BoostingSettings"
) -> tuple[GBTRegressionModel, float]:
    """Fit gradient-boosted trees and return the model and its RMSE on all examples."""
    trees, best_validation_sse = [], math.inf
    packing = examples.packing.compacted()[0]
    rng = np.random.default_rng(settings.seed % 2**64)
    with _Rows(examples.in_even_tasks(), packing, settings) as rows:
        for n_trees in range(1, settings.trees + 1):
            weight = settings.learning_rate if trees else 1.0
            tree = _Tree(*_grow_tree(rows, packing, settings, rng), weight)
            rows.subtract(tree, n_trees)
            if settings.stopping_share or n_trees == settings.trees:
                n_rows, sse, validation_sse = rows.squared_errors()
                if validation_sse > best_validation_sse:
                    break
                best_validation_sse, rmse = validation_sse, math.sqrt(sse / n_rows)
            trees.append(tree)
    return (
        _to_spark_model(examples.blocks.sparkSession, trees, examples.thresholds),
        rmse,
    )


class _Rows:
    """Cached training data: immutable bin codes and the next tree's targets, in matching order."""

    def __init__(
        self, blocks: DataFrame, packing: Packing, settings: "BoostingSettings"
    ):
        self._spark = blocks.sparkSession
        self._packing = packing
        self._draw = draw = partial(
            _drawn, share=settings.row_share, seed=settings.seed % 2**64
        )

        def deserialize_codes(row: Row) -> np.ndarray:
            return np.frombuffer(row.codes, np.uint8).reshape(packing.n_bytes, -1)

        def init_targets(row: Row) -> _Targets:
            stars = np.frombuffer(row.stars)
            held_out = np.frombuffer(row.held_out, bool)
            return draw(_Targets(row.block, stars, held_out), tree=0)

        self._codes = _cache_blocks(blocks.select("codes").rdd.map(deserialize_codes))
        self._targets = [_cache_blocks(blocks.drop("codes").rdd.map(init_targets))]
        self._both = self._codes.zip(self._targets[-1])
        self._is_few = self._both.getNumPartitions() <= _MOST_COLLECTED
        self._checkpoints: list[Location] = []

    def __enter__(self) -> "_Rows":
        return self

    def __exit__(self, *_) -> None:
        self._codes.unpersist()
        self._release(keep=0)

    def histograms(self, splits: list[_Split], nodes: list[int]) -> np.ndarray:
        """Route rows through `splits` and return the per-bin totals for each of `nodes`."""
        histograms_rdd = self._both.mapPartitions(
            partial(_build_histograms, self._packing, list(splits), nodes)
        )
        totals = (
            histograms_rdd.reduce(add)
            if self._is_few
            else histograms_rdd.treeReduce(add)
        )
        self._release(keep=1)
        return totals

    def subtract(self, tree: _Tree, n_trees: int) -> None:
        """Subtract a tree's predictions from the residuals and sample rows for the next tree."""
        packing, draw = self._packing, self._draw
        predictions = tree.weight * _means(tree.totals)

        def update_targets(block: tuple[np.ndarray, _Targets]) -> _Targets:
            codes, previous = block
            residuals = previous.residuals - predictions.take(
                _assign_nodes(packing, tree.splits, codes)
            )
            return draw(previous._replace(residuals=residuals), tree=n_trees)

        targets = _cache_blocks(self._both.map(update_targets))
        if n_trees % _TREES_PER_CHECKPOINT == 0:
            checkpoint_root = Location(self._spark, targets.context.getCheckpointDir())
            checkpoint_dir = checkpoint_root / f"rdd-{targets.id()}"
            checkpoint_dir.make_temporary_folder()
            self._checkpoints.append(checkpoint_dir)
            targets.checkpoint()
        self._targets.append(targets)
        self._both = self._codes.zip(targets)

    def squared_errors(self) -> np.ndarray:
        """Return the row count and the sums of squared errors for all rows and held-out rows."""

        def compute_error_stats(rows: _Targets) -> np.ndarray:
            squares = rows.residuals**2
            return np.array([len(squares), squares.sum(), squares[rows.held_out].sum()])

        return self._targets[-1].map(compute_error_stats).reduce(add)

    def _release(self, keep: int) -> None:
        while len(self._targets) > keep:
            self._targets.pop(0).unpersist()
        while len(self._checkpoints) > keep:
            self._checkpoints.pop(0).remove_temporary_folder()


def _cache_blocks(blocks: RDD) -> RDD:
    # Serialize blocks without batching so that zip avoids an extra pass through Python.
    return blocks._reserialize(CPickleSerializer()).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )


def _drawn(rows: _Targets, tree: int, share: float, seed: int) -> _Targets:
    draws = np.random.default_rng([seed, tree, rows.block]).random(
        len(rows.residuals), np.float32
    )
    return rows._replace(drawn=(draws < share) & ~rows.held_out)


def _assign_nodes(
    packing: Packing, splits: list[_Split], codes: np.ndarray
) -> np.ndarray:
    """Return the leaf node ID for each row."""
    nodes = np.zeros(codes.shape[1], np.min_scalar_type(2 * len(splits)))
    for node, feature, last_bin, left, _ in splits:
        goes_right = packing.is_above(codes, feature, last_bin).view(np.uint8)
        nodes += (nodes == node).view(np.uint8) * (
            goes_right + nodes.dtype.type(left - node)
        )
    return nodes


def _build_histograms(
    packing: Packing, splits: list[_Split], nodes: list[int], blocks: Iterator[tuple]
) -> Iterator[np.ndarray]:
    settle_worker()
    node_offsets = np.zeros(2 * len(splits) + 1, np.intp)
    node_offsets[nodes] = np.arange(len(nodes)) * CODES
    totals = np.zeros((packing.n_bytes, len(nodes) * CODES), complex)
    for codes, targets in blocks:
        leaf_ids = _assign_nodes(packing, splits, codes)
        node_mask = (leaf_ids == np.array(nodes, leaf_ids.dtype)[:, None]).any(axis=0)
        rows = np.flatnonzero(node_mask & targets.drawn)
        row_offsets = node_offsets.take(leaf_ids.take(rows))
        row_stats = targets.residuals.take(rows) + 1j
        for byte_totals, byte_codes in zip(totals, codes):
            np.add.at(byte_totals, row_offsets + byte_codes.take(rows), row_stats)
    yield packing.by_bin(totals.reshape(packing.n_bytes, len(nodes), CODES))


def _means(totals: np.ndarray) -> np.ndarray:
    return totals.real / np.maximum(totals.imag, 1)


def _grow_tree(
    rows: _Rows,
    packing: Packing,
    settings: "BoostingSettings",
    rng: np.random.Generator,
) -> tuple[list[_Split], np.ndarray]:
    """Grow a tree by greedily reducing residual variance; return its splits and node totals."""
    offsets = packing.bin_offsets()
    n_features = len(packing.fields)
    bin_to_feature = np.repeat(np.arange(n_features), np.diff(offsets))
    n_candidates = math.ceil(settings.feature_share * n_features)
    min_leaf_rows = settings.min_leaf_rows
    splits = []
    level = {0: rows.histograms([], [0])[0]}
    totals = [level[0][: offsets[1]].sum()]
    for depth in range(1, settings.max_depth + 1):
        feature_histograms = np.split(
            np.array(list(level.values())), offsets[1:-1], axis=1
        )
        left_totals, split_nodes = (
            np.hstack([bins.cumsum(axis=1) for bins in feature_histograms]),
            [],
        )
        for node, left in zip(level, left_totals):
            right = totals[node] - left
            is_candidate = (rng.permutation(n_features) < n_candidates)[bin_to_feature]
            gains = (_means(left) - _means(right)) ** 2 * left.imag * right.imag
            gains *= is_candidate & (np.minimum(left.imag, right.imag) >= min_leaf_rows)
            if gains[best_bin := gains.argmax()] > 0:
                feature = int(bin_to_feature[best_bin])
                child = len(totals)
                gain = float(gains[best_bin] / totals[node].imag ** 2)
                splits.append(
                    _Split(node, feature, int(best_bin - offsets[feature]), child, gain)
                )
                totals += [left[best_bin], right[best_bin]]
                split_nodes.append(
                    (node, *sorted((child, child + 1), key=lambda n: totals[n].imag))
                )
        if depth == settings.max_depth or not split_nodes:
            break
        child_histograms = rows.histograms(
            splits, [smaller for _, smaller, _ in split_nodes]
        )
        parent_histograms, level = level, {}
        for (parent, smaller, larger), histogram in zip(split_nodes, child_histograms):
            level |= {smaller: histogram, larger: parent_histograms[parent] - histogram}
    return splits, np.array(totals)


def _to_spark_model(
    spark: SparkSession, trees: list[_Tree], thresholds: list[np.ndarray]
) -> GBTRegressionModel:
    """Write the trees in Spark ML format and load the model. Nodes have gains but no impurities."""
    nodes = []
    for tree_id, (splits, totals, _) in enumerate(trees):
        # Spark ML computes gains on twice the residual for every tree after the first.
        scale = 4 if tree_id else 1
        splits_by_node = {
            node: (
                scale * gain,
                left,
                left + 1,
                (feature, [thresholds[feature][last_bin]], -1),
            )
            for node, feature, last_bin, left, gain in splits
        }
        for node, (total, mean) in enumerate(zip(totals, _means(totals))):
            stats = mean, math.nan, [total.imag, total.real, math.nan], int(total.imag)
            nodes.append(
                (
                    tree_id,
                    (
                        node,
                        *stats,
                        *splits_by_node.get(node, (-1.0, -1, -1, (-1, [], -1))),
                    ),
                )
            )

    def build_metadata_json(model: str, **extra_fields) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.regression.{model}",
            "uid": model,
            "timestamp": 0,
        }
        metadata |= {
            "sparkVersion": spark.version,
            "paramMap": _MODEL_PARAMS,
            "defaultParamMap": {},
        }
        return json.dumps(metadata | extra_fields)

    model_metadata = build_metadata_json(
        "GBTRegressionModel", numFeatures=len(thresholds), numTrees=len(trees)
    )
    trees_metadata = [
        (n, build_metadata_json("DecisionTreeRegressionModel"), t.weight)
        for n, t in enumerate(trees)
    ]
    folder = create_scratch_folder(spark, "trees")
    Location(spark, f"{folder}/metadata/part-00000").write_bytes(
        model_metadata.encode()
    )
    for name, rows, schema in (
        (
            "treesMetadata",
            trees_metadata,
            "treeID int, metadata string, weights double",
        ),
        ("data", nodes, _NODES_SCHEMA),
    ):
        create_local_dataframe(spark, rows, schema).coalesce(1).write.parquet(
            f"{folder}/{name}"
        )
    return GBTRegressionModel.read().session(spark).load(folder)
