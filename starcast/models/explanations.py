"""Decompose the prediction for a user-business pair into per-feature contributions.

Each tree node stores the mean value of the training rows that reached it. Every split on the
decision path changes that mean, and the change is attributed to the split feature. The changes add
up to the leaf value minus the root value, so the base value and the contributions always sum to
the prediction.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit

from starcast.models.boosting import RatingModel
from starcast.storage.versions import VersionedFolder


def with_contributions(df: DataFrame, model: RatingModel, model_path: str) -> DataFrame:
    """Add `base_value` and a `contributions` array to a DataFrame with a `features` column.

    Tree nodes are collected from the saved model. Their count is bounded by the model settings.
    """
    folder = VersionedFolder(df.sparkSession, model_path)
    trees_df = df.sparkSession.read.parquet(
        f"{folder.path_of(folder.manifest()['trees'])}/data"
    )
    nodes = trees_df.selectExpr(
        "treeID AS tree",
        "nodeData.id",
        "nodeData.prediction",
        "nodeData.leftChild",
        "nodeData.rightChild",
        "nodeData.split.featureIndex",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0) AS threshold",
    )
    nodes = nodes.toArrow().sort_by([("tree", "ascending"), ("id", "ascending")])
    tree_id, node_id, mean, left, right, feature, threshold = (
        c.to_numpy() for c in nodes.columns
    )
    roots = np.flatnonzero(node_id == 0)
    node_values = mean * np.array(model.trees.treeWeights)[tree_id]
    n_features = len(model.feature_names)

    @arrow_udf("array<double>")
    def contributions_udf(vectors: pa.Array) -> pa.Array:
        features = vectors.flatten().to_numpy().reshape(-1, n_features)
        contribs = np.zeros_like(features)
        for root in roots:
            row = np.arange(len(features))
            node = np.full(len(features), root)
            while (is_internal := left[node] >= 0).any():
                row, node = row[is_internal], node[is_internal]
                goes_left = features[row, feature[node]] <= threshold[node]
                child = root + np.where(goes_left, left[node], right[node])
                contribs[row, feature[node]] += node_values[child] - node_values[node]
                node = child
        return pa.ListArray.from_arrays(
            np.arange(len(features) + 1) * n_features, contribs.ravel()
        )

    base_value = lit(float(node_values[roots].sum()))
    return df.withColumns(
        {"base_value": base_value, "contributions": contributions_udf("features")}
    )
