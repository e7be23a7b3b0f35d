"""Vectorized batch scoring for MLlib random forests.

MLlib evaluates all trees for one row at a time, with a cache miss at nearly every node. Evaluating
one tree for a batch of rows keeps that tree in the CPU cache. The probabilities are the same.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from lanewise.models.blocks import narrowed
from lanewise.sources.workspace import ScratchFolder

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def predict_forest_probability(spark: SparkSession, model: object) -> Column | None:
    """Return the probability of label 1 for a row's ``features``.

    Return None unless ``model`` is a binary random forest classifier with only continuous splits.
    """
    if not isinstance(model, RandomForestClassificationModel) or model.numClasses != 2:
        return None
    nodes = _load_node_arrays(spark, model)
    if (nodes["numCategories"] >= 0).any():
        return None
    broadcast_nodes = spark.sparkContext.broadcast(nodes)
    n_features = model.numFeatures

    @arrow_udf("double")
    def predict_batch(features: pa.Array) -> pa.Array:
        return pa.array(
            _average_tree_predictions(
                broadcast_nodes.value,
                narrowed(features.flatten().to_numpy()),
                n_features,
            )
        )

    return predict_batch(vector_to_array("features"))


def _load_node_arrays(
    spark: SparkSession, model: RandomForestClassificationModel
) -> dict[str, np.ndarray]:
    """Load one array per node field, sorted by tree and node id. Leaves point to themselves."""
    with ScratchFolder(spark) as temp_dir:
        model.write().save(str(temp_dir))
        nodes_df = spark.read.parquet(str(temp_dir / "data")).select(
            "treeID", "nodeData.*"
        )
        table = nodes_df.selectExpr(
            "treeID",
            "id",
            "split.numCategories",
            "greatest(split.featureIndex, 0L) AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
            "bigint(if(leftChild < 0, id, leftChild)) AS below",
            "bigint(if(rightChild < 0, id, rightChild)) AS above",
            "impurityStats[0] AS losses",
            "impurityStats[1] AS wins",
        ).toArrow()
    sorted_table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
    return {name: sorted_table[name].to_numpy() for name in sorted_table.column_names}


def _average_tree_predictions(
    nodes: dict[str, np.ndarray], flat_features: np.ndarray, n_features: int
) -> np.ndarray:
    """Average the leaf win probabilities across trees for each row of ``n_features`` values."""
    row_offsets = np.arange(0, len(flat_features), n_features)
    votes = np.zeros((2, len(row_offsets)))
    roots = np.flatnonzero(nodes["id"] == 0)
    for start, end in zip(roots, [*roots[1:], None], strict=True):
        tree = {name: field[start:end] for name, field in nodes.items()}
        children = np.column_stack([tree["below"], tree["above"]]).ravel()
        node_ids = np.zeros_like(row_offsets)
        previous_ids = None
        while not np.array_equal(node_ids, previous_ids):
            feature_values = flat_features.take(
                row_offsets + tree["feature"].take(node_ids)
            )
            go_left = feature_values <= tree["threshold"].take(node_ids)
            node_ids, previous_ids = (
                children.take(node_ids + node_ids + ~go_left),
                node_ids,
            )
        class_counts = np.array([tree["losses"], tree["wins"]])
        if class_counts.any():
            votes += (class_counts / class_counts.sum(0)).take(node_ids, axis=1)
    return votes[1] / votes.sum(0)
