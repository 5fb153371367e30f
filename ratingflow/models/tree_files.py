"""Convert fitted trees to an MLlib model by writing and loading MLlib's persistence format."""

from __future__ import annotations

import json
import time
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import SparkSession

from ratingflow.filesystem import HadoopPath
from ratingflow.models.block_boosting import Tree, variance
from ratingflow.workspace import scratch_path, scratch_scope

_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id:int,prediction:double,impurity:double,"
    "impurityStats:array<double>,rawCount:bigint,gain:double,leftChild:int,rightChild:int,"
    "split:struct<featureIndex:int,leftCategoriesOrThreshold:array<double>,numCategories:int>>"
)


def to_mllib_model(
    spark: SparkSession,
    estimator: GBTRegressor,
    trees: Sequence[Tree],
    thresholds: Sequence[np.ndarray],
) -> GBTRegressionModel:
    """Build a standard ``GBTRegressionModel`` from ``trees`` and the estimator's parameters."""

    def build_metadata(class_name: str, parameters: dict[str, object]) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                "timestamp": int(time.time() * 1000),
                "sparkVersion": spark.version,
                "uid": estimator.uid,
                "paramMap": parameters,
                "defaultParamMap": {},
                "numFeatures": len(thresholds),
                "numTrees": len(trees),
            }
        )

    parameters = {
        parameter.name: value
        for parameter, value in estimator.extractParamMap().items()
    }
    tree_metadata = build_metadata("DecisionTreeRegressionModel", {})
    step_size = estimator.getStepSize()
    tree_rows = [
        (index, tree_metadata, step_size if index else 1.0)
        for index in range(len(trees))
    ]
    node_rows = [
        (index, node)
        for index, tree in enumerate(trees)
        for node in _iter_node_rows(tree, thresholds)
    ]
    with scratch_scope():
        path = scratch_path(spark, "trees")
        for name, rows, schema in (
            ("treesMetadata", tree_rows, _TREE_METADATA_SCHEMA),
            ("data", node_rows, _NODE_SCHEMA),
        ):
            df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)
            df.write.parquet(f"{path}/{name}")
        model_metadata = build_metadata("GBTRegressionModel", parameters)
        HadoopPath(spark, f"{path}/metadata/part-00000").write_text(model_metadata)
        return GBTRegressionModel.load(path)


def _iter_node_rows(tree: Tree, thresholds: Sequence[np.ndarray]) -> Iterator[tuple]:
    # A heap index's bits encode its path from the root, so binary strings sort depth-first.
    node_ids = {
        heap_index: node_id for node_id, heap_index in enumerate(sorted(tree, key=bin))
    }
    for heap_index, node_id in node_ids.items():
        node = tree[heap_index]
        if node.feature is None:
            split_fields = -1, -1, (-1, [], -1)
        else:
            threshold = float(thresholds[node.feature][node.last_bin])
            split_fields = (
                node_ids[2 * heap_index],
                node_ids[2 * heap_index + 1],
                (node.feature, [threshold], -1),
            )
        impurity = float(variance(node.moments))
        count = int(node.moments[0])
        yield node_id, node.mean, impurity, list(
            node.moments
        ), count, node.gain, *split_fields
