"""Random forest stored as plain data and evaluated as a SQL expression.

MLlib trains the trees on a bounded training set. Inference uses only array functions over a single
literal, so the scan's query plan contains no model object or UDF.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.storage.files import join_path
from leadflow.storage.scratch import scratch_folder

_TREES_SCHEMA = "array<array<struct<feature:int, threshold:double, left:int, right:int, share:double>>>"


class Node(NamedTuple):
    """Decision tree node. Values <= `threshold` go `left`; a leaf points to itself on both sides.

    `share` is the fraction of positive training examples at this node, from 0 to 1.
    """

    feature: int
    threshold: float
    left: int
    right: int
    share: float


@dataclass(frozen=True)
class Forest:
    """Trained trees stored as node tuples, root first. `depth` is an upper bound on tree depth."""

    trees: tuple[tuple[Node, ...], ...]
    depth: int

    def probability(self, features: Column) -> Column:
        """Return the mean leaf `share` across all trees for a precomputed feature array."""

        def find_leaf(tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                goes_left = F.get(features, node["feature"]) <= node["threshold"]
                return F.get(
                    tree, F.when(goes_left, node["left"]).otherwise(node["right"])
                )

            return F.aggregate(
                F.array_repeat(F.lit(0), self.depth), F.get(tree, 0), descend
            )

        nodes = [[node._asdict() for node in tree] for tree in self.trees]
        trees = F.from_json(F.lit(json.dumps(nodes)), _TREES_SCHEMA)
        votes = F.aggregate(
            trees, F.lit(0.0), lambda acc, tree: acc + find_leaf(tree)["share"]
        )
        return votes / len(self.trees)


def train_forest(examples: DataFrame, estimator: RandomForestClassifier) -> Forest:
    """Fit `estimator` on finite feature `values` and a `label` column containing both 0 and 1.

    The caller must bound the number of examples. Rows are sorted so that training is deterministic
    regardless of partitioning. A tree of depth d collects fewer than 2^(d + 1) nodes to the driver.
    """
    spark = examples.sparkSession
    sorted_examples = examples.coalesce(1).sortWithinPartitions("values", "label")
    model = estimator.fit(
        sorted_examples.withColumn("features", array_to_vector("values"))
    )
    with scratch_folder(spark, "forest") as model_dir:
        model.save(model_dir)
        nodes = sorted(
            _parse_tree_nodes(
                spark.read.parquet(join_path(model_dir, "data"))
            ).collect()
        )
    trees = groupby(nodes, key=lambda row: row.tree)
    return Forest(
        tuple(tuple(Node(*row.node) for row in rows) for _, rows in trees),
        estimator.getMaxDepth(),
    )


def _parse_tree_nodes(model_data: DataFrame) -> DataFrame:
    """Parse MLlib's saved forest data into `tree`, `id` and `node` columns."""
    is_split = F.col("leftChild") >= 0
    class_counts = F.col("impurityStats")
    node = F.struct(
        F.when(is_split, F.col("split.featureIndex")).otherwise(0),
        F.when(is_split, F.get("split.leftCategoriesOrThreshold", 0)).otherwise(0.0),
        F.when(is_split, F.col("leftChild")).otherwise(F.col("id")),
        F.when(is_split, F.col("rightChild")).otherwise(F.col("id")),
        # A tree's bootstrap sample can be empty on very small training sets; default to 0.5.
        F.coalesce(
            F.try_divide(class_counts[1], class_counts[0] + class_counts[1]), F.lit(0.5)
        ),
    )
    flattened = model_data.select(F.col("treeID").alias("tree"), "nodeData.*")
    return flattened.select("tree", "id", node.alias("node"))
