from __future__ import annotations

import random

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from leadflow.llm.forest import Forest, Node, train_forest
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def examples(spark):
    rand = random.Random(1).random
    points = [[rand(), rand(), rand()] for _ in range(300)]
    rows = [(point, int(point[0] * point[1] + rand() / 3 > 0.4)) for point in points]
    return spark.createDataFrame(rows, "values array<double>, label int")


@pytest.fixture(scope="module")
def learner(spark):
    return RandomForestClassifier(numTrees=7, maxDepth=5, seed=3)


def test_traversal_goes_left_at_threshold_and_stops_at_shallow_leaves(spark):
    stump = (Node(1, 2.0, 1, 2, 0.5), Node(0, 0.0, 1, 1, 0.0), Node(0, 0.0, 2, 2, 1.0))
    forest = Forest((stump, (Node(0, 0.0, 0, 0, 0.5),)), depth=3)
    features_df = spark.range(1, 4).select(
        "id", F.array(F.lit(9.0), F.col("id")).alias("values")
    )
    scored_df = features_df.select(
        "id", forest.probability(F.col("values")).alias("probability")
    )
    assert_rows_equal(scored_df, [(1, 0.25), (2, 0.25), (3, 0.75)])


def test_probabilities_match_mllib_regardless_of_partitioning(examples, learner):
    forest = train_forest(examples.repartition(5), learner)
    features_df = (
        examples.sort("values")
        .coalesce(1)
        .withColumn("features", array_to_vector("values"))
    )
    scored_df = learner.fit(features_df).transform(features_df)
    comparison_df = scored_df.select(
        forest.probability(F.col("values")).alias("own"),
        vector_to_array("probability")[1],
    )
    actual, expected = zip(*comparison_df.collect(), strict=True)
    assert len(set(expected)) > 20
    assert actual == pytest.approx(expected, abs=1e-12)
