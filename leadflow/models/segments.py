"""Engagement-based lead segmentation for follow-up planning."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.concurrency import run_concurrently
from leadflow.functions.numbers import zero_if_null
from leadflow.storage.scratch import checkpoint


def segment_leads(leads: DataFrame, segments: int = 5, restarts: int = 3) -> DataFrame:
    """Assign each lead a zero-based `segment` using k-means on standardized engagement features.

    Many leads have identical features, so the model is fitted on distinct profiles weighted by
    lead count. K-means can converge to a poor local optimum, so the lowest-cost restart is used.
    """
    lead_features = leads.select("lead_id", *_engagement_features())
    feature_names = lead_features.columns[1:]
    profiles = checkpoint(lead_features.groupBy(*feature_names).count())
    k = profiles.limit(segments).count()
    if k < 2:
        return lead_features.select("lead_id", F.lit(0).alias("segment"))

    features = array_to_vector(F.array(*_standardize_features(profiles, feature_names)))
    points = profiles.select(features.alias("features"), "count")
    estimators = (
        KMeans(k=k, seed=seed, weightCol="count", tol=0.01) for seed in range(restarts)
    )
    models = run_concurrently(
        leads.sparkSession, [partial(estimator.fit, points) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    predictions = best_model.transform(lead_features.withColumn("features", features))
    return predictions.select("lead_id", F.col("prediction").alias("segment"))


def _engagement_features() -> list[Column]:
    """Build engagement features, log-scaling counts so outliers do not form their own segment."""
    return [
        F.log1p(F.greatest("cc", F.lit(0))).alias("chats"),
        F.log1p(F.greatest("oc", F.lit(0))).alias("calls"),
        F.col("ai").cast("double").alias("ai"),
        F.col("ventas").cast("double").alias("handed"),
        zero_if_null("odoo_probability").alias("probability"),
    ]


def _standardize_features(
    profiles: DataFrame, feature_names: list[str]
) -> list[Column]:
    """Scale each feature to mean 0 and variance 1 over all leads; constant features become 0."""
    raw_features = array_to_vector(F.array(*feature_names))
    summary = Summarizer.metrics("mean", "std").summary(raw_features, F.col("count"))
    means, stddevs = profiles.select(summary).first()[0]
    return [
        (F.col(name) - float(mean)) / float(stddev) if stddev > 0 else F.lit(0.0)
        for name, mean, stddev in zip(feature_names, means, stddevs, strict=True)
    ]
