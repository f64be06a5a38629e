"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The lexicon is learned from the labels, so it works in any language they cover. Training features
use an out-of-fold lexicon to prevent target leakage; otherwise the trees would see far stronger
matches than unseen text produces. Likewise, the calibration is fitted to out-of-fold predictions,
where each fold is scored by trees trained on the other folds.

A score depends only on the full text. Every input row is scored, regardless of its id, and other
columns are ignored. Null text is treated as empty. Labels with a null id or value are ignored, and
a document with conflicting labels is treated as toxic. Unless both classes are present, every score
is the fraction of toxic examples, or 0 if there are none. Empty input returns no rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.concurrency import run_concurrently
from leadflow.llm.documents import valid_utf8_text
from leadflow.llm.sampling import bounded_sample
from leadflow.llm.staging import materialize
from leadflow.llm.toxicity_features import TIERS, extract_features, extract_terms

_NUM_FOLDS = 4

# The z-score for a 95% confidence interval.
_CONFIDENCE_Z = 1.96


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most `max_examples` labelled documents are sampled by hash.

    Insults tend to repeat within a text while incidental words do not, so repeated occurrences
    count as evidence for a term, capped at `uses_per_text`.
    """

    max_examples: int = 30_000
    max_terms: int = 20_000
    uses_per_text: int = 3
    trees: int = 20
    depth: int = 3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. Without `trees` and `calibration`, it predicts `base_rate` for every text."""

    base_rate: float
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train_toxicity(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to the documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels`."""
    examples = materialize(_sample_examples(documents, labels, training))
    base_rate = examples.agg(F.avg("toxic")).first()[0] or 0.0
    if base_rate in (0, 1):
        return ToxicityModel(base_rate, {})

    lexicon, *out_of_fold_lexicons = _learn_lexicons(examples, base_rate, training)
    folds = (
        examples.where(F.col("fold") == fold).withColumn(
            "values", extract_features(F.col("text"), fold_lexicon)
        )
        for fold, fold_lexicon in enumerate(out_of_fold_lexicons)
    )
    featurized = materialize(reduce(DataFrame.union, folds).drop("text"))
    # The features take only a few megabytes. A single sorted partition makes training deterministic.
    ordered = featurized.coalesce(1).sortWithinPartitions("doc_id", "values")
    vectors = ordered.withColumn("features", array_to_vector("values"))

    fit_tasks = [
        partial(_train_gbt, vectors.where(condition), training)
        for condition in _training_subset_filters()
    ]
    gbt_model, *out_of_fold_models = run_concurrently(documents.sparkSession, fit_tasks)
    return ToxicityModel(
        base_rate, lexicon, gbt_model, _calibrate(vectors, out_of_fold_models)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability that its text is toxic."""
    if model.trees is None:
        return documents.select("doc_id", F.lit(model.base_rate).alias("score"))
    vector = array_to_vector(extract_features(valid_utf8_text(), model.lexicon))
    raw_scores = _with_raw_score(
        documents.select("doc_id", vector.alias("features")), model.trees
    )
    return model.calibration.transform(raw_scores).select("doc_id", "score")


def _sample_examples(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Sample labelled documents, deduplicate them by text and assign each to a fold."""
    valid_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("toxic"))
    )
    sample = bounded_sample(
        valid_labels, ["doc_id"], training.max_examples, training.seed
    )
    texts = documents.select("doc_id", valid_utf8_text().alias("text"))
    return (
        texts.join(F.broadcast(sample), "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        .withColumn(
            "fold", F.pmod(F.xxhash64(F.lit(training.seed), "text"), F.lit(_NUM_FOLDS))
        )
    )


def _training_subset_filters() -> list[Column]:
    """Return a filter for the full training set, followed by one that holds out each fold."""
    return [F.lit(True), *(F.col("fold") != fold for fold in range(_NUM_FOLDS))]


def _learn_lexicons(
    examples: DataFrame, base_rate: float, training: TrainingConfig
) -> list[dict[str, float]]:
    """Return the top `max_terms` terms by weight for each of the `_training_subset_filters`."""
    term = F.explode(extract_terms(F.col("text"), training.uses_per_text)).alias("term")
    occurrences = examples.select("fold", "toxic", term)
    subset_filters = _training_subset_filters()
    weights = (
        _term_weight(
            F.count_if(condition & (F.col("toxic") == 1)),
            F.count_if(condition),
            base_rate,
        )
        for condition in subset_filters
    )
    term_weights = occurrences.groupBy("term").agg(F.array(*weights).alias("weights"))
    candidates = materialize(
        term_weights.where(F.array_max("weights") >= TIERS["mild"])
    )

    def collect_top_terms(subset_idx: int) -> dict[str, float]:
        terms = candidates.select("term", F.col("weights")[subset_idx].alias("weight"))
        ranked = terms.where(F.col("weight") >= TIERS["mild"]).orderBy(
            F.desc("weight"), "term"
        )
        return dict(ranked.take(training.max_terms))

    return [collect_top_terms(subset_idx) for subset_idx in range(len(subset_filters))]


def _term_weight(n_toxic: Column, n_total: Column, base_rate: float) -> Column:
    """Score how strongly a term indicates toxicity, from 0 at the base rate to 1.

    Uses the lower bound of the Wilson interval for the toxic fraction of the term's occurrences, so
    that a few chance occurrences do not inflate the weight of a rare term.
    """
    margin = _CONFIDENCE_Z * F.sqrt(
        F.try_divide(n_toxic * (n_total - n_toxic), n_total) + _CONFIDENCE_Z**2 / 4
    )
    lower_bound = (n_toxic + _CONFIDENCE_Z**2 / 2 - margin) / (
        n_total + _CONFIDENCE_Z**2
    )
    return F.coalesce((lower_bound - base_rate) / (1 - base_rate), F.lit(0.0))


def _train_gbt(
    vectors: DataFrame, training: TrainingConfig
) -> GBTClassificationModel | None:
    classifier = GBTClassifier(
        labelCol="toxic",
        maxIter=training.trees,
        maxDepth=training.depth,
        maxBins=64,
        minInstancesPerNode=2,
        stepSize=0.2,
        seed=training.seed,
    )
    return None if vectors.isEmpty() else classifier.fit(vectors)


def _calibrate(
    vectors: DataFrame, out_of_fold_models: list[GBTClassificationModel | None]
) -> IsotonicRegressionModel:
    # Anchor points at (0, 0) and (1, 1) keep the curve defined even with very few real examples.
    points = vectors.sparkSession.range(2).selectExpr(
        "double(id) AS raw_score", "id AS toxic"
    )
    for fold, gbt_model in enumerate(out_of_fold_models):
        if gbt_model is not None:
            holdout_scores = _with_raw_score(
                vectors.where(F.col("fold") == fold), gbt_model
            )
            points = points.union(holdout_scores.select(*points.columns))
    isotonic = IsotonicRegression(
        featuresCol="raw_score", labelCol="toxic", predictionCol="score"
    )
    return isotonic.fit(points)


def _with_raw_score(vectors: DataFrame, gbt_model: GBTClassificationModel) -> DataFrame:
    return gbt_model.transform(vectors).withColumn(
        "raw_score", vector_to_array("probability")[1]
    )
