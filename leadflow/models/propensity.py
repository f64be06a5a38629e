"""Propensity models for sales handoffs and answered calls."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.clock import DEFAULT_ZONE, start_of_day
from leadflow.functions.events import (
    TOUCH_ORDER,
    has_lead_and_time,
    is_answered_call,
    is_call,
    is_chat,
)
from leadflow.functions.leads import is_true
from leadflow.functions.times import local_date, local_hour, utc_literal
from leadflow.operators.activity import join_touches_to_leads
from leadflow.scale.ordered import OrderedGroups, Previous, RunningSum
from leadflow.storage.scratch import checkpoint, materialize_to_parquet

_HASH_BUCKETS = 2**14
_RIDGE_PENALTY = 0.02

# Counts up to this value get their own category; larger ones are bucketed by powers of two.
_MAX_EXACT_COUNT = 8


def score_handoff_likelihood(
    leads: DataFrame, score_from: date, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Train on leads that arrived before `score_from` and predict a `score` for later ones.

    CRM columns are deliberately excluded: they are populated at handoff and would leak the label.
    """
    contacted_at = F.col("first_contact_at")
    features = {
        "source": F.col("source"),
        "ai": F.col("ai_handled"),
        "chats": _count_bucket(F.col("conversation_count")),
        "calls": _count_bucket(F.col("outbound_call_count")),
        "has_phone": F.col("customer_phone") != "",
        "has_email": F.col("customer_email") != "",
        **_time_of_week(contacted_at, zone),
    }
    labelled = leads.withColumn("handed", is_true("was_handed_off"))
    is_train = contacted_at < utc_literal(start_of_day(score_from, zone))
    scored = _fit_and_score(
        labelled.where(is_train), labelled.where(~is_train), features, "handed"
    )
    return scored.select("lead_id", "handed", "score")


def predict_call_answer(
    touches: DataFrame, leads: DataFrame, score_from: date, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Train on outbound calls before `score_from` and predict a `score` for later ones.

    Features use only information available at the time of the call.
    """
    calls = materialize_to_parquet(_enrich_calls(touches, leads))
    called_at = F.col("occurred_at")
    features = {
        "source": F.col("source"),
        "ai": F.col("ai_handled"),
        "agent": F.col("agent"),
        "attempt": _count_bucket(F.col("attempt")),
        "chats": _count_bucket(F.col("chats_before")),
        "follows": F.col("before.is_call"),
        "pause": _log_duration_bucket(called_at - F.col("before.occurred_at")),
        "lead_age": _log_duration_bucket(called_at - F.col("first_contact_at")),
        **_time_of_week(called_at, zone),
    }
    is_train = called_at < utc_literal(start_of_day(score_from, zone))
    scored = _fit_and_score(
        calls.where(is_train), calls.where(~is_train), features, "answered"
    )
    return scored.select("touch_id", "lead_id", "answered", "score")


def _enrich_calls(touches: DataFrame, leads: DataFrame) -> DataFrame:
    """Enrich each outbound call with its attempt number, previous touch and lead attributes."""
    events = (
        touches.where(has_lead_and_time())
        .select(
            "lead_id",
            *TOUCH_ORDER,
            "agent",
            is_call().alias("is_call"),
            is_chat().alias("is_chat"),
            is_answered_call().alias("answered"),
        )
        .distinct()
    )
    enriched = join_touches_to_leads(
        events, leads, "source", "ai_handled", "first_contact_at"
    )
    history = OrderedGroups.of(
        enriched, ["lead_id"], TOUCH_ORDER, drawn_from=events
    ).scan(
        attempt=RunningSum(F.col("is_call").cast("int")),
        chats_before=RunningSum(F.col("is_chat").cast("int")),
        before=Previous(F.struct("occurred_at", "is_call")),
    )
    return history.rows.where("is_call")


def _fit_and_score(
    train_df: DataFrame,
    scoring_df: DataFrame,
    features: Mapping[str, Column],
    label: str,
) -> DataFrame:
    """Fit a logistic regression of `label` on categorical `features`; add `score` to `scoring_df`.

    Rows with identical features are pre-aggregated, so the solver iterates over combinations
    instead of raw rows. Feature hashing needs no vocabulary, and unseen categories add nothing.
    """
    columns = {
        f"_trait_{name}": feature.cast("string") for name, feature in features.items()
    }
    grouped = train_df.withColumns(columns).groupBy(
        *columns, F.col(label).cast("long").alias("y")
    )
    # One all-null example per class keeps the fit defined on empty or single-class data.
    prior = (
        train_df.sparkSession.range(2, numPartitions=1)
        .toDF("y")
        .withColumn("count", F.lit(1))
    )
    hasher = FeatureHasher(
        inputCols=list(columns), outputCol="features", numFeatures=_HASH_BUCKETS
    )
    examples = hasher.transform(
        grouped.count().unionByName(prior, allowMissingColumns=True)
    )
    estimator = LogisticRegression(
        labelCol="y", weightCol="count", regParam=_RIDGE_PENALTY, tol=1e-4
    )
    model = estimator.fit(checkpoint(examples.select("features", "y", "count")))
    predictions = model.transform(hasher.transform(scoring_df.withColumns(columns)))
    return predictions.withColumn("score", vector_to_array(F.col("probability"))[1])


def _time_of_week(timestamp: Column, zone: str) -> dict[str, Column]:
    return {
        "hour": local_hour(timestamp, zone),
        "weekday": F.weekday(local_date(timestamp, zone)),
    }


def _count_bucket(count: Column) -> Column:
    return F.when(count > _MAX_EXACT_COUNT, F.pow(2, F.ceil(F.log2(count)))).otherwise(
        count
    )


def _log_duration_bucket(duration: Column) -> Column:
    """Bucket a duration in minutes on a log2 scale; null for a missing or negative interval."""
    minutes = duration.cast("long") / 60
    return F.when(minutes >= 0, F.floor(F.log2(minutes + 1)))
