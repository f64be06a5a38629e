"""Tests for saving and loading models. The toxic term used here is synthetic."""

from __future__ import annotations

import pytest

from leadflow.llm import language, secret_scan, toxicity
from leadflow.llm.forest import Forest, Node
from leadflow.llm.saved_models import load_model, save_model
from tests.llm.corpora import frame, generate_text
from tests.support import collect_sorted_rows

STUMP = (Node(0, 0.1, 1, 2, 1 / 3), Node(0, 0.0, 1, 1, 0.0), Node(0, 0.0, 2, 2, 1.0))


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (i, generate_text(i, 20) + " zørg" * (i % 2), "ab"[i % 2], i % 2)
        for i in range(40)
    ]
    return frame(spark, rows, "doc_id long, text string, lang string, toxic int")


@pytest.fixture
def reloaded(spark, tmp_path):
    def round_trip(model):
        save_model(spark, model, str(tmp_path / "model"))
        return load_model(spark, str(tmp_path / "model"))

    return round_trip


@pytest.mark.parametrize("taught", ["true", "false"])
def test_language_model_round_trip_preserves_predictions(corpus, reloaded, taught):
    model = language.train_language_model(
        corpus.where(taught), language.Encoder(64, seed=5)
    )
    before_df, after_df = (
        language.identify_languages(corpus, m) for m in (model, reloaded(model))
    )
    assert collect_sorted_rows(before_df) == collect_sorted_rows(after_df)


@pytest.mark.parametrize("taught", ["true", "toxic = 1"])
def test_toxicity_model_round_trip_preserves_scores(corpus, reloaded, taught):
    model = toxicity.train_toxicity(
        corpus, corpus.where(taught), toxicity.TrainingConfig(trees=2)
    )
    before_df, after_df = (
        toxicity.score_toxicity(corpus, m) for m in (model, reloaded(model))
    )
    assert collect_sorted_rows(before_df) == collect_sorted_rows(after_df)


@pytest.mark.parametrize("forest", [None, Forest((STUMP,), depth=1)])
def test_secret_filter_round_trips_and_cannot_be_overwritten(reloaded, forest):
    model = secret_scan.SecretFilter(forest, ("clé", "key"))
    assert reloaded(model) == model
    with pytest.raises(FileExistsError):
        reloaded(model)
