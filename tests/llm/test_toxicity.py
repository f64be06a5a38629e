"""Tests for toxicity scoring. All text, including the insults, is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadflow.llm import queries, toxicity
from leadflow.llm.toxicity_features import FEATURES, extract_features, extract_terms
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, frame, generate_text
from tests.support import assert_rows_equal, collect_sorted_rows

LABEL_SCHEMA = "doc_id long, toxic int"


def test_features_match_hand_computed_values(spark):
    texts = ["YOU are a Z0rg!! so so so so so so blarghish, ok?", "zorg", "you"]
    features_col = extract_features(F.col("text"), {"zorg": 0.8, "blarg-": 0.4})
    rows = collect_sorted_rows(
        documents(spark, enumerate(texts)).select("doc_id", features_col)
    )
    sentence_features, word_features, _ = (
        dict(zip(FEATURES, row[1], strict=True)) for row in rows
    )
    assert sentence_features == pytest.approx(
        {
            **{"mild_hits": 2, "clear_hits": 1, "severe_hits": 1, "top_weight": 0.8},
            **{
                "mild_density": 2 / 12,
                "clear_density": 1 / 12,
                "severe_density": 1 / 12,
            },
            **{"second_person_rate": 1 / 12, "second_person_proximity": 0.8 / 4},
            **{"addressed_density": 1 / 12, "emphasis_rate": 3 / 12, "symbol_rate": 0},
            **{"capital_word_rate": 1 / 12, "capital_letter_rate": 4 / len(texts[0])},
            **{"obfuscation_rate": 1 / 12, "obfuscated_density": 1 / 12},
        }
    )
    assert (
        word_features["severe_density"] == 1
        and word_features["second_person_proximity"] == 0
    )


def test_extracts_normalized_words_and_stems(spark):
    docs_df = documents(spark, [(1, "¡Ñu! ñu ÑU bl@rghish ... z.o.r.g")])
    [(terms,)] = docs_df.select(extract_terms(F.col("text"), most=2)).collect()
    assert sorted(terms) == ["blarg-", "blarghi-", "blarghish", "zorg", "ñu", "ñu"]


def test_detects_learned_insult_regardless_of_position_or_obfuscation(spark):
    texts = [
        generate_text(i, 5 + i * 7 % 400) + " zorg" * (i % 4 == 0) for i in range(200)
    ]
    labels = [
        *((i, int(i % 4 == 0)) for i in range(200)),
        (0, 0),
        (None, 1),
        (1, None),
        (999, 1),
    ]
    config = toxicity.TrainingConfig(max_examples=150, trees=5)
    model = toxicity.train_toxicity(
        documents(spark, enumerate(texts)), frame(spark, labels, LABEL_SCHEMA), config
    )
    assert max(model.lexicon, key=model.lexicon.get) == "zorg"

    toxic = [
        (None, "what a Z0RG!"),
        (50, "zorg"),
        (50, "zorg"),
        (51, "fine " * 300_000 + "zorg"),
    ]
    clean = [*enumerate(EDGE_CASE_TEXTS), (50, generate_text("new", 80))]
    scores = toxicity.score_toxicity(documents(spark, toxic + clean), model)
    predictions = scores.select(
        "doc_id", F.col("score") >= 0.5, F.col("score").between(0, 1)
    )
    assert_rows_equal(
        predictions,
        [(i, True, True) for i, _ in toxic] + [(i, False, True) for i, _ in clean],
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    model = toxicity.train_toxicity(docs_df, frame(spark, labels, LABEL_SCHEMA))
    assert_rows_equal(toxicity.score_toxicity(docs_df, model), [(1, score), (2, score)])


def test_two_examples_are_enough_to_fit_a_model(spark):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    labels = frame(spark, [(1, 1), (2, 0)], LABEL_SCHEMA)
    model = toxicity.train_toxicity(docs_df, labels, toxicity.TrainingConfig(trees=2))
    assert (
        toxicity.score_toxicity(docs_df, model).where("score BETWEEN 0 AND 1").count()
        == 2
    )


def test_held_out_accuracy_and_calibration(spark, sample_dir, ask):
    sql = """SELECT 2 * sum(predicted * toxic) / sum(predicted + toxic), avg((score - toxic) ** 2)
             FROM result JOIN labels USING (doc_id) WHERE held_out"""
    [(f1, brier)] = collect_sorted_rows(
        ask(sql, result=queries.toxicity_scores(spark, sample_dir))
    )
    assert f1 >= 0.8 and brier <= 0.04
