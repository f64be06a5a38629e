from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from leadflow.llm import language, queries
from leadflow.llm.batches import TextBatch
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows_equal, collect_sorted_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": "ka lo mi ner sta",
    "bb": "ción que ña ez rr",
    "cc": "жи ла ко про ст",
}


def test_profile_is_weighted_sum_of_trigram_hypervectors():
    encoder = language.Encoder(dimensions=100)
    vectors = {c: encoder.letter_vectors(np.array([ord(c)]))[0] for c in " abé"}

    def compute_profile(normalized_text):
        trigram_counts = Counter(
            normalized_text[i : i + 3] for i in range(len(normalized_text) - 2)
        )
        return sum(
            math.ceil(math.sqrt(n))
            * np.roll(vectors[a], 2)
            * np.roll(vectors[b], 1)
            * vectors[c]
            for (a, b, c), n in trigram_counts.items()
        )

    texts = TextBatch.of(pa.array(["Abba, 12 abba ABBA!", "1 2", "bÉ"]))
    expected = [
        compute_profile(" abba abba abba "),
        np.zeros(100),
        compute_profile(" bé "),
    ]
    assert np.array_equal(encoder.bundle(texts, np.arange(3)), expected)


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (i, generate_text(i, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for i in range(9)
    ]
    return documents(
        spark,
        [*rows, (1, "no label", None), (2, None, "dd"), (3, "1", "dd")],
        LABELLED_SCHEMA,
    )


def test_prototypes_do_not_depend_on_partitioning(examples):
    baseline_model, repartitioned_model = (
        language.train_language_model(examples.repartition(n)) for n in (1, 5)
    )
    assert baseline_model.languages == repartitioned_model.languages == tuple(SYLLABLES)
    assert np.array_equal(baseline_model.prototypes, repartitioned_model.prototypes)


def test_edge_case_texts_are_classified_only_if_they_contain_letters(spark, examples):
    mostly_cc = (
        generate_text(1, 2_000, SYLLABLES["aa"])
        + " "
        + generate_text(2, 200_000, SYLLABLES["cc"])
    )
    rows = [*enumerate([*EDGE_CASE_TEXTS, "́"]), (None, mostly_cc), (None, mostly_cc)]
    model = language.train_language_model(examples)
    predictions = collect_sorted_rows(
        language.identify_languages(documents(spark, rows), model)
    )
    assert [row[:2] for row in predictions[:2]] == [(None, "cc")] * 2
    for (_, text), (_, predicted_lang, score, _) in zip(
        rows[:-2], predictions[2:], strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert predicted_lang in SYLLABLES and 0 <= score <= 1
        else:
            assert (predicted_lang, score) == ("und", 0)


def test_ties_break_alphabetically_and_untrained_model_returns_undetermined(spark):
    same_text_df = documents(
        spark, [(1, "same", "zz"), (2, "same", "yy")], LABELLED_SCHEMA
    )
    for train_df, expected_lang, score in (
        (same_text_df, "yy", 1.0),
        (same_text_df.limit(0), "und", 0.0),
    ):
        predictions_df = language.identify_languages(
            same_text_df, language.train_language_model(train_df)
        )
        assert_rows_equal(
            predictions_df,
            [(1, expected_lang, score, 0.0), (2, expected_lang, score, 0.0)],
        )


def test_held_out_accuracy(spark, sample_dir, ask):
    sql = """SELECT count(*), avg((lang = lang_pred)::INT)
             FROM result JOIN documents USING (doc_id) WHERE held_out"""
    [(n_held_out, accuracy)] = collect_sorted_rows(
        ask(sql, result=queries.language_id(spark, sample_dir))
    )
    assert n_held_out > 250 and accuracy >= 0.99
