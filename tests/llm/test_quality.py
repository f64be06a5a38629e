from __future__ import annotations

from collections import Counter

import pytest

from leadflow.llm import quality, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal, collect_sorted_rows

LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 9),
    "repeated_phrases": generate_text(2, 39) + " a b c d e" * 2,
    "echoes": " ".join(f"{word} {word}" for word in split_words(generate_text(3, 20))),
    "symbols": generate_text(4, 30).replace(" ", "# "),
    "capitals": generate_text(5, 30).upper(),
    "few_letters": generate_text(6, 10) + " 1 2 3 4 5 6 7 8 9",
    "control_codes": generate_text(7, 20) + "\x00\x01\x02",
    "word_length": generate_text(8, 12).replace(" ", "abcdefghijklmnop "),
    "repeated_lines": f"menu\n{generate_text(9, 9)}\nmenu\n{generate_text(10, 9)}\nmenu",
    "exclamations": generate_text(11, 30).replace(" ", "! "),
    "bullets": "- " + generate_text(12, 30),
    "ellipses": generate_text(13, 30) + "…",
}


def compute_metrics_reference(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_cases(spark):
    long_text = generate_text("long", 200_000) + " " + generate_text("long", 50)
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        "x " * 5,
        "x " * 6,
        "a\na \n\n\na\r\na",
        long_text,
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, texts[4]), (4, "same id")]
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    metrics_df = quality.build_quality_metrics(documents(spark, rows)).select(columns)
    assert_rows_equal(
        metrics_df,
        [(doc_id, *compute_metrics_reference(text)) for doc_id, text in rows],
    )


def test_each_rule_sets_its_failure_bit_and_boundary_values_pass(spark):
    boundary_texts = [generate_text(1, 10), generate_text(2, 40) + " a b c d e" * 2]
    metrics_df = quality.build_quality_metrics(
        documents(spark, enumerate([*LOW_QUALITY_TEXTS.values(), *boundary_texts]))
    )
    assert list(LOW_QUALITY_TEXTS) == list(quality.RULES)
    expected = [*(1 << bit for bit in range(len(LOW_QUALITY_TEXTS))), 0, 0]
    assert_rows_equal(metrics_df.select("doc_id", "failure_bits"), enumerate(expected))


@pytest.fixture
def ledger(spark):
    failures = [(), ("symbols",), ("symbols",), ("symbols", "too_short"), ("bullets",)]
    failures.append(("bullets", "ellipses"))
    rows = [(i, 10**i, quality.rule_mask(rules)) for i, rules in enumerate(failures)]
    return frame(spark, rows, "doc_id long, n_words long, failure_bits long")


def test_policies_require_only_precomputed_metrics(ledger):
    def get_retained_ids(policy):
        return [
            row[0]
            for row in collect_sorted_rows(
                quality.apply_policy(ledger, policy).where("kept")
            )
        ]

    assert get_retained_ids(quality.BASE_POLICY) == [0, 1, 2, 4, 5]
    assert get_retained_ids(quality.CURRENT_POLICY) == [0, 4]


def test_ablations_count_rejections_unique_to_each_rule(ledger):
    ablations = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(quality.compute_rule_ablations(ledger))
    }
    symbols_mask = quality.rule_mask(["symbols"])
    short_mask = quality.rule_mask(["too_short"])
    assert ablations["v2", "symbols"] == (
        2,
        3,
        2,
        110,
        symbols_mask,
        symbols_mask | short_mask,
    )
    assert ablations["v2", "too_short"] == (
        2,
        1,
        0,
        0,
        symbols_mask | short_mask,
        symbols_mask | short_mask,
    )
    assert ablations["v1", "too_short"][:4] == (5, 1, 1, 1_000)
    assert ablations["v2", "bullets"][:4] == (2, 2, 1, 100_000)
    assert ablations["v2", "capitals"] == (2, 0, 0, 0, None, None)


def test_filter_returns_passing_rows_unchanged(spark):
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 40)),
            (None, generate_text(2, 40)),
            (3, None),
            (4, "short"),
        ],
    )
    assert_rows_equal(
        quality.filter_by_quality(docs_df),
        collect_sorted_rows(docs_df.where("length(text) > 5")),
    )


def test_invalid_utf8_bytes_count_as_characters(spark):
    invalid_utf8_df = spark.sql(
        "SELECT 1L AS doc_id, CAST(X'61FF2062' AS STRING) AS text"
    )
    assert_rows_equal(
        quality.build_quality_metrics(invalid_utf8_df).select("n_words", "word_chars"),
        [(2, 3)],
    )


def test_query_matches_reference_sql_and_labels(spark, sample_dir, ask):
    result_df = queries.quality_rules(spark, sample_dir)
    expected = ask(queries.TEXT_MEASUREMENTS_SQL)
    assert_rows_equal(
        result_df.select(expected.column_names), collect_sorted_rows(expected)
    )
    mismatches_sql = """FROM result JOIN labels USING (doc_id)
                     WHERE kept != (quality = 1 AND NOT base_failed)"""
    assert ask(mismatches_sql, result=result_df).num_rows == 0
