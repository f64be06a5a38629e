from __future__ import annotations

import math
import random

import pytest

from leadflow.llm import decontamination, queries
from leadflow.llm.bit_votes import with_bitwise_majority
from leadflow.llm.decontamination import LeakSearchConfig
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs_or_cross_joins,
    documents,
    frame,
    generate_text,
)
from tests.support import assert_rows_equal, collect_sorted_rows

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("n_votes", [1, 7, 63])
def test_bitwise_majority_matches_per_bit_counts(spark, n_votes):
    rng = random.Random(n_votes)
    rows = [
        (i, [rng.getrandbits(64) - 2**63 for _ in range(n_votes)]) for i in range(20)
    ]
    vote_exprs = [f"votes[{index}]" for index in range(n_votes)]
    result_df = with_bitwise_majority(
        frame(spark, rows, "id long, votes array<long>"), vote_exprs, "most"
    )
    for _, values, majority in result_df.collect():
        bit_counts = (sum(value >> bit & 1 for value in values) for bit in range(64))
        assert majority % 2**64 == sum(
            1 << bit for bit, n in enumerate(bit_counts) if 2 * n > n_votes
        )


@pytest.mark.parametrize("radius", [3, 7])
def test_join_returns_exactly_the_fingerprints_within_hamming_radius(spark, radius):
    rng = random.Random(radius)
    centre = rng.getrandbits(64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), i % 10)) for i in range(2_000)
    ]
    rows = [
        (i, 5 + 2 * (i % 7 == 0), (centre ^ mask) - 2**63)
        for i, mask in enumerate(flip_masks)
    ]
    windows_df = frame(spark, rows, "id long, width int, fingerprint long")
    index_df = frame(
        spark, [(5, centre - 2**63, radius)], "width int, fingerprint long, radius int"
    )
    matches_df = decontamination.join_within_radius(windows_df, index_df, radius)
    assert_no_python_udfs_or_cross_joins(matches_df)
    expected = [(i,) for i in range(2_000) if i % 10 <= radius and i % 7]
    assert_rows_equal(matches_df.select("id").distinct(), expected)


@pytest.mark.parametrize("index_rows", [4_000_000, 30_000])
def test_items_of_any_length_are_found_at_any_offset(spark, index_rows):
    items = {
        n: generate_text(("item", n), n)
        for n in (5, 6, 8, 9, 13, 14, 19, 29, 30, 41, 62, 83, 400)
    }
    cases = [(n, offset) for n in items for offset in range(22)]
    texts = [
        f"{generate_text((n, k), k)} {items[n]} {generate_text((k, n), k % 2 * 30)}"
        for n, k in cases
    ]
    benchmark_df = frame(spark, items.items(), ITEM_SCHEMA)
    config = LeakSearchConfig(index_rows_per_pass=index_rows)
    leaks_df = decontamination.find_leaks(
        documents(spark, enumerate(texts)), benchmark_df, config
    )
    assert_rows_equal(
        leaks_df, [(i, n, 1.0, offset) for i, (n, offset) in enumerate(cases)]
    )


def test_verification_uses_weighted_shingle_overlap(spark):
    words = generate_text("item", 54).split()
    prompt = generate_text("prompt", 44)
    questions = [(10 + i, f"{prompt} {generate_text(i, 8)}") for i in range(6)]
    benchmark_df = frame(spark, [(1, " ".join(words)), *questions], ITEM_SCHEMA)
    texts = [
        ", ".join(words).upper(),
        " ".join([*words[:45], "changed", *words[46:]]),
        " ".join([*words[:45], "inserted", *words[45:]]),
        " ".join(words[:44]) + " " + generate_text("tail", 20),
        " ".join(words[:43]) + " " + generate_text("tail", 20),
        " ".join(reversed(words)),
        f"{prompt} {generate_text('another question', 8)}",
    ]
    no_excerpts_config = LeakSearchConfig(min_excerpt_weight=math.inf)
    leaks_df = decontamination.find_leaks(
        documents(spark, enumerate(texts)), benchmark_df, no_excerpts_config
    )
    expected = [(0, 1, 1.0), (1, 1, 45 / 50), (2, 1, 46 / 50), (3, 1, 40 / 50)]
    assert_rows_equal(leaks_df.drop("first_word"), expected)


def test_flags_excerpts_but_ignores_short_ones_and_common_prompts(spark):
    words = generate_text("item", 54).split()
    prompt = generate_text("prompt", 44)
    questions = [(10 + i, f"{prompt} {generate_text(i, 8)}") for i in range(6)]
    benchmark_df = frame(spark, [(1, " ".join(words)), *questions], ITEM_SCHEMA)
    excerpts = [
        " ".join(words[start : start + n]) for n in (14, 12) for start in range(20)
    ]
    texts = [
        f"{generate_text(i, i * 3)} {excerpt} {generate_text(-i, 5)}"
        for i, excerpt in enumerate([*excerpts, prompt])
    ]
    leaks_df = decontamination.find_leaks(
        documents(spark, enumerate(texts)), benchmark_df
    )
    assert_rows_equal(leaks_df.drop("first_word"), [(i, 1, 10 / 50) for i in range(20)])


def test_edge_case_rows_and_duplicate_ids_are_checked_independently(spark):
    item = generate_text("item", 20)
    benchmark_df = frame(
        spark, [(None, item), (None, item), (2, None), (3, "One"), (4, "")], ITEM_SCHEMA
    )
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 99)),
        (50, generate_text(2, 99)),
    ]
    contaminated = [
        (None, item),
        (50, item),
        (50, item),
        (51, f"{generate_text(3, 100_000)} {item}"),
    ]
    docs_df = documents(spark, clean + contaminated)
    report_df = decontamination.contamination_report(docs_df, benchmark_df)
    assert_rows_equal(
        report_df,
        [(i, False, 0, None, 0.0) for i, _ in clean]
        + [(i, True, 1, None, 1.0) for i, _ in contaminated],
    )
    assert_rows_equal(
        decontamination.drop_contaminated(docs_df, benchmark_df),
        collect_sorted_rows(documents(spark, clean)),
    )
    assert_rows_equal(
        decontamination.drop_contaminated(docs_df, benchmark_df.limit(0)),
        collect_sorted_rows(docs_df),
    )


def test_query_matches_brute_force_search(spark, sample_dir, ask):
    sql = r"""
        CREATE OR REPLACE MACRO plain(text) AS
            regexp_replace(lower(text || ' '), '[^\pL\pN]+', ' ', 'g');
        WITH texts AS MATERIALIZED (SELECT doc_id, plain(text) AS text FROM documents),
             items AS MATERIALIZED (SELECT plain(text) AS item FROM benchmark)
        SELECT doc_id, bool_or(contains(text, item)) FROM texts, items GROUP BY doc_id"""
    expected = collect_sorted_rows(ask(sql))
    assert 0 < sum(is_contaminated for _, is_contaminated in expected) < 100
    result_df = queries.benchmark_decontamination(spark, sample_dir)
    assert_rows_equal(result_df.select("doc_id", "contaminated"), expected)
