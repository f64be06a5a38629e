from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from leadflow.llm import mixing, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs_or_cross_joins,
    documents,
    frame,
    split_words,
)
from tests.support import assert_rows_equal, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
RECIPE = mixing.MixConfig(block_tokens=8, shard_blocks=16)


def make_numbered_text(doc_id, n_words):
    """Build a text in which each word has the form `doc_id:position`."""
    return " ".join(f"{doc_id}:{position}" for position in range(n_words))


ROWS = [
    *((i, make_numbered_text(i, 10), "big") for i in range(60)),
    (60, make_numbered_text(60, 250), "big"),
    (None, make_numbered_text(None, 13), "Tiny"),
    (61, make_numbered_text(61, 107), None),
    (61, make_numbered_text(61, 107), None),
    (62, make_numbered_text(62, 30), "unweighted"),
    *((70 + i, text, "") for i, text in enumerate(EDGE_CASE_TEXTS[:4])),
]
WEIGHTS = [("big", 3.0), ("Tiny", 2.0), (None, 1.0), ("", 5.0), ("absent", 9.0)]

# "Tiny" is capped at 39 of the 1,000-word budget. The remaining 961 are split 3:1.
TARGETS = {"big": 720.75, "Tiny": 39.0, None: 240.25, "unweighted": 0.0, "": 0.0}


def build_mix_plan(spark, docs_df):
    return mixing.plan_mix(
        docs_df, frame(spark, WEIGHTS, "source string, weight double"), RECIPE
    )


@pytest.fixture(scope="module")
def mix(spark):
    return build_mix_plan(spark, documents(spark, ROWS, DOCUMENT_SCHEMA))


def test_permute_index_produces_permutation_for_any_size(spark):
    indices_df = spark.range(1, 70).select(
        "id", F.explode(F.sequence(F.lit(0), F.col("id") - 1))
    )
    permuted_df = indices_df.withColumn(
        "to", mixing.permute_index(F.col("col"), F.col("id"), F.lit(7))
    )
    assert collect_sorted_rows(permuted_df.select("id", "to")) == collect_sorted_rows(
        indices_df
    )
    assert permuted_df.where("to = col").count() < 140


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources_df = frame(
        spark,
        [(name,) for name in ("b", None, "😀", "￿", "B", "", "b")],
        "source string",
    )
    expected = [("", 1), ("B", 2), ("b", 3), ("￿", 1), ("😀", 2), (None, 3)]
    assert_rows_equal(mixing.cyclic_weights(sources_df), expected)


def test_every_source_meets_its_capped_target(mix):
    usage_df = mix.usage()
    source_totals_df = usage_df.groupBy("source", "target").agg(F.sum("taken"))
    assert_rows_equal(
        source_totals_df,
        [(name, target, round(target)) for name, target in TARGETS.items()],
    )
    assert_rows_equal(
        usage_df.select("doc_id", "size"),
        {(i, len(split_words(text))) for i, text, _ in ROWS},
    )


def test_block_contents_match_reported_usage(spark, mix):
    blocks_df = mix.blocks(documents(spark, ROWS, DOCUMENT_SCHEMA))
    assert_no_python_udfs_or_cross_joins(blocks_df)
    blocks = blocks_df.orderBy("shard", "position").collect()
    assert [(b.shard, b.position) for b in blocks] == [
        divmod(i, 16) for i in range(len(blocks))
    ]
    assert all(len(block.text.split()) == block.n_tokens <= 8 for block in blocks)
    assert sum(block.n_tokens < 8 for block in blocks) <= 1 + 3 + 3
    assert len({block.source for block in blocks[:16]}) > 1

    word_counts = Counter(word for block in blocks for word in block.text.split())
    assert {word_counts[word] for word in make_numbered_text(None, 13).split()} == {3}
    assert {word_counts[word] for word in make_numbered_text(61, 107).split()} == {2, 3}
    assert {word_counts[word] for word in make_numbered_text(60, 250).split()} == {0, 1}
    words_per_doc = Counter(word.split(":")[0] for word in word_counts.elements())
    assert words_per_doc == {
        str(row.doc_id): row.taken for row in mix.usage().collect() if row.taken
    }


@pytest.mark.usefixtures("tiny_tasks")
def test_plan_does_not_depend_on_row_order_or_partitioning(spark, mix):
    repartitioned_mix = build_mix_plan(
        spark, documents(spark, ROWS[::-1], DOCUMENT_SCHEMA).repartition(5)
    )
    assert collect_sorted_rows(repartitioned_mix.spans) == collect_sorted_rows(
        mix.spans
    )


def test_query_matches_iterative_budget_redistribution(spark, sample_dir, ask):
    rows = [
        (i, len(split_words(text)), s)
        for i, text, s in collect_sorted_rows(
            ask("SELECT doc_id, text, source FROM documents")
        )
    ]
    source_sizes = Counter()
    for _, size, source in rows:
        source_sizes[source] += size
    weights, capped = {
        source: i % 3 + 1 for i, source in enumerate(sorted(source_sizes))
    }, {}
    while True:
        words_per_weight = (source_sizes.total() - sum(capped.values())) / sum(
            weights[s] for s in source_sizes if s not in capped
        )
        targets = {
            source: capped.get(source, words_per_weight * weight)
            for source, weight in weights.items()
        }
        if not (
            newly_capped := {
                s: 3.0 * source_sizes[s]
                for s in source_sizes
                if targets[s] > 3 * source_sizes[s]
            }
        ):
            break
        capped |= newly_capped

    result_df = queries.source_mixing(spark, sample_dir)
    expected = [
        (i, size, source_sizes[source], targets[source]) for i, size, source in rows
    ]
    assert_rows_equal(
        result_df.select("doc_id", "size", "source_size", "target"), expected
    )
    assert result_df.where("taken > 3 * size").isEmpty()
    for source, n_sampled in result_df.groupBy("source").sum("taken").collect():
        assert abs(n_sampled - targets[source]) <= 0.5
