from __future__ import annotations

import random
from os.path import commonprefix

import pytest

from leadflow.llm import lines, queries
from leadflow.llm.documents import ASCII_WHITESPACE
from leadflow.llm.suffix_array import build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs_or_cross_joins,
    documents,
    frame,
    generate_text,
)
from tests.support import assert_rows_equal, collect_sorted_rows

FOOTER = "All rights reserved by the made-up company."


def deduplicate_lines_reference(rows, threshold):
    """Remove repeated line runs that meet `threshold` by brute force, in document ID order."""
    seen = set()
    for doc_id, text in sorted(rows):
        doc_lines = [] if text is None else text.split("\n")
        trimmed, removed_indices = [
            line.strip(ASCII_WHITESPACE) for line in doc_lines
        ], set()
        for start in range(len(doc_lines)):
            for end in range(start + threshold.min_lines, len(doc_lines) + 1):
                run = tuple(trimmed[start:end])
                if run in seen and sum(map(len, run)) >= threshold.min_chars:
                    removed_indices.update(range(start, end))
                seen.add(run)
        deduped_text = "\n".join(
            line for index, line in enumerate(doc_lines) if index not in removed_indices
        )
        yield doc_id, len(doc_lines), len(removed_indices), (
            None if text is None else deduped_text
        )


def test_suffix_ranks_and_lcp_match_naive_sort(spark):
    rng = random.Random(1)
    shared = rng.choices(range(3), k=11)
    sequences = [
        [7] * 9,
        [7] * 6,
        [0, *shared, 1],
        [2, *shared, 0],
        shared,
        shared,
        [5],
    ]
    sequences += [rng.choices(range(2), k=rng.randint(1, 14)) for _ in range(25)]
    rows = [
        (i, pos, symbol)
        for i, sequence in enumerate(sequences)
        for pos, symbol in enumerate(sequence)
    ]
    actual = collect_sorted_rows(
        build_suffix_array(
            frame(spark, rows, "sequence long, position int, symbol long")
        )
    )

    symbol_ranks = {sequences[i][pos]: rank for i, pos, rank, _ in actual}
    suffixes = {
        (i, pos): [symbol_ranks[s] for s in sequences[i][pos:]] for i, pos, _ in rows
    }
    sorted_suffixes = [[], *sorted(suffixes.values())]
    expected = [
        (
            *suffix_key,
            rank := sorted_suffixes.index(suffix) - 1,
            len(commonprefix([sorted_suffixes[rank], suffix])),
        )
        for suffix_key, suffix in suffixes.items()
    ]
    assert actual == expected


@pytest.mark.parametrize(
    ("size", "fixtures"),
    [(lines.RunThreshold(1, 9), ()), (lines.RunThreshold(3, 4), ("tiny_tasks",))],
)
def test_dedup_of_overlapping_runs_matches_reference(spark, request, size, fixtures):
    for name in fixtures:
        request.getfixturevalue(name)
    rng = random.Random(size.min_lines)
    line_pool = ["", "}", "ok", " ok\r", "four", "ñandú", "a longer line"]
    texts = [
        "\n".join(rng.choices([*line_pool, f"own {i}"], k=rng.randint(1, 12)))
        for i in range(60)
    ]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *texts, texts[0], "}\n" * 14]))
    result_df = lines.dedup_lines(documents(spark, rows), size)
    assert_no_python_udfs_or_cross_joins(result_df)
    assert_rows_equal(result_df, deduplicate_lines_reference(rows, size))


def test_repeated_runs_point_to_first_occurrence(spark):
    texts = [
        f"own\n{FOOTER}\nbye",
        f"new\nnewer\n{FOOTER}\nbye\nend",
        f"bye\nother\n{FOOTER}",
    ]
    runs_df = lines.find_repeated_runs(
        documents(spark, zip((1, 2, None), texts, strict=True))
    )
    assert_rows_equal(runs_df, [(2, 2, 2, 1, 1), (None, 2, 1, 1, 1)])


def test_preserves_extra_columns_and_drops_documents_emptied_by_dedup(spark):
    long_text = "\n".join(f"line {i} {generate_text(i, 3)}" for i in range(20_000))
    unchanged_rows = [(1, FOOTER), (1, FOOTER), (2, None), (3, "")]
    rows = [
        *unchanged_rows,
        (4, f"{FOOTER}\n "),
        (None, f"hello\n{FOOTER}"),
        (5, f"{long_text}\n{FOOTER}"),
    ]
    expected_df = documents(spark, [*unchanged_rows, (None, "hello"), (5, long_text)])
    assert_rows_equal(
        lines.drop_repeated_lines(documents(spark, rows)),
        collect_sorted_rows(expected_df),
    )


def test_query_matches_reference(spark, sample_dir, ask):
    rows = collect_sorted_rows(ask("SELECT doc_id, text FROM documents"))
    assert_rows_equal(
        queries.line_dedup(spark, sample_dir),
        deduplicate_lines_reference(rows, lines.RunThreshold()),
    )
