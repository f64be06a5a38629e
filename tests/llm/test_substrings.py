from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from leadflow.llm import queries, substrings
from leadflow.llm.batches import TextBatch
from leadflow.llm.prefix_free import PrefixFreeParser
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows_equal, settings, collect_sorted_rows


def deduplicate_substrings_reference(rows, length):
    """Remove repeated substrings by brute force, processing documents in the given order."""
    seen = set()
    for doc_id, text in rows:
        raw = (text or "").encode()
        duplicate_mask = bytearray(len(raw))
        for start in range(len(raw) - length + 1):
            if (substring := raw[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(substring)
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(raw, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(raw), spans, deduplicated


def make_overlapping_texts(length):
    rng = random.Random(length)
    source = (
        generate_text("source", length) + "é\0ñ😀" * 3 + generate_text("more", length)
    )

    def random_substring():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(length - 5, 2 * length)]

    spliced = [
        "".join(random_substring() + rng.choice(["", "\0", "x"]) for _ in range(3))
        for _ in range(40)
    ]
    boundary_cases = [
        f"<{n}{generate_text('edge', length)[:n]}{n}>"
        for n in (length - 1, length, length + 1)
    ]
    periodic = ["a" * length, "a" * (length + 1), "ab" * 3 * length, "\0" * 2 * length]
    halves = [
        generate_text("split", length)[: length // 2 + 1],
        generate_text("split", length)[length // 2 + 1 :],
    ]
    bit_strings = ["".join(rng.choices("01", k=3 * length)) for _ in range(20)]
    return [
        *EDGE_CASE_TEXTS,
        *spliced,
        *boundary_cases,
        *periodic,
        *halves,
        "".join(halves),
        *bit_strings,
        *spliced[:3],
    ]


@pytest.mark.parametrize("length", [9, 10, 31, 100])
def test_every_substring_starts_in_exactly_one_phrase(length):
    texts = TextBatch.of(pa.array(make_overlapping_texts(length)))
    phrases = PrefixFreeParser(length).phrases(texts)
    phrase_ranges = zip(
        phrases["owner"], phrases["first"], phrases["count"], strict=True
    )
    starts = [(i, first + k) for i, first, count in phrase_ranges for k in range(count)]
    assert starts == [
        (i, k) for i, raw in enumerate(texts) for k in range(len(raw) - length + 1)
    ]
    assert (phrases["lead"] + PrefixFreeParser(length).window).max() <= length


@pytest.mark.parametrize("length", [12, 100])
def test_dictionary_and_parse_combine_into_suffix_order(length):
    parser = PrefixFreeParser(length)
    texts = TextBatch.of(pa.array(make_overlapping_texts(length)))
    raw, phrases = list(texts), parser.phrases(texts)
    phrase_ranges = zip(
        phrases["owner"], phrases["first"], phrases["count"], strict=True
    )
    contexts = [
        raw[i][first : first + count + length - 1] for i, first, count in phrase_ranges
    ]
    phrase_indices, offsets, run_ids = parser.equal_strings(
        TextBatch.of(pa.array(contexts)), phrases["lead"]
    )
    strings = [
        contexts[i][k : k + length]
        for i, k in zip(phrase_indices, offsets, strict=True)
    ]
    assert strings == sorted(strings)
    assert np.diff(run_ids).tolist() == [
        a != b for a, b in zip(strings, strings[1:], strict=False)
    ]


@pytest.mark.parametrize(
    ("length", "crowd", "batch_rows"), [(100, 512, 1_000), (100, 2, 4), (12, 6, 9)]
)
def test_overlapping_repeats_match_brute_force(spark, length, crowd, batch_rows):
    texts = make_overlapping_texts(length)
    rows = [*enumerate(texts), (None, texts[20] + " without an id")]
    expected = list(deduplicate_substrings_reference(rows, length))
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        reordered_df = documents(spark, [rows[12], *rows[::-1], rows[9], rows[9]])
        result_rows = substrings.remove_repeated_substrings(
            reordered_df, length, crowd
        ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in result_rows
    ]
    assert sorted(actual, key=str) == sorted(
        [*expected, expected[12], *[expected[9]] * 2], key=str
    )


def test_removes_repeat_at_end_of_long_text(spark):
    text = generate_text("long", 300_000)
    [row] = substrings.remove_repeated_substrings(
        documents(spark, [(1, f"{text}|{text[:150]}")])
    ).collect()
    assert row.kept == f"{text}|".encode()


def test_substring_dedup_query_matches_brute_force(spark, sample_dir, ask):
    rows = collect_sorted_rows(ask("SELECT doc_id, text FROM documents"))
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in deduplicate_substrings_reference(
            rows, 100
        )
    ]
    assert_rows_equal(queries.substring_dedup(spark, sample_dir), expected)
