from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from leadflow.llm import golay, queries, simhash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def plain_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def find_pairs_within_distance(fingerprints, max_distance=3):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_golay_code_is_perfect():
    words = np.random.default_rng(1).integers(0, 2**golay.WORD_BITS, 50_000)
    word_indices, _, is_home = golay.ListDecoder(3).decode(words)
    assert np.array_equal(word_indices, np.arange(len(words))) and is_home.all()
    assert set(np.bincount(golay.ListDecoder(4).decode(words)[0])) == {1, 6}


@pytest.mark.parametrize("distance", range(golay.MAX_DISTANCE + 1))
def test_every_fingerprint_within_distance_probes_a_home_key(distance):
    rng = random.Random(distance)
    fuzzy_keys = golay.FuzzyKeys(distance)
    flip_positions = combinations(range(64), distance)
    if distance > 3:
        flip_positions = (rng.sample(range(64), distance) for _ in range(3_000))
    flip_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in flip_positions], np.uint64
    ).view(np.int64)
    for fingerprint in (0, -1, *(rng.getrandbits(64) - 2**63 for _ in range(3))):
        base_keys = fuzzy_keys.of(np.array([fingerprint]))
        neighbour_keys = fuzzy_keys.of(fingerprint ^ flip_masks)
        matches_home_key = np.isin(
            neighbour_keys["key"], base_keys["key"][base_keys["home"]]
        )
        assert set(neighbour_keys["fingerprint"][matches_home_key]) == set(
            fingerprint ^ flip_masks
        )


def test_tiling_preserves_connected_components_in_dense_buckets(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(62) - 2**61 for _ in range(2)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 63, 2), 3)) for _ in range(150)
    )
    fingerprints = sorted({rng.choice(centres) ^ mask for mask in flip_masks})
    fingerprints_df = frame(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    expected = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints)
    )
    assert (
        2
        < len({min(component) for component in expected.values()})
        < len(fingerprints) / 2
    )
    assert (
        find_connected_components(
            fingerprints,
            collect_sorted_rows(
                simhash.link_fingerprints(fingerprints_df, tile_side=4)
            ),
        )
        == expected
    )


def test_fingerprints_match_reference_on_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", "A  B\nC", generate_text("long", 70_000)]
    fingerprints_df = documents(spark, enumerate(texts)).select(
        "doc_id", simhash.fingerprint(F.col("text"))
    )
    assert [
        value % 2**64 for _, value in collect_sorted_rows(fingerprints_df)
    ] == list(map(plain_fingerprint, texts))


@pytest.mark.usefixtures("tiny_tasks")
def test_keeps_one_row_per_near_duplicate_cluster(spark):
    text = generate_text(1, 3_000)
    near_duplicates = [
        (5, text),
        (5, text),
        (None, text.upper()),
        *((i, text + " more") for i in range(9, 30)),
    ]
    other_rows = [
        (5, generate_text(2, 50)),
        (None, generate_text(3, 50)),
        (7, None),
        (8, ""),
    ]
    docs_df = documents(spark, near_duplicates + other_rows)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert_rows_equal(
        deduped_df,
        collect_sorted_rows(documents(spark, [near_duplicates[0], *other_rows[:3]])),
    )


def test_query_matches_all_pairs_comparison(spark, sample_dir, ask):
    fingerprints = {
        i: plain_fingerprint(text)
        for i, text in collect_sorted_rows(ask("SELECT doc_id, text FROM documents"))
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    expected = [
        (i, f"{fingerprints[i]:016x}", min(component))
        for i, component in find_connected_components(
            fingerprints, similar_pairs
        ).items()
    ]
    assert_rows_equal(queries.simhash_near_dedup(spark, sample_dir), expected)
