"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy hashing.

Fingerprints are deduplicated first, so any number of exact copies cost one row. Distinct ones are
bucketed by the blocking keys from `golay`, which miss no close pair, and verified by Hamming
distance. A skewed key is split into tiles that separate tasks verify. Tasks emit spanning edges
rather than all matching pairs, and duplicate groups are the connected components of those edges.

Each input row gets a result based on its full text, and other columns are ignored. Null and blank
texts have fingerprint zero and are matched like any other. Rows with a null id are included; a
group is identified by its smallest id, or null if all its ids are null. Empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from leadflow.llm.batches import (
    bounded_ranges,
    expand_counts,
    run_start_mask,
    iter_text_batches,
    rebatch_by_key,
)
from leadflow.llm.documents import DOC_KEY, key_columns, to_keyed_rows
from leadflow.llm.golay import FuzzyKeys
from leadflow.llm.staging import materialize
from leadflow.scale.components import connected_components
from leadflow.scale.skew import sample_for_size_estimate, skew_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_TILE_SIZE = 1_024
_PAIRS_PER_BATCH = 2**20
_SHINGLES_PER_BATCH = 2**15


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text as a bigint.

    ASCII letters are lowercased and each shingle of `shingle_words` words, including repeats, is
    hashed with XXH64; a shorter text is one shingle. A bit is set if over half of the hashes set it.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        values = [
            _simhash(doc, shingle_words)
            for batch in iter_text_batches(texts)
            for doc in batch
        ]
        return pa.array(values, pa.int64())

    return F.arrow_udf(simhash_batch, "long")(text.cast("binary"))


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its group's smallest id)."""
    fingerprints, groups = _grouped_fingerprints(documents, shingle_words, max_distance)
    labelled = skew_join(fingerprints, groups, ["fingerprint"], spread_by=DOC_KEY)
    return labelled.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each group's earliest document with all its columns, once even if its row repeats."""
    _, groups = _grouped_fingerprints(documents, shingle_words, max_distance)
    canonical_keys = groups.select(
        *(F.col("first")[name].alias(name) for name in DOC_KEY)
    ).distinct()
    canonical_rows = to_keyed_rows(documents).join(
        canonical_keys, list(DOC_KEY), "left_semi"
    )
    # Rows with the same key have the same text, so break ties on the remaining columns.
    tiebreaker = F.col("row").dropFields("text").cast("string")
    row_number = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy(tiebreaker))
    return (
        canonical_rows.withColumn("place", row_number)
        .where("place = 1")
        .select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_side: int = _TILE_SIZE,
) -> DataFrame:
    """Return `a`-`b` edges that give distinct `fingerprint`s the same components as all close pairs.

    A key with more than about `tile_side` rows is split into a square grid of tiles. Build-side
    (`home`) fingerprints are replicated across one grid row and probe-side fingerprints across one
    grid column, so every pair is still compared in some tile.
    """
    fuzzy_keys = FuzzyKeys(max_distance)

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(fuzzy_keys.of(batch["fingerprint"].to_numpy()))
            for batch in batches
        )

    def with_blocking_keys(df: DataFrame) -> DataFrame:
        schema = "key long, fingerprint long, home boolean"
        return df.select("fingerprint").mapInArrow(add_keys, schema)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(batches, "tile"):
            yield from _find_verified_edges(tiles, max_distance)

    sample, samples_per_side = sample_for_size_estimate(
        fingerprints, ["fingerprint"], tile_side
    )
    grid_sizes = (
        with_blocking_keys(sample)
        .groupBy("key")
        .agg(F.ceil(F.count("*") / samples_per_side).alias("sides"))
    )
    keyed = with_blocking_keys(fingerprints).join(
        materialize(grid_sizes.where("sides > 1")), "key", "left"
    )
    tiled = keyed.select("fingerprint", F.inline(_assign_tiles()))
    ordered = tiled.repartition("tile").sortWithinPartitions("tile")
    return ordered.mapInArrow(verify_candidates, "a long, b long")


def _grouped_fingerprints(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints and the `first` document of each distinct fingerprint's group."""
    fingerprint_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        documents.select("doc_id", *key_columns(), fingerprint_col)
    )
    earliest = F.min(F.struct(*DOC_KEY, "doc_id")).alias("first")
    distinct = materialize(fingerprints.groupBy("fingerprint").agg(earliest))

    components = connected_components(link_fingerprints(distinct, max_distance))
    linked = components.withColumnRenamed("node", "fingerprint")
    members = linked.join(distinct, "fingerprint")
    canonical_docs = members.groupBy("component").agg(F.min("first").alias("first"))
    grouped = skew_join(
        linked, canonical_docs, ["component"], spread_by=["fingerprint"]
    ).drop("component")
    return fingerprints, grouped.unionByName(
        distinct.join(linked, "fingerprint", "left_anti")
    )


def _assign_tiles() -> Column:
    """Return a keyed row's tiles, each with build-side (`home`) and probe-side (`visits`) flags."""
    key = F.col("key")
    grid_size = F.col("sides")
    is_home = F.col("home")
    salt = F.pmod(F.xxhash64("fingerprint"), grid_size)
    grid_indices = F.sequence(F.lit(0).cast("long"), grid_size - 1)

    def make_assignment(
        tile: Column, is_build: Column | bool, is_probe: bool
    ) -> Column:
        flags = F.lit(is_build).alias("home"), F.lit(is_probe).alias("visits")
        return F.struct(tile.alias("tile"), *flags)

    build_tiles = F.transform(
        grid_indices, lambda i: make_assignment(F.xxhash64(key, salt, i), True, False)
    )
    probe_tiles = F.transform(
        grid_indices, lambda i: make_assignment(F.xxhash64(key, i, salt), False, True)
    )
    return (
        F.when(grid_size.isNull(), F.array(make_assignment(key, is_home, True)))
        .when(is_home, F.concat(build_tiles, probe_tiles))
        .otherwise(probe_tiles)
    )


def _find_verified_edges(
    tiles: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Join each tile's probe and build sides, and yield edges spanning pairs within `max_distance`."""
    tile_ids = np.cumsum(run_start_mask(tiles["tile"].to_numpy())) - 1
    values = tiles["fingerprint"].to_numpy()
    is_build, is_probe = (
        tiles[name].to_numpy(zero_copy_only=False) for name in ("home", "visits")
    )
    build_values = values[is_build]
    probe_values = values[is_probe]
    probe_tiles = tile_ids[is_probe]
    build_counts = np.bincount(tile_ids[is_build], minlength=tile_ids[-1] + 1)
    build_starts = np.cumsum(build_counts) - build_counts
    for start, end in bounded_ranges(build_counts[probe_tiles], _PAIRS_PER_BATCH):
        probe_idx, offset = expand_counts(build_counts[probe_tiles[start:end]])
        a = probe_values[start + probe_idx]
        b = build_values[build_starts[probe_tiles[start + probe_idx]] + offset]
        is_match = (a != b) & (
            np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
        )
        if is_match.any():
            yield _spanning_edges(a[is_match], b[is_match])


def _spanning_edges(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Return at most one edge per node, linking it to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints[:, root[endpoints[0]] != root[endpoints[1]]]]
    is_non_root = nodes[root] != nodes
    return pa.record_batch({"a": nodes[root][is_non_root], "b": nodes[is_non_root]})


def _simhash(text: bytes, shingle_words: int) -> int:
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    word_bounds = np.flatnonzero(
        np.frombuffer(b" " + normalized + b" ", np.uint8) == 0x20
    )
    shingle_size = min(shingle_words, len(word_bounds) - 1)
    starts = word_bounds[:-shingle_size]
    ends = word_bounds[shingle_size:] - 1
    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, len(starts), _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        bounds = zip(starts[batch].tolist(), ends[batch].tolist(), strict=True)
        hashes = np.array(
            [xxh64_intdigest(normalized[i:j], _HASH_SEED) for i, j in bounds], "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(starts)).tobytes(), "little", signed=True
    )
