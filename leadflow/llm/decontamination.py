"""Benchmark decontamination using only built-in DataFrame functions.

1. Items and documents are tokenized into lowercase words, ignoring case and punctuation.
2. Each item uses the largest of `WINDOW_WIDTHS` that fits it, with a SimHash computed at every
   offset. Documents are fingerprinted at every `stride`-th offset for each width in use. An item
   has at least `stride` offsets, so any verbatim copy yields at least one identical window pair.
3. Multi-index hashing (Norouzi, Punjani and Fleet, 2012) finds all fingerprint pairs within the
   Hamming radius: one of their four 16-bit blocks must differ in at most `radius / 4` bits, so the
   index stores each item block with all such bit flips.
4. Each candidate is verified against the actual tokens. Similarity is the weighted fraction of the
   item's shingles found in the matching document span. A shingle's weight is 1 divided by the
   number of items containing it, which down-weights shared prompt templates.

A partial item also counts as a leak, and line deduplication can turn a full copy into a partial
one. Items are therefore also indexed with narrow windows, and a span with enough shared weight
matches regardless of its similarity.

The index is broadcast to avoid shuffling the corpus windows. Its size is estimated up front, and a
benchmark too large for one index is searched in multiple passes.

The full text of each document is searched, and other columns are ignored. Null or empty documents
are clean. Items that are null or shorter than one shingle are indistinguishable from ordinary prose
and never match; duplicate items count once. Rows with duplicate or null IDs are each evaluated on
their own text. An empty benchmark leaves every document clean, and an empty corpus returns no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.rows import evaluate_once, explode_rows
from leadflow.llm.bit_votes import with_bitwise_majority
from leadflow.llm.documents import DOC_KEY, key_columns, to_keyed_rows, text_or_empty
from leadflow.llm.staging import materialize

# Word counts are odd to avoid ties in the bitwise majority vote. Longer items use multiple windows
# of the maximum width.
WINDOW_WIDTHS = (1, 3, 5, 7, 11, 15, 23, 31, 47, 63)

# Windows of this width detect any verbatim 14-word excerpt using exact matching (radius 0).
_EXCERPT_WIDTH = 11

# Longer items are split into equal chunks to bound the work per candidate.
_CHUNK_WORDS = 256

_NUM_BLOCKS = 4
_BLOCK_BITS = 16
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and the size limit for the broadcast index.

    The default `min_excerpt_weight` corresponds to 13 consecutive words unique to one item.
    """

    radius: int = 7
    shingle_words: int = 5
    min_similarity: float = 0.8
    min_excerpt_weight: float = 9.0
    index_rows_per_pass: int = 4_000_000


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return matching (`doc_id`, `item_id`) pairs with the best `similarity` and its `first_word`."""
    leaks = _match_benchmark_items(documents, benchmark, config)
    return leaks.select("doc_id", "item_id", "similarity", "first_word")


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, match count (`n_items`) and best match.

    The best match is reported as `item_id` and `similarity`, which are null and 0 for clean rows.
    """
    best_item_id = F.min(F.struct(-F.col("similarity"), "item_id"))["item_id"]
    match_stats = (
        _match_benchmark_items(documents, benchmark, config)
        .groupBy(*DOC_KEY)
        .agg(
            F.count("*").alias("n"),
            best_item_id.alias("item_id"),
            F.max("similarity").alias("best"),
        )
    )
    joined = documents.select("doc_id", *key_columns()).join(
        match_stats, list(DOC_KEY), "left"
    )
    return joined.select(
        "doc_id",
        F.col("n").isNotNull().alias("contaminated"),
        F.coalesce("n", F.lit(0)).alias("n_items"),
        "item_id",
        F.coalesce("best", F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop rows that match a benchmark item and return the rest unchanged."""
    leaks = _match_benchmark_items(documents, benchmark, config).select(*DOC_KEY)
    return (
        to_keyed_rows(documents).join(leaks, list(DOC_KEY), "left_anti").select("row.*")
    )


def join_within_radius(
    windows: DataFrame, indexed: DataFrame, max_radius: int
) -> DataFrame:
    """Join rows of equal `width` whose fingerprints are within the indexed row's Hamming `radius`.

    `indexed` is broadcast, so the caller must bound its size. A pair appears once per matching
    block.
    """
    distance = F.bit_count(
        F.col("fingerprint").bitwiseXOR(F.col("indexed_fingerprint"))
    )
    index = F.broadcast(_build_multi_index(indexed, max_radius))
    pairs = (
        windows.select("*", _block_keys()).join(index, "block_key").drop("block_key")
    )
    return pairs.where(distance <= F.col("radius"))


def _build_multi_index(indexed: DataFrame, max_radius: int) -> DataFrame:
    """Index each fingerprint under every block value within the per-block Hamming radius."""
    return (
        indexed.select("*", _block_keys())
        .select("*", F.explode(F.lit(_bit_flip_masks(max_radius))).alias("variation"))
        .where(F.bit_count("variation") * _NUM_BLOCKS <= F.col("radius"))
        .withColumn("block_key", F.col("block_key").bitwiseXOR(F.col("variation")))
        .withColumnRenamed("fingerprint", "indexed_fingerprint")
        .drop("variation", "width")
    )


def _match_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    items = _prepare_items(benchmark, config.shingle_words)
    n_words = F.size("words").cast("long")
    keys_per_block = (n_words - F.col("width") + 1) * len(
        _bit_flip_masks(config.radius)
    ) + n_words
    index_rows = _NUM_BLOCKS * (items.agg(F.sum(keys_per_block)).first()[0] or 0)
    n_passes = max(1, math.ceil(index_rows / config.index_rows_per_pass))
    corpus = documents.select("doc_id", *key_columns(), _tokenize_text().alias("words"))
    batches = (
        items.where(F.pmod("item", F.lit(n_passes)) == i) for i in range(n_passes)
    )
    matches = (
        materialize(
            _verify_candidates(_find_candidates(corpus, batch, config), batch, config)
        )
        for batch in batches
    )
    best_match = F.min(F.struct(-F.col("similarity"), "first_word"))
    return (
        reduce(DataFrame.unionByName, matches)
        .groupBy("doc_id", *DOC_KEY, "item_id")
        .agg(
            F.max("similarity").alias("similarity"),
            best_match["first_word"].alias("first_word"),
        )
    )


def _prepare_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each distinct `item` with its `words`, window `width` and `shingles` by weight."""
    n_words = F.size("words")
    n_chunks = F.ceil(n_words / _CHUNK_WORDS)
    start, end = (
        F.floor((F.col("piece") + step) * n_words / n_chunks).cast("int")
        for step in (0, 1)
    )
    items = materialize(
        benchmark.select("item_id", evaluate_once(_tokenize_text()).alias("words"))
        .where(n_words >= shingle_words)
        .select("*", F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("piece"))
        .select("item_id", F.slice("words", start + 1, end - start).alias("words"))
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "words"))
    )
    distinct_shingles = F.array_distinct(_shingles("words", shingle_words))
    item_shingles = items.select("*", F.explode(distinct_shingles).alias("shingle"))
    weight = (1 / F.count_distinct(F.xxhash64("words"))).alias("weight")
    shingles = (
        item_shingles.select("item", "shingle")
        .join(item_shingles.groupBy("shingle").agg(weight), "shingle")
        .groupBy("item", "weight")
        .agg(F.collect_list("shingle").alias("members"))
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("weight", "members"))).alias(
                "shingles"
            )
        )
    )
    eligible_widths = (
        F.when(n_words >= w + _stride(w) - 1, w) for w in reversed(WINDOW_WIDTHS)
    )
    return materialize(
        items.withColumn("width", F.coalesce(*eligible_widths)).join(shingles, "item")
    )


def _find_candidates(
    corpus: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return the word span (`stretch`) around each document window that matches an item window."""
    full_queries = items.select(
        "item", "words", "width", F.lit(config.radius).alias("radius")
    )
    excerpt_cols = {"width": F.lit(_EXCERPT_WIDTH), "radius": F.lit(0)}
    queries = full_queries.unionByName(
        full_queries.where(F.col("width") > _EXCERPT_WIDTH).withColumns(excerpt_cols)
    )
    widths = sorted(
        row.width for row in queries.select("width").distinct().collect()
    ) or [1]
    hashed_queries = _with_word_hashes(queries).withColumns(
        {"stride": F.lit(1), "size": F.size("words")}
    )
    indexed = _fingerprinted_windows(hashed_queries, widths[-1]).withColumnRenamed(
        "start", "offset"
    )
    window_params = explode_rows(
        {"width": width, "stride": _stride(width)} for width in widths
    )
    windows = _fingerprinted_windows(
        _with_word_hashes(corpus).select("*", window_params), widths[-1]
    )

    # Pad the span on both sides to allow for words inserted into the copy.
    aligned_start = F.col("start") - F.col("offset")
    padding = F.ceil(F.col("size") * (1 - config.min_similarity)).cast("int")
    start = F.greatest(aligned_start - padding, F.lit(0))
    end = aligned_start + F.col("size") + padding
    span = F.slice("words", start + 1, end - start).alias("stretch")
    matches = join_within_radius(windows, indexed.drop("words"), config.radius)
    return matches.select(
        "doc_id", *DOC_KEY, "item", start.alias("first"), span
    ).distinct()


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    def sum_weights(select_shingles: Callable[[Column], Column]) -> Column:
        def add_group_weight(acc: Column, group: Column) -> Column:
            return acc + group["weight"] * F.size(select_shingles(group["members"]))

        return F.aggregate("shingles", F.lit(0.0), add_group_weight)

    def meets_threshold(metric_col: str, threshold: float) -> Column:
        return F.round(metric_col, 9) >= threshold

    shared_weight = sum_weights(lambda members: F.array_intersect(members, "present"))
    first_shared_shingle = F.get(
        F.array_intersect("present", F.flatten("shingles.members")), 0
    )
    first_word = F.col("first") + F.array_position("present", first_shared_shingle) - 1
    return (
        candidates.join(
            F.broadcast(items.select("item", "item_id", "shingles")), "item"
        )
        .select(
            "*",
            evaluate_once(_shingles("stretch", config.shingle_words)).alias("present"),
        )
        .select("*", evaluate_once(shared_weight).alias("shared"))
        .withColumn(
            "similarity", F.col("shared") / sum_weights(lambda members: members)
        )
        .where(
            meets_threshold("similarity", config.min_similarity)
            | meets_threshold("shared", config.min_excerpt_weight)
        )
        .select(
            "doc_id", *DOC_KEY, "item_id", "similarity", first_word.alias("first_word")
        )
    )


def _with_word_hashes(df: DataFrame) -> DataFrame:
    return df.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))


def _fingerprinted_windows(df: DataFrame, max_width: int) -> DataFrame:
    """Return one SimHash row per sliding window of `width` words, starting every `stride` words."""
    last_start = F.size("hashes") - F.col("width")
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start, F.col("stride")))

    def vote_expr(position: int) -> str:
        # Pad narrow windows with alternating all-zero and all-one votes, which cancel out.
        return f"IF(width > {position}, hashes[start + {position}], {-(position % 2)}L)"

    votes = [vote_expr(position) for position in range(2 ** max_width.bit_length() - 1)]
    windows = df.select("*", F.explode(starts).alias("start")).drop("stride")
    return with_bitwise_majority(windows, votes, "fingerprint").drop("hashes")


def _block_keys() -> Column:
    """Explode to one `block_key` per block (packed width, block index and bits); use in `select`."""

    def block_key(block: int) -> Column:
        bits = F.shiftright("fingerprint", block * _BLOCK_BITS).bitwiseAND(
            2**_BLOCK_BITS - 1
        )
        return F.shiftleft(F.col("width") * _NUM_BLOCKS + block, _BLOCK_BITS) + bits

    return F.explode(F.array(*map(block_key, range(_NUM_BLOCKS)))).alias("block_key")


def _bit_flip_masks(radius: int) -> Sequence[int]:
    """Return all possible XOR masks for the closest block of two fingerprints within `radius`."""
    return [
        sum(1 << bit for bit in bits)
        for n_flips in range(radius // _NUM_BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), n_flips)
    ]


def _stride(width: int) -> int:
    return math.ceil(width / 3)


def _tokenize_text() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)


def _shingles(words_col: str, size: int) -> Column:
    """Return the `size`-word shingles of an array column, or null if the array is too short."""

    def shingle_at(start: Column) -> Column:
        return F.concat_ws(
            " ", *(F.get(words_col, start + offset) for offset in range(size))
        )

    last_start = F.size(words_col) - size
    return F.transform(
        F.when(last_start >= 0, F.sequence(F.lit(0), last_start)), shingle_at
    )
