"""Mix sources to target weights in fixed-length blocks, using only DataFrame functions.

1. Each source is assigned a target size based on its weight. A source is capped at `max_epochs`
   epochs, and any shortfall is redistributed across the other sources by weight.
2. Each source's documents are concatenated in a seeded order and split into blocks of
   `block_tokens` words. Only the last block can be shorter.
3. The number of slots per source is sampled for each output shard. The draws are multinomial,
   conditioned on summing to the targets, so small sources also meet their targets.
4. A source's slots are assigned to epochs sequentially. Within an epoch, a seeded permutation
   samples blocks without replacement. The final block is truncated to meet the target.
5. Slots are joined to blocks on source and block index.

Planning shuffles only word counts, and the mix is deterministic for the same rows and seed
regardless of partitioning. Null and empty texts have size 0 and are never sampled; long texts span
multiple blocks. A null source is treated as a regular source, and a source without a weight is not
sampled. Rows are deduplicated on id, source and text. Other columns are ignored, and empty input
produces an empty mix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.rows import evaluate_once
from leadflow.llm.documents import DOC_KEY, WORD_PATTERN, key_columns, text_or_empty
from leadflow.llm.prefix_sums import balanced_bucket_size, with_exclusive_prefix_sum
from leadflow.llm.staging import materialize
from leadflow.scale.ordered import GroupSum, OrderedGroups, RunningSum, number_rows
from leadflow.scale.skew import skew_join

_STREAM_DOC_KEY = ["stream", *DOC_KEY]
_SHUFFLE_ROUNDS = 32
_TICKETS_PER_ROW = 4_096


@dataclass(frozen=True)
class MixConfig:
    """Mixing configuration. `share` is the output size as a multiple of the corpus size."""

    share: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 1_024
    shard_blocks: int = 1_024
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A mix plan as three materialized DataFrames. `stream` is the source as a non-null join key.

    Each row in `spans` maps `n_words` words of a document, starting at `first_word`, to
    `block_offset` in the block at `position` in `shard`.
    """

    sizes: DataFrame
    sources: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return `size`, `source_size`, `target` and the number of words `taken` per document."""
        taken_df = self.spans.groupBy(*_STREAM_DOC_KEY).agg(
            F.sum("n_words").alias("taken")
        )
        usage_df = self.sizes.join(taken_df, _STREAM_DOC_KEY, "left").fillna(
            0, ["taken"]
        )
        joined_df = skew_join(usage_df, self.sources, ["stream"], spread_by=DOC_KEY)
        return joined_df.select(
            "doc_id", "size", "source_size", "target", "taken", _source_from_stream()
        )

    def blocks(self, documents: DataFrame) -> DataFrame:
        """Build the training blocks from the same documents used to plan the mix.

        A block's `text` has one line of space-separated words for each of its `doc_ids`.
        """
        slot_cols = ["shard", "position", "epoch", "block"]
        span = F.struct(*slot_cols, "block_offset", "first_word", "n_words")
        doc_spans_df = self.spans.groupBy(*_STREAM_DOC_KEY).agg(
            F.collect_list(span).alias("spans")
        )
        texts_df = documents.select(
            "doc_id", _stream_from_source(), *key_columns(), "text"
        )
        words = evaluate_once(
            F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
        ).alias("words")
        span_words = F.slice(
            "words", (F.col("first_word") + 1).cast("int"), F.col("n_words").cast("int")
        )
        segment = F.struct(
            "block_offset", "doc_id", F.array_join(span_words, " ").alias("text")
        )
        segments_df = (
            texts_df.join(doc_spans_df, _STREAM_DOC_KEY)
            .select("doc_id", "stream", "spans", words)
            .select("doc_id", "stream", "words", F.inline("spans"))
            .select(*slot_cols, "stream", "n_words", segment.alias("piece"))
        )
        blocks_df = segments_df.groupBy(*slot_cols, "stream").agg(
            F.max(F.col("piece.block_offset") + F.col("n_words")).alias("n_tokens"),
            F.sort_array(F.collect_set("piece")).alias("pieces"),
        )
        return blocks_df.select(
            *slot_cols,
            _source_from_stream(),
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.array_join("pieces.text", "\n").alias("text"),
        )


def plan_mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of documents by their `source` column, given a `weight` per `source`."""
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    sizes_df = materialize(
        documents.select(
            "doc_id", _stream_from_source(), *key_columns(), size
        ).distinct()
    )
    sources_df = materialize(_with_targets(sizes_df, weights, config))
    # Slots are exploded from a tiny table. Materialize them so Spark does not underestimate their
    # size and broadcast them.
    joined_df = materialize(_assign_slots(sources_df, config)).join(
        _pack_blocks(sizes_df, config), ["stream", "block"]
    )
    n_words = F.least("words_left", F.col("n_tokens") - F.col("block_offset"))
    spans_df = joined_df.withColumn("n_words", n_words).where("n_words > 0")
    return MixPlan(
        sizes_df, sources_df, materialize(spans_df.drop("words_left", "n_tokens"))
    )


def cyclic_weights(
    documents: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    sources_df = documents.select("source").distinct()
    numbered_df = number_rows(sources_df, [F.col("source").isNull(), F.col("source")])
    weight = F.get(F.lit(list(cycle)), (F.col("position") - 1) % len(cycle))
    return numbered_df.select("source", weight.alias("weight"))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of 0 to `size - 1`, seeded by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012). Each round pairs up the indices
    and uses a hash bit to decide whether to swap each pair. This is a bijection for any size and
    needs no lookup table.
    """

    def swap_or_not(current: Column, round_index: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_index), size) - current, size)
        should_swap = F.xxhash64(key, round_index, F.greatest(current, partner)) < 0
        return F.when(should_swap, partner).otherwise(current)

    return F.aggregate(
        F.lit(list(range(_SHUFFLE_ROUNDS))), index.cast("long"), swap_or_not
    )


def _with_targets(
    sizes_df: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each stream's `source_size` and `target` (weight times a shared scale, up to its cap)."""
    weights_df = weights.groupBy(_stream_from_source()).agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    totals_df = sizes_df.groupBy("stream").agg(F.sum("size").alias("source_size"))
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * config.max_epochs
    sources_df = materialize(totals_df.join(weights_df, "stream", "left"))
    budget = config.share * (sources_df.agg(F.sum("source_size")).first()[0] or 0)

    # Water-filling: sources reach their caps in `full_at` order. Treating a prefix as capped
    # underestimates the scale unless it is exactly the set of capped sources, so take the maximum.
    weighted_df = sources_df.where(weight > 0).withColumn("full_at", cap / weight)
    running_sums = OrderedGroups.of(weighted_df, (), ["full_at", "stream"]).scan(
        caps=RunningSum(cap), weights=RunningSum(weight), all_weights=GroupSum(weight)
    )
    uncapped_weight = F.col("all_weights") - F.col("weights") + weight
    scale = (
        running_sums.rows.agg(
            F.max((budget - F.col("caps") + cap) / uncapped_weight)
        ).first()[0]
        or 0.0
    )
    return sources_df.select(
        "stream", "source_size", F.least(cap, scale * weight).alias("target")
    )


def _pack_blocks(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Pack each stream into blocks, returning one row per document and `block` it overlaps."""
    block_size = config.block_tokens
    hashed_df = sizes_df.where("size > 0").withColumn(
        "lot", F.xxhash64(F.lit(config.seed), *DOC_KEY)
    )
    bucket = F.shiftright(
        "lot", 64 - balanced_bucket_size(sizes_df.count()).bit_length()
    )
    offsets_df = with_exclusive_prefix_sum(
        hashed_df, "offset", "size", ["stream"], bucket, ["lot", *DOC_KEY]
    )
    offset = F.col("offset")
    blocks = F.sequence(
        _int_div(offset, block_size), _int_div(offset + F.col("size") - 1, block_size)
    )
    first_word = F.greatest(F.col("block") * block_size - offset, F.lit(0))
    return offsets_df.select("*", F.explode(blocks).alias("block")).select(
        "doc_id",
        *_STREAM_DOC_KEY,
        "block",
        F.greatest(offset - F.col("block") * block_size, F.lit(0)).alias(
            "block_offset"
        ),
        first_word.alias("first_word"),
        (F.col("size") - first_word).alias("words_left"),
    )


def _assign_slots(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Assign a stream, epoch, block and `n_tokens` to each `position` in each `shard`."""
    block_size = config.block_tokens
    size = F.col("source_size")
    quota = F.col("quota")
    blocks_per_epoch = _int_div(size + block_size - 1, block_size)
    n_slots = _int_div(quota, size) * blocks_per_epoch + _int_div(
        quota % size + block_size - 1, block_size
    )
    quotas_df = sources_df.withColumn("quota", F.round("target").cast("long")).where(
        quota > 0
    )
    counts_df = _shard_counts(quotas_df.withColumn("n_slots", n_slots), config)

    draws = F.sequence("drawn_before", F.col("drawn_before") + F.col("count") - 1)
    epoch = _int_div(F.col("draw"), blocks_per_epoch)
    epoch_step = F.col("draw") % blocks_per_epoch
    n_full_blocks = _int_div(size, block_size)
    key = F.xxhash64(F.lit(config.seed), "stream", epoch)
    block = F.when(
        epoch_step < n_full_blocks, permute_index(epoch_step, n_full_blocks, key)
    ).otherwise(epoch_step)
    remaining_words = F.least(size, quota - epoch * size) - epoch_step * block_size
    sort_key = F.xxhash64(F.lit(config.seed), "draw", "stream")
    position = (
        F.row_number().over(
            Window.partitionBy("shard").orderBy(sort_key, "stream", "draw")
        )
        - 1
    )
    slots_df = _repartition_for_explode(counts_df, "shard").select(
        "*", F.explode(draws).alias("draw")
    )
    return slots_df.select(
        "shard",
        position.alias("position"),
        "stream",
        epoch.alias("epoch"),
        block.alias("block"),
        F.least(remaining_words, F.lit(block_size)).alias("n_tokens"),
    )


def _shard_counts(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return each stream's slot `count` per `shard` and its total in earlier shards, `drawn_before`.

    Each slot a stream must fill gets a unique index, `ticket`. Randomly permuting these indices
    gives a multinomial draw for each shard, conditioned on the per-stream totals.
    """
    n_slots = F.col("n_slots")
    total_slots = sources_df.agg(F.sum(n_slots)).first()[0] or 1
    cumulative_df = (
        OrderedGroups.of(sources_df, (), ["stream"])
        .scan(issued=RunningSum(n_slots))
        .rows
    )
    chunk_starts = F.sequence(
        F.col("issued") - n_slots, F.col("issued") - 1, F.lit(_TICKETS_PER_ROW)
    )
    chunks_df = cumulative_df.select("*", F.explode(chunk_starts).alias("first"))
    chunk_end = F.least(F.col("first") + _TICKETS_PER_ROW, "issued") - 1
    slot_index = F.explode(F.sequence("first", chunk_end)).alias("ticket")
    slots_df = _repartition_for_explode(chunks_df, "first").select("*", slot_index)
    permuted_index = permute_index(
        F.col("ticket"), F.lit(total_slots), F.lit(config.seed)
    )
    sharded_df = slots_df.withColumn(
        "shard", _int_div(permuted_index, config.shard_blocks)
    )
    counts_df = materialize(
        sharded_df.groupBy("shard", "stream", "source_size", "quota").count()
    )
    bucket = _int_div(
        F.col("shard"), balanced_bucket_size(total_slots // config.shard_blocks)
    )
    return with_exclusive_prefix_sum(
        counts_df, "drawn_before", "count", ["stream"], bucket, ["shard"]
    )


def _repartition_for_explode(df: DataFrame, key: str) -> DataFrame:
    """Repartition before an explode, since Spark would otherwise run the small input in one task."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def _stream_from_source() -> Column:
    return F.coalesce(F.concat(F.lit(":"), F.col("source")), F.lit("")).alias("stream")


def _source_from_stream() -> Column:
    return F.when(F.col("stream") != "", F.substr("stream", F.lit(2))).alias("source")


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
