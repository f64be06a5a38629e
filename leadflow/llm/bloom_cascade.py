"""Exact set membership over a known universe in a few bits per key (Larisch et al., CRLite, 2017).

The first Bloom filter stores the member keys. The second stores the first filter's false positives
from the universe, the third stores the members that match the second, and so on until a filter has
no false positives. A key is a member if it matches an odd number of consecutive filters.

Keys are 128-bit hashes produced by `hash_key`. Cascade size is proportional to the member count and
only logarithmic in the universe size: under ten bytes per member, even for a universe of 2^40 keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.batches import hash_columns
from leadflow.llm.staging import materialize

# A rate of 1/2 minimizes size. 1/8 costs a few more bits but needs a third as many Spark jobs.
_FALSE_POSITIVE_RATE = 1 / 8


def hash_key(key: Column) -> Column:
    """Hash a string column into a 128-bit cascade key."""
    return F.struct(
        F.xxhash64(key).alias("high"), F.xxhash64(F.lit(1), key).alias("low")
    )


@dataclass(frozen=True)
class _BloomLayout:
    """Bloom filter parameters that map keys to bit positions for one cascade level."""

    level: int
    n_words: int
    n_probes: int

    @classmethod
    def sized(cls, level: int, n_keys: int, fp_rate: float) -> _BloomLayout:
        n_probes = math.ceil(-math.log2(fp_rate))
        return cls(level, math.ceil(n_keys * n_probes / math.log(2) / 64), n_probes)

    def probe(
        self, keys: np.ndarray, probe_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        salt = np.full(len(keys), self.level << 8 | probe_index)
        bit_positions = hash_columns([salt, *keys.T]) % (64 * self.n_words)
        return bit_positions >> 6, 1 << (bit_positions & 63)


@dataclass(frozen=True)
class BloomCascade:
    """A cascade of Bloom filters, each stored as a layout and a bit array of 64-bit words."""

    levels: tuple[tuple[_BloomLayout, np.ndarray], ...]

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a membership mask for `keys`, given as one hash pair per row."""
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for layout, words in self.levels:
            for probe_index in range(layout.n_probes):
                word_indices, masks = layout.probe(keys[candidates], probe_index)
                candidates = candidates[words[word_indices] & masks != 0]
            is_member[candidates] ^= True
        return is_member

    def flags(self, spark: SparkSession, keys: Column) -> Column:
        """Map an array column of keys from the universe to an array of membership flags."""
        broadcast_words = spark.sparkContext.broadcast(
            [words for _, words in self.levels]
        )
        layouts = [layout for layout, _ in self.levels]

        def check_membership(key_lists: pa.Array) -> pa.Array:
            cascade = BloomCascade(
                tuple(zip(layouts, broadcast_words.value, strict=True))
            )
            offsets = np.append(
                0, np.cumsum(pc.list_value_length(key_lists).to_numpy())
            )
            is_member = cascade.contains(_to_hash_pairs(key_lists.flatten()))
            return pa.ListArray.from_arrays(offsets.astype(np.int32), is_member)

        return F.arrow_udf(check_membership, "array<boolean>")(keys)


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade that is exact for every `key` in `universe`. Both inputs may have duplicates.

    The caller must limit the number of member keys to bound the size of the result.
    """
    included = materialize(members.select("key").distinct())
    excluded = universe.select("key")
    levels = []
    while n_keys := included.count():
        # Size the first filter to produce about as many false positives as it has keys.
        fp_rate = (
            _FALSE_POSITIVE_RATE
            if levels
            else min(_FALSE_POSITIVE_RATE, n_keys / max(excluded.count(), 1))
        )
        layout = _BloomLayout.sized(len(levels), n_keys, fp_rate)
        level = layout, _build_bloom_filter(layout, included)
        false_positives = excluded.where(
            BloomCascade((level,)).flags(included.sparkSession, F.array("key"))[0]
        )
        if not levels:
            false_positives = false_positives.distinct().join(
                included, "key", "left_anti"
            )
        levels.append(level)
        included, excluded = materialize(false_positives), included
    return BloomCascade(tuple(levels))


def _build_bloom_filter(layout: _BloomLayout, keys: DataFrame) -> np.ndarray:
    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hash_pairs = _to_hash_pairs(batch["key"])
            for probe_index in range(layout.n_probes):
                yield pa.record_batch(
                    list(layout.probe(hash_pairs, probe_index)), ["word", "mask"]
                )

    bit_masks = keys.mapInArrow(compute_bit_masks, "word long, mask long")
    merged_masks = (
        bit_masks.groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
    )
    words = np.zeros(layout.n_words, np.int64)
    words[merged_masks["word"].to_numpy()] = merged_masks["mask"].to_numpy()
    return words


def _to_hash_pairs(keys: pa.StructArray) -> np.ndarray:
    return np.column_stack([field.to_numpy() for field in keys.flatten()])
