"""Helpers for processing Arrow batches as NumPy arrays, chunked to bound Python worker memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 2**20

# Per-row overhead added to the text size, which caps a slice of short texts at about 2,000 rows.
_ROW_BYTES = 512


@dataclass(frozen=True)
class TextBatch:
    """Texts in a contiguous UTF-8 buffer; text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBatch:
        """Build a batch from a string or binary array, treating nulls as empty strings."""
        binary = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offset_buffer, data_buffer = binary.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset
        )
        return cls(np.frombuffer(data_buffer or b"", np.uint8), offsets).part(
            0, len(binary)
        )

    def part(self, start: int, end: int) -> TextBatch:
        """Return the texts in the index range `[start, end)`."""
        offsets = self.offsets[start : end + 1]
        return TextBatch(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        buffer = self.data.tobytes()
        return (buffer[start:end] for start, end in pairwise(self.offsets.tolist()))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def count_any(self, characters: bytes) -> np.ndarray:
        """Count the bytes in each text that match any of `characters`."""
        lookup_table = bytes(byte in characters for byte in range(256))
        return self.count(
            np.frombuffer(self.data.tobytes().translate(lookup_table), bool)
        )


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, split on ASCII whitespace and kept in order.

    Word `i` is `values[i]` and belongs to text `owners[i]`. Text `t` has `sizes[t]` words.
    """

    values: pa.Array
    owners: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch) -> WordBatch:
        """Split `texts` into words."""
        data = texts.data
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_word_start = is_word_byte.copy()
        is_word_start[1:] &= ~is_word_byte[:-1]
        text_starts = texts.offsets[texts.offsets < len(data)]
        is_word_start[text_starts] = is_word_byte[text_starts]
        word_bytes = data[is_word_byte]
        word_offsets = np.append(
            np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
        )
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)]
        values = pa.Array.from_buffers(
            pa.large_string(), len(word_offsets) - 1, buffers
        )
        word_counts = texts.count(is_word_start)
        return cls(values, np.repeat(np.arange(len(texts)), word_counts), word_counts)

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Return the word dictionary and indices, so each distinct word is processed only once."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def count(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text, given a boolean mask or an array of word indices."""
        return np.bincount(self.owners[selection], minlength=len(self.sizes))


def iter_text_batches(texts: pa.Array) -> Iterator[TextBatch]:
    """Yield batches of about 1 MiB without splitting any text. Nulls become empty strings."""
    full_batch = TextBatch.of(texts)
    for start, end in bounded_ranges(
        np.diff(full_batch.offsets) + _ROW_BYTES, _SLICE_BYTES
    ):
        yield full_batch.part(start, end)


def bounded_ranges(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges, each with a total weight of at most `limit` or a single item."""
    prefix_sums = np.append(0, np.cumsum(weights))
    start = 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no group spans two batches.

    This allows thousands of small groups per call, whereas `applyInArrow` makes one call per group.
    The caller must bound the group size.
    """
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = combined.slice(last_group_start)
    if pending is not None:
        yield pending


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every index pair `(i, j)` with `j < counts[i]`, in order, as two arrays."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash for each row of the given integer columns."""
    state = np.uint64(0)
    for column in columns:
        state = (state ^ column.astype(np.uint64, copy=False)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        state ^= state >> np.uint64(32)
        state *= np.uint64(0xBF58476D1CE4E5B9)
        state ^= state >> np.uint64(29)
    return state.view(np.int64)


def to_numpy_mask(flags: pa.Array) -> np.ndarray:
    """Convert an Arrow boolean array without nulls to a NumPy mask."""
    return flags.to_numpy(zero_copy_only=False)
