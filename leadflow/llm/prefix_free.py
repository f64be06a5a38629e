"""The two vectorized steps of prefix-free parsing (Boucher et al., 2019) that run on executors.

A trigger is a window of text whose minimum rolling hash is at either end (a closed syncmer; Edgar,
2021). This depends only on the window's contents, as the algorithm requires. Unlike the usual
"hash divisible by p" rule, it also bounds the distance between triggers, so every substring of the
target length contains one. A phrase runs from just after the start of one trigger to the end of the
next.

Every phrase suffix at least as long as the trigger ends in a trigger and contains no other, so none
is a prefix of another. Corpus suffixes can therefore be sorted by phrase suffix, with ties broken
by the parse suffix that follows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from leadflow.llm.batches import TextBatch, expand_counts, hash_columns

_ROLLING_WINDOW_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PrefixFreeParser:
    """Prefix-free parser tuned to find duplicate substrings of `length` bytes."""

    length: int

    def __post_init__(self) -> None:
        if self.length <= _ROLLING_WINDOW_BYTES:
            raise ValueError(
                f"repeats must be longer than {_ROLLING_WINDOW_BYTES} bytes"
            )

    @property
    def window(self) -> int:
        """The largest window size that guarantees a trigger in every substring of `length` bytes."""
        return (self.length + _ROLLING_WINDOW_BYTES + 1) // 2

    def phrases(self, texts: TextBatch) -> dict[str, np.ndarray]:
        """Return one row per phrase in which a substring of `length` bytes starts.

        `count` such substrings start at consecutive offsets from byte `first` of text `owner`. The
        closing trigger starts `lead` bytes after `first`. `trigger` is the hash of that trigger,
        and `context` is the hash of all bytes the substrings cover.
        """
        padded = np.append(texts.data, np.zeros(self.length, np.uint8))
        kmers = np.ndarray(
            len(padded) - _ROLLING_WINDOW_BYTES + 1, "<u8", padded, strides=(1,)
        )
        triggers = self._triggers(kmers)
        triggers = triggers[triggers < len(texts.data)]
        text_index = np.searchsorted(texts.offsets, triggers, "right") - 1
        first = np.maximum(np.append(0, triggers + 1)[:-1], texts.offsets[text_index])
        last = np.minimum(triggers, texts.offsets[text_index + 1] - self.length)
        triggers, text_index, first, last = np.stack(
            [triggers, text_index, first, last]
        )[:, first <= last]

        def hash_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            offsets = range(
                0, int((ends - starts).max(initial=1)), _ROLLING_WINDOW_BYTES
            )
            chunks = (
                kmers[np.minimum(starts + offset, ends - _ROLLING_WINDOW_BYTES)]
                for offset in offsets
            )
            # Mask offsets past a row's end so its hash does not depend on other rows in the batch.
            chunk_hashes = (
                hash_columns([chunk, ends - starts - offset]) * (starts + offset < ends)
                for offset, chunk in zip(offsets, chunks, strict=True)
            )
            return sum(chunk_hashes)

        return {
            "owner": text_index,
            "first": first - texts.offsets[text_index],
            "count": last - first + 1,
            "lead": triggers - first,
            "trigger": hash_ranges(triggers, triggers + self.window),
            "context": hash_ranges(first, last + self.length),
        }

    def equal_strings(
        self, contexts: TextBatch, trigger_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Sort the substrings that start in the given phrases in suffix order and group duplicates.

        Takes each phrase's context bytes and closing trigger offset. Returns the phrase index,
        offset within the phrase and group id of every substring. Equal substrings share a group id.
        """
        starts = contexts.offsets[:-1]
        sizes = np.diff(contexts.offsets)
        padded = np.append(contexts.data, np.zeros(self.length, np.uint8))

        def extract_substrings(
            positions: np.ndarray, lengths: np.ndarray
        ) -> np.ndarray:
            rows = sliding_window_view(padded, self.length)[positions]
            rows[np.arange(self.length) >= lengths[:, None]] = 0
            return rows.view(f"S{self.length}").ravel()

        # Deduplicate phrases into a dictionary. The parse is the sequence of dictionary indices.
        phrases = extract_substrings(starts, trigger_offsets + self.window)
        _, entries, parse = np.unique(phrases, return_index=True, return_inverse=True)
        entry, shift = expand_counts(trigger_offsets[entries] + 1)
        suffixes = extract_substrings(
            starts[entries][entry] + shift,
            trigger_offsets[entries][entry] + self.window - shift,
        )
        _, dictionary_rank = np.unique(suffixes, return_inverse=True)

        # Parse suffixes sort like the text they encode, and only bytes within the context matter.
        parse_suffixes = extract_substrings(
            starts + trigger_offsets, sizes - trigger_offsets
        )
        parse_order = np.lexsort([sizes - trigger_offsets, parse_suffixes])
        parse_rank = np.argsort(parse_order)
        parse_lcp = _adjacent_lcp_lengths(
            parse_suffixes[parse_order], (sizes - trigger_offsets)[parse_order]
        )

        phrase, offset = expand_counts(sizes - self.length + 1)
        suffix_rank = dictionary_rank[
            np.flatnonzero(shift == 0)[parse[phrase]] + offset
        ]
        order = np.lexsort([parse_rank[phrase], suffix_rank])
        phrase = phrase[order]
        offset = offset[order]
        suffix_rank = suffix_rank[order]
        ties = np.flatnonzero(suffix_rank[1:] == suffix_rank[:-1])
        lcp = _range_minima(
            parse_lcp, parse_rank[phrase[ties]], parse_rank[phrase[ties + 1]]
        )
        is_group_start = np.ones(len(phrase), bool)
        is_group_start[ties + 1] = (
            trigger_offsets[phrase[ties]] - offset[ties] + lcp < self.length
        )
        return phrase, offset, np.cumsum(is_group_start) - 1

    def _triggers(self, kmers: np.ndarray) -> np.ndarray:
        hashes = (kmers * _HASH_MULTIPLIER >> np.uint64(32)).astype(np.uint32)
        span = self.window - _ROLLING_WINDOW_BYTES + 1
        width = 1
        min_hashes = hashes
        while width < span:
            step = min(width, span - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        return np.flatnonzero(
            (min_hashes == hashes[: len(min_hashes)])
            | (min_hashes == hashes[span - 1 :])
        )


def _adjacent_lcp_lengths(strings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, of each padded string and the next."""
    rows = strings.view(np.uint8).reshape(len(strings), -1)
    padded_lcp = np.logical_and.accumulate(rows[1:] == rows[:-1], axis=1).sum(axis=1)
    return np.minimum(padded_lcp, np.minimum(lengths[1:], lengths[:-1]))


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of `values[start:end]` for each range, using a sparse table."""
    minima = np.zeros(len(starts), values.dtype)
    width = 1
    while len(values):
        level_mask = (width <= ends - starts) & (ends - starts < 2 * width)
        minima[level_mask] = np.minimum(
            values[starts[level_mask]], values[ends[level_mask] - width]
        )
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima
