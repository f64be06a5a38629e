"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. An n-gram vector is the product of its letter
vectors, each rotated by its position. A text's profile is the sum of its n-gram vectors, and a
language's prototype is the sum of its text profiles. The predicted language is the one whose
prototype has the highest cosine similarity. All sums are integer-valued, so the prototypes do not
depend on partitioning.

Each input row is classified independently on its full text, regardless of its ID; other columns are
ignored. Null texts and texts without letters are labeled `und` with score 0, as are all texts if
the model has no languages. Ties go to the language that sorts first. Empty input returns no rows.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.batches import TextBatch, run_start_mask, iter_text_batches
from leadflow.llm.documents import valid_utf8_text

UNDETERMINED = "und"

# Prototypes are collected to the driver and sent to every task. A label column with higher
# cardinality than this is assumed not to contain languages.
_MAX_LANGUAGES = 2_000

_NGRAMS_PER_BATCH = 1_024

# An n-gram and its text index must fit in one 64-bit sort key, even with the largest alphabet.
_MAX_NGRAM_LENGTH = 3


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as profiles. Letter vectors are derived from the code point and the seed."""

    dimensions: int = 2_048
    gram_letters: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.gram_letters <= _MAX_NGRAM_LENGTH:
            raise ValueError(f"an n-gram has 1 to {_MAX_NGRAM_LENGTH} letters")

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Return one row of +1 and -1 values per code point."""
        n_bytes = -(-self.dimensions // 8)
        digests = b"".join(
            shake_128(b"%d:%d" % (self.seed, c)).digest(n_bytes) for c in code_points
        )
        bits = np.unpackbits(
            np.frombuffer(digests, np.uint8).reshape(-1, n_bytes), axis=1
        )
        return bits[:, : self.dimensions].astype(np.int8) * 2 - 1

    def bundle(self, texts: TextBatch, group_ids: np.ndarray) -> np.ndarray:
        """Sum the text profiles by group, given each text's group ID.

        Each n-gram is weighted by the square root of its frequency in the text, rounded up, so that
        a heavily repeated word does not dominate the profile.
        """
        alphabet, char_ids, text_ids = _encode_characters(texts)
        ngrams, text_ids, counts = self._count_grams(
            char_ids, text_ids, len(alphabet), len(texts)
        )
        is_run_start = run_start_mask(ngrams)
        unique_ngrams = ngrams[is_run_start]
        columns = np.cumsum(is_run_start) - 1
        weights = np.ceil(np.sqrt(counts))
        rows = group_ids[text_ids]
        n_groups = group_ids.max() + 1

        vectors = self.letter_vectors(alphabet)
        rotated = [
            np.roll(vectors, shift, axis=1) for shift in range(self.gram_letters)
        ]
        bundles = np.zeros((n_groups, self.dimensions))
        for start in range(0, len(unique_ngrams), _NGRAMS_PER_BATCH):
            batch = unique_ngrams[start : start + _NGRAMS_PER_BATCH]
            ngram_vectors = np.ones((len(batch), self.dimensions), np.int8)
            for offset_from_end, table in enumerate(rotated):
                ngram_vectors *= table[
                    batch // len(alphabet) ** offset_from_end % len(alphabet)
                ]
            entries = slice(*np.searchsorted(columns, [start, start + len(batch)]))
            flat_indices = rows[entries] * len(batch) + columns[entries] - start
            group_weights = np.bincount(
                flat_indices, weights[entries], n_groups * len(batch)
            )
            bundles += group_weights.astype(np.float32).reshape(
                n_groups, -1
            ) @ ngram_vectors.astype(np.float32)
        return bundles

    def _count_grams(
        self, char_ids: np.ndarray, text_ids: np.ndarray, base: int, n_texts: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted n-grams encoded as integers in `base`, with text IDs and per-text counts."""
        n_windows = max(len(char_ids) - self.gram_letters + 1, 0)
        keys = np.zeros(n_windows, np.uint64)
        for offset in range(self.gram_letters):
            keys = keys * np.uint64(base) + char_ids[offset : offset + n_windows]
        keys = keys * np.uint64(n_texts) + text_ids[:n_windows]
        in_same_text = text_ids[:n_windows] == text_ids[self.gram_letters - 1 :]
        keys, counts = np.unique(keys[in_same_text], return_counts=True)
        ngrams, ngram_text_ids = np.divmod(keys, np.uint64(n_texts))
        return ngrams.astype(np.int64), ngram_text_ids.astype(np.int64), counts


@dataclass(frozen=True)
class LanguageModel:
    """Trained `prototypes`, one row per entry in the sorted `languages`, and their encoder."""

    encoder: Encoder
    languages: tuple[str, ...]
    prototypes: np.ndarray


def train_language_model(
    documents: DataFrame, encoder: Encoder = Encoder()
) -> LanguageModel:
    """Train one prototype per `lang` by summing its text profiles. Unlabeled rows are ignored.

    Each task pre-aggregates to one vector per language, so a dominant language causes no skew.
    """
    labeled = documents.where(F.col("lang").isNotNull())
    labels = labeled.select("lang").distinct().take(_MAX_LANGUAGES + 1)
    if len(labels) > _MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {_MAX_LANGUAGES} values")
    languages = sorted(row.lang for row in labels)
    language_to_id = {language: index for index, language in enumerate(languages)}
    shape = (len(languages), encoder.dimensions)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            remaining_labels = np.array(
                [language_to_id[language] for language in batch["lang"].to_pylist()]
            )
            for texts in iter_text_batches(batch["text"]):
                language_ids, group_ids = np.unique(
                    remaining_labels[: len(texts)], return_inverse=True
                )
                sums[language_ids] += encoder.bundle(texts, group_ids).astype(np.int64)
                remaining_labels = remaining_labels[len(texts) :]
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": flat_indices, "amount": sums.ravel()[flat_indices]}
        )

    examples = labeled.select("lang", valid_utf8_text().alias("text"))
    partial_sums = examples.mapInArrow(aggregate_partition, "cell long, amount long")
    totals = partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    prototypes = np.zeros(shape)
    prototypes.flat[totals["cell"].to_numpy()] = totals["amount"].to_numpy()
    nonzero_rows = np.flatnonzero(prototypes.any(axis=1))
    return LanguageModel(
        encoder, tuple(languages[i] for i in nonzero_rows), prototypes[nonzero_rows]
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `lang_pred`, cosine `score` (0-1) and `margin` over the runner-up."""
    encoder = model.encoder
    labels = [*model.languages, UNDETERMINED]
    unit_prototypes = model.prototypes / np.linalg.norm(
        model.prototypes, axis=1, keepdims=True
    )

    def predict_batch(texts: TextBatch) -> pa.StructArray:
        profiles = encoder.bundle(texts, np.arange(len(texts)))
        norms = np.linalg.norm(profiles, axis=1)
        similarities = profiles @ unit_prototypes.T / np.maximum(norms, 1)[:, None]
        # Add two sentinel columns, below any valid cosine, for "no language" and "no runner-up".
        similarities = np.pad(similarities, ((0, 0), (0, 2)), constant_values=-2)
        label_ids = np.where(norms > 0, similarities.argmax(axis=1), len(labels) - 1)
        second_best, best = np.sort(similarities, axis=1)[:, -2:].clip(0, 1).T
        columns = [
            pa.array(labels).take(label_ids),
            pa.array(best),
            pa.array(best - second_best),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "margin"])

    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [predict_batch(batch) for batch in iter_text_batches(texts)]
        )

    prediction = F.arrow_udf(predict, "lang_pred string, score double, margin double")(
        valid_utf8_text()
    )
    return documents.select("doc_id", prediction.alias("guess")).select(
        "doc_id", "guess.*"
    )


def _encode_characters(texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet of code points, plus each character's alphabet index and text index.

    Texts are lowercased and padded with spaces. Runs of characters other than letters and combining
    marks collapse to a single space (index 0). Texts without letters are skipped.
    """
    padded = [
        f" {unicodedata.normalize('NFC', text.decode().lower())} " for text in texts
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    lengths = np.array([len(text) for text in padded])
    seen = np.flatnonzero(np.bincount(code_points))
    alphabet = np.array(
        [ord(" "), *(c for c in seen if unicodedata.category(chr(c))[0] in "LM")]
    )
    code_point_to_id = np.zeros(seen[-1] + 1, np.uint32)
    code_point_to_id[alphabet] = np.arange(len(alphabet))
    char_ids = code_point_to_id[code_points]

    mask = char_ids != 0
    mask[1:] |= char_ids[:-1] != 0
    mask[np.cumsum(lengths) - lengths] = True
    mask &= np.repeat([any(map(str.isalpha, text)) for text in padded], lengths)
    return (
        alphabet,
        char_ids[mask],
        np.repeat(np.arange(len(texts), dtype=np.uint32), lengths)[mask],
    )
