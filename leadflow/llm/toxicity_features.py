"""Dense document-level features for toxicity prediction."""

from __future__ import annotations

import re
import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.llm.batches import TextBatch, WordBatch, to_numpy_mask, iter_text_batches

# Minimum term weight for each severity tier. Lexicon weights range from 0 to 1.
TIERS = {"mild": 0.3, "clear": 0.5, "severe": 0.7}

# Counts come first: trees break ties by feature order, and long texts do not dilute a count.
FEATURES = (
    *(f"{tier}_{metric}" for metric in ("hits", "density") for tier in TIERS),
    "top_weight",
    "second_person_rate",
    "second_person_proximity",
    "addressed_density",
    "capital_word_rate",
    "capital_letter_rate",
    "emphasis_rate",
    "symbol_rate",
    "obfuscation_rate",
    "obfuscated_density",
)

# Second-person words in English, Spanish, French and German.
_SECOND_PERSON_WORDS = (
    *("you", "your", "yours", "yourself", "youre", "u", "ur"),
    *("tú", "tu", "tus", "te", "ti", "vos", "usted", "ustedes"),
    *("toi", "ton", "ta", "tes", "vous", "votre"),
    *("du", "dich", "dir", "dein", "deine", "euch"),
)
_PROXIMITY_WINDOW = 5

# Words are also matched by prefix, so that inflected forms share a stem.
_STEM_LENGTHS = (5, 7)

_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…–—"
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*._]+\pL"
_NON_LETTER_PATTERN = re.compile(r"[\W\d_]+")


def extract_features(text: Column, lexicon: Mapping[str, float]) -> Column:
    """Compute the `FEATURES` array for a valid, non-null text."""
    terms = pa.array(list(lexicon), pa.large_string())
    weights = np.array([*lexicon.values(), 0.0])

    def featurize(texts: pa.Array) -> pa.Array:
        rows = np.concatenate(
            [
                _compute_features(batch, terms, weights)
                for batch in iter_text_batches(texts)
            ]
        )
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(FEATURES)
        return pa.ListArray.from_arrays(offsets, rows.ravel())

    return F.arrow_udf(featurize, "array<double>")(text)


def extract_terms(text: Column, most: int) -> Column:
    """Extract normalized words and stems from a valid, non-null text, each up to `most` times."""

    def tokenize(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_extract_terms_batch(batch, most) for batch in iter_text_batches(texts)]
        )

    return F.arrow_udf(tokenize, "array<string>")(text)


def _extract_terms_batch(texts: TextBatch, most: int) -> pa.ListArray:
    words = WordBatch.of(texts)
    vocabulary, word_ids = words.encoded()
    forms = _words_and_stems(_deobfuscate(vocabulary)[0])
    encoded = pa.concat_arrays(forms).dictionary_encode()
    form_ids = (
        pc.fill_null(encoded.indices, -1)
        .to_numpy()
        .reshape(len(forms), -1)[:, word_ids]
    )
    n_terms = max(len(encoded.dictionary), 1)
    pairs, counts = np.unique(
        (words.owners * n_terms + form_ids)[form_ids >= 0], return_counts=True
    )
    text_ids, term_ids = np.divmod(np.repeat(pairs, counts.clip(max=most)), n_terms)
    offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, encoded.dictionary.take(term_ids).cast(pa.string())
    )


def _compute_features(
    texts: TextBatch, terms: pa.Array, weights: np.ndarray
) -> np.ndarray:
    words = WordBatch.of(texts)
    vocabulary, word_ids = words.encoded()
    normalized, is_obfuscated = _deobfuscate(vocabulary)
    term_indices = (
        pc.fill_null(pc.index_in(form, terms), -1).to_numpy()
        for form in _words_and_stems(normalized)
    )
    word_weights = np.maximum.reduce([weights[indices] for indices in term_indices])[
        word_ids
    ]
    hits = np.flatnonzero(word_weights >= TIERS["mild"])
    is_second_person = to_numpy_mask(
        pc.is_in(normalized, pa.array(_SECOND_PERSON_WORDS, normalized.type))
    )[word_ids]
    distance = _distance_to_nearest(
        np.flatnonzero(is_second_person), hits, words.owners
    )
    is_all_caps = pc.and_(
        pc.utf8_is_upper(vocabulary), pc.greater(pc.utf8_length(normalized), 1)
    )
    n_words = np.maximum(words.sizes, 1)
    n_bytes = np.maximum(np.diff(texts.offsets), 1)

    def max_per_text(values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, words.owners[hits], values)
        return maxima

    features = {
        "top_weight": max_per_text(word_weights[hits]),
        "second_person_rate": words.count(is_second_person) / n_words,
        "second_person_proximity": max_per_text(word_weights[hits] / (1 + distance)),
        "addressed_density": words.count(hits[distance <= _PROXIMITY_WINDOW]) / n_words,
        "capital_word_rate": words.count(to_numpy_mask(is_all_caps)[word_ids])
        / n_words,
        "capital_letter_rate": texts.count_any(string.ascii_uppercase.encode())
        / n_bytes,
        "emphasis_rate": texts.count_any(b"!?") / n_words,
        "symbol_rate": texts.count_any(b"#$%&*@") / n_words,
        "obfuscation_rate": words.count(is_obfuscated[word_ids]) / n_words,
        "obfuscated_density": words.count(hits[is_obfuscated[word_ids[hits]]])
        / n_words,
    }
    for tier, min_weight in TIERS.items():
        features[f"{tier}_hits"] = words.count(hits[word_weights[hits] >= min_weight])
        features[f"{tier}_density"] = features[f"{tier}_hits"] / n_words
    return np.column_stack([features[name] for name in FEATURES])


def _deobfuscate(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words normalized to lowercase letters, and a mask of the obfuscated ones."""
    trimmed = pc.utf8_trim(pc.utf8_lower(vocabulary), _PUNCTUATION)
    is_non_alpha = pc.invert(pc.utf8_is_alpha(trimmed))
    non_alpha_words = trimmed.filter(is_non_alpha)
    normalized = [
        _NON_LETTER_PATTERN.sub("", word.translate(_LEETSPEAK_TABLE))
        for word in non_alpha_words.to_pylist()
    ]
    is_obfuscated = np.zeros(len(vocabulary), bool)
    is_obfuscated[to_numpy_mask(is_non_alpha)] = to_numpy_mask(
        pc.match_substring_regex(non_alpha_words, _OBFUSCATION_PATTERN)
    )
    return (
        pc.replace_with_mask(trimmed, is_non_alpha, pa.array(normalized, trimmed.type)),
        is_obfuscated,
    )


def _words_and_stems(words: pa.Array) -> list[pa.Array]:
    """Return the words and their hyphen-suffixed stems of each length; null where too short."""
    lengths = pc.utf8_length(words)
    forms = [(1, words)]
    forms += [
        (size, pc.utf8_replace_slice(words, size, 2**31 - 1, "-"))
        for size in _STEM_LENGTHS
    ]
    return [
        pc.if_else(pc.greater_equal(lengths, size), form, None) for size, form in forms
    ]


def _distance_to_nearest(
    targets: np.ndarray, positions: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return each position's word distance to the nearest target in its text, or inf if none."""
    distance = np.full(len(positions), np.inf)
    next_indices = np.searchsorted(targets, positions)
    for indices in (next_indices - 1, next_indices) if len(targets) else ():
        nearest = targets[indices.clip(0, len(targets) - 1)]
        candidate_distance = np.where(
            text_ids[nearest] == text_ids[positions],
            np.abs(nearest - positions),
            np.inf,
        )
        distance = np.minimum(distance, candidate_distance)
    return distance
