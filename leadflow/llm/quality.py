"""Rule-based quality filtering, with failures stored as a bitmask in a metrics table.

Texts are scanned once. The metrics table stores each document's measurements and one bit per failed
rule, a few dozen bytes in total. A policy is a pair of bitmasks, so evaluating a new policy version
or running a rule ablation reads only the metrics table, not the corpus.

Every input row produces one metrics row, regardless of its id. Null text is treated as empty: all
its measurements are zero and it fails `too_short`. Texts are never truncated, other columns are
ignored, and empty input produces an empty metrics table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from leadflow.functions.rows import explode_rows
from leadflow.llm.batches import (
    TextBatch,
    WordBatch,
    to_numpy_mask,
    hash_columns,
    run_start_mask,
    iter_text_batches,
)
from leadflow.llm.documents import valid_utf8_text

_LINE_MEASUREMENTS = ("n_lines", "n_dup_lines", "n_bullet_lines", "n_ellipsis_lines")
MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_repeat_words",
    "n_echo_words",
    "n_capital_words",
    "n_letterless_words",
    "n_exclamations",
    "n_control_chars",
    *_LINE_MEASUREMENTS,
)

# Failure condition per rule. A rule's position is its bit in persisted metrics, so only append.
RULES = {
    "too_short": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "echoes": "100 * n_echo_words > 30 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "capitals": "100 * n_capital_words > 50 * n_words",
    "few_letters": "100 * n_letterless_words > 40 * n_words",
    "control_codes": "100 * n_control_chars > word_chars",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "exclamations": "100 * n_exclamations > 20 * n_words",
    "bullets": "100 * n_bullet_lines > 90 * n_lines",
    "ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
}

_REPEAT_WINDOW = 5
_SYMBOLS = b"#*$%&|<>"
_CONTROL_CHARACTERS = bytes([*range(0x09), *range(0x0E, 0x20), 0x7F])
_BULLETS = tuple(marker.encode() for marker in ("- ", "* ", "•", "·"))
_ELLIPSES = tuple(marker.encode() for marker in ("...", "…"))


def rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects documents that fail a `fatal` rule, or more than `tolerated` of the `warnings`."""

    version: str
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 1

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether a document with the given failure bitmask passes this policy."""
        n_warnings = F.bit_count(failure_bits.bitwiseAND(rule_mask(self.warnings)))
        return (failure_bits.bitwiseAND(rule_mask(self.fatal)) == 0) & (
            n_warnings <= self.tolerated
        )


BASE_POLICY = QualityPolicy("v1", fatal=("too_short", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    "v2",
    fatal=(
        *BASE_POLICY.fatal,
        "echoes",
        "symbols",
        "capitals",
        "few_letters",
        "control_codes",
    ),
    warnings=("word_length", "repeated_lines", "exclamations", "bullets", "ellipses"),
)


def build_quality_metrics(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `MEASUREMENTS` and `failure_bits` per row. Materialize the result before use."""
    return _evaluate_rules(documents, F.col("doc_id"))


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the policy's `kept` flag and `policy_version` to the metrics table."""
    passes_policy = policy.keeps(F.col("failure_bits"))
    return metrics_df.withColumns(
        {"kept": passes_policy, "policy_version": F.lit(policy.version)}
    )


def filter_by_quality(
    documents: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Rules are evaluated inline to avoid a join."""
    metrics_df = _evaluate_rules(documents, F.struct("*").alias("row"))
    return apply_policy(metrics_df, policy).where("kept").select("row.*")


def compute_rule_ablations(
    metrics_df: DataFrame,
    policies: Sequence[QualityPolicy] = (BASE_POLICY, CURRENT_POLICY),
) -> DataFrame:
    """Compute the impact of each `rule` on each `policy_version` in one pass over the metrics.

    `kept` counts documents that pass the policy, and `failing` counts those that fail the rule.
    Removing the rule would recover `regained` documents with `regained_words` words. `always_with`
    is the bitmask of rules that fail whenever this one does, and `ever_with` is the bitmask of
    rules that fail together with it at least once.
    """
    mask_counts_df = metrics_df.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    failure_bits = F.col("failure_bits")
    rule_bit = F.col("bit")
    rules = explode_rows({"rule": rule, "bit": rule_mask([rule])} for rule in RULES)
    policy_results = explode_rows(
        {
            "policy_version": policy.version,
            "passes": policy.keeps(failure_bits),
            "passes_without": policy.keeps(
                failure_bits.bitwiseAND(F.bitwise_not(rule_bit))
            ),
        }
        for policy in policies
    )
    fails_rule = failure_bits.bitwiseAND(rule_bit) != 0
    is_recovered = F.col("passes_without") & ~F.col("passes")

    def sum_if(condition: Column, value_col: str) -> Column:
        return F.sum(F.when(condition, F.col(value_col)).otherwise(0))

    exploded_df = mask_counts_df.select("*", rules).select("*", policy_results)
    return exploded_df.groupBy("policy_version", "rule").agg(
        sum_if(F.col("passes"), "documents").alias("kept"),
        sum_if(fails_rule, "documents").alias("failing"),
        sum_if(is_recovered, "documents").alias("regained"),
        sum_if(is_recovered, "words").alias("regained_words"),
        F.bit_and(F.when(fails_rule, failure_bits)).alias("always_with"),
        F.bit_or(F.when(fails_rule, failure_bits)).alias("ever_with"),
    )


def _evaluate_rules(documents: DataFrame, passthrough_col: Column) -> DataFrame:
    schema = StructType([StructField(name, LongType()) for name in MEASUREMENTS])
    metrics = F.arrow_udf(_measure_batch, schema)(valid_utf8_text())
    rule_bits = (
        F.when(F.expr(condition), rule_mask([rule])).otherwise(0)
        for rule, condition in RULES.items()
    )
    nested_df = documents.select(passthrough_col, metrics.alias("measured"))
    flattened_df = nested_df.select(nested_df.columns[0], "measured.*")
    return flattened_df.withColumn(
        "failure_bits", reduce(lambda a, b: a.bitwiseOR(b), rule_bits).cast("long")
    )


def _measure_batch(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_measure_texts(batch) for batch in iter_text_batches(texts)]
    )


def _measure_texts(texts: TextBatch) -> pa.StructArray:
    words = WordBatch.of(texts)
    vocabulary, word_ids = words.encoded()
    is_all_caps = pc.and_(
        pc.utf8_is_upper(vocabulary), pc.greater(pc.utf8_length(vocabulary), 1)
    )
    has_letter = pc.match_substring_regex(vocabulary, r"\pL")
    word_lengths = pc.utf8_length(vocabulary).to_numpy()[word_ids]
    line_counts = np.array([_line_counts(text) for text in texts])
    metrics = {
        "n_words": words.sizes,
        "word_chars": np.bincount(words.owners, word_lengths, len(texts)),
        "n_symbols": texts.count_any(_SYMBOLS),
        "n_repeat_words": words.count(_in_repeated_window(word_ids, words.owners)),
        "n_echo_words": words.count(~run_start_mask(words.owners, word_ids)),
        "n_capital_words": words.count(to_numpy_mask(is_all_caps)[word_ids]),
        "n_letterless_words": words.count(~to_numpy_mask(has_letter)[word_ids]),
        "n_exclamations": texts.count(texts.data == ord("!")),
        "n_control_chars": texts.count_any(_CONTROL_CHARACTERS),
        **dict(zip(_LINE_MEASUREMENTS, line_counts.T, strict=True)),
    }
    columns = [metrics[name].astype(np.int64) for name in MEASUREMENTS]
    return pa.StructArray.from_arrays(columns, MEASUREMENTS)


def _line_counts(text: bytes) -> tuple[int, int, int, int]:
    """Compute `_LINE_MEASUREMENTS` over the non-blank lines."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_bullet_lines = sum(line.lstrip().startswith(_BULLETS) for line in lines)
    n_ellipsis_lines = sum(line.rstrip().endswith(_ELLIPSES) for line in lines)
    return len(lines), len(lines) - len(set(lines)), n_bullet_lines, n_ellipsis_lines


def _in_repeated_window(word_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words in any n-gram that occurs more than once in the same text.

    Hashes only select a small set of candidates, which are then compared word by word.
    """
    offsets = range(_REPEAT_WINDOW)

    def get_ngram_keys(starts: np.ndarray) -> list[np.ndarray]:
        return [
            text_indices[starts],
            *(word_ids[starts + offset] for offset in offsets),
        ]

    def has_equal_neighbour(*columns: np.ndarray) -> np.ndarray:
        is_run_start = run_start_mask(*columns)
        return ~(is_run_start & np.roll(is_run_start, -1))

    starts = np.flatnonzero(text_indices[: -offsets[-1]] == text_indices[offsets[-1] :])
    hashes = hash_columns(get_ngram_keys(starts))
    order = np.argsort(hashes)
    candidates = starts[order[has_equal_neighbour(hashes[order])]]
    candidates = candidates[np.lexsort(get_ngram_keys(candidates))]
    duplicate_starts = candidates[has_equal_neighbour(*get_ngram_keys(candidates))]
    mask = np.zeros(len(word_ids), bool)
    for offset in offsets:
        mask[duplicate_starts + offset] = True
    return mask
