"""Exact substring deduplication using prefix-free parsing.

A byte is removed if it lies in a substring of `length` bytes that also starts earlier, in the same
or an earlier document. Substrings are matched against the original input and never span documents.

Equal substrings share their first trigger, so the corpus's suffix order splits into one independent
partition per trigger, and only partitions that may contain a duplicate need to be built:

1. Texts are parsed into phrases, about one per 23 bytes, and only their hashes are shuffled. A
   phrase that matches an earlier one, including its trailing context, is marked as a `copy`. This
   resolves highly repetitive text. A phrase with a unique trigger contains no duplicates.
2. The remaining phrases, at the boundaries of repeats, are marked `disputed`. Their bytes are
   fetched and grouped by trigger, where the suffix arrays of the dictionary and the parse are
   combined into corpus order.
3. A skewed trigger with too many distinct phrases for one task, such as the end of a common footer,
   is salted into slices. Only a substring's first occurrence per slice is compared across slices.

Step 1 compares two 64-bit hashes in place of the bytes, while the other steps compare bytes. Null
text is treated as empty, texts of any length are searched in full, and other columns are ignored.
Rows with the same id and text are one document and get the same result. Empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.batches import (
    TextBatch,
    to_numpy_mask,
    bounded_ranges,
    run_start_mask,
    iter_text_batches,
    rebatch_by_key,
)
from leadflow.llm.documents import DOC_KEY, key_columns, text_or_empty
from leadflow.llm.prefix_free import PrefixFreeParser
from leadflow.llm.staging import materialize

_Columns = dict[str, np.ndarray]

# A range marks `count` consecutive substrings, starting at byte `first` of a document, as duplicates.
_RANGE_COLUMNS = [*DOC_KEY, "first", "count"]
_PHRASE_COLUMNS = [*_RANGE_COLUMNS, "lead", "trigger", "context", "variants"]

# Each batch emits one representative phrase per trigger, with that trigger's count of `variants`.
# Other variants are partitioned separately, and in-batch duplicates need no further comparison.
_APART, _COPY = 0, -1

_PHRASES_PER_BATCH = 4_096


def remove_repeated_substrings(
    documents: DataFrame, length: int = 100, phrases_per_trigger: int = 512
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, removed `spans` and `kept` bytes.

    Spans are maximal, with a zero-based `start` and an exclusive `end`. A span can split a multibyte
    character, so `kept` is binary. `phrases_per_trigger` affects only partitioning, not the result.
    """
    parsing = PrefixFreeParser(length)
    texts = documents.select(
        "doc_id", *key_columns(), text_or_empty().cast("binary").alias("text")
    )
    parsed = texts.drop("doc_id").mapInArrow(
        partial(_parse_phrases, parsing), _long_columns_ddl(_PHRASE_COLUMNS)
    )
    phrases = materialize(_classify_phrases(parsed))
    candidates = materialize(
        _with_context_bytes(
            phrases.where("NOT copy"), texts, length, phrases_per_trigger
        )
    )

    buckets = candidates.repartition("bucket").sortWithinPartitions("bucket")
    schema = f"{_long_columns_ddl(_RANGE_COLUMNS)}, string binary"
    bucket_results = materialize(
        buckets.mapInArrow(partial(_find_duplicate_suffixes, parsing), schema)
    )
    ranges = (
        phrases.where("copy")
        .select(*_RANGE_COLUMNS)
        .unionByName(bucket_results.where("string IS NULL").drop("string"))
        .unionByName(
            _find_cross_slice_duplicates(bucket_results.where("string IS NOT NULL"))
        )
    )
    return _remove_spans(texts, materialize(_build_removal_spans(ranges, length)))


def _classify_phrases(phrases: DataFrame) -> DataFrame:
    """Return duplicate (`copy`) and candidate phrases. `crowd` bounds a trigger's candidate count."""
    variants = F.col("variants")
    context = F.col("context")
    window = Window.partitionBy("trigger", F.when(variants <= _APART, context)).orderBy(
        context, *DOC_KEY, "first"
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    matches_prev = [
        F.lag(name).over(window).eqNullSafe(F.col(name))
        for name in ("context", *DOC_KEY, "first")
    ]
    same_context = matches_prev[0]
    same_position = matches_prev[1] & matches_prev[2] & matches_prev[3]
    classified = phrases.withColumns(
        {
            "copy": (variants == _COPY) | (same_context & ~same_position),
            "crowd": F.sum(variants).over(full_window),
            "disputed": (F.max(variants).over(full_window) != 1)
            | (F.min(context).over(full_window) != F.max(context).over(full_window)),
        }
    )
    trigger = F.when(~F.col("copy"), F.col("trigger")).alias("trigger")
    return classified.where("copy OR disputed").select(
        *_RANGE_COLUMNS, "copy", "lead", trigger, "crowd"
    )


def _with_context_bytes(
    candidates: DataFrame, texts: DataFrame, length: int, limit: int
) -> DataFrame:
    """Add each candidate's `context` bytes and a `bucket` per trigger, salted if it is skewed."""
    n_slices = F.ceil(F.max("crowd") / limit).alias("slices")
    skewed_triggers = (
        candidates.where(F.col("crowd") > limit).groupBy("trigger").agg(n_slices)
    )
    with_slices = candidates.join(skewed_triggers, "trigger", "left")
    bucket = F.xxhash64(
        "trigger", F.pmod(F.xxhash64(*DOC_KEY, "first"), "slices")
    ).alias("bucket")
    phrase = F.struct(
        "first", "count", "lead", bucket, F.isnotnull("slices").alias("sliced")
    )
    phrases_by_doc = with_slices.groupBy(*DOC_KEY).agg(
        F.collect_list(phrase).alias("phrases")
    )
    with_text = texts.join(phrases_by_doc, list(DOC_KEY)).select(
        *DOC_KEY, "text", F.inline("phrases")
    )
    context = F.substring("text", F.col("first") + 1, F.col("count") + length - 1)
    return with_text.withColumn("context", context).drop("text")


def _find_cross_slice_duplicates(first_per_slice: DataFrame) -> DataFrame:
    """Return substring occurrences that are first within their slice but not globally."""
    earliest = first_per_slice.groupBy("string").agg(
        F.min(F.struct(*DOC_KEY, "first")).alias("place")
    )
    return first_per_slice.drop("string").join(
        earliest.select("place.*"), [*DOC_KEY, "first"], "left_anti"
    )


def _build_removal_spans(ranges: DataFrame, length: int) -> DataFrame:
    """Return each document's duplicate byte `spans`, merging those that overlap or are adjacent."""
    intervals = ranges.withColumn("end", F.col("first") + F.col("count") + length - 1)
    window = Window.partitionBy(*DOC_KEY).orderBy("first", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = intervals.withColumn(
        "opens", F.col("first") > F.coalesce(prev_max_end, F.lit(-1))
    )
    start = F.max(F.when(F.col("opens"), F.col("first"))).over(window)
    spans = (
        flagged.withColumn("start", start)
        .groupBy(*DOC_KEY, "start")
        .agg(F.max("end").alias("end"))
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    return spans.groupBy(*DOC_KEY).agg(sorted_spans.alias("spans"))


def _remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    def strip_spans_batch(raw_texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        def strip_spans(text: bytes, doc_spans: list[dict[str, int]]) -> bytes:
            starts = [0, *(span["end"] for span in doc_spans)]
            ends = [*(span["start"] for span in doc_spans), len(text)]
            return b"".join(
                text[start:end] for start, end in zip(starts, ends, strict=True)
            )

        return pa.array(
            map(strip_spans, raw_texts.to_pylist(), span_lists.to_pylist()), pa.binary()
        )

    joined = texts.join(spans, list(DOC_KEY), "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    kept_bytes = F.arrow_udf(strip_spans_batch, "binary")("text", "spans").alias("kept")
    return joined.select(
        "doc_id", F.length("text").cast("long").alias("n_bytes"), "spans", kept_bytes
    )


def _parse_phrases(
    parsing: PrefixFreeParser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse each batch into phrases, marking at most one as the representative of each trigger."""
    for batch in batches:
        keys, row_offset, unique_parts = (
            {name: batch[name].to_numpy() for name in DOC_KEY},
            0,
            [],
        )
        for texts in iter_text_batches(batch["text"]):
            phrases = parsing.phrases(texts)
            doc_idx = phrases.pop("owner") + row_offset
            unique, duplicates = _deduplicate_phrases(
                phrases | {name: key[doc_idx] for name, key in keys.items()}
            )
            unique_parts.append(unique)
            row_offset += len(texts)
            yield _to_record_batch(duplicates, _PHRASE_COLUMNS)
        merged = {
            name: np.concatenate([part.pop(name) for part in unique_parts])
            for name in _PHRASE_COLUMNS
        }
        yield from (
            _to_record_batch(part, _PHRASE_COLUMNS)
            for part in _deduplicate_phrases(merged)
        )


def _deduplicate_phrases(phrases: _Columns) -> tuple[_Columns, _Columns]:
    """Return the earliest phrase for each context, and the duplicates as ranges."""
    sort_keys = ["trigger", "context", *DOC_KEY, "first"]
    order = np.argsort(phrases["trigger"])
    # Most triggers occur once, and only repeated triggers need the full sort.
    is_run_start = run_start_mask(phrases["trigger"][order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    order[is_shared] = order[is_shared][
        np.lexsort([phrases[name][order[is_shared]] for name in sort_keys[::-1]])
    ]
    order = order[run_start_mask(*(phrases[name][order] for name in sort_keys))]
    is_first = run_start_mask(phrases["trigger"][order], phrases["context"][order])

    unique = _take(phrases, order[is_first])
    duplicates = _merge_adjacent_ranges(_take(phrases, order[~is_first]))
    representatives = np.flatnonzero(run_start_mask(unique["trigger"]))
    unique["variants"] = np.full(is_first.sum(), _APART)
    unique["variants"][representatives] = np.diff(
        representatives, append=is_first.sum()
    )
    salted_keys = {
        "trigger": duplicates[DOC_KEY[0]] ^ duplicates[DOC_KEY[1]],
        "context": duplicates["first"],
    }
    return unique, duplicates | salted_keys | {
        "variants": np.full(len(duplicates["first"]), _COPY)
    }


def _find_duplicate_suffixes(
    parsing: PrefixFreeParser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ranges for all but the earliest occurrence in each suffix-order run of equal substrings.

    The first occurrence in a slice may still be a duplicate, so it is emitted with its `string`.
    """
    for batch in rebatch_by_key(batches, "bucket"):
        bounds = np.append(
            np.flatnonzero(run_start_mask(batch["bucket"].to_numpy())), len(batch)
        )
        for start, end in bounded_ranges(np.diff(bounds), _PHRASES_PER_BATCH):
            yield from _find_duplicates_in_buckets(
                parsing, batch[bounds[start] : bounds[end]]
            )


def _find_duplicates_in_buckets(
    parsing: PrefixFreeParser, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    contexts = TextBatch.of(batch["context"])
    phrase_idx, offset, run_ids = parsing.equal_strings(
        contexts, batch["lead"].to_numpy()
    )
    positions = {
        name: batch[name].to_numpy()[phrase_idx] for name in [*DOC_KEY, "first"]
    }
    positions["first"] += offset
    order = np.lexsort([*reversed(positions.values()), run_ids])
    order = order[run_start_mask(*(column[order] for column in positions.values()))]
    is_first = run_start_mask(run_ids[order])
    ranges = positions | {"count": np.ones_like(run_ids)}

    duplicates = _to_record_batch(
        _merge_adjacent_ranges(_take(ranges, order[~is_first])), _RANGE_COLUMNS
    )
    yield duplicates.append_column("string", pa.nulls(len(duplicates), pa.binary()))
    first_per_slice = order[
        is_first & to_numpy_mask(batch["sliced"])[phrase_idx[order]]
    ]
    starts = contexts.offsets[phrase_idx[first_per_slice]] + offset[first_per_slice]
    substrings = pa.array(
        map(bytes, sliding_window_view(contexts.data, parsing.length)[starts]),
        pa.binary(),
    )
    yield _to_record_batch(
        _take(ranges, first_per_slice), _RANGE_COLUMNS
    ).append_column("string", substrings)


def _merge_adjacent_ranges(ranges: _Columns) -> _Columns:
    """Merge contiguous ranges within each document."""
    ranges = _take(ranges, np.lexsort([ranges[name] for name in ("first", *DOC_KEY)]))
    gaps = ranges["first"] - (np.cumsum(ranges["count"]) - ranges["count"])
    run_starts = np.flatnonzero(
        run_start_mask(*(ranges[name] for name in DOC_KEY), gaps)
    )
    return _take(ranges, run_starts) | {
        "count": np.add.reduceat(ranges["count"], run_starts)
    }


def _take(columns: _Columns, indices: np.ndarray) -> _Columns:
    return {name: column[indices] for name, column in columns.items()}


def _to_record_batch(columns: _Columns, names: list[str]) -> pa.RecordBatch:
    return pa.record_batch([columns[name] for name in names], names)


def _long_columns_ddl(names: list[str]) -> str:
    return ", ".join(f"{name} long" for name in names)
