"""Line deduplication with a suffix array over line IDs, using only built-in DataFrame functions.

A line is removed if it belongs to a run of at least `min_lines` lines and `min_chars` characters
that also starts earlier, in the same or an earlier document. This removes boilerplate while keeping
its first occurrence; a short line such as "Yes." is removed only as part of a longer run. Lines are
trimmed and compared by a 128-bit hash, and runs are detected on the original input.

1. Unique lines cannot be part of a repeat. Filtering them out leaves contiguous segments of line
   IDs.
2. A segment identical to an earlier one is an exact duplicate, so only one copy needs indexing.
3. A suffix array is built over the distinct segments. Suffixes that share a long enough prefix form
   an interval, whose minimum longest common prefix (LCP) is a repeated run. All but its first
   occurrence are removed. Segments are also indexed in reverse to catch short trailing lines.

Null and empty texts are unchanged, and texts of any length are searched in full. Rows with the same
ID and text are treated as one document and get the same result. Empty input returns no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.rows import evaluate_once, explode_rows
from leadflow.llm.documents import (
    ASCII_WHITESPACE,
    DOC_KEY,
    doc_id_from_order,
    key_columns,
    to_keyed_rows,
)
from leadflow.llm.prefix_sums import balanced_bucket_size, with_exclusive_prefix_sum
from leadflow.llm.staging import materialize
from leadflow.llm.suffix_array import SUFFIX_KEY, build_suffix_array
from leadflow.scale.skew import skew_join


@dataclass(frozen=True)
class RunThreshold:
    """Minimum length for a repeated run to be deduplicated."""

    min_lines: int = 1
    min_chars: int = 30

    def __post_init__(self) -> None:
        if min(self.min_lines, self.min_chars) < 1:
            raise ValueError("a run has at least one line and one character")


def find_repeated_runs(
    documents: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Return duplicate runs not contained in a longer duplicate. Line numbers are zero-based.

    The `n_lines` lines at `first_line` of `doc_id` repeat those at `origin_line` of `origin_doc_id`.
    """
    return _find_maximal_runs(documents, threshold).select(
        doc_id_from_order(F.col(DOC_KEY[0])).alias("doc_id"),
        "first_line",
        "n_lines",
        doc_id_from_order(F.col("origin")).alias("origin_doc_id"),
        "origin_line",
    )


def dedup_lines(
    documents: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Return each row's `doc_id`, `n_lines`, `n_removed_lines` and deduplicated `text`."""
    return _remove_repeated_runs(documents, threshold).select(
        "row.doc_id", "n_lines", "n_removed_lines", "text"
    )


def drop_repeated_lines(
    documents: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Remove duplicate runs from `text` and drop rows that become blank as a result."""
    deduped = _remove_repeated_runs(documents, threshold)
    became_blank = (F.col("n_removed_lines") > 0) & (
        F.btrim("text", F.lit(ASCII_WHITESPACE)) == ""
    )
    updated_row = F.col("row").withField("text", F.col("text")).alias("row")
    return deduped.where(~became_blank).select(updated_row).select("row.*")


def _remove_repeated_runs(documents: DataFrame, threshold: RunThreshold) -> DataFrame:
    runs = (
        _find_maximal_runs(documents, threshold)
        .groupBy(*DOC_KEY)
        .agg(
            F.sort_array(F.collect_list("first_line")).alias("starts"),
            F.sort_array(F.collect_list(F.col("first_line") + F.col("n_lines"))).alias(
                "ends"
            ),
        )
    )
    lines = F.col("lines")

    def lines_between(prev_end: Column, next_start: Column) -> Column:
        indices = F.when(
            prev_end < next_start, F.sequence(prev_end, next_start - 1)
        ).otherwise(F.array())
        return F.transform(indices, lambda index: F.get(lines, index))

    starts = F.array_append("starts", F.size(lines))
    remaining = F.flatten(F.zip_with(F.array_prepend("ends", 0), starts, lines_between))
    split_lines = F.coalesce(F.split("row.text", "\n"), F.array())
    return (
        to_keyed_rows(documents)
        .join(materialize(runs), list(DOC_KEY), "left")
        .select("row", "starts", "ends", evaluate_once(split_lines).alias("lines"))
        .select(
            "row", F.size(lines).alias("n"), evaluate_once(remaining).alias("remaining")
        )
        .select(
            "row",
            F.col("n").cast("long").alias("n_lines"),
            F.coalesce(F.col("n") - F.array_size("remaining"), F.lit(0))
            .cast("long")
            .alias("n_removed_lines"),
            F.coalesce(F.array_join("remaining", "\n"), "row.text").alias("text"),
        )
    )


def _find_maximal_runs(documents: DataFrame, threshold: RunThreshold) -> DataFrame:
    segments = materialize(_find_candidate_segments(documents, threshold))
    location = F.struct(*DOC_KEY, "first_line")
    first_occurrences = segments.groupBy("lines").agg(F.min(location).alias("earliest"))
    distinct_segments = materialize(
        first_occurrences.withColumn("stretch", F.monotonically_increasing_id())
    )
    duplicates = (
        skew_join(
            segments, distinct_segments, ["lines"], spread_by=[*DOC_KEY, "first_line"]
        )
        .where(location != F.col("earliest"))
        .select(
            *DOC_KEY,
            "first_line",
            F.size("lines").alias("n_lines"),
            F.col("earliest")[DOC_KEY[0]].alias("origin"),
            F.col("earliest.first_line").alias("origin_line"),
        )
    )
    runs = duplicates.unionByName(
        _runs_in_intervals(
            materialize(_build_symbol_sequences(distinct_segments, threshold))
        )
    )

    end = F.col("first_line") + F.col("n_lines")
    doc_window = Window.partitionBy(*DOC_KEY).orderBy(
        "first_line", end.desc(), "origin", "origin_line"
    )
    max_prev_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("new", end > F.coalesce(max_prev_end, F.lit(0)))
        .where("new")
        .drop("new")
    )


def _find_candidate_segments(
    documents: DataFrame, threshold: RunThreshold
) -> DataFrame:
    """Return contiguous segments of non-unique `lines` (IDs and lengths) that meet the threshold."""
    exploded = documents.select(*key_columns(), "text").select(
        *DOC_KEY, F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    line = F.btrim("line", F.lit(ASCII_WHITESPACE))
    digest = {
        "high": F.xxhash64(line),
        "low": F.xxhash64(F.lit(1), line),
        "chars": F.length(line),
    }
    lines = materialize(exploded.withColumns(digest).drop("line"))
    repeated_digests = lines.groupBy(*digest).count().where("count > 1").drop("count")
    line_ids = materialize(
        repeated_digests.withColumn("id", F.monotonically_increasing_id())
    )
    repeated_lines = skew_join(
        lines, line_ids, list(digest), spread_by=[*DOC_KEY, "number"]
    ).drop("high", "low")

    island_id = F.col("number") - F.dense_rank().over(
        Window.partitionBy(*DOC_KEY).orderBy("number")
    )
    numbered_line = F.struct("number", F.struct("id", "chars").alias("line"))
    return (
        repeated_lines.withColumn("island", island_id)
        .distinct()
        .groupBy(*DOC_KEY, "island")
        .agg(
            F.min("number").alias("first_line"),
            F.sort_array(F.collect_list(numbered_line))["line"].alias("lines"),
            F.sum("chars").alias("chars"),
        )
        .where(
            (F.size("lines") >= threshold.min_lines)
            & (F.col("chars") >= threshold.min_chars)
        )
        .select(*DOC_KEY, "first_line", "lines")
    )


def _build_symbol_sequences(segments: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Encode segments as forward and reversed suffix array sequences, using disjoint symbols.

    Each symbol row has its document `line` number, its suffix `length`, and the number of lines
    `needed` to meet the threshold, which is null if the suffix is too short.
    """
    n_lines, index = F.size("lines"), F.col("index")
    directions = explode_rows(
        {
            "sequence": encode(F.col("stretch")),
            "position": position,
            "symbol": encode(F.col("entry.id")),
        }
        for encode, position in ((F.lit, index), (F.bitwise_not, n_lines - 1 - index))
    )
    symbols = (
        segments.select(
            "*", "earliest.*", F.posexplode("lines").alias("index", "entry")
        )
        .select("*", directions)
        .where((F.col("sequence") >= 0) | (n_lines > 1))
        .select(
            *SUFFIX_KEY,
            "symbol",
            *DOC_KEY,
            (F.col("first_line") + index).alias("line"),
            (n_lines - F.col("position")).alias("length"),
            "entry.chars",
        )
    )
    sequence_window = Window.partitionBy("sequence")
    offset = F.sum("chars").over(sequence_window.orderBy("position")) - F.col("chars")
    lookahead_window = sequence_window.orderBy("offset").rangeBetween(
        0, threshold.min_chars - 1
    )
    lines_needed = F.greatest(
        F.max("position").over(lookahead_window) - F.col("position") + 1,
        F.lit(threshold.min_lines),
    )
    has_min_chars = (
        F.sum("chars").over(sequence_window) - F.col("offset") >= threshold.min_chars
    )
    return (
        symbols.withColumn("offset", offset)
        .withColumn(
            "needed",
            F.when(has_min_chars & (lines_needed <= F.col("length")), lines_needed),
        )
        .drop("offset", "chars")
    )


def _runs_in_intervals(symbols: DataFrame) -> DataFrame:
    """Return all but the first occurrence of the repeated run in each suffix array interval."""
    suffixes = materialize(
        symbols.where("needed IS NOT NULL").join(
            build_suffix_array(symbols), SUFFIX_KEY
        )
    )
    location = F.struct(*DOC_KEY, "line")
    is_interval_start = F.col("lcp") < F.col("needed")
    entries = suffixes.groupBy("rank").agg(
        F.min(location).alias("earliest"),
        F.max(is_interval_start.cast("int")).alias("opens"),
        F.min(F.when(is_interval_start, F.col("length")).otherwise(F.col("lcp"))).alias(
            "shared"
        ),
    )
    bucket = F.floor(F.col("rank") / balanced_bucket_size(symbols.count()))
    prefix_sums = with_exclusive_prefix_sum(
        entries, "opened", "opens", [], bucket, ["rank"]
    )
    entries = materialize(
        prefix_sums.withColumn("interval", F.col("opened") + F.col("opens"))
    )
    intervals = entries.groupBy("interval").agg(
        F.min("earliest").alias("earliest"), F.min("shared").alias("n_lines")
    )
    ranks = entries.select("rank", "interval")
    intervals_by_rank = skew_join(
        ranks, materialize(intervals), ["interval"], spread_by=["rank"]
    )
    occurrences = skew_join(suffixes, intervals_by_rank, ["rank"], spread_by=SUFFIX_KEY)
    reverse_offset = F.when(F.col("sequence") < 0, F.col("n_lines") - 1).otherwise(0)
    return occurrences.where(location != F.col("earliest")).select(
        *DOC_KEY,
        (F.col("line") - reverse_offset).alias("first_line"),
        "n_lines",
        F.col("earliest")[DOC_KEY[0]].alias("origin"),
        (F.col("earliest.line") - reverse_offset).alias("origin_line"),
    )
