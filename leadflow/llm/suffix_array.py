"""Build a generalized suffix array and longest common prefix (LCP) array with the DataFrame API.

Prefix doubling (Manber and Myers, 1990) sorts the suffixes by their first 1, 2, 4, ... symbols. As
in Larsson and Sadakane's version, a rank is the number of smaller suffixes, so a group of ties can
be split without renumbering any other, and a sequence is skipped once all its ranks are final.

Only counts of distinct rank pairs are sorted, in buckets, so symbol frequencies may be arbitrarily
skewed. A task needs at most one sequence's rows at a time. Every iteration is materialized.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.prefix_sums import balanced_bucket_size, with_exclusive_prefix_sum
from leadflow.llm.staging import materialize
from leadflow.scale.skew import skew_join

SUFFIX_KEY = ["sequence", "position"]

_END_SENTINEL = -1


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Return the suffix `rank` and `lcp` at each `sequence` and `position` of materialized `symbols`.

    Positions must be zero-based and contiguous. The bigint `symbol`s are given an arbitrary fixed
    order, and a suffix sorts before those it is a prefix of. Equal suffixes share a rank, and `lcp`
    is the length of their longest common prefix with the next smaller suffix.
    """
    ranked = _sort_suffixes(symbols)
    lcp_by_rank = _compute_lcp(ranked, symbols)
    joined = skew_join(ranked, lcp_by_rank, ["rank"], "left", spread_by=SUFFIX_KEY)
    return joined.select(*SUFFIX_KEY, "rank", F.coalesce("lcp", F.lit(0)).alias("lcp"))


def _sort_suffixes(symbols: DataFrame) -> DataFrame:
    """Return each suffix's `rank`, count of `ties` and depth at which it split from the prior rank.

    That depth, `matched`, bounds the LCP: it is at least `matched` but less than twice that.
    """
    bucket_size = balanced_bucket_size(symbols.count())
    counts = symbols.groupBy("symbol").agg(F.count("*").alias("ties"))
    bucket = F.pmod(F.xxhash64("symbol"), F.lit(bucket_size))
    alphabet = with_exclusive_prefix_sum(counts, "rank", "ties", [], bucket, ["symbol"])
    ranked = skew_join(symbols, alphabet, ["symbol"], spread_by=SUFFIX_KEY)
    ranked = ranked.withColumn("matched", F.lit(0))

    resolved_parts, depth = [], 1
    while True:
        suffixes = materialize(_with_lookahead_rank(ranked, depth))
        resolved_parts.append(
            suffixes.where("NOT unsettled").drop("ahead", "unsettled")
        )
        if suffixes.where("unsettled").isEmpty():
            return materialize(reduce(DataFrame.unionByName, resolved_parts))
        ranked = _prefix_doubling_step(suffixes.where("unsettled"), depth, bucket_size)
        depth *= 2


def _with_lookahead_rank(ranked: DataFrame, depth: int) -> DataFrame:
    """Add `ahead`, the rank of the suffix `depth` positions later, to suffixes that are still tied."""
    window = Window.partitionBy("sequence")
    suffix_length = F.count("*").over(window) - F.col("position")
    lead_rank = F.lead("rank", depth, _END_SENTINEL).over(window.orderBy("position"))
    lookahead = F.when((F.col("ties") > 1) & (suffix_length >= depth), lead_rank).alias(
        "ahead"
    )
    suffixes = ranked.select(*SUFFIX_KEY, "rank", "ties", "matched", lookahead)
    return suffixes.withColumn("unsettled", F.count("ahead").over(window) > 0)


def _prefix_doubling_step(
    suffixes: DataFrame, depth: int, bucket_size: int
) -> DataFrame:
    """Split each group of ties by lookahead rank, doubling the sorted prefix length."""
    rank_pair = ["rank", "ahead"]
    counts = suffixes.where("ahead IS NOT NULL").groupBy(*rank_pair).count()
    bucket = F.floor(F.col("ahead") / bucket_size)
    rank_shifts = with_exclusive_prefix_sum(
        counts, "shift", "count", ["rank"], bucket, ["ahead"]
    )
    return skew_join(
        suffixes, rank_shifts, rank_pair, "left", spread_by=SUFFIX_KEY
    ).select(
        *SUFFIX_KEY,
        (F.col("rank") + F.coalesce("shift", F.lit(0))).alias("rank"),
        F.coalesce("count", "ties").alias("ties"),
        F.when(F.col("shift") > 0, depth).otherwise(F.col("matched")).alias("matched"),
    )


def _compute_lcp(ranked: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute the `lcp` of each `rank` that shares its first symbol with the previous rank.

    If two adjacent suffixes are still adjacent after advancing one position, both matches end at
    the same position. Symbols are compared only for the last pair of such a chain, which keeps the
    work near linear regardless of repeat length (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    entries = ranked.groupBy("rank", "ties", "matched").agg(
        F.min(F.struct(*SUFFIX_KEY)).alias("own")
    )
    predecessors = entries.select(
        (F.col("rank") + F.col("ties")).alias("rank"), F.col("own").alias("other")
    )
    pairs = entries.where("matched > 0").join(predecessors, "rank").select("*", "own.*")
    window = Window.partitionBy("sequence").orderBy(F.desc("position"))
    shifted_pair = F.struct(
        F.col("position") + 1, "other.sequence", F.col("other.position") + 1
    )
    next_pair = F.lag(F.struct("position", "other.sequence", "other.position")).over(
        window
    )
    is_chained = next_pair.eqNullSafe(shifted_pair).alias("chained")
    pairs = materialize(
        pairs.select("rank", *SUFFIX_KEY, "other", "matched", is_chained)
    )

    offsets = F.explode(F.sequence("matched", 2 * F.col("matched") - 2)).alias("step")
    pair_suffixes = F.inline(F.array(F.struct(*SUFFIX_KEY), F.col("other")))
    probes = (
        pairs.where("NOT chained AND matched > 1")
        .select("*", offsets)
        .select("rank", "step", pair_suffixes)
        .withColumn("position", F.col("position") + F.col("step"))
        .join(symbols.select(*SUFFIX_KEY, "symbol"), SUFFIX_KEY, "left")
    )
    symbols_match = (F.count("symbol") == 2) & (F.min("symbol") == F.max("symbol"))
    compared = probes.groupBy("rank", "step").agg(symbols_match.alias("agree"))
    mismatches = (
        compared.where("NOT agree").groupBy("rank").agg(F.min("step").alias("mismatch"))
    )

    irreducible_lcp = F.coalesce("mismatch", 2 * F.col("matched") - 1)
    irreducible_end = F.when(~F.col("chained"), F.col("position") + irreducible_lcp)
    match_end = F.last(irreducible_end, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    lcp = (match_end - F.col("position")).alias("lcp")
    return pairs.join(mismatches, "rank", "left").select("rank", lcp)
