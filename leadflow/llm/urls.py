"""URL allowlist and blocklist filtering with a Bloom filter cascade.

Each URL yields a few candidate keys: its host or a parent domain, followed by a path prefix. A
cascade built from the listed keys is exact over the universe of all pages' candidate keys. Pages
are then classified by local lookup, with no join or shuffle, regardless of host skew.

A rule matches its host and all subdomains if its path is a prefix of the URL's. The longest rule
wins; ties go to the longer host, then to `block`. If no rule matches, a page is blocked when its
host or a parent domain is among the blocked hosts, and allowed otherwise.

Each input row produces one output row, and extra columns are ignored. A URL that is null or has no
`://` has an empty host and path and is allowed. List entries without a host are skipped, and a null
rule path is treated as empty. Empty input produces no rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.rows import evaluate_once, explode_rows, build_struct
from leadflow.functions.text import ascii_lower
from leadflow.llm.bloom_cascade import build_cascade, hash_key
from leadflow.llm.staging import materialize

ALLOW, BLOCK = "allow", "block"

_BLOCKED_HOST = "host"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first `://` up to `/`, `?` or `#`."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to `?` or `#`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_hosts: DataFrame | None = None,
    keys_per_cascade: int = 20_000_000,
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, best matching `rule` (or null) and `verdict`.

    `rules` needs `verdict`, `host` and `path` columns; `blocked_hosts` needs `host`. Cascades are
    broadcast, so lists with more than `keys_per_cascade` entries are applied in multiple passes.
    """
    entries = materialize(_union_rule_entries(rules, blocked_hosts))
    url_parts = {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    parsed = pages.select("page_id", explode_rows([url_parts])).select(
        "*", *_measures()
    )
    candidates = parsed.select(
        "page_id",
        *url_parts,
        evaluate_once(_candidate_entries(entries)).alias("offers"),
    )
    n_passes = max(1, math.ceil(entries.count() / keys_per_cascade))
    for pass_index in range(n_passes):
        candidates = _drop_unlisted_candidates(
            materialize(candidates) if pass_index else candidates,
            entries,
            pass_index,
            n_passes,
        )

    def precedence(candidate: Column) -> Column:
        name = F.concat(candidate["host"], candidate["path"])
        return F.struct(
            F.length(name),
            F.length(candidate["host"]),
            candidate["kind"].alias("kind"),
            name.alias("name"),
        )

    matching_rules = F.filter(
        "offers", lambda candidate: candidate["kind"] != _BLOCKED_HOST
    )
    best_rule = F.array_max(F.transform(matching_rules, precedence))
    fallback_verdict = F.when(F.size("offers") > 0, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce(best_rule["kind"], fallback_verdict).alias("verdict")
    return candidates.select(
        "page_id", "host", "path", best_rule["name"].alias("rule"), verdict
    )


def _union_rule_entries(rules: DataFrame, blocked_hosts: DataFrame | None) -> DataFrame:
    """Union the rules and blocked hosts into `kind`, `host` and `path` columns."""
    verdict = F.col("verdict")
    verdict_error = F.raise_error(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    kind = (
        F.when(verdict.isin(ALLOW, BLOCK), verdict)
        .otherwise(verdict_error)
        .alias("kind")
    )
    entries = rules.select(kind, "host", F.coalesce("path", F.lit("")).alias("path"))
    if blocked_hosts is not None:
        entries = entries.union(
            blocked_hosts.select(F.lit(_BLOCKED_HOST), "host", F.lit(""))
        )
    return entries.where("host != ''").withColumn("host", ascii_lower(F.col("host")))


def _candidate_entries(entries: DataFrame) -> Column:
    """Build the candidate entries that would match a page, one per distinct shape in `entries`.

    A shape is a (kind, host label count, path length) tuple, so cardinality is low. Shapes too
    long for a page's URL are skipped, which avoids duplicate keys and keeps short URLs cheap
    regardless of the number of shapes.
    """
    shape = F.struct("kind", *_measures())
    shape_rows = entries.select(F.to_json(shape).alias("shape")).distinct().collect()
    shapes_json = F.lit(f"[{','.join(sorted(row.shape for row in shape_rows))}]")
    shapes = F.from_json(
        shapes_json, "array<struct<kind: string, labels: int, length: int>>"
    )

    def build_candidate(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["labels"]
        )
        path_prefix = F.left("path", shape["length"])
        return build_struct(
            {"kind": shape["kind"], "host": domain, "path": path_prefix}
        )

    def fits_url(shape: Column) -> Column:
        return (shape["labels"] <= F.col("labels")) & (
            shape["length"] <= F.col("length")
        )

    return F.transform(F.filter(shapes, fits_url), build_candidate)


def _measures() -> list[Column]:
    """Return columns for the host's label count (`labels`) and the path's `length`."""
    return [
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("length"),
    ]


def _drop_unlisted_candidates(
    pages: DataFrame, entries: DataFrame, pass_index: int, n_passes: int
) -> DataFrame:
    """Drop candidates that hash to this pass and are not in `entries`."""

    def hash_entry(entry: Column) -> Column:
        return hash_key(F.concat_ws("#", entry["kind"], entry["host"], entry["path"]))

    def is_in_pass(key: Column) -> Column:
        return F.pmod(key["low"], F.lit(n_passes)) == pass_index

    candidate_keys = F.transform("offers", hash_entry)
    listed_keys = entries.select(
        hash_entry(F.struct("kind", "host", "path")).alias("key")
    )
    universe = pages.select(F.explode(candidate_keys).alias("key"))
    pass_filter = is_in_pass(F.col("key"))
    cascade = build_cascade(listed_keys.where(pass_filter), universe.where(pass_filter))
    remaining_candidates = F.filter(
        "offers",
        lambda candidate, i: F.get("flags", i) | ~is_in_pass(hash_entry(candidate)),
    )
    flagged = pages.withColumn(
        "flags", cascade.flags(pages.sparkSession, candidate_keys)
    )
    return flagged.withColumn("offers", remaining_candidates).drop("flags")
