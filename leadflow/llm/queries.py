"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic),
`benchmark` (item_id, text) and `pages` (page_id, url). Each query returns a summary with one row
per document or page. Where the result can be expressed in plain SQL, a DuckDB reference query for
the tests is defined alongside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm import (
    decontamination,
    language,
    lines,
    mixing,
    quality,
    simhash,
    substrings,
    toxicity,
    urls,
)
from leadflow.llm.staging import materialize
from leadflow.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


TEXT_MEASUREMENTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), phrases AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS phrase
    FROM placed
), repeated AS (
    SELECT doc_id, place FROM phrases WHERE len(phrase) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, failed rules and result under the current policy."""
    metrics_df = materialize(
        quality.build_quality_metrics(read_corpus_table(spark, data_dir, "documents"))
    )
    return quality.apply_policy(metrics_df).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps(F.col("failure_bits"))).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on four of five folds; the other is `held_out`."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    train_labels_df = read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    scores_df = toxicity.score_toxicity(
        documents, toxicity.train_toxicity(documents, train_labels_df)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 1, 2 and 3."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return mixing.plan_mix(documents, mixing.cyclic_weights(documents)).usage()


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id among its near-duplicates."""
    groups_df = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    documents = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.contamination_report(documents, benchmark)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two of three folds; the other is `held_out`."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    model = language.train_language_model(documents.where(~is_held_out))
    predictions_df = language.identify_languages(documents, model)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 100 or more bytes; return per-document counts and the remaining text's hash."""
    deduped_df = substrings.remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents"), length=100
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


# URL filtering rules for the crawl, as (verdict, host, path prefix).
URL_RULES = (
    (urls.ALLOW, "org", "/"),
    (urls.BLOCK, "example.org", "/es/"),
    (urls.BLOCK, "example.org", "/en/1"),
    (urls.ALLOW, "com", "/fr/"),
    (urls.BLOCK, "com", "/de/"),
)

# Hostnames containing any of these words are added to the blocklist.
UNWANTED_HOST_PATTERN = (
    r"(^|[.-])(ads|adult|bets|betting|casino|pills|porn|spam|xxx)([.-]|$)"
)

URL_VERDICTS_SQL = f"""
WITH rules(verdict, domain, prefix) AS (VALUES {", ".join(map(str, URL_RULES))}),
parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule,
       coalesce(verdict, if(regexp_matches(host, '{UNWANTED_HOST_PATTERN}'), 'block', 'allow')) AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the URL rules, falling back to a host blocklist built from the crawl."""
    pages = read_corpus_table(spark, data_dir, "pages")
    rules_df = spark.createDataFrame(
        URL_RULES, "verdict string, host string, path string"
    )
    hosts_df = pages.select(urls.url_host(F.col("url")).alias("host"))
    return urls.classify_urls(
        pages,
        rules_df,
        hosts_df.where(F.col("host").rlike(UNWANTED_HOST_PATTERN)).distinct(),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and count the lines removed."""
    return lines.dedup_lines(read_corpus_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the id string's CRC-32 modulo `of` equals `fold`. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
