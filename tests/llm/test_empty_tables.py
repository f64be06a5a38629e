from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadflow.llm import queries, secret_scan


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, sample_dir):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "benchmark", "pages"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_rules,
        queries.toxicity_scores,
        queries.source_mixing,
        queries.simhash_near_dedup,
        queries.benchmark_decontamination,
        queries.language_id,
        queries.substring_dedup,
        queries.url_filter,
        queries.line_dedup,
    ],
)
def test_queries_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_secret_scan_returns_no_rows(spark, empty_dir):
    docs_df = queries.read_corpus_table(spark, empty_dir, "documents")
    findings_df = secret_scan.find_candidates(docs_df).withColumn(
        "is_secret", F.lit(True)
    )
    model = secret_scan.train_secret_filter(findings_df)
    assert secret_scan.scan_secrets(docs_df, model).collect() == []
