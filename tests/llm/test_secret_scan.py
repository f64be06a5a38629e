"""Tests for secret scanning. All credentials are fake; keys are hashes of small integers."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from leadflow.llm import secret_scan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs_or_cross_joins,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal, get_query_plan, collect_sorted_rows

FILE_SCHEMA = "doc_id long, text string, source string"

# Each entry is (line template, file path, whether the value is a secret).
CANDIDATE_TEMPLATES = [
    ('api_key = "{}"', "app/config.py", True),
    ("commit {}", "app/config.py", False),
    ('api_key = "{}"', "tests/fixture.py", False),
    ('api_key = "your_api_key_here"', "app/config.py", False),
]


def make_fake_secret(seed):
    return hashlib.sha1(str(seed).encode()).hexdigest()


def files(spark, doc_ids):
    def make_row(doc_id):
        template, path, _ = CANDIDATE_TEMPLATES[doc_id % len(CANDIDATE_TEMPLATES)]
        text = f"{generate_text(doc_id, 9)} {template.format(make_fake_secret(doc_id))} {generate_text(-doc_id, 9)}"
        return doc_id, text, path

    return documents(spark, map(make_row, doc_ids), FILE_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    findings_df = secret_scan.find_candidates(files(spark, range(200)))
    label = F.when(F.col("doc_id") > 3, F.col("doc_id") % len(CANDIDATE_TEMPLATES) == 0)
    return secret_scan.train_secret_filter(
        findings_df.withColumn("is_secret", label), max_findings=150
    )


def test_finds_each_candidate_type_with_offset_and_context(spark):
    key = f"-----BEGIN RSA PRIVATE KEY-----\n{make_fake_secret(1)}\n-----END RSA PRIVATE KEY-----"
    values = [
        "hunter2!",
        make_fake_secret(2),
        key,
        "pa55word@db.test/x",
        make_fake_secret(2),
        "QUJDRA==",
    ]
    template = "😀 pwd: '{}' ñ {}, {} see: https://a.test db://me:{} ({}) extraordinarily-long k={}"
    text = template.format(*values)
    candidates_df = secret_scan.find_candidates(
        documents(spark, [(1, text, None)], FILE_SCHEMA)
    )
    rows = candidates_df.orderBy("start").collect()
    assert [row.candidate for row in rows] == values
    assert all(text[row.start :].startswith(row.candidate + row.after) for row in rows)
    assert all(text[: row.start].endswith(row.before) and row.before for row in rows)


def test_classifies_held_out_findings_by_context_path_and_dictionary(spark, model):
    findings_df = secret_scan.scan_secrets(files(spark, range(1_000, 1_100)), model)
    assert_no_python_udfs_or_cross_joins(findings_df)
    assert not any(
        operator in get_query_plan(findings_df) for operator in ("Exchange", "UDF")
    )
    expected = [
        (doc_id, CANDIDATE_TEMPLATES[doc_id % len(CANDIDATE_TEMPLATES)][2])
        for doc_id in range(1_000, 1_100)
    ]
    assert_rows_equal(findings_df.select("doc_id", "is_secret"), expected)
    assert make_fake_secret(1_000)[:5] not in str(collect_sorted_rows(findings_df))


def test_handles_edge_case_rows_and_text_with_many_candidates(spark, model):
    secret_line = f'api_key = "{make_fake_secret(0)}"'
    commit_log = "".join(f"commit {make_fake_secret(seed)}\n" for seed in range(5_000))
    edge_case_rows = [(i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows = [
        *edge_case_rows,
        (None, secret_line, "config"),
        (None, secret_line, "config"),
        (20, commit_log + secret_line, "config"),
    ]
    findings_df = secret_scan.scan_secrets(documents(spark, rows, FILE_SCHEMA), model)
    assert findings_df.count() == 5_003
    expected = [(None, 11, 40), (None, 11, 40), (20, len(commit_log) + 11, 40)]
    assert_rows_equal(
        findings_df.where("is_secret").select("doc_id", "start", "length"), expected
    )


def test_single_class_training_flags_all_candidates(spark):
    files_df = files(spark, range(4))
    train_df = secret_scan.find_candidates(files_df).withColumn(
        "is_secret", F.lit(False)
    )
    findings_df = secret_scan.scan_secrets(
        files_df, secret_scan.train_secret_filter(train_df)
    )
    assert_rows_equal(findings_df.select("is_secret"), [(True,)] * 4)
