from __future__ import annotations

import corpus_pipeline
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leadflow.llm.staging import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows_equal

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "Subscribe to the made-up newsletter for more."
BENCHMARK_ITEM = "\n".join(generate_text(("item", line), 15) for line in range(3))
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("pipeline")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        input_dir / "benchmark.parquet",
    )
    return str(input_dir)


def make_corpus(spark, texts):
    rows = [
        (doc_id, text, None, None, text and len(text) or 0) for doc_id, text in texts
    ]
    return documents(spark, rows, CORPUS_SCHEMA)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    texts = {
        1: f"{generate_text(1, 60)}\n{FOOTER}",
        2: f"{generate_text(2, 60)}\n{FOOTER}",
        3: f"{generate_text(1, 60)}\n{FOOTER}",
        4: generate_text(4, 5_000),
        5: generate_text(4, 5_001),
        6: f"{generate_text(6, 60)} {BENCHMARK_ITEM} {generate_text(-6, 60)}",
        7: f"{generate_text(7, 60)} {BENCHMARK_ITEM} {generate_text(-7, 60)}",
        None: generate_text(8, 60),
    }
    docs_df = make_corpus(
        spark, [*texts.items(), *enumerate([*EDGE_CASE_TEXTS, "buy " * 50], start=10)]
    )
    for stage_name, dropped_ids in zip(
        list(STAGES)[:-1], [(), (3,), (5,), (6, 7)], strict=True
    ):
        docs_df = materialize(STAGES[stage_name](spark, docs_df, data_dir))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        assert_rows_equal(docs_df.select("doc_id"), [(doc_id,) for doc_id in texts])
    texts[2] = generate_text(2, 60)
    assert_rows_equal(docs_df, make_corpus(spark, texts.items()).collect())

    blocks = STAGES["source_mixing"](spark, docs_df, data_dir).collect()
    mixed_text = " ".join(block.text for block in blocks)
    assert sorted(mixed_text.split()) == sorted(" ".join(texts.values()).split())


def test_empty_corpus_produces_no_blocks(spark, data_dir):
    make_corpus(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_failed_job_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    make_corpus(spark, enumerate("abcd")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    arguments = [str(tmp_path), str(tmp_path / "out")]

    def patch_stages_with_filters(**conditions):
        stages = [
            (
                name,
                lambda spark, docs_df, input_dir, condition=condition: docs_df.where(
                    condition
                ),
            )
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    failing_condition = "assert_true(doc_id < 0, 'stopped') IS NULL"
    patch_stages_with_filters(first="doc_id > 0", second=failing_condition)
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main(arguments)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(arguments)
    assert "holds an earlier run" in capsys.readouterr().err

    patch_stages_with_filters(first=failing_condition, second="doc_id > 1")
    corpus_pipeline.main([*arguments, "--resume"])
    report = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert [line[:2] for line in report] == [["first", "3"], ["second", "2"]]
    assert_rows_equal(spark.read.parquet(report[1][2]).select("text"), [("c",), ("d",)])
