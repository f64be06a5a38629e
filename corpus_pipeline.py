"""Five-stage pipeline that turns raw documents into mixed training blocks.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
but the last preserve their input columns. Each result is materialized to Parquet and read back,
so losing an executor requires recomputing at most part of one stage.

The first stage drops null and empty texts, but every stage accepts them. Nulls in other columns and
extra columns of any name pass through, and empty input produces empty output. See each stage's
operator for how it handles ties and duplicate rows.

When run as a job, `spark-submit corpus_pipeline.py TABLES OUTPUT` persists every stage's output.
Pass `--resume` to continue from the last completed stage.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm import decontamination, lines, mixing, quality, simhash
from leadflow.llm.queries import read_corpus_table
from leadflow.llm.staging import materialize
from leadflow.session import build_session
from leadflow.storage.files import HadoopFileSystem, join_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects."""
    return quality.filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left empty as a result.

    Recomputes the `n_chars` column if present.
    """
    deduped_df = lines.drop_repeated_lines(docs)
    if "n_chars" not in deduped_df.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document per SimHash cluster (3-word shingles, Hamming distance <= 3)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix documents into training blocks, with source weights cycling through 1, 2 and 3."""
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs)).blocks(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def write_stages(
    spark: SparkSession, sf_dir: str, output: str, resume: bool = False
) -> dict[str, str]:
    """Run all stages, write each to `output/<stage>/attempt-<n>` and return the paths by stage.

    Existing data is never overwritten. Reusing `output` raises an error unless `resume` is set,
    which assumes the same input tables. On resume, completed stages are read instead of
    recomputed, and a partially written stage gets a new attempt.
    """
    fs, paths = HadoopFileSystem(spark), {}
    if not resume and fs.matching(join_path(output, "*", "attempt-*")):
        raise FileExistsError(
            f"{output} holds an earlier run: resume it or name another folder"
        )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        attempts = fs.matching(join_path(output, name, "attempt-*"))
        path = next(
            (path for path in attempts if fs.is_file(join_path(path, "_SUCCESS"))), None
        )
        if path is None:
            path = fs.qualified(join_path(output, name, f"attempt-{len(attempts) + 1}"))
            stage(spark, docs, sf_dir).write.parquet(path)
        docs, paths[name] = spark.read.parquet(path), path
    return paths


def main(argv: Sequence[str] | None = None) -> None:
    """Write all stages and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into mixed training blocks."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder for the stages' results")
    parser.add_argument(
        "--resume", action="store_true", help="go on with a run that was stopped"
    )
    arguments = parser.parse_args(argv)
    spark = build_session("leadflow-corpus")
    try:
        paths = write_stages(
            spark, arguments.tables, arguments.output, arguments.resume
        )
    except FileExistsError as error:
        parser.error(str(error))
    for name, path in paths.items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
