"""Distributed reading and writing of the daily report as a single JSON file.

The file is standard nested JSON with one entry per line:

    {
      "today_lbl": "22/03/2024",
      "hot": {"p50":12,"p70":5},
      "daily": [
        {"lbl":"21/03","leads":30,"ventas":8},
        {"lbl":"22/03","leads":27,"ventas":6}
      ]
    }

This lets arrays of any length be serialized, sorted and parsed without collecting them on one node.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from leadflow.functions.rows import build_struct
from leadflow.scale.ordered import LastNonNull, OrderedGroups, RunningSum
from leadflow.schemas import REPORT
from leadflow.storage.files import HadoopFileSystem, join_path
from leadflow.storage.scratch import checkpoint, scratch_folder

DOCUMENT_NAME = "report.json"
LATEST_NAME = "latest.json"

# Matches an entry or the start of an array, capturing the key (absent for elements) and the value.
_ENTRY_LINE_PATTERN = r'(?s)^(?:  "(\w+)": |    )(.*[^,]),?\z'


def write_snapshot(entries: DataFrame, folder: str) -> str:
    """Write a report's entries as one UTF-8 document in `folder`, and return its path.

    Tasks write sorted part files, which are then concatenated as a byte stream. The finished file
    replaces the previous one by rename, so readers never see a partial document.
    """
    spark = entries.sparkSession
    fs = HadoopFileSystem(spark)
    output_path = join_path(folder, DOCUMENT_NAME)
    with scratch_folder(spark, "report-lines") as parts_dir:
        _render_lines(checkpoint(entries)).write.text(parts_dir, compression="none")
        _merge_part_files(
            fs,
            sorted(fs.matching(join_path(parts_dir, "part-*")), key=_parse_task_number),
            output_path,
        )
    return output_path


def publish_latest(spark: SparkSession, folder: str) -> None:
    """Copy the report in the latest `<folder>/<date>` to the fixed path the dashboard fetches."""
    fs = HadoopFileSystem(spark)
    snapshot_paths = fs.matching(join_path(folder, "[0-9]???-??-??", DOCUMENT_NAME))
    _merge_part_files(fs, snapshot_paths[-1:], join_path(folder, LATEST_NAME))


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read the entries of a document written by `write_snapshot`."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place_in_block"),
        F.regexp_extract("value", _ENTRY_LINE_PATTERN, 1).alias("key"),
        F.regexp_extract("value", _ENTRY_LINE_PATTERN, 2).alias("json"),
    )
    numbered_lines = (
        OrderedGroups.of(checkpoint(lines), (), ["block", "place_in_block"])
        .scan(line=RunningSum(F.lit(1)))
        .scan(start=LastNonNull(F.when(F.col("key") != "", F.struct("key", "line"))))
    )
    return numbered_lines.rows.where(~F.col("json").isin("", "[", "[]")).select(
        F.col("start.key").alias("section"),
        (F.col("line") - F.col("start.line")).cast("int").alias("position"),
        "json",
    )


def _merge_part_files(
    fs: HadoopFileSystem, part_paths: Iterable[str], output_path: str
) -> None:
    temp_path = join_path(output_path.rpartition("/")[0], f"_draft-{uuid.uuid4().hex}")
    try:
        fs.concatenate(part_paths, temp_path)
        fs.publish(temp_path, output_path)
    finally:
        fs.discard(temp_path)


def _render_lines(entries: DataFrame) -> DataFrame:
    """Render the document as ordered text rows, one per entry."""
    section_sizes = dict(entries.groupBy("section").count().take(len(REPORT) + 1))
    if not section_sizes or not section_sizes.keys() <= set(REPORT.names):
        raise ValueError(f"not the sections of a report: {sorted(section_sizes)}")
    layout = F.col("frame")
    position = F.greatest("position", F.lit(1))
    text = F.concat(
        F.when(position == 1, layout["opening"]).otherwise("    "),
        F.col("json"),
        F.when(position == layout["size"], layout["closing"]).otherwise(","),
    )
    entries_with_layout = entries.withColumn("frame", _section_layout(section_sizes))
    return entries_with_layout.orderBy("frame.rank", "position").select(text)


def _section_layout(section_sizes: Mapping[str, int]) -> Column:
    """Build a struct with the rank, size, and opening and closing text of a row's section.

    An empty array has no entry rows, so it is written as part of an adjacent section's text.
    """
    layouts = {}
    prefix, empty_arrays = "{\n", []
    for rank, field in enumerate(REPORT):
        key = f'  "{field.name}": '
        is_array = isinstance(field.dataType, ArrayType)
        if field.name in section_sizes:
            opening = prefix + ",\n".join(
                [*empty_arrays, key + ("[\n    " if is_array else "")]
            )
            layouts[field.name] = {
                "rank": rank,
                "size": section_sizes[field.name],
                "opening": opening,
                "closing": "\n  ]," if is_array else ",",
            }
            prefix, empty_arrays = "", []
        elif is_array:
            empty_arrays.append(key + "[]")
    last_layout = layouts[next(reversed(layouts))]
    last_layout["closing"] = (
        ",\n".join([last_layout["closing"].removesuffix(","), *empty_arrays]) + "\n}"
    )
    return F.coalesce(
        *(
            F.when(F.col("section") == name, build_struct(layout))
            for name, layout in layouts.items()
        )
    )


def _parse_task_number(part: str) -> int:
    """Extract the task number from the path of a `part-<number>-...` file."""
    return int(part.rpartition("/")[2].split("-")[1])
