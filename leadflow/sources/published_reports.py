"""Parse published report documents, in current or older schema versions, into typed rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, NumericType, StructType

from leadflow.functions.numbers import zero_if_null
from leadflow.functions.reuse import built_once
from leadflow.functions.rows import evaluate_once, build_struct
from leadflow.functions.text import parse_json_object
from leadflow.functions.times import to_utc_ntz
from leadflow.schemas import REPORT
from leadflow.sources.report_file import LATEST_NAME

# The dashboard cannot render without these. Older schema versions may lack any other section.
_REQUIRED_SECTIONS = ("hoy", "ayer", "mtd", "pm_full", "funnel", "fuentes", "daily")

# The dashboard hides its spend cards when this section is absent, so it gets no default.
_OPTIONAL_SECTION = "meta"

_PARSED = "_parsed"
_IS_EMPTY = "_is_empty"


def read_document_files(
    spark: SparkSession, location: str, site_id: int = 0
) -> DataFrame:
    """Read one site's JSON files under `location` into the `report_documents` schema.

    Skips the duplicate copy of the latest report that the daily job writes.
    """
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.json")
    files = reader.text(location, wholetext=True)
    return files.where(F.col("_metadata.file_name") != LATEST_NAME).select(
        F.xxhash64("_metadata.file_path").alias("document_id"),
        F.lit(site_id).cast("long").alias("site_id"),
        to_utc_ntz(F.col("_metadata.file_modification_time")).alias("published_at"),
        F.col("value").alias("body"),
    )


def parse_reports(
    documents: DataFrame, sections: Iterable[str] = REPORT.names
) -> DataFrame:
    """Replace each document's `body` with one typed column per section, applying defaults.

    Missing numbers default to 0 and missing arrays to empty; `has_handoff_list` distinguishes a
    missing handoff list from an empty one. Documents the dashboard cannot render get `usable` set
    to false, a `reason` and null sections. Requesting fewer `sections` lets the parser skip those
    it does not need.
    """
    requested_sections = list(sections)
    read_schema = StructType(
        [
            field
            for field in REPORT
            if field.name in (*requested_sections, *_REQUIRED_SECTIONS)
        ]
    )
    parsed = documents.select(
        "*",
        (zero_if_null(F.octet_length("body")) == 0).alias(_IS_EMPTY),
        evaluate_once(parse_json_object(F.col("body"), read_schema)).alias(_PARSED),
    )
    section_cols = {name: _section_with_defaults(name) for name in requested_sections}
    if "detalle_ventas" in requested_sections:
        section_cols["has_handoff_list"] = F.col(_PARSED)["detalle_ventas"].isNotNull()
    is_usable = F.col("usable")
    return (
        parsed.withColumns(
            {"usable": _rejection_reason().isNull(), "reason": _rejection_reason()}
        )
        .withColumns(
            {name: F.when(is_usable, value) for name, value in section_cols.items()}
        )
        .drop("body", _IS_EMPTY, _PARSED)
    )


def usable_reports(
    documents: DataFrame, sections: Iterable[str] = REPORT.names
) -> DataFrame:
    """Run `parse_reports` and filter out documents that the dashboard cannot render."""
    return parse_reports(documents, sections).where("usable")


@built_once
def _rejection_reason() -> Column:
    report = F.col(_PARSED)
    return F.coalesce(
        F.when(F.col(_IS_EMPTY), "empty body"),
        F.when(report.isNull(), "not a JSON object"),
        *(
            F.when(report[name].isNull(), f"no section {name}")
            for name in _REQUIRED_SECTIONS
        ),
    )


@built_once
def _section_with_defaults(name: str) -> Column:
    section = F.col(_PARSED)[name]
    filled = _with_defaults(section, REPORT[name].dataType)
    return F.when(section.isNotNull(), filled) if name == _OPTIONAL_SECTION else filled


def _with_defaults(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StructType():
            return build_struct(
                {f.name: _with_defaults(value[f.name], f.dataType) for f in data_type}
            )
        case ArrayType():
            filled = F.transform(
                value, lambda element: _with_defaults(element, data_type.elementType)
            )
            return F.coalesce(filled, F.array())
        case NumericType():
            return zero_if_null(value)
        case BooleanType():
            return F.coalesce(value, F.lit(False))
    return value
