"""Parsing and validation of lead table CSV exports from a database."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    TimestampNTZType,
)

from leadflow.functions.numbers import DECIMAL_PATTERN
from leadflow.functions.reuse import built_once
from leadflow.functions.rows import evaluate_once, build_struct
from leadflow.functions.text import split_csv_record, unquote_csv_field
from leadflow.functions.times import to_utc_ntz
from leadflow.schemas import LEAD

# Export formats for integers and timestamps, such as `2024-03-01 09:30:00.25-05`.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_TIMESTAMP_WITH_OFFSET_PATTERN = (
    r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d+)?[+-]\d{2}"
)


def parse_export(lines: DataFrame) -> DataFrame:
    """Parse each `record` and validate it against the lead schema.

    Valid lines get a typed `lead` struct. Invalid lines get a `reason` and keep their raw `record`.
    """
    # Each step is referenced several times by the next, so prevent Spark from inlining it.
    parsed = (
        lines.withColumn("fields", evaluate_once(split_csv_record(F.col("record"))))
        .withColumn("text", evaluate_once(_raw_fields()))
        .withColumn("typed", evaluate_once(_typed_fields()))
        .withColumn("reason", _rejection_reason())
    )
    is_valid = F.col("reason").isNull()
    return parsed.select(
        "line_id",
        "reason",
        F.when(~is_valid, F.col("record")).alias("record"),
        F.when(is_valid, F.col("typed")).alias("lead"),
    )


def get_latest_versions(parsed: DataFrame) -> DataFrame:
    """Return the latest valid record for each lead, with its `line_id` as the last column."""
    valid_lines = parsed.where(F.col("reason").isNull())
    latest_versions = valid_lines.groupBy("lead.lead_id").agg(
        F.max_by("lead", "line_id").alias("lead"), F.max("line_id").alias("line_id")
    )
    return latest_versions.select("lead.*", "line_id")


def line_outcomes(parsed: DataFrame, latest_versions: DataFrame) -> DataFrame:
    """Return each line's `outcome`: `kept`, `superseded` by a later line, or `quarantined`."""
    outcome = (
        F.when(F.col("reason").isNotNull(), "quarantined")
        .when(F.col("kept"), "kept")
        .otherwise("superseded")
    )
    flagged = parsed.join(
        latest_versions.select("line_id", F.lit(True).alias("kept")), "line_id", "left"
    )
    return flagged.select("line_id", outcome.alias("outcome"))


@built_once
def _raw_fields() -> Column:
    return build_struct(
        {
            name: unquote_csv_field(F.get("fields", i))
            for i, name in enumerate(LEAD.names)
        }
    )


@built_once
def _typed_fields() -> Column:
    return build_struct(
        {
            field.name: _strict_cast(F.col("text")[field.name], field.dataType)
            for field in LEAD
        }
    )


@built_once
def _rejection_reason() -> Column:
    raw, typed = F.col("text"), F.col("typed")
    return F.coalesce(
        F.when(F.coalesce(F.trim("record"), F.lit("")) == "", "blank record"),
        F.when(
            F.array_join("fields", ",") != F.col("record"), "stray or unclosed quote"
        ),
        F.when(F.size("fields") != len(LEAD), "wrong number of fields"),
        F.when(raw["lead_id"] == "lead_id", "header"),
        F.when(raw["lead_id"].isNull(), "missing lead_id"),
        *(
            F.when(raw[name].isNotNull() & typed[name].isNull(), f"invalid {name}")
            for name in LEAD.names
        ),
    )


def _strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast `text` to `data_type`, or null if invalid. Spark's casts alone are too permissive."""
    match data_type:
        case IntegralType():
            return _null_unless_matches(text, _INTEGER_PATTERN).try_cast(data_type)
        case DoubleType():
            number = _null_unless_matches(text, DECIMAL_PATTERN).try_cast(data_type)
            return F.when(F.abs(number) < float("inf"), number)
        case BooleanType():
            return F.when(text.isin("t", "f"), text == "t")
        case TimestampNTZType():
            return to_utc_ntz(
                _null_unless_matches(text, _TIMESTAMP_WITH_OFFSET_PATTERN).try_cast(
                    "timestamp_ltz"
                )
            )
    return text


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"^{pattern}\z"), text)
