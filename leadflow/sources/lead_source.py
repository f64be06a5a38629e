"""Read leads from the configured source: files, a catalog table or a JDBC database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from leadflow.functions.times import to_utc_ntz
from leadflow.schemas import LEAD

LOCATION_SETTING = "LEADFLOW_SOURCE_LOCATION"
FORMAT_SETTING = "LEADFLOW_SOURCE_FORMAT"
OPTION_SETTING_PREFIX = "LEADFLOW_SOURCE_OPTION_"

# Default JDBC options, which the source can override. Each partition opens one connection.
_JDBC_DEFAULTS = {"dbtable": "lead_report", "numpartitions": "16", "fetchsize": "10000"}


class LeadSourceError(ValueError):
    """The lead source is not configured or does not match the lead schema."""


@dataclass(frozen=True)
class LeadSource:
    """Configuration for reading the lead table.

    `location` is a path, a table name for the format `table`, or a connection URL for `jdbc`.
    `options` are passed to Spark's reader. Both may contain credentials, so neither is shown when a
    source is printed or logged.
    """

    location: str = field(repr=False)
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if not self.location:
            raise LeadSourceError(
                f"no lead source is configured: set {LOCATION_SETTING}"
            )

    @classmethod
    def from_settings(cls, settings: Mapping[str, str]) -> LeadSource:
        """Build a source from `LEADFLOW_SOURCE_*` settings, usually environment variables.

        A `postgresql://user:password@host/database` location needs no format. Its credentials are
        moved into the options, where Spark redacts them.
        """
        options = {
            name.removeprefix(OPTION_SETTING_PREFIX).lower(): value
            for name, value in settings.items()
            if name.startswith(OPTION_SETTING_PREFIX)
        }
        location = settings.get(LOCATION_SETTING, "")
        if location.startswith(("postgresql://", "postgres://")):
            url = urlsplit(location)
            credentials = {"user": url.username, "password": url.password}
            sanitized_url = url._replace(
                scheme="postgresql", netloc=url.netloc.rpartition("@")[2]
            )
            auth_options = {
                name: unquote(value) for name, value in credentials.items() if value
            }
            return cls(f"jdbc:{sanitized_url.geturl()}", "jdbc", auth_options | options)
        return cls(location, settings.get(FORMAT_SETTING) or cls.format, options)

    @property
    def is_files(self) -> bool:
        """Whether `location` is a path."""
        return self.format not in ("jdbc", "table")


def scan_leads(spark: SparkSession, source: LeadSource) -> DataFrame:
    """Read the source as the 18 typed lead columns, without filtering or cleaning."""
    if source.format == "jdbc":
        return conform_leads(_read_jdbc(spark, source))
    reader = spark.read.options(**source.options)
    if source.format == "table":
        return conform_leads(reader.table(source.location))
    return conform_leads(reader.load(source.location, source.format))


def conform_leads(df: DataFrame) -> DataFrame:
    """Select and cast the lead columns. Raise `LeadSourceError` for missing or mistyped ones."""
    source_types = {column.name.lower(): column.dataType for column in df.schema}
    missing = [name for name in LEAD.names if name not in source_types]
    if missing:
        raise LeadSourceError(f"the lead source has no column {', '.join(missing)}")
    return df.select(
        *(
            _cast_column(source_types[target.name], target).alias(target.name)
            for target in LEAD
        )
    )


def _read_jdbc(spark: SparkSession, source: LeadSource) -> DataFrame:
    """Read over parallel JDBC connections, range-partitioned on `lead_id` by default."""
    overrides = {name.lower(): value for name, value in source.options.items()}
    options = _JDBC_DEFAULTS | overrides | {"url": source.location}
    if "partitioncolumn" not in options:
        bounds_query = f"(SELECT min(lead_id) AS lo, max(lead_id) AS hi FROM {options['dbtable']}) ids"
        min_id, max_id = spark.read.load(
            format="jdbc", **options | {"dbtable": bounds_query}
        ).first()
        if min_id is not None:
            options |= {
                "partitioncolumn": "lead_id",
                "lowerbound": min_id,
                "upperbound": max_id,
            }
    return spark.read.load(format="jdbc", **options)


def _cast_column(source_type: DataType, target: StructField) -> Column:
    column = F.col(target.name)
    if source_type == target.dataType:
        return column
    match source_type, target.dataType:
        case TimestampType(), TimestampNTZType():
            return to_utc_ntz(column)
        case (
            (NullType(), _)
            | (NumericType(), DoubleType())
            | (IntegralType() | DecimalType(scale=0), IntegralType())
            | (StringType(), StringType())
        ):
            return column.cast(target.dataType)
    raise LeadSourceError(
        f"column {target.name} of the lead source is {source_type.simpleString()}, "
        f"which cannot be used as {target.dataType.simpleString()}"
    )
