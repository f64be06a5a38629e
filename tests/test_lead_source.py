"""Tests for lead source configuration, schema validation and landing."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from leadflow.jobs.ingest import land_leads
from leadflow.plans.inputs import lead_source
from leadflow.schemas import LEAD
from leadflow.sources.lead_source import (
    LeadSource,
    LeadSourceError,
    conform_leads,
    scan_leads,
)
from leadflow.sources.tables import read_table
from tests.support import assert_rows_equal, at, lead, table, collect_sorted_rows

# Dummy credentials for a database that does not exist.
DATABASE_SETTINGS = {
    "LEADFLOW_SOURCE_LOCATION": "postgresql://reader:not%40secret@db.example/crm?sslmode=require",
    "LEADFLOW_SOURCE_OPTION_DBTABLE": "sales.leads",
}


@pytest.mark.parametrize("configured", [{}, {"LEADFLOW_SOURCE_LOCATION": ""}])
def test_missing_location_raises_error(configured):
    with pytest.raises(LeadSourceError, match="LEADFLOW_SOURCE_LOCATION"):
        LeadSource.from_settings(configured)


def test_jdbc_source_partitions_reads_and_hides_password(spark):
    source = LeadSource.from_settings(DATABASE_SETTINGS)
    mock_spark = MagicMock()
    id_range = spark.sql("SELECT 3, 9")
    leads = table(spark, "lead_report", [lead(3)])
    mock_spark.read.load.side_effect = [id_range, leads]
    assert scan_leads(mock_spark, source).count() == 1
    expected = {
        "url": "jdbc:postgresql://db.example/crm?sslmode=require",
        "user": "reader",
        "password": "not@secret",
        "dbtable": "sales.leads",
        "partitioncolumn": "lead_id",
        "lowerbound": 3,
        "upperbound": 9,
    }
    assert expected.items() <= mock_spark.read.load.call_args.kwargs.items()
    assert "secret" not in f"{source} {source!r}"


def test_schema_error_names_missing_or_incompatible_column(spark):
    leads = table(spark, "lead_report", [lead(1)])
    with pytest.raises(LeadSourceError, match="odoo_stage"):
        conform_leads(leads.drop("odoo_stage"))
    with pytest.raises(LeadSourceError, match="was_handed_off"):
        conform_leads(leads.withColumn("was_handed_off", F.lit("yes")))
    with pytest.raises(LeadSourceError, match="conversation_count"):
        conform_leads(leads.withColumn("conversation_count", F.lit(1.5)))


def test_conform_leads_casts_database_types_and_keeps_timestamps_in_utc(spark):
    raw_leads = table(spark, "lead_report", [lead(1)]).withColumns(
        {
            # This wall-clock time is ambiguous in the session time zone (DST overlap).
            "first_contact_at": F.lit("2023-11-05 09:30:00.000001Z").cast("timestamp"),
            "lead_id": F.lit(1).cast("decimal(10,0)"),
            "odoo_probability": F.lit("49.50").cast("decimal(5,2)"),
            "odoo_won": F.lit(None),
            "unrelated": F.lit(1),
        }
    )
    conformed = conform_leads(
        raw_leads.toDF(*(name.upper() for name in raw_leads.columns))
    )
    assert conformed.schema.toNullable() == LEAD
    assert_rows_equal(
        conformed.select("lead_id", "first_contact_at", "odoo_probability"),
        [(1, at("2023-11-05 09:30:00.000001"), 49.5)],
    )


def test_orc_and_table_sources_return_the_same_leads(spark, odd_dir, tmp_path):
    leads = read_table(spark, odd_dir, "lead_report")
    leads.write.orc(str(tmp_path / "orc"))
    leads.createOrReplaceTempView("crm_leads")
    for source in (
        LeadSource(str(tmp_path / "orc"), "orc"),
        LeadSource("crm_leads", "table"),
    ):
        assert_rows_equal(scan_leads(spark, source), collect_sorted_rows(leads))


def test_landing_rerun_overwrites_partial_output(spark, odd_dir, tmp_path):
    land_leads(spark, lead_source(odd_dir), str(tmp_path))
    (tmp_path / "leads" / "part-99999.parquet").write_bytes(b"cut off")
    landed = land_leads(spark, lead_source(odd_dir), str(tmp_path))
    assert_rows_equal(
        landed, collect_sorted_rows(read_table(spark, odd_dir, "lead_report"))
    )


@pytest.mark.parametrize("inside", ["leads", "leads/today"])
def test_landing_never_overwrites_its_source(spark, tmp_path, inside):
    location = str(tmp_path / inside)
    table(spark, "lead_report", [lead(1)]).write.parquet(location)
    with pytest.raises(LeadSourceError, match="overwrite"):
        land_leads(spark, LeadSource(location), str(tmp_path))
    assert list(Path(location).glob("*.parquet"))
