"""Queries for identity resolution and contact statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.clock import ReportClock
from leadflow.operators import identity, sketches
from leadflow.plans.inputs import DEFAULT_CLOCK, clean_leads


def duplicate_lead_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each clean lead to a person by transitive matches on phone, contact key or email."""
    return identity.duplicate_lead_clusters(clean_leads(spark, data_dir))


def unique_person_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel deduplicated by person, using first-touch source attribution."""
    return identity.unique_person_funnel(clean_leads(spark, data_dir))


def mistyped_contact_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of leads with the same name and contact keys that differ by one character."""
    return identity.mistyped_contact_pairs(clean_leads(spark, data_dir))


def approx_distinct_contacts(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Estimate distinct contacts per source, by month and overall."""
    return sketches.distinct_contacts(clean_leads(spark, data_dir, clock))


def approx_overused_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names, phones, emails and contact keys that are unusually frequent in clean leads."""
    return sketches.overused_contacts(clean_leads(spark, data_dir))
