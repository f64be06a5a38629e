"""Filter, normalize and classify raw leads for all downstream metrics.

`prepare_leads` produces the input for most other operators. Operators that only sum measures name
their input `facts` and also accept a restored rollup (see `rollup`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadflow.clock import DEFAULT_ZONE
from leadflow.functions.leads import flow_path, funnel_status, normalized_columns
from leadflow.functions.measures import lead_measures
from leadflow.functions.qa_rules import DEFAULT_RULES, QaRules


def exclude_test_leads(
    raw_leads: DataFrame, rules: QaRules = DEFAULT_RULES
) -> DataFrame:
    """Drop test and QA records, and rows without a name or a contact key."""
    return raw_leads.where(rules.is_clean())


def normalize_leads(leads: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Add the local arrival date, plus the source, counters and AI flag with defaults applied."""
    return leads.withColumns(normalized_columns(zone))


def measure_leads(leads: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Normalize leads and add one column per measure with each lead's contribution."""
    return normalize_leads(leads, zone).withColumns(lead_measures())


def prepare_leads(
    raw_leads: DataFrame, zone: str = DEFAULT_ZONE, rules: QaRules = DEFAULT_RULES
) -> DataFrame:
    """Filter a raw lead table to clean leads, normalize them and add measure columns."""
    return measure_leads(exclude_test_leads(raw_leads, rules), zone)


def classify_disposition(facts: DataFrame) -> DataFrame:
    """Add the funnel `status`: active, abandoned, duplicate or unclassified."""
    return facts.withColumn("status", funnel_status())


def classify_flow(facts: DataFrame) -> DataFrame:
    """Add `bucket`, `channel` and `closer`, which define the path through the flow diagram."""
    return facts.withColumns(flow_path())
