"""Worklists and summaries for the sales team. No output includes contact columns."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.clock import DEFAULT_ZONE, ReportClock
from leadflow.functions.leads import (
    VERY_HOT_THRESHOLD,
    closer_label,
    crm_label,
    detail_columns,
    is_hot,
    is_open,
    stage_label,
)
from leadflow.functions.measures import total
from leadflow.functions.times import duration_bucket, utc_literal
from leadflow.operators.periods import filter_by_arrival_date
from leadflow.scale.ordered import number_rows

HANDOFF_LIST_LENGTH = 80
WORKLIST_LENGTH = 20

_IDLE_BUCKETS = {
    "under_1d": timedelta(days=1),
    "under_7d": timedelta(days=7),
    "under_21d": timedelta(days=21),
}


def lead_detail(
    leads: DataFrame, zone: str = DEFAULT_ZONE, key: str = "lead_id"
) -> DataFrame:
    """Select the `key` column followed by the seven publishable lead columns."""
    return leads.select(
        key, *(column.alias(name) for name, column in detail_columns(zone).items())
    )


def new_leads_today(leads: DataFrame, clock: ReportClock) -> DataFrame:
    """Rank all of today's leads by descending close probability, then by latest activity."""
    todays_leads = filter_by_arrival_date(leads, clock.zone, clock.today, clock.today)
    probability = F.col("odoo_probability")
    last_activity = F.col("last_activity_at")
    sort_keys = [
        probability.isNull(),
        -probability,
        last_activity.isNull(),
        utc_literal(datetime.min) - last_activity,
        F.col("lead_id"),
    ]
    return lead_detail(number_rows(todays_leads, sort_keys), clock.zone, key="position")


def most_recently_active(leads: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` leads by latest activity, with their rank in `position`.

    Each task keeps only its local top N rows, and the window runs over just the global top N.
    """
    sort_keys = _latest_activity_order()
    top_leads = leads.orderBy(*sort_keys).limit(limit)
    return top_leads.withColumn(
        "position", F.row_number().over(Window.orderBy(*sort_keys))
    )


def recent_handoffs(
    leads: DataFrame, zone: str = DEFAULT_ZONE, limit: int = HANDOFF_LIST_LENGTH
) -> DataFrame:
    """Return the most recently active leads handed off to sales, regardless of outcome."""
    return lead_detail(
        most_recently_active(leads.where("was_handed_off"), limit), zone, "position"
    )


def closer_hot_worklist(leads: DataFrame, limit: int = WORKLIST_LENGTH) -> DataFrame:
    """Return each closer's top `limit` open hot leads, ranked by contact priority.

    Spark applies the limit in every task before the shuffle, so a closer with many leads does not
    cause skew.
    """
    priority_window = Window.partitionBy("cerrador").orderBy(
        F.desc("odoo_probability"), *_latest_activity_order()
    )
    return (
        leads.where(is_open() & is_hot())
        .withColumn("cerrador", closer_label())
        .withColumn("position", F.row_number().over(priority_window))
        .where(F.col("position") <= limit)
        .select(
            "cerrador",
            "position",
            "lead_id",
            crm_label().alias("ref"),
            "odoo_probability",
            "last_activity_at",
            is_hot(VERY_HOT_THRESHOLD).alias("very_hot"),
        )
    )


def closer_scorecard(leads: DataFrame) -> DataFrame:
    """Aggregate handoffs, wins, open leads and expected wins from open leads per closer."""
    handoffs = leads.where("was_handed_off")
    return handoffs.groupBy(closer_label().alias("cerrador")).agg(
        total("leads").alias("handoffs"),
        total("ganados").alias("ganados"),
        (total("ganados") / total("leads")).alias("win_rate"),
        total("leads", is_open()).alias("open_leads"),
        total("p50", is_open()).alias("open_hot"),
        (total("odoo_probability", is_open()) / 100).alias("expected_wins"),
    )


def active_lead_aging(leads: DataFrame, clock: ReportClock) -> DataFrame:
    """Count the follow-up backlog of open leads by source, CRM stage and idle time bucket."""
    idle_time = utc_literal(clock.at) - F.coalesce(
        "last_activity_at", "first_contact_at"
    )
    idle_bucket = duration_bucket(
        idle_time, _IDLE_BUCKETS, missing="unknown", beyond="older"
    )
    return (
        leads.where(is_open())
        .groupBy("fuente", stage_label().alias("etapa"), idle_bucket.alias("idle_band"))
        .agg(
            total("leads").alias("leads"),
            total("leads", F.col("oc") == 0).alias("never_called"),
            total("p50").alias("hot"),
        )
    )


def _latest_activity_order() -> list[Column]:
    return [F.desc_nulls_last("last_activity_at"), F.asc("lead_id")]
