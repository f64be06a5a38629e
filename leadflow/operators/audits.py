"""Data audits for the report: exclusions, data quality checks and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.clock import ReportClock
from leadflow.functions.events import CHANGE_ORDER, is_call, is_chat, is_delete
from leadflow.functions.leads import funnel_status, is_true, source_label
from leadflow.functions.measures import lead_measures, total, sum_measures
from leadflow.functions.numbers import zero_if_null
from leadflow.functions.qa_rules import DEFAULT_RULES, QaRules
from leadflow.functions.rows import explode_rows, build_struct
from leadflow.functions.times import utc_literal
from leadflow.operators.history import get_latest_changes
from leadflow.scale.skew import skew_join
from leadflow.schemas import LEAD_COLUMNS

_SHARED_CRM_ID = "shared_crm_id"


def exclusion_audit(raw_leads: DataFrame, rules: QaRules = DEFAULT_RULES) -> DataFrame:
    """Count the rows that the test filter keeps or excludes, by source and `reason`.

    Handoffs and wins among excluded rows indicate real leads dropped for a missing name or key.
    """
    measures = ("leads", "ventas", "ganados")
    reason_counts = (
        raw_leads.withColumns(lead_measures(measures))
        .groupBy(source_label().alias("fuente"), rules.verdict().alias("reason"))
        .agg(*sum_measures(measures))
    )
    source_total = F.sum("leads").over(Window.partitionBy("fuente"))
    return reason_counts.withColumn("share", F.col("leads") / source_total)


def flag_quality_issues(leads: DataFrame, clock: ReportClock) -> DataFrame:
    """Return each lead's id, CRM id and a `flaws` struct with one flag per row-level check."""
    first_contact = F.col("first_contact_at")
    probability = F.col("odoo_probability")
    checks = {
        "no_first_contact": first_contact.isNull(),
        "future_first_contact": first_contact > utc_literal(clock.at),
        "activity_before_contact": F.col("last_activity_at") < first_contact,
        "negative_counter": F.least("conversation_count", "outbound_call_count") < 0,
        "probability_range": ~probability.between(0, 100),
        "handoff_unknown": F.col("was_handed_off").isNull(),
        "unclassified_disposition": funnel_status() == "unclassified",
        "won_without_flag": (F.col("disposition") == "won") & ~is_true("odoo_won"),
    }
    return leads.select("lead_id", "odoo_lead_id", build_struct(checks).alias("flaws"))


def quality_failures(flagged: DataFrame) -> DataFrame:
    """Return one row per lead and failed `check_name`, including the duplicate CRM id check."""
    failed = F.array(
        *(F.when(F.col("flaws")[name], name) for name in _row_check_names(flagged))
    )
    row_failures = flagged.select(
        "lead_id", F.explode(failed).alias("check_name")
    ).dropna()
    crm_leads = flagged.where(F.col("odoo_lead_id") != "")
    duplicate_ids = crm_leads.groupBy("odoo_lead_id").count().where(F.col("count") > 1)
    duplicates = skew_join(
        crm_leads, duplicate_ids, ["odoo_lead_id"], "left_semi", spread_by=["lead_id"]
    )
    return row_failures.unionByName(
        duplicates.select("lead_id", F.lit(_SHARED_CRM_ID).alias("check_name"))
    )


def quality_summary(flagged: DataFrame, failures: DataFrame) -> DataFrame:
    """Return one row per check, with the number of leads `checked` and `failed`."""
    checks = [*_row_check_names(flagged), _SHARED_CRM_ID]
    counts = failures.agg(
        *(F.count_if(F.col("check_name") == name).alias(name) for name in checks)
    )
    rows = explode_rows({"check_name": name, "failed": F.col(name)} for name in checks)
    checked_count = flagged.agg(F.count("*")).scalar()
    return counts.select(rows).select(
        "check_name", checked_count.alias("checked"), "failed"
    )


def reconcile_activity_counters(
    leads: DataFrame, touches: DataFrame, clock: ReportClock
) -> DataFrame:
    """Return leads whose chat or call counter differs from the touch log as of report time."""
    logged_counts = (
        touches.where(
            (is_chat() | is_call()) & (F.col("occurred_at") <= utc_literal(clock.at))
        )
        .select("touch_id", "lead_id", is_chat().alias("is_chat"))
        .distinct()
        .groupBy("lead_id")
        .agg(
            F.count_if("is_chat").alias("chats_logged"),
            F.count_if(~F.col("is_chat")).alias("calls_logged"),
        )
    )
    comparison = leads.join(logged_counts, "lead_id", "left").select(
        "lead_id",
        F.col("chats").alias("chats_reported"),
        zero_if_null("chats_logged").alias("chats_logged"),
        F.col("llamadas").alias("calls_reported"),
        zero_if_null("calls_logged").alias("calls_logged"),
    )
    return comparison.where(
        "chats_reported <> chats_logged OR calls_reported <> calls_logged"
    )


def reconcile_feed_with_table(
    raw_leads: DataFrame, changes: DataFrame, clock: ReportClock
) -> DataFrame:
    """Return leads whose state in the change feed differs from an extract taken at report time."""
    value_columns = [name for name in LEAD_COLUMNS if name != "lead_id"]
    row = F.struct(*value_columns)
    latest_changes = get_latest_changes(
        changes.where(F.col("changed_at") <= utc_literal(clock.at)).select(
            "lead_id", *CHANGE_ORDER, F.when(~is_delete(), row).alias("fed")
        )
    )
    feed_row = F.col("fed")
    table_row = F.col("extracted")
    problem = (
        F.when(feed_row.isNull(), "not_deleted")
        .when(table_row.isNull(), "missing_in_table")
        .otherwise("values_differ")
    )
    diffs = (
        F.when(~feed_row[name].eqNullSafe(table_row[name]), name)
        for name in value_columns
    )
    diff_columns = F.when(problem == "values_differ", F.concat_ws(",", *diffs))
    return (
        latest_changes.join(
            raw_leads.select("lead_id", row.alias("extracted")), "lead_id", "left"
        )
        .where(~feed_row.eqNullSafe(table_row))
        .select(
            "lead_id",
            "change_id",
            problem.alias("problem"),
            diff_columns.alias("differing_columns"),
        )
    )


def ad_attribution_check(
    touches: DataFrame,
    campaigns: DataFrame,
    raw_leads: DataFrame,
    rules: QaRules = DEFAULT_RULES,
) -> DataFrame:
    """Count each paid source's ad-initiated chats by attribution outcome.

    If attribution were one to one, `ad_chats`, `same_source` and `matched_leads` would be equal.
    """
    chats = touches.where(is_chat() & F.col("campaign_id").isNotNull())
    paid_campaigns = campaigns.where(F.col("source").isNotNull()).select(
        "campaign_id", "source"
    )
    distinct_chats = chats.select("touch_id", "lead_id", "campaign_id").distinct()
    chats_per_lead = (
        skew_join(
            distinct_chats, paid_campaigns, ["campaign_id"], spread_by=["touch_id"]
        )
        .groupBy("source", "lead_id")
        .agg(F.count("*").alias("chats"))
    )
    lead_sources = raw_leads.select(
        "lead_id", rules.is_clean().alias("clean"), F.col("source").alias("lead_source")
    )
    is_clean = F.col("clean")
    is_same_source = F.col("source").eqNullSafe(F.col("lead_source"))
    return (
        chats_per_lead.join(lead_sources, "lead_id", "left")
        .groupBy("source")
        .agg(
            total("chats").alias("ad_chats"),
            total("chats", is_clean.isNull()).alias("no_lead"),
            total("chats", ~is_clean).alias("test_lead"),
            total("chats", is_clean & is_same_source).alias("same_source"),
            total("chats", is_clean & ~is_same_source).alias("other_source"),
            F.count_if(is_clean & is_same_source).alias("matched_leads"),
        )
    )


def _row_check_names(flagged: DataFrame) -> list[str]:
    return flagged.schema["flaws"].dataType.names
