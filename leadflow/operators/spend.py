"""Ad spend and cost metrics. Amounts are exact decimals; apply `cast_amounts_to_double` last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from leadflow.clock import DEFAULT_ZONE, ReportClock
from leadflow.functions.events import touch_order
from leadflow.functions.measures import total, sum_measures
from leadflow.functions.numbers import MONEY_TYPE, divide_money, zero_if_null
from leadflow.functions.periods import DATE_FORMAT
from leadflow.functions.times import local_date, utc_literal
from leadflow.operators.runs import (
    RUN_NUMBER,
    assign_events_to_runs,
    compute_run_deltas,
    cumulative_totals_by_run,
)
from leadflow.scale.skew import skew_join
from leadflow.sources.spend_replies import with_live_spend

# Sort key used to select a campaign's latest reply.
REPLY_ORDER = ("fetched_at", "reply_id")


def cast_amounts_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns of a final result to double, for charts and exports."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


def resolve_spend(
    campaigns: DataFrame, replies: DataFrame, clock: ReportClock
) -> DataFrame:
    """Return each campaign's lifetime `spend` at report time, `updated` date and `auto` flag.

    Only the latest reply is parsed, and `auto` is true if it contains an amount. Otherwise, the
    manually maintained fallback is used rather than an older reply.
    """
    latest_replies = (
        replies.where(F.col("fetched_at") <= utc_literal(clock.at))
        .groupBy("campaign_id")
        .agg(
            F.max("fetched_at").alias("fetched_at"),
            F.max_by("payload", F.struct(*REPLY_ORDER)).alias("payload"),
        )
    )
    is_live = F.col("live_spend").isNotNull()
    fetch_date = local_date(F.col("fetched_at"), clock.zone)
    return campaigns.join(
        with_live_spend(latest_replies), "campaign_id", "left"
    ).select(
        "campaign_id",
        "source",
        F.coalesce("live_spend", F.col("fallback_spend").try_cast(MONEY_TYPE)).alias(
            "spend"
        ),
        F.when(is_live, fetch_date).otherwise(F.col("fallback_date")).alias("updated"),
        is_live.alias("auto"),
    )


def join_spend_to_sources(resolved_spend: DataFrame, facts: DataFrame) -> DataFrame:
    """Aggregate campaign spend by paid source and join each source's all-time lead count."""
    by_paid_source = resolved_spend.where(F.col("source").isNotNull()).groupBy("source")
    source_spend = by_paid_source.agg(
        total("spend").alias("spend"),
        F.max("updated").alias("updated"),
        F.bool_and("auto").alias("auto"),
    )
    lead_counts = facts.groupBy("source").agg(total("leads").alias("leads"))
    return source_spend.join(lead_counts, "source", "left").withColumn(
        "leads", zero_if_null("leads")
    )


def cost_per_lead(resolved_spend: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute lifetime cost per lead (`cpl`) for each paid source, or 0 if it has no leads.

    `updated` and `auto` are included because a stale fallback understates the cost.
    """
    return join_spend_to_sources(resolved_spend, facts).select(
        "source",
        "spend",
        F.date_format("updated", DATE_FORMAT).alias("updated"),
        "leads",
        divide_money(F.col("spend"), F.col("leads")).alias("cpl"),
        "auto",
    )


def daily_campaign_spend(replies: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Compute spend per campaign and local day as the delta between consecutive closing readings.

    Platform corrections can make daily spend negative, and `days_covered` shows gaps in the
    readings. Each window partition has one row per day, regardless of polling frequency.
    """
    closing_readings = (
        _valid_spend_readings(replies)
        .groupBy(
            "campaign_id", local_date(F.col("fetched_at"), zone).alias("spend_day")
        )
        .agg(F.max_by("live_spend", F.struct(*REPLY_ORDER)).alias("lifetime_spend"))
    )
    campaign_window = Window.partitionBy("campaign_id").orderBy("spend_day")
    return closing_readings.withColumns(
        {
            "day_spend": F.col("lifetime_spend")
            - zero_if_null(F.lag("lifetime_spend").over(campaign_window)),
            "days_covered": F.datediff(
                "spend_day", F.lag("spend_day").over(campaign_window)
            ),
        }
    )


def cost_per_lead_history(
    campaigns: DataFrame, replies: DataFrame, leads: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compute each paid source's cost per lead from the readings and leads as of each run."""
    paid_campaigns = campaigns.where(F.col("source").isNotNull()).select(
        "campaign_id", "source"
    )
    sources = paid_campaigns.select("source").distinct()
    readings = _valid_spend_readings(replies).select(
        "campaign_id", *REPLY_ORDER, "live_spend"
    )
    spend_deltas = compute_run_deltas(
        assign_events_to_runs(readings, "fetched_at", runs),
        ["campaign_id"],
        REPLY_ORDER,
        ["live_spend"],
    )
    arrivals = assign_events_to_runs(
        leads.select("source", "first_contact_at"), "first_contact_at", runs
    )
    lead_deltas = arrivals.groupBy("source", RUN_NUMBER).agg(
        F.count("*").alias("leads")
    )
    deltas = spend_deltas.join(paid_campaigns, "campaign_id").unionByName(
        sources.join(lead_deltas, "source", "left"), allowMissingColumns=True
    )
    return cumulative_totals_by_run(
        deltas, runs, ["source"], ["live_spend", "leads"]
    ).select(
        "run_id",
        "source",
        F.col("live_spend").alias("spend"),
        "leads",
        divide_money(F.col("live_spend"), F.col("leads")).alias("cpl"),
    )


def campaign_cost_per_outcome(
    campaigns: DataFrame,
    replies: DataFrame,
    touches: DataFrame,
    leads: DataFrame,
    clock: ReportClock,
) -> DataFrame:
    """Compute each campaign's cost per lead, handoff and win using first-touch attribution."""
    first_touches = (
        touches.where(F.col("occurred_at") <= utc_literal(clock.at))
        .dropna(subset=["lead_id", "campaign_id"])
        .groupBy("lead_id", "campaign_id")
        .agg(F.min(touch_order()).alias("first_touch"))
    )
    attributed_leads = (
        skew_join(
            first_touches,
            campaigns,
            ["campaign_id"],
            "left_semi",
            spread_by=["lead_id"],
        )
        .groupBy("lead_id")
        .agg(F.min_by("campaign_id", "first_touch").alias("campaign_id"))
    )
    measure_to_cost_col = {
        "leads": "per_lead",
        "ventas": "per_handoff",
        "ganados": "per_win",
    }
    outcomes = (
        attributed_leads.join(leads, "lead_id")
        .groupBy("campaign_id")
        .agg(*sum_measures(measure_to_cost_col))
    )
    resolved_spend = resolve_spend(campaigns, replies, clock)
    return resolved_spend.join(outcomes, "campaign_id", "left").select(
        "campaign_id",
        "source",
        *(zero_if_null(name).alias(name) for name in ("spend", *measure_to_cost_col)),
        *(
            divide_money(zero_if_null("spend"), zero_if_null(measure)).alias(cost_col)
            for measure, cost_col in measure_to_cost_col.items()
        ),
    )


def _valid_spend_readings(replies: DataFrame) -> DataFrame:
    return with_live_spend(replies).where(F.col("live_spend").isNotNull())
