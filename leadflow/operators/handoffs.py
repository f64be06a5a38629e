"""Metrics for leads handed off to sales: closer response times and sales cycle outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.events import change_order, is_call, is_delete, is_insert
from leadflow.functions.leads import closer_label, is_active, is_hot, source_label
from leadflow.functions.qa_rules import DEFAULT_RULES, QaRules
from leadflow.functions.rows import explode_rows, build_struct
from leadflow.functions.times import SECONDS_PER_HOUR, interval_to_seconds
from leadflow.scale.ordered import exact_percentiles
from leadflow.scale.skew import skew_join
from leadflow.storage.scratch import materialize_to_parquet

_OUTCOMES = ("won", "closed", "censored")


def first_handoffs(changes: DataFrame, rules: QaRules = DEFAULT_RULES) -> DataFrame:
    """Return each clean lead's state at its first handoff, with that change's sort key as `handed`.

    A lead whose first feed record is an update already marked as handed off is excluded, because
    the handoff happened at an unknown earlier time.
    """
    handoff = build_struct(
        {
            "handed": change_order(),
            "salesperson": F.nullif(F.col("odoo_salesperson"), F.lit("")),
            "cerrador": closer_label(),
            "fuente": source_label(),
            "hot": F.coalesce(is_hot(), F.lit(False)),
            "clean": rules.is_clean(),
            "inserted": is_insert(),
        }
    )
    leads = (
        changes.where(~is_delete())
        .groupBy("lead_id")
        .agg(
            F.min(change_order()).alias("first"),
            F.min_by(handoff, F.when(F.col("was_handed_off"), change_order())).alias(
                "handoff"
            ),
        )
        .select("lead_id", "first", "handoff.*")
    )
    return leads.where("clean AND (inserted OR handed > first)").drop(
        "clean", "inserted", "first"
    )


def closer_response_times(
    changes: DataFrame,
    touches: DataFrame,
    sales_calls: DataFrame,
    staff: DataFrame,
    rules: QaRules = DEFAULT_RULES,
) -> DataFrame:
    """Summarize minutes from handoff to the assigned closer's first call, by closer and `hot`."""
    group_keys = ["cerrador", "hot"]
    handoffs = materialize_to_parquet(first_handoffs(changes, rules))
    calls = _first_closer_calls(handoffs, touches, sales_calls, staff)
    minutes = (
        interval_to_seconds(F.col("occurred_at") - F.col("handed.changed_at")).cast(
            "double"
        )
        / 60
    )
    response_times = materialize_to_parquet(
        handoffs.join(calls, "lead_id", "left").select(
            *group_keys, minutes.alias("minutes")
        )
    )
    counts = response_times.groupBy(*group_keys).agg(
        F.count("*").alias("handoffs"),
        F.count("minutes").alias("called"),
        F.count_if(F.col("minutes") <= 60).alias("within_1h"),
    )
    percentiles = exact_percentiles(
        response_times, group_keys, "minutes", median_minutes=0.5, p90_minutes=0.9
    )
    return counts.join(percentiles, group_keys, "left")


def sales_cycle_curve(changes: DataFrame, rules: QaRules = DEFAULT_RULES) -> DataFrame:
    """Estimate the shares of handoffs still open, won and closed, by source and elapsed `days`.

    Uses the Aalen-Johansen estimator. A lead that was deleted, or is still open at the end of the
    feed, is `censored`: it counts as `at_risk` for as long as it was observed, so recent leads do
    not make the cycle look shorter or worse than it is.
    """
    handoffs = materialize_to_parquet(
        first_handoffs(changes, rules).select("lead_id", "handed", "fuente")
    )
    outcome = (
        F.when(is_delete(), "censored")
        .when(F.col("odoo_won"), "won")
        .when(~is_active(), "closed")
    )
    events = changes.select(
        "lead_id", change_order().alias("ended"), outcome.alias("ending")
    )
    first_terminal_events = (
        skew_join(
            events.where("ending IS NOT NULL"),
            handoffs,
            ["lead_id"],
            spread_by=["ended"],
        )
        .where("ended >= handed")
        .groupBy("lead_id")
        .agg(F.min(F.struct("ended", "ending")).alias("end"))
    )
    end_time = F.coalesce(
        "end.ended.changed_at", changes.agg(F.max("changed_at")).scalar()
    )
    observed_seconds = (end_time - F.col("handed.changed_at")).cast("long")
    outcomes = handoffs.join(first_terminal_events, "lead_id", "left").select(
        "fuente",
        F.floor(observed_seconds / (24 * SECONDS_PER_HOUR)).cast("int").alias("days"),
        F.coalesce("end.ending", F.lit("censored")).alias("ending"),
    )
    daily_counts = outcomes.groupBy("fuente", "days").agg(
        F.count("*").alias("leads"),
        *(F.count_if(F.col("ending") == name).alias(name) for name in _OUTCOMES),
    )

    # Each source now has one row per day, so the window partitions stay small.
    window = Window.partitionBy("fuente").orderBy("days")
    at_risk = F.sum("leads").over(Window.partitionBy("fuente").orderBy(F.desc("days")))
    daily_survival = 1 - (F.col("won") + F.col("closed")) / F.col("at_risk")

    def cumulative_incidence(outcome_name: str) -> Column:
        increment = F.col(outcome_name) / F.col("at_risk") * F.col("open_before")
        return F.sum(increment).over(window).alias(f"{outcome_name}_share")

    return (
        daily_counts.withColumn("at_risk", at_risk)
        .withColumn("open_share", F.product(daily_survival).over(window))
        .withColumn("open_before", F.lag("open_share", 1, 1.0).over(window))
        .select(
            "fuente",
            "days",
            "at_risk",
            *_OUTCOMES,
            "open_share",
            cumulative_incidence("won"),
            cumulative_incidence("closed"),
        )
    )


def _first_closer_calls(
    handoffs: DataFrame, touches: DataFrame, sales_calls: DataFrame, staff: DataFrame
) -> DataFrame:
    """Return the time of each lead's first post-handoff call from any of its closer's accounts."""

    def account_key(kind: str, column: str) -> Column:
        return F.concat(F.lit(f"{kind}:"), F.col(column).cast("string")).alias(
            "account"
        )

    call_columns = ["lead_id", "occurred_at"]
    calls = sales_calls.select(*call_columns, account_key("staff", "staff_id")).union(
        touches.where(is_call()).select(*call_columns, account_key("login", "agent"))
    )
    accounts = staff.select(
        explode_rows(
            {"salesperson": F.col("crm_name"), "account": account_key(kind, column)}
            for kind, column in (("staff", "staff_id"), ("login", "login"))
        )
    )
    first_call_at = F.min("occurred_at").alias("occurred_at")
    first_calls = materialize_to_parquet(
        skew_join(
            calls.dropna(), handoffs, ["lead_id"], spread_by=["occurred_at", "account"]
        )
        .where("occurred_at >= handed.changed_at")
        .groupBy("lead_id", *accounts.columns)
        .agg(first_call_at)
    )
    closer_calls = skew_join(
        first_calls, accounts, accounts.columns, "left_semi", spread_by=["lead_id"]
    )
    return closer_calls.groupBy("lead_id").agg(first_call_at)
