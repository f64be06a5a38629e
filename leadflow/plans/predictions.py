"""Queries that fit models to lead data. All predictions are out of sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.clock import ReportClock
from leadflow.models import (
    calibration,
    propensity,
    qa_discovery,
    segments,
    stages,
    volume,
)
from leadflow.operators.spend import daily_campaign_spend
from leadflow.plans.inputs import DEFAULT_CLOCK, SEASON_START, clean_leads
from leadflow.sources.tables import read_table, read_table_for_parsing


def score_handoff_likelihood(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Predict handoff probability for this and last month's leads, training on earlier leads."""
    leads = clean_leads(spark, data_dir, clock)
    return propensity.score_handoff_likelihood(
        leads, clock.previous_month_start, clock.zone
    )


def predict_call_answer(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Predict answer probability for this month's outbound calls, training on earlier calls."""
    return propensity.predict_call_answer(
        read_table(spark, data_dir, "lead_touches"),
        clean_leads(spark, data_dir, clock),
        clock.month_start,
        clock.zone,
    )


def calibrate_close_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the CRM's close probabilities against observed win rates."""
    return calibration.calibrate_close_probability(clean_leads(spark, data_dir))


def stage_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a lead in each CRM stage is eventually won."""
    return stages.stage_win_probability(read_table(spark, data_dir, "lead_changes"))


def forecast_daily_leads(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Backtest each source's daily lead forecast, holding out the last seven complete days."""
    leads = clean_leads(spark, data_dir, clock)
    return volume.forecast_daily_leads(leads, SEASON_START, clock.days_ago(8))


def spend_response_fit(
    spark: SparkSession, data_dir: str, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Estimate marginal leads per unit of weekly spend for each paid source."""
    return volume.spend_response_fit(
        read_table(spark, data_dir, "ad_campaigns"),
        daily_campaign_spend(
            read_table_for_parsing(spark, data_dir, "spend_replies"), clock.zone
        ),
        clean_leads(spark, data_dir, clock),
    )


def segment_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clean lead to one of five engagement segments."""
    return segments.segment_leads(clean_leads(spark, data_dir))


def discover_unflagged_test_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected test leads that passed the filter, each with a rule that would exclude it."""
    raw_leads = read_table(spark, data_dir, "lead_report")
    return qa_discovery.suspected_test_leads(
        raw_leads, read_table(spark, data_dir, "lead_touches")
    )


def proposed_filter_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose test filter rules, with supporting evidence and the leads each would exclude."""
    return qa_discovery.propose_qa_rules(read_table(spark, data_dir, "lead_report"))
