"""Tests that validate models on held-out data or against reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from leadflow import QaRules
from leadflow.models import propensity, qa_discovery, stages
from leadflow.models.calibration import calibrate_close_probability
from leadflow.models.segments import segment_leads
from leadflow.models.volume import forecast_daily_leads, spend_response_fit
from leadflow.plans import predictions
from leadflow.plans.inputs import SEASON_START, clean_leads
from leadflow.plans.sql import load_sql
from leadflow.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    at,
    lead,
    make_prepared_leads,
    run_sql,
    table,
    touch,
    collect_sorted_rows,
    write_tables,
)

CLEAN_LEADS_SQL = f"({load_sql('clean_leads')})"


@pytest.fixture
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_prediction_quality(scored, label_col: str, min_auc: float):
    pdf = scored.toPandas()
    positives = pdf[label_col].sum()
    u_statistic = (
        pdf.score.rank()[pdf[label_col]].sum() - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * (len(pdf) - positives)) >= min_auc
    assert abs(pdf.score.mean() - pdf[label_col].mean()) <= 0.06
    assert pdf.score.between(0, 1).all()


def test_handoff_model_quality_on_holdout_leads(spark, sample_dir):
    scored = predictions.score_handoff_likelihood(spark, sample_dir)
    holdout_sql = f"SELECT lead_id, was_handed_off IS TRUE FROM {CLEAN_LEADS_SQL} WHERE d >= '2024-02-01'"
    assert_rows_equal(
        scored.drop("score"), collect_sorted_rows(run_sql(sample_dir, holdout_sql))
    )
    assert_prediction_quality(scored, "handed", min_auc=0.63)


def test_answer_model_quality_on_holdout_calls(spark, sample_dir):
    scored = predictions.predict_call_answer(spark, sample_dir)
    holdout_sql = f"""
        SELECT touch_id, lead_id, (outcome = 'answered') IS TRUE FROM ({load_sql("clean_touches")})
        WHERE kind = 'outbound_call' AND occurred_at >= '2024-03-01 05:00'
    """
    assert_rows_equal(
        scored.drop("score"), collect_sorted_rows(run_sql(sample_dir, holdout_sql))
    )
    assert_prediction_quality(scored, "answered", min_auc=0.62)


def test_handoff_scores_have_no_label_leakage(spark, odd_dir):
    def get_scores(leads):
        return propensity.score_handoff_likelihood(leads, date(2024, 3, 20)).drop(
            "handed"
        )

    leads = clean_leads(spark, odd_dir)
    altered_label = F.expr("d >= date'2024-03-20' OR was_handed_off")
    assert_rows_equal(
        get_scores(leads.withColumn("was_handed_off", altered_label)),
        collect_sorted_rows(get_scores(leads)),
    )


def test_answer_scores_are_independent_of_holdout_labels_and_partitioning(
    spark, odd_dir, request
):
    def get_scores(touches):
        leads = clean_leads(spark, odd_dir)
        return propensity.predict_call_answer(touches, leads, date(2024, 3, 20)).drop(
            "answered"
        )

    touches = read_table(spark, odd_dir, "lead_touches")
    expected = collect_sorted_rows(get_scores(touches))
    request.getfixturevalue("tiny_tasks")
    altered_label = F.expr(
        "if(occurred_at >= timestamp_ntz'2024-03-20 05:00', 'answered', outcome)"
    )
    assert_rows_equal(
        get_scores(touches.withColumn("outcome", altered_label)), expected
    )


def test_handoff_score_defaults_to_half_without_training_data(spark):
    leads = make_prepared_leads(spark, [lead(1, source=None, conversation_count=None)])
    scored = propensity.score_handoff_likelihood(leads, date(2024, 2, 1))
    assert_rows_equal(scored, [(1, False, 0.5)])


def test_calibration_matches_isotonic_regression(spark, data_dir):
    outcomes_sql = f"""
        SELECT odoo_probability, count(*), count(*) FILTER (odoo_won) FROM {CLEAN_LEADS_SQL}
        WHERE odoo_probability IS NOT NULL AND (odoo_won OR disposition IS NOT NULL)
        GROUP BY ALL
    """
    levels = collect_sorted_rows(run_sql(data_dir, outcomes_sql))
    leads, wins = (
        np.cumsum([0, *column]) for column in list(zip(*levels, strict=True))[1:]
    )
    # Max-min formula: at level n, take the max over starts <= n of the min win rate over ends >= n.
    fit = [
        max(
            ((wins[n + 1 :] - wins[start]) / (leads[n + 1 :] - leads[start])).min()
            for start in range(n + 1)
        )
        for n in range(len(levels))
    ]
    expected = [(*level, value) for level, value in zip(levels, fit, strict=True)]
    assert_rows_equal(
        predictions.calibrate_close_probability(spark, data_dir), expected
    )


def test_calibration_is_exact_on_a_million_distinct_probabilities(spark):
    # The nth group of 1,000 rows starts with n wins, so it pools into one block with rate n / 1,000.
    leads = spark.range(1_001_000).selectExpr(
        "id / 1e4 AS odoo_probability",
        "'lost' AS disposition",
        "false AS odoo_won",
        "1 AS leads",
        "int(id % 1000 < id div 1000) AS ganados",
    )
    is_correct = "win_probability = floor(round(odoo_probability * 1e4) / 1000) / 1e3"
    assert calibrate_close_probability(leads).where(is_correct).count() == 1_001_000


def compute_absorption_probabilities(
    transitions: dict[tuple, float], won_state
) -> dict:
    """Return each state's probability of absorption in `won_state` after 2^40 Markov steps."""
    states = list({won_state, *(state for edge in transitions for state in edge)})
    matrix = np.zeros((len(states), len(states)))
    for (origin, target), weight in transitions.items():
        matrix[states.index(origin), states.index(target)] = weight
    matrix += np.diag(matrix.sum(axis=1) == 0)
    for _ in range(40):
        matrix /= matrix.sum(axis=1, keepdims=True)
        matrix = matrix @ matrix
    return defaultdict(
        float, zip(states, matrix[:, states.index(won_state)], strict=True)
    )


def test_stage_win_probabilities_match_absorption_probabilities(spark, data_dir):
    changes_sql = f"SELECT * FROM ({load_sql('ordered_changes')}) WHERE counts ORDER BY lead_id, nth"
    won, closed = object(), object()
    seen_states, transitions = set(), Counter()
    for _, changes in groupby(
        run_sql(data_dir, changes_sql).to_pylist(), lambda row: row["lead_id"]
    ):
        path = []
        for row in changes:
            terminal_state = (
                won
                if row["odoo_won"]
                else None if row["disposition"] is None else closed
            )
            path += [
                state
                for state in (terminal_state or row["odoo_stage"],)
                if state is not None
            ]
            if terminal_state:
                break
        seen_states.update(path)
        transitions.update(edge for edge in pairwise(path) if edge[0] != edge[1])
    probabilities = compute_absorption_probabilities(transitions, won)
    expected = [
        (
            stage,
            sum(count for edge, count in transitions.items() if edge[0] == stage),
            probabilities[stage],
        )
        for stage in seen_states - {won, closed}
    ]
    assert_rows_equal(predictions.stage_win_probability(spark, data_dir), expected)


def test_markov_chain_above_direct_solve_limit_matches_reference(spark):
    rng = random.Random(5)
    core_states = ["a", "b", "c", stages.WON, stages.CLOSED, "dead end", "loop 1"]
    transitions = {
        (origin, target): rng.randint(1, 9)
        for origin in core_states[:3]
        for target in core_states
    }
    transitions |= {("loop 1", "loop 2"): 1, ("loop 2", "loop 1"): 1}
    for rare_state in map(str, range(40)):
        transitions[rng.choice(core_states[:3]), rare_state] = transitions[
            rare_state, rng.choice([*core_states, "0", "1"])
        ] = 1
    transitions = {
        edge: weight for edge, weight in transitions.items() if edge[0] != edge[1]
    }
    rows = [(*edge, weight) for edge, weight in transitions.items()]
    chain = spark.createDataFrame(rows, "origin string, target string, weight long")
    actual = stages.compute_win_probabilities(chain, max_direct_states=6).where(
        "chance > 0"
    )
    assert_rows_equal(
        actual,
        [
            item
            for item in compute_absorption_probabilities(
                transitions, stages.WON
            ).items()
            if item[1]
        ],
    )


def test_dense_markov_chain_with_100_stages_is_solved_directly(spark, monkeypatch):
    monkeypatch.delattr(stages, "_bypass")
    rng = random.Random(6)
    stage_names = list(map(str, range(100)))
    targets = [*stage_names, stages.WON, stages.CLOSED]
    transitions = {
        (a, b): rng.randint(1, 9) for a in stage_names for b in targets if a != b
    }
    rows = [(*edge, weight) for edge, weight in transitions.items()]
    actual = stages.compute_win_probabilities(
        spark.createDataFrame(rows, "origin string, target string, weight long")
    )
    assert_rows_equal(
        actual,
        [
            item
            for item in compute_absorption_probabilities(
                transitions, stages.WON
            ).items()
            if item[1]
        ],
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_spend_response_fit_is_null_for_constant_spend(spark):
    campaigns = spark.range(40).selectExpr("id AS campaign_id", "string(id) AS source")
    weekly_spend = spark.range(40 * 26).selectExpr(
        "id % 40 AS campaign_id",
        "date_add(date'2023-09-04', int(id div 40 * 7)) AS spend_day",
        "113.80 + id % 40 * 0.37 AS day_spend",
        "id % 7 AS leads",
    )
    leads = weekly_spend.selectExpr(
        "string(campaign_id) AS source", "spend_day AS d", "leads"
    )
    fit = spend_response_fit(campaigns, weekly_spend, leads)
    assert_rows_equal(fit.drop("source"), [(26, None, None)] * 40)


def test_forecast_uses_early_season_data(spark, tmp_path):
    def get_mean_forecast(early_daily_leads: int) -> float:
        days = [at("2023-09-01 12:00") + timedelta(days=n) for n in range(196)]
        contact_times = days[:14] * early_daily_leads + days[14:] * 2
        rows = [lead(n, first_contact_at=ts) for n, ts in enumerate(contact_times)]
        data_dir = write_tables(tmp_path / str(early_daily_leads), lead_report=rows)
        return (
            predictions.forecast_daily_leads(spark, data_dir)
            .agg(F.avg("forecast"))
            .first()[0]
        )

    assert get_mean_forecast(2) == pytest.approx(2)
    assert get_mean_forecast(4) < 1.9


def test_forecast_accuracy_on_holdout_week(spark, sample_dir):
    forecasts = predictions.forecast_daily_leads(spark, sample_dir).toPandas()
    actuals_sql = f"""
        SELECT fuente, count(*) FILTER (d BETWEEN '2024-03-15' AND '2024-03-21') FROM {CLEAN_LEADS_SQL}
        GROUP BY fuente HAVING min(d) <= '2024-03-14'
    """
    actuals_by_source = dict(collect_sorted_rows(run_sql(sample_dir, actuals_sql)))
    assert forecasts.groupby("fuente").actual.sum().to_dict() == actuals_by_source
    assert (forecasts.groupby("fuente").d.nunique() == 7).all() and (
        forecasts.forecast >= 0
    ).all()
    totals = forecasts.groupby("d")[["forecast", "actual"]].sum()
    assert (totals.forecast - totals.actual).abs().sum() <= 0.15 * totals.actual.sum()


def test_forecast_fits_trend_and_seasonality_and_ignores_spikes_and_future_data(spark):
    cutoff = date(2024, 3, 14)

    def get_baseline(day: date) -> int:
        return (400 + (day - cutoff).days) * (1 if day.weekday() > 4 else 2)

    days = [cutoff + timedelta(days=offset) for offset in range(-120, 8)]
    rows = [
        ("ads", day, get_baseline(day) * (5 if day >= cutoff else 1), 0) for day in days
    ]
    rows += [
        ("stray", date(1970, 1, 1), 1, 0),
        ("new", days[-1], 1, 0),
        ("undated", None, 1, 0),
    ]
    facts = spark.createDataFrame(
        rows, "fuente string, d date, leads long, ventas long"
    )
    forecasts = collect_sorted_rows(forecast_daily_leads(facts, SEASON_START, cutoff))
    assert [row[0] for row in forecasts] == ["ads"] * 7 + ["stray"] * 7
    assert [row[2] for row in forecasts] == pytest.approx(
        [*map(get_baseline, days[-7:]), *[0] * 7], rel=0.02
    )


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    features_sql = f"""
        SELECT lead_id, ln(1 + greatest(cc, 0)), ln(1 + greatest(oc, 0)), ai::INT,
            if(was_handed_off, 1, 0), coalesce(odoo_probability, 0)
        FROM {CLEAN_LEADS_SQL}
    """
    features = run_sql(sample_dir, features_sql).to_pandas().set_index("lead_id")
    features = (features - features.mean()) / features.std(ddof=0)
    segments = pd.Series(
        dict(collect_sorted_rows(predictions.segment_leads(spark, sample_dir)))
    )
    assert sorted(segments.index) == sorted(features.index) and set(segments) == set(
        range(5)
    )
    residuals = features - features.groupby(segments).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.5 * (features**2).to_numpy().sum()


@pytest.mark.parametrize("kinds", [1, 2])
def test_leads_with_identical_features_share_a_segment(spark, kinds):
    leads = make_prepared_leads(
        spark, [lead(n, conversation_count=n % kinds) for n in range(6)]
    )
    assignments = {
        (lead_id % kinds, segment)
        for lead_id, segment in collect_sorted_rows(segment_leads(leads))
    }
    assert len(assignments) == len({segment for _, segment in assignments}) == kinds


def test_qa_discovery_finds_test_records_missed_by_partial_rules(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    raw_leads = read_table(spark, data_dir, "lead_report")
    partial_rules = QaRules(
        phone_prefixes=("audit", "test-", "post", *(f"eval-{n}" for n in range(8)))
    )
    missed = raw_leads.where(partial_rules.is_clean() & ~QaRules().is_clean())
    touches = read_table(spark, data_dir, "lead_touches")
    flagged = qa_discovery.suspected_test_leads(raw_leads, touches, partial_rules)
    missed_ids, flagged_ids = (
        set(collect_sorted_rows(leads.select("lead_id"))) for leads in (missed, flagged)
    )
    assert len(missed_ids) > 50 and missed_ids <= flagged_ids
    assert len(flagged_ids) < 0.02 * raw_leads.count()


def test_qa_discovery_recommends_keeping_leads_with_real_conversations(spark):
    rows = [lead(n, customer_name="Test", source="monitor") for n in range(40)]
    rows += [lead(n) for n in range(40, 200)] + [
        lead(n, source="monitor") for n in (200, 201)
    ]
    raw_leads = table(spark, "lead_report", rows)
    call = touch(
        1, 201, "outbound_call", "2024-03-22", outcome="answered", duration_s=300
    )
    flagged = qa_discovery.suspected_test_leads(
        raw_leads, table(spark, "lead_touches", [call, call])
    )
    assert_rows_equal(
        qa_discovery.propose_qa_rules(raw_leads).drop("score"),
        [("source is: monitor", 40, 2)],
    )
    recommendations = flagged.select("lead_id", "conversations", "advice")
    assert_rows_equal(recommendations, [(200, 0, "exclude"), (201, 1, "keep")])


def test_proposed_rules_can_be_passed_to_qa_rules(spark):
    rows = [
        lead(n, customer_name="Test", customer_email=f"qa{n}@x.example")
        for n in range(40)
    ]
    rows += [lead(n, customer_email="ana@x.example") for n in range(40, 200)]
    raw_leads = table(
        spark,
        "lead_report",
        [*rows, lead(200, customer_email="QA7@x.example"), lead(201)],
    )
    rules = QaRules(
        traits=tuple(
            row[0]
            for row in collect_sorted_rows(qa_discovery.propose_qa_rules(raw_leads))
        )
    )
    excluded = raw_leads.where(QaRules().is_clean() & ~rules.is_clean())
    assert_rows_equal(
        excluded.select("lead_id", rules.verdict()),
        [(200, "email name looks like: qa#")],
    )
    with pytest.raises(ValueError, match="starts with none of"):
        QaRules(traits=("moon is: full",)).is_clean()
