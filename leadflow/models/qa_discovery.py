"""Detect test traffic that the QA filter misses, using traits shared with known test records.

Each lead is split into traits that could serve as filter rules, such as a word in the phone field
or the email domain. A trait that is much more frequent in known test records than in other leads
becomes a proposed rule, and leads that pass the filter but match it are flagged for manual review.
Approved rules can be passed to `QaRules(traits=...)` unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.leads import is_true, source_label
from leadflow.functions.numbers import zero_if_null
from leadflow.functions.qa_rules import DEFAULT_RULES, QaRules
from leadflow.functions.rows import explode_rows
from leadflow.functions.traits import TRAIT_SEPARATOR, trait_values
from leadflow.scale.skew import skew_join
from leadflow.storage.scratch import materialize_to_parquet

# Three standard errors: few false positives among a million traits, and none with low support.
_CONFIDENCE_Z = 3.0

# A trait must raise the odds of being a test record by an order of magnitude.
_MIN_SCORE = 10.0

# An answered call at least this long counts as a real conversation, suggesting a genuine lead.
_CONVERSATION_SECONDS = 60


def propose_qa_rules(
    raw: DataFrame, rules: QaRules = DEFAULT_RULES, min_score: float = _MIN_SCORE
) -> DataFrame:
    """Return traits that indicate test records, with `test_records` and `kept_leads` counts.

    `score` is a conservative estimate of the factor by which a trait raises the odds of being a
    known test record. The raw proportion is unsuitable: it falls as the filter misses more tests
    of that kind. Traits that would match no new records are omitted.
    """
    counts = (
        _extract_traits(raw, rules)
        .groupBy("proposed_rule")
        .agg(
            F.count_if("is_test").alias("test_records"),
            F.count_if(~F.col("is_test")).alias("kept_leads"),
        )
    )
    test_count = F.col("test_records")
    clean_count = F.col("kept_leads")
    test_rate_bound = _wilson_lower_bound(test_count, test_count + clean_count)
    base_odds = raw.agg(
        F.try_divide(F.count_if(rules.is_marked()), F.count_if(rules.is_clean()))
    )
    scored = counts.withColumn(
        "score",
        F.try_divide(test_rate_bound / (1 - test_rate_bound), base_odds.scalar()),
    )
    return scored.where((F.col("score") >= min_score) & (clean_count > 0))


def suspected_test_leads(
    raw: DataFrame,
    touches: DataFrame,
    rules: QaRules = DEFAULT_RULES,
    min_score: float = _MIN_SCORE,
) -> DataFrame:
    """Return leads that pass the filter but match a proposed rule, each with its top-scoring rule.

    `advice` is `keep` if the lead was won or had a real phone conversation, which monitoring
    traffic does not, and `exclude` otherwise. A rule with many `keep` results is too broad.
    """
    proposals = materialize_to_parquet(propose_qa_rules(raw, rules, min_score))
    clean_lead_traits = _extract_traits(raw.where(rules.is_clean()), rules)
    best_rule = F.max(F.struct("score", "proposed_rule", "test_records", "kept_leads"))
    suspected_leads = (
        skew_join(
            clean_lead_traits, proposals, ["proposed_rule"], spread_by=["lead_id"]
        )
        .groupBy("lead_id", "fuente", "won")
        .agg(best_rule.alias("strongest"), F.count("*").alias("matching_rules"))
    )
    is_conversation = (F.col("outcome") == "answered") & (
        F.col("duration_s") >= _CONVERSATION_SECONDS
    )
    calls_by_lead = (
        touches.where(is_conversation)
        .select("lead_id", "touch_id")
        .distinct()
        .groupBy("lead_id")
    )
    conversations = zero_if_null("count")
    return suspected_leads.join(calls_by_lead.count(), "lead_id", "left").select(
        "lead_id",
        "fuente",
        "strongest.*",
        "matching_rules",
        conversations.alias("conversations"),
        F.when(F.col("won") | (conversations > 0), "keep")
        .otherwise("exclude")
        .alias("advice"),
    )


def _extract_traits(raw: DataFrame, rules: QaRules) -> DataFrame:
    """Return one row per lead and trait.

    Rows rejected only for a missing name or key carry no signal and are skipped.
    """
    lead_columns = {
        "lead_id": F.col("lead_id"),
        "is_test": rules.is_marked(),
        "fuente": source_label(),
        "won": is_true("odoo_won"),
    }
    traits = explode_rows(
        {"kind": kind, "values": values} for kind, values in trait_values().items()
    )
    return (
        raw.where(rules.is_clean() | rules.is_marked())
        .withColumns(lead_columns)
        .select(*lead_columns, traits)
        .select(*lead_columns, "kind", F.explode("values").alias("value"))
        .where(F.col("value").isNotNull())
        .select(
            *lead_columns,
            F.concat_ws(TRAIT_SEPARATOR, "kind", "value").alias("proposed_rule"),
        )
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    z_squared = _CONFIDENCE_Z**2
    margin = _CONFIDENCE_Z * F.sqrt(
        successes * (1 - successes / trials) + z_squared / 4
    )
    return (successes + z_squared / 2 - margin) / (trials + z_squared)
