"""Column expressions for a lead's status, funnel path and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.functions.numbers import zero_if_null
from leadflow.functions.periods import DAY_FORMAT
from leadflow.functions.reuse import built_once
from leadflow.functions.times import local_date

# Dispositions that count as abandoned in the headline metrics and the funnel.
ABANDONED_DISPOSITIONS = ("no_answer", "not_interested", "spam", "other")
DUPLICATE_DISPOSITION = "duplicate"

# Minimum close probabilities for hot and very hot leads, on the CRM's scale of 0 to 100.
HOT_THRESHOLD = 50
VERY_HOT_THRESHOLD = 70

# The source whose ad spend the daily report shows.
PAID_SOURCE = "meta_ad"

# Placeholder labels for missing values in the report.
NO_CRM_ID = "-"
NO_SOURCE = "(sin fuente)"
NO_STAGE = "(sin etapa)"
NO_DISPOSITION = "Activo"
UNASSIGNED = "(sin asignar)"


def is_true(col_name: str) -> Column:
    """Return a boolean column with nulls coalesced to false."""
    return F.coalesce(col_name, F.lit(False))


def is_active() -> Column:
    """Check whether the lead has no disposition. An empty string counts as a disposition."""
    return F.col("disposition").isNull()


def is_open() -> Column:
    """Check whether the lead is active and not yet won, so it still needs follow-up."""
    return is_active() & ~is_true("odoo_won")


def is_abandoned() -> Column:
    """Check whether the lead is abandoned by the funnel's strict definition; null if active."""
    return F.col("disposition").isin(*ABANDONED_DISPOSITIONS)


def is_duplicate() -> Column:
    """Check whether staff marked the lead as a duplicate; null if active."""
    return F.col("disposition") == DUPLICATE_DISPOSITION


def is_hot(threshold: int | Column = HOT_THRESHOLD) -> Column:
    """Check whether the unrounded close probability is at least `threshold`; null if missing."""
    return F.col("odoo_probability") >= threshold


def funnel_status() -> Column:
    """Return the strict funnel status. Dispositions such as `won` and `lost` are `unclassified`."""
    return (
        F.when(is_active(), "active")
        .when(is_abandoned(), "abandoned")
        .when(is_duplicate(), "duplicate")
        .otherwise("unclassified")
    )


@built_once
def flow_path() -> dict[str, Column]:
    """Return the lead's node at each level of the flow diagram. Requires a `call_sign` column.

    Unlike the funnel, the diagram counts every disposition except duplicate as abandoned,
    including `won`. Only active leads reach later levels; a negative call count or a null handoff
    flag ends the path early.
    """
    call_sign = F.col("call_sign")
    handed_off = F.col("was_handed_off")
    channel = F.when(
        is_active(), F.when(call_sign > 0, "call").when(call_sign == 0, "chat")
    )
    return {
        "bucket": F.when(is_active(), "activo")
        .when(is_duplicate(), "dup")
        .otherwise("aband"),
        "channel": channel,
        "closer": F.when(
            channel.isNotNull(), F.when(handed_off, "cer").when(~handed_off, "sincer")
        ),
    }


@built_once
def arrival_date(zone: str) -> Column:
    """Return the local date of first contact, to which all of a lead's metrics are attributed."""
    return local_date(F.col("first_contact_at"), zone)


def source_label() -> Column:
    """Return the source's display label. An empty string is treated as a distinct source."""
    return F.coalesce("source", F.lit(NO_SOURCE))


def stage_label() -> Column:
    """Return the CRM stage's display label. An empty string is treated as a distinct stage."""
    return F.coalesce("odoo_stage", F.lit(NO_STAGE))


def closer_label() -> Column:
    """Return the salesperson's display label."""
    return _default_if_empty("odoo_salesperson", UNASSIGNED)


def crm_label() -> Column:
    """Return the CRM ID's display label."""
    return _default_if_empty("odoo_lead_id", NO_CRM_ID)


@built_once
def normalized_columns(zone: str) -> dict[str, Column]:
    """Return the local arrival date `d` and columns with the report's defaults for nulls.

    These are the source `fuente`, the chat and call counts `cc` and `oc`, the sign of the call
    count `call_sign`, and the flag `ai` for whether the AI agent answered.
    """
    call_count = zero_if_null("outbound_call_count")
    return {
        "d": arrival_date(zone),
        "fuente": source_label(),
        "cc": zero_if_null("conversation_count"),
        "oc": call_count,
        "call_sign": F.signum(call_count).cast("int"),
        "ai": is_true("ai_handled"),
    }


@built_once
def detail_columns(zone: str) -> dict[str, Column]:
    """Return the seven publishable lead columns. None is derived from a contact column."""
    return {
        "ref": crm_label(),
        "fecha": F.date_format(arrival_date(zone), DAY_FORMAT),
        "fuente": source_label(),
        "etapa": stage_label(),
        "estatus": F.coalesce("disposition", F.lit(NO_DISPOSITION)),
        "prob": F.round(zero_if_null("odoo_probability")).try_cast("int"),
        "cerrador": closer_label(),
    }


def _default_if_empty(col_name: str, default: str) -> Column:
    return F.when(F.col(col_name) != "", F.col(col_name)).otherwise(default)
