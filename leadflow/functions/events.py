"""Sort keys and predicates for the change feed and the touch log (chats and calls)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.functions.qa_rules import QaRules

# Sort key for applying a lead's changes. Ingestion time does not affect the order.
CHANGE_ORDER = ("changed_at", "change_id")

# Event-time sort key for a lead's chats and calls.
TOUCH_ORDER = ("occurred_at", "touch_id")


def change_order() -> Column:
    """Return a sortable struct that orders a lead's changes."""
    return F.struct(*CHANGE_ORDER)


def touch_order() -> Column:
    """Return a sortable struct that orders a lead's touches."""
    return F.struct(*TOUCH_ORDER)


def is_insert() -> Column:
    """Check whether the change is an insert. Leads that predate the feed have no insert."""
    return F.col("op") == "insert"


def is_delete() -> Column:
    """Check whether the change is a delete. All other changes carry the lead's full after-image."""
    return F.col("op") == "delete"


def is_clean_after_change(rules: QaRules) -> Column:
    """Check whether the lead exists and is not a test record after this change."""
    return ~is_delete() & rules.is_clean()


def has_lead_and_time() -> Column:
    """Check whether the touch has both a lead ID and an event time."""
    return F.col("lead_id").isNotNull() & F.col("occurred_at").isNotNull()


def is_chat() -> Column:
    """Check whether the touch is a chat; never null."""
    return F.col("kind").eqNullSafe("chat")


def is_call() -> Column:
    """Check whether the touch is an outbound call, the only call type reported; never null."""
    return F.col("kind").eqNullSafe("outbound_call")


def is_answered_call() -> Column:
    """Check whether the touch is an answered outbound call; never null."""
    return is_call() & F.col("outcome").eqNullSafe("answered")
