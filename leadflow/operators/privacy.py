"""Detect and redact PII that staff pasted into free-text columns shown in the public report."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.rows import build_struct
from leadflow.functions.text import ascii_lower, normalize_text
from leadflow.schemas import PRIVATE_COLUMNS, PUBLISHED_COLUMNS

# Placeholder shown in the report for values that contain customer PII.
REDACTED = "(oculto)"

# Shorter private values, such as first names, match unrelated text and cause false positives.
_MIN_LEAK_LENGTH = 7

_NUMBER_COLUMNS = ("customer_phone", "contact_key")


def find_pii_leaks(leads: DataFrame) -> DataFrame:
    """Find published columns that contain the lead's own name, phone, email or contact key.

    Returns only the lead ID and the two column names, never the column values.
    """
    leak_checks = (
        F.when(
            _contains_private_value(published_col, private_col),
            build_struct(
                {"published_column": published_col, "private_column": private_col}
            ),
        )
        for published_col in PUBLISHED_COLUMNS
        for private_col in PRIVATE_COLUMNS
    )
    check_results = _with_normalized_text(leads).select(
        "lead_id", F.explode(F.array(*leak_checks)).alias("leak")
    )
    return check_results.where(F.col("leak").isNotNull()).select("lead_id", "leak.*")


def redact_pii_leaks(raw_leads: DataFrame) -> DataFrame:
    """Fully redact published values that contain the lead's own PII. Call before normalizing.

    Covers everything `find_pii_leaks` reports, plus the lead's own number in any other format.
    """

    def redact_column(published_col: str) -> Column:
        text_matches = [
            _contains_private_value(published_col, private_col)
            for private_col in PRIVATE_COLUMNS
        ]
        number_matches = [
            _contains_private_number(published_col, private_col)
            for private_col in _NUMBER_COLUMNS
        ]
        return F.when(reduce(or_, text_matches + number_matches), REDACTED).otherwise(
            F.col(published_col)
        )

    redacted_columns = {name: redact_column(name) for name in PUBLISHED_COLUMNS}
    return (
        _with_normalized_text(raw_leads)
        .withColumns(redacted_columns)
        .select(*raw_leads.columns)
    )


def _with_normalized_text(leads: DataFrame) -> DataFrame:
    return leads.withColumns(
        {f"_{name}": ascii_lower(F.col(name)) for name in PUBLISHED_COLUMNS}
        | {f"_{name}": normalize_text(F.col(name)) for name in PRIVATE_COLUMNS}
    )


def _contains_private_value(published_col: str, private_col: str) -> Column:
    private_value = F.col(f"_{private_col}")
    return F.col(f"_{published_col}").contains(private_value) & (
        F.length(private_value) >= _MIN_LEAK_LENGTH
    )


def _contains_private_number(published_col: str, private_col: str) -> Column:
    """Check whether the text contains the number's last digits, ignoring country and area codes."""
    number_suffix = F.right(
        F.regexp_replace(private_col, "[^0-9]+", ""), F.lit(_MIN_LEAK_LENGTH)
    )
    alphanumeric_text = F.regexp_replace(published_col, r"[^\p{L}0-9]+", "")
    return (F.length(number_suffix) == _MIN_LEAK_LENGTH) & alphanumeric_text.contains(
        number_suffix
    )
