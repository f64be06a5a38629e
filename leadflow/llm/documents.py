"""Shared definitions for word tokenization, document identity and document ordering.

Operators that compare documents identify them by `DOC_KEY`, a composite of the ID and a text hash.
Rows with the same ID and text are one document, rows that share only an ID are distinct documents,
and null IDs are supported. Documents are ordered by ID, nulls last, with ties broken by the hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

DOC_KEY = ("doc_order", "text_hash")

_MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 bytes converted to replacement characters."""
    return F.make_valid_utf8(text_or_empty())


def key_columns() -> list[Column]:
    """Return the two non-null `DOC_KEY` columns."""
    doc_order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    return [doc_order.alias(DOC_KEY[0]), F.xxhash64(text_or_empty()).alias(DOC_KEY[1])]


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Add `DOC_KEY` and nest the input columns in a `row` struct to avoid name collisions."""
    return documents.select(*key_columns(), F.struct("*").alias("row"))


def doc_id_from_order(doc_order: Column) -> Column:
    """Recover `doc_id` from the first `DOC_KEY` column."""
    return F.nullif(doc_order, F.lit(_MAX_DOC_ID))
