"""Helpers for building structs and generating rows from named columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def build_struct(fields: Mapping[str, object]) -> Column:
    """Build a struct from the given fields, treating non-column values as literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into `rows` within a `select`, avoiding a join or a second scan."""
    return F.inline(F.array(*(build_struct(row) for row in rows)))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive `select` expression so that it is evaluated only once per row.

    Spark inlines a regular column's expression into every filter that references it. It cannot do
    that with the output of a generator.
    """
    return F.explode(F.array(expr))
