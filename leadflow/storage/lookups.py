"""Filter a large stored table by the keys of a small batch, without shuffling the table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from leadflow.functions.times import date_literal, utc_literal

# Broadcast limit, at a few dozen bytes per key. Larger key sets fall back to a shuffle join.
_MAX_BROADCAST_KEYS = 2_000_000

_MAX_RANGES = 32


def build_key_filter(
    keys: DataFrame, extra_condition: Column | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that semi-joins a DataFrame to `keys` on shared columns and `extra_condition`.

    The first column of `keys` must be an id, date or timestamp. Its values are bucketed into range
    predicates that are pushed down to the scan, which enables data skipping on a table sorted by
    that column, even with outlier keys. Null keys never match.
    """
    lookup_keys = keys.dropna().distinct()
    leading_field = keys.schema[0]
    key_col = F.col(leading_field.name)
    is_numeric = isinstance(leading_field.dataType, NumericType)
    numeric_key = (key_col if is_numeric else F.unix_date(key_col.cast("date"))).cast(
        "double"
    )
    min_key, max_key = keys.agg(F.min(numeric_key), F.max(numeric_key)).first()
    if min_key is None:
        return lambda df: df.limit(0)

    bucket = F.floor(
        F.try_divide(numeric_key - min_key, F.lit(max_key - min_key))
        * (_MAX_RANGES - 1)
    )
    ranges = (
        lookup_keys.groupBy(bucket)
        .agg(F.count("*"), F.min(key_col), F.max(key_col))
        .collect()
    )
    range_predicates = (
        key_col.between(_literal(low), _literal(high)) for _, _, low, high in ranges
    )
    in_range = reduce(or_, range_predicates, F.lit(False))
    if sum(count for _, count, _, _ in ranges) <= _MAX_BROADCAST_KEYS:
        lookup_keys = F.broadcast(lookup_keys)

    def filter_by_keys(df: DataFrame) -> DataFrame:
        join_keys = (name for name in keys.columns if name in df.columns)
        key_conditions = (
            F.col(f"stored.{name}") == F.col(f"wanted.{name}") for name in join_keys
        )
        condition = reduce(
            and_,
            key_conditions,
            F.lit(True) if extra_condition is None else extra_condition,
        )
        return (
            df.where(in_range)
            .alias("stored")
            .join(lookup_keys.alias("wanted"), condition, "semi")
        )

    return filter_by_keys


def _literal(value: object) -> Column:
    if isinstance(value, datetime):
        return utc_literal(value)
    return date_literal(value) if isinstance(value, date) else F.lit(value)
