"""Prefix sums over groups of any size, for sort keys whose distribution is known in advance."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value_col: str,
    group_keys: Sequence[str],
    bucket: Column,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add the sum of `value_col` over preceding rows per group, ordered by bucket and `order_cols`.

    Each task sorts one bucket's rows or one group's bucket totals, never an entire group. Group
    keys must not be null.
    """
    bucketed_df = df.withColumn("_bucket", bucket)
    bucket_keys = [*group_keys, "_bucket"]

    def sum_preceding(
        col_name: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(col_name).over(window) - F.col(col_name)

    totals_df = bucketed_df.groupBy(*bucket_keys).agg(F.sum(value_col).alias("_total"))
    offsets_df = totals_df.select(
        *bucket_keys, sum_preceding("_total", group_keys, ["_bucket"]).alias("_carried")
    )
    prefix_sum = F.col("_carried") + sum_preceding(value_col, bucket_keys, order_cols)
    return (
        bucketed_df.join(offsets_df, bucket_keys)
        .withColumn(output_col, prefix_sum)
        .drop("_bucket", "_carried")
    )


def balanced_bucket_size(n_rows: int) -> int:
    """Return roughly sqrt(`n_rows`), which balances the bucket count against rows per bucket."""
    return math.isqrt(n_rows) + 1
