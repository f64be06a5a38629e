"""Salted joins for data with skewed join keys.

A catch-all lead, a shared phone number or the largest campaign can account for most of a table.
Partial aggregation handles this in a `groupBy`, but a shuffle join would send all of that key's
rows to one task.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK_SETTING = "spark.leadflow.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 250_000

# Sampled rows per full task, enough to estimate a group's size to within about 20%.
_SAMPLES_PER_TASK = 32

# Salting the largest keys is enough: every other key has less than 1/10,000 of the rows.
_MAX_SALTED_KEYS = 10_000

_SALT = "_salt"


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a key is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def sample_for_size_estimate(
    df: DataFrame, id_cols: Sequence[str], task_rows: int
) -> tuple[DataFrame, int]:
    """Return a sample for estimating group sizes, and the sample count equivalent to `task_rows`.

    The sample affects only partitioning, never results. Rows are selected by a hash of `id_cols`,
    a filter that Spark pushes below joins and aggregations.
    """
    stride = max(1, task_rows // _SAMPLES_PER_TASK)
    is_sampled = F.pmod(F.xxhash64(F.lit("sample"), *id_cols), F.lit(stride)) == 0
    return df.where(is_sampled), task_rows // stride


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run `left.join(right, on, how)`, salting hot keys in `left` to spread them across tasks."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would keep the repeated right rows")
    salted_left, replicated_right, join_keys = salt_hot_keys(left, right, on, spread_by)
    return salted_left.join(replicated_right, join_keys, how).drop(_SALT)


def salt_hot_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt any hot keys and return both sides of the join along with the join keys.

    A sampling pass finds keys too large for one task. Their left rows are salted with a hash of
    `spread_by`, the columns that distinguish rows within a key. Only the right rows of hot keys are
    replicated for each salt. Unlike a random salt, a hash is deterministic across task retries.
    """
    sample, samples_per_task = sample_for_size_estimate(
        left, spread_by, rows_per_task(left.sparkSession)
    )
    # The join allows different key types, so cast to the left side's to get matching hashes.
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(left.schema[name].dataType) for name in on)
    )
    key_counts = sample.groupBy(key_hash.alias("key")).agg(F.count("*").alias("size"))
    hot_keys = (
        key_counts.where(F.col("size") > samples_per_task)
        .orderBy(F.desc("size"))
        .take(_MAX_SALTED_KEYS)
    )
    if not hot_keys:
        return left, right, list(on)

    keys_by_salt_count = defaultdict(list)
    for row in hot_keys:
        keys_by_salt_count[
            2 ** math.ceil(math.log2(row.size / samples_per_task))
        ].append(row.key)
    salt_cases = (
        F.when(key_hash.isin(keys), count) for count, keys in keys_by_salt_count.items()
    )
    salt_count = F.coalesce(*salt_cases, F.lit(1)).cast("long")
    salted_left = left.withColumn(_SALT, F.pmod(F.xxhash64(*spread_by), salt_count))
    replicated_right = right.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_left, replicated_right, [*on, _SALT]
