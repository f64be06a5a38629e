"""Calibration of the CRM's close probability against observed win rates."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.leads import is_open
from leadflow.functions.measures import sum_measures
from leadflow.scale.ordered import LastNonNull, OrderedGroups
from leadflow.scale.skew import rows_per_task
from leadflow.storage.scratch import materialize_to_parquet

_PROBABILITY_COLUMN = "odoo_probability"


def calibrate_close_probability(leads: DataFrame) -> DataFrame:
    """Return the calibrated `win_probability` for each CRM probability among closed leads.

    Uses isotonic regression, which fits the non-decreasing curve closest to the outcomes. Leads
    are pre-aggregated by CRM probability, which does not change the fit.
    """
    closed_leads = leads.where(F.col(_PROBABILITY_COLUMN).isNotNull() & ~is_open())
    levels = materialize_to_parquet(
        closed_leads.groupBy(_PROBABILITY_COLUMN).agg(
            *sum_measures(("leads", "ganados"))
        )
    )
    rates = _pool_adjacent_violators(levels).select(
        _PROBABILITY_COLUMN, (F.col("ganados") / F.col("leads")).alias("rate")
    )
    ordered_levels = OrderedGroups.of(
        levels.join(rates, _PROBABILITY_COLUMN, "left"),
        (),
        [_PROBABILITY_COLUMN],
        drawn_from=levels,
    )
    return ordered_levels.scan(win_probability=LastNonNull(F.col("rate"))).rows.drop(
        "rate"
    )


def _pool_adjacent_violators(levels: DataFrame) -> DataFrame:
    """Pool adjacent levels into blocks with strictly increasing win rates, keyed by first level.

    Adjacent violators can be pooled in any order, so range partitions are pooled independently,
    then the remaining blocks are counted and pooled in progressively fewer partitions. Few blocks
    remain, since `n` leads can produce only about `n ** (2 / 3)` distinct rates.
    """

    def pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: list[tuple[float, int, int]] = []
        for batch in batches:
            for level, leads, wins in zip(*batch.to_pydict().values(), strict=True):
                while blocks and blocks[-1][2] * leads >= wins * blocks[-1][1]:
                    level, prev_leads, prev_wins = blocks.pop()
                    leads, wins = leads + prev_leads, wins + prev_wins
                blocks.append((level, leads, wins))
        if blocks:
            yield pa.record_batch(list(zip(*blocks, strict=True)), batch.schema)

    partition_size = rows_per_task(levels.sparkSession)
    n_partitions = math.inf
    while n_partitions > 1:
        n_partitions = max(
            1, math.ceil(min(levels.count() / partition_size, n_partitions / 2))
        )
        partitioned = levels.repartitionByRange(
            n_partitions, _PROBABILITY_COLUMN
        ).sortWithinPartitions(_PROBABILITY_COLUMN)
        levels = materialize_to_parquet(
            partitioned.mapInArrow(pool_partition, levels.schema)
        )
    return levels
