"""Bounded sampling of labelled rows for classifier training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The prefilter oversamples by this factor, plus a fixed number of rows, so that enough rows remain.
_MARGIN, _SPARE_ROWS = 2, 100


def bounded_sample(
    df: DataFrame, key_cols: Sequence[str], max_rows: int, seed: int
) -> DataFrame:
    """Return up to `max_rows` distinct rows with the lowest hashes of `key_cols`.

    A plain top-k would shuffle `max_rows` rows from every partition to a single task. Counting
    first gives an approximate hash threshold, so each partition sends only its share of the sample.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 1)
    fraction = (_MARGIN * max_rows + _SPARE_ROWS) / max(df.count(), 1)
    return (
        df.where(row_hash <= fraction * 2.0**63)
        .distinct()
        .orderBy(row_hash, *df.columns)
        .limit(max_rows)
    )
