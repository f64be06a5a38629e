"""Skew-tolerant window functions for groups of any size.

A standard window sorts each group in a single task. `OrderedGroups` first splits oversized groups
into consecutive slices. The window runs on each slice, and a one-row summary per slice carries
values across slice boundaries, so the result is identical to the standard window's. If sampling
finds no oversized group, only the standard window runs.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from leadflow.functions.numbers import zero_if_null
from leadflow.scale.skew import rows_per_task, sample_for_size_estimate

# Maximum number of slice boundaries; slices are enlarged to stay within it. This limits both the
# boundary literals in the plan and the broadcast summaries (at most two per boundary).
_MAX_CUTS = 2**15

_EXACT_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_SLICE = "_slice"
_IS_SLICED = "_is_cut"


@dataclass(frozen=True)
class Scan(ABC):
    """A window function over `value` that can be computed per slice and then combined."""

    value: Column

    @abstractmethod
    def within(self, window: WindowSpec) -> Column:
        """Evaluate the function over the ordered rows of one slice."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Aggregate a slice into the partial result that other slices need."""

    @abstractmethod
    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute the value carried into a slice from its group's ordered slice summaries."""

    def result(self, within: Column, carried: Column) -> Column:
        """Return a row's final value. `carried` is null if the group was not sliced."""
        return F.coalesce(within, carried)


class Previous(Scan):
    """The previous row's value (`lag`); null for a group's first row."""

    def within(self, window: WindowSpec) -> Column:
        return F.lag(_wrap_in_struct(self.value)).over(window)

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(_wrap_in_struct(self.value), sort_key)

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.lag(summary).over(summary_window)

    def result(self, within: Column, carried: Column) -> Column:
        return F.coalesce(within, carried)["value"]


class Next(Scan):
    """The next row's value (`lead`); null for a group's last row."""

    def within(self, window: WindowSpec) -> Column:
        return F.lead(_wrap_in_struct(self.value)).over(window)

    def summary(self, sort_key: Column) -> Column:
        return F.min_by(_wrap_in_struct(self.value), sort_key)

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.lead(summary).over(summary_window)

    def result(self, within: Column, carried: Column) -> Column:
        return F.coalesce(within, carried)["value"]


class LastNonNull(Scan):
    """The last non-null value up to and including the current row (forward fill)."""

    def within(self, window: WindowSpec) -> Column:
        return F.last(self.value, ignorenulls=True).over(_cumulative_frame(window, 0))

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.last(summary, ignorenulls=True).over(
            _cumulative_frame(summary_window, -1)
        )


class RunningSum(Scan):
    """The cumulative sum up to and including the current row, treating null as 0."""

    def within(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(_cumulative_frame(window, 0))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(_cumulative_frame(summary_window, -1))

    def result(self, within: Column, carried: Column) -> Column:
        return zero_if_null(within) + zero_if_null(carried)


class GroupSum(Scan):
    """The sum over the row's whole group."""

    def within(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        )

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            _cumulative_frame(summary_window, Window.unboundedFollowing)
        )

    def result(self, within: Column, carried: Column) -> Column:
        return F.coalesce(carried, within)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`. Chained scans share one shuffle."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        drawn_from: DataFrame | None = None,
    ) -> OrderedGroups:
        """Estimate the group sizes in `df` and slice oversized groups.

        With no `keys`, all rows form one group. `order` sorts ascending with nulls first and must
        be unique within a group. If `df` is expensive to compute, pass its source table as
        `drawn_from` to sample that instead.
        """
        boundaries = _sample_slice_boundaries(
            df if drawn_from is None else drawn_from, keys, order
        )
        return cls(
            _with_slices(df, keys, order, boundaries) if boundaries else df, keys, order
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with its scan results, without the internal slice columns."""
        return self.frame.drop(_SLICE, _IS_SLICED)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows. Subsequent scans see only the matching rows."""
        return replace(self, frame=self.frame.where(condition))

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add one column for each named scan."""
        if _SLICE in self.frame.columns:
            # Partitioning by the flag lets Spark push a later summary's filter below this window.
            window = Window.partitionBy(_SLICE, _IS_SLICED).orderBy(*self.order)
            df = self.frame.join(F.broadcast(self._carried(scans)), _SLICE, "left")
            carried = {name: F.col("_carried")[name] for name in scans}
        else:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            df = self.frame
            carried = dict.fromkeys(scans, F.lit(None))
        results = {
            name: scan.result(scan.within(window), carried[name])
            for name, scan in scans.items()
        }
        return replace(self, frame=df.withColumns(results).drop("_carried"))

    def _carried(self, scans: dict[str, Scan]) -> DataFrame:
        sort_key = F.struct(*self.order)
        summaries = (
            self.frame.where(_IS_SLICED)
            .groupBy(_SLICE)
            .agg(*(scan.summary(sort_key).alias(name) for name, scan in scans.items()))
        )
        group_cols = [F.col(_SLICE)[key] for key in self.keys]
        summary_window = Window.partitionBy(*group_cols).orderBy(_SLICE)
        carried = (
            scan.carried(F.col(name), summary_window).alias(name)
            for name, scan in scans.items()
        )
        return summaries.select(_SLICE, F.struct(*carried).alias("_carried"))


def number_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Prepend a 1-based `position` column in ascending `order`, which must have no ties."""
    sort_keys = {f"_order{index}": column for index, column in enumerate(order)}
    ordered = OrderedGroups.of(df.withColumns(sort_keys), (), tuple(sort_keys))
    numbered = ordered.scan(position=RunningSum(F.lit(1))).rows
    return numbered.select(F.col("position").cast("int"), *df.columns)


def exact_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute each group's `median` of a numeric column; even counts average the middle two."""
    return exact_percentiles(df, keys, value, median=0.5)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, **fractions: float
) -> DataFrame:
    """Compute linearly interpolated percentiles per group, one column for each named fraction.

    Groups with only null values are omitted. Avoids Spark's built-in `percentile`, which holds all
    of a group's distinct values in one task's memory.
    """
    frequency = F.col("count")
    histogram = df.where(F.col(value).isNotNull()).groupBy(*keys, value).count()
    ordered = OrderedGroups.of(histogram, keys, [value])
    ranked = ordered.scan(reached=RunningSum(frequency), size=GroupSum(frequency)).rows

    def interpolate_percentile(fraction: float) -> Column:
        rank = (F.col("size") - 1) * fraction
        lower, upper = (
            F.min(
                F.when(F.col("reached") > round_fn(rank), F.col(value).cast("double"))
            )
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * F.max(rank % 1)

    return ranked.groupBy(*keys).agg(
        *(
            interpolate_percentile(fraction).alias(name)
            for name, fraction in fractions.items()
        )
    )


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[Row]:
    """Sample JSON-encoded slice boundaries, about one per task-sized range of a group."""
    group_window = Window.partitionBy(*keys)
    rank = F.row_number().over(group_window.orderBy(*order))
    # Cap each group at half the boundary limit, so that one pass is nearly always enough.
    min_stride = F.ceil(F.count("*").over(group_window) * 2 / _MAX_CUTS)
    task_rows = rows_per_task(df.sparkSession)
    while True:
        sample, samples_per_task = sample_for_size_estimate(
            df, [*keys, *order], task_rows
        )
        boundaries = (
            sample.select(*keys, *order)
            .distinct()
            .withColumn(
                "_chosen", rank % F.greatest(min_stride, F.lit(samples_per_task)) == 0
            )
            .where("_chosen")
            .select(
                _group_hash(keys).alias("group"),
                F.to_json(F.struct(*keys, *order), _EXACT_TIMES).alias("point"),
            )
            .take(_MAX_CUTS + 1)
        )
        if len(boundaries) <= _MAX_CUTS:
            return boundaries
        task_rows *= 16


def _with_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], boundaries: list[Row]
) -> DataFrame:
    """Assign rows of oversized groups to slices by binary search over the boundary literals."""
    sort_key = F.struct(*keys, *order)
    boundaries_json = F.lit(f"[{','.join(boundary.point for boundary in boundaries)}]")
    sorted_boundaries = F.sort_array(
        F.from_json(
            boundaries_json, ArrayType(df.select(*keys, *order).schema), _EXACT_TIMES
        )
    )

    def advance_search(offset: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_boundaries, offset + step - 1) < sort_key, offset + step
        ).otherwise(offset)

    steps = F.lit([2**power for power in reversed(range(len(boundaries).bit_length()))])
    slice_index = F.when(
        F.col(_IS_SLICED), F.aggregate(steps, F.lit(0), advance_search)
    )
    flagged = df.withColumn(
        _IS_SLICED, _group_hash(keys).isin({boundary.group for boundary in boundaries})
    )
    return flagged.withColumn(_SLICE, F.struct(*keys, slice_index.alias("_number")))


def _group_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit("group"), *keys)


def _wrap_in_struct(value: Column) -> Column:
    """Wrap a value in a struct to distinguish a null value from a missing row."""
    return F.struct(value.alias("value"))


def _cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)
