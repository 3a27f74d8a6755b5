"""Window computations over ordered groups of any size.

A standard window sorts each group in one task, so it is only used for regular groups. Groups with
hot keys are range-partitioned into slices of consecutive rows. Each slice is windowed separately,
and a one-row summary per slice propagates state to the other slices.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardtally.operators.hot_keys import find_hot_keys
from wardtally.workspace import materialize

_THROUGH_CURRENT_ROW = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure(ABC):
    """A window function that can also be computed by merging per-slice partial results."""

    value: Column

    @abstractmethod
    def over_rows(self, window: WindowSpec) -> Column:
        """Evaluate the measure over a window that contains the whole group."""

    def summary(self, order: Column) -> Column:
        """Return the partial aggregate for one slice."""
        return F.sum(self.value)

    @abstractmethod
    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute a slice's carry-over value from the slice summaries of its group."""

    @abstractmethod
    def combined(self, window: WindowSpec, carry_over: Column) -> Column:
        """Merge a slice's result with ``carry_over``, which is null for single-slice groups."""


class RunningTotal(WindowMeasure):
    """The cumulative sum of a non-null value within the group, including the current row."""

    def over_rows(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(window.rowsBetween(*_THROUGH_CURRENT_ROW))

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(summary_window.rowsBetween(*_PRECEDING_ROWS))

    def combined(self, window: WindowSpec, carry_over: Column) -> Column:
        return F.coalesce(carry_over, F.lit(0)) + self.over_rows(window)


class GroupTotal(WindowMeasure):
    """The sum of a value over all rows of the group."""

    def over_rows(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(window.rowsBetween(*_ALL_ROWS))

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(summary_window.rowsBetween(*_ALL_ROWS))

    def combined(self, window: WindowSpec, carry_over: Column) -> Column:
        return F.coalesce(carry_over, self.over_rows(window))


class PreviousNonNull(WindowMeasure):
    """The last non-null value before the current row. For a non-null struct, same as ``lag``."""

    def over_rows(self, window: WindowSpec) -> Column:
        return F.last(self.value, ignorenulls=True).over(
            window.rowsBetween(*_PRECEDING_ROWS)
        )

    def summary(self, order: Column) -> Column:
        return F.max_by(self.value, F.when(self.value.isNotNull(), order))

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return PreviousNonNull(summary).over_rows(summary_window)

    def combined(self, window: WindowSpec, carry_over: Column) -> Column:
        return F.coalesce(self.over_rows(window), carry_over)


def add_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sizes_from: DataFrame | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column per measure, partitioned by ``keys`` in ascending ``order``, nulls first.

    ``sizes_from`` is an optional DataFrame that is cheaper to sample for hot keys, such as the
    table before parsing. It must have at least as many rows per key as ``df``.
    """
    hot_keys = find_hot_keys(df if sizes_from is None else sizes_from, keys)
    group_window = Window.partitionBy(*keys).orderBy(*order)
    measure_cols = {
        name: measure.over_rows(group_window) for name, measure in measures.items()
    }
    if hot_keys is None:
        return df.withColumns(measure_cols)
    hot_df, regular_df = hot_keys.split(df)
    return regular_df.withColumns(measure_cols).unionByName(
        add_sliced_window_measures(hot_df, keys, order, hot_keys.pieces, **measures)
    )


def add_sliced_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    num_slices: int,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add measures as in :func:`add_window_measures`, for groups known to be large.

    If ``keys`` is empty, all rows form a single group.
    """
    # Break ties by source partition id so that duplicate rows can be split across slices.
    partitioned_df = df.withColumn("_slice", F.spark_partition_id())
    partitioned_df = partitioned_df.repartitionByRange(
        num_slices, *keys, *order, "_slice"
    )
    # Range boundaries are sampled randomly; checkpoint so both consumers below see the same ones.
    sliced_df = materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))
    sliced_df = sliced_df.withColumn(
        "_group", F.struct(*keys) if keys else F.col("_slice") >= 0
    )

    group_window = Window.partitionBy("_group")
    summary_cols = [
        m.summary(F.struct(*order)).alias(name) for name, m in measures.items()
    ]
    carry_over_cols = [
        m.carried(F.col(n), group_window.orderBy("_slice")).alias(n)
        for n, m in measures.items()
    ]
    # Only groups that span a slice boundary need carry-over: at most two rows per boundary.
    carry_over_df = (
        sliced_df.groupBy("_group", "_slice")
        .agg(*summary_cols)
        .withColumns(
            {
                "_carried": F.struct(*carry_over_cols),
                "_slices": F.count("*").over(group_window),
            }
        )
        .where("_slices > 1")
        .select("_group", "_slice", "_carried")
    )

    # Repartition explicitly, or Spark would coalesce slices of duplicates, which compress well.
    by_slice_df = sliced_df.repartitionById(num_slices, "_slice")
    by_slice_df = by_slice_df.join(
        F.broadcast(carry_over_df), ["_group", "_slice"], "left"
    )
    slice_window = Window.partitionBy("_slice", "_group").orderBy(*order)
    measure_cols = [
        m.combined(slice_window, F.col("_carried")[n]).alias(n)
        for n, m in measures.items()
    ]
    return by_slice_df.select(*df.columns, *measure_cols)
