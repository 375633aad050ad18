"""Skew-aware running aggregates over ordered groups.

A window processes all rows of a group in one task. `OrderedGroups` uses a plain window for normal-sized
groups and splits hot groups into contiguous slices. Each slice is scanned independently and then
combined with a carry-over value from the other slices, which is computed from one summary row per
slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from depthline.operators.skew import HotGroups, Order
from depthline.session import checkpointed

_SLICE = "_slice"

Scan = Callable[[Column | str, WindowSpec], Column]


@dataclass(frozen=True)
class RunningAggregate:
    """Defines how a running aggregate of `value` is computed within a slice and propagated across slices.

    `scan` is the window function applied within a slice. `summarize` reduces a slice to one value, given
    each row's sort key. `inherit` computes the carry-over from a group's slice summaries, and `combine`
    merges a row's slice-local result with that carry-over.
    """

    value: Column | str
    scan: Scan
    summarize: Callable[[Column | str, Column], Column]
    inherit: Scan
    combine: Callable[[Column, Column], Column]


def _cumulative_scan(
    aggregate: Callable[[Column | str], Column], frame_end: int
) -> Scan:
    return lambda value, window: aggregate(value).over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _lead_scan(offset: int) -> Scan:
    return lambda value, window: F.lead(value, offset).over(window)


def _add(own: Column, inherited: Column) -> Column:
    return F.coalesce(own + inherited, own, inherited)


def _slice_sum(value: Column | str, _position: Column) -> Column:
    return F.sum(value)


def _last_non_null(value: Column | str) -> Column:
    return F.last(value, ignorenulls=True)


def cumulative_sum(value: Column | str) -> RunningAggregate:
    """Sum `value` over the group's rows up to and including the current row."""
    return RunningAggregate(
        value, _cumulative_scan(F.sum, 0), _slice_sum, _cumulative_scan(F.sum, -1), _add
    )


def sum_before(value: Column | str) -> RunningAggregate:
    """Sum `value` over the group's preceding rows; null for the first row."""
    return RunningAggregate(
        value,
        _cumulative_scan(F.sum, -1),
        _slice_sum,
        _cumulative_scan(F.sum, -1),
        _add,
    )


def group_sum(value: Column | str) -> RunningAggregate:
    """Sum `value` over all rows in the group."""
    sum_all = _cumulative_scan(F.sum, Window.unboundedFollowing)
    return RunningAggregate(
        value,
        sum_all,
        _slice_sum,
        sum_all,
        lambda own, inherited: F.coalesce(inherited, own),
    )


def position() -> RunningAggregate:
    """Compute the 1-based row number within the group."""
    return cumulative_sum(F.lit(1))


def max_before(value: Column | str) -> RunningAggregate:
    """Compute the maximum over the group's preceding rows; null for the first row."""
    preceding_max = _cumulative_scan(F.max, -1)
    return RunningAggregate(
        value,
        preceding_max,
        lambda column, _position: F.max(column),
        preceding_max,
        F.greatest,
    )


def min_before(value: Column | str) -> RunningAggregate:
    """Compute the minimum over the group's preceding rows; null for the first row."""
    preceding_min = _cumulative_scan(F.min, -1)
    return RunningAggregate(
        value,
        preceding_min,
        lambda column, _position: F.min(column),
        preceding_min,
        F.least,
    )


def previous(value: Column | str) -> RunningAggregate:
    """Take `value` from the previous row (lag); null for the first row. `value` must be non-null."""
    return RunningAggregate(value, _lead_scan(-1), F.max_by, _lead_scan(-1), F.coalesce)


def next_value(value: Column | str) -> RunningAggregate:
    """Take `value` from the next row (lead); null for the last row. `value` must be non-null."""
    return RunningAggregate(value, _lead_scan(1), F.min_by, _lead_scan(1), F.coalesce)


def forward_fill(value: Column) -> RunningAggregate:
    """Take the last non-null value up to and including the current row."""

    def summarize(column: Column, sort_key: Column) -> Column:
        return F.max_by(column, F.when(column.isNotNull(), sort_key))

    return RunningAggregate(
        value,
        _cumulative_scan(_last_non_null, 0),
        summarize,
        _cumulative_scan(_last_non_null, -1),
        F.coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null `keys` and sorted ascending by `order`, which must be unique within a group.

    Calls to `running` and `where` can be chained. For `ordinary` groups they share one shuffle and one sort.
    The `sliced` rows of hot groups are split off once and checkpointed before each step that reads them twice.
    """

    keys: Sequence[str]
    order: Order
    ordinary: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Order,
        *,
        sized_by: DataFrame | None = None,
        has_copies: bool = False,
    ) -> OrderedGroups:
        """Group `rows` by `keys`, splitting hot groups into slices.

        If `rows` is expensive to compute, pass a cheaper DataFrame to sample as `sized_by`. It must contain
        every combination of group key and sort key in `rows`. `has_copies` allows duplicate rows, which the
        caller must count only once. Duplicates are adjacent in the output, except in hot groups: they cannot
        be split across slices, so those groups are deduplicated before the shuffle.
        """
        hot_groups = HotGroups.find(rows if sized_by is None else sized_by, keys, order)
        if hot_groups is None:
            return cls(keys, order, rows, None)
        sliced = hot_groups.sliced(rows, _SLICE, *order)
        return cls(
            keys,
            order,
            hot_groups.outside(rows),
            sliced.distinct() if has_copies else sliced,
        )

    def running(self, **columns: RunningAggregate) -> OrderedGroups:
        """Add a column for each running aggregate."""
        sliced = (
            None
            if self.sliced is None
            else self._across_slices(checkpointed(self.sliced), columns)
        )
        return replace(
            self,
            ordinary=self._scanned(self.ordinary, self.keys, columns),
            sliced=sliced,
        )

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by `condition`. Subsequent running aggregates use only the matching rows."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced)

    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.sliced is None
            else self.ordinary.unionByName(self.sliced.drop(_SLICE))
        )

    def _scanned(
        self, rows: DataFrame, keys: Sequence[str], columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self.order)
        return rows.withColumns(
            {name: agg.scan(agg.value, window) for name, agg in columns.items()}
        )

    def _across_slices(
        self, sliced: DataFrame, columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        slice_keys = [*self.keys, _SLICE]
        scanned = self._scanned(sliced, slice_keys, columns)
        carry_cols = {name: f"_inherited_{name}" for name in columns}
        sort_key = F.struct(*self.order)
        summaries = sliced.groupBy(*slice_keys).agg(
            *[
                agg.summarize(agg.value, sort_key).alias(name)
                for name, agg in columns.items()
            ]
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_values = summaries.select(
            *slice_keys,
            *[
                agg.inherit(name, summary_window).alias(carry_cols[name])
                for name, agg in columns.items()
            ],
        )
        return (
            scanned.join(carry_values, slice_keys, "left")
            .withColumns(
                {
                    name: agg.combine(F.col(name), F.col(carry_cols[name]))
                    for name, agg in columns.items()
                }
            )
            .select(*scanned.columns)
        )
