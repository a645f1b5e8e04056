"""Skew-resistant window functions over ordered groups that may be too large for one task.

A plain window sends a whole group to one task, and adaptive execution cannot split it. Here a hot
group is range-partitioned into consecutive slices, whose boundaries can fall anywhere, even within
a day. Windows are evaluated per slice. Each slice is also aggregated into one summary row, and the
carry values from the other slices (their sum, their first value, ...) are computed from those
summaries and broadcast back.

All other groups stay unsplit in the same shuffle. Without a hot group the plan is a plain window.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    greatest,
    last,
    lit,
    struct,
    when,
)

from tillroll.operators.skew import (
    KeySizes,
    estimate_key_sizes,
    get_hot_key_threshold,
    null_safe_join,
    repartition_by_size,
    get_shuffle_partitions,
)
from tillroll.operators.slices import SLICE, build_sort_key, build_range_partitioner
from tillroll.sources.scratch import materialize

Aggregate = Callable[[Column | str], Column]

_START = Window.unboundedPreceding
_HERE = Window.currentRow
_END = Window.unboundedFollowing


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _next_non_null(value: Column | str) -> Column:
    # LEAD ... IGNORE NULLS takes linear time; an aggregate over the following rows is quadratic.
    return call_function("lead", _to_column(value), lit(1), lit(None), lit(True))


class _Layouts(NamedTuple):
    """The same rows with their existing partitioning (`anyhow`) and partitioned by slice."""

    anyhow: DataFrame
    by_slice: DataFrame


class OrderedGroups:
    """Rows grouped by `keys` and sorted ascending by `order`, which must have no ties in a group.

    The window methods return columns for this object's own `with_columns` and `where`:

        groups = OrderedGroups.of(ledger, ["member"], ["date", "seq"])
        groups.with_columns(spend=groups.running_sum("value"), next_date=groups.next("date")).rows

    Chained steps share one shuffle and one sort. The hot groups' rows are materialized separately
    once, and each step computes its summaries from them, so no step rescans the input.
    """

    def __init__(
        self,
        keys: Sequence[str],
        order: Sequence[Column],
        all_layouts: _Layouts,
        hot: _Layouts | None = None,
        is_hot: Column | None = None,
    ):
        """Internal constructor; use `of` or `whole` instead."""
        self._all, self._hot = all_layouts, hot
        self._keys = list(keys)
        self._order = list(order)
        self._is_hot = is_hot
        self._slice_keys = [*keys, SLICE] if self.is_sliced else self._keys
        self._within = Window.partitionBy(*self._slice_keys).orderBy(*order)
        self._across = Window.partitionBy(*keys).orderBy(SLICE)
        self._summaries: dict[str, tuple[Aggregate, Column]] = {}
        self._carries: dict[str, Column] = {}

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        key_sizes: KeySizes | None = None,
    ) -> Self:
        """Detect hot groups and choose slice boundaries. With no keys, the table is one group.

        `df` is scanned up to three times, or twice if `key_sizes` is given, so materialize it
        first if it is expensive to compute. Always materialize it when `keys` is empty.
        """
        key_sizes = key_sizes or estimate_key_sizes(df, keys)
        if not key_sizes.hot:
            return cls.whole(df, keys, order, key_sizes.rows)
        spark = df.sparkSession
        target_partitions = max(
            spark.sparkContext.defaultParallelism,
            int(key_sizes.rows / get_hot_key_threshold(spark)),
        )
        num_partitions = min(get_shuffle_partitions(spark), target_partitions)
        order = [_to_column(column) for column in order]
        hot_df = materialize(key_sizes.hot_rows(df)) if keys else df
        sliced_dfs = map(
            build_range_partitioner(hot_df, key_sizes, order, num_partitions),
            (df, hot_df),
        )
        layouts = (
            _Layouts(sliced_df, sliced_df.repartitionById(num_partitions, SLICE))
            for sliced_df in sliced_dfs
        )
        return cls(keys, order, *layouts, key_sizes.is_hot())

    @classmethod
    def whole(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        expected_rows: float = 0,
    ) -> Self:
        """Keep every group in one task, for groups that are known to be small.

        With `expected_rows`, the partition count scales with the table to limit partition size.
        """
        partitioned_df = repartition_by_size(df, keys, expected_rows)
        return cls(keys, list(map(_to_column, order)), _Layouts(df, partitioned_df))

    @property
    def is_sliced(self) -> bool:
        """Whether any group has been split into slices."""
        return self._hot is not None

    @property
    def rows(self) -> DataFrame:
        """The rows as a plain DataFrame."""
        return self._all.anyhow.drop(SLICE)

    def sorted_rows(self) -> DataFrame:
        """Return the rows sorted so that every group is in order when partitions are read in turn."""
        return self._all.by_slice.sortWithinPartitions(
            *self._slice_keys, *self._order
        ).drop(SLICE)

    def with_columns(self, **columns: Column) -> Self:
        """Add or replace columns other than the grouping and ordering columns."""
        # Safe to broadcast: one row per slice, fewer than two per shuffle partition at any scale.
        carry_df = (
            broadcast(materialize(self._carry_table())) if self._carries else None
        )

        def add_columns(df: DataFrame) -> DataFrame:
            if carry_df is not None:
                df = null_safe_join(df, carry_df, self._slice_keys, "left")
            return df.withColumns(columns).drop(*self._carries)

        return self._after(add_columns)

    def where(self, condition: Column) -> Self:
        """Filter rows by `condition`. Subsequent windows see only the remaining rows."""
        flagged = self.with_columns(_keep=condition)
        return flagged._after(lambda df: df.where("_keep").drop("_keep"))

    def hot_groups(self) -> Self:
        """Return only the hot groups. Requires `is_sliced` to be true."""
        return type(self)(self._keys, self._order, self._hot, self._hot, self._is_hot)

    def row_number(self) -> Column:
        """Return the 1-based row number within the group."""
        return self.running_sum(lit(1))

    def running_sum(self, value: Column | str) -> Column:
        """Return the cumulative sum through the current row, treating nulls as 0."""
        value = coalesce(_to_column(value), lit(0))
        slice_sum = self._in_slice(F.sum(value), _HERE)
        if not self.is_sliced:
            return slice_sum
        return slice_sum + coalesce(
            self._carry(self._sum_of_earlier_slices(value)), lit(0)
        )

    def lowest_running_sum(self, value: Column | str) -> Column:
        """Return the minimum of the running sum over the entire group."""
        value = coalesce(_to_column(value), lit(0))
        slice_sum = self._in_slice(F.sum(value), _HERE)
        slice_min = self._in_slice(F.min(slice_sum), _END)
        if not self.is_sliced:
            return slice_min
        adjusted_slice_min = self._sum_of_earlier_slices(value) + self._summary(
            F.min, slice_sum
        )
        group_min = F.min(adjusted_slice_min).over(
            self._across.rowsBetween(_START, _END)
        )
        return coalesce(self._carry(group_min), slice_min)

    def running_max(self, value: Column | str) -> Column:
        """Return the cumulative maximum through the current row."""
        slice_max = self._in_slice(F.max(value), _HERE)
        if not self.is_sliced:
            return slice_max
        return greatest(slice_max, self._carry(self._of_slices(F.max, value, -1)))

    def overall(self, agg_func: Aggregate, value: Column | str) -> Column:
        """Aggregate over the entire group with `F.sum`, `F.min` or `F.max`."""
        slice_agg = self._in_slice(agg_func(value), _END)
        if not self.is_sliced:
            return slice_agg
        return coalesce(self._carry(self._of_slices(agg_func, value, _END)), slice_agg)

    def latest(self, value: Column | str) -> Column:
        """Return the last non-null value through the current row (forward fill)."""
        return coalesce(value, self.previous(value))

    def previous(self, value: Column | str) -> Column:
        """Return the last non-null value before the current row."""
        previous_in_slice = self._in_slice(last(value, ignorenulls=True), -1)
        if not self.is_sliced:
            return previous_in_slice
        from_earlier_slices = self._of_slices(F.max, self._with_position(value), -1)
        return coalesce(previous_in_slice, self._carry(from_earlier_slices["value"]))

    def next(self, value: Column | str) -> Column:
        """Return the first non-null value after the current row."""
        next_in_slice = _next_non_null(value).over(self._within)
        if not self.is_sliced:
            return next_in_slice
        from_later_slices = _next_non_null(
            self._summary(F.min, self._with_position(value))
        ).over(self._across)
        return coalesce(next_in_slice, self._carry(from_later_slices["value"]))

    def slice_number(self) -> Column:
        """Return the slice ID, which increases through a hot group and is null in other groups."""
        return (
            when(self._is_hot, col(SLICE)) if self.is_sliced else lit(None).cast("int")
        )

    def starts_slice(self) -> Column:
        """Return whether the row is the first of its slice, or of its group if that is unsplit."""
        return F.row_number().over(self._within) == 1

    def _after(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        transformed_dfs = (
            transform(layouts.by_slice) for layouts in (self._all, self._hot) if layouts
        )
        layouts = (_Layouts(df, df) for df in transformed_dfs)
        return type(self)(self._keys, self._order, *layouts, is_hot=self._is_hot)

    def _in_slice(self, agg_expr: Column, until: int) -> Column:
        return agg_expr.over(self._within.rowsBetween(_START, until))

    def _with_position(self, value: Column | str) -> Column:
        value = _to_column(value)
        return when(
            value.isNotNull(), struct(build_sort_key(self._order), value.alias("value"))
        )

    def _summary(self, agg_func: Aggregate, value: Column | str) -> Column:
        """Register a per-slice aggregate and return its column in the summary table."""
        name = f"_summary_{len(self._summaries)}"
        self._summaries[name] = (agg_func, _to_column(value))
        return col(name)

    def _of_slices(
        self, agg_func: Aggregate, value: Column | str, until: int
    ) -> Column:
        summary = self._summary(agg_func, value)
        return agg_func(summary).over(self._across.rowsBetween(_START, until))

    def _sum_of_earlier_slices(self, value: Column) -> Column:
        return coalesce(self._of_slices(F.sum, value, -1), lit(0))

    def _carry(self, summary_expr: Column) -> Column:
        """Register a value to join back to each slice's rows. It is null for unsplit groups."""
        name = f"_carry_{len(self._carries)}"
        self._carries[name] = summary_expr
        return col(name)

    def _carry_table(self) -> DataFrame:
        summaries = self._summaries.items()
        input_columns = (value.alias(name) for name, (_, value) in summaries)
        return (
            self._hot.anyhow.select(*self._slice_keys, *input_columns)
            .groupBy(*self._slice_keys)
            .agg(*(agg_func(name).alias(name) for name, (agg_func, _) in summaries))
            .select(
                *self._slice_keys,
                *(expr.alias(name) for name, expr in self._carries.items()),
            )
        )


def add_row_numbers(
    df: DataFrame, order: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Add consecutive global row numbers starting at `after + 1`, computed in parallel."""
    groups = OrderedGroups.of(df, keys=[], order=order)
    return groups.with_columns(**{name: groups.row_number() + after}).rows
