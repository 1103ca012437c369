"""Skew-safe window functions over ordered groups of any size.

A standard window sends each group to a single task, which works for all but the hot keys. Their
groups are split into slices at sampled boundaries. Each slice is its own window partition and gets
only the state it needs from the other slices, such as the value before its first row or the running
total. The results are identical to those of a standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    named_struct,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from citeflow.operators.hot_keys import HotKeys
from citeflow.operators.joins import skew_safe_join
from citeflow.session import shuffle_partitions
from citeflow.sources.workspace import materialize_and_measure

_BOUNDARIES_PER_PARTITION = 8
_MAX_BOUNDARIES = 8192

_SLICE = "_slice"


class SlicedWindowFunction(NamedTuple):
    """A window function decomposed into three steps so that it can be evaluated per slice.

    Attributes:
        summarize: Takes the sort key and returns the aggregate that summarizes a slice.
        carry: Takes that summary and a window over a group's slices, and returns the value carried
            into each slice.
        finish: Takes the carried value and a window over the slice's rows, and returns the result.
    """

    summarize: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def _adjacent_value(
    value: Column | str, boundary_agg: Callable, offset_func: Callable
) -> SlicedWindowFunction:
    # Wrap the value in a struct to distinguish a null in the adjacent row from a missing row.
    wrapped = named_struct(lit("value"), value)
    return SlicedWindowFunction(
        lambda sort_key: boundary_agg(wrapped, sort_key),
        lambda summary, slice_window: offset_func(summary).over(slice_window),
        lambda carried, row_window: coalesce(
            offset_func(wrapped).over(row_window), carried
        )["value"],
    )


def previous(value: Column | str) -> SlicedWindowFunction:
    """Return the previous row's value (``lag``), or null for the first row of a group."""
    return _adjacent_value(value, max_by, lag)


def next_value(value: Column | str) -> SlicedWindowFunction:
    """Return the next row's value (``lead``), or null for the last row of a group."""
    return _adjacent_value(value, min_by, lead)


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the cumulative sum of a non-null value, including the current row."""
    start = Window.unboundedPreceding
    return SlicedWindowFunction(
        lambda sort_key: F.sum(value),
        lambda summary, slice_window: F.sum(summary).over(
            slice_window.rowsBetween(start, -1)
        ),
        lambda carried, row_window: F.sum(value).over(row_window.rowsBetween(start, 0))
        + zeroifnull(carried),
    )


def group_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the sum of a value over the entire group."""
    full_frame = Window.unboundedPreceding, Window.unboundedFollowing
    return SlicedWindowFunction(
        lambda sort_key: F.sum(value),
        lambda summary, slice_window: F.sum(summary).over(
            slice_window.rowsBetween(*full_frame)
        ),
        lambda carried, row_window: coalesce(
            carried, F.sum(value).over(row_window.rowsBetween(*full_frame))
        ),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by a key and ordered within each group. Create with ``build_ordered_groups``.

    ``parts`` holds the unsliced groups and, if there are hot keys, their sliced groups.
    """

    parts: Sequence[DataFrame]
    key: str
    order: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        """The union of all parts, including the columns added so far."""
        return reduce(DataFrame.unionByName, (part.drop(_SLICE) for part in self.parts))

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows. Subsequent window functions see only the matching rows."""
        return replace(self, parts=[part.where(condition) for part in self.parts])

    def scan(self, **window_funcs: SlicedWindowFunction) -> "OrderedGroups":
        """Add one column per window function."""
        scanned_parts = [
            (self._scan_slices if _SLICE in part.columns else self._scan_whole)(
                part, window_funcs
            )
            for part in self.parts
        ]
        return replace(self, parts=scanned_parts)

    def _scan_whole(
        self, df: DataFrame, window_funcs: Mapping[str, SlicedWindowFunction]
    ) -> DataFrame:
        row_window = Window.partitionBy(self.key).orderBy(*self.order)
        no_carry = lit(None)
        return df.withColumns(
            {
                name: func.finish(no_carry, row_window)
                for name, func in window_funcs.items()
            }
        )

    def _scan_slices(
        self, sliced_df: DataFrame, window_funcs: Mapping[str, SlicedWindowFunction]
    ) -> DataFrame:
        sort_key = struct(*self.order)
        slice_window = Window.partitionBy(self.key).orderBy(_SLICE)
        row_window = Window.partitionBy(self.key, _SLICE).orderBy(*self.order)
        carry_funcs = {f"_carried_{name}": func for name, func in window_funcs.items()}

        # Safe to broadcast: one row per boundary and per hot key, both bounded by the shuffle partition count.
        carried_df = (
            sliced_df.groupBy(self.key, _SLICE)
            .agg(
                *(
                    func.summarize(sort_key).alias(name)
                    for name, func in carry_funcs.items()
                )
            )
            .withColumns(
                {
                    name: func.carry(col(name), slice_window)
                    for name, func in carry_funcs.items()
                }
            )
        )
        result_cols = {
            name: func.finish(col(carried_name), row_window)
            for carried_name, (name, func) in zip(carry_funcs, window_funcs.items())
        }
        joined_df = sliced_df.join(broadcast(carried_df), [self.key, _SLICE], "left")
        return joined_df.withColumns(result_cols).drop(*carry_funcs)


def build_ordered_groups(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    *,
    hot: HotKeys | None = None,
    condense: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> OrderedGroups:
    """Prepare a DataFrame for skew-safe window functions.

    Args:
        df: The input rows.
        key: The column to group by. Rows with a null key form one group that is never sliced.
        order_by: The columns to order by. Together with the key, they must uniquely identify a row
            after ``condense`` is applied.
        hot: The hot keys of a table that ``df`` derives from. Avoids computing ``df`` twice.
        condense: A pre-aggregation to apply within each group. For unsliced groups it shares a
            single shuffle with the window functions.
    """
    regular_df, hot_df = (hot or HotKeys(df, key)).split(df, key)
    parts = [condense(regular_df)]
    if hot_df is not None:
        parts.append(_assign_slices(condense(hot_df), key, order_by))
    return OrderedGroups(parts, key, order_by)


def _assign_slices(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add a slice number to each row.

    The boundaries are a fixed-size uniform sample of the rows, so a group's slice count is
    proportional to its size, however its rows are distributed over the sort order.
    """
    df, metrics = materialize_and_measure(df, count=count("*"))
    num_boundaries = min(
        _BOUNDARIES_PER_PARTITION * shuffle_partitions(df.sparkSession), _MAX_BOUNDARIES
    )
    positioned_df = df.withColumn("_position", struct(*order_by))
    sample_hash = pmod(xxhash64(key, "_position"), lit(max(metrics["count"], 1)))
    boundaries_df = (
        positioned_df.select(key, "_position")
        # Without this filter, every task would send a full-size sample to the task that merges them.
        .where(sample_hash < 2 * num_boundaries)
        .orderBy(sample_hash, key, "_position")
        .limit(num_boundaries)
        .groupBy(key)
        .agg(sort_array(collect_list("_position")).alias("_cuts"))
    )
    sliced_df = positioned_df.join(broadcast(boundaries_df), key, "left").withColumn(
        _SLICE, lit(0)
    )
    # Binary search for the number of the group's boundaries at or before the row.
    for bit in reversed(range(num_boundaries.bit_length())):
        step = 1 << bit
        increment_sql = f"IF(get(_cuts, {_SLICE} + {step - 1}) <= _position, {step}, 0)"
        sliced_df = sliced_df.withColumn(_SLICE, expr(f"{_SLICE} + {increment_sql}"))
    return sliced_df.drop("_cuts", "_position")


def with_running_balance(
    df: DataFrame, key: str, time_col: str, amount_col: str
) -> DataFrame:
    """Add ``balance``, the cumulative amount per key, including all rows tied with the current row's time.

    All three columns must be non-null. The input is read several times, so pass a materialized table.
    """
    regular_df, hot_df = HotKeys(df, key).split(df, key)
    regular_df = regular_df.withColumn(
        "balance", F.sum(amount_col).over(Window.partitionBy(key).orderBy(time_col))
    )
    if hot_df is None:
        return regular_df
    deltas_df = hot_df.groupBy(key, time_col).agg(F.sum(amount_col).alias("_step"))
    groups = OrderedGroups(
        [_assign_slices(deltas_df, key, [time_col])], key, [time_col]
    )
    balances_df = groups.scan(balance=running_sum("_step")).rows.drop("_step")
    return regular_df.unionByName(skew_safe_join(hot_df, balances_df, [key, time_col]))


def weighted_median(
    counts_df: DataFrame, key: str, value_col: str, weight_col: str
) -> DataFrame:
    """Compute the exact ``median`` per key from a frequency table with one row per key and value.

    Unlike Spark's ``percentile``, this never holds all of a key's distinct values in one task.
    """
    cumulative = build_ordered_groups(
        counts_df.select(key, value_col, weight_col), key, [value_col]
    ).scan(_reached=running_sum(weight_col), _total=group_sum(weight_col))
    doubled_cumsum = 2 * col("_reached")
    total = col("_total")
    value = col(value_col).cast("double")
    lower = F.min(when(doubled_cumsum >= total, value))
    upper = F.min(when(doubled_cumsum > total, value))
    return cumulative.rows.groupBy(key).agg(((lower + upper) / 2).alias("median"))
