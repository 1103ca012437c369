"""Binary search and range maximum queries on array columns, in constant or logarithmic time."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    element_at,
    get,
    greatest,
    length,
    lit,
    sequence,
    size,
    when,
    zip_with,
)


def count_leading(
    values: Column, predicate: Callable[[Column], Column], max_size: int
) -> Column:
    """Count the leading elements that satisfy ``predicate``, using binary search.

    The array must have at most ``max_size`` elements, sorted so that all matches come first.
    """
    steps = lit(
        [1 << power for power in reversed(range(max(max_size, 1).bit_length()))]
    )

    def advance(count: Column, step: Column) -> Column:
        return when(predicate(get(values, count + step - 1)), count + step).otherwise(
            count
        )

    return aggregate(steps, lit(0), advance)


def build_sparse_table(values: Column, max_size: int) -> Column:
    """Build a sparse table for range maximum queries over at most ``max_size`` values.

    Level k holds the maximum of the 2 ** k values starting at each index.
    """

    def append_level(table: Column, width: Column) -> Column:
        last_level = element_at(table, -1)
        shifted = F.slice(last_level, width + 1, max_size)
        return array_append(
            table,
            zip_with(last_level, shifted, lambda left, right: greatest(left, right)),
        )

    widths = lit([1 << power for power in range(max(max_size.bit_length() - 1, 1))])
    return aggregate(widths, array(values), append_level)


def query_range_max(sparse_table: Column, start: Column, count: Column) -> Column:
    """Return the maximum of ``count`` values from 0-based index ``start``, given a ``build_sparse_table`` result."""
    level = length(F.bin(count)) - 1
    return greatest(
        sparse_table[level][start],
        sparse_table[level][start + count - _power_of_two(level)],
    )


def find_first_at_least(
    sparse_table: Column, start: Column, threshold: Column
) -> Column:
    """Return the first index from ``start`` with a value >= ``threshold``, or an index past the end if none."""

    def skip_block(index: Column, level: Column) -> Column:
        return when(
            get(sparse_table[level], index) < threshold, index + _power_of_two(level)
        ).otherwise(index)

    return aggregate(sequence(size(sparse_table) - 1, lit(0)), start, skip_block)


def _power_of_two(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1), exponent)
