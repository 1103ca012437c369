"""Peak counts per key over a rolling window of consecutive days.

Input rows have a key, a ``day`` and a ``count``. Days fall within a fixed date range, which bounds
the number of rows per key.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    flatten,
    inline,
    lead,
    lit,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from citeflow.functions.arrays import (
    find_first_at_least,
    query_range_max,
    build_sparse_table,
)
from citeflow.operators.hot_keys import HotKeys
from citeflow.operators.joins import skew_safe_join


@dataclass(frozen=True)
class RollingWindows:
    """Finds rolling windows of ``days`` days within a date range whose count reaches a ``threshold``.

    Both public methods return the keys that have such a window, with ``total`` (the sum of all their counts),
    ``worst`` (their highest rolling count) and ``first_reached`` (the end date of the first such window).
    """

    days: int
    threshold: int
    first_day: date
    last_day: date

    def busiest(self, counts_df: DataFrame, key: str) -> DataFrame:
        """Find the keys that reach the threshold, using only their own counts."""
        day_window = Window.partitionBy(key).orderBy(unix_date("day"))
        running_total, expired_total = (
            F.sum("count").over(day_window.rangeBetween(Window.unboundedPreceding, end))
            for end in (0, -self.days)
        )
        return (
            counts_df.groupBy(key, "day")
            .agg(F.sum("count").alias("count"))
            .withColumn("in_span", running_total - zeroifnull(expired_total))
            .groupBy(key)
            .agg(
                F.sum("count").alias("total"),
                F.max("in_span").alias("worst"),
                F.min(when(col("in_span") >= self.threshold, col("day"))).alias(
                    "first_reached"
                ),
            )
            .where(col("worst") >= self.threshold)
        )

    def busiest_with_pools(
        self,
        counts_df: DataFrame,
        key: str,
        members_df: DataFrame,
        pooled_df: DataFrame,
    ) -> DataFrame:
        """Find the keys that reach the threshold when their own counts are added to their pool's.

        Each pool's rolling counts and their range-maximum sparse table are computed once. A member's own
        rolling count changes only when one of its counts enters or leaves the window, so the table is
        queried per interval between those days.

        Args:
            counts_df: The members' own counts, which may be negative or missing.
            key: The name of the member key column.
            members_df: A materialized table mapping each key to its ``pool``.
            pooled_df: The counts of each ``pool``.
        """
        calendar_days = (self.last_day - self.first_day).days + 1
        rolling_counts = flatten(
            transform(
                "levels", lambda segment: array_repeat(segment.count, segment.days)
            )
        )
        pools_df = self._levels(pooled_df, members_df.select("pool"), "pool").select(
            "pool",
            col("total").alias("pool_total"),
            build_sparse_table(rolling_counts, calendar_days).alias("maxima"),
        )
        member_segments_df = self._levels(counts_df, members_df.select(key), key).join(
            members_df, key
        )
        sparse_table = col("maxima")
        threshold = max(self.threshold, 1)

        def peak_count(segment: Column) -> Column:
            return segment.count + query_range_max(
                sparse_table, segment.start, segment.days
            )

        def first_reached_date(segment: Column) -> Column:
            day_offset = find_first_at_least(
                sparse_table, segment.start, threshold - segment.count
            )
            return when(
                peak_count(segment) >= threshold,
                date_add(lit(self.first_day), day_offset),
            )

        peaks_df = skew_safe_join(
            member_segments_df, pools_df, "pool", left_hot=HotKeys(members_df, "pool")
        ).select(
            key,
            (col("total") + col("pool_total")).alias("total"),
            array_max(transform("levels", peak_count)).alias("worst"),
            array_min(transform("levels", first_reached_date)).alias("first_reached"),
        )
        return peaks_df.where(col("worst") >= threshold)

    def _levels(self, counts_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
        """Return each key's ``total`` and its run-length encoded rolling counts over the date range as ``levels``.

        Each segment holds the ``count`` of the windows ending on ``days`` consecutive days from offset ``start``.
        """
        entry_event = struct(
            "day", col("count").alias("change"), col("count").alias("added")
        )
        exit_event = struct(
            date_add("day", self.days).alias("day"),
            (-col("count")).alias("change"),
            lit(0).alias("added"),
        )
        deltas_df = (
            counts_df.select(key, inline(array(entry_event, exit_event)))
            .union(keys_df.select(key, lit(self.first_day), lit(0), lit(0)))
            .where(col("day") <= self.last_day)
            .groupBy(key, "day")
            .agg(F.sum("change").alias("change"), F.sum("added").alias("added"))
        )
        day_window = Window.partitionBy(key).orderBy("day")
        segment_end = coalesce(
            lead("day").over(day_window), date_add(lit(self.last_day), 1)
        )
        segment = struct(
            datediff("day", lit(self.first_day)).alias("start"),
            datediff(segment_end, "day").alias("days"),
            F.sum("change").over(day_window).alias("count"),
        )
        return (
            deltas_df.withColumn("level", segment)
            .groupBy(key)
            .agg(
                F.sum("added").alias("total"),
                sort_array(collect_list("level")).alias("levels"),
            )
        )
