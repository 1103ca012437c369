"""Gap filling for time series of counts indexed by an integer period.

The input has one row per period, so its size depends on the date range rather than the data volume,
and it is safe to sort in an unpartitioned window.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, lead, sequence, when


def fill_gaps(counts_df: DataFrame, period_col: str) -> DataFrame:
    """Add a zero-filled row for every missing period between the first and the last."""
    current_period = col(period_col)
    span_end = coalesce(
        lead(period_col).over(Window.orderBy(period_col)) - 1, current_period
    )
    spans_df = counts_df.withColumn("_span", sequence(current_period, span_end))
    zero_filled_cols = [
        when(col("_period") == current_period, col(name)).otherwise(0).alias(name)
        for name in counts_df.drop(period_col).columns
    ]
    return spans_df.withColumn("_period", explode("_span")).select(
        col("_period").alias(period_col), *zero_filled_cols
    )


def fill_range(counts_df: DataFrame, period_col: str, periods: range) -> DataFrame:
    """Return exactly one row for each of the given periods, filling missing ones with zeros."""
    range_df = counts_df.sparkSession.range(
        periods.start, periods.stop, numPartitions=1
    )
    periods_df = range_df.select(col("id").cast("int").alias(period_col))
    return periods_df.join(counts_df, period_col, "left").fillna(0)
