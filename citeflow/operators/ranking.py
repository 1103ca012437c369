"""Top-k, rank and quantile operators that avoid sorting an entire table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
)

from citeflow.operators.joins import skew_safe_join
from citeflow.sources.workspace import materialize


def top_k(
    df: DataFrame, metric_col: str, tie_breakers: Sequence[str], k: int
) -> DataFrame:
    """Return the ``k`` rows with the highest metric, with ``rank`` as the first column.

    Tie breakers are sorted ascending, nulls last. Each task keeps only its local top ``k``.
    """
    order_by = [desc(metric_col), *map(asc_nulls_last, tie_breakers)]
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("rank"), "*")


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    *,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their ``rank``.

    Spark applies the rank filter within each input partition before the shuffle, so even a very
    large group shuffles only its top rows. This optimization applies for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, which is 1000 by default.
    """
    rank = F.rank() if keep_ties else row_number()
    ranked_df = df.withColumn(
        "rank", rank.over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(col("rank") <= k)


def _rank_counts(df: DataFrame, metric_col: str) -> DataFrame:
    """For each value of an integer metric, count the rows ``tied`` at it, ``ahead`` of it and in total.

    Non-negative integers that sum to N have at most about sqrt(2N) distinct values, so the result
    stays small enough for an unpartitioned window regardless of the input size.
    """
    desc_window = Window.orderBy(desc(metric_col))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy(metric_col)
        .agg(count("*").alias("tied"))
        .withColumns(
            {
                "ahead": F.sum("tied").over(desc_window) - col("tied"),
                "population": F.sum("tied").over(full_window),
            }
        )
    )


def with_rank(df: DataFrame, metric_col: str) -> DataFrame:
    """Add ``rank``: one plus the number of rows with a higher value of the integer metric."""
    df = materialize(df)
    ranks_df = _rank_counts(df, metric_col).select(
        metric_col, (col("ahead") + 1).cast("int").alias("rank")
    )
    return skew_safe_join(df, ranks_df, metric_col).select(*df.columns, "rank")


def quantile_totals(df: DataFrame, metric_col: str, num_buckets: int) -> DataFrame:
    """Split the rows into equal-sized buckets by an integer metric, descending, and sum each bucket.

    Returns ``part`` (the 1-based bucket), ``rows`` and ``total``. The row at position i of n is in
    bucket ``floor(num_buckets * i / n) + 1``. Tied rows are interchangeable, so rows need no
    numbering: each run of ties is divided among the buckets it overlaps.
    """
    start = col("ahead")
    end = col("ahead") + col("tied")

    def bucket_start(bucket: Column) -> Column:
        return call_function(
            "div", (bucket - 1) * col("population") + num_buckets - 1, lit(num_buckets)
        )

    bucket = col("part")
    overlap = least(end, bucket_start(bucket + 1)) - greatest(
        start, bucket_start(bucket)
    )
    return (
        _rank_counts(df, metric_col)
        .withColumn("part", explode(sequence(lit(1), lit(num_buckets))))
        .where(overlap > 0)
        .groupBy("part")
        .agg(
            F.sum(overlap).alias("rows"),
            F.sum(overlap * col(metric_col)).alias("total"),
        )
    )
