"""Assign row numbers within a file that many tasks read in chunks, without shuffling the chunks.

Rows are counted per file segment, a running sum over those counts gives each segment's offset, and the
offsets are joined back. They are materialized first so that Spark can tell when to broadcast them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, collect_list, count, expr, sequence

from citeflow.functions.arrays import count_leading
from citeflow.sources.workspace import materialize

# Chunk numbers per bucket. Every row is joined to the list of gaps in its bucket.
_STRETCH = 4096


def numbered(chunks_df: DataFrame) -> DataFrame:
    """Add a consecutive, zero-based ``number`` within each file to the chunks from ``RawFileSource.read_large``.

    The chunks are materialized because a rescan might split the files differently if executors are added or removed.
    """
    materialized_df = materialize(chunks_df, "pieces")
    splits_df = materialized_df.groupBy("file_name", "split").agg(
        F.min("serial").alias("first"), count("*").alias("rows")
    )
    offset = (_row_offset("split") - col("first")).alias("shift")
    joined_df = materialized_df.join(
        materialize(splits_df.select("file_name", "split", offset)),
        ["file_name", "split"],
    )
    return joined_df.withColumn("number", col("serial") + col("shift")).drop(
        "split", "serial", "shift"
    )


def number_records(kept: DataFrame) -> DataFrame:
    """Renumber a subset of the numbered chunks, replacing ``number`` with ``record``, a one-based rank per file."""
    bucketed_df = kept.withColumn("stretch", expr(f"number div {_STRETCH}"))
    min_number = F.min("number")
    buckets_df = bucketed_df.groupBy("file_name", "stretch").agg(
        min_number.alias("first"),
        count("*").alias("rows"),
        array_except(
            sequence(min_number, F.max("number")), collect_list("number")
        ).alias("gaps"),
    )
    offset = (_row_offset("stretch") - col("first") + 1).alias("shift")
    offsets_df = materialize(buckets_df.select("file_name", "stretch", "gaps", offset))
    preceding_gap_count = count_leading(
        col("gaps"), lambda gap: gap < col("number"), _STRETCH
    )
    ranked_df = bucketed_df.join(offsets_df, ["file_name", "stretch"]).withColumn(
        "record", col("number") + col("shift") - preceding_gap_count
    )
    return ranked_df.drop("number", "stretch", "gaps", "shift")


def _row_offset(order: str) -> Column:
    return F.sum("rows").over(Window.partitionBy("file_name").orderBy(order)) - col(
        "rows"
    )
