"""Sketch-based approximate aggregations, for when an exact count would require a large shuffle."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from citeflow.domain.dataset import Dataset
from citeflow.domain.tickets import READING_COLUMN
from citeflow.functions.times import year_and_month
from citeflow.operators import bloom
from citeflow.operators.ordered import group_sum, build_ordered_groups, running_sum
from citeflow.policy import DEFAULT_POLICY, Policy
from citeflow.session import shuffle_partitions
from citeflow.sources.stored import overwrite_table
from citeflow.sources.workspace import new_folder

_PLATE = "license_plate"

# 2^14 HyperLogLog buckets take 8 KB and give a standard error of 0.8%.
_LOG_BUCKETS = 14


def _merge_bucket(spark: SparkSession) -> Column:
    """Return the bucket key for a two-stage merge, so no single task merges every partition's sketch."""
    return pmod(spark_partition_id(), lit(shuffle_partitions(spark)))


def approx_distinct_plates(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Estimate the number of distinct ticketed plates per month, per year and overall.

    Writes one HyperLogLog sketch per month to the ``plate_sketches`` table. Longer periods are
    rolled up from those sketches without rescanning the tickets.
    """
    output_dir = output_dir or new_folder(spark, "approx_distinct_plates")
    # Hash the plate first: the sketch ignores empty strings, which must count as a plate too.
    sketch = hll_sketch_agg(xxhash64(_PLATE), _LOG_BUCKETS)
    monthly_sketches = (
        Dataset(spark, data_dir, policy)
        .dated_tickets.groupBy(*year_and_month("issued_on"), _merge_bucket(spark))
        .agg(count("*").alias("ticket_count"), sketch.alias("sketch"))
        .groupBy("year", "month")
        .agg(
            F.sum("ticket_count").alias("ticket_count"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )
    return (
        overwrite_table(monthly_sketches, f"{output_dir}/plate_sketches")
        .rollup("year", "month")
        .agg(
            F.sum("ticket_count").alias("ticket_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_plates"),
        )
    )


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each officer's median, 90th and 99th percentile reading.

    Radar readings have low cardinality, so an exact histogram is as compact as a sketch.
    """
    readings = (
        Dataset(spark, data_dir).tickets.select("officer_id", READING_COLUMN).dropna()
    )
    histogram = readings.groupBy("officer_id", READING_COLUMN).count()
    cumulative_counts = build_ordered_groups(
        histogram, "officer_id", [READING_COLUMN]
    ).scan(reached=running_sum("count"), readings=group_sum("count"))
    quantiles = (
        F.min(
            when(
                100 * col("reached") >= percentile * col("readings"),
                col(READING_COLUMN),
            )
        ).alias(f"p{percentile}")
        for percentile in (50, 90, 99)
    )
    return cumulative_counts.rows.groupBy("officer_id").agg(
        F.max("readings").alias("readings"), *quantiles
    )


def approx_frequent_plates(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find the plates and placeholders that account for more than ``min_share`` of all tickets.

    There are no false negatives, and no false positives below half that share. Only fixed-size
    frequent-items sketches are shuffled, never the plate rows.
    """
    # The sketch error is below 3.5 / max_items_tracked of the rows: under a quarter of min_share.
    max_items_tracked = lit(math.ceil(16 / min_share))
    max_results = lit(math.ceil(2 / min_share))
    plates = Dataset(spark, data_dir).tickets.select(_PLATE).dropna()
    partial_sketches = plates.groupBy(_merge_bucket(spark)).agg(
        count("*").alias("tickets"),
        call_function("approx_top_k_accumulate", col(_PLATE), max_items_tracked).alias(
            "sketch"
        ),
    )
    # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("tickets").alias("total_tickets"),
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
    )
    frequent_items = call_function("approx_top_k_estimate", col("sketch"), max_results)
    return (
        merged_sketch.select(inline(frequent_items), "total_tickets")
        .toDF(_PLATE, "approx_tickets", "total_tickets")
        .where(col("approx_tickets") > 0.75 * min_share * col("total_tickets"))
    )


def approx_plate_screening(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Check the ticketed plates against a Bloom filter of the vehicle register.

    There are no false negatives, and the false positive rate is about 0.1%. The filter takes about
    five bytes per plate and is written to the ``plate_filter`` table.
    """
    output_dir = output_dir or new_folder(spark, "approx_plate_screening")
    dataset = Dataset(spark, data_dir)
    plate_filter = overwrite_table(
        bloom.build_bloom_filter(dataset.automobiles, _PLATE),
        f"{output_dir}/plate_filter",
    )
    plate_counts = (
        dataset.tickets.dropna(subset=_PLATE)
        .groupBy(_PLATE)
        .agg(count("*").alias("tickets"))
    )
    return bloom.with_membership_flag(
        plate_counts, _PLATE, plate_filter, "maybe_registered"
    )
