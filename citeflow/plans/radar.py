"""Radar reading checks: range validation, percentiles, outliers, stuck devices and calibration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    isnull,
    lit,
    percentile,
    struct,
    try_divide,
    when,
)

from citeflow.domain.dataset import Dataset
from citeflow.domain.readings import ROAD_FACTOR
from citeflow.domain.tickets import (
    READING_COLUMN,
    has_plausible_reading,
    filter_with_time_of_day,
    filter_parseable_times,
)
from citeflow.operators.effects import fit_crossed_effects
from citeflow.operators.joins import skew_safe_join
from citeflow.operators.ordered import (
    build_ordered_groups,
    previous,
    running_sum,
    weighted_median,
)
from citeflow.policy import DEFAULT_POLICY, Policy
from citeflow.sources.workspace import materialize, materialize_and_measure


def check_radar_readings(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List tickets that pass validation but have an implausible reading or an unparseable timestamp.

    The plausible range is set by the policy's ``min_reading`` and ``max_reading``.
    """
    reading = col(READING_COLUMN)
    status = (
        when(reading.isNull(), "missing")
        .when(reading < policy.min_reading, "too_low")
        .when(reading > policy.max_reading, "too_high")
        .otherwise("ok")
    )
    return (
        Dataset(spark, data_dir, policy)
        .valid_tickets.where(~has_plausible_reading(policy) | isnull("issued_on"))
        .select(
            "id",
            "officer_id",
            READING_COLUMN,
            "ticket_time",
            status.alias("reading_status"),
            isnull("issued_on").alias("time_unreadable"),
        )
    )


def reading_percentiles(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the exact mean, median, 85th and 99th percentile reading per speed limit and zone."""
    quantiles = {"p50": 0.5, "p85": 0.85, "p99": 0.99}
    # Each group has one row per distinct plausible reading, so exact percentiles need little memory.
    histogram = (
        Dataset(spark, data_dir, policy)
        .valid_tickets.where(has_plausible_reading(policy))
        .groupBy(*ROAD_FACTOR, READING_COLUMN)
        .agg(count("*").alias("n"))
    )
    percentiles = percentile(READING_COLUMN, list(quantiles.values()), col("n"))
    return histogram.groupBy(*ROAD_FACTOR).agg(
        F.sum("n").alias("readings"),
        (F.sum(col(READING_COLUMN) * col("n")) / F.sum("n")).alias("mean_mph"),
        *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
    )


def radar_reading_outliers(
    spark: SparkSession, data_dir: str, *, deviations: float = 5
) -> DataFrame:
    """Find outlier readings per speed limit using the median absolute deviation (MAD), not fixed bounds.

    An outlier is more than ``deviations`` MADs from the median. The MAD is floored at 1 mph.
    """
    limit_col = "speed_limit"
    tickets = Dataset(spark, data_dir).tickets.select(
        "id", "officer_id", limit_col, READING_COLUMN
    )
    tickets = tickets.dropna(subset=[limit_col, READING_COLUMN])
    histogram = materialize(
        tickets.groupBy(limit_col, READING_COLUMN).agg(count("*").alias("n"))
    )

    medians = weighted_median(histogram, limit_col, READING_COLUMN, "n").toDF(
        limit_col, "median_mph"
    )
    deviation = F.abs(col(READING_COLUMN) - col("median_mph"))
    reading_deviations = materialize(
        skew_safe_join(histogram, medians, limit_col).withColumn("deviation", deviation)
    )
    deviation_histogram = reading_deviations.groupBy(limit_col, "deviation").agg(
        F.sum("n").alias("n")
    )
    mads = weighted_median(deviation_histogram, limit_col, "deviation", "n").toDF(
        limit_col, "mad"
    )

    outlier_readings = materialize(
        skew_safe_join(reading_deviations, mads, limit_col)
        .where(col("deviation") > deviations * greatest("mad", lit(1.0)))
        .select(limit_col, READING_COLUMN, "median_mph", "mad")
    )
    outlier_tickets = skew_safe_join(
        tickets, outlier_readings, [limit_col, READING_COLUMN]
    )
    return outlier_tickets.select(*tickets.columns, "median_mph", "mad")


def stuck_radar_runs(
    spark: SparkSession, data_dir: str, *, min_tickets: int = 5
) -> DataFrame:
    """Find runs of at least ``min_tickets`` consecutive identical readings for each officer."""
    if min_tickets < 2:
        raise ValueError("A run has at least two tickets")
    dataset = Dataset(spark, data_dir)
    timestamped_tickets = filter_with_time_of_day(
        filter_parseable_times(
            dataset.tickets.dropna(subset=["id", "officer_id", READING_COLUMN])
        )
    )
    order_cols = ["issued_at", "id", "reading"]
    readings = timestamped_tickets.withColumnRenamed(READING_COLUMN, "reading").select(
        "officer_id", *order_cols
    )
    is_repeat = col("reading").eqNullSafe(col("before.reading"))
    with_run_ids = (
        build_ordered_groups(
            readings,
            "officer_id",
            order_cols,
            hot=dataset.busy_officers,
            condense=DataFrame.distinct,
        )
        .scan(before=previous(struct("reading", "issued_at")))
        .scan(run=running_sum((~is_repeat).cast("int")))
    )
    # Aggregate only the repeats: they are rare, and their lagged values cover each run's first row.
    return (
        with_run_ids.rows.where(is_repeat)
        .groupBy("officer_id", "run", "reading")
        .agg(
            F.min("before.issued_at").alias("run_start"),
            F.max("issued_at").alias("run_end"),
            (count("*") + 1).alias("tickets"),
        )
        .where(col("tickets") >= min_tickets)
        .drop("run")
    )


def officer_radar_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    penalty: float = 5.0,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate each officer's radar bias, controlling for speed limit and license plate.

    Ridge regression decomposes each reading's residual from its speed limit's mean into an officer
    effect and a plate effect. ``adjusted_mph`` is the overall mean plus the officer effect. A raw
    ``mean_mph`` far above it reflects the roads and drivers patrolled, not device bias.
    """
    key_cols = ["officer_id", "license_plate", "speed_limit"]
    readings = (
        Dataset(spark, data_dir)
        .tickets.dropna(subset=key_cols)
        .where(has_plausible_reading(policy))
    )
    limit_totals, overall_stats = materialize_and_measure(
        readings.groupBy("speed_limit").agg(
            count("*").alias("n"), F.sum(READING_COLUMN).alias("mph")
        ),
        mean=try_divide(F.sum("mph"), F.sum("n")),
    )
    limit_means = limit_totals.select(
        "speed_limit", (col("mph") / col("n")).alias("usual_mph")
    )
    pair_residuals = (
        skew_safe_join(
            readings.select(*key_cols, READING_COLUMN), limit_means, "speed_limit"
        )
        .groupBy(
            col("officer_id").alias("subject"), col("license_plate").alias("partner")
        )
        .agg(
            count("*").alias("n"),
            F.sum(col(READING_COLUMN) - col("usual_mph")).alias("y"),
        )
    )
    officer_effects = fit_crossed_effects(pair_residuals, penalty).toDF(
        "officer_id", "effect"
    )
    return (
        readings.groupBy("officer_id")
        .agg(count("*").alias("readings"), avg(READING_COLUMN).alias("mean_mph"))
        .join(officer_effects, "officer_id")
        .withColumn("adjusted_mph", col("effect") + lit(overall_stats["mean"]))
        .drop("effect")
    )
