"""Detect periods in which an officer's radar is faulty.

A baseline is fitted on the readings of all officers. Each officer's working days are then scored
with a log-likelihood ratio (the evidence) for each fault type. A faulty period is a run of days
over which the evidence accumulates (the two-sided form of Page's CUSUM test).
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    signum,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from citeflow.domain.dataset import Dataset
from citeflow.domain.readings import (
    HOUR_FACTOR,
    ROAD_FACTOR,
    fit_reading_model,
    with_hour,
)
from citeflow.domain.tickets import READING_COLUMN, has_plausible_reading
from citeflow.policy import DEFAULT_POLICY, Policy
from citeflow.reporting import report
from citeflow.sources.workspace import materialize, materialize_and_measure

# Fault model assumptions: the share of readings a fault corrupts, or its mean shift in standard
# deviations. Z-scores are clipped to limit the influence of any single reading.
_FAULTY_INVALID_SHARE = 0.9
_MEAN_SHIFT = 1.25
_CLIP_LIMIT = 2.5


class _Baseline(NamedTuple):
    """Baseline statistics for a working radar."""

    implausible_share: float
    commonest_share: float
    deviation_mph: float


def detect_faulty_radar_periods(
    spark: SparkSession,
    data_dir: str,
    *,
    min_evidence: float = 12.0,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """List each officer's periods of unreliable readings, with the fault type.

    The fault is ``implausible`` for missing or out-of-range readings, ``stuck`` for one repeated
    value, and ``reads_high`` or ``reads_low`` for bias from the expected reading for the road and
    hour. A period is reported if its likelihood ratio, faulty versus working radar, is at least
    ``exp(min_evidence)``.
    """
    readings, baseline = _fit_baseline(Dataset(spark, data_dir, policy))
    report(
        f"Normally {baseline.implausible_share:.1%} of the readings are implausible, and the others"
        f" stray from what is expected by {baseline.deviation_mph:.1f} mph"
    )
    daily_evidence = _evidence_per_day(readings, baseline)
    return (
        _detect_faulty_days(daily_evidence, min_evidence)
        .groupBy("officer_id", "fault", "period")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("tickets").alias("tickets"),
            F.sum("bad_readings").alias("bad_readings"),
            try_divide(F.sum("excess"), F.sum("good_readings")).alias(
                "mean_excess_mph"
            ),
            F.sum("evidence").alias("evidence"),
        )
        .where(col("evidence") >= min_evidence)
        .drop("period")
    )


def _fit_baseline(dataset: Dataset) -> tuple[DataFrame, _Baseline]:
    """Return each ticket's residual (``excess``, null for implausible readings) and the baseline."""
    plausible_reading = when(has_plausible_reading(dataset.policy), col(READING_COLUMN))
    tickets = materialize(
        with_hour(dataset.dated_tickets).select(
            "officer_id",
            col("issued_on").alias("day"),
            *ROAD_FACTOR,
            *HOUR_FACTOR,
            plausible_reading.alias(READING_COLUMN),
        )
    )
    model = fit_reading_model(
        tickets.dropna(subset=READING_COLUMN), [ROAD_FACTOR, HOUR_FACTOR], fallback=0.0
    )
    residual = col(READING_COLUMN) - col("expected_mph")
    readings, metrics = materialize_and_measure(
        model.predict(tickets).select(
            "officer_id", "day", READING_COLUMN, residual.alias("excess")
        ),
        tickets=F.count("*"),
        good=F.count(READING_COLUMN),
        deviation=stddev_pop("excess"),
    )
    mode_count = (
        readings.dropna().groupBy(READING_COLUMN).count().agg(F.max("count")).first()[0]
        or 0
    )

    def estimate_share(count: int, total: int) -> float:
        # Laplace smoothing avoids zero; the cap keeps the baseline distinguishable from a fault.
        return min((count + 1) / (total + 2), 0.5)

    return readings, _Baseline(
        implausible_share=estimate_share(
            metrics["tickets"] - metrics["good"], metrics["tickets"]
        ),
        commonest_share=estimate_share(mode_count, metrics["good"]),
        deviation_mph=max(metrics["deviation"] or 0.0, 1.0),
    )


def _share_log_likelihood_ratio(
    anomalous_count: Column, normal_count: Column, baseline_share: float
) -> Column:
    return anomalous_count * math.log(
        _FAULTY_INVALID_SHARE / baseline_share
    ) + normal_count * math.log((1 - _FAULTY_INVALID_SHARE) / (1 - baseline_share))


def _evidence_per_day(readings: DataFrame, baseline: _Baseline) -> DataFrame:
    """Return the log-likelihood ratio (``evidence``) for each officer, working day and ``fault``."""
    z_score = col("excess") / baseline.deviation_mph
    clipped_z_score = when(
        F.abs(z_score) > _CLIP_LIMIT, signum(z_score) * _CLIP_LIMIT
    ).otherwise(z_score)
    daily_stats = (
        readings.groupBy("officer_id", "day", READING_COLUMN)
        .agg(
            F.count("*").alias("tickets"),
            F.count(READING_COLUMN).alias("good"),
            F.sum("excess").alias("excess"),
            F.sum(clipped_z_score).alias("drift"),
        )
        .groupBy("officer_id", "day")
        .agg(
            F.sum("tickets").alias("tickets"),
            F.sum("good").alias("good_readings"),
            F.max("good").alias("commonest"),
            F.sum("excess").alias("excess"),
            zeroifnull(F.sum("drift")).alias("drift"),
        )
        .withColumn("bad_readings", col("tickets") - col("good_readings"))
    )
    plausible_count = col("good_readings")
    mode_count = col("commonest")
    drift = col("drift")
    repeat_count = greatest(mode_count - 1, lit(0))
    implausible_score = _share_log_likelihood_ratio(
        col("bad_readings"), plausible_count, baseline.implausible_share
    )
    stuck_score = _share_log_likelihood_ratio(
        repeat_count, plausible_count - mode_count, baseline.commonest_share
    )

    def score_mean_shift(z_score_sum: Column) -> Column:
        # A stuck or implausible radar also looks biased, so cap the score to avoid reporting a second fault.
        score = _MEAN_SHIFT * (z_score_sum - plausible_count * _MEAN_SHIFT / 2)
        return when(
            greatest(implausible_score, stuck_score) > 0, least(score, lit(0.0))
        ).otherwise(score)

    evidence_by_fault = {
        "implausible": implausible_score,
        "stuck": stuck_score,
        "reads_high": score_mean_shift(drift),
        "reads_low": score_mean_shift(-drift),
    }
    fault_structs = [
        struct(lit(fault).alias("fault"), score.alias("evidence"))
        for fault, score in evidence_by_fault.items()
    ]
    return daily_stats.select("*", inline(array(*fault_structs)))


def _detect_faulty_days(daily_evidence: DataFrame, min_evidence: float) -> DataFrame:
    """Return the faulty days, with each consecutive run labelled by ``period``.

    A day is faulty if its forward and backward CUSUM scores are both positive and its own evidence
    exceeds ``-min_evidence``. Window partitions are bounded: each officer and fault has at most one
    row per day in the policy's year range.
    """
    forward_window = Window.partitionBy("officer_id", "fault").orderBy("day")
    backward_window = Window.partitionBy("officer_id", "fault").orderBy(desc("day"))
    running_total = col("total")
    evidence = col("evidence")
    forward_cusum = running_total - F.min(running_total - evidence).over(forward_window)
    backward_cusum = F.max(running_total).over(backward_window) - (
        running_total - evidence
    )
    is_faulty = (forward_cusum > 0) & (backward_cusum > 0) & (evidence > -min_evidence)
    return (
        daily_evidence.withColumn("total", F.sum("evidence").over(forward_window))
        .withColumn("is_faulty", is_faulty)
        .withColumn("period", count_if(~col("is_faulty")).over(forward_window))
        .where("is_faulty")
    )
