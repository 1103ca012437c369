"""Reports on late-arriving tickets, corrections and data drift in ticket deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    date_diff,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from citeflow.domain import tickets
from citeflow.domain.dataset import Dataset
from citeflow.functions.times import utc_day, year_and_month
from citeflow.policy import DEFAULT_POLICY, Policy
from citeflow.schemas import TICKET_FIELDS
from citeflow.sources.workspace import materialize

_CORRECTABLE_FIELDS = [name for name in TICKET_FIELDS if name != "id"]
_WATCHED_FIELDS = (
    tickets.READING_COLUMN,
    "speed_limit",
    "school_zone_ind",
    "work_zone_ind",
)


def delivery_lag_by_month(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the share of each month's tickets delivered within a day, a week and thirty days.

    This indicates how long to wait before a month's count is final. Each id is counted once, using
    the earliest issue date and first delivery among its valid versions, so resends add no lag.
    """
    first_deliveries_df = (
        tickets.dated(Dataset(spark, data_dir).ticket_versions, policy)
        .groupBy("id")
        .agg(
            F.min("issued_on").alias("issued_on"),
            F.min("delivered_at").alias("delivered_at"),
        )
    )
    lag_days = date_diff(utc_day(col("delivered_at")), "issued_on")
    lag_thresholds = {"within_a_day": 1, "within_a_week": 7, "within_thirty_days": 30}
    return first_deliveries_df.groupBy(*year_and_month("issued_on")).agg(
        F.count("*").alias("tickets"),
        *(
            (count_if(lag_days <= days) / F.count("*")).alias(name)
            for name, days in lag_thresholds.items()
        ),
        F.max(lag_days).alias("longest_lag_days"),
    )


def correction_impact(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the corrected tickets per changed field, with their total fees before and after.

    Each id's first version is compared with its latest, and an invalid version has a fee of zero. A
    ticket is counted under every field that changed, and once under ``any``.
    """
    charge = when(col("is_valid"), col("fee")).otherwise(0).alias("charge")
    version = struct(*_CORRECTABLE_FIELDS, charge).alias("version")
    delivered_micros = unix_micros("delivered_at")
    # Break ties on delivery time by taking the greatest version, consistent with the upsert logic.
    corrected_df = (
        tickets.checked(Dataset(spark, data_dir).ticket_versions, policy)
        .select("id", delivered_micros.alias("moment"), version)
        .groupBy("id")
        .agg(
            F.max(struct(-col("moment"), "version"))["version"].alias("before"),
            F.max(struct("moment", "version"))["version"].alias("after"),
        )
        .where(col("before") != col("after"))
    )
    changed_fields = [
        when(~col("before")[name].eqNullSafe(col("after")[name]), name)
        for name in _CORRECTABLE_FIELDS
    ]
    return (
        corrected_df.withColumn("field", explode(array(lit("any"), *changed_fields)))
        .dropna(subset="field")
        .groupBy("field")
        .agg(
            F.count("*").alias("corrected_tickets"),
            F.sum("before.charge").alias("fees_before"),
            F.sum("after.charge").alias("fees_after"),
        )
    )


def detect_delivery_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Sequence[str] = _WATCHED_FIELDS,
    threshold: float = 0.1
) -> DataFrame:
    """Flag the fields whose distribution in a month's deliveries has drifted from the baseline of loaded tickets.

    Each value of a field, including null, is a category. ``distance`` is the total variation distance: the
    share of the month's tickets that would have to change category to match the baseline, from 0 (identical)
    to 1 (disjoint). ``unseen_tickets`` counts tickets whose value is not in the baseline. Rows are not validated.
    """
    dataset = Dataset(spark, data_dir)
    categories = array(
        *(
            struct(lit(name).alias("field"), col(name).cast("string").alias("value"))
            for name in fields
        )
    )
    baseline_df = (
        dataset.tickets.select(explode(categories).alias("class"))
        .groupBy("class")
        .agg(F.count("*").alias("known"))
    )
    baseline_size = dataset.tickets.count()
    delivered_df = materialize(
        dataset.ticket_batches.select(
            "delivered_at", explode("speeding_tickets").alias("ticket")
        )
        .where(isnotnull("delivered_at") & isnotnull("ticket") & lit(baseline_size > 0))
        .select(*year_and_month(utc_day(col("delivered_at"))), "ticket.*")
        .select("year", "month", explode(categories).alias("class"))
        .groupBy("year", "month", "class")
        .count()
    )
    group_cols = ["year", "month", col("class.field").alias("field")]
    # The date range keeps the totals small enough to broadcast, and a category has at most one row per month.
    monthly_totals_df = delivered_df.groupBy(*group_cols).agg(
        F.sum("count").alias("tickets")
    )
    comparison_df = delivered_df.join(baseline_df, "class", "left").select(
        *group_cols, "count", "known"
    )

    # Use exact integer arithmetic so that rounding cannot push a distance equal to the threshold over it.
    count, tickets_in_month = (
        col(name).cast("decimal(19)") for name in ("count", "tickets")
    )
    excess = greatest(
        count * baseline_size - tickets_in_month * zeroifnull("known"), lit(0)
    )
    distance = F.sum(excess).cast("double") / F.max(
        tickets_in_month * baseline_size
    ).cast("double")
    return (
        comparison_df.join(broadcast(monthly_totals_df), ["year", "month", "field"])
        .groupBy("year", "month", "field", "tickets")
        .agg(
            F.sum(when(isnull("known"), col("count")).otherwise(0)).alias(
                "unseen_tickets"
            ),
            distance.alias("distance"),
        )
        .withColumn("drifted", col("distance") > threshold)
    )
