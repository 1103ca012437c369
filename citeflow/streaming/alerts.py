"""Streaming alerts for data quality, faulty radars and repeat offenders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    sort_array,
    struct,
    window,
    year,
)

from citeflow.domain import tickets
from citeflow.functions.times import utc_day
from citeflow.operators.ranking import top_k_per_group
from citeflow.policy import DEFAULT_POLICY, Policy
from citeflow.sources.stored import StoredTable
from citeflow.sources.tables import stream_table
from citeflow.sources.workspace import materialize, new_folder
from citeflow.streaming.runner import for_each_batch, upsert_aggregates

_PLATE_YEAR_KEY = ["license_plate", "year"]
_FIRST_TICKETS_SCHEMA = "license_plate string, year int, firsts array<struct<delivered_at:timestamp,id:string>>"
_ALERTS_SCHEMA = (
    "license_plate string, year int, ticket_id string, alerted_at timestamp"
)


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    min_score: int = 90,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Update the ``daily_quality`` table, flagging days that score below ``min_score``.

    The score is the percentage of valid tickets among those delivered on a UTC day.
    """
    output_dir = output_dir or new_folder(spark, "stream_quality_monitor")
    validated_df = tickets.checked(
        stream_table(spark, data_dir, "tickets", files_per_batch), policy
    )
    total_count = count("*")
    valid_count = count_if("is_valid")
    scores_df = validated_df.groupBy(utc_day(col("delivered_at")).alias("day")).agg(
        total_count.alias("total_records"),
        (total_count - valid_count).alias("invalid_records"),
        (100 * valid_count / total_count).alias("quality_score"),
        (100 * valid_count < min_score * total_count).alias("alert"),
    )
    return upsert_aggregates(scores_df, output_dir, "daily_quality", ["day"])


def stream_radar_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    period_days: int = 7,
    min_tickets: int = 5,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Alert when most readings that an officer delivers within a sliding window are implausible.

    A window starts at every UTC midnight. Late-arriving plausible readings can clear an alert, so
    the ``radar_alerts`` table has an ``active`` flag. Only active alerts are returned.
    """
    output_dir = output_dir or new_folder(spark, "stream_radar_alerts")
    stream_df = stream_table(spark, data_dir, "tickets", files_per_batch).dropna(
        subset="officer_id"
    )
    total_count = col("tickets")
    bad_count = col("bad_readings")
    windowed_df = (
        stream_df.withColumn("is_bad", ~tickets.has_plausible_reading(policy))
        .groupBy("officer_id", window("delivered_at", f"{period_days} days", "1 day"))
        .agg(count("*").alias("tickets"), count_if("is_bad").alias("bad_readings"))
        # Counts only increase, so a window below these thresholds has never triggered an alert.
        .where((total_count >= min_tickets) & (2 * bad_count > min_tickets))
        .select(
            "officer_id",
            col("window.start").alias("period_start"),
            total_count,
            bad_count,
            (2 * bad_count > total_count).alias("active"),
        )
    )
    alerts_df = upsert_aggregates(
        windowed_df, output_dir, "radar_alerts", ["officer_id", "period_start"]
    )
    return alerts_df.where("active").drop("active")


def stream_third_ticket_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    strikes: int = 3,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Upsert one row into the ``alerts`` table for each plate and year with at least ``strikes`` tickets.

    Tickets are deduplicated by ID, keeping the earliest delivery. The only state needed is the earliest
    ``strikes`` IDs, stored in the ``first_tickets`` table. If an earlier ticket arrives late, the alert is updated.
    """
    output_dir = output_dir or new_folder(spark, "stream_third_ticket_alerts")
    state_table = StoredTable(
        spark, f"{output_dir}/first_tickets", _FIRST_TICKETS_SCHEMA, _PLATE_YEAR_KEY
    )
    alerts_table = StoredTable(
        spark, f"{output_dir}/alerts", _ALERTS_SCHEMA, _PLATE_YEAR_KEY
    )
    triggering_ticket = get("firsts", strikes - 1)

    def update_alerts(batch_df: DataFrame, version: int) -> None:
        incoming_df = materialize(_earliest_tickets(batch_df, strikes))
        existing_df = state_table.matching(incoming_df).select(
            *_PLATE_YEAR_KEY, inline("firsts")
        )
        merged_df = materialize(
            _earliest_tickets(incoming_df.unionByName(existing_df), strikes)
            .groupBy(*_PLATE_YEAR_KEY)
            .agg(sort_array(collect_list(struct("delivered_at", "id"))).alias("firsts"))
        )
        state_table.apply(merged_df, version)
        alerts_df = merged_df.where(triggering_ticket.isNotNull()).select(
            *_PLATE_YEAR_KEY,
            triggering_ticket["id"].alias("ticket_id"),
            triggering_ticket["delivered_at"].alias("alerted_at"),
        )
        alerts_table.apply(alerts_df, version)

    dated_df = tickets.dated(
        stream_table(spark, data_dir, "tickets", files_per_batch), policy
    )
    deliveries_df = dated_df.select(
        "license_plate", year("issued_on").alias("year"), "id", "delivered_at"
    )
    for_each_batch(deliveries_df, f"{output_dir}/checkpoints/alerts", update_alerts)
    return alerts_table.read()


def _earliest_tickets(deliveries_df: DataFrame, k: int) -> DataFrame:
    """Return the first ``k`` distinct ticket IDs delivered per plate and year, with their earliest delivery times."""
    deduplicated_df = deliveries_df.groupBy(*_PLATE_YEAR_KEY, "id").agg(
        F.min("delivered_at").alias("delivered_at")
    )
    return top_k_per_group(
        deduplicated_df, _PLATE_YEAR_KEY, ["delivered_at", "id"], k
    ).drop("rank")
