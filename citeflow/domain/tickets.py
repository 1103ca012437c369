"""Timestamp parsing, validation and fee calculation for tickets.

A ticket is *valid* if it passes all nine rules, *dated* if it is valid and has a parseable timestamp,
and *timed* if that timestamp also has a time of day. An unparseable timestamp does not fail validation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, when

from citeflow.functions import times
from citeflow.functions.fees import fee
from citeflow.functions.time_formats import with_iso_time
from citeflow.operators.rules import Rule, apply_rules, passes, required
from citeflow.operators.versions import deduplicate_mostly_unique
from citeflow.policy import Policy

READING_COLUMN = "recorded_mph_over_limit"
TIME_COLUMN = "ticket_time"

# Columns needed to manually identify and fix a rejected ticket.
REJECT_COLUMNS = (
    "id",
    "license_plate",
    READING_COLUMN,
    "speed_limit",
    TIME_COLUMN,
    "validation_errors",
)


def ticket_rules(policy: Policy) -> list[Rule]:
    """Return the nine ticket validation rules."""
    too_early = times.is_before_year(TIME_COLUMN, policy.first_year)
    too_late = times.is_after_year(TIME_COLUMN, policy.as_of.year)
    # Error messages are reported in this order.
    return [
        required("id", "Missing ticket ID"),
        required("license_plate", "Missing license plate"),
        required("officer_id", "Missing officer ID"),
        required("speed_limit", "Missing speed limit"),
        required(TIME_COLUMN, "Missing timestamp"),
        Rule(f"Invalid year (before {policy.first_year})", too_early),
        Rule("Invalid future date", too_late),
        required("school_zone_ind", "Missing school zone indicator"),
        required("work_zone_ind", "Missing work zone indicator"),
    ]


def with_recovered_times(tickets: DataFrame, policy: Policy) -> DataFrame:
    """Normalize otherwise unparseable timestamps to strict ISO using the policy's time formats."""
    if not policy.time_formats:
        return tickets
    normalized_time = when(
        times.is_parseable_time(TIME_COLUMN), col(TIME_COLUMN)
    ).otherwise(coalesce("iso_time", TIME_COLUMN))
    return (
        with_iso_time(tickets, TIME_COLUMN, policy.time_formats)
        .withColumn(TIME_COLUMN, normalized_time)
        .select(tickets.columns)
    )


def with_issue_time(tickets: DataFrame) -> DataFrame:
    """Add the timestamp ``issued_at`` and the local date ``issued_on``, both null if unparseable."""
    issued_on = when(
        times.is_parseable_time(TIME_COLUMN), times.extract_local_date(TIME_COLUMN)
    )
    return tickets.withColumns(
        {"issued_at": times.try_parse_timestamp(TIME_COLUMN), "issued_on": issued_on}
    )


def filter_parseable_times(tickets: DataFrame) -> DataFrame:
    """Keep tickets with a parseable timestamp and add ``issued_at`` and ``issued_on``."""
    # Filtering the result of with_issue_time would make Spark evaluate the regex twice.
    return tickets.where(times.is_parseable_time(TIME_COLUMN)).withColumns(
        {
            "issued_at": times.parse_timestamp(TIME_COLUMN),
            "issued_on": times.extract_local_date(TIME_COLUMN),
        }
    )


def with_fee(tickets: DataFrame, policy: Policy) -> DataFrame:
    """Add the ``fee`` column based on the policy's fee schedule."""
    zone_flags = col("school_zone_ind"), col("work_zone_ind")
    return tickets.withColumn("fee", fee(*zone_flags, policy.fees))


def checked(tickets: DataFrame, policy: Policy) -> DataFrame:
    """Return all tickets with issue time, fee, ``validation_errors`` and ``is_valid``."""
    tickets = with_recovered_times(tickets, policy)
    return apply_rules(with_fee(with_issue_time(tickets), policy), ticket_rules(policy))


def valid(tickets: DataFrame, policy: Policy) -> DataFrame:
    """Return the tickets that pass all validation rules, with issue time and fee."""
    tickets = with_recovered_times(tickets, policy)
    return with_fee(
        with_issue_time(tickets.where(passes(ticket_rules(policy)))), policy
    )


def dated(tickets: DataFrame, policy: Policy) -> DataFrame:
    """Return valid tickets with a parseable timestamp. Their UTC dates are within the policy's years."""
    tickets = with_recovered_times(tickets, policy)
    return with_fee(
        filter_parseable_times(tickets.where(passes(ticket_rules(policy)))), policy
    )


def filter_with_time_of_day(tickets: DataFrame) -> DataFrame:
    """Keep tickets whose timestamp has a time of day. Assumes all timestamps are parseable."""
    return tickets.where(times.has_clock(TIME_COLUMN))


def get_latest_tickets(ticket_versions: DataFrame) -> DataFrame:
    """Deduplicate tickets by ID, keeping the latest by ``delivered_at``. Null IDs are dropped."""
    return deduplicate_mostly_unique(
        ticket_versions.dropna(subset="id"), "id", "delivered_at"
    )


def has_plausible_reading(policy: Policy) -> Column:
    """Check that the radar reading is non-null and within the policy's bounds. Never returns null."""
    return isnotnull(READING_COLUMN) & col(READING_COLUMN).between(
        policy.min_reading, policy.max_reading
    )


def aggregate_ticket_totals(
    tickets_with_fees: DataFrame, *keys: Column | str
) -> DataFrame:
    """Compute the number of ``tickets`` and the sum of their ``fees`` per group."""
    return tickets_with_fees.groupBy(*keys).agg(
        count("*").alias("tickets"), F.sum("fee").alias("fees")
    )
