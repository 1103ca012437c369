"""Data quality jobs: validate tickets and registers, publish valid tickets and quarantine rejects."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from citeflow.domain import registers, tickets
from citeflow.domain.dataset import Dataset
from citeflow.domain.quality_report import (
    build_quality_reports,
    get_rejected_tickets,
    compute_quality_counts,
)
from citeflow.functions.time_formats import (
    LOOSE_ISO_FORMAT,
    US_FORMAT,
    TimeFormat,
    with_iso_time,
)
from citeflow.functions.times import year_and_month
from citeflow.operators import rules
from citeflow.operators.joins import skew_safe_join
from citeflow.operators.rules import Rule
from citeflow.policy import DEFAULT_POLICY, Policy
from citeflow.reporting import report_tables
from citeflow.schemas import TICKET_FIELDS
from citeflow.sources.stored import overwrite_table
from citeflow.sources.workspace import materialize, new_folder


def validate_tickets(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check every ticket against the nine validation rules and flag failures without dropping rows.

    Also reports the quality score, the failure count per error message and five sample rejects.
    """
    checked_df = Dataset(spark, data_dir, policy).checked_tickets
    report_tables(
        build_quality_reports(
            checked_df, materialize(compute_quality_counts(checked_df, policy))
        )
    )
    return checked_df.select(*TICKET_FIELDS, "validation_errors", "is_valid")


def valid_tickets(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the tickets that pass all validation rules."""
    return Dataset(spark, data_dir, policy).valid_tickets.select(*TICKET_FIELDS)


def invalid_tickets(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the tickets that fail validation, with their rejection reasons."""
    return get_rejected_tickets(Dataset(spark, data_dir, policy).checked_tickets)


def quality_summary(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count total, valid and invalid tickets and compute the percentage that are valid."""
    return rules.summary(
        compute_quality_counts(Dataset(spark, data_dir).tickets, policy)
    )


def error_breakdown(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the tickets that violate each rule, most frequent error message first."""
    return rules.violation_breakdown(
        compute_quality_counts(Dataset(spark, data_dir).tickets, policy)
    )


def quarantine_invalid_tickets(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Overwrite the ``rejected_tickets`` table with the invalid tickets and their rejection reasons."""
    output_dir = output_dir or new_folder(spark, "quarantine_invalid_tickets")
    return overwrite_table(
        invalid_tickets(spark, data_dir, policy=policy),
        f"{output_dir}/rejected_tickets",
    )


def publish_valid_tickets(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Overwrite the ``valid_tickets`` table with valid tickets and fees, partitioned by year and month."""
    output_dir = output_dir or new_folder(spark, "publish_valid_tickets")
    valid_df = Dataset(spark, data_dir, policy).valid_tickets
    output_df = valid_df.select(*TICKET_FIELDS, "fee", *year_and_month("issued_on"))
    # Rebalance on the partition columns to avoid small files and split oversized months.
    partition_cols = ["year", "month"]
    return overwrite_table(
        output_df.hint("rebalance", *partition_cols),
        f"{output_dir}/valid_tickets",
        partition_cols,
    )


def validate_registers(
    spark: SparkSession,
    data_dir: str,
    *,
    people_rules: Sequence[Rule] | None = None,
    automobile_rules: Sequence[Rule] | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count the violations of each rule in the people and automobiles registers.

    Callers may override the default rules with their own, each a name and a condition.
    """
    dataset = Dataset(spark, data_dir, policy)

    def summarize_violations(
        table_name: str, df: DataFrame, table_rules: Sequence[Rule]
    ) -> DataFrame:
        counts = rules.violations_per_rule(rules.count_violations(df, table_rules))
        return counts.select(lit(table_name).alias("table_name"), "*")

    return summarize_violations(
        "people", dataset.people, people_rules or registers.people_rules(policy)
    ).unionByName(
        summarize_violations(
            "automobiles",
            dataset.automobiles,
            automobile_rules or registers.automobile_rules(policy),
        )
    )


def ticket_attrition(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report the ticket count and fee total remaining after validation and each lookup join.

    The officer, month and payer rankings each drop different tickets; this reconciles their totals.
    """
    dataset = Dataset(spark, data_dir, policy)

    def build_lookup_key(lookup_type: str, key_col: str) -> Column:
        return struct(lit(lookup_type).alias("lookup"), col(key_col).alias("key"))

    # Explode each ticket into one row per join key so a single scan serves both lookups.
    key_totals = (
        dataset.checked_tickets.select(
            inline(
                array(
                    build_lookup_key("officer", "officer_id"),
                    build_lookup_key("plate", "license_plate"),
                )
            ),
            "is_valid",
            isnotnull("issued_on").alias("is_dated"),
            "fee",
        )
        .groupBy("lookup", "key", "is_valid", "is_dated")
        .agg(count("*").alias("tickets"), F.sum("fee").alias("fees"))
    )
    known_keys = _known_keys(dataset)

    is_officer_lookup = col("lookup") == "officer"
    is_plate_lookup = col("lookup") == "plate"
    is_valid = col("is_valid")
    is_matched = isnotnull("has_owner")
    stage_filters = {
        "raw": is_officer_lookup,
        "valid": is_officer_lookup & is_valid,
        "dated": is_officer_lookup & is_valid & col("is_dated"),
        "known_officer": is_officer_lookup & is_valid & is_matched,
        "registered_plate": is_plate_lookup & is_valid & is_matched,
        "known_owner": is_plate_lookup & is_valid & col("has_owner"),
    }
    stage_totals = [
        struct(
            lit(stage).alias("stage"),
            *(
                zeroifnull(F.sum(when(condition, col(metric)))).alias(metric)
                for metric in ("tickets", "fees")
            ),
        )
        for stage, condition in stage_filters.items()
    ]
    joined_df = key_totals.join(known_keys, ["lookup", "key"], "left")
    return joined_df.agg(array(*stage_totals).alias("stages")).select(inline("stages"))


def _known_keys(dataset: Dataset) -> DataFrame:
    """Return distinct officer ids and registered plates, flagging plates with an owner in ``people``."""
    residents = registers.get_distinct_person_ids(
        dataset.people, "person_id"
    ).withColumn("is_resident", lit(True))
    vehicles = dataset.automobiles.select("license_plate", "person_id")
    plates = (
        skew_safe_join(vehicles, residents, "person_id", "left")
        .groupBy(col("license_plate").alias("key"))
        .agg((count("is_resident") > 0).alias("has_owner"))
    )
    officers = dataset.officer_ids.select(
        col("officer_id").alias("key"), lit(False).alias("has_owner")
    )
    return officers.withColumn("lookup", lit("officer")).unionByName(
        plates.withColumn("lookup", lit("plate"))
    )


def recover_ticket_times(
    spark: SparkSession,
    data_dir: str,
    *,
    formats: Sequence[TimeFormat] = (LOOSE_ISO_FORMAT, US_FORMAT),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Parse each ticket's timestamp with the first matching format and revalidate the ticket.

    Tickets with loosely formatted or locale-specific timestamps then get a month and are checked
    against the year rules. Also reports the ticket count per format and five sample rows. To parse
    timestamps this way in every job, add the formats to the policy.
    """
    raw_df = Dataset(spark, data_dir).tickets
    parsed_df = with_iso_time(raw_df, "ticket_time", formats).withColumn(
        "written", col("ticket_time")
    )
    # Map unparseable timestamps to "" so the rules treat them as unparseable rather than missing.
    normalized_df = parsed_df.withColumn(
        "ticket_time", coalesce("iso_time", when(isnotnull("written"), ""))
    )
    output_cols = (
        "id",
        col("written").alias("ticket_time"),
        "time_format",
        "issued_at",
        *year_and_month("issued_on"),
    )
    recovered_df = materialize(
        tickets.checked(normalized_df, policy).select(*output_cols, "is_valid")
    )
    format_counts = recovered_df.groupBy(
        coalesce("time_format", lit("unreadable")).alias("time_format")
    ).count()
    sample_df = recovered_df.orderBy(*map(asc_nulls_last, recovered_df.columns)).limit(
        5
    )
    report_tables(
        {
            "time_formats": format_counts.orderBy("time_format"),
            "validated_tickets": sample_df.drop("issued_at"),
        }
    )
    return recovered_df
