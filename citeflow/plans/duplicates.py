"""Detect duplicate records and measure their effect on totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    isnotnull,
    struct,
    unix_micros,
    when,
)

from citeflow.domain import registers
from citeflow.domain.dataset import Dataset
from citeflow.domain.tickets import (
    aggregate_ticket_totals,
    filter_with_time_of_day,
    filter_parseable_times,
)
from citeflow.operators.hot_keys import HotKeys
from citeflow.operators.joins import skew_safe_join
from citeflow.operators.ordered import build_ordered_groups, previous
from citeflow.policy import DEFAULT_POLICY, Policy
from citeflow.schemas import PERSON_FIELDS, TICKET_FIELDS
from citeflow.sources.workspace import materialize

_MICROS_PER_SECOND = 1_000_000


def dedupe_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the people table, adding a ``copies`` count and flagging ids with conflicting rows."""
    people_df = Dataset(spark, data_dir).people
    distinct_df = materialize(
        people_df.groupBy(*PERSON_FIELDS).agg(count("*").alias("copies"))
    )
    conflicts_df = (
        distinct_df.groupBy("id").agg(count("*").alias("rows")).where(col("rows") > 1)
    )
    return skew_safe_join(distinct_df, conflicts_df, "id", "left").select(
        *distinct_df.columns, isnotnull("rows").alias("id_conflict")
    )


def shared_name_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names shared by multiple ids, ignoring case and surrounding whitespace.

    A single birth date suggests a duplicate record; several suggest different people with the same name.
    """
    return (
        registers.normalize_names(Dataset(spark, data_dir).people)
        .groupBy("first_name", "last_name")
        .agg(
            count_distinct("id").alias("ids"),
            count_distinct("date_of_birth").alias("birth_dates"),
            F.min("id").alias("first_id"),
        )
        .where(col("ids") > 1)
    )


def duplicate_row_inflation(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List the owners whose fees are inflated by duplicate vehicle or people rows, with the excess amount."""
    dataset = Dataset(spark, data_dir, policy)
    vehicle_counts_df = dataset.automobiles.groupBy("license_plate", "person_id").agg(
        count("*").alias("rows")
    )
    plate_totals_df = aggregate_ticket_totals(dataset.valid_tickets, "license_plate")
    owner_totals_df = (
        skew_safe_join(
            vehicle_counts_df,
            plate_totals_df,
            "license_plate",
            left_hot=dataset.shared_plates,
        )
        .groupBy("person_id")
        .agg(
            F.sum(col("fees") * col("rows")).alias("fees_per_people_row"),
            F.sum("fees").alias("single_fees"),
        )
    )
    people_counts_df = dataset.people.groupBy(col("id").alias("person_id")).agg(
        count("*").alias("people_rows")
    )
    reported_fees = col("fees_per_people_row") * col("people_rows")
    return (
        owner_totals_df.join(people_counts_df, "person_id")
        .select(
            "person_id",
            "people_rows",
            reported_fees.alias("reported_fees"),
            "single_fees",
        )
        .withColumn("excess_fees", col("reported_fees") - col("single_fees"))
        .where(col("excess_fees") > 0)
    )


def repeated_ticket_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ticket ids delivered more than once, classified as an exact ``resend`` or a ``conflict``."""
    tickets_df = Dataset(spark, data_dir).tickets.dropna(subset="id")
    # Only hot ids benefit from pre-aggregation before the shuffle; for the rest it would cost a second shuffle.
    regular_df, hot_df = HotKeys(tickets_df, "id").split(tickets_df, "id")
    duplicates_df = _find_duplicate_ids(regular_df)
    return (
        duplicates_df
        if hot_df is None
        else duplicates_df.unionByName(_find_duplicate_ids(hot_df))
    )


def _find_duplicate_ids(tickets_df: DataFrame) -> DataFrame:
    versions_df = tickets_df.groupBy(*TICKET_FIELDS).agg(
        count("*").alias("copies"),
        F.min("delivered_at").alias("first"),
        F.max("delivered_at").alias("last"),
    )
    return (
        versions_df.groupBy("id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            when(count("*") == 1, "resend").otherwise("conflict").alias("kind"),
            F.min("first").alias("first_delivered_at"),
            F.max("last").alias("last_delivered_at"),
        )
        .where(col("copies") > 1)
    )


def double_issued_tickets(
    spark: SparkSession, data_dir: str, *, max_gap_seconds: int = 600
) -> DataFrame:
    """Find tickets issued within ``max_gap_seconds`` after one with a different id for the same plate.

    Each id is counted once per plate, at its earliest issue time. Date-only values are excluded.
    """
    dataset = Dataset(spark, data_dir)
    timed_df = filter_with_time_of_day(
        filter_parseable_times(dataset.tickets.dropna(subset=["id", "license_plate"]))
    )

    def get_earliest_per_id(tickets_df: DataFrame) -> DataFrame:
        return tickets_df.groupBy("license_plate", "id").agg(
            unix_micros(F.min("issued_at")).alias("micros")
        )

    plate_groups = build_ordered_groups(
        timed_df,
        "license_plate",
        ["micros", "id"],
        hot=dataset.busy_plates,
        condense=get_earliest_per_id,
    )
    gap_micros = col("micros") - col("before.micros")
    return (
        plate_groups.scan(before=previous(struct("id", "micros")))
        .rows.where(gap_micros <= max_gap_seconds * _MICROS_PER_SECOND)
        .select(
            "license_plate",
            "id",
            col("before.id").alias("previous_id"),
            floor(gap_micros / _MICROS_PER_SECOND).alias("gap_seconds"),
        )
    )
