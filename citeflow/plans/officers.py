"""Reports on police officers: ticket volume, rankings, shifts and data quality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping,
    lag,
    least,
    lit,
    percentile,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from citeflow.domain import questions
from citeflow.domain.dataset import Dataset
from citeflow.domain.tickets import (
    READING_COLUMN,
    has_plausible_reading,
    filter_with_time_of_day,
)
from citeflow.functions.times import SECONDS_PER_HOUR, period_number, year_and_month
from citeflow.operators.joins import skew_safe_join, materialize_unless_broadcastable
from citeflow.operators.ranking import top_k_per_group, with_rank
from citeflow.policy import DEFAULT_POLICY, Policy
from citeflow.sources.workspace import materialize


def list_officers(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the police officers in the people table. Variant spellings of the profession are excluded."""
    return Dataset(spark, data_dir, policy).officers


def tickets_per_officer(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the valid tickets that each police officer issued."""
    dataset = Dataset(spark, data_dir, policy)
    return questions.count_per_officer(dataset.valid_tickets, dataset.officers)


def top_officer(
    spark: SparkSession, data_dir: str, *, k: int = 1, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the top ``k`` police officers by number of valid tickets issued."""
    officer_counts = tickets_per_officer(spark, data_dir, policy=policy)
    return questions.rank_top_officers(officer_counts, k).drop("rank")


def top_officers_per_month(
    spark: SparkSession, data_dir: str, *, k: int = 3, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank each month's top ``k`` officers, including ties, with their share of the month's tickets."""
    dataset = Dataset(spark, data_dir, policy)
    month_cols = ["year", "month"]
    monthly_counts = materialize(
        dataset.dated_tickets.groupBy(*year_and_month("issued_on"), "officer_id")
        .agg(count("*").alias("ticket_count"))
        .join(dataset.officer_ids, "officer_id", "left_semi")
    )
    # Safe to broadcast: at most one row per month in the policy's year range.
    month_totals = broadcast(
        monthly_counts.groupBy(*month_cols).agg(F.sum("ticket_count").alias("total"))
    )
    top_officers = top_k_per_group(
        monthly_counts, month_cols, [desc("ticket_count")], k, keep_ties=True
    )
    share = col("ticket_count") / col("total")
    return top_officers.join(month_totals, month_cols).select(
        *month_cols, "officer_id", "ticket_count", "rank", share.alias("share")
    )


def officer_scorecard(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per police officer with volume, data quality, fee and radar reading metrics."""
    dataset = Dataset(spark, data_dir, policy)
    is_valid = col("is_valid")
    is_plausible = has_plausible_reading(policy)
    tickets = dataset.checked_tickets.withColumns(
        {
            "day": when(is_valid, col("issued_on")),
            "reading": when(is_valid & is_plausible, col(READING_COLUMN)),
        }
    )
    # Grouping sets aggregate by day and by reading in a single scan. The date range and the plausible
    # reading range bound their cardinality, so even the busiest officer has few groups.
    partial_aggs = tickets.groupingSets(
        [["officer_id", "day"], ["officer_id", "reading"]],
        "officer_id",
        "day",
        "reading",
    ).agg(
        (grouping("day") == 0).alias("is_day_cell"),
        count("*").alias("tickets"),
        count_if(is_valid).alias("valid_tickets"),
        count_if(~is_plausible).alias("bad_readings"),
        F.sum(when(is_valid, col("fee"))).alias("total_fees"),
    )
    sum_cols = ["tickets", "valid_tickets", "bad_readings", "total_fees"]
    metrics = partial_aggs.groupBy("officer_id").agg(
        *(F.sum(when(col("is_day_cell"), col(name))).alias(name) for name in sum_cols),
        count("day").alias("active_days"),
        percentile("reading", 0.5, col("tickets")).alias("median_mph"),
    )
    return dataset.officer_ids.join(metrics, "officer_id", "left").fillna(
        0, [*sum_cols, "active_days"]
    )


def officer_shifts(
    spark: SparkSession,
    data_dir: str,
    *,
    max_gap_seconds: int = 2 * SECONDS_PER_HOUR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Sessionize tickets into shifts: a gap longer than ``max_gap_seconds`` starts a new shift."""
    tickets = filter_with_time_of_day(Dataset(spark, data_dir, policy).dated_tickets)
    # A time bucket of max_gap_seconds cannot contain a shift boundary, so pre-aggregate by bucket.
    # The window then sorts at most one row per officer and bucket in the policy's year range.
    time_buckets = tickets.groupBy(
        "officer_id", period_number("issued_at", max_gap_seconds).alias("slot")
    ).agg(
        F.min("issued_at").alias("first"),
        F.max("issued_at").alias("last"),
        count("*").alias("tickets"),
        F.sum("fee").alias("fees"),
    )
    officer_window = Window.partitionBy("officer_id").orderBy("slot")
    gap_micros = unix_micros("first") - unix_micros(lag("last").over(officer_window))
    return (
        time_buckets.withColumn(
            "starts_shift", gap_micros > max_gap_seconds * 1_000_000
        )
        .withColumn("shift", count_if("starts_shift").over(officer_window))
        .groupBy("officer_id", "shift")
        .agg(
            F.min("first").alias("shift_start"),
            F.max("last").alias("shift_end"),
            F.sum("tickets").alias("tickets"),
            F.sum("fees").alias("total_fees"),
        )
        .drop("shift")
    )


def officers_ticketed_as_owners(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank officers by the number of tickets issued to their own vehicles."""
    dataset = Dataset(spark, data_dir, policy)
    plate_col = "license_plate"
    issuer_id = col("officer_id")
    officers = materialize_unless_broadcastable(dataset.officer_ids).toDF("person_id")
    officer_plates = materialize_unless_broadcastable(
        skew_safe_join(
            dataset.ownerships,
            officers,
            "person_id",
            "left_semi",
            left_hot=dataset.fleet_owners,
        )
    )
    tickets = dataset.valid_tickets.select(plate_col, "officer_id", "fee")
    # Rows with an officer_id are per-issuer subtotals; rows with a null officer_id are plate totals.
    plate_totals = (
        skew_safe_join(
            tickets,
            officer_plates.select(plate_col).distinct(),
            plate_col,
            "left_semi",
            left_hot=dataset.busy_plates,
        )
        .groupingSets([[plate_col], [plate_col, "officer_id"]], plate_col, "officer_id")
        .agg(count("*").alias("tickets"), F.sum("fee").alias("fees"))
        .select(struct(plate_col, issuer_id).alias("cell"), "tickets", "fees")
    )
    lookup_keys = officer_plates.withColumn(
        "officer_id", explode(array(lit(None), "person_id"))
    ).select(
        struct(plate_col, issuer_id).alias("cell"),
        "person_id",
        issuer_id.isNotNull().alias("is_own"),
    )
    is_self_issued = col("is_own")
    owner_totals = (
        skew_safe_join(lookup_keys, plate_totals, "cell")
        .groupBy("person_id")
        .agg(
            F.sum(when(~is_self_issued, col("tickets"))).alias("tickets_received"),
            F.sum(when(~is_self_issued, col("fees"))).alias("total_fees"),
            F.sum(when(is_self_issued, col("tickets")).otherwise(0)).alias(
                "self_issued"
            ),
        )
    )
    return with_rank(owner_totals, "tickets_received")


def audit_sample_per_officer(
    spark: SparkSession, data_dir: str, *, size: int = 20, seed: int = 42
) -> DataFrame:
    """Draw a stratified audit sample of up to ``size`` ticket ids per officer, with sampling weights.

    The ids with the lowest seeded hash are selected, so the sample is deterministic.
    """
    tickets = Dataset(spark, data_dir).tickets
    distinct_tickets = materialize(
        tickets.select("officer_id", "id").dropna().distinct()
    )
    officer_counts = distinct_tickets.groupBy("officer_id").agg(
        count("*").alias("officer_tickets")
    )
    sample_hash = xxhash64(lit(seed), "officer_id", "id")
    sample_df = top_k_per_group(
        distinct_tickets, ["officer_id"], [sample_hash, "id"], size
    ).drop("rank")
    weight = col("officer_tickets") / least("officer_tickets", lit(size))
    return sample_df.join(officer_counts, "officer_id").withColumn("weight", weight)
