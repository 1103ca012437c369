"""Streaming aggregations of ticket counts and fees. Late-arriving tickets are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, timestamp_seconds, unix_micros

from citeflow.domain import questions, tickets
from citeflow.domain.dataset import Dataset
from citeflow.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    period_number,
    year_and_month,
)
from citeflow.operators.joins import skew_safe_join
from citeflow.operators.versions import increment_totals
from citeflow.policy import DEFAULT_POLICY, Policy
from citeflow.schemas import DELIVERED_TICKET_SCHEMA
from citeflow.sources.stored import StoredTable
from citeflow.sources.tables import stream_table
from citeflow.sources.ticket_json import explode_tickets
from citeflow.sources.workspace import materialize, new_folder
from citeflow.streaming.runner import for_each_batch, upsert_aggregates

_OWNER_TOTALS_SCHEMA = (
    "person_id string, first_name string, last_name string,"
    " total_fees_paid bigint, number_of_tickets bigint"
)
_PLATE_PAYERS_SCHEMA = "license_plate string, person_id string, first_name string, last_name string, copies bigint"


def stream_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Incrementally update ``monthly_totals`` from the valid tickets in the nested ticket batches."""
    output_dir = output_dir or new_folder(spark, "stream_monthly_totals")
    ticket_stream = explode_tickets(
        stream_table(spark, data_dir, "ticket_batches", files_per_batch)
    )
    totals_df = tickets.aggregate_ticket_totals(
        tickets.valid(ticket_stream, policy), *year_and_month("issued_on")
    )
    monthly_totals_df = totals_df.toDF("year", "month", "ticket_count", "total_fees")
    return upsert_aggregates(
        monthly_totals_df, output_dir, "monthly_totals", ["year", "month"]
    )


def stream_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    late_after_seconds: int = SECONDS_PER_DAY,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Incrementally update ``hourly_counts`` with on-time and late ticket counts per UTC hour of issue.

    Late tickets are also written to ``late_tickets``. Lateness is based on each ticket's delivery
    time rather than a watermark, so the result does not depend on arrival order.
    """
    output_dir = output_dir or new_folder(spark, "stream_hourly_counts")
    ticket_stream = stream_table(spark, data_dir, "tickets", files_per_batch)
    timestamped_df = tickets.filter_with_time_of_day(
        tickets.dated(ticket_stream, policy)
    )
    is_late = (
        unix_micros("delivered_at") - unix_micros("issued_at")
        > late_after_seconds * 1_000_000
    )

    late_table = StoredTable(
        spark, f"{output_dir}/late_tickets", DELIVERED_TICKET_SCHEMA
    )
    late_df = timestamped_df.where(is_late).select(DELIVERED_TICKET_SCHEMA.names)
    for_each_batch(late_df, f"{output_dir}/checkpoints/late_tickets", late_table.apply)

    hour_start = timestamp_seconds(
        period_number(col("issued_at"), SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
    counts_df = timestamped_df.groupBy(hour_start.alias("hour_start")).agg(
        count_if(~is_late).alias("on_time_tickets"),
        count_if(is_late).alias("late_tickets"),
    )
    return upsert_aggregates(counts_df, output_dir, "hourly_counts", ["hour_start"])


def stream_top_payers(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    k: int = 10,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Incrementally update ``owner_totals`` from the nested ticket batches and return the top ``k`` payers.

    Automobiles and people are joined once into the ``plate_payers`` lookup table. Each micro-batch is
    aggregated by plate and joined to that table, and only the affected payers' totals are upserted.
    """
    output_dir = output_dir or new_folder(spark, "stream_top_payers")
    dataset = Dataset(spark, data_dir, policy)
    totals_table = StoredTable(
        spark,
        f"{output_dir}/owner_totals",
        _OWNER_TOTALS_SCHEMA,
        questions.OWNER_COLUMNS,
    )
    payers_table = StoredTable(
        spark, f"{output_dir}/plate_payers", _PLATE_PAYERS_SCHEMA
    )
    if not payers_table.has(0):
        payers_table.seed(questions.plate_payers(dataset.automobiles, dataset.people))

    def upsert_owner_totals(batch_df: DataFrame, version: int) -> None:
        if totals_table.has(version):
            return
        per_plate_df = materialize(
            tickets.aggregate_ticket_totals(batch_df, "license_plate")
        )
        charges_df = skew_safe_join(
            payers_table.read(),
            per_plate_df,
            "license_plate",
            left_hot=dataset.shared_plates,
        )
        deltas_df = materialize(
            charges_df.groupBy(*questions.OWNER_COLUMNS).agg(
                F.sum(col("fees") * col("copies")).alias("total_fees_paid"),
                F.sum(col("tickets") * col("copies")).alias("number_of_tickets"),
            )
        )
        totals_table.apply(
            increment_totals(
                totals_table.matching(deltas_df), deltas_df, totals_table.key
            ),
            version,
        )

    ticket_stream = explode_tickets(
        stream_table(spark, data_dir, "ticket_batches", files_per_batch)
    )
    fees_df = tickets.valid(ticket_stream, policy).select("license_plate", "fee")
    for_each_batch(
        fees_df, f"{output_dir}/checkpoints/owner_totals", upsert_owner_totals
    )
    return questions.rank_top_payers(totals_table.read(), k)
