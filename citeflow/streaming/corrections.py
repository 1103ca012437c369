"""Apply resent and corrected tickets from later deliveries to stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from citeflow.domain import tickets
from citeflow.domain.dataset import Dataset
from citeflow.functions.times import year_and_month
from citeflow.operators.versions import increment_totals, compute_upsert_changes
from citeflow.policy import DEFAULT_POLICY, Policy
from citeflow.schemas import DELIVERED_TICKET_SCHEMA
from citeflow.sources.stored import StoredTable
from citeflow.sources.tables import stream_table
from citeflow.sources.ticket_json import explode_tickets
from citeflow.sources.workspace import materialize, new_folder
from citeflow.streaming.runner import for_each_batch

_MONTH_KEY = ["year", "month"]
_MONTHLY_TOTALS_SCHEMA = (
    "year int, month int, tickets_before bigint, fees_before bigint,"
    " tickets_after bigint, fees_after bigint"
)


def _open_current_tickets(initial_df: DataFrame, output_dir: str) -> StoredTable:
    """Open the table holding the latest version of each ticket, seeding it from ``initial_df`` if it is new."""
    table = StoredTable(
        initial_df.sparkSession,
        f"{output_dir}/tickets",
        DELIVERED_TICKET_SCHEMA,
        ["id"],
    )
    table.seed(tickets.get_latest_tickets(initial_df))
    return table


def _compute_ticket_changes(
    tickets_table: StoredTable, batch_df: DataFrame
) -> DataFrame:
    keyed_df = batch_df.dropna(subset="id")
    return compute_upsert_changes(
        tickets_table.matching(keyed_df, exact=False), keyed_df, "id", "delivered_at"
    )


def _for_each_delivery(
    dataset: Dataset,
    output_dir: str,
    files_per_batch: int | None,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    stream_df = stream_table(
        dataset.spark, dataset.data_dir, "ticket_batches", files_per_batch
    )
    for_each_batch(
        explode_tickets(stream_df, "delivered_at").select(
            DELIVERED_TICKET_SCHEMA.names
        ),
        f"{output_dir}/checkpoints/tickets",
        # A materialized batch has a known size, so Spark can broadcast its IDs if it is small and
        # avoid shuffling the stored tickets.
        lambda batch_df, version: process_batch(materialize(batch_df), version),
    )


def upsert_ticket_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the nested deliveries into the ``tickets`` table, keeping the latest version per ID.

    Only changed rows are written, and an older delivery never overwrites a newer one. Tickets
    with a null ID go to the ``quarantine`` table.
    """
    output_dir = output_dir or new_folder(spark, "upsert_ticket_batches")
    dataset = Dataset(spark, data_dir)
    tickets_table = _open_current_tickets(dataset.tickets, output_dir)
    quarantine_table = StoredTable(
        spark, f"{output_dir}/quarantine", DELIVERED_TICKET_SCHEMA
    )
    quarantine_table.seed(dataset.tickets.where(isnull("id")))

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        quarantine_table.apply(batch_df.where(isnull("id")), version)
        tickets_table.apply(
            _compute_ticket_changes(tickets_table, batch_df).select("after.*"), version
        )

    _for_each_delivery(dataset, output_dir, files_per_batch, upsert_batch)
    return tickets_table.read()


def refresh_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Incrementally update the ``monthly_totals`` table, keeping the initial totals alongside the current ones.

    Each delivery adds its new ticket versions and retracts the ones they supersede, so a
    correction can move a ticket to another month or remove it. Totals are never fully recomputed.
    """
    output_dir = output_dir or new_folder(spark, "refresh_monthly_totals")
    dataset = Dataset(spark, data_dir, policy)
    tickets_table = _open_current_tickets(dataset.tickets, output_dir)
    totals_table = StoredTable(
        spark, f"{output_dir}/monthly_totals", _MONTHLY_TOTALS_SCHEMA, _MONTH_KEY
    )
    totals_table.seed(
        _monthly_totals(
            tickets_table.read().withColumns({"before": lit(1), "after": lit(1)}),
            policy,
        )
    )

    def update_totals(batch_df: DataFrame, version: int) -> None:
        changes_df = materialize(_compute_ticket_changes(tickets_table, batch_df))
        weighted_df = changes_df.select("after.*", lit(1).alias("after")).unionByName(
            changes_df.select("before.*", lit(-1).alias("after"))
        )
        deltas_df = materialize(
            _monthly_totals(weighted_df.withColumn("before", lit(0)), policy)
        )
        # Commit the totals first: once the tickets table has this version, a replay would see no changes.
        totals_table.apply(
            increment_totals(totals_table.matching(deltas_df), deltas_df, _MONTH_KEY),
            version,
        )
        tickets_table.apply(changes_df.select("after.*"), version)

    _for_each_delivery(dataset, output_dir, files_per_batch, update_totals)
    return totals_table.read().where(
        (col("tickets_before") > 0) | (col("tickets_after") > 0)
    )


def _monthly_totals(weighted_df: DataFrame, policy: Policy) -> DataFrame:
    """Aggregate ticket counts and fees by month, weighted by the ``before`` and ``after`` columns."""
    agg_exprs = []
    for weight_col in ("before", "after"):
        agg_exprs.append(F.sum(weight_col).alias(f"tickets_{weight_col}"))
        agg_exprs.append(
            F.sum(col(weight_col) * col("fee")).alias(f"fees_{weight_col}")
        )
    return (
        tickets.dated(weighted_df, policy)
        .groupBy(*year_and_month("issued_on"))
        .agg(*agg_exprs)
    )
