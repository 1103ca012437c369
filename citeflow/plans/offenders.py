"""Reports on repeat offenders, offender cohorts and ticket rates by vehicle type."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    floor,
    greatest,
    lit,
    months_between,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from citeflow.domain.dataset import Dataset
from citeflow.domain.registers import has_plausible_model_year
from citeflow.functions.text import normalize_text
from citeflow.operators.hot_keys import HotKeys
from citeflow.operators.joins import skew_safe_join, materialize_unless_broadcastable
from citeflow.operators.spans import RollingWindows
from citeflow.policy import DEFAULT_POLICY, Policy
from citeflow.sources.workspace import materialize, materialize_all

_PLATE, _OWNER = "license_plate", "person_id"

# Join fan-out (owners x ticket days) is cheap unless a plate exceeds this threshold on both sides.
_CROWD = 32


def repeat_offenders(
    spark: SparkSession,
    data_dir: str,
    *,
    min_tickets: int = 3,
    span_days: int = 365,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """List owners with at least ``min_tickets`` within ``span_days``, across all their vehicles.

    Ticket ids are deduplicated per owner, keeping the earliest day.
    """
    dataset = Dataset(spark, data_dir, policy)
    # The policy's year range is in UTC, so a ticket's local date may fall just outside it.
    date_bounds = date(policy.first_year - 1, 12, 31), date(policy.as_of.year + 1, 1, 1)
    windows = RollingWindows(span_days, min_tickets, *date_bounds)
    dated_tickets = dataset.dated_tickets.select(
        "id", _PLATE, col("issued_on").alias("day")
    )
    id_summary, ownerships, hot_plates = materialize_all(
        ids=_summarize_ticket_ids(dated_tickets),
        owned=dataset.ownerships,
        crowded=_find_hot_plates(dataset),
    )
    daily_counts = id_summary.where("has_one_plate").groupBy(_PLATE, "day").count()
    tickets = _PlateTickets(
        daily_counts,
        materialize(_multi_plate_tickets(dataset, dated_tickets, id_summary)),
        dataset.shared_plates,
    )
    if hot_plates.isEmpty():
        offences = windows.busiest(tickets.per_day(ownerships, _OWNER), _OWNER)
    else:
        offences = _find_offences_with_pools(
            dataset, windows, tickets, ownerships, hot_plates
        )
    return offences.withColumnsRenamed(
        {"total": "total_tickets", "worst": "worst_span_tickets"}
    )


def _summarize_ticket_ids(tickets: DataFrame) -> DataFrame:
    """Return each ticket id's earliest day and a plate, flagging whether it is the only plate."""
    return tickets.groupBy("id").agg(
        F.min(_PLATE).alias(_PLATE),
        (F.min(_PLATE) == F.max(_PLATE)).alias("has_one_plate"),
        F.min("day").alias("day"),
    )


def _find_hot_plates(dataset: Dataset) -> DataFrame:
    """Return plates with many vehicles and many tickets. They affect the query plan, not the result."""
    hot_in_automobiles, hot_in_tickets = (
        df.groupBy(_PLATE).count().where(col("count") > _CROWD).select(_PLATE)
        for df in (dataset.automobiles, dataset.tickets)
    )
    return hot_in_automobiles.join(hot_in_tickets, _PLATE, "left_semi")


def _multi_plate_tickets(
    dataset: Dataset, tickets: DataFrame, ids: DataFrame
) -> DataFrame:
    multi_plate_ids = materialize_unless_broadcastable(
        ids.where(~col("has_one_plate")).select("id")
    )
    multi_plate_df = skew_safe_join(
        tickets,
        multi_plate_ids,
        "id",
        "left_semi",
        left_hot=HotKeys(dataset.tickets, "id"),
    )
    return multi_plate_df.groupBy("id", _PLATE).agg(F.min("day").alias("day"))


@dataclass(frozen=True)
class _PlateTickets:
    """Per-plate ticket data, pre-aggregated for counting distinct ticket ids by owner or pool.

    Attributes:
        counted: Single-plate ticket ids (the vast majority), as a ``count`` per plate and day.
        spread: Multi-plate ticket ids, with the earliest day for each id and plate.
        shared_plates: Hot plate keys on the ownership side of the join.
    """

    counted: DataFrame
    spread: DataFrame
    shared_plates: HotKeys

    def spread_ids(self, ownerships: DataFrame, owner_col: str) -> DataFrame:
        """Return the earliest ``day`` for each ``owner_col`` value and multi-plate ticket ``id``."""
        owner_tickets = skew_safe_join(
            self.spread, ownerships, _PLATE, right_hot=self.shared_plates
        )
        return owner_tickets.groupBy(owner_col, "id").agg(F.min("day").alias("day"))

    def per_day(self, ownerships: DataFrame, owner_col: str) -> DataFrame:
        """Return partial counts that sum to the ticket ids first seen per ``owner_col`` value and day."""
        single_plate_counts = skew_safe_join(
            ownerships, self.counted, _PLATE, left_hot=self.shared_plates
        )
        multi_plate_counts = self.spread_ids(ownerships, owner_col).select(
            owner_col, "day", lit(1)
        )
        return single_plate_counts.select(owner_col, "day", "count").union(
            multi_plate_counts
        )


def _assign_owner_pools(hot_ownerships: DataFrame) -> DataFrame:
    """Assign each owner a ``pool`` key: two checksums of their plates, fixed-size unlike a plate list."""
    checksums = (F.hex(bit_xor(xxhash64(lit(seed), _PLATE))) for seed in range(2))
    return hot_ownerships.groupBy(_OWNER).agg(concat_ws("-", *checksums).alias("pool"))


def _find_offences_with_pools(
    dataset: Dataset,
    windows: RollingWindows,
    tickets: _PlateTickets,
    owned: DataFrame,
    crowded: DataFrame,
) -> DataFrame:
    """Find repeat offenders, pooling hot-plate tickets across owners with the same set of hot plates."""
    hot_ownerships, regular_ownerships = (
        skew_safe_join(owned, crowded, _PLATE, how, left_hot=dataset.shared_plates)
        for how in ("left_semi", "left_anti")
    )
    pool_members = materialize(_assign_owner_pools(hot_ownerships))

    def join_pool_members(df: DataFrame, how: str = "inner") -> DataFrame:
        return skew_safe_join(
            df, pool_members, _OWNER, how, left_hot=dataset.fleet_owners
        )

    pool_plates, member_plates, non_member_plates = materialize_all(
        pools=join_pool_members(hot_ownerships).select("pool", _PLATE).distinct(),
        beside_pools=join_pool_members(regular_ownerships, "left_semi"),
        without_pools=join_pool_members(regular_ownerships, "left_anti"),
    )
    # An id on both a pooled and a regular plate of one owner is double-counted, so subtract the later occurrence.
    pool_tickets = tickets.spread_ids(pool_plates, "pool").withColumnRenamed(
        "day", "pool_day"
    )
    duplicates = skew_safe_join(
        join_pool_members(tickets.spread_ids(member_plates, _OWNER)),
        pool_tickets,
        ["pool", "id"],
    )
    member_counts = tickets.per_day(member_plates, _OWNER).union(
        duplicates.select(_OWNER, greatest("day", "pool_day"), lit(-1))
    )
    return windows.busiest(tickets.per_day(non_member_plates, _OWNER), _OWNER).union(
        windows.busiest_with_pools(
            member_counts, _OWNER, pool_members, tickets.per_day(pool_plates, "pool")
        )
    )


def offender_cohorts(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Group plates into cohorts by first ticketed quarter and count those ticketed in later quarters."""
    tickets = Dataset(spark, data_dir, policy).dated_tickets
    # Window partitions are bounded: at most one row per plate and quarter in the policy's year range.
    plate_quarters = tickets.select(
        _PLATE, trunc("issued_on", "quarter").alias("quarter")
    ).distinct()
    quarters_later = months_between("quarter", "cohort_start") / 3
    return (
        plate_quarters.withColumn(
            "cohort_start", F.min("quarter").over(Window.partitionBy(_PLATE))
        )
        .groupBy("cohort_start", quarters_later.cast("int").alias("quarters_later"))
        .agg(count("*").alias("plates"))
        .withColumn(
            "cohort_plates", F.max("plates").over(Window.partitionBy("cohort_start"))
        )
        .withColumn("share", col("plates") / col("cohort_plates"))
    )


def ticket_rate_by_vehicle(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute tickets per registered plate by model decade and color, including unticketed plates."""
    dataset = Dataset(spark, data_dir, policy)
    decade = when(has_plausible_model_year(policy), floor(col("year") / 10) * 10).cast(
        "int"
    )
    plates = (
        dataset.automobiles.dropna(subset=_PLATE)
        .select(_PLATE, decade.alias("decade"), normalize_text("color").alias("color"))
        .distinct()
    )
    ticket_counts = dataset.valid_tickets.groupBy(_PLATE).agg(
        count("*").alias("tickets")
    )
    return (
        skew_safe_join(
            plates, ticket_counts, _PLATE, "left", left_hot=dataset.shared_plates
        )
        .groupBy("decade", "color")
        .agg(
            count("*").alias("plates"),
            count("tickets").alias("ticketed_plates"),
            zeroifnull(F.sum("tickets")).alias("tickets"),
        )
        .withColumn("tickets_per_plate", col("tickets") / col("plates"))
    )
