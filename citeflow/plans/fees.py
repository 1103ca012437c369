"""Ticket fee calculations and per-owner totals. "Paid" means assessed, as there is no payment data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    day,
    get,
    inline,
    isnotnull,
    lit,
    make_date,
    month,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    year,
    zeroifnull,
)

from citeflow.domain import questions, registers, tickets
from citeflow.domain.dataset import Dataset
from citeflow.domain.questions import NAME_COLUMNS
from citeflow.functions.arrays import count_leading
from citeflow.functions.fees import zone_name
from citeflow.functions.times import year_and_month
from citeflow.operators.joins import skew_safe_join
from citeflow.operators.ordered import with_running_balance
from citeflow.operators.ranking import quantile_totals, top_k
from citeflow.policy import DEFAULT_POLICY, Policy
from citeflow.sources.stored import overwrite_table
from citeflow.sources.workspace import materialize, new_folder

_PLATE = "license_plate"
_TOTAL_COLUMNS = ("tickets", "fees")

# Keyed by each band's minimum age. The age is unknown if the birth date is null or after the ticket date.
_AGE_BANDS = {0: "under 18", 18: "18-24", 25: "25-64", 65: "65+"}


def assess_fees(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the fee for every ticket, valid or not, from its school zone and work zone flags."""
    zone_flags_df = Dataset(spark, data_dir).tickets.select(
        "id", "school_zone_ind", "work_zone_ind"
    )
    return tickets.with_fee(zone_flags_df, policy)


def fees_per_person(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate each owner's fees and valid ticket count across all their vehicles."""
    dataset = Dataset(spark, data_dir, policy)
    return questions.sum_fees_per_owner(
        dataset.valid_tickets, dataset.automobiles, dataset.people
    )


def top_payers(
    spark: SparkSession, data_dir: str, *, k: int = 10, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the top ``k`` owners by total fees. Different ids with the same name are ranked separately."""
    return questions.rank_top_payers(fees_per_person(spark, data_dir, policy=policy), k)


def _plate_totals_by_owner(
    dataset: Dataset, tickets_df: DataFrame, owners_df: DataFrame
) -> DataFrame:
    """Aggregate ``tickets`` and ``fees`` per plate and join them to each matching row of ``owners_df``."""
    plate_totals_df = tickets.aggregate_ticket_totals(tickets_df, _PLATE)
    return skew_safe_join(
        owners_df, plate_totals_df, _PLATE, left_hot=dataset.shared_plates
    )


def top_payers_by_name(
    spark: SparkSession, data_dir: str, *, k: int = 10, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the top ``k`` payers, treating all ids with the same name as one person."""
    dataset = Dataset(spark, data_dir, policy)
    names_df = (
        registers.normalize_names(dataset.people)
        .select(col("id").alias("person_id"), *NAME_COLUMNS)
        .distinct()
    )
    named_owners_df = skew_safe_join(
        dataset.ownerships,
        names_df,
        "person_id",
        left_hot=dataset.fleet_owners,
        right_hot=dataset.shared_ids,
    )
    charges_df = _plate_totals_by_owner(dataset, dataset.valid_tickets, named_owners_df)
    # Owners with the same name may share a plate, so deduplicate plates and ids separately for each name.
    plate_columns = [_PLATE, "tickets", "fees"]
    deduplicated_df = charges_df.groupingSets(
        [[*NAME_COLUMNS, *plate_columns], [*NAME_COLUMNS, "person_id"]],
        *NAME_COLUMNS,
        *plate_columns,
        "person_id",
    ).count()
    name_totals_df = deduplicated_df.groupBy(*NAME_COLUMNS).agg(
        count("person_id").alias("ids"),
        F.sum("fees").alias("total_fees_paid"),
        F.sum("tickets").alias("number_of_tickets"),
    )
    return top_k(name_totals_df, "total_fees_paid", NAME_COLUMNS, k)


def top_payers_cleaned(
    spark: SparkSession, data_dir: str, *, k: int = 10, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the top ``k`` payers using only cleaned data.

    Tickets are deduplicated to their latest version and must have a parseable timestamp and a
    plausible speed reading. Duplicate register rows do not affect the totals.
    """
    dataset = Dataset(spark, data_dir, policy)
    cleaned_df = tickets.dated(
        tickets.get_latest_tickets(dataset.tickets).where(
            tickets.has_plausible_reading(policy)
        ),
        policy,
    )
    owner_totals_df = (
        _plate_totals_by_owner(dataset, cleaned_df, dataset.ownerships)
        .groupBy("person_id")
        .agg(
            F.sum("fees").alias("total_fees_paid"),
            F.sum("tickets").alias("number_of_tickets"),
        )
        .join(
            registers.get_distinct_person_ids(dataset.people, "person_id"),
            "person_id",
            "left_semi",
        )
    )
    return top_k(owner_totals_df, "total_fees_paid", ["person_id"], k)


def fee_revenue_rollup(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Roll up tickets and fees by year, month and zone type, with subtotals and a grand total."""
    zone = zone_name(col("school_zone_ind"), col("work_zone_ind")).alias("zone")
    # Pre-aggregate at the finest grain so the rollup does not duplicate every ticket once per level.
    preaggregated_df = tickets.aggregate_ticket_totals(
        Dataset(spark, data_dir, policy).dated_tickets,
        *year_and_month("issued_on"),
        zone,
    )
    level = (
        when(isnotnull("zone"), "zone")
        .when(isnotnull("month"), "month")
        .when(isnotnull("year"), "year")
        .otherwise("total")
    )
    return (
        preaggregated_df.rollup("year", "month", "zone")
        .agg(F.sum("tickets").alias("ticket_count"), F.sum("fees").alias("total_fees"))
        .select(level.alias("level"), "*")
    )


def fee_concentration(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the share of total fees for each decile of ticketed owners, highest fees first."""
    dataset = Dataset(spark, data_dir, policy)
    owner_totals_df = (
        _plate_totals_by_owner(dataset, dataset.valid_tickets, dataset.ownerships)
        .groupBy("person_id")
        .agg(F.sum("fees").alias("fees"))
    )
    deciles_df = quantile_totals(owner_totals_df, "fees", 10).toDF(
        "decile", "owners", "total_fees"
    )
    grand_total = F.sum("total_fees").over(Window.partitionBy())
    cumulative_fees = F.sum("total_fees").over(Window.orderBy("decile"))
    return deciles_df.withColumns(
        {
            "share": try_divide("total_fees", grand_total),
            "cumulative_share": try_divide(cumulative_fees, grand_total),
        }
    )


def fees_by_owner_age(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate tickets and fees by the owner's age band on the ticket date, including a band for minors.

    Daily running totals are computed once per plate. An owner's total for a band is the difference
    between the running totals at two birthdays, regardless of how many days or owners the plate has.
    """
    dataset = Dataset(spark, data_dir, policy)
    birth_dates_df = dataset.people.groupBy(col("id").alias("person_id")).agg(
        F.min("date_of_birth").alias("born")
    )
    owners_df = skew_safe_join(
        dataset.ownerships,
        birth_dates_df,
        "person_id",
        "left",
        left_hot=dataset.fleet_owners,
    )
    # A plate has at most one entry per day in the policy's year range, plus one day on either side.
    max_timeline_length = 366 * (policy.as_of.year - policy.first_year + 1) + 2
    running_totals = (
        F.sum(name).over(Window.partitionBy(_PLATE).orderBy("issued_on")).alias(name)
        for name in _TOTAL_COLUMNS
    )
    timelines_df = (
        tickets.aggregate_ticket_totals(dataset.dated_tickets, _PLATE, "issued_on")
        .select(_PLATE, struct("issued_on", *running_totals).alias("entry"))
        .groupBy(_PLATE)
        .agg(sort_array(collect_list("entry")).alias("timeline"))
    )

    def get_totals_before_age(age: Column) -> Column:
        # Offsetting from the first of the month maps 29 February to 1 March in non-leap years.
        birthday = date_add(
            make_date(year("born") + age, month("born"), lit(1)), day("born") - 1
        )

        def is_before_birthday(entry: Column) -> Column:
            return coalesce(entry["issued_on"] < birthday, entry.isNotNull())

        return get(
            "timeline",
            count_leading(col("timeline"), is_before_birthday, max_timeline_length) - 1,
        )

    boundary_totals = array_append(
        transform(lit(list(_AGE_BANDS)), get_totals_before_age),
        col("timeline")[size("timeline") - 1],
    )
    band_totals = [
        struct(
            lit(band).alias("age_band"),
            *(
                (
                    zeroifnull(col("marks")[index][name])
                    - zeroifnull(get("marks", index - 1)[name])
                ).alias(name)
                for name in _TOTAL_COLUMNS
            ),
        )
        for index, band in enumerate(["unknown", *_AGE_BANDS.values()])
    ]
    return (
        skew_safe_join(owners_df, timelines_df, _PLATE, left_hot=dataset.shared_plates)
        .select("person_id", boundary_totals.alias("marks"))
        .select("person_id", inline(array(*band_totals)))
        .where(col("tickets") > 0)
        .groupBy("age_band")
        .agg(
            count_distinct("person_id").alias("owners"),
            F.sum("tickets").alias("tickets"),
            F.sum("fees").alias("total_fees"),
        )
    )


def owner_fee_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Overwrite the ``fee_ledger`` table with each owner's tickets and running balance.

    An owner's tickets with the same timestamp share one balance, which includes all of them.
    """
    output_dir = output_dir or new_folder(spark, "owner_fee_ledger")
    dataset = Dataset(spark, data_dir, policy)
    entries_df = materialize(
        skew_safe_join(
            dataset.dated_tickets.select("id", _PLATE, "issued_at", "fee"),
            dataset.ownerships,
            _PLATE,
            left_hot=dataset.busy_plates,
            right_hot=dataset.shared_plates,
        )
    )
    ledger_df = with_running_balance(
        entries_df, "person_id", "issued_at", "fee"
    ).select("person_id", "id", _PLATE, "issued_at", "fee", "balance")
    return overwrite_table(
        ledger_df.sortWithinPartitions("person_id", "issued_at"),
        f"{output_dir}/fee_ledger",
    )
