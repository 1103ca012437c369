"""Top officer, month and payer rankings and related reports, for tickets from any source.

Tickets are pre-aggregated by join key before being joined to a register, so a hot key such as a busy
officer or a placeholder plate enters the join as a single row. Duplicate register rows inflate the
matching totals, just as they would in a row-level join; ``plans.duplicates`` reports by how much.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit

from citeflow.domain.tickets import aggregate_ticket_totals
from citeflow.functions.times import month_name, year_and_month, year_month_label
from citeflow.operators.hot_keys import HotKeys
from citeflow.operators.integrity import key_audit
from citeflow.operators.joins import skew_safe_join
from citeflow.operators.ranking import top_k

NAME_COLUMNS = ("first_name", "last_name")
OWNER_COLUMNS = ("person_id", *NAME_COLUMNS)


def _scale_totals_by_name_count(
    totals: DataFrame, people: DataFrame, id_column: str
) -> DataFrame:
    """For each distinct ID and name, multiply the ID's totals by the number of matching people rows."""
    name_counts = people.groupBy(col("id").alias(id_column), *NAME_COLUMNS).agg(
        count("*").alias("copies")
    )
    scaled_columns = [
        (col(column) * col("copies")).alias(column)
        for column in totals.drop(id_column).columns
    ]
    joined_df = skew_safe_join(
        name_counts, totals, id_column, left_hot=HotKeys(people, "id")
    )
    return joined_df.select(id_column, *NAME_COLUMNS, *scaled_columns)


def count_per_officer(valid_tickets: DataFrame, officers: DataFrame) -> DataFrame:
    """Compute ``ticket_count`` per officer ID and name."""
    counts = valid_tickets.groupBy("officer_id").agg(count("*").alias("ticket_count"))
    return _scale_totals_by_name_count(counts, officers, "officer_id")


def rank_top_officers(officer_counts: DataFrame, k: int) -> DataFrame:
    """Rank the top ``k`` officers by ticket count."""
    return top_k(officer_counts, "ticket_count", ["officer_id", *NAME_COLUMNS], k)


def count_per_month(valid_tickets: DataFrame) -> DataFrame:
    """Compute ``ticket_count`` per local ``year`` and ``month``, both null for unparseable times."""
    return valid_tickets.groupBy(*year_and_month("issued_on")).agg(
        count("*").alias("ticket_count")
    )


def labelled(monthly_counts: DataFrame) -> DataFrame:
    """Add a ``year_month`` label as the first column of the monthly counts."""
    label = year_month_label(col("year"), col("month"))
    return monthly_counts.select(label.alias("year_month"), "*")


def rank_top_months(monthly_counts: DataFrame, k: int) -> DataFrame:
    """Rank the top ``k`` months by ticket count."""
    return top_k(labelled(monthly_counts), "ticket_count", ["year", "month"], k)


def timeline(monthly_counts: DataFrame) -> DataFrame:
    """Sort monthly counts chronologically."""
    return _sort_periods(monthly_counts, "year", "month")


def sum_per_year(monthly_counts: DataFrame) -> DataFrame:
    """Roll up monthly counts by year, in chronological order."""
    yearly_counts = monthly_counts.groupBy("year").agg(
        F.sum("ticket_count").alias("ticket_count")
    )
    return _sort_periods(yearly_counts, "year")


def sum_per_month_of_year(monthly_counts: DataFrame) -> DataFrame:
    """Roll up monthly counts by month of the year, in calendar order."""
    month_totals = monthly_counts.groupBy(col("month").alias("month_num")).agg(
        F.sum("ticket_count").alias("ticket_count")
    )
    return _sort_periods(
        month_totals.select(month_name(col("month_num")).alias("month"), "*"),
        "month_num",
    )


def _sort_periods(df: DataFrame, *keys: str) -> DataFrame:
    return df.orderBy(*map(asc_nulls_last, keys))


def sum_fees_per_owner(
    valid_tickets: DataFrame, automobiles: DataFrame, people: DataFrame
) -> DataFrame:
    """Compute ``total_fees_paid`` and ``number_of_tickets`` per owner ID and name, across all vehicles."""
    vehicles = automobiles.select("license_plate", "person_id")
    owner_totals = (
        skew_safe_join(
            vehicles,
            aggregate_ticket_totals(valid_tickets, "license_plate"),
            "license_plate",
        )
        .groupBy("person_id")
        .agg(
            F.sum("fees").alias("total_fees_paid"),
            F.sum("tickets").alias("number_of_tickets"),
        )
    )
    return _scale_totals_by_name_count(owner_totals, people, "person_id")


def plate_payers(automobiles: DataFrame, people: DataFrame) -> DataFrame:
    """Map each plate to its owners' IDs and names, with the join multiplicity in ``copies``."""
    vehicle_counts = automobiles.groupBy("license_plate", "person_id").agg(
        count("*").alias("vehicles")
    )
    name_counts = people.groupBy(col("id").alias("person_id"), *NAME_COLUMNS).agg(
        count("*").alias("people")
    )
    hot_owners = HotKeys(automobiles, "person_id")
    hot_ids = HotKeys(people, "id")
    joined_df = skew_safe_join(
        vehicle_counts, name_counts, "person_id", left_hot=hot_owners, right_hot=hot_ids
    )
    return joined_df.select(
        "license_plate",
        *OWNER_COLUMNS,
        (col("vehicles") * col("people")).alias("copies")
    )


def rank_top_payers(owner_totals: DataFrame, k: int) -> DataFrame:
    """Rank the top ``k`` owners by total fees."""
    return top_k(owner_totals, "total_fees_paid", OWNER_COLUMNS, k)


def audit_foreign_keys(
    tickets: DataFrame, officers: DataFrame, automobiles: DataFrame
) -> DataFrame:
    """Count the tickets' distinct matched and unmatched foreign keys per ``relationship``."""
    officer_audit = key_audit(tickets, "officer_id", officers, "id")
    plate_audit = key_audit(tickets, "license_plate", automobiles, "license_plate")
    return officer_audit.select(lit("officer").alias("relationship"), "*").unionByName(
        plate_audit.select(lit("plate").alias("relationship"), "*")
    )
