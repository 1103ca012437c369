"""Represent months as consecutive integers to simplify gap and interval calculations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, floor, lit, month, pmod, year


def month_range(first_year: int, last_year: int) -> range:
    """Return the month numbers from January of ``first_year`` through December of ``last_year``."""
    return range(12 * first_year, 12 * (last_year + 1))


def count_per_month_number(dated_tickets: DataFrame) -> DataFrame:
    """Compute ``ticket_count`` per ``month_number`` of the local issue date."""
    month_number = 12 * year("issued_on") + month("issued_on") - 1
    return dated_tickets.groupBy(month_number.alias("month_number")).agg(
        count("*").alias("ticket_count")
    )


def with_year_and_month(df: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` columns derived from ``month_number``."""
    month_number = col("month_number")
    return df.withColumns(
        {
            "year": floor(month_number / 12).cast("int"),
            "month": pmod(month_number, lit(12)) + 1,
        }
    )
