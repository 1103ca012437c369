"""Timestamp parsing and calendar helpers.

These functions never raise on malformed input and do not depend on the session time zone. The
timestamp parsers take a column name and build a SQL expression: nearly every job uses them, and a
SQL string reaches Spark in one call rather than dozens.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    length,
    lit,
    make_date,
    monthname,
    pmod,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"
_DATE_LENGTH = len("yyyy-MM-dd")
_OFFSET_LENGTH = len("+HH:mm")

STRICT_DATE_PATTERN = rf"^(?!0000){_DATE_PATTERN}\z"


def _is_parseable_sql(text: str) -> str:
    # The cast alone would also accept strings such as 2023 or 10:15.
    return rf"""(
        {text} RLIKE r'^{_DATE_PATTERN}(?:{_TIME_PATTERN}{_OFFSET_PATTERN}?)?\z' AND try_cast({text} AS DATE) IS NOT NULL
    )"""


def _parse_timestamp_sql(text: str) -> str:
    # The first condition is constant-folded at planning time, so a UTC session only pays for the cast.
    cast_sql = rf"""try_cast(CASE
        WHEN current_timezone() IN ('UTC', 'Etc/UTC', 'GMT') THEN {text}
        WHEN {text} RLIKE r'{_OFFSET_PATTERN}\z' THEN {text}
        WHEN length({text}) > {_DATE_LENGTH} THEN {text} || 'Z'
        ELSE {text} || 'T00:00:00Z'
    END AS TIMESTAMP_LTZ)"""
    # Spark does not support offsets beyond 18 hours, so subtract those from the local time manually.
    local_time_sql = f"try_cast(left({text}, length({text}) - {_OFFSET_LENGTH}) || 'Z' AS TIMESTAMP_LTZ)"
    offset_sql = f"try_cast(right({text}, {_OFFSET_LENGTH}) AS INTERVAL HOUR TO MINUTE)"
    return f"coalesce({cast_sql}, timestamp_micros(unix_micros({local_time_sql}) - 60000000 * cast({offset_sql} AS BIGINT)))"


def is_parseable_time(text: str) -> Column:
    """Check whether the string is a valid ISO date, alone or with a time and an optional offset."""
    return expr(_is_parseable_sql(text))


def extract_local_date(text: str) -> Column:
    """Return the date part of a parseable timestamp string, ignoring its offset."""
    return expr(f"try_cast({text} AS DATE)")


def parse_timestamp(text: str) -> Column:
    """Parse a string already known to be parseable. The time defaults to midnight and the offset to UTC."""
    return expr(_parse_timestamp_sql(text))


def has_clock(text: str) -> Column:
    """Check whether a parseable timestamp string includes a time of day."""
    return length(text) > _DATE_LENGTH


def try_parse_timestamp(text: str) -> Column:
    """Parse the string as a timestamp, returning null if it is unparseable."""
    return expr(instant_sql(text))


def instant_sql(text: str) -> str:
    """Return the SQL for ``try_parse_timestamp``, for use within a larger expression."""
    return f"CASE WHEN {_is_parseable_sql(text)} THEN {_parse_timestamp_sql(text)} END"


def is_before_year(text: str, year: int) -> Column:
    """Return true if the string is a timestamp before the given UTC year, otherwise false or null.

    An offset shifts a timestamp by less than a day, so strings that sort after January 1 of that
    year are not parsed at all.
    """
    bound = f"TIMESTAMP_LTZ '{year:04d}-01-01T00:00:00Z'"
    return _when_parseable(
        text, f"{text} < '{year:04d}-01-02'", f"{_parse_timestamp_sql(text)} < {bound}"
    )


def is_after_year(text: str, year: int) -> Column:
    """Return true if the string is a timestamp after the given UTC year, otherwise false or null."""
    bound = f"TIMESTAMP_LTZ '{year + 1:04d}-01-01T00:00:00Z'"
    return _when_parseable(
        text,
        f"{text} >= '{year:04d}-12-31'",
        f"{_parse_timestamp_sql(text)} >= {bound}",
    )


def _when_parseable(text: str, prefilter_sql: str, predicate_sql: str) -> Column:
    # Unlike AND, CASE stops Spark from eagerly evaluating the expensive expression for every row.
    return expr(
        f"CASE WHEN {prefilter_sql} THEN CASE WHEN {_is_parseable_sql(text)} THEN {predicate_sql} END END"
    )


def try_parse_date(text: Column) -> Column:
    """Parse a valid date in exactly ``yyyy-MM-dd`` format, returning null for anything else."""
    return when(text.rlike(STRICT_DATE_PATTERN), text.try_cast("date"))


def period_number(timestamp: Column, period_seconds: int) -> Column:
    """Return the number of whole periods of the given length between the Unix epoch and a timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(period_number(timestamp, SECONDS_PER_HOUR), lit(24)).cast("int")


def year_and_month(date: Column | str) -> list[Column]:
    """Extract ``year`` and ``month`` columns from a date."""
    return [F.year(date).alias("year"), F.month(date).alias("month")]


def month_name(month: Column) -> Column:
    """Return the three-letter English abbreviation of a month from 1 to 12."""
    return monthname(make_date(lit(1970), month, lit(1)))


def year_month_label(year: Column, month: Column) -> Column:
    """Concatenate the year and unpadded month: January 2021 is ``20211``. Do not use as a sort key."""
    return concat(year.cast("string"), month.cast("string"))
