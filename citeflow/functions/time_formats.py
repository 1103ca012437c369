"""User-defined formats for parsing timestamps that are not in strict ISO format."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    isnull,
    length,
    lit,
    nullif,
    regexp_replace,
    split,
    trim,
    when,
)

from citeflow.functions.times import is_parseable_time

_TIME_FIELDS = (
    "year",
    "month",
    "day",
    "hour",
    "minute",
    "second",
    "fraction",
    "offset",
)


class TimeFormat(NamedTuple):
    """A named regular expression that must match the entire timestamp string.

    The named group ``year`` is required. ``month``, ``day``, ``hour``, ``minute``, ``second``,
    ``fraction`` and ``offset`` are optional. Missing fields default to their lowest value.
    """

    name: str
    pattern: str


LOOSE_ISO_FORMAT = TimeFormat(
    "iso",
    r"(?P<year>\d{4})(?:-(?P<month>\d\d?)(?:-(?P<day>\d\d?)(?:[ T](?P<hour>\d\d?):(?P<minute>\d\d?)"
    r"(?::(?P<second>\d\d?)(?:\.(?P<fraction>\d+))?(?P<offset>Z|[+-]\d\d:\d\d)?)?)?)?)?",
)
US_FORMAT = TimeFormat(
    "us",
    r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})(?: (?P<hour>\d\d?):(?P<minute>\d\d?))?",
)


def with_iso_time(
    df: DataFrame, time_column: str, formats: Sequence[TimeFormat]
) -> DataFrame:
    """Add ``time_format``, the first format that yields a valid timestamp, and ``iso_time``.

    ``iso_time`` is that timestamp in strict ISO format. Surrounding spaces are ignored. Both
    columns are null if no format matches.
    """
    null_string = lit(None).cast("string")
    df = df.withColumns({"time_format": null_string, "iso_time": null_string})
    for name, pattern in formats:
        named_groups = re.compile(pattern).groupindex
        if "year" not in named_groups or set(named_groups) - set(_TIME_FIELDS):
            raise ValueError(
                f"The format {name} needs a group named year, and no other than {_TIME_FIELDS}"
            )
        anchored_pattern = rf"^(?:{pattern.replace('(?P<', '(?<')})\z"
        replacement = ",".join(
            f"${{{field}}}" if field in named_groups else "" for field in _TIME_FIELDS
        )
        is_candidate = isnull("iso_time") & trim(time_column).rlike(anchored_pattern)
        parts = when(
            is_candidate,
            split(
                regexp_replace(trim(time_column), anchored_pattern, replacement), ","
            ),
        )
        df = _with_column_evaluated_once(df, "_parts", parts)
        df = _with_column_evaluated_once(df, "_iso", _format_strict_iso("_parts"))
        df = _with_column_evaluated_once(df, "_fits", is_parseable_time("_iso"))
        updates = {"time_format": lit(name), "iso_time": col("_iso")}
        df = df.withColumns(
            {
                column: when(col("_fits"), value).otherwise(col(column))
                for column, value in updates.items()
            }
        ).drop("_parts", "_iso", "_fits")
    return df


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once. Spark would otherwise inline it into every downstream filter."""
    return df.withColumn(name, explode(array(value)))


def _format_strict_iso(parts_column: str) -> Column:
    year, month, day, hour, minute, second, fraction, offset = (
        col(parts_column)[index] for index in range(len(_TIME_FIELDS))
    )

    def zero_pad(part: Column, default: str) -> Column:
        return (
            when(part == "", default)
            .when(length(part) == 1, concat(lit("0"), part))
            .otherwise(part)
        )

    date = concat(year, lit("-"), zero_pad(month, "01"), lit("-"), zero_pad(day, "01"))
    time_of_day = concat_ws(
        ":", *(zero_pad(part, "00") for part in (hour, minute, second))
    )
    time_with_fraction = concat_ws(".", time_of_day, nullif(fraction, lit("")))
    return when(hour == "", date).otherwise(
        concat(date, lit(" "), time_with_fraction, offset)
    )
