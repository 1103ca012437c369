"""Ticket fee calculation from the school zone and work zone flags."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, when

from citeflow.policy import FeeSchedule


def fee(school_zone: Column, work_zone: Column, schedule: FeeSchedule) -> Column:
    """Look up the fee. If either flag is null, the unknown-zone fee applies even if the other is set."""
    zone_count = school_zone.cast("int") + work_zone.cast("int")
    fees_by_zone_count = lit([schedule.no_zone, schedule.one_zone, schedule.both_zones])
    return coalesce(get(fees_by_zone_count, zone_count), lit(schedule.unknown_zone))


def zone_name(school_zone: Column, work_zone: Column) -> Column:
    """Return ``both``, ``school``, ``work`` or ``none``, depending on which flags are set."""
    return (
        when(school_zone & work_zone, "both")
        .when(school_zone, "school")
        .when(work_zone, "work")
        .otherwise("none")
    )
