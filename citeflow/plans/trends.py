"""Time series of ticket counts by year, month, day and hour.

Each job first aggregates by period. The policy's year range bounds the number of periods, so the
window functions that follow run on a few thousand rows at most, regardless of ticket volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    get,
    inline,
    lag,
    lit,
    monthname,
    pmod,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from citeflow.domain import questions
from citeflow.domain.dataset import Dataset
from citeflow.domain.months import (
    count_per_month_number,
    month_range,
    with_year_and_month,
)
from citeflow.domain.tickets import filter_with_time_of_day, with_issue_time
from citeflow.functions import times
from citeflow.operators.ranking import top_k_per_group
from citeflow.operators.timelines import fill_gaps, fill_range
from citeflow.policy import DEFAULT_POLICY, Policy

_SEASONS = ["winter", "spring", "summer", "autumn"]
_HOURS_PER_WEEK = 7 * 24
_HOURS_FROM_MONDAY_TO_EPOCH = 3 * 24


def ticket_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ticket's time into a timestamp and calendar fields, all null if unparseable.

    Calendar fields use the date as written, even if the UTC offset shifts the timestamp to another day.
    """
    year, month = times.year_and_month("issued_on")
    return with_issue_time(Dataset(spark, data_dir).tickets).select(
        "id",
        "ticket_time",
        "issued_at",
        year,
        month,
        monthname("issued_on").alias("month_name"),
        times.year_month_label(F.year("issued_on"), F.month("issued_on")).alias(
            "year_month"
        ),
    )


def _monthly_counts(spark: SparkSession, data_dir: str, policy: Policy) -> DataFrame:
    return questions.count_per_month(Dataset(spark, data_dir, policy).valid_tickets)


def tickets_per_month(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the valid tickets per month, labelled by ``year_month``."""
    return questions.labelled(_monthly_counts(spark, data_dir, policy))


def top_months(
    spark: SparkSession, data_dir: str, *, k: int = 3, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank the ``k`` months with the most valid tickets."""
    return questions.rank_top_months(_monthly_counts(spark, data_dir, policy), k)


def monthly_timeline(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the valid tickets per month, chronologically. Unparseable times sort last, as null."""
    return questions.timeline(_monthly_counts(spark, data_dir, policy))


def yearly_trend(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the valid tickets per year, ordered by year."""
    return questions.sum_per_year(_monthly_counts(spark, data_dir, policy))


def seasonal_trend(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the valid tickets per calendar month across all years, ordered January to December."""
    return questions.sum_per_month_of_year(_monthly_counts(spark, data_dir, policy))


def monthly_growth(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute month-over-month and year-over-year ticket ratios, and the year-to-date total."""
    counts = count_per_month_number(Dataset(spark, data_dir, policy).dated_tickets)
    month_window = Window.orderBy("month_number")

    def lag_ratio(lag_months: int) -> Column:
        return try_divide(
            "ticket_count", lag("ticket_count", lag_months).over(month_window)
        )

    return with_year_and_month(fill_gaps(counts, "month_number")).select(
        "year",
        "month",
        "ticket_count",
        lag_ratio(1).alias("month_ratio"),
        lag_ratio(12).alias("year_ratio"),
        F.sum("ticket_count")
        .over(month_window.partitionBy("year"))
        .alias("year_to_date"),
    )


def _full_year_monthly_counts(
    spark: SparkSession, data_dir: str, policy: Policy
) -> DataFrame:
    counts = count_per_month_number(Dataset(spark, data_dir, policy).dated_tickets)
    months = fill_range(
        counts, "month_number", month_range(policy.first_year, policy.last_full_year)
    )
    return with_year_and_month(months)


def trend_highlights(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find the month, season and year with the highest and lowest ratio to their baseline.

    Only the policy's full years are included. ``ratio`` compares a month or season with the mean
    over all months or seasons, and a year with the previous year. Winter starts in December; ties
    go to the earlier period.
    """
    year = col("year")
    month = col("month")
    kind = col("kind")
    season = floor(month % 12 / 3).cast("int")
    periods = {
        "month": (month, times.month_name(month)),
        "season": (season, get(lit(_SEASONS), season)),
        "year": (year, year.cast("string")),
    }
    period_structs = [
        struct(
            lit(name).alias("kind"), position.alias("position"), label.alias("period")
        )
        for name, (position, label) in periods.items()
    ]
    kind_window = Window.partitionBy("kind")
    previous_year_count = lag("ticket_count").over(kind_window.orderBy("position"))
    baseline = when(kind == "year", previous_year_count).otherwise(
        avg("ticket_count").over(kind_window)
    )
    period_ratios = (
        _full_year_monthly_counts(spark, data_dir, policy)
        .select(inline(array(*period_structs)), "ticket_count")
        .groupBy("kind", "position", "period")
        .agg(F.sum("ticket_count").alias("ticket_count"))
        .withColumn("ratio", try_divide("ticket_count", baseline))
        .dropna(subset="ratio")
        .withColumn("extreme", explode(lit(["highest", "lowest"])))
    )
    sort_key = when(col("extreme") == "highest", -col("ratio")).otherwise(col("ratio"))
    extremes = top_k_per_group(
        period_ratios, ["kind", "extreme"], [sort_key, "position"], 1
    )
    return extremes.select("kind", "extreme", "period", "ticket_count", "ratio")


def seasonal_decomposition(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Decompose the monthly counts of the policy's full years into trend and seasonal components.

    Uses classical multiplicative decomposition: the trend is a centred 12-month moving average, and
    a month's seasonal index is its mean ratio to the trend, normalized so the indexes average one.
    """
    outer_window = Window.orderBy("month_number").rowsBetween(-6, 6)
    inner_window = Window.orderBy("month_number").rowsBetween(-5, 5)
    moving_average = (
        F.sum("ticket_count").over(outer_window)
        + F.sum("ticket_count").over(inner_window)
    ) / 24
    raw_index = avg(try_divide("ticket_count", "trend")).over(
        Window.partitionBy("month")
    )
    mean_index = avg("raw_index").over(Window.partitionBy())
    return (
        _full_year_monthly_counts(spark, data_dir, policy)
        .withColumn(
            "trend", when(F.count("*").over(outer_window) == 13, moving_average)
        )
        .withColumn("raw_index", raw_index)
        .withColumn("seasonal_index", try_divide("raw_index", mean_index))
        .select("year", "month", "ticket_count", "trend", "seasonal_index")
        .withColumn("adjusted_count", try_divide("ticket_count", "seasonal_index"))
    )


def daily_ticket_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_days: int = 28,
    deviations: int = 3,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Flag days whose count exceeds the trailing mean by more than ``deviations`` standard deviations."""
    daily_counts = (
        Dataset(spark, data_dir, policy)
        .dated_tickets.groupBy(unix_date("issued_on").alias("day_number"))
        .agg(F.count("*").alias("ticket_count"))
    )
    baseline_window = Window.orderBy("day_number").rowsBetween(-baseline_days, -1)
    # Use exact integer arithmetic, scaled by baseline_days, to avoid rounding errors at the threshold.
    count = col("ticket_count").cast("decimal(16,0)")
    total = when(
        F.count("*").over(baseline_window) == baseline_days,
        F.sum(count).over(baseline_window),
    )
    scaled_excess = baseline_days * count - col("total")
    scaled_variance = baseline_days * col("squares") - col("total") * col("total")
    is_spike = (scaled_excess > 0) & (
        scaled_excess * scaled_excess > deviations**2 * scaled_variance
    )
    return (
        fill_gaps(daily_counts, "day_number")
        .withColumns(
            {"total": total, "squares": F.sum(count * count).over(baseline_window)}
        )
        .select(
            date_from_unix_date("day_number").alias("day"),
            "ticket_count",
            (col("total").cast("double") / baseline_days).alias("baseline_mean"),
            (sqrt(scaled_variance) / baseline_days).alias("baseline_stddev"),
            coalesce(is_spike, lit(False)).alias("is_spike"),
        )
    )


def weekday_hour_profile(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count tickets for all 168 hours of the week in UTC, with Monday as weekday 1."""
    hours = (
        times.period_number(col("issued_at"), times.SECONDS_PER_HOUR)
        + _HOURS_FROM_MONDAY_TO_EPOCH
    )
    hourly_counts = (
        filter_with_time_of_day(Dataset(spark, data_dir, policy).dated_tickets)
        .groupBy(pmod(hours, lit(_HOURS_PER_WEEK)).cast("int").alias("slot"))
        .agg(
            F.count("*").alias("ticket_count"),
            count_if("school_zone_ind").alias("school_zone_tickets"),
            count_if("work_zone_ind").alias("work_zone_tickets"),
        )
    )
    return fill_range(hourly_counts, "slot", range(_HOURS_PER_WEEK)).select(
        (floor(col("slot") / 24) + 1).cast("int").alias("weekday"),
        pmod("slot", lit(24)).alias("hour"),
        *hourly_counts.drop("slot").columns,
    )
