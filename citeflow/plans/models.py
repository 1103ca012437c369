"""Models trained on the ticket data.

The predictive models use the policy's last full year as a holdout set: they train on earlier
years, predict the holdout year and report evaluation metrics.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    col,
    count,
    count_if,
    exp,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from citeflow.domain.dataset import Dataset
from citeflow.domain.months import (
    count_per_month_number,
    month_range,
    with_year_and_month,
)
from citeflow.domain.readings import (
    HOUR_FACTOR,
    ROAD_FACTOR,
    fit_reading_model,
    with_hour,
)
from citeflow.domain.tickets import READING_COLUMN, has_plausible_reading
from citeflow.operators.scoring import area_under_roc
from citeflow.operators.timelines import fill_range
from citeflow.policy import DEFAULT_POLICY, Policy
from citeflow.reporting import report
from citeflow.sources.workspace import materialize, materialize_and_measure

_PLATE = "license_plate"


def _holdout_year(policy: Policy, training_years: int) -> int:
    if policy.last_full_year - policy.first_year < training_years:
        raise ValueError(
            f"This model needs {training_years} years before the last full year"
        )
    return policy.last_full_year


def _report_errors(description: str, errors: Mapping[str, float | None]) -> None:
    if errors["model"] is not None:
        report(
            f"Mean absolute error of {description}: {errors['model']:.2f},"
            f" against {errors['mean']:.2f} for always predicting the mean"
        )


def forecast_monthly_tickets(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Forecast monthly ticket counts for the holdout year and return them alongside the actuals.

    The annual forecast is the previous year's total plus a damped trend, split across months by their
    historical share. The damping factor is the ratio of the last two year-over-year changes, clamped
    to [0, 1], so a one-off jump is not extrapolated.
    """
    year = _holdout_year(policy, training_years=1)
    counts_df = count_per_month_number(Dataset(spark, data_dir, policy).dated_tickets)
    months_df = with_year_and_month(
        fill_range(counts_df, "month_number", month_range(policy.first_year, year))
    )
    historical_count = when(col("year") < year, col("ticket_count"))
    global_window = Window.partitionBy()

    def get_year_total(years_back: int) -> Column:
        return F.sum(when(col("year") == year - years_back, col("ticket_count"))).over(
            global_window
        )

    latest_change = get_year_total(1) - get_year_total(2)
    previous_change = get_year_total(2) - get_year_total(3)
    damping = least(
        greatest(try_divide(latest_change, previous_change), lit(0.0)), lit(1.0)
    )
    annual_forecast = greatest(
        get_year_total(1) + damping * zeroifnull(latest_change), lit(0.0)
    )
    month_share = try_divide(
        F.sum(historical_count).over(Window.partitionBy("month")),
        F.sum(historical_count).over(global_window),
    )
    predictions_df = months_df.select(
        "year",
        "month",
        col("ticket_count").alias("actual_count"),
        zeroifnull(annual_forecast * month_share).alias("forecast"),
        avg(historical_count).over(global_window).alias("past_mean"),
    )
    forecast_df, errors = materialize_and_measure(
        predictions_df.where(col("year") == year),
        model=avg(F.abs(col("forecast") - col("actual_count"))),
        mean=avg(F.abs(col("past_mean") - col("actual_count"))),
    )
    _report_errors("the monthly forecast", errors)
    return forecast_df.drop("past_mean")


def estimate_missing_readings(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Impute missing or implausible speed readings, and predict the readings of all holdout tickets.

    The model is additive: the global mean plus road, hour, officer and plate effects.
    """
    year = _holdout_year(policy, training_years=1)
    factors = [ROAD_FACTOR, HOUR_FACTOR, ["officer_id"], [_PLATE]]
    feature_columns = [name for factor in factors for name in factor]
    is_plausible = has_plausible_reading(policy)
    is_training = is_plausible & (F.year("issued_on") < year)
    tickets_df = with_hour(Dataset(spark, data_dir, policy).dated_tickets)

    training_df = materialize(
        tickets_df.where(is_training).select(*feature_columns, READING_COLUMN)
    )
    model = fit_reading_model(
        training_df, factors, fallback=(policy.min_reading + policy.max_reading) / 2
    )

    output_columns = ["id", "ticket_time", READING_COLUMN]
    clamped_estimate = least(
        greatest("expected_mph", lit(policy.min_reading)), lit(policy.max_reading)
    )
    predictions_df = model.predict(
        tickets_df.where(~is_training).select(*output_columns, *feature_columns)
    )
    actual_reading = when(is_plausible, col(READING_COLUMN))
    estimates_df, errors = materialize_and_measure(
        predictions_df.select(*output_columns, clamped_estimate.alias("estimated_mph")),
        model=avg(F.abs(actual_reading - col("estimated_mph"))),
        mean=avg(F.abs(actual_reading - model.mean)),
    )
    _report_errors("the estimated readings", errors)
    return estimates_df


def predict_repeat_offence(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Predict the probability (``risk``) that each previously ticketed plate is ticketed in the holdout year.

    A logistic regression is trained on each plate's ticket history, with labels from the year before
    the holdout year. It then scores the same features shifted forward by one year.
    """
    year = _holdout_year(policy, training_years=2)
    issue_year = F.year("issued_on")
    plate_history_df = materialize(
        Dataset(spark, data_dir, policy)
        .dated_tickets.groupBy(_PLATE)
        .agg(
            count_if(issue_year.between(policy.first_year, year - 3)).alias("earlier"),
            count_if(issue_year == year - 2).alias("second_last"),
            count_if(issue_year == year - 1).alias("last"),
            (count_if(issue_year == year) > 0).alias("reoffended"),
        )
    )
    earlier_count = col("earlier")
    second_last_count = col("second_last")
    last_count = col("last")
    history_years = year - policy.first_year
    examples_df = (
        plate_history_df.where(earlier_count + second_last_count > 0)
        .groupBy("earlier", "second_last")
        .agg(
            count_if(last_count > 0).alias("positives"),
            count_if(last_count == 0).alias("negatives"),
        )
    )
    intercept, weights = _fit_logistic(
        materialize(examples_df),
        _ticket_history_features(earlier_count, second_last_count, history_years - 1),
    )
    features = _ticket_history_features(
        earlier_count + second_last_count, last_count, history_years
    )
    log_odds = sum(
        (weight * feature for weight, feature in zip(weights, features)), lit(intercept)
    )
    scores_df = plate_history_df.select(
        _PLATE,
        (earlier_count + second_last_count + last_count).alias("past_tickets"),
        "reoffended",
        # Round so the scores do not depend on the floating-point summation order across tasks.
        bround(1 / (1 + exp(-log_odds)), 6).alias("risk"),
    ).where(col("past_tickets") > 0)
    auc = area_under_roc(scores_df, "risk", "reoffended")
    report(
        f"Area under the ROC curve of the risk: {'undefined' if auc is None else round(auc, 3)}"
    )
    return scores_df


def _ticket_history_features(
    prior_count: Column, latest_count: Column, num_years: int
) -> list[Column]:
    """Return log-scaled features for a plate's average tickets per year and its count in the latest year."""
    return [log1p((prior_count + latest_count) / num_years), log1p(latest_count)]


def _fit_logistic(
    examples_df: DataFrame, features: list[Column]
) -> tuple[float, list[float]]:
    """Fit a logistic regression to ``positives`` and ``negatives`` counts and return its intercept and weights."""
    if examples_df.isEmpty():
        return 0.0, [0.0] * len(features)
    # Add a small pseudocount to both classes so the coefficients stay finite when one class never occurs.
    weighted_labels = [
        struct(lit(label).alias("label"), (col(count_column) + 0.01).alias("weight"))
        for label, count_column in ((1.0, "positives"), (0.0, "negatives"))
    ]
    training_df = examples_df.select(
        array_to_vector(array(*features)).alias("features"),
        inline(array(*weighted_labels)),
    )
    model = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-9).fit(
        training_df
    )
    return model.intercept, model.coefficients.toArray().tolist()


def segment_drivers(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = 5,
    min_tickets: int = 3,
    seed: int = 42,
    max_passes: int = 1000,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Cluster plates with k-means on ticket count, mean speed, and school zone and work zone shares.

    All four features are standardized, and the ticket count is log-transformed so that a few
    heavily ticketed plates do not form their own clusters. Raises ``RuntimeError`` if k-means
    reaches ``max_passes`` iterations, rather than returning clusters that may not have converged.
    """
    profiles_df = (
        Dataset(spark, data_dir, policy)
        .valid_tickets.where(has_plausible_reading(policy))
        .groupBy(_PLATE)
        .agg(
            count("*").alias("tickets"),
            avg(READING_COLUMN).alias("mean_mph"),
            avg(col("school_zone_ind").cast("int")).alias("school_share"),
            avg(col("work_zone_ind").cast("int")).alias("work_share"),
        )
        .where(col("tickets") >= min_tickets)
    )
    features = [log("tickets"), col("mean_mph"), col("school_share"), col("work_share")]
    profiles_df, feature_stats = materialize_and_measure(
        profiles_df,
        means=array(*map(avg, features)),
        deviations=array(*map(stddev_pop, features)),
    )
    scaled_features = [
        (feature - mean) / stddev
        for feature, mean, stddev in zip(
            features, feature_stats["means"], feature_stats["deviations"]
        )
        if stddev is not None and stddev > 1e-12
    ]
    if not scaled_features:
        # Every feature is constant, and Spark's k-means fails on a single distinct point.
        return profiles_df.withColumn("segment", lit(0))
    features_df = profiles_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=segments, seed=seed, maxIter=max_passes, tol=2e-3, predictionCol="segment"
    ).fit(features_df)
    if model.summary.numIter >= max_passes:
        raise RuntimeError(f"The segments had not settled after {max_passes} passes")
    return model.transform(features_df).drop("features")
