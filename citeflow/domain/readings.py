"""An additive model of expected radar readings, trained on plausible readings."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when, zeroifnull

from citeflow.domain.tickets import READING_COLUMN, TIME_COLUMN
from citeflow.functions.times import has_clock, utc_hour
from citeflow.operators.hot_keys import HotKeys
from citeflow.operators.joins import skew_safe_join
from citeflow.sources.workspace import materialize

# Contextual factors of a traffic stop, as opposed to the identity of the officer or driver.
ROAD_FACTOR = ("speed_limit", "school_zone_ind", "work_zone_ind")
HOUR_FACTOR = ("hour",)

_UNKNOWN_HOUR = -1


def with_hour(dated_tickets: DataFrame) -> DataFrame:
    """Add ``hour``, the hour of the day in UTC. Date-only values get a sentinel value."""
    hour = when(has_clock(TIME_COLUMN), utc_hour(col("issued_at")))
    return dated_tickets.withColumn("hour", coalesce(hour, lit(_UNKNOWN_HOUR)))


@dataclass(frozen=True)
class ReadingModel:
    """A global mean plus one effects table per factor, keyed by the factor's columns."""

    mean: float
    effects: Sequence[DataFrame] = ()

    def predict(self, tickets: DataFrame) -> DataFrame:
        """Add ``expected_mph``. A factor level that was not seen in training has no effect."""
        predictions = tickets.withColumn("expected_mph", lit(self.mean))
        for effects in self.effects:
            join_keys = effects.drop("effect").columns
            predictions = (
                skew_safe_join(
                    predictions,
                    effects,
                    join_keys,
                    "left",
                    left_hot=HotKeys(tickets, *join_keys),
                )
                .withColumn("expected_mph", col("expected_mph") + zeroifnull("effect"))
                .drop("effect")
            )
        return predictions


def fit_reading_model(
    training_df: DataFrame,
    factors: Sequence[Sequence[str]],
    fallback: float,
    shrinkage: float = 5.0,
) -> ReadingModel:
    """Fit the factors sequentially, each on the residuals of the previous ones.

    Args:
        training_df: Tickets with plausible readings. Scanned once per factor.
        factors: For each factor, the columns that define a level.
        fallback: The prediction to use when there is no training data.
        shrinkage: Pseudo-count of zero residuals added to each level, to regularize rare levels.
    """
    mean = training_df.agg(avg(READING_COLUMN)).first()[0]
    model = ReadingModel(fallback if mean is None else mean)
    effect = F.sum(col(READING_COLUMN) - col("expected_mph")) / (count("*") + shrinkage)
    for factor in factors:
        effects = (
            model.predict(training_df).groupBy(*factor).agg(effect.alias("effect"))
        )
        model = ReadingModel(model.mean, [*model.effects, materialize(effects)])
    return model
