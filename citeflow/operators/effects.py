"""Ridge regression on two crossed factors, each with any number of levels.

The effects of the second factor are eliminated from the normal equations, and the reduced system is
solved by the Chronopoulos and Gear (1989) variant of preconditioned conjugate gradients, which needs
one pass over the data per iteration. All vectors are DataFrames. The driver collects only three
aggregates per iteration, plus the subject vector if it is small enough to broadcast.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
)

from citeflow.operators.joins import fits_broadcast, laid_out, skew_safe_join
from citeflow.session import broadcast_threshold, shuffle_partitions
from citeflow.sources.workspace import cached, materialize, materialize_and_measure

# A vector stores a numeric id and a value for each subject.
_BYTES_PER_SUBJECT = 16


def fit_crossed_effects(
    cells: DataFrame, penalty: float, tolerance: float = 1e-7, max_steps: int = 200
) -> DataFrame:
    """Estimate the ``effect`` of each ``subject``, controlling for the effects of its partners.

    Minimises the sum over observations of (y - subject effect - partner effect) squared, plus
    ``penalty`` times the sum of all squared effects.

    Args:
        cells: One row per ``subject`` and ``partner``, with the observation count ``n`` and their sum ``y``.
        penalty: The L2 regularisation strength; must be positive.
        tolerance: A guaranteed upper bound on the error of every returned effect.
        max_steps: The iteration limit. Raises ``RuntimeError`` if the effects have not converged by then.
    """
    if penalty <= 0:
        raise ValueError("The penalty must be positive")
    cells = materialize(cells)
    # Every iteration shuffles per-subject sums, and a surrogate id is much smaller than most keys.
    subjects, metrics = materialize_and_measure(
        cells.select("subject")
        .distinct()
        .withColumn("number", monotonically_increasing_id()),
        count=count("*"),
    )
    indexed = skew_safe_join(cells, subjects, "subject").select(
        col("number").alias("subject"), "partner", "n", "y"
    )
    can_broadcast_vector = metrics["count"] * _BYTES_PER_SUBJECT <= broadcast_threshold(
        cells.sparkSession
    )
    solve = (
        _solve_with_broadcast
        if can_broadcast_vector and not fits_broadcast(cells)
        else _solve_with_shuffle_joins
    )
    effects = solve(indexed, penalty, tolerance, max_steps)
    return subjects.join(
        effects.withColumnRenamed("subject", "number"), "number"
    ).select("subject", "effect")


def _solve_with_broadcast(
    cells: DataFrame, penalty: float, tolerance: float, max_steps: int
) -> DataFrame:
    """Solve for the effects by broadcasting the subject vector to cells partitioned by partner.

    A partner has at most one cell per subject, so no partner is too large for a single task.
    """
    partitioned = cells.repartition(
        shuffle_partitions(cells.sparkSession), "partner"
    ).sortWithinPartitions("partner")
    with cached(partitioned) as cached_df:
        # Spark only knows a cached DataFrame's partitioning and ordering once it is materialised.
        cached_df.count()

        def compute_partner_term(vector: DataFrame) -> DataFrame:
            mean = F.sum(col("n") * col("value")) / (F.sum("n") + penalty)
            means = (
                cached_df.join(broadcast(vector), "subject")
                .groupBy("partner")
                .agg(mean.alias("value"))
            )
            return _sum_per_subject(cached_df.join(means.hint("merge"), "partner"))

        weighted = _with_shares(
            cached_df.join(
                _aggregate_partner_totals(cached_df, penalty).hint("merge"), "partner"
            )
        )
        return _solve(weighted, compute_partner_term, penalty, tolerance, max_steps)


def _solve_with_shuffle_joins(
    cells: DataFrame, penalty: float, tolerance: float, max_steps: int
) -> DataFrame:
    """Solve for the effects of any number of subjects. Each iteration shuffles up to two sums per cell."""
    cells = materialize(cells)
    cells = materialize(
        _with_shares(
            skew_safe_join(cells, _aggregate_partner_totals(cells, penalty), "partner")
        )
    )
    with (
        laid_out(
            cells.select("subject", "partner", "share"), "subject"
        ) as join_on_subject,
        laid_out(cells.select("subject", "partner", "n"), "partner") as join_on_partner,
    ):

        def compute_partner_term(vector: DataFrame) -> DataFrame:
            means = (
                join_on_subject(vector)
                .groupBy("partner")
                .agg(expr("sum(share * value) AS value"))
            )
            return _sum_per_subject(join_on_partner(means))

        return _solve(cells, compute_partner_term, penalty, tolerance, max_steps)


def _sum_per_subject(df: DataFrame) -> DataFrame:
    return df.groupBy("subject").agg(expr("sum(n * value) AS value"))


def _aggregate_partner_totals(cells: DataFrame, penalty: float) -> DataFrame:
    return cells.groupBy("partner").agg(
        (F.sum("n") + penalty).alias("weight"), F.sum("y").alias("partner_y")
    )


def _with_shares(cells_with_totals: DataFrame) -> DataFrame:
    """Add each cell's weight in its partner's regularised mean as ``share``, and demean ``y`` by that mean."""
    share = col("n") / col("weight")
    demeaned_y = col("y") - share * col("partner_y")
    return cells_with_totals.select(
        "subject", "partner", "n", share.alias("share"), demeaned_y.alias("y")
    )


def _solve(
    cells: DataFrame,
    partner_term: Callable[[DataFrame], DataFrame],
    penalty: float,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Solve for the subject effects by preconditioned conjugate gradients.

    ``partner_term`` maps a ``value`` per subject to the part absorbed by the partner effects.
    """

    def apply_system_matrix(state: DataFrame) -> DataFrame:
        """Add ``image``, the product of the system matrix and the ``scaled`` column."""
        correction = partner_term(state.select("subject", col("scaled").alias("value")))
        product = col("weight") * col("scaled") - col("value")
        return (
            state.join(correction, "subject").withColumn("image", product).drop("value")
        )

    def sum_with_penalty(values: Column) -> Column:
        return F.sum(values) + penalty

    # "margin" is the row sum of the system matrix. Because that is an M-matrix, the error of every
    # effect is bounded by the largest ratio of residual to margin.
    state = materialize(
        cells.groupBy("subject").agg(
            sum_with_penalty(col("n")).alias("weight"),
            sum_with_penalty(col("n") * (1 - col("share"))).alias("diagonal"),
            sum_with_penalty(penalty * col("share")).alias("margin"),
            F.sum("y").alias("residual"),
            *(
                lit(0.0).alias(name)
                for name in ("effect", "direction", "direction_image")
            ),
        )
    )
    preconditioned_residual = col("residual") / col("diagonal")
    alpha = gamma = None
    for _ in range(max_steps):
        state, metrics = materialize_and_measure(
            apply_system_matrix(state.withColumn("scaled", preconditioned_residual)),
            gamma=F.sum(col("residual") * col("scaled")),
            delta=F.sum(col("image") * col("scaled")),
            error=F.max(F.abs("residual") / col("margin")),
        )
        if (metrics["error"] or 0.0) <= tolerance:
            return state.select("subject", "effect")
        beta = metrics["gamma"] / gamma if gamma else 0.0
        gamma = metrics["gamma"]
        alpha = gamma / (metrics["delta"] - (beta * gamma / alpha if alpha else 0.0))
        direction = col("scaled") + beta * col("direction")
        direction_image = col("image") + beta * col("direction_image")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_image": direction_image,
                "effect": col("effect") + alpha * direction,
                "residual": col("residual") - alpha * direction_image,
            }
        )
    raise RuntimeError(f"The effects have not converged after {max_steps} steps")
