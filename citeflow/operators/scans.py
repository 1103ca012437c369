"""Parallel prefix scan of a small state machine over sequences of any length (Ladner and Fischer, 1980).

Each step is a transition table, ``exits``, that maps every entry state to an exit state. Transition
tables compose, so a block of steps can be reduced to a single step before its entry state is known.
Blocks are composed up a tree (up-sweep), then the actual states are propagated back down (down-sweep).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    substring,
)

from citeflow.sources.workspace import materialize

_FAN_IN = 1024


def compute_entry_states(
    steps_df: DataFrame, key: str, states: str, fan_in: int = _FAN_IN
) -> DataFrame:
    """Return the key, ``number`` and entry ``state`` of each step.

    Args:
        steps_df: The sequence key, a ``number`` that is consecutive from 0 within each sequence, and ``exits``,
            with one character for each of the ``states``. It is read twice, so pass a materialized table.
        key: The name of the key column, which must be non-null.
        states: One character per state. The first is the initial state of every sequence.
        fan_in: The maximum number of steps collected into one row, regardless of sequence length.
    """
    if fan_in < 2:
        raise ValueError("The tree needs a fan-in of at least 2")

    def apply_transition(entry_states: Column, exits: Column) -> Column:
        return call_function("translate", entry_states, lit(states), exits)

    def scan_level(level_df: DataFrame, max_length: int) -> DataFrame:
        blocks_df = level_df.groupBy(
            key, expr(f"number div {fan_in}").alias("number")
        ).agg(
            sort_array(collect_list(struct("number", "exits")))["exits"].alias("steps")
        )
        if max_length <= fan_in:
            block_states_df = blocks_df.withColumn("state", lit(states[0]))
        else:
            composed_df = materialize(
                blocks_df.withColumn(
                    "exits", aggregate("steps", lit(states), apply_transition)
                )
            )
            block_states_df = composed_df.join(
                scan_level(composed_df, math.ceil(max_length / fan_in)), [key, "number"]
            )
        state_path = aggregate(
            F.slice("steps", 1, size("steps") - 1),
            col("state"),
            lambda acc, exits: concat(
                acc, apply_transition(substring(acc, -1, 1), exits)
            ),
        )
        exploded_df = block_states_df.select(
            key, "number", posexplode(split(state_path, "")).alias("place", "state")
        )
        return exploded_df.select(
            key, (col("number") * fan_in + col("place")).alias("number"), "state"
        )

    return scan_level(steps_df, (steps_df.agg(F.max("number")).first()[0] or 0) + 1)
