"""Deduplication, upserts and version history for keyed rows.

The version with the highest value in the precedence column is kept. Ties are broken by the highest
values in column order, with null lowest, so the result never depends on arrival order. Deduplication
uses an aggregation, so a key with many versions is partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, xxhash64

from citeflow.operators.bloom import split_by_bloom_filter
from citeflow.operators.joins import fits_broadcast
from citeflow.operators.ordered import (
    next_value,
    build_ordered_groups,
    previous,
    running_sum,
)


def _precedence_struct(df: DataFrame, precedence_col: str) -> Column:
    return struct(precedence_col, *df.drop(precedence_col).columns)


def deduplicate_by_key(
    df: DataFrame, key: str | Sequence[str], precedence_col: str
) -> DataFrame:
    """Return the entire highest-precedence row for each key."""
    keys = [key] if isinstance(key, str) else key
    top_row = F.max(
        _precedence_struct(df.drop(*set(keys) - {precedence_col}), precedence_col)
    )
    output_cols = [
        col(name if name in keys else f"_winner.{name}") for name in df.columns
    ]
    return df.groupBy(*keys).agg(top_row.alias("_winner")).select(*output_cols)


def deduplicate_mostly_unique(
    df: DataFrame, key: str, precedence_col: str
) -> DataFrame:
    """Return the same rows as ``deduplicate_by_key``, optimized for tables with mostly unique keys.

    A Bloom filter of repeated key hashes identifies the candidate duplicates. Only those rows are
    shuffled; the rest stay in their partitions.
    """
    if fits_broadcast(df):
        return deduplicate_by_key(df, key, precedence_col)
    key_hash = xxhash64(key)
    duplicate_hashes_df = (
        df.groupBy(key_hash).count().where(col("count") > 1).drop("count")
    )
    candidates_df, unique_df = split_by_bloom_filter(df, key_hash, duplicate_hashes_df)
    return unique_df.unionByName(deduplicate_by_key(candidates_df, key, precedence_col))


def compute_upsert_changes(
    existing_df: DataFrame, incoming_df: DataFrame, key: str, precedence_col: str
) -> DataFrame:
    """Return ``before`` (null for inserts) and ``after`` structs for each key that an upsert would change.

    ``existing_df`` must hold the current row of every incoming key that has one, and may include other keys.
    Incoming rows that rank below the existing row, or are identical to it, produce no change.
    """
    # Wrap the key in a struct to make the join null-safe.
    row_struct = _precedence_struct(existing_df, precedence_col)
    join_key = struct(key).alias("_key")
    return (
        incoming_df.groupBy(join_key)
        .agg(F.max(row_struct).alias("after"))
        .join(existing_df.select(join_key, row_struct.alias("before")), "_key", "left")
        .where(isnull("before") | (col("after") > col("before")))
        .select("_key.*", "before", "after")
    )


def increment_totals(
    existing_df: DataFrame, increments_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the updated totals of the keys that have increments, given the existing totals of those keys."""
    sums = [F.sum(name).alias(name) for name in existing_df.drop(*keys).columns]
    return existing_df.unionByName(increments_df).groupBy(*keys).agg(*sums)


def build_version_history(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Build an SCD Type 2 history of each key, with ``version``, ``valid_from`` and ``valid_to``.

    Rows with the same key and time are deduplicated first. A row identical to the previous one does
    not create a new version, but reverting to an earlier state does.
    """
    state_cols = df.drop(time_col).columns
    state = struct(*state_cols)
    versions = (
        build_ordered_groups(
            df,
            key,
            [time_col],
            condense=lambda part: deduplicate_by_key(part, [key, time_col], time_col),
        )
        .scan(_before=previous(state))
        .where(~state.eqNullSafe(col("_before")))
        .scan(version=running_sum(lit(1)), valid_to=next_value(time_col))
    )
    return versions.rows.select(
        *state_cols,
        col("version").cast("int"),
        col(time_col).alias("valid_from"),
        "valid_to",
    )
