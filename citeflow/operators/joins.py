"""Equi-joins that handle data skew by salting hot keys.

Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle. It
does not when one input is an aggregate on the join key, which is the usual case in these jobs, so
hot keys are salted explicitly instead.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, spark_partition_id

from citeflow.operators.hot_keys import HotKeys
from citeflow.session import broadcast_threshold, estimated_bytes, shuffle_partitions
from citeflow.sources.workspace import materialize


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the session's broadcast threshold."""
    return estimated_bytes(rows) <= broadcast_threshold(rows.sparkSession)


def materialize_unless_broadcastable(rows: DataFrame) -> DataFrame:
    """Materialise the result of a selective filter, unless it can already be broadcast.

    The planner assumes that a filter keeps every row. If the actual size allows a broadcast join,
    the other side avoids a shuffle.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    left_hot: HotKeys | None = None,
    right_hot: HotKeys | None = None,
) -> DataFrame:
    """Compute ``left.join(right, on, how)``, salting the hot keys of ``left`` to spread them over tasks.

    The rows of each hot key are distributed across shards, and matching rows from the other side are
    replicated to every shard. If Spark can broadcast a side, or no key is hot, a plain join is used.

    Args:
        left: The potentially skewed side. Select only the columns you need first.
        right: The side with few rows per key.
        on: The join key column names. Their types must match on both sides.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        left_hot: The hot keys of a DataFrame upstream of ``left``, which avoids computing
            ``left`` twice.
        right_hot: The hot keys of ``right``, for an inner join that may be skewed on both sides.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Cannot salt a {how} join")
    if right_hot is not None and how != "inner":
        raise ValueError("Only an inner join can be split on its right side")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(right) or (how == "inner" and fits_broadcast(left)):
        return left.join(right, keys, how)
    if left.select(keys).dtypes != right.select(keys).dtypes:
        raise ValueError(
            f"The types of {keys} differ between the sides, and so would their hashes"
        )

    salt_cols = []
    left_hot = left_hot or HotKeys(left, *keys)
    if left_hot.shards:
        salt_cols.append("_left_shard")
        left, right = _salt_join_sides(
            left, right, left_hot.shard_count(*keys), salt_cols[-1]
        )
    if right_hot and right_hot.shards:
        salt_cols.append("_right_shard")
        right, left = _salt_join_sides(
            right, left, right_hot.shard_count(*keys), salt_cols[-1]
        )
    return left.join(right, [*keys, *salt_cols], how).drop(*salt_cols)


@contextmanager
def laid_out(rows: DataFrame, key: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins a materialised table to other DataFrames without reshuffling it each time.

    The other side should have few rows per key. Unless it can be broadcast, the table is salted,
    partitioned and sorted once, then cached until the context exits. Spark recomputes any lost
    partition from the table.
    """
    if fits_broadcast(rows):
        yield lambda other: rows.join(other, key)
        return
    num_shards = HotKeys(rows, key).shard_count(key)
    keys = [key, "_shard"]
    salted_df = _assign_salt(rows, num_shards, "_shard").repartition(
        shuffle_partitions(rows.sparkSession), *keys
    )
    cached_df = salted_df.sortWithinPartitions(*keys).persist()
    try:
        # Spark only knows a cached DataFrame's partitioning and ordering once it is materialised.
        cached_df.count()
        yield lambda other: cached_df.join(
            _replicate_for_salts(other, num_shards, "_shard"), keys
        ).drop("_shard")
    finally:
        cached_df.unpersist()


def _salt_join_sides(
    skewed: DataFrame, other: DataFrame, num_shards: Column, salt: str
) -> tuple[DataFrame, DataFrame]:
    """Assign each ``skewed`` row to one of its key's shards, and replicate each ``other`` row to all of them."""
    return _assign_salt(skewed, num_shards, salt), _replicate_for_salts(
        other, num_shards, salt
    )


def _assign_salt(rows: DataFrame, num_shards: Column, salt: str) -> DataFrame:
    # Adding the partition id spreads identical rows across shards. Unlike a random salt, it assigns
    # a row to the same shard when a lost task is recomputed.
    hashable_cols = [
        name
        for name, data_type in rows.dtypes
        if not re.search("map<|variant", data_type)
    ]
    row_hash = F.hash(*hashable_cols).cast("long") + spark_partition_id()
    return rows.withColumn(salt, pmod(row_hash, num_shards).cast("int"))


def _replicate_for_salts(rows: DataFrame, num_shards: Column, salt: str) -> DataFrame:
    return rows.withColumn(salt, explode(sequence(lit(0), num_shards - 1)))
