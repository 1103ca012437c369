"""Balanced sharding that keeps groups together, using longest-processing-time (LPT) scheduling.

Groups are assigned, largest first, to the currently least-loaded shard (Graham, 1969). The algorithm
is sequential, but groups of equal size are interchangeable. The heap therefore runs over the histogram
of group sizes, which has fewer than sqrt(2 B) + 1 rows for a total size of B, and groups look up
their shard in parallel. The result is identical to that of the sequential algorithm.
"""

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from citeflow.functions.arrays import count_leading
from citeflow.llm.columns import as_column, unwrap_row, wrap_row
from citeflow.llm.rows import numbered
from citeflow.operators.joins import skew_safe_join
from citeflow.sources.workspace import materialize

_SCHEDULE_SCHEMA = pa.schema(
    {"size": pa.int64(), "shards": pa.list_(pa.int32()), "ends": pa.list_(pa.int64())}
)


def assign_shards(
    df: DataFrame,
    shard_count: int,
    *,
    group: Column | str,
    size: Column | str,
    order: Column | str,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard) columns, both consecutive and zero-based.

    Rows with the same ``group`` share a shard, and nulls form one group. The loads of any two shards
    differ by at most the size of one group. A null or negative ``size`` is treated as 0. Ties on group
    size are broken by group hash, and ties on load by shard number. Slots follow ``order``, nulls
    first; tied rows, including duplicates, get distinct slots. Existing columns with either name are
    overwritten, and empty input returns an empty DataFrame.

    All columns are carried through two shuffles, so select only those that are needed.
    """
    if shard_count < 1:
        raise ValueError("There must be at least one shard")
    members_df = materialize(
        df.select(
            wrap_row(),
            xxhash64(group).alias("group"),
            greatest(as_column(size).cast("long"), lit(0)).alias("size"),
            as_column(order).alias("order"),
            monotonically_increasing_id().alias("serial"),
        ),
        "members",
    )
    assigned_df = skew_safe_join(
        members_df, _assign_groups_to_shards(members_df, shard_count), "group"
    )
    numbered_df = numbered(
        assigned_df.select("row", "shard", "order", "serial"),
        "shard",
        "order",
        "serial",
    )
    shard_offsets_df = numbered_df.groupBy("shard").agg(
        F.min("position").alias("start")
    )
    slotted_df = numbered_df.join(broadcast(shard_offsets_df), "shard").withColumn(
        "slot", col("position") - col("start")
    )
    return unwrap_row(slotted_df, "shard", "slot")


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write rows as Parquet to a new directory, partitioned by shard and sorted by slot within each file."""
    repartitioned_df = sharded_df.repartition(
        "shard", floor(col("slot") / rows_per_file)
    )
    writer = repartitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    )
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path)


def _assign_groups_to_shards(members_df: DataFrame, shard_count: int) -> DataFrame:
    """Return the ``shard`` assigned to each ``group``."""
    groups_df = numbered(
        members_df.groupBy("group").agg(F.sum("size").alias("size")),
        desc("size"),
        "group",
    )
    histogram_df = (
        groups_df.groupBy("size")
        .count()
        .repartition(1)
        .sortWithinPartitions(desc("size"))
    )
    schedule_df = histogram_df.mapInArrow(
        lambda batches: _build_schedule(batches, shard_count),
        "size long, shards array<int>, ends array<long>",
    )
    range_index = count_leading(
        col("ends"), lambda end: end <= col("position"), shard_count
    )
    scheduled_df = skew_safe_join(
        groups_df, materialize(schedule_df, "schedule"), "size"
    )
    return materialize(
        scheduled_df.select("group", col("shards")[range_index].alias("shard")),
        "groups",
    )


def _build_schedule(
    histogram: Iterator[pa.RecordBatch], shard_count: int
) -> Iterator[pa.RecordBatch]:
    """For each group size, yield the assigned shards and the exclusive end of each shard's position range."""
    heap = [(0, shard) for shard in range(shard_count)]
    position = 0
    for batch in histogram:
        schedule_rows = []
        for size, count in zip(batch["size"].to_pylist(), batch["count"].to_pylist()):
            groups_per_shard = _assign_to_least_loaded(heap, max(size, 1), count)
            ends = list(accumulate(groups_per_shard.values(), initial=position))[1:]
            schedule_rows.append(
                {"size": size, "shards": list(groups_per_shard), "ends": ends}
            )
            position += count
        yield pa.RecordBatch.from_pylist(schedule_rows, _SCHEDULE_SCHEMA)


def _assign_to_least_loaded(
    heap: list[tuple[int, int]], size: int, count: int
) -> Counter:
    """Assign each of ``count`` equal-sized groups to the least-loaded shard and return the count per shard.

    Shards within ``size`` of the minimum load are filled round-robin, so full rounds are assigned in bulk.
    """
    groups_per_shard = Counter()
    while count:
        least_loaded = [heapq.heappop(heap)]
        cutoff = least_loaded[0][0] + size, least_loaded[0][1]
        while heap and len(least_loaded) < count and heap[0] < cutoff:
            least_loaded.append(heapq.heappop(heap))
        rounds = count // len(least_loaded)
        if heap:
            rounds = min(rounds, max(1, (heap[0][0] - least_loaded[-1][0]) // size))
        for load, shard in least_loaded:
            heapq.heappush(heap, (load + rounds * size, shard))
            groups_per_shard[shard] += rounds
        count -= rounds * len(least_loaded)
    return groups_per_shard
