"""Detection of hot keys (keys with too many rows for one task), so skew handling applies only to them."""

import math
from functools import cached_property
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, desc, lit, when, xxhash64

from citeflow.session import shuffle_partitions

ROWS_PER_SHARD_SETTING = "spark.citeflow.skew.rowsPerShard"
_DEFAULT_ROWS_PER_SHARD = 10_000
_SAMPLE_ROWS_PER_SHARD = 100

# Shards are hash-partitioned, so several per partition are needed to balance the load.
_SHARDS_PER_PARTITION = 4


class HotKeys:
    """The hot keys of a DataFrame, detected lazily on first use and then cached.

    They are estimated from a sample. Estimation errors affect load balance, but never correctness.
    """

    def __init__(self, df: DataFrame, *keys: str) -> None:
        self._rows, self._keys = df, keys

    @cached_property
    def shards(self) -> dict[int, int]:
        """Map each hot key's hash to its shard count, in descending order of key frequency.

        The shard size scales with the total row count, so the number of shuffle partitions bounds
        the number of hot keys and shards regardless of data size.
        """
        spark = self._rows.sparkSession
        max_shards = _SHARDS_PER_PARTITION * shuffle_partitions(spark)
        min_rows = int(
            spark.conf.get(ROWS_PER_SHARD_SETTING, str(_DEFAULT_ROWS_PER_SHARD))
        )
        fraction = min(_SAMPLE_ROWS_PER_SHARD / min_rows, 1.0)
        counts = (
            self._rows.select(*self._keys)
            .sample(fraction, seed=0)
            .rollup(xxhash64(*self._keys))
            .count()
            .where(col("count") > fraction * min_rows)
            .orderBy(desc("count"))
            .limit(max_shards + 1)
        )
        key_sizes = dict(counts.collect())
        shard_size = max(fraction * min_rows, key_sizes.pop(None, 0) / max_shards)
        return {
            key_hash: math.ceil(size / shard_size)
            for key_hash, size in key_sizes.items()
            if size > shard_size
        }

    def includes(self, *keys: str) -> Column:
        """Return a non-null boolean column that is true where these columns contain a hot key."""
        return xxhash64(*keys).isin(*self.shards) if self.shards else lit(False)

    def shard_count(self, *keys: str) -> Column:
        """Return the shard count for the key in these columns, which is 1 unless the key is hot."""
        if not self.shards:
            return lit(1)
        shards_by_hash = create_map(*map(lit, chain.from_iterable(self.shards.items())))
        return when(self.includes(*keys), shards_by_hash[xxhash64(*keys)]).otherwise(1)

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into non-skewed rows and hot-key rows. The latter is None if no key is hot.

        The non-skewed rows are repartitioned by key, so aggregations and windows on it need no extra shuffle.
        """
        non_skewed_df = df.where(~self.includes(key)).repartition(key)
        return non_skewed_df, df.where(self.includes(key)) if self.shards else None
