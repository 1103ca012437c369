"""Run streaming queries over the available input with exactly-once semantics.

Spark's checkpoint records which input belongs to each micro-batch, and a stored table ignores
versions it has already committed. Together they make it safe to restart at any point. Both live in
the job's output directory and must stay in sync: to start from scratch, use a new directory.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from citeflow.sources.stored import StoredTable

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Keep state in RocksDB rather than on the heap, unless the session already sets a provider.

    These jobs accept arbitrarily late data, so their state is never evicted.
    """
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)


def for_each_batch(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each micro-batch and its table version, blocking until all finish.

    Versions start at 1; version 0 is reserved for a table's seed data.
    """
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .foreachBatch(lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1))
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_aggregates(
    aggregates_df: DataFrame, output_dir: str, table_name: str, key: list[str]
) -> DataFrame:
    """Upsert a streaming aggregation's updated rows by key and return the full table."""
    table = StoredTable(
        aggregates_df.sparkSession,
        f"{output_dir}/{table_name}",
        aggregates_df.schema,
        key,
    )

    def upsert_batch(updates_df: DataFrame, version: int) -> None:
        if table.has(version):
            # A replayed batch still has to be computed, or Spark's state store would not advance.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.apply(updates_df, version)

    for_each_batch(
        aggregates_df, f"{output_dir}/checkpoints/{table_name}", upsert_batch, "update"
    )
    return table.read()
