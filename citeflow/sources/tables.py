"""Batch and streaming readers for Parquet tables at ``<data_dir>/<name>.parquet`` (a file or a folder)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from citeflow.schemas import TABLE_SCHEMAS
from citeflow.sources import filesystem


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return filesystem.exists(spark, _table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return (
        spark.read.schema(schema)
        .parquet(_table_path(data_dir, name))
        .select(schema.names)
    )


def stream_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Return a file stream reader, limited to ``files_per_batch`` new files per micro-batch if set."""
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream that picks up newly added files."""
    schema = TABLE_SCHEMAS[name]
    path = _table_path(data_dir, name)
    if filesystem.is_file(spark, path):
        # File streams require a folder or a glob pattern, so match a single file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    return (
        stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(path)
        .select(schema.names)
    )
