"""Read raw input files as rows of ``file_name`` and ``content``.

Files are stored either directly in the data directory or in an archive table with one row per file, which
avoids listing and opening millions of small files. The archive takes precedence if both exist.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    substr,
    substring_index,
    try_to_timestamp,
    url_decode,
    when,
)

from citeflow.session import bytes_per_task, estimated_bytes
from citeflow.sources import filesystem, tables

# Smaller archives are faster to parse than to shuffle, and larger ones have enough row groups to parallelize.
_MIN_BYTES_TO_REPARTITION = 2**20
_MAX_BYTES_PER_CORE_TO_REPARTITION = 2**26

# Reading a whole file as one row takes several times its size in memory.
_MAX_SMALL_FILE_BYTES = 2**25

_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class RawFileSource:
    """A type of input file, defined by an optional archive table and a file name glob pattern."""

    archive: str | None
    pattern: str

    def is_archived(self, spark: SparkSession, data_dir: str) -> bool:
        """Return whether the data directory has an archive table for these files."""
        return self.archive is not None and tables.has_table(
            spark, data_dir, self.archive
        )

    def name_matches(self) -> Column:
        """Return a condition that is true where ``file_name`` matches the input pattern."""
        return col("file_name").like(self.pattern.replace("_", r"\_").replace("*", "%"))

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read each matching file as a single row, regardless of size."""
        if self.is_archived(spark, data_dir):
            archive_df = tables.read_table(spark, data_dir, self.archive)
            return _repartition_if_compact(archive_df, archive_df).where(
                self.name_matches()
            )
        pattern = f"{data_dir}/{self.pattern}*"
        text_df = spark.read.text(pattern, wholetext=True)
        return (
            _whole_files(text_df)
            .union(_empty_files(text_df, pattern))
            .where(self.name_matches())
        )

    def has_input(self, spark: SparkSession, data_dir: str) -> bool:
        """Return whether an archive or a matching file exists."""
        return self.is_archived(spark, data_dir) or filesystem.has_match(
            spark, f"{data_dir}/{self.pattern}"
        )

    def leftovers(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """List the ``file_name`` of each non-input file, such as a ``.tmp`` file, without opening any."""
        if self.is_archived(spark, data_dir):
            names_df = tables.read_table(spark, data_dir, self.archive).select(
                "file_name"
            )
        else:
            names_df = _list_file_names(spark.read.text(f"{data_dir}/{self.pattern}*"))
        return names_df.where(~self.name_matches())

    def read_small(
        self, spark: SparkSession, data_dir: str, *, with_empty: bool = False
    ) -> DataFrame:
        """Read all archived files, or a directory's small files, as one row per file.

        A directory's zero-byte files require an extra listing, so they are included only if ``with_empty`` is set.
        """
        if self.is_archived(spark, data_dir):
            return self.read(spark, data_dir)
        pattern = f"{data_dir}/{self.pattern}"
        text_df = spark.read.text(pattern, wholetext=True)
        small_df = _whole_files(text_df.where(~_is_large(spark)))
        return (
            small_df.union(_empty_files(text_df, pattern)) if with_empty else small_df
        )

    def read_large(
        self, spark: SparkSession, data_dir: str, separator: str
    ) -> DataFrame | None:
        """Read large files in parallel as chunks split on a separator, or return None if there are none.

        A file's chunks are ordered by their ``split`` offset, then by a consecutive ``serial`` within the split.
        Each chunk includes the ``file_size`` in bytes.
        """
        if self.is_archived(spark, data_dir):
            return None
        chunks_df = _large_file_chunks(
            spark.read.text(f"{data_dir}/{self.pattern}", lineSep=separator)
        )
        return with_serial_numbers(chunks_df)

    def stream(
        self,
        spark: SparkSession,
        data_dir: str,
        separator: str,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream matching files as they arrive.

        A directory stream also has ``split`` and ``file_size`` columns. They are null for a small file, which is
        read as one row. A large file is split on the separator, with all its chunks in the same micro-batch.
        """
        if self.is_archived(spark, data_dir):
            stream_df = tables.stream_table(
                spark, data_dir, self.archive, files_per_batch
            )
            archive_df = tables.read_table(spark, data_dir, self.archive)
            return _repartition_if_compact(
                stream_df.where(self.name_matches()), archive_df
            )
        whole_text_df, chunks_df = (
            tables.stream_reader(spark, files_per_batch).text(
                f"{data_dir}/{self.pattern}", **options
            )
            for options in ({"wholetext": True}, {"lineSep": separator})
        )
        return _whole_files(whole_text_df.where(~_is_large(spark))).unionByName(
            _large_file_chunks(chunks_df), allowMissingColumns=True
        )


# File name patterns for the three types of input file.
TICKET_FILES = RawFileSource("ticket_files", "*speeding_tickets_*.json")
PEOPLE_FILES = RawFileSource("people_files", "*_people_*.csv")
AUTOMOBILE_FILES = RawFileSource("automobile_files", "*_automobiles_*.xml")


def with_serial_numbers(chunks_df: DataFrame) -> DataFrame | None:
    """Add a ``serial`` to chunks that are still in scan order, or return None if there are no chunks."""
    return (
        None
        if chunks_df.isEmpty()
        else chunks_df.withColumn("serial", monotonically_increasing_id())
    )


def _repartition_if_compact(files_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Repartition the files across all cores if their archive is too compact to be read with full parallelism.

    Text compresses well and parses slowly, so one row group can take minutes to process.
    """
    num_cores = archive_df.sparkSession.sparkContext.defaultParallelism
    is_medium_sized = (
        _MIN_BYTES_TO_REPARTITION
        < estimated_bytes(archive_df)
        < num_cores * _MAX_BYTES_PER_CORE_TO_REPARTITION
    )
    if is_medium_sized and len(archive_df.inputFiles()) < num_cores:
        return files_df.repartition(num_cores, "file_name")
    return files_df


def _empty_files(text_df: DataFrame, pattern: str) -> DataFrame:
    """Return the zero-byte files, which Spark's readers list but produce no rows for."""
    non_empty_df = (
        text_df.sparkSession.read.format("binaryFile")
        .load(pattern)
        .select(_decode_file_name("_metadata.file_name"))
    )
    return (
        _list_file_names(text_df)
        .join(non_empty_df, "file_name", "left_anti")
        .withColumn("content", lit(""))
    )


def _list_file_names(text_df: DataFrame) -> DataFrame:
    return filesystem.input_files(text_df).select(
        _decode_file_name(substring_index("path", "/", -1))
    )


def _is_large(spark: SparkSession) -> Column:
    return col("_metadata.file_size") > min(
        _MAX_SMALL_FILE_BYTES, bytes_per_task(spark)
    )


def _decode_file_name(encoded_name: Column | str) -> Column:
    """Decode the last segment of a URI into ``file_name``. In a URI path, a plus sign is literal, not a space."""
    return url_decode(replace(encoded_name, lit("+"), lit("%2B"))).alias("file_name")


def _whole_files(text_df: DataFrame) -> DataFrame:
    """Return whole-file rows without the byte order mark, which Spark strips only when it splits a file."""
    text = col("value")
    content = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(
        text
    )
    return text_df.select(
        _decode_file_name("_metadata.file_name"), content.alias("content")
    )


def _large_file_chunks(text_df: DataFrame) -> DataFrame:
    return text_df.where(_is_large(text_df.sparkSession)).select(
        _decode_file_name("_metadata.file_name"),
        col("value").alias("content"),
        col("_metadata.file_block_start").alias("split"),
        "_metadata.file_size",
    )


def parse_delivery_time(file_name: Column) -> Column:
    """Parse a file name's leading ``yyyyMMddHHmmss`` UTC timestamp, returning null if it is missing or invalid."""
    timestamp_str = concat(regexp_extract(file_name, r"^\d{14}", 0), lit("Z"))
    return try_to_timestamp(timestamp_str, lit("yyyyMMddHHmmssX"))
