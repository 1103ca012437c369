"""Versioned result tables that stay consistent when a job is stopped, retried or rerun.

Every write goes to a new versioned subfolder and is committed once Spark writes its ``_SUCCESS``
marker. Nothing is overwritten or deleted: readers never see a partial write, and writing an
already committed version is a no-op, which makes micro-batch replays idempotent. A table supports
only one writer at a time.

Read a table with ``open_table``. External tools should read the folder that ``overwrite_table``
reports or that ``StoredTable.compact`` returns, which contains each current row exactly once.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, substring_index, xxhash64
from pyspark.sql.types import StructType

from citeflow.operators.bloom import split_by_bloom_filter
from citeflow.operators.joins import fits_broadcast
from citeflow.reporting import report
from citeflow.session import estimated_bytes
from citeflow.sources import filesystem

# A part contains a single write's changes, all changes since the snapshot, or a full snapshot.
_CHANGES = "changes"
_MERGED = "merged"
_SNAPSHOT = "snapshot"
_SUCCESS_MARKER = "_SUCCESS"
_METADATA_FILE = "_table.json"

# Rewrite the snapshot only once the changes reach this fraction of its size.
_COMPACTION_THRESHOLD = 0.25


class _TablePart(NamedTuple):
    version: int
    kind: str
    path: str


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read Parquet table consisting of the latest snapshot and subsequent changes.

    Attributes:
        spark: The Spark session used for reads.
        path: The table's root folder.
        schema: The table schema.
        key: The upsert key columns, compared with null-safe equality.
            If empty, changes are appended, unless they were written with a key.
        compact_after: The maximum number of parts before compaction is triggered.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    key: Sequence[str] = ()
    compact_after: int = 20

    def has(self, version: int) -> bool:
        """Return whether the given version has been committed."""
        return filesystem.has_match(
            self.spark, f"{self.path}/{version:010d}-*/{_SUCCESS_MARKER}"
        )

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return max((part.version + 1 for part in self._live_parts()), default=0)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Replace the table contents with a new snapshot and return its path."""
        return self._write(df, self.next_version(), _SNAPSHOT, partition_by)

    def seed(self, df: DataFrame) -> None:
        """Write the initial snapshot as version 0, unless a version is already committed."""
        if self.next_version() == 0:
            self._write(df, 0, _SNAPSHOT)

    def apply(self, changes: DataFrame, version: int) -> None:
        """Upsert the changes (append if there is no key), unless this version is already committed."""
        if self.has(version):
            return
        self._write(changes, version, _CHANGES)
        parts = self._live_parts()
        if len(parts) > self.compact_after:
            base, *deltas = parts
            base_bytes = estimated_bytes(self._read(base))
            delta_bytes = estimated_bytes(self._read(*deltas))
            if (
                base.kind == _SNAPSHOT
                and delta_bytes < _COMPACTION_THRESHOLD * base_bytes
            ):
                self._write(self._combined(deltas), version, _MERGED)
            else:
                self.compact()

    def compact(self) -> str:
        """Compact the current rows into one folder of plain Parquet files, if needed, and return its path."""
        parts = self._live_parts()
        if len(parts) == 1:
            return parts[0].path
        return self._write(self.read(), parts[-1].version if parts else 0, _SNAPSHOT)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        parts = self._live_parts()
        if len(parts) < 2 or parts[0].kind != _SNAPSHOT:
            return self._combined(parts)
        snapshot, *deltas = parts
        snapshot_df = self._read(snapshot)
        if key_cols := self._key(deltas):
            snapshot_df = _anti_join(snapshot_df, key_cols, self._read(*deltas))
        return snapshot_df.unionByName(self._combined(deltas))

    def matching(self, lookup_df: DataFrame, *, exact: bool = True) -> DataFrame:
        """Return the current rows whose key appears in ``lookup_df``.

        Parts are filtered by key before they are merged. Stored rows are not shuffled if Spark can
        broadcast the keys; otherwise only those that pass a Bloom filter are. With ``exact=False``, the
        result may include current rows for other keys, which saves a join if the caller joins anyway.
        """
        return self._combined(self._live_parts(), lookup_df, exact)

    def _combined(
        self,
        parts: Sequence[_TablePart],
        lookup_df: DataFrame | None = None,
        exact: bool = True,
    ) -> DataFrame:
        """Merge the parts, keeping the latest row per key and optionally filtering to the keys in ``lookup_df``."""
        if not parts:
            # limit(0) lets the optimizer prune joins against a table that is still empty.
            return self._read().limit(0)
        df = self._read(*parts)
        columns = df.columns
        key_cols = self._key(parts) if len(parts) > 1 else ()
        if key_cols:
            df = df.withColumn("_part", substring_index("_metadata.file_path", "/", -2))
        if lookup_df is not None:
            # Filter exactly when deduplication follows, or false positives would be shuffled twice.
            df = _semi_join(df, self.key, lookup_df, exact or bool(key_cols))
        if key_cols:
            df = (
                df.groupBy(*key_cols)
                .agg(max_by(struct(*columns), "_part").alias("_row"))
                .select("_row.*")
            )
        return df

    def _key(self, parts: Sequence[_TablePart]) -> Sequence[str]:
        return self.key or _read_metadata(self.spark, parts[-1])["key"]

    def _read(self, *parts: _TablePart) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(part.path for part in parts)
        )

    def _write(
        self, df: DataFrame, version: int, kind: str, partition_by: Sequence[str] = ()
    ) -> str:
        folder = f"{self.path}/{version:010d}-{kind}-{uuid.uuid4().hex}"
        metadata = {"schema": df.schema.jsonValue(), "key": list(self.key)}
        filesystem.write_text(
            self.spark, f"{folder}/{_METADATA_FILE}", json.dumps(metadata)
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(folder, mode="append", partitionBy=list(partition_by) or None)
        return folder

    def _live_parts(self) -> list[_TablePart]:
        """Return the committed parts that have not been superseded, oldest first."""
        live_parts = []
        for part in self._complete_parts("*"):
            # If a version was written twice, keep only one of its parts.
            if live_parts and live_parts[-1].version == part.version:
                live_parts.pop()
            live_parts.append(part)
            if part.kind == _MERGED:
                live_parts.extend(islice(self._complete_parts(_SNAPSHOT), 1))
            if part.kind != _CHANGES:
                break
        return live_parts[::-1]

    def _complete_parts(self, kind_glob: str) -> Iterator[_TablePart]:
        """Yield the committed parts matching ``kind_glob``, newest first, checking success markers lazily."""
        for folder in filesystem.glob_descending(
            self.spark, f"{self.path}/*-{kind_glob}-*"
        ):
            if filesystem.exists(self.spark, f"{folder}/{_SUCCESS_MARKER}"):
                version, kind, _ = folder.rsplit("/", 1)[1].split("-")
                yield _TablePart(int(version), kind, folder)


def open_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the table at ``path`` using the schema and key of its latest write."""
    parts = StoredTable(spark, path, StructType())._live_parts()
    if not parts:
        raise FileNotFoundError(f"No table has been written at {path}")
    metadata = _read_metadata(spark, parts[-1])
    return StoredTable(
        spark, path, StructType.fromJson(metadata["schema"]), metadata["key"]
    )


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the table at ``path`` with ``df``, report the output folder and read the result back."""
    table = StoredTable(df.sparkSession, path, df.schema)
    report(f"Published {table.replace(df, partition_by)}")
    stored_df = table.read()
    return stored_df.select(df.columns) if partition_by else stored_df


def _semi_join(
    df: DataFrame, key_cols: Sequence[str], other_df: DataFrame, exact: bool
) -> DataFrame:
    """Return the rows whose key is in ``other_df``, allowing Bloom filter false positives unless ``exact``."""
    candidates_df, unmatched_df = _prefilter_by_keys(
        df, key_cols, other_df.select(*key_cols)
    )
    if unmatched_df is not None and not exact:
        return candidates_df
    keys_df = other_df.select(struct(*key_cols).alias("_key")).distinct()
    return candidates_df.join(keys_df, struct(*key_cols) == col("_key"), "left_semi")


def _anti_join(
    df: DataFrame, key_cols: Sequence[str], other_df: DataFrame
) -> DataFrame:
    """Return the rows whose key is not in ``other_df``."""
    keys_df = other_df.select(struct(*key_cols).alias("_key"))
    candidates_df, unmatched_df = _prefilter_by_keys(
        df, key_cols, other_df.select(*key_cols)
    )
    remaining_df = candidates_df.join(
        keys_df, struct(*key_cols) == col("_key"), "left_anti"
    )
    return (
        remaining_df if unmatched_df is None else unmatched_df.unionByName(remaining_df)
    )


def _prefilter_by_keys(
    df: DataFrame, key_cols: Sequence[str], keys_df: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Use a Bloom filter to split rows into join candidates and non-matches that can skip the shuffle.

    Returns ``(df, None)`` if the keys can be broadcast or the key types differ.
    """
    # Equal values of different types have different hashes.
    if (
        fits_broadcast(keys_df.select(struct(*key_cols)))
        or keys_df.dtypes != df.select(*key_cols).dtypes
    ):
        return df, None
    return split_by_bloom_filter(
        df, xxhash64(*key_cols), keys_df.select(xxhash64(*key_cols))
    )


def _read_metadata(spark: SparkSession, part: _TablePart) -> dict:
    return json.loads(filesystem.read_text(spark, f"{part.path}/{_METADATA_FILE}"))
