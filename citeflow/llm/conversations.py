"""Group turns into conversations without ever collecting a long conversation into a single row.

A conversation of typical length becomes one row. A longer one is sorted in parallel and split by row position
into numbered parts, so it is distributed across tasks even if all its turn numbers are null or equal.
"""

import hashlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from citeflow.llm.rows import numbered
from citeflow.operators.hot_keys import HotKeys
from citeflow.operators.joins import skew_safe_join
from citeflow.sources.workspace import materialize_and_measure

MAX_TURNS_PER_PART = 512


class Digest(NamedTuple):
    """An aggregate that computes the SHA-256 hex digest of a conversation's ``pieces``, joined by ``separator``."""

    pieces: Column
    separator: str = ""


@dataclass(frozen=True)
class Conversations:
    """Conversations as rows of ``conv_id``, an ascending ``part`` number and the part's ``turns``. See ``group_turns``.

    Attributes:
        short: The single-part conversations.
        long: The parts of multi-part conversations, or None if there are none.
    """

    short: DataFrame
    long: DataFrame | None

    @property
    def parts(self) -> DataFrame:
        """The parts of all conversations."""
        return self.short if self.long is None else self.short.unionByName(self.long)

    @property
    def turns(self) -> DataFrame:
        """One row per turn, with its position given by ``part`` and ``place``."""
        exploded_df = self.parts.select(
            "conv_id", "part", posexplode("turns").alias("place", "said")
        )
        return exploded_df.select("conv_id", "part", "place", "said.*")

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Conversations":
        """Apply a transformation that processes each part independently."""
        return Conversations(
            func(self.short), None if self.long is None else func(self.long)
        )

    def summary(self, **measures: Column | Digest) -> DataFrame:
        """Aggregate to one row per conversation, summing numeric measures and concatenating string measures.

        Digests must be computed sequentially, so the parts of a long conversation are streamed in order
        through a single task.
        """
        digests = {
            name: measure
            for name, measure in measures.items()
            if isinstance(measure, Digest)
        }
        separators = {name: digest.separator for name, digest in digests.items()}
        texts = {name: array_join(*digest) for name, digest in digests.items()}

        def alias_measures(overrides: Mapping[str, Column]) -> list[Column]:
            return [
                column.alias(name) for name, column in {**measures, **overrides}.items()
            ]

        short_df = self.short.select(
            "conv_id",
            *alias_measures({name: sha2(texts[name], 256) for name in digests}),
        )
        if self.long is None:
            return short_df
        nullable_texts = {
            name: when(size(digest.pieces) > 0, texts[name])
            for name, digest in digests.items()
        }
        parts_df = self.long.select("conv_id", "part", *alias_measures(nullable_texts))
        sorted_df = (
            parts_df.repartition("conv_id")
            .sortWithinPartitions("conv_id", "part")
            .drop("part")
        )
        schema = to_arrow_schema(short_df.schema)
        return short_df.union(
            sorted_df.mapInArrow(
                lambda batches: _merge_part_digests(batches, schema, separators),
                short_df.schema,
            )
        )


def group_turns(
    turns_df: DataFrame,
    *,
    part_turns: int = MAX_TURNS_PER_PART,
    nulls_first: bool = True,
) -> Conversations:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into conversation parts of bounded length.

    Rows are sorted by turn, with ties broken by role and text. A null role or text is treated as empty, duplicate
    rows are preserved, and rows with a null ID form one conversation. Other columns are ignored.
    """
    turn_struct = struct(
        "turn", *(coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    )
    sorts_last = isnull("turn") != nulls_first
    # Wrapping the ID in a struct makes the join key null-safe.
    keyed_df = turns_df.select(
        struct("conv_id").alias("key"),
        struct(sorts_last.alias("is_late"), turn_struct.alias("said")).alias("row"),
    )

    def collect_parts(df: DataFrame, part: Column) -> DataFrame:
        grouped = df.groupBy(
            col("key.conv_id").alias("conv_id"), part.cast("long").alias("part")
        )
        return grouped.agg(sort_array(collect_list("row"))["said"].alias("turns"))

    oversized_df = (
        keyed_df.groupBy("key").count().where(col("count") > part_turns).select("key")
    )
    long_keys_df, metrics = materialize_and_measure(oversized_df, count=count("*"))
    if not metrics["count"]:
        return Conversations(collect_parts(keyed_df, lit(0)), None)
    hot_keys = HotKeys(keyed_df, "key")
    short_df = skew_safe_join(
        keyed_df, long_keys_df, "key", "left_anti", left_hot=hot_keys
    )
    long_df = skew_safe_join(
        keyed_df, long_keys_df, "key", "left_semi", left_hot=hot_keys
    )
    # Identical rows are interchangeable, so breaking ties by source partition does not affect the result.
    numbered_df = numbered(
        long_df.withColumn("origin", spark_partition_id()), "key", "row", "origin"
    )
    return Conversations(
        collect_parts(short_df, lit(0)),
        collect_parts(numbered_df, expr(f"position div {part_turns}")),
    )


def _merge_part_digests(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, separators: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive parts with the same ID into one row. A digest column is null for a part with no pieces."""
    parts = (part for batch in batches for part in batch.to_pylist())
    for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"]):
        hashers, started_digests = {
            name: hashlib.sha256() for name in separators
        }, set()
        measure_values = {
            name: [] for name in schema.names[1:] if name not in separators
        }
        for part in conv_parts:
            for name, values in measure_values.items():
                values.append(part[name])
            for name, separator in separators.items():
                if part[name] is not None:
                    hashers[name].update(
                        f"{separator if name in started_digests else ''}{part[name]}".encode()
                    )
                    started_digests.add(name)
        row = {"conv_id": conv_id} | {
            name: hasher.hexdigest() for name, hasher in hashers.items()
        }
        for name, values in measure_values.items():
            row[name] = "".join(values) if isinstance(values[0], str) else sum(values)
        yield pa.RecordBatch.from_pylist([row], schema)
