"""Near-duplicate detection by SimHash (Charikar, 2002) with pigeonhole blocks (Manku et al., 2007).

If 64 bits are split into d + m blocks, two fingerprints within Hamming distance d match exactly on
at least m blocks. Candidates are generated by an equi-join on each combination of m blocks and then
verified by distance, so there are no false negatives or false positives. Three optimisations keep
the cost proportional to the corpus size:

- fingerprints are deduplicated before the join;
- m grows with the number of fingerprints, which limits random bucket collisions;
- an oversized bucket is split into tiles that are compared in separate tasks, and each comparison
  emits a forest with the same connected components instead of all matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from citeflow.llm.columns import long_array, apply_text_udf, unwrap_row
from citeflow.llm.components import find_component_roots, build_star_forest
from citeflow.llm.rows import join_decisions, row_key
from citeflow.operators.joins import skew_safe_join
from citeflow.sources.workspace import materialize, materialize_and_measure

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 18

# Number of internal nodes per component in a tile's forest, which bounds the degree of each node.
_FOREST_WIDTH = 31


@dataclass(frozen=True)
class SimHashConfig:
    """Similarity threshold and tuning parameters for SimHash near-duplicate detection.

    Attributes:
        shingle_words: The number of words in a shingle.
        max_distance: The maximum Hamming distance at which two fingerprints are near-duplicates.
        chance_bucket_size: The maximum expected bucket size from random collisions. More blocks are
            added to the join key to stay within it.
        tile_size: The number of fingerprints above which a bucket is split into tiles.

    The last two affect only the execution plan, never the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    chance_bucket_size: int = 256
    tile_size: int = 1024


def fingerprint(
    text: Column | str, shingle_words: int = SimHashConfig.shingle_words
) -> Column:
    """Compute the text's 64-bit SimHash. A bit is set if over half of the shingles' XXH64 hashes set it.

    Only A-Z are lower-cased, and shingles are not deduplicated. A text shorter than ``shingle_words``
    is treated as a single shingle. A null or blank text has the fingerprint 0.
    """
    return apply_text_udf(
        lambda content: _compute_simhash(content, shingle_words), text, "long"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    *,
    identifier: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its component.

    Matches are transitive, and every document matches itself. Null and blank texts have the
    fingerprint 0 and are matched like any other. Duplicate rows are preserved. Null ids are ignored
    in the minimum, so ``component_id`` is null only if all ids in the component are. Other columns
    are not read, and an empty input produces an empty result.
    """
    members = materialize(
        _with_component_roots(documents, col(identifier), text, config), "members"
    )
    component_ids = materialize(
        members.groupBy("root").agg(F.min("member").alias("component_id")), "components"
    )
    labelled = skew_safe_join(members, component_ids, "root")
    return labelled.select(
        col("member").alias(identifier), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    *,
    identifier: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the minimum id in each component, with all of its columns.

    Null ids sort last, and ties on id are broken by a hash of the text. Rows with the same id and
    text are deduplicated to one. Matching works as in ``find_near_duplicate_groups``.
    """
    key = row_key(identifier, text)
    sort_key = struct(
        isnull(identifier).alias("is_last"), col(identifier).alias("id"), key
    )
    members = _with_component_roots(documents, sort_key, text, config)
    retained_keys = (
        members.groupBy("root").agg(F.min("member")["key"].alias("key")).select("key")
    )
    return unwrap_row(join_decisions(documents, key, retained_keys))


def compute_block_masks(num_fingerprints: int, config: SimHashConfig) -> list[int]:
    """Return signed bit masks such that any two near-duplicate fingerprints match on at least one."""
    if not 0 <= config.max_distance < _FINGERPRINT_BITS // 2:
        raise ValueError(f"The distance must be from 0 to {_FINGERPRINT_BITS // 2 - 1}")
    for blocks_per_key in count(1):
        num_blocks = config.max_distance + blocks_per_key
        if num_fingerprints <= config.chance_bucket_size * 2 ** (
            _FINGERPRINT_BITS * blocks_per_key / num_blocks
        ):
            break
    block_masks = [
        sum(1 << bit for bit in range(i, _FINGERPRINT_BITS, num_blocks))
        for i in range(num_blocks)
    ]
    masks = map(sum, combinations(block_masks, blocks_per_key))
    return [
        mask - (mask >> (_FINGERPRINT_BITS - 1) << _FINGERPRINT_BITS) for mask in masks
    ]


def _with_component_roots(
    documents: DataFrame, member: Column, text: str, config: SimHashConfig
) -> DataFrame:
    """Return each row's ``member`` value, its ``fingerprint`` and its component's ``root`` fingerprint."""
    fingerprinted = documents.select(
        member.alias("member"),
        fingerprint(text, config.shingle_words).alias("fingerprint"),
    )
    members = materialize(fingerprinted, "fingerprints")
    distinct_df, metrics = materialize_and_measure(
        members.select("fingerprint").distinct(), count=F.count("*")
    )
    edges = _find_near_duplicate_edges(
        _build_tiles(
            distinct_df, compute_block_masks(metrics["count"], config), config.tile_size
        ),
        config.max_distance,
    )
    with_roots = skew_safe_join(
        members,
        find_component_roots(edges).withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    )
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def _build_tiles(
    fingerprints: DataFrame, masks: list[int], tile_size: int
) -> DataFrame:
    """Group fingerprints into ``members`` by ``bucket`` and ``tile``, with the bucket's tile count as ``tiles``."""
    bucket_keys = transform(
        long_array(masks),
        lambda mask: xxhash64(mask, col("fingerprint").bitwiseAND(mask)),
    )
    bucketed = fingerprints.select("fingerprint", explode(bucket_keys).alias("bucket"))
    tile_counts = bucketed.groupBy("bucket").agg(
        ceil(F.count("*") / tile_size).alias("tiles")
    )
    oversized_buckets = materialize(tile_counts.where(col("tiles") > 1), "crowded")
    return (
        skew_safe_join(bucketed, oversized_buckets, "bucket", "left")
        .fillna({"tiles": 1})
        .groupBy("bucket", pmod(xxhash64("fingerprint"), "tiles").alias("tile"))
        .agg(
            F.max("tiles").alias("tiles"), collect_list("fingerprint").alias("members")
        )
        .where((col("tiles") > 1) | (size("members") > 1))
    )


def _find_near_duplicate_edges(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Return edges with the same connected components as the graph of verified near-duplicate pairs."""
    later_tiles = explode(sequence("tile", col("tiles") - 1))
    left = tiles.select(
        "bucket", later_tiles.alias("tile"), col("members").alias("left")
    )
    right = tiles.select("bucket", "tile", col("members").alias("right"))
    pairs = left.join(right.hint("merge"), ["bucket", "tile"]).select("left", "right")
    return pairs.mapInArrow(
        lambda batches: _verify_candidate_pairs(batches, max_distance),
        "node long, other long",
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    def build_edge_batch(pairs: list[np.ndarray]) -> pa.RecordBatch:
        nodes, neighbours, _ = build_star_forest(
            *np.concatenate(pairs, axis=1), _FOREST_WIDTH
        )
        return pa.record_batch({"node": nodes, "other": neighbours})

    pair_buffer, num_buffered = [], 0
    for batch in batches:
        for left_tile, right_tile in zip(batch["left"], batch["right"]):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_indices, right_indices = np.nonzero(
                (distances <= max_distance) & (distances > 0)
            )
            if len(left_indices):
                pair_buffer.append(np.stack([left[left_indices], right[right_indices]]))
                num_buffered += len(left_indices)
            if num_buffered > _PAIRS_PER_BATCH:
                yield build_edge_batch(pair_buffer)
                pair_buffer, num_buffered = [], 0
    if pair_buffer:
        yield build_edge_batch(pair_buffer)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    num_shingles = max(len(words) - shingle_words + 1, 1)
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        batch_words = words[start : start + _SHINGLES_PER_BATCH + shingle_words - 1]
        windows = zip(
            *(batch_words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        digests = b"".join(
            [xxhash.xxh64_digest(shingle, _SEED) for shingle in map(b" ".join, windows)]
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )
