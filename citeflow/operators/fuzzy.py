"""Fuzzy matching of strings within edit distance 1, without a cross join.

A target is indexed once per character, keyed by the prefix and suffix around that character. A single
edit affects one position, so a query shares at least one join key with each matching target, and the
alphabet size bounds the number of targets per key. Candidate generation shuffles only hashes,
regardless of string length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    substr,
    xxhash64,
)

_BLOCK_LENGTH = 256


def match_within_one_edit(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the distinct ``query`` and ``target`` pairs with a Levenshtein ``distance`` of 0 or 1.

    The input columns ``query`` and ``target`` must contain distinct, non-empty strings.
    """
    queries = queries.select("query", xxhash64("query").alias("_query"))
    targets = targets.select("target", xxhash64("target").alias("_target"))
    length = F.length("query")
    probes = queries.withColumn("_length", explode(sequence(length - 1, length + 1)))
    candidates = (
        _keys(probes.where(col("_length") > 0), "query")
        # The planner's size estimate ignores the exploded keys and could trigger a huge broadcast.
        .hint("merge")
        .join(
            _keys(targets.withColumn("_length", F.length("target")), "target"), "_key"
        )
        .select("_query", "_target")
        .distinct()
    )
    return (
        candidates.join(queries, "_query")
        .join(targets, "_target")
        .select("query", "target", levenshtein("query", "target", 1).alias("distance"))
        .where(col("distance") >= 0)
    )


def _keys(df: DataFrame, text_col: str) -> DataFrame:
    """Return the text's hash with one join ``_key`` per character position in a target of ``_length``.

    The text outside each block of characters is hashed once per block, which avoids rescanning a
    long string for every character.
    """
    length = col("_length")
    start = col("_start")
    position = col("_place")
    block_size = least(length - start, lit(_BLOCK_LENGTH))
    suffix_length = length - start - block_size
    block_starts = sequence(lit(0), length - 1, lit(_BLOCK_LENGTH))
    blocks = df.withColumn("_start", explode(block_starts)).select(
        f"_{text_col}",
        xxhash64(
            length, start, left(text_col, start), right(text_col, suffix_length)
        ).alias("_outside"),
        substr(text_col, start + 1, F.length(text_col) - start - suffix_length).alias(
            "_block"
        ),
        block_size.alias("_size"),
    )
    block_prefix = left("_block", position)
    block_suffix = right("_block", col("_size") - position - 1)
    return blocks.withColumn(
        "_place", explode(sequence(lit(0), col("_size") - 1))
    ).select(
        f"_{text_col}",
        xxhash64("_outside", position, block_prefix, block_suffix).alias("_key"),
    )
