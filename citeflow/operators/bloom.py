"""A blocked Bloom filter stored as a DataFrame, so it does not have to fit on a single machine.

Each value sets a few bits in one 64-bit word (Putze, Sanders and Singler, "Cache-, hash- and
space-efficient Bloom filters", 2007). The filter has one row per non-empty word, and a lookup is an
equi-join on the word index. Only ``split_by_bloom_filter`` broadcasts a filter, whose size is fixed.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    get,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

_WORD_BITS = 64
_BITS_SET_PER_VALUE = 8

# The broadcast filter has 2 ** 18 pages of 16 words, which is 32 MB if all pages are populated.
_PAGE_BITS = 18
_PAGE_WORDS = 16


def _word_index(value: Column, num_words: int) -> Column:
    return pmod(xxhash64(value), lit(num_words))


def _mask(value: Column) -> Column:
    # A shift amount needs only six bits, so a single hash supplies all bit positions.
    position_hash = xxhash64(lit("positions"), value)
    one = lit(1).cast("long")
    shifts = (
        shiftright(position_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_SET_PER_VALUE)
    )
    return reduce(
        Column.bitwiseOR, (call_function("shiftleft", one, shift) for shift in shifts)
    )


def build_bloom_filter(
    df: DataFrame, column: str, bits_per_value: int = 24
) -> DataFrame:
    """Build a Bloom filter over a column. At 24 bits per value, the false positive rate is about 0.1%.

    The output columns are ``word`` (the index), ``bits`` and ``words`` (the filter size, a constant).
    """
    value = col(column)
    non_null_df = df.where(value.isNotNull())
    approx_distinct = non_null_df.agg(approx_count_distinct(value, 0.02)).first()[0]
    num_words = max(1, math.ceil(approx_distinct * bits_per_value / _WORD_BITS))
    return (
        non_null_df.groupBy(_word_index(value, num_words).alias("word"))
        .agg(bit_or(_mask(value)).alias("bits"))
        .withColumn("words", lit(num_words).cast("long"))
    )


def with_membership_flag(
    df: DataFrame, column: str, bloom_filter: DataFrame, flag_column: str
) -> DataFrame:
    """Add a flag that is true for all values in the filter and false for nearly all others.

    Deduplicate the values first, so that lookups spread evenly over words and the join is not skewed.
    """
    size_row = bloom_filter.select("words").first()
    if size_row is None:
        return df.withColumn(flag_column, lit(False))
    value = col(column)
    joined = df.join(
        bloom_filter, _word_index(value, size_row["words"]) == col("word"), "left"
    )
    missing_bits = _mask(value).bitwiseAND(bitwise_not("bits"))
    return joined.select(*df.columns, missing_bits.eqNullSafe(0).alias(flag_column))


def split_by_bloom_filter(
    df: DataFrame, key_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against a single column of 64-bit ``hashes``.

    ``df`` is not shuffled, and an exact join or aggregation then only needs the possible matches.
    The false positive rate rises beyond tens of millions of hashes, but there are never false
    negatives. Each output evaluates ``df`` separately, so it must be deterministic.
    """
    value = col("_hash")
    page = shiftrightunsigned(value, _WORD_BITS - _PAGE_BITS)
    word = value.bitwiseAND(_PAGE_WORDS - 1)
    words = (
        bit_or(when(word == n, col("_mask")).otherwise(0)) for n in range(_PAGE_WORDS)
    )
    pages = (
        hashes.toDF("_hash")
        .withColumn("_mask", _mask(value))
        .groupBy(page.alias("_page"))
        .agg(array(*words).alias("_words"))
    )
    joined = df.withColumn("_hash", key_hash).join(
        broadcast(pages), page == col("_page"), "left"
    )
    might_contain = (
        _mask(value)
        .bitwiseAND(bitwise_not(get("_words", word.cast("int"))))
        .eqNullSafe(0)
    )
    return joined.where(might_contain).select(df.columns), joined.where(
        ~might_contain
    ).select(df.columns)
