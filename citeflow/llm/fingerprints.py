"""Threshold-scaled text sketches, also known as FracMinHash (Irber et al., 2022).

A sketch keeps every shingle hash in the lowest fraction of the hash range. Its size scales with the text,
and each shingle is sampled independently of the rest of the text. The union of two sketches is therefore
the sketch of the combined shingles, and a short text can be tested for containment in a long one.
Everything is implemented with built-in Spark functions, without Python UDFs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    bitwise_not,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    lit,
    lower,
    lpad,
    md5,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from citeflow.llm.columns import WORD_PATTERN, as_column, let
from citeflow.llm.rows import with_next_row

SHINGLE_WORDS = 5
SKETCH_FRACTION = 1 / 8

_HASH_BITS = 63


def sketch(
    text: Column | str,
    fraction: float = SKETCH_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Return the distinct word-shingle hashes below the threshold, in ascending order.

    Case and whitespace differences are ignored. Text shorter than one shingle is treated as a single
    shingle. Null or blank text yields an empty sketch, as can very short text if no hash is sampled.
    """
    if not 0 < fraction <= 1:
        raise ValueError("The fraction must be above 0 and at most 1")
    max_hash = int(fraction * 2**_HASH_BITS) - 1

    def sample_hashes(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        hashes = transform(
            starts,
            lambda start: shiftrightunsigned(
                xxhash64(F.slice(words, start, shingle_words)), 1
            ),
        )
        return F.filter(hashes, lambda value: (value <= max_hash) & (size(words) > 0))

    words = regexp_extract_all(
        lower(coalesce(as_column(text), lit(""))), lit(WORD_PATTERN), 0
    )
    return sort_array(array_distinct(let(words, sample_hashes)))


def with_sketches(
    documents: DataFrame,
    text: str = "text",
    fraction: float = SKETCH_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add a ``sketch`` column computed from the full text, overwriting any existing column with that name.

    Identical texts get identical sketches, null text is treated as empty, and empty input yields empty output.
    """
    return documents.withColumn("sketch", sketch(text, fraction, shingle_words))


def fingerprint(
    text: Column | str,
    fraction: float = SKETCH_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Return the text's sketch, falling back to a single hash of the full text if the sketch is empty.

    The fallback is negative, so it never collides with a sketch hash. Such texts match only exact duplicates.
    """
    fallback_hash = bitwise_not(
        shiftrightunsigned(xxhash64(coalesce(as_column(text), lit(""))), 1)
    )
    return let(
        sketch(text, fraction, shingle_words),
        lambda hashes: when(size(hashes) > 0, hashes).otherwise(array(fallback_hash)),
    )


def with_neighbours(
    documents: DataFrame, *, identifier: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each document's ``doc_id``, ``text`` and ``fingerprint``, plus the next one's prefixed with ``next_``.

    Adjacent documents are effectively unrelated, so they provide a baseline for chance similarity. Rows are
    ordered by descending integer id, and the last wraps around to the first. Null ids sort last, and ties are
    broken by the MD5 of the text. Null text is treated as empty, and text is never truncated. Duplicate rows are
    preserved, other columns are ignored, and empty input yields empty output. The input should be materialized.
    """
    normalized = documents.select(
        col(identifier).alias("doc_id"), coalesce(text, lit("")).alias("text")
    )
    sort_keys = [isnull("doc_id"), bitwise_not("doc_id"), md5("text")]
    return with_next_row(
        normalized,
        sort_keys,
        {name: col(name) for name in normalized.columns}
        | {"fingerprint": fingerprint("text")},
    )


def merge(left: Column | str, right: Column | str) -> Column:
    """Return the sorted union of two sketches."""
    return sort_array(array_union(left, right))


def merge_sketches_by_group(
    sketches: DataFrame, *keys: str, column: str = "sketch"
) -> DataFrame:
    """Merge the sketches in each group, returning one row per ``hash`` because group size is unbounded."""
    return sketches.select(*keys, explode(column).alias("hash")).distinct()


def containment(part: Column | str, whole: Column | str) -> Column:
    """Estimate the fraction of the shingles of ``part`` contained in ``whole``; null if ``part`` is empty."""
    return try_divide(size(array_intersect(part, whole)), size(part))


def resemblance(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two shingle sets; null if both sketches are empty."""

    def compute_jaccard(intersection_size: Column) -> Column:
        return try_divide(
            intersection_size, size(left) + size(right) - intersection_size
        )

    return let(size(array_intersect(left, right)), compute_jaccard)


def sketch_to_hex(hashes: Column | str) -> Column:
    """Encode a sketch as a string with 16 lowercase hexadecimal digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )
