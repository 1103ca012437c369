"""Detect benchmark contamination in a corpus using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Winnowing selects the minimum k-gram hash in each window of words as a fingerprint. Two texts that
share a window select the same fingerprint at the same offset within it. A join on fingerprints therefore
finds every shared window, and extending each match word by word in both directions recovers it exactly.

Detection never shuffles the full text. A size-bounded Bloom filter drops most fingerprints that are absent
from the benchmark, and the rest are shuffled with only the few context words needed to extend a match.
"""

import zlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from citeflow.llm.columns import apply_row_udf, apply_text_udf, unwrap_row, wrap_row
from citeflow.llm.cutting import replace_spans, find_word_offsets
from citeflow.operators.joins import skew_safe_join
from citeflow.sources.workspace import materialize, materialize_and_measure

# Lowercase ASCII letters and replace non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The Bloom filter scales with the benchmark up to 32 MB. Past that cap, more false positives reach the join.
_FILTER_BITS_PER_FINGERPRINT = 128
_MAX_FILTER_BITS = 1 << 28
_PROBE_SHIFTS = (0, 16, 32)

# ``before`` is stored in reverse order, so the same logic extends a match in both directions.
_FINGERPRINTS_SCHEMA = """array<struct<
    fingerprint: long, window: int, start: long, gram: binary, before: array<binary>, after: array<binary>>>"""


@dataclass(frozen=True)
class WinnowingConfig:
    """Parameters for matching passages against the benchmark.

    Attributes:
        window_words: Minimum match length in words. Every match of at least this length is found.
            Shorter matches count only if they cover an entire benchmark item.
        gram_words: Length of the hashed k-grams in words. Affects performance only: shorter k-grams
            produce fewer fingerprints but more candidate matches that fail to extend.
    """

    window_words: int = 10
    gram_words: int = 7

    def __post_init__(self) -> None:
        if not 1 <= self.gram_words <= self.window_words:
            raise ValueError(
                "A k-gram must have at least one word and fit into the window"
            )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
    *,
    identifier: str = "doc_id",
    text: str = "text",
    item_identifier: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Return one row per document with its ``doc_id`` and its overlap with the benchmark.

    - ``n_words``: word count. A word is a run of digits, letters and non-ASCII characters; ASCII case is ignored;
    - ``spans``: zero-based, end-exclusive word ranges that match the benchmark. Overlapping or adjacent
      spans are merged;
    - ``n_hit``: number of words in those spans;
    - ``item_ids``: distinct ids of the matched benchmark items, in ascending order.

    Null text has no words, and an item with no words matches nothing. An item with a null id still matches
    but is omitted from ``item_ids``. Text is never truncated. Rows with null or duplicate ids are
    evaluated independently, other columns are ignored, and either input may be empty.
    """
    items = benchmark.select(
        col(item_identifier).alias("item_id"), col(item_text).alias("text")
    )
    benchmark_index, metrics = materialize_and_measure(
        _build_benchmark_index(items, config),
        count=F.count("*"),
        windows=collect_set("window"),
    )
    windows = sorted(metrics["windows"])
    bloom_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_index, metrics["count"])
    )

    def find_candidates(content: bytes) -> tuple:
        words = _words(content)
        candidates = _compute_fingerprints(
            words,
            windows,
            config,
            lambda hashes: _might_contain(bloom_filter.value, hashes),
        )
        return len(words), candidates

    prefiltered = materialize(
        documents.select(
            col(identifier).alias("doc_id"),
            apply_text_udf(
                find_candidates,
                text,
                f"struct<n_words: long, suspects: {_FINGERPRINTS_SCHEMA}>",
            ).alias("found"),
        ).select("doc_id", "found.*", monotonically_increasing_id().alias("serial")),
        "screened",
    )
    matches = _extend_matches(
        prefiltered.select("serial", inline("suspects")), benchmark_index
    )
    joined = prefiltered.drop("suspects").join(
        _merge_spans_per_document(matches), "serial", "left"
    )
    spans, item_ids = (coalesce(name, array()) for name in ("spans", "item_ids"))
    n_hit = aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return joined.select(
        "doc_id",
        "n_words",
        spans.alias("spans"),
        n_hit.alias("n_hit"),
        item_ids.alias("item_ids"),
    )


def remove_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
    *,
    marker: str = "[…]",
    text: str = "text",
    item_identifier: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Return all documents with each span reported by ``find_contamination`` replaced by ``marker``.

    The remaining text is preserved, so one quoted question does not disqualify a long document. The default
    marker counts as a word, which prevents the words on either side from forming a new matching window. Adds
    the columns ``n_removed_words`` and ``item_ids``, overwriting any existing columns with those names.

    Null, empty and uncontaminated texts are unchanged, and text is never truncated. No id column is required,
    duplicate rows are preserved, and either input may be empty. The documents are scanned twice and are shuffled
    only if the spans are too large for Spark to broadcast.
    """
    keyed = documents.select(
        wrap_row(), sha2(coalesce(text, lit("")), 256).alias("doc_id")
    )
    original_text = col("row")[text]
    spans = col("spans")
    contamination = find_contamination(
        keyed.select("doc_id", original_text.alias("text")),
        benchmark,
        config,
        item_identifier=item_identifier,
        item_text=item_text,
    )
    contaminated_docs = materialize(
        contamination.where(col("n_hit") > 0).dropDuplicates(["doc_id"]), "leaks"
    )

    def redact_spans(
        content: bytes | None, word_spans: list[dict] | None
    ) -> bytes | None:
        if content is None:
            return None
        word_offsets = find_word_offsets(content.translate(_NORMALIZATION_TABLE))
        byte_ranges = (
            (word_offsets[span["start"]][0], word_offsets[span["end"] - 1][1])
            for span in word_spans
        )
        return replace_spans(content, byte_ranges, marker.encode())

    # Only serialize contaminated texts to the Python UDF.
    redacted_text = apply_row_udf(
        redact_spans,
        "binary",
        when(isnotnull(spans), original_text.cast("binary")),
        spans,
    )
    joined = skew_safe_join(keyed, contaminated_docs, "doc_id", "left").withColumn(
        "remainder", redacted_text
    )
    cleaned = joined.select(
        col("row")
        .withField(text, coalesce(col("remainder").cast("string"), original_text))
        .alias("row"),
        zeroifnull("n_hit").alias("n_removed_words"),
        coalesce("item_ids", array()).alias("item_ids"),
    )
    return unwrap_row(cleaned, "n_removed_words", "item_ids")


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct indices of the minima of all sliding windows of ``width`` hashes, rightmost on ties."""
    count = len(hashes) - width + 1
    min_hashes = hashes[:count]
    offsets = np.zeros(count, np.int64)
    for offset in range(1, width):
        candidates = hashes[offset : offset + count]
        offsets[candidates <= min_hashes] = offset
        min_hashes = np.minimum(min_hashes, candidates)
    is_selected = np.zeros(len(hashes), bool)
    is_selected[offsets + np.arange(count)] = True
    return is_selected.nonzero()[0]


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _hash_ngrams(word_hashes: np.ndarray, length: int, seed: int) -> np.ndarray:
    count = len(word_hashes) - length + 1
    ngram_hashes = np.full(count, seed, np.uint64)
    for offset in range(length):
        ngram_hashes += word_hashes[offset : offset + count]
        ngram_hashes *= _HASH_MULTIPLIER
    return (ngram_hashes ^ (ngram_hashes >> np.uint64(32))).view(np.int64)


def _compute_fingerprints(
    words: list[bytes],
    windows: Iterable[int],
    config: WinnowingConfig,
    hash_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> list[tuple]:
    """Compute ``_FINGERPRINTS_SCHEMA`` records for each window size. Short items need their own window sizes."""
    word_hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    records = []
    for window in windows:
        if not 0 < window <= len(words):
            continue
        length = min(config.gram_words, window)
        context_size = window - length
        hashes = _hash_ngrams(word_hashes, length, seed=window)
        starts = winnow(hashes, context_size + 1)
        if hash_filter:
            starts = starts[hash_filter(hashes[starts])]
        for start, fingerprint in zip(starts.tolist(), hashes[starts].tolist()):
            end = start + length
            before = words[max(start - context_size, 0) : start][::-1]
            after = words[end : end + context_size]
            records.append(
                (fingerprint, window, start, b" ".join(words[start:end]), before, after)
            )
    return records


def _build_benchmark_index(items: DataFrame, config: WinnowingConfig) -> DataFrame:
    """Return one row per distinct fingerprint and context, with the ids of the items that contain it."""

    def fingerprint_item(content: bytes) -> list[tuple]:
        words = _words(content)
        return _compute_fingerprints(
            words, [min(len(words), config.window_words)], config
        )

    return (
        items.select(
            "item_id",
            apply_text_udf(fingerprint_item, "text", _FINGERPRINTS_SCHEMA).alias(
                "found"
            ),
        )
        .select("item_id", inline("found"))
        .groupBy(
            "fingerprint", "window", struct("gram", "before", "after").alias("item")
        )
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )


def _build_bloom_filter(benchmark_index: DataFrame, count: int) -> np.ndarray:
    """Build a Bloom filter of the fingerprints as an array of 64-bit words whose length is a power of two."""
    num_bits = min(
        1 << max(count * _FILTER_BITS_PER_FINGERPRINT, 64).bit_length(),
        _MAX_FILTER_BITS,
    )
    probes = array(
        *(
            shiftright("fingerprint", shift).bitwiseAND(num_bits - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    nonzero_words = (
        benchmark_index.select(explode(probes).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def _might_contain(bloom_filter: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    probes = (fingerprints >> np.array(_PROBE_SHIFTS)[:, None]) & (
        64 * len(bloom_filter) - 1
    )
    return ((bloom_filter[probes >> 6] >> (probes & 63)) & 1).all(axis=0)


def _extend_matches(candidates: DataFrame, benchmark_index: DataFrame) -> DataFrame:
    """Extend each fingerprint match to a ``span``, dropping hash collisions and spans shorter than the window."""

    def count_matching_words(side: str) -> Column:
        is_equal = zip_with(
            side,
            f"item.{side}",
            lambda doc_word, item_word: doc_word.eqNullSafe(item_word),
        )
        return array_position(array_append(is_equal, False), False) - 1

    gram_words = size(split(col("gram").cast("string"), " "))
    start = col("start") - count_matching_words("before")
    end = col("start") + gram_words + count_matching_words("after")
    return (
        skew_safe_join(candidates, benchmark_index, ["fingerprint", "window"])
        .where((col("gram") == col("item.gram")) & (end - start >= col("window")))
        .select(
            "serial",
            struct(start.alias("start"), end.alias("end")).alias("span"),
            "item_ids",
        )
    )


def _merge_spans_per_document(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans and collect its matched item ids.

    Starts and ends are sorted independently. A new merged span begins wherever a start exceeds the previous end.
    """
    spans = collect_set("span")
    starts = col("starts")
    ends = col("ends")
    aggregated = matches.groupBy("serial").agg(
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["end"]).alias("ends"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    merged = zip_with(
        F.filter(starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))),
        F.filter(
            ends, lambda end, i: (i == size(ends) - 1) | (end < get(starts, i + 1))
        ),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return aggregated.select("serial", merged.alias("spans"), "item_ids")
