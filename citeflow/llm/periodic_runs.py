"""Find and collapse periodic runs (maximal repetitions) in text.

In every run, some rotation of the period is the longest Lyndon word starting at its position, under either
the word ordering or its inverse (Bannai et al., "The runs theorem", 2017). This gives two candidate roots
per word, regardless of period. Each is extended forward using the document's suffix tree and backward
using the suffix tree of the reversed document. Documents are processed independently, so there is no shuffle.
"""

from itertools import compress, count

import numpy as np
from pyspark.sql import DataFrame

from citeflow.llm.columns import apply_text_udf, with_struct_fields
from citeflow.llm.cutting import replace_spans, find_word_offsets
from citeflow.llm.suffix_tree import END, LongestCommonExtensions

_RUNS_SCHEMA = """struct<
    n_words: long, runs: array<struct<start: long, length: long, period: long>>,
    n_dropped_words: long, collapsed: string>"""


def collapse_runs(
    documents: DataFrame,
    text: str = "text",
    *,
    min_words: int = 12,
    keep_layout: bool = False
) -> DataFrame:
    """Find each document's periodic runs and collapse each run to a single period.

    A run is a span of at least ``min_words`` words and at least two periods that cannot be extended in
    either direction. Words are split on whitespace and compared exactly. Runs may overlap or be nested,
    and all are listed. The added columns overwrite any with the same name:

    - ``n_words``;
    - ``runs``: each run's ``start`` (zero-based word index), ``length`` and smallest ``period``, sorted
      by start and then period;
    - ``n_dropped_words``: the number of words that fall after the first period of any run;
    - ``collapsed``: the remaining words, joined by single spaces. With ``keep_layout``, each word keeps its
      leading whitespace instead, so lines and indentation are preserved and text without runs is unchanged.

    Null text is treated as empty and has no runs. There is no limit on text or period length.
    Duplicate rows are preserved, and empty input gives empty output.
    """

    def collapse_text(text_bytes: bytes) -> tuple:
        words = text_bytes.split()
        runs = find_runs(words, min_words)
        kept_words = _remove_repeats(words, runs) if runs else words
        collapsed = (
            _remove_repeats_keeping_layout(text_bytes, runs)
            if keep_layout
            else b" ".join(kept_words)
        )
        return (
            len(words),
            runs,
            len(words) - len(kept_words),
            collapsed.decode(errors="replace"),
        )

    return with_struct_fields(
        documents, apply_text_udf(collapse_text, text, _RUNS_SCHEMA)
    )


def find_runs(words: list[bytes], min_words: int) -> list[tuple[int, int, int]]:
    """Return the start, length and period of each run in ``words``, sorted by start and then period."""
    n_words = len(words)
    symbols = list(map({}.setdefault, words, count()))
    forward_lce = LongestCommonExtensions(symbols)
    backward_lce = LongestCommonExtensions(symbols[::-1])
    inverted_symbols = [n_words - symbol for symbol in symbols]

    starts = np.tile(np.arange(n_words), 2)
    ends = np.array(
        _find_lyndon_ends(symbols, forward_lce)
        + _find_lyndon_ends(inverted_symbols, forward_lce),
        np.int64,
    )
    periods = ends - starts
    left_extensions = backward_lce.lengths(n_words - starts, n_words - ends)
    lengths = left_extensions + periods + forward_lce.lengths(starts, ends)
    # A run has a Lyndon root in each period, so keep only the first to avoid duplicates.
    is_run = (lengths >= np.maximum(2 * periods, min_words)) & (
        left_extensions < periods
    )
    runs = zip(
        *(
            values[is_run].tolist()
            for values in (starts - left_extensions, lengths, periods)
        )
    )
    return sorted(set(runs), key=lambda run: (run[0], run[2]))


def _find_lyndon_ends(ranks: list[int], lce: LongestCommonExtensions) -> list[int]:
    """Return the end of the longest Lyndon word at each position, which is the start of the next smaller suffix."""
    ends = [0] * len(ranks)
    ranks = [*ranks, END]
    for start in reversed(range(len(ends))):
        rank, end = ranks[start], start + 1
        while rank <= ranks[end]:
            if rank == ranks[end]:
                lcp_length = lce.length(start, end)
                if ranks[start + lcp_length] > ranks[end + lcp_length]:
                    break
            end = ends[end]
        ends[start] = end
    return ends


def _remove_repeats(
    words: list[bytes], runs: list[tuple[int, int, int]]
) -> list[bytes]:
    keep_mask = np.ones(len(words), bool)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = False
    return list(compress(words, keep_mask.tolist()))


def _remove_repeats_keeping_layout(
    text: bytes, runs: list[tuple[int, int, int]]
) -> bytes:
    word_ends = [end for _, end in find_word_offsets(text)] if runs else []
    return replace_spans(
        text,
        (
            (word_ends[start + period - 1], word_ends[start + length - 1])
            for start, length, period in runs
        ),
    )
