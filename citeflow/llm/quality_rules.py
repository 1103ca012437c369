"""Rule-based quality filtering: remove non-prose lines, then flag documents that lost too many words.

The approach follows the line-wise corrections of RefinedWeb (Penedo et al., 2023) and the line
rules of C4 (Raffel et al., 2020). Each document is evaluated independently, so no shuffle is needed.
"""

import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from citeflow.llm.columns import apply_text_udf, with_struct_fields

# Lowercase phrases found in legal notices, consent banners and other page boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "lorem ipsum",
    "subscribe to our",
    "follow us on",
)

# Lowercase link and button labels, matched against the whole line.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "login",
    "log in",
    "sign in",
    "sign up",
    "next",
    "previous",
    "read more",
    "share",
    "back to top",
    "skip to content",
)

_SYMBOLS = b"#*$%&|<>"
_WHITESPACE = b" \t\n\x0b\x0c\r"
_SEPARATORS = tuple(
    separator.encode() for separator in ("|", " » ", " › ", " > ", " · ", " • ")
)
_SENTENCE_END_PATTERN = re.compile(r"""[.!?…:;]["'”’»)\]]*(?:\s|$)|[。！？।؟]""")
_LINE_RULE_NAMES = ("navigation", "boilerplate", "punctuation")

_METRICS_SCHEMA = """struct<
    n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,
    n_navigation_lines: long, n_boilerplate_lines: long, n_punctuation_lines: long,
    n_removed_words: long, clean_text: string>"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the line-level and document-level quality rules."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_removed_percent: int = 30
    max_marks_per_word: float = 1.0
    min_separators_per_word: float = 0.15
    max_boilerplate_words: int = 25
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS

    def broken_by(self, line: bytes, n_words: int) -> str | None:
        """Return the name of the first rule the line violates, or None. ``n_words`` must be at least 1."""
        n_separators = sum(map(line.count, _SEPARATORS))
        if n_separators >= max(2, self.min_separators_per_word * n_words):
            return "navigation"
        text = line.decode(errors="replace")
        if n_words <= self.max_boilerplate_words:
            lowered = text.lower()
            if lowered.strip(" \t\r.…!>»") in self.navigation_labels:
                return "navigation"
            if any(phrase in lowered for phrase in self.boilerplate_phrases):
                return "boilerplate"
        n_marks = len(line) - len(line.translate(None, _SYMBOLS + b"!?"))
        if (
            n_marks > self.max_marks_per_word * n_words
            or not _SENTENCE_END_PATTERN.search(text)
        ):
            return "punctuation"
        return None


def clean_lines(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    text: str = "text",
) -> DataFrame:
    """Add quality metrics, the cleaned text and pass/fail flags to each document.

    A line is removed if it violates one of these rules:

    - navigation: it is a list of delimited items or just a button label;
    - boilerplate: it is short and contains a boilerplate phrase;
    - punctuation: it has no sentence-ending punctuation, or more symbols, ``!`` and ``?`` than words.

    The following columns are added, overwriting any of the same name:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (count of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once;
    - ``n_navigation_lines``, ``n_boilerplate_lines``, ``n_punctuation_lines``, ``n_removed_words``;
    - ``clean_text``: the remaining lines, unmodified and including blank ones;
    - ``base_failed``: the original text is too short or too repetitive;
    - ``kept``: ``base_failed`` is false and at most ``max_removed_percent`` of the words were removed.

    A null text is treated as empty and therefore rejected. Long texts are not truncated. Duplicate
    rows get the same result, and empty input returns an empty DataFrame.
    """
    metrics_df = with_struct_fields(
        documents,
        apply_text_udf(
            lambda content: _compute_metrics(content, thresholds), text, _METRICS_SCHEMA
        ),
    )
    n_words = col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeated_percent * n_words
    )
    exceeds_removal_limit = (
        100 * col("n_removed_words") > thresholds.max_removed_percent * n_words
    )
    return metrics_df.withColumns(
        {
            "clean_text": coalesce("clean_text", text, lit("")),
            "base_failed": base_failed,
            "kept": ~base_failed & ~exceeds_removal_limit,
        }
    )


def _compute_metrics(text: bytes, thresholds: QualityThresholds) -> tuple:
    """Compute the ``_METRICS_SCHEMA`` fields. ``clean_text`` is None if unchanged, to avoid serializing it."""
    words, kept_lines, non_blank_lines = [], [], []
    violation_counts, n_removed_words = Counter(), 0
    for line in text.split(b"\n"):
        line_words = line.split()
        violated_rule = None
        if line_words:
            words += line_words
            non_blank_lines.append(line)
            violated_rule = thresholds.broken_by(line, len(line_words))
        if violated_rule:
            violation_counts[violated_rule] += 1
            n_removed_words += len(line_words)
        else:
            kept_lines.append(line)
    return (
        len(words),
        len(text.translate(None, _WHITESPACE).decode(errors="replace")),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(non_blank_lines) - len(set(non_blank_lines)),
        _count_repeated_words(words),
        *(violation_counts[rule] for rule in _LINE_RULE_NAMES),
        n_removed_words,
        b"\n".join(kept_lines).decode(errors="replace") if violation_counts else None,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    first_start_by_trigram = {}
    repeated_starts = set()
    for start, trigram in enumerate(zip(words, words[1:], words[2:])):
        first_start = first_start_by_trigram.setdefault(trigram, start)
        if first_start != start:
            repeated_starts.update((first_start, start))
    return len({start + offset for start in repeated_starts for offset in range(3)})
