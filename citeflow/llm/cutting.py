"""Remove or replace word spans in a text while leaving the surrounding bytes unchanged."""

import re
from collections.abc import Iterable

_WORD_PATTERN = re.compile(rb"\S+")


def find_word_offsets(text: bytes) -> list[tuple[int, int]]:
    """Return the start and end byte offsets of each word in ``text.split()``."""
    return [match.span() for match in _WORD_PATTERN.finditer(text)]


def replace_spans(
    text: bytes, spans: Iterable[tuple[int, int]], replacement: bytes = b""
) -> bytes:
    """Replace each byte span with ``replacement``, merging overlapping or adjacent spans."""
    segments, cursor = [], 0
    for start, end in sorted(spans):
        if start > cursor or not segments:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return replacement.join([*segments, text[cursor:]])
