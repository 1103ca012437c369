"""Normalize chat records of any known layout into canonical turns and training text with a loss mask.

A record's schema is its set of nested field paths, such as ``messages[].role``, and the hash of that
set is its fingerprint. The fingerprint selects a layout, which declares the paths of roles and texts.
Supporting another dataset only requires declaring a new layout. No shuffle is needed.
"""

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any
from urllib.parse import quote, unquote

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_json

from citeflow.llm import json_values
from citeflow.llm.columns import apply_row_udf, apply_text_udf, with_struct_fields
from citeflow.llm.conversations import MAX_TURNS_PER_PART, Conversations, group_turns

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_FINGERPRINT_CACHE_SIZE = 10_000
_FORMATTED_SCHEMA = """struct<
    schema_fingerprint: string, layout: string, problem: string, turns: array<struct<role: string, text: string>>,
    formatted: string, loss_spans: array<struct<start: long, end: long>>>"""
_PARSED_SCHEMA = (
    "struct<turns: array<struct<role: string, text: string>>, trained: array<string>>"
)


@dataclass(frozen=True)
class TurnSpec:
    """The field paths from which to extract a record's turns.

    Attributes:
        text: The paths of a turn's text. Multiple values are joined with a blank line.
        role: The role, if it is constant.
        role_at: The path of the role, if it is not constant.
        each: The path of an array, such as ``messages[]``, with one turn per element. If set, the
            other paths are relative to the element.
        optional: If true, the layout does not require these fields, and turns with empty text are skipped.

    Only the first text path is required.
    """

    text: tuple[str, ...]
    role: str | None = None
    role_at: str | None = None
    each: str | None = None
    optional: bool = False

    def required_paths(self) -> set[str]:
        """Return the paths that a record's schema must contain."""
        paths = [] if self.optional else filter(None, (self.text[0], self.role_at))
        return {f"{self.each}.{path}" if self.each else path for path in paths}


@dataclass(frozen=True)
class ChatLayout:
    """A named sequence of turn specs in conversation order, with a mapping to canonical role names."""

    name: str
    parts: tuple[TurnSpec, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def required_paths(self) -> set[str]:
        """The paths that a record's schema must contain."""
        return set().union(*(spec.required_paths() for spec in self.parts))

    def turns(self, record: Any) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn. A missing or null role or text becomes an empty string."""
        for spec in self.parts:
            for element in (
                _get_values_at_path(record, spec.each) if spec.each else [record]
            ):
                text = _extract_text(element, spec.text)
                role = spec.role or _extract_text(element, (spec.role_at,))
                if text or not spec.optional:
                    yield self.roles.get(role, role), text


_SYSTEM_TURN = TurnSpec(("system",), "system", optional=True)


def _build_single_turn_layout(
    name: str, answer_path: str, *question_paths: str
) -> ChatLayout:
    return ChatLayout(
        name,
        (
            _SYSTEM_TURN,
            TurnSpec(question_paths, "user"),
            TurnSpec((answer_path,), "assistant"),
        ),
    )


# Common layouts of published chat and instruction datasets. Earlier entries take precedence on ties.
LAYOUTS = (
    ChatLayout(
        "message_parts",
        (
            _SYSTEM_TURN,
            TurnSpec(("content[].text", "content"), role_at="role", each="messages[]"),
        ),
    ),
    ChatLayout(
        "messages",
        (_SYSTEM_TURN, TurnSpec(("content",), role_at="role", each="messages[]")),
    ),
    ChatLayout(
        "speakers",
        (_SYSTEM_TURN, TurnSpec(("value",), role_at="from", each="conversations[]")),
        roles={"human": "user", "gpt": "assistant"},
    ),
    ChatLayout("turns", (TurnSpec(("text",), role_at="role", each="turns[]"),)),
    _build_single_turn_layout("instruction_output", "output", "instruction", "input"),
    _build_single_turn_layout(
        "instruction_response", "response", "instruction", "context"
    ),
    _build_single_turn_layout("prompt_completion", "completion", "prompt"),
    _build_single_turn_layout("prompt_response", "response", "prompt"),
    _build_single_turn_layout("question_answer", "answer", "question"),
)


def format_chats(
    records_df: DataFrame,
    record: Column | str = "record",
    *,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    pinned: Mapping[str, ChatLayout] | None = None,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Parse and format the conversation in each row's ``record``, which is a JSON string or a struct.

    Adds these columns, replacing any of the same name:

    - ``schema_fingerprint``: 16 hexadecimal digits, identical for records with the same paths;
    - ``layout``: the layout ``pinned`` to that fingerprint, or else one whose required paths are present. If several
      match, as in a union of datasets, the one with the highest fraction of populated required paths is used;
    - ``problem``: why no layout matched, one of ``empty record``, ``malformed JSON`` or ``unknown layout``;
    - ``turns``: the role and text of each turn;
    - ``formatted``: each turn as ``<|im_start|>role``, a newline, the escaped text,
      ``<|im_end|>`` and a newline. Escaping prevents marker injection, and ``parse`` recovers the turns;
    - ``loss_spans``: the half-open code point ranges of the trained roles' texts in ``formatted``.

    Records with a problem are kept, without turns; group by fingerprint to find the missing layouts.
    A null role or text becomes an empty string, and numbers keep their original notation. Records of any length
    and depth are formatted in full, duplicate rows are preserved, and empty input yields an empty DataFrame.
    """
    layout_cache: dict[str, list[ChatLayout]] = {
        fingerprint: [layout] for fingerprint, layout in (pinned or {}).items()
    }

    def format_record(content: bytes) -> tuple:
        try:
            parsed, problem = (
                json_values.load(content.decode("utf-8-sig", errors="replace")),
                "unknown layout",
            )
        except ValueError:
            parsed, problem = None, (
                "malformed JSON" if content.strip() else "empty record"
            )
        paths, populated_paths = json_values.collect_field_paths(parsed)
        fingerprint = schema_fingerprint(paths)
        if (candidates := layout_cache.get(fingerprint)) is None:
            candidates = [
                candidate for candidate in layouts if candidate.required_paths <= paths
            ]
            if len(layout_cache) < _FINGERPRINT_CACHE_SIZE:
                layout_cache[fingerprint] = candidates
        if not candidates:
            return fingerprint, None, problem, [], "", []
        layout = max(
            candidates,
            key=lambda c: len(c.required_paths & populated_paths)
            / max(len(c.required_paths), 1),
        )
        turns = list(layout.turns(parsed))
        return fingerprint, layout.name, None, turns, *_render(turns, trained_roles)

    is_string = records_df.select(record).dtypes[0][1] == "string"
    json_col = record if is_string else to_json(record, {"ignoreNullFields": "false"})
    return with_struct_fields(
        records_df, apply_text_udf(format_record, json_col, _FORMATTED_SCHEMA)
    )


def format_turns(
    turns_df: DataFrame,
    to_record: Callable[[Column], Column] = lambda turns: struct(turns.alias("turns")),
    *,
    part_turns: int = MAX_TURNS_PER_PART,
) -> Conversations:
    """Format conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each part is converted to a record, by default in the ``turns`` layout, and gets the ``format_chats`` columns.
    The parts of a long conversation are formatted in parallel; concatenating them in order gives the full text.
    Null turn numbers sort last. See ``conversations.group_turns`` for other edge cases.
    """

    def format_parts(parts_df: DataFrame) -> DataFrame:
        return format_chats(
            parts_df.withColumn("record", to_record(col("turns")))
        ).drop("record")

    return group_turns(turns_df, part_turns=part_turns, nulls_first=False).transform(
        format_parts
    )


def read_back(chats: DataFrame) -> DataFrame:
    """Parse each row's formatted text back into ``turns`` and the ``trained`` texts selected by the loss mask."""

    def parse_row(formatted: str, spans: list[dict]) -> tuple:
        return parse(formatted), [
            unescape(formatted[span["start"] : span["end"]]) for span in spans
        ]

    return with_struct_fields(
        chats, apply_row_udf(parse_row, _PARSED_SCHEMA, "formatted", "loss_spans")
    )


def schema_fingerprint(paths: set[str]) -> str:
    """Return an order-independent hash of the field paths."""
    return xxhash.xxh64_hexdigest(json.dumps(sorted(paths)).encode())


def escape(text: str) -> str:
    r"""Escape marker prefixes: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``, and so on."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    """Reverse ``escape``."""
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into (role, text) pairs."""
    turns = (
        turn.removesuffix(f"{TURN_END}\n").partition("\n")
        for turn in formatted.split(TURN_START)[1:]
    )
    return [(unquote(role), unescape(text)) for role, _, text in turns]


def _render(
    turns: list[tuple[str, str]], trained_roles: Sequence[str]
) -> tuple[str, list[tuple[int, int]]]:
    segments, spans, offset = [], [], 0
    for role, text in turns:
        header = f"{TURN_START}{quote(role)}\n"
        body = escape(text)
        if role in trained_roles:
            spans.append((offset + len(header), offset + len(header) + len(body)))
        segments.append(f"{header}{body}{TURN_END}\n")
        offset += len(segments[-1])
    return "".join(segments), spans


def _get_values_at_path(record: Any, path: str) -> list[Any]:
    values = [record]
    for segment in re.findall(r"\[\]|[^.\[]+", path):
        if segment == "[]":
            values = [
                element
                for value in values
                if isinstance(value, list)
                for element in value
            ]
        else:
            values = [value.get(segment) for value in values if isinstance(value, dict)]
    return values


def _extract_text(element: Any, paths: tuple[str, ...]) -> str:
    """Join the strings and numbers at the paths, replacing lone surrogates, which JSON allows but UTF-8 does not."""
    values = (value for path in paths for value in _get_values_at_path(element, path))
    texts = (str(value) for value in values if isinstance(value, (str, bool)))
    return "\n\n".join(filter(None, texts)).encode(errors="replace").decode()
