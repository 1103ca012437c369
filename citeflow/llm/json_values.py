"""Parse JSON records and list their field paths, with no limit on nesting depth or number length."""

import json
import re
from functools import partial
from typing import Any

_decode = partial(json.loads, parse_int=str, parse_float=str, parse_constant=str)

_STRING_OR_BRACKET_PATTERN = re.compile(r'("[^"\\]*(?:\\.[^"\\]*)*"|[\[\]{}])')


def load(text: str) -> Any:
    """Parse JSON text, keeping numbers as their original strings. Raise ``ValueError`` if it is malformed."""
    try:
        return _decode(text)
    except RecursionError:
        return _load_iteratively(text)


def collect_field_paths(record: Any) -> tuple[set[str], set[str]]:
    """Return all field paths and the paths that hold a non-empty scalar. ``[]`` denotes list elements."""
    paths = set()
    populated_paths = set()
    stack = [("", record)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            fields = [
                (f"{path}.{name}" if path else name, child)
                for name, child in value.items()
            ]
            paths.update(child_path for child_path, _ in fields)
            stack += fields
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
        elif value not in (None, ""):
            populated_paths.add(path)
    return paths, populated_paths


def _load_iteratively(text: str) -> Any:
    """Parse without recursion by decoding each container as it closes, with ``[]`` placeholders for nested ones."""

    def decode_container(tokens: list[str], children: list[Any]) -> Any:
        child_iter = iter(children)

        def resolve_placeholder(value: Any) -> Any:
            return next(child_iter) if value == [] else value

        flat = _decode("".join(tokens), object_pairs_hook=tuple)
        return (
            list(map(resolve_placeholder, flat))
            if tokens[0] == "["
            else {name: resolve_placeholder(value) for name, value in flat}
        )

    stack: list[tuple[list[str], list[Any]]] = [([], [])]
    for token in _STRING_OR_BRACKET_PATTERN.split(text):
        if token in ("[", "{"):
            stack[-1][0].append("[]")
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}") and len(stack) > 1:
            container = decode_container(*stack.pop())
            stack[-1][1].append(container)
    tokens, children = stack[0]
    if len(stack) > 1 or "".join(tokens).strip() != "[]":
        raise ValueError("The text is not one complete JSON value")
    return children[0]
