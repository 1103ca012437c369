"""Extract the paths and value types of JSON documents with any schema.

A path joins keys with ``.`` and uses ``[]`` for array elements. Without a schema, Spark's built-in functions
can parse only one nesting level per pass over the data, and are subject to their parser's limits on depth
and numbers. This is therefore the only reader that needs Python on the executors: a small Arrow-optimized
UDF scans each document's tokens and returns one count per path and type.
"""

import json
import re
import sys
from collections import Counter
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import udf
from pyspark.sql.types import ArrayType, DataType, StructType

# Pickle this module by value so that executors can run the UDF without citeflow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN_PATTERN = re.compile(
    r'(?P<string>"[^"\\]*(?:\\.[^"\\]*)*")(?P<colon>\s*:)?|[\[\]{}]|[^\s,\[\]{}]+'
)
_INTEGER_PATTERN = re.compile(r"-?[0-9]{1,19}")

# Map a value's first character, or a declared Spark type name, to its JSON type.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_TYPE_BY_SPARK_NAME = {"struct": "object", "long": "integer", "double": "number"}


def path_counts(document: Column, is_continued: Column) -> Column:
    """Count the ``occurrences`` of each ``path`` and ``json_type`` below the root of a well-formed object.

    A number is an ``integer`` if it has no fraction or exponent and fits in 64 bits. In a part that
    continues an earlier one, the reopened array is not counted.
    """
    return_type = "array<struct<path: string, json_type: string, occurrences: long>>"
    # The UDF is pure. Marking it nondeterministic stops Spark from re-evaluating it to check for an empty result.
    return udf(_count_paths, return_type, useArrow=True).asNondeterministic()(
        document, is_continued
    )


def declared_types(data_type: DataType, path: str = "") -> Iterator[tuple[str, str]]:
    """Yield each path in a schema with its expected JSON type."""
    if path:
        yield path, _TYPE_BY_SPARK_NAME.get(data_type.typeName(), data_type.typeName())
    if isinstance(data_type, ArrayType):
        yield from declared_types(data_type.elementType, f"{path}[]")
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from declared_types(
                field.dataType, f"{path}.{field.name}" if path else field.name
            )


def _count_paths(document: str, is_continued: bool) -> list[tuple[str, str, int]]:
    counts, path_stack, path = Counter(), [], ""
    for token in _TOKEN_PATTERN.finditer(document):
        first_char = token[0][0]
        if token["colon"]:
            key = token["string"]
            # JSON escapes can represent lone surrogates, which UTF-8 cannot encode.
            name = (
                json.loads(key).encode(errors="replace").decode()
                if "\\" in key
                else key[1:-1]
            )
            path = f"{path_stack[-1]}.{name}"
        elif first_char in "]}":
            path = path_stack.pop()
        else:
            counts[
                path, _TYPE_BY_FIRST_CHAR.get(first_char) or _number_type(token[0])
            ] += 1
            if first_char in "[{":
                path_stack.append(path)
                path += "[]"
    # Exclude the root (the first value) and, in a continued part, the reopened array (the second).
    counts.subtract(list(counts)[: 1 + is_continued])
    return [
        (path[1:], json_type, count)
        for (path, json_type), count in counts.items()
        if count
    ]


def _number_type(number: str) -> str:
    return (
        "integer"
        if _INTEGER_PATTERN.fullmatch(number) and -(2**63) <= int(number) < 2**63
        else "number"
    )
