"""Read and parse ticket files, each a single (usually multiline) JSON object containing an array of tickets."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    inline,
    isnull,
    lit,
    regexp_replace,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from citeflow.schemas import TICKET_SCHEMA, TICKET_DOCUMENT_SCHEMA
from citeflow.sources import json_parts
from citeflow.sources.raw_files import TICKET_FILES, with_serial_numbers
from citeflow.sources.workspace import cached

ARRAY_FIELD = TICKET_DOCUMENT_SCHEMA.names[0]

# Accept only standard JSON, and lift the parser's limits on value length and nesting depth.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxNumLen", "maxStringLen", "maxNestingDepth"), str(2**31 - 1)),
}

# Sentinel key, randomized so that it cannot collide with a key in the input.
_END_MARKER_KEY = f"end_{uuid.uuid4().hex}"

# The parser's key length limit is not configurable. This pattern matches each JSON string in turn
# and captures its contents, unless it is a well-formed key of 1,000 characters or more.
_STRING_OR_LONG_KEY_PATTERN = r'"(?:(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4}){1000,}+(?="\s*:)|((?:[^"\\]++|\\.)*+))"'


def is_one_object(content: Column) -> Column:
    """Check whether the text is a single complete JSON object with no trailing content."""
    return _is_fully_parsed(content) | _is_fully_parsed(_blank_long_keys(content))


def parse_ticket_array(
    content: Column, ticket_schema: StructType = TICKET_SCHEMA
) -> Column:
    """Parse a document's tickets using ``ticket_schema``, returning null if it is malformed or has no array.

    A field of the wrong type becomes null without affecting the rest of the ticket. A single
    non-object element makes Spark discard the entire array, so such files fall back to parsing
    each element separately.
    """
    sanitized = _blank_long_keys(content)
    return when(
        _is_fully_parsed(content), _parse_ticket_elements(content, ticket_schema)
    ).when(
        _is_fully_parsed(sanitized), _parse_ticket_elements(sanitized, ticket_schema)
    )


def parse_documents(files_df: DataFrame) -> DataFrame:
    """Parse each file into one row with ``file_name`` and the nested ticket array."""
    return files_df.select(
        "file_name", parse_ticket_array(col("content")).alias(ARRAY_FIELD)
    )


def explode_tickets(documents_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode the array into one row per ticket, keeping ``passthrough_cols``. Null elements yield null fields."""
    return documents_df.select(*passthrough_cols, inline(ARRAY_FIELD))


def parse_tickets(files_df: DataFrame) -> DataFrame:
    """Parse files into one row per ticket, with ``file_name`` and the ticket fields."""
    # Explode the parse expression directly so that Spark does not parse again for an emptiness check.
    return files_df.select("file_name", inline(parse_ticket_array(col("content"))))


def read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tickets from all ticket files in ``data_dir``, each with its ``file_name``."""
    return parse_tickets(select_loadable_documents(*read_documents(spark, data_dir)))


def read_documents(
    spark: SparkSession, data_dir: str, *, with_empty: bool = False
) -> tuple[DataFrame, DataFrame | None]:
    """Read small ticket files whole, and any large ones as parts built by ``json_parts.assemble_parts``."""
    small_df = TICKET_FILES.read_small(spark, data_dir, with_empty=with_empty)
    return small_df, _parts(
        TICKET_FILES.read_large(spark, data_dir, json_parts.SEPARATOR)
    )


def select_loadable_documents(
    small_df: DataFrame, large_df: DataFrame | None
) -> DataFrame:
    """Union the small files with the parts of those large files that are entirely well-formed."""
    return (
        small_df
        if large_df is None
        else small_df.union(large_df.where("is_whole").select(small_df.columns))
    )


def stream_files(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream incoming ticket files. Use ``arrived_tickets`` to parse each micro-batch."""
    return TICKET_FILES.stream(spark, data_dir, json_parts.SEPARATOR, files_per_batch)


@contextmanager
def arrived_tickets(batch: DataFrame) -> Iterator[DataFrame]:
    """Yield a micro-batch's tickets, each with its ``file_name``. No file is read twice within the context."""
    if "split" not in batch.columns:
        yield parse_tickets(batch)
        return
    with cached(batch):
        small_df = batch.where(isnull("split")).select("file_name", "content")
        yield parse_tickets(
            select_loadable_documents(
                small_df, _parts(with_serial_numbers(batch.dropna(subset="split")))
            )
        )


def _parts(chunks_df: DataFrame | None) -> DataFrame | None:
    return (
        None
        if chunks_df is None
        else json_parts.assemble_parts(chunks_df, is_one_object)
    )


def _is_fully_parsed(content: Column) -> Column:
    """Check whether the parser consumes the entire text as a single object.

    Spark's parser stops after the first value, so the text is wrapped in an array and followed by a
    sentinel. The parser reaches the sentinel only if the file has no truncation or trailing content.
    """
    wrapped = concat(lit("["), content, lit(f',{{"{_END_MARKER_KEY}":1}}]'))
    markers = from_json(
        wrapped, f"array<struct<{_END_MARKER_KEY}:int>>", _STRICT_JSON_OPTIONS
    )[_END_MARKER_KEY]
    return content.rlike(r"^\s*\{") & markers.eqNullSafe(lit([None, 1]))


def _blank_long_keys(content: Column) -> Column:
    """Replace very long keys with empty strings. No schema field name is that long, so tickets are unaffected."""
    return regexp_replace(content, _STRING_OR_LONG_KEY_PATTERN, '"$1"')


def _parse_ticket_elements(content: Column, ticket_schema: StructType) -> Column:
    parsed = from_json(
        content,
        StructType().add(ARRAY_FIELD, ArrayType(ticket_schema)),
        _STRICT_JSON_OPTIONS,
    )[ARRAY_FIELD]
    raw_elements = from_json(
        content, f"{ARRAY_FIELD} array<string>", _STRICT_JSON_OPTIONS
    )[ARRAY_FIELD]
    return coalesce(
        parsed,
        transform(
            raw_elements,
            lambda element: from_json(element, ticket_schema, _STRICT_JSON_OPTIONS),
        ),
    )
