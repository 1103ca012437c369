"""Split a large JSON object into small documents at the object boundaries in its top-level arrays.

Many tasks read the file in chunks that start at a ``{``. Each chunk reports its quote count and its change
in nesting depth for both cases: starting inside or outside a string. Running sums over these metrics locate
the element boundaries. Each part then reopens and closes its enclosing array, so it parses independently,
and the file is well-formed if and only if all its parts are.
"""

import codecs
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    last,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    sort_array,
    struct,
    translate,
    try_element_at,
    when,
)

from citeflow.operators.ordered import build_ordered_groups, running_sum
from citeflow.sources.numbering import numbered
from citeflow.sources.workspace import materialize

SEPARATOR = "{"

# Between two elements, only the root object and the enclosing array are open.
ELEMENT_DEPTH = 2
CLOSING_BRACKETS = "]}"

# A task reads materialized parts in batches of 4,096, so each must stay within a few tens of kilobytes.
_ELEMENTS_PER_PART = 64
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def split_after_brackets(text: Column) -> Column:
    """Split the text after each bracket outside a string, dropping anything after the last one."""
    return regexp_extract_all(
        text, lit(rf'\G(?:[^"\[\]{{}}]++|{_STRING_PATTERN})*+[\[\]{{}}]'), 0
    )


def assemble_parts(
    cut: DataFrame, is_well_formed: Callable[[Column], Column]
) -> DataFrame:
    """Assemble large files split on ``SEPARATOR`` into rows of ``file_name``, zero-based ``part`` and ``content``.

    ``is_last`` flags a file's last part, and ``is_whole`` flags all parts of a well-formed file. Concatenating
    the ``verbatim`` values reproduces the file. A section without an element boundary is never split.
    """
    content, number, part, is_last = map(col, ("content", "number", "part", "is_last"))
    chunks_df = numbered(cut.withColumns(_chunk_metrics(content)))
    part_text = array_join(
        sort_array(collect_list(struct(number, content)))["content"], SEPARATOR
    )
    parts_df = (
        chunks_df.withColumn("block", _block(number))
        .join(_part_ranges(chunks_df), ["file_name", "block"])
        .where(number.between(col("first"), col("last")))
        .groupBy("file_name", part, is_last, "tail")
        .agg(concat(part_text, "tail").alias("content"))
    )
    closed_content = when(is_last, content).otherwise(
        concat(rtrim(content, lit(", \t\r\n")), lit(CLOSING_BRACKETS))
    )

    def build_document(key: Column) -> Column:
        return when(part == 0, closed_content).otherwise(
            concat(lit("{"), key, lit(":[{"), closed_content)
        )

    metadata_cols = {
        "is_sound": is_well_formed(build_document(lit('""'))),
        "last_key": _last_top_level_key(build_document(lit(""))),
    }
    validated_df = materialize(parts_df.withColumns(metadata_cols), "parts")
    file_window = Window.partitionBy("file_name")
    preceding_window = file_window.orderBy(part).rowsBetween(
        Window.unboundedPreceding, -1
    )
    key = last("last_key", ignorenulls=True).over(preceding_window)
    is_whole = F.min("is_sound").over(file_window)
    context_df = materialize(
        validated_df.select(
            "file_name", part, key.alias("key"), is_whole.alias("is_whole")
        )
    )
    return validated_df.join(context_df, ["file_name", "part"]).select(
        "file_name",
        part,
        build_document(coalesce("key", lit('""'))).alias("content"),
        when(part == 0, content)
        .otherwise(concat(lit(SEPARATOR), content))
        .alias("verbatim"),
        is_last,
        "is_whole",
    )


def _chunk_metrics(content: Column) -> dict[str, Column]:
    def compute_depth_delta(text: Column) -> Column:
        brackets = regexp_replace(text, r'"[^"]*+"?|[^"\[\]{}]++', "")
        return 2 * length(translate(brackets, "]}", "")) - length(brackets)

    without_escapes = when(
        content.contains("\\"), regexp_replace(content, r"\\.", "")
    ).otherwise(content)
    return {
        "bytes": octet_length(content),
        "quotes": octet_length(without_escapes)
        - octet_length(replace(without_escapes, lit('"'))),
        "from_outside": compute_depth_delta(without_escapes),
        "from_inside": compute_depth_delta(concat(lit('"'), without_escapes)),
        "ends_object": content.rlike(r"\}[ \t\r\n]*+,[ \t\r\n]*+\z"),
    }


def _block(number: Column) -> Column:
    return floor(number / _ELEMENTS_PER_PART)


def _part_ranges(chunks_df: DataFrame) -> DataFrame:
    """Return each part's ``first`` and ``last`` chunk number, with one row per ``block`` of chunks it overlaps."""
    starts_in_string = (col("all_quotes") - col("quotes")) % 2 == 1
    leading_brace_count = (col("number") > 0).cast("int")
    depth_delta = when(starts_in_string, col("from_inside")).otherwise(
        col("from_outside") + leading_brace_count
    )
    is_between_elements = (col("all_quotes") % 2 == 0) & (col("depth") == ELEMENT_DEPTH)
    ends_element = (is_between_elements & col("ends_object")).cast("int")
    scanned_groups = (
        build_ordered_groups(chunks_df.drop("content"), "file_name", ["number"])
        .scan(all_quotes=running_sum("quotes"))
        .scan(depth=running_sum(depth_delta))
        .scan(elements=running_sum(ends_element))
    )
    ranges_df = scanned_groups.rows.groupBy(
        "file_name", _block(col("elements") - ends_element).alias("part")
    ).agg(
        F.min("number").alias("first"),
        F.max("number").alias("last"),
        F.sum(col("bytes") + leading_brace_count).alias("bytes"),
        F.max("file_size").alias("file_size"),
    )
    file_window = Window.partitionBy("file_name")
    is_last = col("part") == F.max("part").over(file_window)
    # The reader drops a byte order mark and a trailing separator. Only the file size reveals the latter.
    ends_in_separator = (col("file_size") - F.sum("bytes").over(file_window)) % len(
        codecs.BOM_UTF8
    ) == 1
    tail = when(is_last & ends_in_separator, SEPARATOR).otherwise("")
    flagged_df = ranges_df.withColumns({"is_last": is_last, "tail": tail}).drop(
        "bytes", "file_size"
    )
    return materialize(
        flagged_df.withColumn(
            "block", explode(sequence(_block(col("first")), _block(col("last"))))
        )
    )


def _last_top_level_key(document: Column) -> Column:
    """Return the quoted key of the last array or object opened at the top level, or null if it has no key."""

    def update_state(state: Column, segment: Column) -> Column:
        opens_container = segment.endswith("[") | segment.endswith("{")
        depth = state["depth"] + when(opens_container, 1).otherwise(-1)
        opening = when(opens_container & (depth == ELEMENT_DEPTH), segment).otherwise(
            state["opening"]
        )
        return struct(depth.alias("depth"), opening.alias("opening"))

    final_state = aggregate(
        split_after_brackets(document),
        expr("struct(0 AS depth, '' AS opening)"),
        update_state,
    )
    return try_element_at(
        regexp_extract_all(final_state["opening"], lit(_STRING_PATTERN), 0), lit(-1)
    )
