"""Recover complete tickets from truncated JSON files.

A truncated file is trimmed to the end of its last complete ticket, or other value at that depth.
The one or two brackets still open are then closed, and the result goes through the same parser as
an intact file. A recovered ticket therefore parses exactly as it would have without the truncation.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    arrays_zip,
    bool_or,
    col,
    concat,
    get,
    inline,
    isnull,
    left,
    length,
    lit,
    posexplode,
    right,
    struct,
    substring,
    transform,
    translate,
    when,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, StructType

from citeflow.sources import ticket_json
from citeflow.sources.json_parts import (
    CLOSING_BRACKETS,
    ELEMENT_DEPTH,
    split_after_brackets,
)
from citeflow.sources.workspace import materialize

# Sentinel key, randomized so that it cannot collide with a key in the input.
_OBJECT_MARKER_KEY = f"object_{uuid.uuid4().hex}"


def salvage_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``file_name``, the 1-based array ``position`` and the fields of each recovered ticket object.

    Intact and blank files yield no rows, nor do small files or parts of large files with other corruption.
    """
    small_df, large_df = ticket_json.read_documents(spark, data_dir)
    truncated_df = small_df.where(
        ~ticket_json.is_one_object(col("content"))
    ).withColumn("passed", lit(0))
    if large_df is not None:
        truncated_df = truncated_df.union(
            _as_truncated_documents(large_df.where(~col("is_whole")))
        )
    return _extract_complete_objects(truncated_df)


def _as_truncated_documents(parts_df: DataFrame) -> DataFrame:
    """Convert parts of large files to truncated documents, with the count of preceding elements in ``passed``.

    Files with a complete document followed by trailing text are not truncated and are excluded.
    """
    content = col("content")
    is_last = col("is_last")
    file_window = Window.partitionBy("file_name")
    size = array_size(ticket_json.parse_ticket_array(content))
    cutoff = _last_safe_truncation_point(split_after_brackets(content))
    sizes_df = parts_df.select(
        "file_name", "part", size.alias("size"), when(is_last, cutoff).alias("cut")
    )
    preceding_window = file_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    window_cols = {
        "passed": zeroifnull(F.sum("size").over(preceding_window)),
        "has_ended": bool_or((col("cut.kept") > 0) & isnull("cut.ending")).over(
            file_window
        ),
    }
    offsets_df = materialize(sizes_df.withColumns(window_cols).where(~col("has_ended")))
    unclosed_content = when(is_last, content).otherwise(
        left(content, length(content) - len(CLOSING_BRACKETS))
    )
    return parts_df.join(offsets_df, ["file_name", "part"]).select(
        "file_name", unclosed_content, "passed"
    )


def _extract_complete_objects(truncated_df: DataFrame) -> DataFrame:
    segments_df = _with_columns_evaluated_once(
        truncated_df, steps=split_after_brackets(col("content"))
    ).drop("content")
    cutoff_df = _with_columns_evaluated_once(
        segments_df, cut=_last_safe_truncation_point(col("steps"))
    )

    def repair(segments: Column) -> Column:
        return concat(
            array_join(F.slice(segments, 1, col("cut.kept")), ""), col("cut.ending")
        )

    repaired_df = _with_columns_evaluated_once(
        cutoff_df,
        plain=repair(col("steps")),
        marked=repair(_mark_objects(col("steps"))),
    )
    # Non-object elements parse as tickets with no fields set, so markers are needed to identify real objects.
    markers = ticket_json.parse_ticket_array(
        col("marked"), StructType().add(_OBJECT_MARKER_KEY, BooleanType())
    )
    elements = arrays_zip(
        ticket_json.parse_ticket_array(col("plain")).alias("ticket"),
        markers.alias("mark"),
    )
    return (
        repaired_df.select("file_name", "passed", posexplode(elements))
        .where(col("col.mark")[_OBJECT_MARKER_KEY])
        .selectExpr("file_name", "passed + pos + 1L AS position", "col.ticket.*")
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns by exploding a single-element array, so that Spark does not recompute them for each reference."""
    return df.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )


def _last_safe_truncation_point(segments: Column) -> Column:
    """Return a struct with the number of segments to keep (``kept``) and their closing brackets (``ending``).

    ``ending`` is null if nothing can be closed.
    """

    def update_state(state: Column, bracket: Column) -> Column:
        is_opening = bracket.isin("[", "{")
        depth = state["depth"] + when(is_opening, 1).otherwise(-1)
        # Only outer brackets ever need closing, so deeper ones are counted but not pushed onto the stack.
        is_outer = depth <= ELEMENT_DEPTH
        pushed_closers = concat(translate(bracket, "[{", "]}"), state["closers"])
        closers = when(is_opening & is_outer, pushed_closers).otherwise(
            right(state["closers"], depth)
        )
        is_safe_point = ~is_opening & is_outer
        return struct(
            (state["seen"] + 1).alias("seen"),
            depth.alias("depth"),
            closers.alias("closers"),
            when(is_safe_point, state["seen"] + 1)
            .otherwise(state["kept"])
            .alias("kept"),
            when(is_safe_point, when(depth > 0, closers))
            .otherwise(state["ending"])
            .alias("ending"),
        )

    initial_state = F.expr(
        "struct(0 AS seen, 0 AS depth, '' AS closers, 0 AS kept, string(NULL) AS ending)"
    )
    return aggregate(
        transform(segments, lambda segment: substring(segment, -1, 1)),
        initial_state,
        update_state,
    )


def _mark_objects(segments: Column) -> Column:
    def add_marker(segment: Column, index: Column) -> Column:
        comma = when(get(segments, index + 1).rlike(r"\A\s*\}"), "").otherwise(",")
        return when(
            segment.endswith("{"),
            concat(segment, lit(f'"{_OBJECT_MARKER_KEY}":true'), comma),
        ).otherwise(segment)

    return transform(segments, add_marker)
