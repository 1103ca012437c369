"""Split XML files of any size into record elements.

Each record is extracted as text and parsed independently, so corruption affects only the record that
contains it, and a truncated file still yields its complete records.

Large files are read in parallel, in chunks split at each occurrence of the record's opening tag text.
A chunk alone does not show whether that text is a real tag or is inside a comment or CDATA section, so
its exit state is computed for every possible entry state and a parallel scan resolves the actual one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
)

from citeflow.operators.joins import skew_safe_join
from citeflow.operators.ordered import build_ordered_groups, running_sum
from citeflow.operators.scans import compute_entry_states
from citeflow.sources.numbering import number_records, numbered
from citeflow.sources.raw_files import RawFileSource
from citeflow.sources.workspace import materialize

# Matches a comment or CDATA section, where tags are treated as plain text.
COMMENT_OR_CDATA_PATTERN = r"<!--.*?(?:-->|\z)|<!\[CDATA\[.*?(?:\]\]>|\z)"

# The lexer states that a chunk can start in, and the opening delimiter of each.
_MARKUP, _COMMENT, _CDATA = "mcd"
_OPENERS = {_MARKUP: "", _COMMENT: "<!--", _CDATA: "<![CDATA["}

_UNCLOSED_OPENER_PATTERN = r"(?s)\A(?:[^<]++|<!--.*?-->|<!\[CDATA\[.*?\]\]>|<(?!!--|!\[CDATA\[))*+(<!--|<!\[CDATA\[|)"
_ATTRIBUTES_PATTERN = r"""(?:\s(?:[^<>"'/]++|"[^"<]*+"|'[^'<]*+'|["']|/(?!>))*+)?"""


@dataclass(frozen=True)
class XmlRecords:
    """Reader for the XML elements named ``tag``. A record is incomplete if another one opens inside it."""

    files: RawFileSource
    tag: str

    def within(self, content: Column) -> Column:
        """Extract the text of each complete record in ``content``, in document order."""
        open_tag = rf"<\Q{self.tag}\E"
        close_tag = rf"</\Q{self.tag}\E\s*>"
        body = rf"(?:[^<]++|{COMMENT_OR_CDATA_PATTERN}|(?!{open_tag}[\s/>]|{close_tag})<)*+"
        pattern = rf"(?s){COMMENT_OR_CDATA_PATTERN}|({open_tag}{_ATTRIBUTES_PATTERN}(?:/>|>{body}{close_tag}))"
        return array_remove(regexp_extract_all(content, lit(pattern), 1), "")

    def count_opened(self, content: Column) -> Column:
        """Count the records that start in ``content``, including incomplete ones."""
        pattern = rf"(?s){COMMENT_OR_CDATA_PATTERN}|(<\Q{self.tag}\E[\s/>])"
        return array_size(
            array_remove(regexp_extract_all(content, lit(pattern), 1), "")
        )

    def read_pieces(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read ``file_name`` and ``content`` for each small file and each candidate record of a large file."""
        small_df = self.files.read_small(spark, data_dir)
        large_df = self._read_large(spark, data_dir)
        return (
            small_df
            if large_df is None
            else small_df.unionByName(large_df.drop("number"))
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read each record's ``file_name``, 1-based ``record`` number within the file and ``element`` text."""
        records = self.within(col("content"))
        exploded_df = self.files.read_small(spark, data_dir).select(
            "file_name", posexplode(records)
        )
        small_df = exploded_df.selectExpr(
            "file_name", "pos + 1L AS record", "col AS element"
        )
        if (large_df := self._read_large(spark, data_dir)) is None:
            return small_df
        return small_df.unionByName(
            number_records(
                large_df.select(
                    "file_name", "number", explode(records).alias("element")
                )
            )
        )

    def _read_large(self, spark: SparkSession, data_dir: str) -> DataFrame | None:
        """Split large files at real opening tags, returning ``file_name``, ascending ``number`` and ``content``."""
        open_tag = f"<{self.tag}"
        content = col("content")
        if (split_df := self.files.read_large(spark, data_dir, open_tag)) is None:
            return None
        prefixed_df = split_df.withColumns(
            {
                "is_whole_name": content.rlike(r"\A[\s/>]"),
                "content": concat(lit(open_tag), content),
            }
        )
        chunks_df = numbered(prefixed_df.withColumn("exits", _exit_states(content)))
        groups_df = _group_false_splits(chunks_df)
        join_keys = ["file_name", "number"]
        standalone_df = chunks_df.join(groups_df, join_keys, "left_anti").select(
            *join_keys, "content"
        )
        # Chunk 0 is the text before the first split point.
        return standalone_df.unionByName(
            self._rejoined(chunks_df.join(groups_df, join_keys))
        ).where(col("number") > 0)

    def _rejoined(self, chunks_df: DataFrame) -> DataFrame:
        """Concatenate each ``stretch`` group up to the end of its record, skipping chunks entirely inside comments.

        This keeps rows from growing much larger than a complete record. An unclosed record keeps only its first chunk.
        """
        group_keys = ["file_name", "stretch"]
        content = col("content")
        state = col("state")
        opener = create_map(
            *(lit(text) for entry in _OPENERS.items() for text in entry)
        )[state]
        closes_record = (
            size(self.within(concat(lit(f"<{self.tag}>"), opener, content))) > 0
        )
        filtered_df = chunks_df.where((state != _COMMENT) | content.contains("-->"))
        flagged_df = materialize(
            filtered_df.select(
                *group_keys, "number", "content", closes_record.alias("closes")
            )
        )
        end_number = coalesce(
            F.min(when(col("closes"), col("number"))), F.min("number")
        )
        record_ends_df = flagged_df.groupBy(group_keys).agg(end_number.alias("end"))
        sorted_chunks = sort_array(collect_list(struct("number", "content")))
        return (
            skew_safe_join(flagged_df, record_ends_df, group_keys)
            .where(col("number") <= col("end"))
            .groupBy(group_keys)
            .agg(
                F.min("number").alias("number"),
                array_join(sorted_chunks["content"], "").alias("content"),
            )
            .drop("stretch")
        )


def _exit_states(content: Column) -> Column:
    """Compute a chunk's lexer exit state for each possible entry state."""

    def get_exit_state(opener: str) -> Column:
        unclosed_opener = regexp_extract(
            concat(lit(opener), content), _UNCLOSED_OPENER_PATTERN, 1
        )
        return map_from_arrays(lit(list(_OPENERS.values())), lit(list(_OPENERS)))[
            unclosed_opener
        ]

    may_change_state = (
        content.contains("<!") | content.contains("-->") | content.contains("]]>")
    )
    return when(
        may_change_state, concat(*map(get_exit_state, _OPENERS.values()))
    ).otherwise("".join(_OPENERS))


def _group_false_splits(chunks_df: DataFrame) -> DataFrame:
    """Return the chunks on both sides of false splits, with their entry ``state`` and group ID (``stretch``).

    A split is false if it is inside a comment or CDATA section, or if the tag is a prefix of a longer name.
    """
    join_keys = ["file_name", "number"]
    non_markup_df = compute_entry_states(
        chunks_df, "file_name", "".join(_OPENERS)
    ).where(col("state") != _MARKUP)
    prefix_matches_df = chunks_df.where(
        ~col("is_whole_name") & (col("number") > 0)
    ).select(join_keys)
    continuations_df = materialize(
        non_markup_df.join(prefix_matches_df, join_keys, "full").fillna(
            {"state": _MARKUP}
        )
    )
    # Gaps and islands: number minus rank is constant within a run of consecutive continuation chunks.
    ranked_df = (
        build_ordered_groups(continuations_df, "file_name", ["number"])
        .scan(rank=running_sum(lit(1)))
        .rows
    )
    grouped_df = ranked_df.select(
        *join_keys, "state", (col("number") - col("rank")).alias("stretch")
    )
    first_chunks_df = grouped_df.groupBy("file_name", "stretch").agg(
        (F.min("number") - 1).alias("number"), lit(_MARKUP).alias("state")
    )
    return materialize(grouped_df.unionByName(first_chunks_df))
