"""Read pipe-delimited people files with a header row. Fields are mapped by position, not by name."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode,
    isnotnull,
    length,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from citeflow.functions.text import clean_column_name
from citeflow.functions.times import try_parse_date
from citeflow.operators.joins import skew_safe_join
from citeflow.schemas import PERSON_FIELDS
from citeflow.sources.numbering import number_records, numbered
from citeflow.sources.raw_files import PEOPLE_FILES
from citeflow.sources.workspace import materialize

DELIMITER = "|"

_DELIMITED_FIELD_PATTERN = r'\|((?:[^|"]++|"[^"]*+"?)*+)'


def split_fields(line: Column) -> Column:
    """Split a line on delimiters outside double quotes, keeping the quotes in each field."""
    return regexp_extract_all(
        concat(lit(DELIMITER), line), lit(_DELIMITED_FIELD_PATTERN), 1
    )


def field_value(field: Column) -> Column:
    """Strip a field's enclosing quotes, returning null if the result is empty."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    value = when(is_quoted, substring(field, 2, length(field) - 2)).otherwise(field)
    return when(~field.isin("", '""'), value)


def header_names(content: Column) -> Column:
    """Return the cleaned column names from the first line of a file."""
    return transform(split_fields(substring_index(content, "\n", 1)), clean_column_name)


def data_lines(content: Column) -> Column:
    """Return the non-blank lines after the header. Supports LF and CRLF line endings."""
    # Split on a single character, because a regex would be recompiled for every row.
    lines = split(replace(content, lit("\r\n"), lit("\n")), "\n")
    return F.filter(lines, lambda line, index: (index > 0) & _is_non_blank(line))


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def read_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each people file's ``file_name`` and cleaned header ``names``."""
    first_chunks_df = PEOPLE_FILES.read_small(spark, data_dir, with_empty=True)
    if (lines_df := PEOPLE_FILES.read_large(spark, data_dir, "\n")) is not None:
        first_splits = lines_df.where(col("split") == 0).groupBy("file_name")
        first_chunks_df = first_chunks_df.union(
            first_splits.agg(min_by("content", "serial"))
        )
    return first_chunks_df.select(
        "file_name", header_names(col("content")).alias("names")
    )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data ``line`` with its ``file_name``, header ``names`` and one-based ``record`` number.

    The header and numbering stay consistent across the tasks that read a large file.
    """
    content = col("content")
    number = col("number")
    names = header_names(content).alias("names")
    files_df = PEOPLE_FILES.read_small(spark, data_dir).select(
        "file_name", names, content
    )
    small_df = files_df.select(
        "file_name", "names", posexplode(data_lines(content))
    ).selectExpr("file_name", "names", "pos + 1L AS record", "col AS line")
    if (chunks_df := PEOPLE_FILES.read_large(spark, data_dir, "\n")) is None:
        return small_df
    lines_df = numbered(chunks_df)
    headers_df = materialize(lines_df.where(number == 0).select("file_name", names))
    data_lines_df = lines_df.where((number > 0) & _is_non_blank(content)).select(
        "file_name", number, regexp_replace(content, r"\r\z", "").alias("line")
    )
    return small_df.unionByName(
        skew_safe_join(number_records(data_lines_df), headers_df, "file_name")
    )


def count_lines(
    spark: SparkSession, data_dir: str, **predicates: Callable[[Column], Column]
) -> DataFrame:
    """Return each people file's ``file_name``, header ``names`` and count of data lines matching each predicate.

    Predicates receive a line's field count. A large file is counted in one pass: every task counts all its
    lines, and the header is subtracted once the first line is known.
    """
    content = col("content")

    def count_fields(line: Column) -> Column:
        return array_size(split_fields(line))

    files_df = PEOPLE_FILES.read_small(spark, data_dir, with_empty=True)
    small_df = files_df.withColumn(
        "widths", transform(data_lines(content), count_fields)
    ).select(
        "file_name",
        header_names(content).alias("names"),
        *(
            array_size(F.filter("widths", predicate)).cast("long").alias(name)
            for name, predicate in predicates.items()
        ),
    )
    if (lines_df := PEOPLE_FILES.read_large(spark, data_dir, "\n")) is None:
        return small_df

    def flag_match(
        predicate: Callable[[Column], Column], field_count: Column
    ) -> Column:
        return (isnotnull(field_count) & predicate(field_count)).cast("long")

    field_counts_df = lines_df.withColumn(
        "width", when(_is_non_blank(content), count_fields(content))
    ).select(
        "file_name",
        "width",
        when(col("split") == 0, struct("serial", "content", "width")).alias("early"),
    )
    header = F.min("early")
    counts = (
        F.sum(flag_match(predicate, col("width")))
        - flag_match(predicate, header["width"])
        for predicate in predicates.values()
    )
    return small_df.union(
        field_counts_df.groupBy("file_name").agg(
            header_names(header["content"]), *counts
        )
    )


def read_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the people files as ``file_name`` and ``content``, splitting large files across tasks.

    A large file yields one chunk per data line, each prefixed with an empty header line.
    """
    small_df = PEOPLE_FILES.read_small(spark, data_dir)
    if (lines_df := PEOPLE_FILES.read_large(spark, data_dir, "\n")) is None:
        return small_df
    data_lines_df = numbered(lines_df).where(col("number") > 0)
    return small_df.union(
        data_lines_df.select("file_name", concat(lit("\n"), "content", lit("\n")))
    )


def parse_raw_people(files: DataFrame) -> DataFrame:
    """Return one row per data line, with ``file_name`` and string fields that are null if empty or missing."""
    lines_df = files.select(
        "file_name", explode(data_lines(col("content"))).alias("line")
    )
    # Exploding a single-element array stops Spark from splitting the line again for each field reference.
    values = transform(split_fields(col("line")), field_value)
    fields_df = lines_df.select("file_name", explode(array(values)).alias("fields"))
    return fields_df.selectExpr(
        "file_name",
        *(f"get(fields, {i}) AS {name}" for i, name in enumerate(PERSON_FIELDS)),
    )


def parse_people(files: DataFrame) -> DataFrame:
    """Parse files or chunks into person records, each with its ``file_name``."""
    return parse_raw_people(files).withColumn(
        "date_of_birth", try_parse_date(col("date_of_birth"))
    )


def read_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all person records in a data directory, each with its ``file_name``."""
    return parse_people(read_pieces(spark, data_dir))
