"""Detect input that the lenient loaders silently drop or set to null, and reject it in strict mode.

Each check returns ``file_name``, ``fault`` and ``occurrences``, with no rows for a valid file. Checks read
files the same way as their loaders, so a large file spans many tasks and only counts are shuffled.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    bool_or,
    col,
    concat,
    explode,
    from_xml,
    get,
    isnotnull,
    isnull,
    lit,
    transform,
)
from pyspark.sql.types import StringType, StructType

from citeflow.functions.times import try_parse_date
from citeflow.schemas import (
    AUTOMOBILE_SCHEMA,
    PERSON_FIELDS,
    TICKET_SCHEMA,
    to_string_schema,
)
from citeflow.sources import people_csv, ticket_json
from citeflow.sources.automobile_xml import AUTOMOBILE_RECORDS, XML_OPTIONS
from citeflow.sources.raw_files import AUTOMOBILE_FILES

_MAX_EXAMPLES = 5
_UNPARSED = "_unparsed"
_ROOT_END_PATTERN = r"</automobiles\s*>|<automobiles(?:\s[^<>]*)?/>"


class CorruptInputError(ValueError):
    """Raised when a strict load finds files that cannot be read without data loss."""


def people_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ``short line`` and ``long line``, and each ``bad birth date`` that is neither a date nor empty."""
    chunks_df = people_csv.read_pieces(spark, data_dir)
    fields = col("fields")
    lines_df = chunks_df.select(
        "file_name", explode(people_csv.data_lines(col("content"))).alias("line")
    )
    birth_date = people_csv.field_value(
        get(fields, PERSON_FIELDS.index("date_of_birth"))
    )
    faults = {
        "short line": array_size(fields) < len(PERSON_FIELDS),
        "long line": array_size(fields) > len(PERSON_FIELDS),
        "bad birth date": isnotnull(birth_date) & isnull(try_parse_date(birth_date)),
    }
    return _count_faults_per_file(
        lines_df.withColumn("fields", people_csv.split_fields(col("line"))), faults
    )


def ticket_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ``corrupt file``, and in the other files each ``mistyped value`` where a number or flag belongs."""
    small_df, large_df = ticket_json.read_documents(spark, data_dir, with_empty=True)
    content = col("content")
    files_df = small_df.select(
        "file_name", ticket_json.is_one_object(content).alias("is_whole")
    )
    if large_df is not None:
        files_df = files_df.union(large_df.where("is_last").select(files_df.columns))

    def count_non_null(schema: StructType) -> Column:
        def accumulate(acc: Column, ticket: Column) -> Column:
            return sum(
                (isnotnull(ticket[name]).cast("int") for name in schema.names), acc
            )

        return aggregate(
            ticket_json.parse_ticket_array(content, schema), lit(0), accumulate
        )

    # Any value parses as a string, so values that become null only under the typed schema have the wrong type.
    typed_schema = StructType(
        [field for field in TICKET_SCHEMA if field.dataType != StringType()]
    )
    mistyped_df = _count_faults_per_file(
        ticket_json.select_loadable_documents(small_df, large_df),
        {
            "mistyped value": count_non_null(to_string_schema(typed_schema))
            - count_non_null(typed_schema)
        },
    )
    return _count_faults_per_file(files_df, {"corrupt file": ~col("is_whole")}).union(
        mistyped_df
    )


def automobile_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ``unfinished file`` and ``unfinished element``, ``malformed element`` and non-empty ``bad year``."""
    chunks_df = AUTOMOBILE_RECORDS.read_pieces(spark, data_dir)
    content = col("content")
    schema = to_string_schema(AUTOMOBILE_SCHEMA).add(_UNPARSED, StringType())
    options = {**XML_OPTIONS, "columnNameOfCorruptRecord": _UNPARSED}
    vehicles = transform(
        AUTOMOBILE_RECORDS.within(content),
        lambda element: from_xml(element, schema, options),
    )

    def has_bad_year(vehicle: Column) -> Column:
        return (vehicle["year"] != "") & isnull(vehicle["year"].try_cast("long"))

    faults = {
        "unfinished element": AUTOMOBILE_RECORDS.count_opened(content)
        - array_size("vehicles"),
        "malformed element": array_size(array_compact(col("vehicles")[_UNPARSED])),
        "bad year": array_size(F.filter("vehicles", has_bad_year)),
    }
    truncated_df = _count_faults_per_file(
        _check_root_closed(spark, data_dir), {"unfinished file": ~col("is_closed")}
    )
    return _count_faults_per_file(
        chunks_df.withColumn("vehicles", vehicles), faults
    ).union(truncated_df)


def find_all_corruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the results of all three checks, labeling each row with its ``source``."""
    checks = {
        "people": people_damage,
        "tickets": ticket_damage,
        "automobiles": automobile_damage,
    }
    fault_dfs = (
        check(spark, data_dir).select(lit(source).alias("source"), "*")
        for source, check in checks.items()
    )
    return reduce(DataFrame.union, fault_dfs)


def raise_if_corrupt(faults_df: DataFrame) -> None:
    """Raise ``CorruptInputError`` if there are any faults, listing the first few by file name."""
    first_rows = faults_df.orderBy("file_name", "fault").head(_MAX_EXAMPLES + 1)
    if first_rows:
        examples = [
            f"{row.file_name}: {row.occurrences} x {row.fault}"
            for row in first_rows[:_MAX_EXAMPLES]
        ]
        raise CorruptInputError(
            "; ".join(examples)
            + ("; and more" if len(first_rows) > _MAX_EXAMPLES else "")
        )


def _check_root_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each vehicle file's root ``is_closed``, the only way to detect truncation between elements."""
    chunks_df = AUTOMOBILE_FILES.read_small(spark, data_dir, with_empty=True)
    start_tag = f"<{AUTOMOBILE_RECORDS.tag}"
    if (
        large_df := AUTOMOBILE_FILES.read_large(spark, data_dir, start_tag)
    ) is not None:
        chunks_df = chunks_df.union(
            large_df.select("file_name", concat(lit(start_tag), "content"))
        )
    return chunks_df.groupBy("file_name").agg(
        bool_or(col("content").rlike(_ROOT_END_PATTERN)).alias("is_closed")
    )


def _count_faults_per_file(df: DataFrame, faults: Mapping[str, Column]) -> DataFrame:
    """Sum each fault's flags or counts per file, keeping only positive totals."""
    counts_df = df.select(
        "file_name", *(expr.cast("long").alias(fault) for fault, expr in faults.items())
    )
    totals_df = counts_df.groupBy("file_name").agg(
        *(F.sum(fault).alias(fault) for fault in faults)
    )
    return totals_df.unpivot("file_name", list(faults), "fault", "occurrences").where(
        col("occurrences") > 0
    )
