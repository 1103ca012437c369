"""Read the register files without a declared schema, using their header or element names as fields.

Each row holds ``file_name``, the ``record`` number within the file, and ``fields``: a map from
lowercase names to strings. Unnamed fields are dropped, and duplicate names keep their first value.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_position,
    col,
    concat,
    from_xml,
    get,
    lit,
    lower,
    map_from_entries,
    nullif,
    posexplode,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from citeflow.functions.value_types import TypeCasts, cast_value_sql
from citeflow.operators.profiling import infer_types_by_name
from citeflow.sources import people_csv
from citeflow.sources.automobile_xml import AUTOMOBILE_RECORDS, XML_OPTIONS
from citeflow.sources.xml_records import COMMENT_OR_CDATA_PATTERN

_CHILD_ELEMENT_PATTERN = (
    rf"(?s)\A<[^<>]*>|{COMMENT_OR_CDATA_PATTERN}"
    rf"|<([^\s/<>!?]+)(?:\s[^<>]*?)?(?:/>|>((?:[^<]++|{COMMENT_OR_CDATA_PATTERN}|(?!</\1\s*>)<)*+)</\1\s*>)"
)


def read_people_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data lines of the people files, keying fields by each file's own header."""
    values = transform(people_csv.split_fields(col("line")), people_csv.field_value)
    return _build_records(people_csv.read_lines(spark, data_dir), col("names"), values)


def read_automobile_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the complete elements of the vehicle files, keying fields by child element name."""

    def decode_xml_text(text: Column) -> Column:
        wrapped = concat(lit("<row><value>"), text, lit("</value></row>"))
        parsed = from_xml(wrapped, "value string", XML_OPTIONS)["value"]
        return when(text.rlike("[&<]"), parsed).otherwise(text)

    names, raw_values = (
        regexp_extract_all("element", lit(_CHILD_ELEMENT_PATTERN), group)
        for group in (1, 2)
    )
    return _build_records(
        AUTOMOBILE_RECORDS.read(spark, data_dir),
        names,
        transform(raw_values, decode_xml_text),
    )


def infer_column_types(records: DataFrame, type_casts: TypeCasts) -> dict[str, str]:
    """Infer the narrowest type that fits all non-empty values of each field, in order of appearance."""
    return infer_types_by_name(
        records.select(posexplode("fields").alias("place", "name", "value")), type_casts
    )


def build_typed_table(
    records: DataFrame, column_types: dict[str, str], type_casts: TypeCasts
) -> DataFrame:
    """Flatten records into one typed column per field, preceded by ``_file_name`` and ``_record``."""
    prefix = "_"
    while {f"{prefix}file_name", f"{prefix}record"} & set(column_types):
        prefix += "_"
    raw_columns = {
        f"text_{index}": col("fields")[name] for index, name in enumerate(column_types)
    }
    cast_exprs = (
        cast_value_sql(column, type_name, type_casts)
        for column, type_name in zip(raw_columns, column_types.values())
    )
    typed_df = records.withColumns(raw_columns).selectExpr(
        "file_name", "record", *cast_exprs
    )
    return typed_df.toDF(f"{prefix}file_name", f"{prefix}record", *column_types)


def _build_records(df: DataFrame, names: Column, values: Column) -> DataFrame:
    with_arrays = df.withColumns(
        {"names": transform(names, lambda name: lower(name)), "values": values}
    )

    def to_map_entry(name: Column, index: Column) -> Column:
        should_keep = (name != "") & (array_position("names", name) == index + 1)
        return when(should_keep, struct(name, nullif(get("values", index), lit(""))))

    fields = map_from_entries(array_compact(transform("names", to_map_entry)))
    return with_arrays.select("file_name", "record", fields.alias("fields"))
