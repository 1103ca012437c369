"""Parse XML records of unknown schema into a typed table, preserving attributes, nesting and repeated children.

An attribute becomes a field ``@name``. An element becomes a scalar if it never has attributes or children,
and otherwise a struct with its own text in ``#text``. An element that repeats in any record becomes an
array in all records. Structure and types are inferred from all records, never from a sample.

A value is addressed by its *path*, such as ``@id``, ``speed/kmh``, ``zone`` or ``zone/@kind``. Expressions
that depend on the inferred schema are built as SQL strings, so each is sent to Spark in a single call.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    count,
    explode,
    expr,
    from_xml,
    inline,
    lit,
    posexplode,
    regexp_replace,
    size,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from citeflow.functions.value_types import (
    ALL_TYPES,
    TypeCasts,
    type_rank_sql,
    cast_value_sql,
)
from citeflow.operators.profiling import infer_types_by_name
from citeflow.session import create_small_dataframe
from citeflow.sources.workspace import materialize

# XML names cannot contain "#", so these columns never collide with data columns.
FILE, RECORD, DAMAGED, TEXT = "#file", "#record", "#damaged", "#text"

_OPTIONS = {
    "attributePrefix": "@",
    "valueTag": TEXT,
    "columnNameOfCorruptRecord": DAMAGED,
    "inferSchema": "false",
    "ignoreSurroundingSpaces": "false",
}
_PROBE_ATTRIBUTE = "citeflow-probe"
_RANKED = "#ranked"

# Match comments and processing instructions, which would split a value in two. Capture CDATA sections to keep them.
_COMMENT_PI_OR_CDATA_PATTERN = r"(?s)<!--.*?-->|<\?.*?\?>|(<!\[CDATA\[.*?\]\]>)"

# SQL templates that convert these types to canonical strings, which match if and only if the values are equal.
_COMPARABLE_SQL_BY_TYPE = {
    "double": "string({} + 0d)",
    "timestamp": "string(unix_micros({}))",
}

# Each task reports metrics for every path ranked during the write. To limit that overhead, wider records are rescanned.
_MAX_RANKED_PATHS = 30


def typed_table(records_df: DataFrame, type_casts: TypeCasts = ALL_TYPES) -> DataFrame:
    """Parse each record from ``XmlRecords.read`` into a typed row that starts with ``#file`` and ``#record``.

    Values are decoded and trimmed, and empty strings become null. Each path gets the first type in
    ``type_casts`` that fits all its values. Names are case-insensitive.
    The text of a malformed record is kept in ``#damaged``.
    """
    records_df = records_df.withColumn(
        "element", regexp_replace("element", _COMMENT_PI_OR_CDATA_PATTERN, "$1")
    )
    parsed = from_xml("element", _infer_string_schema(records_df), _OPTIONS)
    lineage_cols = col("file_name").alias(FILE), col("record").alias(RECORD)
    raw_df = records_df.select(*lineage_cols, inline(array(parsed)))
    trimmed_df = _transform_values(
        raw_df, lambda text, _: rf"nullif(btrim({text}, ' \t\r\n'), '')"
    )
    strings_df, samples_df = _materialize_with_type_samples(trimmed_df, type_casts)
    types_by_path = infer_types_by_name(samples_df, type_casts)
    return _transform_values(
        strings_df,
        lambda text, path: cast_value_sql(
            text, types_by_path.get(path, "string"), type_casts
        ),
    )


def profile_paths(df: DataFrame) -> DataFrame:
    """Return each populated path's type, whether it repeats within a record, and its non-null and distinct counts."""
    values_df = _values_by_path(df).select(
        "path",
        "value_type",
        (size("values") > 1).alias("repeated"),
        explode("values").alias("value"),
    )
    is_repeated = F.max("repeated").alias("repeated")
    return (
        values_df.groupBy("path", "value_type", "value")
        .agg(is_repeated, count("*").alias("count"))
        .groupBy("path", "value_type")
        .agg(
            is_repeated,
            F.sum("count").alias("filled_values"),
            count("*").alias("distinct_values"),
        )
    )


def _infer_string_schema(records_df: DataFrame) -> StructType:
    """Infer a schema that covers all records, with every leaf field typed as a string.

    If an element is plain text in one record and has children in another, Spark would infer a string and
    drop the children. Adding a probe attribute to every element forces Spark to infer each as a struct.
    """
    spark = records_df.sparkSession
    probed_df = records_df.select(
        regexp_replace("element", r"<([^\s/<>!?]++)", f'<$1 {_PROBE_ATTRIBUTE}="1"')
    )
    reader = spark.read.options(**_OPTIONS)._jreader
    inferred_schema = DataFrame(
        reader.xml(getattr(probed_df._jdf, "as")(spark._jvm.Encoders.STRING())), spark
    ).schema
    fields = [
        field
        for field in _fields_without_probe(inferred_schema)
        if field.name != DAMAGED
    ]
    return StructType([*fields, StructField(DAMAGED, StringType())])


def _fields_without_probe(struct: StructType) -> list[StructField]:
    def simplify_type(data_type: DataType) -> DataType:
        if isinstance(data_type, ArrayType):
            return ArrayType(simplify_type(data_type.elementType))
        fields = (
            _fields_without_probe(data_type)
            if isinstance(data_type, StructType)
            else []
        )
        return (
            StringType()
            if fields in ([], [StructField(TEXT, StringType())])
            else StructType(fields)
        )

    return [
        StructField(field.name, simplify_type(field.dataType))
        for field in struct
        if field.name != f"@{_PROBE_ATTRIBUTE}"
    ]


def _child_path(parent: str, name: str) -> str:
    return parent if name == TEXT else f"{parent}/{name}"


def _value_columns(df: DataFrame) -> list[StructField]:
    return [field for field in df.schema if field.name not in (FILE, RECORD, DAMAGED)]


def _transform_values(df: DataFrame, convert: Callable[[str, str], str]) -> DataFrame:
    """Replace each leaf value, at any depth, with the SQL expression ``convert(value, path)``."""

    def build_sql(value: str, data_type: DataType, path: str) -> str:
        if isinstance(data_type, ArrayType):
            return f"transform({value}, each -> {build_sql('each', data_type.elementType, path)})"
        if not isinstance(data_type, StructType):
            return convert(value, path)
        field_exprs = (
            build_sql(
                f"{value}.`{field.name}`", field.dataType, _child_path(path, field.name)
            )
            + f" AS `{field.name}`"
            for field in data_type
        )
        return (
            f"CASE WHEN {value} IS NOT NULL THEN struct({', '.join(field_exprs)}) END"
        )

    columns = _value_columns(df)
    return df.withColumns(
        {
            field.name: expr(build_sql(f"`{field.name}`", field.dataType, field.name))
            for field in columns
        }
    )


def _value_sql_by_path(df: DataFrame) -> list[tuple[str, str, str]]:
    """Return each path, its type, and the SQL that collects a record's values at that path as a string array."""

    def iter_paths(
        value: str, data_type: DataType, path: str
    ) -> Iterator[tuple[str, str, str]]:
        if isinstance(data_type, ArrayType):
            for inner_path, type_name, inner_sql in iter_paths(
                "each", data_type.elementType, path
            ):
                yield inner_path, type_name, f"coalesce(flatten(transform({value}, each -> {inner_sql})), array())"
        elif isinstance(data_type, StructType):
            for field in data_type:
                yield from iter_paths(
                    f"{value}.`{field.name}`",
                    field.dataType,
                    _child_path(path, field.name),
                )
        else:
            type_name = data_type.simpleString()
            canonical_sql = _COMPARABLE_SQL_BY_TYPE.get(type_name, "string({})").format(
                value
            )
            yield path, type_name, f"if({value} IS NULL, array(), array({canonical_sql}))"

    return [
        entry
        for field in _value_columns(df)
        for entry in iter_paths(f"`{field.name}`", field.dataType, field.name)
    ]


def _values_by_path(df: DataFrame) -> DataFrame:
    """Return one row per record and ``path``, with its position (``place``), ``value_type`` and string ``values``."""
    entries = [
        F.struct(lit(path), lit(type_name), expr(sql))
        for path, type_name, sql in _value_sql_by_path(df)
    ]
    entries_array = array(*entries).cast(
        "array<struct<path: string, value_type: string, values: array<string>>>"
    )
    return df.select(posexplode(entries_array).alias("place", "entry")).select(
        "place", "entry.*"
    )


def _materialize_with_type_samples(
    strings_df: DataFrame, type_casts: TypeCasts
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized DataFrame and the ``place``, ``name`` and ``value`` samples for type inference.

    Each path's minimum and maximum values by type rank are sufficient, and are observed over all rows
    during the write.
    """
    sql_by_path = {path: sql for path, _, sql in _value_sql_by_path(strings_df)}
    if not 0 < len(sql_by_path) <= _MAX_RANKED_PATHS:
        materialized_df = materialize(strings_df)
        return materialized_df, _values_by_path(materialized_df).selectExpr(
            "place", "path AS name", "explode(values) AS value"
        )
    # Every task sends the observed expressions back to the driver, so compute the long one as a column first.
    rank_lambda_sql = (
        f"texts -> transform(texts, text -> {type_rank_sql('text', type_casts)})"
    )
    ranked_df = strings_df.withColumn(
        _RANKED,
        expr(f"transform(array({', '.join(sql_by_path.values())}), {rank_lambda_sql})"),
    )
    ranks_by_path = (col(_RANKED)[index] for index in range(len(sql_by_path)))
    min_max_values = array(
        *(
            array(F.min(array_min(ranks)), F.max(array_max(ranks)))["text"]
            for ranks in ranks_by_path
        )
    )
    observation = Observation()
    materialized_df = materialize(
        ranked_df.observe(observation, min_max_values.alias("ends")).drop(_RANKED)
    )
    samples = [
        (index, path, text)
        for index, (path, pair) in enumerate(zip(sql_by_path, observation.get["ends"]))
        for text in pair
    ]
    return materialized_df, create_small_dataframe(
        strings_df.sparkSession, samples, "place int, name string, value string"
    )
