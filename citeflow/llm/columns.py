"""Column helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, struct, transform
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def apply_text_udf(
    func: Callable[[bytes], Any], text: Column | str, return_ddl: str
) -> Column:
    """Apply a function to the UTF-8 bytes of each text as an Arrow UDF. Null text is treated as empty.

    ``bytes.split()`` yields exactly the matches of ``WORD_PATTERN``, and ``bytes.lower()`` changes only A-Z.
    """
    return_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py() or b"") for text in texts], arrow_type)

    # The function is pure, but marking it nondeterministic stops Spark from re-evaluating it in a filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(
        as_column(text).cast("binary")
    )


def apply_row_udf(
    func: Callable[..., Any],
    return_ddl: str,
    *columns: Column | str,
    remembered: int = 0,
) -> Column:
    """Apply a pure function row by row to the given columns as an Arrow UDF.

    Results are memoized per batch in an LRU cache of size ``remembered``.
    """
    return_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        results = map(
            lru_cache(remembered)(func), *(array.to_pylist() for array in arrays)
        )
        return pa.array(list(results), arrow_type)

    return arrow_udf(apply, return_type).asNondeterministic()(*columns)


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, returning 0 for null text.

    Splitting bytes takes about 60% of the time of ``regexp_count``, which builds every match as a string.
    """
    return apply_text_udf(lambda content: len(content.split()), text, "long")


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row no matter how often ``body`` references it."""
    return transform(F.array(value), body)[0]


def long_array(values: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal."""
    return expr(
        f"cast(array({', '.join(f'{value}L' for value in values)}) as array<bigint>)"
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any columns of the same name."""
    temp_name = "_record"
    while temp_name in map(str.lower, df.columns):
        temp_name += "_"
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def wrap_row() -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def unwrap_row(df: DataFrame, *added_cols: str) -> DataFrame:
    """Select the fields of the ``row`` struct plus ``added_cols``, which replace any fields of the same name."""
    retained_fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in retained_fields), *added_cols
    )
