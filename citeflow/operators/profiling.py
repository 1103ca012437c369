"""Column profiling and type inference."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from citeflow.functions.text import is_integer
from citeflow.functions.times import try_parse_date
from citeflow.functions.value_types import TypeCasts, infer_narrowest_type

# More column names than this means data was parsed as a header; no table could be that wide.
_MAX_COLUMNS = 10_000


def _aggregate_per_column(
    df: DataFrame, build_aggs: Callable[[Column], list[Column]]
) -> DataFrame:
    column_stats = [
        struct(lit(name).alias("column_name"), *build_aggs(col(name)))
        for name in df.columns
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def column_profile(df: DataFrame) -> DataFrame:
    """Return the row, null and exact distinct counts of each column. Null counts as a distinct value.

    Each column is scanned and aggregated separately, so a task holds only one column's values. This
    adds no I/O for a Parquet table, but materialize any input that is expensive to compute.
    """

    def profile_column(name: str) -> DataFrame:
        value_counts_df = df.groupBy(col(name).alias("value")).count()
        return value_counts_df.agg(
            lit(name).alias("column_name"),
            zeroifnull(F.sum("count")).alias("row_count"),
            zeroifnull(F.sum(when(isnull("value"), col("count")))).alias("null_count"),
            count("*").alias("distinct_count"),
        )

    return reduce(DataFrame.unionByName, map(profile_column, df.columns))


def infer_types(raw_df: DataFrame) -> DataFrame:
    """Count the non-empty, integer and date values of each string column and infer its type."""

    def build_type_counts(column: Column) -> list[Column]:
        return [
            count_if(column != "").alias("filled_values"),
            count_if(is_integer(column)).alias("integer_values"),
            count(try_parse_date(column)).alias("date_values"),
        ]

    non_empty_count = col("filled_values")
    inferred_type = (
        when(non_empty_count == 0, "string")
        .when(non_empty_count == col("integer_values"), "bigint")
        .when(non_empty_count == col("date_values"), "date")
        .otherwise("string")
    )
    return _aggregate_per_column(raw_df, build_type_counts).withColumn(
        "inferred_type", inferred_type
    )


def infer_types_by_name(values_df: DataFrame, type_casts: TypeCasts) -> dict[str, str]:
    """Map each ``name`` to the narrowest type of its non-null ``value`` strings, ordered by lowest ``place``."""
    types_df = values_df.groupBy("name").agg(
        infer_narrowest_type("value", type_casts), F.min("place").alias("place")
    )
    column_types = (
        types_df.orderBy("place", "name").drop("place").take(_MAX_COLUMNS + 1)
    )
    if len(column_types) > _MAX_COLUMNS:
        raise ValueError(
            f"The files name more than {_MAX_COLUMNS} columns; do they lack their headers?"
        )
    return dict(column_types)
