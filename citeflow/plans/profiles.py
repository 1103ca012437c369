"""Source table profiling: row counts, column statistics and row previews."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, count, desc, lit

from citeflow.domain.dataset import Dataset
from citeflow.operators.profiling import column_profile
from citeflow.sources.tables import has_table
from citeflow.sources.workspace import materialize

_PREVIEW_TABLES = ("tickets", "checked_tickets", "people", "automobiles")


def _describe_tables(
    dataset: Dataset, describe: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    tables = {
        "tickets": dataset.tickets,
        "people": dataset.people,
        "automobiles": dataset.automobiles,
    }
    summaries = [
        describe(name, df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the tickets, people and automobiles tables."""
    return _describe_tables(
        Dataset(spark, data_dir), lambda _, df: df.agg(count("*").alias("row_count"))
    )


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls and exact distinct values for every column of the three source tables."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        # Materialize raw files to avoid re-parsing them for every column.
        return column_profile(
            df if has_table(spark, data_dir, name) else materialize(df, name)
        )

    return _describe_tables(Dataset(spark, data_dir), profile_table)


def preview_tickets(
    spark: SparkSession, data_dir: str, *, k: int = 5, table: str = "tickets"
) -> DataFrame:
    """Return the ``k`` most recently delivered tickets in a deterministic order.

    Set ``table`` to ``checked_tickets`` to include validation results, or to ``people`` or
    ``automobiles`` to get the first rows of that table, sorted by all columns.
    """
    if table not in _PREVIEW_TABLES:
        raise ValueError(f"The table must be one of {', '.join(_PREVIEW_TABLES)}")
    df = getattr(Dataset(spark, data_dir), table)
    newest_first = [desc("delivered_at")] if "delivered_at" in df.columns else []
    return df.orderBy(*newest_first, *map(asc_nulls_last, df.columns)).limit(k)
