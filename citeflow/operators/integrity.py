"""Referential integrity checks for foreign keys. Both sides are reduced to one row per key before the join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull


def key_usage(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return each child ``key_value`` with its ``child_rows`` count and whether the parent has it (``is_known``).

    Null keys form their own group and never match the parent.
    """
    child_counts = child.groupBy(col(foreign_key).alias("key_value")).agg(
        count("*").alias("child_rows")
    )
    parent_keys = parent.select(col(parent_key).alias("_parent_key")).distinct()
    return child_counts.join(
        parent_keys, col("key_value") == col("_parent_key"), "left"
    ).select("key_value", "child_rows", isnotnull("_parent_key").alias("is_known"))


def key_audit(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return one row counting the child's distinct keys: in total, found in the parent, and missing from it."""
    return key_usage(child, foreign_key, parent, parent_key).agg(
        count("*").alias("total_keys"),
        count_if("is_known").alias("valid_keys"),
        count_if(~col("is_known")).alias("missing_keys"),
    )


def find_orphan_keys(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return each child ``key_value`` that is missing from the parent, with its ``child_rows`` count."""
    return (
        key_usage(child, foreign_key, parent, parent_key)
        .where(~col("is_known"))
        .drop("is_known")
    )
