"""Incremental upserts into the stored registers, and ticket version history."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from citeflow.domain.dataset import Dataset
from citeflow.operators.joins import skew_safe_join
from citeflow.operators.versions import (
    build_version_history,
    compute_upsert_changes,
    deduplicate_by_key,
)
from citeflow.schemas import PERSON_FIELDS
from citeflow.sources import automobile_xml, people_csv
from citeflow.sources.stored import StoredTable, overwrite_table
from citeflow.sources.workspace import materialize, new_folder

_SOURCE_COLUMN = "file_name"


def merge_people_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the people files into the ``register`` table, keyed by id.

    The ``change`` column marks each row as ``inserted``, ``updated`` or ``unchanged``. Rows with a
    null id are written to the ``quarantine`` table.
    """
    before, after = (
        struct(*(col(version)[name] for name in PERSON_FIELDS))
        for version in ("before", "after")
    )
    change_type = (
        when(isnull("before"), "inserted")
        .when(before != after, "updated")
        .otherwise("unchanged")
    )
    return _upsert_register(
        Dataset(spark, data_dir).people,
        people_csv.read_pieces(spark, data_dir),
        people_csv.parse_people,
        "id",
        {"change": change_type},
        output_dir or new_folder(spark, "merge_people_files"),
    )


def merge_automobile_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the vehicle files into the ``register`` table, keyed by VIN.

    Three flags indicate whether the vehicle is new, changed owner or changed plate. Rows with a
    null VIN are written to the ``quarantine`` table.
    """

    def has_changed(name: str) -> Column:
        return isnotnull("before") & ~col("before")[name].eqNullSafe(col("after")[name])

    change_columns = {
        "is_new": isnull("before"),
        "owner_changed": has_changed("person_id"),
        "plate_changed": has_changed("license_plate"),
    }
    return _upsert_register(
        Dataset(spark, data_dir).automobiles,
        automobile_xml.read_pieces(spark, data_dir),
        automobile_xml.parse_automobiles,
        "vin",
        change_columns,
        output_dir or new_folder(spark, "merge_automobile_files"),
    )


def _upsert_register(
    register_df: DataFrame,
    files_df: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    key: str,
    change_columns: Mapping[str, Column],
    output_dir: str,
) -> DataFrame:
    """Initialize the register table if it does not exist, then upsert only the rows changed by new files.

    For each key, the row from the latest file takes precedence. The table stores each row's source file, so
    files may arrive out of order, and keeps the ``original`` row that a file replaced. ``change_columns``
    compare that row (the ``before`` struct) with the latest one (``after``). The ``merged_files`` table tracks
    processed files so they are not parsed again. It is written last, and all earlier steps are idempotent.
    """
    spark = register_df.sparkSession
    columns = [_SOURCE_COLUMN, *register_df.columns]
    initial_df = register_df.withColumn(
        _SOURCE_COLUMN, lit(None).cast("string")
    ).select(columns)
    merged_files_table = StoredTable(
        spark, f"{output_dir}/merged_files", f"{_SOURCE_COLUMN} string"
    )
    incoming_df = materialize(
        parse(_rows_from_new_files(merged_files_table, files_df)).select(columns)
    )

    quarantine_table = StoredTable(spark, f"{output_dir}/quarantine", initial_df.schema)
    quarantine_table.seed(initial_df.where(isnull(key)))
    quarantine_table.apply(
        _rows_from_new_files(quarantine_table, incoming_df.where(isnull(key))),
        quarantine_table.next_version(),
    )

    def flatten_changes(df: DataFrame) -> DataFrame:
        return df.select(
            "after.*", *(column.alias(name) for name, column in change_columns.items())
        )

    row_struct = struct(*register_df.columns)
    null_original = when(lit(False), row_struct).alias("original")
    deduplicated_df = deduplicate_by_key(
        initial_df.dropna(subset=key), key, _SOURCE_COLUMN
    )
    seed_df = flatten_changes(
        deduplicated_df.select(
            row_struct.alias("before"), struct(*columns, null_original).alias("after")
        )
    )
    register_table = StoredTable(spark, f"{output_dir}/register", seed_df.schema, [key])
    register_table.seed(seed_df)

    updates_df = incoming_df.dropna(subset=key).select(*columns, null_original)
    changes_df = compute_upsert_changes(
        register_table.matching(updates_df).select(updates_df.columns),
        updates_df,
        key,
        _SOURCE_COLUMN,
    )
    previous_row = col("before")
    is_seed_row = previous_row.isNotNull() & previous_row[_SOURCE_COLUMN].isNull()
    original_row = when(
        is_seed_row, previous_row.dropFields(_SOURCE_COLUMN, "original")
    ).otherwise(previous_row["original"])
    net_changes_df = changes_df.select(
        original_row.alias("before"),
        col("after").withField("original", original_row).alias("after"),
    )
    register_table.apply(flatten_changes(net_changes_df), register_table.next_version())
    merged_files_table.apply(
        incoming_df.select(_SOURCE_COLUMN).distinct(), merged_files_table.next_version()
    )
    return register_table.read().drop(_SOURCE_COLUMN, "original")


def _rows_from_new_files(table: StoredTable, df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose source file does not yet appear in ``table``."""
    if table.next_version() == 0:
        return df
    return skew_safe_join(
        df, table.read().select(_SOURCE_COLUMN).distinct(), _SOURCE_COLUMN, "left_anti"
    )


def ticket_version_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``ticket_history`` table with every ticket version and its validity period (SCD Type 2).

    Covers both the initial load and later batches. Resending an unchanged ticket does not add a version.
    """
    output_dir = output_dir or new_folder(spark, "ticket_version_history")
    history_df = build_version_history(
        Dataset(spark, data_dir).ticket_versions, "id", "delivered_at"
    )
    return overwrite_table(history_df, f"{output_dir}/ticket_history")
