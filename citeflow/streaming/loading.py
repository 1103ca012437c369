"""Streaming ticket ingestion: parsing, validation and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, pmod, xxhash64

from citeflow.domain.tickets import checked
from citeflow.policy import DEFAULT_POLICY, Policy
from citeflow.schemas import TICKET_FIELDS
from citeflow.sources import ticket_json
from citeflow.sources.stored import StoredTable
from citeflow.sources.tables import stream_table
from citeflow.sources.workspace import cached, new_folder
from citeflow.streaming.runner import for_each_batch, upsert_aggregates

_MERGE_BUCKETS = 256


def stream_load_ticket_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Validate tickets from incoming files and append them to ``valid_tickets`` or ``rejected_tickets``.

    Returns the valid and invalid ticket counts per file. Malformed files are skipped without failing the job.
    A large file is read and parsed in parallel, and all its tickets are appended in the same table version.
    """
    output_dir = output_dir or new_folder(spark, "stream_load_ticket_files")
    output_cols = ["file_name", *TICKET_FIELDS]
    files_df = ticket_json.stream_files(spark, data_dir, files_per_batch)

    def validate(tickets_df: DataFrame) -> DataFrame:
        return checked(tickets_df, policy).select(
            *output_cols, "validation_errors", "is_valid"
        )

    schema_df = validate(ticket_json.parse_tickets(files_df))
    valid_table = StoredTable(
        spark, f"{output_dir}/valid_tickets", schema_df.select(output_cols).schema
    )
    rejected_table = StoredTable(
        spark, f"{output_dir}/rejected_tickets", schema_df.drop("is_valid").schema
    )

    def route_batch(batch_df: DataFrame, version: int) -> None:
        with ticket_json.arrived_tickets(batch_df) as parsed_df, cached(
            validate(parsed_df)
        ) as validated_df:
            valid_table.apply(
                validated_df.where("is_valid").select(output_cols), version
            )
            rejected_table.apply(
                validated_df.where(~col("is_valid")).drop("is_valid"), version
            )

    for_each_batch(files_df, f"{output_dir}/checkpoints/tickets", route_batch)
    return (
        valid_table.read()
        .unionByName(rejected_table.read(), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count_if(isnull("validation_errors")).alias("valid_tickets"),
            count("validation_errors").alias("invalid_tickets"),
        )
    )


def stream_dedupe_tickets(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each distinct ticket to the ``tickets`` table, dropping duplicates no matter how late they arrive.

    Corrections differ in at least one field, so they are kept.
    """
    output_dir = output_dir or new_folder(spark, "stream_dedupe_tickets")
    stream_df = stream_table(spark, data_dir, "tickets", files_per_batch)
    # Deduplicate within salted buckets first to avoid skew from all copies of a ticket landing in one task.
    salt = pmod(
        xxhash64("_metadata.file_path", "_metadata.file_block_start"),
        lit(_MERGE_BUCKETS),
    )
    deduplicated_df = (
        stream_df.select(*TICKET_FIELDS, salt.alias("branch"))
        .dropDuplicates()
        .drop("branch")
        .dropDuplicates()
    )
    return upsert_aggregates(deduplicated_df, output_dir, "tickets", key=[])
