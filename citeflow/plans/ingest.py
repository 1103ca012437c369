"""Raw file ingestion, plus audits for data problems that a permissive load would hide."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    explode,
    inline,
    isnull,
    lit,
    map_from_arrays,
    posexplode,
    when,
    zeroifnull,
)

from citeflow.domain.dataset import Dataset
from citeflow.domain.tickets import checked
from citeflow.functions.value_types import ALL_TYPES, PLAIN_TYPES
from citeflow.operators.profiling import infer_types
from citeflow.policy import DEFAULT_POLICY, Policy
from citeflow.reporting import report, report_tables
from citeflow.schemas import (
    AUTOMOBILE_FIELDS,
    PERSON_FIELDS,
    TICKET_DOCUMENT_SCHEMA,
    TICKET_FIELDS,
)
from citeflow.session import run_concurrently
from citeflow.sources import (
    automobile_xml,
    by_header,
    damage,
    json_paths,
    nested_xml,
    people_csv,
    ticket_json,
    ticket_salvage,
)
from citeflow.sources.raw_files import AUTOMOBILE_FILES, TICKET_FILES, RawFileSource
from citeflow.sources.stored import overwrite_table
from citeflow.sources.workspace import materialize, materialize_and_measure, new_folder
from citeflow.sources.xml_records import XmlRecords


def load_people_csv(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Read the people files into one typed DataFrame and report its schema and row count.

    Column names are free of any header quotes or padding. Malformed lines do not fail the load: short
    lines are padded, extra fields are dropped and invalid birth dates become null. The files are parsed
    and counted in a single pass, and later reads use the materialized result in the shared directory.
    With ``strict``, any malformed line raises ``CorruptInputError`` instead.
    """
    if strict:
        damage.raise_if_corrupt(damage.people_damage(spark, data_dir))
    people_df = people_csv.read_people(spark, data_dir).select(*PERSON_FIELDS)
    people_df, metrics = materialize_and_measure(people_df, count=count("*"))
    report(f"Loaded {metrics['count']} people: {people_df.schema.simpleString()}")
    return people_df


def load_tickets_json(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Read the ticket files into one row per ticket. Corrupt files produce no rows.

    A number or flag of the wrong type becomes null. With ``strict``, either problem raises ``CorruptInputError``.
    """
    if strict:
        damage.raise_if_corrupt(damage.ticket_damage(spark, data_dir))
    return ticket_json.read_tickets(spark, data_dir).select(*TICKET_FIELDS)


def load_ticket_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ticket files without flattening: one row per file, holding an array of tickets."""
    return ticket_json.parse_documents(TICKET_FILES.read(spark, data_dir))


def load_automobiles_xml(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Read the vehicle files into one typed DataFrame, keeping the complete elements of truncated files.

    With ``strict``, a truncated file, malformed element or non-integer year raises ``CorruptInputError``.
    """
    if strict:
        damage.raise_if_corrupt(damage.automobile_damage(spark, data_dir))
    return automobile_xml.read_automobiles(spark, data_dir).select(*AUTOMOBILE_FIELDS)


def load_registers_by_header(
    spark: SparkSession,
    data_dir: str,
    *,
    all_types: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the people and vehicle files using their own field names, and infer each column's type.

    Unlike the fixed-schema loaders, this preserves new and renamed columns. It overwrites the ``people``
    and ``automobiles`` tables, reports their schemas, row counts and a sample of five people, and returns
    one row per non-empty value. The candidate types are bigint, date and string; with ``all_types`` they
    are the same as in ``load_nested_xml``.
    """
    output_dir = output_dir or new_folder(spark, "load_registers_by_header")
    candidate_types = ALL_TYPES if all_types else PLAIN_TYPES
    sources = {
        "people": by_header.read_people_records(spark, data_dir),
        "automobiles": by_header.read_automobile_records(spark, data_dir),
    }

    def load_source(source: str, parsed_df: DataFrame) -> DataFrame:
        records_df = materialize(parsed_df)
        column_types = by_header.infer_column_types(records_df, candidate_types)
        table_df = overwrite_table(
            by_header.build_typed_table(records_df, column_types, candidate_types),
            f"{output_dir}/{source}",
        )
        report(f"Loaded {table_df.count()} {source}: {table_df.schema.simpleString()}")
        if source == "people":
            report_tables({"people": table_df.orderBy(*table_df.columns[:2]).limit(5)})
        type_map = map_from_arrays(
            *(
                lit(list(items)).cast("array<string>")
                for items in (column_types, column_types.values())
            )
        )
        column_type = type_map[col("key")]
        value = col("value")
        return (
            records_df.select("file_name", "record", explode("fields"))
            .dropna(subset="value")
            .select(
                lit(source).alias("source"),
                "file_name",
                "record",
                col("key").alias("column_name"),
                column_type.alias("column_type"),
                when(column_type == "bigint", value.try_cast("bigint").cast("string"))
                .otherwise(value)
                .alias("value"),
            )
        )

    return DataFrame.union(*run_concurrently(load_source, sources).values())


def load_nested_xml(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str | None = None,
    record: str = "automobile",
    output_dir: str | None = None,
) -> DataFrame:
    """Load arbitrarily nested XML records into a table with an inferred schema, and profile it.

    Reads the elements named ``record`` from the files matching ``pattern`` (the vehicle files by default)
    and overwrites the ``records`` table, preserving attributes, nesting and repeated children. Each path gets
    the first type that fits all its values: bigint, double, boolean, date, timestamp or string.
    Returns one row per path that has values.
    """
    output_dir = output_dir or new_folder(spark, "load_nested_xml")
    reader = XmlRecords(
        RawFileSource(None, pattern) if pattern else AUTOMOBILE_FILES, record
    )
    typed_df = nested_xml.typed_table(reader.read(spark, data_dir))
    observation = Observation()
    observed_df = typed_df.observe(
        observation,
        count("*").alias("rows"),
        count(nested_xml.DAMAGED).alias("damaged"),
    )
    table_df = overwrite_table(observed_df, f"{output_dir}/records")
    row_count = observation.get["rows"]
    corrupt_count = observation.get["damaged"]
    report(
        f"Loaded {row_count} records, {corrupt_count} of them damaged: {table_df.schema.simpleString()}"
    )
    return nested_xml.profile_paths(table_df)


def salvage_ticket_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Recover and validate complete tickets from truncated files, overwriting the ``salvaged_tickets`` table.

    The regular load drops truncated files entirely, so no ticket is both loaded and recovered. ``position``
    is the 1-based index among all elements of the file's array, although only objects produce rows.
    """
    output_dir = output_dir or new_folder(spark, "salvage_ticket_files")
    recovered_df = checked(ticket_salvage.salvage_tickets(spark, data_dir), policy)
    columns = "file_name", "position", *TICKET_FIELDS, "is_valid"
    return overwrite_table(
        recovered_df.select(*columns), f"{output_dir}/salvaged_tickets"
    )


def discover_ticket_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every path and JSON type in the well-formed ticket files and compare them with the declared schema.

    ``status`` is ``undeclared`` if the load ignores the values, ``mistyped`` if they are neither null nor
    of the declared type, and ``ok`` otherwise. ``first_file`` names a file that contains an example.
    """

    def count_paths(documents_df: DataFrame, is_continuation: Column) -> DataFrame:
        counts = json_paths.path_counts(col("content"), is_continuation)
        return documents_df.withColumn("counts", counts).select(
            "file_name", inline("counts")
        )

    small_files_df, large_files_df = ticket_json.read_documents(spark, data_dir)
    occurrences = F.sum("occurrences").alias("occurrences")
    file_counts_df = count_paths(
        small_files_df.where(ticket_json.is_one_object(col("content"))), lit(False)
    )
    if large_files_df is not None:
        part_counts_df = count_paths(large_files_df.where("is_whole"), col("part") > 0)
        file_counts_df = file_counts_df.union(
            part_counts_df.groupBy("file_name", "path", "json_type").agg(occurrences)
        )
    path_stats_df = file_counts_df.groupBy("path", "json_type").agg(
        occurrences, count("*").alias("files"), F.min("file_name").alias("first_file")
    )
    paths, types = zip(*json_paths.declared_types(TICKET_DOCUMENT_SCHEMA))
    declared_type = map_from_arrays(lit(list(paths)), lit(list(types)))[col("path")]
    status = (
        when(isnull(declared_type), "undeclared")
        .when(col("json_type").isin(declared_type, lit("null")), "ok")
        .otherwise("mistyped")
    )
    return path_stats_df.select(
        "path",
        "json_type",
        status.alias("status"),
        "occurrences",
        "files",
        "first_file",
    )


def flatten_ticket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the nested batches into one row per ticket, keeping each ticket's ``batch_id``."""
    return ticket_json.explode_tickets(
        Dataset(spark, data_dir).ticket_batches, "batch_id"
    )


def people_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header names of the people files, stripped of quotes and padding.

    Returns one row per position and name with the number of files using it, which reveals renamed columns.
    """
    return (
        people_csv.read_headers(spark, data_dir)
        .select(posexplode("names"))
        .groupBy((col("pos") + 1).alias("position"), col("col").alias("column_name"))
        .agg(count("*").alias("files"))
    )


def audit_people_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each people file's normalized header and its counts of lines with too few or too many fields."""
    predicates = {
        "data_lines": lambda field_count: field_count > 0,
        "short_lines": lambda field_count: field_count < len(PERSON_FIELDS),
        "long_lines": lambda field_count: field_count > len(PERSON_FIELDS),
    }
    header = array_join("names", people_csv.DELIMITER)
    header_ok = header == people_csv.DELIMITER.join(PERSON_FIELDS)
    line_counts_df = people_csv.count_lines(spark, data_dir, **predicates)
    return line_counts_df.select(
        "file_name", header.alias("header"), header_ok.alias("header_ok"), *predicates
    )


def audit_ticket_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the load status of every ticket file and quarantine corrupt ones in the ``corrupt_files`` table.

    The status is ``skipped`` if the file name does not match, ``corrupt`` if the content is not a single
    JSON object, ``empty`` if it contains no tickets, and ``loaded`` otherwise.

    A large file is validated across multiple tasks and never loaded into a single row. If it is corrupt, its
    ``content`` in ``corrupt_files`` is null and its text is stored in ``corrupt_file_parts``, indexed by ``part``.
    """
    output_dir = output_dir or new_folder(spark, "audit_ticket_files")
    validated_df = materialize(_check_ticket_files(spark, data_dir))
    corrupt_df = validated_df.where(~col("is_whole"))
    is_small_file = isnull("part")
    quarantine_tables = {
        "corrupt_files": corrupt_df.where(is_small_file | (col("part") == 0)).select(
            "file_name", when(is_small_file, col("content")).alias("content")
        ),
        "corrupt_file_parts": corrupt_df.where(~is_small_file).select(
            "file_name", "part", "content"
        ),
    }
    run_concurrently(
        lambda name, df: overwrite_table(df, f"{output_dir}/{name}"), quarantine_tables
    )
    ticket_count = F.sum("tickets")
    status = (
        when(ticket_count > 0, "loaded")
        .when(F.min("is_whole"), "empty")
        .otherwise("corrupt")
    )
    audit_df = validated_df.groupBy("file_name").agg(
        status.alias("status"), ticket_count.alias("ticket_count")
    )
    return audit_df.union(
        TICKET_FILES.leftovers(spark, data_dir).select(
            "file_name", lit("skipped"), lit(0)
        )
    )


def _check_ticket_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ``tickets`` per small file and per large-file ``part``, keeping ``content`` only for corrupt files."""
    if TICKET_FILES.has_input(spark, data_dir):
        small_files_df, large_files_df = ticket_json.read_documents(
            spark, data_dir, with_empty=True
        )
    else:
        small_files_df = TICKET_FILES.read(spark, data_dir).limit(0)
        large_files_df = None
    content = col("content")
    is_well_formed = col("is_whole")
    ticket_count = zeroifnull(array_size(ticket_json.parse_ticket_array(content)))
    validated_df = small_files_df.withColumn("tickets", ticket_count).withColumns(
        {
            "part": lit(None).cast("long"),
            "is_whole": (col("tickets") > 0) | ticket_json.is_one_object(content),
        }
    )
    if large_files_df is not None:
        parts_df = large_files_df.withColumns(
            {
                "tickets": when(is_well_formed, ticket_count).otherwise(0),
                "content": col("verbatim"),
            }
        )
        validated_df = validated_df.union(parts_df.select(validated_df.columns))
    return validated_df.withColumn("content", when(~is_well_formed, content))


def list_file_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count what a permissive load drops or sets to null, per raw file and error type.

    These are the errors that fail a ``strict`` load, so an empty result means a strict load would succeed.
    """
    return damage.find_all_corruption(spark, data_dir)


def infer_file_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV and XML column's type from all its raw values, with the supporting counts.

    The loaders declare their schemas because an all-digit column would be inferred as numeric and
    lose its leading zeros. This shows where the inferred and declared types differ.
    """

    def infer_source_types(source: str, raw_df: DataFrame) -> DataFrame:
        return infer_types(raw_df.drop("file_name")).select(
            lit(source).alias("source"), "*"
        )

    people_df = people_csv.parse_raw_people(people_csv.read_pieces(spark, data_dir))
    automobiles_df = automobile_xml.parse_raw_automobiles(
        automobile_xml.read_pieces(spark, data_dir)
    )
    return infer_source_types("people", people_df).unionByName(
        infer_source_types("automobiles", automobiles_df)
    )
