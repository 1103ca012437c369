"""Full warehouse load: consolidate all sources into linked ticket, people and vehicle tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)

from citeflow.domain import registers, tickets
from citeflow.operators.hot_keys import HotKeys
from citeflow.operators.joins import skew_safe_join
from citeflow.policy import DEFAULT_POLICY, Policy
from citeflow.reporting import report_tables
from citeflow.schemas import AUTOMOBILE_FIELDS, PERSON_FIELDS, TICKET_FIELDS
from citeflow.session import run_concurrently, create_small_dataframe
from citeflow.sources import automobile_xml, people_csv, ticket_json
from citeflow.sources.stored import overwrite_table
from citeflow.sources.tables import read_table
from citeflow.sources.workspace import materialize_all, new_folder

_PLATE = "license_plate"
_KEYS = {"tickets": "id", "people": "id", "vehicles": _PLATE}
_FIELDS = {
    "tickets": TICKET_FIELDS,
    "people": PERSON_FIELDS,
    "vehicles": AUTOMOBILE_FIELDS,
}


def build_ticket_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Overwrite the ``tickets``, ``people`` and ``vehicles`` tables with deduplicated records.

    Reads the loaded tables, later batches and raw files. For each key, keeps the record from the
    latest file, falling back to the latest delivery. A ticket's officer and vehicle owner are
    populated only if they exist in ``people``. Invalid tickets and rows with a null key are written
    to the ``quarantine`` table with a reason. The job reports the kept, superseded and quarantined
    row counts, and fails if they do not reconcile with the number of rows read.
    """
    output_dir = output_dir or new_folder(spark, "build_ticket_warehouse")
    source_dfs = _load_source_rows(spark, data_dir)
    deduplicated = {
        name: _get_latest_records(df, _KEYS[name]) for name, df in source_dfs.items()
    }
    deduplicated["tickets"] = _validate_tickets(deduplicated["tickets"], policy)
    # Observe counts in the write stage. Upstream of a shuffle, a retried task would double-count rows.
    input_metrics = {name: Observation() for name in _KEYS}
    latest = dict(
        zip(
            _KEYS,
            materialize_all(
                **{
                    name: _observe_input_counts(deduplicated[name], input_metrics[name])
                    for name in _KEYS
                }
            ),
        )
    )
    quarantine_dfs = [
        _to_quarantine_rows(
            name,
            df.where(isnull(_KEYS[name])),
            _missing_key_reason(name),
            _row_as_json(name),
        )
        for name, df in source_dfs.items()
    ]
    validated = latest["tickets"]
    reason = col("reason")
    quarantine_dfs.append(
        _to_quarantine_rows(
            "tickets", validated.where(reason.isNotNull()), reason, col("content")
        )
    )
    tables = {
        "tickets": _linked(
            validated.where(reason.isNull()),
            latest["people"],
            latest["vehicles"],
            policy,
        ),
        "people": latest["people"].select(*PERSON_FIELDS),
        "vehicles": latest["vehicles"].select(*AUTOMOBILE_FIELDS),
        "quarantine": reduce(DataFrame.union, quarantine_dfs),
    }
    output_metrics = {name: Observation() for name in tables}
    observed_tables = {
        name: _observe_output_counts(name, df, output_metrics[name])
        for name, df in tables.items()
    }
    written_tables = run_concurrently(
        lambda name, df: overwrite_table(df, f"{output_dir}/{name}"), observed_tables
    )
    _reconcile_counts(spark, input_metrics, output_metrics)
    return written_tables["tickets"]


def _load_source_rows(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Union all sources of each table, adding an ``origin`` struct that sorts higher for later records.

    The results are read more than once, so raw files are materialized to avoid reparsing them.
    """
    parsed_tickets, parsed_people, parsed_vehicles = materialize_all(
        tickets=ticket_json.read_tickets(spark, data_dir),
        people=people_csv.read_people(spark, data_dir),
        vehicles=automobile_xml.read_automobiles(spark, data_dir),
    )
    batch_tickets = ticket_json.explode_tickets(
        read_table(spark, data_dir, "ticket_batches"), "delivered_at"
    )
    sources = {
        "tickets": [
            read_table(spark, data_dir, "tickets"),
            batch_tickets,
            parsed_tickets,
        ],
        "people": [read_table(spark, data_dir, "people"), parsed_people],
        "vehicles": [read_table(spark, data_dir, "automobiles"), parsed_vehicles],
    }
    source_dfs = {}
    for name, dfs in sources.items():
        combined = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
        )
        origin = struct("file_name", *(["delivered_at"] if name == "tickets" else []))
        source_dfs[name] = combined.select(origin.alias("origin"), *_FIELDS[name])
    return source_dfs


def _get_latest_records(df: DataFrame, key: str) -> DataFrame:
    """Return the latest record for each non-null key, with the key's row count as ``versions``."""
    latest_record = F.max(struct(*df.drop(key).columns))
    grouped = (
        df.dropna(subset=key)
        .groupBy(key)
        .agg(latest_record.alias("winner"), count("*").alias("versions"))
    )
    return grouped.select(key, "winner.*", "versions")


def _validate_tickets(df: DataFrame, policy: Policy) -> DataFrame:
    """Validate tickets and select the warehouse columns, setting ``reason`` and ``content`` on invalid rows."""
    is_invalid = ~col("is_valid")
    reason = when(is_invalid, col("validation_errors"))
    content = when(is_invalid, _row_as_json("tickets"))
    return tickets.checked(df, policy).select(
        "id",
        "issued_on",
        _PLATE,
        "fee",
        "officer_id",
        "versions",
        reason.alias("reason"),
        content.alias("content"),
    )


def _missing_key_reason(table_name: str) -> Column:
    return lit(f"Missing {_KEYS[table_name]}")


def _row_as_json(table_name: str) -> Column:
    return to_json(struct("origin", *_FIELDS[table_name]))


def _to_quarantine_rows(
    table_name: str, df: DataFrame, reason: Column, content: Column
) -> DataFrame:
    return df.select(
        lit(table_name).alias("table_name"),
        reason.alias("reason"),
        content.alias("content"),
    )


def _linked(
    valid: DataFrame, people: DataFrame, vehicles: DataFrame, policy: Policy
) -> DataFrame:
    owners = people.select(
        col("id").alias("person_id"),
        col("id").alias("owner_id"),
        col("last_name").alias("owner_last_name"),
    )
    vehicles_with_owners, officers = materialize_all(
        owned=skew_safe_join(
            vehicles.select(_PLATE, "vin", "person_id"), owners, "person_id", "left"
        ),
        officers=registers.officers(people, policy).select(
            col("id").alias("issuer"), col("id").alias("officer_id")
        ),
    )
    ticket_facts = valid.select(
        "id",
        col("issued_on").alias("day"),
        _PLATE,
        "fee",
        col("officer_id").alias("issuer"),
    )
    with_officers = skew_safe_join(ticket_facts, officers, "issuer", "left")
    enriched = skew_safe_join(
        with_officers,
        vehicles_with_owners,
        _PLATE,
        "left",
        left_hot=HotKeys(ticket_facts, _PLATE),
    )
    return enriched.select(
        "id", "day", _PLATE, "fee", "officer_id", "vin", "owner_id", "owner_last_name"
    )


def _observe_input_counts(df: DataFrame, counts: Observation) -> DataFrame:
    keyed_count = zeroifnull(F.sum("versions"))
    observed = df.observe(
        counts,
        keyed_count.alias("keyed"),
        (keyed_count - count("*")).alias("superseded"),
    )
    return observed.drop("origin", "versions")


def _observe_output_counts(
    table_name: str, df: DataFrame, counts: Observation
) -> DataFrame:
    if table_name != "quarantine":
        return df.observe(counts, count("*").alias("kept"))
    metrics = []
    for source in _KEYS:
        is_from_source = col("table_name") == source
        metrics.append(count_if(is_from_source).alias(source))
        metrics.append(
            count_if(
                is_from_source & (col("reason") == _missing_key_reason(source))
            ).alias(f"keyless_{source}")
        )
    return df.observe(counts, *metrics)


def _reconcile_counts(
    spark: SparkSession, intake: dict[str, Observation], output: dict[str, Observation]
) -> None:
    totals = []
    quarantine_counts = output["quarantine"].get
    for name in sorted(_KEYS):
        input_counts = intake[name].get
        rows_read = input_counts["keyed"] + quarantine_counts[f"keyless_{name}"]
        totals.append(
            (
                name,
                rows_read,
                output[name].get["kept"],
                input_counts["superseded"],
                quarantine_counts[name],
            )
        )
    schema = "table_name string, read bigint, kept bigint, superseded bigint, quarantined bigint"
    report_tables({"reconciliation": create_small_dataframe(spark, totals, schema)})
    if any(
        rows_read != sum(outcome_counts) for _, rows_read, *outcome_counts in totals
    ):
        raise RuntimeError(
            "The rows read do not add up to those kept, superseded and quarantined"
        )
