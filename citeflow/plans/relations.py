"""Foreign key audits and joins linking tickets to officers, vehicles and owners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    length,
    lit,
    struct,
    when,
)

from citeflow.domain import questions, registers
from citeflow.domain.dataset import Dataset
from citeflow.domain.tickets import aggregate_ticket_totals
from citeflow.functions.text import normalize_plate
from citeflow.operators import integrity
from citeflow.operators.fuzzy import match_within_one_edit
from citeflow.operators.joins import (
    fits_broadcast,
    skew_safe_join,
    materialize_unless_broadcastable,
)
from citeflow.policy import DEFAULT_POLICY, Policy
from citeflow.schemas import TICKET_FIELDS
from citeflow.sources.workspace import materialize, materialize_all

_PLATE = "license_plate"
_OFFICER_COLUMNS = ("officer_id", "officer_last_name", "officer_profession")
_VEHICLE_COLUMNS = (_PLATE, "vin", "person_id")
_OWNER_NAME_COLUMNS = ("owner_first_name", "owner_last_name")


def audit_ticket_keys(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the distinct officer IDs and plates across all tickets, and how many are unmatched."""
    dataset = Dataset(spark, data_dir, policy)
    return questions.audit_foreign_keys(
        dataset.tickets, dataset.officers, dataset.automobiles
    )


def list_orphan_keys(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List every orphan foreign key, with the reason and the number of child rows that use it."""
    dataset = Dataset(spark, data_dir, policy)
    residents = registers.get_distinct_person_ids(
        dataset.people, "key_value"
    ).withColumn("is_resident", lit(True))

    def find_orphans(
        relationship: str, *foreign_key_args: DataFrame | str
    ) -> DataFrame:
        return integrity.find_orphan_keys(*foreign_key_args).withColumn(
            "relationship", lit(relationship)
        )

    orphans = (
        find_orphans(
            "ticket_officer", dataset.tickets, "officer_id", dataset.officers, "id"
        )
        .join(residents, "key_value", "left")
        .unionByName(
            find_orphans(
                "ticket_plate", dataset.tickets, _PLATE, dataset.automobiles, _PLATE
            ),
            True,
        )
        .unionByName(
            find_orphans(
                "vehicle_owner", dataset.automobiles, "person_id", dataset.people, "id"
            ),
            True,
        )
    )
    reason = (
        when(isnull("key_value"), "null_key")
        .when(col("is_resident"), "not_an_officer")
        .otherwise("unknown")
    )
    return orphans.select(
        "relationship", "key_value", reason.alias("reason"), "child_rows"
    )


def _filter_by_known_officers(dataset: Dataset, tickets: DataFrame) -> DataFrame:
    officers = materialize_unless_broadcastable(dataset.officer_ids)
    matched = skew_safe_join(
        tickets, officers, "officer_id", "left_semi", left_hot=dataset.busy_officers
    )
    return matched.select(*TICKET_FIELDS)


def _filter_by_registered_plates(dataset: Dataset, tickets: DataFrame) -> DataFrame:
    plates = registers.get_registered_plates(dataset.automobiles)
    matched = skew_safe_join(
        tickets, plates, _PLATE, "left_semi", left_hot=dataset.busy_plates
    )
    return matched.select(*TICKET_FIELDS)


def tickets_of_known_officers(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the tickets, valid or not, issued by a known police officer."""
    dataset = Dataset(spark, data_dir, policy)
    return _filter_by_known_officers(dataset, dataset.tickets.select(*TICKET_FIELDS))


def tickets_of_registered_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets, valid or not, whose plate is in the vehicle register."""
    dataset = Dataset(spark, data_dir)
    return _filter_by_registered_plates(dataset, dataset.tickets.select(*TICKET_FIELDS))


def traceable_tickets(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the tickets that have both a known officer and a registered plate, unmodified."""
    dataset = Dataset(spark, data_dir, policy)
    return _filter_by_registered_plates(
        dataset,
        _filter_by_known_officers(dataset, dataset.tickets.select(*TICKET_FIELDS)),
    )


def _select_valid_tickets(dataset: Dataset, *join_keys: str) -> DataFrame:
    return dataset.valid_tickets.select("id", "ticket_time", *join_keys, "fee")


def _join_officers(dataset: Dataset, tickets: DataFrame) -> DataFrame:
    issuers = dataset.people.select("id", "last_name", "profession").toDF(
        *_OFFICER_COLUMNS
    )
    if not fits_broadcast(issuers):
        # Few residents issue tickets. Filtering to those may allow a broadcast join and avoid shuffling the tickets.
        issuer_ids = dataset.tickets.select("officer_id").distinct()
        issuers = materialize(
            skew_safe_join(
                issuers,
                issuer_ids,
                "officer_id",
                "left_semi",
                left_hot=dataset.shared_ids,
            )
        )
    return skew_safe_join(
        tickets,
        issuers,
        "officer_id",
        left_hot=dataset.busy_officers,
        right_hot=dataset.shared_ids,
    )


def _join_vehicles(
    dataset: Dataset, tickets: DataFrame, vehicles: DataFrame
) -> DataFrame:
    return skew_safe_join(
        tickets,
        vehicles,
        _PLATE,
        left_hot=dataset.busy_plates,
        right_hot=dataset.shared_plates,
    )


def _vehicles_with_owners(dataset: Dataset) -> DataFrame:
    """Pre-join vehicles to their owners' names, so that tickets need only one join to get both."""
    owners = dataset.people.select("id", "first_name", "last_name").toDF(
        "person_id", *_OWNER_NAME_COLUMNS
    )
    vehicles = dataset.automobiles.select(*_VEHICLE_COLUMNS)
    return materialize(
        skew_safe_join(
            vehicles,
            owners,
            "person_id",
            left_hot=dataset.fleet_owners,
            right_hot=dataset.shared_ids,
        )
    )


def _select_output_columns(tickets: DataFrame, *extra_columns: str) -> DataFrame:
    return tickets.select("id", "ticket_time", *extra_columns, "fee")


def tickets_with_issuers(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Join each valid ticket to every people row matching its issuer, regardless of profession."""
    dataset = Dataset(spark, data_dir, policy)
    return _select_output_columns(
        _join_officers(dataset, _select_valid_tickets(dataset, "officer_id")),
        *_OFFICER_COLUMNS
    )


def tickets_with_vehicles(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Join each valid ticket to every vehicle registered under its plate."""
    dataset = Dataset(spark, data_dir, policy)
    vehicles = dataset.automobiles.select(*_VEHICLE_COLUMNS)
    return _select_output_columns(
        _join_vehicles(dataset, _select_valid_tickets(dataset, _PLATE), vehicles),
        *_VEHICLE_COLUMNS
    )


def tickets_with_owners(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Join each valid ticket to every vehicle with its plate and every people row for the owner."""
    dataset = Dataset(spark, data_dir, policy)
    with_owners = _join_vehicles(
        dataset, _select_valid_tickets(dataset, _PLATE), _vehicles_with_owners(dataset)
    )
    return _select_output_columns(with_owners, *_VEHICLE_COLUMNS, *_OWNER_NAME_COLUMNS)


def enrich_tickets(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Enrich each valid ticket with its issuer, vehicle, owner and fee.

    These are inner joins: unmatched tickets are dropped, and duplicate register keys fan out the ticket.
    """
    dataset = Dataset(spark, data_dir, policy)
    with_officers = _join_officers(
        dataset, _select_valid_tickets(dataset, "officer_id", _PLATE)
    )
    enriched = _join_vehicles(dataset, with_officers, _vehicles_with_owners(dataset))
    return _select_output_columns(
        enriched, *_OFFICER_COLUMNS, *_VEHICLE_COLUMNS, *_OWNER_NAME_COLUMNS
    )


def disputed_plates(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List plates with multiple owners, and the amount overcharged if every owner were billed."""
    dataset = Dataset(spark, data_dir, policy)
    disputed = (
        dataset.automobiles.dropna(subset=_PLATE)
        .groupBy(_PLATE)
        .agg(
            count_distinct("person_id").alias("owners"),
            count_distinct("vin").alias("vins"),
        )
        .where(col("owners") > 1)
    )
    return (
        disputed.join(
            aggregate_ticket_totals(dataset.valid_tickets, _PLATE), _PLATE, "left"
        )
        .fillna(0)
        .withColumn("overcharged_fees", col("fees") * (col("owners") - 1))
    )


def match_mistyped_plates(
    spark: SparkSession, data_dir: str, *, min_length: int = 4
) -> DataFrame:
    """Fuzzy-match each unregistered plate to a registered plate.

    Matching ignores case and separators and allows an edit distance of one. Ties among the closest
    ``candidates`` go to the plate that sorts first. Plates with fewer than ``min_length``
    alphanumeric characters are excluded because they would produce too many matches.
    """
    dataset = Dataset(spark, data_dir)
    # Materialize first, or Spark would push the length filter down to every ticket and vehicle.
    orphans, normalized_plates = materialize_all(
        orphans=integrity.find_orphan_keys(
            dataset.tickets, _PLATE, dataset.automobiles, _PLATE
        ),
        forms=registers.get_registered_plates(dataset.automobiles)
        .groupBy(normalize_plate(_PLATE).alias("target"))
        .agg(count("*").alias("plates"), F.min(_PLATE).alias("lowest_plate")),
    )
    unregistered = (
        orphans.toDF(_PLATE, "tickets")
        .withColumn("query", normalize_plate(_PLATE))
        .where(length("query") >= min_length)
    )
    registered = normalized_plates.where(length("target") >= min_length)
    matches = match_within_one_edit(
        unregistered.select("query").distinct(), registered.select("target")
    )
    best_matches = (
        matches.join(registered, "target")
        .groupBy("query", "distance")
        .agg(
            F.min("lowest_plate").alias("suggested_plate"),
            F.sum("plates").alias("candidates"),
        )
        .groupBy("query")
        .agg(F.min(struct("distance", "suggested_plate", "candidates")).alias("best"))
    )
    return skew_safe_join(unregistered, best_matches, "query").select(
        _PLATE, "best.suggested_plate", "best.distance", "best.candidates", "tickets"
    )
