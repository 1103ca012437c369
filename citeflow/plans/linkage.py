"""Record linkage: cluster ids, plates and VINs that are transitively connected by shared attributes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_distinct,
    explode,
    length,
    lit,
    nullif,
)

from citeflow.domain.dataset import Dataset
from citeflow.domain.tickets import aggregate_ticket_totals
from citeflow.functions.text import normalize_text, normalize_phone
from citeflow.operators.components import connected_components
from citeflow.operators.joins import skew_safe_join
from citeflow.policy import DEFAULT_POLICY, Policy
from citeflow.sources.workspace import materialize


def _link_key(key_type: str, *parts: Column) -> Column:
    """Build a collision-free composite key from ``key_type`` and ``parts``; null if any part is null."""
    length_prefixed_parts = [
        concat(length(part).cast("string"), lit(":"), part) for part in parts
    ]
    return concat(lit(key_type), *length_prefixed_parts)


def _cluster_people(people_df: DataFrame, *link_keys: Column) -> DataFrame:
    edges_df = people_df.dropna(subset="id").select(
        col("id").alias("node"), explode(array(*link_keys)).alias("link")
    )
    return connected_components(edges_df)


def resolve_people_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each id to a canonical ``citizen_id``, matching on birth date plus either name or phone number.

    Matches are transitive, and the lowest id in each cluster becomes its ``citizen_id``.
    """
    birth_date = col("date_of_birth").cast("string")
    clusters_df = _cluster_people(
        Dataset(spark, data_dir).people,
        _link_key(
            "name",
            birth_date,
            normalize_text("first_name"),
            normalize_text("last_name"),
        ),
        _link_key("phone", birth_date, normalize_phone("phone_number")),
    )
    return clusters_df.toDF("id", "citizen_id", "ids")


def household_fees(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate tickets and fees per household, a cluster of people linked by address or phone number.

    Each ticket is counted once per household, even if several members own the plate.
    """
    dataset = Dataset(spark, data_dir, policy)
    members_df = materialize(
        _cluster_people(
            dataset.people,
            _link_key("address", nullif(normalize_text("address"), lit(""))),
            _link_key("phone", normalize_phone("phone_number")),
        ).toDF("person_id", "household_id", "members")
    )
    vehicles_df = dataset.automobiles.select("license_plate", "person_id")
    household_plates_df = skew_safe_join(vehicles_df, members_df, "person_id").select(
        "license_plate", "household_id"
    )
    plate_totals_df = aggregate_ticket_totals(dataset.valid_tickets, "license_plate")
    household_totals_df = (
        skew_safe_join(
            household_plates_df.distinct(),
            plate_totals_df,
            "license_plate",
            left_hot=dataset.shared_plates,
        )
        .groupBy("household_id")
        .agg(F.sum("tickets").alias("tickets"), F.sum("fees").alias("total_fees"))
    )
    households_df = members_df.where(col("person_id") == col("household_id")).drop(
        "person_id"
    )
    return households_df.join(household_totals_df, "household_id", "left").fillna(0)


def vehicle_lineages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster plates and VINs linked by plate changes or reuse, identifying each cluster by its lowest VIN."""
    automobiles_df = Dataset(spark, data_dir).automobiles
    edges_df = materialize(
        automobiles_df.select("license_plate", "vin").dropna().distinct()
    )
    components_df = connected_components(edges_df.toDF("link", "node")).toDF(
        "vin", "lineage_vin", "vins"
    )
    lineages_df = materialize(skew_safe_join(edges_df, components_df, "vin"))
    plate_counts_df = lineages_df.groupBy("lineage_vin").agg(
        count_distinct("license_plate").alias("plates")
    )
    return skew_safe_join(lineages_df, plate_counts_df, "lineage_vin").select(
        "license_plate", "vin", "lineage_vin", "plates", "vins"
    )
