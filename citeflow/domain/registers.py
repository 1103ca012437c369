"""Officer and ownership lookups and validation rules for the resident and vehicle registers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, length, lit

from citeflow.functions.text import normalize_text
from citeflow.operators.rules import Rule, required
from citeflow.policy import Policy

VIN_LENGTH = 17
FIRST_MODEL_YEAR = 1900


def officers(people: DataFrame, policy: Policy) -> DataFrame:
    """Return people whose profession exactly matches the officer profession, keeping duplicates."""
    return people.where(col("profession") == policy.officer_profession)


def get_distinct_person_ids(people: DataFrame, output_column: str) -> DataFrame:
    """Return the distinct non-null IDs, aliased as ``output_column``."""
    return people.select(col("id").alias(output_column)).dropna().distinct()


def get_registered_plates(automobiles: DataFrame) -> DataFrame:
    """Return the distinct non-null ``license_plate`` values."""
    return automobiles.select("license_plate").dropna().distinct()


def ownerships(automobiles: DataFrame) -> DataFrame:
    """Return distinct non-null ``(license_plate, person_id)`` pairs. A plate may have several owners."""
    return automobiles.select("license_plate", "person_id").dropna().distinct()


def normalize_names(people: DataFrame) -> DataFrame:
    """Drop rows with a null ID, first name or last name, then trim and lowercase the names."""
    complete_df = people.dropna(subset=["id", "first_name", "last_name"])
    return complete_df.withColumns(
        {column: normalize_text(column) for column in ("first_name", "last_name")}
    )


def has_plausible_model_year(policy: Policy) -> Column:
    """Check that ``year`` is non-null and in range. Never returns null.

    The range includes next year because those models are already on sale.
    """
    return isnotnull("year") & col("year").between(
        FIRST_MODEL_YEAR, policy.as_of.year + 1
    )


def people_rules(policy: Policy) -> list[Rule]:
    """Return the standard validation rules for the resident register."""
    return [
        required("id", "missing_id"),
        Rule("missing_name", isnull("first_name") | isnull("last_name")),
        required("date_of_birth", "missing_birth_date"),
        Rule("future_birth_date", col("date_of_birth") > lit(policy.as_of)),
    ]


def automobile_rules(policy: Policy) -> list[Rule]:
    """Return the standard validation rules for the vehicle register."""
    return [
        required("person_id", "missing_owner"),
        required("license_plate", "missing_plate"),
        Rule("bad_vin", ~length("vin").eqNullSafe(VIN_LENGTH)),
        Rule("bad_year", ~has_plausible_model_year(policy)),
    ]
