"""Source tables of a data directory and the derived views used by most jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from citeflow.domain import registers, tickets
from citeflow.operators.hot_keys import HotKeys
from citeflow.policy import DEFAULT_POLICY, Policy
from citeflow.schemas import TABLE_SCHEMAS
from citeflow.sources import automobile_xml, people_csv, raw_files, tables, ticket_json


@dataclass(frozen=True)
class Dataset:
    """Lazy DataFrames over a data directory.

    ``tickets``, ``people`` and ``automobiles`` are read from the Parquet tables of the same names.
    A missing table is parsed from the raw files instead, so jobs can also run directly on raw data.
    """

    spark: SparkSession
    data_dir: str
    policy: Policy = DEFAULT_POLICY

    @cached_property
    def tickets(self) -> DataFrame:
        """All source tickets, with non-ISO timestamps normalized using the policy's time formats."""
        return tickets.with_recovered_times(
            self._table("tickets", ticket_json.read_tickets), self.policy
        )

    @cached_property
    def people(self) -> DataFrame:
        """The resident register."""
        return self._table("people", people_csv.read_people)

    @cached_property
    def automobiles(self) -> DataFrame:
        """The vehicle register."""
        return self._table("automobiles", automobile_xml.read_automobiles)

    @cached_property
    def ticket_batches(self) -> DataFrame:
        """Incremental ticket batches, not yet flattened."""
        return tables.read_table(self.spark, self.data_dir, "ticket_batches")

    @cached_property
    def ticket_versions(self) -> DataFrame:
        """All versions of tickets with a non-null ID, from the base table and incremental batches."""
        batch_tickets = ticket_json.explode_tickets(self.ticket_batches, "delivered_at")
        return self.tickets.unionByName(batch_tickets).dropna(subset="id")

    @cached_property
    def checked_tickets(self) -> DataFrame:
        """All tickets with issue time, fee and validation results."""
        return tickets.checked(self.tickets, self.policy)

    @cached_property
    def valid_tickets(self) -> DataFrame:
        """Tickets that pass all validation rules, with issue time and fee."""
        return tickets.valid(self.tickets, self.policy)

    @cached_property
    def dated_tickets(self) -> DataFrame:
        """Valid tickets with a parseable timestamp."""
        return tickets.dated(self.tickets, self.policy)

    @cached_property
    def officers(self) -> DataFrame:
        """The ``people`` table filtered to police officers."""
        return registers.officers(self.people, self.policy)

    @cached_property
    def officer_ids(self) -> DataFrame:
        """Distinct ``officer_id`` values of police officers."""
        return registers.get_distinct_person_ids(self.officers, "officer_id")

    @cached_property
    def ownerships(self) -> DataFrame:
        """Distinct pairs of license plate and owner."""
        return registers.ownerships(self.automobiles)

    @cached_property
    def busy_officers(self) -> HotKeys:
        """Hot keys for officers who issued a large share of the tickets."""
        return HotKeys(self.tickets, "officer_id")

    @cached_property
    def busy_plates(self) -> HotKeys:
        """Hot keys for plates that received a large share of the tickets."""
        return HotKeys(self.tickets, "license_plate")

    @cached_property
    def shared_plates(self) -> HotKeys:
        """Hot keys for plates registered to a large share of the vehicles."""
        return HotKeys(self.automobiles, "license_plate")

    @cached_property
    def fleet_owners(self) -> HotKeys:
        """Hot keys for owners of a large share of the vehicles."""
        return HotKeys(self.automobiles, "person_id")

    @cached_property
    def shared_ids(self) -> HotKeys:
        """Hot keys for IDs that appear in a large share of the ``people`` rows."""
        return HotKeys(self.people, "id")

    def _table(
        self, name: str, read_raw: Callable[[SparkSession, str], DataFrame]
    ) -> DataFrame:
        if tables.has_table(self.spark, self.data_dir, name):
            return tables.read_table(self.spark, self.data_dir, name)
        delivered_at = raw_files.parse_delivery_time(col("file_name"))
        parsed_df = read_raw(self.spark, self.data_dir).withColumn(
            "delivered_at", delivered_at
        )
        return parsed_df.select(TABLE_SCHEMAS[name].names)
