"""Helpers for building small test tables. All people, plates and tickets are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from citeflow.schemas import TABLE_SCHEMAS


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def ticket(**changes) -> dict:
    """Build a valid ticket outside school and work zones, overriding the given fields."""
    return {
        "id": "T1",
        "license_plate": "AAA-111",
        "officer_id": "O1",
        "recorded_mph_over_limit": 12,
        "school_zone_ind": False,
        "speed_limit": 30,
        "ticket_time": "2022-03-04 10:00:00",
        "work_zone_ind": False,
        "delivered_at": parse_utc("2022-03-04 12:00"),
        **changes,
    }


def make_tickets_at(*times: str, plate: str = "AAA-111", **changes) -> list[dict]:
    """Build one ticket per timestamp, deriving each id from the plate and timestamp."""
    return [
        ticket(id=f"{plate} {time}", license_plate=plate, ticket_time=time, **changes)
        for time in times
    ]


def person(id: str | None, **changes) -> dict:
    return {
        "id": id,
        "first_name": f"First {id}",
        "last_name": f"Last {id}",
        "sex": "F",
        "address": None,
        "phone_number": None,
        "profession": "Baker",
        "company": "Example Ltd",
        "date_of_birth": date(1980, 5, 6),
        **changes,
    }


def automobile(person_id: str | None, license_plate: str | None, **changes) -> dict:
    return {
        "person_id": person_id,
        "license_plate": license_plate,
        "vin": f"VIN {license_plate}",
        "color": "Teal",
        "year": 2015,
        **changes,
    }


def make_batch(batch_id: int, delivered_at: str, tickets: list | None) -> dict:
    return {
        "batch_id": batch_id,
        "delivered_at": parse_utc(delivered_at),
        "speeding_tickets": tickets,
    }


def make_raw_file_rows(contents: Mapping[str, str]) -> list[dict]:
    return [
        {"file_name": name, "content": content} for name, content in contents.items()
    ]


def write_raw_files(data_dir: Path, contents: Mapping[str, str]) -> str:
    """Write raw files to ``data_dir`` and return its path."""
    for name, content in contents.items():
        (data_dir / name).write_bytes(content.encode())
    return str(data_dir)


def append_rows(data_dir: str | Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append a Parquet part file to a table to simulate newly arrived data."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name])),
        part_path,
    )


def write_tables(data_dir: str | Path, **tables: Iterable[dict]) -> str:
    """Write all tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        append_rows(data_dir, table_name, tables.get(table_name, ()))
    return str(data_dir)
