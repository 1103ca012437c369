"""Tests for warehouse load scans, quarantine and reconciliation. All people, plates and tickets are synthetic."""

import json
import logging

import pytest

from citeflow.functions.time_formats import US_FORMAT
from citeflow.plans import warehouse
from citeflow.policy import Policy
from citeflow.sources.stored import open_table
from tests.building import automobile, make_batch, person, ticket, write_tables
from tests.comparing import assert_same_rows, collect_rows
from tests.measuring import count_rows_read


def reconciliation(caplog):
    report = next(
        message for message in caplog.messages if message.startswith("reconciliation")
    )
    return [" ".join(line.split()) for line in report.splitlines()[1:]]


def test_reconciliation_counts_duplicate_and_null_key_rows(
    strained_spark, tmp_path, caplog
):
    us_date = "03/04/2019"
    data_dir = write_tables(
        tmp_path / "data",
        tickets=[
            ticket(),
            ticket(id=""),
            ticket(id=None, ticket_time=us_date),
            ticket(id="old", ticket_time=us_date),
        ]
        * 2,
        ticket_batches=[
            make_batch(1, "2024-01-01", [None, None]),
            make_batch(2, "2024-01-01", None),
        ],
        people=[person("O1"), person(None, profession="Police Officer")] * 3,
        automobiles=[
            automobile(None, "AAA-111"),
            automobile("O1", None),
            automobile("O1", None),
        ],
    )
    with caplog.at_level(logging.INFO, "citeflow"):
        warehouse_df = warehouse.build_ticket_warehouse(
            strained_spark,
            data_dir,
            output_dir=f"{tmp_path}/out",
            policy=Policy(time_formats=(US_FORMAT,)),
        )
    assert_same_rows(
        collect_rows(warehouse_df.select("id", "officer_id", "owner_id")),
        [("T1", None, None), ("", None, None)],
    )
    quarantined_rows = (
        open_table(strained_spark, f"{tmp_path}/out/quarantine").read().collect()
    )
    assert_same_rows(
        [
            (table_name, reason, json.loads(payload).get("ticket_time"))
            for table_name, reason, payload in quarantined_rows
        ],
        [("tickets", "Invalid year (before 2020)", "2019-03-04")]
        + [("tickets", "Missing id", us_date), ("tickets", "Missing id", None)] * 2
        + [("people", "Missing id", None)] * 3
        + [("vehicles", "Missing license_plate", None)] * 2,
    )
    assert (
        '{"origin":{},"person_id":"O1","vin":"VIN None","color":"Teal","year":2015}'
        in [row[2] for row in quarantined_rows]
    )
    assert reconciliation(caplog) == [
        "table_name read kept superseded quarantined",
        "people 6 1 2 3",
        "tickets 10 2 3 5",
        "vehicles 3 1 0 2",
    ]


def test_empty_sources_reconcile_to_zero(spark, empty_dir, caplog):
    with caplog.at_level(logging.INFO, "citeflow"):
        assert warehouse.build_ticket_warehouse(spark, empty_dir).isEmpty()
    assert reconciliation(caplog)[1:] == [
        "people 0 0 0 0",
        "tickets 0 0 0 0",
        "vehicles 0 0 0 0",
    ]


@pytest.mark.parametrize(
    "fault", [lambda df: df.where("id = 'T1'"), lambda df: df.union(df)]
)
def test_dropped_or_duplicated_ticket_fails_the_load(
    spark, tmp_path, monkeypatch, fault
):
    monkeypatch.setattr(
        warehouse,
        "_linked",
        lambda *args, original=warehouse._linked: fault(original(*args)),
    )
    with pytest.raises(RuntimeError, match="do not add up"):
        warehouse.build_ticket_warehouse(
            spark, write_tables(tmp_path, tickets=[ticket(), ticket(id="T2")])
        )


@pytest.mark.parametrize(
    ("session_name", "searches_for_hot_keys"), [("spark", 0), ("strained_spark", 2)]
)
def test_row_counts_require_no_extra_ticket_scans(
    request, tmp_path, session_name, searches_for_hot_keys
):
    session = request.getfixturevalue(session_name)
    data_dir = write_tables(
        tmp_path,
        tickets=[ticket(id=str(i)) for i in range(998)]
        + [ticket(id=None), ticket(speed_limit=None)],
        people=[person("O1", profession="Police Officer")],
        automobiles=[automobile("O1", "AAA-111")],
    )
    rows_read = count_rows_read(
        session, lambda: warehouse.build_ticket_warehouse(session, data_dir)
    )
    # The sources and the merged tickets are each scanned once for valid rows and once for quarantined rows.
    assert rows_read // 1_000 == 4 + searches_for_hot_keys
