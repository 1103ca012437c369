"""Test repeat offender detection on hot plates (plates shared by many owners)."""

import random
from datetime import date, timedelta

import pytest

from citeflow.plans import offenders
from tests.building import automobile, ticket, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_owner_pooling_matches_per_owner_reference_sql(
    request, session, tmp_path, monkeypatch
):
    monkeypatch.setattr(offenders, "_CROWD", 2)
    rng = random.Random(6)
    shared_plates = [f"S{n}" for n in range(5)]
    unshared_plates = [f"P{n}" for n in range(60)]
    automobiles = [automobile(plate, plate) for plate in unshared_plates]
    automobiles += [
        automobile(f"P{n}", plate)
        for n in range(10, 70)
        for plate in rng.sample(shared_plates, 1 + n % 2)
    ]
    times = [
        str(date(2020, 1, 1) + timedelta(offset))
        for offset in (0, 1, 364, 365, 500, 729, 730, 1200, 1826)
    ]
    times += ["2019-12-31T22:30:00-05:00", "2025-01-01T00:30:00+02:00"]
    tickets = [
        ticket(
            id=str(rng.choice([n, n % 7])),
            license_plate=plate,
            ticket_time=rng.choice(times),
        )
        for n, plate in enumerate(shared_plates * 4 + unshared_plates * 4)
    ]
    data_dir = write_tables(tmp_path, tickets=tickets, automobiles=automobiles)
    result_df = offenders.repeat_offenders(request.getfixturevalue(session), data_dir)
    assert_matches_sql(result_df, offenders.repeat_offenders, data_dir)


def test_duplicate_ticket_id_across_shared_and_unshared_plates_uses_earliest_date(
    spark, tmp_path
):
    tickets = [
        ticket(id=str(n), license_plate="FLEET", ticket_time="2023-06-01")
        for n in range(40)
    ]
    tickets += [
        ticket(id=str(n), license_plate="OWN", ticket_time=f"2021-01-0{n}")
        for n in (1, 2, 3)
    ]
    automobiles = [automobile(str(owner), "FLEET") for owner in range(40)] + [
        automobile("0", "OWN")
    ]
    result_df = offenders.repeat_offenders(
        spark, write_tables(tmp_path, tickets=tickets, automobiles=automobiles)
    )
    fleet_only_rows = [(str(owner), 40, 40, date(2023, 6, 1)) for owner in range(1, 40)]
    assert_same_rows(
        collect_rows(result_df), [("0", 40, 37, date(2021, 1, 3)), *fleet_only_rows]
    )
