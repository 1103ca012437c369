"""Test each job's boundary conditions against hand-computed results. All people and tickets are synthetic."""

import json
from datetime import date, datetime, timedelta

import pytest

from citeflow import Policy
from citeflow.functions.time_formats import LOOSE_ISO_FORMAT, US_FORMAT, TimeFormat
from citeflow.plans import (
    deliveries,
    duplicates,
    fees,
    linkage,
    offenders,
    officers,
    profiles,
    quality,
    relations,
    sketches,
    trends,
    warehouse,
)
from citeflow.sources.stored import open_table
from tests.building import (
    automobile,
    make_batch,
    make_tickets_at,
    person,
    make_raw_file_rows,
    ticket,
    parse_utc,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_rows

OFFICER = person("O1", profession="Police Officer")


def test_repeat_offender_window_includes_day_365_and_excludes_day_366(answer):
    rows = answer(
        offenders.repeat_offenders,
        tickets=[
            *make_tickets_at("2021-01-01", "2021-06-01", "2021-12-31", plate="A"),
            *make_tickets_at("2021-01-01", "2021-06-01", "2022-01-01", plate="B"),
            ticket(id="A 2021-12-31", license_plate="B", ticket_time="2023-12-31"),
        ],
        automobiles=[
            automobile(*pair) for pair in ("aA", "aZ", "bB", "cA", "cB", "dA", "dA")
        ],
    )
    third_date = date(2021, 12, 31)
    assert_same_rows(
        rows,
        [
            ("a", 3, 3, third_date),
            ("d", 3, 3, third_date),
            ("c", 6, 5, date(2021, 6, 1)),
        ],
    )


def test_owners_of_hot_plate_are_assigned_to_one_pool(spark, tmp_path):
    dates = [str(date(2020, 1, 1) + timedelta(offset)) for offset in range(400)]
    vehicles = [automobile(f"P{n}", "AAA-111") for n in range(3000)]
    data_dir = write_tables(
        tmp_path, tickets=make_tickets_at(*dates), automobiles=vehicles
    )
    dataset = offenders.Dataset(spark, data_dir)
    hot_ownerships_df = dataset.ownerships.join(
        offenders._find_hot_plates(dataset), "license_plate"
    )
    assert (
        offenders._assign_owner_pools(hot_ownerships_df)
        .select("pool")
        .distinct()
        .count()
        == 1
    )
    rows = collect_rows(offenders.repeat_offenders(spark, data_dir))
    assert len(rows) == 3000 and {row[1:] for row in rows} == {
        (400, 365, date(2020, 1, 3))
    }
    assert collect_rows(fees.fees_by_owner_age(spark, data_dir)) == [
        ("unknown", 3000, 1_200_000, 36_000_000)
    ]


def test_leap_day_birthday_falls_on_march_1_in_non_leap_years(answer):
    birth_dates = {
        "leap": date(2004, 2, 29),
        "unborn": date(2022, 3, 1),
        "old": date(1957, 3, 1),
        "adult": date(1997, 2, 28),
    }
    rows = answer(
        fees.fees_by_owner_age,
        tickets=[
            *make_tickets_at("2022-02-28 23:00:00-05:00"),
            *make_tickets_at("2022-03-01", "2024-02-29", work_zone_ind=True),
        ],
        automobiles=[automobile(owner, "AAA-111") for owner in birth_dates],
        people=[
            person(owner, date_of_birth=birth_date)
            for owner, birth_date in birth_dates.items()
        ],
    )
    assert_same_rows(
        rows,
        [
            ("unknown", 1, 1, 30),
            ("under 18", 2, 3, 150),
            ("18-24", 1, 2, 120),
            ("25-64", 2, 4, 180),
            ("65+", 1, 2, 120),
        ],
    )


def test_gap_of_exactly_two_hours_does_not_split_shift(answer):
    times = (
        "2022-03-04 23:00:00",
        "2022-03-05 02:00:00+01:00",
        "2022-03-05 03:00:01",
        "2022-03-05",
    )
    last_time = datetime(2022, 3, 5, 3, 0, 1)
    assert_same_rows(
        answer(officers.officer_shifts, tickets=make_tickets_at(*times)),
        [
            ("O1", datetime(2022, 3, 4, 23), datetime(2022, 3, 5, 1), 2, 60),
            ("O1", last_time, last_time, 1, 30),
        ],
    )


def test_double_issue_threshold_of_600_seconds_is_inclusive(answer):
    times_by_id = {"A": "10:00:00", "C": "10:10:00", "B": "10:10:00", "D": "10:20:00.5"}
    tickets = [
        ticket(id=ticket_id, ticket_time=f"2022-03-04 {time}")
        for ticket_id, time in times_by_id.items()
    ]
    rows = answer(duplicates.double_issued_tickets, tickets=tickets * 2)
    assert_same_rows(rows, [("AAA-111", "B", "A", 600), ("AAA-111", "C", "B", 0)])


def test_scorecard_median_uses_only_plausible_readings_from_valid_tickets(answer):
    tickets = [
        ticket(recorded_mph_over_limit=reading) for reading in (1, 100, 0, 101, None)
    ]
    tickets += [
        ticket(ticket_time="junk", recorded_mph_over_limit=None),
        ticket(id=None, recorded_mph_over_limit=7),
    ]
    rows = answer(
        officers.officer_scorecard,
        tickets=tickets,
        people=[OFFICER, OFFICER, OFFICER | {"id": "O2"}],
    )
    assert_same_rows(rows, [("O1", 7, 6, 4, 180, 1, 50.5), ("O2", 0, 0, 0, 0, 0, None)])


def test_households_link_transitively_and_count_shared_plate_once(answer):
    residents = [
        person("a", address=" 1 Way"),
        person("b", address="1 WAY ", phone_number="555-0101"),
        person("c", phone_number="(555) 0101"),
        person("d", address="", phone_number="000"),
        person("e", address="", phone_number="000"),
    ]
    vehicles = [automobile(owner, "AAA-111") for owner in "acd"]
    rows = answer(
        linkage.household_fees,
        tickets=[ticket()] * 2,
        people=residents,
        automobiles=vehicles,
    )
    assert_same_rows(rows, [("a", 3, 2, 60), ("d", 1, 2, 60), ("e", 1, 0, 0)])


# Tickets that fail different checks, plus reference tables with a duplicate officer and a shared plate.
BOUNDARY_DATASET = {
    "tickets": [
        ticket(id="whole", school_zone_ind=True, delivered_at=parse_utc("2022-03-05")),
        ticket(id="invalid", work_zone_ind=None),
        ticket(id="undated", ticket_time="junk", officer_id="P1"),
        ticket(id="unowned", license_plate="B", officer_id="nobody"),
        ticket(id="unregistered", license_plate="C"),
    ],
    "people": [OFFICER, OFFICER, person("P1", profession="Police officer")],
    "automobiles": [
        automobile("P1", "AAA-111"),
        automobile("gone", "AAA-111"),
        automobile("gone", "B"),
    ],
}


def test_attrition_counts_each_ticket_once_per_stage(answer):
    stages = [
        ("raw", 5, 150),
        ("valid", 4, 150),
        ("dated", 3, 120),
        ("known_officer", 2, 90),
    ]
    stages += [("registered_plate", 3, 120), ("known_owner", 2, 90)]
    assert_same_rows(answer(quality.ticket_attrition, **BOUNDARY_DATASET), stages)


@pytest.mark.parametrize(
    ("job", "ids"),
    [
        (quality.valid_tickets, "whole undated unowned unregistered"),
        (quality.invalid_tickets, "invalid"),
        (officers.list_officers, "O1 O1"),
        (relations.tickets_of_known_officers, "whole invalid unregistered"),
        (relations.tickets_of_registered_plates, "whole invalid undated unowned"),
        (
            relations.tickets_with_issuers,
            "whole whole undated unregistered unregistered",
        ),
        (relations.tickets_with_vehicles, "whole whole undated undated unowned"),
        (relations.tickets_with_owners, "whole undated"),
        (relations.enrich_tickets, "whole whole undated"),
    ],
)
def test_filters_and_joins_return_expected_ids(answer, job, ids):
    assert sorted(row[0] for row in answer(job, **BOUNDARY_DATASET)) == sorted(
        ids.split()
    )


def test_counts_and_previews(answer):
    assert_same_rows(
        answer(profiles.row_counts, **BOUNDARY_DATASET),
        [("tickets", 5), ("people", 3), ("automobiles", 3)],
    )
    assert_same_rows(
        answer(trends.tickets_per_month, **BOUNDARY_DATASET),
        [("20223", 2022, 3, 3), (None, None, None, 1)],
    )
    assert [
        row[0] for row in answer(profiles.preview_tickets, {"k": 2}, **BOUNDARY_DATASET)
    ] == ["whole", "invalid"]
    assert [
        row[0]
        for row in answer(
            profiles.preview_tickets, {"table": "people"}, **BOUNDARY_DATASET
        )
    ] == ["O1", "O1", "P1"]
    validated_rows = answer(
        profiles.preview_tickets,
        {"k": 2, "table": "checked_tickets"},
        **BOUNDARY_DATASET,
    )
    assert [row[-2:] for row in validated_rows] == [
        ("", True),
        ("Missing work zone indicator", False),
    ]


def test_december_peak_appears_in_seasonal_decomposition_and_highlights(answer):
    months = [
        f"{year}-{month:02d}-01"
        for year in range(2020, 2024)
        for month in [*range(1, 13), *[12] * 12]
    ]
    by_month = {
        row[:2]: row[2:]
        for row in answer(
            trends.seasonal_decomposition, tickets=make_tickets_at(*months)
        )
    }
    assert by_month[2020, 6] == (1, None, pytest.approx(0.5), pytest.approx(2))
    assert by_month[2022, 12] == pytest.approx((13, 2, 6.5, 2))
    assert_same_rows(
        answer(trends.trend_highlights, tickets=make_tickets_at(*months)),
        [
            *(("month", "highest", "Dec", 52, 6.5), ("month", "lowest", "Jan", 4, 0.5)),
            *(
                ("season", "highest", "winter", 60, 2.5),
                ("season", "lowest", "spring", 12, 0.5),
            ),
            *(
                ("year", "highest", "2021", 24, 1.0),
                ("year", "lowest", "2021", 24, 1.0),
            ),
        ],
    )


def test_delivery_lag_counts_whole_days_until_first_delivery(answer):
    tickets = [
        ticket(id=str(lag), delivered_at=parse_utc("2022-03-04 23:00") + timedelta(lag))
        for lag in (1, 2, 7, 30, 31)
    ]
    redelivery_batch = make_batch(1, "2024-01-01", [ticket(id="1")])
    rows = answer(
        deliveries.delivery_lag_by_month,
        tickets=tickets,
        ticket_batches=[redelivery_batch],
    )
    assert_same_rows(rows, [(2022, 3, 5, 0.2, 0.6, 0.8, 31)])


def test_correction_impact_compares_first_and_latest_versions(answer):
    latest_versions = [
        ticket(id="A", work_zone_ind=True),
        ticket(id="B", work_zone_ind=None, speed_limit=40),
        ticket(id="C"),
    ]
    rows = answer(
        deliveries.correction_impact,
        tickets=[ticket(id=ticket_id) for ticket_id in "ABC"],
        ticket_batches=[
            make_batch(1, "2024-02-01", latest_versions),
            make_batch(2, "2024-01-01", [ticket(id="C", speed_limit=99)]),
        ],
    )
    assert_same_rows(
        rows,
        [("work_zone_ind", 2, 60, 60), ("speed_limit", 1, 30, 0), ("any", 2, 60, 60)],
    )


def test_distance_equal_to_threshold_is_not_flagged_as_drift(answer):
    def make_tickets(*speed_limits):
        return [ticket(speed_limit=speed_limit) for speed_limit in speed_limits]

    batches = [
        make_batch(1, "2024-01-31 23:59", [*make_tickets(*[30] * 8, 40, 40), None]),
        make_batch(2, "2024-02-01", make_tickets(30, None)),
    ]
    options = {"fields": ["speed_limit"]}
    rows = answer(
        deliveries.detect_delivery_drift,
        options,
        tickets=make_tickets(*[30] * 7, 40, 40, 40),
        ticket_batches=batches,
    )
    assert_same_rows(
        rows,
        [
            (2024, 1, "speed_limit", 10, 0, 0.1, False),
            (2024, 2, "speed_limit", 2, 1, 0.5, True),
        ],
    )
    assert answer(deliveries.detect_delivery_drift, ticket_batches=batches) == []


def test_quantiles_return_input_values_without_precision_loss(answer):
    tickets = [
        ticket(recorded_mph_over_limit=reading)
        for reading in (*range(1, 10), 2**53 + 1)
    ]
    assert answer(sketches.approx_reading_quantiles, tickets=tickets) == [
        ("O1", 10, 5, 9, 2**53 + 1)
    ]


def test_timestamp_recovery_tries_formats_in_order(answer):
    expected = {
        "2023": ("iso", datetime(2023, 1, 1), 2023, 1, True),
        " 2023-1-5 7:05 ": ("iso", datetime(2023, 1, 5, 7, 5), 2023, 1, True),
        "2024-12-31T23:0:0.1234567-19:00": (
            "iso",
            datetime(2025, 1, 1, 18, 0, 0, 123456),
            2024,
            12,
            False,
        ),
        "3/4/2019 10:15": ("us", datetime(2019, 3, 4, 10, 15), 2019, 3, False),
        "13/4/2022": ("european", datetime(2022, 4, 13), 2022, 4, True),
        "2023-02-30": (None, None, None, None, True),
        "2023-01-01 24:00": (None, None, None, None, True),
        None: (None, None, None, None, False),
    }
    european_format = TimeFormat(
        "european", r"(?P<day>\d\d?)/(?P<month>\d\d?)/(?P<year>\d{4})"
    )
    tickets = [ticket(ticket_time=time) for time in expected]
    rows = answer(
        quality.recover_ticket_times,
        {"formats": [LOOSE_ISO_FORMAT, US_FORMAT, european_format]},
        tickets=tickets,
    )
    assert {row[1]: row[2:] for row in rows} == expected


def test_policy_time_formats_apply_to_jobs(answer):
    tickets = make_tickets_at("2022-03-04", "03/04/2022 10:15", "03/04/2019", "junk")
    options = {"policy": Policy(time_formats=(US_FORMAT,))}
    assert_same_rows(
        answer(trends.tickets_per_month, tickets=tickets),
        [("20223", 2022, 3, 1), (None, None, None, 3)],
    )
    assert_same_rows(
        answer(trends.tickets_per_month, options, tickets=tickets),
        [("20223", 2022, 3, 2), (None, None, None, 1)],
    )


def test_warehouse_keeps_latest_records_and_quarantines_invalid_rows(
    answer, spark, tmp_path
):
    raw_ticket = {
        name: value
        for name, value in ticket(id="whole").items()
        if name != "delivered_at"
    }
    sources = BOUNDARY_DATASET | {
        "ticket_batches": [
            make_batch(1, "2024-01-01", [ticket(id="unowned", speed_limit=None), None])
        ],
        "ticket_files": make_raw_file_rows(
            {
                "1_speeding_tickets_1.json": json.dumps(
                    {"speeding_tickets": [raw_ticket]}
                )
            }
        ),
        "people_files": make_raw_file_rows(
            {"1_people_1.csv": "header\ngone|Back|Again"}
        ),
    }
    ticket_date = date(2022, 3, 4)
    for _ in range(2):
        assert_same_rows(
            answer(
                warehouse.build_ticket_warehouse,
                {"output_dir": str(tmp_path)},
                **sources,
            ),
            [
                (
                    "whole",
                    ticket_date,
                    "AAA-111",
                    30,
                    "O1",
                    "VIN AAA-111",
                    "gone",
                    "Again",
                ),
                ("undated", None, "AAA-111", 30, None, "VIN AAA-111", "gone", "Again"),
                ("unregistered", ticket_date, "C", 30, "O1", None, None, None),
            ],
        )
    reasons = [
        row.reason
        for row in open_table(spark, f"{tmp_path}/quarantine").read().collect()
    ]
    assert sorted(reasons) == [
        "Missing id",
        "Missing speed limit",
        "Missing work zone indicator",
    ]
