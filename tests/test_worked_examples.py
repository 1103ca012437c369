"""Tests against hand-computed results, covering ties, nulls and duplicates. All people and tickets are synthetic."""

from datetime import date, datetime

from citeflow.plans import (
    duplicates,
    fees,
    ingest,
    offenders,
    officers,
    profiles,
    radar,
    relations,
    trends,
)
from tests.building import (
    automobile,
    make_batch,
    make_tickets_at,
    person,
    make_raw_file_rows,
    ticket,
    parse_utc,
)
from tests.comparing import assert_same_rows

BASE_TICKET = ("T1", "AAA-111", "O1", 12, False, 30, "2022-03-04 10:00:00", False)


def officer(person_id):
    return person(person_id, profession="Police Officer")


def test_header_names_are_stripped_of_quotes_and_padding(answer):
    contents = {
        "1_people_1.csv": '"id"| "first name" \r\n"not"|"a header"',
        "2_people_2.csv": ' id |"a|b"|""x""',
        "3_people_3.csv": "",
        "4_people_4.csv.tmp": "left over",
    }
    assert_same_rows(
        answer(ingest.people_file_columns, people_files=make_raw_file_rows(contents)),
        [(1, "id", 2), (1, "", 1), (2, "first name", 1), (2, "a|b", 1), (3, "x", 1)],
    )


def test_flatten_skips_null_arrays_and_keeps_null_elements(answer):
    ticket_arrays = [[ticket(), None, ticket()], None, []]
    batches = [
        make_batch(batch_number, "2024-01-01", tickets)
        for batch_number, tickets in enumerate(ticket_arrays)
    ]
    assert_same_rows(
        answer(ingest.flatten_ticket_batches, ticket_batches=batches),
        [(0, *BASE_TICKET), (0, *BASE_TICKET), (0, *[None] * 8)],
    )


def test_null_and_empty_string_count_as_distinct_values(answer):
    vehicles = [
        automobile("P", None, color=color)
        for color in (None, None, "", "Teal", "teal", "teal")
    ]
    column_stats = {
        row[:2]: row[2:]
        for row in answer(profiles.profile_sources, automobiles=vehicles)
    }
    assert len(column_stats) == 23 and column_stats["tickets", "id"] == (0, 0, 0)
    assert column_stats["automobiles", "color"] == (6, 2, 4)
    assert column_stats["automobiles", "license_plate"] == (6, 6, 1)
    assert column_stats["automobiles", "person_id"] == (6, 0, 1)


def test_lists_orphan_keys_by_reason_and_traceable_tickets(answer):
    tables = {
        "tickets": [
            ticket(officer_id=officer_id)
            for officer_id in ("O1", "O1", "cook", "cook", "nobody", None)
        ]
        + [ticket(license_plate=plate) for plate in ("aaa-111", None)],
        "people": [
            officer("O1"),
            officer("O1"),
            person("O1"),
            person("cook"),
            officer(None),
        ],
        "automobiles": [
            automobile("cook", "AAA-111"),
            automobile("stranger", "AAA-111"),
            automobile(None, None),
        ],
    }
    assert_same_rows(
        answer(relations.list_orphan_keys, **tables),
        [
            ("ticket_officer", "cook", "not_an_officer", 2),
            ("ticket_officer", "nobody", "unknown", 1),
            ("ticket_officer", None, "null_key", 1),
            ("ticket_plate", "aaa-111", "unknown", 1),
            ("ticket_plate", None, "null_key", 1),
            ("vehicle_owner", "stranger", "unknown", 1),
            ("vehicle_owner", None, "null_key", 1),
        ],
    )
    assert answer(relations.traceable_tickets, **tables) == [BASE_TICKET] * 2


def test_disputed_plates_require_two_distinct_non_null_owners(answer):
    vehicles = [automobile(owner, "AAA-111") for owner in "ABCC"] + [
        automobile(None, "AAA-111", vin="other")
    ]
    vehicles += [automobile(owner, "IDLE", vin=None) for owner in "AB"]
    vehicles += [automobile(owner, "ONE") for owner in ("A", "A", None)] + [
        automobile(owner, None) for owner in "AB"
    ]
    tickets = [ticket(), ticket(), ticket(work_zone_ind=True), ticket(id=None)]
    assert_same_rows(
        answer(relations.disputed_plates, tickets=tickets, automobiles=vehicles),
        [("AAA-111", 3, 2, 3, 120, 240), ("IDLE", 2, 0, 0, 0, 0)],
    )


def test_top_officers_per_month_includes_ties(answer):
    tickets = [ticket(officer_id=officer_id) for officer_id in "AAABBCCDDEXXXX"]
    tickets += make_tickets_at("2022-04-01T00:30:00+02:00", officer_id="E")
    assert_same_rows(
        answer(
            officers.top_officers_per_month,
            tickets=tickets,
            people=[*map(officer, "AABCDE"), person("X")],
        ),
        [
            (2022, 3, "A", 3, 1, 0.3),
            *((2022, 3, officer_id, 2, 2, 0.2) for officer_id in "BCD"),
            (2022, 4, "E", 1, 1, 1.0),
        ],
    )


def test_officers_ticketed_as_owners_share_rank_on_ties(answer):
    tickets = [ticket(license_plate=plate, officer_id="A") for plate in "aabcx"]
    tickets += [
        ticket(license_plate="b", school_zone_ind=True, ticket_time="N/A"),
        ticket(license_plate="c", id=None),
    ]
    rows = answer(
        officers.officers_ticketed_as_owners,
        tickets=tickets,
        people=[*map(officer, "AABCD"), person("X")],
        automobiles=[automobile(owner, owner.lower()) for owner in "AABCDX"],
    )
    assert_same_rows(rows, [("A", 2, 60, 2, 1), ("B", 2, 90, 0, 1), ("C", 1, 30, 0, 3)])


def test_monthly_growth_handles_empty_months_and_year_boundary(answer):
    tickets = make_tickets_at(
        "2021-12-31",
        "2021-12-31",
        "2022-01-01",
        "2022-12-01",
        "2022-12-02",
        "2022-12-03",
        "N/A",
    )
    assert_same_rows(
        answer(trends.monthly_growth, tickets=tickets),
        [
            (2021, 12, 2, None, None, 2),
            (2022, 1, 1, 0.5, None, 1),
            (2022, 2, 0, 0.0, None, 1),
            *((2022, month, 0, None, None, 1) for month in range(3, 12)),
            (2022, 12, 3, None, 1.5, 4),
        ],
    )


def test_weekday_hour_profile_uses_utc_and_excludes_date_only_values(answer):
    tickets = make_tickets_at(
        "2022-03-06T23:30:00-01:00", school_zone_ind=True, work_zone_ind=True
    )
    tickets += make_tickets_at(
        "2022-03-07 00:59:59",
        "2022-03-06 23:00:00",
        "2022-03-06 23:00:00",
        "2022-03-07",
    )
    rows = answer(trends.weekday_hour_profile, tickets=tickets)
    assert len(rows) == 168
    assert sorted(row for row in rows if any(row[2:])) == [
        (1, 0, 2, 1, 1),
        (7, 23, 2, 0, 0),
    ]


def test_top_payers_cleaned_selects_latest_version_before_validation(answer):
    later_delivery = parse_utc("2022-04-01")
    tickets = [
        *(ticket(id="resent"), ticket(id="resent")),
        *(ticket(id="tied"), ticket(id="tied", work_zone_ind=True)),
        *(
            ticket(id="spoiled"),
            ticket(
                id="spoiled", recorded_mph_over_limit=101, delivered_at=later_delivery
            ),
        ),
        *(ticket(id="undated", ticket_time="N/A"), ticket(id=None)),
    ]
    vehicles = [automobile(owner, "AAA-111") for owner in ("B", "A", "A", "stranger")]
    rows = answer(
        fees.top_payers_cleaned,
        tickets=tickets,
        automobiles=vehicles,
        people=list(map(person, "AAB")),
    )
    assert rows == [(1, "A", 90, 2), (2, "B", 90, 2)]


def test_revenue_rollup_totals_at_every_level(answer):
    tickets = make_tickets_at("2021-01-05", "2021-01-05", "N/A") + make_tickets_at(
        "2021-01-06", school_zone_ind=True
    )
    tickets += make_tickets_at("2022-02-01", school_zone_ind=True, work_zone_ind=True)
    assert_same_rows(
        answer(fees.fee_revenue_rollup, tickets=tickets),
        [
            ("zone", 2021, 1, "none", 2, 60),
            ("zone", 2021, 1, "school", 1, 60),
            ("zone", 2022, 2, "both", 1, 120),
            ("month", 2021, 1, None, 3, 120),
            ("month", 2022, 2, None, 1, 120),
            ("year", 2021, None, None, 3, 120),
            ("year", 2022, None, None, 1, 120),
            ("total", None, None, None, 4, 240),
        ],
    )


def test_cohorts_count_each_plate_once_per_quarter(answer):
    tickets = (
        make_tickets_at("2021-12-31", "2022-04-01", "2022-06-30", plate="A")
        + make_tickets_at("2021-10-01", plate="B") * 2
    )
    tickets += make_tickets_at("2022-05-01", "N/A", plate="a")
    assert_same_rows(
        answer(offenders.offender_cohorts, tickets=tickets),
        [
            (date(2021, 10, 1), 0, 2, 2, 1.0),
            (date(2021, 10, 1), 2, 1, 2, 0.5),
            (date(2022, 4, 1), 0, 1, 1, 1.0),
        ],
    )


def test_plate_is_counted_in_each_of_its_vehicle_groups(answer):
    vehicles = [
        automobile("A", "AAA-111", color="CRÈME ", year=2010),
        automobile("B", "AAA-111", color="crème", year=2019),
        automobile("A", "IDLE", color="Crème"),
        automobile("A", "AAA-111", color=None, year=2026),
        automobile("A", None),
    ]
    assert_same_rows(
        answer(
            offenders.ticket_rate_by_vehicle,
            tickets=[ticket()] * 3 + [ticket(id=None)],
            automobiles=vehicles,
        ),
        [(2010, "crème", 2, 1, 3, 1.5), (None, None, 1, 1, 3, 3.0)],
    )


def test_dedupe_people_merges_only_exact_duplicates_and_null_ids_never_conflict(answer):
    people = [
        person("A"),
        person("A"),
        person("B"),
        person("B", sex="f"),
        person(None),
        person(None),
    ]
    rows = answer(duplicates.dedupe_people, people=[*people, person(None, sex=None)])
    assert_same_rows(
        [(row[0], row[3], *row[9:]) for row in rows],
        [
            ("A", "F", 2, False),
            ("B", "F", 1, True),
            ("B", "f", 1, True),
            (None, "F", 2, False),
            (None, None, 1, False),
        ],
    )


def test_shared_name_report_ignores_case_and_padding_but_not_accents(answer):
    def make_named_person(person_id, first_name, **overrides):
        return person(person_id, first_name=first_name, last_name="Doe", **overrides)

    people = [
        make_named_person("a", "Élo"),
        make_named_person("B", " ÉLO ", date_of_birth=None),
        make_named_person("a", "élo"),
        make_named_person("C", "Elo"),
    ]
    people += [
        make_named_person("C", "Elo"),
        make_named_person(None, "Elo"),
        make_named_person("D", None),
        make_named_person("E", None),
    ]
    assert answer(duplicates.shared_name_report, people=people) == [
        ("élo", "doe", 2, 1, "B")
    ]


def test_duplicate_person_and_vehicle_rows_inflate_fees(answer):
    rows = answer(
        duplicates.duplicate_row_inflation,
        tickets=[ticket(), ticket(), ticket(id=None)],
        people=list(map(person, "AAABC")),
        automobiles=[automobile(owner, "AAA-111") for owner in "AABBCXX"],
    )
    assert_same_rows(rows, [("A", 3, 360, 60, 300), ("B", 1, 120, 60, 60)])


def test_duplicate_ticket_ids_are_classified_as_resend_or_conflict(answer):
    tickets = [
        ticket(id="", speed_limit=None),
        ticket(id="", speed_limit=None, delivered_at=parse_utc("2022-04-01")),
    ]
    tickets += [
        ticket(),
        ticket(),
        ticket(speed_limit=None),
        ticket(id="t1"),
        ticket(id=None),
        ticket(id=None),
    ]
    default_delivered_at = datetime(2022, 3, 4, 12)
    assert_same_rows(
        answer(duplicates.repeated_ticket_ids, tickets=tickets),
        [
            ("", 2, 1, "resend", default_delivered_at, datetime(2022, 4, 1)),
            ("T1", 3, 2, "conflict", default_delivered_at, default_delivered_at),
        ],
    )


def test_percentiles_interpolate_between_valid_readings(answer):
    tickets = [
        ticket(recorded_mph_over_limit=reading)
        for reading in (1, 1, 10, 100, 0, 101, None)
    ]
    assert_same_rows(
        answer(radar.reading_percentiles, tickets=[*tickets, ticket(speed_limit=0)]),
        [
            (30, False, False, 4, 28.0, 5.5, 59.5, 97.3),
            (0, False, False, 1, 12.0, 12.0, 12.0, 12.0),
        ],
    )
