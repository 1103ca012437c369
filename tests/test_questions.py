"""Tests for the top officer, top month, top payer and trend queries, on data small enough to verify by hand."""

import pytest

from citeflow.plans import fees, officers, relations, trends
from tests.building import automobile, person, ticket, write_tables
from tests.comparing import collect_rows


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    both_zones = {"school_zone_ind": True, "work_zone_ind": True}
    tickets = [
        *[ticket(officer_id="once", license_plate="A", ticket_time="2021-10-02")] * 3,
        *[ticket(officer_id="twice", license_plate="B", ticket_time="2021-02-02")] * 2,
        *[ticket(officer_id="lower", license_plate="C", ticket_time="junk")] * 5,
        ticket(
            officer_id="lower",
            license_plate="D",
            ticket_time="2020-02-02",
            **both_zones,
        ),
        ticket(
            officer_id="lower",
            license_plate="D",
            ticket_time="2020-02-03",
            school_zone_ind=None,
        ),
        ticket(officer_id=None, license_plate=None),
    ]
    shared_name = {"first_name": "Sam", "last_name": "Same"}
    people = [
        person("once", profession="Police Officer"),
        *[person("twice", profession="Police Officer")] * 2,
        person("lower", profession="Police officer"),
        person("two cars", **shared_name),
        person("one car", **shared_name),
    ]
    automobiles = [
        automobile("two cars", "A"),
        automobile("two cars", "B"),
        automobile("one car", "C"),
        automobile("stranger", "D"),
    ]
    data_dir = tmp_path_factory.mktemp("town")
    return write_tables(
        data_dir, tickets=tickets, people=people, automobiles=automobiles
    )


def test_duplicate_officer_doubles_count_and_profession_is_case_sensitive(spark, town):
    assert collect_rows(
        officers.top_officer(spark, town, k=5).select("officer_id", "ticket_count")
    ) == [
        ("twice", 4),
        ("once", 3),
    ]


def test_unparseable_timestamps_are_ranked_as_null_month(spark, town):
    assert collect_rows(trends.top_months(spark, town)) == [
        (1, None, None, None, 5),
        (2, "202110", 2021, 10, 3),
        (3, "20212", 2021, 2, 2),
    ]


def test_top_payers_sums_fees_across_vehicles_and_breaks_ties_by_lowest_id(spark, town):
    assert collect_rows(fees.top_payers(spark, town)) == [
        (1, "one car", "Sam", "Same", 150, 5),
        (2, "two cars", "Sam", "Same", 150, 5),
    ]


def test_top_payers_by_name_groups_people_with_same_name(spark, town):
    assert collect_rows(fees.top_payers_by_name(spark, town)) == [
        (1, "sam", "same", 2, 300, 10)
    ]


def test_trends_are_sorted_in_calendar_order(spark, town):
    assert collect_rows(trends.yearly_trend(spark, town)) == [
        (2020, 1),
        (2021, 5),
        (None, 5),
    ]
    assert collect_rows(trends.seasonal_trend(spark, town)) == [
        ("Feb", 2, 3),
        ("Oct", 10, 3),
        (None, None, 5),
    ]
    assert collect_rows(trends.monthly_timeline(spark, town)) == [
        (2020, 2, 1),
        (2021, 2, 2),
        (2021, 10, 3),
        (None, None, 5),
    ]


def test_null_foreign_key_counts_as_one_unmatched_key(spark, town):
    audit_df = relations.audit_ticket_keys(spark, town)
    assert sorted(collect_rows(audit_df)) == [("officer", 4, 2, 2), ("plate", 5, 4, 1)]


def test_daily_count_equal_to_threshold_is_not_a_spike(spark, tmp_path):
    # The first 28 days alternate between 1 and 3 tickets: mean 2, standard deviation 1, threshold 5.
    counts = [1, 3] * 14 + [5, 40]
    tickets = [
        ticket(ticket_time=f"2022-01-{day:02d}")
        for day, count in enumerate(counts, start=1)
        for _ in range(count)
    ]
    spikes_df = trends.daily_ticket_spikes(
        spark, write_tables(tmp_path, tickets=tickets)
    )
    daily_rows = sorted(collect_rows(spikes_df))
    assert daily_rows[28][1:] == (5, 2.0, 1.0, False)
    assert [is_spike for *_, is_spike in daily_rows] == [False] * 29 + [True]
