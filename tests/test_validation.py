"""Tests for ticket validation rules, custom rules and data quality reports."""

import logging
from datetime import date

from pyspark.sql.functions import col

from citeflow.domain.tickets import checked
from citeflow.operators import rules
from citeflow.plans import quality, radar
from citeflow.policy import DEFAULT_POLICY, Policy
from citeflow.schemas import DELIVERED_TICKET_SCHEMA, TICKET_FIELDS
from tests.building import person, ticket, write_tables
from tests.comparing import collect_rows


def get_validation_errors(spark, tickets, policy=DEFAULT_POLICY) -> list[str]:
    rows = checked(
        spark.createDataFrame(tickets, DELIVERED_TICKET_SCHEMA), policy
    ).collect()
    assert all(row.is_valid == (row.validation_errors == "") for row in rows)
    return [row.validation_errors for row in rows]


def test_missing_plate_and_future_date_are_rejected(spark):
    tickets = [ticket(), ticket(license_plate=None), ticket(ticket_time="2026-01-01")]
    assert get_validation_errors(spark, tickets) == [
        "",
        "Missing license plate",
        "Invalid future date",
    ]


def test_error_messages_follow_rule_order(spark):
    all_null_ticket = ticket(**dict.fromkeys(TICKET_FIELDS))
    pre_2020_ticket = ticket(id=None, ticket_time="2019-12-31", work_zone_ind=None)
    assert get_validation_errors(spark, [all_null_ticket, pre_2020_ticket]) == [
        "Missing ticket ID, Missing license plate, Missing officer ID, Missing speed limit, "
        "Missing timestamp, Missing school zone indicator, Missing work zone indicator",
        "Missing ticket ID, Invalid year (before 2020), Missing work zone indicator",
    ]


def test_empty_strings_unparseable_timestamps_and_any_reading_pass_validation(spark):
    tickets = [
        ticket(id="", license_plate="", officer_id="", ticket_time=""),
        ticket(ticket_time="2023-02-30"),
        ticket(recorded_mph_over_limit=None),
        ticket(recorded_mph_over_limit=-5),
    ]
    assert get_validation_errors(spark, tickets) == [""] * 4


def test_year_bounds_use_utc_calendar_years(spark):
    timestamps = [
        "2020-01-01",
        "2019-12-31T22:30:00-05:00",
        "2024-12-31",
        "2024-12-31T21:00:00-05:00",
    ]
    tickets = [ticket(ticket_time=timestamp) for timestamp in timestamps]
    assert get_validation_errors(spark, tickets) == ["", "", "", "Invalid future date"]


def test_policy_configures_both_year_bounds(spark):
    tickets = [
        ticket(ticket_time=timestamp) for timestamp in ("2020-06-01", "2026-06-01")
    ]
    policy = Policy(first_year=2021, as_of=date(2026, 1, 1))
    assert get_validation_errors(spark, tickets, policy) == [
        "Invalid year (before 2021)",
        "",
    ]


def test_quality_score_rounds_half_to_even(spark):
    validation_rules = [rules.Rule("not first", col("id") > 0)]
    assert collect_rows(
        rules.summary(rules.count_violations(spark.range(32), validation_rules))
    ) == [(32, 1, 31, 3.12)]


def test_validation_logs_its_reports(spark, tmp_path, caplog):
    tickets = [ticket(), *[ticket(id=None)] * 6, ticket(id=None, speed_limit=None)]
    with caplog.at_level(logging.INFO, "citeflow"):
        quality.validate_tickets(spark, write_tables(tmp_path, tickets=tickets))
    summary, breakdown, sample = (
        message.splitlines()[2:] for message in caplog.messages
    )
    assert summary[0].split() == ["8", "1", "7", "12.5"]
    assert breakdown == ["Missing ticket ID    7", "Missing speed limit  1"]
    assert len(sample) == 5


def test_validate_registers_accepts_custom_rules(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, people=[person("a", sex="?"), person("b"), person("c", sex=None)]
    )
    custom_rules = [rules.Rule("odd_sex", ~col("sex").isin("F", "M"))]
    violation_counts_df = quality.validate_registers(
        spark, data_dir, people_rules=custom_rules
    )
    assert collect_rows(violation_counts_df.where("table_name = 'people'")) == [
        ("people", "odd_sex", 1, 3)
    ]


def test_radar_reading_bounds_are_configurable(spark, tmp_path):
    tickets = [
        ticket(id=str(mph), recorded_mph_over_limit=mph) for mph in (4, 5, 40, 41)
    ]
    flagged_df = radar.check_radar_readings(
        spark,
        write_tables(tmp_path, tickets=tickets),
        policy=Policy(min_reading=5, max_reading=40),
    )
    assert collect_rows(flagged_df.select("id", "reading_status")) == [
        ("4", "too_low"),
        ("41", "too_high"),
    ]
