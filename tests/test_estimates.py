"""Test that sketches and samples match the exact results within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from citeflow.plans import officers, sketches
from citeflow.sources.stored import StoredTable
from tests.building import ticket, write_tables
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    query_with_shared_sql,
    collect_rows,
)


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_plate_estimates_are_within_five_percent(spark, data_dir, tmp_path):
    exact_rows = query_with_shared_sql(
        data_dir,
        """SELECT year(day), month(day), count(*), count(DISTINCT license_plate) FROM dated
        GROUP BY ROLLUP (year(day), month(day)) HAVING count(*) > 0""",
    )
    estimates = collect_rows(
        sketches.approx_distinct_plates(spark, data_dir, output_dir=str(tmp_path))
    )
    assert_same_rows([row[:3] for row in estimates], [row[:3] for row in exact_rows])
    exact_counts = {row[:2]: row[3] for row in exact_rows}
    for year, month, _, estimate in estimates:
        assert abs(estimate - exact_counts[year, month]) <= max(
            2, 0.05 * exact_counts[year, month]
        )
    sketches_df = StoredTable(
        spark, f"{tmp_path}/plate_sketches", "sketch binary"
    ).read()
    assert sketches_df.count() == sum(month is not None for _, month in exact_counts)


def test_reading_quantile_rank_error_is_within_one_percent(spark, data_dir):
    readings = dict(
        connect_duckdb(data_dir)
        .sql(
            """SELECT officer_id, list_sort(list(recorded_mph_over_limit)) FROM tickets
            WHERE officer_id IS NOT NULL AND recorded_mph_over_limit IS NOT NULL GROUP BY 1"""
        )
        .fetchall()
    )
    estimates = collect_rows(sketches.approx_reading_quantiles(spark, data_dir))
    assert {row[:2] for row in estimates} == {
        (officer_id, len(values)) for officer_id, values in readings.items()
    }
    for officer_id, count, *quantiles in estimates:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in readings[officer_id]
            assert (
                bisect_left(readings[officer_id], value) / count <= probability + 0.01
            )
            assert (
                bisect_right(readings[officer_id], value) / count >= probability - 0.01
            )


def get_exact_plate_counts(data_dir) -> Counter:
    plates = connect_duckdb(data_dir).sql(
        "SELECT license_plate FROM tickets WHERE license_plate IS NOT NULL"
    )
    return Counter(plate for (plate,) in plates.fetchall())


def assert_finds_frequent_plates(spark, data_dir):
    exact_counts = get_exact_plate_counts(data_dir)
    total = exact_counts.total()
    estimates = collect_rows(sketches.approx_frequent_plates(spark, data_dir))
    assert {
        plate for plate, count in exact_counts.items() if count > 0.002 * total
    } <= {row[0] for row in estimates}
    for plate, estimate, reported_total in estimates:
        assert reported_total == total
        assert exact_counts[plate] >= 0.001 * total
        assert abs(estimate - exact_counts[plate]) <= 0.001 * total


def test_finds_all_frequent_plates(spark, data_dir):
    assert_finds_frequent_plates(spark, data_dir)


def test_finds_frequent_plates_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    plates = [str(n) if n % 2 else f"frequent {n % 440}" for n in range(100_000)]
    tickets = [ticket(license_plate=plate) for plate in plates]
    assert_finds_frequent_plates(spark, write_tables(tmp_path, tickets=tickets))


def test_plate_screening_has_no_false_negatives(spark, data_dir):
    registered = {
        plate
        for (plate,) in query_with_shared_sql(
            data_dir, "SELECT license_plate FROM automobiles"
        )
    }
    rows = collect_rows(sketches.approx_plate_screening(spark, data_dir))
    assert {plate: count for plate, count, _ in rows} == get_exact_plate_counts(
        data_dir
    )
    assert all(is_match for plate, _, is_match in rows if plate in registered)
    unregistered_results = [
        is_match for plate, _, is_match in rows if plate not in registered
    ]
    assert None not in unregistered_results
    assert sum(unregistered_results) <= max(3, 0.02 * len(unregistered_results))


OFFICER_TICKET_PAIRS_SQL = """SELECT officer_id, id,
        row_number() OVER (PARTITION BY officer_id ORDER BY min(delivered_at), id),
        count(*) OVER (PARTITION BY officer_id)
    FROM tickets WHERE officer_id IS NOT NULL AND id IS NOT NULL GROUP BY officer_id, id"""


def test_audit_sample_is_complete_weighted_and_uniform(spark, data_dir):
    population = {
        row[:2]: row[2:]
        for row in connect_duckdb(data_dir).sql(OFFICER_TICKET_PAIRS_SQL).fetchall()
    }
    sample = collect_rows(officers.audit_sample_per_officer(spark, data_dir))
    expected_sizes = {
        officer_id: min(20, total) for (officer_id, _), (_, total) in population.items()
    }
    assert (
        Counter(officer_id for officer_id, _ in {row[:2] for row in sample})
        == expected_sizes
    )
    assert len(sample) == sum(expected_sizes.values())
    in_first_half = []
    for officer_id, ticket_id, total, weight in sample:
        row_number, expected_total = population[officer_id, ticket_id]
        assert (total, weight) == (
            expected_total,
            expected_total / expected_sizes[officer_id],
        )
        if total > 40:
            in_first_half.append(row_number <= total / 2)
    assert abs(sum(in_first_half) - len(in_first_half) / 2) <= 4 * math.sqrt(
        len(in_first_half) / 4
    )


def test_audit_sample_ignores_row_order_and_duplicates(spark, tmp_path):
    tickets = [ticket(id=f"T{n}") for n in range(100)]
    baseline_dir = write_tables(tmp_path / "plain", tickets=tickets)
    reordered_dir = write_tables(
        tmp_path / "shuffled", tickets=tickets[::-1] + tickets[:30]
    )
    sample = set(collect_rows(officers.audit_sample_per_officer(spark, baseline_dir)))
    assert sample == set(
        collect_rows(officers.audit_sample_per_officer(spark, reordered_dir))
    )
    assert sample != set(
        collect_rows(officers.audit_sample_per_officer(spark, baseline_dir, seed=7))
    )
