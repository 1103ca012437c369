"""Tests for the ML jobs: holdout accuracy, data leakage and edge-case input."""

import logging
import math
import random
from datetime import date, timedelta

import numpy as np
import pytest

from citeflow.plans import models
from citeflow.plans.radar import officer_radar_calibration
from citeflow.plans.radar_faults import detect_faulty_radar_periods
from tests import odd_rows
from tests.building import ticket, write_tables
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    query_with_shared_sql,
    collect_rows,
)


def test_forecast_beats_mean_baseline(spark, medium_dir, caplog):
    counts = query_with_shared_sql(
        medium_dir, "SELECT year(day), month(day), count(*) FROM dated GROUP BY ALL"
    )
    train_mean = sum(count for year, _, count in counts if 2020 <= year <= 2022) / 36
    with caplog.at_level(logging.INFO, "citeflow"):
        forecast = collect_rows(models.forecast_monthly_tickets(spark, medium_dir))
    assert_same_rows(
        [row[:3] for row in forecast], [row for row in counts if row[0] == 2023]
    )
    mae = np.mean([abs(actual - predicted) for _, _, actual, predicted in forecast])
    assert mae < 0.75 * np.mean(
        [abs(actual - train_mean) for _, _, actual, _ in forecast]
    )
    assert f"{mae:.2f}" in caplog.text


def test_imputed_readings_beat_mean_baseline(spark, medium_dir):
    [(train_mean,)] = query_with_shared_sql(
        medium_dir,
        "SELECT avg(recorded_mph_over_limit) FROM dated WHERE is_plausible AND year(day) < 2023",
    )
    expected = query_with_shared_sql(
        medium_dir,
        """SELECT id, ticket_time, recorded_mph_over_limit FROM dated
        WHERE NOT is_plausible OR year(day) >= 2023""",
    )
    estimates = collect_rows(models.estimate_missing_readings(spark, medium_dir))
    assert_same_rows([row[:3] for row in estimates], expected)
    assert all(1 <= row[3] <= 100 for row in estimates)
    labeled = np.array(
        [row[2:] for row in estimates if row[2] is not None and 1 <= row[2] <= 100]
    )
    assert (
        np.abs(labeled[:, 0] - labeled[:, 1]).mean()
        < 0.9 * np.abs(labeled[:, 0] - train_mean).mean()
    )


def test_repeat_offence_risk_meets_auc_threshold(spark, medium_dir):
    expected = query_with_shared_sql(
        medium_dir,
        """SELECT license_plate, count(*) FILTER (year(day) BETWEEN 2020 AND 2022) AS past,
            bool_or(year(day) = 2023)
        FROM dated GROUP BY 1 HAVING past > 0""",
    )
    predictions = collect_rows(models.predict_repeat_offence(spark, medium_dir))
    assert_same_rows([row[:3] for row in predictions], expected)
    pos_scores, neg_scores = (
        np.array([row[3] for row in predictions if row[2] is label])
        for label in (True, False)
    )
    assert (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2 >= 0.65


@pytest.mark.parametrize(
    ("job", "key", "prediction"),
    [
        (models.forecast_monthly_tickets, ["month"], "forecast"),
        (models.predict_repeat_offence, ["license_plate"], "risk"),
        (models.estimate_missing_readings, ["id", "ticket_time"], "estimated_mph"),
    ],
)
def test_holdout_tickets_do_not_leak_into_predictions(
    spark, odd_dir, tmp_path, job, key, prediction
):
    holdout = [
        ticket(
            id="later",
            license_plate="PL-001",
            officer_id="P0",
            ticket_time="2023-05-05",
        )
    ] * 50
    extended_dir = write_tables(
        tmp_path, tickets=odd_rows.tables()["tickets"] + holdout
    )
    before, after = (
        collect_rows(job(spark, data_dir).select(*key, prediction))
        for data_dir in (odd_dir, extended_dir)
    )
    assert before and all(math.isfinite(row[-1]) and row[-1] >= 0 for row in before)
    assert_same_rows([row for row in after if row[0] != "later"], before)


def test_segmentation_converges_to_compact_clusters(spark, medium_dir):
    with pytest.raises(RuntimeError, match="not settled"):
        models.segment_drivers(spark, medium_dir, max_passes=2)
    assignments = collect_rows(models.segment_drivers(spark, medium_dir))
    expected = query_with_shared_sql(
        medium_dir,
        """SELECT license_plate, count(*) AS n, avg(recorded_mph_over_limit),
            avg(school_zone_ind::INT), avg(work_zone_ind::INT)
        FROM valid WHERE is_plausible GROUP BY 1 HAVING n >= 3""",
    )
    assert_same_rows([row[:5] for row in assignments], expected)
    features = np.array([(math.log(row[1]), *row[2:5]) for row in assignments])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row[5] for row in assignments])
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), labels].sum()
        <= 0.6 * (features**2).sum()
    )


def test_calibration_matches_closed_form_ridge_solution(spark, odd_dir):
    readings = (
        connect_duckdb(odd_dir)
        .sql("""SELECT officer_id, license_plate, recorded_mph_over_limit AS mph,
            mph - avg(mph) OVER (PARTITION BY speed_limit) AS y
        FROM tickets WHERE officer_id IS NOT NULL AND license_plate IS NOT NULL
            AND speed_limit IS NOT NULL AND mph BETWEEN 1 AND 100""")
        .fetchall()
    )
    officers, plates, mph, y = map(np.array, zip(*readings))
    officer_ids = sorted(set(officers))
    design = np.hstack(
        [officers[:, None] == officer_ids, plates[:, None] == sorted(set(plates))]
    ).astype(float)
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]), design.T @ y
    )
    expected = [
        (
            (officers == officer_id).sum(),
            mph[officers == officer_id].mean(),
            mph.mean() + effect,
        )
        for officer_id, effect in zip(officer_ids, effects)
    ]
    actual = sorted(collect_rows(officer_radar_calibration(spark, odd_dir)))
    assert [row[0] for row in actual] == officer_ids
    assert np.allclose([row[1:] for row in actual], expected, rtol=0, atol=1e-6)


def test_detects_injected_radar_faults_without_false_positives(spark, tmp_path):
    rng = random.Random(5)
    base_date = date(2022, 1, 1)
    # (officer ID, fault type, first day offset, last day offset, function that corrupts a reading)
    faults = [
        ("O1", "implausible", 20, 29, lambda mph: None),
        ("O1", "implausible", 60, 64, lambda mph: -mph),
        ("O2", "stuck", 40, 45, lambda mph: 21),
        ("O2", "stuck", 70, 75, lambda mph: 60),
        ("O3", "reads_high", 50, 69, lambda mph: mph + 10),
        ("O4", "reads_low", 10, 29, lambda mph: max(mph - 10, 1)),
    ]
    tickets = []
    for officer in (f"O{n}" for n in range(20)):
        for day in range(90):
            for limit in (25, 25, 25, 55, 55, 55):
                mph = (
                    None
                    if rng.random() < 0.02
                    else max(1, int(rng.gauss(14 + limit / 5, 4)))
                )
                for affected_officer, _, first_day, last_day, inject_fault in faults:
                    if (
                        mph
                        and affected_officer == officer
                        and first_day <= day <= last_day
                    ):
                        mph = inject_fault(mph)
                ticket_time = f"{base_date + timedelta(day)} 10:00:00"
                fields = {
                    "officer_id": officer,
                    "speed_limit": limit,
                    "ticket_time": ticket_time,
                }
                tickets.append(ticket(**fields, recorded_mph_over_limit=mph))
    periods_df = detect_faulty_radar_periods(
        spark, write_tables(tmp_path, tickets=tickets)
    )
    actual = sorted(
        collect_rows(periods_df.select("officer_id", "fault", "first_day", "last_day"))
    )
    assert [row[:2] for row in actual] == [fault[:2] for fault in faults]
    for (_, _, *detected_days), (_, _, *expected_offsets, _) in zip(actual, faults):
        assert [(day - base_date).days for day in detected_days] == pytest.approx(
            expected_offsets, abs=1
        )


@pytest.mark.parametrize(
    ("job", "rows_from_none", "rows_from_few"),
    [
        (models.forecast_monthly_tickets, 12, 12),
        (models.estimate_missing_readings, 0, 1),
        (models.predict_repeat_offence, 0, 1),
        (models.segment_drivers, 0, 1),
        (officer_radar_calibration, 0, 1),
        (detect_faulty_radar_periods, 0, 0),
    ],
)
def test_handles_empty_and_minimal_input(
    spark, empty_dir, tmp_path, job, rows_from_none, rows_from_few
):
    tickets = [
        ticket(ticket_time=time) for time in ("2021-01-01", "2021-01-01", "2023-01-01")
    ]
    assert job(spark, empty_dir).count() == rows_from_none
    rows = collect_rows(job(spark, write_tables(tmp_path, tickets=tickets)))
    assert len(rows) == rows_from_few
    assert all(value is not None and value == value for row in rows for value in row)
