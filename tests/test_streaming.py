"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from citeflow import catalog
from citeflow.sources.stored import StoredTable, open_table
from citeflow.streaming import alerts, corrections, loading, totals
from tests import odd_rows
from tests.building import append_rows, make_batch, ticket, parse_utc, write_tables
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    query_with_shared_sql,
    collect_rows,
)
from tests.measuring import count_rows_read

TABLE_BY_STREAMING_JOB = {
    loading.stream_load_ticket_files: "ticket_files",
    loading.stream_dedupe_tickets: "tickets",
    totals.stream_monthly_totals: "ticket_batches",
    totals.stream_hourly_counts: "tickets",
    totals.stream_top_payers: "ticket_batches",
    alerts.stream_quality_monitor: "tickets",
    alerts.stream_radar_alerts: "tickets",
    alerts.stream_third_ticket_alerts: "tickets",
    corrections.upsert_ticket_batches: "ticket_batches",
    corrections.refresh_monthly_totals: "ticket_batches",
}


def delete_last_checkpoint_commits(output_dir: Path) -> None:
    """Simulate a crash after the job writes its tables but before Spark commits the micro-batch."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_in_instalments(session, job, folder: Path) -> None:
    tables = odd_rows.tables()
    source_table = TABLE_BY_STREAMING_JOB[job]
    rows = tables.pop(source_table)
    random.Random(4).shuffle(rows)
    data_dir = write_tables(folder / "data", **tables, **{source_table: rows[0::3]})
    options = {"output_dir": str(folder / "out"), "files_per_batch": 1}
    job(session, data_dir, **options)

    delete_last_checkpoint_commits(folder / "out")
    append_rows(data_dir, source_table, rows[1::3])
    append_rows(data_dir, source_table, rows[2::3])
    job(session, data_dir, **options)
    assert_matches_sql(job(session, data_dir, **options), job, data_dir)


@pytest.fixture(scope="module")
def instalment_runs(spark, tmp_path_factory):
    def submit_job(pool, job):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "2")
        return pool.submit(
            run_in_instalments, session, job, tmp_path_factory.mktemp("stream")
        )

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {job: submit_job(pool, job) for job in TABLE_BY_STREAMING_JOB}


def test_all_streaming_jobs_are_covered():
    streaming_jobs = {
        job
        for job in catalog.discover_jobs().values()
        if ".streaming." in job.__module__
    }
    assert streaming_jobs == set(TABLE_BY_STREAMING_JOB)


@pytest.mark.parametrize("job", TABLE_BY_STREAMING_JOB)
def test_restart_does_not_lose_or_duplicate_input(instalment_runs, job):
    instalment_runs[job].result()


def test_retraction_is_applied_once_after_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    correction = ticket(ticket_time="2022-04-04", school_zone_ind=True)
    data_dir = write_tables(
        tmp_path / "data",
        tickets=[ticket()],
        ticket_batches=[make_batch(1, "2024-01-01", [correction])],
    )
    original_apply = StoredTable.apply

    def fail_on_tickets(table, changes, version):
        if table.path.endswith("/tickets"):
            raise OSError("the cluster went away")
        original_apply(table, changes, version)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "apply", fail_on_tickets)
        corrections.refresh_monthly_totals(
            spark, data_dir, output_dir=str(tmp_path / "out")
        )
    totals_df = corrections.refresh_monthly_totals(
        spark, data_dir, output_dir=str(tmp_path / "out")
    )
    assert_same_rows(
        collect_rows(totals_df), [(2022, 3, 1, 30, 0, 0), (2022, 4, 0, 0, 1, 60)]
    )


def test_batch_is_scanned_only_for_quarantine_prefilter_and_merge(
    strained_spark, tmp_path, monkeypatch
):
    new_tickets = [ticket(id=str(i)) for i in range(994)]
    edge_cases = [
        None,
        ticket(id=None),
        ticket(id=""),
        ticket(id="newer"),
        ticket(speed_limit=None),
        ticket(speed_limit=5),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        tickets=[
            ticket(),
            ticket(),
            ticket(id=None),
            ticket(id="newer", delivered_at=parse_utc("2025-01-01")),
        ],
        ticket_batches=[
            make_batch(1, "2024-01-01", new_tickets + edge_cases),
            make_batch(2, "2024-01-01", None),
        ],
    )
    original_apply = StoredTable.apply
    read_counts = []

    def apply_and_count(table, changes, version):
        read_counts.append(
            count_rows_read(
                table.spark, lambda: original_apply(table, changes, version)
            )
        )

    monkeypatch.setattr(StoredTable, "apply", apply_and_count)
    merged_df = corrections.upsert_ticket_batches(
        strained_spark, data_dir, output_dir=f"{tmp_path}/out"
    )
    assert_matches_sql(merged_df, corrections.upsert_ticket_batches, data_dir)
    assert open_table(strained_spark, f"{tmp_path}/out/quarantine").read().count() == 3
    assert sum(read_counts) // len(new_tickets + edge_cases) == 3


def test_late_arriving_valid_readings_clear_alerts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", tickets=[ticket(recorded_mph_over_limit=None)] * 5
    )
    output_dir = str(tmp_path / "out")
    assert (
        alerts.stream_radar_alerts(spark, data_dir, output_dir=output_dir).count() == 7
    )
    append_rows(
        data_dir, "tickets", [ticket(delivered_at=parse_utc("2022-03-05 00:00"))] * 5
    )
    remaining_alerts_df = alerts.stream_radar_alerts(
        spark, data_dir, output_dir=output_dir
    )
    assert collect_rows(remaining_alerts_df) == [
        ("O1", parse_utc("2022-02-26").replace(tzinfo=None), 5, 5)
    ]


def test_side_outputs_contain_late_and_quarantined_tickets(spark, odd_dir, tmp_path):
    totals.stream_hourly_counts(spark, odd_dir, output_dir=f"{tmp_path}/hourly")
    late_tickets_table = StoredTable(
        spark, f"{tmp_path}/hourly/late_tickets", "id string, ticket_time string"
    )
    assert_same_rows(
        collect_rows(late_tickets_table.read()),
        query_with_shared_sql(
            odd_dir,
            "SELECT id, ticket_time FROM dated WHERE has_clock AND delivered_at > issued_at + INTERVAL 1 DAY",
        ),
    )
    corrections.upsert_ticket_batches(spark, odd_dir, output_dir=f"{tmp_path}/upsert")
    quarantine_table = StoredTable(
        spark, f"{tmp_path}/upsert/quarantine", "ticket_time string"
    )
    assert_same_rows(
        collect_rows(quarantine_table.read()),
        query_with_shared_sql(
            odd_dir, "SELECT ticket_time FROM loaded_and_later WHERE id IS NULL"
        ),
    )
