"""Tests for stored tables and the shared workspace directory."""

import logging
import re
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, raise_error

from citeflow.domain import tickets
from citeflow.operators.versions import compute_upsert_changes
from citeflow.plans import fees, merges, quality
from citeflow.sources import filesystem, workspace
from citeflow.sources.stored import StoredTable, open_table, overwrite_table
from tests.building import (
    append_rows,
    automobile,
    person,
    make_raw_file_rows,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.measuring import get_plan_metric

SCHEMA = "key string, value int"


def create_df(spark, *rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_unwritten_table_is_empty(spark, tmp_path):
    assert collect_rows(StoredTable(spark, f"{tmp_path}/table", SCHEMA).read()) == []


def test_apply_is_idempotent_per_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    for version, value in ((1, 1), (1, 99), (2, 2)):
        table.apply(create_df(spark, ("a", value)), version)
    assert_same_rows(collect_rows(table.read()), [("a", 1), ("a", 2)])


def test_apply_upserts_by_key_across_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=3)
    table.seed(create_df(spark, ("kept", 0), (None, 0), ("a", 0)))
    table.seed(create_df(spark, ("ignored", 0)))
    for version in range(1, 6):
        table.apply(
            create_df(spark, ("a", version), (None, version), (str(version), None)),
            version,
        )
        inserted_rows = [(str(n), None) for n in range(1, version + 1)]
        assert_same_rows(
            collect_rows(table.read()),
            [("kept", 0), (None, version), ("a", version), *inserted_rows],
        )
    assert len(list(tmp_path.glob("*-snapshot-*"))) == 2


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    overwrite_table(create_df(spark, ("a", 1)), str(tmp_path))
    failing_df = create_df(spark, ("b", 2)).withColumn(
        "value", raise_error(lit("lost")).cast("int")
    )
    with pytest.raises(PySparkException):
        overwrite_table(failing_df, str(tmp_path))
    assert collect_rows(StoredTable(spark, str(tmp_path), SCHEMA).read()) == [("a", 1)]
    assert collect_rows(overwrite_table(create_df(spark, ("c", 3)), str(tmp_path))) == [
        ("c", 3)
    ]


@pytest.mark.parametrize(
    "job",
    [
        quality.quarantine_invalid_tickets,
        quality.publish_valid_tickets,
        fees.owner_fee_ledger,
        merges.merge_people_files,
        merges.merge_automobile_files,
        merges.ticket_version_history,
    ],
)
def test_job_is_idempotent(spark, odd_dir, tmp_path, job):
    first_run_rows = collect_rows(job(spark, odd_dir, output_dir=str(tmp_path)))
    assert first_run_rows
    assert_same_rows(
        collect_rows(job(spark, odd_dir, output_dir=str(tmp_path))), first_run_rows
    )


def test_valid_tickets_are_partitioned_by_year_and_month(spark, odd_dir, tmp_path):
    quality.publish_valid_tickets(spark, odd_dir, output_dir=str(tmp_path))
    assert list(tmp_path.glob("valid_tickets/*/year=2024/month=5/*.parquet"))


def test_late_arriving_file_does_not_overwrite_newer_records(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        people=[person("1"), person(None)],
        people_files=make_raw_file_rows(
            {"2024_people_2.csv": "header\n1|Newer\n|No id"}
        ),
    )
    output_dir = str(tmp_path / "out")
    merges.merge_people_files(spark, data_dir, output_dir=output_dir)
    append_rows(
        data_dir,
        "people_files",
        make_raw_file_rows({"2023_people_1.csv": "header\n1|Older\n2|New"}),
    )
    merged_df = merges.merge_people_files(spark, data_dir, output_dir=output_dir)
    assert_same_rows(
        collect_rows(merged_df.select("id", "first_name", "change")),
        [("1", "Newer", "updated"), ("2", "New", "inserted")],
    )
    quarantine_table = StoredTable(
        spark, f"{output_dir}/quarantine", "first_name string"
    )
    assert_same_rows(
        collect_rows(quarantine_table.read()), [("First None",), ("No id",)]
    )


def test_merge_distinguishes_owner_changes_from_plate_changes(spark, tmp_path):
    def make_xml_record(owner_id, plate, vin):
        fields = (
            f"<person_id>{owner_id}</person_id><license_plate>{plate}</license_plate>"
        )
        return f"<automobile>{fields}<vin>{vin}</vin></automobile>"

    document = make_xml_record("buyer", "A", "sold") + make_xml_record(
        "keeper", "Z", "replated"
    )
    data_dir = write_tables(
        tmp_path,
        automobiles=[
            automobile("seller", "A", vin="sold"),
            automobile("keeper", "B", vin="replated"),
        ],
        automobile_files=make_raw_file_rows(
            {"1_automobiles_1.xml": document + make_xml_record("x", "C", "new")}
        ),
    )
    merged_df = merges.merge_automobile_files(spark, data_dir)
    assert_same_rows(
        collect_rows(
            merged_df.select("vin", "is_new", "owner_changed", "plate_changed")
        ),
        [
            ("sold", False, True, False),
            ("replated", False, False, True),
            ("new", True, False, False),
        ],
    )


def test_incremental_merges_match_full_merge(spark, tmp_path):
    batches = [
        {"1_people_1.csv": "header\n1|Changed\n3|New\n|No id"},
        {"2_people_2.csv": "header\n1|Changed\n3|New\n2|Changed"},
        {
            "3_people_3.csv": "header\n2|First 2|Last 2|F|||Baker|Example Ltd|1980-05-06\n|No id either"
        },
    ]
    people = [person("1"), person("2"), person("4")]
    output_dir = str(tmp_path / "out")
    for i, files in enumerate(batches):
        # Each directory holds only the new files and, after the first batch, a modified copy of a processed file.
        processed = (
            {"1_people_1.csv": "header\n9|Not parsed again\n|Nor this"} if i else {}
        )
        data_dir = write_tables(
            tmp_path / str(i),
            people=people,
            people_files=make_raw_file_rows(files | processed),
        )
        incremental_df = merges.merge_people_files(
            spark, data_dir, output_dir=output_dir
        )
    all_files = make_raw_file_rows(
        {name: text for files in batches for name, text in files.items()}
    )
    full_merge_df = merges.merge_people_files(
        spark, write_tables(tmp_path / "all", people=people, people_files=all_files)
    )
    assert_same_rows(collect_rows(incremental_df), collect_rows(full_merge_df))
    assert dict(collect_rows(incremental_df.select("id", "change"))) == {
        "1": "updated",
        "2": "unchanged",
        "3": "inserted",
        "4": "unchanged",
    }
    quarantined_df = open_table(spark, f"{output_dir}/quarantine").read()
    assert sorted(row.first_name for row in quarantined_df.collect()) == [
        "No id",
        "No id either",
    ]


def test_table_opened_by_path_retains_its_key(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.seed(create_df(spark, ("a", 1), ("b", 1)))
    table.apply(create_df(spark, ("a", 2)), 1)
    reopened = open_table(spark, str(tmp_path))
    for df in (
        reopened.read(),
        StoredTable(spark, str(tmp_path), SCHEMA).read(),
        spark.read.parquet(reopened.compact()),
    ):
        assert_same_rows(collect_rows(df), [("a", 2), ("b", 1)])


def test_published_path_reads_as_parquet_without_duplicates(
    spark, odd_dir, tmp_path, caplog
):
    for _ in range(2):
        caplog.clear()
        with caplog.at_level(logging.INFO, "citeflow"):
            quality.publish_valid_tickets(spark, odd_dir, output_dir=str(tmp_path))
    path = re.search(r"Published (\S+/valid_tickets/\S+)", caplog.text)[1]
    assert (
        spark.read.parquet(path).count()
        == quality.valid_tickets(spark, odd_dir).count()
    )


@pytest.mark.parametrize("key", [(), ("key",)])
def test_small_changes_are_compacted_without_rewriting_snapshot(spark, tmp_path, key):
    table = StoredTable(spark, str(tmp_path), SCHEMA, key, compact_after=2)
    table.seed(spark.range(50_000).selectExpr("string(id) AS key", "0 AS value"))
    for version in range(1, 5):
        table.apply(create_df(spark, ("7", version)).coalesce(1), version)
    assert (
        len(table._live_parts()) == 2 and len(list(tmp_path.glob("*-snapshot-*"))) == 1
    )
    assert sorted(row.value for row in table.read().where("key = '7'").collect()) == (
        [4] if key else [0, 1, 2, 3, 4]
    )


@pytest.mark.parametrize(
    ("session_name", "shuffles"), [("spark", 0), ("strained_spark", 1)]
)
def test_lookup_shuffles_stored_rows_at_most_once(
    request, tmp_path, session_name, shuffles
):
    session = request.getfixturevalue(session_name)
    table = StoredTable(session, str(tmp_path), SCHEMA, ["key"])
    table.seed(create_df(session, ("a", 0), ("b", 0), (None, 0)))
    table.apply(create_df(session, ("a", 1), ("c", 1)), 1)
    matched_df = table.matching(
        workspace.materialize(create_df(session, ("a", 9), (None, 9), ("d", 9)))
    )
    join_node = next(
        node
        for node in get_leftmost_plan_nodes(matched_df)
        if node.nodeName().endswith("Join")
    )
    assert (
        sum(
            node.nodeName() == "Exchange" for node in get_leftmost_plan_nodes(join_node)
        )
        == shuffles
    )
    assert_same_rows(collect_rows(matched_df), [("a", 1), (None, 0)])


def assert_rows_with_minimal_shuffle(df, expected):
    """Assert that ``df`` has the expected rows and shuffles under 10% of the input (2,000 rows of 1,000 characters)."""
    assert_same_rows(map(tuple, df.collect()), expected)
    assert sum(get_plan_metric(df, "Exchange", "dataSize")) < 200_000


def test_small_upsert_shuffles_few_stored_rows(strained_spark, tmp_path):
    schema = "key string, value string"
    existing = {
        key: str(key).ljust(1_000, ".") for key in (None, "", *map(str, range(1_998)))
    }
    changes = {None: "changed", "7": None, "new": "added"}
    table = StoredTable(strained_spark, str(tmp_path), schema, ["key"])
    table.seed(strained_spark.createDataFrame(existing.items(), schema))
    table.apply(strained_spark.createDataFrame(changes.items(), schema), 1)
    assert_rows_with_minimal_shuffle(table.read(), (existing | changes).items())
    lookup_df = create_df(
        strained_spark, (None, 0), ("", 0), ("7", 0), ("7", 1), ("unknown", 0)
    )
    assert_rows_with_minimal_shuffle(
        table.matching(lookup_df), [(None, "changed"), ("", existing[""]), ("7", None)]
    )


def test_lookup_matches_keys_of_different_type(strained_spark, tmp_path):
    table = StoredTable(strained_spark, str(tmp_path), SCHEMA, ["value"])
    table.seed(create_df(strained_spark, ("a", 1), ("b", 2)))
    assert collect_rows(table.matching(strained_spark.range(2).toDF("value"))) == [
        ("a", 1)
    ]


def test_upsert_changes_include_only_new_keys_and_higher_ranked_rows(strained_spark):
    schema = "key string, value int, time int"
    existing = [
        (None, 1, 1),
        ("", None, 1),
        ("same", None, None),
        ("newer", 1, 2),
        ("tied", 1, 1),
        ("other", 1, 1),
    ]
    incoming = [
        (None, None, 2),
        ("", 0, 1),
        ("same", None, None),
        ("newer", 9, 1),
        ("tied", None, 1),
        ("new", 1, None),
    ]
    dfs = (
        strained_spark.createDataFrame(rows, schema)
        for rows in (existing, incoming * 2)
    )
    assert {
        key: rows
        for key, *rows in compute_upsert_changes(*dfs, "key", "time").collect()
    } == {
        None: [(1, None, 1), (2, None, None)],
        "": [(1, "", None), (1, "", 0)],
        "new": [None, (None, "new", 1)],
    }


def test_deduplication_does_not_shuffle_unique_tickets(strained_spark):
    unique_rows = [(str(n), str(n).ljust(1_000, "."), 1) for n in range(2_000)]
    duplicate_rows = [("resent", "same", 1)] * 2 + [
        ("corrected", "old", 1),
        ("corrected", None, 2),
        (None, "no id", 1),
    ]
    df = strained_spark.createDataFrame(
        unique_rows + duplicate_rows, "id string, note string, delivered_at int"
    )
    assert_rows_with_minimal_shuffle(
        tickets.get_latest_tickets(df),
        [*unique_rows, ("resent", "same", 1), ("corrected", None, 2)],
    )


def get_leftmost_plan_nodes(root):
    """Yield the leftmost physical plan nodes, from a DataFrame or plan node down to its first scan."""
    node = (
        root._jdf.queryExecution().executedPlan().initialPlan()
        if isinstance(root, DataFrame)
        else root
    )
    yield node
    while node.children().nonEmpty():
        node = node.children().head()
        yield node


def make_stub_session(master: str, checkpoint_dir: str | None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf=SimpleNamespace(get=lambda *_: checkpoint_dir)
    )


def test_cluster_requires_configured_shared_directory():
    assert (
        workspace.shared_folder(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(make_stub_session("yarn", None))


def test_read_skips_superseded_versions(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    accessed_versions = []
    for value in range(4):
        table.replace(create_df(spark, ("a", value)))
    table.apply(create_df(spark, ("b", 4)), 4)

    def spy_exists(session, path, original_exists=filesystem.exists):
        accessed_versions.append(int(re.search(r"/(\d{10})-", path)[1]))
        return original_exists(session, path)

    monkeypatch.setattr(filesystem, "exists", spy_exists)
    assert_same_rows(collect_rows(table.read()), [("a", 3), ("b", 4)])
    assert accessed_versions == [4, 3]
