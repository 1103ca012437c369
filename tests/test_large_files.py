"""Files split across tasks give the same results as whole-file reads. All inputs are synthetic; some are malformed."""

import json
import random
from itertools import accumulate

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from citeflow.operators.scans import compute_entry_states
from citeflow.plans import ingest
from citeflow.sources import json_parts, numbering, people_csv, ticket_json
from citeflow.sources.automobile_xml import AUTOMOBILE_RECORDS
from citeflow.sources.stored import StoredTable, open_table
from citeflow.streaming.loading import stream_load_ticket_files
from citeflow.streaming.runner import for_each_batch
from tests.building import make_raw_file_rows, ticket, write_raw_files, write_tables
from tests.comparing import assert_same_rows, collect_rows

SPLIT_BYTES = 3001


@pytest.fixture(scope="module")
def splitting(spark):
    """Return a Spark session that splits files of a few kilobytes into multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(SPLIT_BYTES))
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.files.maxPartitionNum", "12")
    return session


def generate_people_csv(seed, header, line_sep):
    rng = random.Random(seed)
    templates = [
        "",
        " \t",
        header,
        "{}|short",
        '{}|"Zoë | Jr"|b|F|1 Way|007|Cook|Co|1980-01-02',
        "{}" + "|x" * 11,
    ]
    return line_sep.join(
        [header, *(rng.choice(templates).format(i) for i in range(600))]
    )


def generate_automobiles_xml(seed, count):
    rng = random.Random(seed)
    ignored_record = "<automobile><vin>hidden</vin></automobile>"
    templates = [
        *["<automobile><vin>{}</vin><color>crème</color></automobile>\n"] * 4,
        '<automobile kind="a>b"/>',
        "<automobile><vin>{} never closed</vin>",
        "<automobile><automobile_kind>van</automobile_kind><vin>{}</vin></automobile >",
        f"<automobile><vin>{{}}</vin><!-- {ignored_record * 3} ]]> --><year>1999</year></automobile>",
        f"<automobile><vin>{{}}</vin><color><![CDATA[<!-- {ignored_record * 2}]]></color></automobile>",
        f"<!-- <![CDATA[ {ignored_record * 2} -->",
        f"<![CDATA[ --> {ignored_record} ]]>",
        " --> ]]> <!----> ",
    ]
    return "<automobiles>" + "".join(
        rng.choice(templates).format(i) for i in range(count)
    )


def generate_tickets_json(seed, indent):
    rng = random.Random(seed)

    def generate_elements(count):
        edge_cases = [
            None,
            7,
            "}, {",
            [{}, {}],
            {},
            {"id": '\\"}, {"é\\'},
            {"id": "deep", "device": [{"a": 1}, {"a": 2.5}]},
        ]
        return [
            rng.choice([*edge_cases, *[{"id": str(n), "speed_limit": n}] * 9])
            for n in range(count)
        ]

    nested_tickets = {"speeding_tickets": generate_elements(30)}
    document = {
        "notices": generate_elements(60),
        "meta": nested_tickets,
        "speeding_tickets": generate_elements(300),
        "later": generate_elements(60),
    }
    return json.dumps(document, indent=indent, ensure_ascii=False)


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory):
    """Write the same inputs as raw files and as archive tables, and return both directories."""
    people = {
        "1_people_1.csv": generate_people_csv(
            1, "id|first_name|last_name|sex|address|phone|profession|company|born", "\n"
        ),
        "2_people_2.csv": generate_people_csv(2, ' "ID" | "Other" ', "\r\n"),
        "3_people_3.csv": generate_people_csv(3, "", "\n"),
        "4_people_4.csv": f"id|{'wide ' * SPLIT_BYTES}\n1|2",
        "5_people_5.csv": "id|small\n1|2",
        "6_people_6.csv": "",
    }
    automobiles = {
        "1_automobiles_1.xml": '<?xml version="1.0"?><!-- checked -->'
        + generate_automobiles_xml(1, 900),
        "2_automobiles_2.xml": generate_automobiles_xml(2, 200).removeprefix(
            "<automobiles>"
        )
        + "<!-- <automobile/>",
        "3_automobiles_3.xml": generate_automobiles_xml(3, 5),
    }
    tickets = {
        "speeding_tickets_1.json": generate_tickets_json(1, None),
        "speeding_tickets_2.json": generate_tickets_json(2, 1),
        "speeding_tickets_3.json": generate_tickets_json(3, None)[:8000],
        "speeding_tickets_4.json": generate_tickets_json(4, None)[:-1],
        "speeding_tickets_5.json": '{"speeding_tickets": [{"id": "small"}]}',
        "speeding_tickets_6.json": generate_tickets_json(6, None) + "{",
        "speeding_tickets_7.json": generate_tickets_json(7, None).replace(
            "speeding_tickets", "parking_tickets"
        ),
        "speeding_tickets_8.json": "",
        "speeding_tickets_9.json.tmp": generate_tickets_json(9, None),
    }
    files = {
        "people_files": people,
        "automobile_files": automobiles,
        "ticket_files": tickets,
    }
    archives = {name: make_raw_file_rows(contents) for name, contents in files.items()}
    raw_dir = write_raw_files(
        tmp_path_factory.mktemp("folder"), people | automobiles | tickets
    )
    return raw_dir, write_tables(tmp_path_factory.mktemp("archive"), **archives)


@pytest.mark.parametrize(
    "job",
    [
        ingest.people_file_columns,
        ingest.audit_people_files,
        ingest.load_people_csv,
        ingest.load_automobiles_xml,
        ingest.load_registers_by_header,
        ingest.load_tickets_json,
        ingest.salvage_ticket_files,
        ingest.discover_ticket_schema,
        ingest.audit_ticket_files,
        ingest.list_file_damage,
        stream_load_ticket_files,
    ],
)
def test_split_reads_match_archive_reads(
    spark, splitting, deliveries, job, monkeypatch
):
    monkeypatch.setattr(numbering, "_STRETCH", 64)
    monkeypatch.setattr(json_parts, "_ELEMENTS_PER_PART", 7)
    raw_dir, archive_dir = deliveries
    assert_same_rows(
        collect_rows(job(splitting, raw_dir)), collect_rows(job(spark, archive_dir))
    )


def test_header_and_record_numbers_propagate_across_partitions(splitting, tmp_path):
    raw_dir = write_raw_files(
        tmp_path, {"1_people_1.csv": "\n\n".join([' "No" ', *map(str, range(1, 5001))])}
    )
    lines = (
        people_csv.read_lines(splitting, raw_dir)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted((row.record, row.names, row.line) for row in lines) == [
        (n, ["No"], str(n)) for n in range(1, 5001)
    ]
    assert len({row.task for row in lines}) > 3


@pytest.mark.parametrize("job", [ingest.people_file_columns, ingest.audit_people_files])
def test_only_small_files_are_read_whole(splitting, deliveries, job, capsys):
    job(splitting, deliveries[0]).explain("formatted")
    assert f"<= {SPLIT_BYTES})" in capsys.readouterr().out


def test_row_size_is_bounded_for_long_comments_and_unterminated_cdata(
    splitting, tmp_path
):
    vehicles = "".join(f"<automobile><vin>{n}</vin></automobile>" for n in range(500))
    content = (
        f"<!-- {vehicles} --><automobiles>{vehicles}<![CDATA[{vehicles}]]>"
        f"<automobile><!-- {vehicles} --><vin>500</vin></automobile><automobile><vin><![CDATA[{vehicles}"
    )
    chunks_df = AUTOMOBILE_RECORDS.read_pieces(
        splitting, write_raw_files(tmp_path, {"1_automobiles_1.xml": content})
    )
    rows = chunks_df.select(
        F.length("content"),
        spark_partition_id(),
        AUTOMOBILE_RECORDS.within(col("content")),
    ).collect()
    lengths, partition_ids, elements = zip(*rows)
    assert max(lengths) < 200 and len(set(partition_ids)) > 1
    assert sum(map(len, elements)) == 501


def test_ticket_file_is_chunked_and_one_malformed_chunk_marks_it_corrupt(
    splitting, tmp_path
):
    valid_json = json.dumps(
        {"speeding_tickets": [{"id": f"{n:05d}"} for n in range(30_000)]}
    )
    contents = {
        "speeding_tickets_1.json": valid_json,
        "speeding_tickets_2.json": valid_json.replace('"01234"', "oops"),
    }
    _, chunks_df = ticket_json.read_documents(
        splitting, write_raw_files(tmp_path, contents)
    )
    file_stats_df = chunks_df.groupBy("file_name", "is_whole").agg(
        F.count("*"), F.max(F.length("content")) < 1_250
    )
    assert sorted(collect_rows(file_stats_df)) == [
        (name, text is valid_json, 469, True) for name, text in contents.items()
    ]


def test_large_corrupt_file_can_be_reassembled_from_quarantined_chunks(
    splitting, tmp_path, monkeypatch
):
    monkeypatch.setattr(json_parts, "_ELEMENTS_PER_PART", 7)
    large_files = {
        "speeding_tickets_1.json": generate_tickets_json(1, 1)[:-9],
        "speeding_tickets_2.json": generate_tickets_json(2, 1) + "{",
    }
    raw_dir = write_raw_files(tmp_path, {**large_files, "speeding_tickets_3.json": "{"})
    ingest.audit_ticket_files(splitting, raw_dir, output_dir=f"{raw_dir}/out")
    files, chunks = (
        sorted(collect_rows(open_table(splitting, f"{raw_dir}/out/{name}").read()))
        for name in ("corrupt_files", "corrupt_file_parts")
    )
    assert files == [
        *((name, None) for name in large_files),
        ("speeding_tickets_3.json", "{"),
    ]
    assert {
        name: "".join(text for file_name, _, text in chunks if file_name == name)
        for name in large_files
    } == large_files
    assert max(len(text) for *_, text in chunks) < SPLIT_BYTES


def test_audit_handles_directory_with_only_temp_files(splitting, tmp_path):
    raw_dir = write_raw_files(
        tmp_path, {"speeding_tickets_1.json.tmp": generate_tickets_json(1, None)}
    )
    assert collect_rows(ingest.audit_ticket_files(splitting, raw_dir)) == [
        ("speeding_tickets_1.json.tmp", "skipped", 0)
    ]


def test_byte_order_mark_is_ignored_in_small_and_large_files(splitting, tmp_path):
    contents = {
        "speeding_tickets_1.json": generate_tickets_json(1, None),
        "speeding_tickets_2.json": generate_tickets_json(1, None) + "{",
        "speeding_tickets_3.json": '{"speeding_tickets": [{}]}',
        "1_people_1.csv": "id\n1",
        "2_people_2.csv": "id" + "\n1" * SPLIT_BYTES,
    }
    raw_dir = write_raw_files(
        tmp_path, {name: "\ufeff" + text for name, text in contents.items()}
    )
    audit = sorted(collect_rows(ingest.audit_ticket_files(splitting, raw_dir)))
    assert [row[1:] for row in audit] == [
        ("loaded", 300),
        ("corrupt", 0),
        ("loaded", 1),
    ]
    assert collect_rows(ingest.people_file_columns(splitting, raw_dir)) == [
        (1, "id", 2)
    ]


def test_large_file_streams_in_chunks_across_partitions(splitting, tmp_path):
    raw_dir = write_raw_files(
        tmp_path, {"speeding_tickets_1.json": generate_tickets_json(1, 1)}
    )
    batches = []

    def record_batch_stats(batch_df, _):
        batches.append(
            collect_rows(batch_df.select(F.length("content"), spark_partition_id()))
        )

    for_each_batch(
        ticket_json.stream_files(splitting, raw_dir, 1),
        f"{raw_dir}/checkpoint",
        record_batch_stats,
    )
    (rows,) = batches
    lengths, partition_ids = zip(*rows)
    assert max(lengths) < 200 and len(set(partition_ids)) > 3


def test_large_file_loads_exactly_once_after_failure_between_table_writes(
    splitting, tmp_path, monkeypatch
):
    def make_payload(num_valid, num_invalid):
        return json.dumps(
            {
                "speeding_tickets": [ticket()] * num_valid
                + [ticket(id=None)] * num_invalid
            },
            default=str,
        )

    def fail_on_rejects(table, changes, version, original_apply=StoredTable.apply):
        if table.path.endswith("rejected_tickets"):
            raise OSError("the cluster went away")
        original_apply(table, changes, version)

    initial_files = {"speeding_tickets_1.json": (90, 10)}
    new_files = {"speeding_tickets_2.json": (1, 2)}
    raw_dir = write_raw_files(
        tmp_path,
        {name: make_payload(*counts) for name, counts in initial_files.items()},
    )
    options = {"output_dir": f"{raw_dir}/out", "files_per_batch": 1}
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        patch.setattr(StoredTable, "apply", fail_on_rejects)
        stream_load_ticket_files(splitting, raw_dir, **options)
    write_raw_files(
        tmp_path, {name: make_payload(*counts) for name, counts in new_files.items()}
    )
    loaded_df = stream_load_ticket_files(splitting, raw_dir, **options)
    assert_same_rows(
        collect_rows(loaded_df),
        [(name, *counts) for name, counts in (initial_files | new_files).items()],
    )


@pytest.mark.parametrize("fan_in", [5, 1024])
def test_parallel_scan_matches_sequential_scan(spark, fan_in):
    rng, rows, expected = random.Random(5), [], []
    for key, length in enumerate([1, 5, 6, 25, 130]):
        transitions = [
            "".join(rng.sample("abc", 3) if n % 40 else rng.choices("abc", k=3))
            for n in range(length)
        ]
        states = accumulate(
            transitions,
            lambda state, exit_states: exit_states["abc".index(state)],
            initial="a",
        )
        rows += [(key, i, exit_states) for i, exit_states in enumerate(transitions)]
        expected += [(key, i, state) for i, state in zip(range(length), states)]
    df = spark.createDataFrame(rows, "key int, number long, exits string")
    assert_same_rows(
        collect_rows(compute_entry_states(df, "key", "abc", fan_in)), expected
    )
    assert compute_entry_states(df.limit(0), "key", "abc", fan_in).count() == 0
