"""Tests for reading raw files from a directory and from archive tables."""

import json
import logging
import random
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, left, length, lit, spark_partition_id
from pyspark.sql.types import ArrayType

from citeflow import Dataset
from citeflow.plans import fees, full_report, ingest
from citeflow.schemas import TICKET_SCHEMA, TICKET_DOCUMENT_SCHEMA
from citeflow.sources import ticket_json
from citeflow.sources.stored import StoredTable, open_table
from citeflow.streaming.loading import stream_load_ticket_files
from tests import odd_rows
from tests.building import make_raw_file_rows, write_raw_files, write_tables
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture(params=["folder", "archive"])
def deliver(request, tmp_path):
    """Return a function that writes raw input as plain files or as an archive table."""

    def write(archive_table: str, contents: dict[str, str]) -> str:
        if request.param == "folder":
            return write_raw_files(tmp_path, contents)
        return write_tables(tmp_path, **{archive_table: make_raw_file_rows(contents)})

    return write


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory):
    contents = {
        name: text
        for files in odd_rows.files().values()
        for name, text in files.items()
    }
    return write_raw_files(tmp_path_factory.mktemp("delivery"), contents)


def test_document_schema_contains_ticket_array():
    assert TICKET_DOCUMENT_SCHEMA["speeding_tickets"].dataType == ArrayType(
        TICKET_SCHEMA
    )
    assert TICKET_SCHEMA.simpleString() == (
        "struct<id:string,license_plate:string,officer_id:string,recorded_mph_over_limit:bigint,"
        "school_zone_ind:boolean,speed_limit:bigint,ticket_time:string,work_zone_ind:boolean>"
    )


def test_people_csv_pads_or_truncates_rows_and_preserves_values(spark, deliver, caplog):
    lines = [
        ' "id" | "renamed" ',
        '"1"|" Ada "|"a | b"|""||"007"|"C:\\dir\\"|"say ""hi"""|"1980-05-06"',
        "",
        "#2|short",
        "3|a|b|c|d|e|f|g|1980-02-30|surplus",
    ]
    data_dir = deliver("people_files", {"1_people_1.csv": "\r\n".join(lines)})
    with caplog.at_level(logging.INFO, "citeflow"):
        people_df = ingest.load_people_csv(spark, data_dir)
    assert collect_rows(people_df) == [
        (
            "1",
            " Ada ",
            "a | b",
            None,
            None,
            "007",
            "C:\\dir\\",
            'say ""hi""',
            date(1980, 5, 6),
        ),
        ("#2", "short", *[None] * 7),
        ("3", *"abcdefg", None),
    ]
    assert "3 people" in caplog.text and "date_of_birth:date" in caplog.text


def test_type_mismatch_does_not_affect_other_fields(spark, deliver):
    elements = [
        {"id": 123, "speed_limit": "35", "school_zone_ind": "Y", "work_zone_ind": True},
        None,
    ]
    document = json.dumps({"other": 1, "speeding_tickets": elements}, indent=2)
    data_dir = deliver("ticket_files", {"speeding_tickets_1.json": document})
    assert collect_rows(ingest.load_tickets_json(spark, data_dir)) == [
        ("123", *[None] * 6, True),
        (None,) * 8,
    ]


def test_ticket_documents_preserve_arrays(spark, odd_dir):
    documents = collect_rows(ingest.load_ticket_documents(spark, odd_dir))
    elements = [element for _, array in documents for element in array or ()]
    flattened = [
        tuple((element or dict.fromkeys(TICKET_SCHEMA.names)).values())
        for element in elements
    ]
    assert len(documents) == 9
    assert_same_rows(flattened, collect_rows(ingest.load_tickets_json(spark, odd_dir)))


def test_valid_vehicles_are_loaded_from_malformed_xml(spark, deliver):
    # The unescaped ampersand and the missing end tags are deliberate.
    document = """<?xml version="1.0"?>
        <automobiles>
          <automobile><license_plate>00123</license_plate><color/><year>n/a</year></automobile>
          <!-- checked -->
          <automobile kind="van"><vin> 12A•3&#52;5 &amp; </vin><year>1999</year></automobile >
          <automobile><color>black & white</color></automobile>
          <automobile><vin>never closed</vin>
          <automobile><vin><![CDATA[a<b]]></vin></automobile>
          <automobile/>
          <automobile><vin>cut off</vin><col"""
    data_dir = deliver("automobile_files", {"1_automobiles_1.xml": document})
    assert collect_rows(ingest.load_automobiles_xml(spark, data_dir)) == [
        (None, "00123", None, "", None),
        (None, None, " 12A•345 & ", None, 1999),
        (None,) * 5,
        (None, None, "a<b", None, None),
        (None,) * 5,
    ]


def test_very_long_values_are_not_truncated(spark, tmp_path):
    long_value = "x y|" * 50_000
    data_dir = write_tables(
        tmp_path,
        people_files=make_raw_file_rows({"1_people_1.csv": f'id\n1|"{long_value}"|b'}),
        automobile_files=make_raw_file_rows(
            {
                "1_automobiles_1.xml": f"<automobiles><automobile><vin>{long_value}</vin></automobile>"
            }
        ),
    )
    assert ingest.load_people_csv(spark, data_dir).first().first_name == long_value
    assert ingest.audit_people_files(spark, data_dir).first().short_lines == 1
    assert ingest.load_automobiles_xml(spark, data_dir).first().vin == long_value


def test_large_raw_files_are_partitioned_without_data_loss(spark, tmp_path):
    vehicles_xml = "".join(
        f"<automobile><vin>{n}</vin></automobile>" for n in range(2000)
    )
    people_csv = "\n".join(["id", *map(str, range(20_000))])
    contents = {
        "1_automobiles_1.xml": f"<automobiles>{vehicles_xml}</automobiles>",
        "1_people_1.csv": people_csv,
    }
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    dataset = Dataset(session, write_raw_files(tmp_path, contents))
    for df, expected_count in (
        (dataset.automobiles.select("vin"), 2000),
        (dataset.people.select("id"), 20_000),
    ):
        assert df.rdd.getNumPartitions() > 1
        assert sorted(int(value) for (value,) in collect_rows(df)) == list(
            range(expected_count)
        )


@pytest.fixture(params=["whole", "split"])
def reader(request, spark):
    """Return a session that either reads small files whole or splits them across partitions."""
    session = spark.newSession()
    if request.param == "split":
        session.conf.set("spark.sql.files.maxPartitionBytes", "64")
        session.conf.set("spark.sql.files.openCostInBytes", "1")
    return session


def test_loader_and_audit_parse_csv_lines_consistently(reader, deliver):
    lines = [
        "",
        '1|a|b|F| "x|y" |555|Cook|Co|1980-01-02',
        '2|a|b|F|Flat "A|B" Rd|555|Police Officer|Co|',
        '3|a|b|F|"one\rline"|555|Cook|Co|""',
    ]
    data_dir = deliver(
        "people_files", {"1 a+b_people_1.csv": "\n".join(lines), "2_people_2.csv": ""}
    )
    people_df = ingest.load_people_csv(reader, data_dir).select(
        "id", "address", "profession"
    )
    expected = [
        ("1", ' "x|y" ', "Cook"),
        ("2", 'Flat "A|B" Rd', "Police Officer"),
        ("3", "one\rline", "Cook"),
    ]
    assert_same_rows(collect_rows(people_df), expected)
    assert_same_rows(
        collect_rows(ingest.audit_people_files(reader, data_dir)),
        [
            ("1 a+b_people_1.csv", "", False, 3, 0, 0),
            ("2_people_2.csv", "", False, 0, 0, 0),
        ],
    )


def test_very_wide_csv_row_drops_only_extra_fields(spark, deliver):
    data_dir = deliver(
        "people_files", {"1_people_1.csv": "header\n1|Ada" + "|" * 21_000}
    )
    assert collect_rows(ingest.load_people_csv(spark, data_dir)) == [
        ("1", "Ada", *[None] * 7)
    ]


def test_tags_in_comments_and_cdata_are_not_parsed(reader, deliver):
    document = (
        "<automobiles><!-- <automobile><vin>sold</vin></automobile> -->"
        "<automobile><vin>1</vin><color><![CDATA[<automobile > </automobile>]]></color></automobile>"
        "<automobile><!-- <automobile> --><vin>2</vin></automobile>"
        "<!-- cut off <automobile><vin>3</vin></automobile>"
    )
    plain_xml = "<automobiles>" + "<automobile><vin>4</vin></automobile>" * 3
    data_dir = deliver(
        "automobile_files",
        {"1 a_automobiles_1.xml": document, "2_automobiles_2.xml": plain_xml},
    )
    assert_same_rows(
        collect_rows(
            ingest.load_automobiles_xml(reader, data_dir).select("vin", "color")
        ),
        [("1", "<automobile > </automobile>"), ("2", None), *[("4", None)] * 3],
    )


def test_only_malformed_ticket_files_are_marked_corrupt(
    spark, deliver, tmp_path_factory
):
    template = '{"speeding_tickets": [{"id": "T1", "speed_limit": %s}, {"id": "T2"}], "other": %s}'
    contents = {
        "long number": template % ("9" * 1100, "9" * 1100),
        "deep": template % (30, "[" * 1100 + "]" * 1100),
        "stray bracket": template % (30, 1) + "]",
        "two documents": template % (30, 1) + "]" + template % (30, 1),
        "two values": template % (30, 1) + ", {}",
        "no bytes": "",
    }
    files = {
        f"{case_name} speeding_tickets_1.json": content
        for case_name, content in contents.items()
    }
    data_dir = deliver("ticket_files", files)
    output_dir = str(tmp_path_factory.mktemp("audit"))
    expected = [
        (name, *(("loaded", 2) if n < 2 else ("corrupt", 0)))
        for n, name in enumerate(files)
    ]
    assert_same_rows(
        collect_rows(ingest.audit_ticket_files(spark, data_dir, output_dir=output_dir)),
        expected,
    )
    assert dict(
        collect_rows(open_table(spark, f"{output_dir}/corrupt_files").read())
    ) == dict(list(files.items())[2:])
    assert sorted(
        row.id for row in ingest.load_tickets_json(spark, data_dir).collect()
    ) == ["T1", "T1", "T2", "T2"]


def test_load_by_header_preserves_new_columns_and_infers_types(spark, tmp_path):
    people_files = {
        "1_people_1.csv": '"ID"| Born ||id|a.b\n007|1980-01-02|nameless|second\n\n""|""|x|y|" z "|surplus',
        "2_people_2.csv": "born|id\n2001-02-03|-12",
    }
    vehicles_xml = (
        "<automobiles><automobile><VIN>01</VIN><!-- <no>1</no> --><vin>2</vin><trim/></automobile>"
        "<automobile><vin>A &amp; B</vin><doors>04</doors></automobile><automobile><vin>cut"
    )
    data_dir = write_tables(
        tmp_path / "in",
        people_files=make_raw_file_rows(people_files),
        automobile_files=make_raw_file_rows({"1_automobiles_1.xml": vehicles_xml}),
    )
    cells_df = ingest.load_registers_by_header(
        spark, data_dir, output_dir=str(tmp_path / "out")
    )
    assert_same_rows(
        collect_rows(cells_df.withColumn("file_name", left("file_name", lit(1)))),
        [
            ("people", "1", 1, "id", "bigint", "7"),
            ("people", "1", 1, "born", "date", "1980-01-02"),
            ("people", "1", 2, "a.b", "string", " z "),
            ("people", "2", 1, "born", "date", "2001-02-03"),
            ("people", "2", 1, "id", "bigint", "-12"),
            ("automobiles", "1", 1, "vin", "string", "01"),
            ("automobiles", "1", 2, "vin", "string", "A & B"),
            ("automobiles", "1", 2, "doors", "bigint", "4"),
        ],
    )
    automobiles_df = open_table(spark, str(tmp_path / "out" / "automobiles")).read()
    assert (
        dict(automobiles_df.dtypes[2:])
        == {"vin": "string", "trim": "string", "doors": "bigint"}
        and automobiles_df.count() == 2
    )


def test_compact_archive_is_parsed_in_parallel(spark, tmp_path):
    rng = random.Random(8)
    ids = [rng.randbytes(20_000).hex() for _ in range(64)]
    contents = {
        f"speeding_tickets_{n}.json": json.dumps(
            {"speeding_tickets": [{"id": ticket_id}]}
        )
        for n, ticket_id in enumerate(ids)
    }
    data_dir = write_tables(tmp_path, ticket_files=make_raw_file_rows(contents))
    rows = collect_rows(
        ingest.load_tickets_json(spark, data_dir).select("id", spark_partition_id())
    )
    assert sorted(ticket_id for ticket_id, _ in rows) == sorted(ids)
    assert (
        len({partition_id for _, partition_id in rows}) > 1
        or spark.sparkContext.defaultParallelism == 1
    )
    assert stream_load_ticket_files(spark, data_dir).count() == len(ids)


@pytest.mark.parametrize(
    "job",
    [
        ingest.load_people_csv,
        ingest.load_tickets_json,
        ingest.load_automobiles_xml,
        ingest.audit_ticket_files,
        ingest.audit_people_files,
        ingest.load_registers_by_header,
        ingest.infer_file_column_types,
        full_report.ticket_reports_from_files,
        stream_load_ticket_files,
    ],
)
def test_raw_files_and_archive_produce_same_rows(spark, odd_folder, odd_dir, job):
    assert_same_rows(
        collect_rows(job(spark, odd_folder)), collect_rows(job(spark, odd_dir))
    )


def test_table_jobs_run_on_raw_files(spark, odd_folder):
    answers_df = full_report.ticket_reports_from_files(spark, odd_folder)
    expected_df = answers_df.where("question = 3").select("rank", "subject", "fees")
    payers_df = fees.top_payers(spark, odd_folder).select(
        "rank", "person_id", "total_fees_paid"
    )
    assert_same_rows(collect_rows(payers_df), collect_rows(expected_df))
    first_delivery = min(
        collect_rows(Dataset(spark, odd_folder).tickets.select("delivered_at"))
    )
    assert first_delivery == (datetime(2024, 1, 1),)


def test_empty_input_directory_raises_error(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest.load_tickets_json(spark, str(tmp_path))


def test_corrupt_files_are_quarantined_with_their_content(spark, odd_dir, tmp_path):
    audit_df = ingest.audit_ticket_files(spark, odd_dir, output_dir=str(tmp_path))
    corrupt_files = {
        row.file_name for row in audit_df.where("status = 'corrupt'").collect()
    }
    table = StoredTable(
        spark, f"{tmp_path}/corrupt_files", "file_name string, content string"
    )
    contents = odd_rows.files()["ticket_files"]
    assert len(corrupt_files) == 4
    assert dict(collect_rows(table.read())) == {
        name: contents[name] for name in corrupt_files
    }


def test_full_run_logs_and_stores_every_report(spark, odd_dir, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "citeflow"):
        full_report.ticket_reports_from_files(spark, odd_dir, output_dir=str(tmp_path))
    auxiliary_reports = {
        *("quality_summary", "error_breakdown", "sample_rejects", "key_audit"),
        *("yearly_trend", "seasonal_trend", "monthly_timeline"),
    }
    publish_messages = [
        message for message in caplog.messages if message.startswith("Published ")
    ]
    assert {message.splitlines()[0] for message in caplog.messages} == {
        *auxiliary_reports,
        *publish_messages,
    }
    assert {message.split("/")[-2] for message in publish_messages} == {
        *auxiliary_reports,
        "answers",
    }
    assert {table_dir.name for table_dir in tmp_path.iterdir()} == {
        *auxiliary_reports,
        "answers",
    }


def test_very_long_unknown_key_does_not_drop_tickets(spark):
    # Synthetic documents: a long top-level key, one in a ticket, one with an invalid escape, and a truncated file.
    long_text = 'k\\"' * 30_000
    contents = [
        f'{{"{long_text}": 1, "speeding_tickets": [{{"id": "a", "license_plate": "{long_text}"}}]}}',
        f'{{"speeding_tickets": [{{"{long_text}" : 1, "id": "b"}}, 7]}}',
        f'{{"{long_text}\\q": 1, "speeding_tickets": [{{"id": "c"}}]}}',
        f'{{"{long_text}": 1, "speeding_tickets": [{{"id": "d"}}]',
    ]
    files_df = spark.createDataFrame(
        enumerate(contents), "file_name string, content string"
    )
    tickets_df = ticket_json.parse_tickets(files_df).select(
        "file_name", "id", length("license_plate")
    )
    assert_same_rows(
        tickets_df.collect(), [("0", "a", 60_000), ("1", "b", None), ("1", None, None)]
    )
    validity_df = files_df.orderBy("file_name").select(
        ticket_json.is_one_object(col("content"))
    )
    assert [row[0] for row in validity_df.collect()] == [True, True, False, False]
