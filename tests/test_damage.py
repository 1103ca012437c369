"""Test that malformed raw files are reported, and rejected in strict mode. All files are synthetic."""

import json

import pytest
from pyspark.sql.functions import array_size, col

from citeflow import cli
from citeflow.plans import full_report, ingest
from citeflow.sources.damage import CorruptInputError
from citeflow.sources.ticket_json import parse_ticket_array
from tests.building import make_raw_file_rows, ticket, write_raw_files, write_tables
from tests.comparing import assert_same_rows, collect_rows

OFFICER_CSV_PREFIX = 'O1|Ann|"Lee | Jr"|F|1 Way|007|Police Officer|Town|'
VEHICLE_XML_TEMPLATE = "<automobile><person_id>O1</person_id><license_plate>AAA-111</license_plate><year>{}</year></automobile>"

VALID_FILES = {
    "1_people_1.csv": f'header\r\n{OFFICER_CSV_PREFIX}1980-02-29\r\n\r\n{OFFICER_CSV_PREFIX.replace("O1", "O2")}""\r\n',
    "1_speeding_tickets_1.json": json.dumps(
        {"speeding_tickets": [ticket(), None, {"id": 7}]}, default=str
    ),
    "1_speeding_tickets_2.json": "{}",
    "1_speeding_tickets_3.json.tmp": "{",
    "1_automobiles_1.xml": f"<automobiles><!-- <automobile> -->{VEHICLE_XML_TEMPLATE.format('')}<automobile/></automobiles>",
    "1_automobiles_2.xml": "<automobiles />",
}
MALFORMED_FILES = {
    "2_people_1.csv": f"header\nP1|Bo\nP2\n{OFFICER_CSV_PREFIX}1981-02-29|surplus",
    "2_speeding_tickets_1.json": '{"speeding_tickets": [{"speed_limit": "30", "work_zone_ind": 0}, {"id": 5}]}',
    "2_speeding_tickets_2.json": '{"speeding_tickets": [{"speed_limit": "ERR"}',
    "2_speeding_tickets_3.json": "",
    "2_automobiles_1.xml": f"<automobiles>{VEHICLE_XML_TEMPLATE.format('old')}{VEHICLE_XML_TEMPLATE.format('1 & 2')}<automobile><vin>",
    "2_automobiles_2.xml": f"<automobiles>{VEHICLE_XML_TEMPLATE.format(1999)}",
}
STRICT_MODE_FAILURES = {
    ingest.load_people_csv: (2, "2_people_1.csv: 2 x short line$"),
    ingest.load_tickets_json: (3, "^2_speeding_tickets_1.json: 2 x mistyped value; "),
    ingest.load_automobiles_xml: (2, "2_automobiles_2.xml: 1 x unfinished file$"),
    full_report.ticket_reports_from_files: (
        3,
        "^2_automobiles_1.xml: 1 x bad year; .*; and more$",
    ),
}


def test_counts_every_error_type_and_excludes_valid_files(spark, tmp_path):
    assert_same_rows(
        collect_rows(
            ingest.list_file_damage(
                spark, write_raw_files(tmp_path, VALID_FILES | MALFORMED_FILES)
            )
        ),
        [
            ("people", "2_people_1.csv", "short line", 2),
            ("people", "2_people_1.csv", "long line", 1),
            ("people", "2_people_1.csv", "bad birth date", 1),
            ("tickets", "2_speeding_tickets_1.json", "mistyped value", 2),
            ("tickets", "2_speeding_tickets_2.json", "corrupt file", 1),
            ("tickets", "2_speeding_tickets_3.json", "corrupt file", 1),
            ("automobiles", "2_automobiles_1.xml", "bad year", 1),
            ("automobiles", "2_automobiles_1.xml", "malformed element", 1),
            ("automobiles", "2_automobiles_1.xml", "unfinished element", 1),
            ("automobiles", "2_automobiles_1.xml", "unfinished file", 1),
            ("automobiles", "2_automobiles_2.xml", "unfinished file", 1),
        ],
    )


@pytest.mark.parametrize("job", STRICT_MODE_FAILURES)
def test_strict_mode_accepts_valid_files_and_raises_on_malformed_files(
    spark, tmp_path, job
):
    expected_count, error_pattern = STRICT_MODE_FAILURES[job]
    assert (
        job(spark, write_raw_files(tmp_path, VALID_FILES), strict=True).count()
        == expected_count
    )
    with pytest.raises(CorruptInputError, match=error_pattern):
        job(spark, write_raw_files(tmp_path, MALFORMED_FILES), strict=True)


def test_strict_mode_failure_writes_no_report(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        ticket_files=make_raw_file_rows({"speeding_tickets_1.json": "{"}),
    )
    with pytest.raises(CorruptInputError, match="corrupt file"):
        full_report.ticket_reports_from_files(
            spark, data_dir, strict=True, output_dir=str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_cli_reports_malformed_files_and_exits_with_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(
            [
                "run",
                "load_people_csv",
                write_raw_files(tmp_path, MALFORMED_FILES),
                "--set",
                "strict=True",
            ]
        )
    assert "2_people_1.csv: 1 x long line" in capsys.readouterr().err


def test_ticket_parser_matches_json_loads_on_single_character_mutations(spark):
    records = [
        {"speed_limit": 30, "id": "T1"},
        None,
        {"work_zone_ind": True, "note": [1, {}], "ticket_time": "x"},
    ]
    valid_json = json.dumps(
        {"before": "a", "speeding_tickets": records, "after": [None]}, indent=0
    )
    mutated_texts = {
        valid_json[:position] + inserted_char + valid_json[position + num_deleted :]
        for position in range(len(valid_json) + 1)
        for inserted_char in ("", *'{}[]",:\\\n7q')
        for num_deleted in (0, 1)
    }

    def count_tickets(text):
        try:
            return len(json.loads(text)["speeding_tickets"])
        except (ValueError, KeyError):
            return None

    files_df = spark.createDataFrame(
        [(text,) for text in mutated_texts], "content string"
    )
    counts_df = files_df.select(
        "content", array_size(parse_ticket_array(col("content")))
    )
    assert_same_rows(
        collect_rows(counts_df), ((text, count_tickets(text)) for text in mutated_texts)
    )
