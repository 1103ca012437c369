"""Tests for XML schema inference and JSON schema discovery. All input files are synthetic."""

import json
import logging
from datetime import date, datetime
from itertools import combinations_with_replacement

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr

from citeflow.functions.value_types import (
    ALL_TYPES,
    PLAIN_TYPES,
    infer_narrowest_type,
    type_rank_sql,
)
from citeflow.plans import ingest
from citeflow.schemas import TICKET_FIELDS
from citeflow.sources.stored import open_table
from tests.building import make_raw_file_rows, ticket, write_raw_files, write_tables
from tests.comparing import assert_same_rows, collect_rows
from tests.measuring import count_rows_read


def load_xml(spark, data_dir, *records):
    write_raw_files(
        data_dir,
        {
            "a.xml": f"<all>{''.join(records)}</all>",
            "a.xml.tmp": "<stop><left>over</left></stop>",
        },
    )
    paths_df = ingest.load_nested_xml(
        spark,
        str(data_dir),
        pattern="*.xml",
        record="stop",
        output_dir=str(data_dir / "out"),
    )
    return (
        collect_rows(paths_df),
        open_table(spark, str(data_dir / "out" / "records")).read(),
    )


def test_xml_preserves_attributes_nesting_and_repeated_elements(spark, tmp_path):
    paths, records_df = load_xml(
        spark,
        tmp_path,
        '<stop id=" a&amp;b "><zone kind="school">true</zone><zone kind="work"/><car><a.b>1</a.b></car></stop>',
        "<stop id='c'>\n <zone>false</zone> <car>unknown</car> <note> </note>\n</stop>",
        "<stop><leg><at>1</at><at>2</at></leg><leg/><leg><at><![CDATA[2]]></at></leg><!-- <no>1</no> --></stop>",
        "<stop><zone>black & white</zone></stop>",
        '<stop id="c"/>',
        "<stop><cut>off",
    )
    assert_same_rows(
        paths,
        [
            ("@id", "string", False, 3, 2),
            ("zone", "boolean", False, 2, 2),
            ("zone/@kind", "string", True, 2, 2),
            ("car", "string", False, 1, 1),
            ("car/a.b", "bigint", False, 1, 1),
            ("leg/at", "bigint", True, 3, 2),
        ],
    )
    first, second, third, malformed, last = (
        row.asDict(True) for row in records_df.orderBy("#record").collect()
    )
    assert (first["@id"], first["car"]) == ("a&b", {"#text": None, "a.b": 1})
    assert first["zone"] == [
        {"#text": True, "@kind": "school"},
        {"#text": None, "@kind": "work"},
    ]
    assert (second["car"]["#text"], second["note"]) == ("unknown", None)
    assert [leg["at"] for leg in third["leg"]] == [[1, 2], None, [2]]
    assert "black & white" in malformed["#damaged"] and (
        last["#file"],
        last["#record"],
    ) == ("a.xml", 5)


def test_infers_narrowest_type_for_each_path(strained_spark, tmp_path):
    cases = {
        "whole": ("bigint", 2, "007", "7", "-9223372036854775808"),
        "huge": ("double", 2, "1", "9223372036854775808"),
        "fraction": ("double", 2, "1.50", "1.5", "-0.0", "0"),
        "endless": ("string", 2, "1", "1e999"),
        "flag": ("boolean", 2, "true", "false"),
        "shouted": ("string", 2, "true", "TRUE"),
        "day": ("date", 1, "2020-02-29"),
        "no_day": ("string", 2, "2020-02-29", "2021-02-29"),
        "moment": (
            "timestamp",
            1,
            "2020-01-01",
            "2020-01-01 00:00:00",
            "2020-01-01T02:00:00+02:00",
        ),
        "autumn": ("timestamp", 2, "2022-11-06 05:30:00", "2022-11-06 06:30:00"),
    }
    records = (
        f"<stop><{name}>{value}</{name}></stop>"
        for name, (_, _, *values) in cases.items()
        for value in values
    )
    paths, _ = load_xml(strained_spark, tmp_path, *records)
    assert_same_rows(
        paths,
        [
            (name, dtype, False, len(values), distinct_count)
            for name, (dtype, distinct_count, *values) in cases.items()
        ],
    )


@pytest.mark.parametrize("ladder", [PLAIN_TYPES, ALL_TYPES])
def test_min_and_max_ranked_values_infer_same_type_as_all_values(spark, ladder):
    numbers = "-1", "+2", "9" * 19, "1.5", "1e999"
    values = (
        None,
        "x",
        "true",
        *numbers,
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
        "2021-02-29",
        "2020-01-01 10:00:00",
    )
    triples_df = spark.createDataFrame(
        enumerate(combinations_with_replacement(values, 3)),
        "trio int, texts array<string>",
    )
    exploded_df = triples_df.selectExpr("trio", "explode(texts) AS text")
    type_rank = expr(type_rank_sql("text", ladder))
    min_max_df = exploded_df.groupBy("trio").agg(
        explode(array(F.min(type_rank), F.max(type_rank))["text"]).alias("text")
    )
    assert_same_rows(
        *(
            collect_rows(df.groupBy("trio").agg(infer_narrowest_type("text", ladder)))
            for df in (min_max_df, exploded_df)
        )
    )


def test_parsed_records_are_scanned_only_for_type_inference_and_profiling(
    spark, tmp_path, caplog
):
    records = ["<stop id='1'><at>2</at><at/></stop>"] * 997 + [
        "<stop/>",
        "<stop>&</stop>",
        "<stop><at>.5</at></stop>",
    ]
    data_dir = write_raw_files(tmp_path, {"a.xml": "".join(records)})
    paths = []
    with caplog.at_level(logging.INFO, "citeflow"):
        rows_read = count_rows_read(
            spark,
            lambda: paths.extend(
                collect_rows(
                    ingest.load_nested_xml(spark, data_dir, pattern="*", record="stop")
                )
            ),
        )
    assert_same_rows(
        paths, [("@id", "bigint", False, 997, 1), ("at", "double", False, 998, 2)]
    )
    assert "Loaded 1000 records, 1 of them damaged" in caplog.text
    assert 2 * len(records) <= rows_read < 3 * len(records)


def test_infers_types_for_wide_records(spark, tmp_path):
    columns = [f"c{i}" for i in range(40)]
    records = (
        "<stop>" + "".join(f"<{name}>{value}</{name}>" for name in columns) + "</stop>"
        for value in ("1", "", ".5")
    )
    assert_same_rows(
        load_xml(spark, tmp_path, *records)[0],
        [(name, "double", False, 2, 2) for name in columns],
    )


def test_xml_comments_do_not_split_values_and_names_are_case_insensitive(
    spark, tmp_path
):
    records = (
        "<stop><vin>1<!-- checked -->2<?page 3?>3</vin></stop>",
        "<stop><vin><![CDATA[<!-- 4 -->]]></vin></stop>",
    )
    paths, records_df = load_xml(
        spark, tmp_path, *records, "<stop><VIN>123</VIN></stop>"
    )
    assert [(path.lower(), *rest) for path, *rest in paths] == [
        ("vin", "string", False, 3, 2)
    ]
    assert sorted(collect_rows(records_df.select("vin"))) == [
        ("123",),
        ("123",),
        ("<!-- 4 -->",),
    ]


def test_files_without_records_produce_empty_table(spark, tmp_path):
    paths, records_df = load_xml(spark, tmp_path)
    assert paths == [] and records_df.count() == 0


def test_vehicle_files_are_loaded_by_default(spark, odd_dir):
    type_by_path = {
        row.path: row.value_type
        for row in ingest.load_nested_xml(spark, odd_dir).collect()
    }
    assert type_by_path == dict.fromkeys(
        ["person_id", "license_plate", "vin", "color", "year", "remark"], "string"
    )


def test_all_types_option_enables_full_csv_type_inference(strained_spark, tmp_path):
    content = "n|share|flag|day|moment|text\n1|1.5|true|2020-01-02|2020-01-02 03:04:05|x\n2|2|false||2020-01-02|1"
    data_dir = write_tables(
        tmp_path / "in", people_files=make_raw_file_rows({"1_people_1.csv": content})
    )
    ingest.load_registers_by_header(
        strained_spark, data_dir, all_types=True, output_dir=str(tmp_path / "out")
    )
    assert sorted(
        row[2:]
        for row in collect_rows(
            open_table(strained_spark, str(tmp_path / "out" / "people")).read()
        )
    ) == [
        (1, 1.5, True, date(2020, 1, 2), datetime(2020, 1, 2, 3, 4, 5), "x"),
        (2, 2.0, False, None, datetime(2020, 1, 2), "1"),
    ]


def test_header_exceeding_column_limit_is_rejected(spark, tmp_path):
    content = "|".join(map(str, range(10_001))) + "\n1"
    data_dir = write_tables(
        tmp_path, people_files=make_raw_file_rows({"1_people_1.csv": content})
    )
    with pytest.raises(ValueError, match="more than 10000 columns"):
        ingest.load_registers_by_header(spark, data_dir)


def test_json_paths_and_types_are_counted_and_validated_against_schema(spark, tmp_path):
    contents = {
        "b_speeding_tickets_1.json": '{"speeding_tickets": [{"id": 1, "ID": "]", "speed_limit": 3.0}, null, [{}]]}',
        "a_speeding_tickets_2.json": (
            '{"\\u00e9" : [9223372036854775807, 9223372036854775808, 1e2, "k\\":"],'
            ' "speeding_tickets": [{"id": -0}, {"id": "1"}, {"id": 2}]}'
        ),
        "c_speeding_tickets_3.json": '{"speeding_tickets": {"id": true}}',
        "d_speeding_tickets_4.json": '{"cut": [1',
        "e_speeding_tickets_5.json.tmp": '{"left": "over"}',
    }
    paths_df = ingest.discover_ticket_schema(
        spark, write_tables(tmp_path, ticket_files=make_raw_file_rows(contents))
    )
    assert_same_rows(
        [(*row[:-1], row[-1][0]) for row in collect_rows(paths_df)],
        [
            ("speeding_tickets", "array", "ok", 2, 2, "a"),
            ("speeding_tickets", "object", "mistyped", 1, 1, "c"),
            ("speeding_tickets.id", "boolean", "undeclared", 1, 1, "c"),
            ("speeding_tickets[]", "object", "ok", 4, 2, "a"),
            ("speeding_tickets[]", "null", "ok", 1, 1, "b"),
            ("speeding_tickets[]", "array", "mistyped", 1, 1, "b"),
            ("speeding_tickets[][]", "object", "undeclared", 1, 1, "b"),
            ("speeding_tickets[].id", "integer", "mistyped", 3, 2, "a"),
            ("speeding_tickets[].id", "string", "ok", 1, 1, "a"),
            ("speeding_tickets[].ID", "string", "undeclared", 1, 1, "b"),
            ("speeding_tickets[].speed_limit", "number", "mistyped", 1, 1, "b"),
            ("é", "array", "undeclared", 1, 1, "a"),
            ("é[]", "integer", "undeclared", 1, 1, "a"),
            ("é[]", "number", "undeclared", 2, 1, "a"),
            ("é[]", "string", "undeclared", 1, 1, "a"),
        ],
    )


def test_discovers_deeply_nested_json_paths(spark, tmp_path):
    contents = {
        "speeding_tickets_1.json": '{"a":' + "[" * 1500 + "9" * 5000 + "]" * 1500 + "}"
    }
    paths = ingest.discover_ticket_schema(
        spark, write_tables(tmp_path, ticket_files=make_raw_file_rows(contents))
    ).collect()
    assert len(paths) == 1501 and max(paths)[:2] == ("a" + "[]" * 1500, "number")


@pytest.mark.parametrize("indent", [None, 1])
def test_recovers_only_complete_tickets_at_every_truncation_offset(
    spark, tmp_path, indent
):
    valid_ticket = {
        name: ticket(license_plate='é "}] \\')[name] for name in TICKET_FIELDS
    }
    cases = [
        (valid_ticket, (*valid_ticket.values(), True)),
        (None, None),
        ({}, (*[None] * 8, False)),
        ('{"id": "text"}', None),
        ([{"id": "nested"}], None),
        (
            {"id": 7, "speed_limit": "ERR", "device": {"a": [{}]}},
            ("7", *[None] * 7, False),
        ),
        (valid_ticket, (*valid_ticket.values(), True)),
    ]
    nested_document = '{"speeding_tickets": [{"id": "elsewhere"}]}'
    document, expected_by_end_offset = (
        f'{{"before": {nested_document}, "speeding_tickets": [',
        {},
    )
    for position, (element, expected_row) in enumerate(cases, 1):
        document += ("" if position == 1 else ", ") + json.dumps(element, indent=indent)
        if expected_row:
            expected_by_end_offset[len(document)] = (position, *expected_row)
    document += f'], "after": [{nested_document}]}}'

    contents = {
        f"speeding_tickets_{offset}.json": document[:offset]
        for offset in range(len(document) + 1)
    }
    data_dir = write_tables(tmp_path / "in", ticket_files=make_raw_file_rows(contents))
    recovered_rows = collect_rows(
        ingest.salvage_ticket_files(spark, data_dir, output_dir=str(tmp_path / "out"))
    )
    assert_same_rows(
        recovered_rows,
        [
            (name, *expected_row)
            for name, content in contents.items()
            for end_offset, expected_row in expected_by_end_offset.items()
            if end_offset <= len(content) < len(document)
        ],
    )
    assert_same_rows(
        collect_rows(
            open_table(spark, str(tmp_path / "out" / "salvaged_tickets")).read()
        ),
        recovered_rows,
    )
