"""Tests for chat formatting. All conversations are synthetic."""

import json

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import size, struct

from citeflow.llm import chat, jobs, json_values
from citeflow.llm.chat import ChatLayout, TurnSpec, format_chats
from tests.comparing import assert_same_rows
from tests.llm.corpus import sha256, turns, with_clashing_columns

SAMPLE_TURNS = [("user", "Add these.\n\n1 2"), ("assistant", "3")]
RECORDS = {
    "messages": {
        "messages": [{"role": role, "content": text} for role, text in SAMPLE_TURNS],
        "prompt": "x",
    },
    "message_parts": {
        "messages": [
            {
                "role": "user",
                "content": [
                    {"text": "Add these."},
                    {"image": "a.png"},
                    {"text": "1 2"},
                ],
            },
            {"role": "assistant", "content": "3"},
        ]
    },
    "speakers": {
        "conversations": [
            {"from": "human", "value": SAMPLE_TURNS[0][1]},
            {"from": "gpt", "value": "3"},
        ]
    },
    "instruction_output": {
        "instruction": "Add these.",
        "input": "1 2",
        "output": 3,
        "system": "",
    },
    "prompt_completion": {
        "meta": {"id": 1},
        "completion": "3",
        "prompt": SAMPLE_TURNS[0][1],
    },
}

EDGE_CASE_TEXT = st.lists(
    st.sampled_from(
        ["<", "|", ">", "\\", "\n", "%41", "é", chat.TURN_START, chat.TURN_END]
    )
).map("".join)


def formatted(spark, records, **options):
    df = with_clashing_columns(
        spark.createDataFrame(list(enumerate(records)), "id long, record string")
    )
    return format_chats(df, **options).orderBy("id").collect()


def test_all_layouts_produce_same_turns_text_and_loss_mask(spark):
    rows = formatted(spark, map(json.dumps, RECORDS.values()))
    assert [row.layout for row in rows] == list(RECORDS)
    assert len({row.schema_fingerprint for row in rows}) == len(RECORDS)
    for row in rows:
        assert list(map(tuple, row.turns)) == SAMPLE_TURNS
        assert row.formatted == (
            "<|im_start|>user\nAdd these.\n\n1 2<|im_end|>\n<|im_start|>assistant\n3<|im_end|>\n"
        )
        assert [row.formatted[start:end] for start, end in row.loss_spans] == ["3"]


def test_schema_fingerprint_depends_only_on_field_paths_and_can_pin_layout(spark):
    records = ['{"q": {"text": "a"}, "r": "b"}', '{"r": null, "q": {"text": "c"}}']
    unmatched = formatted(spark, records)
    assert (
        unmatched[0].schema_fingerprint == unmatched[1].schema_fingerprint
        and unmatched[0].layout is None
    )
    layout = ChatLayout(
        "own", (TurnSpec(("q.text",), "user"), TurnSpec(("r",), "assistant"))
    )
    rows = formatted(spark, records, pinned={unmatched[0].schema_fingerprint: layout})
    assert [[turn.text for turn in row.turns] for row in rows] == [
        ["a", "b"],
        ["c", ""],
    ]


@given(st.lists(st.tuples(EDGE_CASE_TEXT | st.just("assistant"), EDGE_CASE_TEXT)))
def test_escaping_prevents_turn_injection(messages):
    text, spans = chat._render(messages, ["assistant"])
    assert chat.parse(text) == messages
    assert text.count("<|") == 2 * len(messages)
    loss_texts = [chat.unescape(text[start:end]) for start, end in spans]
    assert loss_texts == [content for role, content in messages if role == "assistant"]


def test_keeps_malformed_and_edge_case_records(spark):
    long_record = json.dumps({"prompt": "😀" * 500_000, "response": "\ud800"})
    null_messages = '{"messages": [null, {"role": null, "content": null}]}'
    rows = formatted(
        spark,
        [
            None,
            "",
            "{broken",
            "[1]",
            "[" * 100_000,
            long_record,
            long_record,
            null_messages,
        ],
    )
    assert [
        (row.layout, row.turns, row.formatted, row.loss_spans) for row in rows[:5]
    ] == [(None, [], "", [])] * 5
    expected_problems = [
        "empty record",
        "empty record",
        "malformed JSON",
        "unknown layout",
        "malformed JSON",
        None,
    ]
    assert [row.problem for row in rows[:6]] == expected_problems
    assert [row.formatted[slice(*row.loss_spans[0])] for row in rows[5:7]] == ["?", "?"]
    assert list(map(tuple, rows[7].turns)) == [("", "")] * 2
    assert formatted(spark, []) == []


def test_accepts_struct_records(spark):
    df = spark.createDataFrame([("Why?", None)], "question string, answer string")
    row = format_chats(df, struct("question", "answer")).first()
    assert list(map(tuple, row.turns)) == [("user", "Why?"), ("assistant", "")]


def test_large_numbers_and_deep_nesting_do_not_drop_turns(spark):
    extras = [
        "9" * 5000,
        '{"a":' * 1200 + "1" + "}" * 1200,
        "[" * 50_000 + "]" * 50_000,
    ]
    rows = formatted(
        spark,
        [
            f'{{"extra": {extra}, "prompt": "Sum?", "completion": 1.50}}'
            for extra in extras
        ],
    )
    assert [[turn.text for turn in row.turns] for row in rows] == [["Sum?", "1.50"]] * 3


@given(
    st.lists(
        st.sampled_from(
            ["[", "]", "[", "]", "{", "}", '"k":', '"]\\""', "1", ",", " "]
        ),
        max_size=9,
    )
)
def test_iterative_json_parser_matches_standard_parser(tokens):
    def try_parse(parser):
        try:
            return parser(f'{{"k": [], "k": [{"".join(tokens)}], "z": {{}}}}')
        except ValueError:
            return "malformed"

    assert try_parse(json_values._load_iteratively) == try_parse(json_values.load)


def test_populated_fields_determine_layout_in_merged_schema(spark):
    rows = [
        ("P", "C", None, None),
        (None, None, "Q", "A"),
        ("", None, "Q", None),
        (None,) * 4,
    ]
    df = spark.createDataFrame(
        rows, "prompt string, completion string, question string, answer string"
    )
    result = format_chats(df, struct("*")).collect()
    assert [[turn.text for turn in row.turns] for row in result] == [
        ["P", "C"],
        ["Q", "A"],
        ["Q", ""],
        ["", ""],
    ]


def reference_digests(rows):
    for conv_id in {row[0] for row in rows}:
        sorted_turns = sorted(
            (turn is None, turn, role or "", text or "")
            for cid, turn, role, text in rows
            if cid == conv_id
        )
        messages = [row[2:] for row in sorted_turns]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        marker_chars = len(messages) * len("<|im_start|><|im_end|>")
        escape_chars = transcript.replace("\\", "").count("<|")
        yield conv_id, len(messages), sha256(transcript), len(loss_text), sha256(
            loss_text
        ), len(transcript) + marker_chars + escape_chars


@pytest.mark.parametrize(
    ("session", "part_turns"), [("spark", 512), ("strained_spark", 8)]
)
def test_edge_case_conversations_round_trip_with_and_without_chunking(
    request, session, part_turns
):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"<\\|{turn}<|im_end|>😀")
        for turn in range(-5, 100)
    ]
    rows += [(None, None, "assistant", str(n % 7)) for n in range(60)]
    rows += [
        (2, None, "assistant", None),
        (2, 0, None, "a"),
        (2, 0, "gpt", "b"),
        (2, 0, "gpt", "b"),
    ]
    rows += [(3, 0, "assistant", "é" * 500_000)]
    turns_df = with_clashing_columns(turns(request.getfixturevalue(session), rows))
    conversations = chat.format_turns(turns_df, part_turns=part_turns)
    assert conversations.parts.agg(F.max(size("turns"))).first()[0] <= part_turns
    assert_same_rows(
        jobs.compute_chat_digests(conversations).collect(), reference_digests(rows)
    )
    assert jobs.compute_chat_digests(chat.format_turns(turns_df.limit(0))).count() == 0


def test_sample_digests_match_reference_sql(spark, medium_dir):
    turns_df = jobs.read(spark, medium_dir, "conversations")
    expected = (
        duckdb.connect()
        .register("conversations", turns_df.toArrow())
        .sql(jobs.CHAT_DIGESTS_SQL)
    )
    digests_df = jobs.compute_chat_digests(chat.format_turns(turns_df))
    assert_same_rows(digests_df.select(expected.columns).collect(), expected.fetchall())
