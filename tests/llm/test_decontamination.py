"""Tests for winnowing-based benchmark decontamination. All texts and benchmark items are synthetic."""

import random
import re

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from citeflow.llm import decontamination, jobs
from citeflow.llm.decontamination import (
    WinnowingConfig,
    find_contamination,
    remove_passages,
    winnow,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    write_data_folder,
    documents,
    edge_case_rows,
    random_prose,
    sha256,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def normalized_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(rows, items, window_size):
    ngram_index = {}
    for item_id, text in items:
        words = normalized_words(text)
        for start in range(max(len(words) - window_size, 0) + 1 if words else 0):
            ngram_index.setdefault(
                tuple(words[start : start + window_size]), set()
            ).add(item_id)
    for doc_id, text, *_ in rows:
        words, item_ids = normalized_words(text), set()
        hit_mask = ["."] * len(words)
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + length])):
                    item_ids |= matched_ids
                    hit_mask[start : start + length] = "x" * length
        spans = [match.span() for match in re.finditer("x+", "".join(hit_mask))]
        yield doc_id, len(words), spans, hit_mask.count("x"), sorted(item_ids - {None})


def collect_contamination(spark, rows, items, winnowing=WinnowingConfig()):
    docs_df = documents(spark, rows)
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    result_df = find_contamination(
        with_clashing_columns(docs_df), with_clashing_columns(benchmark_df), winnowing
    )
    return [
        (*row[:2], list(map(tuple, row.spans)), *row[3:]) for row in result_df.collect()
    ]


@given(st.lists(st.integers(-3, 3), min_size=6), st.integers(1, 6))
def test_winnow_selects_rightmost_minimum_of_each_window(hashes, window_size):
    windows = (
        range(start, start + window_size)
        for start in range(len(hashes) - window_size + 1)
    )
    expected = {min(reversed(window), key=hashes.__getitem__) for window in windows}
    assert winnow(np.array(hashes), window_size).tolist() == sorted(expected)


def test_flags_ten_word_overlap_but_not_nine(spark):
    item_words = (
        "one two three four five six seven eight nine ten eleven twelve".split()
    )
    rows = [
        (1, f"So: {', '.join(item_words[1:11]).upper()}!"),
        (2, " ".join([*item_words[:9], "x", *item_words[3:]])),
        (3, "Été, short ITEM; été short-item"),
    ]
    assert_same_rows(
        collect_contamination(
            spark, rows, [(7, " ".join(item_words)), (8, "été Short item")]
        ),
        [(1, 11, [(1, 11)], 10, [7]), (2, 19, [], 0, []), (3, 6, [(3, 6)], 3, [8])],
    )


@pytest.mark.parametrize(
    "winnowing",
    [WinnowingConfig(), WinnowingConfig(10, 1), WinnowingConfig(6, 6)],
    ids=str,
)
def test_matches_brute_force_on_two_word_vocabulary(strained_spark, winnowing):
    rng = random.Random(3)

    def random_text(min_words, max_words):
        return " ".join(rng.choices("ab", k=rng.randint(min_words, max_words)))

    items = [(n % 25, random_text(5, 24)) for n in range(30)]
    rows = [(n, random_text(0, 60)) for n in range(120)] + [
        (n, items[0][1]) for n in range(120, 180)
    ]
    expected = brute_force_contamination(rows, items, winnowing.window_words)
    assert_same_rows(
        collect_contamination(strained_spark, rows, items, winnowing), expected
    )


def test_saturated_filter_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 64)
    items = [(n, random_prose(n, 40)) for n in range(20)]
    rows = [
        (n, f"{random_prose(100 + n)} {random_prose(n, 12)}") for n in range(10, 30)
    ]
    assert_same_rows(
        collect_contamination(spark, rows, items),
        brute_force_contamination(rows, items, 10),
    )


def test_handles_edge_case_documents_and_items(spark, tmp_path):
    passage = " ".join(random_prose(5, 80_000).split()[-30:])
    items = [
        (9, passage),
        (10, passage),
        (10, passage),
        (None, random_prose(6)),
        (3, None),
        (4, "?!"),
        (5, "zola"),
    ]
    expected = list(brute_force_contamination(edge_case_rows(), items, 10))
    assert_same_rows(collect_contamination(spark, edge_case_rows(), items), expected)

    data_dir = write_data_folder(
        tmp_path,
        documents=documents(spark, edge_case_rows()),
        benchmark=spark.createDataFrame(items, ITEM_SCHEMA),
    )
    expected_digests = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(sorted(map(str, ids)))),
            n_hit > 0,
        )
        for doc_id, n_words, _, n_hit, ids in expected
    ]
    assert (5, 80_000, 30, 2, sha256("10,9"), True) in expected_digests
    assert_same_rows(
        jobs.benchmark_overlaps(spark, data_dir).collect(), expected_digests
    )


def test_handles_empty_tables(spark):
    assert collect_contamination(spark, [], [(1, "an item")]) == []
    assert collect_contamination(spark, [(1, "a text")], []) == [(1, 2, [], 0, [])]


def test_removal_preserves_formatting_and_creates_no_new_matches(spark):
    benchmark_df = spark.createDataFrame([(1, "red fox"), (2, "blue été")], ITEM_SCHEMA)
    texts = [
        "Q:\n  “ RED, fox!\n\nEnd.",
        "red Blue-été fox",
        "red fox blue été",
        "a  clean\ttext",
    ]
    cleaned_df = remove_passages(documents(spark, list(enumerate(texts))), benchmark_df)
    assert collect_rows(
        cleaned_df.orderBy("doc_id").select("text", "n_removed_words", "item_ids")
    ) == [
        ("Q:\n  “ […]!\n\nEnd.", 2, [1]),
        ("red […] fox", 2, [2]),
        ("[…]", 4, [1, 2]),
        (texts[3], 0, []),
    ]
    assert find_contamination(cleaned_df, benchmark_df).where("n_hit > 0").isEmpty()


def test_removal_matches_brute_force_on_edge_cases_and_many_duplicates(strained_spark):
    items = [
        (1, " ".join(random_prose(5, 80_000).split()[-30:])),
        (None, random_prose(6)),
        (2, random_prose(7, 12)),
    ]
    rows = [
        *edge_case_rows(),
        *[
            (
                None,
                f"{random_prose(7, 12)}\n{random_prose(8)}\n{random_prose(7, 12)}",
                "a",
            )
        ]
        * 40,
    ]
    expected = []
    for (doc_id, text, source), (_, _, spans, n_hit, ids) in zip(
        rows, brute_force_contamination(rows, items, 10)
    ):
        word_matches = list(re.finditer(r"[0-9A-Za-z\x80-\U0010FFFF]+", text or ""))
        for start, end in reversed(spans):
            text = f"{text[: word_matches[start].start()]}#{text[word_matches[end - 1].end() :]}"
        expected.append((doc_id, text, source, n_hit, ids))
    docs_df = with_clashing_columns(documents(strained_spark, rows)).withColumnRenamed(
        "key", "item_ids"
    )
    benchmark_df = strained_spark.createDataFrame(items, ITEM_SCHEMA)
    cleaned_df = remove_passages(docs_df, benchmark_df, marker="#")
    assert set(cleaned_df.columns) == {*docs_df.columns, "n_removed_words"}
    assert_same_rows(
        cleaned_df.select(
            "doc_id", "text", "source", "n_removed_words", "item_ids"
        ).collect(),
        expected,
    )
    assert remove_passages(docs_df.limit(0), benchmark_df.limit(0)).isEmpty()


def test_sample_overlaps_match_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        connection.register(
            table_name, jobs.read(spark, medium_dir, table_name).toArrow()
        )
    expected = connection.sql(jobs.BENCHMARK_OVERLAPS_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(collect_rows(jobs.benchmark_overlaps(spark, medium_dir)), expected)
