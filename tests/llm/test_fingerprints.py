"""Tests for scaled MinHash (FracMinHash) sketches."""

import hashlib

import duckdb
import pytest
import xxhash
from pyspark.sql.functions import col, lit, spark_partition_id, substring, when

from citeflow.llm import fingerprints, jobs
from citeflow.llm.fingerprints import containment, merge, resemblance, sketch
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_prose,
    sha256,
    with_clashing_columns,
    split_words,
)


def shingles(text):
    words = split_words(text.lower())
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def make_pair_df(spark, left, right):
    return spark.createDataFrame([(left, right)], "left string, right string")


def test_full_sketch_has_one_hash_per_shingle(spark):
    docs_df = with_clashing_columns(documents(spark, edge_case_rows()))
    for row in fingerprints.with_sketches(docs_df, fraction=1).collect():
        assert len(row.sketch) == len(shingles(row.text or ""))


def test_sketch_keeps_all_hashes_below_threshold(spark):
    text = lit(random_prose(1, 4000))
    full_sketch, sampled_sketch = (
        spark.range(1).select(sketch(text, 1), sketch(text, 1 / 8)).first()
    )
    assert sampled_sketch == [value for value in full_sketch if value < 2**60]
    assert len(sampled_sketch) == pytest.approx(len(full_sketch) / 8, rel=0.15)


def test_containment_detects_short_text_in_long_text(spark):
    short_text = random_prose(1, 400)
    pair_df = make_pair_df(
        spark,
        short_text,
        f"{random_prose(2, 20_000)} {short_text} {random_prose(3, 20_000)}",
    )
    left, right = sketch("left"), sketch("right")
    short_in_long, long_in_short, jaccard = pair_df.select(
        containment(left, right), containment(right, left), resemblance(left, right)
    ).first()
    assert short_in_long == 1 and long_in_short == jaccard == pytest.approx(
        0.01, abs=0.005
    )


def test_resemblance_approximates_exact_jaccard_similarity(spark):
    left = f"{random_prose(1, 3000)} {random_prose(2, 1500)}"
    right = f"{random_prose(1, 3000)} {random_prose(3, 1500)}"
    exact = len(shingles(left) & shingles(right)) / len(
        shingles(left) | shingles(right)
    )
    estimate = (
        make_pair_df(spark, left, right)
        .select(resemblance(sketch("left"), sketch("right")))
        .first()[0]
    )
    assert estimate == pytest.approx(exact, abs=0.06)


def test_merged_sketches_of_overlapping_chunks_equal_document_sketch(spark):
    words = random_prose(4, 1000).split()
    chunks = " ".join(words[:504]), " ".join(words[500:])
    doc_sketch, merged_sketch = (
        make_pair_df(spark, *chunks)
        .select(sketch(lit(" ".join(words))), merge(sketch("left"), sketch("right")))
        .first()
    )
    grouped_df = fingerprints.merge_sketches_by_group(
        fingerprints.with_sketches(documents(spark, list(enumerate(chunks)))), "source"
    )
    assert (
        merged_sketch == doc_sketch == sorted(row.hash for row in grouped_df.collect())
    )


def test_handles_empty_texts_and_tables(spark):
    left, right = sketch("left"), sketch("right")
    columns = (
        fingerprints.sketch_to_hex(left),
        resemblance(left, right),
        containment(left, right),
    )
    assert tuple(make_pair_df(spark, None, " ").select(*columns).first()) == (
        "",
        None,
        None,
    )
    assert fingerprints.with_sketches(documents(spark, [])).count() == 0


def plain_fingerprint(text):
    def hash_words(words):
        value = 42
        for word in words:
            value = xxhash.xxh64_intdigest(word.encode(), value)
        return value >> 1

    return {value for value in map(hash_words, shingles(text)) if value < 2**60} or {
        2**64 - 1 - hash_words([text])
    }


def test_digests_match_python_reference_on_edge_cases_and_short_texts(spark):
    short_texts = [
        "the cat sat on the mat",
        "stock prices fell sharply today",
        "hello world",
        "hello world",
    ]
    rows = [
        *edge_case_rows(),
        *((20 + n, text, "a") for n, text in enumerate(short_texts)),
    ]
    sorted_docs = sorted(
        ((doc_id, text or "") for doc_id, text, _ in rows),
        key=lambda row: (
            row[0] is None,
            -(row[0] or 0),
            hashlib.md5(row[1].encode()).hexdigest(),
        ),
    )
    expected = []
    for (doc_id, text), (_, next_text) in zip(
        sorted_docs, sorted_docs[1:] + sorted_docs[:1]
    ):
        doc_sketch, *other_sketches = map(
            plain_fingerprint, (text, text[:400], next_text)
        )
        hex_sketches = (
            "".join(f"{value:016x}" for value in sorted(hashes))
            for hashes in (doc_sketch, other_sketches[0])
        )
        jaccard_scores = [
            len(doc_sketch & other) / len(doc_sketch | other)
            for other in other_sketches
        ]
        containment_scores = [
            len(doc_sketch & other) / len(doc_sketch) for other in other_sketches
        ]
        expected.append(
            (
                doc_id,
                len(text),
                sha256(text[:400]),
                *hex_sketches,
                *jaccard_scores,
                *containment_scores,
            )
        )
    assert [row[6] for row in expected[:4]] == [1, 0, 0, 0]

    paired_df = fingerprints.with_neighbours(
        with_clashing_columns(documents(spark, rows))
    )
    assert_same_rows(
        jobs.compute_edit_digests(
            paired_df.withColumn("edited", substring("text", 1, 400))
        ).collect(),
        expected,
    )
    assert fingerprints.with_neighbours(documents(spark, [])).count() == 0


def test_duplicate_rows_with_null_ids_do_not_skew_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids_df = session.range(32_000).select(
        when(col("id") % 16 == 0, col("id")).alias("doc_id")
    )
    paired_df = fingerprints.with_neighbours(
        ids_df.withColumn("text", col("doc_id").cast("string"))
    )
    partition_sizes = [
        row[1]
        for row in paired_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 32_000 and max(partition_sizes) < 10_000
    assert paired_df.where("text = '' and next_text != ''").select(
        "next_text"
    ).collect() == [("31984",)]


def test_sample_neighbours_match_reference_sql(spark, medium_dir):
    docs_df = jobs.read(spark, medium_dir, "documents")
    expected = (
        duckdb.connect()
        .register("documents", docs_df.toArrow())
        .sql(jobs.NEIGHBOURS_SQL)
    )
    assert_same_rows(
        fingerprints.with_neighbours(docs_df).select(expected.columns).collect(),
        expected.fetchall(),
    )
