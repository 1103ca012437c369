"""Tests for the quality rules and the quality classifier."""

import random
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import avg, col, explode, lit, sequence, when, xxhash64

from citeflow.llm import jobs, quality_classifier
from citeflow.llm.quality_classifier import TrainingConfig, fit, score
from citeflow.llm.quality_rules import QualityThresholds, clean_lines
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    write_data_folder,
    documents,
    edge_case_rows,
    random_prose,
    with_clashing_columns,
    split_words,
)


def collect_cleaned(spark, *texts, thresholds=QualityThresholds()):
    return (
        clean_lines(documents(spark, list(enumerate(texts))), thresholds)
        .orderBy("doc_id")
        .collect()
    )


def assert_metrics_match_sql(result_df, docs_df):
    connection = duckdb.connect()
    connection.register("documents", docs_df.toArrow())
    expected = connection.sql(jobs.QUALITY_MEASURES_SQL)
    assert_same_rows(
        collect_rows(result_df.select(expected.columns)), expected.fetchall()
    )


def test_metrics_match_sql_on_sample_data(spark, medium_dir):
    docs_df = jobs.read(spark, medium_dir, "documents")
    assert_metrics_match_sql(jobs.quality_verdicts(spark, medium_dir), docs_df)


def test_metrics_match_sql_on_edge_case_rows(spark):
    docs_df = documents(
        spark,
        [*edge_case_rows(), (20, "a b c a b c d\n\n\nx #<\nx #<\nx #< \n é é é é")],
    )
    assert_metrics_match_sql(clean_lines(with_clashing_columns(docs_df)), docs_df)


@pytest.mark.parametrize(
    ("line", "rule"),
    [
        ("Home | News | Sport | Weather", "navigation"),
        ("Shop » Garden » Tools.", "navigation"),
        ("Read more...", "navigation"),
        ("© 2020 Example. All Rights Reserved.", "boilerplate"),
        ("a heading without an end", "punctuation"),
        ("BUY!! NOW!! TODAY!!", "punctuation"),
        ("It costs $5, or 10% less!", None),
        ("She said “yes.”", None),
        ("これは文です。次", None),
        (random_prose(3, 32) + " The privacy policy was changed.", None),
    ],
)
def test_identifies_violated_line_rule(line, rule):
    assert QualityThresholds().broken_by(line.encode(), len(line.split())) == rule


def test_removes_failing_lines_and_preserves_others(spark):
    clean_text = f"{random_prose(1)}\r\n\n  {random_prose(2)}"
    dirty_row, clean_row = collect_cleaned(
        spark,
        f"Home | News | Sport\n{clean_text}\nAll rights reserved.\nthe end",
        clean_text,
    )
    assert (dirty_row.clean_text, dirty_row.kept, dirty_row.n_removed_words) == (
        clean_text,
        True,
        10,
    )
    assert (
        dirty_row.n_navigation_lines,
        dirty_row.n_boilerplate_lines,
        dirty_row.n_punctuation_lines,
    ) == (1, 1, 1)
    assert (clean_row.clean_text, clean_row.kept) == (clean_text, True)


def test_verdicts_at_threshold_boundaries(spark):
    def make_unpunctuated_line(count):
        return " ".join(f"w{index}" for index in range(count))

    texts = (
        random_prose(1, 50),
        random_prose(1, 49),
        *(
            f"{random_prose(1, 70)}\n{make_unpunctuated_line(count)}"
            for count in (30, 31)
        ),
    )
    verdicts = [
        (row.base_failed, row.kept) for row in collect_cleaned(spark, *texts, None, "")
    ]
    assert verdicts == [
        (False, True),
        (True, False),
        (False, True),
        (False, False),
        *[(True, False)] * 2,
    ]


def reference_verdict(text):
    """Return the expected (base_failed, kept) flags. Covers only the line types used in the test below."""
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_removed_words = 0
    for line in (text or "").split("\n"):
        n_words = len(split_words(line))
        is_navigation = (
            line.count("|") >= max(2, 0.15 * n_words) or line.lower() == "read more..."
        )
        is_boilerplate = n_words <= 25 and "all rights reserved" in line.lower()
        has_bad_punctuation = (
            not re.search(r"[.!?](\s|$)", line)
            or len(re.findall("[#*$%&|<>!?]", line)) > n_words
        )
        n_removed_words += n_words * (
            is_navigation or is_boilerplate or has_bad_punctuation
        )
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return base_failed, not base_failed and n_removed_words <= 0.3 * len(words)


def test_verdicts_match_reference_rules(spark, tmp_path):
    rng = random.Random(2)

    def generate_line():
        text = random_prose(rng.randrange(10**6), rng.randint(1, 32))
        bad_lines = [
            text.replace(".", ""),
            text.replace(" ", " | "),
            text.replace(" ", "!! "),
            "Read more...",
        ]
        return rng.choice([text] * 9 + [*bad_lines, f"{text} All rights reserved.", ""])

    rows = edge_case_rows() + [
        (n, "\n".join(generate_line() for _ in range(n % 12)), "a")
        for n in range(20, 320)
    ]
    expected = [(doc_id, *reference_verdict(text)) for doc_id, text, _ in rows]
    assert min(Counter(row[1:] for row in expected).values()) > 30
    verdicts_df = jobs.quality_verdicts(
        spark, write_data_folder(tmp_path, documents=documents(spark, rows))
    )
    assert_same_rows(
        verdicts_df.select("doc_id", "base_failed", "kept").collect(), expected
    )


def spoiled(text, seed):
    """Corrupt the text to create a synthetic low-quality example."""
    words, corruption_type = text.split(), seed % 3
    if corruption_type == 0:
        return " ".join(f"{word.upper()}!!" for word in words)
    return (
        " | ".join(words)
        if corruption_type == 1
        else " ".join(word for word in words[:15] for _ in range(8))
    )


def test_classifier_separates_held_out_corrupted_text_from_prose(spark):
    rows = [
        (n, random_prose(n) if n % 4 else spoiled(random_prose(n), n))
        for n in range(400)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 > 0)) for n in range(300)], "doc_id long, label int"
    )
    docs_df = documents(spark, rows)
    scored_rows = score(
        docs_df.where("doc_id >= 300"), fit(docs_df, labels_df)
    ).collect()
    assert [row.score >= 0.5 for row in scored_rows] == [
        row.doc_id % 4 > 0 for row in scored_rows
    ]


def test_held_out_accuracy_on_sample_data(spark, medium_dir):
    scores_df = jobs.quality_scores(spark, medium_dir).where("held_out")
    labeled_df = scores_df.join(jobs.read(spark, medium_dir, "labels"), "doc_id")
    assert (
        labeled_df.agg(avg((col("predicted") == col("quality")).cast("int"))).first()[0]
        > 0.95
    )


def test_dual_coordinate_descent_minimizes_regularized_hinge_loss():
    rng = random.Random(1)
    config = TrainingConfig(cost=1.0, tolerance=1e-4)
    examples = [
        (np.array(sorted(rng.sample(range(12), 4)), np.int32), rng.choice((-1, 1)))
        for _ in range(40)
    ]
    ratios = quality_classifier._log_count_ratios(examples, 1.0)
    weights, bias = quality_classifier._dual_coordinate_descent(
        examples, ratios, config
    )
    signed_features = np.zeros((len(examples), 13))
    for row, (feature_indices, label) in zip(signed_features, examples):
        row[feature_indices], row[12] = (
            label * quality_classifier._scale_features(feature_indices, ratios),
            label,
        )

    def objective(params):
        return params @ params / 2 + np.maximum(0, 1 - signed_features @ params).sum()

    solution = np.append(weights[:12], bias)
    perturbations = np.random.default_rng(0).normal(scale=0.05, size=(500, 13))
    assert all(
        objective(solution) <= objective(solution + delta) + 1e-3
        for delta in perturbations
    )


def test_edge_case_rows_and_labels_produce_valid_scores(spark):
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (5, 1),
        (6, None),
        (7, 0),
        (7, 1),
        (8, 0),
        (None, 1),
        (99, 1),
    ]
    docs_df = with_clashing_columns(documents(spark, edge_case_rows()))
    model = fit(docs_df, spark.createDataFrame(labels, "doc_id long, label int"))
    scored_rows = score(docs_df, model).collect()
    score_by_id = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert (
        score_by_id[2] == score_by_id[3] == score_by_id[4]
        and score_by_id[1] == score_by_id[9]
    )


def test_deduplicates_labeled_rows_before_training(spark):
    docs_df = documents(
        spark,
        [(1, random_prose(1)), (2, spoiled(random_prose(2), 0)), (3, random_prose(3))],
    )
    labels_df = spark.createDataFrame(
        [(1, 1), (2, 0), (3, 1)], "doc_id long, label int"
    )
    duplicated_df = docs_df.withColumn(
        "copy",
        explode(sequence(lit(1), when(docs_df.doc_id == 1, 50_000).otherwise(2))),
    )
    renamed_dfs = (
        df.withColumnRenamed("doc_id", "id") for df in (duplicated_df, labels_df)
    )
    assert (
        quality_classifier._sample_training_examples(
            *renamed_dfs, TrainingConfig(max_examples=2)
        ).count()
        == 2
    )
    assert np.array_equal(
        fit(duplicated_df, labels_df).weights, fit(docs_df, labels_df).weights
    )


def reference_margins(examples, texts):
    """Return margins from the same model fitted on dense, unhashed n-gram features by the projected gradient method."""

    def extract_ngrams(text):
        words = [word.lower() for word in map(str.encode, split_words(text))]
        char_classes = re.sub(
            "[0-9]",
            "0",
            re.sub("[A-Z]", "A", re.sub(r"[a-z]|[^\x00-\x7f]", "a", text or "")),
        )
        shapes = [re.sub(r"(.)\1+", r"\1", word) for word in split_words(char_classes)]
        shapes = [
            (shape, words[index - 1 : index] == [words[index]])
            for index, shape in enumerate(shapes)
        ]
        ngram_specs = [(words, 1), (words, 2), (shapes, 1), (shapes, 2), (shapes, 3)]
        return {
            tuple(tokens[start : start + size])
            for tokens, size in ngram_specs
            for start in range(len(tokens) - size + 1)
        }

    vocabulary = list(set().union(*(extract_ngrams(text) for text, _ in examples)))
    signs = np.array([2 * label - 1 for _, label in examples])

    def vectorize(input_texts):
        return np.array(
            [
                [ngram in ngrams for ngram in vocabulary]
                for ngrams in map(extract_ngrams, input_texts)
            ],
            float,
        )

    train_matrix = vectorize(text for text, _ in examples)
    pos_counts, neg_counts = (
        1 + train_matrix[signs == sign].sum(axis=0) for sign in (1, -1)
    )

    def build_features(matrix):
        scaled = matrix * np.log(
            pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum())
        )
        norms = np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-12)
        return np.column_stack([scaled / norms, np.ones(len(matrix))])

    signed_features = build_features(train_matrix) * signs[:, None]
    multipliers = np.zeros(len(examples))
    kernel = signed_features @ signed_features.T
    for _ in range(20_000):
        multipliers = np.clip(
            multipliers + (1 - kernel @ multipliers) / np.trace(kernel),
            0,
            TrainingConfig().cost,
        )
    return build_features(vectorize(texts)) @ signed_features.T @ multipliers


def test_job_matches_dense_reference_model_on_edge_case_rows(spark, tmp_path):
    rows = edge_case_rows() + [
        (n, random_prose(n, 40) if n % 2 else spoiled(random_prose(n, 40), n), "a")
        for n in range(20, 100)
    ]
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(20, 100)], "doc_id long, quality int"
    )
    data_dir = write_data_folder(
        tmp_path, documents=documents(spark, rows), labels=labels_df
    )
    scored_rows = jobs.quality_scores(spark, data_dir).collect()

    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0

    assert_same_rows(
        [row[:2] for row in scored_rows],
        [(row[0], is_held_out(row[0])) for row in rows],
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)

    text_by_id = {doc_id: text for doc_id, text, _ in rows}
    sampled_labels = [
        row
        for row in labels_df.orderBy(xxhash64(lit(0), "doc_id")).collect()
        if not is_held_out(row.doc_id)
    ]
    examples = [
        (text_by_id[doc_id], label)
        for row_number, (doc_id, label) in enumerate(sampled_labels, 1)
        if row_number % 5
    ]
    unique_id_rows = [row for row in scored_rows if row.doc_id not in (None, 7)]
    log_odds = [np.log(row.score / (1 - row.score)) for row in unique_id_rows]
    assert (
        np.corrcoef(
            log_odds,
            reference_margins(
                examples, [text_by_id[row.doc_id] for row in unique_id_rows]
            ),
        )[0, 1]
        > 0.999
    )


def test_score_defaults_to_one_half_without_training_examples(spark):
    empty_df = documents(spark, [])
    model = fit(empty_df, spark.createDataFrame([], "doc_id long, label int"))
    assert [
        row.score for row in score(documents(spark, [(1, "text")]), model).collect()
    ] == [0.5]
    assert score(empty_df, model).count() == clean_lines(empty_df).count() == 0
