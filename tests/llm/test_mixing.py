"""Tests for source mixing with pivotal sampling."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from citeflow.llm import jobs, mixing
from citeflow.llm.columns import word_count
from citeflow.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    write_data_folder,
    documents,
    edge_case_rows,
    with_clashing_columns,
    split_words,
)

SIZED_DOCUMENT_SCHEMA = "doc_id long, source string, words long"


def assert_near_targets(rows, size_col="words"):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    for source_rows in by_source.values():
        sizes = [row[size_col] or 0 for row in source_rows]
        sampled_size = sum(row.copies * size for row, size in zip(source_rows, sizes))
        assert source_rows[0].source_size == sum(sizes)
        assert abs(sampled_size - source_rows[0].target) <= max(sizes) / 2 + 0.01
        assert max(row.copies for row in source_rows) <= 3


def test_pivotal_sample_preserves_total_and_expected_values():
    capacities = [900, 500, 500, 120, 30, 7]
    masses = [300, 450, 100, 60, 0, 7]
    outcomes = [
        mixing._pivotal_sample(list(masses), capacities, random.Random(seed))
        for seed in range(6000)
    ]
    for outcome in outcomes:
        assert sum(outcome) == sum(masses)
        assert (
            sum(0 < mass < capacity for mass, capacity in zip(outcome, capacities)) <= 1
        )
    for samples, mass, capacity in zip(zip(*outcomes), masses, capacities):
        assert sum(samples) / len(samples) == pytest.approx(mass, abs=0.025 * capacity)


def test_pivotal_sample_fully_rounds_large_row_and_preserves_expected_values():
    capacities = [size << 20 for size in [400, *[20] * 60]]
    masses = [
        capacity * (4 + index % 3) // 10 for index, capacity in enumerate(capacities)
    ]
    outcomes = [
        mixing._pivotal_sample(list(masses), capacities, random.Random(seed))
        for seed in range(3000)
    ]
    assert {outcome[0] for outcome in outcomes} == {0, capacities[0]}
    assert {sum(outcome) for outcome in outcomes} == {sum(masses)}
    for samples, mass, capacity in zip(zip(*outcomes), masses, capacities):
        assert 0 <= min(samples) and max(samples) <= capacity
        assert sum(samples) / len(samples) == pytest.approx(mass, abs=0.04 * capacity)


@pytest.mark.parametrize("share", [0.05, 0.5, 1.95])
def test_source_with_very_long_document_meets_target(spark, share):
    rows = [
        (100 * source + n, str(source), 20 if n else 900)
        for source in range(12)
        for n in range(100)
    ]
    plan_df = plan_mix(
        spark.createDataFrame(rows, SIZED_DOCUMENT_SCHEMA),
        MixConfig(share=share),
        size="words",
    )
    deviations_df = plan_df.groupBy("source").agg(
        F.sum(col("copies") * col("words")) - F.max("target")
    )
    assert max(abs(deviation) for _, deviation in deviations_df.collect()) <= 10.01


def test_excess_from_capped_sources_is_fully_redistributed(spark):
    rows = [(1, "a", 700), (2, "B", 230), (3, "c", 10), (4, None, 60), (5, "b", 0)]
    plan_df = plan_mix(
        spark.createDataFrame(rows, SIZED_DOCUMENT_SCHEMA),
        MixConfig(weights=(1, 2, 3)),
        size="words",
    )
    targets = {row.source: row.target for row in plan_df.collect()}
    assert targets == pytest.approx(
        {"B": 790 / 3, "a": 1580 / 3, "b": 0, "c": 30, None: 180}
    )


def test_targets_use_named_weights_and_fractional_share(spark):
    docs_df = spark.createDataFrame(
        [(1, "a", 100), (2, "b", 100), (3, None, 200)], SIZED_DOCUMENT_SCHEMA
    )
    plan_df = plan_mix(
        docs_df, MixConfig(weights={"a": 3, None: 1}, share=0.5), size="words"
    )
    assert {row.source: row.target for row in plan_df.collect()} == pytest.approx(
        {"a": 150, "b": 0, None: 50}
    )


def test_deep_tree_meets_targets_with_skewed_source_and_duplicate_rows(strained_spark):
    rng = random.Random(2)
    rows = [(n, rng.choice("aaaabc"), rng.randint(0, 40)) for n in range(900)]
    rows += [(None, "b", 10)] * 450 + [(None, None, None), (1, None, 3)]
    plan_rows = plan_mix(
        strained_spark.createDataFrame(rows, SIZED_DOCUMENT_SCHEMA),
        MixConfig((1, 2, 3), fan_in=8),
        size="words",
    ).collect()
    assert Counter(row[:3] for row in plan_rows) == Counter(rows)
    assert_near_targets(plan_rows)


def test_sample_data_meets_targets_regardless_of_partitioning(
    spark, strained_spark, medium_dir
):
    plan_rows = jobs.source_mix(spark, medium_dir).collect()
    assert_near_targets(plan_rows, "size")
    assert sorted(jobs.source_mix(strained_spark, medium_dir).collect()) == sorted(
        plan_rows
    )


def test_mix_with_many_null_ids_is_independent_of_partition_count(spark):
    def collect_plan(n_partitions):
        docs_df = spark.range(0, 32_000, 1, n_partitions).selectExpr(
            "if(id % 16 = 0, id, NULL) AS doc_id",
            "string(id % 3) AS source",
            "id % 50 AS words",
            "id % 7 AS note",
        )
        return plan_mix(docs_df, MixConfig((1, 2, 3)), size="words").collect()

    plan_rows = collect_plan(2)
    assert Counter(plan_rows) == Counter(collect_plan(8))
    assert_near_targets(plan_rows)


def test_pairwise_rule_preserves_inclusion_probability_of_very_long_document(spark):
    rows = [
        (100 * source + n, str(source), 300 if n else 20_000)
        for source in range(300)
        for n in range(61)
    ]
    plan_df = plan_mix(
        spark.createDataFrame(rows, SIZED_DOCUMENT_SCHEMA),
        MixConfig(share=0.4, outsize_ratio=None),
        size="words",
    )
    inclusion_rates = dict(plan_df.groupBy("words").avg("copies").collect())
    assert inclusion_rates == pytest.approx({300: 0.4, 20_000: 0.4}, abs=0.08)


def test_job_matches_reference_targets_on_edge_case_rows(spark, tmp_path):
    rows = edge_case_rows() + [
        (100 + n, "word " * (n * 37 % 900), "Zéc"[n % 3]) for n in range(90)
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = {
        source: 1 + n % 3
        for n, source in enumerate([*sorted(set(sizes) - {None}), None])
    }
    capped = {}
    while True:
        size_per_weight = (sizes.total() - sum(capped.values())) / sum(
            weights[source] for source in sizes.keys() - capped
        )
        targets = {
            source: size_per_weight * weight for source, weight in weights.items()
        } | capped
        if not (
            newly_capped := {
                source: 3 * size
                for source, size in sizes.items()
                if targets[source] > 3 * size
            }
        ):
            break
        capped |= newly_capped

    plan_rows = jobs.source_mix(
        spark, write_data_folder(tmp_path, documents=documents(spark, rows))
    ).collect()
    expected = [
        (doc_id, len(split_words(text)), sizes[source], float(targets[source]))
        for doc_id, text, source in rows
    ]
    assert_same_rows([row[:4] for row in plan_rows], expected)
    for row in plan_rows:
        rate = targets[row.source] / sizes[row.source]
        assert row.taken in (math.floor(rate) * row.size, math.ceil(rate) * row.size)
    assert_near_targets(plan_rows, "size")


def test_edge_case_rows_are_replicated_unchanged(spark):
    docs_df = with_clashing_columns(documents(spark, edge_case_rows()))
    config = MixConfig(weights={"a": 1, None: 1})
    mixed_df = mix_documents(docs_df, config)
    assert mixed_df.dtypes == docs_df.dtypes
    row_counts = Counter(row[:3] for row in mixed_df.collect())
    assert row_counts == {
        row: 3 * count
        for row, count in Counter(edge_case_rows()).items()
        if row[2] != "b"
    }
    plan_df = plan_mix(docs_df, config, size=word_count("text"))
    assert plan_df.agg(F.sum(col("copies"))).first()[0] == row_counts.total()
    assert plan_df.where("source = 'a'").first().source_size == sum(
        len(split_words(row[1])) for row in edge_case_rows() if row[2] == "a"
    )


def test_heavily_duplicated_row_is_fully_upsampled(spark):
    docs_df = documents(spark, [(1, "one word each")] * 6001)
    assert mix_documents(docs_df, MixConfig(share=2)).count() == 12_002


def test_empty_input_returns_no_rows(spark):
    assert mix_documents(documents(spark, []), MixConfig()).count() == 0
