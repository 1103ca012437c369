"""Tests comparing the generic operators with native Spark or brute-force reference results."""

import random
import statistics
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from citeflow.operators import bloom, ordered, ranking
from citeflow.operators.components import connected_components
from citeflow.operators.effects import fit_crossed_effects
from citeflow.operators.fuzzy import match_within_one_edit
from citeflow.operators.hot_keys import HotKeys
from citeflow.operators.joins import skew_safe_join
from citeflow.operators.scoring import area_under_roc
from citeflow.operators.timelines import fill_gaps
from citeflow.sources.workspace import materialize_and_measure
from tests.comparing import assert_same_rows, collect_rows
from tests.measuring import get_plan_metric


@pytest.fixture(scope="module")
def sides(strained_spark):
    left_rows = (
        [("hot", n % 5) for n in range(90)]
        + [(None, 1)] * 9
        + [("alone", 1), ("wide", 1)]
    )
    right_rows = [
        ("hot", 1),
        ("hot", 1),
        (None, 2),
        ("unused", 3),
        *[("wide", n) for n in range(30)],
    ]
    return (
        strained_spark.createDataFrame(left_rows, "key string, a int"),
        strained_spark.createDataFrame(right_rows, "key string, b int"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(sides, how):
    left, right = sides
    assert_same_rows(
        collect_rows(skew_safe_join(left, right, "key", how)),
        collect_rows(left.join(right, "key", how)),
    )


def test_join_supports_salting_both_sides(sides):
    left, right = sides
    salted_df = skew_safe_join(left, right, "key", right_hot=HotKeys(right, "key"))
    assert_same_rows(collect_rows(salted_df), collect_rows(left.join(right, "key")))


def test_salted_join_rejects_unsupported_joins_and_mismatched_key_types(sides):
    left, right = sides
    with pytest.raises(ValueError):
        skew_safe_join(left, right, "key", "full")
    with pytest.raises(ValueError):
        skew_safe_join(left, right, "key", "left", right_hot=HotKeys(right, "key"))
    with pytest.raises(ValueError, match="types"):
        skew_safe_join(left, right.select(col("b").cast("long").alias("a")), "a")


def test_only_high_frequency_keys_are_hot(spark):
    in_one_third = col("id") % 3 == 0
    in_one_percent = col("id") % 100 == 1
    key = when(in_one_third, -1).when(in_one_percent, -2).otherwise(col("id"))
    df = spark.range(3_000_000).select("id", key.alias("key"))
    assert list(HotKeys(df, "key").shards.values()) == [pytest.approx(32 / 3, abs=1)]
    assert HotKeys(df, "id").shards == {}


def test_duplicate_hot_key_rows_are_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    duplicates_df = session.range(0, 200_000, numPartitions=40).select(
        lit(0).cast("long").alias("id")
    )
    joined_df = skew_safe_join(duplicates_df, session.range(5), "id")
    partition_sizes = [
        count
        for _, count in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 80_000


@pytest.fixture(scope="module")
def series(strained_spark):
    rng = random.Random(1)
    keys = ["hot"] * 3 + [None, *map(str, range(40))]
    rows = [
        (
            rng.choice(keys[:4] if n % 2 else keys),
            n // 50,
            n,
            rng.choice([None, 1, 2, 3]),
        )
        for n in range(1500)
    ]
    return strained_spark.createDataFrame(
        rows, "key string, coarse int, fine int, value int"
    )


def test_sliced_windows_match_native_windows(series):
    amount = zeroifnull("value")
    sliced = (
        ordered.build_ordered_groups(series, "key", ["coarse", "fine"])
        .scan(before=ordered.previous("value"), total=ordered.group_sum(amount))
        .where(~col("value").eqNullSafe(col("before")))
        .scan(after=ordered.next_value("value"), so_far=ordered.running_sum(amount))
    )
    window = Window.partitionBy("key").orderBy("coarse", "fine")
    expected_df = (
        series.withColumn("before", lag("value").over(window))
        .withColumn("total", F.sum(amount).over(Window.partitionBy("key")))
        .where(~col("value").eqNullSafe(col("before")))
        .withColumns(
            {"after": lead("value").over(window), "so_far": F.sum(amount).over(window)}
        )
    )
    assert len(sliced.parts) == 2
    assert_same_rows(collect_rows(sliced.rows), collect_rows(expected_df))


def test_tied_rows_share_running_balance_for_hot_and_regular_keys(series):
    df = series.dropna()
    expected_df = df.withColumn(
        "balance", F.sum("value").over(Window.partitionBy("key").orderBy("coarse"))
    )
    assert_same_rows(
        collect_rows(ordered.with_running_balance(df, "key", "coarse", "value")),
        collect_rows(expected_df),
    )


def test_hot_group_is_sliced_when_leading_sort_key_is_constant(spark):
    df = spark.range(20_000).select(
        lit("hot").alias("key"), lit(0).alias("moment"), "id"
    )
    slice_sizes_df = (
        ordered.build_ordered_groups(df, "key", ["moment", "id"])
        .parts[1]
        .groupBy("_slice")
        .count()
    )
    assert max(count for _, count in collect_rows(slice_sizes_df)) < 3_000


def test_weighted_medians_are_exact(series):
    counts_df = series.dropna().groupBy("key", "coarse").count()
    values_by_key = defaultdict(list)
    for key, coarse, _, _ in collect_rows(series.dropna()):
        values_by_key[key].append(coarse)
    expected = [
        (key, float(statistics.median(values))) for key, values in values_by_key.items()
    ]
    assert_same_rows(
        collect_rows(ordered.weighted_median(counts_df, "key", "coarse", "count")),
        expected,
    )


@pytest.mark.parametrize("size", [1, 7, 10, 53])
def test_ranks_and_quantile_totals_handle_ties(spark, size):
    amounts = sorted((n * n % 7 for n in range(size)), reverse=True)
    df = spark.createDataFrame([(amount,) for amount in amounts], "amount long")
    expected_ranks = [(amount, amounts.index(amount) + 1) for amount in amounts]
    assert_same_rows(collect_rows(ranking.with_rank(df, "amount")), expected_ranks)
    deciles = defaultdict(list)
    for position, amount in enumerate(amounts):
        deciles[10 * position // size + 1].append(amount)
    expected_totals = [
        (decile, len(values), sum(values)) for decile, values in deciles.items()
    ]
    assert_same_rows(
        collect_rows(ranking.quantile_totals(df, "amount", 10)), expected_totals
    )


def test_gaps_are_filled_with_zeros(spark):
    counts_df = spark.createDataFrame([(7, 2), (4, 1)], "period int, n long")
    assert sorted(collect_rows(fill_gaps(counts_df, "period"))) == [
        (4, 1),
        (5, 0),
        (6, 0),
        (7, 2),
    ]


def brute_force_connected_components(links):
    components = [{node} for node in {node for node, _ in links}]
    nodes_by_link = defaultdict(set)
    for node, link in links:
        nodes_by_link[link].add(node)
    for link, nodes in nodes_by_link.items():
        if link is not None:
            merged = set().union(
                *(component for component in components if component & nodes)
            )
            components = [
                merged,
                *(component for component in components if not component & nodes),
            ]
    return [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(2)
    links = [
        *(
            (f"chain {n + offset:04d}", f"c{n}")
            for n in range(600)
            for offset in (0, 1)
        ),
        *((f"star {n}", "hub") for n in range(500)),
        *((f"web {rng.randrange(200)}", f"w{rng.randrange(300)}") for _ in range(330)),
        *[
            ("", "twice"),
            ("", "twice"),
            ("é", "twice"),
            ("unlinked", None),
            ("also unlinked", None),
        ],
    ]
    actual_df = connected_components(
        spark.createDataFrame(links, "node string, link string")
    )
    assert_same_rows(collect_rows(actual_df), brute_force_connected_components(links))


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def test_fuzzy_match_finds_all_pairs_within_one_edit(spark):
    short_texts = [
        "".join(letters) for n in (1, 2, 3, 4) for letters in product("AB", repeat=n)
    ]
    long_text = "THEQUICKBROWNFOXJUMPSOVERTHELAZYDOG0123456789"
    variants = {
        long_text[:pos] + inserted + long_text[pos + num_deleted :]
        for pos in range(len(long_text) + 1)
        for inserted, num_deleted in (("", 1), ("#", 1), ("#", 0), ("##", 1))
    }
    queries, targets = [*short_texts, *variants], [
        *short_texts,
        long_text,
        long_text[1:],
        long_text[:15],
        long_text[:16],
        long_text[:17],
    ]
    queries += [long_text[:15], long_text[1:17], long_text[:18]]
    matches_df = match_within_one_edit(
        spark.createDataFrame([(text,) for text in queries], "query string"),
        spark.createDataFrame([(text,) for text in targets], "target string"),
    )
    distances = ((a, b, edit_distance(a, b)) for a in queries for b in targets)
    assert_same_rows(
        collect_rows(matches_df), [row for row in distances if row[2] <= 1]
    )


def test_fuzzy_match_finds_single_edit_anywhere_in_long_string(spark):
    target = "".join(random.Random(6).choices("ABCDEFGH", k=513))
    variants = {
        target[:pos] + inserted + target[pos + num_deleted :]
        for pos in (0, 1, 254, 255, 256, 257, 511, 512)
        for inserted, num_deleted in (("", 1), ("#", 1), ("#", 0))
    } | {target + "#"}
    queries = [target, f"#{target[1:-1]}#", *variants]
    matches_df = match_within_one_edit(
        spark.createDataFrame([(text,) for text in queries], "query string"),
        spark.createDataFrame([(target,)], "target string"),
    )
    assert_same_rows(
        collect_rows(matches_df),
        [(target, target, 0), *((text, target, 1) for text in variants)],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(60_000).select("id", col("id").cast("string").alias("text"))
    bloom_filter = bloom.build_bloom_filter(df.where("id < 20000"), "text")
    matched_df = bloom.with_membership_flag(df, "text", bloom_filter, "passes").where(
        "passes"
    )
    assert matched_df.where("id < 20000").count() == 20_000
    assert matched_df.where("id >= 20000").count() < 40_000 * 0.005


def test_crossed_effects_match_closed_form_ridge_solution(strained_spark):
    rng = np.random.default_rng(3)
    subjects = np.minimum(rng.integers(0, 9, 400), 5)
    partners = rng.integers(0, 30, 400)
    y = subjects - partners / 10 + rng.normal(size=400)
    design = np.hstack([np.eye(6)[subjects], np.eye(30)[partners]])
    expected = np.linalg.solve(design.T @ design + 5 * np.eye(36), design.T @ y)

    rows = zip(subjects.tolist(), partners.tolist(), y.tolist())
    observations_df = strained_spark.createDataFrame(
        rows, "subject int, partner int, y double"
    )
    cells_df = observations_df.groupBy("subject", "partner").agg(
        F.count("*").alias("n"), F.sum("y").alias("y")
    )
    effects = [
        effect
        for _, effect in sorted(collect_rows(fit_crossed_effects(cells_df, penalty=5)))
    ]
    assert effects == pytest.approx(expected[:6], abs=1e-7)


def test_crossed_effects_iteration_avoids_shuffling_cells_with_few_subjects(
    spark, monkeypatch
):
    session = spark.newSession()
    # The subject vector fits under this broadcast threshold, but the cells table does not.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    rng = np.random.default_rng(5)
    subjects = rng.integers(0, 6, 2_000)
    partners = np.minimum(rng.integers(0, 600, 2_000), 399)
    y = subjects - partners / 100 + rng.normal(size=2_000)
    design = np.hstack([np.eye(6)[subjects], np.eye(400)[partners]])
    expected = np.linalg.solve(design.T @ design + 5 * np.eye(406), design.T @ y)
    shuffle_record_counts = []

    def materialize_spy(df, **metrics):
        df.collect()
        shuffle_record_counts.append(
            sum(get_plan_metric(df, "Exchange", "shuffleRecordsWritten"))
        )
        return materialize_and_measure(df, **metrics)

    monkeypatch.setattr(
        "citeflow.operators.effects.materialize_and_measure", materialize_spy
    )
    rows = zip(map(str, subjects), map(str, partners), y.tolist())
    observations_df = session.createDataFrame(
        rows, "subject string, partner string, y double"
    )
    cells_df = observations_df.groupBy("subject", "partner").agg(
        F.count("*").alias("n"), F.sum("y").alias("y")
    )
    effects = dict(collect_rows(fit_crossed_effects(cells_df, penalty=5)))
    assert effects == pytest.approx({str(n): expected[n] for n in range(6)}, abs=1e-7)
    assert 0 < max(shuffle_record_counts) < 100


def test_roc_auc_gives_ties_half_credit(spark):
    scores = [(0.9, True), (0.5, True), (0.5, False), (0.1, False)]
    df = spark.createDataFrame(scores, "risk double, happened boolean")
    assert area_under_roc(df, "risk", "happened") == 3.5 / 4
    assert area_under_roc(df.where("happened"), "risk", "happened") is None
