"""Test SimHash and connected components against brute-force reference implementations."""

import random
import string

import pytest
import xxhash
from pyspark.sql.functions import lit

from citeflow.llm import components, jobs, simhash
from citeflow.llm.simhash import (
    SimHashConfig,
    compute_block_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    write_data_folder,
    documents,
    edge_case_rows,
    random_prose,
    with_clashing_columns,
    split_words,
)

UINT64_MASK = 2**64 - 1


def reference_simhash(text):
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(rows):
    fingerprints = [reference_simhash(row[1]) for row in rows]
    labels = list(range(len(rows)))
    for i, fingerprint in enumerate(fingerprints):
        neighbor_labels = {
            labels[j]
            for j in range(i + 1)
            if (fingerprints[j] ^ fingerprint).bit_count() <= 4
        }
        labels = [
            min(neighbor_labels) if label in neighbor_labels else label
            for label in labels
        ]
    ids_by_label = {
        label: [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        for label in labels
    }
    return [
        (row[0], fingerprint, min(ids_by_label[label], default=None))
        for row, fingerprint, label in zip(rows, fingerprints, labels)
    ]


def collect_groups(df, config=SimHashConfig()):
    return [
        (row[0], row[1] & UINT64_MASK, row[2])
        for row in find_near_duplicate_groups(df, config).collect()
    ]


def make_near_duplicates(count):
    rng = random.Random(3)
    words = random_prose(77, 300).split()
    for i in range(count):
        edited = list(words)
        for position in rng.sample(range(len(words)), 1 + i % 12):
            edited[position] = f"edit{i}"
        yield 100 + i, " ".join(edited), "a"


def test_simhash_groups_match_brute_force_on_sample_data(spark, small_dir):
    rows = jobs.read(spark, small_dir, "documents").collect()
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in brute_force_groups(rows)
    ]
    assert_same_rows(jobs.simhash_groups(spark, small_dir).collect(), expected)


def test_simhash_groups_match_brute_force_on_edge_cases(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, documents=documents(spark, edge_case_rows()))
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in brute_force_groups(edge_case_rows())
    ]
    assert_same_rows(jobs.simhash_groups(spark, data_dir).collect(), expected)


@pytest.mark.parametrize(
    "method", [SimHashConfig(), SimHashConfig(tile_size=8, chance_bucket_size=0.001)]
)
def test_finds_all_matches_with_skewed_buckets_and_edge_cases(strained_spark, method):
    rows = [
        *edge_case_rows(),
        *make_near_duplicates(200),
        *((n, random_prose(77, 300), "a") for n in range(500, 600)),
    ]
    expected = brute_force_groups(rows)
    assert 20 < len({min_id for *_, min_id in expected}) < 150
    assert_same_rows(
        collect_groups(with_clashing_columns(documents(strained_spark, rows)), method),
        expected,
    )


@pytest.mark.parametrize(("count", "tables"), [(10**6, 5), (10**8, 15), (10**10, 35)])
def test_similar_fingerprints_share_blocking_key_across_corpus_sizes(count, tables):
    masks = compute_block_masks(count, SimHashConfig())
    rng = random.Random(4)
    assert len(masks) == tables
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_finds_component_roots_of_chain_and_star_graphs(spark):
    nodes = random.Random(5).sample(range(-(2**40), 2**40), 900)
    chain, star = nodes[:600], nodes[600:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star[1:])]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, other long"
    )
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(components.find_component_roots(edges_df).collect(), expected)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    df = with_clashing_columns(documents(spark, edge_case_rows()))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert_same_rows(
        [row[:3] for row in deduplicated_df.collect()],
        [edge_case_rows()[n] for n in (0, 1, 4, 5, 7, 8, 9, 11, 12)],
    )


def test_deduplication_shuffles_text_once(strained_spark, small_dir):
    deduplicated_df = drop_near_duplicates(
        jobs.read(strained_spark, small_dir, "documents")
    )
    plan_above_scan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("FileScan")[0]
    )
    assert plan_above_scan.count("Exchange") == 1


def test_tied_bits_are_zero_and_empty_input_returns_no_rows(spark):
    first_hash, second_hash = (
        xxhash.xxh64_intdigest(shingle, 42) for shingle in (b"a b c d", b"b c d e")
    )
    assert (
        spark.range(1).select(simhash.fingerprint(lit("A b c\td E"))).first()[0]
        & UINT64_MASK
        == first_hash & second_hash
    )
    assert (
        collect_groups(documents(spark, []))
        == drop_near_duplicates(documents(spark, [])).collect()
        == []
    )
