"""Tests for variable-capacity best-fit sequence packing."""

import random
from collections import Counter

import pytest
import tiktoken

from citeflow.llm import jobs
from citeflow.llm.packing import (
    PackingConfig,
    Vocabulary,
    compute_attention_costs,
    pack_best_fit,
    pack_documents,
)
from tests.llm.corpus import (
    write_data_folder,
    documents,
    edge_case_rows,
    with_clashing_columns,
)

# Synthetic vocabulary with one token per byte, so the end-of-document token ID is 256.
BYTE_VOCABULARY = Vocabulary({bytes([value]): value for value in range(256)})

# The GPT-2 pre-tokenization regex, as originally published.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def count_pieces(sequences):
    """Validate the packed sequences and count each (doc_id, offset, tokens) chunk."""
    chunk_counts = Counter()
    for row in sequences:
        assert row.n_tokens == len(row.token_ids) == sum(row.lengths) <= row.capacity
        start = 0
        for doc_id, offset, length in zip(row.doc_ids, row.offsets, row.lengths):
            chunk_counts[
                doc_id, offset, tuple(row.token_ids[start : start + length])
            ] += 1
            start += length
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    return chunk_counts


def cut(tokenized_docs, max_length):
    return Counter(
        (doc_id, offset, tuple(tokens[offset : offset + max_length]))
        for doc_id, tokens in tokenized_docs
        for offset in range(0, len(tokens), max_length)
    )


def test_opens_bin_with_lowest_cost_per_token_then_shrinks_to_fit():
    costs = {4: 6, 10: 10, 20: 30}
    assert pack_best_fit([15, 7, 6, 4, 3, 2, 2, 1], costs) == [
        (20, [0, 5, 6, 7]),
        (10, [1, 4]),
        (10, [2, 3]),
    ]
    assert pack_best_fit([9, 3], costs) == [(10, [0]), (4, [1])]
    assert pack_best_fit([], costs) == []


@pytest.mark.parametrize("seed", range(10))
def test_best_fit_matches_linear_scan_of_bins(seed):
    rng = random.Random(seed)
    costs = compute_attention_costs((16, 32, 64), overhead=8, width=128)
    lengths = [rng.randint(1, rng.choice((10, 64))) for _ in range(200)]
    free_space, bins = [], []
    for item in sorted(range(200), key=lambda index: -lengths[index]):
        if not any(space >= lengths[item] for space in free_space):
            free_space.append(
                min(
                    (size for size in costs if size >= lengths[item]),
                    key=lambda size: costs[size] / size,
                )
            )
            bins.append([])
        _, bin_index = min(
            (space, bin_index)
            for bin_index, space in enumerate(free_space)
            if space >= lengths[item]
        )
        free_space[bin_index] -= lengths[item]
        bins[bin_index].append(item)
    sizes = [
        min(size for size in costs if size >= sum(lengths[item] for item in items))
        for items in bins
    ]
    assert pack_best_fit(lengths, costs) == list(zip(sizes, bins))


def test_packs_each_token_exactly_once_on_edge_case_rows(spark):
    config = PackingConfig(compute_attention_costs((64, 256, 1024)), pool_tokens=2000)
    sequences = pack_documents(
        with_clashing_columns(documents(spark, edge_case_rows())),
        BYTE_VOCABULARY,
        config,
    ).collect()
    assert count_pieces(sequences) == cut(
        [(row[0], [*(row[1] or "").encode(), 256]) for row in edge_case_rows()], 1024
    )
    assert all(
        row.capacity == min(size for size in config.costs if size >= row.n_tokens)
        for row in sequences
    )
    assert pack_documents(documents(spark, []), BYTE_VOCABULARY).count() == 0


def reference_encoder():
    ranks = Vocabulary.load().ranks
    encoding = tiktoken.Encoding(
        "plain", pat_str=GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: [*encoding.encode_ordinary(text or ""), len(ranks)]


def test_packs_sample_data_with_little_padding(spark, small_dir):
    sequences = jobs.packed_sequences(spark, small_dir).collect()
    encode = reference_encoder()
    rows = jobs.read(spark, small_dir, "documents").collect()
    assert count_pieces(sequences) == cut(
        [(row.doc_id, encode(row.text)) for row in rows], 8192
    )
    assert sum(row.n_tokens for row in sequences) > 0.98 * sum(
        row.capacity for row in sequences
    )


def test_job_handles_edge_case_rows(spark, tmp_path):
    sequences_df = jobs.packed_sequences(
        spark, write_data_folder(tmp_path, documents=documents(spark, edge_case_rows()))
    )
    encode = reference_encoder()
    assert count_pieces(sequences_df.collect()) == cut(
        [(doc_id, encode(text or "")) for doc_id, text, _ in edge_case_rows()], 8192
    )


def test_unusual_whitespace_and_special_tokens_are_encoded_as_plain_text(spark):
    rng = random.Random(6)
    encode = reference_encoder()
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        " ",
        " ",
        "\x1c",
        "'s",
        "'",
        "é",
        "word",
        "12",
        "!",
        "<|endoftext|>",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 40)))) for n in range(2000)
    ]
    sequences = pack_documents(documents(spark, rows), Vocabulary.load()).collect()
    assert count_pieces(sequences) == cut([(n, encode(text)) for n, text in rows], 8192)


@pytest.mark.parametrize("run", [" ", "\n", "ab"])
def test_very_long_character_run_is_tokenized_losslessly(run):
    vocabulary = Vocabulary.load()
    text = f"start{run * 1_200_000}end"
    bytes_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    assert (
        b"".join(
            bytes_by_id[token_id]
            for token_id in vocabulary.encoder()(text)[:-1].tolist()
        )
        == text.encode()
    )
