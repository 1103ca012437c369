"""Pack documents into training sequences of several allowed lengths using best-fit decreasing.

Chunks are placed, longest first, into the open sequence with the tightest fit (Ding et al., "Fewer truncations
improve language modeling", 2024). If none has space, a new sequence is opened with the lowest per-token
cost among the lengths that fit. Finally, each sequence is shrunk to the cheapest length that holds its
contents (Crainic et al., 2011).

Each task tokenizes its documents once and packs them in pools of bounded size. A pool of thousands
of chunks already leaves almost no padding, so the tokens never need to be shuffled.
"""

import base64
import os
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
# The atomic group does not change the matches. It lets the alternatives without a lookahead be tried in one pass.
# Whitespace runs are matched in bounded lengths, since an unbounded match overflows the regex engine's stack.
SPLIT_PATTERN = r"""(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s{1,65536}(?!\S)|\s+"""

_SEQUENCES_PER_BATCH = 256


def compute_attention_costs(
    lengths: Sequence[int], overhead: int = 256, width: int = 16_384
) -> dict[int, float]:
    """Return the cost of each sequence length: fixed overhead, a per-token term and a quadratic attention term."""
    return {length: overhead + length + length**2 / width for length in lengths}


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    Attributes:
        costs: A mapping from each allowed sequence length to the cost of one such sequence.
        pool_tokens: The approximate number of tokens packed together, which bounds task memory.
    """

    costs: Mapping[int, float] = field(
        default_factory=lambda: compute_attention_costs((512, 1024, 2048, 4096, 8192))
    )
    pool_tokens: int = 4_000_000


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. The end-of-document token id is the highest rank plus one."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a ranks file in tiktoken format, by default from the ``TOKENIZER_DIR`` directory."""
        if not (path or os.environ.get("TOKENIZER_DIR")):
            raise ValueError(
                "Pass the path of a vocabulary, or name its folder in TOKENIZER_DIR"
            )
        vocab_file = Path(
            path or Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken"
        )
        entries = map(bytes.split, vocab_file.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Return a function that encodes text as token ids and appends the end-of-document token."""
        encoding = tiktoken.Encoding(
            "ranks", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={}
        )
        eod_token = np.array([max(self.ranks.values()) + 1], np.uint32)
        return lambda text: np.concatenate(
            [encoding.encode_to_numpy(text, disallowed_special=()), eod_token]
        ).view(np.int32)


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    config: PackingConfig = PackingConfig(),
    *,
    identifier: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize and pack documents into one row per sequence, with every token appearing exactly once.

    - ``sequence_id``: unique, but not consecutive;
    - ``capacity``: one of the allowed lengths;
    - ``n_tokens`` and ``token_ids``: the contents, without padding;
    - ``doc_ids``, ``offsets``, ``lengths``: each chunk's document id, token offset within that
      document, and token count. These determine the attention mask and position ids.

    A document is split only if it exceeds the maximum sequence length, in which case it becomes full
    sequences plus a remainder. Null or empty text yields only the end-of-document token. Null ids are
    preserved, and duplicate rows are each packed. Chunks of equal length keep their input order, so
    the same input files produce the same sequences. Other columns are not read, and empty input
    gives empty output.
    """
    if not config.costs or min(config.costs) < 1:
        raise ValueError("There must be permitted lengths, all positive")
    texts = documents.select(col(identifier).alias("id"), col(text).alias("text"))
    schema = StructType.fromDDL(
        f"sequence_id long, capacity int, n_tokens int, doc_ids array<{texts.dtypes[0][1]}>, "
        "offsets array<long>, lengths array<int>, token_ids array<int>"
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for pool in _iter_token_pools(batches, vocabulary, config):
            packed = pack_best_fit([len(chunk.tokens) for chunk in pool], config.costs)
            for start in range(0, len(packed), _SEQUENCES_PER_BATCH):
                sequences = packed[start : start + _SEQUENCES_PER_BATCH]
                yield _to_record_batch(sequences, pool, next_id + start, arrow_schema)
            next_id += len(packed)

    return texts.mapInArrow(pack_partition, schema)


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, list[int]]]:
    """Return each bin's capacity and item indices. Every item must fit within the largest capacity."""
    by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(lengths)), key=lambda index: -lengths[index]):
        best_fit = bisect_left(open_bins, (lengths[item], 0))
        if best_fit < len(open_bins):
            free_space, bin_index = open_bins.pop(best_fit)
        else:
            free_space = next(
                capacity for capacity in by_unit_cost if capacity >= lengths[item]
            )
            bin_index = len(bins)
            bins.append([])
        bins[bin_index].append(item)
        if free_space > lengths[item]:
            insort(open_bins, (free_space - lengths[item], bin_index))
    loads = (sum(lengths[item] for item in items) for items in bins)
    return [
        (next(capacity for capacity in by_cost if capacity >= load), items)
        for load, items in zip(loads, bins)
    ]


@dataclass(frozen=True)
class _DocumentChunk:
    document: Any
    offset: int
    tokens: np.ndarray


def _iter_token_pools(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, config: PackingConfig
) -> Iterator[list[_DocumentChunk]]:
    encode = vocabulary.encoder()
    max_length = max(config.costs)
    pool, buffered_tokens = [], 0
    for batch in batches:
        for doc_id, text in zip(batch["id"].to_pylist(), batch["text"]):
            tokens = encode(text.as_py() or "")
            pool += (
                _DocumentChunk(doc_id, offset, tokens[offset : offset + max_length])
                for offset in range(0, len(tokens), max_length)
            )
            # The memory overhead of a chunk is roughly equivalent to 64 tokens.
            buffered_tokens += len(tokens) + 64
            if buffered_tokens >= config.pool_tokens:
                yield pool
                pool, buffered_tokens = [], 0
    yield pool


def _to_record_batch(
    sequences: list[tuple[int, list[int]]],
    pool: list[_DocumentChunk],
    first_id: int,
    schema: pa.Schema,
) -> pa.RecordBatch:
    sequence_chunks = [[pool[item] for item in items] for _, items in sequences]
    lengths = [[len(chunk.tokens) for chunk in chunks] for chunks in sequence_chunks]
    token_counts = list(map(sum, lengths))
    tokens = np.concatenate(
        [chunk.tokens for chunks in sequence_chunks for chunk in chunks]
    )
    columns = {
        "sequence_id": range(first_id, first_id + len(sequences)),
        "capacity": [capacity for capacity, _ in sequences],
        "n_tokens": token_counts,
        "doc_ids": [[chunk.document for chunk in chunks] for chunks in sequence_chunks],
        "offsets": [[chunk.offset for chunk in chunks] for chunks in sequence_chunks],
        "lengths": lengths,
        "token_ids": pa.ListArray.from_arrays(
            np.cumsum([0, *token_counts], dtype=np.int32), tokens
        ),
    }
    return pa.RecordBatch.from_pydict(columns, schema)
