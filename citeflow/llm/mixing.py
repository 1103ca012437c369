"""Mix sources to target weights using pivotal sampling, a form of dependent rounding (Deville and Tillé, 1998).

A source sampled at a rate of 1.4 gives each document one copy and a 0.4 probability of a second.
Independent Bernoulli draws would miss the target by many documents. Instead, pairs of documents randomly
exchange probability mass, preserving each one's expectation and their combined expected size, until one is
decided. The other moves up a tree of bounded-size groups, leaving one per source at the root.

All randomness is derived from row content, so the mix does not depend on file layout or cluster configuration.
"""

import math
import random
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from citeflow.llm.columns import as_column, unwrap_row, wrap_row, word_count
from citeflow.llm.rows import join_decisions, numbered, row_key
from citeflow.operators.hot_keys import HotKeys
from citeflow.operators.joins import skew_safe_join
from citeflow.operators.ordered import build_ordered_groups, running_sum
from citeflow.sources.workspace import materialize, materialize_and_measure

# Fixed-point scale per unit of size. Probability mass is exchanged as integers so none is lost to rounding.
_UNITS_PER_COPY = 1 << 20

# Maximum copies of a row generated in one batch. Larger counts are split and spread across tasks.
_TREE_FAN_IN = 256


@dataclass(frozen=True)
class MixConfig:
    """Target weights and sampling settings for a mix.

    Attributes:
        weights: A mapping from source to weight, where unlisted sources get 0, or a sequence of
            weights cycled over the sources in code point order, nulls last.
        share: The size of the mix, as a multiple of the total size of all documents.
        max_copies: The maximum number of copies of a document. If a source cannot reach its target
            within this limit, the shortfall is redistributed to the other sources by weight.
        fan_in: The expected number of documents per tree node.
        outsize_ratio: Pairing a long document with short ones seldom decides it, and a random draw at
            the root can then miss the target by its full size. A document more than this many times the
            size of the next is therefore pivoted against all shorter ones at once, and the root rounds
            towards the target. This biases the inclusion probabilities of documents at the root. With
            None, all pivots are pairwise, the root rounds randomly, and all probabilities are exact.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1.0,)
    share: float = 1.0
    max_copies: int = 3
    fan_in: int = 512
    seed: int = 0
    outsize_ratio: float | None = 2


def plan_mix(
    df: DataFrame,
    config: MixConfig,
    *,
    size: Column | str,
    source: str = "source",
    identifier: str = "doc_id",
) -> DataFrame:
    """Add each row's number of ``copies`` and its source's ``source_size`` and ``target``.

    By default, a source's sampled size misses its target by at most half the size of one of its rows, usually
    one of the smallest. Null is treated as a regular source. Null or negative sizes count as 0, and a source
    with a total size of 0 is not sampled. Rows with the same id, source and size, including null ids, form
    one sampling class, whose copies are distributed evenly among them. The result is deterministic for the
    same rows and seed. The added columns overwrite any with the same name, and empty input gives empty
    output. All columns are shuffled, so use ``mix_documents`` for full texts.
    """
    hashable_cols = [
        col("row")[name]
        for name, dtype in df.dtypes
        if not re.search("map<|variant", dtype)
    ]
    # ``serial`` only breaks ties between identical rows, which are interchangeable.
    sort_keys = {
        "lot": xxhash64(lit(config.seed), *hashable_cols),
        "serial": monotonically_increasing_id(),
    }
    keyed = df.select(
        wrap_row(), _sampling_class_key(col(identifier), col(source), as_column(size))
    )
    members = materialize(keyed.withColumns(sort_keys), "sized")
    hot_keys = HotKeys(members, "class")
    ranked = (
        build_ordered_groups(members, "class", list(sort_keys), hot=hot_keys)
        .scan(rank=running_sum(lit(1)))
        .rows
    )
    joined = skew_safe_join(
        ranked, _allocate_copies(members, config), "class", left_hot=hot_keys
    )
    allocated = joined.withColumn("copies", expr("(copies + rank - 1) div count"))
    return unwrap_row(allocated, "source_size", "target", "copies")


def mix_documents(
    documents: DataFrame,
    config: MixConfig,
    *,
    text: str = "text",
    source: str = "source",
    identifier: str = "doc_id",
) -> DataFrame:
    """Sample documents by word count, emitting one row per copy according to the rules of ``plan_mix``.

    All columns are preserved regardless of name, and the texts are shuffled once. Null text has zero words,
    and long texts are counted in full. Among rows with the same id, source and text, one representative is
    used for all copies. Empty input gives empty output.
    """
    key = row_key(identifier, source, text)
    sizes = documents.select(
        key, col(source).alias("source"), word_count(text).alias("size")
    )
    members = materialize(
        sizes.select(_sampling_class_key(col("key"), col("source"), col("size"))),
        "sized",
    )
    copies = col("copies")
    copy_counts, metrics = materialize_and_measure(
        _allocate_copies(members, config)
        .where(copies > 0)
        .select(col("class.id").alias("key"), copies),
        most=F.max(copies),
    )
    sampled = join_decisions(documents, key, copy_counts)
    if (metrics["most"] or 0) > _TREE_FAN_IN:
        starts = sequence(lit(0), copies - 1, lit(_TREE_FAN_IN))
        salted = (
            sampled.where(copies > _TREE_FAN_IN)
            .withColumn("start", explode(starts))
            .repartition("key", "start")
        )
        batches = salted.withColumn(
            "copies", least(copies - col("start"), lit(_TREE_FAN_IN))
        ).drop("start")
        sampled = sampled.where(copies <= _TREE_FAN_IN).unionByName(batches)
    return unwrap_row(sampled.select("row", explode(sequence(lit(1), copies))))


def _sampling_class_key(identifier: Column, source: Column, size: Column) -> Column:
    """Build the key shared by rows that are sampled together. Wrapping it in a struct makes joins null-safe."""
    source_key = struct(source.alias("name"))
    clamped_size = greatest(size.cast("long"), lit(0))
    return struct(
        identifier.alias("id"), source_key.alias("source"), clamped_size.alias("size")
    ).alias("class")


def _allocate_copies(members: DataFrame, config: MixConfig) -> DataFrame:
    """Return each ``class`` with its row ``count``, total ``copies``, ``source_size`` and ``target``.

    A class's expected number of copies has an integer and a fractional part. Only the fraction enters the tree.
    """
    if config.fan_in < 2:
        raise ValueError("The tree needs a fan-in of at least 2")
    sizes = members.select("class", "class.source", "class.size")
    targets, max_leaves = _compute_source_targets(sizes, config)
    classes = skew_safe_join(
        sizes.groupBy(sizes.columns).count(),
        targets,
        "source",
        left_hot=HotKeys(sizes, "source"),
    )
    class_hash = xxhash64(lit(config.seed), xxhash64("class.id"), "size")
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0)) * col(
        "count"
    )
    extra_copy_prob = expected_copies - floor(expected_copies)
    undecided = classes.withColumns(
        {
            "capacity": col("size") * _UNITS_PER_COPY,
            "mass": F.round(extra_copy_prob * col("size") * _UNITS_PER_COPY).cast(
                "long"
            ),
            "lot": class_hash,
            "node": pmod(class_hash, "leaves"),
        }
    )

    levels, n_nodes = [], max_leaves
    is_undecided = (col("mass") > 0) & (col("mass") < col("capacity"))
    while True:
        sampled = undecided.groupBy("source", "node").applyInArrow(
            _make_level_sampler(len(levels), config), undecided.schema
        )
        levels.append(materialize(sampled, "traded"))
        if n_nodes <= 1:
            break
        undecided = (
            levels[-1]
            .where(is_undecided)
            .withColumn("node", floor(col("node") / config.fan_in))
        )
        levels[-1] = levels[-1].where(~is_undecided)
        n_nodes = math.ceil(n_nodes / config.fan_in)

    # A zero-size class has no mass to exchange, so it gets an independent Bernoulli draw.
    uniform_draw = pmod(xxhash64("lot"), lit(_UNITS_PER_COPY)) / _UNITS_PER_COPY
    threshold = uniform_draw if config.outsize_ratio is None else lit(0.5)
    round_up = when(
        col("capacity") > 0, col("mass") > threshold * col("capacity")
    ).otherwise(extra_copy_prob > uniform_draw)
    copies = (floor(expected_copies) + round_up.cast("long")).alias("copies")
    return reduce(DataFrame.union, levels).select(
        "class", "count", copies, "source_size", "target"
    )


def _compute_source_targets(
    sizes: DataFrame, config: MixConfig
) -> tuple[DataFrame, int]:
    """Return each source's size, target and leaf count, along with the maximum leaf count."""
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        ceil(count("*") / config.fan_in).alias("leaves"),
    )
    sources, metrics = materialize_and_measure(
        _with_weights(totals, config.weights),
        size=F.sum("source_size"),
        leaves=F.max("leaves"),
    )
    budget = config.share * (metrics["size"] or 0)
    source_cap = col("source_size") * config.max_copies

    # Water-filling: raise the size per unit of weight until the uncapped sources absorb the excess.
    size_per_weight = 0.0
    while True:
        is_capped = source_cap <= size_per_weight * col("weight")
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, source_cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_size_per_weight = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if next_size_per_weight <= size_per_weight * (1 + 1e-12):
            break
        size_per_weight = next_size_per_weight
    target = least(source_cap.cast("double"), size_per_weight * col("weight"))
    return (
        sources.select("source", "source_size", "leaves", target.alias("target")),
        metrics["leaves"] or 0,
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("There must be weights, and none may be negative")
    source_name = col("source.name")
    if isinstance(weights, Mapping):
        weight_index = array_position(
            transform(lit(list(weights)), source_name.eqNullSafe), True
        )
        return sources.withColumn(
            "weight", lit([0.0, *values])[weight_index.cast("int")]
        )
    ranked = numbered(sources, source_name.asc_nulls_last())
    return ranked.withColumn(
        "weight", lit(values)[(col("position") % len(values)).cast("int")]
    )


def _make_level_sampler(level: int, config: MixConfig):
    """Return a function that samples one node at this tree level, leaving at most one row undecided."""

    def sample_node(node: pa.Table) -> pa.Table:
        # Pair large rows first, so that smaller rows can absorb their residual mass.
        node = node.sort_by([("capacity", "descending"), ("lot", "ascending")])
        rng = random.Random(f"{level} {node['lot'][0]}")
        is_root = node["leaves"][0].as_py() <= config.fan_in**level
        masses = _pivotal_sample(
            node["mass"].to_pylist(),
            node["capacity"].to_pylist(),
            rng,
            is_root,
            config.outsize_ratio,
        )
        mass_index = node.schema.get_field_index("mass")
        return node.set_column(
            mass_index, node.field(mass_index), pa.array(masses, pa.int64())
        )

    return sample_node


def _pivotal_sample(
    masses: list[int],
    capacities: list[int],
    rng: random.Random,
    is_root: bool = False,
    outsize_ratio: float | None = MixConfig.outsize_ratio,
) -> list[int]:
    """Transfer mass between pairs of rows until at most one is neither empty nor full, preserving expected mass.

    The exception is at the root, where no further partners are available. If an oversized row's partners
    cannot decide it in both directions, it moves deterministically in the direction with the smaller residual.
    """

    def is_undecided(row: int) -> bool:
        return 0 < masses[row] < capacities[row]

    def pivot(row: int, partners: list[int], minimize_residual: bool) -> None:
        # Partners split the transfer in the same proportions in either direction, which preserves their expectations.
        weights = {
            partner: max(
                masses[partner]
                * (capacities[partner] - masses[partner])
                // capacities[partner],
                1,
            )
            for partner in partners
        }
        total_weight = sum(weights.values())
        headroom = capacities[row] - masses[row]
        gain = min(
            headroom,
            *(
                masses[partner] * total_weight // weight
                for partner, weight in weights.items()
            ),
        )
        loss = min(
            masses[row],
            *(
                (capacities[partner] - masses[partner]) * total_weight // weight
                for partner, weight in weights.items()
            ),
        )
        if minimize_residual and headroom - gain != masses[row] - loss:
            delta = gain if headroom - gain < masses[row] - loss else -loss
        else:
            delta = gain if rng.randrange(gain + loss) < loss else -loss
        masses[row] += delta
        boundaries = (
            delta * cum_weight // total_weight
            for cum_weight in accumulate(weights.values(), initial=0)
        )
        for partner, (start, end) in zip(weights, pairwise(boundaries)):
            masses[partner] -= end - start

    pivot_row = last_pooled_row = None
    for candidate in filter(is_undecided, range(len(masses))):
        can_pool = outsize_ratio is not None and pivot_row not in (
            None,
            last_pooled_row,
        )
        if can_pool and capacities[pivot_row] > outsize_ratio * capacities[candidate]:
            pivot(
                pivot_row,
                list(filter(is_undecided, range(candidate, len(masses)))),
                is_root,
            )
            last_pooled_row = pivot_row
        if (
            pivot_row is not None
            and is_undecided(pivot_row)
            and is_undecided(candidate)
        ):
            pivot(pivot_row, [candidate], False)
        if pivot_row is None or not is_undecided(pivot_row):
            pivot_row = candidate if is_undecided(candidate) else None
    return masses
