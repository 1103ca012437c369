"""Repair conversations into an optional system turn and complete user/assistant pairs at minimum edit cost.

A node in the edit lattice pairs the number of rows consumed with the last role emitted. Edges keep, relabel
(rerole) or delete the next row, or insert a turn, and a bidirectional search finds the shortest path.
The search only needs a conversation's ``shape``, a role initial and a fault code per row; texts stay in Spark.

Long conversations are searched part by part, for every pair of entry and exit states. The same search
merges those results up a tree with bounded fan-in, then propagates the boundary states back down.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    rpad,
    rtrim,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    try_subtract,
    when,
    zeroifnull,
)

from citeflow.llm.cheapest_path import Edge, find_shortest_path
from citeflow.llm.columns import let, apply_row_udf
from citeflow.llm.conversations import MAX_TURNS_PER_PART, Conversations, group_turns
from citeflow.sources.workspace import materialize

# A state is the last role emitted. Each maps to the one role an edit may emit next and the resulting state.
_STATES = _NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_TRANSITIONS = {
    _NOTHING: ("user", _USER),
    _SYSTEM: ("user", _USER),
    _USER: ("assistant", _ASSISTANT),
    _ASSISTANT: ("user", _USER),
}
# The roles that must be inserted to reach the final state when the input ends in a given state.
_MISSING_ROLES = {
    _NOTHING: (),
    _SYSTEM: ("user", "assistant"),
    _USER: ("assistant",),
    _ASSISTANT: (),
}
_FINAL_STATE = len(_STATES)

_FAULT_CODES = {"blank": "b", "duplicate": "d", "truncated": "t"}
_NO_FAULT = "-"
_VALID_ROLE_PAIRS = ("su", "ua", "au")

_EDITS_SCHEMA = (
    "struct<cost: long, edits: array<struct<edit: string, place: int, role: string>>>"
)
_CROSSINGS_SCHEMA = "array<struct<entry: int, exit: int, cost: long, rank: int>>"
_ROUTE_SCHEMA = "array<struct<part: long, entry: int, exit: int>>"


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation, plus the penalty for retaining a truncated row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError("No cost may be negative, and inserting must not be free")


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = EditCosts(),
    *,
    part_turns: int = MAX_TURNS_PER_PART,
) -> Conversations:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Roles are compared by their initial, and the repaired sequence matches ``(s?(ua)+)?``. Each part has:

    - ``turns``: the repaired ``role`` and ``text``, with the ``edit`` and the original ``turn``;
    - ``audit``: the edit codes (K for keep, R for rerole, D for delete, I for insert), and their ``cost``. Ties
      between equal-cost repairs of a conversation are broken by the lexicographically smallest audit;
    - row counts by first matching fault: ``blank``, ``duplicate`` (same role and text as an earlier row)
      or ``truncated`` (no final ``.``, ``!`` or ``?``). Blank and duplicate rows are always deleted;
    - counts of ``illegal`` role transitions and of ``gaps`` (skipped turn numbers).

    Null turn numbers sort first, with ties broken by role and text. A null role or text is treated as empty,
    repeated rows count as duplicates, and rows with a null ID form one conversation. Texts and
    conversations may have any length, and ``part_turns`` does not affect the repair. Other columns are
    ignored, and empty input yields no parts.
    """
    conversations = group_turns(turns_df, part_turns=part_turns)
    short_df = _with_shape(
        conversations.short.withColumn("firsts", _first_occurrence_indices())
    ).withColumns(
        {"previous": lit(None), "entry": lit(_NOTHING), "exit": lit(_FINAL_STATE)}
    )
    long_df = (
        None
        if conversations.long is None
        else _with_boundary_states(conversations.long, costs, fan_in=max(part_turns, 2))
    )
    return Conversations(short_df, long_df).transform(
        lambda parts_df: _repair_parts(parts_df, costs)
    )


def find_min_cost_edits(
    shape: str,
    costs: EditCosts,
    entry_state: int = _NOTHING,
    exit_state: int = _FINAL_STATE,
) -> tuple | None:
    """Return the minimum repair cost between two states and its (edit code, row index, new role) tuples, or None."""
    path = find_shortest_path(
        list(_build_lattice(shape, costs)),
        _node_id(0, entry_state),
        _node_id(len(shape) // 2, exit_state),
    )
    if path is None:
        return None
    edits = []
    for edge in path:
        index, state = divmod(edge.source, len(_STATES))
        if index == len(shape) // 2:
            edits += [("I", None, role) for role in _MISSING_ROLES[state]]
        else:
            role = _TRANSITIONS[state][0] if edge.label in "IR" else None
            edits.append((edge.label, None if edge.label == "I" else index, role))
    return sum(edge.cost for edge in path), edits


def _node_id(index: int, state: int) -> int:
    return index * len(_STATES) + state


def _build_lattice(shape: str, costs: EditCosts) -> Iterator[Edge]:
    for index, (initial, fault) in enumerate(zip(shape[::2], shape[1::2])):
        penalty = costs.truncated if fault == _FAULT_CODES["truncated"] else 0
        for state, (role, next_state) in _TRANSITIONS.items():
            node = _node_id(index, state)
            yield Edge("D", costs.delete, node, _node_id(index + 1, state))
            yield Edge("I", costs.insert, node, _node_id(index, next_state))
            if fault in (_FAULT_CODES["blank"], _FAULT_CODES["duplicate"]):
                continue
            if initial == role[0]:
                yield Edge("K", penalty, node, _node_id(index + 1, next_state))
            else:
                yield Edge(
                    "R", penalty + costs.rerole, node, _node_id(index + 1, next_state)
                )
            if initial == "s" and state == _NOTHING:
                yield Edge("K", penalty, node, _node_id(index + 1, _SYSTEM))
    yield from _build_final_edges(len(shape) // 2, costs)


def _build_final_edges(index: int, costs: EditCosts) -> Iterator[Edge]:
    for state, roles in _MISSING_ROLES.items():
        yield Edge(
            "I" * len(roles),
            costs.insert * len(roles),
            _node_id(index, state),
            _node_id(index, _FINAL_STATE),
        )


def _first_occurrence_indices() -> Column:
    """Return, for each element of ``turns``, the index of the first turn with the same role and text."""
    role_text_pairs = transform("turns", lambda turn: turn.dropFields("turn"))
    return let(
        role_text_pairs,
        lambda pairs: transform(pairs, lambda pair: array_position(pairs, pair) - 1),
    )


def _role_initial(turn: Column) -> Column:
    return rpad(turn["role"], 1, " ")


def _with_shape(parts_df: DataFrame) -> DataFrame:
    """Add ``shape``: each turn's role initial and first fault. ``firsts`` holds the indices of non-duplicate turns."""

    def encode_turn(turn: Column, index: Column) -> Column:
        last_char = substring(rtrim(turn["text"], lit(" \t\n\x0b\x0c\r")), -1, 1)
        fault = (
            when(last_char == "", _FAULT_CODES["blank"])
            .when(~array_contains("firsts", index), _FAULT_CODES["duplicate"])
            .when(~last_char.isin(".", "!", "?"), _FAULT_CODES["truncated"])
            .otherwise(_NO_FAULT)
        )
        return concat(_role_initial(turn), fault)

    # Exploding a single-element array stops Spark from recomputing the shape for every reference to it.
    return parts_df.withColumn(
        "shape", explode(array(array_join(transform("turns", encode_turn), "")))
    )


def _with_boundary_states(
    parts_df: DataFrame, costs: EditCosts, fan_in: int
) -> DataFrame:
    """Add the shape, the preceding turn, and the entry and exit states to each part of a long conversation."""
    parts_df = materialize(parts_df.withColumn("key", struct("conv_id")), "parts")
    dedup_key = struct("col.role", sha2("col.text", 256))
    first_occurrences_df = (
        parts_df.select("key", "part", posexplode("turns"))
        .groupBy("key", dedup_key)
        .agg(F.min(struct("part", "pos")).alias("first"))
        .groupBy("key", col("first.part").alias("part"))
        .agg(collect_list("first.pos").alias("firsts"))
    )
    annotated_df = parts_df.join(
        first_occurrences_df, ["key", "part"], "left"
    ).withColumn("firsts", coalesce("firsts", array()))
    last_turn = element_at("turns", -1).withField("text", lit("")).alias("last")

    def compute_shape_crossings(shape: str) -> list[tuple]:
        return _compute_crossings(list(_build_lattice(shape, costs)), len(shape) // 2)

    crossings = apply_row_udf(
        compute_shape_crossings, _CROSSINGS_SCHEMA, "shape"
    ).alias("crossings")
    summaries_df = materialize(
        _with_shape(annotated_df).select("key", "part", "shape", last_turn, crossings),
        "outlines",
    )
    max_parts = summaries_df.groupBy("key").count().agg(F.max("count")).first()[0]
    previous_df = summaries_df.select(
        "key", (col("part") + 1).alias("part"), col("last").alias("previous")
    )
    return (
        parts_df.join(summaries_df.select("key", "part", "shape"), ["key", "part"])
        .join(_compute_routes(summaries_df, costs, max_parts, fan_in), ["key", "part"])
        .join(previous_df, ["key", "part"], "left")
    )


def _compute_routes(
    level_df: DataFrame, costs: EditCosts, max_parts: int, fan_in: int
) -> DataFrame:
    """Compute the ``entry`` and ``exit`` states of consecutive parts from their ``crossings``.

    At most ``fan_in`` parts are collected per group. Each group has its own crossings, so it is
    treated as a single part at the next level of the tree.
    """
    sorted_parts = sort_array(collect_list(struct("part", "crossings"))).alias("parts")
    if max_parts <= fan_in:
        groups_df = (
            level_df.groupBy("key")
            .agg(sorted_parts)
            .withColumns({"entry": lit(_NOTHING), "exit": lit(_FINAL_STATE)})
        )
    else:
        crossings = apply_row_udf(
            lambda parts: _compute_crossings(_build_part_lattice(parts), len(parts)),
            _CROSSINGS_SCHEMA,
            "parts",
        )
        grouped_df = level_df.groupBy(
            "key", expr(f"part div {fan_in}").alias("part")
        ).agg(sorted_parts)
        parent_df = materialize(grouped_df.withColumn("crossings", crossings), "groups")
        # A conversation may start at any offset within its first group.
        groups_df = parent_df.join(
            _compute_routes(
                parent_df, costs, 1 + math.ceil((max_parts - 1) / fan_in), fan_in
            ),
            ["key", "part"],
        )
    route = apply_row_udf(
        lambda parts, entry_state, exit_state: _find_min_cost_route(
            parts, costs, entry_state, exit_state
        ),
        _ROUTE_SCHEMA,
        "parts",
        "entry",
        "exit",
    )
    return groups_df.select("key", route.alias("route")).select("key", inline("route"))


def _compute_crossings(
    edges: list[Edge], length: int
) -> list[tuple[int, int, int, int]]:
    """Return (entry, exit, cost, rank) for the shortest path through a part between each reachable pair of states.

    The rank orders paths with the same entry state by audit string. Every audit ends with the part's
    last row, so none is a prefix of another and the rank is enough to break ties.
    """
    crossings = []
    for entry_state in _STATES:
        paths = (
            find_shortest_path(
                edges, _node_id(0, entry_state), _node_id(length, exit_state)
            )
            for exit_state in _STATES
        )
        for rank, path in enumerate(sorted(filter(None, paths))):
            crossings.append(
                (
                    entry_state,
                    path[-1].target % len(_STATES),
                    sum(edge.cost for edge in path),
                    rank,
                )
            )
    return crossings


def _build_part_lattice(parts: list[dict]) -> list[Edge]:
    """Build a lattice in which each edge spans an entire part."""
    return [
        Edge(
            str(crossing["rank"]),
            crossing["cost"],
            _node_id(index, crossing["entry"]),
            _node_id(index + 1, crossing["exit"]),
        )
        for index, part in enumerate(parts)
        for crossing in part["crossings"]
    ]


def _find_min_cost_route(
    parts: list[dict], costs: EditCosts, entry_state: int, exit_state: int
) -> list[tuple[int, int, int]]:
    """Return (part, entry, exit) for each part along the minimum-cost repair between two states."""
    edges = [*_build_part_lattice(parts), *_build_final_edges(len(parts), costs)]
    path = find_shortest_path(
        edges, _node_id(0, entry_state), _node_id(len(parts), exit_state)
    )
    entry_states = [edge.source % len(_STATES) for edge in path[: len(parts)]]
    return list(
        zip(
            (part["part"] for part in parts),
            entry_states,
            [*entry_states[1:], exit_state],
        )
    )


def _repair_parts(parts_df: DataFrame, costs: EditCosts) -> DataFrame:
    def find_edits(shape: str, entry_state: int, exit_state: int) -> tuple:
        return find_min_cost_edits(shape, costs, entry_state, exit_state)

    def apply_edit(edit: Column) -> Column:
        original = get("turns", edit["place"])
        return struct(
            original["turn"].alias("turn"),
            coalesce(edit["role"], original["role"]).alias("role"),
            coalesce(original["text"], lit("")).alias("text"),
            edit["edit"].alias("edit"),
        )

    def sum_over_adjacent_turns(metric) -> Column:
        values = transform(
            "turns",
            lambda turn, index: metric(
                coalesce(get("turns", index - 1), "previous"), turn
            ),
        )
        return aggregate(
            values, lit(0).cast("long"), lambda total, value: total + zeroifnull(value)
        )

    def count_skipped_turns(prev_turn: Column, turn: Column) -> Column:
        return greatest(try_subtract(turn["turn"], prev_turn["turn"]) - 1, lit(0))

    def is_illegal_transition(prev_turn: Column, turn: Column) -> Column:
        return (
            ~concat(_role_initial(prev_turn), _role_initial(turn)).isin(
                *_VALID_ROLE_PAIRS
            )
        ).cast("long")

    faults = regexp_replace("shape", "(?s).(.)", "$1")
    edits = col("repair.edits")
    repair = apply_row_udf(
        find_edits, _EDITS_SCHEMA, "shape", "entry", "exit", remembered=4096
    )
    repaired_df = parts_df.withColumn("repair", repair).select(
        "conv_id",
        "part",
        transform(F.filter(edits, lambda edit: edit["edit"] != "D"), apply_edit).alias(
            "repaired"
        ),
        array_join(edits["edit"], "").alias("audit"),
        "repair.cost",
        *(
            regexp_count(faults, lit(code)).cast("long").alias(name)
            for name, code in _FAULT_CODES.items()
        ),
        sum_over_adjacent_turns(is_illegal_transition).alias("illegal"),
        sum_over_adjacent_turns(count_skipped_turns).alias("gaps"),
    )
    return repaired_df.withColumnRenamed("repaired", "turns")
