"""Chat formatting with minimum-cost repair of the role sequence.

A valid conversation is an optional system turn followed by pairs of user and assistant turns.
A Viterbi search over that state machine finds the cheapest way to make a conversation valid by merging
turns into the previous one, relabelling them and inserting empty ones. No text is dropped or reordered.

Very long conversations are split into parts. Each part computes its minimum cost for every pair of entry
and exit states, those small cost matrices determine the boundary states, and the parts are then repaired
in parallel. Ties between equal-cost repairs are broken by transition order at the first turn where they
differ. That order is independent of the split points, so the result matches an unsplit repair.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rotunda.expressions import with_columns, literal, named
from rotunda.llm.corpus import TEXT, read_corpus
from rotunda.operators.joins import lookup
from rotunda.operators.ordering import number_rows
from rotunda.session import stage
from rotunda.sources.decoding import ROWS_PER_BATCH, decode_documents

# Role state machine. Each state is the role of the most recent turn.
START, FINAL = "start", "assistant"
NEXT_ROLES = {
    START: ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user",),
}

# Common aliases mapped to their canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "developer": "system",
}

TURNS_PER_PART = 4096

_REPAIRED_SCHEMA = (
    "text string, roles array<string>, assistant_spans array<struct<start: bigint, stop: bigint>>, "
    "edits array<struct<turn: bigint, action: string, role: string>>, cost bigint, left_open bigint"
)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type. Relabelling a known role costs the most, as it attributes text to another speaker."""

    merge: int = 1
    insert: int = 3
    relabel: int = 4
    label_unknown: int = 1


@dataclass(frozen=True)
class ChatTemplate:
    """Prefix and suffix for each turn's text, and the special ``markers`` they contain. Defaults to ChatML."""

    before: str = "<|im_start|>{role}\n"
    after: str = "<|im_end|>\n"
    between_merged: str = "\n\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def escape(self, text: str) -> str:
        """Insert a backslash after the first character of each marker, so that text cannot open or close a turn.

        An already escaped marker gets an extra backslash, so removing one always restores the original text.
        """
        for marker in self.markers:
            if marker[1:] in text:
                text = re.sub(
                    rf"{re.escape(marker[0])}(?=\\*+{re.escape(marker[1:])})",
                    r"\g<0>\\",
                    text,
                )
        return text


class Transition(NamedTuple):
    """Repair of one turn: the empty turns inserted before it, its role, and whether it merges into the previous turn."""

    inserted: tuple[str, ...]
    role: str
    merged: bool = False


def _build_transitions(state: str) -> list[Transition]:
    """Return the shortest transition from ``state`` to a new turn of each role, plus a merge if a previous turn exists."""
    shortest = {}
    paths = [(role,) for role in NEXT_ROLES[state]]
    for *inserted, role in paths:
        if role not in shortest:
            shortest[role] = Transition(tuple(inserted), role)
            paths += [(*inserted, role, next_role) for next_role in NEXT_ROLES[role]]
    return [
        *shortest.values(),
        *([] if state == START else [Transition((), state, merged=True)]),
    ]


_TRANSITIONS = {state: _build_transitions(state) for state in NEXT_ROLES}
_CLOSING_ROLES = {
    state: (
        ()
        if state == FINAL
        else next(
            (*transition.inserted, FINAL)
            for transition in transitions
            if transition.role == FINAL
        )
    )
    for state, transitions in _TRANSITIONS.items()
}


def _backtrack(path: tuple | None) -> list:
    """Unwind a linked list of (previous path, item) pairs and return its items from first to last."""
    items = []
    while path:
        path, item = path
        items.append(item)
    return items[::-1]


def _viterbi_step(
    best_paths: dict[str, tuple], get_transitions: Callable[[str], Iterable[tuple]]
) -> dict[str, tuple]:
    """Extend the best path to each state by one step. ``get_transitions`` yields (next state, cost, step) tuples.

    Paths are kept in tie-breaking order, and each state's transitions must be yielded in that order too.
    """
    next_paths = {}
    for state, (path_cost, path) in best_paths.items():
        for next_state, step_cost, step in get_transitions(state):
            if (
                next_state not in next_paths
                or path_cost + step_cost < next_paths[next_state][0]
            ):
                next_paths.pop(next_state, None)
                next_paths[next_state] = (path_cost + step_cost, (path, step))
    return next_paths


def _weighted_transitions(
    role: str | None, costs: EditCosts, state: str
) -> Iterator[tuple[str, int, Transition]]:
    relabel_cost = (
        costs.relabel if role in NEXT_ROLES and role != START else costs.label_unknown
    )
    for transition in _TRANSITIONS[state]:
        cost = (
            len(transition.inserted) * costs.insert
            + transition.merged * costs.merge
            + relabel_cost * (transition.role != role)
        )
        yield transition.role, cost, transition


def _viterbi_search(
    roles: Sequence[str | None], entry_state: str, costs: EditCosts
) -> dict[str, tuple]:
    """Return the minimum cost and transition path from ``entry_state`` to each state for the given roles."""
    best_paths = {entry_state: (0, None)}
    for role in roles:
        best_paths = _viterbi_step(
            best_paths, partial(_weighted_transitions, role, costs)
        )
    return best_paths


def _best_final_state(best_paths: dict[str, tuple], costs: EditCosts) -> str:
    return min(
        best_paths,
        key=lambda state: best_paths[state][0]
        + len(_CLOSING_ROLES[state]) * costs.insert,
    )


def _render(
    messages: list[tuple[str, list[str]]], is_last_part: bool, template: ChatTemplate
) -> dict:
    """Return the ``text``, the ``assistant_spans`` ending in it, and the last message's content offset (``left_open``).

    The first message continues one left unclosed by earlier parts, so its start offset is unknown here.
    """
    fragments, spans, offset, start = [], [], 0, None
    for index, (role, texts) in enumerate(messages):
        if role == START:
            continue
        is_closed = is_last_part or index + 1 < len(messages)
        prefix = template.before.format(role=role) if index else ""
        content = template.between_merged.join(map(template.escape, texts))
        suffix = template.after if is_closed else ""
        start = offset + len(prefix) if index else None
        if role == "assistant" and is_closed:
            spans.append((start, offset + len(prefix) + len(content)))
        fragments += [prefix, content, suffix]
        offset += len(prefix) + len(content) + len(suffix)
    return {"text": "".join(fragments), "assistant_spans": spans, "left_open": start}


def _repair_part(
    part: dict, costs: EditCosts, template: ChatTemplate
) -> Iterator[dict]:
    """Repair a part's ``turns`` from its ``entry`` state to its ``exit`` state. A null ``exit`` ends the conversation."""
    best_paths = _viterbi_search(
        [turn["role"] for turn in part["turns"]], part["entry"], costs
    )
    exit_state = part["exit"] or _best_final_state(best_paths, costs)
    closing_roles = () if part["exit"] else _CLOSING_ROLES[exit_state]
    messages, edits = [(part["entry"], [""])], []
    for turn, transition in zip(part["turns"], _backtrack(best_paths[exit_state][1])):
        messages += [(role, []) for role in transition.inserted]
        edits += [(turn["turn"], "insert", role) for role in transition.inserted]
        if transition.role != turn["role"]:
            edits.append((turn["turn"], "relabel", transition.role))
        if transition.merged:
            edits.append((turn["turn"], "merge", transition.role))
        else:
            messages.append((transition.role, []))
        messages[-1][1].append(turn["text"])
    messages += [(role, []) for role in closing_roles]
    yield {
        **_render(messages, not part["exit"], template),
        "roles": [role for role, _ in messages[1:]],
        "edits": [*edits, *((None, "insert", role) for role in closing_roles)],
        "cost": best_paths[exit_state][0] + len(closing_roles) * costs.insert,
    }


def _compute_part_costs(roles: list[str | None], costs: EditCosts) -> Iterator[dict]:
    searches = (
        (entry_state, _viterbi_search(roles, entry_state, costs))
        for entry_state in NEXT_ROLES
    )
    yield {
        "prices": [
            (entry_state, state, result[0])
            for entry_state, best_paths in searches
            for state, result in best_paths.items()
        ]
    }


def _part_transitions(part: dict, state: str) -> Iterator[tuple[str, int, dict]]:
    for edge in part["prices"]:
        if edge["entry"] == state:
            yield edge["exit"], edge["cost"], {
                "conv_id": part["conv_id"],
                "part": part["part"],
                **edge,
            }


def _resolve_boundary_states(parts: Iterator[dict], costs: EditCosts) -> Iterator[dict]:
    """Yield the ``entry`` and ``exit`` states of one conversation's parts, given their cost matrices (``prices``)."""
    best_paths = {START: (0, None)}
    for part in parts:
        best_paths = _viterbi_step(best_paths, partial(_part_transitions, part))
    *earlier_parts, last_part = _backtrack(
        best_paths[_best_final_state(best_paths, costs)][1]
    )
    yield from [*earlier_parts, {**last_part, "exit": None}]


def _resolve_boundary_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, costs: EditCosts
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    resolved = (
        row
        for _, group in groupby(parts, lambda part: part["conv_id"])
        for row in _resolve_boundary_states(group, costs)
    )
    for rows in batched(resolved, ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(rows), schema)


def _split_into_parts(
    turns_df: DataFrame, costs: EditCosts, part_turns: int
) -> DataFrame:
    """Split conversations into one row per ``part``, with its ``turns`` and required entry and exit states."""
    numbered_df = number_rows(stage(turns_df.distinct()), ["conv_id", "item"], "place")
    with_first_df = lookup(
        numbered_df,
        numbered_df.groupBy("conv_id").agg(*named(first="min(place)")),
        ["conv_id"],
    )
    grouped = with_first_df.groupBy(
        "conv_id", *named(part=f"(place - first) DIV {part_turns}")
    )
    parts_df = stage(grouped.agg(*named(turns="sort_array(collect_list(item))")))
    part_costs_df = decode_documents(
        parts_df.selectExpr("conv_id", "part", "turns.role AS roles"),
        "roles",
        partial(_compute_part_costs, costs=costs),
        "prices array<struct<entry: string, exit: string, cost: bigint>>",
    )
    schema = StructType(
        [
            parts_df.schema["conv_id"],
            *StructType.fromDDL("part bigint, entry string, exit string"),
        ]
    )
    resolve_states = partial(
        _resolve_boundary_batches, schema=to_arrow_schema(schema), costs=costs
    )
    states_df = (
        part_costs_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(resolve_states, schema)
    )
    return lookup(parts_df, states_df, ["conv_id", "part"], "inner")


def _repair_parts(
    parts_df: DataFrame, costs: EditCosts, template: ChatTemplate
) -> DataFrame:
    packed_df = parts_df.selectExpr(
        "conv_id", "part", "struct(turns, entry, exit) AS task"
    )
    return decode_documents(
        packed_df,
        "task",
        partial(_repair_part, costs=costs, template=template),
        _REPAIRED_SCHEMA,
    )


def _to_absolute_spans(parts_df: DataFrame) -> DataFrame:
    preceding_window = "OVER (PARTITION BY conv_id ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    lengths_df = parts_df.selectExpr(
        "conv_id", "part", "length(text) AS length", "left_open"
    )
    offsets_df = with_columns(
        lengths_df, shift=f"coalesce(sum(length) {preceding_window}, 0)"
    ).selectExpr(
        "conv_id",
        "part",
        "shift",
        f"max(shift + left_open) {preceding_window} AS opened",
    )
    span_expr = "struct(coalesce(shift + span.start, opened) AS start, shift + span.stop AS stop)"
    joined_df = lookup(parts_df, offsets_df, ["conv_id", "part"], "inner")
    return with_columns(
        joined_df, assistant_spans=f"transform(assistant_spans, span -> {span_expr})"
    ).drop("shift", "opened")


def repair_conversations(
    df: DataFrame,
    costs: EditCosts = EditCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair and render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per conversation, with ``part`` 0: the rendered ``text``, its ``roles``, the
    ``assistant_spans`` to train on (zero-based code point offsets), the ``edits`` applied and their ``cost``.
    Conversations longer than ``part_turns`` turns have additional parts. Summing their costs and concatenating their
    texts and arrays gives the unsplit result, so spans are always relative to the start of the conversation.
    Template markers inside a turn are escaped, so the text always parses back to exactly its ``roles``.

    Roles are case-insensitive and mapped through ``ROLE_ALIASES``; null or unknown roles are inferred. Null text is
    treated as empty. Null turn numbers sort last, ties are broken by role and then text, and rows are deduplicated.
    Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input returns no rows.
    """
    alias_literals = ", ".join(
        literal(name) for pair in ROLE_ALIASES.items() for name in pair
    )
    normalized_role = "lower(trim(make_valid_utf8(role)))"
    role_expr = f"coalesce(try_element_at(map({alias_literals}), {normalized_role}), {normalized_role})"
    turn_expr = f"struct(turn IS NULL AS unnumbered, bigint(turn) AS turn, {role_expr} AS role, {TEXT} AS text)"
    turns_df = df.selectExpr("conv_id", f"{turn_expr} AS item")
    long_convs_df = stage(df.groupBy("conv_id").count().where(f"count > {part_turns}"))
    short_conv_groups = lookup(turns_df, long_convs_df, ["conv_id"], "anti").groupBy(
        "conv_id"
    )
    parts_df = short_conv_groups.agg(
        *named(
            part="0L",
            turns="sort_array(collect_set(item))",
            entry=f"'{START}'",
            exit="string(NULL)",
        )
    )
    repaired_df = _repair_parts(parts_df, costs, template)
    if not long_convs_df.isEmpty():
        long_parts_df = _split_into_parts(
            lookup(turns_df, long_convs_df, ["conv_id"], "semi"), costs, part_turns
        )
        repaired_df = repaired_df.unionByName(
            _to_absolute_spans(stage(_repair_parts(long_parts_df, costs, template)))
        )
    return with_columns(
        repaired_df,
        assistant_spans="filter(assistant_spans, span -> span.start < span.stop)",
    ).drop("left_open")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every conversation with its roles repaired, rendered as ChatML."""
    return repair_conversations(read_corpus(spark, data_dir, "conversations"))
