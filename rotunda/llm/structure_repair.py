"""Conversation structure repair using Knuth's lightest derivation algorithm (Knuth, 1977).

A valid conversation is empty, or an optional system turn followed by user/assistant pairs. Rows are kept (K),
assigned a new role (R) or deleted (D), and empty turns are inserted (I). These edit codes form the audit string.

An item represents a repair of a span of rows that transitions from one state to another, where a state is the
initial of the last role. Single edits are axioms, and two adjacent items combine into one that covers both by
summing their costs and concatenating their audits. The combined weight is monotonic in the prefix's weight and
never below it, so an item is optimal the first time it is popped from a priority queue ordered by (cost, audit).

Long conversations are split into parts. Items are derived per part, the same search combines them to reach the
goal, and the parts are repaired in parallel. The result does not depend on the split points.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from hashlib import sha256
from heapq import heappop, heappush
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from rotunda.expressions import with_columns, literal, named
from rotunda.llm.batches import make_text_udf
from rotunda.llm.corpus import TEXT, WORD_PATTERN, sanitize_text
from rotunda.operators.joins import lookup
from rotunda.operators.ordering import number_rows
from rotunda.session import stage

START, GOAL = "^", "$"
# The role required of an inserted or reassigned turn in each state, and the states in which a conversation may end.
EXPECTED_ROLE = {START: "user", "s": "user", "u": "assistant", "a": "user"}
FINAL_STATES = (START, "a")

FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
ROWS_PER_PART = 1024

# The search represents each row as a one-character code: its role's initial, uppercased if the row is truncated.
_OTHER_ROLE, _MUST_GO, _END = "o", "x", "."
_SPANS_PER_BATCH = 64

_SENTENCE_END_PATTERN = literal(r"[.!?][\x20\x09-\x0D]*+\z")
_FAULTS_EXPR = f"""transform(rows, row -> CASE
    WHEN row.text NOT RLIKE {WORD_PATTERN} THEN 'blank'
    WHEN row.seen THEN 'duplicate'
    WHEN row.text NOT RLIKE {_SENTENCE_END_PATTERN} THEN 'truncated' END)"""
_ROLE_INITIAL_EXPR = (
    f"IF(left(row.role, 1) IN ('s', 'u', 'a'), left(row.role, 1), '{_OTHER_ROLE}')"
)
_ROW_CODES_EXPR = f"""array_join(zip_with(rows, faults, (row, fault) -> CASE
    WHEN fault IS NULL THEN {_ROLE_INITIAL_EXPR} WHEN fault = 'truncated' THEN upper({_ROLE_INITIAL_EXPR}) ELSE '{_MUST_GO}' END), '')
    || IF(is_last, '{_END}', '')"""
_REPAIR_SCHEMA = (
    "cost bigint, audit string, turns array<struct<place: int, role: string>>"
)
_CANDIDATES_TYPE = "array<struct<entry: string, exit: string, cost: bigint>>"


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit and the penalty for retaining a truncated row. Keeping a valid row costs nothing."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        # One audit of an item can be a prefix of another only if the rest is insertions. The two must then differ in
        # cost, or appending the same suffix to both could reverse their sort order.
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "No cost may be negative, and an insertion must cost something."
            )


class Item(NamedTuple):
    """A transition to the state ``exit`` that consumes a span of rows, or precedes it if ``width`` is 0."""

    cost: int
    audit: str
    exit: str
    width: int = 1


# The items derived for a span, keyed by entry state.
Span = Mapping[str, Sequence[Item]]


def lightest_derivations(spans: Sequence[Span], entry_state: str) -> Iterator[Item]:
    """Yield the best item per exit state that covers all ``spans`` from ``entry_state``, as each is finalized."""
    heap, finalized = [(0, "", 0, entry_state)], set()
    while heap:
        cost, audit, position, state = heappop(heap)
        if (position, state) in finalized:
            continue
        finalized.add((position, state))
        if position == len(spans):
            yield Item(cost, audit, state)
            continue
        for item in spans[position][state]:
            if (position + item.width, item.exit) not in finalized:
                heappush(
                    heap,
                    (
                        cost + item.cost,
                        audit + item.audit,
                        position + item.width,
                        item.exit,
                    ),
                )


def _axioms(row_code: str, state: str, costs: EditCosts) -> Iterator[Item]:
    expected_initial = EXPECTED_ROLE[state][0]
    yield Item(costs.insert, "I", expected_initial, width=0)
    if row_code == _END:
        if state in FINAL_STATES:
            yield Item(0, "", GOAL)
        return
    yield Item(costs.delete, "D", state)
    if row_code != _MUST_GO:
        penalty = costs.truncated * row_code.isupper()
        initial = row_code.lower()
        yield Item(costs.rerole + penalty, "R", expected_initial)
        if initial == expected_initial or (state, initial) == (START, "s"):
            yield Item(penalty, "K", initial)


def _row_spans(signs: str, costs: EditCosts) -> list[Span]:
    span_by_code = {
        code: {state: list(_axioms(code, state, costs)) for state in EXPECTED_ROLE}
        for code in set(signs)
    }
    return [span_by_code[code] for code in signs]


def _merge_spans(spans: Sequence[Span]) -> Span:
    return {
        entry_state: list(lightest_derivations(spans, entry_state))
        for entry_state in EXPECTED_ROLE
    }


def _find_best_repair(task: str, costs: EditCosts) -> tuple:
    """Return the cost and audit of the best repair, and each turn's source row index and new role.

    ``task`` is the concatenation of the entry state, the exit state and the row codes.
    """
    state, exit_state, row_codes = task[0], task[1], task[2:]
    best = next(
        item
        for item in lightest_derivations(_row_spans(row_codes, costs), state)
        if item.exit == exit_state
    )
    row_indices = iter(range(len(row_codes)))
    turns = []
    for edit in best.audit:
        row_index = None if edit == "I" else next(row_indices)
        if edit != "D":
            turns.append((row_index, None if edit == "K" else EXPECTED_ROLE[state]))
            state = (
                row_codes[row_index].lower() if edit == "K" else EXPECTED_ROLE[state][0]
            )
    return best.cost, best.audit, turns


def _list_candidates(signs: str, costs: EditCosts) -> list[tuple]:
    """Return a part's candidate repairs sorted by audit, so their indices can replace the audits as tie-breakers."""
    span = _merge_spans(_row_spans(signs, costs))
    candidates = sorted(
        (item.audit, entry, item.exit, item.cost)
        for entry, items in span.items()
        for item in items
    )
    return [candidate[1:] for candidate in candidates]


def _candidates_to_span(candidates: Iterable[dict]) -> Span:
    span = {state: [] for state in EXPECTED_ROLE}
    for index, candidate in enumerate(candidates):
        span[candidate["entry"]].append(
            Item(candidate["cost"], chr(index), candidate["exit"])
        )
    return span


def _select_candidates(parts: pa.Table) -> pa.Table:
    """Select each part's candidate (``choice``) on the best path to the goal, merging spans by tree reduction."""
    parts = parts.sort_by("part")
    span_batches = batched(
        (_candidates_to_span(candidates.as_py()) for candidates in parts["offers"]),
        _SPANS_PER_BATCH,
    )
    while len(spans := [_merge_spans(batch) for batch in span_batches]) > 1:
        span_batches = batched(spans, _SPANS_PER_BATCH)
    (goal,) = spans[0][START]
    return parts.drop_columns("offers").append_column(
        "choice", pa.array(map(ord, goal.audit), pa.int32())
    )


def _map_distinct_tasks(
    search: Callable[[str, EditCosts], object],
    costs: EditCosts,
    task: str,
    return_type: str,
) -> Column:
    """Apply ``search`` once per distinct ``task`` value in each batch, as most conversations share a few patterns."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def search_batch(tasks: pa.Array) -> pa.Array:
        encoded = tasks.dictionary_encode()
        return pa.array(
            [search(text, costs) for text in encoded.dictionary.to_pylist()], arrow_type
        ).take(encoded.indices)

    return make_text_udf(search_batch, return_type)(F.expr(task))


def _with_row_codes(parts: DataFrame) -> DataFrame:
    return with_columns(with_columns(parts, faults=_FAULTS_EXPR), signs=_ROW_CODES_EXPR)


def _build_single_part(df: DataFrame) -> DataFrame:
    ordered = df.groupBy("conv_id").agg(*named(rows="sort_array(collect_list(row))"))
    flagged_row = "struct(row.turn, row.role, row.text, array_position(said, said[place]) <= place AS seen)"
    parts = with_columns(
        ordered, said="transform(rows, row -> struct(row.role, row.text))"
    ).select(
        "conv_id",
        *named(
            part="0L",
            rows=f"transform(rows, (row, place) -> {flagged_row})",
            is_last="true",
        ),
    )
    return with_columns(
        _with_row_codes(parts), trail="rows", states=f"'{START}{GOAL}'", is_whole="true"
    )


def _split_into_parts(df: DataFrame, costs: EditCosts, part_rows: int) -> DataFrame:
    """Split conversations into parts of at most ``part_rows`` rows.

    Each part has its ``rows``, its entry and exit ``states``, and a ``trail`` of its rows plus the preceding row.
    """
    with_row_ids = stage(with_columns(df, copy="monotonically_increasing_id()"))
    numbered = with_columns(
        number_rows(with_row_ids, with_row_ids.columns, "place"),
        said="struct(row.role, sha2(row.text, 256))",
    )
    first_occurrences = numbered.groupBy("conv_id", "said").agg(
        *named(first_said="min(place)")
    )
    bounds = numbered.groupBy("conv_id").agg(
        *named(first="min(place)", last="max(place)")
    )
    joined = lookup(
        lookup(numbered, first_occurrences, ["conv_id", "said"]), bounds, ["conv_id"]
    )
    part_ids = f"array((place - first) DIV {part_rows}, (least(place + 1, last) - first) DIV {part_rows})"
    flagged_row = "struct(row.turn, row.role, row.text, place > first_said AS seen)"
    overlapping_parts = (
        with_columns(joined, part=f"explode(array_distinct({part_ids}))")
        .groupBy("conv_id", "part")
        .agg(
            *named(
                trail=f"sort_array(collect_list(struct(place, {flagged_row} AS row))).row",
                is_last="max(place) = max(last)",
            )
        )
    )
    parts = _with_row_codes(
        with_columns(
            overlapping_parts, rows=f"slice(trail, IF(part = 0, 1, 2), {part_rows})"
        )
    )
    candidates = stage(
        parts.withColumn(
            "offers",
            _map_distinct_tasks(_list_candidates, costs, "signs", _CANDIDATES_TYPE),
        )
    )
    choices = (
        candidates.select("conv_id", "part", "offers")
        .groupBy("conv_id")
        .applyInArrow(
            _select_candidates,
            candidates.selectExpr("conv_id", "part", "int(NULL) AS choice").schema,
        )
    )
    selected = lookup(candidates, choices, ["conv_id", "part"], "inner")
    return with_columns(
        selected, states="offers[choice].entry || offers[choice].exit", is_whole="false"
    )


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    turn_numbers = "array_distinct(array_compact(trail.turn))"
    gap_count = f"CAST(array_max(trail.turn) AS decimal(20, 0)) - array_min(trail.turn) + 1 - size({turn_numbers})"
    role_pairs = "transform(slice(trail, 2, size(trail)), (row, last) -> left(trail[last].role, 1) || left(row.role, 1))"
    row = "get(rows, step.place)"
    repaired_turn = f"struct({row}.turn AS turn, coalesce(step.role, {row}.role) AS role, coalesce({row}.text, '') AS text)"
    return parts.withColumn(
        "repair",
        _map_distinct_tasks(
            _find_best_repair, costs, "states || signs", _REPAIR_SCHEMA
        ),
    ).select(
        "conv_id",
        "part",
        "is_whole",
        *named(
            gaps=f"bigint(least(coalesce({gap_count}, 0), {2**63 - 1}))",
            **{
                name: f"bigint(size(filter(faults, fault -> fault = '{name}')))"
                for name in FAULTS
            },
            illegal=f"bigint(size(filter({role_pairs}, pair -> pair NOT IN ('su', 'ua', 'au'))))",
            cost="repair.cost",
            audit="repair.audit",
            turns=f"transform(repair.turns, step -> {repaired_turn})",
        ),
    )


def repair_structure(
    df: DataFrame, costs: EditCosts = EditCosts(), part_rows: int = ROWS_PER_PART
) -> DataFrame:
    """Validate and repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns each conversation's repaired ``turns``, the minimum ``cost``, the lexicographically first ``audit`` with
    that cost, and error counts: ``gaps`` in the turn numbers, ``illegal`` role transitions, and rows by their first
    matching fault. A row is ``blank`` if it has no words, a ``duplicate`` if its role and text occurred earlier, and
    ``truncated`` unless it ends in one of ``.!?``. Blank and duplicate rows are always deleted. Texts are never
    shortened.

    A conversation with more than ``part_rows`` rows is returned as one row per ``part``, with ``is_whole`` false.
    Summing the parts' counts and concatenating their audits and turns gives exactly the unsplit result.

    A null role or text is treated as empty. Null turn numbers sort first, ties are broken by role and then text, and
    a repeated row is a duplicate. Rows with a null ``conv_id`` form one conversation. Gap counts are capped at the
    maximum bigint. Other columns are ignored, and empty input produces empty output.
    """
    row_struct = (
        f"struct(bigint(turn) AS turn, {sanitize_text('role')} AS role, {TEXT} AS text)"
    )
    packed = df.selectExpr("conv_id", f"{row_struct} AS row")
    long_conversations = stage(
        df.groupBy("conv_id").count().where(f"count > {part_rows}")
    )
    if long_conversations.isEmpty():
        return _repair_parts(_build_single_part(packed), costs)
    single_parts = _build_single_part(
        lookup(packed, long_conversations, ["conv_id"], "anti")
    )
    split_parts = _split_into_parts(
        lookup(packed, long_conversations, ["conv_id"], "semi"), costs, part_rows
    )
    return _repair_parts(single_parts, costs).unionByName(
        _repair_parts(split_parts, costs)
    )


def _aggregate_parts(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    for conv_id, conv_parts in groupby(parts, key=lambda part: part["conv_id"]):
        counts, audits, digest, separator = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            sha256(),
            b"",
        )
        for part in conv_parts:
            counts = {
                name: min(count + part[name], 2**63 - 1)
                for name, count in counts.items()
            }
            audits.append(part["audit"])
            if part["transcript"]:
                digest.update(separator + part["transcript"].encode())
                separator = b"\n"
        summary = {
            "conv_id": conv_id,
            **counts,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([summary], schema)


def summarize_repairs(parts: DataFrame) -> DataFrame:
    """Aggregate :func:`repair_structure` output to one row per conversation: counts, ``audit`` and ``repaired_sha256``.

    The digest covers the repaired turns formatted as ``role:text`` lines. Hashing is sequential, so the parts of
    a long conversation are streamed through a single task, which holds one batch in memory at a time.
    """
    transcript = (
        r"array_join(transform(turns, turn -> turn.role || ':' || turn.text), '\n')"
    )
    transcripts = with_columns(parts, transcript=transcript).drop("turns")
    digest = "sha2(transcript, 256) AS repaired_sha256"
    unsplit_summaries = transcripts.where("is_whole").selectExpr(
        "conv_id", *COUNT_COLUMNS, "audit", digest
    )
    sorted_parts = (
        transcripts.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = unsplit_summaries.schema.toNullable()
    return unsplit_summaries.union(
        sorted_parts.mapInArrow(
            partial(_aggregate_parts, schema=to_arrow_schema(schema)), schema
        )
    )
