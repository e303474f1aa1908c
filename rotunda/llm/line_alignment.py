"""Line deduplication by pairwise alignment.

Documents that share a passage form candidate pairs. Patience diff aligns each pair, and the aligned common
blocks are removed from the later document. The first occurrence of every line is preserved.

A document is first aligned with the earliest document containing each of its passages. Any remaining passage is
retried against a growing set of earlier documents that contain it, until it is removed or all have been tried.
The resulting texts match an all-pairs alignment, while most passages cost one pair per containing document.
Large candidate sets are aligned in parallel batches and pruned to the earliest candidate that removes each line.
"""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rotunda.expressions import with_columns, named
from rotunda.llm.corpus import (
    DOCUMENT_KEY,
    join_lookup,
    read_corpus,
    split_by_bloom_filter,
    uniform,
    unique_column_name,
)
from rotunda.operators.joins import lookup
from rotunda.session import stage, staging

_LINES = r"split(text, '\n')"
_TRIMMED_LINES = rf"transform({_LINES}, line -> btrim(line, ' \t\r\u000B\u000C'))"
_KEY_FIELD = "key struct<rank: bigint, digest: bigint>"
_PASSAGES_SCHEMA = (
    f"{_KEY_FIELD}, passages array<struct<hash: bigint, numbers: array<int>>>"
)
_BLOCKS_TYPE = "array<struct<first_line: int, n_lines: int, shared_with: bigint>>"
_REMOVALS_SCHEMA = (
    f"{_KEY_FIELD}, blocks {_BLOCKS_TYPE}, kept_runs array<array<int>>, "
    "sought array<struct<hash: bigint, holders: bigint, numbers: array<int>>>"
)
_REMOVAL_SOURCES_SCHEMA = (
    f"{_KEY_FIELD}, earlier struct<rank: bigint, digest: bigint>, numbers array<int>"
)
_ROWS_PER_BATCH = 1024
_PARTNERS_PER_BATCH = 64
# Each pass multiplies the candidates searched per passage by this factor. It affects cost, never the output texts.
_SEARCH_GROWTH_FACTOR = 16

Match = tuple[int, int]


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for detecting an overlap between two documents."""

    # Shorter blocks may match by chance, so they are kept unless they span both documents entirely.
    min_block_chars: int = 40


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return the longest subsequence with increasing right indices, given matches sorted by left index."""
    tails, chains = [], []
    for match in matches:
        index = bisect_left(tails, match[1])
        tails[index : index + 1] = [match[1]]
        chains[index : index + 1] = [(match, chains[index - 1] if index else None)]
    subsequence = []
    node = chains[-1] if chains else None
    while node:
        match, node = node
        subsequence.append(match)
    return subsequence[::-1]


def _unique_line_positions(lines: Sequence, start: int, stop: int) -> dict:
    counts = Counter(lines[start:stop])
    return {
        lines[position]: position
        for position in range(start, stop)
        if counts[lines[position]] == 1
    }


def patience_diff(left: Sequence, right: Sequence) -> list[Match]:
    """Return the sorted index pairs of the items matched by patience diff.

    Common prefixes and suffixes are matched first. Between them, the longest common subsequence of items
    that are unique on each side provides anchors, and the gaps around the anchors are aligned the same way.
    """
    matches = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        i, left_end, j, right_end = gaps.pop()
        while i < left_end and j < right_end and left[i] == right[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while (
            i < left_end
            and j < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches.append((left_end, right_end))
        if i < left_end and j < right_end:
            left_unique, right_unique = _unique_line_positions(
                left, i, left_end
            ), _unique_line_positions(right, j, right_end)
            anchors = _longest_increasing_subsequence(
                [
                    (position, right_unique[line])
                    for line, position in left_unique.items()
                    if line in right_unique
                ]
            )
            if anchors:
                matches += anchors
                boundaries = [(i - 1, j - 1), *anchors, (left_end, right_end)]
                gaps += [
                    (before[0] + 1, after[0], before[1] + 1, after[1])
                    for before, after in pairwise(boundaries)
                ]
    return sorted(matches)


class _IndexedDocument:
    """A document's repeated lines, indexed once so that alignment cost scales with each candidate's length."""

    def __init__(self, lines: list[dict], n_nonblank: int):
        self._lines, self._n_filled = lines, n_nonblank
        self._indexes = defaultdict(list)
        for index, line in enumerate(lines):
            self._indexes[line["hash"]].append(index)

    def common_blocks(
        self, earlier: list[int], positions: list[int], n_nonblank: int, min_chars: int
    ) -> Iterator[range]:
        """Yield the line range of each aligned block that is contiguous in both documents and long enough."""
        earlier_indices = [
            index
            for index, line_hash in enumerate(earlier)
            if line_hash in self._indexes
        ]
        common_hashes = [earlier[index] for index in earlier_indices]
        common_lines = [
            self._lines[index]
            for index in sorted(
                index
                for line_hash in set(common_hashes)
                for index in self._indexes[line_hash]
            )
        ]
        matches = patience_diff([line["hash"] for line in common_lines], common_hashes)
        offsets = (
            (
                common_lines[i]["place"] - step,
                positions[earlier_indices[j]] - step,
                common_lines[i],
            )
            for step, (i, j) in enumerate(matches)
        )
        for _, run in groupby(offsets, key=lambda item: item[:2]):
            block = [line for *_, line in run]
            if (
                sum(line["chars"] for line in block) >= min_chars
                or len(block) == self._n_filled == n_nonblank
            ):
                yield range(block[0]["number"], block[-1]["number"] + 1)


def _shortest_blocks(run: list[dict], min_chars: int) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) spans of a contiguous run, such that every possible block is a union of spans.

    The spans are the shortest blocks that start or end at each line. A line long enough to be a block by itself
    is also paired with the next, since this document or a later one may have blank lines between the two.
    """
    char_offsets = [0, *accumulate(line["chars"] for line in run)]
    for index in range(len(run)):
        if (
            stop := bisect_left(
                char_offsets, char_offsets[index] + min_chars, index + 1
            )
        ) <= len(run):
            yield index, stop
            if stop == index + 1 < len(run):
                yield index, stop + 1
        if (
            start := bisect_right(
                char_offsets, char_offsets[index + 1] - min_chars, 0, index + 1
            )
            - 1
        ) >= 0:
            yield start, index + 1


def _list_passages(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[dict]:
    """Yield each document's passages (shortest blocks and the whole document) as ``hash`` and line ``numbers``."""
    for document in (row for batch in batches for row in batch.to_pylist()):
        passages = defaultdict(set)
        for _, adjacent in groupby(
            enumerate(document["lines"]), key=lambda item: item[1]["place"] - item[0]
        ):
            run = [line for _, line in adjacent]
            hashes = tuple(line["hash"] for line in run)
            full_span = [(0, len(run))] if len(run) == document["n_filled"] else []
            for start, stop in {*_shortest_blocks(run, min_chars), *full_span}:
                passages[hash(hashes[start:stop])].update(
                    range(run[start]["number"], run[stop - 1]["number"] + 1)
                )
        yield {
            "key": document["key"],
            "passages": [
                (passage_hash, sorted(line_numbers))
                for passage_hash, line_numbers in passages.items()
            ],
        }


def _kept_runs(blocks: Iterable[range], n_lines: int) -> Iterator[list[int]]:
    """Yield the 1-based start and length of each run of lines outside ``blocks``, which must be sorted by start."""
    start = 0
    for block in [*blocks, range(n_lines, n_lines)]:
        if block.start > start:
            yield [start + 1, block.start - start]
        start = max(start, block.stop)


class _Removal(NamedTuple):
    block: range
    doc_id: int | None
    earlier: dict
    numbers: list[int]  # pending line numbers not covered by any previous block


def _align_sequentially(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[tuple[dict, dict, list[_Removal], set]]:
    """Align rows sorted by ``key`` and ``lot``, where a document's ``own`` row precedes its ``partner`` rows.

    Yields the key, the document, the removals that cover pending lines, and the lines still pending.
    """
    rows = (
        row
        for batch in batches
        for row in zip(
            batch["key"].to_pylist(),
            batch["lot"].to_pylist(),
            batch["own"],
            batch["partner"],
        )
    )
    for (key, _), group in groupby(rows, key=lambda row: row[:2]):
        document = next(group)[2].as_py()
        indexed_doc = _IndexedDocument(document["lines"], document["n_filled"])
        removals = []
        pending_lines = {
            number for passage in document["sought"] for number in passage["numbers"]
        }
        for *_, candidate in group:
            doc_id, earlier_key, *line_fields = candidate.as_py().values()
            for block in indexed_doc.common_blocks(*line_fields, min_chars):
                if matched_lines := pending_lines.intersection(block):
                    pending_lines -= matched_lines
                    removals.append(
                        _Removal(block, doc_id, earlier_key, list(matched_lines))
                    )
            if not pending_lines:
                break
        yield key, document, removals, pending_lines


def _find_removal_sources(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[dict]:
    for key, _, removals, _ in _align_sequentially(batches, min_chars):
        yield from (
            {"key": key, "earlier": removal.earlier, "numbers": removal.numbers}
            for removal in removals
        )


def _compute_document_removals(
    batches: Iterator[pa.RecordBatch], min_chars: int, reach: int
) -> Iterator[dict]:
    """Yield each document's removals. Unresolved passages found in more than ``reach`` documents stay in ``sought``."""
    for key, document, removals, pending_lines in _align_sequentially(
        batches, min_chars
    ):
        blocks = [tuple(existing.values()) for existing in document["blocks"]]
        blocks += [
            (removal.block.start, len(removal.block), removal.doc_id)
            for removal in removals
        ]
        blocks.sort(key=lambda block: block[0])
        yield {
            "key": key,
            "blocks": blocks,
            "kept_runs": list(
                _kept_runs(
                    (range(start, start + size) for start, size, _ in blocks),
                    document["n_lines"],
                )
            ),
            "sought": [
                passage | {"numbers": line_numbers}
                for passage in document["sought"]
                if passage["holders"] > reach
                and (
                    line_numbers := sorted(
                        pending_lines.intersection(passage["numbers"])
                    )
                )
            ],
        }


def _map_rows(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    ddl: str,
) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(function(batches), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

    return rows.mapInArrow(map_batches, schema)


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row per document ``key``, with the ``number``, ``hash`` and ``chars`` of its non-blank ``lines``."""
    line_structs_expr = "transform(trimmed, (line, number) -> struct(number, xxhash64(line) AS hash, length(line) AS chars))"
    return (
        docs.where("text IS NOT NULL")
        .select(
            named(key=DOCUMENT_KEY, doc_id="bigint(doc_id)", trimmed=_TRIMMED_LINES)
        )
        .select(
            "key",
            "doc_id",
            *named(
                n_lines="size(trimmed)",
                lines=f"filter({line_structs_expr}, line -> line.chars > 0)",
            ),
        )
        .dropDuplicates(["key"])
    )


def _filter_repeated_lines(hashed_df: DataFrame) -> DataFrame:
    """Filter ``lines`` to possible duplicates, each with its index ``place`` among the ``n_filled`` non-blank lines."""
    lines_df = hashed_df.selectExpr(
        "*", "size(lines) AS n_filled", "posexplode(lines) AS (place, line)"
    ).drop("lines")
    repeated_df = (
        hashed_df.selectExpr("explode(lines.hash) AS key")
        .groupBy("key")
        .count()
        .where("count > 1")
    )
    return (
        split_by_bloom_filter(lines_df, "line.hash", repeated_df)[0]
        .groupBy("key", "doc_id", "n_lines", "n_filled")
        .agg(
            *named(
                lines="sort_array(collect_list(struct(place, line.number, line.hash, line.chars)))"
            )
        )
    )


def _next_candidate_pairs(
    pending: DataFrame, passages: DataFrame, prev_reach: int, reach: int
) -> DataFrame:
    """Pair each pending document ``key`` with the next ``earlier`` documents containing its unresolved passages.

    Each document has a fixed slot below the passage's document count, and slots in ``[prev_reach, reach)`` are
    selected. Slots are hashed rather than ranked, so no task has to sort all documents sharing a frequent passage.
    """
    unresolved_df = pending.selectExpr("key", "inline(sought)")
    occurrences_df = lookup(
        passages, unresolved_df.select("hash", "holders").distinct(), ["hash"], "inner"
    )
    slot_expr = f"floor({uniform('key', 'hash')} * holders)"
    candidates_df = occurrences_df.where(
        f"{slot_expr} BETWEEN {prev_reach} AND {reach - 1}"
    ).selectExpr("hash", "key AS earlier")
    return (
        lookup(unresolved_df, candidates_df, ["hash"], "inner")
        .where("earlier < key")
        .select("key", "earlier")
        .distinct()
    )


def _line_up(documents: DataFrame, pending: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build the alignment input, partitioned by ``key`` and ``lot``, with each document before its candidates."""
    candidates_df = documents.select(
        named(
            earlier="key",
            partner="struct(doc_id, key, lines.hash, lines.place, n_filled)",
        )
    )
    pending_lines_df = lookup(documents, pending, ["key"], "inner").select(
        "key", "lot", *named(own="struct(n_lines, n_filled, lines, blocks, sought)")
    )
    combined_df = lookup(pairs, candidates_df, ["earlier"], "inner").unionByName(
        pending_lines_df, allowMissingColumns=True
    )
    return (
        combined_df.repartition("key", "lot")
        .sortWithinPartitions("key", "lot", "earlier")
        .drop("earlier")
    )


def _align_pairs(
    documents: DataFrame,
    pending: DataFrame,
    pairs: DataFrame,
    min_chars: int,
    reach: int,
) -> DataFrame:
    """Align ``pairs`` and return the pending documents with ``kept_runs``. A task holds two documents at a time."""
    input_df = _line_up(
        documents, with_columns(pending, lot="0"), with_columns(pairs, lot="0")
    )
    return _map_rows(
        input_df,
        partial(_compute_document_removals, min_chars=min_chars, reach=reach),
        _REMOVALS_SCHEMA,
    )


def _prune_pairs(
    documents: DataFrame,
    pending: DataFrame,
    pairs: DataFrame,
    min_chars: int,
    keep: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Prune each document's ``pairs`` to at most one batch, or one per line, without changing the removed blocks."""
    skewed_keys_df = keep(
        pairs.groupBy("key")
        .agg(*named(lots=f"ceil(count(*) / {_PARTNERS_PER_BATCH})"))
        .where("lots > 1")
    )
    if skewed_keys_df.isEmpty():
        return pairs
    replicated_df = with_columns(
        lookup(pending, skewed_keys_df, ["key"], "inner"),
        lot="explode(sequence(0L, lots - 1))",
    )
    salted_pairs_df = with_columns(
        lookup(pairs, skewed_keys_df, ["key"], "inner"),
        lot="pmod(xxhash64(earlier), lots)",
    ).drop("lots")
    sources_df = _map_rows(
        _line_up(documents, replicated_df, salted_pairs_df),
        partial(_find_removal_sources, min_chars=min_chars),
        _REMOVAL_SOURCES_SCHEMA,
    )
    by_line = sources_df.selectExpr(
        "key", "earlier", "explode(numbers) AS number"
    ).groupBy("key", "number")
    earliest_df = (
        by_line.agg(*named(earlier="min(earlier)")).select("key", "earlier").distinct()
    )
    return lookup(pairs, skewed_keys_df, ["key"], "anti").union(keep(earliest_df))


def _find_removals(
    documents: DataFrame, min_chars: int, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``blocks`` and ``kept_runs`` for each document from :func:`_filter_repeated_lines` that has removals."""
    doc_passages_df = _map_rows(
        documents, partial(_list_passages, min_chars=min_chars), _PASSAGES_SCHEMA
    )
    passages = keep(doc_passages_df.selectExpr("key", "inline(passages)"))
    shared_df = (
        passages.groupBy("hash")
        .agg(*named(earlier="min(key)", holders="count(*)"))
        .where("holders > 1")
    )
    duplicates_df = keep(
        lookup(passages, shared_df, ["hash"], "inner")
        .where("key != earlier")
        .groupBy("key")
        .agg(
            *named(
                sought="collect_list(struct(hash, holders, numbers))",
                firsts="collect_set(earlier)",
            )
        )
    )
    pending = duplicates_df.selectExpr(
        "key", f"CAST(array() AS {_BLOCKS_TYPE}) AS blocks", "sought"
    )
    pairs = duplicates_df.selectExpr("key", "explode(firsts) AS earlier")
    # If only two documents share a passage, the first is the only candidate.
    results_df = aligned_df = keep(
        _align_pairs(documents, pending, pairs, min_chars, reach=2)
    )
    prev_reach, reach = 0, _SEARCH_GROWTH_FACTOR
    while not (
        pending := aligned_df.where("size(sought) > 0").drop("kept_runs")
    ).isEmpty():
        pairs = _prune_pairs(
            documents,
            pending,
            keep(_next_candidate_pairs(pending, passages, prev_reach, reach)),
            min_chars,
            keep,
        )
        aligned_df = keep(_align_pairs(documents, pending, pairs, min_chars, reach))
        results_df = results_df.union(aligned_df)
        prev_reach = reach
        reach = reach * _SEARCH_GROWTH_FACTOR
    return results_df.where("size(sought) = 0 AND size(blocks) > 0")


def remove_aligned_blocks(
    docs: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Remove from each ``text`` the blocks of lines that it shares with a document with a lower ``doc_id``.

    Adds ``removed_lines`` and ``removed_blocks``, which lists each block's 0-based ``first_line``, its ``n_lines``
    and the document it is ``shared_with``. Lines are trimmed before comparison. Blank lines are ignored when
    matching and removed only inside a block. A block is kept if it aligns with no earlier document containing it,
    for example if it was moved past a longer block. Lines repeated within a single document are also kept.

    All rows are preserved, and a full duplicate gets an empty text. Null and blank texts are unchanged, and long
    texts are not truncated. Rows with the same id and text are not deduplicated against each other and get the same
    result. Other columns pass through unless an added column overwrites them. Empty input returns an empty DataFrame.
    """
    removal_col = unique_column_name(docs, "cut")
    lines_col = unique_column_name(docs, "lines")
    with staging(docs.sparkSession) as stage_intermediate:
        with staging(docs.sparkSession) as stage_hashes:
            documents = stage_intermediate(
                _filter_repeated_lines(stage_hashes(hash_lines(docs)))
            )
        aligned_df = _find_removals(
            documents, config.min_block_chars, stage_intermediate
        )
        removals_df = stage(
            aligned_df.selectExpr("key", f"struct(blocks, kept_runs) AS {removal_col}")
        )
    candidates_df, unchanged_df = split_by_bloom_filter(docs, DOCUMENT_KEY, removals_df)
    joined_df = join_lookup(candidates_df, DOCUMENT_KEY, removals_df).union(
        with_columns(unchanged_df, **{removal_col: "NULL"})
    )
    split_df = with_columns(
        joined_df, **{lines_col: f"IF({removal_col} IS NULL, NULL, {_LINES})"}
    )
    kept_lines_expr = f"flatten(transform({removal_col}.kept_runs, run -> slice({lines_col}, run[0], run[1])))"
    return with_columns(
        split_df,
        text=rf"coalesce(array_join({kept_lines_expr}, '\n'), text)",
        removed_lines=f"coalesce(aggregate({removal_col}.kept_runs, size({lines_col}), (rest, run) -> rest - run[1]), 0)",
        removed_blocks=f"coalesce({removal_col}.blocks, array())",
    ).drop(removal_col, lines_col)


def get_original_texts(docs: DataFrame, original_docs: DataFrame) -> DataFrame:
    """Return the ``doc_id``, ``key`` and original ``text`` of each document that had lines removed.

    An original matches if it has the same id and contains every remaining line. Only line hashes are joined by id.
    """
    hashes_expr = f"transform({_LINES}, line -> xxhash64(line))"
    current_df = docs.select("doc_id", *named(present=DOCUMENT_KEY, left=hashes_expr))
    joined_df = current_df.join(
        original_docs.select("doc_id", *named(key=DOCUMENT_KEY, held=hashes_expr)),
        "doc_id",
    )
    changed_keys_df = joined_df.where(
        "size(left) < size(held) AND size(array_except(left, held)) = 0"
    ).select("key", "present")
    changed_keys_df = stage(changed_keys_df.distinct())
    candidates_df, _ = split_by_bloom_filter(
        original_docs.select("doc_id", "text"), DOCUMENT_KEY, changed_keys_df
    )
    return join_lookup(
        candidates_df, DOCUMENT_KEY, changed_keys_df, "inner"
    ).selectExpr("doc_id", "present AS key", "text")


def aligned_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the blocks each document shares with earlier ones, and return the texts with removal details."""
    return remove_aligned_blocks(read_corpus(spark, data_dir).select("doc_id", "text"))
