"""Tests that token files round-trip token IDs losslessly and detect corruption."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rotunda.llm import token_files
from rotunda.llm.range_coder import (
    ID_BITS,
    LANE_LENGTH,
    CorruptBlockError,
    _propagate_carry,
    decode_block,
    encode_block,
)
from rotunda.llm.word_tokenizer import WordTokenizer
from tests.llm.support import (
    documents,
    load_reference_tokenizer,
    make_edge_case_rows,
    random_text,
    with_colliding_columns,
)
from tests.support import sort_rows, rows_of, read_sample_rows
from tests.support import settings as session_settings

LIBRARY = load_reference_tokenizer()
TOKENIZER = WordTokenizer()
RANDOM = np.random.default_rng(1)


def expected_token_ids(text):
    return [
        *LIBRARY.encode(text or "", add_special_tokens=False).ids,
        token_files.END_ID,
    ]


def bits_per_id(ids):
    block = encode_block(ids)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


@given(st.lists(st.integers(0, 3) | st.integers(0, 2**ID_BITS - 1), max_size=40))
@settings(deadline=None, max_examples=40)
def test_arbitrary_ids_round_trip(ids):
    assert decode_block(encode_block(np.array(ids, np.int32))).tolist() == ids


@pytest.mark.parametrize(
    "count", [LANE_LENGTH - 1, LANE_LENGTH, LANE_LENGTH + 1, 300_001]
)
def test_encoded_size_of_random_ids_is_close_to_entropy(count):
    assert bits_per_id(RANDOM.integers(0, 256, count)) < (8.2 if count > 10_000 else 11)


def test_compression_uses_each_context_order():
    count = 200_000
    assert bits_per_id(RANDOM.choice([7, 40_000], count)) < 1.4
    assert bits_per_id(np.tile(RANDOM.permutation(1000), count // 1000)) < 1
    # Each ID is determined by the previous two, so an order-1 context has no predictive value.
    second_order_ids = [1, 1]
    while len(second_order_ids) < count:
        second_order_ids.append((second_order_ids[-1] + 3 * second_order_ids[-2]) % 47)
    assert bits_per_id(np.array(second_order_ids)) < 1


def test_carry_propagates_through_overflowing_words():
    words = np.array([5, 2**32 - 1, 2**32 - 1, 0, 9, 0], np.uint32)
    _propagate_carry(words, np.array([3, 5]))
    assert words.tolist() == [6, 0, 0, 0, 10, 0]


def test_rejects_corrupt_blocks_and_out_of_range_ids():
    block = encode_block(np.arange(30))
    # Simulate corruption by flipping one bit in each byte in turn.
    flipped_blocks = (
        block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :]
        for offset in range(len(block))
    )
    for corrupt_block in (b"", block[:-4], *flipped_blocks):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)
    for ids in ([-1], [2**ID_BITS]):
        with pytest.raises(ValueError, match="must lie between"):
            encode_block(np.array(ids))


def test_edge_case_rows_form_contiguous_stream_across_shards_and_blocks(
    spark, tmp_path
):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, random_text(doc_id, 30)) for doc_id in range(60, 10, -1)),
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        docs_df = with_colliding_columns(documents(spark, rows))
        token_files.write_tokens(docs_df, str(tmp_path), TOKENIZER, block_bytes=500)
    stored = rows_of(
        token_files.read_tokens(spark, str(tmp_path)),
        "start",
        "n_tokens",
        "doc_id",
        "ids",
    )
    starts, lengths, doc_ids, _ = zip(*stored)
    assert sort_rows(row[2:] for row in stored) == sort_rows(
        (row[0], expected_token_ids(row[1])) for row in rows
    )
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert list(starts) == list(accumulate(lengths[:-1], initial=0))
    n_shards, n_blocks = (
        spark.read.parquet(f"{tmp_path}/blocks")
        .selectExpr("count(DISTINCT shard)", "count(*)")
        .first()
    )
    assert 1 < n_shards < n_blocks


def test_empty_table_produces_empty_stream(spark, tmp_path):
    token_files.write_tokens(documents(spark, []), str(tmp_path), TOKENIZER)
    assert token_files.read_tokens(spark, str(tmp_path)).collect() == []


def test_sample_corpus_round_trips(spark, sample_dir):
    expected, start = [], 0
    for row in sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = expected_token_ids(row["text"])
        expected.append(
            (
                row["doc_id"],
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        start += len(ids)
    assert rows_of(token_files.token_file_round_trip(spark, sample_dir)) == expected
