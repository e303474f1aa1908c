"""Test that word-by-word BPE encoding exactly matches the reference tokenizer on whole texts."""

import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rotunda.llm import bpe
from rotunda.llm.word_tokenizer import TextEncoder, WordTokenizer
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    load_reference_tokenizer,
    make_edge_case_rows,
    random_text,
    with_colliding_columns,
)
from tests.support import sort_rows, get_physical_plan, rows_of, read_sample_rows

LIBRARY = load_reference_tokenizer()
TOKENIZER = WordTokenizer()
EDGE_CASE_TEXTS = [
    "It's",
    "'S",
    "WE'LL",
    "end.",
    "end..",
    "a,b",
    "Éa,",
    "ß",
    "İ",
    "ΟΔΟΣ",
    "J̌",
    "é",
    "́",
    "×",
    "µ",
    "12",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>.",
    " ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "\x00",
    "日本",
    "🙂",
]


def expected_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, max_examples=300)
def test_word_level_encoding_matches_reference(texts):
    encoder = TextEncoder(TOKENIZER, capacity=5)
    for batch in (texts, texts[::-1]):
        assert encoder.encode(pa.array(batch)).to_pylist() == list(
            map(expected_ids, batch)
        )


def test_latin_case_folding_matches_reference():
    texts = [f"{letter}a{letter}, {letter}." for letter in map(chr, range(0x250))]
    assert TextEncoder(TOKENIZER).encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.mark.parametrize("block_words", [20, bpe.BLOCK_WORDS])
def test_round_trips_edge_case_rows(spark, block_words):
    rows = [
        *make_edge_case_rows(),
        (20, " ".join(EDGE_CASE_TEXTS)),
        (21, "".join(EDGE_CASE_TEXTS)),
    ]
    encoded_df = bpe.encode(
        with_colliding_columns(documents(spark, rows), "IDS"), TOKENIZER, block_words
    )
    assert rows_of(encoded_df, "doc_id", "ids") == sort_rows(
        (row[0], expected_ids(row[1])) for row in rows
    )
    decoded_rows = bpe.decode(encoded_df, TOKENIZER).collect()
    assert_colliding_columns_preserved(decoded_rows)
    assert sort_rows((row.doc_id, row.text) for row in decoded_rows) == sort_rows(
        (row[0], LIBRARY.decode(expected_ids(row[1]), skip_special_tokens=False))
        for row in rows
    )


def test_decode_skips_null_and_unknown_ids(spark):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, []), (3, [None, 320, 10**6, 321])], "doc_id int, ids array<int>"
    )
    assert rows_of(bpe.decode(encoded_df, TOKENIZER)) == [
        (1, ""),
        (2, ""),
        (3, "a</w> b</w>"),
    ]


def test_handles_text_only_schema_invalid_utf8_and_empty_input(spark):
    text_df = spark.sql("SELECT string(X'61FF') AS text")
    assert rows_of(bpe.encode(text_df, TOKENIZER)) == [(expected_ids("a�"),)]
    assert (
        bpe.decode(bpe.encode(documents(spark, []), TOKENIZER), TOKENIZER).collect()
        == []
    )


def test_encodes_each_word_once_across_batches():
    class SpyTokenizer:
        seen, id_type = [], TOKENIZER.id_type

        def encode_words(self, words):
            self.seen += words.to_pylist()
            return TOKENIZER.encode_words(words)

    batches = [pa.record_batch({"word": list(words)}) for words in ("aab", "bb", "bc")]
    ids = [
        ids
        for batch in bpe._encode_sorted(iter(batches), SpyTokenizer())
        for ids in batch["ids"].to_pylist()
    ]
    assert [
        np.frombuffer(packed, TOKENIZER.id_type).tolist() for packed in ids
    ] == list(map(expected_ids, "aabbbbc"))
    assert SpyTokenizer.seen == ["", "a", "b", "c"]


def test_shuffles_only_word_lists(spark):
    docs_df = documents(
        spark, [(doc_id, random_text(doc_id, 30)) for doc_id in range(20)]
    )
    plan = get_physical_plan(bpe.decode(bpe.encode(docs_df, TOKENIZER), TOKENIZER))
    assert plan.count("Exchange hashpartitioning") == 2
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("word_blocks")
    ]


@pytest.mark.parametrize(
    ("tasks", "blocks_each", "buckets", "most"),
    [(32, 1, 51, 1), (3, 8, 51, 1), (400, 3, 200, 6), (5, 2, 1, 10)],
)
def test_distributes_blocks_evenly_across_partitions(
    spark, tasks, blocks_each, buckets, most
):
    block_ids = [
        ((task << 32) + block,) for task in range(tasks) for block in range(blocks_each)
    ]
    keys_df = spark.createDataFrame(block_ids, "block bigint").selectExpr(
        f"{bpe.block_bucket_expr(spark, buckets)} AS key"
    )
    counts_df = (
        keys_df.repartition(buckets, "key")
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in counts_df.collect()) == most


def test_sample_corpus_digests_match_reference(spark, sample_dir):
    def compute_digests(text):
        ids = expected_ids(text)
        texts = " ".join(map(str, ids)), LIBRARY.decode(ids, skip_special_tokens=False)
        return len(ids), *(sha256(text.encode()).hexdigest() for text in texts)

    expected = [
        (row["doc_id"], *compute_digests(row["text"]))
        for row in read_sample_rows(sample_dir, "documents")
    ]
    assert rows_of(bpe.bpe_round_trip(spark, sample_dir)) == sort_rows(expected)
