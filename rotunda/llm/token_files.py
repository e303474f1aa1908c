"""On-disk token id storage: a single stream in document order, range coded in independently decodable blocks.

A token folder contains two Parquet tables. ``blocks`` has one file per shard and one row per block, with
the encoded bytes (see :mod:`rotunda.llm.range_coder`) and the id and length of each of its documents.
``shards`` is written last and records each shard's start offset in the stream. Spark's writer commits
both, so a failed and retried task leaves no partial output.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from rotunda.expressions import named
from rotunda.llm.batches import to_list_array, chunks, sizes_to_offsets
from rotunda.llm.corpus import DOCUMENT_KEY, TEXT, read_corpus
from rotunda.llm.range_coder import (
    CorruptBlockError,
    decode_block,
    encode_block,
    ids_checksum,
)
from rotunda.llm.word_tokenizer import TextEncoder, WordTokenizer
from rotunda.operators.ordering import add_running_aggregate
from rotunda.session import new_scratch_path

END_ID = 2
BLOCK_BYTES = 6 * 2**20

_BLOCKS_SCHEMA = "shard int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, coded binary"
_SHARDS_SCHEMA = "shard int, shard_start bigint"
_POSITIONS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint"

# Blocks are large and do not compress further; small row groups limit how many a reader holds in memory.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def _encode_shard(
    batches: Iterator[pa.RecordBatch],
    tokenizer: WordTokenizer,
    end_id: int,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    encoder, offset = TextEncoder(tokenizer), 0
    for batch in batches:
        for chunk in chunks(batch["text"], block_bytes):
            encoded = encoder.encode(batch["text"][chunk])
            doc_offsets = encoded.offsets.to_numpy()
            token_ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], end_id)
            list_offsets = [0, len(encoded)]
            yield pa.record_batch(
                {
                    "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "offset": [offset],
                    "n_tokens": [len(token_ids)],
                    "doc_ids": to_list_array(list_offsets, batch["doc_id"][chunk]),
                    "lengths": to_list_array(
                        list_offsets, np.diff(doc_offsets).astype(np.int64) + 1
                    ),
                    "coded": [encode_block(token_ids)],
                }
            )
            offset += len(token_ids)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: WordTokenizer,
    end_id: int = END_ID,
    block_bytes: int = BLOCK_BYTES,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new ``folder`` in ascending ``doc_id`` order.

    A null or blank text is encoded as just ``end_id``. Null document ids sort last, duplicate rows are all written,
    and empty input produces an empty stream. Each block contains whole documents totalling about ``block_bytes``
    of text. There is one shard per shuffle partition.
    """
    keyed = docs.select(named(key=DOCUMENT_KEY, doc_id="bigint(doc_id)", text=TEXT))
    ordered = keyed.repartitionByRange("key").sortWithinPartitions("key").drop("key")
    encode_partition = partial(
        _encode_shard, tokenizer=tokenizer, end_id=end_id, block_bytes=block_bytes
    )
    ordered.mapInArrow(encode_partition, _BLOCKS_SCHEMA).write.options(
        **_WRITE_OPTIONS
    ).parquet(f"{folder}/blocks")
    blocks = docs.sparkSession.read.schema(_BLOCKS_SCHEMA).parquet(f"{folder}/blocks")
    shard_sizes = blocks.groupBy("shard").agg(*named(size="sum(n_tokens)", stream="0"))
    shard_ends = add_running_aggregate(
        shard_sizes, ["stream"], "shard", "sum", "size", "shard_end"
    )
    shard_ends.selectExpr("shard", "shard_end - size AS shard_start").hint(
        "rebalance"
    ).write.parquet(f"{folder}/shards")


def _read_blocks_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")
    blocks = (
        spark.read.schema(_BLOCKS_SCHEMA)
        .parquet(f"{folder}/blocks")
        .join(shards, "shard")
    )
    return blocks.selectExpr(
        "shard_start + offset AS start", "doc_ids", "lengths", "coded"
    )


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, encoded in zip(*batch.columns):
            token_ids = decode_block(encoded.as_py())
            doc_offsets = sizes_to_offsets(lengths.values.to_numpy())
            if doc_offsets[-1] != len(token_ids):
                raise CorruptBlockError(
                    "A token block is not as long as its documents."
                )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + doc_offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": to_list_array(doc_offsets, token_ids),
                }
            )


def _checksum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in _decode_blocks(batches):
        token_ids = docs["ids"].values.to_numpy()
        checksums = [
            ids_checksum(token_ids[start:stop])
            for start, stop in pairwise(docs["ids"].offsets.to_pylist())
        ]
        yield docs.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` in the stream, ``n_tokens`` and ``ids``. Corruption raises an error."""
    return _read_blocks_with_offsets(spark, folder).mapInArrow(
        _decode_blocks, f"{_POSITIONS_SCHEMA}, ids array<int>"
    )


def verify_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_tokens`, but return the CRC-32 of each document's decoded token ids instead of the ids."""
    return _read_blocks_with_offsets(spark, folder).mapInArrow(
        _checksum_blocks, f"{_POSITIONS_SCHEMA}, ids_crc32 bigint"
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's offset and checksum."""
    folder = new_scratch_path(spark, "tokens")
    write_tokens(read_corpus(spark, data_dir), folder, WordTokenizer(tokenizer_path))
    return verify_tokens(spark, folder)
