"""BPE encoding via a table of distinct words, and decoding via a join from token ids to pieces.

Shuffling one row per word would move several times the corpus size and be skewed on the most frequent words.
Documents are therefore grouped into blocks and dictionary-encoded: a block stores each distinct word once,
and its documents become positions in that dictionary. Only the dictionaries are shuffled: first by word, to
encode each distinct word in the corpus once, then back to their blocks, where the ids are joined to the positions.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rotunda.expressions import with_columns, literal
from rotunda.llm.batches import (
    to_binary_array,
    to_list_array,
    chunks,
    expand_indices,
    from_binary_array,
    lookup_word_indices,
    sizes_to_offsets,
    release_memory,
    small_batches,
    slice_by_size,
)
from rotunda.llm.corpus import TEXT, pack_passthrough_columns, read_corpus
from rotunda.llm.word_tokenizer import WordTokenizer, normalize_words
from rotunda.operators.shaping import union_by_name
from rotunda.session import new_scratch_path

BLOCK_WORDS = 2**23

_CHUNK_WORDS = 2**19
# Per-row overhead far exceeds the cost of a lookup, so each row of the decoding join holds several ids.
_IDS_PER_ROW = 8
_GOLDEN_RATIO_CONJUGATE = (5**0.5 - 1) / 2
_SPACE = literal(r"[\x20\x09-\x0D]+")

# Positions are split into one column per byte. Frequent words come first in a block's dictionary, so the
# high-order bytes are mostly zero and compress very well when stored separately from the lowest byte.
_BYTE_FIELDS = [f"byte{index}" for index in range(4)]
_POSITIONS_TYPE = f"struct<{', '.join(f'{name}: binary' for name in _BYTE_FIELDS)}>"


def _schema_with_row(df: DataFrame, fields_ddl: str) -> StructType:
    return StructType([df.schema["row"], *StructType.fromDDL(fields_ddl)]).toNullable()


def _compute_word_positions(
    docs: pa.ListArray, dictionary: pa.Array
) -> tuple[pa.StructArray, pa.Array]:
    """Return each document's words as positions in the block dictionary, and the new words to append to it."""
    words = docs.flatten().dictionary_encode()
    forms, form_indices = normalize_words(words.dictionary)
    doc_codes = expand_indices(
        to_list_array(
            sizes_to_offsets(pc.list_value_length(docs).to_numpy()), words.indices
        ),
        form_indices,
    )
    codes = doc_codes.values.to_numpy()
    frequencies = pa.table({"count": np.bincount(codes), "form": forms})
    order = pc.sort_indices(
        frequencies, [("count", "descending"), ("form", "ascending")]
    ).to_numpy()
    positions, new_words = lookup_word_indices(forms.take(order), dictionary)
    byte_planes = (
        positions[order.argsort()][codes]
        .astype("<i4", copy=False)
        .view(np.uint8)
        .reshape(-1, 4)
        .T
    )
    return (
        pa.StructArray.from_arrays(
            [
                to_binary_array(doc_codes.offsets.to_numpy(), plane)
                for plane in byte_planes
            ],
            _BYTE_FIELDS,
        ),
        new_words,
    )


def _dictionary_encode_words(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, block_words: int
) -> Iterator[pa.RecordBatch]:
    """Encode each document's ``words`` as ``positions``. Separate rows hold dictionary ``words`` from offset ``first``."""

    def build_batch(num_rows: int, **columns) -> pa.RecordBatch:
        columns["block"] = np.full(num_rows, block_id)
        return pa.record_batch(
            [
                columns.get(field.name, pa.nulls(num_rows, field.type))
                for field in schema
            ],
            schema,
        )

    block_ids = count(TaskContext.get().partitionId() << 32)
    remaining_capacity = 0
    for batch in batches:
        word_counts = pc.list_value_length(batch["words"]).to_numpy()
        for chunk in slice_by_size(word_counts, min(_CHUNK_WORDS, block_words)):
            if remaining_capacity <= 0:
                block_id, remaining_capacity, dictionary = (
                    next(block_ids),
                    block_words,
                    pa.array([], pa.string()),
                )
            positions, new_words = _compute_word_positions(
                batch["words"][chunk], dictionary
            )
            yield build_batch(
                len(positions), row=batch["row"][chunk], positions=positions
            )
            yield build_batch(
                1,
                words=to_list_array([0, len(new_words)], new_words),
                first=[len(dictionary)],
            )
            dictionary = pa.concat_arrays([dictionary, new_words])
            remaining_capacity = remaining_capacity - word_counts[chunk].sum()
    release_memory()


def _bucket_count(spark: SparkSession) -> int:
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    return min(int(spark.conf.get(key)) for key in config_keys)


def block_bucket_expr(spark: SparkSession, num_buckets: int) -> str:
    """Return a SQL expression over ``block`` whose hash distributes blocks evenly across ``num_buckets`` buckets.

    Blocks are few and large, so hashing their ids directly would skew the buckets. Instead, tasks are assigned
    buckets round-robin and advance by a golden-ratio stride per block. One key per bucket is collected to the driver.
    """
    candidates = spark.range(0, 32 * num_buckets, 1, 1).groupBy(
        F.expr(f"pmod(hash(id), {num_buckets})")
    )
    keys = sorted(row.key for row in candidates.agg(F.min("id").alias("key")).collect())
    index_expr = f"shiftright(block, 32) + floor((block & {2**32 - 1}) * {_GOLDEN_RATIO_CONJUGATE * len(keys)}D)"
    return f"get(array({', '.join(f'{key}L' for key in keys)}), int(({index_expr}) % {len(keys)}))"


def _stage_bucketed_table(df: DataFrame, num_buckets: int) -> DataFrame:
    """Stage rows in shared scratch storage, bucketed by ``bucket``, so they can be joined without a shuffle."""
    spark = df.sparkSession
    table_name = f"word_blocks_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(num_buckets, "bucket")
    writer.saveAsTable(
        table_name,
        "parquet",
        path=new_scratch_path(spark, "word-blocks"),
        compression="zstd",
    )
    staged_df = spark.table(table_name)
    # The table is external, so dropping it removes the catalog entry but keeps the files.
    spark.sql(f"DROP TABLE {table_name}")
    return staged_df


def _encode_sorted(
    batches: Iterator[pa.RecordBatch], tokenizer: WordTokenizer
) -> Iterator[pa.RecordBatch]:
    """Replace ``word`` with its ``ids`` in rows sorted by word, encoding each run of equal words once."""
    last_word = pa.array([""])
    last_ids = tokenizer.encode_words(pa.array([""]))
    for batch in batches:
        words = pa.concat_arrays([last_word, batch["word"]]).dictionary_encode()
        ids = pa.concat_arrays([last_ids, tokenizer.encode_words(words.dictionary[1:])])
        packed_ids = to_binary_array(
            ids.offsets.to_numpy(), ids.values.to_numpy().astype(tokenizer.id_type)
        )
        yield batch.drop_columns("word").append_column(
            "ids", packed_ids.take(words.indices[1:])
        )
        last_word = words.dictionary[-1:]
        last_ids = ids[-1:]


def _join_by_position(
    block_batches: Iterator[pa.RecordBatch], id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Yield each document's ``ids`` by joining its ``positions`` to the block's encoded words. Input may be unordered."""
    doc_batches, word_batches = [], []
    for batch in block_batches:
        doc_batches.append(
            batch.select(["row", "positions"]).filter(batch["positions"].is_valid())
        )
        word_batches.append(
            batch.select(["position", "ids"]).filter(batch["ids"].is_valid())
        )
    id_offsets, id_values = from_binary_array(
        pa.Table.from_batches(word_batches).sort_by("position")["ids"].combine_chunks(),
        id_type,
    )
    ids = to_list_array(id_offsets, id_values.astype(np.int32))
    for doc_chunk in (
        batch[chunk]
        for batch in doc_batches
        for chunk in chunks(batch["positions"].field(0), _CHUNK_WORDS)
    ):
        offsets, byte_planes = zip(
            *(
                from_binary_array(plane, np.dtype(np.uint8))
                for plane in doc_chunk["positions"].flatten()
            )
        )
        positions = to_list_array(
            offsets[0], np.stack(byte_planes, axis=1).view("<i4").ravel()
        )
        yield pa.record_batch(
            {"row": doc_chunk["row"], "ids": expand_indices(positions, ids)}
        )


def encode(
    docs_df: DataFrame, tokenizer: WordTokenizer, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Replace ``text`` with ``ids``, identical to tokenizing the whole text without special tokens.

    Null or blank text produces no ids. All rows are preserved, including duplicates, and empty input returns no
    rows. A task holds one block of about ``block_words`` words at a time, or one document if that is longer.
    """
    split_df = docs_df.selectExpr(
        f"{pack_passthrough_columns(docs_df, 'text')} AS row",
        f"split({TEXT}, {_SPACE}) AS words",
    )
    block_schema = _schema_with_row(
        split_df,
        f"block bigint, positions {_POSITIONS_TYPE}, first int, words array<string>",
    )
    dictionary_encode = partial(
        _dictionary_encode_words,
        schema=to_arrow_schema(block_schema),
        block_words=block_words,
    )
    num_buckets = _bucket_count(docs_df.sparkSession)
    bucket_expr = block_bucket_expr(docs_df.sparkSession, num_buckets)
    with small_batches(docs_df.sparkSession):
        blocks_df = _stage_bucketed_table(
            with_columns(
                split_df.mapInArrow(dictionary_encode, block_schema), bucket=bucket_expr
            ),
            num_buckets,
        )
    word_ids_df = (
        blocks_df.selectExpr("block", "first", "posexplode(words) AS (place, word)")
        .selectExpr("block", "first + place AS position", "word")
        .repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(
            partial(_encode_sorted, tokenizer=tokenizer),
            "block bigint, position int, ids binary",
        )
        .selectExpr(f"{bucket_expr} AS bucket", "*")
    )
    positions_df = blocks_df.where("positions IS NOT NULL").select(
        "bucket", "block", "row", "positions"
    )
    # Both sides are co-partitioned by bucket and the union preserves that, so the groupBy needs no shuffle.
    combined_df = union_by_name(
        [word_ids_df.repartition(num_buckets, "bucket"), positions_df]
    )
    id_type = tokenizer.id_type

    def join_block(block_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _join_by_position(block_batches, id_type)
        release_memory()

    encoded_df = combined_df.groupBy("bucket", "block").applyInArrow(
        join_block, _schema_with_row(split_df, "ids array<int>")
    )
    return _unpack_row(encoded_df, "text", "ids")


def _unpack_row(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Flatten the ``row`` struct into columns, replacing ``input_col`` with ``output_col``."""
    passthrough_fields = [
        field
        for field in df.schema["row"].dataType.names
        if field.lower() not in (input_col, output_col)
    ]
    return df.select(
        *(df["row"][field].alias(field) for field in passthrough_fields), output_col
    )


def _concat_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each document's pieces and strip the leading space. A non-null ``row`` starts a new document."""
    pending_row, pending_text = None, []
    for batch in batches:
        starts = pc.indices_nonzero(batch["row"].is_valid()).to_numpy()
        segments = pc.binary_join(
            to_list_array(np.array([0, *starts, len(batch)], np.int32), batch["piece"]),
            "",
        ).to_pylist()
        pending_text.append(segments[0])
        if len(starts):
            rows, texts = batch["row"].take(starts), segments[1:-1]
            if pending_row is not None:
                rows, texts = pa.concat_arrays([pending_row, rows]), [
                    "".join(pending_text),
                    *texts,
                ]
            yield pa.record_batch(
                {
                    "row": rows[:-1],
                    "text": pa.array([text[1:] for text in texts], pa.string()),
                }
            )
            pending_row = rows[-1:]
            pending_text = segments[-1:]
    if pending_row is not None:
        yield pa.record_batch({"row": pending_row, "text": ["".join(pending_text)[1:]]})


def decode(encoded_df: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Replace ``ids`` with ``text``, joining their pieces (including special tokens) with spaces as the tokenizer does.

    Null and unknown ids are skipped, and a null or empty array decodes to an empty string. The piece lookup
    table has one row per vocabulary entry and is broadcast. The join therefore keeps a document's tokens
    in the same task and order, so they can be reassembled without a shuffle.
    """
    pieces_df = F.broadcast(
        encoded_df.sparkSession.createDataFrame(tokenizer.pieces()).selectExpr(
            "id", "' ' || piece"
        )
    )
    id_chunks_expr = f"transform(sequence(1, greatest(array_size(ids), 1), {_IDS_PER_ROW}), at -> slice(ids, at, {_IDS_PER_ROW}))"
    packed_df = encoded_df.selectExpr(
        f"array({pack_passthrough_columns(encoded_df, 'ids')}) AS row",
        f"{id_chunks_expr} AS ids",
    )
    # arrays_zip pads with nulls, so only a document's first chunk carries its passthrough columns.
    tokens_df = packed_df.selectExpr("inline(arrays_zip(row, ids))")
    piece_cols = [f"piece{i}" for i in range(_IDS_PER_ROW)]
    for index, piece_col in enumerate(piece_cols):
        tokens_df = with_columns(tokens_df, id=f"get(ids, {index})").join(
            pieces_df.toDF("id", piece_col), "id", "left"
        )
    joined_df = tokens_df.select("row", F.concat_ws("", *piece_cols).alias("piece"))
    return _unpack_row(
        joined_df.mapInArrow(
            _concat_pieces, _schema_with_row(joined_df, "text string")
        ),
        "ids",
        "text",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenizer = WordTokenizer(tokenizer_path)
    encoded_df = encode(
        read_corpus(spark, data_dir).select("doc_id", "text"), tokenizer
    )
    hashed_df = with_columns(
        encoded_df,
        n_tokens="bigint(size(ids))",
        ids_sha256="sha2(array_join(CAST(ids AS array<string>), ' '), 256)",
    )
    return with_columns(
        decode(hashed_df, tokenizer), decoded_sha256="sha2(text, 256)"
    ).drop("text")
