"""Executor-side NumPy and Arrow helpers for chunking, word splitting and hashing."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 2**20


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose ``sizes`` sum to at most ``limit``, excluding each slice's last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Group whole texts into slices of about ``limit`` bytes to bound the memory use of vectorized code."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + 1, limit)


def make_text_udf(
    chunk_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``chunk_fn`` on one chunk of non-null texts at a time.

    The UDF is marked nondeterministic only to stop the optimizer from inlining it into downstream filters.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            chunk_fn(texts[chunk]) for texts in batches for chunk in chunks(texts)
        )
        release_memory()

    return F.arrow_udf(process_batches, return_type).asNondeterministic()


@contextmanager
def small_batches(spark: SparkSession, limit: int = 8 * 2**20) -> Iterator[None]:
    """Temporarily cap Arrow batches at ``limit`` bytes, since three copies of each batch are held off-heap."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_limit = spark.conf.get(conf_key)
    spark.conf.set(conf_key, limit)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_limit)


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Like :func:`to_list_array`, but pack each list as binary, which Spark transfers much faster than arrays."""
    buffers = (offsets * values.itemsize).astype(np.int32), np.ascontiguousarray(values)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def from_binary_array(
    packed: pa.BinaryArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of :func:`to_binary_array` into offsets and values."""
    _, offset_buffer, data = packed.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(packed) + 1, 4 * packed.offset)
    return (offsets - offsets[0]) // dtype.itemsize, np.frombuffer(
        data[offsets[0] : offsets[-1]], dtype
    )


def expand_indices(
    index_lists: pa.ListArray, lookup_table: pa.ListArray
) -> pa.ListArray:
    """Replace each index in ``index_lists`` with all elements of that row of ``lookup_table``."""
    rows = lookup_table.take(index_lists.flatten())
    offsets = index_lists.offsets.to_numpy()
    return to_list_array(rows.offsets.to_numpy()[offsets - offsets[0]], rows.values)


def lookup_word_indices(
    words: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return the indices of the distinct ``words``, and the new words that must first be appended to ``vocabulary``."""
    indices = np.full(len(words) + 1, -1, np.int32)
    # Build the hash table on the smaller array so it stays in the CPU cache, and probe it with the larger one.
    indices[pc.index_in(vocabulary, words).fill_null(len(words)).to_numpy()] = (
        np.arange(len(vocabulary))
    )
    missing = np.flatnonzero(indices[:-1] < 0)
    indices[missing] = len(vocabulary) + np.arange(len(missing))
    return indices[:-1], words.take(missing)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``window_size`` values."""
    hashes = np.zeros(max(len(values) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        hashes += values[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def letter_or_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to a Unicode letter or digit."""
    lowered = data | 0x20
    is_alnum = ((lowered >= ord("a")) & (lowered <= ord("z"))) | (
        (data >= ord("0")) & (data <= ord("9"))
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    characters = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<U1"
    )
    is_alnum[non_ascii] = np.char.isalnum(characters)[
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return is_alnum


class Words(NamedTuple):
    """Dictionary-encoded words from a batch of texts, in their original order."""

    vocabulary: pa.Array  # distinct words
    codes: np.ndarray  # vocabulary index of each word
    bounds: np.ndarray  # word offsets: text i spans bounds[i]:bounds[i + 1]
    data: np.ndarray  # concatenated bytes of all texts
    edges: np.ndarray  # [start, end) byte offsets of each word
    text_starts: np.ndarray  # start byte offset of each text

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer ``values`` for each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])

    def characters_before(
        self, offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within their texts."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        starts = self.text_starts[text_indices]
        return (
            offsets
            - starts
            - (
                np.searchsorted(continuations, offsets)
                - np.searchsorted(continuations, starts)
            )
        )


def split_words(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray] = not_space
) -> Words:
    """Split non-null texts into words, defined as consecutive bytes for which ``is_word_byte`` is true."""
    _, offset_buffer, data_buffer = pc.binary_join_element_wise(
        texts.cast(pa.string()), "", "\n"
    ).buffers()
    text_starts = np.frombuffer(offset_buffer, np.int32, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, text_starts[-1])
    edges = np.flatnonzero(np.diff(is_word_byte(data), prepend=False)).astype(np.int32)
    split_offsets = pa.py_buffer(np.append(edges, text_starts[-1]))
    words_and_separators = pa.Array.from_buffers(
        pa.string(), len(edges), [None, split_offsets, data_buffer]
    )
    words = words_and_separators.take(np.arange(0, len(edges), 2)).dictionary_encode()
    bounds = np.searchsorted(edges, text_starts) // 2
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        bounds,
        data,
        edges.reshape(-1, 2),
        text_starts,
    )
