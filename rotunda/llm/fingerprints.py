"""Order MinHash fingerprints (Marçais et al., 2019), a locality-sensitive hash for edit distance.

Each k-mer (substring of ``k`` characters) is tagged with its occurrence number. For each of several
permutations, the few lowest-ranked k-mers are selected and hashed in the order in which they appear in
the text. Unlike plain MinHash, this is sensitive to reordered or repeated text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotunda.expressions import with_columns
from rotunda.llm.batches import chunks, splitmix64, window_hashes
from rotunda.llm.corpus import unique_column_name

_DIGITS = 8
_CODE_POINT_LIMIT = 0x110000
_RANKS_PER_BATCH = 2**16


@dataclass(frozen=True)
class OrderMinHash:
    """Computes fingerprints of ``size`` hashes, each over ``tuple_length`` k-mers of ``k`` characters."""

    k: int = 8
    tuple_length: int = 2
    size: int = 64

    def numbered_kmers(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each k-mer's hash, its position in the text, and a hash of the (k-mer, occurrence number) pair.

        The text is padded at both ends, so even an empty string has enough k-mers.
        """
        padding = np.full(self.k + self.tuple_length - 1, _CODE_POINT_LIMIT, np.uint64)
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        hashes = window_hashes(
            np.concatenate(
                [padding[: self.k // 2], code_points, padding[self.k // 2 :]]
            ),
            self.k,
        )
        indices = np.arange(len(hashes), dtype=np.uint64)
        sorted_keys = np.sort(hashes >> 32 << 32 | indices)
        kmers = sorted_keys >> 32
        positions = sorted_keys & (2**32 - 1)
        run_starts = indices.copy()
        run_starts[1:] *= kmers[1:] != kmers[:-1]
        occurrences = indices - np.maximum.accumulate(run_starts)
        return kmers, positions, splitmix64(kmers << 32 | occurrences).astype(np.uint32)

    def multipliers(self) -> np.ndarray:
        """Return odd multipliers, each of which defines a permutation of the 32-bit hashes."""
        return (
            splitmix64(np.arange(1, self.size + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )

    def fingerprint(self, text: str) -> str:
        """Return the fingerprint of the full text, as eight hexadecimal digits per hash."""
        kmers, positions, occurrence_hashes = self.numbered_kmers(text)
        multipliers = self.multipliers()[:, None]
        selected = np.empty((self.size, self.tuple_length), np.int64)
        batch_size = max(1, _RANKS_PER_BATCH // len(occurrence_hashes))
        for start in range(0, self.size, batch_size):
            ranks = multipliers[start : start + batch_size] * occurrence_hashes
            for element in range(self.tuple_length):
                selected[start : start + batch_size, element] = min_indices = (
                    ranks.argmin(axis=1)
                )
                ranks[np.arange(len(ranks)), min_indices] = 2**32 - 1
        ordered_kmers = np.sort(positions[selected] << 32 | kmers[selected], axis=1) & (
            2**32 - 1
        )
        hashes = np.zeros(self.size, np.uint64)
        for element in ordered_kmers.T:
            hashes = splitmix64(hashes + element)
        return hashes.astype(">u4").tobytes().hex()


def add_fingerprints(
    docs_df: DataFrame,
    columns: dict[str, str] | None = None,
    hasher: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Add a ``fingerprint`` column for ``text``, or one column per ``{output: input}`` entry in ``columns``.

    A fingerprint depends only on its text, so identical texts have identical fingerprints. Null text is
    treated as empty. All rows are preserved, and empty input returns no rows.
    """

    def fingerprint_rows(rows: pa.Array) -> pa.Array:
        texts, fingerprints = rows.flatten(), []
        for chunk in chunks(texts):
            encoded = texts[chunk].dictionary_encode()
            fingerprints.append(
                pa.array(map(hasher.fingerprint, encoded.dictionary.to_pylist())).take(
                    encoded.indices
                )
            )
        return pa.ListArray.from_arrays(rows.offsets, pa.concat_arrays(fingerprints))

    columns = columns or {"fingerprint": "text"}
    texts = F.array(
        *(
            F.make_valid_utf8(F.coalesce(column, F.lit("")))
            for column in columns.values()
        )
    )
    temp_col = unique_column_name(docs_df, "prints")
    fingerprinted_df = docs_df.withColumn(
        temp_col,
        F.arrow_udf(fingerprint_rows, "array<string>").asNondeterministic()(texts),
    )
    return with_columns(
        fingerprinted_df,
        **{name: f"{temp_col}[{index}]" for index, name in enumerate(columns)},
    ).drop(temp_col)


def likeness(left: str, right: str) -> str:
    """Return a SQL expression for the fraction of matching hashes in two fingerprints; null if either is null."""
    left = f"binary({left})"
    right = f"binary({right})"
    positions_expr = f"sequence(1, length({left}), {_DIGITS})"
    matches_expr = f"filter({positions_expr}, at -> substring({left}, at, {_DIGITS}) = substring({right}, at, {_DIGITS}))"
    return f"array_size({matches_expr}) * {_DIGITS} / length({right})"
