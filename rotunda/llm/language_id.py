"""Compression-based language identification.

Each language has a raw-content Zstandard dictionary built from sample text. A document is compressed with
every dictionary and assigned the language with the smallest output, unless the margin is too small. Case,
digits and punctuation carry little signal and break matches, so samples and documents are normalized first.
"""

import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotunda.expressions import with_columns, literal, named
from rotunda.llm.batches import chunks
from rotunda.llm.corpus import TEXT, read_corpus, uniform, unique_column_name

UNDETERMINED = "und"
PIECE_CHARS = 256

# Lower levels do not index the whole dictionary and misclassify about 1% of documents.
_COMPRESSION_LEVEL = 6
_NON_LETTER_BYTES = (string.digits + string.punctuation).encode()
_LETTER_PATTERN = literal(r"\p{L}")
# Zstandard stores input uncompressed unless it saves several bytes, which would make all languages tie.
# Padding that always compresses prevents this for very short texts.
_PADDING = bytes(64)
# A long text would soon act as its own dictionary. Compressing in segments weights all parts equally.
_SEGMENT_BYTES = 4096


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    whitespace_table = bytes.maketrans(b"\t\r\n", b"   ")
    return [
        text.translate(whitespace_table, _NON_LETTER_BYTES)
        for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    ]


def fit_dictionaries(
    docs: DataFrame, pieces: int = 512, max_languages: int = 256
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each non-null ``lang`` with text, ordered by descending text volume.

    Lines are split into pieces of up to ``PIECE_CHARS`` characters. Each dictionary samples at most ``pieces``
    distinct pieces, so duplicates add no weight. ``pieces`` and ``max_languages`` bound the model size, and
    exceeding ``max_languages`` raises ``ValueError``. The sample depends only on the texts and languages.
    """
    piece_pattern = literal(rf"[^\n]{{1,{PIECE_CHARS}}}")
    pieces_df = docs.filter("lang IS NOT NULL").selectExpr(
        "lang", f"explode(regexp_extract_all({TEXT}, {piece_pattern}, 0)) AS piece"
    )
    counts = (
        pieces_df.groupBy("lang")
        .agg(*named(distinct="approx_count_distinct(piece)"))
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages.")
    counts.sort(key=lambda row: (-row["distinct"], row["lang"]))
    if not counts:
        return {}
    # Oversample because the counts are approximate.
    sampling_rates = F.create_map(
        *(
            F.lit(entry)
            for lang, n_distinct in counts
            for entry in (lang, 1.25 * pieces / n_distinct)
        )
    )
    sampled_df = (
        with_columns(pieces_df, draw=uniform("piece"))
        .filter(F.col("draw") < sampling_rates[F.col("lang")])
        .distinct()
    )
    ranked_df = with_columns(
        sampled_df, rank="row_number() OVER (PARTITION BY lang ORDER BY draw, piece)"
    )
    samples = defaultdict(list)
    for _, lang, text in sorted(
        ranked_df.filter(f"rank <= {pieces}").select("rank", "lang", "piece").collect()
    ):
        samples[lang].append(text)
    return {
        lang: b" ".join(_normalize_texts(pa.array(samples[lang], pa.string())))
        for lang, _ in counts
    }


def _build_compressors(samples: list[bytes]) -> Iterator[zstandard.ZstdCompressor]:
    """Yield one compressor per sample, all with the same parameters so that output sizes are comparable."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL, dict_size=max(2**16, *map(len, samples))
    )
    for sample in samples:
        dictionary = zstandard.ZstdCompressionDict(
            sample.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        yield zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )


def _compressed_sizes(
    text: bytes, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    segments = [
        text[start : start + _SEGMENT_BYTES] + _PADDING
        for start in range(0, len(text), _SEGMENT_BYTES)
    ]
    return [
        sum(len(compressor.compress(segment)) for segment in segments)
        for compressor in compressors
    ]


def _rank_languages(sizes: np.ndarray, languages: list[str]) -> pa.Array:
    """Return each text's best language with its compressed size, margin and score (normalized 2 ** -size)."""
    min_sizes = sizes.min(axis=1)
    size_deltas = sizes - min_sizes[:, None]
    margins = (
        np.partition(size_deltas, 1, axis=1)[:, 1]
        if len(languages) > 1
        else pa.nulls(len(sizes), pa.int64())
    )
    fields = (
        pa.array(languages).take(sizes.argmin(axis=1)),
        min_sizes,
        margins,
        1 / np.exp2(-size_deltas).sum(axis=1),
    )
    return pa.StructArray.from_arrays(fields, ["lang", "size", "margin", "score"])


def identify_languages(
    docs: DataFrame,
    dictionaries: dict[str, bytes],
    min_margin_bytes: int = 3,
    min_margin_ratio: float = 0.01,
) -> DataFrame:
    """Add ``best_lang``, its ``margin`` in bytes over the runner-up, a ``score`` from 0 to 1, and ``lang_pred``.

    ``lang_pred`` is the best language, or ``und`` if its margin is below ``min_margin_bytes`` or below
    ``min_margin_ratio`` times the compressed size. Ties resolve to the language listed first. With a single
    language, it is accepted with a null margin. If the text is null or has no letters, or there are no
    dictionaries, both language columns are ``und`` and the score is 0. Texts are not truncated.
    All rows are preserved, and empty input returns an empty DataFrame.
    """
    samples = dictionaries or {UNDETERMINED: b""}

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = list(_build_compressors(list(samples.values())))
        for texts in batches:
            for chunk in chunks(texts):
                sizes = [
                    _compressed_sizes(text, compressors)
                    for text in _normalize_texts(texts[chunk])
                ]
                yield _rank_languages(np.array(sizes), list(samples))

    prediction_col = unique_column_name(docs, "verdict")
    predict_udf = F.arrow_udf(
        predict_batches, "lang string, size bigint, margin bigint, score double"
    ).asNondeterministic()
    is_classifiable = F.expr(f"text RLIKE {_LETTER_PATTERN}") & F.lit(
        bool(dictionaries)
    )
    is_ambiguous = f"{prediction_col}.margin < greatest({min_margin_bytes}, {min_margin_ratio}D * {prediction_col}.size)"
    best_lang_expr = f"coalesce({prediction_col}.lang, '{UNDETERMINED}')"
    return with_columns(
        docs.withColumn(
            prediction_col, F.when(is_classifiable, predict_udf(F.expr(TEXT)))
        ),
        best_lang=best_lang_expr,
        margin=f"{prediction_col}.margin",
        score=f"coalesce({prediction_col}.score, 0D)",
        lang_pred=f"IF({is_ambiguous}, '{UNDETERMINED}', {best_lang_expr})",
    ).drop(prediction_col)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the corpus and predict each document's language, with and without the margin check."""
    docs = with_columns(
        read_corpus(spark, data_dir), held_out="crc32(string(doc_id)) % 3 <=> 1"
    )
    predictions_df = identify_languages(
        docs, fit_dictionaries(docs.filter("NOT held_out"))
    )
    return predictions_df.selectExpr(
        "doc_id",
        "held_out",
        "best_lang AS lang_pred",
        "score",
        "margin",
        "lang_pred AS lang_accepted",
    )
