"""Five-stage pipeline that converts raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All stages except the last return the ``documents`` schema. Null texts are treated as empty, long texts are
not truncated, extra columns are dropped regardless of name, and empty input produces empty output. See each
operator for how it handles ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from rotunda.expressions import with_columns
from rotunda.llm import bpe, line_alignment, mixing, near_duplicates, toxicity
from rotunda.llm.corpus import WORD_PATTERN, read_corpus
from rotunda.llm.word_tokenizer import WordTokenizer
from rotunda.session import stage
from rotunda.sources.tables import has_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and drop the documents it flags."""
    model = toxicity.fit_toxicity(docs, read_corpus(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs.select(*COLUMNS), model)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks that appear in an earlier document, and drop documents this leaves with no words."""
    deduped_df = line_alignment.remove_aligned_blocks(docs.select(*COLUMNS))
    recounted_df = with_columns(
        deduped_df, n_chars="IF(removed_lines = 0, n_chars, length(text))"
    )
    return recounted_df.filter(
        f"removed_lines = 0 OR text RLIKE {WORD_PATTERN}"
    ).select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, comparing both current and original texts.

    Line deduplication reduces a near duplicate to the lines that differ, so it no longer resembles its source.
    """
    has_originals = has_table(spark, sf_dir, "documents")
    originals_df = (
        line_alignment.get_original_texts(docs, read_corpus(spark, sf_dir))
        if has_originals
        else None
    )
    return near_duplicates.drop_near_duplicates(
        docs.select(*COLUMNS), other_texts=originals_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same word count using cyclic source weights; upsampled documents become duplicate rows."""
    return mixing.mix_sources(docs.select(*COLUMNS), mixing.assign_cyclic_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count and the SHA-256 digest of its decoded text."""
    tokenizer = WordTokenizer()
    encoded_df = stage(
        bpe.encode(docs.select("doc_id", "lang", "source", "text"), tokenizer)
    )
    decoded_df = bpe.decode(with_columns(encoded_df, tokens="ids"), tokenizer)
    return decoded_df.selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(tokens)) AS n_tokens",
        "tokens AS ids",
        "sha2(text, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
