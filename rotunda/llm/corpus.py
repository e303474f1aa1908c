"""Corpus table schemas and DataFrame helpers shared by several operators."""

from itertools import accumulate, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotunda.expressions import with_columns, literal, named, struct_of
from rotunda.sources.filesystem import Location
from rotunda.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def sanitize_text(column: str) -> str:
    """Return a SQL expression for Python-safe text: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return f"make_valid_utf8(coalesce({column}, ''))"


TEXT = sanitize_text("text")
WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")

# Identity and sort key for documents. Rows with the same id and text are the same document.
DOCUMENT_KEY = f"""struct(
    coalesce(doc_id, {2**63 - 1}L) AS rank,
    shiftrightunsigned(xxhash64(text), 1) | IF(doc_id IS NULL, 0L, {-2**63}L) AS digest)"""

# Spark's default file open cost, which is also its minimum split size.
_MIN_SPLIT_BYTES = 4 * 2**20
_FILTER_WORDS = 2**20


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table, repartitioning ``documents`` if it is too small to give each core a split."""
    path = table_path(data_dir, table_name)
    df = spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    cumulative_sizes = accumulate(
        size + _MIN_SPLIT_BYTES for size in Location(spark, path).file_sizes()
    )
    if table_name != "documents" or any(
        total >= num_cores * _MIN_SPLIT_BYTES for total in cumulative_sizes
    ):
        return df
    return df.repartition(num_cores, "doc_id")


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def join_lookup(
    df: DataFrame, key_expr: str, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` where ``key_expr`` equals the lookup's ``key`` column, adding its other columns.

    The join is null-safe, and columns with the same name are replaced. Both join keys are wrapped in structs, so
    no other step shares the join's partitioning and adaptive query execution is free to split skewed keys.
    Spark broadcasts ``lookup_df`` only if its measured size is small.
    """
    key_col = unique_column_name(df, "key")
    value_cols = [column for column in lookup_df.columns if column != "key"]
    keyed_df = df.selectExpr("*", f"struct({key_expr} AS key) AS {key_col}").drop(
        *value_cols
    )
    return keyed_df.join(
        lookup_df.selectExpr(f"struct(key) AS {key_col}", *value_cols), key_col, how
    ).drop(key_col)


def split_by_bloom_filter(
    df: DataFrame, key_expr: str, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key_expr`` may match a ``key`` in ``keys_df`` and the rest.

    When few rows match, this saves a later exact join from shuffling the non-matching rows. The Bloom
    filter has at most ``_FILTER_WORDS`` rows; having far more keys than that only raises the false positive rate.
    """

    def word_index_expr(value: str) -> str:
        return f"xxhash64({value}) & {_FILTER_WORDS - 1}"

    def bitmask_expr(value: str) -> str:
        return " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({value}), {shift}) & 63))"
            for shift in (40, 46, 52)
        )

    word_col = unique_column_name(df, "word")
    bloom_df = keys_df.groupBy(*named(key=word_index_expr("key"))).agg(
        *named(**{word_col: f"bit_or({bitmask_expr('key')})"})
    )
    # Compute the key once, before the join, so its expression is not inlined into the filters below.
    keyed_df = with_columns(
        df, **{(key_col := unique_column_name(df, "sought")): key_expr}
    )
    probed_df = join_lookup(keyed_df, word_index_expr(key_col), F.broadcast(bloom_df))
    might_match = f"({bitmask_expr(key_col)}) & ~coalesce({word_col}, 0) = 0"
    return probed_df.filter(might_match).drop(key_col, word_col), probed_df.filter(
        f"NOT ({might_match})"
    ).drop(key_col, word_col)


def pack_passthrough_columns(df: DataFrame, excluded_col: str) -> str:
    """Return a SQL struct packing the columns to avoid name collisions; ``excluded_col`` becomes a placeholder."""
    quoted_cols = (
        f"`{column.replace('`', '``')}`"
        for column in df.columns
        if column.lower() != excluded_col
    )
    return struct_of([*quoted_cols, f"false AS {excluded_col}"])


def uniform(*columns: str) -> str:
    """Return a SQL expression for a deterministic pseudorandom number in [0, 1), hashed from the given columns."""
    return f"(shiftrightunsigned(xxhash64({', '.join(columns)}), 11) / {2**53}D)"
