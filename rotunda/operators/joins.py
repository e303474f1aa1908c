"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotunda.expressions import named, struct_of
from rotunda.session import get_broadcast_threshold

# The Bloom filter is stored as a table of 64-bit words. Approximate broadcast size of each word, in bytes.
_WORD_BYTES = 32
_MAX_WORDS = 2**20


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join of ``df`` to ``lookup_df`` on key columns with matching names and types.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise both sides are shuffled, and adaptive
    query execution (AQE) splits skewed partitions, but only if neither the preceding nor the following
    operator shares the join's partitioning. Joining on a struct of the keys guarantees this: a plain
    join to a table that was just grouped by the key would leave a hot key in a single task.
    """
    key_expr = f"{struct_of(keys)} AS _key"
    value_cols = (
        []
        if how in ("semi", "anti")
        else [f"`{name}`" for name in lookup_df.columns if name not in keys]
    )
    return (
        df.selectExpr("*", key_expr)
        .join(lookup_df.selectExpr(key_expr, *value_cols), "_key", how)
        .drop("_key")
    )


def split_by_candidate_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], also: str = "false"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidates (rows that may match ``lookup_df`` or that satisfy ``also``) and the rest.

    A subsequent join only needs to shuffle the candidates, regardless of the size of ``lookup_df``. Its keys go
    into a Bloom filter capped at the session's broadcast threshold. False positives increase as the filter
    saturates, but there are no false negatives. Each output scans ``df`` separately.
    """
    num_words = min(get_broadcast_threshold(df.sparkSession) // _WORD_BYTES, _MAX_WORDS)
    if num_words < 1:
        return df, df.filter("false")
    dtypes = dict(df.dtypes)
    hash_expr = f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in keys)}) AS _digest"
    word_expr = f"pmod(shiftright(_digest, 18), {num_words}) AS _word"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_df = (
        lookup_df.selectExpr(hash_expr)
        .groupBy(F.expr(word_expr))
        .agg(*named(_bits=f"bit_or({bitmask})"))
    )
    probed_df = (
        df.selectExpr("*", hash_expr)
        .selectExpr("*", word_expr)
        .join(F.broadcast(bloom_df), "_word", "left")
    )
    may_match = f"coalesce((({bitmask}) & ~_bits) = 0 OR {also}, false)"
    return tuple(
        probed_df.filter(cond).drop("_digest", "_word", "_bits")
        for cond in (may_match, f"NOT {may_match}")
    )


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, hot_keys: Sequence, how: str = "left"
) -> DataFrame:
    """Run :func:`lookup` on a single key, salting the values in ``hot_keys``, which may include null.

    Hot-key rows are salted with a hash of their contents, and their matches in ``lookup_df`` are replicated for
    each salt. This does not rely on AQE, which detects skew by byte size and can miss it when rows are narrow.
    """
    if not hot_keys:
        return lookup(df, lookup_df, [key], how)
    is_hot = F.when(F.col(key).isNull(), None in hot_keys).otherwise(
        F.col(key).isin(*hot_keys)
    )
    num_salts = (
        F.when(is_hot, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        .otherwise(1)
        .cast("bigint")
    )
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64("*"), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup(salted_df, replicated_df, [key, "_salt"], how).drop("_salt")
