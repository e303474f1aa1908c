"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rotunda.llm.corpus import TABLE_SCHEMAS
from rotunda.llm.word_tokenizer import DEFAULT_FILE
from tests.support import sort_rows

# Names that collide with the operators' temporary columns, and names that need quoting.
COLLIDING_COLUMNS = (
    "key",
    "_key",
    "_key0",
    "_rank0",
    "_cut0",
    "_lines0",
    "_scan0",
    "_rule0",
    "_copy0",
    "_words0",
    "_limits0",
    "_verdict0",
    "_prints0",
    "row",
    "line",
    "lines",
    "run",
    "s",
    "node",
    "block",
    "size",
    "draw",
    "words",
    "id",
    "piece",
    "rule",
    "with.dot",
    "with`tick",
)


def random_text(
    seed: object, num_words: int, syllables: str = "ba ke li mo nu ra se ti vo zu"
) -> str:
    """Generate reproducible random words; different seeds give unrelated texts."""
    rng = random.Random(str(seed))
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` tuples, with optional trailing language and source."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return spark.createDataFrame(full_rows, TABLE_SCHEMAS["documents"]).coalesce(3)


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``COLLIDING_COLUMNS`` and ``extra_columns``, each with its own name as a literal value."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in (*COLLIDING_COLUMNS, *extra_columns))
    )


def assert_colliding_columns_preserved(rows: list) -> None:
    assert rows
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    names = [name.lower() for name in rows[0].__fields__]
    assert len(names) == len(set(names))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate IDs and duplicate rows."""
    return [
        (1, None, "en", "web"),
        (2, "", "en", "web"),
        (3, " \n\t\n", None, None),
        (4, "word", "en", None),
        (5, random_text("twice", 60), "en", "web"),
        (5, random_text("twice", 60), "en", "web"),
        (6, random_text("one id", 40), None, "web"),
        (6, random_text("two texts", 40), "en", "web"),
        (None, random_text("no id", 50), "en", "web"),
        (None, None, None, None),
        (
            -7,
            "\n".join(random_text(("long", line), 50) for line in range(4000)),
            "en",
            "books",
        ),
        (2**63 - 1, "日本語のテキスト 🙂 naïve text\x00end", "ja", "web"),
    ]


def run_corpus_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the corpus tables in ``data_dir`` and return the sorted rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return sort_rows(connection.sql(sql).fetchall())


def load_reference_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
