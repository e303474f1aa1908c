"""Test compression-based language identification on held-out texts, including the ``und`` (undetermined) fallback."""

import string

import pytest
import zstandard

from rotunda.llm.language_id import (
    PIECE_CHARS,
    fit_dictionaries,
    identify_languages,
    language_predictions,
)
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    make_edge_case_rows,
    random_text,
    with_colliding_columns,
)
from tests.support import rows_of, read_sample_rows

# Syllables for two synthetic languages.
SYLLABLES = {
    "xa": "ba ke li mo nu ra se ti vo zu",
    "xb": "schw ung öp cht eig pf arz yx ach äh",
}


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (doc_id, random_text(doc_id, 200, SYLLABLES[lang]), lang)
        for doc_id in range(30)
        for lang in SYLLABLES
    ]
    return documents(
        spark,
        [
            *rows,
            (100, random_text(100, 500), None),
            (101, None, "xc"),
            (102, "\n", "xc"),
        ],
    )


@pytest.fixture(scope="module")
def dictionaries(training):
    return fit_dictionaries(training)


def test_dictionaries_are_bounded_and_ignore_duplicates_and_row_order(
    training, dictionaries
):
    assert set(dictionaries) == set(SYLLABLES)
    small_dictionaries = fit_dictionaries(training, pieces=10)
    assert all(
        0 < len(sample.decode()) <= 10 * (PIECE_CHARS + 1)
        for sample in small_dictionaries.values()
    )
    assert (
        fit_dictionaries(training.union(training).repartition(5), pieces=10)
        == small_dictionaries
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_dictionaries(training, max_languages=1)


def test_classifies_on_full_text_and_rejects_low_margins(spark, dictionaries):
    xb_text = random_text("new", 60, SYLLABLES["xb"])
    mostly_xb_text = (
        f"{random_text(7, 300)} {random_text('rest', 3000, SYLLABLES['xb'])}"
    )
    texts = [
        random_text("new", 60),
        xb_text,
        xb_text.upper().replace(" ", "!! "),
        mostly_xb_text,
    ]
    predictions_df = identify_languages(
        documents(spark, enumerate([*texts, "Совсем другой язык"])), dictionaries
    )
    assert [row[1] for row in rows_of(predictions_df, "doc_id", "lang_pred")] == [
        "xa",
        "xb",
        "xb",
        "xb",
        "und",
    ]
    *confident_rows, tied_row = rows_of(predictions_df, "doc_id", "best_lang", "score")
    assert all(score > 0.99 for *_, score in confident_rows) and tied_row[1:] == (
        next(iter(dictionaries)),
        0.5,
    )


def test_predictions_match_brute_force_compression(spark, dictionaries):
    dict_size = max(2**16, *map(len, dictionaries.values()))
    ignored_chars = string.digits + string.punctuation
    parameters = zstandard.ZstdCompressionParameters.from_level(6, dict_size=dict_size)

    def get_compressed_size(text, sample):
        normalized = "".join(
            c for c in text.lower().replace("\n", " ") if c not in ignored_chars
        ).encode()
        dictionary = zstandard.ZstdCompressionDict(
            sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        ).compress
        return sum(
            len(compress(normalized[start : start + 4096] + bytes(64)))
            for start in range(0, len(normalized), 4096)
        )

    texts = [
        f"{random_text(n, n * n % 700 + 1).title()}, {n}\n{random_text(n, n * 7 % 300, SYLLABLES['xb'])}"
        for n in range(200, 350)
    ]
    predictions = identify_languages(
        documents(spark, enumerate(texts)), dictionaries
    ).collect()
    for row in predictions:
        sizes = {
            lang: get_compressed_size(row.text, sample)
            for lang, sample in dictionaries.items()
        }
        best_lang = min(sizes, key=sizes.get)
        margin = max(sizes.values()) - min(sizes.values())
        assert (row.best_lang, row.margin, row.score) == (
            best_lang,
            margin,
            pytest.approx(1 / (1 + 2**-margin)),
        )
        assert row.lang_pred == (
            best_lang if margin >= max(3, 0.01 * sizes[best_lang]) else "und"
        )
    assert {row.lang_pred for row in predictions} == {"xa", "xb", "und"}


def test_handles_edge_case_rows(spark, dictionaries):
    rows = [*make_edge_case_rows(), (10, "12 34 ... 🙂")]
    predictions = identify_languages(
        with_colliding_columns(documents(spark, rows), "SCORE"), dictionaries
    ).collect()
    assert_colliding_columns_preserved(predictions)
    assert len(predictions) == len(rows)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.best_lang in dictionaries and 0 < row.score <= 1
        else:
            assert (row.best_lang, row.lang_pred, row.score) == ("und", "und", 0)


def test_handles_single_language_no_languages_and_empty_input(spark, dictionaries):
    docs_df = documents(spark, [(1, random_text(1, 20))])
    empty_df = documents(spark, [])
    assert rows_of(
        identify_languages(docs_df, {"xa": b"ba"}), "lang_pred", "score"
    ) == [("xa", 1)]
    assert rows_of(
        identify_languages(docs_df, fit_dictionaries(empty_df)), "lang_pred", "score"
    ) == [("und", 0)]
    assert identify_languages(empty_df, dictionaries).collect() == []


def test_identifies_language_of_held_out_sample_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    held_out = language_predictions(spark, sample_dir).filter("held_out").collect()
    assert 0.25 < len(held_out) / len(labels) < 0.4
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.99 * len(
        held_out
    )
    assert sum(row.lang_accepted == "und" for row in held_out) <= 0.02 * len(held_out)
