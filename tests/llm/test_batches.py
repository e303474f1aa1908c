"""Test the vectorized batch helpers against plain Python string operations."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rotunda.llm.batches import (
    letter_or_digit,
    lookup_word_indices,
    slice_by_size,
    split_words,
)

TEXTS = st.lists(
    st.text(st.sampled_from("ab É\n\t\r\x0b\x1c\x85\xa0—7_日🙂\x00.")),
    min_size=1,
    max_size=6,
)


def unpack_words(words):
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    return [flat_words[start:stop] for start, stop in pairwise(words.bounds)]


@given(TEXTS)
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace(texts):
    sliced = pa.array(["before", *texts])[1:]
    assert unpack_words(split_words(sliced)) == [
        re.findall(r"[^\x20\x09-\x0d]+", text) for text in texts
    ]


@given(TEXTS)
@settings(deadline=None)
def test_alphanumeric_word_offsets_match_regex_spans(texts):
    words = split_words(pa.array(texts), letter_or_digit)
    expected = [
        match.span() for text in texts for match in re.finditer(r"[^\W_]+", text)
    ]
    assert (
        list(zip(*words.characters_before(words.edges.T, words.owners()).tolist()))
        == expected
    )


@given(st.lists(st.integers(0, 30)), st.integers(1, 40))
def test_slices_cover_all_items_and_split_at_size_limit(sizes, limit):
    chunks = [sizes[span] for span in slice_by_size(np.array(sizes, int), limit)]
    assert sum(chunks, []) == sizes
    assert all(chunk and sum(chunk[:-1]) <= limit for chunk in chunks)


def test_new_words_are_indexed_after_existing_vocabulary():
    words, vocabulary = ["z", "b", "y"], ["a", "b"]
    indices, new_words = lookup_word_indices(pa.array(words), pa.array(vocabulary))
    assert sorted(new_words.to_pylist()) == ["y", "z"]
    assert [(vocabulary + new_words.to_pylist())[index] for index in indices] == words
