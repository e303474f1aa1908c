"""A ``tokenizers`` BPE model that can be applied one word at a time."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rotunda.llm.batches import (
    to_list_array,
    expand_indices,
    lookup_word_indices,
    sizes_to_offsets,
    split_words,
)

DEFAULT_FILE = "word_bpe_49k.json"

# Latin-1 letters: case mappings are stable across Unicode versions, and normalization does not change them.
_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x80), *range(0xC0, 0x100)])
    if letter.isalpha()
)
_PLAIN_WORD = f"^[{_LETTERS}]+[.,]?$"
_VALIDATION_TEXT = "Él said,\tit's  12 Straßen...\nAll WELL. "
_WORD_BATCH_SIZE = 2**14


def normalize_words(words: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct normalized forms and, for each word, a list of indices into them.

    Words matching ``_PLAIN_WORD`` are lowercased and split from a trailing comma or period, as the
    tokenizer would do. This leaves far fewer forms to encode. Other words are unchanged.
    """
    normalized = pc.replace_substring(
        pc.replace_substring(pc.utf8_lower(words), ".", " ."), ",", " ,"
    )
    parts = pc.split_pattern(
        pc.if_else(pc.match_substring_regex(words, _PLAIN_WORD), normalized, words), " "
    )
    forms = parts.flatten().dictionary_encode()
    return forms.dictionary, pa.ListArray.from_arrays(parts.offsets, forms.indices)


class WordTokenizer:
    """A lowercasing BPE tokenizer with end-of-word markers that encodes each word independently of its context.

    ``path`` is the tokenizer file and defaults to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``. Only the process that
    builds the query reads it. Raises ``ValueError`` if the tokenizer cannot be applied word by word.
    """

    def __init__(self, path: str | None = None):
        self._tokenizer = Tokenizer.from_file(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = np.min_scalar_type(
            self._tokenizer.get_vocab_size()
        ).newbyteorder("<")
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in _LETTERS
        }
        expected_ids = self._tokenizer.encode(
            _VALIDATION_TEXT, add_special_tokens=False
        ).ids
        if self._tokenizer.decoder or TextEncoder(self).encode(
            pa.array([_VALIDATION_TEXT])
        ).to_pylist() != [expected_ids]:
            raise ValueError("This tokenizer cannot be applied word by word.")

    def pieces(self) -> pa.Table:
        """Return the vocabulary as a table of token ``id`` and ``piece``."""
        vocabulary = self._tokenizer.get_vocab()
        return pa.table(
            {"id": pa.array(vocabulary.values(), pa.int32()), "piece": list(vocabulary)}
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Lowercase Latin-1 words skip normalization and go directly to the model."""
        encode = self._tokenizer.encode
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            normalized_mask = pc.match_substring_regex(
                batch, f"^[{_LETTERS.lower()}]+$"
            ).to_numpy(zero_copy_only=False)
            ids = [
                (
                    [
                        token.id
                        for token in tokenize(
                            word if word.isascii() else word.translate(char_map)
                        )
                    ]
                    if is_normalized
                    else encode(word, add_special_tokens=False).ids
                )
                for word, is_normalized in zip(
                    batch.to_numpy(zero_copy_only=False), normalized_mask.tolist()
                )
            ]
            encoded.append(
                to_list_array(
                    sizes_to_offsets(list(map(len, ids))),
                    np.fromiter(chain.from_iterable(ids), np.int32),
                )
            )
        return pa.concat_arrays(encoded)


class TextEncoder:
    """Per-task text encoder that caches the token ids of up to about ``capacity`` words."""

    def __init__(self, tokenizer: WordTokenizer, capacity: int = 2**20):
        self._tokenizer = tokenizer
        self._capacity = capacity
        self._forget()

    def _forget(self) -> None:
        self._forms, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each non-null text."""
        if len(self._forms) > self._capacity:
            self._forget()
        words = split_words(texts)
        forms, form_indices = normalize_words(words.vocabulary)
        cache_indices, uncached_forms = lookup_word_indices(forms, self._forms)
        self._forms = pa.concat_arrays([self._forms, uncached_forms])
        self._ids = pa.concat_arrays(
            [self._ids, self._tokenizer.encode_words(uncached_forms)]
        )
        return expand_indices(
            to_list_array(words.bounds, words.codes),
            expand_indices(form_indices, self._ids.take(cache_indices)),
        )
