"""Batch encoding of texts to token ids, using a Hugging Face `tokenizers` definition."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderloom.llm.cluster import split_words

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_REMEMBERED_WORDS = 1_000_000
_TEXTS_PER_CALL = 512
_SPACING_PROBE = "One  two\tthree\n\nfour, 5 's é\r\nend "
# A word of Latin-1 letters with an optional trailing period or comma.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
_PLAIN_LETTERS = [
    letter for letter in map(chr, range(256)) if _PLAIN_WORD.fullmatch(letter)
]
_ENDINGS = ["", ".", ","]

EncodeFn = Callable[[Sequence[str]], list[list[int]]]


class Encoder:
    """Encodes texts to the same ids as the tokenizer, without adding special tokens.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Each
    distinct word is then encoded once and stored in a bounded cache.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, *per_word_ids = self._in_full(
            [_SPACING_PROBE, *_SPACING_PROBE.split()]
        )
        self._by_word = text_ids == list(chain.from_iterable(per_word_ids))
        self._encode_words = self._shortcut() or self._in_full
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's start offset. The final offset is the total token count."""
        if not self._by_word:
            ids = _encode_in_batches(self._in_full, texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words, indices, offsets = split_words(texts.cast(pa.large_string()))
        ids = self._ids_of_words(words).take(indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, _encode_in_batches(self._encode_words, words.take(misses))]
        )
        ids = self._word_ids.take(cache_indices)
        if len(self._words) > _REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._words, self._word_ids = (
                array[: _REMEMBERED_WORDS * 3 // 4]
                for array in (self._words, self._word_ids)
            )
        return ids

    def _in_full(self, texts: Sequence[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _shortcut(self) -> EncodeFn | None:
        """Build a fast path that passes plain words directly to the tokenizer's model.

        Normalization and pre-tokenization dominate the run time, but only remap the characters of such words.
        Return None unless the fast path matches the full tokenizer on probe words covering every letter.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        model = self._tokenizer.model
        if normalizer is None or pre_tokenizer is None:
            return None
        char_map = {
            ord(letter): "".join(
                part
                for part, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(letter)
                )
            )
            for letter in _PLAIN_LETTERS
        }
        suffix_ids = dict(zip(_ENDINGS, self._in_full(_ENDINGS)))

        def encode_word(word: str) -> list[int]:
            if match := _PLAIN_WORD.fullmatch(word):
                return [
                    token.id for token in model.tokenize(match[1].translate(char_map))
                ] + suffix_ids[match[2]]
            return self._in_full([word])[0]

        probes = [
            f"{letter}ab{letter}{suffix}"
            for letter in _PLAIN_LETTERS
            for suffix in _ENDINGS
        ]
        return (
            (lambda words: list(map(encode_word, words)))
            if list(map(encode_word, probes)) == self._in_full(probes)
            else None
        )


def _encode_in_batches(encode: EncodeFn, texts: pa.Array) -> pa.Array:
    batches = (
        texts[start : start + _TEXTS_PER_CALL].to_pylist()
        for start in range(0, len(texts), _TEXTS_PER_CALL)
    )
    return pa.concat_arrays(
        [
            pa.array([], _TOKEN_IDS_TYPE),
            *(pa.array(encode(batch), _TOKEN_IDS_TYPE) for batch in batches),
        ]
    )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker process's shared encoder, so its word cache is reused across tasks."""
    return Encoder(definition)
