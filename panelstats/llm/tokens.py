"""Encode texts with a byte-level BPE vocabulary of the tokenizers library.

Words repeat, so each distinct word of a batch is looked up once, in a bounded
cache that the worker keeps. A byte-level vocabulary never merges across the
white space before a word, nor from a letter or digit to a mark behind it, so a
text's ids are those of its words and marks in order.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.isin(np.arange(256), list(b" \t\n\r"))
_ALNUM = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"))

#: ASCII marks that never belong to the letters before them; an apostrophe may.
_MARK = np.isin(np.arange(256), list(b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'))

#: White space other than the above, on which the vocabulary's split pattern
#: has rules of its own. Texts that hold any, or an added token, are encoded whole.
_RARE_SPACE = "[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

#: How byte-level vocabularies spell bytes: printable Latin-1 characters stand
#: for themselves, the other bytes for the characters from U+0100 on.
_SPELLING = {byte: 256 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}

ID_TYPE = np.dtype("<u4")


class WordEncoder:
    """Encodes each distinct word of a batch once, for vocabularies that never merge across the begin of a word.

    Subclasses say where words begin and encode them. Words stay in a cache of
    bounded size.
    """

    #: Texts that match this pattern are encoded whole.
    encoded_whole = ""

    def __init__(self, cached_words: int = 150_000):
        self._words: dict[bytes, bytes] = {}
        self._most = cached_words

    def begins_word(self, before: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """Whether a word begins with `byte` when it follows `before`."""
        raise NotImplementedError

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        raise NotImplementedError

    def encode_text(self, text: bytes) -> bytes:
        raise NotImplementedError

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts, and the number of words up to each text's end."""
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        if bounds[0] == bounds[-1]:
            return pa.array([], pa.large_binary()), np.zeros(len(texts), np.int64)
        values = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        begins = np.zeros(len(values) + 1, bool)
        begins[1:-1] = self.begins_word(values[:-1], values[1:])
        begins[bounds] = True
        edges = np.flatnonzero(begins)
        words = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(values)])
        return words, np.searchsorted(edges, bounds[1:])

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        found = list(map(self._words.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(new, self.encode_words([words[i] for i in new])):
            found[i] = ids
            if len(self._words) < self._most:
                self._words[words[i]] = ids
        return found

    def encode_flat(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin, with the end of the last; none for a null."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = []
        if self.encoded_whole:
            matches = pc.match_substring_regex(texts, self.encoded_whole)
            whole = np.flatnonzero(matches)
            if len(whole):
                given, texts = texts, pc.if_else(matches, "", texts)
        words, ends = self._split(texts)
        distinct = words.dictionary_encode()
        known = pa.array(self._word_ids(distinct.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        _, offsets, data = known.take(distinct.indices).buffers()
        ids = np.frombuffer(data or b"", ID_TYPE)
        bounds = np.concatenate([[0], np.frombuffer(offsets, np.int64)[ends] // 4 if len(words) else ends])
        if len(whole):
            parts = np.split(ids[: bounds[-1]], bounds[1:-1])
            for row in whole:
                parts[row] = np.frombuffer(self.encode_text(given[int(row)].as_py().encode()), ID_TYPE)
            ids, bounds = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        return ids[: bounds[-1]], bounds

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for a null."""
        ids, bounds = self.encode_flat(texts)
        return [ids[a:b].tobytes() for a, b in pairwise(bounds.tolist())]


class TextEncoder(WordEncoder):
    """Texts to token ids, as the tokenizers library gives them without truncation and padding.

    Where a text spells a special token, it gets that token's id, or with
    `plain_specials` the ids of ordinary text.
    """

    def __init__(self, vocabulary: bytes, plain_specials: bool = False, cached_words: int = 400_000):
        super().__init__(cached_words)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_specials
        added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self.encoded_whole = "|".join([_RARE_SPACE, *map(re.escape, added)])
        self._model = self._tokenizer.model

    def begins_word(self, before: np.ndarray, byte: np.ndarray) -> np.ndarray:
        return (_SPACE[byte] & ~_SPACE[before]) | (_MARK[byte] & _ALNUM[before])

    def encode_text(self, text: bytes) -> bytes:
        return array("I", self._tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids).tobytes()

    def _encode_word(self, word: bytes) -> bytes:
        """As `encode_text`, but a word of Latin letters alone, which no pattern splits, goes straight to the merges."""
        text = word.decode()
        letters = text.removeprefix(" ")
        if not letters.isalpha() or max(letters) >= "\u0250":
            return self.encode_text(word)
        return array("I", [t.id for t in self._model.tokenize(word.decode("latin-1").translate(_SPELLING))]).tobytes()

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        return list(map(self._encode_word, words))


@lru_cache(maxsize=1)
def encoder(vocabulary: bytes, plain_specials: bool = False) -> TextEncoder:
    """The worker's encoder for a vocabulary, kept between tasks."""
    return TextEncoder(vocabulary, plain_specials)


def slices(rows: int, size: int = 256):
    """Begin and end of runs of rows, to bound what is held as Python objects."""
    return ((i, min(i + size, rows)) for i in range(0, rows, size))
