"""Encode and decode whole texts with a byte-level BPE vocabulary, a shared passage only once.

Texts are cut where a rolling hash of the last bytes says so, so that a passage
that many documents hold is cut alike in all of them, wherever it stands. Each
worker encodes a chunk when it first meets it and keeps the ids in a store of
bounded size.

A cut may fall inside a token. Around each cut, the stretch between the nearest
two agreed places is therefore encoded anew. An agreed place is one where every
encoding of every text has a token's end: white space after something else, or
an ideographic stop after an ideograph. There, the ids of both neighbours hold
exactly. A chunk without an agreed place becomes part of its neighbours'
stretch, if need be up to the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelstats.llm.tokens import TextEncoder
from panelstats.llm.vocabularies import token_bytes
from panelstats.llm.wordhash import mix, runs

#: Bytes that the rolling hash looks at, and the mean length of a chunk.
WINDOW = 24
MEAN_CHUNK = 512

#: The store of encoded chunks is emptied when keys and ids exceed this.
STORE_BYTES = 32 << 20

#: Texts are encoded in runs of about this many bytes.
RUN_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C13
_UNBASE = pow(_BASE, -1, 1 << 64)

#: Last two bytes of white space beyond ASCII in UTF-8 (U+0085, U+00A0, U+1680,
#: U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000).
_RARE_SPACE_ENDS = [0xC285, 0xC2A0, 0x9A80, *range(0x8080, 0x808B), 0x80A8, 0x80A9, 0x80AF, 0x819F]

#: U+3001, U+3002 and U+FF0C, the ideographic stops.
_STOPS = (b"\xe3\x80\x81", b"\xe3\x80\x82", b"\xef\xbc\x8c")


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


class _Cutter:
    """Finds the edges of the pieces in which texts are encoded."""

    def __init__(self, mean_chunk: int):
        self._most = np.uint64((1 << 64) // mean_chunk)
        self._values = mix(np.arange(1, 257, dtype=np.uint64))
        self._up = self._down = np.ones(1, np.uint64)
        graphic = np.isin(np.arange(256), range(0x21, 0x7F))
        self._ends_mark = graphic | (np.arange(256) >= 0x80)
        self._rare = np.isin(np.arange(1 << 16), _RARE_SPACE_ENDS)

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Positions whose preceding WINDOW bytes have a hash below the limit, but not those of the byte before."""
        if len(data) <= WINDOW:
            return np.zeros(0, np.int64)
        if len(data) >= len(self._up):
            self._up, self._down = _powers(_BASE, 2 * len(data)), _powers(_UNBASE, 2 * len(data))
        total = np.concatenate([[np.uint64(0)], np.cumsum(self._values[data] * self._up[: len(data)], dtype=np.uint64)])
        rolling = (total[WINDOW:] - total[:-WINDOW]) * self._down[: len(data) - WINDOW + 1]
        chosen = mix(rolling) < self._most
        return WINDOW + np.flatnonzero(chosen[1:] & ~chosen[:-1]) + 1

    def agreed(self, data: np.ndarray) -> np.ndarray:
        """Positions where a token ends whatever surrounds them."""
        space = np.flatnonzero((data[1:] == 0x20) | (data[1:] == 0x0A)) + 1
        before = data[space - 1]
        pair = (data[np.maximum(space - 2, 0)].astype(np.int64) << 8) | before
        found = [space[self._ends_mark[before] & ~self._rare[pair]]]
        if (data >= 0xE5).any():
            at = 3 + np.flatnonzero((data[3:-2] >= 0xE3) & (data[:-5] >= 0xE5) & (data[:-5] <= 0xE8))
            for stop in _STOPS:
                found.append(at[(data[at] == stop[0]) & (data[at + 1] == stop[1]) & (data[at + 2] == stop[2])])
        return np.concatenate(found)

    def edges(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where pieces begin or end: the texts' bounds, and the agreed places next to each cut."""
        place, edge = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
        place[self.agreed(data)] = place[bounds] = edge[bounds] = True
        places = np.flatnonzero(place)
        after = np.searchsorted(places, self.cuts(data))
        edge[places[after]] = edge[places[np.maximum(after - 1, 0)]] = True
        return np.flatnonzero(edge)


class ChunkEncoder:
    """Texts to token ids, as the tokenizers library gives them without truncation and padding."""

    def __init__(self, vocabulary: bytes, mean_chunk: int = MEAN_CHUNK, store_bytes: int = STORE_BYTES):
        self._text_encoder = TextEncoder(vocabulary, cached_words=150_000)
        self._cutter = _Cutter(mean_chunk)
        self._store: dict[bytes, bytes] = {}
        self._stored, self._store_bytes = 0, store_bytes

    def _ids(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of distinct pieces, from the store where it has them."""
        found = list(map(self._store.get, pieces))
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(new, self._text_encoder.encode(pa.array([pieces[i] for i in new], pa.large_binary()))):
            found[i] = ids
            self._stored += len(pieces[i]) + len(ids)
            if self._stored > self._store_bytes:
                self._store.clear()
                self._stored = len(pieces[i]) + len(ids)
            self._store[pieces[i]] = ids
        return found

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """The ids of the texts as lists of 32-bit integers, a few texts at a time; an empty list for a null."""
        for begin, end, data, ends in runs(texts, RUN_BYTES):
            # Each text is followed by a line feed that isn't its own.
            own = np.ones(len(data), bool)
            own[ends - 1] = False
            data, bounds = data[own], np.concatenate([[0], ends - np.arange(1, len(ends) + 1)])
            if not len(data):
                yield pa.array([[]] * (end - begin), pa.list_(pa.int32()))
                continue
            edges = self._cutter.edges(data, bounds)
            pieces = pa.Array.from_buffers(
                pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)]
            ).dictionary_encode()
            known = pa.array(self._ids(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
            _, stops, ids = known.take(pieces.indices).buffers()
            stops = np.frombuffer(stops, np.int64)[np.searchsorted(edges, bounds)] // 4
            yield pa.ListArray.from_arrays(pa.array(stops.astype(np.int32)), pa.array(np.frombuffer(ids, np.int32)[: stops[-1]]))


@lru_cache(maxsize=1)
def _encoder(vocabulary: bytes) -> ChunkEncoder:
    """The worker's encoder, kept between tasks with its store."""
    return ChunkEncoder(vocabulary)


def _add_column(docs: DataFrame, source: str, name: str, kind: str, make) -> DataFrame:
    """`docs` with `name` in place of or behind its columns; `make` turns the array of `source` into arrays of results in order."""
    kept = [f for f in docs.schema.fields if f.name != name]
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in kept)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = 0
            for part in make(batch.column(batch.schema.get_field_index(source))):
                columns = [batch.column(batch.schema.get_field_index(f.name)).slice(begin, len(part)) for f in kept]
                yield pa.RecordBatch.from_arrays([*columns, part], [*(f.name for f in kept), name])
                begin += len(part)

    return docs.mapInArrow(apply, f"{schema}, `{name}` {kind}" if schema else f"`{name}` {kind}")


def encode_texts(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """`docs` with the column `tokens`, the ids of the column `text`.

    The vocabulary is a byte-level BPE file of the tokenizers library whose added
    tokens, if any, hold no white space; where a text spells one, it gets that
    token's id. Null and empty texts get an empty list. Rows are taken one by one,
    so repeated rows and ids stay. A column `tokens` of the input is replaced;
    `text` and all others stay as they are.
    """
    return _add_column(docs, "text", "tokens", "array<int>", lambda texts: _encoder(vocabulary).encode(texts))


def decode_tokens(table: DataFrame, vocabulary: bytes) -> DataFrame:
    """`table` with the column `decoded`, the text of the ids in the column `tokens`, special tokens included.

    Bytes that aren't UTF-8, which only ids from elsewhere can give, become
    U+FFFD. A null list gives an empty text. A column `decoded` is replaced.
    """

    def decode(lists: pa.Array) -> Iterator[pa.Array]:
        spelled = _spelled(vocabulary)
        for begin in range(0, len(lists), 256):
            part = lists.slice(begin, 256)
            sizes = np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy())
            _, offsets, data = spelled.take(part.flatten()).buffers()
            ends = np.frombuffer(offsets, np.int64)[np.concatenate([[0], sizes])] if data else np.zeros(len(part) + 1, np.int64)
            texts = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(ends), data or pa.py_buffer(b"")])
            try:
                yield texts.cast(pa.large_string()).cast(pa.string())
            except pa.ArrowInvalid:
                yield pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())

    return _add_column(table, "tokens", "decoded", "string", decode)


@lru_cache(maxsize=1)
def _spelled(vocabulary: bytes) -> pa.Array:
    return pa.array(token_bytes(vocabulary), pa.large_binary())
