"""Align the tokens of two tokenizers over the same texts.

Tokens are ranges of a text's bytes. Where both tokenizers end a token at the
same byte, the text can be cut, and the tokens between two such cuts form a
group: the smallest stretches that both spell in full. Groups are the connected
parts of the graph in which overlapping tokens are neighbours.

Every token points to the overlapping token that reaches farthest to the right;
one whose end is a common one is the last of its group and points to itself.
Replacing each pointer by its target's pointer doubles the distance covered, so
that after few rounds over whole arrays every token points to the last token of
its group, however long the group is.

The last tokens of both sides in a group end together and are linked. How often
the whole corpus links two ids tells how well one stands for the other.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.llm.tokens import TextEncoder, WordEncoder, slices
from panelstats.llm.vocabularies import token_bytes

_SPACE_MARK = "▁"

#: Rows whose links are counted or looked up together.
ROWS_AT_ONCE = 1000


class PieceEncoder(WordEncoder):
    """Texts to the ids of a sentencepiece model, which puts a space before each text.

    Texts must come with that space.
    """

    def __init__(self, model: bytes, cached_words: int = 150_000):
        super().__init__(cached_words)
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=model)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        #: The bytes of each id.
        self.pieces = [
            bytes([int(p[3:-1], 16)]) if self._model.is_byte(i) else p.replace(_SPACE_MARK, " ").encode() for i, p in enumerate(pieces)
        ]
        if any(_SPACE_MARK in p.lstrip(_SPACE_MARK) for p in pieces):
            self.encoded_whole = "(?s)."  # pieces reach across spaces
        self._space = array("I", [self._model.piece_to_id(_SPACE_MARK)]).tobytes()

    def begins_word(self, before: np.ndarray, byte: np.ndarray) -> np.ndarray:
        return (byte == 0x20) & (before != 0x20)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        ids = self._model.encode([word[1:].decode() for word in words], num_threads=1)
        return [array("I", found).tobytes() if word != b" " else self._space for word, found in zip(words, ids)]

    def encode_text(self, text: bytes) -> bytes:
        return self.encode_words([text])[0]


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For each token of A, then each of B, the number of its group's last token in that order; always one of B.

    The arguments hold the tokens' end positions in ascending order; both must
    end with the same position.
    """
    to_b = np.searchsorted(b_ends, a_ends) + len(a_ends)
    to_a = np.searchsorted(a_ends, b_ends)
    own = np.arange(len(b_ends)) + len(a_ends)
    target = np.concatenate([to_b, np.where(a_ends[to_a] == b_ends, own, to_a)])
    while True:
        further = target[target]
        if np.array_equal(further, target):
            return target
        target = further


class _Aligner:
    def __init__(self, vocabulary: bytes, model: bytes):
        self._a, self._b = TextEncoder(vocabulary, plain_specials=True, cached_words=150_000), PieceEncoder(model)
        self._a_sizes = np.array(list(map(len, token_bytes(vocabulary))))
        self._b_sizes = np.array(list(map(len, self._b.pieces)))
        self._b_bytes = pa.array(self._b.pieces, pa.large_binary())
        #: Each id's decimal digits with each of the marks that may come behind it, for A, then for B.
        sizes = len(self._a_sizes), len(self._b_sizes)
        self._spelled = pa.array([f"{i}{mark}" for n in sizes for i in range(n) for mark in ",|;"], pa.large_string())

    def _spelled_alike(self, texts: pa.Array, b: np.ndarray, b_bounds: np.ndarray) -> np.ndarray:
        """Which texts are the bytes of their tokens of B."""
        _, ends, found = self._b_bytes.take(pa.array(b)).buffers()
        _, offsets, given = texts.buffers()
        if found is None or given is None:
            return np.zeros(len(texts), bool)
        found_bounds = np.frombuffer(ends, np.int64)[b_bounds]
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        found, given = memoryview(found), memoryview(given)
        return np.array([found[a:b] == given[c:d] for (a, b), (c, d) in zip(pairwise(found_bounds), pairwise(bounds))], bool)

    def align(self, column: pa.Array) -> list[pa.Array]:
        """n_a, n_b, n_groups, groups and the linked ids of each text."""
        texts = pc.replace_substring_regex(pc.fill_null(column.cast(pa.large_string()), ""), r"(?s)^(.)", r" \1", max_replacements=1)
        (a, a_bounds), (b, b_bounds) = self._a.encode_flat(texts), self._b.encode_flat(texts)
        alike = self._spelled_alike(texts, b, b_bounds)
        n_a, n_b = np.diff(a_bounds), np.diff(b_bounds)
        if not alike.all():
            a, b = a[np.repeat(alike, n_a)], b[np.repeat(alike, n_b)]
            n_a, n_b = n_a * alike, n_b * alike
        if not len(a):
            empty = pa.array([[]] * len(column), pa.list_(pa.int32()))
            none = pa.array(np.zeros(len(column), np.int64))
            return [none, none, none, pa.array([""] * len(column)), empty, empty]
        a_ends, b_ends = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        last = last_of_group(a_ends, b_ends)
        final_b = np.flatnonzero(last[len(a) :] == np.arange(len(b)) + len(a))
        final_a = np.searchsorted(a_ends, b_ends[final_b])
        group_ends = np.searchsorted(final_b, np.cumsum(n_b))
        offsets = pa.array(np.concatenate([[0], group_ends]).astype(np.int32))

        # Tokens in reading order: group by group, A before B.
        order = np.argsort(2 * last + (np.arange(len(last)) >= len(a)), kind="stable")
        spelled = 3 * np.concatenate([a, b + len(self._a_sizes)]).astype(np.int64)
        spelled[final_a] += 1
        spelled[final_b + len(a)] += 2
        _, ends, data = self._spelled.take(pa.array(spelled[order])).buffers()
        bounds = np.frombuffer(ends, np.int64)[np.concatenate([[0], np.cumsum(n_a + n_b)])]
        groups = pa.Array.from_buffers(pa.large_string(), len(column), [None, pa.py_buffer(bounds), data])
        return [
            pa.array(n_a), pa.array(n_b), pa.array(np.diff(group_ends, prepend=0)), pc.ascii_rtrim(groups, ";").cast(pa.string()),
            pa.ListArray.from_arrays(offsets, pa.array(a[final_a].astype(np.int32))),
            pa.ListArray.from_arrays(offsets, pa.array(b[final_b].astype(np.int32))),
        ]


@lru_cache(maxsize=1)
def _aligner(vocabulary: bytes, model: bytes) -> _Aligner:
    return _Aligner(vocabulary, model)


def align_tokens(docs: DataFrame, vocabulary: bytes, model: bytes) -> DataFrame:
    """Align the tokens of the column `text`, with a space before it, of two vocabularies, row by row.

    `vocabulary` (A) is a byte-level BPE file of the tokenizers library, `model`
    (B) one of sentencepiece. Returns doc_id, the numbers of tokens n_a and n_b
    and of groups n_groups, the groups as text such as `1,2|3;4|5,6` (ids of A,
    then of B), and in link_a and link_b the ids that end each group.

    Strings of special tokens are ordinary text. Null and empty texts have no
    tokens, nor have those that B does not spell byte for byte. Repeated rows
    stay; other columns are left out.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(vocabulary, model)
        for batch in batches:
            for begin, end in slices(batch.num_rows):
                part = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *aligner.align(part.column("text"))],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups", "link_a", "link_b"],
                )

    schema = f"doc_id {doc_id}, n_a long, n_b long, n_groups long, groups string, link_a array<int>, link_b array<int>"
    return docs.select("doc_id", "text").mapInArrow(align, schema)


def _pairs(batch: pa.RecordBatch) -> np.ndarray:
    """The linked ids of all rows, A's in the upper half of each number."""
    a, b = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("link_a", "link_b"))
    return (a << 32) | b


def _distinct(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs)
    pairs = pairs[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def count_links(aligned: DataFrame) -> DataFrame:
    """How many links of the whole table hold each pair of ids: link_a, link_b and n.

    Of two tokens that end together, one is the other's end or equal to it. There
    can't be more pairs than the two vocabularies have bytes, whatever the
    corpus, so each task adds up its own pairs first.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _aligner.cache_clear()  # the worker may still hold the encoders of the stage before
        pairs = counts = np.zeros(0, np.int64)
        for batch in batches:
            for begin, end in slices(batch.num_rows, ROWS_AT_ONCE):
                new = _pairs(batch.slice(begin, end - begin))
                pairs, counts = _distinct(np.concatenate([pairs, new]), np.concatenate([counts, np.ones(len(new), np.int64)]))
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    parts = aligned.select("link_a", "link_b").mapInArrow(count, "pair long, n long")
    sums = parts.groupBy("pair").agg(F.sum("n").alias("n"))
    return sums.select(
        F.shiftright("pair", 32).cast("int").alias("link_a"), F.col("pair").bitwiseAND((1 << 32) - 1).cast("int").alias("link_b"), "n"
    )


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """`aligned` with n_links, n_best and count_sum in place of the links.

    `counts` comes from `count_links` over the same or a larger table. count_sum
    adds up the counts of a row's links; n_best is the number of links whose count
    is the highest of their B id. The counts, fewer than the vocabularies have
    bytes, go to every task.
    """
    table = counts.select("link_a", "link_b", "n").toArrow().combine_chunks()
    a, b, n = (table.column(i).to_numpy().astype(np.int64) for i in range(3))
    highest = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, b, n)
    order = np.argsort((a << 32) | b)
    known = aligned.sparkSession.sparkContext.broadcast((((a << 32) | b)[order], n[order], (n == highest[b])[order]))
    kept = [f for f in aligned.schema.fields if f.name not in ("link_a", "link_b")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _aligner.cache_clear()
        pairs, n, best = known.value
        for batch in batches:
            for begin, end in slices(batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(begin, end - begin)
                at = np.searchsorted(pairs, _pairs(part))
                sizes = pc.list_value_length(part.column("link_a")).to_numpy().astype(np.int64)
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                sums = [np.diff(np.concatenate([[0], np.cumsum(values[at])])[bounds]) for values in (best, n)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in kept), *map(pa.array, (sizes, *sums))],
                    [*(f.name for f in kept), "n_links", "n_best", "count_sum"],
                )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return aligned.mapInArrow(score, f"{schema}, n_links long, n_best long, count_sum long")
