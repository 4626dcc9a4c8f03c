"""Remove lines that repeat an earlier line of any document, word for word or with one word changed.

Two lines are within the bound if one word replaced, added or removed turns
one into the other. Comparing all lines with each other is avoided by their
deletion neighbourhood: leave out each word of a line in turn, and lines within
the bound have a shortened line in common, or one is a shortened form of the
other. Shortened lines are 64-bit hashes, and equal ones meet by grouping.

1. Equal lines become one, its earliest occurrence.
2. One change leaves the first or the second half of a line as it was. Only
   lines that share a half with another line get a neighbourhood, which spares
   nearly all unique text.
3. For each shortened line the earliest line is kept, and each later one
   becomes a candidate of that line alone, so a frequent line costs its number
   of occurrences.
4. Candidates are compared word by word before a line is dropped.

Lines of few words, where one word is much of the meaning, only count as equal
when they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstats.llm.sides import small_side
from panelstats.llm.wordhash import WordHasher, mix, runs
from panelstats.sources.storage import materialize

_LINE_END = np.arange(256) == 0x0A
_STEP = 0xD1342543DE82EF95
_BACK = pow(_STEP, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


class _Lines:
    """The lines with a word of a run of texts, and hashes of stretches of their words."""

    def __init__(self, hasher: WordHasher, data: np.ndarray, ends: np.ndarray):
        self.words, word_starts = words, _ = hasher.pieces(data)
        breaks = np.flatnonzero(_LINE_END[data])
        last = np.searchsorted(word_starts, breaks)
        sizes = np.diff(last, prepend=0)
        text = np.searchsorted(ends, breaks, "right")
        first_line = np.searchsorted(breaks, np.concatenate([[0], ends[:-1]]))
        filled = sizes > 0
        self.text = text[filled]
        self.number = (np.arange(len(breaks)) - first_line[np.minimum(text, len(ends) - 1)])[filled]
        self.sizes, self.first = sizes[filled], (last - sizes)[filled]
        self._down = _powers(_BACK, len(words) + 1)
        self._up = _powers(_STEP, len(words) + 1)
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum(words * self._up[: len(words)], dtype=np.uint64)])

    def stretch(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words from `begin` up to `end`, the same wherever they stand."""
        return (self._sums[end] - self._sums[begin]) * self._down[begin]

    def whole(self) -> np.ndarray:
        return mix(self.stretch(self.first, self.first + self.sizes) + self.sizes.astype(np.uint64))

    def halves(self) -> list[np.ndarray]:
        """Four hashes a line: its begin and its end, each in the two sizes that a partner may also have."""
        out = []
        for size in ((self.sizes - 1) // 2, self.sizes // 2):
            end = self.first + self.sizes
            for kind, (a, b) in enumerate(((self.first, self.first + size), (end - size, end))):
                out.append(mix(self.stretch(a, b) + (2 * size + kind + 1).astype(np.uint64) * np.uint64(_BACK)))
        return out

    def shortened(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word of the chosen lines: the line, the word's place, and the hash of the line without it."""
        sizes = self.sizes[chosen]
        line = np.repeat(chosen, sizes)
        place = np.arange(len(line)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        begin, at, end = self.first[line], self.first[line] + place, self.first[line] + self.sizes[line]
        rest = self.stretch(begin, at) + self.stretch(at + 1, end) * self._up[place]
        return line, place, mix(rest + (self.sizes[line] - 1).astype(np.uint64))


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _list_lines(docs: DataFrame, least_equal: int, least_similar: int) -> DataFrame:
    """Lines of at least `least_equal` words: doc_id, line (from 0), hash, and the distinct hashes of its halves.

    Lines of fewer than `least_similar` words have no halves.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for begin, stop, data, ends in runs(batch.column("text")):
                lines = _Lines(hasher, data, ends)
                used = lines.sizes >= least_equal
                sizes = lines.sizes[used]
                halves = np.stack(lines.halves(), 1)[used]
                new = np.stack([np.ones(len(sizes), bool)] * 2 + [sizes % 2 == 0] * 2, 1) & (sizes >= least_similar)[:, None]
                offsets = np.concatenate([[0], np.cumsum(new.sum(1))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, stop - begin).take(pa.array(lines.text[used])),
                     pa.array(lines.number[used].astype(np.int32)), _signed(lines.whole()[used]),
                     pa.ListArray.from_arrays(pa.array(offsets), _signed(halves[new]))],
                    ["doc_id", "line", "hash", "halves"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, line int, hash long, halves array<long>")


def _shorten_lines(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The deletion neighbourhood of the lines in `chosen` (doc_id, lines): doc_id, line, hash, place, rest and words.

    `place` is the word left out and `rest` the hash without it. Each line also
    comes whole, with place -1 and the hashes of its words.
    """

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            wanted = batch.column("lines").to_pylist()
            for begin, stop, data, ends in runs(batch.column("text")):
                lines = _Lines(hasher, data, ends)
                keys = np.concatenate([np.array(w, np.int64) + (i << 32) for i, w in enumerate(wanted[begin:stop])])
                picked = np.flatnonzero(np.isin((lines.text.astype(np.int64) << 32) + lines.number, keys))
                line, place, rest = lines.shortened(picked)
                whole = lines.whole()
                sizes = np.concatenate([[0], lines.sizes[picked], np.zeros(len(line), np.int64)])
                words = pa.ListArray.from_arrays(
                    pa.array(np.cumsum(sizes).astype(np.int32)), _signed(lines.words[lines.first[line] + place]),
                    mask=pa.array(np.arange(len(picked) + len(line)) >= len(picked)),
                )
                line, place = np.concatenate([picked, line]), np.concatenate([np.full(len(picked), -1), place])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, stop - begin).take(pa.array(lines.text[line])), pa.array(lines.number[line].astype(np.int32)),
                     _signed(whole[line]), pa.array(place.astype(np.int32)), _signed(np.concatenate([whole[picked], rest])), words],
                    ["doc_id", "line", "hash", "place", "rest", "words"],
                )

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(small_side(chosen, 500_000), "doc_id")
    return texts.mapInArrow(shorten, "doc_id long, line int, hash long, place int, rest long, words array<long>")


def _without(words: Column, place: Column) -> Column:
    return F.concat(F.slice(words, F.lit(1), place), F.slice(words, place + 2, F.size(words)))


def _similar_lines(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """Hashes of the lines in `distinct` (hash, at, halves) that are one word from an earlier one."""
    alone = (
        distinct.select("hash", F.explode("halves").alias("half"))
        .groupBy("half")
        .agg(F.count("*").alias("lines"), F.min("hash").alias("hash"))
        .where("lines = 1")
        .groupBy("hash")
        .agg(F.count("*").alias("alone"))
    )
    possible = distinct.join(alone, "hash", "left").where(F.coalesce("alone", F.lit(0)) < F.size("halves"))
    chosen = materialize(
        possible.groupBy("at.doc_id").agg(F.collect_list("at.line").alias("lines")), "line_dedup_possible"
    )
    forms = materialize(_shorten_lines(docs, chosen), "line_dedup_neighbourhood")
    at = F.struct("doc_id", "line", "hash")
    whole = forms.where("place < 0").select("hash", at.alias("at"), "words")
    shorter = forms.where("place >= 0").select("hash", at.alias("at"), "place", "rest")

    # One word replaced: the same line is left when the same place is left out.
    groups = shorter.groupBy("place", "rest").agg(F.min("at").alias("first"), F.count("*").alias("lines")).where("lines > 1")
    replaced = shorter.join(groups.drop("lines"), ["place", "rest"]).where("first < at").select(
        "hash", F.col("first.hash").alias("other"), "place", F.lit(True).alias("both")
    )
    # One word more: without it, the longer line is the other one.
    more = shorter.join(whole.select(F.col("hash").alias("rest"), F.col("at").alias("whole_at")), "rest").select(
        "hash", F.col("rest").alias("other"), "place", F.lit(False).alias("both"), (F.col("whole_at") < F.col("at")).alias("drop_longer")
    )
    pairs = replaced.withColumn("drop_longer", F.lit(True)).unionByName(more)
    words = whole.select("hash", "words")
    checked = pairs.join(words, "hash").join(words.select(F.col("hash").alias("other"), F.col("words").alias("other_words")), "other")
    rest = F.when(F.col("both"), _without(F.col("other_words"), F.col("place"))).otherwise(F.col("other_words"))
    same = checked.where(_without(F.col("words"), F.col("place")) == rest)
    return same.select(F.when(F.col("drop_longer"), F.col("hash")).otherwise(F.col("other")).alias("hash")).distinct()


def find_repeated_lines(docs: DataFrame, least_equal: int = 1, least_similar: int = 10) -> DataFrame:
    """doc_id and the numbers (from 0) of its lines that repeat an earlier line; only documents with any.

    Earlier means a smaller doc_id, or further up in the same text. Lines are
    separated by line feeds and compared by their words, so spacing doesn't
    matter. Lines of fewer than `least_equal` words are left alone; those of
    `least_similar` words and more also repeat a line that differs in one word.
    """
    lines = materialize(_list_lines(docs, least_equal, least_similar), "line_dedup_lines")
    distinct = materialize(
        lines.groupBy("hash").agg(F.min(F.struct("doc_id", "line")).alias("at"), F.first("halves").alias("halves")), "line_dedup_distinct"
    )
    similar = _similar_lines(docs, distinct.where(F.size("halves") > 0)).withColumn("similar", F.lit(True))
    judged = distinct.select("hash", "at").join(similar, "hash", "left")
    repeats = lines.select("hash", "doc_id", "line").join(judged, "hash").where(
        F.col("similar").isNotNull() | (F.col("at") != F.struct("doc_id", "line"))
    )
    return repeats.groupBy("doc_id").agg(F.array_sort(F.collect_list("line")).alias("repeated_lines"))


def _without_lines(text: str, dropped: str) -> Column:
    """The column `text` without the lines whose numbers the array `dropped` holds."""
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(dropped, i))
    return F.array_join(kept, "\n")


def remove_repeated_lines(docs: DataFrame, least_equal: int = 1, least_similar: int = 10) -> DataFrame:
    """The documents without repeated lines, and the column `repeated_lines` with the numbers of those removed.

    All documents and columns stay, also those of which no line is left. Null
    and empty texts stay as they are. Rows of the same doc_id count as one
    document, and rows without an id keep all their lines.
    """
    found = find_repeated_lines(docs, least_equal, least_similar)
    kept = [c for c in docs.columns if c != "repeated_lines"]
    joined = docs.select(*kept).join(found, "doc_id", "left")
    text = F.when(F.col("repeated_lines").isNull(), F.col("text")).otherwise(_without_lines("text", "repeated_lines"))
    return joined.select(*(text.alias("text") if c == "text" else c for c in kept), "repeated_lines")
