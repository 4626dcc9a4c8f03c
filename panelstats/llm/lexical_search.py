"""Find the documents that match queries best by weighted terms, exactly, with bit-sliced signatures.

The index holds a Bloom signature of each document's terms. Documents of similar
size share a block whose bits are stored by position instead of by document: one
slice is a bitmap over the documents. A term is possibly in those documents whose
bits are set in all of the term's slices, and never in others. Terms that occur
two, four, eight or more times in a document are entered once more for each of
these levels.

1. The sum of a query's weights over the slices gives each document an upper
   bound of its score.
2. The documents with the highest bounds are scored exactly. The last one that
   still counts sets the query's threshold.
3. All documents whose bound reaches the threshold are scored exactly; no other
   document can be among the best.

Queries are taken in blocks of a fixed number, so that tasks and the Spark driver
hold the terms of one block at a time.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstats.llm.sides import small_side
from panelstats.llm.wordhash import WordHasher, mix, runs
from panelstats.sources.storage import materialize

#: Bytes that end a term: ASCII characters other than letters and digits.
_NO_TERM = np.array([byte < 0x80 and not chr(byte).isalnum() for byte in range(256)])

#: Occurrences from which on a term is entered once more.
LEVELS = (1, 2, 4, 8, 16)

#: Least bits of a signature for each entry, and slices for each entry.
BITS_PER_ENTRY = 10
SLICES_PER_ENTRY = 2

#: Most bits of a block, and most documents.
BLOCK_BITS = 1 << 23
BLOCK_DOCS = 1024

#: Queries that are answered together.
QUERIES_AT_ONCE = 256

#: Stands for a null doc_id inside this module.
_NO_ID = -(1 << 63)


def _id() -> F.Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id")


@dataclass
class _Terms:
    """The distinct terms of a run of texts: the text's number, the hash and the occurrences, by text; and each text's size."""

    text: np.ndarray
    term: np.ndarray
    times: np.ndarray
    sizes: np.ndarray


def _count_terms(hasher: WordHasher, data: np.ndarray, ends: np.ndarray) -> _Terms:
    words, word_ends = hasher.words(data, ends)
    sizes = np.diff(word_ends, prepend=0)
    text = np.repeat(np.arange(len(ends)), sizes)
    order = np.lexsort((words, text))
    text, words = text[order], words[order]
    first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (words[1:] != words[:-1])])[: len(words)])
    return _Terms(text[first], words[first], np.diff(first, append=len(words)), sizes)


def _slices(terms: np.ndarray, level: int, width: int) -> list[np.ndarray]:
    """The slices of terms at a level, of `width`, a power of two."""
    mixed = mix(terms + np.uint64(level))
    return [((mixed >> np.uint64(32 * i)) & np.uint64(width - 1)).astype(np.int64) for i in range(SLICES_PER_ENTRY)]


def _hasher() -> WordHasher:
    return WordHasher(lower=True, spaces=_NO_TERM)


def build_index(docs: DataFrame) -> DataFrame:
    """The stored index of the columns doc_id and text.

    Rows with `slices` are blocks of documents, with their ids and sizes in
    terms. Rows with `terms` say in how many documents of a batch a term occurs.
    """

    def blocks(ids: np.ndarray, sizes: np.ndarray, entries: list[tuple[np.ndarray, np.ndarray, int]]) -> Iterator[dict]:
        n_entries = sum(np.bincount(text, minlength=len(ids)) for text, _, _ in entries)
        widths = 1 << np.ceil(np.log2(np.maximum(BITS_PER_ENTRY * n_entries, 64))).astype(np.int64)
        place = np.zeros(len(ids), np.int64)
        for width in np.unique(widths[sizes > 0]).tolist():
            members = np.flatnonzero((widths == width) & (sizes > 0))
            step = min(BLOCK_DOCS, max(8, BLOCK_BITS // width))
            for begin in range(0, len(members), step):
                block = members[begin : begin + step]
                place[:] = -1
                place[block] = np.arange(len(block))
                bits = np.zeros((width, len(block)), bool)
                for text, term, level in entries:
                    own = place[text] >= 0
                    for positions in _slices(term[own], level, width):
                        bits[positions, place[text[own]]] = True
                yield {"doc_ids": ids[block], "sizes": sizes[block], "slices": np.packbits(bits, axis=1).tobytes()}

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _hasher()
        for batch in batches:
            parts, begins = [], []
            for begin, _, data, ends in runs(batch.column("text")):
                parts.append(_count_terms(hasher, data, ends))
                begins.append(begin)
            if not parts:
                continue
            text = np.concatenate([part.text + begin for part, begin in zip(parts, begins)])
            term, times, sizes = (np.concatenate([getattr(part, name) for part in parts]) for name in ("term", "times", "sizes"))
            del parts
            entries = [(text[times >= level], term[times >= level], level) for level in LEVELS]
            for row in blocks(batch.column("doc_id").to_numpy(), sizes, entries):
                yield pa.RecordBatch.from_pylist([row], schema)
            terms, n_docs = np.unique_counts(term)
            yield pa.RecordBatch.from_pylist([{"terms": terms.view(np.int64), "n_docs": n_docs}], schema)

    longs = pa.list_(pa.int64())
    schema = pa.schema([("doc_ids", longs), ("sizes", longs), ("slices", pa.binary()), ("terms", longs), ("n_docs", longs)])
    kinds = "doc_ids array<long>, sizes array<long>, slices binary, terms array<long>, n_docs array<long>"
    return materialize(docs.select(_id(), "text").mapInArrow(index, kinds), "lexical_index")


@dataclass
class _Queries:
    """A block of queries: the hashes of their terms in ascending order, a weight for each query and term, and the corpus' size."""

    terms: np.ndarray
    weights: np.ndarray
    n_docs: int
    n_terms: int

    def length_factor(self, sizes: np.ndarray) -> np.ndarray:
        return 100 - 50 + (50 * sizes * self.n_docs) // self.n_terms

    def gain(self, times: np.ndarray, factor: np.ndarray) -> np.ndarray:
        """What a term adds per unit of its weight when it occurs so many times."""
        return (1_000_000_000 * times) // (1000 * times + 20 * factor)

    def bounds(self, sizes: np.ndarray, slices: bytes) -> np.ndarray:
        """No less than each query's score of each document of a block."""
        slices = np.frombuffer(slices, np.uint8).reshape(-1, (len(sizes) + 7) // 8)
        factor = self.length_factor(sizes)
        weights = self.weights.astype(np.float32 if self.weights.sum(1).max(initial=0) < 1 << 24 else np.float64)
        total = np.zeros((len(weights), len(sizes)))
        possible, before = np.full((len(self.terms), slices.shape[1]), 0xFF, np.uint8), np.zeros(len(sizes), np.int64)
        kept = np.arange(len(self.terms))
        for level, following in itertools.zip_longest(LEVELS, LEVELS[1:]):
            for positions in _slices(self.terms[kept], level, len(slices)):
                possible &= slices[positions]
            some = possible.any(axis=1)
            kept, possible = kept[some], possible[some]
            if not len(kept):
                break
            present = np.unpackbits(possible, axis=1, count=len(sizes)).astype(weights.dtype)
            most = self.gain(np.int64(following - 1), factor) if following else np.int64(1_000_000)
            total += (weights[:, kept] @ present) * (most - before)
            before = most
        return total


def _frequencies(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents each of the terms (hashes in ascending order) occurs."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            found, n_docs = (batch.column(name).flatten().to_numpy() for name in ("terms", "n_docs"))
            at = np.minimum(np.searchsorted(terms, found.view(np.uint64)), len(terms) - 1)
            same = terms[at] == found.view(np.uint64)
            np.add.at(total, at[same], n_docs[same])
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["at", "n_docs"])

    out = np.zeros(len(terms), np.int64)
    if len(terms):
        parts = index.where("terms is not null").select("terms", "n_docs").mapInArrow(pick, "at long, n_docs long")
        for row in parts.groupBy("at").agg(F.sum("n_docs").alias("n_docs")).collect():
            out[row.at] = row.n_docs
    return out


def _prepare(index: DataFrame, texts: list[str | None], n_docs: int, n_terms: int) -> _Queries:
    column = pa.array(texts, pa.string())
    found = [(begin, _count_terms(_hasher(), data, ends)) for begin, _, data, ends in runs(column)]
    query = np.concatenate([part.text + begin for begin, part in found])
    terms, at = np.unique(np.concatenate([part.term for _, part in found]), return_inverse=True)
    frequency = _frequencies(index, terms)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) if n else 0 for n in frequency.tolist()], np.int64)
    weights = np.zeros((len(texts), len(terms)), np.int64)
    weights[query, at] = weight[at]
    used = frequency > 0
    return _Queries(terms[used], weights[:, used], n_docs, n_terms)


def _highest_bounds(index: DataFrame, queries: _Queries, count: int) -> DataFrame:
    """For each query, `count` documents of the highest bounds: doc_id and query."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = np.zeros((len(queries.weights), 0), np.int64)
        bounds = np.zeros(ids.shape)
        for batch in batches:
            for row in batch.to_pylist():
                new = queries.bounds(np.array(row["sizes"]), row["slices"])
                bounds = np.concatenate([bounds, new], axis=1)
                ids = np.concatenate([ids, np.broadcast_to(np.array(row["doc_ids"]), new.shape)], axis=1)
                if bounds.shape[1] > count:
                    top = np.argpartition(-bounds, count, axis=1)[:, :count]
                    bounds, ids = np.take_along_axis(bounds, top, 1), np.take_along_axis(ids, top, 1)
        query, at = np.nonzero(bounds)
        yield pa.RecordBatch.from_arrays([pa.array(ids[query, at]), pa.array(query), pa.array(bounds[query, at])], ["doc_id", "query", "bound"])

    found = index.where("slices is not null").select("doc_ids", "sizes", "slices").mapInArrow(best, "doc_id long, query long, bound double")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("bound"), "doc_id"))
    return found.withColumn("place", place).where(F.col("place") <= count).select("doc_id", "query")


def _reaching(index: DataFrame, queries: _Queries, thresholds: np.ndarray) -> DataFrame:
    """All documents whose bound reaches a query's threshold: doc_id and query."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bounds = queries.bounds(np.array(row["sizes"]), row["slices"])
                # Half a point makes up for rounding in sums of doubles.
                query, at = np.nonzero((bounds + 0.5 >= thresholds[:, None]) & (bounds > 0))
                yield pa.RecordBatch.from_arrays([pa.array(np.array(row["doc_ids"])[at]), pa.array(query)], ["doc_id", "query"])

    return index.where("slices is not null").select("doc_ids", "sizes", "slices").mapInArrow(pick, "doc_id long, query long")


def _score(docs: DataFrame, chosen: DataFrame, queries: _Queries) -> DataFrame:
    """The exact scores above 0 of the chosen documents (doc_id and query): query, doc_id and score."""
    by_doc = materialize(chosen.groupBy("doc_id").agg(F.collect_set("query").alias("queries")), "lexical_chosen")
    texts = docs.select(_id(), "text").join(small_side(by_doc), "doc_id")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _hasher()
        for batch in batches:
            wanted = batch.column("queries").to_pylist()
            for begin, end, data, ends in runs(batch.column("text")):
                found = _count_terms(hasher, data, ends)
                at = np.minimum(np.searchsorted(queries.terms, found.term), len(queries.terms) - 1)
                known = queries.terms[at] == found.term
                text, at, times = found.text[known], at[known], found.times[known]
                gain = queries.gain(times, queries.length_factor(found.sizes)[text])
                bounds = np.searchsorted(text, np.arange(end - begin + 1))
                rows, query, scores = [], [], []
                for i, (a, b) in enumerate(itertools.pairwise(bounds)):
                    asked = np.array(wanted[begin + i])
                    query.append(asked)
                    scores.append(queries.weights[asked[:, None], at[a:b]] @ gain[a:b])
                    rows.append(np.full(len(asked), begin + i))
                rows, query, scores = map(np.concatenate, (rows, query, scores))
                good = scores > 0
                ids = batch.column("doc_id").take(pa.array(rows[good]))
                yield pa.RecordBatch.from_arrays([pa.array(query[good]), ids, pa.array(scores[good])], ["query", "doc_id", "score"])

    return texts.mapInArrow(score, "query long, doc_id long, score long")


def _best(scores: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= count)


def search(docs: DataFrame, index: DataFrame, queries: DataFrame, count: int = 50) -> DataFrame:
    """The `count` documents of the highest scores above 0 for each query: item_id, rank, doc_id and score.

    `index` comes from `build_index(docs)`, `queries` has item_id and text. Terms
    are runs of letters, digits and characters beyond ASCII, A-Z lower-cased. They
    are compared by 64-bit hashes. With N documents that hold any term and L
    terms in all, a term that df documents hold weighs
    floor(1000 * ln((2N + 2) / (2df + 1))). It adds its weight times
    1e9 * tf div (1000 * tf + 20 * m) when it occurs tf times in a document of n
    terms, where m = 50 + 50 * n * N div L.

    Equal scores rank by ascending doc_id, null last. Each row counts as a
    document or query of its own, repeated ones too. Null and empty texts match
    nothing. Other columns are ignored.
    """
    spark: SparkSession = docs.sparkSession
    size = index.select(F.explode("sizes").alias("size")).agg(F.count("*"), F.sum("size")).first()
    kind = queries.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    rows = queries.select("item_id", "text").toLocalIterator()
    while block := list(itertools.islice(rows, QUERIES_AT_ONCE)):
        prepared = _prepare(index, [row.text for row in block], *size) if size[0] else None
        if prepared is None or not len(prepared.terms):
            continue
        first = _best(_score(docs, _highest_bounds(index, prepared, 2 * count), prepared), count)
        thresholds = np.zeros(len(block))
        for row in first.where(F.col("rank") == count).collect():
            thresholds[row["query"]] = row.score
        best = _best(_score(docs, _reaching(index, prepared, thresholds), prepared), count)
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(block)], f"query long, item_id {kind}")
        doc_id = F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id")
        answers = best.join(F.broadcast(names), "query").select("item_id", F.col("rank").cast("int"), doc_id, "score")
        found = found.unionByName(materialize(answers, "lexical_answers"))
    return found
