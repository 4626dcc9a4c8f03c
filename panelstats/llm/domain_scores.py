"""Score texts by how much better a target model predicts them than a background model.

Both are interpolated n-gram models over characters. They share one
vocabulary, all characters of all documents, and are matched: same order, same
smoothing, and the background's counts scaled to the target's total. A text's
score is its mean loss per token under the background model less that under the
target model; positive texts are closer to the target than to the corpus as a
whole.

The counts cover every n-gram of every document and grow with the corpus, so no
task holds all of them:

1. Documents are dealt into slices of about `SLICE_TOKENS` tokens.
2. Each slice lists its distinct n-grams with their counts.
3. The counts of all slices are summed by n-gram. A frequent n-gram costs one
   row a slice, however often it occurs.
4. Each slice gets the sums of its own n-grams back and scores its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelstats.llm.sides import small_side
from panelstats.llm.wordhash import runs

ORDER = 5
SLICE_TOKENS = 8_000_000
_RUN_BYTES = 2 << 20
_CODES = 0x110000
_STEPS = np.array([pow(0xD1342543DE82EF95, k, 1 << 64) for k in range(ORDER)], np.uint64)


def _characters(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points with A-Z in lower case, and each text's end among them."""
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    points = np.where((points >= ord("A")) & (points <= ord("Z")), points + 32, points)
    return points, np.cumsum((data & 0xC0) != 0x80)[ends - 1]


def _measure(docs: DataFrame) -> tuple[int, int, int]:
    """The number of different characters in the rows of `docs` (text, target), and of tokens in the target's and in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, _CODES), np.int64)
        for batch in batches:
            target = batch.column("target").to_numpy(zero_copy_only=False)
            for begin, stop, data, ends in runs(batch.column("text")):
                points, text_ends = _characters(data, ends)
                chosen = np.repeat(target[begin:stop], np.diff(text_ends, prepend=0))
                for row, part in zip(total, (points[chosen], points)):
                    seen = np.bincount(part)
                    row[: len(seen)] += seen
        point = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_arrays([pa.array(point), *map(pa.array, total[:, point])], ["point", "target", "every"])

    counts = docs.select("text", "target").mapInArrow(count, "point long, target long, every long")
    row = counts.agg(F.countDistinct("point"), F.sum("target"), F.sum("every")).first()
    return row[0], row[1] or 0, row[2] or 0


def _ngrams(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the distinct n-grams of a run of texts, which of them ends at each token, and each text's end.

    Each n-gram has a column of keys: itself in all orders from 1, then what
    stands before its last character in all orders from 2. A text begins after
    line ends.
    """
    points, text_ends = _characters(data, ends)
    symbols = np.empty((ORDER, len(points)), np.uint64)
    symbols[0] = points + 1
    begins = np.concatenate([[0], text_ends[:-1]])
    for back in range(1, ORDER):
        symbols[back, back:] = symbols[0, :-back]
        for shift in range(back):  # what lies before a text is the other text's line end
            at = begins + shift
            symbols[back, at[at < text_ends]] = ord("\n") + 1
    found = pa.array((symbols * _STEPS[:, None]).sum(0, dtype=np.uint64)).dictionary_encode()
    which = found.indices.to_numpy()
    example = np.empty(len(found.dictionary), np.int64)
    example[which] = np.arange(len(which))
    parts = symbols[:, example] * _STEPS[:, None]
    whole = np.cumsum(parts, 0, dtype=np.uint64)
    return np.concatenate([whole, whole[1:] - parts[0]]).view(np.int64), which, text_ends


def _count_slice(docs: pa.Table) -> pa.Table:
    """slice, gram, target and every: how often each n-gram occurs in the slice's target documents, and in all."""
    target = docs.column("target").to_numpy()
    counted = []
    for begin, stop, data, ends in runs(docs.column("text").combine_chunks(), _RUN_BYTES):
        keys, which, text_ends = _ngrams(data, ends)
        chosen = np.repeat(target[begin:stop], np.diff(text_ends, prepend=0))
        n = [np.bincount(part, minlength=keys.shape[1]) for part in (which[chosen], which)]
        counted.append(pa.table([keys.ravel(), *(np.tile(x, len(keys)) for x in n)], ["gram", "target", "every"]))
    sums = pa.concat_tables(counted).group_by("gram", use_threads=False).aggregate([("target", "sum"), ("every", "sum")])
    number = pa.array(np.full(len(sums), docs.column("slice")[0].as_py()))
    return pa.table([number, sums["gram"], sums["target_sum"], sums["every_sum"]], ["slice", "gram", "target", "every"])


def losses(counts: np.ndarray, total: float, characters: int, strength: float = 5.0) -> np.ndarray:
    """The loss, in nats, of each n-gram's last character after the others.

    `counts` has a column for each n-gram: its counts in all orders from 1, then
    those of what stands before its last character in all orders from 2. Each
    order is smoothed with the next lower one, which weighs as much as
    `strength` observations.
    """
    chance = 1 / max(1, characters)
    for order in range(ORDER):
        before = counts[ORDER + order - 1] if order else total
        chance = (counts[order] + strength * chance) / (before + strength)
    return -np.log(chance)


def score_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """doc_id, n_tokens, target_loss, background_loss and score of each document.

    `target` names the target's documents by doc_id. A text's tokens are its
    characters and its end, so an empty or null text has one. Without target
    documents both models are equal up to smoothing.
    """
    chosen = small_side(target.select("doc_id", F.lit(True).alias("target")).distinct())
    marked = docs.select("doc_id", "text").join(chosen, "doc_id", "left").withColumn("target", F.coalesce("target", F.lit(False)))
    characters, target_tokens, tokens = _measure(marked)
    scale = max(1, target_tokens) / max(1, tokens)
    slices = -(-tokens // SLICE_TOKENS) or 1
    dealt = marked.withColumn("slice", F.pmod(F.xxhash64("doc_id", "text"), F.lit(slices))).groupBy("slice")
    listed = dealt.applyInArrow(_count_slice, "slice long, gram long, target long, every long")
    same = Window.partitionBy("gram")
    sums = listed.select("slice", "gram", *(F.sum(c).over(same).alias(c) for c in ("target", "every")))

    def score(docs: pa.Table, sums: pa.Table) -> pa.Table:
        known = sums.column("gram").combine_chunks()
        near_counts, far_counts = sums.column("target").to_numpy(), sums.column("every").to_numpy() * scale
        scored = []
        for _, _, data, ends in runs(docs.column("text").combine_chunks(), _RUN_BYTES):
            keys, which, text_ends = _ngrams(data, ends)
            at = pc.index_in(pa.array(keys.ravel()), value_set=known).to_numpy().reshape(keys.shape)
            n = np.diff(text_ends, prepend=0)
            near, far = (
                np.add.reduceat(losses(c[at], target_tokens if c is near_counts else tokens * scale, characters)[which], text_ends - n) / n
                for c in (near_counts, far_counts)
            )
            scored.append(pa.table([n, near, far, far - near], ["n_tokens", "target_loss", "background_loss", "score"]))
        return pa.concat_tables(scored).add_column(0, "doc_id", docs.column("doc_id"))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return dealt.cogroup(sums.groupBy("slice")).applyInArrow(
        score, f"doc_id {id_type}, n_tokens long, target_loss double, background_loss double, score double"
    )
