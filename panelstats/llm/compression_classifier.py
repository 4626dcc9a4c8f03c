"""Score texts by which of two compression dictionaries suits them better.

One zstandard dictionary is trained on good and one on bad labelled texts. A
text that resembles the good ones is smaller with the good dictionary. The
difference of the two sizes, divided by the text's size, is turned into the
probability that the text is good by a logistic curve, fitted on labelled
texts that the dictionaries haven't seen.

Texts are compressed in pieces of 2 KB, each with the fresh dictionary:
otherwise a long text would soon be its own dictionary, and its two sizes
would be alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 2048


@dataclass(frozen=True)
class Classifier:
    """Two dictionaries, and the curve from size difference to probability."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float

    def score(self, differences: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * differences + self.intercept, -500, 500)))


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary)
    known.precompute_compress(level=3)
    return zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_dict_id=False)


def _pieces(text: bytes) -> list[bytes]:
    return [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


def size_difference(text: bytes, good: bytes, bad: bytes) -> float:
    """(size with the bad dictionary - size with the good one) / size of the text; 0 for an empty text."""
    if not text:
        return 0.0
    with_good, with_bad = _compressor(good).compress, _compressor(bad).compress
    return sum(len(with_bad(p)) - len(with_good(p)) for p in _pieces(text)) / len(text)


def _dictionary(texts: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the texts' last bytes themselves where there are too few to train on."""
    pieces = [p for t in texts for p in _pieces(t)]
    try:
        return zstandard.train_dictionary(size, pieces, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-size:]


def _fit_curve(x: np.ndarray, good: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a weighted logistic regression with a slight pull to zero, by Newton's method."""
    scale = x.std() or 1.0
    design = np.stack([x / scale, np.ones(len(x))], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (weights * (good - p)) - 0.01 * w
        hessian = (design * (weights * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0] / scale), float(w[1])


def train(
    docs: DataFrame, labels: DataFrame, per_class: int = 4000, longest: int = 1 << 16, dictionary_bytes: int = 112 << 10
) -> Classifier:
    """Fit a classifier on `labels` (doc_id, good as 0 or 1).

    It learns from a bounded sample: the `per_class` labelled documents of
    each class that come first by a hash of their id, of at most `longest`
    characters each. Half of them train the dictionaries, the others the
    curve, weighted by how frequent each class is among all labels. Without
    labels of both classes every text scores the share of good labels, or 0.5.
    """
    labels = labels.select("doc_id", F.col("good").cast("int").alias("good")).where("good in (0, 1)")
    totals = {r["good"]: r["count"] for r in labels.groupBy("good").count().collect()}
    texts = docs.select("doc_id", F.encode("text", "UTF-8").alias("text")).where(F.length("text").between(1, longest))
    sample: dict[int, list[bytes]] = {}
    for kind in (0, 1):
        chosen = labels.where(F.col("good") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        rows = texts.join(F.broadcast(chosen), "doc_id").select(F.xxhash64("doc_id").alias("at"), "text").collect()
        sample[kind] = [bytes(r["text"]) for r in sorted(rows)]
    if min(map(len, sample.values())) < 2:
        share = (totals.get(1, 0) + 1) / (sum(totals.values()) + 2)
        return Classifier(b"", b"", 0.0, float(np.log(share / (1 - share))))
    good, bad = (_dictionary(sample[kind][::2], dictionary_bytes) for kind in (1, 0))
    x = np.array([size_difference(t, good, bad) for kind in (0, 1) for t in sample[kind][1::2]])
    sizes = [len(sample[kind][1::2]) for kind in (0, 1)]
    weights = np.repeat([totals[kind] / sum(totals.values()) / sizes[kind] * sum(sizes) for kind in (0, 1)], sizes)
    return Classifier(good, bad, *_fit_curve(x, np.repeat([0.0, 1.0], sizes), weights))


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every whole text; a null text scores as an empty one."""
    model = docs.sparkSession.sparkContext.broadcast(classifier)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            found = [size_difference(t.as_py() or b"", known.good, known.bad) if known.good else 0.0 for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(known.score(np.array(found, float)))], ["doc_id", "score"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {id_type}, score double")
