"""Pack documents' tokens into as few fixed-length training sequences as possible.

Only the number of pieces of each length matters for how pieces combine, so
the packing problem is solved on that histogram, whose size the sequence
length bounds, and its plan is then dealt out to the pieces:

1. Documents become pieces of at most `capacity` tokens (Arrow batches).
2. The histogram of lengths goes to the Spark driver: `capacity` rows at most.
3. `plan_sequences` solves the configuration linear program (how many
   sequences to fill with each combination of lengths) approximately, by
   multiplicative weights. A knapsack dynamic program over the weighted lengths
   prices the combinations. Their fractional counts are scaled to cover the
   histogram and rounded down. Of what is left over, full sequences are taken
   first, and the rest is packed by best fit.
4. Each piece has a number among the pieces of its length, and so finds its
   sequence and its place there by binary search in the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from panelstats.llm.tokens import ID_TYPE, encoder, slices
from panelstats.sources.storage import materialize

#: A number of sequences, and the lengths of the pieces that each of them holds.
Plan = list[tuple[int, tuple[int, ...]]]


def _price(values: np.ndarray, capacity: int) -> np.ndarray:
    """For each size up to `capacity`, the last length of the most valuable combination that fits (0: none)."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for size in range(1, capacity + 1):
        totals = values[1 : size + 1] + best[size - 1 :: -1][:size]
        length = int(np.argmax(totals)) + 1
        best[size], last[size] = totals[length - 1], length
        if best[size - 1] >= best[size]:
            best[size], last[size] = best[size - 1], 0
    return last


def _combination(first: int, last: np.ndarray, capacity: int) -> tuple[int, ...]:
    """The most valuable combination of lengths that holds `first`."""
    out, room = [first], capacity - first
    while room > 0:
        if last[room]:
            out.append(int(last[room]))
            room -= int(last[room])
        else:
            room -= 1
    return tuple(sorted(out, reverse=True))


def _relax(counts: np.ndarray, capacity: int, rounds: int, rate: float = 0.1) -> dict[tuple[int, ...], float]:
    """Fractional numbers of sequences for each combination, which cover the histogram on average.

    Each round adds the combinations that are worth most, in amounts that cover
    no length more than once. A length's worth falls with each time it is
    covered, so lengths that lag behind are used more in later rounds. Rounds
    before the last half only find the weights.
    """
    lengths = np.flatnonzero(counts)
    plan, covered, before = Counter(), np.zeros(capacity + 1), 0.0
    for number in range(rounds if len(lengths) else 0):
        if number == rounds // 2:
            plan, before = Counter(), covered.copy()
        values = np.full(capacity + 1, -np.inf)
        values[lengths] = lengths * np.exp(-rate * (covered[lengths] - covered[lengths].mean()))
        last = _price(values, capacity)
        found = {_combination(int(first), last, capacity) for first in lengths}
        worth = {c: values[list(c)].sum() for c in found}
        least = 0.999 * max(worth.values())
        chosen = [(c, Counter(c)) for c in found if worth[c] >= least]
        uses = Counter(k for _, need in chosen for k in need)
        for combination, need in chosen:
            times = min(counts[k] / (n * uses[k]) for k, n in need.items())
            plan[combination] += times
            for k, n in need.items():
                covered[k] += n * times / counts[k]
    scale = max(1e-9, float(counts @ (covered - before)) / max(1, counts.sum()))
    return {c: times / scale for c, times in plan.items()}


def _round_down(fractions: dict[tuple[int, ...], float], counts: np.ndarray) -> Counter:
    """Whole numbers of sequences, the most frequent combinations first, for no more pieces than there are."""
    left, plan = counts.copy(), Counter()
    for combination, times in sorted(fractions.items(), key=lambda x: (-x[1], x[0])):
        need = Counter(combination)
        whole = min(int(times + 1e-6), *(int(left[k]) // n for k, n in need.items()))
        if whole:
            plan[combination] = whole
            for k, n in need.items():
                left[k] -= n * whole
    return plan


def _left_over(counts: np.ndarray, plan: Counter) -> np.ndarray:
    left = counts.copy()
    for combination, times in plan.items():
        for length in combination:
            left[length] -= times
    return left


def _fill(counts: np.ndarray, capacity: int, rounds: int, rate: float) -> Counter:
    """Full sequences for most pieces, by multiplicative weights.

    A length whose pieces lag behind the others in being covered gains weight,
    so that later combinations use it more. Only full sequences are taken.
    """
    left, plan, sizes = counts.copy(), Counter(), np.arange(capacity + 1)
    weights = np.ones(capacity + 1)
    for _ in range(rounds):
        open_lengths = np.flatnonzero(left)
        if not len(open_lengths):
            break
        last = _price(np.where(left > 0, sizes * weights, -np.inf), capacity)
        taken = 0
        for first in open_lengths[::-1]:
            if not left[first]:
                continue
            combination = _combination(int(first), last, capacity)
            need = Counter(combination)
            most = min(left[k] // n for k, n in need.items())
            if not most or sum(combination) < capacity:
                continue
            times = max(1, int(most) // 4)
            plan[combination] += times
            taken += times
            for k, n in need.items():
                left[k] -= n * times
        share = left / np.maximum(counts, 1)
        weights = np.clip(weights * np.exp(rate * (share - left.sum() / max(1, counts.sum()))), 0.97, 1.03)
        if not taken:
            break
    return plan


def _best_fit(left: np.ndarray, capacity: int) -> Counter:
    """Longest pieces first, each into the fullest sequence with room; equal sequences are handled as one."""
    rooms: list[Counter] = [Counter() for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        todo = int(left[length])
        room = length
        while todo and room <= capacity:
            if not rooms[room]:
                room += 1
                continue
            held, times = rooms[room].popitem()
            fits = room // length
            whole = min(times, todo // fits)
            if whole:
                rooms[room - fits * length][held + (length,) * fits] += whole
                todo -= whole * fits
            if times > whole and 0 < todo < fits:
                rooms[room - todo * length][held + (length,) * todo] += 1
                whole, todo = whole + 1, 0
            if times > whole:
                rooms[room][held] += times - whole
        fits = capacity // length
        if todo >= fits:
            rooms[capacity - fits * length][(length,) * fits] += todo // fits
        if todo % fits:
            rooms[capacity - todo % fits * length][(length,) * (todo % fits)] += 1
    return sum(rooms, Counter())


def plan_sequences(counts: np.ndarray, capacity: int, rounds: int = 60, rate: float = 0.05) -> Plan:
    """Which sequences to build from `counts[length]` pieces of each length up to `capacity`.

    On broad histograms most fractional counts are below one, and full
    sequences alone can do better; the plan with fewer sequences is taken.
    """
    plans = []
    for plan in (_round_down(_relax(counts, capacity, rounds), counts), Counter()):
        plan.update(_fill(_left_over(counts, plan), capacity, rounds, rate))
        plan.update(_best_fit(_left_over(counts, plan), capacity))
        plans.append(plan)
    return [(times, combination) for combination, times in min(plans, key=lambda p: sum(p.values())).items()]


def cut_documents(docs: DataFrame, vocabulary: bytes, end_id: int, capacity: int) -> DataFrame:
    """Pieces of documents: doc_id, piece, start, length, ids_crc32, and their number among equals.

    `end_id` ends each document; a null or empty text has that id alone. A
    document longer than `capacity` is cut so that only its first piece may be
    shorter. `rank` numbers the pieces of each length within a `slice`, the
    input of one task.
    """
    end = np.array([end_id], ID_TYPE).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        encode_texts = encoder(vocabulary).encode
        for batch in batches:
            for begin, stop in slices(batch.num_rows):
                rows = []
                part = batch.slice(begin, stop - begin)
                for row, ids in enumerate(encode_texts(part.column("text"))):
                    ids = memoryview(ids + end)
                    total, at = len(ids) // 4, 0
                    for piece in range(-(-total // capacity)):
                        to = at + ((total - 1) % capacity + 1 if not piece else capacity)
                        rows.append((row, piece, at, to - at, zlib.crc32(ids[4 * at : 4 * to]), seen[to - at]))
                        seen[to - at] += 1
                        at = to
                row, piece, at, length, crc, rank = (pa.array(x) for x in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(row), piece.cast(pa.int32()), at, length, crc,
                     pa.array(np.full(len(rows), number, np.int32)), rank],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "slice", "rank"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, slice int, rank long"
    )


def pack_documents(docs: DataFrame, vocabulary: bytes, end_id: int, capacity: int = 2048) -> DataFrame:
    """Give every piece of the documents a sequence and a place in it.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    Sequences are filled from offset 0 without gaps. An empty table gives no
    rows; repeated rows are packed as often as they occur; other columns are
    ignored.
    """
    spark = docs.sparkSession
    pieces = materialize(cut_documents(docs, vocabulary, end_id, capacity), "packing_pieces")
    by_slice = pieces.groupBy("slice", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_slice.groupBy("length").agg(F.sum("n")).collect():  # one row per length at most
        counts[length] = n

    slots, sequence = [], 0
    for times, combination in plan_sequences(counts, capacity):
        offset = 0
        for length in combination:
            slots.append((length, times, sequence, offset))
            offset += length
        sequence += times
    table = np.array(slots or [(0, 0, 0, 0)], np.int64)
    table = table[np.argsort(table[:, 0], kind="stable")]
    sums = np.cumsum(table[:, 1]) - table[:, 1]
    firsts = sums - sums[np.searchsorted(table[:, 0], table[:, 0])]
    plan = spark.sparkContext.broadcast((table[:, 0] << 44 | firsts, firsts, table[:, 2], table[:, 3]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, first, sequences, offsets = plan.value
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            slot = np.searchsorted(keys, batch.column("length").to_numpy() << 44 | rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequences[slot] + rank - first[slot]), pa.array(offsets[slot])],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    earlier = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = by_slice.select("slice", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    ranked = pieces.join(before, ["slice", "length"]).select(*columns, (F.col("rank") + F.col("before")).alias("rank"))
    schema = ", ".join(f"{c} {ranked.schema[c].dataType.simpleString()}" for c in columns)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")
