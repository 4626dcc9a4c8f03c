"""Group documents whose sets of word n-grams have a high Jaccard similarity.

Comparing all documents with each other is avoided by a filtered join: bounds
tell which documents, n-grams and pairs can't reach the threshold, and only for
the remaining pairs are the whole sets intersected. The bounds follow from the
sets' sizes and are exact: no pair that qualifies is lost.

In the steps below, documents are rows and n-grams are columns.

Let t be the threshold. A document with n n-grams shares at least t * n of them
with each partner, so at most (1 - t) * n are its own alone.

1. Rows. Over the block of columns that a range of hashes selects, count the
   n-grams that only one document has. A document with over (1 - t) * n of
   these has no partner. Most documents end here.
2. Equal sets become one row, so that groups of copies don't add pairs.
3. Columns. Partners share one of the n - t * n + 1 rarest n-grams of either,
   so only these columns form candidate pairs, and only between documents of
   similar size.
4. Pairs. In each column the document with the fewest n-grams of its own is
   the hub. Overlaps are counted with the hub first, and links are followed to
   connected groups. Pairs inside a group need no count. The others all have a
   document outside of the hub's group; they are counted too, unless what can
   follow in both rows doesn't reach the threshold. So a group of near copies
   costs its size, not its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstats.llm.components import connected_components
from panelstats.llm.sides import small_side
from panelstats.llm.wordhash import WordHasher, mix, runs, shingles
from panelstats.sources.storage import materialize


def _ngrams(docs: DataFrame, size: int, share: float) -> DataFrame:
    """doc_id, n (distinct n-grams), two fingerprints of the set, and the hashes in the lowest `share` of all."""
    limit = np.uint64(min(int(share * 2**64), 2**64 - 1))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        for batch in batches:
            for begin, stop, data, ends in runs(batch.column("text")):
                hashes, hash_ends = shingles(*hasher.words(data, ends), size)
                text = np.repeat(np.arange(len(ends)), np.diff(hash_ends, prepend=0))
                order = np.lexsort((hashes, text))
                hashes, text = hashes[order], text[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
                hashes, text = hashes[new], text[new]
                bounds = np.searchsorted(text, np.arange(len(ends) + 1))
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(h, dtype=np.uint64)]) for h in (hashes, mix(hashes + np.uint64(7)))]
                prints = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
                low = hashes <= limit
                offsets = np.concatenate([[0], np.cumsum(low)])[bounds].astype(np.int32)
                kept = pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[low].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, stop - begin), pa.array(np.diff(bounds)), *map(pa.array, prints), kept],
                    ["doc_id", "n", "print_1", "print_2", "hashes"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        measure, f"doc_id {id_type}, n long, print_1 long, print_2 long, hashes array<long>"
    )


def _similar(overlap: Column, n: Column, m: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (n + m - overlap)


def _count_overlaps(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of which the overlap reaches the threshold."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("hashes").alias("hashes_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("hashes").alias("hashes_b"))
    overlap = F.size(F.array_intersect("hashes_a", "hashes_b"))
    found = pairs.join(right, "b").join(left, "a")
    return found.where(_similar(overlap, F.col("n_a"), F.col("n_b"), percent)).select("a", "b")


def _follow_links(sets: DataFrame, percent: int) -> DataFrame:
    """node and component of all documents in `sets` (doc_id, n, hashes) that have a link."""
    cells = sets.select("doc_id", "n", F.explode("hashes").alias("hash"))
    shared = cells.groupBy("hash").agg(F.count("*").alias("documents")).where("documents > 1")
    need = F.ceil(F.col("n") * percent / 100)
    rows = (
        cells.join(shared, "hash")
        .groupBy("doc_id", "n")
        .agg(F.collect_list(F.struct("documents", "hash")).alias("columns"))
        .select("doc_id", "n", F.size("columns").alias("shared"), F.array_sort("columns").alias("columns"))
        .where(F.col("shared") >= need)
    )
    step = -float(np.log(percent / 100))
    size_class = F.floor(F.log("n") / step + F.lit(1e-9)).cast("int")
    rarest = F.slice("columns", F.lit(1), F.greatest(F.col("shared") - need + 1, F.lit(0)).cast("int"))
    columns = materialize(
        rows.select("doc_id", "n", "shared", size_class.alias("class"), F.posexplode(rarest).alias("place", "column")).select(
            "doc_id", "n", (F.col("shared") - F.col("place")).alias("most"), F.col("column.hash").alias("hash"),
            F.explode(F.array("class", F.col("class") + 1)).alias("class"),
        ),
        "similarity_columns",
    )
    hubs = (
        columns.groupBy("hash", "class")
        .agg(F.min(F.struct(F.col("n") - F.col("most"), "doc_id")).alias("hub"), F.count("*").alias("documents"))
        .where("documents > 1")
        .select("hash", "class", F.col("hub.doc_id").alias("hub"))
    )
    spokes = materialize(columns.join(hubs, ["hash", "class"]).where("doc_id != hub"), "similarity_spokes")
    tried = spokes.select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    groups = connected_components(_count_overlaps(tried, sets, percent))

    group_of = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    hub_group = groups.select(F.col("node").alias("hub"), F.col("component").alias("hub_group"))
    placed = spokes.join(group_of, "doc_id", "left").join(hub_group, "hub", "left").select(
        "hash", "class", "doc_id", "n", "most", F.coalesce("group", "doc_id").alias("group"), F.coalesce("hub_group", "hub").alias("hub_group")
    )
    placed = materialize(placed, "similarity_placed")
    one, other = placed.where("group != hub_group").alias("one"), placed.alias("other")
    most = F.least("one.most", "other.most")
    rest = (
        one.join(other, ["hash", "class"])
        .where((F.col("one.group") != F.col("other.group")) & _similar(most, F.col("one.n"), F.col("other.n"), percent))
        .select(F.least("one.doc_id", "other.doc_id").alias("a"), F.greatest("one.doc_id", "other.doc_id").alias("b"))
        .distinct()
    )
    more = _count_overlaps(rest, sets, percent)
    known = groups.select("node", "component")
    for end in ("a", "b"):  # links between groups, not documents
        more = more.join(known, F.col(end) == F.col("node"), "left").withColumn(end, F.coalesce("component", end)).select("a", "b")
    joined = connected_components(more).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    return (
        groups.select("node", "component").union(joined.select("component", "component")).distinct()
        .join(joined, "component", "left")
        .select("node", F.coalesce("whole", "component").alias("component"))
    )


def group_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Documents are linked if their sets of `size`-word n-grams (A-Z in lower
    case; a shorter text is one n-gram) have a Jaccard similarity of at least
    `percent` hundredths. `component_id` is the smallest doc_id that links
    lead to, itself included. Null, empty and blank texts have no n-grams and
    no links. Ids must be distinct integers; other columns are ignored.
    """
    share = min(1.0, 2.5 * (1 - percent / 100))
    measured = materialize(_ngrams(docs, size, share), "similarity_ngrams")
    alone = (
        measured.select("doc_id", F.explode("hashes").alias("hash"))
        .groupBy("hash")
        .agg(F.count("*").alias("documents"), F.min("doc_id").alias("doc_id"))
        .where("documents = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("alone"))
    )
    facts = measured.select("doc_id", "n", "print_1", "print_2")
    possible = facts.where("n > 0").join(alone, "doc_id", "left").where(
        100 * F.coalesce("alone", F.lit(0)) <= (100 - percent) * F.col("n")
    )
    possible = materialize(possible.drop("alone"), "similarity_rows")
    same = ["n", "print_1", "print_2"]
    distinct = materialize(possible.groupBy(*same).agg(F.min("doc_id").alias("first")), "similarity_distinct")

    chosen = small_side(distinct.select(F.col("first").alias("doc_id")))
    sets = materialize(_ngrams(docs.select("doc_id", "text").join(chosen, "doc_id"), size, 1.0), "similarity_sets")
    groups = _follow_links(sets.select("doc_id", "n", "hashes"), percent)

    members = possible.join(distinct, same).join(groups, F.col("first") == F.col("node"), "left")
    members = members.select("doc_id", F.coalesce("component", "first").alias("group"))
    return facts.join(members, "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("group", "doc_id").alias("component_id")
    )
