"""Find benchmark text in documents, with DataFrame functions alone.

An item of the benchmark gives windows of `size` consecutive words (a shorter
item gives one window of all its words). A document is contaminated where a
whole window occurs in it. For a window to occur, each of its words must, so
its rarest word is enough to find the candidates:

1. Count how often the benchmark's words occur in all documents.
2. Order each window's words by rarity. Full containment makes the first of
   them the necessary prefix.
3. Join the documents' words with these prefixes. A word's place in the
   document and in the window gives the place where the window would begin.
4. Discard windows that would begin or end outside of the document (length and
   position), and compare the others word by word.

The documents' words meet the benchmark's in the task that read them: the
texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstats.llm.sides import small_side
from panelstats.sources.storage import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Runs of ASCII characters other than letters and digits, in lower-case text.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The text's words with A-Z in lower case, in order; none for a null."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    lower = F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(lower, _BETWEEN), "")


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Each distinct window (an array of words) with the ids, as text, of the items that hold it."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (
        items.where(F.size("words") > 0)
        .select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start"), F.lit(size)).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("items"))
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """One row per document: n_words, n_hit, items and contaminated.

    `n_hit` counts the document's words that lie in an occurrence of any
    window, `items` holds the ids of the items with such windows, sorted as
    strings; an item without an id marks words but isn't listed. Null and
    empty texts have no words. Repeated rows are judged each, other columns
    are ignored, and an empty benchmark contaminates nothing.
    """
    windows = materialize(benchmark_windows(benchmark, size), "benchmark_windows")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words(F.col("text")).alias("words"))

    vocabulary = materialize(windows.select(F.explode("window").alias("word")).distinct(), "benchmark_words")
    counts = materialize(
        texts.select(F.explode("words").alias("word"))
        .join(small_side(vocabulary), "word")
        .groupBy("word")
        .agg(F.count("*").alias("n")),
        "benchmark_word_counts",
    )
    placed = windows.select("window", "items", F.posexplode("window").alias("offset", "word"))
    prefixes = (
        placed.join(counts, "word")
        .groupBy("window")
        .agg(
            F.min(F.struct("n", "word", "offset")).alias("rarest"),
            F.first("items").alias("items"),
            F.count("*").alias("known"),
        )
        .where(F.col("known") == F.size("window"))  # every word occurs in some document
        .select("window", "items", "rarest.word", "rarest.offset")
    )
    # The empty word ends each document's words, so that every document gives a row, with its length.
    end = docs.sparkSession.range(1).select(
        F.array().cast("array<string>").alias("window"), F.array().cast("array<string>").alias("items"),
        F.lit("").alias("word"), F.lit(0).alias("offset"),
    )
    prefixes = materialize(prefixes.unionByName(end), "benchmark_prefixes")

    begin = F.col("place") - F.col("offset")
    length = F.size("window")
    found = (
        texts.select("row", "doc_id", "words", F.posexplode(F.concat("words", F.array(F.lit("")))).alias("place", "word"))
        .join(small_side(prefixes), "word")
        .where((begin >= 0) & (begin + length <= F.size("words")))
        .where((length == 0) | (F.slice("words", begin + 1, F.greatest(length, F.lit(1))) == F.col("window")))
        .select("row", "doc_id", begin.alias("begin"), length.alias("length"), "items")
    )
    hit = F.col("length") > 0
    by_document = found.groupBy("row", "doc_id").agg(
        F.max(F.when(~hit, F.col("begin"))).cast("long").alias("n_words"),
        F.collect_set(F.when(hit, F.struct("begin", "length"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    places = F.flatten(F.transform("hits", lambda h: F.sequence(h["begin"], h["begin"] + h["length"] - 1)))
    return by_document.select(
        "doc_id", "n_words", F.size(F.array_distinct(places)).cast("long").alias("n_hit"), "items",
        (F.size("hits") > 0).alias("contaminated"),
    )
