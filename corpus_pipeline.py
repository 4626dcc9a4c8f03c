"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which `run`
writes to the session's shared folder and reads back for the next one. All but
the last return documents with the columns that came in. Stages judge every
document that the one before kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.llm import decontamination, line_dedup, packing, quality_rules, similarity_join
from panelstats.llm.queries import table, vocabulary
from panelstats.llm.sides import small_side
from panelstats.sources.storage import materialize


def _free_name(docs: DataFrame, name: str) -> str:
    """`name`, or the like if a column has it."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _leave_out(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`docs` without the rows that `find` returns.

    Rows are told apart by a 64-bit hash of id and text, which `find` sees as
    doc_id beside the text. Rows with equal or null ids but different texts are
    thus judged one by one, and columns of any name stay.
    """
    row = _free_name(docs, "row")
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    found = find(keyed.select(F.col(row).alias("doc_id"), "text"))
    gone = small_side(materialize(found.select(F.col("doc_id").alias(row)), "pipeline_rejected"))
    return keyed.join(gone, row, "left_anti").select(*docs.columns)


def _without_repeated_rows(docs: DataFrame) -> DataFrame:
    """One row of each doc_id and text. Only rows that occur again are shuffled."""
    row = _free_name(docs, "row")
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    again = small_side(materialize(keyed.groupBy(row).count().where("count > 1").select(row), "pipeline_repeated_rows"))
    once = keyed.join(again, row, "left_semi").dropDuplicates([row])
    return keyed.join(again, row, "left_anti").unionByName(once).select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the voting quality rules reject; null and short texts are among them."""
    return _leave_out(docs, lambda texts: quality_rules.judge(texts).where(~F.col("kept")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier line, and documents of which nothing else is left.

    Rows of the same doc_id count as one document. Rows without an id keep all
    their lines, and texts without repeats stay as they are, null or empty too.
    """
    own = _free_name(docs, "own_repeated_lines")
    cleaned = line_dedup.remove_repeated_lines(docs.withColumnRenamed("repeated_lines", own))
    left = cleaned.where(F.col("repeated_lines").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        new = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        left = left.withColumn("n_chars", F.when(F.col("repeated_lines").isNull(), F.col("n_chars")).otherwise(new))
    return left.drop("repeated_lines").withColumnRenamed(own, "repeated_lines").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles, keep one.

    Texts without words have no copies, but of rows with equal id and text one stays.
    """
    docs = _without_repeated_rows(docs)
    return _leave_out(docs, lambda texts: similarity_join.group_similar(texts, size=5, percent=80).where("doc_id != component_id"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold ten consecutive words of a benchmark item, or a whole shorter item."""
    items = table(spark, data_dir, "benchmark")
    return _leave_out(docs, lambda texts: decontamination.find_contamination(texts, items, size=10).where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of at most 2048."""
    return packing.pack_documents(docs, vocabulary(), end_id=0, capacity=2048)


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
