"""Each operator applied to its whole table, with its result in a compact form.

All functions take (spark, data_dir), where `data_dir` holds the Parquet
tables `documents`, `pages`, `benchmark` and `labels`. Token vocabularies are
read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.llm import (
    chunk_codec,
    compression_classifier,
    decontamination,
    domain_scores,
    lexical_search,
    line_dedup,
    packing,
    quality_rules,
    similarity_join,
    token_alignment,
    token_table,
    url_filter,
    warc,
)
from panelstats.sources.storage import materialize, run_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str = "byte_bpe_50k.json") -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token ids as a token table and report each one's place and checksum from the files.

    Id 2 ends each document.
    """
    path = f"{run_folder(spark, 'token_table')}/tokens"
    token_table.write_tokens(table(spark, data_dir, "documents"), path, vocabulary(), end_id=2)
    return token_table.checksum_tokens(token_table.read_tokens(spark, path))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents' tokens in sequences of at most 2048. Id 0 ends each document."""
    return packing.pack_documents(table(spark, data_dir, "documents"), vocabulary(), end_id=0, capacity=2048)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's statistics, the votes of the quality rules, and whether to keep it."""
    judged = quality_rules.judge(table(spark, data_dir, "documents"))
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *base, "base_failed", "kept", "good", "votes")


#: Which sites' pages to take or leave, by host and begin of the path.
URL_RULES = (
    url_filter.UrlRule("allow", "com/"),
    url_filter.UrlRule("block", "example.com/en/"),
    url_filter.UrlRule("allow", "www.example.com/en/"),
    url_filter.UrlRule("block", "net/es/"),
    url_filter.UrlRule("block", "net/fr/"),
)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in ten-word windows of benchmark items, and in how many items'."""
    found = decontamination.find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), size=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(table(spark, data_dir, "pages"), url_filter.publish_rules(spark, URL_RULES))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score, learnt from four fifths of the labels; the rest is held out."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("good"))
    scored = compression_classifier.score(docs, compression_classifier.train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read these back, and report each record."""
    chunks = warc.payload_chunks(table(spark, data_dir, "pages"), least_bytes=1000)
    manifest = warc.write_archives(chunks, f"{run_folder(spark, 'warc')}/archives")
    records = warc.read_archives(spark, manifest, with_data=False).where("last")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of each document under links of 90 % or more common three-word shingles."""
    return similarity_join.group_similar(table(spark, data_dir, "documents"), size=3, percent=90)


def domain_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much closer each document is to the well-rated, harmless ones than to all documents."""
    target = table(spark, data_dir, "labels").where("quality = 1 and toxic = 0")
    return domain_scores.score_documents(table(spark, data_dir, "documents"), target)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's lines that repeat an earlier line anywhere, and size and checksum of the text without them."""
    cleaned = line_dedup.remove_repeated_lines(table(spark, data_dir, "documents"))
    text = F.encode("text", "UTF-8")
    return cleaned.select(
        "doc_id", F.coalesce("repeated_lines", F.array().cast("array<int>")).alias("repeated_lines"),
        F.octet_length(text).cast("long").alias("kept_bytes"), F.crc32(text).alias("kept_crc32"),
    )


def encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, decode the ids again, and report the number of ids and digests of both."""
    words = vocabulary()
    encoded = chunk_codec.encode_texts(table(spark, data_dir, "documents").select("doc_id", "text"), words)
    both = chunk_codec.decode_tokens(encoded.select("doc_id", "tokens"), words)
    return both.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers over all documents, and report groups and links with how common the links are."""
    docs = table(spark, data_dir, "documents")
    aligned = token_alignment.align_tokens(docs, vocabulary(), vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    stored = materialize(aligned.withColumn("groups_sha256", digest).drop("groups"), "token_alignment")
    return token_alignment.score_links(stored, token_alignment.count_links(stored)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by weighted terms."""
    docs = table(spark, data_dir, "documents")
    return lexical_search.search(docs, lexical_search.build_index(docs), table(spark, data_dir, "benchmark"), count=50)
