"""A Parquet table of token ids that lets readers fetch few documents or few columns.

One row per document, in ascending order of its id over all files:

- the id column, `shard` (the file's range of ids) and `shard_start` (ids of
  the shard's earlier documents) rise steadily and are delta encoded;
- `tokens`, the list of ids, is dictionary encoded: a vocabulary of up to
  65,536 ids takes two bytes an id before compression;
- row groups are small and pages hold few rows, so that the page index leads a
  reader of some documents to some pages, and metadata can be read without
  touching a token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from panelstats.llm.tokens import ID_TYPE, encoder, slices

LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    **{f"parquet.enable.dictionary#{c}": "false" for c in ("doc_id", "shard", "shard_start", "n_tokens")},
}


def write_tokens(docs: DataFrame, path: str, vocabulary: bytes, end_id: int, shards: int | None = None) -> None:
    """Encode the column `text` of `docs` and write the token table to `path`.

    Every document gets `end_id` at its end; a null or empty text has that id
    alone. Rows with a null `doc_id` come first. Equal ids are allowed and
    stay next to each other. Other columns are ignored.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    end = np.array([end_id], ID_TYPE).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, start = TaskContext.get().partitionId(), 0
        encode_texts = encoder(vocabulary).encode
        for batch in batches:
            for begin, stop in slices(batch.num_rows):
                part = batch.slice(begin, stop - begin)
                found = [ids + end for ids in encode_texts(part.column("text"))]
                sizes = np.array([len(ids) // 4 for ids in found], np.int64)
                ends = np.cumsum(sizes)
                tokens = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends]), pa.int32()),
                    pa.array(np.frombuffer(b"".join(found), np.int32)),
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.full(len(found), shard, np.int32)),
                     pa.array(start + ends - sizes), pa.array(sizes), tokens],
                    ["doc_id", "shard", "shard_start", "n_tokens", "tokens"],
                )
                start += int(ends[-1])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    (
        docs.select("doc_id", "text")
        .repartitionByRange(shards, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, f"doc_id {id_type}, shard int, shard_start long, n_tokens long, tokens array<int>")
        .write.options(**LAYOUT)
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The token table with `start`: the number of ids of all documents before a row's own.

    Only the columns that are used are read. The shards' sizes, one row per
    file range, are summed first and sent to all tasks.
    """
    table = spark.read.parquet(path)
    sizes = table.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", F.coalesce(F.sum("shard_tokens").over(before), F.lit(0)).alias("shard_offset"))
    return table.join(F.broadcast(offsets), "shard").select(
        "doc_id", (F.col("shard_offset") + F.col("shard_start")).alias("start"), "n_tokens", "tokens"
    )


def checksum_tokens(table: DataFrame) -> DataFrame:
    """Replace `tokens` by `ids_crc32`, the checksum of the ids as little-endian unsigned 32-bit integers."""
    kept = [f for f in table.schema.fields if f.name != "tokens"]

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            values = np.ascontiguousarray(tokens.values.to_numpy(zero_copy_only=False), ID_TYPE)
            offsets = tokens.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in kept] + [pa.array(sums, pa.int64())],
                [f.name for f in kept] + ["ids_crc32"],
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return table.mapInArrow(checksum, f"{schema}, ids_crc32 long")
