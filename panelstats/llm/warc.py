"""Write web pages as WARC archives and read them back as a table of chunks.

A payload never has to fit in memory as one value of a record: both ways it
travels as rows of (record, chunk number, bytes), and digests grow chunk by
chunk. Of equal payloads one record keeps the bytes; the others are revisit
records that refer to it.

Archives are gzip files with one member per record, as readers of the format
expect. Each task writes a file of its own to the shared folder under a name
that no other attempt uses, and a manifest lists the files of the attempts
that succeeded, so a lost executor leaves at most a file that nobody reads.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.sources.storage import materialize

CHUNK_BYTES = 1 << 20
_RECORD_SPACE = uuid.UUID("6b0f3c1e-52a7-4d0e-0000-000000000000").int


def _record_uri(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=_RECORD_SPACE | page_id & (1 << 64) - 1)}>"


def _page_id(record_uri: str) -> int:
    value = uuid.UUID(record_uri.strip("<>").removeprefix("urn:uuid:")).int & (1 << 64) - 1
    return value - (value >> 63 << 64)


def _open(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(path)


def payload_chunks(pages: DataFrame, least_bytes: int, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The pages' payloads in chunk rows, with what their record headers say.

    Of equal payloads of at least `least_bytes`, the page with the largest id
    is the response and the others refer to it. A null page has an empty
    payload, which is a chunk too.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    marked = pages.select("page_id", "url", payload.alias("payload"))
    digests = materialize(
        marked.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("bytes")), "payload_digests"
    )
    large = digests.where(F.col("bytes") >= least_bytes)
    kept = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(kept, "digest").where("page_id < refers_to").select("page_id", "refers_to")
    facts = digests.join(revisits, "page_id", "left")
    revisit = F.col("refers_to").isNotNull()
    chunks = F.when(revisit, 1).otherwise(F.greatest(F.lit(1), F.ceil(F.col("bytes") / chunk_bytes)))
    body = F.substring("payload", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes))
    return (
        marked.join(facts, "page_id")
        .select("*", F.explode(F.sequence(F.lit(0), (chunks - 1).cast("int"))).alias("chunk"))
        .select("page_id", "url", "digest", F.col("bytes").cast("long"), "refers_to", "chunk",
                F.when(revisit, F.lit(b"")).otherwise(body).alias("data"))
    )


def _head(page_id: int, url: str | None, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    revisit = refers_to is not None
    target = " ".join((url or "about:blank").split())
    fields = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_uri(page_id)}",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(http) + (0 if revisit else size)}",
    ]
    if revisit:
        fields += [
            f"WARC-Refers-To: {_record_uri(refers_to)}",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return ("\r\n".join(fields) + "\r\n\r\n" + http).encode()


def write_archives(chunks: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write chunk rows as archives below `folder`; returns the manifest: file and number of records.

    The chunks of a record must follow each other, as `payload_chunks` leaves
    them. A payload that doesn't match its digest stops the job.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _open(folder)
        files.create_dir(base, recursive=True)
        name, records, out, packer, digest = f"{uuid.uuid4().hex}.warc.gz", 0, None, None, None
        try:
            for batch in batches:
                for row in batch.to_pylist():
                    out = out or files.open_output_stream(f"{base}/{name}", compression=None)
                    if row["chunk"] == 0:
                        packer, digest, left = zlib.compressobj(3, wbits=31), hashlib.sha1(), row["bytes"]
                        out.write(packer.compress(_head(*(row[c] for c in ("page_id", "url", "digest", "bytes", "refers_to")), date)))
                        records += 1
                    out.write(packer.compress(row["data"]))
                    digest.update(row["data"])
                    left -= len(row["data"])
                    if not left or row["refers_to"] is not None:
                        if not left and digest.hexdigest() != row["digest"]:
                            raise ValueError(f"the payload of page {row['page_id']} doesn't match its digest")
                        out.write(packer.compress(b"\r\n\r\n") + packer.flush())
        finally:
            if out:
                out.close()
        if records:
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "records": [records]})

    return materialize(chunks.mapInArrow(write, "file string, records long"), "warc_manifest")


class _Members:
    """The text of a gzip file of many members, read piece by piece."""

    def __init__(self, source: pa.NativeFile):
        self._source, self._rest, self._held = source, b"", bytearray()
        self._unpacker = zlib.decompressobj(wbits=31)

    def _more(self) -> bool:
        if self._unpacker.eof:
            self._rest, self._unpacker = self._unpacker.unused_data, zlib.decompressobj(wbits=31)
        data = self._unpacker.unconsumed_tail or self._rest or self._source.read(1 << 18)
        self._rest = b""
        if data:
            self._held += self._unpacker.decompress(data, 1 << 20)
        return bool(data)

    def line(self) -> bytes:
        """Up to the next line end, without it; what is left at the end of the file."""
        while (end := self._held.find(b"\r\n")) < 0:
            if not self._more():
                end = len(self._held)
                break
        found = bytes(self._held[:end])
        del self._held[: end + 2]
        return found

    def read(self, size: int) -> bytes:
        while len(self._held) < size and self._more():
            pass
        found = bytes(self._held[:size])
        del self._held[:size]
        return found

    def fields(self) -> dict[str, str]:
        """The header lines up to an empty one, names in lower case; the first line as ''."""
        out = {"": self.line().decode()}
        while line := self.line():
            name, _, value = line.decode().partition(": ")
            out[name.lower()] = value
        return out

    def done(self) -> bool:
        while not self._held:
            if not self._more():
                return True
        return False


CHUNK_SCHEMA = (
    "page_id long, record_type string, refers_to long, payload_bytes long, "
    "chunk int, last boolean, payload_digest string, data binary"
)


def read_archives(spark: SparkSession, manifest: DataFrame, with_data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The archives' records as chunk rows; archives are read in parallel.

    `payload_digest` is the digest of the payload up to and with the row's
    chunk, so the `last` row has that of the whole. A revisit record is one
    row that has its header's digest and size. `with_data=False` leaves the
    bytes out.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([
            ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
            ("chunk", pa.int32()), ("last", pa.bool_()), ("payload_digest", pa.string()), ("data", pa.binary()),
        ])
        for path in (p for batch in batches for p in batch.column("file").to_pylist()):
            files, name = _open(path)
            with files.open_input_stream(name, compression=None) as source:
                rows, held, text = [], 0, _Members(source)
                while not text.done():
                    head, http = text.fields(), text.fields()
                    size, kind = int(http["content-length"]), head["warc-type"]
                    record = [_page_id(head["warc-record-id"]), kind, None, size]
                    if kind == "revisit":
                        record[2] = _page_id(head["warc-refers-to"])
                        known = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
                        rows.append((*record, 0, True, known, None))
                    else:
                        digest, left, chunk = hashlib.sha1(), size, 0
                        while left or not chunk:
                            data = text.read(min(left, chunk_bytes))
                            if left and not data:
                                raise ValueError(f"{path} ends inside a record")
                            digest.update(data)
                            left, held = left - len(data), held + len(data) * with_data
                            rows.append((*record, chunk, not left, digest.hexdigest(), data if with_data else None))
                            chunk += 1
                            if held >= chunk_bytes or len(rows) >= 10_000:
                                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kinds)], schema=kinds)
                                rows, held = [], 0
                    text.read(4)  # the two line ends after a record
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kinds)], schema=kinds)

    files = manifest.select("file")
    return files.repartition(max(1, files.count())).mapInArrow(read, CHUNK_SCHEMA)
