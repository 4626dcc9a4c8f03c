"""Allow or block urls by rules on hosts and paths, looked up in a sorted array of digests.

The rules' 64-bit xxhash digests lie sorted in one file, their full texts in
another. Spark copies both to each executor once, and all tasks there map them
into memory, so that a long list takes no memory per task. A url's possible
rules are searched for all urls of a batch at once, by binary search, and a
digest counts only if the stored text is the same.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class UrlRule(NamedTuple):
    """`site` is a host, then the begin of a path: `example.com/news/`."""

    verdict: str
    site: str


class RuleIndex(NamedTuple):
    """Names of the two files on the executors, and what bounds the search."""

    digests: str
    texts: str
    path_sizes: tuple[int, ...]
    most_labels: int


def publish_rules(spark: SparkSession, rules: Iterable[UrlRule], most_rules: int = 50_000_000) -> RuleIndex:
    """Sort the rules by digest and hand them to all executors.

    Of rules for the same site, the last one holds. More than `most_rules`
    are refused, because every executor gets a copy.
    """
    latest = {site: verdict for verdict, site in rules}
    if len(latest) > most_rules:
        raise ValueError(f"{len(latest)} rules are more than the {most_rules} that an executor may hold")
    entries = sorted((xxhash.xxh64_intdigest(site), site, verdict) for site, verdict in latest.items())
    lines = [f"{verdict} {site}".encode() for _, site, verdict in entries]
    table = np.zeros((2, len(entries) + 1), np.uint64)
    table[0, : len(entries)] = [digest for digest, _, _ in entries]
    table[1, 1:] = np.cumsum([len(line) for line in lines]) if lines else []
    folder, name = os.path.realpath(tempfile.mkdtemp(prefix="url-rules-")), uuid.uuid4().hex
    for ending, content in ((".digests", table.tobytes()), (".texts", b"".join(lines) or b" ")):
        with open(f"{folder}/{name}{ending}", "wb") as file:
            file.write(content)
        spark.sparkContext.addFile(f"{folder}/{name}{ending}")
    paths = {len(site) - len(site.partition("/")[0]) for site in latest}
    labels = max((site.partition("/")[0].count(".") + 1 for site in latest), default=0)
    return RuleIndex(f"{name}.digests", f"{name}.texts", tuple(sorted(paths, reverse=True)), labels)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path; both empty for a null or a text without `://`."""
    rest = (url or "").partition("://")[2]
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    path = rest[end:]
    return rest[:end].translate(_LOWER), path[: min((i for i in map(path.find, "?#") if i >= 0), default=len(path))]


def _possible_sites(host: str, path: str, index: RuleIndex) -> Iterator[str]:
    """Sites whose rules would fit, longest host first and then longest path."""
    labels = host.split(".")
    for i in range(max(0, len(labels) - index.most_labels), len(labels)):
        domain = ".".join(labels[i:])
        for size in index.path_sizes:
            if size <= len(path):
                yield domain + path[:size]


def judge_urls(pages: DataFrame, index: RuleIndex, otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of each row's `url`.

    A rule fits its host and all subdomains, if the url's path starts with the
    rule's. The longest fitting rule wins, at equal length the one with the
    longer host. Where none fits, `rule` is null and the verdict `otherwise`.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.memmap(SparkFiles.get(index.digests), np.uint64, "r").reshape(2, -1)
        digests, ends = table[0, :-1], table[1]
        texts = np.memmap(SparkFiles.get(index.texts), np.uint8, "r")
        for batch in batches:
            parts = [split_url(url) for url in batch.column("url").to_pylist()]
            tried = [(row, site) for row, (host, path) in enumerate(parts) for site in _possible_sites(host, path, index)]
            wanted = np.array([xxhash.xxh64_intdigest(site) for _, site in tried], np.uint64)
            first, last = np.searchsorted(digests, wanted, "left"), np.searchsorted(digests, wanted, "right")
            rules: list[str | None] = [None] * len(parts)
            verdicts = [otherwise] * len(parts)
            for at in np.flatnonzero(last > first):
                row, site = tried[at]
                for entry in range(first[at], last[at]):
                    verdict, _, stored = texts[int(ends[entry]) : int(ends[entry + 1])].tobytes().decode().partition(" ")
                    if stored == site and len(site) > len(rules[row] or ""):
                        rules[row], verdicts[row] = site, verdict
            hosts, paths = zip(*parts) if parts else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), *(pa.array(x, pa.string()) for x in (hosts, paths, rules, verdicts))],
                ["page_id", "host", "path", "rule", "verdict"],
            )

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", F.col("url").cast("string").alias("url")).mapInArrow(
        judge, f"page_id {id_type}, host string, path string, rule string, verdict string"
    )
