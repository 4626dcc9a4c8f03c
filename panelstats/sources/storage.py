"""Where jobs keep their tables: a shared folder named by the session.

On a cluster the folder must be visible to every executor, so it is taken
from the session's checkpoint directory (`spark.checkpoint.dir` or
`SparkContext.setCheckpointDir`). Each run writes below a fresh folder of
its own, so nothing written earlier is ever removed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; sets one only when unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        # Unset (a plain local session): keep work beside the warehouse,
        # which a cluster places on shared storage.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_panelstats_checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of `job` under the shared root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/panelstats_runs/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write `df` once to a new folder of this run and read it back: every
    later use sees the same rows, computed once, and lineage is cut."""
    path = f"{run_folder(df.sparkSession, job)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_version(base: str) -> str:
    """A new folder below `base` whose name sorts after every earlier one.

    Snapshots are never overwritten in place: each write adds a version,
    and readers take the latest, so a failed write leaves the previous
    snapshot readable and nothing is deleted."""
    return f"{base.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, base: str) -> str | None:
    """The newest complete version folder below `base`, or None."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    names = []
    for status in fs.listStatus(path):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith("v"):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                names.append(child.getName())
    return f"{base.rstrip('/')}/{max(names)}" if names else None


def publish(spark: SparkSession, name: str, path: str, columns: Iterable[str]) -> DataFrame:
    """Let the catalog's view `name` show these columns of the Parquet table at `path`, in place of what it showed before.

    Readers that ask the catalog get the new table from then on; those that have
    begun to read the earlier one still find its files.
    """
    spark.sql(f"create or replace view `{name}` as select {', '.join(f'`{c}`' for c in columns)} from parquet.`{path}`")
    return spark.table(name)
