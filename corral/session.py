"""Session-level helpers: where jobs may write scratch and intermediate data."""

from __future__ import annotations

import contextvars
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the session names for checkpoints.

    The cluster is expected to set ``spark.checkpoint.dir`` to shared storage.
    Only a local-mode session (a test or a laptop run) without that setting gets
    a fresh private folder, so nothing is ever written to a machine-local path on
    a cluster.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running corral jobs"
        )
    folder = tempfile.mkdtemp(prefix="corral-checkpoints-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return f"{root}/corral/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` as a parquet table under the checkpoint folder and return it re-read.

    Used where several later steps read the same intermediate rows (cleaned
    outcomes, dimensions) or must see exactly the rows and partition positions an
    earlier step produced (dense key numbering). The re-read plan starts at stored
    files, so a lost executor never forces recomputation from the raw feed, and
    later scans prune columns and push filters into the files.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    written = _written_here.get()
    if written is not None:
        written.append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Lineage-cut tables written inside the innermost ``intermediate_tables`` block.
_written_here: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar("corral_written_here", default=None)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Delete, when the block ends, the lineage-cut tables written inside it.

    For jobs whose results do not read those tables (they store their own
    output); only folders created by ``cut_lineage`` in this block are removed.
    """
    written: list[str] = []
    token = _written_here.set(written)
    try:
        yield
    finally:
        _written_here.reset(token)
        for path in written:
            delete_folder(spark, path)


def file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The file system that holds ``path``, and the path as that system takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself has made in this run."""
    fs, p = file_system(spark, path)
    fs.delete(p, True)


T = TypeVar("T")


def run_together(actions: Sequence[Callable[[], T]], max_parallel: int = 8) -> list[T]:
    """Run independent Spark actions from several driver threads and return their results in order.

    Each action is its own Spark job; submitted together, small jobs share the
    executors instead of each leaving most of them idle.
    """
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(actions))) as pool:
        # Each thread runs in a copy of the caller's context, so scratch tracking follows it.
        futures = [pool.submit(contextvars.copy_context().run, a) for a in actions]
        return [f.result() for f in futures]


def table_path(location: str, name: str) -> str:
    return os.path.join(location, name) if "://" not in location else f"{location.rstrip('/')}/{name}"
