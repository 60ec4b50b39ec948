"""Session settings and shared folders used by the jobs."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Pages are large strings; keep Arrow batches sent to Python workers small.
PAGE_BATCH_ROWS = 256


def prepare(spark: SparkSession) -> SparkSession:
    """Set what every job relies on: a UTC session clock and small Arrow batches."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # A parsed JSON value is read field by field; keep it parsed once per row.
    spark.conf.set("spark.sql.optimizer.enableJsonExpressionOptimization", "false")
    current = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", "10000"))
    if current > PAGE_BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(PAGE_BATCH_ROWS))
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a setting another value for a while; a stream keeps the settings with which it was started."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster that setting must name shared storage.  Only a local session
    without it gets a fresh folder of its own, so that tests and single-machine
    runs work.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    root = tempfile.mkdtemp(prefix="tickweave-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    log.warning("spark.checkpoint.dir was unset; using local folder %s", root)
    return root


def uuid_hex() -> str:
    return uuid.uuid4().hex[:12]


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder below the checkpoint root for one run of a job."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Broadcast ``df`` only when its row count is proven to be under ``max_rows``.

    Used for configuration tables (feeds, instruments) and per-group statistics.
    Above the bound the DataFrame is returned unchanged and joins shuffle.
    """
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df)
    log.warning("table of more than %d rows is joined without broadcast", max_rows)
    return df


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the session has cores.

    A large table arrives in many splits and is returned unchanged; a small file
    read as one split is redistributed round-robin so that the parsing after it
    uses every core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder (survives lost executors)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
