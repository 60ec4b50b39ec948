"""Keyed Parquet stores with idempotent upserts, and the writers of messages and archives.

Parquet has no atomic upsert, so an upsert writes the incoming rows to a staging
folder, finds those that change the store, merges them with the stored rows of
the partitions they touch, stages the merged partitions too, and then replaces
only those partitions (dynamic partition overwrite).  Partitions that no incoming
row belongs to are not read.  A replay of rows already stored changes nothing.
One writer per store is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.operators.series import keep_latest

LISTED_PARTITIONS = 1000


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_path(spark, path)
    return fs.exists(p)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, none if it doesn't exist."""
    p, fs = _jvm_path(spark, path)
    return [x.getPath().getName() for x in fs.listStatus(p) if x.isDirectory()] if fs.exists(p) else []


def write_whole(df: DataFrame, path: str) -> None:
    """Write a new folder that readers of its parent see complete or not at all."""
    spark = df.sparkSession
    parent, name = path.rstrip("/").rsplit("/", 1)
    staged = f"{parent}.staged-{uuid.uuid4().hex[:12]}/{name}"
    df.write.parquet(staged)
    (source, fs), (target, _), (folder, _) = (_jvm_path(spark, x) for x in (staged, path, parent))
    fs.mkdirs(folder)
    if not fs.rename(source, target):
        raise OSError(f"could not move {staged} to {path}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this module created in the same run (a staging copy)."""
    p, fs = _jvm_path(spark, path)
    fs.delete(p, True)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null keys as equal (a null partition value is still a partition)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def by_size(df: DataFrame, partition_by) -> DataFrame:
    """Deal rows out by their output folder, so that the number of files follows the size of the data and not the number
    of tasks; Spark splits a folder that is too large for one task."""
    return df.hint("rebalance", *partition_by)


def _sorted(df: DataFrame, partition_by, sort_by) -> DataFrame:
    df = by_size(df, partition_by)
    # Partition columns first, so the writer's own ordering by partition is already met.
    return df.sortWithinPartitions(*partition_by, *sort_by) if sort_by else df


def _in_partitions(stored: DataFrame, rows: DataFrame, partition_by: list[str]) -> DataFrame:
    """The stored rows in the partitions of ``rows``, as a filter that keeps Spark from listing and reading the others.

    With more than ``LISTED_PARTITIONS`` partitions to name, all stored rows are returned.
    """
    wanted = rows.select(*partition_by).distinct().limit(LISTED_PARTITIONS + 1).collect()
    if len(wanted) > LISTED_PARTITIONS:
        return stored
    for c in partition_by:
        values = {r[c] for r in wanted}
        named = F.col(c).isin([v for v in values if v is not None])
        stored = stored.filter(named | F.col(c).isNull() if None in values else named)
    return stored


def upsert(df: DataFrame, path: str, keys: list[str], order: list[str], partition_by: list[str],
           sort_by: tuple[str, ...] = ()) -> int:
    """Upsert ``df`` into the store at ``path``; the greatest ``order`` wins per key.

    Rows inside each written file are ordered by ``sort_by`` (e.g. to group an
    archive partitioned by day by instrument).  Returns the number of keys that changed.  Values of columns outside ``keys``
    and ``order`` break ties of equal order, greatest first, so the result does
    not depend on the order of writes.  A key always belongs to the same partition.
    """
    spark = df.sparkSession
    values = [c for c in df.columns if c not in keys + order]
    incoming = keep_latest(df, keys, order, values)
    # Read stored data with the incoming types: a partition column holding only nulls has no type of its own.
    schema = incoming.schema
    staged = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    incoming.write.parquet(f"{staged}/incoming")
    try:
        return _merge(spark.read.schema(schema).parquet(f"{staged}/incoming"), path, staged, keys, order, values,
                      partition_by, sort_by)
    finally:
        remove_own(spark, staged)


def _merge(incoming: DataFrame, path: str, staged: str, keys: list[str], order: list[str], values: list[str],
           partition_by: list[str], sort_by: tuple[str, ...]) -> int:
    """Bring staged rows, one for each key, into the store."""
    spark, schema, cols = incoming.sparkSession, incoming.schema, keys + order + values
    if not exists(spark, path):
        n = incoming.count()
        if n:
            _sorted(incoming, partition_by, sort_by).write.partitionBy(*partition_by).parquet(path)
        return n
    stored = _in_partitions(spark.read.schema(schema).parquet(path), incoming, partition_by)
    current = stored.select(*keys, F.struct(*order, *values).alias("_cur"))
    candidate = incoming.select(*cols, F.struct(*order, *values).alias("_new"))
    changed = (join_null_safe(candidate, current, keys, "left")
               .filter(F.col("_cur").isNull() | (F.col("_new") > F.col("_cur")))
               .select(*cols))
    n_changed = changed.count()
    if n_changed == 0:
        return 0
    touched = changed.select(*partition_by).distinct()
    merged = keep_latest(join_null_safe(stored, touched, partition_by, "left_semi").select(*cols)
                         .unionByName(changed), keys, order, values)
    _sorted(merged, partition_by, sort_by).write.partitionBy(*partition_by).parquet(f"{staged}/merged")
    (spark.read.schema(schema).parquet(f"{staged}/merged").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))
    return n_changed


def publish_messages(messages: DataFrame, sink: str, path: str | None = None, options: dict | None = None,
                     streaming: bool = False, checkpoint: str | None = None):
    """Write ``(topic, key, value)`` messages to their topics.

    ``sink`` is ``kafka`` (every replica must acknowledge: ``kafka.acks=all``)
    or ``parquet``, a folder partitioned by topic.  Writes append, so writing
    twice doubles the rows (at-least-once); any failed write fails the job.
    """
    m = messages.select("topic", "key", "value")
    opts = dict(options or {})
    if sink == "kafka":
        opts.setdefault("kafka.acks", "all")
        if streaming:
            return m.writeStream.format("kafka").options(**opts).option("checkpointLocation", checkpoint).start()
        m.write.format("kafka").options(**opts).save()
        return None
    if streaming:
        return (m.writeStream.format("parquet").partitionBy("topic").option("path", path)
                .option("checkpointLocation", checkpoint).start())
    by_size(m, ["topic"]).write.mode("append").partitionBy("topic").parquet(path)
    return None


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read back a folder written by ``publish_messages``."""
    return spark.read.schema("key string, value string, topic string").parquet(path).select("topic", "key", "value")


def append_json(raw: DataFrame, path: str, partition_by=("kind",)) -> None:
    """Append records to a JSON Lines archive; earlier files are never touched."""
    by_size(raw, partition_by).write.mode("append").partitionBy(*partition_by).json(path)


def save_json(raw: DataFrame, path: str, partition_by=("kind",)) -> None:
    """Replace the archive folder with a snapshot of ``raw``."""
    by_size(raw, partition_by).write.mode("overwrite").partitionBy(*partition_by).json(path)
