"""Readers for the capture tables and the two lookup tables (feeds, instruments), with explicit schemas.

A table whose stored types differ from these schemas fails the read instead of
being coerced.  ``base`` is a folder holding ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave import session

SCHEMAS = {
    "instruments": "instrument string, display_name string, asset_class string, currency string, "
                   "unit string, exchange_tz string",
    "feeds": "url string, instrument string, kind string, topic string, file string, start_date date, "
             "decimal_sep string, group_sep string, date_format string",
    "captured_pages": "page_id bigint, url string, html string, fetched_at timestamp",
    "messages": "topic string, partition int, offset bigint, timestamp timestamp, key string, value string",
    "backfill_messages": "topic string, partition int, offset bigint, timestamp timestamp, key string, value string",
    "archive_files": "path string, content string, modified_at timestamp",
    "api_responses": "response_id bigint, instrument string, body string, fetched_at timestamp",
}


def path_of(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


CAPTURE_TABLES = ("captured_pages", "messages", "backfill_messages", "archive_files", "api_responses")


def check_schema(spark: SparkSession, path: str, name: str) -> None:
    """Fail when stored data lacks a declared column or holds it with another type; Spark would read nulls."""
    stored = dict(spark.read.parquet(path).dtypes)
    declared = dict(spark.createDataFrame([], SCHEMAS[name]).dtypes)
    wrong = {c: stored.get(c) for c, kind in declared.items() if stored.get(c) != kind}
    if wrong:
        raise ValueError(f"{path} does not hold the columns of {name}: found {wrong}")


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    Capture tables read as fewer splits than there are cores are spread over
    all cores (see ``session.spread``); large inputs keep their scan splits.
    """
    session.prepare(spark)
    check_schema(spark, path_of(base, name), name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path_of(base, name))
    return session.spread(df) if name in CAPTURE_TABLES else df


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can list: a folder as is, a single file as a glob matching only itself."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a folder (or one file) of parquet files of one table as a stream with its declared schema."""
    session.prepare(spark)
    path = stream_path(spark, path)
    r = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(path)


def feeds(spark: SparkSession, base: str) -> DataFrame:
    """The routing table, broadcast when its size is proven small."""
    return session.small(read(spark, base, "feeds"))


def instruments(spark: SparkSession, base: str) -> DataFrame:
    return session.small(read(spark, base, "instruments"))


def messages(spark: SparkSession, base: str, crawls: bool = False) -> DataFrame:
    """The running topics' messages, with those of full history crawls if ``crawls``."""
    running = read(spark, base, "messages")
    return running.unionByName(read(spark, base, "backfill_messages")) if crawls else running


def read_pages(spark: SparkSession, path: str, since=None, until=None, streaming: bool = False) -> DataFrame:
    """Captured pages with ``since <= fetched_at < until`` (either bound may be None).

    ``path`` is a parquet file or folder of pages.  The filter is pushed to the
    scan in batch mode and applied per micro-batch when ``streaming``.
    """
    session.prepare(spark)
    check_schema(spark, path, "captured_pages")
    if streaming:
        df = spark.readStream.schema(SCHEMAS["captured_pages"]).parquet(stream_path(spark, path))
    else:
        df = spark.read.schema(SCHEMAS["captured_pages"]).parquet(path)
    if since is not None:
        df = df.filter(F.col("fetched_at") >= F.lit(since).cast("timestamp"))
    if until is not None:
        df = df.filter(F.col("fetched_at") < F.lit(until).cast("timestamp"))
    return df
