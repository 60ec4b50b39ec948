"""From raw documents to token ids: poor texts, shared lines, near-duplicates and benchmark passages go first.

``python corpus_pipeline.py FOLDER OUTPUT`` reads documents, labels and benchmark below FOLDER and writes the encoded
corpus to OUTPUT.  Every stage is written to the checkpoint folder and read again by the next, so that lost executors
cost one stage at most.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm import decontaminate, jobs, line_dedup, simhash
from tickweave.llm.texts import read_table
from tickweave.session import prepare, run_folder


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score reaches the limit; a null text is judged like an empty one."""
    prepare(spark)
    return docs.filter(jobs.quality_of(spark, docs, folder) >= jobs.QUALITY_LIMIT)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that many of them share; texts that lose nothing stay as they are."""
    prepare(spark)
    changed = F.col("n_dropped") > 0
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return line_dedup.dedup_lines(docs).select(
        *[F.when(changed, new[c]).otherwise(F.col("row")[c]).alias(c) if c in new else F.col("row")[c].alias(c)
          for c in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of every group of near-duplicates: that with the least doc_id; one without an id if no other is there."""
    # Rows get numbers of their own, since an id can be missing or repeated; written, they stay the same in every read.
    target = run_folder(prepare(spark), "numbered")
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(f"{target}/rows")
    rows = spark.read.parquet(f"{target}/rows")
    place = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "row")
    # Written as well, so that Spark knows their size before the join: while they are few, no text is shuffled.
    (simhash.near_duplicates(rows.select(place.alias("place"), "doc.text"), id_col="place")
     .filter("place.row != component_id.row").select("place.row").write.parquet(f"{target}/others"))
    return rows.join(spark.read.parquet(f"{target}/others"), "row", "left_anti").select("doc.*")


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark; null and empty texts hold none and stay."""
    prepare(spark)
    finders = decontaminate.scans(read_table(spark, folder, "benchmark"))
    return docs.filter(~decontaminate.contaminated(F.col("text"), finders))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_tokens and the token ids of each text, packed as little-endian unsigned 32-bit integers.

    A null text has no ids, like an empty one.  A text that doesn't decode to itself stops the job.
    """
    prepare(spark)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return jobs.encoded(spark, docs, "text").select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.when(same, F.col("ids")).otherwise(F.raise_error(F.lit("a text doesn't decode to itself"))).alias("ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus of the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    target = run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{target}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
    session.stop()
