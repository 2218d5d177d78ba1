"""Streaming intake of the dump inbox.

Files arriving in the inbox table are read as a Structured Streaming source,
unpacked, typed by format and counted per format. A leaf delivered again with
the same member path and the same bytes counts once: the stream keeps one
state entry per distinct leaf (path and SHA-256 digest, never the bytes), so
state grows with the number of files, not their size. Progress and state live
in a checkpoint folder on shared storage; a restarted query resumes from it
and never counts a file twice. Each micro-batch writes the complete counts
under its epoch id, and a retried epoch overwrites its own output, so the
sink is idempotent.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType, TimestampType

from ranscope.session import shared_dir
from ranscope.sources import archives, formats

INBOX_SCHEMA = StructType([StructField("path", StringType()), StructField("content", BinaryType()),
                           StructField("received", TimestampType())])


def format_counts(files: DataFrame) -> DataFrame:
    """Files and bytes per format of a (streaming or batch) inbox DataFrame.

    files = distinct leaves by (member_path, digest); bytes = their total
    unpacked size.
    """
    leaves = formats.with_format(archives.expand_files(files)).drop("content")
    once = leaves.dropDuplicates(["member_path", "digest"])
    return once.groupBy("format").agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder (a file source streams the files inside a folder)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def file_stream(spark: SparkSession, source: str, files_per_trigger: int) -> DataFrame:
    """Stream of the delivered files in ``source``, a Parquet file or a folder of them."""
    reader = spark.readStream.schema(INBOX_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
    if _is_folder(spark, source):
        return reader.parquet(source)
    parent, name = source.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def stream_folder(spark: SparkSession, source: str) -> str:
    """Stable folder of one inbox's stream (checkpoint and output) below the shared folder."""
    tag = hashlib.sha256(source.encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/ranscope/inbox_stream_format_counts/{tag}"


def run_format_counts(spark: SparkSession, source: str, folder: str | None = None,
                      files_per_trigger: int = 64) -> DataFrame:
    """Run the inbox stream over everything available and return the latest complete counts.

    ``source`` is the inbox table's path (a Parquet file or folder of files);
    ``folder`` holds the checkpoint and the per-epoch outputs (by default a
    stable folder derived from ``source``, so a rerun resumes). The query runs
    with an available-now trigger: it processes what has arrived and stops.
    """
    folder = folder or stream_folder(spark, source)
    out = f"{folder}/counts"
    stream = file_stream(spark, source, files_per_trigger)

    def write_epoch(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/epoch={epoch}")

    query = (format_counts(stream).writeStream.outputMode("complete")
             .option("checkpointLocation", f"{folder}/checkpoint")
             .foreachBatch(write_epoch).trigger(availableNow=True).start())
    query.awaitTermination()
    written = spark.read.parquet(out)
    latest = written.agg(F.max("epoch").alias("epoch"))
    return written.join(latest, "epoch").select("format", "files", "bytes")
