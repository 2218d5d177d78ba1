"""Lasting tables as finished versions below a stable folder.

Each write goes to a folder of its own and counts once Spark has marked it
finished, so nothing is renamed or overwritten and a reader never sees half a
table, on object stores too. Version names sort by the time they were begun.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ranscope.session import shared_dir

# Files that a task writing a partitioned table may have open at once.
OPEN_FILES = 200
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def folder_of(spark: SparkSession, table: str, source: str) -> str:
    """Stable folder of a lasting table that belongs to the inputs in ``source``."""
    return f"{shared_dir(spark)}/ranscope/lasting/{hashlib.sha256(source.encode()).hexdigest()[:16]}/{table}"


def finished(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the finished versions in ``folder``, oldest first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f"{folder}/{status.getPath().getParent().getName()}" for status in fs.globStatus(path) or [])


def rebalanced(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``df`` spread for a write partitioned by ``columns``.

    Small partitions share a task and large ones are split, so the number of
    files follows the data and not the number of tasks times partitions.
    """
    return df.sparkSession.sql(f"SELECT /*+ REBALANCE({', '.join(columns)}) */ * FROM {{df}}", df=df)


def write_partitions(df: DataFrame, path: str, columns: tuple[str, ...]) -> None:
    """Write ``df`` to the new folder ``path``, partitioned by ``columns``, without moving or sorting its rows.

    Each task keeps a file open per partition it meets, so wide rows go straight
    from the input to their partition. Only rows of a task that meets more than
    ``OPEN_FILES`` partitions are sorted. There can be a file per task and
    partition: spread ``df`` with :func:`rebalanced` first if its tasks are small.
    """
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES_SETTING, None)
    conf.set(OPEN_FILES_SETTING, str(OPEN_FILES))
    try:
        df.write.mode("errorifexists").partitionBy(*columns).parquet(path)
    finally:
        conf.unset(OPEN_FILES_SETTING) if before is None else conf.set(OPEN_FILES_SETTING, before)


def write(df: DataFrame, folder: str, label: str = "", partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a new version, named by ``label`` and the time, and return what was written."""
    path = f"{folder}/{label}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    if partition_by:
        write_partitions(df, path, partition_by)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def latest(spark: SparkSession, folder: str, before: str | None = None) -> DataFrame | None:
    """The newest finished version, or the newest whose label sorts before ``before``; None without one."""
    found = [p for p in finished(spark, folder) if before is None or p.rsplit("/", 1)[1] < before]
    return spark.read.parquet(found[-1]) if found else None


def write_parts(df: DataFrame, folder: str) -> None:
    """Replace the parts of a lasting table that occur in the column ``part`` of ``df``; all others stay as they are."""
    write(rebalanced(df, ("part",)), folder, partition_by=("part",))


def latest_parts(spark: SparkSession, folder: str, parts: list[int] | None = None) -> DataFrame | None:
    """The newest finished state of each part (or of ``parts``), without the column ``part``; None without any."""
    newest: dict[int, str] = {}
    whole = set(finished(spark, folder))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/part=*")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.globStatus(path) or []:
        version, part = f"{folder}/{status.getPath().getParent().getName()}", status.getPath().getName()
        number = int(part.removeprefix("part="))
        if version in whole and (parts is None or number in parts):
            newest[number] = max(newest.get(number, ""), f"{version}/{part}")
    return spark.read.parquet(*newest.values()) if newest else None
