"""Keyed state tables kept from run to run.

Without a MERGE-capable table format, every run writes a new version of a
state table into a fresh folder below the shared folder and never overwrites
its input; the version a job returns is read back from what it wrote, so the
lineage of later steps starts at that table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranscope.operators.versions import write_partitions
from ranscope.session import new_run_dir


def write_version(df: DataFrame, spark: SparkSession, job: str, table: str,
                  run_dir: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of ``table`` and return the written table."""
    base = run_dir or new_run_dir(spark, job)
    path = f"{base}/{table}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def write_partitioned(df: DataFrame, spark: SparkSession, job: str, table: str, columns: list[str],
                      run_dir: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of ``table`` partitioned by ``columns``; return the written table."""
    base = run_dir or new_run_dir(spark, job)
    path = f"{base}/{table}"
    write_partitions(df, path, tuple(columns))
    return spark.read.parquet(path)


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def reconcile_findings(current: DataFrame, previous: DataFrame | None, key: list[str], as_of) -> DataFrame:
    """Age the current findings against the previous findings table.

    Matched on every key column, NULLs equal. A lasting finding keeps its
    earliest ``date_added``; a new one gets ``as_of``. ``age`` is the number of
    days since ``date_added``; ``date_modified`` is ``as_of``. Findings that
    are no longer current are dropped. Running it twice with the same
    ``as_of`` gives the same rows.
    """
    as_of_date = F.lit(as_of).cast("date")
    cur = current.select(*key).distinct()
    if previous is None:
        added = cur.withColumn("date_added", as_of_date)
    else:
        prev = previous.groupBy(*key).agg(F.min("date_added").alias("prev_added"))
        joined = cur.join(prev, _null_safe_on(cur, prev, key), "left")
        added = joined.select(*[cur[k] for k in key],
                              F.coalesce(prev["prev_added"], as_of_date).alias("date_added"))
    return added.select(*key, "date_added", as_of_date.alias("date_modified"),
                        F.datediff(as_of_date, F.col("date_added")).cast("int").alias("age"))


def insert_new(existing: DataFrame | None, incoming: DataFrame, key: list[str], pk: str = "pk") -> DataFrame:
    """Append the keys of ``incoming`` not yet in ``existing`` under a surrogate key.

    The surrogate key is a 64-bit hash of the natural key, so it is the same
    for the same key in every run and on every executor. Nothing is updated or
    deleted.
    """
    new = incoming.select(*key).distinct()
    new = new.withColumn(pk, F.xxhash64(*[F.coalesce(F.col(k).cast("string"), F.lit("\u0000")) for k in key]))
    if existing is None:
        return new.select(pk, *key)
    fresh = new.join(existing.select(*key), _null_safe_on(new, existing, key), "left_anti")
    return existing.select(pk, *key).unionByName(fresh.select(pk, *key))
