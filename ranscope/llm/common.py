"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranscope.operators.snapshot import DIGESTS_SENT
from ranscope.session import new_run_dir

# The characters that separate words: blank, tab, line feed, vertical tab,
# form feed and carriage return. Python's bytes.split() splits at the same six.
BLANKS = " \t\n\x0b\x0c\r"
# Longer strings aren't remembered by the workers: they rarely come again and would fill the memory.
MEMO_LENGTH = 64
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def whole_text(text: str | Column = "text") -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def written(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage: what was computed survives lost executors and is not
    computed again by later steps.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_held: dict = {}


def held(key: Hashable, make: Callable):
    """What ``make`` returns, built once per Python worker and kept while its tasks ask for the same ``key``.

    Workers outlive the jobs they were started for. One that turns to another
    job lets go of what it held, so that the tables of several jobs don't add up.
    """
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def mix(x: np.ndarray) -> np.ndarray:
    """Finaliser that spreads 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: int, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about ``size`` bytes of text, at least one row each."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size)))
        yield batch.slice(at, end - at)
        at = end


def split_by_match(rows: DataFrame, columns: list[str], listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that may have the same values in ``columns`` as a row of ``listed``, and rows that surely don't.

    Texts are wide, so they stay where they are: up to ``DIGESTS_SENT`` digests
    of the listed rows are sent to all tasks, whatever size Spark sends on its
    own; with more, Spark picks the join. Digests may agree by chance: compare
    the first part in full. ``listed`` has just the compared columns, in the same order.
    """
    digests = listed.select(F.xxhash64(*listed.columns).alias("__digest")).distinct()
    if listed.count() <= DIGESTS_SENT:
        digests = F.broadcast(digests)
    marked = rows.withColumn("__digest", F.xxhash64(*columns))
    return tuple(marked.join(digests, "__digest", how).select(*rows.columns) for how in ("left_semi", "left_anti"))


def keep_rows(docs: DataFrame, key: Column, verdicts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that ``verdicts`` (``id, key, kept``, one row per row of ``docs``) keeps, one of each repeated one.

    Only ids and keys are compared. Texts stay where they are, except those of
    rows to drop and of rows that occur several times.
    """
    named = written(verdicts.groupBy("id", "key").agg(F.max("kept").alias("__kept"), F.count(F.lit(1)).alias("n"))
                    .filter("not __kept or n > 1").select(F.col("id").alias("__id"), F.col("key").alias("__named"), "__kept"), "dropped_rows")
    found, others = split_by_match(docs.withColumn("__key", key), [id_col, "__key"], named.select("__id", "__named"))
    same = F.col(id_col).eqNullSafe(F.col("__id")) & (F.col("__key") == F.col("__named"))
    # Rows that aren't named occur once, so only repeated ones are made single.
    kept = found.join(named, same, "left").filter("__kept is null or __kept").dropDuplicates([id_col, "__key"])
    return others.union(kept.select(others.columns)).drop("__key")
