"""Exact duplicates by 128-bit content hash, with the bytes compared inside each hash group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranscope.llm.common import BLANKS, keep_rows, whole_text, written


def md5_bytes(text: Column) -> Column:
    """The 128-bit content hash."""
    return F.unhex(F.md5(text.cast("binary")))


def _content(text: str) -> Column:
    """The text without its blanks: texts that differ only in white space are copies."""
    return F.translate(whole_text(text), BLANKS, "")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 content_hash: Callable[[Column], Column] = md5_bytes) -> DataFrame:
    """One row per row of ``docs``: ``id_col, keep_id, group_size, kept, text_sha256``.

    Of equal texts the one with the most code points stays, then the smallest
    id (a null id comes last). Null counts as the empty text, and all empty
    texts are copies of each other. A row repeated with the same id belongs to
    its own group: each repeat has ``keep_id`` equal to its id and is ``kept``.

    Hashes of all rows are grouped first; only texts whose hash occurs twice
    are then grouped by their bytes, combined before the shuffle, so thousands
    of copies of one text reach a reducer as one row per map task.
    """
    content = _content(text_col)
    hashed = written(docs.select(
        F.col(id_col).alias("id"), F.length(whole_text(text_col)).cast("long").alias("n_chars"),
        content_hash(content).alias("hash"), F.sha2(content.cast("binary"), 256).alias("text_sha256")), "content_hashes")
    shared = written(hashed.groupBy("hash").count().filter("count > 1").select("hash"), "shared_hashes")

    compared = (docs.select(F.col(id_col).alias("id"), F.length(whole_text(text_col)).cast("long").alias("n_chars"),
                            content_hash(content).alias("hash"), content.alias("content"))
                .join(shared, "hash", "left_semi")
                .groupBy("hash", "content")
                .agg(F.count(F.lit(1)).alias("group_size"),
                     F.min(F.struct((-F.col("n_chars")).alias("order"), F.col("id").isNull().alias("no_id"), "id")).alias("first")))
    groups = written(compared.select("hash", F.sha2(F.col("content").cast("binary"), 256).alias("text_sha256"),
                                     "group_size", F.col("first.id").alias("keep_id")), "content_groups")
    return hashed.join(groups, ["hash", "text_sha256"], "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("group_size").isNull() | F.col("keep_id").eqNullSafe(F.col("id"))).alias("kept"),
        "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    verdicts = exact_copies(docs, id_col, text_col).select(F.col(id_col).alias("id"), F.col("text_sha256").alias("key"), "kept")
    return keep_rows(docs, F.sha2(_content(text_col).cast("binary"), 256), verdicts, id_col)
