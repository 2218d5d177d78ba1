"""Exact token counts for every context limit, from one histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ranscope.llm.common import whole_text, written
from ranscope.llm.token_files import piece_tokenizer, text_groups

# Lengths of one band are summed by one task; the sums of all bands are few.
BAND = 1024


def token_lengths(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``n_tokens``: encoded length of every whole text (null and empty: 0)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = piece_tokenizer(tokenizer)
        for batch in batches:
            sizes = [len(ids) // 4 for texts in text_groups(batch.column(0)) for ids in own.encode_batch(texts)]
            yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64())], ["n_tokens"])

    return docs.select(whole_text(text_col).alias("text")).mapInArrow(run, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per occurring length ``L``, exact for the context limit ``L``.

    ``documents`` and ``tokens`` have that length; ``documents_longer`` and
    ``tokens_longer`` are longer (suffix sums); ``truncated_tokens`` is what
    stays when every document is cut to ``L`` tokens, ``lost_tokens`` what goes;
    ``quantile`` is the share of documents no longer than ``L``. For a limit
    between two lengths the row of the smaller one gives the longer documents:
    truncated = truncated_tokens + documents_longer * (limit - L). An empty
    table gives no rows.
    """
    histogram = written(lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))
                        .withColumns({"tokens": F.col("n_tokens") * F.col("documents"),
                                      "band": F.floor(F.col("n_tokens") / BAND)}), "length_histogram")
    above = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = histogram.groupBy("band").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "band", F.coalesce(F.sum("d").over(above), F.lit(0)).alias("documents_above"),
        F.coalesce(F.sum("t").over(above), F.lit(0)).alias("tokens_above"))
    total = histogram.agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).first()
    longer = Window.partitionBy("band").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    lost = F.col("tokens_longer") - F.col("documents_longer") * F.col("n_tokens")
    return (histogram.join(bands, "band").select(
        "n_tokens", "documents", "tokens",
        (F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("documents_above")).alias("documents_longer"),
        (F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("tokens_above")).alias("tokens_longer"))
        .withColumns({"truncated_tokens": F.lit(total["t"] or 0) - lost, "lost_tokens": lost,
                      "quantile": 1 - F.col("documents_longer") / F.lit(float(total["d"] or 1))}))
