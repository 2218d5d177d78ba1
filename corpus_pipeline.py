"""From raw documents to token ids for language-model training.

Each stage takes the documents that the one before kept and returns those it
keeps, with the same columns; the last one returns token ids. ``run`` writes
every stage's result before the next begins, so a restart or a lost executor
costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranscope.llm.bpe import default_tokenizer, encode_documents
from ranscope.llm.common import written
from ranscope.llm.exact_dedup import drop_exact_copies
from ranscope.llm.jobs import toxicity_chain
from ranscope.llm.near_duplicates import drop_near_duplicates
from ranscope.llm.source_mixing import mix_sources
from ranscope.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain accepts."""
    return drop_toxic(docs, toxicity_chain(spark, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of documents that differ in white space at most."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each class of near-duplicate documents."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of small sources repeated up to twice, in the order to train in."""
    return mix_sources(docs).orderBy("mix_order", "doc_id").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Word-piece ids of every document."""
    return encode_documents(docs, default_tokenizer("word_bpe_49k.json")).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
