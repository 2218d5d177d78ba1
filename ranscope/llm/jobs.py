"""Text jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source) and ``labels``
(doc_id, quality, toxic) as Parquet. Tokenizer files are found in the folder
named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranscope.llm import bpe, centroids, exact_dedup, length_histogram, merkle, passages, source_mixing, token_files
from ranscope.llm.hidden_markov import score_texts
from ranscope.llm.near_duplicates import near_duplicate_classes
from ranscope.llm.quality_rules import judge_quality
from ranscope.llm.toxicity import Chain, learn_chain, toxicity


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are equal up to white space, and which one of each group stays."""
    return exact_dedup.exact_copies(_documents(spark, folder))


def context_limit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, tokens and truncated tokens for every context limit."""
    lengths = length_histogram.token_lengths(_documents(spark, folder), bpe.default_tokenizer("byte_bpe_50k.json"))
    return length_histogram.length_histogram(lengths)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The training order of all documents after flattening the source shares."""
    mixed = source_mixing.mix_sources(_documents(spark, folder).select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "mix_epoch", "mix_block", "mix_order")


def word_piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's word-piece ids and of the text decoded from them."""
    return bpe.round_trip_digests(_documents(spark, folder), bpe.default_tokenizer("word_bpe_49k.json"))


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compact token files and checksum what is read back."""
    path = token_files.write_token_files(_documents(spark, folder), bpe.default_tokenizer("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).withColumnRenamed("id", "doc_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicate texts each document belongs to, and which one stays."""
    return near_duplicate_classes(_documents(spark, folder)).drop("text_key", "class_key")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of all documents and whether the learned rules keep them."""
    verdicts = judge_quality(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def toxicity_chain(spark: SparkSession, folder: str) -> Chain:
    """The chain for the categories of the labels table: poor texts first, then toxic ones."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")
    return learn_chain(_documents(spark, folder), labels, ["poor", "toxic"])


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is poor and toxic, and the verdict."""
    return toxicity(_documents(spark, folder), toxicity_chain(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; one in seven, chosen by a checksum of its id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(_documents(spark, folder), held_out)


def manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle manifest of all documents, and which rows it finds changed.

    For the check, texts of one document in three (by a checksum of its id)
    are put in lower case after the manifest was made.
    """
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return merkle.tamper_check(_documents(spark, folder), ["doc_id", "source", "lang", "n_chars", "text"], "lang", "doc_id", changed)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding of 64 finite components among 40, and how far it lies from the centroid."""
    vectors = centroids.whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding", size=64, scale=256)
    found = centroids.cluster_vectors(vectors, size=64, k=40, order=centroids.first_by_digest(2))
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                        centroids.centroid_digest().alias("centroid_sha256"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of earlier ones, and a digest of the others."""
    return passages.cut_repeats(_documents(spark, folder)).select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
