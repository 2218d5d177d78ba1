"""Toxicity by a classifier chain: categories are predicted one after another.

Each category has a linear model over the terms of a text. Later models also
see the probabilities of the earlier categories. They are trained with
out-of-fold predictions of those, which are as uncertain as the ones they
meet on new texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranscope.llm.common import MEMO_LENGTH, held, split_by_match, whole_text, written

LETTERS = re.compile(r"[^\W\d_]+")
MEMO_ENTRIES = 1 << 18


def word_terms(word: str) -> list[str]:
    """Terms of one lower-case word: each run of letters, its first four and five letters, and the marks around it."""
    terms = []
    for letters in LETTERS.findall(word):
        terms += [letters, *(letters[:n] + "-" for n in (4, 5) if len(letters) > n)]
    marks = LETTERS.sub("", word)
    return [*terms, marks] if marks else terms


class TermFinder:
    """Terms (or their numbers in a vocabulary) of whole texts, worked out once per distinct word."""

    def __init__(self, vocabulary: dict[str, int] | None = None):
        self.vocabulary, self.known = vocabulary, {}

    def _word(self, word: str) -> tuple:
        terms = word_terms(word)
        if self.vocabulary is not None:
            terms = [self.vocabulary[t] for t in terms if t in self.vocabulary]
        if len(self.known) >= MEMO_ENTRIES:
            self.known.clear()
        if len(word) <= MEMO_LENGTH:
            self.known[word] = tuple(terms)
        return tuple(terms)

    def __call__(self, text: str) -> set:
        found: set = set()
        for word in set(text.lower().split()):
            terms = self.known.get(word)
            if terms is None:
                terms = self._word(word)
            if terms:
                found.update(terms)
        return found


def term_finder(vocabulary: dict[str, int]) -> TermFinder:
    """The finder of a vocabulary, built once per Python worker."""
    return held(("terms", *vocabulary.items()), lambda: TermFinder(vocabulary))


@dataclass
class Chain:
    """Linear models in prediction order; weights: terms, then earlier categories' probabilities, then the constant."""

    categories: list[str]
    vocabulary: dict[str, int]
    weights: list[np.ndarray]

    def predict(self, found: list[np.ndarray]) -> np.ndarray:
        """Probabilities, one row per text and one column per category."""
        n = len(self.vocabulary)
        out = np.zeros((len(found), len(self.categories)))
        row = np.repeat(np.arange(len(found)), [len(f) for f in found])
        term = np.concatenate([np.zeros(0, np.int64), *found]).astype(np.int64)
        for k, w in enumerate(self.weights):
            score = np.bincount(row, weights=w[term], minlength=len(found)) + out[:, :k] @ w[n:n + k] + w[-1]
            out[:, k] = 1 / (1 + np.exp(-score))
        return out


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Logistic regression by Newton steps; the last column of ``x`` is the constant and bears no penalty."""
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None].astype(x.dtype)).T @ x + np.diag(ridge), slope)
        w = w - step
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit_chain(found: list[np.ndarray], labels: dict[str, np.ndarray], vocabulary: dict[str, int], folds: int = 3) -> Chain:
    """Train the models in the order of ``labels``."""
    n, size = len(vocabulary), len(found)
    x = np.zeros((size, n), np.float32)
    for i, terms in enumerate(found):
        x[i, terms] = 1
    constant = np.ones((size, 1), np.float32)
    fold = np.arange(size) % folds
    earlier, weights = np.zeros((size, 0), np.float32), []
    for k, y in enumerate(labels.values()):
        seen = np.hstack([x, earlier, constant])
        weights.append(fit_linear(seen, y))
        if k + 1 < len(labels):
            out_of_fold = np.zeros(size, np.float32)
            for f in range(folds):
                w = fit_linear(seen[fold != f], y[fold != f])
                out_of_fold[fold == f] = 1 / (1 + np.exp(-seen[fold == f] @ w))
            earlier = np.hstack([earlier, out_of_fold[:, None]])
    return Chain(list(labels), vocabulary, weights)


def learn_chain(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id", text_col: str = "text",
                max_labelled: int = 15_000, terms_per_category: int = 400) -> Chain:
    """Fit the chain on at most ``max_labelled`` labelled texts, chosen by a hash of their id.

    ``labels`` has ``id_col`` and a 0/1 column per category; rows with a null
    label don't count, and of several labels of one id the highest does. Each
    category contributes the terms whose presence tells most about it.
    """
    chosen = (labels.dropna(subset=[id_col, *categories]).groupBy(id_col).agg(*[F.max(c).cast("int").alias(c) for c in categories])
              .orderBy(F.xxhash64(id_col), id_col).limit(max_labelled))
    # A bounded number of ids: sent to every task, so the texts stay where they are.
    labelled = (docs.select(F.col(id_col).alias("__id"), whole_text(text_col).alias("__text"))
                .join(F.broadcast(chosen), F.col("__id") == F.col(id_col)).select("__id", "__text", *categories))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, total, positive = TermFinder(), Counter(), [Counter() for _ in categories]
        for batch in batches:
            flags = [batch.column(2 + k).to_pylist() for k in range(len(categories))]
            for i, text in enumerate(batch.column(1)):
                terms = finder(text.as_py())
                total.update(terms)
                total[""] += 1
                for k, c in enumerate(positive):
                    if flags[k][i]:
                        c.update(terms)
                        c[""] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64()),
             pa.array([[c[t] for c in positive] for t in total], pa.list_(pa.int64()))], ["term", "n", "positive"])

    # The empty term counts the texts.
    counts = labelled.mapInArrow(count, "term string, n long, positive array<long>").groupBy("term").agg(
        F.sum("n").alias("n"), *[F.sum(F.col("positive")[k]).alias(f"p{k}") for k in range(len(categories))])
    counts = written(counts.filter("n >= 5 or term = ''"), "term_counts")
    texts = counts.filter("term = ''").first()
    vocabulary: dict[str, int] = {}
    for k in range(len(categories) if texts else 0):
        expected = F.col("n") * F.lit(texts[f"p{k}"] / texts["n"])
        told = F.pow(F.col(f"p{k}") - expected, 2) / (expected * (1 - F.col("n") / F.lit(texts["n"] + 1.0)) + 1)
        for row in counts.filter("term <> ''").orderBy(F.desc(told), "term").limit(terms_per_category).select("term").collect():
            vocabulary.setdefault(row["term"], len(vocabulary))

    rows = find_terms(labelled, vocabulary, ["__id", *categories]).orderBy(F.xxhash64("__id"), "__id", "terms").toPandas()
    return fit_chain([np.asarray(t, np.int64) for t in rows["terms"]],
                     {c: rows[c].to_numpy(np.float64) for c in categories}, vocabulary)


def find_terms(texts: DataFrame, vocabulary: dict[str, int], keep: list[str]) -> DataFrame:
    """``keep`` columns and the numbers of the vocabulary terms in ``__text``."""
    schema = ", ".join(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in keep) + ", terms array<int>"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = term_finder(vocabulary)
        for batch in batches:
            terms = [sorted(finder(t.as_py())) for t in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(terms, pa.list_(pa.int32()))], [*keep, "terms"])

    return texts.select(*keep, "__text").mapInArrow(run, schema)


def toxicity(docs: DataFrame, chain: Chain, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``id_col``, a probability per category (``p_<category>``) and ``toxic`` for every row of ``docs``.

    ``toxic`` is the last category's verdict. Null and empty texts have no
    terms and get the chain's base rates.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    names = [f"p_{c}" for c in chain.categories]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = term_finder(chain.vocabulary)
        for batch in batches:
            p = chain.predict([np.fromiter(finder(t.as_py()), np.int64) for t in batch.column(1)])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, p.T.copy())], ["id", *names])

    return (docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
            .mapInArrow(run, f"id {id_type}, " + ", ".join(f"`{n}` double" for n in names))
            .withColumnRenamed("id", id_col).withColumn("toxic", F.col(names[-1]) >= threshold))


def drop_toxic(docs: DataFrame, chain: Chain, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text the last category's model rejects, all columns as they were."""
    text_hash = F.unhex(F.md5(whole_text(text_col).cast("binary")))
    keyed = docs.withColumn("__text_hash", text_hash)
    judged = toxicity(keyed.select("__text_hash", F.col(text_col).alias("text")), chain, "__text_hash", "text", threshold)
    rejected = written(judged.filter("toxic").select("__text_hash").distinct(), "rejected_texts")
    found, others = split_by_match(keyed, ["__text_hash"], rejected)
    return others.union(found.join(rejected, "__text_hash", "left_anti").select(others.columns)).drop("__text_hash")
