"""Quality filtering by learned decision lists over text statistics.

Sequential covering finds rules for poor texts one after another: a rule is
grown on part of the labelled texts by adding the threshold that gains most,
then pruned on the others, and what it covers is set aside. The list is
emitted as Spark conditional expressions, which people can read and edit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranscope.llm.common import BLANKS, whole_text, written

SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words")
# What the rules may test, from the counts; shares are 0 for texts without words.
MEASURES = {
    "n_words": "cast(n_words as double)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "variety": "n_distinct_words / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


def repeated_words(words: list[int], distinct: int) -> int:
    """Words inside three-word windows that occur twice or more, the first occurrence included."""
    if len(words) < 3:
        return 0
    w = np.array(words, np.int64)
    pair = w[:-1] * distinct + w[1:]
    if distinct >= 1 << 21:
        pair = np.unique(pair, return_inverse=True)[1]
    _, which, times = np.unique(pair[:-1] * distinct + w[2:], return_inverse=True, return_counts=True)
    again = times[which] > 1
    covered = np.zeros(len(w), bool)
    for k in range(3):
        covered[k:len(w) - 2 + k] |= again
    return int(covered.sum())


def count_text(text: str) -> tuple[int, ...]:
    """``COUNTS`` of one whole text; lines count when they hold a word."""
    numbers: dict[bytes, int] = {}
    words = [numbers.setdefault(w, len(numbers)) for w in text.encode().split()]
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeated_words(words, len(numbers)), len(numbers))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``COUNTS`` of every whole text; null and empty texts count 0."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([count_text(t.as_py()) for t in batch.column(1)], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, counts.T.copy())], ["id", *COUNTS])

    return (docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
            .mapInArrow(run, f"id {id_type}, " + ", ".join(f"{c} long" for c in COUNTS)).withColumnRenamed("id", id_col))


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return x[self.measure] > self.threshold if self.above else x[self.measure] <= self.threshold

    def __str__(self) -> str:
        return f"{MEASURES[self.measure]} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def _covers(rule: Iterable[Condition], x: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for condition in rule:
        rows = rows & condition.holds(x)
    return rows


def _grow(x: dict[str, np.ndarray], poor: np.ndarray, rows: np.ndarray, cuts: dict[str, np.ndarray]) -> list[Condition]:
    """Add the condition with the highest information gain until only poor texts are covered."""
    rule: list[Condition] = []
    while (rows & ~poor).any() and len(rule) < 5:
        p, n = (rows & poor).sum(), rows.sum()
        best, gain = None, 1e-9
        for measure, points in cuts.items():
            # Poor and all covered texts up to each cut point.
            cell = np.searchsorted(points, x[measure][rows], side="left")
            n_low = np.cumsum(np.bincount(cell, minlength=len(points) + 1))[:-1]
            p_low = np.cumsum(np.bincount(cell, weights=poor[rows], minlength=len(points) + 1))[:-1]
            for above, pp, nn in ((False, p_low, n_low), (True, p - p_low, n - n_low)):
                with np.errstate(divide="ignore", invalid="ignore"):
                    gains = np.where(pp > 0, pp * (np.log2(pp / nn) - np.log2(p / n)), 0)
                if len(gains) and gains.max() > gain:
                    gain, best = gains.max(), Condition(measure, above, float(points[gains.argmax()]))
        if best is None:
            break
        # Put the threshold halfway to the next value, not on one that occurs.
        higher = x[best.measure][rows & (x[best.measure] > best.threshold)]
        best = Condition(best.measure, best.above, float(best.threshold + higher.min(initial=np.inf)) / 2
                         if len(higher) else best.threshold)
        rule.append(best)
        rows = rows & best.holds(x)
    return rule


def learn_rules(x: dict[str, np.ndarray], poor: np.ndarray, max_rules: int = 12, precision: float = 0.8, seed: int = 5) -> list[Rule]:
    """Ordered rules for poor texts.

    Learning stops when a pruned rule is right for fewer than ``precision`` of
    the texts it covers among those it was not grown on. Without poor texts,
    or with poor texts only, there are no rules.
    """
    if not poor.any() or poor.all():
        return []
    cuts = {m: np.unique(np.quantile(v, np.linspace(0, 1, 101))) for m, v in x.items()}
    left, rules = np.ones(len(poor), bool), []
    rng = np.random.default_rng(seed)
    while len(rules) < max_rules and (left & poor).any():
        growing = rng.random(len(poor)) < 2 / 3
        rule = _grow(x, poor, left & growing, cuts)
        # Prune from the end: the shortest start with the best balance of poor and good texts.
        best, value = (), 0.0
        for size in range(1, len(rule) + 1):
            covered = _covers(rule[:size], x, left & ~growing)
            p, n = (covered & poor).sum(), (covered & ~poor).sum()
            if p and p / (p + n) >= precision and (p - n) / (p + n) > value:
                best, value = tuple(rule[:size]), (p - n) / (p + n)
        if not best:
            break
        rules.append(best)
        left &= ~_covers(best, x, left)
    return rules


def rules_expression(rules: list[Rule]) -> Column:
    """Number of the first rule that covers a text, 0 for none, as one conditional expression."""
    verdict = F
    for number, rule in enumerate(rules, 1):
        verdict = verdict.when(F.expr(" and ".join(f"({c})" for c in rule)), number)
    return verdict.otherwise(0) if rules else F.lit(0)


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  max_labelled: int = 40_000) -> DataFrame:
    """``id_col``, ``COUNTS``, ``base_failed``, ``rule`` and ``kept`` for every row of ``docs``.

    ``labels`` has ``id_col`` and ``quality`` (0: poor, 1: good); null labels
    don't count, and of several labels of one id the lowest does. The list is
    learned from at most ``max_labelled`` labelled texts, chosen by a hash of
    their id. ``base_failed``: fewer than 50 words, or more than half of them
    in repeated windows. ``rule`` is the number of the learned rule that
    rejects the text, 0 for none. Without labels only the base applies.
    """
    statistics = written(text_statistics(docs, id_col, text_col), "text_statistics")
    labelled = (labels.filter("quality is not null").groupBy(id_col).agg(F.min("quality").alias("__quality"))
                .orderBy(F.xxhash64(id_col), id_col).limit(max_labelled))
    sample = (statistics.join(labelled, id_col).select("__quality", *[F.expr(e).alias(m) for m, e in MEASURES.items()])
              .orderBy("__quality", *MEASURES).toPandas())
    rules = learn_rules({m: sample[m].to_numpy(np.float64) for m in MEASURES}, sample["__quality"].to_numpy() == 0)
    return (statistics.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
            .withColumn("rule", rules_expression(rules))
            .withColumn("kept", F.expr("not base_failed and rule = 0")))
