"""Scoring texts with a hidden Markov language model trained on the whole corpus.

Hidden states stand for kinds of text (languages, registers, boilerplate).
A state emits symbols: each of the most frequent words, the end of the text,
or a class of rarer words, which share their last letters. Inside its class a
rare word has its smoothed corpus frequency. So the number of parameters is
fixed while every word of the corpus counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranscope.llm.common import text_slices, whole_text, written

FREQUENT_WORDS = 60_000
CLASSES = 1024
# The end of a text is counted like a word; no word is empty.
END = b""
# Symbols of a text that are worked on one after another in training.
PIECE = 1024
# State weights are brought back to a sum of one after so many symbols.
RESCALE = 6


def split_words(text: str) -> list[bytes]:
    """Words of a text in UTF-8, A to Z in lower case."""
    return text.encode().lower().split()


def word_class(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % CLASSES


def count_words(texts: DataFrame) -> DataFrame:
    """``word, class, n`` over the column ``text``, the end of each text included; counted per batch before the shuffle."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                texts = batch.column(0).slice(at, 2000).to_pylist()
                words = pa.array([w for t in texts for w in split_words(t)], pa.binary())
                counted = pc.value_counts(words)
                word = counted.field("values").to_pylist() + [END]
                n = np.append(counted.field("counts").to_numpy(), len(texts))
                yield pa.RecordBatch.from_arrays([pa.array(word, pa.binary()), pa.array([word_class(w) for w in word], pa.int32()),
                                                  pa.array(n, pa.int64())], ["word", "class", "n"])

    return texts.select("text").mapInArrow(run, "word binary, class int, n long").groupBy("word", "class").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Frequent words with their counts, and the smoothed size of each class of the others."""

    words: dict[bytes, int]
    counts: np.ndarray
    class_size: np.ndarray
    train_tokens: int
    distinct: int

    @property
    def symbols(self) -> int:
        return len(self.words) + CLASSES


def choose_vocabulary(counts: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """The vocabulary, and the rows of ``counts`` outside it.

    Words are frequent from the lowest count on that leaves at most
    ``FREQUENT_WORDS`` of them; that count is read off the histogram of counts.
    """
    histogram = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).toPandas().sort_values("n", ascending=False)
    fits = histogram["n"][histogram["words"].cumsum() <= FREQUENT_WORDS]
    least = int(fits.min()) if len(fits) else 1 << 62
    frequent = counts.filter((F.col("n") >= least) | (F.col("word") == F.lit(bytearray(END)))).toPandas()
    frequent = frequent.sort_values(["n", "word"], ascending=[False, True])
    words = {bytes(w): i for i, w in enumerate(frequent["word"])}
    words.setdefault(END, len(words))
    number = np.zeros(len(words), np.int64)
    number[:len(frequent)] = frequent["n"]
    rare = counts.filter((F.col("n") < least) & (F.col("word") != F.lit(bytearray(END))))
    size = np.ones(CLASSES)
    for row in rare.groupBy("class").agg(F.sum(F.col("n") + 1).alias("size")).collect():
        size[row["class"]] += row["size"]
    return Vocabulary(words, number, size, int((histogram["n"] * histogram["words"]).sum()), int(histogram["words"].sum())), rare


def encode_symbols(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``row, id, held_out, symbols, rare`` of each text: packed 16-bit symbols and the words outside the vocabulary."""
    id_type = texts.schema["id"].dataType.simpleString()
    first_class = len(vocabulary.words)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.words.get
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, symbols, rare = batch.slice(at, 500), [], []
                for text in part.column(2):
                    words = split_words(text.as_py())
                    coded = [number(w, -1) for w in words]
                    others = [w for w, c in zip(words, coded, strict=True) if c < 0] if -1 in coded else []
                    coded = np.array([*coded, vocabulary.words[END]], np.int64)
                    coded[coded < 0] = [first_class + word_class(w) for w in others]
                    symbols.append(coded.astype("<u2").tobytes())
                    rare.append(others)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(symbols, pa.binary()),
                                                  pa.array(rare, pa.list_(pa.binary()))], ["id", "held_out", "symbols", "rare"])

    return (texts.select("id", "held_out", "text").mapInArrow(run, f"id {id_type}, held_out boolean, symbols binary, rare array<binary>")
            .withColumn("row", F.monotonically_increasing_id()))


@dataclass
class HiddenMarkov:
    """``start`` (states), ``move`` (states x states) and ``emit`` (symbols x states) probabilities."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def log10_likelihood(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Exact log10 probability of whole sequences laid end to end, by the scaled forward recursion.

        All sequences advance together; the longest come first, so those
        still running are a prefix.
        """
        order = np.argsort(-sizes, kind="stable")
        at, size = (np.cumsum(sizes) - sizes)[order], sizes[order]
        running = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")
        score, state = np.zeros(len(sizes)), np.tile(self.start, (len(sizes), 1))
        for t, n in enumerate(running.tolist()):
            ahead = (state[:n] @ self.move if t else state) * self.emit[symbols[at[:n] + t]]
            scale = ahead.sum(axis=1)
            score[:n] += np.log10(scale)
            state = ahead / scale[:, None]
        out = np.empty(len(sizes))
        out[order] = score
        return out

    def expected_counts(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions (symbols x states) of whole texts, none of them empty.

        Long texts are cut into pieces that are worked on side by side. What
        lies before and after a piece reaches it exactly, as the state it is
        entered with and the weight of each state at its end.
        """
        # Only the ratios between states matter for a symbol; their sum of one keeps numbers large enough to rescale every few steps.
        emit, move = (self.emit / self.emit.sum(axis=1, keepdims=True)).astype(np.float32), self.move.astype(np.float32)
        symbols = np.concatenate(texts)
        sizes = np.array([len(t) for t in texts])
        number = -(-sizes // PIECE)
        last = np.zeros(number.sum(), bool)
        last[np.cumsum(number) - 1] = True
        first = np.roll(last, 1)
        within = np.arange(len(last)) - np.repeat(np.cumsum(number) - number, number)
        at = np.repeat(np.cumsum(sizes) - sizes, number) + within * PIECE
        size = np.minimum(np.repeat(sizes, number) - within * PIECE, PIECE)

        before = np.tile(self.start.astype(np.float32), (len(at), 1))
        after = np.ones_like(before)
        cut = np.nonzero(~(first & last))[0]
        through = dict(zip(cut.tolist(), transfer(emit, move, symbols, at[cut], size[cut], first[cut]), strict=True)) if len(cut) else {}
        for j in np.nonzero(~first)[0].tolist():
            state = before[j - 1] @ through[j - 1]
            before[j] = state / state.sum()
        for j in np.nonzero(~last)[0][::-1].tolist():
            weight = through[j + 1] @ after[j + 1]
            after[j] = weight / weight.sum()

        totals = [np.zeros(len(self.start)), np.zeros(self.move.shape), np.zeros(self.emit.shape)]
        for part in (slice(p, p + 512) for p in range(0, len(at), 512)):
            for total, found in zip(totals, piece_counts(emit, move, symbols, at[part], size[part], first[part], before[part], after[part]), strict=True):
                total += found
        return totals[0], totals[1] * self.move, totals[2]


def transfer(emit: np.ndarray, move: np.ndarray, symbols: np.ndarray, at: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per piece, how likely it leads from each state before it to each state at its end, up to a factor."""
    order, running, seen = side_by_side(symbols, at, size)
    # Nothing moves before the first symbol of a text.
    through, done = np.where(first[order][:, None, None], np.eye(len(move), dtype=np.float32), move), 0
    for t, n in enumerate(running):
        ahead = (through[:n].reshape(-1, len(move)) @ move).reshape(n, *move.shape) if t else through[:n]
        np.multiply(ahead, emit[seen[done:done + n]][:, None], out=through[:n])
        if t % RESCALE == 0:
            through[:n] /= through[:n].sum(axis=(1, 2), keepdims=True)
        done += n
    return (through / through.sum(axis=(1, 2), keepdims=True))[np.argsort(order)]


def piece_counts(emit: np.ndarray, move: np.ndarray, symbols: np.ndarray, at: np.ndarray, size: np.ndarray, first: np.ndarray,
                 before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves (still without their probabilities) and emissions of pieces."""
    order, running, seen = side_by_side(symbols, at, size)
    first, before, behind, symbol_count = first[order], before[order], after[order], len(emit)
    emit = emit[seen]
    begin = np.cumsum([0, *running]).tolist()
    ahead, scales = np.empty_like(emit), {}
    state = np.where(first[:, None], before, before @ move)
    for t, n in enumerate(running):
        here = ahead[begin[t]:begin[t + 1]]
        np.multiply(state[:n] @ move if t else state, emit[begin[t]:begin[t + 1]], out=here)
        if t % RESCALE == 0:
            scales[t] = here.sum(axis=1, keepdims=True)
            here /= scales[t]
        state = here
    behind /= (ahead[np.array(begin)[size[order] - 1] + np.arange(len(order))] * behind).sum(axis=1, keepdims=True)
    moves = np.zeros(move.shape)
    for t in range(len(running) - 1, -1, -1):
        n, here = running[t], slice(begin[t], begin[t + 1])
        arriving = behind[:n] * emit[here]
        if t in scales:
            arriving /= scales[t]
        ahead[here] *= behind[:n]
        if t:
            moves += ahead[begin[t - 1]:begin[t - 1] + n].T @ arriving
            np.matmul(arriving, move.T, out=behind[:n])
        else:
            moves += before[~first].T @ arriving[~first]
    emitted = np.stack([np.bincount(seen, weights=ahead[:, k], minlength=symbol_count) for k in range(len(move))], axis=1)
    return ahead[:len(order)][first].sum(axis=0, dtype=np.float64), moves, emitted


def side_by_side(symbols: np.ndarray, at: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, list[int], np.ndarray]:
    """An order of pieces, longest first, how many of them reach each step, and their symbols step by step."""
    order = np.argsort(-size, kind="stable")
    running = np.searchsorted(-size[order], -np.arange(size.max()), side="left").tolist()
    return order, running, np.concatenate([symbols[at[order[:n]] + t] for t, n in enumerate(running)])


def sum_over_texts(training: DataFrame, count: Callable[[list[np.ndarray]], np.ndarray], rows: int, columns: int) -> np.ndarray:
    """The sum of ``count(texts)``, a ``rows`` x ``columns`` matrix, over all texts of ``training``.

    Every task adds up its own texts and Spark the tasks' rows, so only one matrix comes to the driver.
    """
    names = [f"s{k}" for k in range(columns)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rows, columns))
        for batch in batches:
            for part in text_slices(batch, 0, 1_000_000):
                total += count([np.frombuffer(row, "<u2").astype(np.int64) for row in part.column(0).to_pylist()])
        used = np.nonzero(total.any(axis=1))[0]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *map(pa.array, total[used].T.copy())], ["row", *names])

    sums = (training.select("symbols").mapInArrow(run, "row int, " + ", ".join(f"{c} double" for c in names))
            .groupBy("row").agg(*[F.sum(c).alias(c) for c in names]).toPandas().set_index("row"))
    return sums.reindex(np.arange(rows), fill_value=0.0)[names].to_numpy()


def first_model(training: DataFrame, frequencies: np.ndarray, states: int, rounds: int = 2) -> HiddenMarkov:
    """Starting point: states from groups of all training texts with similar words.

    One group with the corpus ``frequencies`` is split again and again. Each
    half prefers other words at first, and ``rounds`` over all texts then
    move every text to the group that its words are likeliest in.
    """
    whole = frequencies / frequencies.sum()
    lean = np.random.default_rng(1).choice([-0.2, 0.2], len(whole))
    groups = whole[:, None]
    while groups.shape[1] < states:
        split = groups[:, :states - groups.shape[1]]
        groups = np.concatenate([groups * (1 + lean[:, None]), split * (1 - lean[:, None])], axis=1)
        for _ in range(rounds):
            likely = np.log(groups / groups.sum(axis=0)).astype(np.float32)

            def count(texts: list[np.ndarray], likely: np.ndarray = likely) -> np.ndarray:
                sizes, symbols = np.array([len(t) for t in texts]), np.concatenate(texts)
                best = np.add.reduceat(likely[symbols], np.cumsum(sizes) - sizes).argmax(axis=1)
                return np.bincount(symbols * likely.shape[1] + np.repeat(best, sizes), minlength=likely.size).reshape(likely.shape)

            groups = sum_over_texts(training, count, *likely.shape) + 100 * whole[:, None]
    move = np.full((states, states), 0.05 / states) + 0.95 * np.eye(states)
    return HiddenMarkov(np.full(states, 1 / states), move, groups / groups.sum(axis=0))


def baum_welch(training: DataFrame, model: HiddenMarkov, rounds: int) -> HiddenMarkov:
    """``rounds`` of re-estimation, each over all training texts, from their first symbol to their last."""
    states, symbols = len(model.start), len(model.emit)
    for _ in range(rounds):
        def count(texts: list[np.ndarray], model: HiddenMarkov = model) -> np.ndarray:
            starts, moves, emitted = model.expected_counts(texts)
            return np.concatenate([emitted, moves, starts[None]])

        sums = sum_over_texts(training, count, symbols + states + 1, states)
        if not sums.any():
            return model
        emitted, moves, starts = sums[:symbols], sums[symbols:-1] + 1e-3, sums[-1] + 1e-3
        # A state keeps a small share of the corpus-wide frequencies, so no symbol is impossible in it.
        whole = emitted.sum(axis=1) + 0.1
        emit = emitted + 0.02 * emitted.sum(axis=0) * (whole / whole.sum())[:, None] + 1e-6
        model = HiddenMarkov(starts / starts.sum(), moves / moves.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                states: int = 8, rounds: int = 5) -> DataFrame:
    """Score every whole text with a model learned from the texts that are not ``held_out``.

    Returns ``id_col, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. ``n_known`` tokens occur in the training texts, which have
    ``train_tokens``; ``base_score`` is the log10 probability under smoothed
    word frequencies, ``score`` under the hidden Markov model. Null and empty
    texts consist of their end. A word that training lacks has the probability
    of one more word of its class. Without training texts all words are such.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), whole_text(text_col).alias("text"))
    counts = written(count_words(texts.filter("not held_out")), "word_counts")
    vocabulary, rare_counts = choose_vocabulary(counts)
    coded = written(encode_symbols(texts, vocabulary), "text_symbols")
    training = coded.filter("not held_out")
    frequencies = np.concatenate([vocabulary.counts + 0.1, vocabulary.class_size])
    model = baum_welch(training, first_model(training, frequencies, states), rounds)

    # Counts of rare words come by a join; none of them is frequent enough to be a hot key.
    rare = (coded.select("row", F.explode("rare").alias("word")).join(rare_counts.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_log"), F.count("n").alias("rare_known")))
    id_type = coded.schema["id"].dataType.simpleString()
    frequent = len(vocabulary.words)
    # Per symbol: log10(count + 1) of frequent words, and what a rare word's own count is divided by.
    own_log = np.concatenate([np.log10(vocabulary.counts + 1), np.zeros(CLASSES)])
    class_log = np.concatenate([np.zeros(frequent), np.log10(vocabulary.class_size)])
    known = np.concatenate([vocabulary.counts > 0, np.zeros(CLASSES, bool)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                packed = part.column(3).to_pylist()
                sizes = np.array([len(p) // 2 for p in packed], np.int64)
                symbols = np.frombuffer(b"".join(packed), "<u2").astype(np.int64)
                starts = np.cumsum(sizes) - sizes
                sums = [np.add.reduceat(x[symbols], starts) for x in (known.astype(np.int64), own_log, class_log)]
                score = model.log10_likelihood(symbols, sizes) - sums[2]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], *map(pa.array, (sizes, sums[0], sums[1], score))],
                                                 ["row", "id", "held_out", "n_tokens", "known", "own_log", "score"])

    scored = coded.select("row", "id", "held_out", "symbols").mapInArrow(
        run, f"row long, id {id_type}, held_out boolean, n_tokens long, known long, own_log double, score double")
    smoothed = float(np.log10(vocabulary.train_tokens + vocabulary.distinct + 1))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.train_tokens).cast("long").alias("train_tokens"),
        (F.col("own_log") + rare_log - F.col("n_tokens") * smoothed).alias("base_score"), (F.col("score") + rare_log).alias("score"))
