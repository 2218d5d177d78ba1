"""Passages that occur earlier in the corpus, found with suffix automata and cut out of the texts.

A window is a fixed number of consecutive words. A word goes if it lies in a
window that also starts at an earlier place. Comparing all texts with all
texts is avoided by anchors: of the short word sequences inside a window, the
one with the smallest hash. Equal windows have equal anchors, so

1. only windows whose anchor occurs at several places are looked at;
2. for each anchor, the words around its first place are the reference. They
   are dealt into shards of bounded size, each with its suffix automaton, and
   all other places stream past the automaton of their anchor's shard. The
   matching statistics (the longest match that ends at each word) tell which
   windows are there. Anchors that follow each other both here and at their
   first places go together, so their common words are moved once;
3. windows that were not found, such as those across a passage's border, have
   their own first places, which serve as the reference of a second pass.

Anchors with very many places don't gather in one task: their shard's
reference is small and is sent along with each slice of the places.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranscope.llm.common import mix, split_by_match, text_slices, whole_text, written

WINDOW = 20
# Words of an anchor; a window holds GRAMS of them.
ANCHOR = 6
GRAMS = WINDOW - ANCHOR + 1
# First places in one stretch of so many words go together: a piece has at most 62 windows, one bit each.
STRETCH = 48
# Reference passages (of up to 81 words) in one automaton, and places streamed past one copy of it.
SHARD = 1500
SLICE = 20_000


class SuffixAutomaton:
    """All word sequences of some passages, each recognised from any of its words on."""

    def __init__(self):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]

    def add(self, words: list[str]) -> None:
        """Add a passage; sequences don't run on from one passage into the next."""
        next_, link, length = self.next, self.link, self.length
        last = 0
        for word in words:
            known = next_[last].get(word)
            if known is not None and length[known] == length[last] + 1:
                last = known
                continue
            made = -1
            if known is None:
                made = len(next_)
                next_.append({})
                length.append(length[last] + 1)
                link.append(0)
                at = last
                while at >= 0 and word not in next_[at]:
                    next_[at][word] = made
                    at = link[at]
                if at < 0:
                    last = made
                    continue
                known = next_[at][word]
                if length[known] == length[at] + 1:
                    link[made] = known
                    last = made
                    continue
            else:
                at = last
            # The state stands for longer sequences too: the shorter ones get a state of their own.
            copy = len(next_)
            next_.append(dict(next_[known]))
            length.append(length[at] + 1)
            link.append(link[known])
            link[known] = copy
            while at >= 0 and next_[at].get(word) == known:
                next_[at][word] = copy
                at = link[at]
            if made >= 0:
                link[made] = copy
                last = made
            else:
                last = copy

    def matches(self, words: list[str]) -> Iterator[int]:
        """For each word, the length of the longest known sequence that ends there."""
        next_, link, length = self.next, self.link, self.length
        state = matched = 0
        for word in words:
            to = next_[state].get(word)
            while to is None and state:
                state = link[state]
                matched = length[state]
                to = next_[state].get(word)
            if to is None:
                matched = 0
            else:
                state, matched = to, matched + 1
            yield matched


def plain_words(texts: pa.Array) -> pa.Array:
    """The words of UTF-8 texts, unchanged, joined by single blanks."""
    return pa.array([b" ".join(t.split()) for t in texts.to_pylist()], pa.binary())


def anchor_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with their anchor at one place: row, anchor, first window and number of windows (at most ``GRAMS``).

    Of equal anchors in a window the first counts, so equal windows never lie in one run.
    """
    words = pc.split_pattern(texts, " ")
    sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = words.flatten().dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
    word = hashes[coded.indices.to_numpy(zero_copy_only=False)]
    if len(word) < WINDOW:
        nothing = np.zeros(0, np.int64)
        return nothing, nothing, nothing, nothing
    gram = np.zeros(len(word) - ANCHOR + 1, np.uint64)
    for k in range(ANCHOR):
        gram = gram * np.uint64(0x9E3779B97F4A7C15) + word[k:len(word) - ANCHOR + 1 + k]
    least, at, width = mix(gram), np.arange(len(gram)), 1
    while width < GRAMS:
        step = min(width, GRAMS - width)
        left = least[:-step] <= least[step:]
        least, at = np.where(left, least[:-step], least[step:]), np.where(left, at[:-step], at[step:])
        width += step
    row = np.repeat(np.arange(len(sizes)), sizes)
    begin = np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = np.nonzero(row[:len(least)] == row[WINDOW - 1:])[0]
    first = np.nonzero(np.diff(at[inside], prepend=-1))[0]
    count = np.diff(np.append(first, len(inside)))
    first = inside[first]
    return row[first], least[first].view(np.int64), first - begin[first], count


def _anchors(texts: DataFrame) -> DataFrame:
    """``id, text_key, anchors, starts, counts`` of texts with a window."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 2):
                row, anchor, start, count = anchor_runs(plain_words(part.column(2)))
                there, first = np.unique(row, return_index=True)
                offsets = pa.array(np.append(first, len(row)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(there)), part.column(1).take(pa.array(there)), pa.ListArray.from_arrays(offsets, pa.array(anchor, pa.int64())),
                     pa.ListArray.from_arrays(offsets, pa.array(start, pa.int32())), pa.ListArray.from_arrays(offsets, pa.array(count, pa.int32()))],
                    ["id", "text_key", "anchors", "starts", "counts"])

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, text_key int, anchors array<long>, starts array<int>, counts array<int>")


def joined_runs(start: np.ndarray, count: np.ndarray, same: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of one text that follow each other and agree in all of ``same``, as one: a row of it, its first window and number of windows."""
    order = np.argsort(start, kind="stable")
    start, count = start[order], count[order]
    apart = start[1:] != start[:-1] + count[:-1]
    for values in same:
        apart |= np.diff(values[order]) != 0
    first = np.append(0, np.nonzero(apart)[0] + 1)
    return order[first], start[first], np.add.reduceat(count, first)


def _pieces(texts: DataFrame) -> DataFrame:
    """``id, text_key, reference, start, first, words``: the words of all windows in ``runs``, runs joined where they can be."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                words = batch.column(2)[at].as_py().split()
                runs = batch.column(3)[at].values
                reference, shift, start, count, first = (runs.field(k).to_numpy(zero_copy_only=False) for k in range(5))
                row, start, count = joined_runs(start, count, [reference, shift, first.astype(np.int8)])
                pieces = [b" ".join(words[s:s + n + WINDOW - 1]) for s, n in zip(start.tolist(), count.tolist(), strict=True)]
                same = pa.array(np.full(len(pieces), at))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(same), batch.column(1).take(same), pa.array(reference[row]), pa.array(start, pa.int32()),
                     pa.array(first[row]), pa.array(pieces, pa.string())], ["id", "text_key", "reference", "start", "first", "words"])

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, text_key int, reference long, start int, first boolean, words string")


def window_bits(matches: Iterable[int]) -> int:
    """Bit j says whether window j is known: the longest match that ends at its last word covers it."""
    return sum(1 << j for j, matched in enumerate(matches, 1 - WINDOW) if matched >= WINDOW)


def stream_past(pieces: DataFrame, key: str) -> DataFrame:
    """``id, text_key, start, found, words``: which windows of every other piece occur in the first pieces of its key.

    ``pieces`` has ``id, text_key, start, first, words`` and ``key``. Pieces whose windows were all found come back without words.
    """
    shards = pieces.filter("first").count() // SHARD + 1
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64(key), F.lit(shards))).drop(key)
    slices = dealt.groupBy(F.col("shard").alias("of")).agg((F.count(F.lit(1)) / SLICE + 1).cast("int").alias("slices"))
    # One row per shard: sent to all tasks, so the words are moved only once.
    dealt = dealt.join(F.broadcast(slices), F.col("shard") == F.col("of")).drop("of")
    # Each slice of a shard's places gets its own copy of the reference.
    reference = dealt.filter("first").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    streamed = dealt.filter("not first").withColumn("slice", F.pmod(F.xxhash64("id", "start"), "slices").cast("int"))
    both = (reference.unionByName(streamed).repartition("shard", "slice")
            .sortWithinPartitions("shard", "slice", F.desc("first"), "words")
            .select("shard", "slice", "first", "words", "id", "text_key", "start"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, automaton, last, bits, left = None, SuffixAutomaton(), None, 0, None
        for batch in batches:
            rows, found, open_words = [], [], []
            for row, (shard, part, first, text) in enumerate(zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True)):
                if (shard, part) != now:
                    now, automaton, last = (shard, part), SuffixAutomaton(), None
                if first:
                    automaton.add(text.split(" "))
                    continue
                # Copies of a piece follow each other.
                if text != last:
                    words = text.split(" ")
                    bits, last = window_bits(automaton.matches(words)), text
                    left = None if bits.bit_count() == len(words) - WINDOW + 1 else text
                rows.append(row)
                found.append(bits)
                open_words.append(left)
            kept = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*(kept.column(k) for k in (4, 5, 6)), pa.array(found, pa.int64()), pa.array(open_words, pa.string())],
                                             ["id", "text_key", "start", "found", "words"])

    return both.mapInArrow(run, f"id {pieces.schema['id'].dataType.simpleString()}, text_key int, start int, found long, words string")


def _at_several_places(places: DataFrame, key: str) -> DataFrame:
    """The rows whose key occurs more than once. Only keys are counted, so long rows needn't be moved for it."""
    several = written(places.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(key), "keys_at_several_places")
    return places.join(several, key, "left_semi")


def _mark_first(places: DataFrame, key: str) -> DataFrame:
    """``places`` with ``earliest``, the earliest place of their key, and ``first``: whether a row is that place."""
    place = F.struct("id", "text_key", "start")
    # Written first, so that the join below is one of two stored tables, whose hot keys Spark can split.
    earliest = written(places.groupBy(F.col(key).alias("of")).agg(F.min(place).alias("earliest")), "earliest_places")
    return places.join(earliest, F.col(key) == F.col("of")).withColumn("first", place.eqNullSafe(F.col("earliest"))).drop("of")


def _spans(repeats: DataFrame) -> DataFrame:
    """``id, text_key, begins, ends``: the maximal spans of words covered by the windows found in each text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begins, ends = [], []
            for row in batch.column(2):
                start, found = (row.values.field(k).to_numpy(zero_copy_only=False) for k in range(2))
                windows = np.unique(np.concatenate([start[(found >> j) & 1 == 1] + j for j in range(int(found.max()).bit_length())]))
                apart = np.nonzero(np.diff(windows) > WINDOW)[0]
                begins.append(windows[np.append(0, apart + 1)])
                ends.append(windows[np.append(apart, len(windows) - 1)] + WINDOW)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(begins, pa.list_(pa.int32())), pa.array(ends, pa.list_(pa.int32()))],
                                             ["id", "text_key", "begins", "ends"])

    return repeats.mapInArrow(run, f"id {repeats.schema['id'].dataType.simpleString()}, text_key int, begins array<int>, ends array<int>")


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, text_key, begins, ends``: spans of words that lie in windows which also start earlier, for texts that have any.

    Places are ordered by id (null first), then by text for rows of one id,
    then by position. Rows equal in id and text count as one document.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.hash(whole_text(text_col)).alias("text_key"), whole_text(text_col).cast("binary").alias("text"))
    anchors = written(_anchors(texts), "anchors")
    runs = anchors.select("id", "text_key", F.explode(F.arrays_zip("anchors", "starts", "counts")).alias("r")).select(
        "id", "text_key", F.col("r.anchors").alias("anchor"), F.col("r.starts").alias("start"), F.col("r.counts").alias("n"))
    runs = written(_at_several_places(runs, "anchor"), "shared_runs")
    runs = _mark_first(runs, "anchor").select(
        "id", "text_key", F.xxhash64("earliest.id", "earliest.text_key", F.floor(F.col("earliest.start") / STRETCH)).alias("reference"),
        (F.col("start") - F.col("earliest.start")).alias("shift"), "start", "n", "first")
    per_text = runs.groupBy("id", "text_key").agg(F.collect_set(F.struct("reference", "shift", "start", "n", "first")).alias("runs"))
    per_text = per_text.select(F.col("id").alias("__id"), F.col("text_key").alias("__key"), "runs")
    pieces = written(_pieces(texts.join(per_text, F.col("id").eqNullSafe(F.col("__id")) & (F.col("text_key") == F.col("__key")))
                             .select("id", "text_key", "text", "runs")), "pieces")
    judged = written(stream_past(pieces, "reference"), "judged_pieces")

    # Windows that their anchor's first place doesn't have: few of them occur twice. Only these get their words back.
    left = judged.filter("words is not null").select("id", "text_key", "start", "found", F.split("words", " ").alias("words"))
    window = F.array_join(F.slice("words", F.col("j") + 1, WINDOW), " ")
    numbers = F.sequence(F.lit(0), F.size("words") - WINDOW)
    open_windows = left.withColumn("j", F.explode(F.filter(numbers, lambda j: F.getbit("found", j) == 0)))
    open_windows = written(open_windows.select("id", "text_key", "start", "j", F.xxhash64(window).alias("hash")), "open_windows")
    several = (_at_several_places(open_windows, "hash").groupBy(F.col("id").alias("__id"), F.col("text_key").alias("__key"), F.col("start").alias("__start"))
               .agg(F.collect_set("j").alias("js")))
    left = (left.join(several, F.col("id").eqNullSafe(F.col("__id")) & (F.col("text_key") == F.col("__key")) & (F.col("start") == F.col("__start")))
            .select("id", "text_key", "start", "words", F.explode("js").alias("j"))
            .select("id", "text_key", (F.col("start") + F.col("j")).alias("start"), window.alias("words")))
    left = written(left.withColumn("window", F.unhex(F.md5(F.col("words").cast("binary")))), "open_repeats")
    again = written(stream_past(_mark_first(left, "window").drop("earliest"), "window"), "judged_windows")

    found = judged.select("id", "text_key", "start", "found").union(again.select("id", "text_key", "start", "found")).filter("found <> 0")
    return _spans(found.groupBy("id", "text_key").agg(F.collect_list(F.struct("start", "found")).alias("repeats")))


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_words, n_removed, text`` of every row: its words without repeated passages, joined by single blanks.

    Windows are judged on the texts as they come, not on what is left of them.
    Null and empty texts have no words; texts shorter than a window stay whole.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    spans = written(repeated_spans(docs, id_col, text_col), "repeated_spans").withColumnsRenamed({"id": "__id", "text_key": "__key"})
    texts = docs.select(F.col(id_col).alias("id"), F.hash(whole_text(text_col)).alias("text_key"), whole_text(text_col).cast("binary").alias("text"))
    # Texts that lose nothing stay where they are.
    found, whole = split_by_match(texts, ["id", "text_key"], spans.select("__id", "__key"))
    joined = found.join(spans, F.col("id").eqNullSafe(F.col("__id")) & (F.col("text_key") == F.col("__key")), "left").select("id", "text", "begins", "ends")
    joined = joined.unionByName(whole.drop("text_key"), allowMissingColumns=True)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                sizes, removed, kept = [], [], []
                for text, begins, ends in zip(*(part.column(k).to_pylist() for k in (1, 2, 3)), strict=True):
                    words = stays = text.split()
                    if begins:
                        stays = []
                        for begin, end in zip([0, *ends], [*begins, len(words)], strict=True):
                            stays += words[begin:end]
                    sizes.append(len(words))
                    removed.append(len(words) - len(stays))
                    kept.append(b" ".join(stays))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                                 ["id", "n_words", "n_removed", "text"])

    return joined.mapInArrow(run, f"id {id_type}, n_words long, n_removed long, text string").withColumnRenamed("id", id_col)
