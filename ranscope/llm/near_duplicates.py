"""Near duplicates by weighted shingles: ProbMinHash signatures, banding, exact verification, classes.

A text is the multiset of its five-word shingles; a shingle's weight is how
often it occurs. Similarity is the probability Jaccard index of two such
weight vectors, which for texts without repeated shingles is the plain
Jaccard index of their shingle sets.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranscope.llm.common import BLANKS, UPPER, keep_rows, mix, split_by_match, text_slices, whole_text, written

WORDS = 5
SIMILARITY = 0.8
# 21 bands of 6 components: texts of similarity 0.8 share a band with probability 0.998, of 0.9 with 1 - 1e-7.
BANDS = 21
ROWS = 6
# Keeps rounding from turning down a pair whose similarity is exactly the threshold.
SLACK = 1e-6


def canonical_words(text: str) -> Column:
    """The words of a text, A to Z in lower case, joined by single blanks."""
    spaced = F.translate(whole_text(text), UPPER + BLANKS, UPPER.lower() + " " * len(BLANKS))
    return F.trim(F.regexp_replace(spaced, " {2,}", " "))


def _weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, hash and count of every distinct shingle of non-empty canonical texts."""
    words = pc.split_pattern(texts, " ")
    sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = words.flatten().dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
    word = hashes[coded.indices.to_numpy(zero_copy_only=False)]
    # A text of fewer words is one shingle, filled up with zeros.
    missing = np.maximum(WORDS - sizes, 0)
    if missing.any():
        word = np.insert(word, np.repeat(np.cumsum(sizes), missing), 0)
        sizes = sizes + missing
    shingle = np.zeros(len(word) - WORDS + 1, np.uint64)
    for k in range(WORDS):
        shingle = shingle * np.uint64(0x9E3779B97F4A7C15) + word[k:len(word) - WORDS + 1 + k]
    row = np.repeat(np.arange(len(sizes)), sizes)
    inside = row[:len(shingle)] == row[WORDS - 1:]
    row, shingle = row[:len(shingle)][inside], mix(shingle[inside])
    key = shingle ^ mix(row.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key)
    first = np.nonzero(np.concatenate([[True], np.diff(key[order]) != 0]))[0]
    return row[order[first]], shingle[order[first]], np.diff(np.append(first, len(order)))


def prob_minhash(row: np.ndarray, element: np.ndarray, weight: np.ndarray, rows: int, components: int) -> np.ndarray:
    """ProbMinHash signatures, ``rows`` x ``components``.

    Every element sends arrivals of a Poisson process whose rate is its
    weight, each to a random component; a component keeps the element that
    arrived first. An element is dropped once its next arrival comes later
    than the first arrivals of all components of its row.
    """
    earliest = np.full(rows * components, np.inf)
    winner = np.zeros(rows * components, np.uint64)
    time = np.zeros(len(row))
    state = element
    while len(row):
        state = state + np.uint64(0x9E3779B97F4A7C15)
        draw = mix(state)
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / weight
        cell = row * components + (mix(draw) % np.uint64(components)).astype(np.int64)
        np.minimum.at(earliest, cell, time)
        won = earliest[cell] == time
        winner[cell[won]] = element[won]
        goes_on = time < earliest.reshape(rows, components).max(axis=1)[row]
        row, element, weight, time, state = (x[goes_on] for x in (row, element, weight, time, state))
    return winner.reshape(rows, components)


def band_hashes(texts: pa.Array) -> np.ndarray:
    """Bucket of each text in each band, ``len(texts)`` x ``BANDS``."""
    signature = prob_minhash(*_weighted_shingles(texts), len(texts), BANDS * ROWS).reshape(len(texts), BANDS, ROWS)
    bucket = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), signature.shape[:2])
    for k in range(ROWS):
        bucket = mix(bucket * np.uint64(0x9E3779B97F4A7C15) + signature[:, :, k])
    return bucket.view(np.int64)


def similarity(a: Counter, b: Counter) -> float:
    """Probability Jaccard index of two weight vectors.

    The sum over common elements d of 1 / sum over all e of
    max(a[e] / a[d], b[e] / b[d]); elements sorted by a[e] / b[e] turn the
    inner sums into running sums.
    """
    common = a.keys() & b.keys()
    if not common:
        return 0.0
    if a.total() == len(a) and b.total() == len(b):
        return len(common) / (len(a) + len(b) - len(common))
    names = list(a.keys() | b.keys())
    x, y = (np.array([c[n] for n in names], np.float64) for c in (a, b))
    with np.errstate(divide="ignore"):
        ratio = x / y
    order = np.argsort(ratio)
    x, y, ratio = x[order], y[order], ratio[order]
    from_here = np.searchsorted(ratio, ratio, side="left")
    x_after = np.append(np.cumsum(x[::-1])[::-1], 0)[from_here]
    y_before = np.insert(np.cumsum(y), 0, 0)[from_here]
    both = (x > 0) & (y > 0)
    return float((1 / (x_after[both] / x[both] + y_before[both] / y[both])).sum())


def shingles(text: str) -> Counter:
    words = text.split(" ")
    return Counter(zip(*[words[k:] for k in range(min(WORDS, len(words)))], strict=False))


def _text_bands(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, text_key, buckets``; the key is the hash of the canonical words, texts without words have no buckets."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 2):
                texts = part.column(2)
                filled = pc.greater(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
                buckets = np.empty(len(texts), object)
                if filled.any():
                    found = band_hashes(texts.filter(pa.array(filled)))
                    for i, row in zip(np.nonzero(filled)[0].tolist(), found, strict=True):
                        buckets[i] = row
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(buckets, pa.list_(pa.int64()))],
                                                 ["id", "text_key", "buckets"])

    words = canonical_words(text_col)
    return (docs.select(F.col(id_col).alias("id"), words.alias("words"))
            .select("id", F.unhex(F.md5(F.col("words").cast("binary"))).alias("text_key"), "words")
            .mapInArrow(run, f"id {id_type}, text_key binary, buckets array<long>"))


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` of (leader, member) with ``linked``: whether their exact similarity reaches the threshold."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_shingles = None, Counter()
        for batch in batches:
            linked = []
            for leader, a, b in zip(batch.column(0), batch.column(2), batch.column(3), strict=True):
                if leader != last:
                    last, last_shingles = leader, shingles(a.as_py())
                linked.append(similarity(last_shingles, shingles(b.as_py())) >= SIMILARITY)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(linked, pa.bool_())], ["leader", "member", "linked"])

    return (pairs.join(texts.select(F.col("text_key").alias("member"), F.col("words").alias("member_words")), "member")
            .join(texts.select(F.col("text_key").alias("leader"), F.col("words").alias("leader_words")), "leader")
            .select("leader", "member", "leader_words", "member_words")
            .mapInArrow(run, "leader binary, member binary, linked boolean"))


def _shingle_rows(texts: DataFrame) -> DataFrame:
    """``text_key, shingle, weight, total, plain`` for every distinct shingle of ``texts`` (text_key, words).

    ``total`` is the weight of the whole text, ``plain`` says that none of its shingles repeats.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                row, shingle, weight = _weighted_shingles(part.column(1))
                total = np.bincount(row, weight, part.num_rows).astype(np.int64)
                plain = total == np.bincount(row, minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(shingle.view(np.int64)), pa.array(weight.astype(np.int64)),
                     pa.array(total[row]), pa.array(plain[row])], ["text_key", "shingle", "weight", "total", "plain"])

    return texts.select("text_key", "words").mapInArrow(run, "text_key binary, shingle long, weight long, total long, plain boolean")


def rare_shingles(texts: DataFrame) -> DataFrame:
    """``text_key, shingle, before, total, plain``: the shingles by which ``texts`` can find all their similar texts.

    Shingles are put in one order for all texts, the rarest first. Of the
    shingles that two texts share, take the first: all that lie before it
    are missing in the other text. ``before`` is their weight. In similar
    texts it is at most a fifth of the whole, so later shingles aren't needed,
    nor are those that no other text has.
    """
    rows = written(_shingle_rows(texts), "shingles")
    common = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    rarest_first = Window.partitionBy("text_key").orderBy(F.coalesce("n", F.lit(1)), "shingle").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.join(common, "shingle", "left")
            .withColumn("before", F.sum("weight").over(rarest_first) - F.col("weight"))
            .filter(F.col("n").isNotNull() & (F.col("before") <= (1 - SIMILARITY) * F.col("total") + SLACK))
            .select("text_key", "shingle", "before", "total", "plain"))


def possible_links(rare: DataFrame) -> DataFrame:
    """``leader, member, leader_class, member_class, common``: pairs of different classes that may be similar.

    ``rare`` has the columns of :func:`rare_shingles` and ``class``. No similar
    pair is missing. With shares u and v of two texts outside each other, their
    similarity is at most 1 / (1 + u / (1 - u) + v / (1 - v)); without repeated
    shingles, their sizes also tell how many they must share.
    """
    several = rare.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low <> high")
    rare = written(rare.join(several.select("shingle"), "shingle", "left_semi")
                   .withColumn("apart", F.col("before") / (F.col("total") - F.col("before"))), "rare_shingles")
    a, b = rare.alias("a"), rare.alias("b")
    shared = SIMILARITY / (1 + SIMILARITY) * (F.col("a.total") + F.col("b.total")) - SLACK
    enough = (F.col("a.total") - F.col("a.before") >= shared) & (F.col("b.total") - F.col("b.before") >= shared)
    return (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.text_key") < F.col("b.text_key"))
                   & (F.col("a.class") != F.col("b.class")) & (F.col("a.apart") + F.col("b.apart") <= 1 / SIMILARITY - 1 + SLACK)
                   & (~F.col("a.plain") | ~F.col("b.plain") | enough))
            .groupBy(F.col("a.text_key").alias("leader"), F.col("b.text_key").alias("member"))
            .agg(F.first("a.class").alias("leader_class"), F.first("b.class").alias("member_class"), F.count(F.lit(1)).alias("common")))


def connected_classes(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``low``, ``high`` with low < high).

    Each node keeps its lowest neighbour and passes the others on as links to
    that neighbour, until every node has one parent; then parents are replaced
    by their parents until they are roots. Only link tables are shuffled, and
    minima are taken before the shuffle.
    """
    links = written(links.select("low", "high").distinct(), "links")
    while True:
        parent = links.groupBy("high").agg(F.min("low").alias("parent"), F.count(F.lit(1)).alias("n"))
        several = written(parent.filter("n > 1").drop("n"), "several_parents")
        if several.isEmpty():
            break
        passed_on = (links.join(several, "high").filter("low > parent")
                     .select(F.col("parent").alias("low"), F.col("low").alias("high")))
        links = written(parent.select(F.col("parent").alias("low"), "high").union(passed_on).distinct(), "links")
    tree = links.select(F.col("high").alias("node"), F.col("low").alias("root"))
    while True:
        # Parents that have parents themselves: few, so a parent of very many nodes is no hot key here.
        above = written(tree.select("root").distinct().join(tree.select(F.col("node").alias("root"), F.col("root").alias("above")), "root"), "parents")
        if above.isEmpty():
            break
        tree = written(tree.join(above, "root", "left").select("node", F.coalesce("above", "root").alias("root")), "roots")
    return tree.union(tree.select(F.col("root").alias("node"), "root").distinct())


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, class_id, class_size, kept, text_key, class_key`` for every row of ``docs``.

    Documents linked by a similarity of 0.8 or more, directly or over others,
    form a class; ``class_id`` is its smallest id and that document is kept.
    Texts with the same words are one node from the start, whatever their
    number. Texts without words (null, empty, blank) are copies of each other;
    texts of fewer than five words are one shingle. Ids may repeat: each row
    belongs to the class of its text.

    Each text is first compared with one other: the most central text of its
    buckets, which gathers most copies at once. Where a bucket still holds
    several classes, their texts are compared if they share a shingle so rare
    that they may be similar (:func:`possible_links`), whether they share a
    bucket or not. No bucket is gathered in a task or capped.
    """
    rows = written(_text_bands(docs, id_col, text_col), "text_bands")
    nodes = rows.groupBy("text_key").agg(F.min("id").alias("id"), F.first("buckets").alias("buckets"))
    members = nodes.select(F.explode("buckets").alias("bucket"), F.col("text_key").alias("member"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    # A text is the more central, the more texts lie in its buckets.
    left = written(members.join(shared, "bucket").groupBy("member").agg(F.sum("n").alias("central"), F.collect_list("bucket").alias("buckets"))
                   .select("member", "central", F.explode("buckets").alias("bucket")), "bucket_members")

    # The words of every text in a shared bucket, fetched once by the id of one row that has them.
    wanted = written(left.select(F.col("member").alias("text_key")).distinct().join(nodes.select("text_key", "id"), "text_key"), "wanted_texts")
    worded = (docs.select(F.col(id_col).alias("__id"), canonical_words(text_col).alias("words"))
              .withColumn("__key", F.unhex(F.md5(F.col("words").cast("binary")))))
    texts = written(split_by_match(worded, ["__id", "__key"], wanted.select("id", "text_key"))[0]
                    .join(wanted, F.col("__id").eqNullSafe(F.col("id")) & (F.col("__key") == F.col("text_key")))
                    .groupBy("text_key").agg(F.first("words").alias("words")), "candidate_texts")

    def with_class(table: DataFrame, node: str) -> DataFrame:
        return table.join(linked, F.col(node) == F.col("node"), "left").withColumn("class", F.coalesce("root", node)).drop("node", "root")

    def judge(pairs: DataFrame) -> DataFrame:
        judged = written(_similar(pairs, texts), "judged_pairs")
        return judged.filter("linked").select(F.least("leader", "member").alias("low"), F.greatest("leader", "member").alias("high"))

    central = left.groupBy("bucket").agg(F.max(F.struct("central", "member")).alias("leader"))
    first = left.join(central, "bucket").groupBy("member").agg(F.max("leader").alias("leader")).select("member", F.col("leader.member").alias("leader"))
    links = judge(first.filter("leader <> member"))
    linked = written(connected_classes(links), "linked_texts")

    left = written(with_class(left.select("bucket", "member"), "member"), "bucket_members")
    several = left.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low <> high")
    open_texts = written(left.join(several.select("bucket"), "bucket", "left_semi").select(F.col("member").alias("text_key"), "class").distinct(), "open_texts")
    rare = rare_shingles(texts.join(open_texts, "text_key", "left_semi"))
    pairs = written(possible_links(rare.join(open_texts, "text_key")), "possible_links")
    # Of two classes, the pair with most in common goes first: if it is linked, the others needn't be compared.
    best = written(pairs.groupBy(F.least("leader_class", "member_class"), F.greatest("leader_class", "member_class"))
                   .agg(F.max(F.struct("common", "leader", "member")).alias("pair")).select("pair.leader", "pair.member"), "best_pairs")
    links = links.union(judge(best))
    linked = written(connected_classes(links), "linked_texts")
    rest = pairs.select("leader", "member").join(best, ["leader", "member"], "left_anti")
    for end in ("leader", "member"):
        rest = with_class(rest, end).withColumnRenamed("class", f"{end}_class")
    links = links.union(judge(rest.filter("leader_class <> member_class").select("leader", "member")))
    linked = written(connected_classes(links), "linked_texts")

    per_text = (rows.groupBy("text_key").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"))
                .join(linked, F.col("text_key") == F.col("node"), "left")
                .select("text_key", F.coalesce("root", "text_key").alias("root"), "id", "n"))
    per_text = written(per_text, "text_classes")
    classes = written(per_text.groupBy("root").agg(F.min("id").alias("class_id"), F.sum("n").alias("class_size")), "classes")
    of_text = written(per_text.select("text_key", "root").join(classes, "root"), "classes_of_texts")
    return rows.select("id", "text_key").join(of_text, "text_key").select(
        F.col("id").alias(id_col), "class_id", "class_size", F.col("id").eqNullSafe(F.col("class_id")).alias("kept"), "text_key",
        F.col("root").alias("class_key"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each class, all columns as they were."""
    rows = written(near_duplicate_classes(docs, id_col, text_col).select(F.col(id_col).alias("id"), F.col("text_key").alias("key"), "class_key", "kept"), "class_rows")
    # Several rows of a class may carry its smallest id: one text of them stays.
    stays = rows.filter("kept").groupBy("class_key").agg(F.min("key").alias("stays"))
    verdicts = rows.join(stays, "class_key").select("id", "key", (F.col("kept") & (F.col("key") == F.col("stays"))).alias("kept"))
    return keep_rows(docs, F.unhex(F.md5(canonical_words(text_col).cast("binary"))), verdicts, id_col)
