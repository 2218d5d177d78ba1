"""Token ids in compact files: canonical Huffman codes of limited length, decoded by table from any checkpoint.

The file format is Parquet with one row per document. Folders ``part=N``
follow each other in id order, and the rows of each are sorted by id:

* ``n_tokens``: its tokens with the end id; their running sum over ``part``
  and id is where a document starts in the whole sequence;
* ``bits``: the codes of its ids, most significant bit first, from a byte
  border on;
* ``checkpoints``: bit offset of every ``BLOCK``-th token. A block is decoded on
  its own, so a reader can start at any checkpoint and many blocks are
  decoded at once.

Beside the rows lies the code book: the code length of each id. Canonical
codes follow from the lengths alone.
"""

from __future__ import annotations

import bisect
import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ranscope.llm.common import MEMO_LENGTH, held, whole_text, written
from ranscope.session import new_run_dir

MAX_CODE_BITS = 18
BLOCK = 256
# A text is cut before a blank that a visible character follows: byte-level pieces never cross such a place.
PIECE = re.compile(r" (?=\S)")
OTHER_BLANK = re.compile(r" (?!\S)")
MEMO_ENTRIES = 1 << 20
# How byte-level vocabularies write a blank.
BLANK_MARK = "\u0120"


class PieceTokenizer:
    """The tokenizers library, asked once for each distinct piece of text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.begins_blank = np.zeros(self.library.get_vocab_size(), bool)
        self.begins_blank[[i for token, i in self.library.get_vocab().items() if token.startswith(BLANK_MARK)]] = True
        # Ids by piece: of those that begin a text, and of those behind a blank (kept without it).
        self.first: dict[str, bytes] = {}
        self.behind: dict[str, bytes] = {}

    def _learn_first(self, pieces: list[str]) -> None:
        for piece, made in zip(pieces, self.library.encode_batch_fast(pieces, add_special_tokens=False), strict=True):
            self.first[piece] = array("I", made.ids).tobytes()

    def _learn_behind(self, pieces: list[str]) -> None:
        """Pieces are encoded many in one text; each begins at a token that begins with the blank before it."""
        rest = [p for p in pieces if " " in p or "<" in p]
        for piece, made in zip(rest, self.library.encode_batch_fast([" " + p for p in rest], add_special_tokens=False), strict=True):
            self.behind[piece] = array("I", made.ids).tobytes()
        plain = [p for p in pieces if " " not in p and "<" not in p]
        groups = [plain[at:at + 1000] for at in range(0, len(plain), 1000)]
        for group, made in zip(groups, self.library.encode_batch_fast([" " + " ".join(g) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(made.ids, "<u4")
            starts = (4 * np.nonzero(self.begins_blank[ids])[0]).tolist()
            packed = ids.tobytes()
            for piece, start, end in zip(group, starts, [*starts[1:], len(packed)], strict=True):
                self.behind[piece] = packed[start:end]

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Ids of each whole text as 32-bit integers."""
        if len(self.first) + len(self.behind) >= MEMO_ENTRIES:
            self.first.clear()
            self.behind.clear()
        # Where all blanks are such places, the plain split is the same and faster.
        split = [PIECE.split(text) if OTHER_BLANK.search(text) else text.split(" ") for text in texts]
        heads = [pieces[0] for pieces in split]
        new_heads = list(set(heads).difference(self.first))
        self._learn_first(new_heads)
        for pieces in split:
            pieces[0] = ""
        self.behind[""] = b""
        new_pieces = list(set().union(*split).difference(self.behind))
        self._learn_behind(new_pieces)
        ids = [self.first[head] + b"".join(map(self.behind.__getitem__, pieces)) for head, pieces in zip(heads, split, strict=True)]
        for known, new in ((self.first, new_heads), (self.behind, new_pieces)):
            for piece in new:
                if len(piece) > MEMO_LENGTH:
                    del known[piece]
        return ids


def piece_tokenizer(path: str) -> PieceTokenizer:
    """The tokenizer of a file, built once per Python worker."""
    return held(("pieces", path), lambda: PieceTokenizer(path))


def text_groups(column: pa.Array, characters: int = 4_000_000) -> Iterator[list[str]]:
    """The texts of a column in lists of bounded size, in order."""
    group, size = [], 0
    for text in column:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= characters:
            yield group
            group, size = [], 0
    if group:
        yield group


def token_ids(docs: DataFrame, tokenizer: str, end_id: int | None = None, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """``id, n_tokens, ids``: ids of every whole text as packed little-endian integers.

    The integers have 16 bits, or 32 where the vocabulary needs them
    (``id_width``). ``end_id`` is appended to every document.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    width = id_width(tokenizer)
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = piece_tokenizer(tokenizer)
        for batch in batches:
            at = 0
            for texts in text_groups(batch.column(1)):
                ids = [np.frombuffer(b + end, "<u4").astype(width) for b in own.encode_batch(texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(ids)), pa.array([len(i) for i in ids], pa.int64()),
                     pa.array([i.tobytes() for i in ids], pa.binary())], ["id", "n_tokens", "ids"])
                at += len(ids)

    return (docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
            .mapInArrow(run, f"id {id_type}, n_tokens long, ids binary"))


def id_width(tokenizer: str) -> str:
    return "<u2" if piece_tokenizer(tokenizer).library.get_vocab_size() <= 1 << 16 else "<u4"


def id_counts(ids: DataFrame, width: str) -> DataFrame:
    """``token, count`` over all documents; summed per task before the shuffle."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = np.frombuffer(b"".join(batch.column(0).slice(at, 512).to_pylist()), width)
                found = np.bincount(part, minlength=len(total))
                found[:len(total)] += total
                total = found
        used = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["token", "count"])

    return ids.select("ids").mapInArrow(run, "token long, count long").groupBy("token").agg(F.sum("count").alias("count"))


def code_lengths(counts: np.ndarray, limit: int = MAX_CODE_BITS) -> np.ndarray:
    """Optimal code length of each symbol, none above ``limit`` (package-merge); 0 for counts of 0."""
    used = np.nonzero(counts)[0]
    lengths = np.zeros(len(counts), np.int64)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols need codes of more than {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaf = counts[order].astype(np.int64)
    # At each level, leaves and pairs of the level below are merged by weight; True marks a leaf.
    levels, weights = [], np.zeros(0, np.int64)
    for _ in range(limit):
        pairs = weights[:len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaf, pairs])
        by_weight = np.argsort(merged, kind="stable")
        weights = merged[by_weight]
        levels.append(by_weight < len(leaf))
    take = 2 * len(leaf) - 2
    for is_leaf in reversed(levels):
        leaves = int(is_leaf[:take].sum())
        lengths[order[:leaves]] += 1
        take = 2 * (take - leaves)
    return lengths


class CodeBook:
    """Canonical codes of given lengths, and the table that decodes them."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        self.bits = int(lengths.max(initial=1))
        spans = np.int64(1) << (self.bits - self.lengths[order])
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[order] = starts >> (self.bits - self.lengths[order])
        self.symbol = np.zeros(1 << self.bits, np.int32)
        self.symbol[:spans.sum()] = np.repeat(order, spans)
        self.size = self.lengths[self.symbol].astype(np.int8)

    def encode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[list[bytes], list[np.ndarray]]:
        """Bits and checkpoints of consecutive documents of ``counts`` tokens each."""
        size = self.lengths[ids]
        ends = np.cumsum(size)
        last = np.cumsum(counts)
        first = last - counts
        before = np.concatenate([[0], ends])
        n_bytes = (before[last] - before[first] + 7) // 8
        byte_start = np.cumsum(n_bytes) - n_bytes
        # Bit offset of each token in the buffer: documents begin at byte borders.
        at = ends - size + np.repeat(byte_start * 8 - before[first], counts)
        # Each code lies in one 32-bit cell or in two; sums of disjoint bits are exact in floats.
        window = self.codes[ids].astype(np.uint64) << (64 - size - (at & 31)).astype(np.uint64)
        cell, cells = at >> 5, int(n_bytes.sum()) // 4 + 2
        out = np.bincount(cell, weights=window >> np.uint64(32), minlength=cells)
        out += np.bincount(cell + 1, weights=window & np.uint64(0xFFFFFFFF), minlength=cells)
        data = out.astype(">u4").tobytes()
        bits = [data[s:s + n] for s, n in zip(byte_start.tolist(), n_bytes.tolist(), strict=True)]
        marks = [at[f:e:BLOCK] - s * 8 for f, e, s in zip(first.tolist(), last.tolist(), byte_start.tolist(), strict=True)]
        return bits, marks

    def decode(self, bits: list[bytes], marks: list[np.ndarray], counts: np.ndarray) -> np.ndarray:
        """Ids of consecutive documents; all blocks advance together, one token a step."""
        data = np.frombuffer(b"".join(bits) + bytes(8), np.uint8).astype(np.int64)
        word = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        byte_start = np.cumsum([0, *map(len, bits)])[:-1]
        blocks = (counts + BLOCK - 1) // BLOCK
        at = np.concatenate([np.zeros(0, np.int64), *marks]).astype(np.int64) + np.repeat(byte_start * 8, blocks)
        number = np.arange(len(at)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        left = np.minimum(np.repeat(counts, blocks) - number * BLOCK, BLOCK)
        to = np.repeat(np.cumsum(counts) - counts, blocks) + number * BLOCK
        # Longest blocks first, so those still running are a prefix.
        order = np.argsort(-left, kind="stable")
        at, to, left = at[order], to[order], left[order]
        ids = np.zeros(int(counts.sum()), np.int32)
        running = np.searchsorted(-left, -np.arange(BLOCK), side="left")
        for step in range(BLOCK):
            n = running[step]
            if not n:
                break
            here = at[:n]
            code = (word[here >> 3] >> (32 - self.bits - (here & 7))) & ((1 << self.bits) - 1)
            ids[to[:n] + step] = self.symbol[code]
            here += self.size[code]
        return ids


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 0, path: str | None = None,
                      parts: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> str:
    """Encode all documents and write them in ascending order of their numeric id; returns the folder.

    Ids repeated in ``docs`` keep all their rows; null ids come first. The
    folder holds ``tokens/part=N`` and ``code_lengths``. Documents are dealt to
    the parts by quantiles of their ids, so all parts are about equally large
    whatever the sources are, and only compressed rows are shuffled.
    """
    spark = docs.sparkSession
    path = path or new_run_dir(spark, "token_files")
    width = id_width(tokenizer)
    ids = written(token_ids(docs, tokenizer, end_id, id_col, text_col), "token_ids", "lz4_raw")

    counted = id_counts(ids, width).toPandas()  # one row per vocabulary entry at most
    counts = np.zeros(int(counted["token"].max() if len(counted) else 0) + 1, np.int64)
    counts[counted["token"]] = counted["count"]
    lengths = code_lengths(counts)
    spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths) if n], "token long, bits int").coalesce(1).write.parquet(f"{path}/code_lengths")

    parts = parts or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = ids.approxQuantile("id", [i / parts for i in range(1, parts)], 0.1 / parts)

    id_type = ids.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = CodeBook(lengths)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                n = rows.column(1).to_numpy()
                bits, marks = book.encode(np.frombuffer(b"".join(rows.column(2).to_pylist()), width), n)
                part = [0 if i is None else bisect.bisect_right(bounds, i) for i in rows.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part, pa.int32()), rows.column(0), rows.column(1), pa.array(bits, pa.binary()),
                     pa.array([m.astype(np.int64) for m in marks], pa.list_(pa.int64()))],
                    ["part", "id", "n_tokens", "bits", "checkpoints"])

    (ids.mapInArrow(run, f"part int, id {id_type}, n_tokens long, bits binary, checkpoints array<long>")
     .repartition("part").sortWithinPartitions("part", "id")
     .write.partitionBy("part").option("compression", "none").parquet(f"{path}/tokens"))
    return path


def read_token_files(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """``id, start, n_tokens, ids_crc32`` per document, decoded from the files of ``write_token_files``.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is the
    checksum of the ids as little-endian unsigned 32-bit integers.
    """
    book = spark.read.parquet(f"{path}/code_lengths").toPandas()
    lengths = np.zeros(int(book["token"].max() if len(book) else 0) + 1, np.int64)
    lengths[book["token"]] = book["bits"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = CodeBook(lengths)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows = batch.slice(at, 1024)
                n = rows.column(2).to_numpy()
                ids = table.decode(rows.column(3).to_pylist(), [m.values.to_numpy() for m in rows.column(4)], n).astype("<u4")
                sums = [zlib.crc32(ids[e - k:e]) for e, k in zip(np.cumsum(n).tolist(), n.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*rows.columns[:3], pa.array(sums, pa.int64())],
                                                 ["part", "id", "n_tokens", "ids_crc32"])

    # Without documents there are no files to read a schema from.
    tokens = spark.read.schema(f"id {id_type}, n_tokens long, bits binary, checkpoints array<long>, part int").parquet(f"{path}/tokens")
    decoded = tokens.select("part", "id", "n_tokens", "bits", "checkpoints").mapInArrow(
        run, f"part int, id {id_type}, n_tokens long, ids_crc32 long")
    # Running sums inside each part, shifted by the sums of the parts before: one row per part.
    in_part = Window.partitionBy("part").orderBy("id", "n_tokens", "ids_crc32")
    of_parts = (tokens.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
                .select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before")))
    return (decoded.withColumn("end", F.sum("n_tokens").over(in_part.rowsBetween(Window.unboundedPreceding, 0)))
            .join(of_parts, "part")
            .select("id", (F.col("before") + F.col("end") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32"))
