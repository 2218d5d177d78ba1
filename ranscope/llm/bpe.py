"""Byte-pair encoding of word pieces by longest matches with backtracking, and decoding by an offset table.

A merge list defines for every string one exact sequence of tokens. Instead
of replaying merges, the encoder walks the string once: it takes the longest
vocabulary token at each position (all found by one Aho-Corasick pass), and
accepts it only if it may stand beside the token before it. Two tokens are
compatible when no merge of the list would have joined characters across
their border first. On a dead end it shortens the last token; positions known
to fail are not tried again, so the work stays linear in the length.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranscope.llm.common import MEMO_LENGTH, held, whole_text

WORD_END = "</w>"
# Stands for the word-end suffix inside token strings, so each is one character.
END_MARK = "\ue000"
# A text is cut before a blank that a visible character follows: no token crosses such a place.
PIECE = re.compile(r" (?=\S)")
MEMO_ENTRIES = 1 << 18


class Memo(dict):
    """Results of ``make`` by argument: the latest ``MEMO_ENTRIES`` and, of those before, what is used again.

    Arguments of more than ``MEMO_LENGTH`` characters are worked out each time.
    """

    def __init__(self, make: Callable):
        super().__init__()
        self.make, self.older = make, {}

    def __missing__(self, key: str):
        if len(key) > MEMO_LENGTH:
            return self.make(key)
        if len(self) >= MEMO_ENTRIES:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        self[key] = value = self.make(key) if value is None else value
        return value


class PairEncoder:
    """Exact BPE of pre-split words for one vocabulary and merge list."""

    def __init__(self, vocab: dict[str, int], merges: list[list[str]]):
        def own(token: str) -> str:
            return token[:-len(WORD_END)] + END_MARK if token.endswith(WORD_END) and token != WORD_END else token

        self.ids = {own(t): i for t, i in vocab.items()}
        # Rank of the merge that makes a token (-1: a single character), and its two parts.
        self.rank = dict.fromkeys(self.ids.values(), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.merge_rank: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            pair = self.ids[own(left)], self.ids[own(right)]
            made = self.ids[own(left) + own(right)]
            self.merge_rank[pair] = rank
            if made not in self.parts:
                self.parts[made], self.rank[made] = pair, rank
        self.length = {i: len(t) for t, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.automaton.add_word(token, i)
        self.automaton.make_automaton()
        # The next shorter token at the same start. A last character and its end mark are one unit.
        self.shorter = {i: next((self.ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ids), None)
                        for t, i in self.ids.items()}
        self.compatible: dict[tuple[int, int], bool] = {}

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging would leave the border between two finished tokens alone.

        The merges of both sides are undone from the latest one back; at each
        state that existed, a merge across the border must not have come
        before the one that followed. Of equal ranks the left place merges first.
        """
        before = len(self.merge_rank)
        while True:
            across = self.merge_rank.get((left, right))
            if across is not None and across < before:
                return False
            rank_left, rank_right = self.rank[left], self.rank[right]
            if rank_left > rank_right:
                before, left = rank_left, self.parts[left][1]
            elif rank_right >= 0:
                before, right = rank_right + 1, self.parts[right][0]
            else:
                return True

    def encode(self, word: str) -> list[int]:
        """Token ids of one word, whose characters must be in the vocabulary."""
        text = word + END_MARK
        whole = self.ids.get(text)
        if whole is not None and self.rank[whole] < 0:
            return [whole]
        longest: list[int | None] = [None] * (len(text) + 1)
        length = self.length
        for end, token in self.automaton.iter(text):
            longest[end + 1 - length[token]] = token
        fails = bytearray(len(text) + 1)
        # The end mark belongs to the last character: no token may stop between them.
        fails[len(text) - 1] = 1
        out: list[int] = []
        at, token = 0, longest[0]
        while at < len(text):
            while token is not None:
                end = at + length[token]
                if not fails[end]:
                    if not out:
                        break
                    pair = out[-1], token
                    fits = self.compatible.get(pair)
                    if fits is None:
                        if len(self.compatible) >= MEMO_ENTRIES:
                            self.compatible.clear()
                        fits = self.compatible[pair] = self._compatible(*pair)
                    if fits:
                        break
                token = self.shorter[token]
            if token is None:
                if not out:
                    raise ValueError(f"no token sequence for {word!r}")
                fails[at] = 1
                token = out.pop()
                at -= length[token]
                token = self.shorter[token]
            else:
                out.append(token)
                at = end
                token = longest[at]
        return out


class TextCodec:
    """Whole texts to ids and back, as the tokenizer file defines them.

    The file's own normaliser and splitter prepare each distinct piece of
    text; the merges are done by ``PairEncoder``, once for each distinct word.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        library = Tokenizer.from_file(path)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        vocab = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.encoder = PairEncoder(vocab, merges)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.words, self.pieces = Memo(self._word), Memo(self._piece)

        # Decoding: all token strings, each with the blank that follows it, in one buffer with their offsets.
        strings = [""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in (vocab | self.special).items():
            strings[i] = token
        encoded = [(s + " ").encode() for s in strings]
        self.buffer = np.frombuffer(b"".join(encoded), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(b) for b in encoded])]).astype(np.int64)
        self.decimals = [str(i) for i in range(len(strings))]

    def _word(self, word: str) -> bytes:
        return array("i", self.encoder.encode(word)).tobytes()

    def _piece(self, piece: str) -> bytes:
        ids: list[bytes] = []
        for part in self.special_split.split(piece) if self.special_split and "<" in piece else (piece,):
            if part in self.special:
                ids.append(array("i", [self.special[part]]).tobytes())
            elif part:
                normal = self.normalizer.normalize_str(part) if self.normalizer else part
                ids += [self.words[word] for word, _ in self.splitter.pre_tokenize_str(normal)]
        # The bytes of a single word are shared with its own entry.
        return b"".join(ids)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, PIECE.split(text))), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 of the token strings joined by blanks."""
        starts = self.offsets[ids]
        sizes = self.offsets[ids + 1] - starts
        ends = np.cumsum(sizes)
        if not len(ends):
            return b""
        return self.buffer[np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)].tobytes()[:-1]

    def decimal(self, ids: np.ndarray) -> bytes:
        return " ".join(map(self.decimals.__getitem__, ids.tolist())).encode()


def codec(path: str) -> TextCodec:
    """The codec of a tokenizer file, built once per Python worker."""
    return held(("codec", path), lambda: TextCodec(path))


def default_tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids array<int>`` of every whole text; a null or empty text has no ids."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer)
        for batch in batches:
            ids = pa.array([own.encode(t) for t in batch.column(1).to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["id", "ids"])

    return (docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
            .mapInArrow(run, f"id {id_type}, ids array<int>").withColumnRenamed("id", id_col))


def decode_documents(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col, text`` of rows of ids: the token strings joined by blanks."""
    id_type = encoded.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer)
        for batch in batches:
            texts = [own.decode(ids).decode() for ids in _id_rows(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    return (encoded.select(F.col(id_col).alias("id"), "ids")
            .mapInArrow(run, f"id {id_type}, text string").withColumnRenamed("id", id_col))


def _id_rows(column: pa.ListArray) -> Iterator[np.ndarray]:
    for row in column:
        yield row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.zeros(0, np.int32)


def round_trip_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_tokens, ids_sha256, decoded_sha256`` of every whole text encoded and decoded again.

    The digests are taken of the decimal ids joined by blanks and of the
    decoded text. Encoding, decoding and hashing are done in one pass over a
    batch, so neither ids nor decoded texts leave the task.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer)
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for text in batch.column(1):
                ids = own.encode(text.as_py())
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(own.decimal(ids)).hexdigest())
                text_sha.append(hashlib.sha256(own.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
            .mapInArrow(run, f"id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")
            .withColumnRenamed("id", id_col))
