"""Chat transcripts as training text: a template rendered turn by turn, with each turn's place found from outside.

A template is any function from a list of messages to a text. What a turn
adds is found without looking into the template: the conversation is rendered
up to each turn, and two consecutive outputs are compared. Their common start
is history; what follows belongs to the new turn. A template that changes
earlier output (as those do which shorten past answers) shows up as a common
start that ends before the earlier output does.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranscope.llm.common import whole_text

Message = tuple[str, str]
Template = Callable[[list[Message]], str]

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that steer chat models: those of this template and of other common ones.
CONTROL_STRINGS = (TURN, BODY, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
                   "<|im_start|>", "<|im_end|>", "<|endoftext|>")
_CONTROL = re.compile("|".join(f"{re.escape(c[0])}~*{re.escape(c[1:])}" for c in CONTROL_STRINGS))
_ESCAPED = re.compile("|".join(f"{re.escape(c[0])}~+{re.escape(c[1:])}" for c in CONTROL_STRINGS))


def escape(text: str) -> str:
    """Break every control string with a tilde after its first character; one more where tildes are already there."""
    return _CONTROL.sub(lambda m: m[0][0] + "~" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def appends(template: Template) -> Template:
    """Declare that a template never changes earlier output, and that a turn's text needs only the turns just before it."""
    template.appends = True
    return template


@appends
def marked_turns(messages: list[Message]) -> str:
    """The library's template: role and text of each turn between marks."""
    return "".join(f"{TURN}{escape(role)}{BODY}{escape(text)}{END}\n" for role, text in messages)


@dataclass
class TurnRenderer:
    """Renders one conversation prefix by prefix.

    The template sees all turns so far, as it may rewrite or count any of
    them; the work grows with the square of a conversation's turns. One
    declared with ``appends`` sees at most ``history`` turns, the first and
    the latest, which bounds the work and memory of endless conversations.
    """

    template: Template
    history: int = 64
    messages: list[Message] = field(default_factory=list)
    before: str = ""
    length: int = 0

    def add(self, message: Message) -> tuple[int, str, bool]:
        """``(start, piece, rewritten)``: from offset ``start`` on, the output now reads ``piece``."""
        if getattr(self.template, "appends", False) and len(self.messages) >= self.history:
            self.messages = self.messages[:1] + self.messages[-(self.history // 2):]
            self.before = self.template(self.messages)
        self.messages.append(message)
        after = self.template(self.messages)
        common = len(self.before)
        if not after.startswith(self.before):
            common = next((i for i, (x, y) in enumerate(zip(self.before, after, strict=False)) if x != y),
                          min(len(self.before), len(after)))
        start = self.length - (len(self.before) - common)
        rewritten = common < len(self.before)
        self.before, self.length = after, start + len(after) - common
        return start, after[common:], rewritten


def format_conversations(turns: DataFrame, template: Template = marked_turns, history: int = 64) -> DataFrame:
    """One row per turn: ``conv_id, turn, place, start, piece, rewritten``.

    ``turns`` has ``conv_id, turn, role, text``; null roles and texts are
    empty, turns with equal numbers are ordered by role and text, and a null
    conversation id is a conversation of its own. Joining the pieces by
    ``place`` gives the formatted conversation; where ``rewritten`` is true
    the template changed history from ``start`` on.

    Conversations are dealt out by id and streamed in turn order. With a
    template declared with ``appends``, one with very many turns needs no more
    memory than a short one; other templates are given the whole conversation.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    turn_type = turns.schema["turn"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, place, renderer = None, 0, None
        for batch in batches:
            out = []
            for conv, role, text in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3), strict=True):
                if renderer is None or conv != current:
                    current, place, renderer = conv, 0, TurnRenderer(template, history)
                out.append((place, *renderer.add((role.as_py(), text.as_py()))))
                place += 1
            places, starts, pieces, rewritten = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(places, pa.int64()), pa.array(starts, pa.int64()),
                 pa.array(pieces, pa.string()), pa.array(rewritten, pa.bool_())],
                ["conv_id", "turn", "place", "start", "piece", "rewritten"])

    ordered = (turns.select("conv_id", "turn", whole_text("role").alias("role"), whole_text("text").alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(run, f"conv_id {id_type}, turn {turn_type}, place long, start long, piece string, rewritten boolean")


_TURN = re.compile(f"{re.escape(TURN)}(.*?){re.escape(BODY)}(.*?){re.escape(END)}\n", re.DOTALL)


def read_turns(piece: str) -> Iterator[tuple[str, str, tuple[int, int]]]:
    """Role, text and text span of each turn that ``marked_turns`` wrote into ``piece``."""
    for found in _TURN.finditer(piece):
        yield unescape(found[1]), unescape(found[2]), found.span(2)


def loss_spans(formatted: DataFrame, role: str = "assistant") -> DataFrame:
    """``formatted`` with ``loss_start, loss_end``: the offsets in the conversation that a model is trained on.

    They enclose the text of each turn of ``role`` without its marks; other
    turns have nulls.
    """
    head = F.lit(f"{TURN}{role}{BODY}")
    is_role = F.startswith("piece", head)
    return formatted.withColumns({
        "loss_start": F.when(is_role, F.col("start") + F.length(head)),
        "loss_end": F.when(is_role, F.col("start") + F.length("piece") - len(END) - 1)})


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from its formatted text.

    ``conv_id, n_turns, turns_sha256`` (role, line feed, text, line feed of
    each turn), ``loss_chars, loss_sha256`` (all text under the loss spans,
    unescaped) and ``formatted_chars``. ``formatted`` is the output of
    ``format_conversations`` with ``loss_spans``.
    """
    id_type = formatted.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([current], id_arrow), *(pa.array([v]) for v in (n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        started, current, id_arrow = False, None, pa.int64()
        for batch in batches:
            id_arrow = batch.column(0).type
            done = []
            for conv, start, piece, loss_start, loss_end in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
                if not started or conv != current:
                    if started:
                        done.append(row())
                    started, current = True, conv
                    n_turns, loss_chars, chars = 0, 0, 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                for role, text, _ in read_turns(piece):
                    n_turns += 1
                    turns.update(f"{role}\n{text}\n".encode())
                if loss_start is not None:
                    text = unescape(piece[loss_start - start:loss_end - start])
                    loss_chars += len(text)
                    loss.update(text.encode())
                chars = start + len(piece)
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if started:
            yield row()

    ordered = (formatted.select("conv_id", "start", "piece", "loss_start", "loss_end", "place")
               .repartition("conv_id").sortWithinPartitions("conv_id", "place"))
    return ordered.mapInArrow(run, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, "
                                   "loss_sha256 string, formatted_chars long")
