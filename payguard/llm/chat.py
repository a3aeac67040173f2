"""Conversations as training text that reads back to exactly the same turns.

Grammar: a conversation is any number of turns, and a turn is ``<|im_start|>``, the role,
a line break, the text, ``<|im_end|>`` and a line break. Each turn is first written as it
is and read again by the parser below. Where the turn that comes back differs, control
strings inside its role or text are escaped until it is identical.

An escape is a backslash after ``<|``; the parser takes one away, so text that already
holds an escaped control string survives too. ``<|im_line|>`` is a line break in a role.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, LINE = "<|im_start|>", "<|im_end|>", "<|im_line|>"
_ANY = re.compile(r"<\|(\\*im_(?:start|end|line)\|>)")
_ESCAPED = re.compile(r"<\|\\(\\*im_(?:start|end|line)\|>)")


class NotInGrammar(ValueError):
    """The text is not a sequence of turns."""


def escape(text: str) -> str:
    """``text`` with one more backslash in every control string."""
    return _ANY.sub(r"<|\\\1", text)


def unescape(text: str) -> str:
    """``text`` with one backslash less in every escaped control string."""
    return _ESCAPED.sub(r"<|\1", text)


def parse(text: str) -> Iterator[tuple[str, str, int, int]]:
    """Role and text of every turn, and where the written text starts and ends."""
    at = 0
    while at < len(text):
        line = text.find("\n", at)
        end = text.find(CLOSE, line)
        if line < 0 or end < 0 or not text.startswith(OPEN, at) or not text.startswith("\n", end + len(CLOSE)):
            raise NotInGrammar(text[at : at + 80])
        role, body = text[at + len(OPEN) : line], text[line + 1 : end]
        if OPEN in role or CLOSE in role or OPEN in body:
            raise NotInGrammar(text[at : at + 80])
        yield unescape(role.replace(LINE, "\n")), unescape(body), line + 1, end
        at = end + len(CLOSE) + 1


def render(role: str, text: str) -> tuple[str, int, int]:
    """One turn as written text, and where its text starts and ends in there."""
    for name, body in ((role, text), (escape(role).replace("\n", LINE), escape(text))):
        written = f"{OPEN}{name}\n{body}{CLOSE}\n"
        try:
            turns = list(parse(written))
        except NotInGrammar:
            continue
        if [turn[:2] for turn in turns] == [(role, text)]:
            return written, *turns[0][2:]
    raise AssertionError("an escaped turn must read back")


def format_turns(turns: DataFrame, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """``conv_id, turn, role, formatted, loss_from, loss_to``, one row per row of ``turns``.

    A conversation's training text is its ``formatted`` values by turn, one after another.
    The loss covers the characters ``loss_from`` to ``loss_to - 1`` of the turns whose role
    is in ``learned``; both are null elsewhere. A null role or text is empty.
    """

    @F.arrow_udf("struct<formatted: string, start: int, stop: int>")
    def written(roles: pa.Array, texts: pa.Array) -> pa.Array:
        rows = [render(role or "", text or "") for role, text in zip(roles.to_pylist(), texts.to_pylist(), strict=True)]
        columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.string(), pa.int32(), pa.int32()))]
        return pa.StructArray.from_arrays(columns, ["formatted", "start", "stop"])

    rows = turns.select("conv_id", "turn", "role", written("role", "text").alias("w"))
    loss = F.col("role").isin(*learned)
    return rows.select(
        "conv_id", "turn", "role", "w.formatted", F.when(loss, F.col("w.start")).alias("loss_from"), F.when(loss, F.col("w.stop")).alias("loss_to")
    )


class _Reader:
    """What one conversation's training text says, read turn by turn."""

    def __init__(self, conversation: int | None) -> None:
        self.conversation, self.turns, self.characters, self.learned = conversation, 0, 0, 0
        self.said, self.loss = hashlib.sha256(), hashlib.sha256()

    def read(self, formatted: str, start: int | None, stop: int | None) -> None:
        for role, text, _, _ in parse(formatted):
            self.turns += 1
            self.said.update(f"{role}\n{text}\n".encode())
        self.characters += len(formatted)
        if start is not None:
            under = unescape(formatted[start:stop])
            self.learned += len(under)
            self.loss.update(under.encode())

    def row(self) -> tuple:
        return self.conversation, self.turns, self.said.hexdigest(), self.learned, self.loss.hexdigest(), self.characters


READ_BACK = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, what the parser finds in the output of ``format_turns``.

    ``turns_sha256`` is the digest of role, line break, text and line break of every turn,
    ``loss_sha256`` that of all text under the loss. Turns are read by number, null first,
    ties by role and text; rows with a null ``conv_id`` are one conversation. A digest
    reads its text from start to end, so a conversation is one task's work, but it streams
    through that task and is never held as a whole.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        names = [field.split()[0] for field in READ_BACK.split(", ")]
        for batch in batches:
            for conversation, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_from", "loss_to")), strict=True):
                if now is None or conversation != now.conversation:
                    done += [now.row()] if now else []
                    now = _Reader(conversation)
                now.read(*turn)
            if done:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*done, strict=True))], names)
                done = []
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in now.row()], names)

    dealt = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "formatted")
    return dealt.select("conv_id", "formatted", "loss_from", "loss_to").mapInArrow(read, READ_BACK)
