"""Chat formatting: conversations as training text with a loss mask.

A declarative template says how turns are marked and which roles are learned; a
finite-state machine over the roles checks the order of turns while the text
segments are emitted.  Marks that occur inside turn texts are escaped
reversibly, so ``read_chats`` recovers every turn from the formatted text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.llm.blocks import arrow_type, record_batches, rows, spark_schema


@dataclass(frozen=True)
class ChatTemplate:
    """How a conversation is written.

    ``marks`` holds the opening and closing mark of each role.  Any other role is
    written as ``other[0]``, its percent-encoded name, ``other[1]``, the text and
    ``other[2]``.  ``follows`` is the machine's transition table: for the role
    before ("" at the start) the roles that may come next.  Texts of the
    ``learned`` roles carry loss.  Where a mark occurs in a text, ``escape`` is
    put after the mark's first character.
    """

    marks: dict[str, tuple[str, str]] = field(
        default_factory=lambda: {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
    )
    other: tuple[str, str, str] = ("<|role:", "|>", "<|end|>")
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    learned: tuple[str, ...] = ("assistant",)
    escape: str = "\\"

    def __post_init__(self):
        for a in self._controls:
            for b in self._controls:
                for i in range(1, len(a) - 1):
                    if a[i:].startswith(b) or b.startswith(a[i:]):
                        raise ValueError(f"marks {a!r} and {b!r} overlap, so escapes could not be undone")

    @cached_property
    def _controls(self) -> list[str]:
        return sorted({m for pair in self.marks.values() for m in pair} | {self.other[0], self.other[2]})

    @cached_property
    def _marked(self) -> re.Pattern:
        return re.compile("|".join(f"{re.escape(m[0])}(?={re.escape(self.escape)}*{re.escape(m[1:])})" for m in self._controls))

    @cached_property
    def _escaped(self) -> re.Pattern:
        e = re.escape(self.escape)
        return re.compile("|".join(f"(?<={re.escape(m[0])}){e}(?={e}*{re.escape(m[1:])})" for m in self._controls))

    def around(self, role: str) -> tuple[str, str]:
        return self.marks.get(role) or (f"{self.other[0]}{quote(role, safe='')}{self.other[1]}", self.other[2])

    def escaped(self, text: str) -> str:
        return self._marked.sub(lambda m: m[0] + self.escape, text)

    def unescaped(self, text: str) -> str:
        return self._escaped.sub("", text)

    def turn(self, written: str) -> tuple[str, str]:
        """Role and text of one written turn."""
        for role, (start, end) in self.marks.items():
            if written.startswith(start) and written.endswith(end):
                return role, self.unescaped(written[len(start) : -len(end)])
        name, _, rest = written.removeprefix(self.other[0]).partition(self.other[1])
        return unquote(name), self.unescaped(rest.removesuffix(self.other[2]))


def format_chats(
    turns: DataFrame, template: ChatTemplate | None = None, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Text segments of all conversations: conv_id, turn_no (from 0), text, loss, in_order.

    A formatted conversation is the texts of its segments, in the order of the
    rows.  Turns are ordered by ``turn``, ties by role and text; repeated rows are
    turns of their own.  A null text is empty, a null role is the role "", and rows
    with a null ``conv_id`` form one conversation.  ``in_order`` is false from the
    first turn whose role the template does not allow there; no turn is dropped.

    Rows are sorted by conversation and stream through the machine, so the memory
    taken does not depend on the length of a conversation.
    """
    template = template or ChatTemplate()
    empty = F.lit("")
    own = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )
    schema = pa.schema(
        [("conv_id", arrow_type(own, "conv_id")), ("turn_no", pa.int64()), ("text", pa.string()), ("loss", pa.bool_()), ("in_order", pa.bool_())]
    )

    def segments(turns: Iterator[tuple]) -> Iterator[tuple]:
        for conv, same in groupby(turns, key=lambda r: r[0]):
            state, good = "", True
            for number, (_, _, role, text) in enumerate(same):
                good = good and role in template.follows.get(state, ())
                start, end = template.around(role)
                yield conv, number, start, False, good
                yield conv, number, template.escaped(text), role in template.learned, good
                yield conv, number, end, False, good
                state = role

    ordered = own.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(lambda batches: record_batches(segments(rows(batches)), schema), spark_schema(schema))


def read_chats(segments: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """What formatted conversations say, one row each, recovered from their text.

    Reads the segments in the order in which ``format_chats`` gives them.  Returns
    conv_id, n_turns, turns_sha256 (role, newline, text, newline of every turn),
    loss_chars and loss_sha256 (the text under the loss mask, without escapes),
    formatted_chars and in_order (whether every turn stood where it may).
    """
    template = template or ChatTemplate()
    schema = pa.schema(
        [
            ("conv_id", arrow_type(segments, "conv_id")),
            ("n_turns", pa.int64()),
            ("turns_sha256", pa.string()),
            ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()),
            ("formatted_chars", pa.int64()),
            ("in_order", pa.bool_()),
        ]
    )

    def read(found: Iterator[tuple]) -> Iterator[tuple]:
        for conv, same in groupby(found, key=lambda r: r[0]):
            n_turns = loss_chars = chars = 0
            said, learned, good = hashlib.sha256(), hashlib.sha256(), True
            for _, parts in groupby(same, key=lambda r: r[1]):
                written = []
                for _, _, text, loss, in_order in parts:
                    written.append(text)
                    good = good and in_order
                    if loss:
                        plain = template.unescaped(text)
                        loss_chars += len(plain)
                        learned.update(plain.encode())
                whole = "".join(written)
                role, text = template.turn(whole)
                said.update(f"{role}\n{text}\n".encode())
                n_turns, chars = n_turns + 1, chars + len(whole)
            yield conv, n_turns, said.hexdigest(), loss_chars, learned.hexdigest(), chars, good

    return segments.mapInArrow(lambda batches: record_batches(read(rows(batches)), schema), spark_schema(schema))
