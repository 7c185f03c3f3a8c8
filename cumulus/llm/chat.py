"""Conversations as training text: turn order, markers and loss flags from a declarative template."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written and in which order roles may speak.

    head (with {role}) and tail stand around each turn's text.  learned: roles whose
    text a model is trained on.  follows: for each state (the last role, or "start")
    the roles that may come next.  controls: strings that have a meaning to models; a
    text that holds one gets a backslash after the string's first character, or one
    more if there are some, which `unescape` takes away again.
    """

    head: str = "<|im_start|>{role}\n"
    tail: str = "<|im_end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: Mapping[str, frozenset[str]] = field(default_factory=lambda: {
        START: frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})
    controls: tuple[str, ...] = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    @cached_property
    def _patterns(self) -> tuple[re.Pattern, re.Pattern]:
        # Each begins with a plain character, so that a search passes quickly over all other text.
        return tuple(re.compile("|".join(re.escape(c[0]) + slashes + f"(?={re.escape(c[1:])})" for c in self.controls))
                     for slashes in (r"\\*", r"\\+"))

    def escape(self, text: str) -> str:
        return self._patterns[0].sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._patterns[1].sub(lambda m: m[0][:-1], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn's text segments, each with its loss flag."""
        name = self.escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
        return [(self.head.format(role=name), False), (self.escape(text), role in self.learned), (self.tail, False)]

    def read(self, turn: str) -> tuple[str, str]:
        """(role, text) of a formatted turn."""
        before, after = self.head.split("{role}")
        if not turn.startswith(before) or not turn.endswith(self.tail):
            raise ValueError(f"not a formatted turn: {turn[:80]!r}")
        name, text = turn[len(before):len(turn) - len(self.tail)].split(after, 1)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], self.unescape(name))
        return role, self.unescape(text)


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """(conv_id, position, role, in_order, segments) for every turn, conversation by conversation.

    turns: conv_id, turn, role and text; other columns are ignored.  A null role or
    text counts as empty.  Turns are taken in the order of turn, then role, then text.
    in_order says whether the template lets the role speak there; a turn out of order
    is written all the same, and the next is judged by it.  The rows of a conversation
    stay together and in order, and no task holds a whole conversation at once.
    """
    rules = template or ChatTemplate()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, position = object(), START, 0
        for batch in batches:
            rows = []
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conv != conversation:
                    conversation, state, position = conv, START, 0
                role, text = role or "", text or ""
                rows.append((conv, position, role, role in rules.follows.get(state, ()),
                             [{"text": t, "loss": x} for t, x in rules.segments(role, text)]))
                state, position = role, position + 1
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("in_order", pa.bool_()),
                        ("segments", pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())])))])
    return (turns.selectExpr("cast(conv_id as long) conv_id", "turn", "cast(role as string) role", "cast(text as string) text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
            .mapInArrow(run, "conv_id long, position long, role string, in_order boolean, "
                             "segments array<struct<text:string,loss:boolean>>"))
