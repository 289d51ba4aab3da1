"""Chat formatting whose output can be parsed back to the very turns it was made from.

User turns are written ``[INST] text [/INST]``, assistant turns ``text </s>``
and all others ``[ROLE] role [TEXT] text [/ROLE]``. The rendered text is parsed
again by a deterministic parser. If the turns it finds differ from the source,
because a text holds control strings of its own, those turns are escaped and
the conversation is rendered again, until both are identical. Escaping puts
one more backslash before each control string; reading takes one away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL = re.compile(r"(\\*)(\[/?INST\]|</s>|\[/?ROLE\]|\[TEXT\])")
Turn = tuple[str, str]
Span = tuple[int, int]


class Malformed(ValueError):
    """A text that doesn't follow the grammar."""


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return CONTROL.sub(lambda m: m[1][1:] + m[2], text)


def render(turns: list[Turn], escaped: set[int]) -> tuple[str, list[Span]]:
    """The conversation as one text, and where assistant texts begin and end in it."""
    parts, spans, at = [], [], 0
    for i, (role, text) in enumerate(turns):
        if i in escaped:
            role, text = (role if role in ("user", "assistant") else escape(role)), escape(text)
        if role == "assistant":
            spans.append((at, at + len(text)))
            part = f"{text} </s>"
        elif role == "user":
            part = f"[INST] {text} [/INST]"
        else:
            part = f"[ROLE] {role} [TEXT] {text} [/ROLE]"
        parts.append(part)
        at += len(part)
    return "".join(parts), spans


def parse(formatted: str) -> list[Turn]:
    """The turns of a formatted conversation; raises ``Malformed`` if it isn't one."""
    marks = [(m.start(2), m[2]) for m in CONTROL.finditer(formatted) if not m[1]]
    turns, at, next_mark = [], 0, 0

    def until(mark: str) -> str:
        nonlocal at, next_mark
        if next_mark == len(marks) or marks[next_mark][1] != mark or formatted[at : marks[next_mark][0]][-1:] != " ":
            raise Malformed(f"expected {mark} after character {at}")
        begin, at = at, marks[next_mark][0] + len(mark)
        next_mark += 1
        return unescape(formatted[begin : at - len(mark) - 1])

    def opened(mark: str) -> bool:
        nonlocal at, next_mark
        if next_mark == len(marks) or marks[next_mark] != (at, mark) or formatted[at + len(mark) : at + len(mark) + 1] != " ":
            return False
        at, next_mark = at + len(mark) + 1, next_mark + 1
        return True

    while at < len(formatted):
        if opened("[INST]"):
            turns.append(("user", until("[/INST]")))
        elif opened("[ROLE]"):
            role = until("[TEXT]")
            at += 1
            turns.append((role, until("[/ROLE]")))
        else:
            turns.append(("assistant", until("</s>")))
    return turns


def format_turns(turns: list[Turn]) -> tuple[str, list[Span]]:
    """Render, parse and escape until the parser recovers exactly the given turns."""
    escaped: set[int] = set()
    while True:
        formatted, spans = render(turns, escaped)
        try:
            if parse(formatted) == turns:
                return formatted, spans
        except Malformed:
            pass
        conflicting = {i for i, turn in enumerate(turns) if i not in escaped and any(map(CONTROL.search, turn))}
        if not conflicting:
            raise Malformed("a conversation can't be told from its formatted text")
        escaped |= conflicting


def format_conversations(rows: DataFrame) -> DataFrame:
    """One formatted text per conversation.

    ``rows`` holds ``conv_id, turn, role, text``, one row per turn, in any
    order; further columns are ignored. Returns ``conv_id, n_turns, formatted,
    loss_spans``: the spans, in characters, cover the assistant texts, on which
    a model is trained. Null roles and texts count as empty, a null turn number
    comes first, and rows that share one follow by role and text. Repeated rows
    are turns of their own; rows without ``conv_id`` form one conversation.
    """
    turns = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                             F.coalesce("text", F.lit("")).alias("text")))).alias("turns")
    ).select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = [[(t["role"], t["text"]) for t in c] for c in batch.column(1).to_pylist()]
            made = [format_turns(source) for source in sources]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sources], pa.int64()),
                    pa.array([text for text, _ in made], pa.string()),
                    pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans in made], _SPANS),
                ],
                ["conv_id", "n_turns", "formatted", "loss_spans"],
            )

    kind = rows.schema["conv_id"].dataType.simpleString()
    return turns.mapInArrow(
        formatted, f"conv_id {kind}, n_turns long, formatted string, loss_spans array<struct<start:int,end:int>>"
    )


def read_conversations(formatted: DataFrame, *keep: str) -> DataFrame:
    """``conv_id, turns, loss_text`` as read back from formatted texts and their loss spans, without escapes.

    ``keep`` names further columns to pass through.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            turns = [[{"role": role, "text": text} for role, text in parse(t)] for t in texts]
            loss = ["".join(unescape(t[s["start"] : s["end"]]) for s in own) for t, own in zip(texts, spans)]
            made = [*batch.columns[2:], pa.array(turns, _TURNS), pa.array(loss, pa.string())]
            yield pa.RecordBatch.from_arrays(made, ["conv_id", *keep, "turns", "loss_text"])

    passed = formatted.select("conv_id", *keep)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in passed.schema.fields)
    return formatted.select("formatted", "loss_spans", F.col("conv_id"), *(F.col(c).alias(f"_{c}") for c in keep)).mapInArrow(
        read, f"{schema}, turns array<struct<role:string,text:string>>, loss_text string"
    )


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
