"""Conversations as training texts, and back.

A template turns the rows of a conversation into one text and marks the spans
that count in the training loss. Control strings that stand inside a message
are escaped, so that no message can end its own turn or begin another one, and
every text can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.templates import compile_template

HEADER, TEXT, END = CONTROLS = ("<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>")
#: Every turn with its role; the loss covers what the assistant says.
TEMPLATE = (
    "{% for message in messages %}"
    + HEADER + "{{ message.role | escape }}" + TEXT
    + "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}" + END
    + "{% endfor %}"
)
FORMATTED = "formatted string, loss array<struct<start: int, end: int>>"
TURNS = "turns array<struct<role: string, text: string>>, loss_texts array<string>"


def escaping(controls: tuple[str, ...]) -> tuple[Callable[[str], str], Callable[[str], str]]:
    """Functions that escape control strings in a text and undo it.

    A backslash goes in after the first character of a control string; where
    backslashes stand there already, one more does. The first character of a
    control string may not come again inside any of them.
    """
    stems = [c.strip() for c in controls]
    if any(len(c) < 2 or "\\" in c or {d[0] for d in stems} & set(c[1:]) for c in stems):
        raise ValueError(f"control strings can't be told apart: {controls}")
    rest = "|".join(f"{re.escape(c[0])}(?=\\\\*{re.escape(c[1:])})" for c in stems)
    escaped = "|".join(f"{re.escape(c[0])}\\\\(?=\\\\*{re.escape(c[1:])})" for c in stems)
    add, remove = re.compile(rest), re.compile(escaped)
    return lambda text: add.sub(lambda m: m[0] + "\\", text), lambda text: remove.sub(lambda m: m[0][0], text)


def format_conversations(rows: DataFrame, template: str = TEMPLATE, controls: tuple[str, ...] = CONTROLS) -> DataFrame:
    """``conv_id, formatted, loss``: one text for each conversation of ``rows``
    (``conv_id``, ``turn``, ``role``, ``text``), and the spans of it, in code
    points, that count in the loss.

    Turns stand in order of ``turn``, null first, and equal ones in order of role
    and text; repeated rows are turns of their own. Null roles and texts are
    empty. Rows with a null ``conv_id`` are one conversation. Other columns are
    ignored. A conversation is one text, so it must fit in one task. The template
    gets ``messages`` and the filter ``escape``.
    """
    turn = F.struct("turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("messages"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template, {"escape": escaping(controls)[0]})
        for batch in batches:
            done = [write({"messages": messages}) for messages in batch["messages"].to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in d.spans] for d in done]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.record_batch([batch["conv_id"], pa.array([d.text for d in done], pa.string()), pa.array(spans, kind)], ["conv_id", "formatted", "loss"])

    return whole.mapInArrow(render, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {FORMATTED}")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The turns and the texts under the loss, read back from the texts that
    :func:`format_conversations` writes with its own template.

    Returns ``conv_id, formatted, turns, loss_texts``, all of them unescaped but
    ``formatted``.
    """
    turn = re.compile("(.*?)".join(map(re.escape, CONTROLS)), re.S)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = escaping(CONTROLS)[1]
        for batch in batches:
            texts = batch["formatted"].to_pylist()
            turns = [[{"role": plain(m[1]), "text": plain(m[2])} for m in turn.finditer(t)] for t in texts]
            loss = [[plain(t[s["start"] : s["end"]]) for s in spans] for t, spans in zip(texts, batch["loss"].to_pylist())]
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.record_batch([batch["conv_id"], batch["formatted"], pa.array(turns, kind), pa.array(loss, pa.list_(pa.string()))], ["conv_id", "formatted", "turns", "loss_texts"])

    return formatted.mapInArrow(read, f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, formatted string, {TURNS}")


def digests(conversations: DataFrame) -> DataFrame:
    """Counts and digests of what :func:`read_conversations` gives, to compare
    texts without moving them: ``conv_id, n_turns, turns_sha256, loss_chars,
    loss_sha256, formatted_chars``."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss_texts", "")
    return conversations.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
