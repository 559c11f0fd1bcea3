"""Conversations as training text, with the place of every turn.

A template is a function from a list of (role, text) turns to one string and is
treated as a black box: it is called on one turn, two turns and so on, and what
each call adds is the span of that turn.  A template whose longer output does
not begin with the shorter one rewrites history; the first such turn is
reported, as spans from there on would point at other text.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.batches import map_batches

Template = Callable[[list[tuple[str, str]]], str]

_CONTROL = re.compile(r"</?s>|\[/?(?:INST|SYS|TURN)\b")


def escape(text: str) -> str:
    """The text with its backslashes doubled and its control strings broken up
    by one, so that none of them can be read as a mark of the template."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def inst_template(turns: list[tuple[str, str]]) -> str:
    """User turns in [INST] marks, answers closed by </s>, other roles named in a [TURN] mark."""
    out = ["<s>"]
    for role, text in turns:
        if role == "user":
            out.append(f"[INST]{escape(text)}[/INST]")
        elif role == "assistant":
            out.append(f"{escape(text)}</s>")
        else:
            name = escape(role).replace("]\n", "]\\\n")  # the mark ends with these two
            out.append(f"[TURN {name}]\n{escape(text)}[/TURN]")
    return "".join(out)


_TURN = re.compile(r"\[INST\](?P<user>.*?)\[/INST\]|\[TURN (?P<role>.*?)\]\n(?P<other>.*?)\[/TURN\]|(?P<assistant>.*?)</s>",
                   re.DOTALL)


def read_inst(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``inst_template`` wrote."""
    turns = []
    for m in _TURN.finditer(formatted, len("<s>")):
        role = "user" if m["user"] is not None else "assistant" if m["assistant"] is not None else unescape(m["role"])
        turns.append((role, unescape(m["user"] or m["assistant"] or m["other"] or "")))
    return turns


def turn_spans(turns: list[tuple[str, str]], template: Template,
               written: Callable[[str], str] = escape) -> tuple[str, list[tuple[int, int, int, int]], int | None]:
    """The output for all turns, per turn the start and end of its span and of
    its text in it, and the first turn whose output rewrites history (or None).

    ``written`` is how the template writes a text.  The place of the text in its
    span is where taking it out leaves what an empty turn adds.  If the template
    changes the text in another way, the text span is empty.
    """
    spans: list[tuple[int, int, int, int]] = []
    before = template([])
    for k, (role, text) in enumerate(turns):
        after = template(turns[:k + 1])
        if not after.startswith(before):
            return template(turns), spans, k
        bare = template([*turns[:k], (role, "")])[len(before):]
        own, start = written(text), len(before)
        place = end = len(after)
        at = after.find(own, start) if own else -1
        while at >= 0:
            if after[start:at] + after[at + len(own):] == bare:
                place, end = at, at + len(own)
                break
            at = after.find(own, at + 1)
        spans.append((start, len(after), place, end))
        before = after
    return before, spans, None


def format_conversations(df: DataFrame, template: Template = inst_template,
                         written: Callable[[str], str] = escape, id: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``id``, ``formatted``, ``spans`` (role, start, end,
    text_start and text_end per turn, in characters) and ``rewritten_at``.

    Turns are ordered by ``turn``, a null one first, equal ones by role and
    text; repeated rows are turns of their own.  A null role or text counts as
    empty.  Rows without an id form one conversation.
    """
    turns = df.groupBy(df[id].alias("id")).agg(F.sort_array(F.collect_list(F.struct(
        df[turn].alias("turn"), F.coalesce(df[role], F.lit("")).alias("role"),
        F.coalesce(df[text], F.lit("")).alias("text")))).alias("turns"))
    span = "struct<role:string,start:bigint,end:bigint,text_start:bigint,text_end:bigint>"

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                outputs, spans, rewritten = [], [], []
                for conversation in part.column(1).to_pylist():
                    pairs = [(t["role"], t["text"]) for t in conversation]
                    output, places, at = turn_spans(pairs, template, written)
                    outputs.append(output)
                    spans.append([dict(zip(("role", "start", "end", "text_start", "text_end"), (r, *p)))
                                  for (r, _), p in zip(pairs, places)])
                    rewritten.append(at)
                kind = pa.list_(pa.struct([("role", pa.string()), *((n, pa.int64()) for n in (
                    "start", "end", "text_start", "text_end"))]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(outputs, pa.string()), pa.array(spans, kind), pa.array(rewritten, pa.int64())],
                    ["id", "formatted", "spans", "rewritten_at"])

    kind = df.schema[id].dataType.simpleString()
    return map_batches(turns, run, f"id {kind}, formatted string, spans array<{span}>, rewritten_at bigint") \
        .withColumnRenamed("id", id)


def conversation_digests(formatted: DataFrame, id: str = "conv_id") -> DataFrame:
    """Digests of what can be read back from formatted conversations: all
    turns, and the assistant texts that a loss mask over the spans leaves."""
    from hashlib import sha256

    def run(batches):
        for batch in batches:
            rows = []
            for output, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = read_inst(output)
                loss = "".join(unescape(output[s["text_start"]:s["text_end"]]) for s in spans if s["role"] == "assistant")
                told = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((len(turns), sha256(told.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest(),
                             len(output)))
            columns = [*zip(*rows)] if rows else [()] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema[id].dataType.simpleString()
    return map_batches(formatted.select(id, "formatted", "spans"), run,
                       f"id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
                       "formatted_chars bigint").withColumnRenamed("id", id)
