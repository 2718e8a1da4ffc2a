"""Format conversations as training texts, mark what the model learns, and read them back.

Texts may hold the very strings that control a chat format. Such a string gets an
escape character after its first character, so it can't be taken for a control, and
reading back takes the escape away again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.chat_templates import compile_template

#: Strings that control common chat formats.
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "<|turn|>", "<|says|>", "<|end|>", "<|im_start|>", "<|im_end|>",
            "<|endoftext|>")
#: U+2060, the word joiner, which has no width.
ESCAPE = "\u2060"

#: Marks every turn; the model learns the assistant's texts.
TURNS_TEMPLATE = (
    "{% for message in messages %}<|turn|>{{ message.role | escape }}<|says|>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|end|>\n{% endfor %}")

_ESCAPABLE = re.compile("|".join(f"({re.escape(c[0])})({ESCAPE}*)(?={re.escape(c[1:])})" for c in CONTROLS))
_TURN = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*?)<\|end\|>\n", re.S)


def escape_controls(text: str) -> str:
    """Add one escape character inside every control string, also where some are there already."""
    return _ESCAPABLE.sub(lambda m: m[0] + ESCAPE, text)


def unescape_controls(text: str) -> str:
    """Take away what :func:`escape_controls` added."""
    return _ESCAPABLE.sub(lambda m: m[0].removesuffix(ESCAPE), text)


def format_conversations(turns: DataFrame, template: str = TURNS_TEMPLATE, id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One training text per conversation: ``(id, formatted, learnt)``.

    ``learnt`` lists the ranges of ``formatted``, in code points with exclusive ends,
    that the model learns to write; all other text is context. Turns go by number,
    those without one first; equal numbers by role and text, so repeated rows stay and
    the order is the same on every run. Null roles and texts are empty. Rows with a
    null conversation id are left out.

    A conversation is one training text, so its turns meet in one row; its length
    bounds the memory that a task needs.
    """
    rows = turns.select(F.col(id_col).cast("long").alias("id"), F.struct(
        F.col(turn_col).cast("long").alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text")).alias("message")).where("id IS NOT NULL")
    whole = rows.groupBy("id").agg(F.array_sort(F.collect_list("message")).alias("messages"))
    whole = whole.select("id", F.transform("messages", lambda m: F.struct(m["role"], m["text"])).alias("messages"))
    return whole.mapInArrow(_formatter(template), "id long, formatted string, learnt array<struct<start:int,end:int>>")


def _formatter(template: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, escape_controls)
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = [render(messages=[dict(zip(("role", "text"), m.values(), strict=True)) for m in messages])
                         for messages in part.column(1).to_pylist()]
                learnt = [[{"start": a, "end": b} for a, b in text.spans()] for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([text.text for text in texts], pa.string()), pa.array(learnt, spans)],
                    names=["id", "formatted", "learnt"])

    return run


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a text made with ``TURNS_TEMPLATE``."""
    return [(unescape_controls(role), unescape_controls(text)) for role, text in _TURN.findall(formatted)]


def read_learnt(formatted: str, learnt: list[tuple[int, int]]) -> str:
    """All text that the model learns to write, without escapes."""
    return "".join(unescape_controls(formatted[start:end]) for start, end in learnt)
