"""Chat formatting: each reply becomes a training example of its own.

An example is the conversation up to and including one assistant turn, in one
string.  Only that reply is trained on; the turns before it are context.

Template: ``[INST]role``, a line break, the text and ``[/INST]`` for any turn but
the assistant's, whose text is followed by ``</s>``.  Where a text holds one of
these control strings, or ``<s>``, a backslash after its first character keeps
it from being read as one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ASSISTANT = "assistant"
CONTROL = re.compile(r"([<\[])(\\*(?:/?s>|/?INST\]))")
ESCAPED = re.compile(r"([<\[])\\(\\*(?:/?s>|/?INST\]))")
TURN = re.compile(r"\[INST\](?P<role>.*?)\n(?P<text>.*?)\[/INST\]|(?P<reply>.*?)</s>", re.DOTALL)
BYTES_AT_ONCE = 1 << 24


def escape(text: str) -> str:
    """Keep control strings in ``text`` from being read as such; :func:`unescape` reverses it."""
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def format_turn(role: str, text: str) -> str:
    """One turn in the template.  A line break in a role is written as a backslash and ``n``."""
    if role == ASSISTANT:
        return f"{escape(text)}</s>"
    role = role.replace("\\", r"\\").replace("\n", r"\n")
    return f"[INST]{escape(role)}\n{escape(text)}[/INST]"


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """The turns (role, text) of a formatted conversation."""
    for turn in TURN.finditer(text):
        if turn["reply"] is not None:
            yield ASSISTANT, unescape(turn["reply"])
        else:
            role = re.sub(r"\\(.)", lambda x: "\n" if x[1] == "n" else x[1], unescape(turn["role"]))
            yield role, unescape(turn["text"])


def examples(turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, int | None, int | None]]:
    """Examples (text, start and end of the reply) of one conversation's turns.

    Turns after the last reply form a last example without one.
    """
    text, open_end = "", False
    for role, said in turns:
        start, text = len(text), text + format_turn(role, said)
        open_end = role != ASSISTANT
        if not open_end:
            yield text, start, len(text) - len("</s>")
    if open_end:
        yield text, None, None


def in_batches(rows: Iterator[tuple], schema: pa.Schema, text: int | None = None) -> Iterator[pa.RecordBatch]:
    """Arrow batches of ``rows``, cut where the ``text`` column (by place) has gathered enough characters."""
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += 100 + (len(row[text]) if text is not None else 0)
        if size > BYTES_AT_ONCE:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x, strict=True)) for x in waiting], schema)
            waiting, size = [], 0
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x, strict=True)) for x in waiting], schema)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Expand conversations into one training example per assistant turn.

    ``turns`` has conv_id, turn, role and text; conversations are ordered by turn
    (null first), then role and text, and repeated rows all count.  Null roles and
    texts are taken as empty, and rows without conv_id form one conversation.

    Returns conv_id, example (from 0), text, and loss_start and loss_end, the
    reply's place in it in characters: what to train on.  Where a conversation
    doesn't end with a reply, a last example holds all of it and has nulls there.
    A conversation's examples follow one another in one partition.  Its last one
    holds the whole conversation, which therefore has to fit in a task's memory.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    declared = StructType.fromDDL(f"conv_id {kind}, example int, text string, loss_start int, loss_end int")
    schema = to_arrow_schema(declared)
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    rows = turns.select("conv_id", "turn", text("role"), text("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for conversation, said in groupby(rows_of(batches), key=lambda row: row[0]):
                for i, example in enumerate(examples(row[1:] for row in said)):
                    yield conversation, i, *example

        yield from in_batches(found(), schema, text=2)

    return rows.mapInArrow(expand, declared)


def read_conversations(examples: DataFrame) -> DataFrame:
    """Read conversations back from their examples, and digest turns and trained text.

    ``examples`` must come as :func:`format_conversations` returns them, a
    conversation's examples one after the other in a partition.  Per conversation:
    conv_id; n_turns and turns_sha256, over role, line break, text and line break of
    each turn; loss_chars and loss_sha256, over all replies trained on; and
    formatted_chars, the length of all its examples.
    """
    kind = examples.schema["conv_id"].dataType.simpleString()
    declared = StructType.fromDDL(
        f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    schema = to_arrow_schema(declared)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for conversation, own in groupby(rows_of(batches), key=lambda row: row[0]):
                trained, trained_chars, chars, last = sha256(), 0, 0, ""
                for _, last, start, end in own:
                    reply = unescape(last[start:end]) if start is not None else ""
                    trained.update(reply.encode())
                    trained_chars, chars = trained_chars + len(reply), chars + len(last)
                turns, count = sha256(), 0
                for count, (role, text) in enumerate(parse_turns(last), 1):  # the last example holds all turns
                    turns.update(f"{role}\n{text}\n".encode())
                yield conversation, count, turns.hexdigest(), trained_chars, trained.hexdigest(), chars

        yield from in_batches(found(), schema)

    return examples.select("conv_id", "text", "loss_start", "loss_end").mapInArrow(read, declared)
