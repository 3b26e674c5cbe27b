"""Formatting conversations for training, with a mask over what the assistant says."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from stratus.llm.chat_templates import compile_template

TEMPLATE = (
    "{% for message in messages %}<|im_start|>{{ message.role | name }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | text }}{% endgeneration %}"
    "{% else %}{{ message.text | text }}{% endif %}<|im_end|>\n{% endfor %}"
)
# Strings that common chat formats give a meaning.
CONTROLS = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
PART_CHARS = 4_000_000

_CONTROL = re.compile("|".join(rf"{re.escape(c[0])}(\\*){re.escape(c[1:])}" for c in CONTROLS))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\(\\*){re.escape(c[1:])}" for c in CONTROLS))
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Puts a backslash after the first character of every control string, and one more where there are some already."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    """Undoes ``escape``."""
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def escape_name(role: str) -> str:
    """``escape`` for a role, which has to stay on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_name(role: str) -> str:
    """Undoes ``escape_name``."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _turns(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def format_conversations(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """(conv_id, part, text, spans) with conversations rendered by ``template``, turns in order.

    ``spans`` are the (start, end) code points of ``text`` to train on. A text of
    over ``PART_CHARS`` characters continues in the next part, so a conversation
    that holds most of a table streams through its task. Null roles and texts are
    empty; equal turn numbers are ordered by role and text; rows without conv_id
    are one conversation.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = compile_template(template, {"text": escape, "name": escape_name})
        for conv_id, rows in groupby(_turns(batches), lambda r: r["conv_id"]):
            messages = ({"role": r["role"] or "", "text": r["text"] or ""} for r in rows)
            part, size, texts, spans = 0, 0, [], []
            for text, trained in run(messages):
                if trained:
                    spans.append({"start": size, "end": size + len(text)})
                texts.append(text)
                size += len(text)
                if size >= PART_CHARS and text.endswith("\n") and not trained:
                    yield _batch(conv_id, part, "".join(texts), spans)
                    part, size, texts, spans = part + 1, 0, [], []
            if texts or not part:
                yield _batch(conv_id, part, "".join(texts), spans)

    def _batch(conv_id: object, part: int, text: str, spans: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"conv_id": conv_id, "part": part, "text": text, "spans": spans}], schema=arrow)

    id_field = conversations.schema["conv_id"]
    arrow = pa.schema([("conv_id", pa.string() if id_field.dataType.typeName() == "string" else pa.int64()), ("part", pa.int32()), ("text", pa.string()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
    schema = f"conv_id {'string' if id_field.dataType.typeName() == 'string' else 'long'}, part int, text string, spans array<struct<start:long,end:long>>"
    ordered = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(render, schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of conversations read from the output of ``format_conversations`` with its default template.

    Takes the rows where and in the order in which they were made: nothing may
    be shuffled in between.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, parts in groupby(_turns(batches), lambda r: r["conv_id"]):
            turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for part in parts:
                text = part["text"]
                chars += len(text)
                for role, said in _TURN.findall(text):
                    turns.update(f"{unescape_name(role)}\n{unescape(said)}\n".encode("utf-8", "surrogatepass"))
                    n_turns += 1
                for span in part["spans"]:
                    own = unescape(text[span["start"] : span["end"]])
                    loss.update(own.encode("utf-8", "surrogatepass"))
                    loss_chars += len(own)
            row = [conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()], strict=True)], names=names)

    spark_type = formatted.schema["conv_id"].dataType.simpleString()
    id_type = pa.string() if spark_type == "string" else pa.int64()
    return formatted.mapInArrow(read, f"conv_id {spark_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
