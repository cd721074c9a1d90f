"""Conversations as training text: typed content parts, turn markers and a loss mask."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = "struct<type:string,text:string,uri:string,units:double>"
OUTPUT = ("conv_id long, formatted string, loss array<struct<start:int,end:int>>, "
          "attachments array<struct<name:string,uri:string,tokens:long>>")
OPEN, CLOSE = "<|", "|>"
END = f"{OPEN}end{CLOSE}"
# Tokens that one unit of an attachment expands to: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}


class Formatter:
    """Visits the parts of a conversation in order and collects its text and attachments."""

    def __init__(self) -> None:
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> str:
        kind = part["type"] or "text"
        return getattr(self, f"visit_{kind}", self.visit_text)(part)

    def visit_text(self, part: dict) -> str:
        return escape(part["text"] or "")

    def _attached(self, part: dict) -> str:
        kind = part["type"]
        name = f"{kind}_{len(self.attachments) + 1}"
        units = part["units"] if part["units"] is not None else 1
        self.attachments.append({"name": name, "uri": part["uri"], "tokens": round(units * TOKENS_PER_UNIT[kind])})
        return f"{OPEN}{name}{CLOSE}"

    visit_image = visit_audio = visit_document = _attached


def escape(text: str) -> str:
    """Keep a text from holding a marker, also together with what stands before or after it: ``unescape`` gives it back."""
    return text.replace("\\", "\\\\").replace("|", "\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``, or instead of the text ``parts``, an array of ``PART``
    whose types are text, image, audio or document (a part of another type counts as text). Other columns
    are ignored, also one named ``parts`` that is no array. Returns ``conv_id``, ``formatted``, ``loss`` (spans of code points, one for each assistant's
    turn, the end exclusive) and ``attachments`` (``name`` of the placeholder, ``uri`` and the ``tokens`` it
    expands to), in order.

    Turns are sorted by ``turn``, then role and content; nulls come first, repeated rows stay. A null role or text is
    empty. A row with a null ``conv_id`` is a conversation of its own. A conversation is built in one task, as it is one text.
    """
    parts = F.col("parts").cast(f"array<{PART}>") if dict(turns.dtypes).get("parts", "").startswith("array") else F.array(F.struct(
        F.lit("text").alias("type"), "text", F.lit(None).cast("string").alias("uri"), F.lit(None).cast("double").alias("units")))
    turn = F.struct("turn", "role", F.coalesce(parts, F.array().cast(f"array<{PART}>")).alias("parts"))
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()).alias("alone")
    rows = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id"), alone).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return rows.drop("alone").mapInArrow(_format, OUTPUT)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            rows = [{"conv_id": r["conv_id"], **formatted(r["turns"])} for r in batch.slice(start, 500).to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)


SCHEMA = pa.schema([
    ("conv_id", pa.int64()), ("formatted", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ("attachments", pa.list_(pa.struct([("name", pa.string()), ("uri", pa.string()), ("tokens", pa.int64())])))])


def formatted(turns: list[dict]) -> dict:
    """The text of sorted turns: ``<|turn|>role<|text|>content<|end|>`` for each."""
    visitor, out, loss, at = Formatter(), [], [], 0
    for turn in turns:
        head = f"{OPEN}turn{CLOSE}{escape(turn['role'] or '')}{OPEN}text{CLOSE}"
        body = "".join(map(visitor.visit, turn["parts"]))
        at += len(head)
        if turn["role"] == "assistant":
            loss.append({"start": at, "end": at + len(body)})
        at += len(body) + len(END)
        out += [head, body, END]
    return {"formatted": "".join(out), "loss": loss, "attachments": visitor.attachments}


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and content of each turn of a formatted text, placeholders left as they are."""
    marks = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)
    return [(unescape(role), unescape(body)) for role, body in marks.findall(text)]
