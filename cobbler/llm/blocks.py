"""Documents packed as blocks of word numbers, each block with its own word list.

A block is several times smaller than its text, names every distinct word once, and lets words be
looked up or compared across the corpus while their positions stay where they are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .storage import stored

BLOCK_WORDS = 1_500_000  # a block ends with the document that reaches this many words
LEVEL = 9  # of zstd
SCHEMA = "block long, words binary, doc_ids array<long>, lengths array<long>, numbers binary"
COLUMNS = ["block", "words", "doc_ids", "lengths", "numbers"]


@dataclass
class Block:
    """``numbers[i]`` says which of ``words`` is the i-th word of the block's documents in a row."""

    words: list[bytes]
    doc_ids: list[int | None]
    lengths: np.ndarray
    numbers: np.ndarray

    def ends(self) -> np.ndarray:
        return np.cumsum(self.lengths)


def packed(docs: DataFrame, block_words: int | None = None) -> DataFrame:
    """Write the whole texts of ``docs`` (``doc_id``, ``text``) as blocks to a stored table.

    Words are what ASCII white space separates; a null text has none. Every input row is in
    exactly one block, repeated rows and null ids included. Larger blocks repeat fewer words between
    their lists and take more memory.
    """
    full = block_words or BLOCK_WORDS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, made = TaskContext.get().partitionId() << 32, 0
        number, ids, texts, size = numbering(), [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                words = (text.as_py() or b"").split()
                ids.append(doc_id)
                texts.append(np.fromiter(map(number.__getitem__, words), np.uint32, len(words)))
                size += len(words)
                if size >= full:
                    yield _row(first + made, number, ids, texts)
                    made += 1
                    number, ids, texts, size = numbering(), [], [], 0
        if ids:
            yield _row(first + made, number, ids, texts)

    return stored(docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, SCHEMA), "blocks")


def numbering() -> defaultdict:
    """Numbers words from 0 on, in the order in which they are first asked for."""
    number: defaultdict = defaultdict()
    number.default_factory = number.__len__
    return number


def _row(block: int, number: dict, ids: list, texts: list[np.ndarray]) -> pa.RecordBatch:
    numbers, words = np.concatenate(texts), list(number)
    order = np.argsort(-np.bincount(numbers, minlength=len(words)), kind="stable")  # frequent words get small numbers
    rank = np.empty(len(words), np.uint32)
    rank[order] = np.arange(len(words), dtype=np.uint32)
    return pa.RecordBatch.from_arrays([
        pa.array([block]), pa.array([zstandard.compress(b"\n".join([words[i] for i in order.tolist()]), LEVEL)], pa.binary()), pa.array([ids], pa.list_(pa.int64())),
        pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
        pa.array([squeezed_numbers(rank[numbers])], pa.binary())], COLUMNS)


def squeezed_numbers(numbers: np.ndarray) -> bytes:
    """Compress 32-bit numbers, bytes of equal weight side by side: the high ones nearly vanish."""
    planes = np.ascontiguousarray(numbers.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T)
    return zstandard.compress(planes.tobytes(), LEVEL)


def unpack_words(squeezed: bytes) -> list[bytes]:
    text = zstandard.decompress(squeezed)
    return text.split(b"\n") if text else []


def unpack_numbers(squeezed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(squeezed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(-1)


def unpack(rows: pa.Table | pa.RecordBatch, at: int = 0) -> Block:
    """The block in row ``at`` of a table or batch that has the columns of a packed table."""
    words, ids, lengths, numbers = (rows.column(c)[at] for c in COLUMNS[1:])
    sizes = lengths.values.to_numpy(zero_copy_only=False)
    return Block(unpack_words(words.as_py()), ids.values.to_pylist(), sizes, unpack_numbers(numbers.as_py()))
