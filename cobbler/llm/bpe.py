"""BPE encoding and decoding of a corpus through a table of its distinct words."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from .blocks import LEVEL, packed, squeezed_numbers, unpack_numbers, unpack_words

BLOCK_WORDS = 6_000_000
DOCS_AT_ONCE = 500
ROW = "block long, share int, doc_ids array<long>, lengths array<long>, data binary, shares binary"
NAMES = ["block", "share", "doc_ids", "lengths", "data", "shares"]
TYPES = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode whole texts as the tokenizer does without added special tokens, and decode them again.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns per input row
    ``doc_id``, ``ids`` (token ids as little-endian unsigned 32-bit integers) and ``decoded`` (what
    decoding the ids gives, special tokens included). A null or empty text has no ids and decodes to an
    empty text.

    ``tokenizer_file`` is read on the driver only. Its tokenizer must drop white space and have no
    decoder of its own, so that a text's tokens are those of its white-space separated words in a row and
    decoding joins pieces by a space; another one is refused.

    Every distinct word is encoded once: the blocks' word lists are dealt out by word, the ids travel back to
    each block in the order of its list, and word numbers put them in place. Ids become pieces by a
    lookup in the tokenizer's vocabulary, which is broadcast because its size is fixed.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = _tokenizer(definition)
    spaced = "a \t\n\v\f\ra"
    if tokenizer.decoder is not None or tokenizer.encode(spaced, add_special_tokens=False).ids != 2 * tokenizer.encode("a", add_special_tokens=False).ids:
        raise ValueError("the tokenizer must drop white space and have no decoder")

    blocks = packed(docs, BLOCK_WORDS)
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    encoded = (blocks.select("block", "words").mapInArrow(_shared_out(shares), ROW)
               .repartition(shares, "share").sortWithinPartitions("share").mapInArrow(_encoder(definition), ROW))
    positions = blocks.mapInArrow(_positions(shares), ROW)
    pieces = docs.sparkSession.sparkContext.broadcast(
        {i: piece.encode() for piece, i in tokenizer.get_vocab(with_added_tokens=True).items()})
    return (positions.unionByName(encoded).repartition("block").sortWithinPartitions("block", "share")
            .mapInArrow(_joined_back(pieces), "doc_id long, ids binary, decoded string"))


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _share_of(words: list[bytes], shares: int) -> np.ndarray:
    return np.fromiter((zlib.crc32(w) % shares for w in words), np.uint16 if shares < 1 << 16 else np.uint32, len(words))


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    """Rows of ``ROW``: a block's positions (share -1) or the words or ids of one of its shares."""
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], NAMES)


def _shared_out(shares: int):
    """Deal every block's word list out by word, so that all blocks' copies of a word meet."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, squeezed in zip(*(c.to_pylist() for c in batch.columns)):
                words = unpack_words(squeezed)
                share = _share_of(words, shares)
                order = np.argsort(share, kind="stable").tolist()
                start = 0
                for i, n in enumerate(np.bincount(share, minlength=shares).tolist()):
                    if n:
                        text = b"\n".join([words[k] for k in order[start:start + n]])
                        yield _rows([(block, i, None, None, zstandard.compress(text, LEVEL), None)])
                    start += n

    return deal


def _encoder(definition: str):
    """Encode each distinct word of a share once; answer every block in the order of its list."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core; more threads would each keep memory
        current, known = None, {}
        for batch in batches:
            for block, share, squeezed in zip(*(batch.column(c).to_pylist() for c in ("block", "share", "data"))):
                if share != current:
                    current, known = share, {}
                words = unpack_words(squeezed)
                new = [w for w in words if w not in known]
                for at in range(0, len(new), 10_000):
                    part = new[at:at + 10_000]
                    found = _tokenizer(definition).encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
                    known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(part, found))
                ids = [known[w] for w in words]
                sizes = np.array([len(x) // 4 for x in ids], np.uint32)
                yield _rows([(block, share, None, [len(ids)], squeezed_numbers(np.r_[sizes, np.frombuffer(b"".join(ids), "<u4")]), None)])

    return encode


def _positions(shares: int):
    """The blocks without their words: only the share of each, which tells where its ids will be."""
    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, doc_ids, lengths, numbers in zip(*(c.to_pylist() for c in batch.columns)):
                share = _share_of(unpack_words(words), shares)
                yield _rows([(block, -1, doc_ids, lengths, numbers, zstandard.compress(share.astype("<u4").tobytes(), LEVEL))])

    return strip


def _joined_back(pieces):
    """Put each word's ids, and the pieces they stand for, where its number is."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["share"] < 0:
                    if held:
                        yield from _texts(*held, pieces.value)
                    held = row, []
                else:
                    held[1].append((row["lengths"][0], row["data"]))
        if held:
            yield from _texts(*held, pieces.value)

    return join


def _texts(block: dict, answers: list[tuple[int, bytes]], pieces: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
    share = np.frombuffer(zstandard.decompress(block["shares"]), "<u4")
    ids, decoded = [b""] * len(share), [b""] * len(share)
    order = iter(np.argsort(share, kind="stable").tolist())
    for n, data in answers:
        values = unpack_numbers(data)
        ends = np.cumsum(values[:n], dtype=np.int64).tolist()
        flat, start = values[n:], 0
        raw, text = flat.tobytes(), list(map(pieces.__getitem__, flat.tolist()))
        for end in ends:
            at = next(order)
            ids[at], decoded[at], start = raw[4 * start:4 * end], b" ".join(text[start:end]), end
    has_ids = np.array([bool(x) for x in ids], bool)
    numbers = unpack_numbers(block["data"])
    start, out = 0, []
    for doc_id, length in zip(block["doc_ids"], block["lengths"]):
        own = numbers[start:start + length]
        own, start = own[has_ids[own]].tolist(), start + length
        out.append((doc_id, b"".join(map(ids.__getitem__, own)), b" ".join(map(decoded.__getitem__, own))))
        if len(out) == DOCS_AT_ONCE or start == len(numbers):
            yield _documents(out)
            out = []
    if out:
        yield _documents(out)


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    doc_ids, ids, decoded = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(ids, pa.binary()),
                                       pa.array(decoded, pa.binary()).cast(pa.string())], ["doc_id", "ids", "decoded"])
