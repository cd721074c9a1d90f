"""Encoding through the word table against the tokenizer itself on whole texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from cobbler.llm import bpe
from cobbler.llm.bpe import encode_and_decode

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", None, " ", "Hello  wörld, it's 42!!\n\tHELLO", "a<|endoftext|>b <|STARTOFTEXT|> <|startoftext|>", "日本語 é ́x ≮",
       "no break     \x1c\x1fsep\x85 end", "ΟΔΟΣ ΣΑΣ. İstanbul ǅ", "😀👩‍👩‍👧 't'll", "x " * 3000, "y" * 500]


def check(rows, out):
    tokenizer = Tokenizer.from_file(FILE)
    expected = []
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)))
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, bytes(r.ids), r.decoded) for r in out.collect()), key=key) == sorted(expected, key=key)


def test_equals_the_tokenizer(spark, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_WORDS", 50)
    rows = [(i, t, b"w", 7) for i, t in enumerate(ODD)] + [(None, "no id", b"", 1), (5, ODD[5], b"w", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word binary, block int").coalesce(3)
    check(rows, encode_and_decode(docs, FILE))


def test_given_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    check([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], encode_and_decode(docs, FILE))


def test_empty_table_and_other_tokenizers(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_and_decode(docs, FILE).count() == 0
    with pytest.raises(ValueError):
        encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
