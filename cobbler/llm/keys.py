"""Keys that tell the rows of a document table apart, whatever ids or texts are missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROW_KEY = ["id_key", "text_key"]


def row_key() -> list[Column]:
    """``id_key`` and ``text_key`` of a row with ``doc_id`` and ``text``; equal rows have equal keys."""
    return [F.coalesce(F.col("doc_id").cast("string"), F.lit("none")).alias("id_key"),
            F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")]
