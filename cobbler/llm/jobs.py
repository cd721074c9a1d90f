"""One function per job: ``(spark, folder) -> DataFrame`` over the Parquet tables of a folder."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, chat, hamming, jaccard, licences, mixing, neighbours, ranking, secrets, simhash, substrings, toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the smallest document it is linked to."""
    return simhash.near_duplicates(table(spark, folder, "documents")).select(
        "doc_id", "fingerprint", "component_id")


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Size and digests of every document's token ids and of the text they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode_and_decode(table(spark, folder, "documents"), tokenizer).select(
        "doc_id", F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left when passages of 35 words that occur twice are removed."""
    return substrings.drop_repeated_passages(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    found = secrets.find_secrets(table(spark, folder, "documents"))
    kinds = F.transform("certain", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(secrets.CERTAIN)]
    rows = found.withColumn("copy", F.explode(F.sequence(F.lit(1), "n_rows")))
    return rows.select("doc_id", *counts, F.sha2(secrets.span_list(F.col("certain")), 256).alias("base_sha256"),
                       secrets.span_list(F.sort_array(F.concat("certain", "linked"))).alias("spans"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a fixed quarter of the ids is held out from learning."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = toxicity.learn(docs, table(spark, folder, "labels"), ~held_out)
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, repeats counted."""
    return mixing.mix(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", F.expr("copies * size").alias("taken"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings nearest to every twentieth one by inner product, approximately."""
    return neighbours.nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def nearest_binary_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 embeddings whose sign codes are nearest to every hundredth one's, exactly."""
    return hamming.nearest_codes(hamming.sign_codes(table(spark, folder, "embeddings")), F.col("vec_id") % 100 == 0, 10)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """What the formatted text of every conversation says when it is read back."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = []
            for conv in batch.to_pylist():
                text = conv["formatted"]
                said = chat.read_turns(text)
                learned = "".join(chat.unescape(text[s["start"]:s["end"]]) for s in conv["loss"])
                digests = [hashlib.sha256(t.encode()).hexdigest() for t in ("".join(f"{r}\n{t}\n" for r, t in said), learned)]
                rows.append((conv["conv_id"], len(said), digests[0], len(learned), digests[1], len(text)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return chat.format_conversations(turns).select("conv_id", "formatted", "loss").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def licences_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licence every document is as a whole, if any, and the licence notices on its lines."""
    found = licences.find_licences(table(spark, folder, "documents"), licences.known_texts(spark))
    return found.select(F.explode(F.sequence(F.lit(1), "n_rows")).alias("copy"), "*").select("doc_id", "licence", "notices")


def best_documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that match each benchmark item best by its terms, over all documents."""
    return ranking.best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), 10)


def documents_with_similar_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest one it is linked to by sharing 80 % of their five-word shingles."""
    return jaccard.similar_documents(table(spark, folder, "documents"), 5, 80)
