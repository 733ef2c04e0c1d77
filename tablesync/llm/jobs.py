"""Ready-made corpus jobs of ``(spark, source_dir)`` over exported tables.

``source_dir`` holds ``documents``, ``labels``, ``embeddings`` and the other tables as Parquet.
Vocabulary files are read from ``tokenizer_dir``, by default the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import bpe, byte_repeats, lexical, licenses, packing, pages, pivots, simhash, toxicity, word_repeats
from tablesync.llm.batches import append_columns, list_buffers


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def vocabulary(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count and digests of its byte-level BPE ids and of the text decoded from them."""
    ranks = bpe.read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    documents = read(spark, source_dir, "documents").select("doc_id", "text")
    decode = bpe.decoder(ranks)

    def digests(ids: pa.Array) -> list[pa.Array]:
        return [
            ids.value_lengths().cast(pa.int64()),
            pa.array([hashlib.sha256(row).hexdigest() for row in list_buffers(ids)], pa.string()),
            pa.array([hashlib.sha256(text).hexdigest() for text in decode(ids).to_pylist()], pa.string()),
        ]

    fields = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return append_columns(bpe.encode_texts(documents, ranks), "ids", fields, digests, drop=True)


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document tokenized and packed into sequences of at most 2048 tokens without padding."""
    return packing_plan(read(spark, source_dir, "documents"), tokenizer_dir)


def packed_sequences(documents: DataFrame, tokenizer_dir: str | None = None, checksums: bool = False) -> DataFrame:
    """The training sequences of the documents: each piece's ids, or with ``checksums`` their CRC-32."""
    with open(vocabulary("word_bpe_49k.json", tokenizer_dir), encoding="utf-8") as file:
        return packing.pack_texts(documents.select("doc_id", "text"), file.read(), end_id=1, longest=2048, checksums=checksums)


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    return packed_sequences(documents, tokenizer_dir, checksums=True).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"), "bucket",
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint over three-word shingles and its group of near copies."""
    return simhash.near_duplicates(read(spark, source_dir, "documents"), words=3)


def toxicity_model(spark: SparkSession, source_dir: str) -> toxicity.ToxicityModel:
    """Learn toxicity from the labelled documents whose id's checksum is not divisible by five.

    The others are held out to measure accuracy. At most 6000 labelled documents are used.
    """
    labels = read(spark, source_dir, "labels").select("doc_id", "toxic").where(F.col("toxic").isNotNull() & ~held_out("doc_id"))
    chosen = F.broadcast(toxicity.sample_labels(labels, most=6000))
    return toxicity.fit(read(spark, source_dir, "documents").select("doc_id", "text").join(chosen, "doc_id"))


def held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity; ``held_out`` marks documents whose labels were not used."""
    score = toxicity.scorer(toxicity_model(spark, source_dir))
    scored = read(spark, source_dir, "documents").select("doc_id", held_out("doc_id").alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector's number of near copies of equal label (cosine at least 0.98) and its group."""
    return pivots.near_duplicates(read(spark, source_dir, "embeddings"), least=0.98)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the 50-word passages that documents of smaller id have, as a digest."""
    documents = read(spark, source_dir, "documents").select("doc_id", "text")
    kept = word_repeats.without_passages(documents, word_repeats.repeated_passages(documents, window=50))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that occur more than once, as a digest."""
    documents = read(spark, source_dir, "documents").select("doc_id", "text")
    kept = byte_repeats.without_strings(documents, byte_repeats.repeated_strings(documents, size=400))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def licensed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every licence notice in the documents: where it stands, its licence and how its wording differs."""
    return licenses.find_licenses(read(spark, source_dir, "documents"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page, without menus, notices, adverts and comments."""
    return pages.extract_text(read(spark, source_dir, "pages").select("page_id", "url", "html"))


def best_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find passages that leaked into the corpus."""
    return lexical.search(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"), most=10)
