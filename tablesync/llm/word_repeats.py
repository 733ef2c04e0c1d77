"""Removing word passages that an earlier document already has.

The corpus is indexed by reference blocks: the anchor blocks of ``tablesync.llm.anchors``. All
windows of a document probe the index through their anchor. Where whole runs of windows are equal,
one row settles the run; where only a part can be, the single windows are looked up. Adjoining
windows are joined to maximal repeated passages. Every lookup is a sum or a minimum per key, so a
passage that a third of all documents share costs no more than any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.batches import append_columns
from tablesync.llm.graphs import stored
from tablesync.llm.windows import Windows, single_windows, window_runs

#: Words in an anchor block.
BLOCK = 8


def repeated_passages(df: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """Passages covered by windows of ``window`` words that also start in a document of smaller id.

    Returns ``doc_id`` and ``spans`` (array of ``start`` and ``end`` in words) for the documents
    that have such passages. Ids must be unique; rows with a null id or text have no passages.
    """
    windows = Windows(window, BLOCK, words=True)
    texts = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    runs_of = stored(window_runs(texts.where("doc_id IS NOT NULL"), windows))
    shared = runs_of.groupBy("anchor").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    probed = stored(runs_of.join(shared.select("anchor"), "anchor"))
    contents = probed.groupBy("anchor", "content").agg(F.min("doc_id").alias("first_id"))
    blocks = contents.groupBy("anchor").agg(F.count("*").alias("contents"))
    settled = probed.join(contents, ["anchor", "content"]).join(blocks, "anchor").where("first_id < doc_id OR contents > 1")
    settled = stored(settled.select("doc_id", "start", "count", (F.col("first_id") < F.col("doc_id")).alias("whole")))

    open_runs = settled.where("NOT whole").groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("parts"))
    single = stored(single_windows(texts.join(open_runs, "doc_id").select("doc_id", "text", "parts"), windows))
    first = single.groupBy("anchor", "content").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    single = single.join(first, ["anchor", "content"]).where("first_id < doc_id").select("doc_id", "start", F.lit(1).alias("count"))
    found = settled.where("whole").select("doc_id", "start", "count").unionByName(single)
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "count"))).alias("windows")).select(
        "doc_id", F.transform("windows", lambda x: F.struct(x.start.alias("start"), (x.start + x["count"] - 1 + window).alias("end"))).alias("spans"))


def without_passages(df: DataFrame, passages: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Take the passages out of the texts; adds ``kept``, ``n_words`` and ``n_removed``.

    ``kept`` holds the words that stay, joined by one blank. All rows and other columns stay.
    """
    spans = passages.select(F.col("doc_id").alias("_passage_id"), F.col("spans").alias("_spans"))
    joined = df.join(spans, df[doc_id] == F.col("_passage_id"), "left").drop("_passage_id")
    plain = joined.withColumn("_both", F.struct(F.col(text).alias("text"), F.col("_spans").alias("spans"))).drop("_spans")

    def compute(both: pa.Array) -> list[pa.Array]:
        kept, total, removed = [], [], []
        for data, found in zip(both.field("text").to_pylist(), both.field("spans")):
            words = (data or "").encode().split()
            total.append(len(words))
            if found.is_valid:
                covered = np.zeros(len(words) + 1, np.int64)
                np.add.at(covered, np.asarray(found.values.field("start")), 1)
                np.add.at(covered, np.asarray(found.values.field("end")), -1)
                words = [words[at] for at in np.flatnonzero(np.cumsum(covered)[:-1] == 0)]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return [pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())]

    return append_columns(plain, "_both", "kept string, n_words bigint, n_removed bigint", compute, drop=True)
