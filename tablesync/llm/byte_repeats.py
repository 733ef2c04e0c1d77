"""Removing every long byte string that occurs more than once in a corpus.

Windows are compared through the anchors of ``tablesync.llm.anchors``. A run of windows whose whole
text occurs again is settled by counting. Of the other runs that share an anchor, one for each text
is sent, with its text, to the task of the anchor, which merges Burrows-Wheeler transforms to find
the repeated intervals (``tablesync.llm.suffixes``). Anchors with very many different texts around
them would be too much for one task; their windows are counted by hash instead, in short ranges first, and one by
one where only a part of a range can be repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.batches import append_columns
from tablesync.llm.graphs import stored
from tablesync.llm.suffixes import repeated_starts
from tablesync.llm.windows import Windows, single_windows, window_ranges, window_runs

#: Bytes in an anchor block.
BLOCK = 64
#: Different texts around one anchor that one task compares, about 1 MB. Anchors with more are spread over tasks.
TOGETHER = 1500
#: Windows in a range around such an anchor.
RANGE = 16
#: Bytes of text merged at once; only the texts of a single anchor may be more.
COLLECTION = 1 << 18


def run_texts(texts: DataFrame, size: int) -> DataFrame:
    """The text that the runs listed in ``parts`` cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, parts in zip(batch.column(0), batch.column(1), batch.column(2)):
                data = text.as_buffer().to_pybytes()
                start, count, anchor = (parts.values.field(name) for name in ("start", "count", "anchor"))
                covered = [data[a : a + n - 1 + size] for a, n in zip(start.to_pylist(), count.to_pylist())]
                ids = pa.array(np.full(len(covered), doc_id.as_py()))
                yield pa.RecordBatch.from_arrays([anchor, ids, start, count, pa.array(covered, pa.binary())], names=["anchor", "doc_id", "start", "count", "covered"])

    return texts.mapInArrow(run, "anchor long, doc_id long, start int, count int, covered binary")


def merged_runs(parts: DataFrame, size: int) -> DataFrame:
    """Repeated windows among runs that are partitioned and sorted by anchor, as ``doc_id``, ``start``, ``count``."""
    def compare(held: list[tuple]) -> pa.RecordBatch:
        rows = []
        for (_, doc_id, start, count, _), found in zip(held, repeated_starts([row[4] for row in held], size)):
            edges = np.flatnonzero(np.diff(found[:count].astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
            rows += [(doc_id, start + a, b - a) for a, b in edges.tolist()]
        ids, starts, counts = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(counts, pa.int32())], names=["doc_id", "start", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        held, bytes_held = [], 0
        for _, group in groupby(rows, itemgetter(0)):  # an anchor's runs stay together
            own = list(group)
            own_bytes = sum(len(row[4]) for row in own)
            if held and bytes_held + own_bytes > COLLECTION:
                yield compare(held)
                held, bytes_held = [], 0
            held += own
            bytes_held += own_bytes
        if held:
            yield compare(held)

    return parts.mapInArrow(run, "doc_id long, start int, count int")


def repeated_strings(df: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 400) -> DataFrame:
    """Bytes covered by strings of ``size`` bytes that also start anywhere else, in any document.

    Texts are compared as UTF-8, and strings never cross documents. ``size`` is a multiple of 40.
    Returns ``doc_id`` and ``spans`` (array of ``start`` and ``end`` in bytes, which may overlap)
    for the documents that have such strings. Ids must be unique; rows with a null id or text
    take no part.
    """
    windows = Windows(size, BLOCK, words=False)
    texts = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    runs = stored(window_runs(texts.where("doc_id IS NOT NULL"), windows))
    shared = runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    probed = stored(runs.join(shared, "anchor"))
    place = F.struct("doc_id", "start")
    contents = probed.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
    anchors = contents.groupBy("anchor").agg(F.count("*").alias("contents"))
    known = probed.join(contents, ["anchor", "content"]).join(anchors, "anchor")
    known = stored(known.where((F.col("copies") > 1) | (F.col("contents") > 1)).select(
        "doc_id", "start", "count", "anchor", (F.col("copies") > 1).alias("whole"), "contents",
        ((F.col("contents") > 1) & (F.col("first") == place)).alias("open")))

    def chosen(parts: DataFrame) -> DataFrame:
        runs_of = parts.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count", "anchor")).alias("parts"))
        return texts.join(runs_of, "doc_id").select("doc_id", "text", "parts")

    few = run_texts(chosen(known.where(f"open AND contents <= {TOGETHER}")), size).repartition("anchor").sortWithinPartitions("anchor")
    ranges = stored(window_ranges(chosen(known.where(f"open AND contents > {TOGETHER}")), windows, RANGE))
    same = ranges.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
    mixed = ranges.groupBy("anchor", "core").agg((F.min("content") < F.max("content")).alias("mixed"))
    ranges = stored(ranges.join(same, ["anchor", "content"]).join(mixed, ["anchor", "core"]).where("copies > 1 OR mixed").select(
        "doc_id", "start", "count", "anchor", (F.col("copies") > 1).alias("whole"), (F.col("mixed") & (F.col("first") == place)).alias("open")))
    single = stored(single_windows(chosen(ranges.where("open")), windows))
    again = single.groupBy("anchor", "content").agg(F.count("*").alias("n")).where("n > 1").select("anchor", "content")
    found = (
        known.where("whole").select("doc_id", "start", "count").unionByName(merged_runs(few, size))
        .unionByName(ranges.where("whole").select("doc_id", "start", "count"))
        .unionByName(single.join(again, ["anchor", "content"]).select("doc_id", "start", F.lit(1).alias("count")))
    )
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("windows")).select(
        "doc_id", F.transform("windows", lambda x: F.struct(x.start.alias("start"), (x.start + x["count"] - 1 + size).alias("end"))).alias("spans"))


def without_strings(df: DataFrame, strings: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Take the strings out of the texts; adds ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``kept`` holds the bytes that stay, which may cut a character in two. All rows and other columns stay.
    """
    spans = strings.select(F.col("doc_id").alias("_string_id"), F.col("spans").alias("_spans"))
    joined = df.join(spans, df[doc_id] == F.col("_string_id"), "left").drop("_string_id")
    plain = joined.withColumn("_both", F.struct(F.col(text).alias("text"), F.col("_spans").alias("spans"))).drop("_spans")

    def compute(both: pa.Array) -> list[pa.Array]:
        kept, counts = [], []
        for value, found in zip(both.field("text").to_pylist(), both.field("spans")):
            data, edges = (value or "").encode(), np.zeros((0, 2), int)
            if found.is_valid:
                covered = np.zeros(len(data) + 1, np.int64)
                np.add.at(covered, np.asarray(found.values.field("start")), 1)
                np.add.at(covered, np.asarray(found.values.field("end")), -1)
                edges = np.flatnonzero(np.diff((np.cumsum(covered) > 0).astype(np.int8), prepend=0)).reshape(-1, 2)
            bounds = [0, *edges.ravel().tolist(), len(data)]
            kept.append(b"".join([data[a:b] for a, b in zip(bounds[::2], bounds[1::2])]))
            counts.append((len(data), len(data) - len(kept[-1]), len(edges)))
        return [pa.array(kept, pa.binary()), *(pa.array(column, pa.int64()) for column in zip(*counts))]

    return append_columns(plain, "_both", "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint", compute, drop=True)
