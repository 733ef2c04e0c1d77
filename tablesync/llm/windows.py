"""Tables of the windows of texts, made for comparing them across a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablesync.llm.anchors import prefix_sums, runs, span_hashes, window_anchors, word_spans


@dataclass(frozen=True)
class Windows:
    """Windows of ``size`` words or bytes, with anchor blocks of ``block`` of them."""

    size: int
    block: int
    words: bool

    def sums(self, data: pa.Buffer) -> np.ndarray:
        """Prefix sums over the text's words or bytes; see ``tablesync.llm.anchors``."""
        return prefix_sums(word_spans(data)[2] if self.words else np.frombuffer(data, np.uint8).astype(np.uint64))


def window_runs(texts: DataFrame, windows: Windows) -> DataFrame:
    """Runs of windows per document: ``doc_id``, ``start``, ``count``, ``anchor``, ``content``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows = [], []
            for row, text in enumerate(batch.column(1)):
                if data := text.as_buffer() if text.is_valid else None:
                    found.append(runs(windows.sums(data), windows.size, windows.block))
                    rows.append(np.full(len(found[-1][0]), row))
            if not found:
                continue
            start, count, anchor, content = (np.concatenate(part) for part in zip(*found))
            ids = batch.column(0).take(pa.array(np.concatenate(rows)))
            columns = [start.astype(np.int32), count.astype(np.int32), anchor.view(np.int64), content.view(np.int64)]
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=["doc_id", "start", "count", "anchor", "content"])

    return texts.mapInArrow(run, "doc_id long, start int, count int, anchor long, content long")


def single_windows(texts: DataFrame, windows: Windows) -> DataFrame:
    """The windows of the runs listed in ``parts``: ``doc_id``, ``start``, ``anchor``, ``content``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, parts in zip(batch.column(0), batch.column(1), batch.column(2)):
                sums = windows.sums(text.as_buffer())
                first, count = (np.asarray(parts.values.field(name)) for name in ("start", "count"))
                start = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                columns = [
                    np.full(len(start), doc_id.as_py()), start.astype(np.int32),
                    window_anchors(sums, windows.size, windows.block)[start].view(np.int64), span_hashes(sums, start, start + windows.size).view(np.int64),
                ]
                for at in range(0, len(start), 100_000):
                    yield pa.RecordBatch.from_arrays([pa.array(x[at : at + 100_000]) for x in columns], names=["doc_id", "start", "anchor", "content"])

    return texts.mapInArrow(run, "doc_id long, start int, anchor long, content long")


def window_ranges(texts: DataFrame, windows: Windows, step: int) -> DataFrame:
    """The runs listed in ``parts``, cut into ranges of at most ``step`` windows.

    The cuts lie at fixed distances from the run's anchor, so equal windows of different runs fall into ranges that
    have the same ``core``: the text that all windows of such a range have in common. Returns ``doc_id``, ``start``,
    ``count``, ``anchor``, ``content`` (hash of all that the range's windows cover) and ``core`` (hash).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, parts in zip(batch.column(0), batch.column(1), batch.column(2)):
                sums = windows.sums(text.as_buffer())
                start, count, anchor = (np.asarray(parts.values.field(name)) for name in ("start", "count", "anchor"))
                blocks = span_hashes(sums, slice(None, -windows.block), slice(windows.block, None)).view(np.int64)
                place = np.array([at + np.argmax(blocks[at : at + windows.size] == own) for at, own in zip(start.tolist(), anchor.tolist())])
                far, near = (place - start) // step, (place - start - count + 1) // step
                row = np.repeat(np.arange(len(start)), far - near + 1)
                cut = far[row] - np.arange(len(row)) + np.searchsorted(row, row)  # distance from the anchor, in steps
                nearest = place[row] - cut * step
                first, last = np.maximum(start[row], nearest - step + 1), np.minimum(start[row] + count[row] - 1, nearest)
                columns = [
                    np.full(len(row), doc_id.as_py()), first.astype(np.int32), (last - first + 1).astype(np.int32), anchor[row],
                    span_hashes(sums, first, last + windows.size).view(np.int64), span_hashes(sums, nearest, nearest - step + 1 + windows.size).view(np.int64),
                ]
                for at in range(0, len(row), 100_000):
                    yield pa.RecordBatch.from_arrays([pa.array(x[at : at + 100_000]) for x in columns], names=["doc_id", "start", "count", "anchor", "content", "core"])

    return texts.mapInArrow(run, "doc_id long, start int, count int, anchor long, content long, core long")
