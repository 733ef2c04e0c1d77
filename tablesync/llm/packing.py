"""Packing token sequences by power-of-two decomposition.

A document of n tokens is cut by the binary digits of n: as many pieces of the full sequence
length as fit, then one piece for each power of two in the rest. Each piece is a sequence of its
own. No sequence crosses documents, none has padding, and training batches are formed from
sequences of equal length (column ``bucket``), mixed as the trainer likes.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tablesync.llm.batches import int_lists, quoted, slices, texts_of
from tablesync.llm.memo import ChunkMemo, without_blanks

#: Words that a worker process remembers, with their ids. It keeps them between tasks, whatever runs next.
REMEMBERED = 700_000
#: How many of them may be words met only once.
RARE = 300_000
#: Text tokenized at once, in bytes: each of its words is an object of its own.
TOKENIZED = 1 << 20
#: The memo of this worker process for each tokenizer, so that tasks share it.
_MEMOS: dict[str, ChunkMemo] = {}


def chunk_memo(definition: str) -> ChunkMemo:
    """A memo over the tokenizer that ``definition`` (its JSON) describes."""
    if definition not in _MEMOS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the task has one core
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

        def encode(chunks: list[str]) -> list[bytes]:
            ids = []
            for at in range(0, len(chunks), 5000):  # the library's own results take much memory
                found = tokenizer.encode_batch_fast(chunks[at : at + 5000], add_special_tokens=False)
                ids += [array("I", x.ids).tobytes() for x in found]
            return ids

        _MEMOS[definition] = ChunkMemo(encode, without_blanks, most=REMEMBERED, rare=RARE)
    return _MEMOS[definition]


def binary_pieces(lengths: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut each length into full sequences and powers of two: (row, start, length) of each piece."""
    powers = [1 << k for k in reversed(range(longest.bit_length() - 1))]
    full = lengths // longest
    counts = np.stack([full, *((lengths % longest & power) > 0 for power in powers)], axis=1).astype(np.int64)
    row, kind = np.nonzero(counts)
    times = counts[row, kind]
    row, size = np.repeat(row, times), np.repeat(np.array([longest, *powers])[kind], times)
    ends = np.cumsum(size)
    before = np.concatenate([[0], np.cumsum(lengths)])[row]
    return row, ends - size - before, size


def pack_texts(
    df: DataFrame, definition: str, end_id: int, text: str = "text", longest: int = 2048, checksums: bool = False,
) -> DataFrame:
    """Tokenize texts and pack them into sequences of a power-of-two length, at most ``longest``.

    ``definition`` is the JSON of a word-level BPE tokenizer that drops white space and case. Each
    document is its ids without special tokens, then ``end_id``; null and empty texts are
    ``end_id`` alone. Returns one row per sequence: the other columns of ``df`` and ``start``
    (tokens of the document before the piece), ``length``, ``doc_tokens``, ``bucket`` (log2 of the
    length), ``sequence_id`` (unique) and ``ids``; columns with those names are replaced. With
    ``checksums``, ``ids_crc32`` (CRC-32 of the ids as little-endian 32-bit integers) stands in
    for the ids, to plan or audit a packing without writing tokens. Repeated rows are packed as
    often as they occur.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    end = array("I", [end_id]).tobytes()
    added = StructType.fromDDL("start long, length long, doc_tokens long, bucket int, " + ("ids_crc32 long" if checksums else "ids array<int>"))
    taken = {*added.names, text.lower(), "sequence_id"}
    kept = [name for name in df.columns if name.lower() not in taken]
    chosen = df.select(F.col(quoted(text)).alias("_text"), *(F.col(quoted(name)) for name in kept))
    schema = StructType([*chosen.schema.fields[1:], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=TOKENIZED):
                documents = [ids + end for ids in chunk_memo(definition).ids(texts_of(part.column(0)))]
                lengths = np.array([len(ids) // 4 for ids in documents], np.int64)
                row, start, size = binary_pieces(lengths, longest)
                pieces = [documents[at][4 * a : 4 * (a + n)] for at, a, n in zip(row.tolist(), start.tolist(), size.tolist())]
                new = [pa.array(start), pa.array(size), pa.array(lengths[row]), pa.array(np.log2(size).astype(np.int32))]
                new.append(pa.array(map(zlib.crc32, pieces), pa.int64()) if checksums else int_lists(pieces))
                rest = [column.take(pa.array(row)) for column in part.columns[1:]]
                yield pa.RecordBatch.from_arrays([*rest, *new], names=schema.names)

    return chosen.mapInArrow(run, schema).withColumn("sequence_id", F.monotonically_increasing_id())
