"""Near-duplicate texts by SimHash fingerprints, found through Golay codes.

A text's 64-bit fingerprint takes the majority of each bit over the hashes of its word shingles.
To find fingerprints that differ in few bits, each is cut into three segments (23, 23 and 18
bits). If two differ in at most two bits, one segment is equal and one of the others differs in
at most one bit. The binary Golay code assigns to 23 bits the indices of all codewords within
four bits, six at most; words that differ in one bit share an index. An equal segment and an
index of another one together make a key, so linked fingerprints always share a key.

Fingerprints that share keys are then verified: two differ in at most two bits exactly if some
64-bit value differs from both in at most one. Grouping by those values links all members of a
group to one of them, so a group of thousands of copies makes thousands of links, not millions.

All joins are merge joins: Spark takes a table's size from its files, and ids that compress well
would otherwise pass through the driver by the million.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.batches import append_columns, texts_of
from tablesync.llm.graphs import components, stored

#: Generator polynomial of the (23, 12) Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
#: First bit and length of each segment of a fingerprint.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: Hashes whose bits are counted at once.
UNPACKED = 1 << 14


def majority_bits(hashes: np.ndarray) -> np.uint64:
    """The bits that are set in over half of the hashes; few hashes at a time are unpacked to bits."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), UNPACKED):
        part = hashes[at : at + UNPACKED].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0]


def fingerprints(texts: list[str], words: int = 3) -> np.ndarray:
    """SimHash of each text over shingles of ``words`` words; 0 for a text without words."""
    out = np.zeros(len(texts), np.uint64)
    digest = xxhash.xxh64_intdigest
    for row, text in enumerate(texts):
        found = text.encode().lower().split()  # of bytes: ASCII letters and blanks only
        joined = b" ".join(found)
        if not found:
            continue
        ends = np.cumsum([len(word) + 1 for word in found]) - 1
        starts = [0, *(ends[: max(0, len(found) - words)] + 1).tolist()]
        hashes = [digest(joined[start:end], 42) for start, end in zip(starts, ends[min(words, len(found)) - 1 :].tolist())]
        out[row] = majority_bits(np.array(hashes, "<u8"))
    return out


def golay_remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator; words with equal remainders differ by a codeword."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


def golay_patterns() -> np.ndarray:
    """For each remainder, the patterns of at most four bits that have it; rows are filled up with -1."""
    patterns = np.array([sum(1 << bit for bit in bits) for size in range(5) for bits in combinations(range(23), size)])
    table = np.full((2048, 6), -1, np.int64)
    used = np.zeros(2048, int)
    for pattern, rest in zip(patterns.tolist(), golay_remainder(patterns).tolist()):
        table[rest, used[rest]] = pattern
        used[rest] += 1
    return table


def fingerprint_keys(prints: np.ndarray, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of each fingerprint: positions in ``prints`` and keys."""
    parts = [(prints >> np.uint64(start) & np.uint64((1 << size) - 1)).astype(np.int64) for start, size in SEGMENTS]
    rows, keys = [], []
    for near in range(3):
        found = patterns[golay_remainder(parts[near])]
        row, column = np.nonzero(found >= 0)
        index = (parts[near][row] ^ found[row, column]) >> 11  # a codeword's first 12 bits number it
        for equal in range(3):
            if equal != near:
                rows.append(row)
                keys.append((near * 3 + equal) << 35 | parts[equal][row] << 12 | index)
    return np.concatenate(rows), np.concatenate(keys)


def shared_keys(prints: DataFrame) -> DataFrame:
    """Those fingerprints (distinct, column ``print``) that share a key with another one.

    Their number grows with the corpus, so they are merged with the keys, never sent whole.
    """
    patterns = golay_patterns()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            row, key = fingerprint_keys(values.view(np.uint64), patterns)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(values[row])], names=["key", "print"])

    keyed = prints.select("print").mapInArrow(run, "key long, print long")
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    return keyed.join(shared.hint("merge"), "key").select("print").distinct()


def links_within_two_bits(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints which differ in at most two bits."""
    flips = F.expr("transform(sequence(0, 64), i -> IF(i = 64, print, print ^ shiftleft(1L, i)))")
    near = shared_keys(prints).select("print", F.explode(flips).alias("middle"))
    groups = near.groupBy("middle").agg(F.min("print").alias("first"), F.count("*").alias("n")).where("n > 1")
    return near.join(groups.hint("merge"), "middle").where("print > first").select(F.col("print").alias("a"), F.col("first").alias("b")).distinct()


def near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most two differing bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id of the group. Upper and lower case ASCII letters count as
    equal. Texts with fewer than ``words`` words are one shingle; null, empty and blank texts have
    fingerprint zero and are grouped like any other. Rows with a null id keep a null id.
    """
    def compute(array: pa.Array) -> list[pa.Array]:
        return [pa.array(fingerprints(texts_of(array), words).view(np.int64))]

    chosen = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    printed = stored(append_columns(chosen, "text", "print bigint", compute, drop=True))
    prints = stored(printed.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    found = components(links_within_two_bits(prints))
    member = prints.join(found.hint("merge"), F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component"))
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = member.join(smallest.hint("merge"), "component").select("print", "component_id")
    return printed.join(groups.hint("merge"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
