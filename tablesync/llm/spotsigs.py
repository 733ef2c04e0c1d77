"""Document fingerprints from spot signatures.

Common words ("anchors") stand all over natural text. Each anchor and the next content words after
it make a signature, so signatures sample running text and skip menus, tables and other boilerplate.
A fingerprint is the set of a text's signatures; two are compared by their Jaccard likeness.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tablesync.llm.anchors import mix, word_spans
from tablesync.llm.batches import append_columns

#: Frequent function words of English, French, German and Spanish.
ANCHORS = """
a an and are as at be by for from in is it of on that the this to was with
au avec dans de des du elle en est et il la le les ou par pas pour que qui sur un une
auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
al como con del el en es la las lo los no para por que se su un una y
"""
#: Content words in a signature.
CHAIN = 2
#: A word this far behind the last anchor is an anchor too, so that tables and lists have signatures.
GAP = 5
#: Texts with fewer characters also get a signature from every three of them.
SHORT = 64

#: ASCII capitals become small letters, other ASCII signs but digits become blanks.
_PLAIN = bytes(
    code + 32 if 65 <= code <= 90 else code if code > 127 or 97 <= code <= 122 or 48 <= code <= 57 else 32 for code in range(256)
)
_ANCHORS = np.unique(word_spans(" ".join(ANCHORS.split()).encode())[2])


def signatures(text: str | None) -> np.ndarray:
    """The distinct signatures of a text, as sorted 32-bit hashes."""
    data = (text or "").lower().encode()
    words = word_spans(data.translate(_PLAIN))[2]
    anchor = _ANCHORS[np.minimum(np.searchsorted(_ANCHORS, words), len(_ANCHORS) - 1)] == words
    place = np.arange(len(words))
    far = place - np.maximum.accumulate(np.where(anchor, place, -1)) > GAP
    content = np.append(words[~anchor], np.zeros(CHAIN, np.uint64))
    after = np.cumsum(~anchor)  # of each word, the next content word
    spots = [chains(words[anchor | far], content, after[anchor | far])]
    if text and len(text) < SHORT:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        spots.append(chains(np.full(len(codes), 2, np.uint64), np.append(codes, np.zeros(3, np.uint64)), np.arange(len(codes)), 3))
    return np.unique((np.concatenate(spots) >> np.uint64(32)).astype("<u4"))


def chains(start: np.ndarray, words: np.ndarray, at: np.ndarray, length: int = CHAIN) -> np.ndarray:
    """Hash each start with the words that follow it from place ``at``."""
    for step in range(length):
        start = mix(start * np.uint64(0x9E3779B97F4A7C15) + words[at + step] + np.uint64(step))
    return start


def pack(found: np.ndarray) -> str:
    return base64.b64encode(found.tobytes()).decode()


def unpack(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint or ""), "<u4")


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard likeness of two signature sets; 1 for two empty ones.

    Sets whose sizes alone rule out a likeness of ``least`` are not compared and count as 0.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def fingerprint_texts(df: DataFrame, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each text as a string; equal texts have equal ones, null counts as empty.

    Other columns and the order of rows within a partition stay.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([pack(signatures(value)) for value in texts.to_pylist()], pa.string())]

    return append_columns(df.withColumn("_text", df[text]), "_text", f"`{fingerprint}` string", compute, drop=True)


@F.arrow_udf(DoubleType())
def fingerprint_likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Likeness of two columns of fingerprints, from 0 to 1."""
    return pa.array([likeness(unpack(x), unpack(y)) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())
