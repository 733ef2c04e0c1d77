"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

The features of a text are the n-grams it contains at least once, twice or four times, hashed
into a fixed number of buckets. For each feature, the log ratio of its frequency in toxic and in clean texts scales
it; a logistic regression is fitted on the scaled features that tell the classes apart best.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.graphs import stored

#: Lengths of the n-grams in characters; blanks count, so a word's start and end are told apart.
GRAMS = (4, 5, 6)
BUCKET_BITS = 20
#: An n-gram that occurs this often in a text is a feature for each level it reaches.
LEVELS = (1, 2, 4)


def gram_buckets(text: str | None) -> np.ndarray:
    """The bucket of each n-gram of a text, in lower case and with single blanks, repeats included."""
    plain = f" {' '.join((text or '').lower().split())} "
    codes = np.frombuffer(plain.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    out, rolled = [], codes
    for size in range(2, GRAMS[-1] + 1):
        rolled = rolled[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[size - 1 :] if len(codes) >= size else rolled[:0]
        if size in GRAMS:
            mixed = (rolled ^ rolled >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
            out.append((mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
    return np.concatenate(out)


@dataclass(frozen=True)
class ToxicityModel:
    gram: np.ndarray  # of each bucket, -1 if it is not used
    feature: np.ndarray  # of each gram and level, -1 if it is not used
    weights: np.ndarray
    bias: float

    def features(self, text: str | None) -> np.ndarray:
        """The features that a text has: known n-grams that occur at least as often as a level says."""
        found = self.gram[gram_buckets(text)]
        grams, counts = np.unique(found[found >= 0], return_counts=True)
        features = self.feature[grams][counts[:, None] >= np.array(LEVELS)]
        return features[features >= 0]

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of each text to be toxic; a text without known n-grams gets the base rate."""
        sums = np.array([self.weights[self.features(text)].sum() for text in texts]) + self.bias
        return 1 / (1 + np.exp(-np.clip(sums, -500, 500)))


def class_counts(sample: DataFrame) -> DataFrame:
    """In how many clean and toxic texts each bucket reaches each level, summed per task before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, len(LEVELS) << BUCKET_BITS), np.int32)
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                buckets, times = np.unique(gram_buckets(text), return_counts=True)
                for level, least in enumerate(LEVELS):
                    counts[toxic][buckets[times >= least] * len(LEVELS) + level] += 1
        used = np.flatnonzero(counts.any(axis=0))
        for at in range(0, len(used), 50_000):
            part = used[at : at + 50_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), *(pa.array(row[part].astype(np.int64)) for row in counts)], names=["slot", "clean", "toxic"])

    counted = sample.mapInArrow(run, "slot long, clean long, toxic long")
    return counted.groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def fit(examples: DataFrame, text: str = "text", label: str = "toxic", features: int = 4096) -> ToxicityModel:
    """Fit a model on labelled texts (label 1: toxic, 0: clean); rows with other labels are ignored.

    The examples must be a bounded sample (see ``sample_labels``): the driver gets one bit per text
    and feature. Without examples of both classes every text gets the same score, 0.5 if there are none at all.
    """
    chosen = examples.select(F.col(text).alias("text"), F.col(label).cast("int").alias("toxic")).where("toxic IN (0, 1)")
    sample = stored(chosen.repartition(24))
    total = dict(sample.groupBy("toxic").count().collect())
    clean, toxic = total.get(0, 0), total.get(1, 0)
    if not clean or not toxic:
        nothing = np.full(1 << BUCKET_BITS, -1, np.int16)
        return ToxicityModel(nothing, np.zeros((0, len(LEVELS)), np.int16), np.zeros(0), float(np.log((toxic + 1) / (clean + 1))))
    share = {name: (F.col(name) + 1) / (n + 2) for name, n in (("clean", clean), ("toxic", toxic))}
    ratio = F.log(share["toxic"] / share["clean"])
    best = (
        class_counts(sample).select("slot", ratio.alias("ratio"), ((share["toxic"] - share["clean"]) * ratio).alias("gain"))
        .orderBy(F.desc("gain"), "slot").limit(features).collect()
    )
    slots = np.array([row.slot for row in best], int)
    used, of = np.unique(slots // len(LEVELS), return_inverse=True)
    gram = np.full(1 << BUCKET_BITS, -1, np.int16)
    gram[used] = np.arange(len(used))
    feature = np.full((len(used), len(LEVELS)), -1, np.int16)
    feature[of, slots % len(LEVELS)] = np.arange(len(best))
    ratios = np.array([row.ratio for row in best])
    probe = ToxicityModel(gram, feature, ratios, 0.0)

    def flags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(0).to_pylist():
                has = np.zeros(features, bool)
                has[probe.features(value)] = True
                rows.append(np.packbits(has).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], names=["flags", "toxic"])

    rows = sample.mapInArrow(flags, "flags binary, toxic int").collect()
    present = np.unpackbits(np.frombuffer(b"".join(sorted(bytes(row.flags) + bytes([row.toxic]) for row in rows)), np.uint8).reshape(len(rows), -1), axis=1)
    weights, bias = logistic_regression(present[:, : len(best)], present[:, -1].astype(float), ratios)
    return ToxicityModel(gram, feature, weights, bias)


def logistic_regression(
    present: np.ndarray, labels: np.ndarray, ratios: np.ndarray, rounds: int = 150, rate: float = 0.02, decay: float = 1e-4,
) -> tuple[np.ndarray, float]:
    """Weights of features scaled by ``ratios``, by gradient steps of adaptive size over all rows."""
    weights, rare = np.zeros(len(ratios) + 1), 1e-8
    weights[-1] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        gradient = np.append(decay * weights[:-1], 0.0)
        for at in range(0, len(labels), 1000):  # few rows at a time are unpacked to numbers
            rows = present[at : at + 1000].astype(np.float32)
            error = 1 / (1 + np.exp(-(rows @ (weights[:-1] * ratios).astype(np.float32) + weights[-1]))) - labels[at : at + 1000]
            gradient[:-1] += ratios * (error.astype(np.float32) @ rows) / len(labels)
            gradient[-1] += error.sum() / len(labels)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + rare)
    return weights[:-1] * ratios, float(weights[-1])


def sample_labels(labels: DataFrame, doc_id: str = "doc_id", most: int = 6000) -> DataFrame:
    """At most ``most`` labelled rows, chosen by a hash of their id: the same ones on every run."""
    return labels.orderBy(F.xxhash64(F.col(doc_id)), doc_id).limit(most)


def scorer(model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function that scores whole texts from 0 to 1; null and empty texts count as no n-grams."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts.to_pylist()))

    return score
