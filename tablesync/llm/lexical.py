"""Ranked lexical search: the best-matching documents of many queries at once, by a dual-tree search.

A task groups its documents into a tree whose nodes hold, for each term, the largest value among their
documents; the queries form a tree with their largest term weights. The product of two nodes
bounds every score between them, so all their pairs can be passed over once it is less than the weakest
score that one of the queries still keeps. What remains is scored exactly.

A term's weight is ``1000 ln((2N + 2) / (2df + 1))``, cut to an integer, for N documents with terms of which df hold
it. In a document of n terms, of L in all, with the term tf times, its value is ``10^9 tf / (1000 tf + 8m)``, m being
``25 + 75nN/L``, in integers. Scores are whole numbers, hence the same on every machine.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesync.llm.batches import append_columns, int_lists
from tablesync.llm.graphs import stored

#: Terms are runs of digits, letters and non-ASCII characters; A-Z count as a-z. All other bytes separate them.
TERM_BYTES = bytes(byte + 32 if 65 <= byte <= 90 else byte if chr(byte).isalnum() or byte > 127 else 32 for byte in range(256))
#: Children of a node in both trees.
FANOUT = 8
#: Query text searched at once, so that the weights of its terms are small enough for every task.
BLOCK_BYTES = 1 << 20
#: Values (documents times terms) that a task compares at once.
VALUES = 8 << 20


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, repeats included."""
    return text.translate(TERM_BYTES).split()


def count_terms(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Replace ``text`` by its number of terms and the numbers and counts of those in the vocabulary."""
    def counts(texts: pa.Array) -> list[pa.Array]:
        lengths, found, times = [], [], []
        for text in texts.cast(pa.binary()).to_pylist():
            words = terms(text or b"")
            lengths.append(len(words))
            known = [(vocabulary[word], count) for word, count in Counter(words).items() if word in vocabulary]
            found.append(np.array([term for term, _ in known], np.int32).tobytes())
            times.append(np.array([count for _, count in known], np.int32).tobytes())
        return [pa.array(lengths, pa.int64()), int_lists(found), int_lists(times)]

    return append_columns(documents, "text", "n_terms long, terms array<int>, counts array<int>", counts, drop=True)


@dataclass
class Queries:
    """A node of the query tree: the queries from ``start`` to ``end`` and their largest weight of each term."""

    start: int
    end: int
    terms: np.ndarray
    weights: np.ndarray
    parts: list[Queries]


def query_tree(queries: list[dict[int, int]]) -> Queries:
    """A tree over the queries' term weights, given in an order that keeps similar ones together."""
    def node(start: int, end: int, weights: dict[int, int], parts: list[Queries]) -> Queries:
        return Queries(start, end, np.fromiter(weights, np.int64, len(weights)), np.fromiter(weights.values(), float, len(weights)), parts)

    level = [(node(at, at + 1, weights, []), weights) for at, weights in enumerate(queries)]
    while len(level) > 1:
        groups = [level[at : at + FANOUT] for at in range(0, len(level), FANOUT)]
        level = []
        for group in groups:
            largest = reduce(lambda a, b: a | {term: max(weight, a.get(term, 0)) for term, weight in b.items()}, (weights for _, weights in group))
            parts = [part for part, _ in group]
            level.append((node(parts[0].start, parts[-1].end, largest, parts), largest))
    return level[0][0]


class Best:
    """The best documents found so far for each query; equal scores go to the smaller id, nulls last."""

    def __init__(self, queries: int, most: int):
        self.most = most
        self.found: list[list[tuple]] = [[] for _ in range(queries)]
        self.weakest = np.ones(queries)  # the score that a document needs at least

    def add(self, query: int, scores: np.ndarray, ids: list) -> None:
        least = self.weakest[query]
        if len(scores) > self.most:
            least = max(least, np.partition(scores, -self.most)[-self.most])
        new = [(-int(scores[at]), ids[at] is None, ids[at]) for at in np.flatnonzero(scores >= least)]
        if new:
            kept = sorted(self.found[query] + new, key=lambda row: row[: 2 if row[1] else 3])[: self.most]
            self.found[query] = kept
            if len(kept) == self.most:
                self.weakest[query] = -kept[-1][0]


def search_batch(values: np.ndarray, ids: list, tree: Queries, best: Best) -> None:
    """Compare all queries with documents whose term values are the rows of ``values``, similar ones together."""
    levels = [values]
    while len(levels) < 2 or len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FANOUT)))

    def children(nodes: np.ndarray, level: int) -> np.ndarray:
        below = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        return below[below < len(levels[level - 1])]

    def products(queries: Queries, level: int, nodes: np.ndarray) -> np.ndarray:
        # Whole numbers under 2^53, so that floating point is exact.
        return levels[level][nodes[:, None], queries.terms].astype(float) @ queries.weights

    def visit(queries: Queries, level: int, nodes: np.ndarray) -> None:
        bounds = products(queries, level, nodes)
        open_ = bounds >= best.weakest[queries.start : queries.end].min()
        nodes, bounds = nodes[open_], bounds[open_]
        if not len(nodes):
            return
        if queries.parts or level > 1:
            below = children(nodes, level) if level > 1 else nodes
            for part in queries.parts or [queries]:
                visit(part, max(level - 1, 1), below)
            return
        order, at, step = np.argsort(-bounds), 0, 2 * FANOUT  # promising documents first: they raise the weakest score
        while at < len(order) and bounds[order[at]] >= best.weakest[queries.start]:
            documents = children(nodes[order[at : at + step]], 1)
            best.add(queries.start, products(queries, 0, documents), [ids[x] for x in documents])
            at, step = at + step, 2 * step

    visit(tree, len(levels) - 1, np.arange(len(levels[-1])))


def search_block(documents: DataFrame, queries: list[tuple], most: int) -> DataFrame:
    """The best documents of a bounded list of ``(id, text)`` queries: ``query`` (its place in the list), ``doc_id`` and ``score``."""
    counts = [Counter(terms((text or "").encode())) for _, text in queries]
    vocabulary = {word: at for at, word in enumerate(sorted(set().union(*counts)))}
    counted = stored(count_terms(documents.select("doc_id", "text"), vocabulary)).where("n_terms > 0")
    n_documents, n_terms = counted.agg(F.count("*"), F.sum("n_terms")).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # as many rows as the queries have terms
    weight = {term: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * count + 1))) for term, count in holding.items()}
    weights = [{vocabulary[word]: count * weight[vocabulary[word]] for word, count in words.items() if vocabulary[word] in weight} for words in counts]
    # Queries whose most frequent terms agree are mostly of one language.
    order = sorted(range(len(queries)), key=lambda at: max(weights[at], key=lambda term: (holding[term], term), default=-1))
    tree = query_tree([weights[at] for at in order])
    width, kind = len(vocabulary), counted.schema["doc_id"].dataType.simpleString()

    def values(batch: pa.RecordBatch) -> tuple[np.ndarray, list]:
        """The documents' term values and ids, those with the same most frequent term side by side, short ones first."""
        lengths = batch.column(1).to_numpy()
        sizes = batch.column(2).value_lengths().to_numpy()
        found, times = (batch.column(at).flatten().to_numpy().astype(np.int64) for at in (2, 3))
        rows = np.repeat(np.arange(len(sizes)), sizes)
        leading = np.zeros(len(sizes), np.int64)
        np.maximum.at(leading, rows, times * width + found)
        order = np.lexsort((lengths, leading % max(width, 1)))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        norm = 25 + 75 * lengths * n_documents // n_terms
        matrix = np.zeros((len(order), width), np.int32)
        matrix[place[rows], found] = 10**9 * times // (1000 * times + 8 * norm[rows])
        ids = batch.column(0).to_pylist()
        return matrix, [ids[at] for at in order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, rows = Best(len(queries), most), max(VALUES // max(width, 1), 1)
        id_type = None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for start in range(0, batch.num_rows, rows):
                search_batch(*values(batch.slice(start, rows)), tree, best)
        if id_type:
            found = [(order[at], doc_id, -score) for at, kept in enumerate(best.found) for score, _, doc_id in kept]
            places, ids, scores = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(ids, id_type), pa.array(scores, pa.int64())], names=["query", "doc_id", "score"])

    return counted.mapInArrow(run, f"query int, doc_id {kind}, score long")


def search(documents: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """Each query's ``most`` highest-scoring documents with a score above 0: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Documents have ``doc_id`` and ``text``, queries ``item_id`` and ``text``; other columns are ignored. A null text has
    no terms, and a query without a match has no row. Equal scores rank by ascending ``doc_id``, nulls last. Repeated rows
    of a query count once, while different texts under one ``item_id`` are ranked each on its own. Every row of
    the documents counts as a document.

    Queries are taken in blocks of about a megabyte of text; each block reads the documents once.
    """
    queries = queries.select("item_id", "text").distinct()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = None
    for at in range(blocks):
        chosen = [tuple(row) for row in queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == at).collect()]
        if not chosen:
            continue
        names = documents.sparkSession.createDataFrame([(place, item_id) for place, (item_id, _) in enumerate(chosen)], f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = search_block(documents, chosen, most).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        part = best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        found = part if found is None else found.union(part)
    if found is None:
        empty = queries.select("item_id").crossJoin(documents.select("doc_id").limit(0))
        return empty.select("item_id", F.lit(0).alias("rank"), "doc_id", F.lit(0).cast("long").alias("score"))
    return found


#: DuckDB statement of the search for the ten best documents, over views ``documents`` and ``benchmark``.
RANKED_DOCUMENTS_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents
), counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM counts GROUP BY ALL),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths),
weights AS (
  SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counts, totals GROUP BY term
), items AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark
), scores AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // terms))))::BIGINT AS score
  FROM items JOIN weights USING (term) JOIN counts USING (term) JOIN lengths USING (doc_id), totals
  GROUP BY item_id, doc_id
), ranked AS (
  SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
  FROM scores WHERE score > 0
)
SELECT * FROM ranked WHERE rank <= 10
"""
