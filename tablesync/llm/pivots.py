"""Near-duplicate vectors through a pivot-permutation index.

Each vector is described by its nearest reference points (pivots) in order. Similar vectors see
nearly the same pivots, so the vectors are kept in inverted lists, one for each pair of a
vector's nearest pivots: two vectors meet in a list if they share at least two of them. Pairs
that share enough pivots are verified by their cosine.

Equal vectors are one entry of the index with a count. Long lists are cut into blocks, and every
two blocks are compared by one task, which returns sums and a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.graphs import components, stored

#: Reference points, taken from the vectors by hash order and spread out; nearest ones that describe a vector.
PIVOTS, NEAREST = 256, 8
#: The lists are keyed by the pairs of this many first pivots; a pair must share this many of NEAREST.
LISTED, SHARED = 6, 3
#: Vectors in a block of a long list.
BLOCK = 1000


def matrix(array: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix, scaled to length one, in double precision."""
    rows = array.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(array), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spread_out(vectors: np.ndarray) -> np.ndarray:
    """PIVOTS reference points: the first vectors that are not close to one before, then random directions.

    Close reference points would tell a large group of similar vectors apart by chance.
    """
    chosen = vectors[:0]
    more = np.random.default_rng(0).normal(size=(4 * PIVOTS, vectors.shape[1]))
    for vector in np.vstack([vectors, more / np.linalg.norm(more, axis=1, keepdims=True)]):
        if len(chosen) < PIVOTS and (vectors.shape[1] < 8 or not (chosen @ vector > 0.6).any()):
            chosen = np.vstack([chosen, vector])
    return chosen


def describe(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``near``: the numbers of each vector's nearest pivots, nearest first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                order = np.argsort(-(matrix(part.column("vector")) @ pivots.T), axis=1, kind="stable")[:, :NEAREST]
                near = pa.ListArray.from_arrays(np.arange(0, order.size + 1, order.shape[1], dtype=np.int32), pa.array(order.ravel().astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, near], names=[*part.schema.names, "near"])

    return vectors.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes) + ", near array<int>")


def compare_block(ids: np.ndarray, rows: np.ndarray, near: np.ndarray, copies: np.ndarray, side: np.ndarray, key: tuple[int, int], least: float):
    """Links among the vectors of a list's two blocks: how many each has, and a forest that joins them."""
    linked = rows @ rows.T >= least
    cross = side[:, None] != side[None] if side.any() else np.ones_like(linked)
    a, b = np.nonzero(np.triu(linked & cross, 1))
    member = np.zeros((len(ids), PIVOTS), bool)
    np.put_along_axis(member, near, True, axis=1)
    links = np.zeros(len(ids), np.int64)
    joined_a, joined_b = [], []
    listed = np.zeros_like(member)
    np.put_along_axis(listed, near[:, :LISTED], True, axis=1)
    for at in range(0, len(a), 50_000):
        x, y = a[at : at + 50_000], b[at : at + 50_000]
        enough = (member[x] & member[y]).sum(axis=1) >= SHARED
        x, y = x[enough], y[enough]
        joined_a.append(x)
        joined_b.append(y)
        # A pair can meet in several lists; it counts in the one of its two smallest shared pivots.
        both = listed[x] & listed[y]
        first = both.argmax(axis=1)
        both[np.arange(len(x)), first] = False
        counts = (first == key[0]) & (both.argmax(axis=1) == key[1])
        np.add.at(links, x[counts], copies[y[counts]])
        np.add.at(links, y[counts], copies[x[counts]])
    if not joined_a:
        return links, np.arange(len(ids))
    x, y = np.concatenate(joined_a), np.concatenate(joined_b)
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        if (new == root).all():
            return links, root
        root = new


def compare_lists(listed: DataFrame, least: float) -> DataFrame:
    """Compare the vectors of each list; ``listed`` is partitioned and sorted by list and block."""
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = np.stack([batch.column(name).to_numpy(zero_copy_only=False) for name in ("label", "list", "pair")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                if held and start == 0 and [held[0].column(name)[0] for name in ("label", "list", "pair")] != [batch.column(name)[0] for name in ("label", "list", "pair")]:
                    yield pa.Table.from_batches(held)
                    held = []
                if start:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(start, end - start))
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batch for batch in batches if batch.num_rows):
            group = group.combine_chunks()
            ids, copies, side = (group[name].to_numpy() for name in ("id", "copies", "side"))
            rows = matrix(group["vector"].chunk(0))
            near = group["near"].chunk(0).flatten().to_numpy().reshape(len(ids), -1)
            links, root = compare_block(ids, rows, near, copies, side, divmod(group["list"][0].as_py(), PIVOTS), least)
            found = (links > 0) | (root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (ids, links, ids[root])], names=["id", "links", "root"])

    return listed.mapInArrow(run, "id long, links long, root long")


def near_duplicates(
    df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.98,
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable by links, itself included) and ``kept`` (true for
    that smallest one). Vectors that are null, empty or zero, that hold null or non-finite
    components, or whose label is null link with nothing. Vectors of one label must have equal
    length. Ids are taken to be unique; a repeated row counts as one more copy of its vector.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"), F.col(label).cast("long").alias("label"))
    valid = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    usable = rows.where(valid)
    distinct = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = stored(distinct)
    sample = distinct.orderBy(F.xxhash64("vector"), "id").limit(4 * PIVOTS).select("vector").collect()
    if not sample:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    pivots = spread_out(matrix(pa.array([row.vector for row in sample])))
    entries = stored(describe(distinct, pivots))

    pairs = F.expr(f"""flatten(transform(slice(near, 1, {LISTED}), x ->
        transform(filter(slice(near, 1, {LISTED}), y -> y > x), y -> x * {PIVOTS} + y)))""")
    posted = entries.select("id", "label", F.explode(pairs.cast("array<long>")).alias("list"))
    sizes = posted.groupBy("label", "list").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    placed = posted.join(sizes, ["label", "list"]).select("id", "label", "list", blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).alias("block"))
    # Blocks i <= j meet as pair i * blocks + j; side tells the two apart and is 0 within one block.
    spread = placed.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")).select(
        "id", "label", "list", (F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")).alias("pair"),
        (F.col("block") > F.col("other")).cast("int").alias("side"))
    full = spread.join(entries.drop("label"), "id")
    found = stored(compare_lists(full.repartition("label", "list", "pair").sortWithinPartitions("label", "list", "pair"), least))

    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    grouped = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    result = distinct.join(counted, "id", "left").join(grouped, F.col("id") == F.col("node"), "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    linked = usable.join(result, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~valid).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
