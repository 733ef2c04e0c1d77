"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, source_dir)`` and works on all documents that the stage before it
kept. All but the last return the columns of ``documents``. ``run`` applies them in order and
stores each result as Parquet in the shared checkpoint folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import jobs, simhash, toxicity, word_repeats
from tablesync.llm.graphs import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    score = toxicity.scorer(jobs.toxicity_model(spark, source_dir))
    return docs.where(score("text") < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one of smallest id.

    Rows are compared by text whatever their ids. A row without an id stays if no row with an id is
    a near copy of it. Of rows that repeat under one id, one stays; different texts under one id
    all stay.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("content"))
    keyed = docs.withColumn("_key", key)
    groups = simhash.near_duplicates(keyed, doc_id="_key", words=3)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_key"))
    chosen = keyed.join(first.hint("merge"), "_key", "left_semi")
    return chosen.groupBy("_key").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Add ``_row_id``: the document's id, or a number above all ids, made from the text, if the id is null or repeated."""
    repeated = stored(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 AND doc_id IS NOT NULL").select(F.col("doc_id").alias("_repeated")))
    own = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    named = F.col("doc_id").isNotNull() & F.col("_repeated").isNull()
    joined = docs.join(repeated, F.col("doc_id") == F.col("_repeated"), "left")
    return joined.withColumn("_row_id", F.when(named, F.col("doc_id")).otherwise(own)).drop("_repeated")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut the 50-word passages that a document of smaller id has; other texts stay as they are.

    Documents whose id is null or repeated come after all others. Texts must be distinct, as they
    are without near copies. A text that loses words keeps the rest joined by single blanks;
    ``n_chars`` is counted anew. A document of which nothing is left goes.
    """
    rows = with_row_ids(docs)
    passages = word_repeats.repeated_passages(rows, doc_id="_row_id", window=50)
    cut = word_repeats.without_passages(rows, passages, doc_id="_row_id")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    changed = cut.where("n_removed = 0 OR n_removed < n_words").withColumns({
        "text": text, "n_chars": F.when(F.col("n_removed") > 0, F.length("kept")).otherwise(F.col("n_chars"))})
    return changed.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most 2048 tokens, ids included."""
    return jobs.packed_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``source_dir``."""
    docs = jobs.read(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir))
    return docs
