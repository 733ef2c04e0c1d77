"""Connected components of link tables, and tables kept in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.operators.catalog import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write a table to the folder named by ``spark.checkpoint.dir`` and read it back.

    It is computed once however often it is used, and a lost executor costs a read, not a
    recomputation. Like reliable checkpoints, the files stay until that folder is cleared.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Connected components: one row (``node``, ``component``) per linked node but the smallest.

    ``component`` is the smallest node that can be reached. Nodes that are the smallest of their
    component, or that have no link, have no row. Repeated links, links in both directions and
    links from a node to itself are allowed; links with a null end are ignored.

    Alternates two steps until nothing changes: each node links its larger neighbours to its
    smallest one, then its smaller neighbours. The number of links never grows, and the rounds
    grow with the logarithm of the longest chain, not its length. The joins are merge joins, so that
    no table of nodes passes through the driver.
    """
    links = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
    links = stored(links.where("node > to").distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.hash("node", "to").cast("long"))).first()
        if state == seen or not state[0]:
            return links.select("node", F.col("to").alias("component"))
        seen = state
        both = links.union(links.select("to", "node"))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("least"))
        larger = both.join(least.hint("merge"), "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least.hint("merge"), "node").select(F.explode(F.array("node", "to")).alias("node"), F.col("least").alias("to"))
        links = stored(smaller.where("node > to").distinct())
