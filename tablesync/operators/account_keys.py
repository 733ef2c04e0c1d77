"""Short, permanent numbers for accounts, so that joins needn't compare long texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesync.operators.graphs import stored
from tablesync.operators.tables import create_table

#: Groups in which new accounts are numbered side by side.
GROUPS = 1024


def number_accounts(spark: SparkSession, rows: DataFrame, keys: str, source: str, account: str = "open_id") -> int:
    """Give every account of ``rows`` that the table ``keys`` lacks the next free number; return how many were new.

    ``keys`` has ``account``, ``account_key`` and ``first_table``, the ``source`` that brought the account. Its numbers run from 1
    without gaps and never change. Accounts compare exactly; NULL and '' have none. New accounts are
    numbered within groups by hash, each after the accounts of the groups before it, so no task sees them all.
    """
    new, last = rows.select(account).where(F.col(account) != "").distinct(), 0
    if spark.catalog.tableExists(keys):
        new = new.join(spark.table(keys).select(account), account, "left_anti")
        last = spark.table(keys).agg(F.max("account_key")).first()[0] or 0
    new = stored(new.withColumn("group", F.pmod(F.xxhash64(account), F.lit(GROUPS))))
    sizes = new.groupBy("group").count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))  # a row per group
    place = F.row_number().over(Window.partitionBy("group").orderBy(account))
    numbered = new.withColumn("place", place).join(F.broadcast(sizes.select("group", before.alias("before"))), "group")
    numbered = numbered.select(account, (F.col("before") + F.col("place") + last).cast("bigint").alias("account_key"), F.lit(source).alias("first_table"))
    if not spark.catalog.tableExists(keys):
        create_table(numbered, keys)
    elif new.take(1):
        numbered.write.insertInto(keys)
    return new.count()


def with_account_keys(rows: DataFrame, keys: DataFrame, account: str = "open_id") -> DataFrame:
    """Put ``account_key`` in the place of ``account``, NULL where that is NULL or ''; repeated rows stay."""
    joined = rows.join(keys.select(account, "account_key"), account, "left")
    return joined.select(*["account_key" if name == account else name for name in rows.columns])
