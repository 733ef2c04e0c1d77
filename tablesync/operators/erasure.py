"""Erase the data of members who deleted their membership from copied tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.catalog import partition_overwrite, quote, sibling_name, table_info
from tablesync.operators.changes import apply_changes
from tablesync.operators.graphs import stored
from tablesync.operators.partitions import drop_batch_partitions
from tablesync.operators.tables import drop_table, overwrite_table, spread_by_keys, stage_batch


def gone_members(profile: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The members that the change log removed (``member_id``) and the accounts that only they had (``account``).

    Accounts are compared without outer spaces; NULL and blank ones are none. An account that a
    remaining member has now is kept, whoever had it before.
    """
    remaining = stored(apply_changes(profile, log).select("member_id", "open_id"))
    held = profile.select("member_id", "open_id").union(log.select("member_id", "open_id"))
    held = stored(held.distinct().join(remaining, "member_id", "left_anti"))
    account = F.trim("open_id").alias("account")
    accounts = held.select(account).where("account != ''").distinct().join(remaining.select(account), "account", "left_anti")
    return held.select("member_id").distinct(), stored(accounts)


def erase_rows(spark: SparkSession, target: str, value: Column, doomed: DataFrame, row_id: str) -> DataFrame:
    """Delete the rows of ``target`` whose ``value`` is in the only column of ``doomed``; return their distinct ``row_id``.

    Only partitions with such rows are replaced, in every load date; those left empty are dropped. The rows to
    keep are staged first, so no erased row is in the new files, and Spark deletes the replaced ones. Without a match
    nothing is written. If the job dies while it replaces partitions, the kept rows are in the
    ``__staging_`` table beside the target.
    """
    keys = list(table_info(spark, target).partition_columns)
    rows = spark.table(target).withColumn("__value", value)
    doomed = doomed.toDF("__value")
    hits = stored(rows.join(doomed, "__value", "left_semi").select(F.col(row_id).alias("row_id"), *keys).distinct())
    if not hits.take(1):
        return hits.select("row_id")
    kept = rows.join(doomed, "__value", "left_anti").drop("__value")
    if not keys:
        staging = stage_batch(kept, target)
        overwrite_table(spark, spark.table(staging), target)
        drop_table(spark, staging)
        return hits.select("row_id")

    touched = hits.select(*keys).distinct()
    same = [F.col(f"r.{key}").eqNullSafe(F.col(f"t.{key}")) for key in keys]
    staging = stage_batch(kept.alias("r").join(touched.alias("t"), same, "left_semi"), target)
    staged = spark.table(staging)
    view = sibling_name("kept", "rows")
    spread_by_keys(staged, keys).select(*spark.table(target).columns).createOrReplaceTempView(view)
    with partition_overwrite(spark, "dynamic"):
        spark.sql(f"INSERT OVERWRITE TABLE {quote(target)} PARTITION ({', '.join(map(quote, keys))}) SELECT * FROM {quote(view)}")
    spark.catalog.dropTempView(view)
    same = [F.col(f"t.{key}").eqNullSafe(F.col(f"r.{key}")) for key in keys]
    emptied = stored(touched.alias("t").join(staged.select(*keys).distinct().alias("r"), same, "left_anti"))
    drop_batch_partitions(spark, target, emptied)
    drop_table(spark, staging)
    return hits.select("row_id").distinct()


def erase_members(spark: SparkSession, members: DataFrame, accounts: DataFrame, by_member: dict[str, str], by_account: dict[str, str]) -> DataFrame:
    """Erase members and their accounts from copied tables; one row (``table_name``, ``row_id``) per erased row.

    ``by_member`` maps tables with a ``member_id`` to their id column, ``by_account`` those with an ``open_id``. Rows of the
    same id, as in several load dates, are reported once. Running it again erases nothing.

    Accounts go first, then the tables in ``by_member`` in their order. Name the change log last there: as long as it
    tells who left, a run that was broken off can be repeated.
    """
    found = None
    jobs = [(table, row_id, F.trim("open_id"), accounts) for table, row_id in by_account.items()]
    jobs += [(table, row_id, F.col("member_id"), members) for table, row_id in by_member.items()]
    for table, row_id, value, doomed in jobs:
        erased = erase_rows(spark, table, value, doomed, row_id).select(F.lit(table.split(".")[-1]).alias("table_name"), F.col("row_id").cast("bigint").alias("row_id"))
        found = erased if found is None else found.union(erased)
    return found


#: DuckDB statement of the erased rows; ``{members}`` stands for the statement of the members after all changes.
ERASED_ROWS_SQL = """
WITH remaining AS ({members}),
held AS (SELECT member_id, open_id FROM member_profile UNION SELECT member_id, open_id FROM member_binlog),
gone AS (SELECT * FROM held WHERE member_id NOT IN (SELECT member_id FROM remaining)),
accounts AS (
  SELECT DISTINCT trim(open_id) AS account FROM gone
  WHERE trim(open_id) <> '' AND trim(open_id) NOT IN (SELECT trim(open_id) FROM remaining WHERE open_id IS NOT NULL)
)
SELECT 'member_profile' AS table_name, member_id AS row_id FROM member_profile WHERE member_id IN (SELECT member_id FROM gone)
UNION SELECT 'member_binlog', log_pos FROM member_binlog WHERE member_id IN (SELECT member_id FROM gone)
UNION SELECT 'event_info', id FROM event_info WHERE trim(open_id) IN (FROM accounts)
UNION SELECT 'coupon_redemptions', redemption_id FROM coupon_redemptions WHERE trim(open_id) IN (FROM accounts)
"""
