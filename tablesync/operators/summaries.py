"""A summary per day and store that batches of events keep up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.catalog import partition_overwrite, quote, sibling_name
from tablesync.operators.graphs import stored
from tablesync.operators.shoppers import distinct_events
from tablesync.operators.tables import create_table, spread_by_keys

STORE = ["mall_code", "store_code"]


def summarize_stores(events: DataFrame) -> DataFrame:
    """Events, distinct accounts and total amount per ``event_date``, mall and store.

    NULL and empty accounts don't count as accounts. Rows are first combined per account, so
    that a busy store is counted by many tasks.
    """
    per_account = events.groupBy("event_date", *STORE, "open_id").agg(F.count("*").alias("events"), F.sum("amount").alias("amount"))
    return per_account.groupBy("event_date", *STORE).agg(
        F.sum("events").cast("bigint").alias("events"), F.count(F.when(F.col("open_id") != "", 1)).alias("accounts"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("amount"))


def refresh_store_summary(spark: SparkSession, batch: DataFrame, summary: str) -> list:
    """Add a batch of events to the table ``summary`` and return the days that were renewed.

    Deleted events are left out, and events equal in all columns but the id count once, whichever batches they
    come in. For that the table ``<summary>_events`` keeps what the summary needs of every event, by day.

    The batch's days are summarized anew from those events, and only days whose summary differs are written. A batch
    that comes again thus changes nothing, and one that was broken off is completed by running it again.
    """
    facts = f"{summary}_events"
    counted = batch.where(~F.col("is_deleted")).withColumn("event_date", F.to_date("create_time"))
    columns = ["event_date", *STORE, "open_id", "amount"]
    days = [row[0] for row in counted.select("event_date").distinct().collect()]  # one value per calendar day
    if not days:
        return []
    new = distinct_events(counted, columns)
    if spark.catalog.tableExists(facts):
        known = spark.table(facts).where(F.col("event_date").isin(days)).select("digest")
        new = new.join(known, "digest", "left_anti")
        spread_by_keys(new, ["event_date"]).select(*spark.table(facts).columns).write.insertInto(facts)
    else:
        create_table(new, facts, ["event_date"])

    fresh = stored(summarize_stores(spark.table(facts).where(F.col("event_date").isin(days))))
    if not spark.catalog.tableExists(summary):
        create_table(fresh, summary, ["event_date"])
        return sorted(days)
    fresh = fresh.select(*spark.table(summary).columns)
    changed = fresh.exceptAll(spark.table(summary).where(F.col("event_date").isin(days))).select("event_date").distinct()
    changed = sorted(row[0] for row in changed.collect())
    if changed:
        view = sibling_name("summary", "days")
        spread_by_keys(fresh.where(F.col("event_date").isin(changed)), ["event_date"]).createOrReplaceTempView(view)
        with partition_overwrite(spark, "dynamic"):
            spark.sql(f"INSERT OVERWRITE TABLE {quote(summary)} PARTITION (event_date) SELECT * FROM {quote(view)}")
        spark.catalog.dropTempView(view)
    return changed


#: DuckDB statement of the summary over a whole ``event_info`` table.
STORE_SUMMARY_SQL = """
SELECT create_time::DATE AS event_date, mall_code, store_code, count(*) AS events, count(DISTINCT nullif(open_id, '')) AS accounts,
  coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount
FROM (SELECT DISTINCT * EXCLUDE (id) FROM event_info WHERE NOT is_deleted) GROUP BY ALL
"""
