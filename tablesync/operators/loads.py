"""Incremental and historical loads: by auto-increment id, by update-time watermark, by
event date, date-range backfills and as-of reads of dated targets."""

from __future__ import annotations

import datetime as _dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.catalog import partition_overwrite, quote, sibling_name, table_info
from tablesync.operators.graphs import stored
from tablesync.operators.lineage import append_lineage, lineage_rows
from tablesync.operators.partitions import drop_batch_partitions, listed_partitions, register_batch_partitions
from tablesync.operators.tables import create_table, drop_table, overwrite_table, rebuild_table, spread_by_keys, stage_batch
from tablesync.operators.transforms import conform, load_date_text, merge_blank_keys


def append_new_rows(spark: SparkSession, source: DataFrame, target: str, id_column: str = "id") -> int | None:
    """Append the source rows whose id exceeds the target's largest id.

    The maximum is read once as a literal so the ``id > max`` filter is pushed into the
    source scan (a JDBC source then reads only new rows). An absent or empty target
    gets a full load. Returns the maximum the run started from.
    """
    if not spark.catalog.tableExists(target):
        create_table(source, target)
        return None
    high = spark.table(target).agg(F.max(id_column)).first()[0]
    new = source if high is None else source.where(F.col(id_column) > F.lit(high))
    conform(new, spark.table(target).schema).write.insertInto(target)
    return high


WATERMARK_SCHEMA = "target string, watermark timestamp_ntz"


def read_watermark(spark: SparkSession, store: str, target: str):
    if not spark.catalog.tableExists(store):
        return None
    rows = spark.table(store).where(F.col("target") == target).agg(F.max("watermark")).first()
    return rows[0]


def save_watermark(spark: SparkSession, store: str, target: str, value) -> None:
    row = spark.createDataFrame([(target, value)], WATERMARK_SCHEMA)
    if spark.catalog.tableExists(store):
        row.write.insertInto(store)
    else:
        row.write.format("parquet").saveAsTable(store)


def merge_by_key(spark: SparkSession, changes: DataFrame, target: str, key: str = "id") -> None:
    """Replace target rows whose key occurs in ``changes`` and insert the others. The merged rows are written once.

    In a partitioned table only the partitions that lose or gain rows are renewed. Spark writes their new files completely
    before it replaces the old ones. A table without partitions is written anew beside the old one and takes its
    place. A failure before that leaves the target as it was; repeating the merge completes one that was broken off.
    """
    info = table_info(spark, target)
    current, parts = spark.table(target), list(info.partition_columns)
    incoming = conform(merge_blank_keys(changes, parts), current.schema)
    if not parts:
        merged = current.join(incoming.select(key), key, "left_anti").unionByName(incoming).select(*info.schema.names)
        if info.managed:
            rebuild_table(merged, target)
        else:  # an external table stays in its own folder
            staging = stage_batch(merged, target)
            overwrite_table(spark, spark.table(staging), target)
            drop_table(spark, staging)
        return

    def same(a: str, b: str) -> list:
        return [F.col(f"{a}.{part}").eqNullSafe(F.col(f"{b}.{part}")) for part in parts]

    replaced = current.join(incoming.select(key), key, "left_semi").select(*parts)
    touched = stored(replaced.union(incoming.select(*parts)).distinct())
    kept = current.alias("r").join(touched.alias("t"), same("r", "t"), "left_semi").join(incoming.select(key), key, "left_anti")
    filled = kept.select(*parts).union(incoming.select(*parts)).distinct()
    emptied = stored(touched.alias("t").join(filled.alias("f"), same("t", "f"), "left_anti"))
    view = sibling_name("merged", "rows")
    spread_by_keys(kept.unionByName(incoming).select(*info.schema.names), parts).createOrReplaceTempView(view)
    with partition_overwrite(spark, "dynamic"):
        spark.sql(f"INSERT OVERWRITE TABLE {quote(target)} PARTITION ({', '.join(map(quote, parts))}) SELECT * FROM {quote(view)}")
    spark.catalog.dropTempView(view)
    drop_batch_partitions(spark, target, emptied)


def load_since_watermark(
    spark: SparkSession, source: DataFrame, target: str, store: str,
    key: str = "id", time_column: str = "update_time",
):
    """Read rows changed since the stored watermark (and rows with no change time), merge
    them by key, then store the largest change time read as the new watermark.

    The watermark is saved only after the merge has succeeded, so a failed run is simply
    repeated.
    """
    mark = read_watermark(spark, store, target)
    changed = source if mark is None else source.where((F.col(time_column) >= F.lit(mark)) | F.col(time_column).isNull())
    staging = stage_batch(changed, target)
    batch = spark.table(staging)
    new_mark = batch.agg(F.max(time_column)).first()[0]
    merge_by_key(spark, batch, target, key)
    drop_table(spark, staging)
    if new_mark is not None:
        save_watermark(spark, store, target, new_mark)
    return new_mark


def append_by_date(rows: DataFrame, target: str, date_column: str) -> None:
    """Append rows to a table partitioned by ``date_column``, gathered by date so that each date gets few files."""
    schema = rows.sparkSession.table(target).schema
    spread_by_keys(conform(rows, schema), [date_column]).write.insertInto(target)


def without_stored(rows: DataFrame, target: str, date_column: str, key: str) -> DataFrame:
    """The rows whose ``(date, key)`` the target does not hold yet.

    A run that stopped may have left complete files in a date that the catalog does not list yet,
    so the batch's dates are registered first. Only their partitions are read, and only the key.
    """
    spark = rows.sparkSession
    dates = rows.select(date_column).distinct()
    found = dates.collect()  # a row per day
    register_batch_partitions(spark, target, spark.createDataFrame(found, dates.schema))
    spark.catalog.refreshTable(target)
    days = [row[0] for row in found]
    touched = F.col(date_column).isin([day for day in days if day is not None])
    touched = touched | F.col(date_column).isNull() if None in days else touched
    stored = spark.table(target).where(touched).select(F.col(date_column).alias("_date"), F.col(key).alias("_key"))
    return rows.join(stored, rows[date_column].eqNullSafe(F.col("_date")) & (rows[key] == F.col("_key")), "left_anti")


def write_by_event_date(
    spark: SparkSession, batch: DataFrame, target: str, time_column: str = "create_time",
    date_column: str = "event_date", key: str = "id",
) -> None:
    """Write a batch into a table partitioned by the calendar date of ``time_column``.

    Only the partitions of the dates the batch's rows fall on are touched: the batch rows
    whose ``(date, id)`` is not stored yet are appended to them, so late rows cost no rewrite
    of their old day. Rerunning a batch appends nothing, wherever an earlier run stopped.
    """
    rows = batch.withColumn(date_column, F.to_date(F.col(time_column)))
    if not spark.catalog.tableExists(target):
        create_table(rows.limit(0), target, [date_column])
    append_by_date(without_stored(rows, target, date_column, key), target, date_column)


def backfill_dates(
    spark: SparkSession,
    source: DataFrame,
    target: str,
    start: str,
    end: str,
    *,
    date_column: str = "load_date",
    since_column: str = "create_time",
    ledger: str | None = None,
    source_name: str = "",
    target_name: str = "",
) -> None:
    """Load every date from ``start`` to ``end`` into a date-partitioned target in one job.

    The snapshot for date d is the source rows with ``since_column`` before d + 1 day: each
    row is exploded over the range dates it belongs to, so the source is scanned once and
    all dates are written by one dynamic-mode overwrite. Range dates that end up with no
    rows are dropped; dates outside the range are untouched. One lineage row per date.
    """
    lo, hi = _dt.date.fromisoformat(load_date_text(start)), _dt.date.fromisoformat(load_date_text(end))
    first = F.greatest(F.to_date(F.col(since_column)), F.lit(lo))
    days = F.sequence(first, F.lit(hi))
    exploded = source.where(F.to_date(F.col(since_column)) <= F.lit(hi)).withColumn(
        date_column, F.explode(days)
    ).withColumn(date_column, F.col(date_column).cast("string"))
    info = table_info(spark, target)
    staging = stage_batch(conform(exploded, info.schema), target)
    staged = spark.table(staging)
    with partition_overwrite(spark, "dynamic"):
        spread_by_keys(staged.select(*info.schema.names), info.partition_columns).write.insertInto(target, overwrite=True)
    written = {r[0] for r in staged.select(date_column).distinct().collect()}
    empty = [(lo + _dt.timedelta(days=i)).isoformat() for i in range((hi - lo).days + 1)]
    empty = [d for d in empty if d not in written]
    if empty:
        args = {f"d{i}": d for i, d in enumerate(empty)}
        specs = ", ".join(f"PARTITION ({quote(date_column)} = :d{i})" for i in range(len(empty)))
        spark.sql(f"ALTER TABLE {quote(target)} DROP IF EXISTS {specs}", args=args)
    if ledger:
        append_lineage(spark, lineage_rows(staged, source_name, target_name, [date_column]), ledger)
    drop_table(spark, staging)


def read_as_of(spark: SparkSession, target: str, as_of, date_column: str = "load_date") -> DataFrame:
    """The rows of the latest load date on or before ``as_of``; empty when there is none.

    The date is looked up in the catalog's partition list, so that only its own files are read.
    """
    day = load_date_text(as_of)
    table = spark.table(target)
    dates = listed_partitions(spark, target, table_info(spark, target).partition_columns)
    chosen = dates.where(F.col(date_column) <= F.lit(day)).agg(F.max(date_column)).first()[0]
    if chosen is None:
        return table.where(F.lit(False))
    return table.where(F.col(date_column) == F.lit(chosen))
