"""Copies that need more than one source state: purged or sharded sources, and stacks of full copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablesync.operators.catalog import quote
from tablesync.operators.jobs import JobSpec
from tablesync.operators.sync import SyncResult, sync_table
from tablesync.operators.tables import create_table, drop_table, finish_rebuild, rebuild_table, stage_batch


class CopyError(RuntimeError):
    """A new table doesn't hold what it should; the old one was left as it is."""


def copy_purged_source(
    spark: SparkSession, source: DataFrame, spec: JobSpec, before, *, time: str, key: str, target: str | None = None, ledger: str | None = None,
) -> SyncResult:
    """Copy a source that no longer has its rows from before the time ``before``.

    The target gets every source row, and keeps its own rows from before that time whose ``key`` the source
    lacks: those were purged. Its other rows that the source lacks were deleted, and go. Rows without a time
    count as recent. The source is staged first, so a failed read leaves the target as it was.
    """
    target = target or spec.target_name
    finish_rebuild(spark, target)
    staging = stage_batch(source, target)
    rows = spark.table(staging)
    if spark.catalog.tableExists(target):
        purged = spark.table(target).where(F.col(quote(time)) < F.lit(before)).join(rows.select(key), key, "left_anti")
        rows = rows.unionByName(purged, allowMissingColumns=True)
    result = sync_table(spark, rows, spec, target=target, ledger=ledger)
    drop_table(spark, staging)
    return result


def merge_shards(shards: Sequence[DataFrame], key: str, changed_at: str) -> DataFrame:
    """One table of the rows of all shards, with the number of the shard (``shard``) that each comes from.

    Columns are matched by name, ignoring case, and named as in the first shard that has them; one that a shard lacks is
    NULL there. Where types differ, the column takes the wider one, or text if any is text. A ``key`` on several shards keeps
    its row with the latest ``changed_at`` (NULL is earliest; of equal ones the highest shard's). Rows without a key all stay.
    """
    text = {field.name.lower() for shard in shards for field in shard.schema if isinstance(field.dataType, StringType)}
    rows = None
    for number, shard in enumerate(shards):
        own = shard.select(*(F.col(quote(c)).cast("string").alias(c) if c.lower() in text else F.col(quote(c)) for c in shard.columns), F.lit(number).alias("shard"))
        rows = own if rows is None else rows.unionByName(own, allowMissingColumns=True)
    columns = [c for c in rows.columns if c != "shard"] + ["shard"]
    unkeyed = F.when(F.col(key).isNull(), F.monotonically_increasing_id())
    latest = F.max_by(F.struct(*map(quote, columns)), F.struct(changed_at, "shard")).alias("row")
    return rows.withColumn("_unkeyed", unkeyed).groupBy(key, "_unkeyed").agg(latest).select("row.*")


def copy_runs(copies: DataFrame, copied_on: str, dates: Sequence) -> DataFrame:
    """Each row of a stack of full copies once per unbroken run of copies that have it.

    ``dates`` are all dates of copies. Adds ``first_copy`` and ``last_copy``, the run's first and last date; the column
    ``copied_on`` goes. Rows are the same if all other columns are, NULL equal to NULL.
    """
    spark = copies.sparkSession
    numbers = spark.createDataFrame(list(enumerate(sorted(dates))), f"_number int, {quote(copied_on)} {copies.schema[copied_on].dataType.simpleString()}")
    columns = [c for c in copies.columns if c != copied_on]
    held = copies.join(F.broadcast(numbers), copied_on).groupBy(*map(quote, columns)).agg(F.sort_array(F.collect_set("_number")).alias("_held"))
    first = F.filter("_held", lambda x, at: F.coalesce(F.get("_held", at - 1) != x - 1, F.lit(True)))
    last = F.filter("_held", lambda x, at: F.coalesce(F.get("_held", at + 1) != x + 1, F.lit(True)))
    runs = held.select(*map(quote, columns), F.explode(F.arrays_zip(first.alias("first"), last.alias("last"))).alias("_run"))
    for end in ("first", "last"):
        named = numbers.select(F.col("_number").alias(f"_{end}"), F.col(quote(copied_on)).alias(f"{end}_copy"))
        runs = runs.join(F.broadcast(named), F.col(f"_run.{end}") == F.col(f"_{end}"))
    return runs.select(*map(quote, columns), "first_copy", "last_copy")


def fold_copies(spark: SparkSession, copies: str, history: str, copied_on: str) -> None:
    """Replace the table ``copies``, a full copy per date ``copied_on``, by the table ``history`` of :func:`copy_runs`.

    The rows with ``first_copy <= d <= last_copy`` are the copy of date d. The history is written and each copy is compared
    with what it gives back, by number of rows and checksum, before the copies are dropped. If one differs (a copy that
    has a row twice, for example), the copies stay and the history is dropped.
    """
    table = spark.table(copies)
    columns = [c for c in table.columns if c != copied_on]
    dates = [row[0] for row in table.select(copied_on).distinct().collect()]  # one value per copy
    create_table(copy_runs(table, copied_on, dates), history)
    days = spark.createDataFrame([(dates,)], f"days array<{table.schema[copied_on].dataType.simpleString()}>")

    def sums(rows: DataFrame) -> DataFrame:
        return rows.groupBy(copied_on).agg(F.count("*").alias("n"), F.sum(F.xxhash64(*map(quote, columns)).cast("decimal(20,0)")).alias("sum"))

    every = days.select(F.explode("days").alias(copied_on))
    back = spark.table(history).join(F.broadcast(every), F.col(quote(copied_on)).between(F.col("first_copy"), F.col("last_copy")))
    before, after = sums(table), sums(back)
    if before.exceptAll(after).union(after.exceptAll(before)).take(1):
        drop_table(spark, history)
        raise CopyError(f"{history} would not give back every copy in {copies}")
    drop_table(spark, copies)


def cluster_table(spark: SparkSession, target: str, column: str, key: str, files: int = 16) -> None:
    """Rearrange a flat table so that each value of ``column`` lies in few of its ``files`` files.

    Files hold neighbouring ranges of ``column``, and are sorted by it. A value with many rows is cut by ``key`` into several
    files, so none has more than two shares of all rows (checked before the new files take the old ones' place).
    Whenever the job stops, the old or the new table is complete.
    """
    finish_rebuild(spark, target)
    rows = spark.table(target)

    def check(replacement: str) -> None:
        sizes = spark.table(replacement).groupBy(F.input_file_name()).count().agg(F.sum("count"), F.max("count"), F.count("*")).first()
        if sizes[0] != rows.count() or sizes[2] > files or sizes[1] > -(-2 * sizes[0] // files):
            raise CopyError(f"{target}: {sizes[2]} new files with up to {sizes[1]} of {sizes[0]} rows")

    arranged = rows.repartitionByRange(files, column, key).sortWithinPartitions(column, key)
    rebuild_table(arranged, target, rebalance=False, check=check)
