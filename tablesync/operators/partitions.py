"""Keep a table's catalog partitions in step with a batch or with its directories.

Partition DDL needs literal key tuples, so the distinct tuples of a batch are streamed
to the driver with ``toLocalIterator`` (one partition of the result at a time, never the
whole set) and issued in statements of bounded size, with values as bound parameters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.keys import unescape_path_value

from tablesync.operators.catalog import quote, table_info
from tablesync.operators.transforms import distinct_partitions

# Partitions named per ALTER TABLE statement.
DDL_BATCH = 200


def _tuples(batch: DataFrame, keys: Sequence[str]) -> Iterator[tuple]:
    for row in distinct_partitions(batch, keys).toLocalIterator():
        yield tuple(row)


def _spec(keys: Sequence[str], values: tuple, offset: int, args: dict) -> str:
    items = []
    for j, (k, v) in enumerate(zip(keys, values)):
        if v is None:
            items.append(f"{quote(k)} = null")
        else:
            name = f"p{offset}_{j}"
            args[name] = v
            items.append(f"{quote(k)} = :{name}")
    return "PARTITION (" + ", ".join(items) + ")"


def _run_batched(spark: SparkSession, head: str, keys, tuples: Iterator[tuple], sep: str, after: str = "") -> int:
    done = 0
    chunk: list[tuple] = []

    def flush():
        args: dict = {}
        specs = [_spec(keys, t, i, args) + after for i, t in enumerate(chunk)]
        spark.sql(head + " " + sep.join(specs), args=args)

    for t in tuples:
        chunk.append(t)
        if len(chunk) == DDL_BATCH:
            flush()
            done += len(chunk)
            chunk = []
    if chunk:
        flush()
        done += len(chunk)
    return done


def drop_batch_partitions(spark: SparkSession, target: str, batch: DataFrame) -> int:
    """Drop every partition of ``target`` that occurs in ``batch``, from catalog and storage.

    Tuples with no partition are ignored; a NULL or '' value drops the default partition.
    Only managed tables are accepted, since dropping an external partition keeps its files.
    Returns the number of tuples named.
    """
    info = table_info(spark, target)
    if not info.partition_columns:
        raise ValueError(f"{target} is not partitioned")
    if not info.managed:
        raise ValueError(f"{target} is external; its files would survive a partition drop")
    keys = list(info.partition_columns)
    return _run_batched(
        spark, f"ALTER TABLE {quote(target)} DROP IF EXISTS", keys, _tuples(batch, keys), ", "
    )


def register_batch_partitions(spark: SparkSession, target: str, batch: DataFrame, location: str | None = None) -> int:
    """Register each partition of ``batch`` at its default ``k=v`` directory under ``target``, or all at ``location``.

    Already registered partitions are left alone. Returns the number of tuples named.
    """
    info = table_info(spark, target)
    if not info.partition_columns:
        raise ValueError(f"{target} is not partitioned")
    keys = list(info.partition_columns)
    at = "" if location is None else " LOCATION '" + location.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return _run_batched(
        spark, f"ALTER TABLE {quote(target)} ADD IF NOT EXISTS", keys, _tuples(batch, keys), " ", at
    )


def repair_table(spark: SparkSession, target: str) -> int:
    """Register directories with data that the catalog lacks and drop entries without data files.

    Entries that point at a folder elsewhere that is gone are replaced by the table's own
    folder, if it has data. Returns the number of entries dropped because their folder holds only
    markers or temporary files; Spark's own repair drops those whose folder is missing.
    """
    spark.sql(f"MSCK REPAIR TABLE {quote(target)} SYNC PARTITIONS")
    info = table_info(spark, target)
    keys = list(info.partition_columns)
    filled = spark.table(target).select(*[F.col(k).cast("string").alias(k) for k in keys]).distinct()
    listed = listed_partitions(spark, target, keys)
    same = [F.col(f"l.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys]
    empty = listed.alias("l").join(filled.alias("f"), same, "left_anti")
    return _run_batched(spark, f"ALTER TABLE {quote(target)} DROP IF EXISTS", keys, _tuples(empty, keys), ", ")


def listed_partitions(spark: SparkSession, target: str, keys, date_filter: str | None = None) -> DataFrame:
    """The partitions the catalog lists for ``target`` as key columns (text), no file read.

    Directory names are decoded back to the stored values; the default partition reads
    as NULL. ``date_filter`` restricts the listing to one value of the first key.
    """
    sql = f"SHOW PARTITIONS {quote(target)}"
    args = None
    if date_filter is not None:
        sql += f" PARTITION ({quote(keys[0])} = :d)"
        args = {"d": date_filter}
    listing = spark.sql(sql, args=args) if args else spark.sql(sql)
    items = F.split(F.col("partition"), "/")
    return listing.select(*[
        unescape_path_value(F.substring_index(F.element_at(items, i + 1), "=", -1)).alias(k)
        for i, k in enumerate(keys)
    ])
