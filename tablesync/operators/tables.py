"""Create, reload, rebuild and widen warehouse tables stored as Snappy Parquet.

All writes go through the catalog, so partitions are registered as they are written
and later readers get partition pruning. A reload first stages the batch in a table of
its own: the source is read exactly once, and a failing source read cannot touch the
target. The writes assume one writer per target.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.operators.catalog import quote, sibling_name, small_write_tasks, static_partition_overwrite, table_info
from tablesync.operators.transforms import (
    conform,
    drop_length_limits,
    load_date_text,
    merge_blank_keys,
    resolve_columns,
)


class TableExistsError(RuntimeError):
    pass


def _writer(df: DataFrame):
    return df.write.format("parquet").option("compression", "snappy")


def check_keys(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """The batch's spelling of the keys; rejects missing keys and keys covering every column."""
    cols = resolve_columns(df, keys)
    if len({c.lower() for c in cols}) != len(cols):
        raise ValueError(f"repeated partition key in {list(keys)}")
    if cols and len(cols) >= len(df.columns):
        raise ValueError("partition keys may not cover every column")
    return cols


def spread_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebalance a batch on its partition keys before a partitioned write.

    Without it every task writes a file into every partition it holds rows of. With it,
    adaptive execution gathers each partition's rows into few tasks, splits partitions
    that are too large (a hot key) and merges small ones, so files come out near the
    advisory size.
    """
    return df.hint("rebalance", *keys) if keys else df


def counted_rows(df: DataFrame, written: Observation) -> DataFrame:
    """The batch, telling ``written`` its number of ``rows`` when it is written.

    To be applied after the last shuffle: a task before it may run again, and would be counted twice.
    """
    return df.observe(written, F.count(F.lit(1)).alias("rows"))


def create_table(
    df: DataFrame, target: str, keys: Sequence[str] = (), *, rebalance: bool = True,
    constant_keys: Sequence[str] = (), written: Observation | None = None,
) -> None:
    """Create ``target`` from a batch, partitioned by ``keys`` in order (none: flat).

    Key columns move last; NULL and '' keys land in the default partition. An existing
    target is an error and stays as it was. ``rebalance=False`` keeps the batch's own
    distribution (for a batch already arranged with :func:`cap_files`); keys named in
    ``constant_keys`` (a stamped load date) take no part in the rebalancing. ``written`` is told
    the number of ``rows`` during the write, so that they need not be read back.

    A partitioned table is created empty and then filled: an insert registers the partitions that it
    wrote, while creating the table with its rows makes Spark list every folder again. If the insert
    fails, the table is dropped.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(target):
        raise TableExistsError(f"table {target} already exists")
    cols = check_keys(df, keys)
    batch = drop_length_limits(merge_blank_keys(df, cols) if cols else df)
    if rebalance:
        fixed = {k.lower() for k in constant_keys}
        rows = spread_by_keys(batch, [c for c in cols if c.lower() not in fixed])
    else:
        rows = batch
    if written:
        rows = counted_rows(rows, written)
    if not cols:
        _writer(rows).mode("errorifexists").saveAsTable(target)
        return
    _writer(batch.limit(0)).mode("errorifexists").partitionBy(*cols).saveAsTable(target)
    try:
        with small_write_tasks(spark):
            rows.select(*spark.table(target).columns).write.insertInto(target)
    except Exception:
        drop_table(spark, target)
        raise


def stage_batch(df: DataFrame, target: str) -> str:
    """Write the batch once to a staging table next to ``target`` and return its name."""
    staging = sibling_name(target, "staging")
    _writer(df).saveAsTable(staging)
    return staging


def drop_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {quote(table)}")


def overwrite_table(spark: SparkSession, batch: DataFrame, target: str, *, rebalance: bool = True) -> None:
    """Replace every row and partition of ``target`` with ``batch``, keeping its definition.

    Partitions missing from the batch disappear from storage and catalog; an empty batch
    leaves an empty table.
    """
    info = table_info(spark, target)
    rows = conform(merge_blank_keys(batch, info.partition_columns), info.schema)
    if rebalance:
        rows = spread_by_keys(rows, info.partition_columns)
    view = f"tablesync_batch_{uuid.uuid4().hex}"
    rows.createOrReplaceTempView(view)
    try:
        with static_partition_overwrite(spark):
            spark.sql(f"INSERT OVERWRITE TABLE {quote(target)} SELECT * FROM {quote(view)}")
    finally:
        spark.catalog.dropTempView(view)


def overwrite_date(
    spark: SparkSession, batch: DataFrame, target: str, date_column: str, load_date, *, rebalance: bool = True,
    written: Observation | None = None,
) -> None:
    """Replace exactly one load date of a table partitioned by the date (and maybe more keys).

    Other dates stay. The batch's date column, if present, must hold that date only. ``written`` is
    told the number of ``rows``, as in :func:`create_table`.
    """
    info = table_info(spark, target)
    day = load_date_text(load_date)
    if not info.partition_columns or info.partition_columns[0].lower() != date_column.lower():
        raise ValueError(f"{target} is not partitioned by {date_column} first")
    date_name = info.partition_columns[0]
    rows = conform(merge_blank_keys(batch.drop(date_name), info.partition_columns[1:]),
                   _without(info.schema, date_name))
    if rebalance:
        rows = spread_by_keys(rows, info.partition_columns[1:])
    if written:
        rows = counted_rows(rows, written)
    view = f"tablesync_batch_{uuid.uuid4().hex}"
    rows.createOrReplaceTempView(view)
    spec = ", ".join([f"{quote(date_name)} = '{day}'"] + [quote(c) for c in info.partition_columns[1:]])
    try:
        with static_partition_overwrite(spark), small_write_tasks(spark):
            spark.sql(f"INSERT OVERWRITE TABLE {quote(target)} PARTITION ({spec}) SELECT * FROM {quote(view)}")
    finally:
        spark.catalog.dropTempView(view)


def _without(schema: StructType, name: str) -> StructType:
    return StructType([f for f in schema.fields if f.name.lower() != name.lower()])


def copy_definition(spark: SparkSession, source: str, target: str) -> None:
    """Give ``target`` the comment, properties and column comments of ``source``.

    Columns that ``target`` lacks are passed over.
    """
    def text(value: str) -> str:
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

    described = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(source)}")
    details = described.where("col_name = 'Comment'").collect()
    if details:
        spark.sql(f"COMMENT ON TABLE {quote(target)} IS {text(details[-1]['data_type'])}")
    kept = [r for r in spark.sql(f"SHOW TBLPROPERTIES {quote(source)}").collect() if r["key"] != "transient_lastDdlTime"]
    if kept:
        pairs = ", ".join(f"{text(r['key'])} = {text(r['value'])}" for r in kept)
        spark.sql(f"ALTER TABLE {quote(target)} SET TBLPROPERTIES ({pairs})")
    columns = {c.lower() for c in table_info(spark, target).data_columns}
    for field in spark.table(source).schema.fields:
        if field.metadata.get("comment") and field.name.lower() in columns:
            spark.sql(f"ALTER TABLE {quote(target)} ALTER COLUMN {quote(field.name)} COMMENT {text(field.metadata['comment'])}")


def rebuild_table(
    df: DataFrame, target: str, keys: Sequence[str] = (), *, rebalance: bool = True, constant_keys: Sequence[str] = (),
    check: Callable[[str], None] | None = None, written: Observation | None = None,
) -> str:
    """Replace ``target`` by a managed table built from the batch, with the batch's schema.

    Comments and table properties carry over.

    The replacement is written completely under a fresh name before the old table is
    dropped, so a failed read or write leaves the old table readable and unchanged.
    Between the drop and the rename the name is briefly absent; should the process die
    there, the replacement is kept under its ``__rebuild_`` name, and ``finish_rebuild`` gives it its own.
    ``check`` is called with the replacement's name before that and may raise an error to keep the old table.
    ``written`` is told the number of ``rows``, as in :func:`create_table`.
    """
    spark = df.sparkSession
    replacement = sibling_name(target, "rebuild")
    create_table(df, replacement, keys, rebalance=rebalance, constant_keys=constant_keys, written=written)
    if check:
        try:
            check(replacement)
        except Exception:
            drop_table(spark, replacement)
            raise
    copy_definition(spark, target, replacement)
    drop_table(spark, target)
    take_name(spark, replacement, target, keys)
    return target


def take_name(spark: SparkSession, replacement: str, target: str, keys: Sequence[str]) -> None:
    spark.sql(f"ALTER TABLE {quote(replacement)} RENAME TO {quote(target)}")
    if keys:
        # Some catalogs forget a renamed table's partitions; re-read them from storage.
        spark.sql(f"MSCK REPAIR TABLE {quote(target)} SYNC PARTITIONS")


def finish_rebuild(spark: SparkSession, target: str) -> bool:
    """Complete a rebuild whose process died after it dropped the old table; tell whether there was one.

    The old table is dropped only once its replacement is complete, so when the target is missing, the
    replacement that is left can take its name.
    """
    if spark.catalog.tableExists(target):
        return False
    db, _, name = target.rpartition(".")
    listed = spark.sql(f"SHOW TABLES{f' IN {quote(db)}' if db else ''}").where(F.col("tableName").startswith(f"{name.lower()}__rebuild_")).collect()
    if len(listed) != 1:
        return False
    replacement = f"{db}.{listed[0].tableName}" if db else listed[0].tableName
    take_name(spark, replacement, target, table_info(spark, replacement).partition_columns)
    return True


def add_columns(spark: SparkSession, target: str, batch: DataFrame) -> list[str]:
    """Add the batch's columns that ``target`` lacks, with the batch's types, in place.

    Existing partitions are not rewritten; their rows read NULL for the new columns.
    Returns the names added.
    """
    info = table_info(spark, target)
    have = {f.name.lower() for f in info.schema.fields}
    new = [f for f in batch.schema.fields if f.name.lower() not in have]
    if new:
        cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {quote(target)} ADD COLUMNS ({cols})")
    return [f.name for f in new]
