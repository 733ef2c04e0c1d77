"""One copy run: validate, stamp, create / reload / rebuild / widen, then log lineage.

====================  =====================================  ===============================
target                undated layout (flat, columns)         dated layout (date, date_columns)
====================  =====================================  ===============================
absent                create from the batch                  create from the stamped batch
same columns          replace all rows and partitions        replace the run's date only
new source column     rebuild from the batch                 add the column, replace the date
changed type or keys  rebuild from the batch                 rejected, target unchanged
====================  =====================================  ===============================

Column names are compared ignoring case. The batch is read once and written once in the
common cases: into the new table on a create, into a complete replacement that is then
swapped in on an undated reload or rebuild, and straight into the run's new partition on
a dated load. Only a rerun of a date (or a schema change of a dated table) stages the
batch first, since it replaces rows in place. A failed source read leaves the target
as it was. Lineage comes from the partitions the write produced, as the catalog lists
them, and is appended last.
"""

from __future__ import annotations

import contextlib
import threading
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.catalog import quote, table_info
from tablesync.operators.jobs import IDENTITY_COLUMNS, JobSpec, masked_control_columns, validate_jobs
from tablesync.operators.lineage import append_lineage, lineage_rows
from tablesync.operators.partitions import listed_partitions
from tablesync.operators.tables import (
    add_columns,
    check_keys,
    create_table,
    drop_table,
    overwrite_date,
    overwrite_table,
    rebuild_table,
    stage_batch,
)
from tablesync.operators.transforms import cap_files, conform, load_date_text, stamp_load_date


class SchemaDriftError(RuntimeError):
    """The source changed in a way a dated target cannot absorb without rewriting history."""


@dataclass(frozen=True)
class Drift:
    new_columns: tuple[str, ...]
    type_changes: tuple[str, ...]
    keys_changed: bool

    @property
    def any(self) -> bool:
        return bool(self.new_columns or self.type_changes or self.keys_changed)


def compare_schemas(batch: DataFrame, target_schema, target_keys: Sequence[str], keys: Sequence[str]) -> Drift:
    """New columns, changed types and changed keys of a batch against a target, ignoring case."""
    have = {f.name.lower(): f.dataType for f in target_schema.fields}
    new = tuple(f.name for f in batch.schema.fields if f.name.lower() not in have)
    changed = tuple(
        f.name for f in batch.schema.fields if f.name.lower() in have and have[f.name.lower()] != f.dataType
    )
    keys_changed = [k.lower() for k in target_keys] != [k.lower() for k in keys]
    return Drift(new, changed, keys_changed)


def partition_exists(spark: SparkSession, target: str, date_column: str, day: str) -> bool:
    """Whether the catalog lists any partition of ``target`` for the given load date."""
    listing = spark.sql(f"SHOW PARTITIONS {quote(target)} PARTITION ({quote(date_column)} = :d)", args={"d": day})
    return bool(listing.take(1))


@dataclass
class SyncResult:
    action: str
    target: str
    rows_written: int | None = None
    partitions_written: int | None = None


def sync_table(
    spark: SparkSession,
    source: DataFrame,
    spec: JobSpec,
    load_date=None,
    *,
    target: str | None = None,
    ledger: str | None = None,
    source_name: str | None = None,
    target_name: str | None = None,
    keep_history: bool = True,
    max_files: int | None = None,
    with_counts: bool = False,
    ledger_lock=None,
) -> SyncResult:
    """Copy ``source`` into the warehouse as ``spec`` directs and return what was done.

    ``target`` is the catalog table to write (default: the spec's target); ``source_name``
    and ``target_name`` are the names logged in the ledger (default: the spec's). A dated
    layout needs ``load_date``, fixed by the caller for the run. With ``keep_history``
    off, a dated reload keeps only the run's date.
    """
    target = target or spec.target_name
    source_name = source_name or spec.source_name
    target_name = target_name or spec.target_name
    batch = source
    if spec.dated:
        if load_date is None:
            raise ValueError("a dated layout needs the run's load date")
        batch = stamp_load_date(batch, load_date, spec.date_column)
    keys = check_keys(batch, spec.keys)
    # A file cap arranges the rows of the final write itself; otherwise partitioned
    # writes are rebalanced on their keys.
    spread = not max_files

    fixed = keys[:1] if spec.dated else []

    def arranged(df: DataFrame) -> DataFrame:
        return cap_files(df, max_files, keys) if max_files else df

    staging = None
    # Told the number of rows by the write itself, so that a table with many partitions isn't read back.
    counted = Observation() if with_counts else None
    if not spark.catalog.tableExists(target):
        create_table(arranged(batch), target, keys, rebalance=spread, constant_keys=fixed, written=counted)
        written, action = spark.table(target), "create"
    else:
        info = table_info(spark, target)
        drift = compare_schemas(batch, info.schema, info.partition_columns, keys)
        if not spec.dated:
            if drift.any:
                rebuild_table(arranged(batch), target, keys, rebalance=spread, written=counted)
                written, action = spark.table(target), "rebuild"
            elif not info.managed:
                # The files of an external table stay where they are: stage, then overwrite.
                staging = stage_batch(batch, target)
                overwrite_table(spark, arranged(spark.table(staging)), target, rebalance=spread)
                written, action = spark.table(target), "reload"
            else:
                # Same columns: the batch, fitted to the table's schema, is written in full
                # as a replacement and swapped in, so a failed read leaves the old rows.
                keep = list(info.partition_columns)
                rebuild_table(arranged(conform(batch, info.schema)), target, keep, rebalance=spread, written=counted)
                written, action = spark.table(target), "reload"
        else:
            if drift.type_changes or drift.keys_changed:
                raise SchemaDriftError(
                    f"{target}: changed types {list(drift.type_changes)} or keys; "
                    "a dated target keeps its history and is left unchanged"
                )
            day = load_date_text(load_date)
            # A new date needs no staging: its partition does not exist yet, and an
            # aborted write commits nothing. A rerun of a date, a schema change or a
            # reload without history replaces data, so the batch is staged first.
            direct = keep_history and not drift.new_columns and not partition_exists(spark, target, keys[0], day)
            written = None
            if not direct:
                staging = stage_batch(batch, target)
                written = spark.table(staging)
            if drift.new_columns:
                add_columns(spark, target, written)
                action = "add_columns"
            else:
                action = "reload"
            publish = arranged(batch if direct else written)
            if keep_history:
                overwrite_date(spark, publish, target, keys[0], day, rebalance=spread, written=counted)
            else:
                overwrite_table(spark, publish, target, rebalance=spread)
            if direct:
                written = spark.table(target).where(F.col(keys[0]) == F.lit(day))
    # Lineage comes from what was written: the catalog lists exactly the partitions the
    # write produced (all of the table, or the run's date), so no data file is read.
    if keys:
        day_only = load_date_text(load_date) if spec.dated and keep_history else None
        listed = listed_partitions(spark, target, list(table_info(spark, target).partition_columns), day_only)
        rows = lineage_rows(listed, source_name, target_name, listed.columns)
    else:
        rows = lineage_rows(written, source_name, target_name, keys)
    result = SyncResult(action, target)
    if with_counts:
        result.rows_written = spark.table(staging).count() if staging else counted.get["rows"]
        result.partitions_written = rows.count() if keys else 1
    if ledger:
        with ledger_lock or contextlib.nullcontext():
            append_lineage(spark, rows, ledger)
    # On success the staging table is dropped; after a failed publish it is kept, since
    # it still holds the whole batch.
    if staging is not None:
        drop_table(spark, staging)
    return result


RESULT_SCHEMA = (
    "msl_dbase string, msl_table string, hv_dbase string, hv_table string, status string, "
    "rows_written bigint, partitions_written bigint"
)


def sync_all(
    spark: SparkSession,
    control: DataFrame,
    snapshots: DataFrame,
    source_for,
    load_date,
    *,
    target_for=None,
    ledger: str | None = None,
    quarantine: str | None = None,
    parallelism: int = 1,
) -> DataFrame:
    """Run every distinct control row in one session and report what happened to each.

    All rows are validated first; invalid ones are written, credentials masked, with
    their reasons to ``quarantine`` and reported ``rejected``. Each valid row is copied
    as :func:`sync_table` does; a source that cannot be read or a write that fails is
    reported ``failed`` and leaves its target and the ledger untouched (the lineage of
    a job is appended only after its write). ``source_for(session, db, table)`` returns
    the source DataFrame, read through the given session; ``target_for(db, table)`` the
    catalog table to write. Error messages are never reported, since they may quote
    connection details.

    With ``parallelism > 1`` that many jobs run at once, each thread in its own session
    (``newSession``: shared catalog, separate SQL settings and temporary views). Jobs
    writing the same target run one after another, and ledger appends are serialised.
    """
    checked = validate_jobs(control, snapshots)
    if quarantine:
        bad = checked.where(~F.col("valid"))
        masked = bad.select(*masked_control_columns(), "reasons")
        writer = masked.write.format("parquet")
        (writer.insertInto(quarantine) if spark.catalog.tableExists(quarantine) else writer.saveAsTable(quarantine))
    plan = checked.select(*IDENTITY_COLUMNS, "valid", "layout", "date_column", "source_keys").collect()
    results: dict[int, tuple] = {}
    by_target: dict[str, list[tuple[int, JobSpec, tuple]]] = defaultdict(list)
    for i, row in enumerate(plan):
        ident = tuple(row[c] for c in IDENTITY_COLUMNS)
        if not row["valid"]:
            results[i] = ident + ("rejected", 0, 0)
            continue
        try:
            spec = JobSpec.from_row(row)
            target = target_for(spec.target_db, spec.target_table) if target_for else spec.target_name
        except Exception:  # one unusable control row does not stop the others
            results[i] = ident + ("failed", 0, 0)
            continue
        by_target[target.lower()].append((i, spec, ident))
    lock = threading.Lock()

    def run(jobs: list[tuple[int, JobSpec, tuple]], session: SparkSession) -> None:
        for i, spec, ident in jobs:
            target = target_for(spec.target_db, spec.target_table) if target_for else spec.target_name
            try:
                source = source_for(session, spec.source_db, spec.source_table)
                result = sync_table(session, source, spec, load_date, target=target, ledger=ledger,
                                    with_counts=True, ledger_lock=lock)
                results[i] = ident + ("ok", result.rows_written, result.partitions_written)
            except Exception:
                results[i] = ident + ("failed", 0, 0)

    groups = list(by_target.values())
    if parallelism <= 1:
        for group in groups:
            run(group, spark)
    else:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            list(pool.map(lambda g: run(g, spark.newSession()), groups))
    return spark.createDataFrame([results[i] for i in sorted(results)], RESULT_SCHEMA)
