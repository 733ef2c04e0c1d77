"""Small helpers over the session catalog: identifiers, schemas and table properties."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session's ``spark.checkpoint.dir``.

    The Spark context is pointed at it when it has no checkpoint folder yet, so
    ``DataFrame.checkpoint`` writes there; an error when the session names none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def quote(identifier: str) -> str:
    """Back-quote each part of a possibly qualified identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in identifier.split("."))


def sibling_name(table: str, tag: str) -> str:
    """A fresh table name in the same database, for staging or replacement tables."""
    db, _, name = table.rpartition(".")
    fresh = f"{name}__{tag}_{uuid.uuid4().hex[:12]}"
    return f"{db}.{fresh}" if db else fresh


@dataclass(frozen=True)
class TableInfo:
    name: str
    schema: StructType
    partition_columns: tuple[str, ...]
    location: str
    managed: bool

    @property
    def data_columns(self) -> list[str]:
        parts = {p.lower() for p in self.partition_columns}
        return [f.name for f in self.schema.fields if f.name.lower() not in parts]


def table_info(spark: SparkSession, table: str) -> TableInfo:
    """Schema, partition columns, location and ownership of a catalog table (one DESCRIBE)."""
    schema = spark.table(table).schema
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}").collect()
    parts, section, details = [], None, {}
    for r in described:
        name = (r["col_name"] or "").strip()
        if name == "# col_name":
            continue
        if name.startswith("#"):
            section = name
            continue
        if section == "# Partition Information" and name:
            parts.append(name)
        elif section == "# Detailed Table Information" and name in ("Location", "Type"):
            details[name] = r["data_type"]
    by_lower = {f.name.lower(): f.name for f in schema.fields}
    return TableInfo(
        name=table,
        schema=schema,
        partition_columns=tuple(by_lower.get(p.lower(), p) for p in parts),
        location=details.get("Location", ""),
        managed=details.get("Type", "").upper() == "MANAGED",
    )


class session_setting:
    """Run a block with one of the session's settings changed, restoring it after."""

    def __init__(self, spark: SparkSession, key: str, value: str):
        self.spark = spark
        self.key = key
        self.value = value
        self.previous = None

    def __enter__(self):
        self.previous = self.spark.conf.get(self.key, None)
        self.spark.conf.set(self.key, self.value)
        return self

    def __exit__(self, *exc):
        if self.previous is None:
            self.spark.conf.unset(self.key)
        else:
            self.spark.conf.set(self.key, self.previous)
        return False


def partition_overwrite(spark: SparkSession, mode: str) -> session_setting:
    """Run a block with the given partition overwrite mode.

    In ``static`` mode an ``INSERT OVERWRITE`` replaces exactly the partitions its
    ``PARTITION`` clause names (all of them when there is none) and removes them from
    the catalog; in ``dynamic`` mode it replaces only the partitions it writes rows to.
    """
    return session_setting(spark, "spark.sql.sources.partitionOverwriteMode", mode)


def static_partition_overwrite(spark: SparkSession) -> session_setting:
    return partition_overwrite(spark, "static")


def small_write_tasks(spark: SparkSession) -> session_setting:
    """Run a block in which a partitioned write uses all cores, even for a few megabytes.

    Each partition costs a folder and a file however few its rows are, so tasks that are small in
    bytes may be long. Spark would merge them into one task for each megabyte.
    """
    return session_setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "32k")
