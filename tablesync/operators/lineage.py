"""Lineage ledger: one ``(source, target, partition label)`` row per written partition.

Rows are derived from what was written (the target after a create, the staged batch
after a reload), and appended once per load, after the write has succeeded. The
ledger has no run id, so a rerun appends the same rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.keys import partition_label
from tablesync.operators.transforms import distinct_partitions

LEDGER_SCHEMA = "mysqltable string, hivetable string, hivepartition string"
# Partition text logged for an unpartitioned target: the four-character string, not NULL.
FLAT_PARTITION = "null"


def lineage_rows(written: DataFrame, source_name: str, target_name: str, keys: Sequence[str]) -> DataFrame:
    """Ledger rows for a written batch: one per distinct key tuple, or one for a flat table."""
    if not keys:
        spark = written.sparkSession
        return spark.createDataFrame([(source_name, target_name, FLAT_PARTITION)], LEDGER_SCHEMA)
    parts = distinct_partitions(written, keys)
    return parts.select(
        F.lit(source_name).alias("mysqltable"),
        F.lit(target_name).alias("hivetable"),
        partition_label(parts.columns).alias("hivepartition"),
    )


def append_lineage(spark: SparkSession, rows: DataFrame, ledger: str) -> None:
    """Append ledger rows to a catalog table, creating it on first use."""
    rows = rows.select("mysqltable", "hivetable", "hivepartition")
    if spark.catalog.tableExists(ledger):
        rows.write.insertInto(ledger)
    else:
        rows.write.format("parquet").option("compression", "snappy").saveAsTable(ledger)


def append_lineage_jdbc(rows: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append ledger rows to a table in a relational database, in one batched write."""
    rows.select("mysqltable", "hivetable", "hivepartition").write.mode("append").jdbc(
        url, table, properties=properties
    )
