"""Per-batch transforms: stamp the load date, conform to a target, list and name partitions."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tablesync.functions.keys import blank_to_null, partition_label, partition_path


def load_date_text(load_date: _dt.date | str) -> str:
    """A load date as ``yyyy-MM-dd``; a string must already be a valid date in that form."""
    if isinstance(load_date, _dt.datetime):
        raise TypeError("the load date is a date, not a timestamp")
    if isinstance(load_date, _dt.date):
        return load_date.isoformat()
    text = str(load_date)
    parsed = _dt.date.fromisoformat(text)
    if parsed.isoformat() != text:
        raise ValueError(f"load date must be yyyy-MM-dd, got {text!r}")
    return text


def resolve_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """The batch's own spelling of each name, matched ignoring case; an error if absent."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [n for n in names if n.lower() not in by_lower]
    if missing:
        raise ValueError(f"columns not in the batch: {missing}")
    return [by_lower[n.lower()] for n in names]


def stamp_load_date(df: DataFrame, load_date: _dt.date | str, column: str = "load_date") -> DataFrame:
    """Add ``column`` holding the run's load date as a ``yyyy-MM-dd`` string in every row.

    The date is fixed by the caller once per run; it is never read from a clock here.
    A name that is a list, or that equals an existing column ignoring case, is rejected.
    """
    name = (column or "").strip()
    if not name or "," in name:
        raise ValueError(f"exactly one load-date column name is allowed, got {column!r}")
    if name.lower() in {c.lower() for c in df.columns}:
        raise ValueError(f"load-date column {name!r} collides with a source column")
    return df.withColumn(name, F.lit(load_date_text(load_date)))


def conform(df: DataFrame, target: StructType) -> DataFrame:
    """Fit a batch to a target schema by column name, ignoring case.

    The result has exactly the target's columns, order and types; target columns the
    batch lacks are NULL. A batch column the target lacks is an error, never dropped.
    """
    by_lower = {c.lower(): c for c in df.columns}
    target_lower = {f.name.lower() for f in target.fields}
    extra = [c for c in df.columns if c.lower() not in target_lower]
    if extra:
        raise ValueError(f"batch columns not in the target: {extra}")
    out = []
    for field in target.fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[source].dataType == field.dataType:
            out.append(F.col(source).alias(field.name))
        else:
            out.append(F.col(source).cast(field.dataType).alias(field.name))
    return df.select(*out)


def merge_blank_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Turn '' into NULL in string key columns, as the partitioned table will store them."""
    key_set = {k.lower() for k in keys}
    return df.select(
        *[
            blank_to_null(F.col(f.name)).alias(f.name)
            if f.name.lower() in key_set and f.dataType.simpleString() == "string"
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def distinct_partitions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct key tuples of a batch, NULL and '' merged into NULL (partial + final aggregate)."""
    cols = resolve_columns(df, keys)
    return df.select(*[blank_to_null(F.col(c)).alias(c) for c in cols]).distinct()


def label_partitions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct key tuples with their lineage label ``k1='v1', k2='v2'``."""
    parts = distinct_partitions(df, keys)
    return parts.withColumn("label", partition_label(parts.columns))


def partition_path_names(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct key tuples with their storage directory name ``k1=e(v1)/k2=e(v2)``."""
    parts = distinct_partitions(df, keys)
    return parts.withColumn("path", partition_path(parts.columns))


def cap_files(df: DataFrame, max_files: int, keys: Sequence[str] = ()) -> DataFrame:
    """Arrange a batch so a write leaves at most ``max_files`` files per directory.

    Rows are hash-partitioned on the keys plus a deterministic salt of ``max_files``
    values, so each directory is written by at most that many tasks while the scan
    upstream keeps its own parallelism (unlike ``coalesce``). The salt hashes the
    whole row, so a retried task gets the same rows. Without keys the rows' own hash deals
    them out evenly; the few values of a salt could all fall to one task.
    """
    if max_files < 1:
        raise ValueError("max_files must be at least 1")
    cols = resolve_columns(df, keys) if keys else []
    if not cols:
        return df.repartition(max_files, *[F.col(c) for c in df.columns])
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(max_files))
    return df.repartition(*[F.col(c) for c in cols], salt)


def count_partitions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per partition tuple (NULL and '' merged), with its lineage label."""
    cols = resolve_columns(df, keys)
    counts = df.groupBy(*[blank_to_null(F.col(c)).alias(c) for c in cols]).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("label", partition_label(cols))


def drop_length_limits(df: DataFrame) -> DataFrame:
    """Cast text columns to plain strings, dropping ``VARCHAR(n)`` metadata the reader adds.

    A target created with a length limit would reject longer values loaded later.
    """
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType) and f.metadata:
            out.append(F.col(f.name).cast("string").alias(f.name, metadata={}))
        else:
            out.append(F.col(f.name))
    return df.select(*out)
