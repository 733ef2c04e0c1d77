"""Mapping from a source database column type to the warehouse (Spark) type of a copy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def spark_type_of(column_type: str | Column) -> Column:
    """Spark SQL type name that a JDBC copy carries for a MySQL ``column_type``.

    Display widths such as ``int(11)`` are ignored; ``tinyint(1)`` and ``bit(1)`` are
    booleans; unsigned integers widen (``int unsigned`` to bigint, ``bigint unsigned``
    to decimal(20,0)). Types outside this list map to NULL.
    """
    t = F.lower(F.trim(F.col(column_type) if isinstance(column_type, str) else column_type))
    base = F.regexp_extract(t, r"^([a-z]+)", 1)
    args = F.regexp_replace(F.regexp_extract(t, r"^[a-z]+\s*\(([^)]*)\)", 1), r"\s", "")
    unsigned = t.rlike(r"\bunsigned\b")
    precision = F.regexp_extract(args, r"^(\d+)", 1)
    scale = F.regexp_extract(args, r"^\d+,(\d+)$", 1)
    decimal = F.concat(
        F.lit("decimal("),
        F.when(precision == "", F.lit("10")).otherwise(precision),
        F.lit(","),
        F.when(scale == "", F.lit("0")).otherwise(scale),
        F.lit(")"),
    )
    text = ["char", "varchar", "text", "tinytext", "mediumtext", "longtext", "enum", "set", "json"]
    binary = ["binary", "varbinary", "blob", "tinyblob", "mediumblob", "longblob"]
    return (
        F.when((base == "tinyint") & (args == "1"), "boolean")
        .when((base == "bit") & ((args == "1") | (args == "")), "boolean")
        .when(base == "bit", "binary")
        .when(base == "tinyint", "tinyint")
        .when(base == "smallint", "smallint")
        .when(base == "mediumint", "int")
        .when(base.isin("int", "integer") & unsigned, "bigint")
        .when(base.isin("int", "integer"), "int")
        .when((base == "bigint") & unsigned, "decimal(20,0)")
        .when(base == "bigint", "bigint")
        .when(base == "float", "float")
        .when(base == "double", "double")
        .when(base.isin("decimal", "numeric") & args.rlike(r"^(\d+(,\d+)?)?$"), decimal)
        .when(base.isin(*text), "string")
        .when(base.isin(*binary), "binary")
        .when(base == "date", "date")
        .when(base == "datetime", "timestamp_ntz")
        .when(base == "timestamp", "timestamp")
    )
