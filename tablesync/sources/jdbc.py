"""Read a relational source table over JDBC, whole or in N parallel range-split parts.

A plain read is one task on one connection. Given a numeric split column, Spark cuts the
read into up to N ranges and issues one query for each. The bounds only spread rows across
tasks; they never filter. Each part runs in its own transaction, so a split read is not one
snapshot of a changing table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.operators.transforms import drop_length_limits


def quoted_for(spark: SparkSession, url: str, column: str) -> str:
    """``column`` quoted as the database behind ``url`` expects it."""
    return spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(column)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    user: str | None = None,
    password: str | None = None,
    split_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    fetch_size: int = 10_000,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` with its own column names, order and types.

    Timestamps without a zone come back as ``timestamp_ntz``. With ``split_column`` and
    ``num_partitions > 1`` the read runs as that many parallel queries; the bounds default
    to the column's minimum and maximum, fetched with one small query.
    """
    props = {"fetchsize": str(fetch_size), "preferTimestampNTZ": "true"}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    props.update(options or {})
    reader = spark.read.format("jdbc").options(url=url, **props)
    if split_column and num_partitions > 1:
        if lower_bound is None or upper_bound is None:
            column = quoted_for(spark, url, split_column)
            bounds = reader.option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}").load().first()
            lower_bound = bounds[0] if lower_bound is None else lower_bound
            upper_bound = bounds[1] if upper_bound is None else upper_bound
        reader = spark.read.format("jdbc").options(url=url, **props)
        if lower_bound is not None and upper_bound is not None:
            reader = reader.options(partitionColumn=split_column, numPartitions=num_partitions,
                                    lowerBound=int(lower_bound), upperBound=int(upper_bound))
    return drop_length_limits(reader.option("dbtable", table).load())
