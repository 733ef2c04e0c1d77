"""Ready-made jobs over a directory of exported source and warehouse tables.

Each job is a function ``(spark, source_dir) -> DataFrame`` that reads the Parquet
tables it needs from ``source_dir`` (``<source_dir>/<table>.parquet``) and returns its
report lazily; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
