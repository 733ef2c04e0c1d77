import datetime as dt
import os

from pyspark.sql import functions as F

from tablesync.operators import partitions
from tablesync.operators.tables import create_table

ROOT = "hdfs://lake/wh"
T = dt.datetime(2026, 3, 1)


def listing(spark, paths):
    return spark.createDataFrame([(p, s, T) for p, s in paths], "path string, size_bytes long, modification_time timestamp_ntz")


def catalog(spark, parts):
    return spark.createDataFrame([(i, db, t, pn, loc, T, None, None) for i, (db, t, pn, loc) in enumerate(parts)],
                                 "part_id long, db_name string, tbl_name string, part_name string, location string, "
                                 "create_time timestamp_ntz, num_files int, total_size long")


FILES = [
    (f"{ROOT}/ods.db/v/d=1/part-0.parquet", 10),
    (f"{ROOT}/ods.db/v/d=1/part-1.parquet", 20),
    (f"{ROOT}/ods.db/v/d=1/_SUCCESS", 0),
    (f"{ROOT}/ods.db/v/d=2/.hive-staging_x/-ext-1/000000_0", 5),
    (f"{ROOT}/ods.db/v/d=3/part-0.parquet", 7),
    (f"{ROOT}/ods.db/v/_temporary/0/part-9.parquet", 1),
]


def partition_files(spark, table, key):
    """The data files that a reader of the table opens, by partition."""
    found = {}
    for value, path in spark.table(table).select(key, "_metadata.file_path").distinct().collect():
        found.setdefault(value, set()).add(path)
    return found


def test_repair_brings_catalog_and_directories_in_step(spark, db, tmp_path):
    here, away = tmp_path / "here", tmp_path / "away"
    spark.range(5).select("id", F.col("id").cast("string").alias("k")).write.partitionBy("k").parquet(str(here))
    (here / "k=marker").mkdir()
    (here / "k=marker" / "_SUCCESS").touch()
    spark.sql(f"CREATE TABLE {db}.t (id long, k string) USING parquet PARTITIONED BY (k) LOCATION '{here}'")
    for name in ("0", "marker", "gone"):
        (here / f"k={name}").mkdir(exist_ok=True)
        spark.sql(f"ALTER TABLE {db}.t ADD PARTITION (k = '{name}')")
    spark.sql(f"ALTER TABLE {db}.t ADD PARTITION (k = '1') LOCATION '{away}'")
    (here / "k=gone").rmdir()
    away.rmdir() if away.exists() else None
    partitions.repair_table(spark, f"{db}.t")
    assert [row[0] for row in spark.sql(f"SHOW PARTITIONS {db}.t").collect()] == [f"k={at}" for at in range(5)]
    assert spark.table(f"{db}.t").count() == 5
