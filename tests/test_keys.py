from pyspark.sql import functions as F

from tablesync.functions.keys import (
    DEFAULT_PARTITION, escape_path_value, partition_label, partition_path, unescape_path_value,
)

ODD = ["a:b", "a/b", "a=b", "5%", "o'k", "a b", "中", "tab\there", "x\x7fy", '"q"', "#?*[]^{}\\", " lead"]


def test_escape_matches_catalog_rules(spark):
    df = spark.createDataFrame([(v,) for v in ODD], "v string")
    got = dict(df.select("v", escape_path_value(F.col("v")).alias("e")).collect())
    assert got["a:b"] == "a%3Ab"
    assert got["a/b"] == "a%2Fb"
    assert got["a=b"] == "a%3Db"
    assert got["5%"] == "5%25"
    assert got["o'k"] == "o%27k"
    assert got["a b"] == "a b"
    assert got["中"] == "中"
    assert got["tab\there"] == "tab%09here"
    assert got["x\x7fy"] == "x%7Fy"
    assert got['"q"'] == "%22q%22"
    assert got["#?*[]^{}\\"] == "%23%3F%2A%5B%5D%5E%7B}%5C"


def test_unescape_round_trip(spark):
    df = spark.createDataFrame([(v,) for v in ODD], "v string")
    back = df.select("v", unescape_path_value(escape_path_value(F.col("v"))).alias("b")).collect()
    assert all(r["v"] == r["b"] for r in back)


def test_label_and_path_merge_null_and_empty(spark):
    df = spark.createDataFrame([("x", None), ("", "y'z"), (None, "a:b")], "k1 string, k2 string")
    labels = sorted(r[0] for r in df.select(partition_label(["k1", "k2"])).collect())
    assert labels == sorted([
        f"k1='x', k2='{DEFAULT_PARTITION}'", f"k1='{DEFAULT_PARTITION}', k2='y'z'", f"k1='{DEFAULT_PARTITION}', k2='a:b'",
    ])
    paths = sorted(r[0] for r in df.select(partition_path(["k1", "k2"])).collect())
    assert paths == sorted([
        f"k1=x/k2={DEFAULT_PARTITION}", f"k1={DEFAULT_PARTITION}/k2=y%27z", f"k1={DEFAULT_PARTITION}/k2=a%3Ab",
    ])


def test_written_directories_match_escaping(spark, tmp_path):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(ODD)], "id int, p string")
    out = str(tmp_path / "t")
    df.write.partitionBy("p").parquet(out)
    import os

    dirs = {d for d in os.listdir(out) if d.startswith("p=")}
    expected = {r[0] for r in df.select(partition_path(["p"])).collect()}
    assert dirs == expected
