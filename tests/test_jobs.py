import pytest
from pyspark.sql import functions as F

from tablesync.operators import jobs

COLS = jobs.CONTROL_COLUMNS


def control(spark, rows):
    # Made-up control rows; the connection fields are dummies.
    full = [("shop", t, "u", "secret-pw", "db.example", "wh", t, d, c, n, a, un) for t, d, c, n, a, un in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in COLS))


ROWS = [
    ("customer", "not", None, None, None, "false"),
    ("orders", "do", "notadd", " o_status , o_priority,", "load_date", "false"),
    ("part", "do", "add", "p_brand", " load_date ", "false"),
    ("events", "do", "add", "event_type", "load_date", "true"),
    ("weird", "DO", "add", "x", "load_date", "false"),
    ("blank", "do", "notadd", "  ", "load_date", "false"),
]


def test_resolve_layouts_and_keys(spark):
    got = {r["msl_table"]: r for r in jobs.resolve_jobs(control(spark, ROWS)).collect()}
    assert got["customer"]["layout"] == "flat" and got["customer"]["keys"] == []
    assert got["orders"]["layout"] == "columns" and got["orders"]["keys"] == ["o_status", "o_priority"]
    assert got["part"]["layout"] == "date" and got["part"]["keys"] == ["load_date"]
    assert got["events"]["layout"] == "date_columns" and got["events"]["keys"] == ["load_date", "event_type"]
    assert got["weird"]["layout"] is None and got["weird"]["keys"] is None
    assert got["blank"]["keys"] == []
    assert "msl_passwd" not in jobs.resolve_jobs(control(spark, ROWS)).columns


def test_resolve_filters_and_dedupes(spark):
    df = control(spark, ROWS + [ROWS[0]])
    assert jobs.resolve_jobs(df).count() == len(ROWS)
    assert [r["msl_table"] for r in jobs.resolve_jobs(df, ["orders"]).collect()] == ["orders"]
    assert jobs.resolve_jobs(df, ["orders"], database="other").count() == 0


def test_job_spec_errors(spark):
    df = control(spark, ROWS + [("orders", "not", None, None, None, "false")])
    with pytest.raises(LookupError):
        jobs.job_spec(df, "missing")
    with pytest.raises(LookupError):
        jobs.job_spec(df, "orders")
    spec = jobs.job_spec(df, "events")
    assert spec.keys == ("load_date", "event_type") and spec.dated


def test_mask_credentials(spark):
    df = control(spark, ROWS).withColumn("msl_passwd", F.when(F.col("msl_table") == "part", None).otherwise("pw"))
    out = jobs.mask_credentials(df).collect()
    assert len(out) == len(ROWS)
    assert {r["msl_passwd"] for r in out} == {"****", None}
    assert all("pw" not in str(tuple(r)) for r in out)


def snapshots(spark, tables):
    rows = []
    for (schema, table), cols in tables.items():
        for i, c in enumerate(cols, 1):
            rows.append(("2026-03-01", schema, table, c, i, "varchar", "varchar(10)", "YES", "", None))
    df = spark.createDataFrame(rows, "d string, table_schema string, table_name string, column_name string, "
                               "ordinal_position int, data_type string, column_type string, is_nullable string, "
                               "column_key string, column_comment string")
    return df.withColumn("snapshot_date", F.to_date("d")).drop("d")


def test_validate_checks(spark):
    rows = [
        ("ok_cols", "do", "notadd", "a", "load_date", "false"),
        ("cover", "do", "notadd", "a,b", "load_date", "false"),
        ("nokey", "do", "notadd", "zz", "load_date", "false"),
        ("two_dates", "do", "add", None, "d1,d2", "false"),
        ("collide", "do", "add", None, "A", "false"),
        ("nosnap", "not", None, None, None, "false"),
        ("dup", "not", None, None, None, "false"),
        ("DUP ", "do", "add", None, "load_date", "false"),
        ("flat_ok", "not", "junk", "zz", None, None),
        ("unknown", "yes", None, None, None, None),
    ]
    cols = {("shop", t): ["a", "b"] for t in ["ok_cols", "cover", "nokey", "two_dates", "collide", "dup", "flat_ok",
                                                "unknown"]}
    out = {r["msl_table"]: r for r in jobs.validate_jobs(control(spark, rows), snapshots(spark, cols)).collect()}
    assert out["ok_cols"]["valid"] and out["ok_cols"]["reasons"] is None
    assert out["flat_ok"]["valid"]
    for bad, reason in [("cover", "keys cover every column"), ("nokey", "key not in source"),
                        ("two_dates", "several date columns"), ("collide", "date column is a source column"),
                        ("nosnap", "no column snapshot"), ("dup", "duplicate source"), ("DUP ", "duplicate source"),
                        ("unknown", "unknown layout")]:
        assert not out[bad]["valid"], bad
        assert reason in out[bad]["reasons"], (bad, out[bad]["reasons"])
