import datetime as dt

from pyspark.sql import functions as F

from tablesync.operators import monitoring, schema

from .test_jobs import control


def snaps(spark, rows):
    df = spark.createDataFrame(rows, "d string, table_schema string, table_name string, column_name string, "
                                     "column_type string")
    return (df.withColumn("snapshot_date", F.to_date("d")).drop("d")
            .withColumn("ordinal_position", F.lit(1)).withColumn("data_type", F.lit("x"))
            .withColumn("is_nullable", F.lit("YES")).withColumn("column_key", F.lit(""))
            .withColumn("column_comment", F.lit(None).cast("string")))


def test_drift_actions(spark):
    rows = []
    for t, first, last in [
        ("same", [("a", "int"), ("b", "int")], [("A", "int")]),
        ("added", [("a", "int")], [("a", "int"), ("c", "text")]),
        ("typed", [("a", "int")], [("a", "bigint")]),
    ]:
        rows += [("2026-03-01", "shop", t, c, ty) for c, ty in first]
        rows += [("2026-03-05", "shop", t, c, ty) for c, ty in last]
    jobs_rows = [(t, d, c, None, a, u) for t in ("same", "added", "typed")
                 for d, c, a, u in [("not", None, None, "false")]]
    jobs_rows += [(t + "_d", "do", "add", None, "load_date", "false") for t in ("added", "typed")]
    snap_rows = rows + [(r[0], r[1], r[2] + "_d", r[3], r[4]) for r in rows if r[2] in ("added", "typed")]
    got = {r["msl_table"]: (r["action"], r["new_columns"], r["type_changes"])
           for r in schema.drift_actions(control(spark, jobs_rows), snaps(spark, snap_rows)).collect()}
    assert got == {"same": ("reload", 0, 0), "added": ("rebuild", 1, 0), "typed": ("rebuild", 0, 1),
                   "added_d": ("add_columns", 1, 0), "typed_d": ("reject", 0, 1)}


def test_column_changes_cases(spark):
    rows = [("2026-03-01", "s", "t", "a", "int"), ("2026-03-01", "s", "t", "b", "int"),
            ("2026-03-01", "s", "t", "c", "int"),
            ("2026-03-03", "s", "t", "A", "bigint"), ("2026-03-03", "s", "t", "b", "int"),
            ("2026-03-03", "s", "t", "d", "int"), ("2026-03-03", "s", "t", "d", "int")]
    got = sorted((r["column_name"], r["change"], r["old_type"], r["new_type"], str(r["prev_date"]))
                 for r in schema.column_changes(snaps(spark, rows)).collect())
    assert got == [("A", "case_changed", "int", "bigint", "2026-03-01"), ("A", "type_changed", "int", "bigint", "2026-03-01"),
                   ("c", "dropped", "int", None, "2026-03-01"), ("d", "added", None, "int", "2026-03-01")]


def test_robust_anomalies(spark):
    base = [("m", "t", dt.date(2026, 3, d), 100.0 + (d % 3)) for d in range(1, 29)]
    base.append(("m", "t", dt.date(2026, 3, 29), 400.0))
    df = spark.createDataFrame(base, "measure string, name string, load_date date, volume double")
    flagged = [r["load_date"] for r in monitoring.robust_anomalies(df, ["measure", "name"]).where("is_anomaly").collect()]
    assert flagged == [dt.date(2026, 3, 29)]


def test_personal_columns(spark):
    rows = [("2026-03-01", "s", "m", c, "varchar(20)") for c in ["open_id", "nick", "phone_no", "memo", "born"]]
    # Made-up members: an account id, a masked mobile number and a birthday per row.
    members = spark.createDataFrame(
        [("o" + "A" * 27, "ann", "138****0000", "hello", dt.date(1990, 1, 1)),
         ("o" + "B" * 27, "bo", "13900001111", "x", dt.date(1985, 5, 5))],
        "open_id string, nick string, phone_no string, memo string, born date")
    got = {r["column_name"]: (r["category"], r["personal"])
           for r in monitoring.personal_columns(snaps(spark, rows), {("s", "m"): members}).collect()}
    assert got["open_id"] == ("account_id", True)
    assert got["phone_no"] == ("phone", True)
    assert got["memo"] == (None, False)
    assert got["born"] == ("birthday", True)


def test_missing_days_are_flagged_and_reruns_are_not(spark):
    # Made-up ledger: one load a day, none on the 10th, and the load of the 5th ran three times.
    days = [d for d in range(1, 21) if d != 10] + [5, 5]
    ledger = spark.createDataFrame([("s.t", "w.t", f"load_date='2026-03-{d:02d}'") for d in days],
                                   "mysqltable string, hivetable string, hivepartition string")
    series = ["measure", "name"]
    volumes = monitoring.with_missing_days(monitoring.ledger_volumes(ledger), series)
    flagged = monitoring.robust_anomalies(volumes, series).where("is_anomaly").collect()
    assert [(r["load_date"], r["volume"]) for r in flagged] == [(dt.date(2026, 3, 10), 0.0)]
