from pyspark.sql import functions as F

from tablesync.operators import quality, transforms

EV = "id long, open_id string, event_name string, amount decimal(12,2), extra string, " \
     "create_time timestamp_ntz, update_time timestamp_ntz"


def test_dedupe_keeps_smallest_id(spark):
    df = spark.createDataFrame([(5, "a", None), (2, "a", None), (3, "a", "x"), (9, "A", None)],
                               "id long, k string, v string")
    got = sorted(tuple(r) for r in quality.dedupe_copies(df).collect())
    assert got == [(2, "a", None, 2), (3, "a", "x", 1), (9, "A", None, 1)]


def test_row_checks(spark):
    import datetime as dt
    from decimal import Decimal

    t = dt.datetime(2026, 3, 1)
    data = [
        (1, "o1", "view", None, '{"a": 1}', t, t),
        (2, "  ", " Pay ", None, "{bad", t, t - dt.timedelta(seconds=1)),
        (3, None, None, None, "[1, 2]", t, None),
        (4, "o4", "pay", Decimal("1.00"), None, t, t),
    ]
    got = {r["id"]: (r["bad"], r["rules"]) for r in quality.check_rows(spark.createDataFrame(data, EV)).collect()}
    assert got[1] == (False, [])
    assert got[2] == (True, ["amount_missing", "extra_invalid", "open_id_missing", "time_order"])
    assert got[3] == (True, ["event_missing", "extra_invalid", "open_id_missing"])
    assert got[4] == (False, [])


def test_profile_columns(spark):
    df = spark.createDataFrame([(1, "a", b"\x00", float("nan")), (2, "a ", None, 1.0), (None, None, b"\x01", float("nan"))],
                               "n int, s string, b binary, f double")
    got = {r["column_name"]: r for r in quality.profile_columns(df).collect()}
    assert (got["n"]["rows"], got["n"]["nulls"], got["n"]["distinct_values"]) == (3, 1, 2)
    assert (got["n"]["min_value"], got["n"]["max_value"]) == ("1", "2")
    assert got["s"]["distinct_values"] == 2
    assert got["b"]["min_value"] is None and got["b"]["distinct_values"] == 2
    assert got["f"]["distinct_values"] == 2


def test_infer_text_types(spark):
    df = spark.createDataFrame(
        [("true", "1", "1.5", "2024-02-29", "2024-01-01 10:00:00.5", "x", None),
         (" FALSE ", "-9223372036854775808", "2", "2024-03-01", "2024-01-01 23:59:59", "1", ""),
         (None, "+7", "1e3", "", None, "2", None)],
        "a string, b string, c string, d string, e string, f string, g string")
    got = {r["column_name"]: r["inferred"] for r in quality.infer_text_types(df, "t").collect()}
    assert got == {"a": "boolean", "b": "bigint", "c": "double", "d": "date", "e": "timestamp", "f": "string", "g": None}
    bad_date = spark.createDataFrame([("2024-02-30",)], "d string")
    assert quality.infer_text_types(bad_date, "t").first()["inferred"] == "string"


def test_compare_partitions_and_counts(spark):
    src = spark.createDataFrame([(1, "a", 1.0), (2, "a", 2.0), (3, "b", None), (3, "b", None), (4, "", 1.0)],
                                "id int, k string, v double")
    tgt = spark.createDataFrame([(1, "a", 1.0), (2, "a", 2.5), (3, "b", None), (3, "b", None), (4, None, 1.0),
                                 (5, "c", 0.0)], "id int, k string, v double")
    got = {r["k"]: (r["source_rows"], r["target_rows"], r["matches"])
           for r in quality.compare_partitions(src, tgt.select("k", "id", "v"), "k").collect()}
    assert got == {"a": (2, 2, False), "b": (2, 2, True), None: (1, 1, True), "c": (0, 1, False)}
    counts = {r["k"]: r["status"] for r in quality.compare_counts(src, tgt.where("id != 1"), "k").collect()}
    assert counts == {"a": "mismatch", "b": "match", None: "match", "c": "extra"}


def test_conform_and_stamp(spark):
    import pytest

    target = spark.createDataFrame([], "id long, open_id string, extra string").schema
    b = spark.createDataFrame([("x", 1)], "OPEN_ID string, id int")
    out = transforms.conform(b, target)
    assert out.columns == ["id", "open_id", "extra"] and out.first()["extra"] is None
    assert out.schema["id"].dataType.simpleString() == "bigint"
    with pytest.raises(ValueError):
        transforms.conform(b.withColumn("zz", F.lit(1)), target)
    with pytest.raises(ValueError):
        transforms.stamp_load_date(b, "2024-02-01", "open_id")
    with pytest.raises(ValueError):
        transforms.stamp_load_date(b, "2024-02-01", "a,b")
    assert transforms.stamp_load_date(b, "2024-02-01").first()["load_date"] == "2024-02-01"


def test_json_object_verdict_is_strict(spark):
    # Made-up payloads covering the parser edge cases.
    cases = {'{"a":1} x': False, '{"a":1,"a":2}': True, '{"a":1': False, '[1]': False, '"x"': False, '{}': True,
             ' {"a":1} ': True, '{"a":{"b":[1,2]}}': True, 'null': False, '{"a":NaN}': False, "{'a':1}": False,
             '{"a":1}}': False, '{"a":"}x"}': True, '{"a":1}{"b":2}': False}
    df = spark.createDataFrame([(i, t) for i, t in enumerate(cases)], "id int, extra string")
    got = {r["extra"]: r[quality.JSON_VERDICT] for r in quality.with_json_verdict(df, "extra").collect()}
    assert got == cases


def test_quarantine_splits_one_staged_batch(spark, db):
    # Made-up events: the second was updated before it was created.
    df = spark.sql("""SELECT id, '{}' AS extra, TIMESTAMP_NTZ'2026-03-02 00:00:00' AS create_time,
                             IF(id = 2, TIMESTAMP_NTZ'2026-03-01 00:00:00', NULL) AS update_time FROM VALUES (1), (2), (3) t(id)""")
    checks = {"time_order": quality.EVENT_CHECKS["time_order"]}
    quality.load_with_quarantine(spark, df, f"{db}.good", f"{db}.held", checks)
    assert sorted(r["id"] for r in spark.table(f"{db}.good").collect()) == [1, 3]
    assert [(r["id"], r["rules"]) for r in spark.table(f"{db}.held").collect()] == [(2, ["time_order"])]
    assert {t.name for t in spark.catalog.listTables(db)} >= {"good", "held"}
    assert not [t for t in spark.catalog.listTables(db) if "__staging_" in t.name]
