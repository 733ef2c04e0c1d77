import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tablesync.operators import loads
from tablesync.operators.tables import create_table

from .conftest import rows

T0 = dt.datetime(2026, 3, 1, 9)


def events(spark):
    # Ids increase with arrival; every seventh row arrives late, days before its neighbours.
    data = [(i, T0 + dt.timedelta(hours=3 * i) - (dt.timedelta(days=4) if i % 7 == 0 else dt.timedelta()),
             T0 + dt.timedelta(hours=3 * i + 1)) for i in range(1, 60)]
    return spark.createDataFrame(data, "id long, create_time timestamp_ntz, update_time timestamp_ntz")


def test_event_date_loads_do_not_depend_on_batches(spark, db):
    ev = events(spark)
    results = []
    for n, cuts in enumerate([[60], [10, 25, 60], [3, 4, 5, 30, 60]]):
        target = f"{db}.ev{n}"
        lo = 0
        for hi in cuts:
            loads.write_by_event_date(spark, ev.where((F.col("id") > lo) & (F.col("id") <= hi)), target)
            lo = hi
        loads.write_by_event_date(spark, ev.where(F.col("id") <= 12), target)
        results.append(rows(spark.table(target).select("id", "create_time", "event_date")))
    assert results[0] == results[1] == results[2]
    assert len(results[0]) == 59
    assert all(r[2] == r[1].date() for r in results[0])


def test_append_by_max_id_and_watermark(spark, db):
    ev = events(spark)
    create_table(ev.where("id <= 20"), f"{db}.a")
    loads.append_new_rows(spark, ev, f"{db}.a")
    loads.append_new_rows(spark, ev, f"{db}.a")
    assert rows(spark.table(f"{db}.a")) == rows(ev)
    mark = T0 + dt.timedelta(hours=50)
    changed = ev.withColumn("create_time", F.when(F.col("id") == 3, F.col("create_time") + F.expr("INTERVAL 1 DAY"))
                            .otherwise(F.col("create_time")))
    changed = changed.withColumn("update_time", F.when(F.col("id") == 3, F.lit(mark + dt.timedelta(hours=1)))
                                 .otherwise(F.col("update_time")))
    create_table(ev.where(F.col("update_time") < F.lit(mark)), f"{db}.w")
    loads.save_watermark(spark, f"{db}.marks", f"{db}.w", mark)
    new_mark = loads.load_since_watermark(spark, changed, f"{db}.w", f"{db}.marks")
    assert rows(spark.table(f"{db}.w")) == rows(changed)
    assert new_mark == changed.agg(F.max("update_time")).first()[0]
    assert loads.read_watermark(spark, f"{db}.marks", f"{db}.w") == new_mark


def test_backfill_and_as_of(spark, db):
    ev = events(spark)
    stamped = ev.withColumn("load_date", F.lit("2026-02-27"))
    create_table(stamped.unionByName(ev.withColumn("load_date", F.lit("2026-03-03"))), f"{db}.d", ["load_date"])
    loads.backfill_dates(spark, ev, f"{db}.d", "2026-03-01", "2026-03-04")
    got = {r[0]: r[1] for r in spark.table(f"{db}.d").groupBy("load_date").count().collect()}
    for day in ["2026-03-01", "2026-03-02", "2026-03-03", "2026-03-04"]:
        expected = ev.where(F.to_date("create_time") <= F.lit(day)).count()
        assert got.get(day, 0) == expected, day
    assert got["2026-02-27"] == 59
    assert loads.read_as_of(spark, f"{db}.d", "2026-02-28").select("load_date").distinct().collect()[0][0] == "2026-02-27"
    assert loads.read_as_of(spark, f"{db}.d", "2026-02-01").count() == 0


@pytest.mark.parametrize("parts", [[], ["mall"]])
def test_merged_rows_are_written_once(spark, db, monkeypatch, parts):
    schema = "id long, value string, mall string"
    create_table(spark.createDataFrame([(1, "a", "A"), (2, "b", "B"), (3, "c", "C"), (4, "d", "C"), (5, "e", None)], schema), f"{db}.m", parts)
    quiet = spark.table(f"{db}.m").where("id = 5").select("_metadata.file_path").first()[0]
    writes, run, save = [], type(spark).sql, DataFrameWriter.saveAsTable
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: (writes.append(text) if "INSERT" in text else None, run(self, text, *a, **k))[1])
    monkeypatch.setattr(DataFrameWriter, "saveAsTable", lambda self, name, *a, **k: (writes.append(name), save(self, name, *a, **k))[1])
    # One row changes, one moves and leaves its partition empty, one is new.
    loads.merge_by_key(spark, spark.createDataFrame([(3, "C", "C"), (2, "b", "A"), (9, "n", "N")], schema), f"{db}.m")
    assert len(writes) == 1
    merged = spark.table(f"{db}.m")
    assert rows(merged.select("id", "value", "mall")) == [(1, "a", "A"), (2, "b", "A"), (3, "C", "C"), (4, "d", "C"), (5, "e", None), (9, "n", "N")]
    if parts:
        assert merged.where("id = 5").select("_metadata.file_path").first()[0] == quiet
        assert "mall=B" not in [row[0] for row in spark.sql(f"SHOW PARTITIONS {db}.m").collect()]


def test_a_backfill_writes_few_files_per_date(spark, db):
    events = spark.range(400).selectExpr("id", "timestamp_ntz'2026-03-01 10:00:00' + make_dt_interval(int(id % 3)) AS create_time").repartition(8)
    create_table(events.limit(0).selectExpr("*", "'' AS load_date"), f"{db}.days", ["load_date"])
    loads.backfill_dates(spark, events, f"{db}.days", "2026-03-01", "2026-03-03")
    files = spark.table(f"{db}.days").withColumn("file", F.input_file_name()).groupBy("load_date").agg(F.countDistinct("file"), F.count("*"))
    assert sorted(map(tuple, files.collect())) == [("2026-03-01", 1, 134), ("2026-03-02", 1, 267), ("2026-03-03", 1, 400)]
