import uuid

import pytest
from pyspark.sql import functions as F

from tablesync.operators.catalog import table_info
from tablesync.streaming.events import ExactlyOnceAppend, append_events, checkpoint_root, read_target


def _files(spark, df, order, path, chunks=4):
    n = df.count()
    ordered = df.orderBy(order).collect()
    step = max(1, n // chunks)
    for i in range(0, n, step):
        spark.createDataFrame(ordered[i:i + step], df.schema).coalesce(1).write.mode("append").parquet(path)


class CutOff(ExactlyOnceAppend):
    stop_at = 1

    def write(self, r):
        super().write(r)
        if self.current == self.stop_at:
            raise RuntimeError("stopped inside a write")

    def __call__(self, batch, batch_id):
        self.current = batch_id
        super().__call__(batch, batch_id)


def test_event_stream_exactly_once_across_restarts(spark, db, tmp_path):
    import datetime as dt

    data = [(i, dt.datetime(2026, 3, 1 + (i * 7) % 5, 10)) for i in range(200)]
    df = spark.createDataFrame(data, "id long, create_time timestamp_ntz")
    path = str(tmp_path / "in")
    _files(spark, df, "id", path)
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(path)
    target, ck = f"{db}.ev", f"{checkpoint_root(spark)}/{uuid.uuid4().hex}"
    sink = CutOff(spark, target, "event_date", "id", f"{ck}/sink_commits")
    q = append_events(spark, stream, target, ck, sink=sink)
    try:
        q.awaitTermination()
    except Exception:
        pass
    append_events(spark, stream, target, ck).awaitTermination()
    got = read_target(spark, target)
    assert got.count() == 200 and got.select("id").distinct().count() == 200
    assert got.where(F.col("event_date") != F.to_date("create_time")).count() == 0


def test_replay_finds_files_of_an_unregistered_date(spark, db):
    df = spark.sql("SELECT id, date'2026-03-01' AS event_date FROM range(4)")
    log = f"{checkpoint_root(spark)}/{uuid.uuid4().hex}"
    sink = ExactlyOnceAppend(spark, f"{db}.ev", "event_date", "id", log)
    sink(df.limit(0), 0)
    # Made up for the test: a stopped run wrote its files but did not register their partition.
    sink._mark(spark, 1, "started")
    location = table_info(spark, f"{db}.ev").location
    df.where("id < 2").select("id").write.parquet(f"{location}/event_date=2026-03-01")
    sink(df, 1)
    assert sorted(row.id for row in read_target(spark, f"{db}.ev").collect()) == [0, 1, 2, 3]


def test_an_unreadable_log_is_not_taken_for_a_new_batch(spark, db, tmp_path):
    sink = ExactlyOnceAppend(spark, f"{db}.ev", "event_date", "id", str(tmp_path))
    (tmp_path / "batch_id=3").mkdir()
    (tmp_path / "batch_id=3" / "part-0.parquet").write_text("damaged on purpose by this test")
    with pytest.raises(Exception):
        sink(spark.sql("SELECT 1L AS id, date'2026-03-01' AS event_date"), 3)
    assert read_target(spark, f"{db}.ev").count() == 0
