import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablesync.operators import copies
from tablesync.operators.jobs import JobSpec
from tablesync.operators.tables import create_table

from .conftest import rows

OLD, CUTOFF, NEW = (dt.datetime(2026, month, 1) for month in (3, 4, 5))
EVENTS = "id long, at timestamp_ntz, name string"
FLAT = JobSpec("shop", "events", "ods", "events", "flat", None, ())


def test_purged_rows_stay_and_deleted_rows_go(spark, db):
    target, ledger = f"{db}.events", f"{db}.lineage"
    stored = [(1, OLD, "purged"), (2, NEW, "deleted"), (3, OLD, "stale"), (4, None, "deleted"), (5, CUTOFF, "deleted")]
    create_table(spark.createDataFrame([(*row, "kept") for row in stored], EVENTS + ", note string"), target)
    source = spark.createDataFrame([(3, OLD, "renewed"), (6, OLD, "late"), (7, NEW, None)], EVENTS)
    expected = [(1, OLD, "purged", "kept"), (3, OLD, "renewed", None), (6, OLD, "late", None), (7, NEW, None, None)]
    for run in (1, 2):
        copies.copy_purged_source(spark, source, FLAT, CUTOFF, time="at", key="id", target=target, ledger=ledger)
        assert rows(spark.table(target).select("id", "at", "name", "note")) == expected
        assert rows(spark.table(ledger)) == [("shop.events", "ods.events", "null")] * run
    broken = source.withColumn("name", F.raise_error(F.lit("made up for the test: the source can't be read")).cast("string"))
    with pytest.raises(PySparkException):
        copies.copy_purged_source(spark, broken, FLAT, CUTOFF, time="at", key="id", target=target, ledger=ledger)
    assert spark.table(target).count() == 4 and spark.table(ledger).count() == 2


def test_shards_with_other_columns_make_one_table(spark):
    first = spark.createDataFrame([(1, OLD, 5, "a"), (2, None, 6, "b"), (None, OLD, 7, "c"), (None, OLD, 7, "c")], "id long, at timestamp_ntz, size int, code string")
    second = spark.createDataFrame([(12, NEW, 1, 2**40), (13, OLD, 2, 9), (14, None, 4, 9)], "CODE int, AT timestamp_ntz, ID long, SIZE long")
    merged = copies.merge_shards([first, second, first.where("id = 1").drop("size")], "id", "at")
    assert merged.dtypes == [("id", "bigint"), ("at", "timestamp_ntz"), ("size", "bigint"), ("code", "string"), ("shard", "int")]
    assert Counter(map(tuple, merged.collect())) == Counter([
        (1, NEW, 2**40, "12", 1), (2, OLD, 9, "13", 1), (4, None, 9, "14", 1), (None, OLD, 7, "c", 0), (None, OLD, 7, "c", 0)])


def test_a_history_gives_back_every_copy(spark, db):
    rnd = random.Random(5)
    days = [dt.date(2026, 3, 1) + dt.timedelta(days) for days in (0, 7, 14, 28, 35)]
    stack = [(member, rnd.choice(["x", "X", "x ", "", None]), day) for day in days for member in range(40) if rnd.random() < 0.8]
    create_table(spark.createDataFrame(stack, "member long, level string, day date"), f"{db}.copies", ["day"])
    copies.fold_copies(spark, f"{db}.copies", f"{db}.history", "day")
    found = spark.table(f"{db}.history").collect()
    assert not spark.catalog.tableExists(f"{db}.copies")
    for day in days:
        assert Counter((m, level) for m, level, start, end in found if start <= day <= end) == Counter((m, level) for m, level, d in stack if d == day)
    # Runs are as long as they can be: none goes on in the copy after its last one.
    starts = {(m, level, start) for m, level, start, _ in found}
    assert not any((m, level, days[days.index(end) + 1]) in starts for m, level, _, end in found if end != days[-1])


def test_copies_stay_when_the_history_would_lose_a_row(spark, db):
    twice = spark.createDataFrame([(1, OLD.date()), (1, OLD.date())], "member long, day date")
    create_table(twice, f"{db}.copies", ["day"])
    with pytest.raises(copies.CopyError):
        copies.fold_copies(spark, f"{db}.copies", f"{db}.history", "day")
    assert spark.table(f"{db}.copies").count() == 2 and not spark.catalog.tableExists(f"{db}.history")


def test_files_hold_neighbouring_accounts(spark, db):
    accounts = F.when(F.col("id") % 3 == 0, "kiosk").when(F.col("id") % 50 == 1, None).when(F.col("id") % 50 == 2, "").otherwise(F.concat(F.lit("账"), F.col("id") * 7919 % 997))
    events = spark.range(20_000).select("id", accounts.alias("account"))
    create_table(events.repartition(5), f"{db}.events")
    copies.cluster_table(spark, f"{db}.events", "account", "id")
    assert rows(spark.table(f"{db}.events")) == rows(events)
    files = spark.table(f"{db}.events").groupBy(F.input_file_name()).agg(F.min("account").alias("low"), F.max("account").alias("high"), F.count("*").alias("n"))
    files = [row for row in files.collect()]
    assert len(files) <= 16 and max(row.n for row in files) <= 2500
    ranges = sorted((row.low.encode(), row.high.encode()) for row in files if row.low is not None)
    assert all(high <= low for (_, high), (low, _) in zip(ranges, ranges[1:]))
