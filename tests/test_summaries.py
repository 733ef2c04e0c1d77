import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from tablesync.operators import summaries

from .conftest import rows

EVENT = "id long, open_id string, mall_code string, store_code string, amount decimal(12,2), is_deleted boolean, create_time timestamp_ntz"
T0 = dt.datetime(2026, 3, 1)


def made(rnd, count):
    """Events over five days with late rows and copies under a new id."""
    events = []
    for at in range(count):
        if events and rnd.random() < 0.2:
            events.append((at, *rnd.choice(events)[1:]))
            continue
        time = T0 + dt.timedelta(days=min(5 * at // count, 4) - (rnd.random() < 0.1), hours=rnd.randrange(24))
        events.append((at, rnd.choice(["a", "b", "", None]), rnd.choice(["M1", "M2"]), rnd.choice(["S", "", None]),
                       rnd.choice([Decimal("1.50"), Decimal("-2.00"), None]), rnd.random() < 0.1, time))
    return events


def expected(events):
    groups = defaultdict(list)
    for event in {event[1:] for event in events}:
        if not event[4]:
            groups[event[5].date(), event[1], event[2]].append(event)
    return sorted(((mall, store, len(found), len({x[0] for x in found} - {None, ""}), sum((x[3] or 0 for x in found), Decimal("0.00")), day)
                   for (day, mall, store), found in groups.items()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_any_batches_give_the_summary_of_the_whole_table(spark, db):
    rnd = random.Random(4)
    events = made(rnd, 300)
    for name, cuts in [("one", [0, 300]), ("many", [0, 7, 8, 120, 230, 300])]:
        table = f"{db}.{name}"
        for low, high in zip(cuts, cuts[1:]):
            batch = spark.createDataFrame(events[low:high], EVENT)
            summaries.refresh_store_summary(spark, batch, table)
        assert summaries.refresh_store_summary(spark, batch, table) == []  # the last batch again
        assert rows(spark.table(table).select("mall_code", "store_code", "events", "accounts", "amount", "event_date")) == expected(events)
    assert summaries.refresh_store_summary(spark, batch.limit(0), table) == []


def test_only_touched_days_are_written(spark, db):
    def files():
        found = spark.table(f"{db}.s").select("event_date", "_metadata.file_path").distinct().collect()
        return {row[0].day: row[1] for row in found}

    event = ("a", "M1", "S", Decimal(1), False)
    summaries.refresh_store_summary(spark, spark.createDataFrame([(at, *event, T0 + dt.timedelta(days=at)) for at in range(3)], EVENT), f"{db}.s")
    before = files()
    late = [(7, "b", *event[1:], T0 + dt.timedelta(days=1)), (8, *event, T0)]  # one new event, one copy
    assert summaries.refresh_store_summary(spark, spark.createDataFrame(late, EVENT), f"{db}.s") == [dt.date(2026, 3, 2)]
    after = files()
    assert before[1] == after[1] and before[3] == after[3] and before[2] != after[2]


def test_a_run_that_stopped_before_the_summary_is_completed(spark, db):
    first, second = (spark.createDataFrame([(at, "a", "M1", "S", Decimal(at), False, T0)], EVENT) for at in (1, 2))
    summaries.refresh_store_summary(spark, first, f"{db}.s")
    # What a run leaves that dies after storing its events.
    new = summaries.distinct_events(second.where("NOT is_deleted").selectExpr("*", "DATE(create_time) AS event_date"), ["event_date", *summaries.STORE, "open_id", "amount"])
    new.select(*spark.table(f"{db}.s_events").columns).write.insertInto(f"{db}.s_events")
    summaries.refresh_store_summary(spark, second, f"{db}.s")
    assert spark.table(f"{db}.s").first()["events"] == 2
