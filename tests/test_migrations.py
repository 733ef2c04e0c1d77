import pytest
from pyspark.sql import functions as F

from tablesync.operators import migrations, tables
from tablesync.operators.jobs import JobSpec
from tablesync.operators.sync import sync_table

from .conftest import rows

SCHEMA = "id long, duration string, mall string, load_date string"
ROWS = [(1, "5", "A", "2026-03-01"), (1, "5", "A", "2026-03-01"), (1, None, "", "2026-03-02"), (2, "-7", None, "2026-03-02"), (3, "0", "b/c", "2026-03-02")]


def old_table(spark, db, more=()):
    tables.create_table(spark.createDataFrame([*ROWS, *more], SCHEMA), f"{db}.t", ["load_date"])
    return f"{db}.t"


def is_new(spark, target):
    found = rows(spark.table(target).select("id", "duration", "mall", "load_date"))
    wanted = [(key, duration and int(duration), mall or None, day) for key, duration, mall, day in ROWS]
    parts = [row[0] for row in spark.sql(f"SHOW PARTITIONS {target}").collect()]
    return found == sorted(wanted, key=lambda r: tuple((x is None, str(x)) for x in r)) and parts == [
        "load_date=2026-03-01/mall=A", "load_date=2026-03-02/mall=__HIVE_DEFAULT_PARTITION__", "load_date=2026-03-02/mall=b%2Fc"]


def test_history_moves_and_later_loads_are_accepted(spark, db):
    target = old_table(spark, db)
    migrations.migrate_table(spark, target, {"duration": "int"}, ["load_date", "mall"])
    assert is_new(spark, target)
    batch = spark.createDataFrame([(9, 1, "A")], "id long, duration int, mall string")
    spec = JobSpec("source", "t", db, "t", "date_columns", "load_date", ("mall",))
    sync_table(spark, batch, spec, "2026-03-03", target=target)
    assert spark.table(target).count() == len(ROWS) + 1


def test_a_value_that_does_not_fit_stops_the_migration(spark, db):
    target = old_table(spark, db, [(4, "99999999999", "A", "2026-03-01"), (5, "soon", "A", "2026-03-02")])
    before = rows(spark.table(target))
    with pytest.raises(migrations.MigrationError, match="'duration': 2"):
        migrations.migrate_table(spark, target, {"duration": "int"}, ["load_date", "mall"])
    assert rows(spark.table(target)) == before
    numbers = spark.createDataFrame([(1.0, 5), (1.5, 70000), (None, None)], "a double, b int")
    assert numbers.agg(migrations.misfits(numbers, {"a": "int", "b": "smallint"})).first()[0] == (1, 1)


@pytest.mark.parametrize("step", ["create_table", "copy_definition", "drop_table", "take_name"])
def test_one_table_is_complete_wherever_the_job_stops(spark, db, monkeypatch, step):
    target = old_table(spark, db)
    before = rows(spark.table(target))

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(tables, step, stop)
        migrations.migrate_table(spark, target, {"duration": "int"}, ["load_date", "mall"])
    if step == "take_name":  # the new table is complete but has not its name yet
        assert tables.finish_rebuild(spark, target) and is_new(spark, target)
    else:
        assert rows(spark.table(target)) == before
        assert not tables.finish_rebuild(spark, target)
    migrations.migrate_table(spark, target, {"duration": "int"}, ["load_date", "mall"])
    assert is_new(spark, target)


def test_the_rows_are_counted_before_the_swap(spark, db, monkeypatch):
    target = old_table(spark, db)
    write = tables.create_table
    monkeypatch.setattr(tables, "create_table", lambda df, *args, **kwargs: write(df.where(F.col("id") != 3), *args, **kwargs))
    with pytest.raises(migrations.MigrationError, match="same rows"):
        migrations.migrate_table(spark, target, {"duration": "int"}, ["load_date", "mall"])
    assert spark.table(target).count() == len(ROWS)
    assert [row.tableName for row in spark.sql(f"SHOW TABLES IN {db}").collect()] == ["t"]
