import os

import pytest
from pyspark.sql import functions as F

from tablesync.operators import partitions
from tablesync.operators.jobs import JobSpec
from tablesync.operators.sync import SchemaDriftError, sync_table
from tablesync.operators.tables import TableExistsError, create_table
from tablesync.operators.transforms import cap_files

from .conftest import rows

SCHEMA = "id int, name string, region string"
D1, D2 = "2024-02-01", "2024-02-02"


def spec(layout, keys=(), date_column=None):
    return JobSpec("shop", "people", "wh", "people", layout, date_column, tuple(keys))


def batch(spark, data, schema=SCHEMA):
    return spark.createDataFrame(data, schema)


def run(spark, db, df, sp, day=None, **kw):
    return sync_table(spark, df, sp, day, target=f"{db}.people", ledger=f"{db}.ledger", **kw)


def shown_partitions(spark, table):
    return sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect())


A = [(1, "ann", "north"), (2, "bob", "south"), (3, "cy", "")]
B = [(1, "ann", "north"), (4, "dee", "east"), (5, None, None)]


def test_flat_create_reload_and_lineage(spark, db):
    assert run(spark, db, batch(spark, A), spec("flat")).action == "create"
    assert run(spark, db, batch(spark, B), spec("flat")).action == "reload"
    assert rows(spark.table(f"{db}.people")) == rows(batch(spark, B))
    led = rows(spark.table(f"{db}.ledger"))
    assert led == [("shop.people", "wh.people", "null")] * 2
    run(spark, db, batch(spark, [], SCHEMA), spec("flat"))
    assert spark.table(f"{db}.people").count() == 0


def test_columns_reload_replaces_all_partitions(spark, db):
    sp = spec("columns", ["region"])
    run(spark, db, batch(spark, A), sp)
    assert shown_partitions(spark, f"{db}.people") == [
        "region=__HIVE_DEFAULT_PARTITION__", "region=north", "region=south"]
    run(spark, db, batch(spark, B), sp)
    assert shown_partitions(spark, f"{db}.people") == [
        "region=__HIVE_DEFAULT_PARTITION__", "region=east", "region=north"]
    assert rows(spark.table(f"{db}.people")) == rows(batch(spark, B).select("id", "name", "region"))
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {db}.people").where("col_name='Location'").first()[1]
    dirs = sorted(d for d in os.listdir(location.replace("file:", "")) if "=" in d)
    assert dirs == shown_partitions(spark, f"{db}.people")


def test_date_reload_keeps_other_dates(spark, db):
    sp = spec("date", [], "load_date")
    run(spark, db, batch(spark, A), sp, D1)
    run(spark, db, batch(spark, A), sp, D2)
    run(spark, db, batch(spark, B), sp, D2)
    got = rows(spark.table(f"{db}.people"))
    want = rows(batch(spark, A).withColumn("load_date", F.lit(D1)).unionByName(
        batch(spark, B).withColumn("load_date", F.lit(D2))))
    assert got == want
    assert shown_partitions(spark, f"{db}.people") == [f"load_date={D1}", f"load_date={D2}"]
    assert spark.table(f"{db}.people").schema["load_date"].dataType.simpleString() == "string"


def test_date_columns_replaces_exactly_the_day(spark, db):
    sp = spec("date_columns", ["region"], "load_date")
    run(spark, db, batch(spark, A), sp, D1)
    run(spark, db, batch(spark, A), sp, D2)
    run(spark, db, batch(spark, B), sp, D2)
    parts = shown_partitions(spark, f"{db}.people")
    assert f"load_date={D2}/region=south" not in parts
    assert f"load_date={D1}/region=south" in parts
    assert spark.table(f"{db}.people").where(F.col("load_date") == D2).count() == 3
    labels = sorted(r[2] for r in spark.table(f"{db}.ledger").collect())
    assert f"load_date='{D2}', region='__HIVE_DEFAULT_PARTITION__'" in labels
    assert len(labels) == 3 + 3 + 3


def test_keep_history_off_keeps_last_date(spark, db):
    sp = spec("date", [], "load_date")
    run(spark, db, batch(spark, A), sp, D1)
    run(spark, db, batch(spark, B), sp, D2, keep_history=False)
    assert {r[0] for r in spark.table(f"{db}.people").select("load_date").distinct().collect()} == {D2}


def test_undated_drift_rebuilds(spark, db):
    sp = spec("flat")
    run(spark, db, batch(spark, A), sp)
    wider = batch(spark, [(9, "x", "w", 1.5)], SCHEMA + ", score double")
    assert run(spark, db, wider, sp).action == "rebuild"
    assert spark.table(f"{db}.people").columns == ["id", "name", "region", "score"]
    cased = batch(spark, [(7, "y", "n", 2.0)], "ID int, NAME string, region string, score double")
    assert run(spark, db, cased, sp).action == "reload"
    retyped = batch(spark, [("7", "y", "n", 2.0)], "id string, name string, region string, score double")
    assert run(spark, db, retyped, sp).action == "rebuild"
    assert spark.table(f"{db}.people").schema["id"].dataType.simpleString() == "string"


def test_dated_drift_adds_columns_or_rejects(spark, db):
    sp = spec("date", [], "load_date")
    run(spark, db, batch(spark, A), sp, D1)
    wider = batch(spark, [(9, "x", "w", 1.5)], SCHEMA + ", score double")
    assert run(spark, db, wider, sp, D2).action == "add_columns"
    old = spark.table(f"{db}.people").where(F.col("load_date") == D1)
    assert old.where(F.col("score").isNotNull()).count() == 0 and old.count() == 3
    retyped = batch(spark, [("7", "y", "n", 2.0)], "id string, name string, region string, score double")
    before = rows(spark.table(f"{db}.people"))
    with pytest.raises(SchemaDriftError):
        run(spark, db, retyped, sp, D2)
    assert rows(spark.table(f"{db}.people")) == before
    narrower = batch(spark, [(8, "n")], "id int, region string")
    run(spark, db, narrower, sp, D2)
    assert spark.table(f"{db}.people").where(F.col("load_date") == D2).first()["name"] is None


def test_failed_source_read_leaves_target(spark, db):
    sp = spec("columns", ["region"])
    run(spark, db, batch(spark, A), sp)
    before = rows(spark.table(f"{db}.people"))
    ledger_before = spark.table(f"{db}.ledger").count()
    bad = batch(spark, B).withColumn("id", F.when(F.col("id") == 5, F.raise_error(F.lit("lost"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        run(spark, db, bad, sp)
    assert rows(spark.table(f"{db}.people")) == before
    assert spark.table(f"{db}.ledger").count() == ledger_before


def test_validation_before_write(spark, db):
    with pytest.raises(ValueError):
        run(spark, db, batch(spark, A), spec("columns", ["nope"]))
    with pytest.raises(ValueError):
        run(spark, db, batch(spark, A), spec("columns", ["id", "name", "region"]))
    with pytest.raises(ValueError):
        run(spark, db, batch(spark, A), spec("date", [], "REGION"), D1)
    with pytest.raises(ValueError):
        run(spark, db, batch(spark, A), spec("date", [], "load_date"), "2024-2-1")
    assert not spark.catalog.tableExists(f"{db}.people")


def test_create_refuses_existing(spark, db):
    create_table(batch(spark, A), f"{db}.people")
    with pytest.raises(TableExistsError):
        create_table(batch(spark, B), f"{db}.people")
    assert rows(spark.table(f"{db}.people")) == rows(batch(spark, A))


def test_a_failed_create_leaves_no_table(spark, db):
    bad = batch(spark, A).withColumn("id", F.when(F.col("id") == 2, F.raise_error(F.lit("lost"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        create_table(bad, f"{db}.people", ["region"])
    assert not spark.catalog.tableExists(f"{db}.people")
    create_table(batch(spark, A), f"{db}.people", ["region"])
    assert spark.table(f"{db}.people").count() == 3


def test_many_small_partitions_are_written_by_several_tasks(spark, db):
    text = F.concat(*[F.sha2(F.concat("id", F.lit(f"-{i}")), 256) for i in range(100)])
    create_table(spark.range(40).select("id", text.alias("text"), F.col("id").alias("p")), f"{db}.t", ["p"])
    files = [os.path.basename(f) for f in spark.table(f"{db}.t").inputFiles()]
    assert len(files) == 40
    assert len({name.split("-")[1] for name in files}) > 1


def test_capped_files_share_the_rows_evenly(spark, db):
    create_table(cap_files(spark.range(1000), 2), f"{db}.t", rebalance=False)
    sizes = [r["count"] for r in spark.table(f"{db}.t").groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) == 2 and min(sizes) > 400


def test_written_rows_are_counted_without_reading_them_back(spark, db, monkeypatch):
    read_back = []
    count = type(spark.range(1)).count
    monkeypatch.setattr(type(spark.range(1)), "count", lambda df: (read_back.extend(df.inputFiles()), count(df))[1])
    sp = spec("date_columns", ["region"], "load_date")
    for day, data in ((D1, A), (D2, B)):
        result = run(spark, db, batch(spark, data), sp, day, with_counts=True)
        assert (result.rows_written, result.partitions_written) == (3, 3)
    assert not read_back


AWKWARD = ["a:b", "a/b", "a=b", "5%", "o'k", "a b", "中", "", None]


def test_awkward_values_round_trip(spark, db):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(AWKWARD)], "id int, p string")
    create_table(df, f"{db}.t", ["p"])
    got = dict((r["id"], r["p"]) for r in spark.table(f"{db}.t").collect())
    assert got == {i: (v if v else None) for i, v in enumerate(AWKWARD)}
    assert len(shown_partitions(spark, f"{db}.t")) == len(AWKWARD) - 1


def test_drop_and_register_partitions(spark, db):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(AWKWARD)], "id int, p string")
    create_table(df, f"{db}.t", ["p"])
    partitions.drop_batch_partitions(spark, f"{db}.t", df.where(F.col("p").isin("o'k", "zzz") | F.col("p").isNull()))
    left = {r["p"] for r in spark.table(f"{db}.t").collect()}
    assert left == {"a:b", "a/b", "a=b", "5%", "a b", "中"}
    # Files without catalog entries: an external table over a written directory.
    path = spark.sql(f"DESCRIBE DATABASE {db}").where("info_name='Location'").first()[1] + "/ext"
    df.write.partitionBy("p").parquet(path)
    spark.sql(f"CREATE TABLE {db}.e (id int, p string) USING parquet PARTITIONED BY (p) LOCATION '{path}'")
    assert spark.table(f"{db}.e").count() == 0
    some = df.where(F.col("p").isin("a:b", "中", "o'k"))
    partitions.register_batch_partitions(spark, f"{db}.e", some)
    partitions.register_batch_partitions(spark, f"{db}.e", some)
    assert rows(spark.table(f"{db}.e")) == rows(some)


def test_batch_partitions_can_be_registered_elsewhere(spark, db):
    df = spark.createDataFrame([(1, "a"), (2, "o'k"), (3, None)], "id int, p string")
    create_table(df.limit(0), f"{db}.e", ["p"])
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/it's {db}"
    df.select("id").coalesce(1).write.parquet(folder)
    assert partitions.register_batch_partitions(spark, f"{db}.e", df, folder) == 3
    assert spark.table(f"{db}.e").count() == 9


def test_failed_read_on_a_new_date_leaves_target(spark, db):
    sp = spec("date_columns", ["region"], "load_date")
    run(spark, db, batch(spark, A), sp, D1)
    before = rows(spark.table(f"{db}.people"))
    parts = shown_partitions(spark, f"{db}.people")
    bad = batch(spark, B).withColumn("id", F.when(F.col("id") == 5, F.raise_error(F.lit("lost"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        run(spark, db, bad, sp, D2)
    assert rows(spark.table(f"{db}.people")) == before
    assert shown_partitions(spark, f"{db}.people") == parts
    assert spark.table(f"{db}.ledger").count() == 3
    assert not [t for t in spark.catalog.listTables(db) if t.name.startswith("tablesync_batch_")]
    result = run(spark, db, batch(spark, B), sp, D2, with_counts=True)
    assert (result.rows_written, result.partitions_written) == (3, 3)
    assert not [t for t in spark.catalog.listTables(db) if "__staging_" in t.name]


def test_sync_all_parallel_matches_sequential(spark, db):
    from tablesync.operators.sync import sync_all

    from .test_jobs import control, snapshots

    jobs_rows = [("people", "not", None, None, None, "false"), ("places", "do", "notadd", "region", None, "false"),
                 ("days", "do", "add", None, "load_date", "false"), ("gone", "not", None, None, None, "false"),
                 ("bad", "do", "notadd", "nope", None, "false")]
    cols = {("shop", t): ["id", "name", "region"] for t in ["people", "places", "days", "gone", "bad"]}

    def source_for(session, source_db, name):
        if name == "gone":
            raise LookupError(name)
        return session.createDataFrame(A + B, SCHEMA)

    outcomes = []
    for n, par in enumerate((1, 3)):
        out = sync_all(spark, control(spark, jobs_rows), snapshots(spark, cols), source_for, D1,
                       target_for=lambda d, t, n=n: f"{db}.r{n}_{t}", ledger=f"{db}.ledger{n}", parallelism=par)
        outcomes.append(sorted((r["msl_table"], r["status"], r["rows_written"], r["partitions_written"])
                               for r in out.collect()))
        assert spark.table(f"{db}.ledger{n}").count() == 1 + 4 + 1
    assert outcomes[0] == outcomes[1]
    assert outcomes[0] == [("bad", "rejected", 0, 0), ("days", "ok", 6, 1), ("gone", "failed", 0, 0),
                           ("people", "ok", 6, 1), ("places", "ok", 6, 4)]


def test_lineage_labels_keep_awkward_values(spark, db):
    values = AWKWARD + ["tab\\there", "x%41y", "__odd__"]
    df = spark.createDataFrame([(i, v, "k") for i, v in enumerate(values)], "id int, p string, q string")
    sp = JobSpec("shop", "t", "wh", "t", "columns", None, ("p", "q"))
    sync_table(spark, df, sp, target=f"{db}.t", ledger=f"{db}.ledger")
    labels = sorted(r[2] for r in spark.table(f"{db}.ledger").collect())
    expected = sorted({f"p='{v if v else '__HIVE_DEFAULT_PARTITION__'}', q='k'" for v in values})
    assert labels == expected


def counted(spark, data, schema=SCHEMA):
    """A source that counts, in an accumulator, every row read out of it."""
    seen = spark.sparkContext.accumulator(0)

    def passthrough(batches):
        for pdf in batches:
            seen.add(len(pdf))
            yield pdf

    df = spark.createDataFrame(data, schema)
    return df.mapInPandas(passthrough, df.schema), seen


@pytest.mark.parametrize("layout,keys,date_column", [
    ("flat", (), None), ("columns", ("region",), None), ("date", (), "load_date"),
    ("date_columns", ("region",), "load_date"),
])
def test_each_run_reads_the_source_once(spark, db, layout, keys, date_column):
    sp = spec(layout, keys, date_column)
    for day in (D1, D1, D2):
        source, seen = counted(spark, A + B)
        run(spark, db, source, sp, day if date_column else None)
        assert seen.value == len(A + B), (layout, day)


def test_length_limits_do_not_reach_the_target(spark, db):
    limited = spark.createDataFrame([(1, "abc")], "id int, code string").select(
        "id", F.col("code").alias("code", metadata={"__CHAR_VARCHAR_TYPE_STRING": "varchar(3)"}))
    sp = JobSpec("shop", "codes", "wh", "codes", "flat", None, ())
    sync_table(spark, limited, sp, target=f"{db}.codes")
    assert spark.table(f"{db}.codes").schema["code"].dataType.simpleString() == "string"
    longer = spark.createDataFrame([(2, "a much longer code")], "id int, code string")
    sync_table(spark, longer, sp, target=f"{db}.codes")
    assert spark.table(f"{db}.codes").first()["code"] == "a much longer code"


@pytest.mark.parametrize("external", [False, True])
def test_reload_keeps_the_definition(spark, db, external, tmp_path):
    table = f"{db}.people"
    where = f"LOCATION '{tmp_path}/people'" if external else ""
    spark.sql(f"CREATE TABLE {table} (id int COMMENT 'it''s the key', name string, region string) USING parquet "
              f"{where} COMMENT 'who buys' TBLPROPERTIES ('owner_team' = 'crm')")

    def definition():
        found = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
        comments = [f.metadata.get("comment") for f in spark.table(table).schema.fields]
        team = spark.sql(f"SHOW TBLPROPERTIES {table} ('owner_team')").first()["value"]
        return [found[k] for k in ("Comment", "Type", "Location")], comments, team

    before = definition()
    assert before[1][0]
    for data in (A, B):
        assert run(spark, db, batch(spark, data), spec("flat")).action == "reload"
        assert rows(spark.table(table)) == rows(batch(spark, data))
        assert definition() == before
    assert not [t for t in spark.catalog.listTables(db) if "__" in t.name]
