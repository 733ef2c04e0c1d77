"""Source schema over time: column changes, warehouse type mapping and drift decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesync.functions.types import spark_type_of
from tablesync.operators.jobs import DATED_LAYOUTS, earliest_source_columns, validate_jobs

TABLE = ["table_schema", "table_name"]


def column_changes(snapshots: DataFrame) -> DataFrame:
    """Every column change between consecutive snapshots of each source table.

    Each snapshot date is compared with the table's previous snapshot date (missing days
    are skipped). A name present on one side only that matches a name on the other side
    ignoring case is ``case_changed``; otherwise it is ``added`` or ``dropped``. Same names
    with different ``column_type`` text are ``type_changed``. Repeated rows count once.
    """
    s = snapshots.select(*TABLE, "snapshot_date", "column_name", "column_type").distinct()
    dates = s.select(*TABLE, "snapshot_date").distinct()
    order = Window.partitionBy(*TABLE).orderBy("snapshot_date")
    pairs = dates.withColumn("prev_date", F.lag("snapshot_date").over(order)).where(F.col("prev_date").isNotNull())
    pair_key = TABLE + ["snapshot_date", "prev_date"]
    new = s.join(pairs, TABLE + ["snapshot_date"]).select(
        *pair_key, F.col("column_name").alias("n_name"), F.col("column_type").alias("n_type")
    )
    old = (
        s.withColumnRenamed("snapshot_date", "prev_date")
        .join(pairs, TABLE + ["prev_date"])
        .select(*pair_key, F.col("column_name").alias("o_name"), F.col("column_type").alias("o_type"))
    )
    same_name = [new[c] == old[c] for c in pair_key] + [new["n_name"] == old["o_name"]]
    exact = new.join(old, same_name).select(*[new[c] for c in pair_key], "n_name", "n_type", "o_name", "o_type")
    type_changed = exact.where(F.col("n_type") != F.col("o_type")).select(
        *pair_key, F.col("n_name").alias("column_name"), F.lit("type_changed").alias("change"),
        F.col("o_type").alias("old_type"), F.col("n_type").alias("new_type"),
    )
    new_only = new.join(old, same_name, "left_anti")
    old_only = old.join(new, [old[c] == new[c] for c in pair_key] + [old["o_name"] == new["n_name"]], "left_anti")
    cased = new_only.alias("n").join(
        old_only.alias("o"),
        [F.col(f"n.{c}") == F.col(f"o.{c}") for c in pair_key] + [F.lower("n.n_name") == F.lower("o.o_name")],
    ).select(*[F.col(f"n.{c}").alias(c) for c in pair_key], "n.n_name", "n.n_type", "o.o_name", "o.o_type")
    case_rows = cased.select(
        *pair_key, F.col("n_name").alias("column_name"), F.lit("case_changed").alias("change"),
        F.col("o_type").alias("old_type"), F.col("n_type").alias("new_type"),
    )
    case_type_rows = cased.where(F.col("n_type") != F.col("o_type")).select(
        *pair_key, F.col("n_name").alias("column_name"), F.lit("type_changed").alias("change"),
        F.col("o_type").alias("old_type"), F.col("n_type").alias("new_type"),
    )
    added = new_only.join(cased.select(*pair_key, "n_name"), pair_key + ["n_name"], "left_anti").select(
        *pair_key, F.col("n_name").alias("column_name"), F.lit("added").alias("change"),
        F.lit(None).cast("string").alias("old_type"), F.col("n_type").alias("new_type"),
    )
    dropped = old_only.join(cased.select(*pair_key, "o_name"), pair_key + ["o_name"], "left_anti").select(
        *pair_key, F.col("o_name").alias("column_name"), F.lit("dropped").alias("change"),
        F.col("o_type").alias("old_type"), F.lit(None).cast("string").alias("new_type"),
    )
    return (
        type_changed.unionByName(case_rows).unionByName(case_type_rows).unionByName(added).unionByName(dropped)
        .select(*TABLE, "snapshot_date", "prev_date", "column_name", "change", "old_type", "new_type")
    )


def type_mapping(snapshots: DataFrame) -> DataFrame:
    """Warehouse type of every column in each table's latest snapshot."""
    s = snapshots.select(*TABLE, "snapshot_date", "column_name", "column_type").distinct()
    latest = s.groupBy(*TABLE).agg(F.max("snapshot_date").alias("snapshot_date"))
    return (
        s.join(latest, TABLE + ["snapshot_date"], "left_semi")
        .select(*TABLE, "column_name", "column_type", spark_type_of("column_type").alias("spark_type"))
    )


def drift_actions(control: DataFrame, snapshots: DataFrame) -> DataFrame:
    """What the latest source schema means for each valid job's target.

    The stand-in target schema is the source's earliest snapshot. ``reload`` when no
    source column is new and no type changed (removed columns alone still reload);
    otherwise ``rebuild`` for undated layouts, and for dated layouts ``reject`` on a type
    change, else ``add_columns``. Names are compared ignoring case.
    """
    jobs = validate_jobs(control, snapshots).where("valid")
    first = earliest_source_columns(snapshots).select(
        F.col("table_schema_l").alias("src_schema_l"), F.col("table_name_l").alias("src_table_l"),
        F.col("columns").alias("target_columns"),
    )
    jobs = jobs.join(first, ["src_schema_l", "src_table_l"], "left")

    def in_target(c):
        return F.exists("target_columns", lambda t: F.lower(t["name"]) == F.lower(c["name"]))

    new_cols = F.size(F.filter("columns", lambda c: ~in_target(c)))
    changed = F.size(
        F.filter(
            "columns",
            lambda c: F.exists(
                "target_columns",
                lambda t: (F.lower(t["name"]) == F.lower(c["name"])) & (t["type"] != c["type"]),
            ),
        )
    )
    dated = F.col("layout").isin(*DATED_LAYOUTS)
    action = (
        F.when((F.col("new_columns") == 0) & (F.col("type_changes") == 0), "reload")
        .when(~dated, "rebuild")
        .when(F.col("type_changes") > 0, "reject")
        .otherwise("add_columns")
    )
    return (
        jobs.withColumn("new_columns", new_cols.cast("int"))
        .withColumn("type_changes", changed.cast("int"))
        .withColumn("action", action)
        .select("msl_dbase", "msl_table", "hv_dbase", "hv_table", "action", "new_columns", "type_changes")
    )
