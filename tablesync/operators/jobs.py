"""Control rows: resolve them into job specs, validate them, and mask their credentials.

A control row has twelve string columns. Three flags pick one of four layouts:

==============  ========  =========  ==========  =========================================
layout          doornot   union      choose      partition keys
==============  ========  =========  ==========  =========================================
flat            ``not``   ignored    ignored     none
columns         ``do``    not true   ``notadd``  the notadd column list, in order
date            ``do``    not true   ``add``     the load-date column
date_columns    ``do``    ``true``   ignored     the load-date column, then the notadd list
==============  ========  =========  ==========  =========================================

Everything here works on the control table as a DataFrame, so any number of jobs is
resolved in one pass, and credentials never leave the user, password and host columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CONTROL_COLUMNS = [
    "msl_dbase", "msl_table", "msl_user", "msl_passwd", "msl_host", "hv_dbase", "hv_table",
    "hv_partition_doornot", "hv_partition_choose", "hv_partition_notadd_column",
    "hv_partition_add_column", "hv_partition_column_union",
]
CREDENTIAL_COLUMNS = ["msl_user", "msl_passwd", "msl_host"]
IDENTITY_COLUMNS = ["msl_dbase", "msl_table", "hv_dbase", "hv_table"]
LAYOUTS = ("flat", "columns", "date", "date_columns")
DATED_LAYOUTS = ("date", "date_columns")


def layout_of(doornot: Column, choose: Column, union: Column) -> Column:
    """Layout name from the three flags, compared exactly; NULL for anything else."""
    return (
        F.when(doornot == "not", F.lit("flat"))
        .when((doornot == "do") & (union == "true"), F.lit("date_columns"))
        .when((doornot == "do") & (choose == "add"), F.lit("date"))
        .when((doornot == "do") & (choose == "notadd"), F.lit("columns"))
    )


def _name_list(text: Column) -> Column:
    """Comma list as an array of trimmed names, empty items dropped; [] for NULL."""
    items = F.transform(F.split(F.coalesce(text, F.lit("")), ","), lambda x: F.trim(x))
    return F.filter(items, lambda x: x != "")


def with_spec(control: DataFrame) -> DataFrame:
    """Add ``layout``, ``date_column``, ``source_keys`` and ``keys`` to control rows."""
    layout = layout_of(
        F.col("hv_partition_doornot"), F.col("hv_partition_choose"), F.col("hv_partition_column_union")
    )
    add_col = F.trim(F.col("hv_partition_add_column"))
    source_keys = _name_list(F.col("hv_partition_notadd_column"))
    date_key = F.filter(F.array(add_col), lambda x: x.isNotNull() & (x != ""))
    return (
        control.withColumn("layout", layout)
        .withColumn("date_column", F.when(F.col("layout").isin(*DATED_LAYOUTS), add_col))
        .withColumn(
            "source_keys",
            F.when(F.col("layout").isin("columns", "date_columns"), source_keys)
            .when(F.col("layout").isNotNull(), F.array().cast("array<string>")),
        )
        .withColumn(
            "keys",
            F.when(F.col("layout") == "flat", F.array().cast("array<string>"))
            .when(F.col("layout") == "columns", source_keys)
            .when(F.col("layout") == "date", date_key)
            .when(F.col("layout") == "date_columns", F.concat(date_key, source_keys)),
        )
    )


def resolve_jobs(
    control: DataFrame, tables: Sequence[str] | None = None, database: str | None = None
) -> DataFrame:
    """Job specs of the distinct control rows, optionally for some source tables.

    A row matches when its trimmed ``msl_table`` equals a listed name exactly and, if a
    database is given, its ``msl_dbase`` equals it. All matching rows are returned; the
    output never carries user, password or host.
    """
    rows = control.select(*CONTROL_COLUMNS).distinct()
    if tables is not None:
        rows = rows.where(F.trim(F.col("msl_table")).isin(list(tables)))
    if database is not None:
        rows = rows.where(F.col("msl_dbase") == F.lit(database))
    return with_spec(rows).select(*IDENTITY_COLUMNS, "layout", "date_column", "keys")


def masked_control_columns() -> list[Column]:
    """The twelve control columns with each non-NULL password replaced by ``****``."""
    masked = F.when(F.col("msl_passwd").isNotNull(), F.lit("****")).cast("string")
    return [masked.alias(c) if c == "msl_passwd" else F.col(c) for c in CONTROL_COLUMNS]


def mask_credentials(control: DataFrame) -> DataFrame:
    """The control table with each non-NULL password replaced by ``****``, repeats kept."""
    return control.select(*masked_control_columns())


def latest_source_columns(snapshots: DataFrame) -> DataFrame:
    """Per source table, the column names and types of its latest snapshot.

    Returns ``table_schema_l, table_name_l`` (lower-cased keys) and ``columns``, an array of
    ``struct(name, type)`` — bounded by the width of the table.
    """
    return _snapshot_columns(snapshots, F.max)


def earliest_source_columns(snapshots: DataFrame) -> DataFrame:
    """As :func:`latest_source_columns`, for each table's earliest snapshot."""
    return _snapshot_columns(snapshots, F.min)


def _snapshot_columns(snapshots: DataFrame, pick) -> DataFrame:
    s = snapshots.select(
        F.lower(F.trim("table_schema")).alias("table_schema_l"),
        F.lower(F.trim("table_name")).alias("table_name_l"),
        "snapshot_date", "column_name", "column_type", "ordinal_position",
    ).distinct()
    chosen = s.groupBy("table_schema_l", "table_name_l").agg(pick("snapshot_date").alias("snapshot_date"))
    return (
        s.join(chosen, ["table_schema_l", "table_name_l", "snapshot_date"], "left_semi")
        .groupBy("table_schema_l", "table_name_l")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("ordinal_position", F.col("column_name").alias("name"),
                                        F.col("column_type").alias("type")))
            ).alias("columns")
        )
        .withColumn("columns", F.transform("columns", lambda c: F.struct(c["name"].alias("name"), c["type"].alias("type"))))
    )


def _lower_all(arr: Column) -> Column:
    return F.transform(arr, lambda x: F.lower(x))


def validate_jobs(control: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Mark each distinct control row valid or not, before anything is written.

    A row is invalid when another distinct row copies the same source (trimmed,
    case-insensitive), the source has no column snapshot, the layout is unknown, a
    partitioned layout has no keys, the add column holds several names, a dated layout's
    add column names a source column, a listed key is not a source column, or the keys
    cover every source column. ``reasons`` names the failed checks (NULL when valid).
    Besides the identity columns, the result keeps the resolved spec for later steps.
    """
    rows = with_spec(control.select(*CONTROL_COLUMNS).distinct())
    rows = rows.withColumn("src_schema_l", F.lower(F.trim("msl_dbase"))).withColumn(
        "src_table_l", F.lower(F.trim("msl_table"))
    )
    dup_window = Window.partitionBy("src_schema_l", "src_table_l")
    rows = rows.withColumn("same_source_rows", F.count(F.lit(1)).over(dup_window))
    cols = latest_source_columns(snapshots).withColumnRenamed("table_schema_l", "src_schema_l").withColumnRenamed(
        "table_name_l", "src_table_l"
    )
    rows = rows.join(cols, ["src_schema_l", "src_table_l"], "left")
    names = _lower_all(F.transform("columns", lambda c: c["name"]))
    src_keys_l = _lower_all(F.col("source_keys"))
    date_l = F.lower(F.col("date_column"))
    dated = F.col("layout").isin(*DATED_LAYOUTS)
    partitioned = F.col("layout").isin("columns", "date", "date_columns")
    checks = [
        ("duplicate source", F.col("same_source_rows") > 1),
        ("no column snapshot", F.col("columns").isNull()),
        ("unknown layout", F.col("layout").isNull()),
        ("no partition keys", partitioned & (F.size(F.coalesce(F.col("keys"), F.array())) == 0)),
        ("several date columns", dated & F.coalesce(F.col("date_column").contains(","), F.lit(False))),
        (
            "date column is a source column",
            dated & F.col("columns").isNotNull() & F.coalesce(F.array_contains(names, date_l), F.lit(False)),
        ),
        (
            "key not in source",
            F.col("layout").isin("columns", "date_columns") & F.col("columns").isNotNull()
            & ~F.forall(src_keys_l, lambda k: F.array_contains(names, k)),
        ),
        (
            "keys cover every column",
            F.col("layout").isin("columns", "date_columns") & F.col("columns").isNotNull()
            & (F.size(F.array_except(names, src_keys_l)) == 0),
        ),
    ]
    failed = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )
    return (
        rows.withColumn("failed", failed)
        .withColumn("valid", F.size("failed") == 0)
        .withColumn("reasons", F.when(~F.col("valid"), F.array_join("failed", "; ")))
        .drop("failed", "same_source_rows")
    )


@dataclass(frozen=True)
class JobSpec:
    """One resolved copy job, as the driver-side plan of a single sync run."""

    source_db: str
    source_table: str
    target_db: str
    target_table: str
    layout: str
    date_column: str | None
    source_keys: tuple[str, ...]

    @property
    def keys(self) -> tuple[str, ...]:
        return ((self.date_column,) if self.date_column else ()) + self.source_keys

    @property
    def dated(self) -> bool:
        return self.layout in DATED_LAYOUTS

    @property
    def source_name(self) -> str:
        return f"{self.source_db}.{self.source_table}"

    @property
    def target_name(self) -> str:
        return f"{self.target_db}.{self.target_table}"

    @classmethod
    def from_row(cls, row) -> "JobSpec":
        d = row.asDict()
        if d.get("layout") not in LAYOUTS:
            raise ValueError(f"control row for {d.get('msl_table')!r} has no valid layout")
        date_column = d.get("date_column")
        if d["layout"] in DATED_LAYOUTS:
            if not date_column:
                raise ValueError("a dated layout needs a load-date column")
            if "," in date_column:
                raise ValueError(f"only one load-date column is allowed, got {date_column!r}")
        keys = tuple(d.get("source_keys") or ())
        if d["layout"] == "columns" and not keys:
            raise ValueError("a column-partitioned layout needs at least one key")
        return cls(
            source_db=(d["msl_dbase"] or "").strip(),
            source_table=(d["msl_table"] or "").strip(),
            target_db=(d["hv_dbase"] or "").strip(),
            target_table=(d["hv_table"] or "").strip(),
            layout=d["layout"],
            date_column=date_column if d["layout"] in DATED_LAYOUTS else None,
            source_keys=keys,
        )


def job_spec(control: DataFrame, table: str, database: str | None = None) -> JobSpec:
    """The single job spec for one source table; an error for no match or several."""
    rows = control.select(*CONTROL_COLUMNS).distinct().where(F.trim(F.col("msl_table")) == F.lit(table))
    if database is not None:
        rows = rows.where(F.col("msl_dbase") == F.lit(database))
    found = with_spec(rows).select(*IDENTITY_COLUMNS, "layout", "date_column", "source_keys").take(2)
    if not found:
        raise LookupError(f"no control row for source table {table!r}")
    if len(found) > 1:
        raise LookupError(f"several control rows for source table {table!r}")
    return JobSpec.from_row(found[0])
