"""Jobs over the control table and the sources' column snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import jobs, profiling, quality, schema
from tablesync.plans import read_table

EVENT_SOURCE = "event_info"
PARTITION_LIMIT = 10_000
COST_SOURCES = ("event_info", "member_profile", "coupon_redemptions")


def job_spec_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct control row resolved into source, target, layout and ordered keys."""
    return jobs.resolve_jobs(read_table(spark, source_dir, "sync_jobs"))


def validate_job_specs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct control row, valid or not, with the reasons it fails."""
    checked = jobs.validate_jobs(read_table(spark, source_dir, "sync_jobs"),
                                 read_table(spark, source_dir, "column_snapshots"))
    return checked.select(*jobs.IDENTITY_COLUMNS, "valid", "reasons")


def mask_job_credentials(spark: SparkSession, source_dir: str) -> DataFrame:
    """The control table for audit, every password replaced by ``****``."""
    return jobs.mask_credentials(read_table(spark, source_dir, "sync_jobs"))


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column changes of every source table between consecutive daily snapshots."""
    return schema.column_changes(read_table(spark, source_dir, "column_snapshots"))


def source_type_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """The warehouse type each source column will have after a copy."""
    return schema.type_mapping(read_table(spark, source_dir, "column_snapshots"))


def target_drift_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per valid job: reload, add columns, rebuild or reject, from the schema change."""
    return schema.drift_actions(read_table(spark, source_dir, "sync_jobs"),
                                read_table(spark, source_dir, "column_snapshots"))


def column_type_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Narrowest type of every text column of the control and member tables."""
    return quality.infer_text_types(read_table(spark, source_dir, "sync_jobs"), "sync_jobs").unionByName(
        quality.infer_text_types(read_table(spark, source_dir, "member_profile"), "member_profile")
    )


def _partitioned_jobs_for(spark, source_dir, table: str, valid_only: bool):
    control = read_table(spark, source_dir, "sync_jobs")
    if valid_only:
        checked = jobs.validate_jobs(control, read_table(spark, source_dir, "column_snapshots")).where("valid")
        rows = checked
    else:
        rows = jobs.with_spec(control.select(*jobs.CONTROL_COLUMNS).distinct())
    rows = rows.where(F.trim("msl_table") == table)
    return rows


def partition_key_guard(spark: SparkSession, source_dir: str, limit: int = PARTITION_LIMIT) -> DataFrame:
    """Partitioned event_info jobs whose keys would create too many or skewed partitions.

    The control rows are few; all their distinct key lists are profiled together by one
    grouping-sets aggregate over a single scan of the source, and the profiles are joined
    back to the jobs.
    """
    source = read_table(spark, source_dir, EVENT_SOURCE)
    rows = _partitioned_jobs_for(spark, source_dir, EVENT_SOURCE, False).where(
        F.col("layout").isin("columns", "date", "date_columns")
    )
    specs = rows.select(*jobs.IDENTITY_COLUMNS, "source_keys").collect()
    by_lower = {c.lower(): c for c in source.columns}
    lists = sorted({tuple(r["source_keys"] or ()) for r in specs})
    known = [ks for ks in lists if all(k.lower() in by_lower for k in ks)]
    resolved = {ks: [by_lower[k.lower()] for k in ks] for ks in known}
    if not lists:
        schema_ = "msl_dbase string, msl_table string, hv_dbase string, hv_table string, partitions bigint, " \
                  "largest_share double, allowed boolean"
        return spark.createDataFrame([], schema_)
    # One scan profiles every key list; lists naming a missing column get no profile.
    measured = profiling.partition_profiles(source, list(resolved.values())) if known else None
    names = spark.createDataFrame([(list(ks), resolved.get(ks)) for ks in lists],
                                  "source_keys array<string>, keys array<string>")
    if measured is not None:
        profiles = names.join(measured, "keys", "left")
    else:
        profiles = names.withColumn("partitions", F.lit(None).cast("bigint")).withColumn(
            "largest_share", F.lit(None).cast("double"))
    profiles = profiles.select("source_keys", F.col("partitions").cast("bigint"), "largest_share")
    joined = rows.select(*jobs.IDENTITY_COLUMNS, "source_keys").join(profiles, "source_keys")
    return joined.select(
        *jobs.IDENTITY_COLUMNS, "partitions", "largest_share",
        F.coalesce(F.col("partitions") <= limit, F.lit(False)).alias("allowed"),
    )


def sync_cost_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per valid job copying a known source: exact rows and estimated partitions to write."""
    checked = jobs.validate_jobs(read_table(spark, source_dir, "sync_jobs"),
                                 read_table(spark, source_dir, "column_snapshots")).where("valid")
    checked = checked.where((F.trim("msl_dbase") == "retail_ods") & F.trim("msl_table").isin(*COST_SOURCES))
    specs = checked.select("msl_table", "hv_dbase", "hv_table", "source_keys").collect()
    out = []
    for r in specs:
        table = r["msl_table"].strip()
        source = read_table(spark, source_dir, table)
        keys = list(r["source_keys"] or ())
        by_lower = {c.lower(): c for c in source.columns}
        prof = profiling.partition_profile(source, [by_lower[k.lower()] for k in keys], approximate=True)
        out.append(prof.select(
            F.lit(r["msl_table"]).alias("msl_table"), F.lit(r["hv_dbase"]).alias("hv_dbase"),
            F.lit(r["hv_table"]).alias("hv_table"), "rows", F.col("partitions").cast("double"),
        ))
    if not out:
        return spark.createDataFrame([], "msl_table string, hv_dbase string, hv_table string, rows bigint, "
                                         "partitions double")
    result = out[0]
    for p in out[1:]:
        result = result.unionByName(p)
    return result
