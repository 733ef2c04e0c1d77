"""Jobs over the event, member and coupon source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import changes, profiling, quality, transforms
from tablesync.plans import read_table

EVENTS = "event_info"


def distinct_partitions(spark: SparkSession, source_dir: str, keys=("event_name", "store_code")) -> DataFrame:
    """Distinct partition key tuples of the event source (NULL and '' merged)."""
    return transforms.distinct_partitions(read_table(spark, source_dir, EVENTS), list(keys))


def partition_labels(spark: SparkSession, source_dir: str,
                     keys=("mall_code", "store_code", "event_name")) -> DataFrame:
    """Lineage label of every distinct partition tuple of the event source."""
    return transforms.label_partitions(read_table(spark, source_dir, EVENTS), list(keys))


def partition_path_names(spark: SparkSession, source_dir: str, keys=("store_code", "event_name")) -> DataFrame:
    """Storage directory name of every distinct partition tuple of the event source."""
    return transforms.partition_path_names(read_table(spark, source_dir, EVENTS), list(keys))


def dedupe_exact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events without re-sent copies: one row per group equal in all but the id."""
    return quality.dedupe_copies(read_table(spark, source_dir, EVENTS), "id")


def latest_redemption_per_coupon(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest redemption per coupon code, codes compared trimmed and upper-cased."""
    df = read_table(spark, source_dir, "coupon_redemptions")
    key = F.upper(F.trim("coupon_code"))
    order = F.struct(F.col("redeemed_at").isNotNull(), F.col("redeemed_at"), F.col("redemption_id"))
    latest = (
        df.where(key.isNotNull() & (key != ""))
        .groupBy(key.alias("coupon_key"))
        .agg(F.max_by(F.struct(*df.columns), order).alias("r"))
    )
    return latest.select("coupon_key", *[F.col(f"r.{c}").alias(c) for c in df.columns])


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs, distinct values, min and max of every coupon redemption column."""
    return quality.profile_columns(read_table(spark, source_dir, "coupon_redemptions"))


def partition_skew_report(spark: SparkSession, source_dir: str, key: str = "open_id") -> DataFrame:
    """Rows, share and rank of each partition a shopper-key partitioning would create."""
    return profiling.skew_report(read_table(spark, source_dir, EVENTS), key)


def hot_key_report(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The shopper accounts with the most events."""
    return profiling.top_keys(read_table(spark, source_dir, EVENTS), "open_id", n)


def approx_distinct_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct shoppers per event date."""
    return profiling.approx_distinct_by_day(read_table(spark, source_dir, EVENTS), "open_id", "create_time")


def approx_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, p90 and p99 of payment amounts per mall."""
    return profiling.approx_quantiles(read_table(spark, source_dir, EVENTS), "mall_code", "amount")


def approx_hot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shopper accounts holding at least 1% of events, found in one bounded-memory pass."""
    return profiling.heavy_hitters(read_table(spark, source_dir, EVENTS), "open_id", 0.01)


def stratified_partition_sample(spark: SparkSession, source_dir: str, k: int = 100, seed: int = 42) -> DataFrame:
    """A reproducible sample of up to ``k`` events from every mall."""
    return profiling.stratified_sample(read_table(spark, source_dir, EVENTS), "mall_code", k, seed)


def cdc_apply_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The member table after applying the whole change log to the member snapshot."""
    return changes.apply_changes(read_table(spark, source_dir, "member_profile"),
                                 read_table(spark, source_dir, "member_binlog"))


def upsert_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The member table after merging the change log's inserts and updates by member_id."""
    return changes.upsert(read_table(spark, source_dir, "member_profile"),
                          read_table(spark, source_dir, "member_binlog"))


def snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members inserted, deleted or updated between the snapshot and the applied log."""
    old = read_table(spark, source_dir, "member_profile")
    new = changes.apply_changes(old, read_table(spark, source_dir, "member_binlog"))
    return changes.diff_snapshots(old, new)


def scd2_member_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every member with its validity interval."""
    return changes.version_history(read_table(spark, source_dir, "member_profile"),
                                   read_table(spark, source_dir, "member_binlog"))
