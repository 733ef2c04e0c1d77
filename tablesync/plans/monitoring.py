"""Monitoring jobs: abnormal load volumes and personal-data columns to mask."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.operators import monitoring
from tablesync.plans import read_table


def load_volume_anomaly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load dates whose volume is abnormal for their target.

    Two daily volumes are learned from history: partitions logged per target in the
    lineage ledger, and source rows per event date of the event table. Each day is
    scored against its series' median and MAD; a day without any load has volume 0.
    """
    volumes = monitoring.ledger_volumes(read_table(spark, source_dir, "sync_ledger")).unionByName(
        monitoring.source_volumes(read_table(spark, source_dir, "event_info"), "retail_ods.event_info", "create_time")
    )
    series = ["measure", "name"]
    return monitoring.robust_anomalies(monitoring.with_missing_days(volumes, series), series)


def personal_column_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source columns holding personal data, from their names and the values at hand."""
    samples = {
        ("retail_ods", "member_profile"): read_table(spark, source_dir, "member_profile"),
        ("retail_ods", "event_info"): read_table(spark, source_dir, "event_info"),
    }
    return monitoring.personal_columns(read_table(spark, source_dir, "column_snapshots"), samples)
