"""Keep a table current from a stream of its change log.

The stream is appended to a log table, and the current table is the snapshot with that log applied
(:func:`tablesync.operators.changes.apply_changes`). Events apply by ``log_pos`` and copies of an
event are identical, so neither an event delivered twice nor a micro-batch written again after a
restart changes the result. The stream's checkpoint keeps its progress.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablesync.operators.changes import MEMBER_CHANGED, apply_changes


def append_to(log: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends each micro-batch to the table ``log``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.format("parquet").mode("append").saveAsTable(log)

    return write


def append_changes(
    stream: DataFrame, log: str, checkpoint: str, *, available_now: bool = True,
    write: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start a stream that appends change events to the table ``log``.

    A restart with the same ``checkpoint`` goes on after the last finished micro-batch. With
    ``available_now`` the query takes what is there and stops.
    """
    writer = stream.writeStream.foreachBatch(write or append_to(log)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_table(
    spark: SparkSession, snapshot: DataFrame, log: str, *, after: int | None = None, key: str = "member_id",
    changed: Sequence[str] = MEMBER_CHANGED,
) -> DataFrame:
    """``snapshot`` with all events applied that the table ``log`` holds by now.

    To keep reads short as the log grows, save this result as a table from time to time and go on
    with it as the snapshot; ``after`` is then the greatest ``log_pos`` that it includes.
    """
    if not spark.catalog.tableExists(log):
        return snapshot
    spark.catalog.refreshTable(log)  # a stream writes from its own session
    events = spark.table(log)
    return apply_changes(snapshot, events if after is None else events.where(F.col("log_pos") > after), key, changed)
