"""Stream source events into a date-partitioned catalog table, each source row exactly once.

Structured Streaming replays a micro-batch after a restart only if its commit was not
recorded; the sink makes that replay harmless. Before writing batch ``b`` the first time
it records ``b`` as started in a small log under the query's checkpoint (one folder per
batch). A replay of a started batch first removes from the batch the ids already present
in the partitions it touches (rows an earlier attempt wrote, in full or cut off), so no
row is lost or written twice. Only replays pay for that id lookup. The empty table is created
before the first batch, and a replay registers the dates it touches before it looks for ids.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablesync.operators.catalog import checkpoint_dir
from tablesync.operators.loads import append_by_date, without_stored
from tablesync.operators.tables import create_table


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names in ``spark.checkpoint.dir``."""
    return checkpoint_dir(spark)


class ExactlyOnceAppend:
    """``foreachBatch`` handler appending micro-batches to a partitioned table exactly once."""

    def __init__(self, spark: SparkSession, target: str, partition_by: str, key: str, commit_log: str):
        self.spark = spark
        self.target = target
        self.partition_by = partition_by
        self.key = key
        self.commit_log = commit_log

    def _batch_log(self, batch_id: int) -> str:
        # One folder per batch, so checking a batch reads only its own marks.
        return f"{self.commit_log}/batch_id={int(batch_id)}"

    def _states(self, spark: SparkSession, batch_id: int) -> set[str]:
        try:
            marks = spark.read.schema("state string").parquet(self._batch_log(batch_id))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise  # an unreadable log does not mean that the batch never started
            return set()
        return {r["state"] for r in marks.select("state").distinct().collect()}

    def _mark(self, spark: SparkSession, batch_id: int, state: str) -> None:
        spark.createDataFrame([(state,)], "state string").coalesce(1).write.mode("append").parquet(
            self._batch_log(batch_id)
        )

    def write(self, rows: DataFrame) -> None:
        append_by_date(rows, self.target, self.partition_by)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Work in the batch's own session, whose catalog caches see this sink's writes.
        spark = batch.sparkSession
        if not spark.catalog.tableExists(self.target):
            create_table(batch.limit(0), self.target, [self.partition_by])
        if "started" in self._states(spark, batch_id):
            batch = without_stored(batch, self.target, self.partition_by, self.key)
        else:
            self._mark(spark, batch_id, "started")
        self.write(batch)


def append_events(
    spark: SparkSession,
    stream: DataFrame,
    target: str,
    checkpoint: str,
    *,
    time_column: str = "create_time",
    date_column: str = "event_date",
    key: str = "id",
    sink: ExactlyOnceAppend | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream writing ``stream`` plus ``date_column`` (the calendar date of
    ``time_column``) into ``target``, partitioned by that date.

    ``checkpoint`` holds the stream's offsets and the sink's commit log; a restart with
    the same checkpoint resumes where the last committed batch ended. With
    ``available_now`` the query drains what is there and stops.
    """
    rows = stream.withColumn(date_column, F.to_date(F.col(time_column)))
    handler = sink or ExactlyOnceAppend(spark, target, date_column, key, f"{checkpoint}/sink_commits")
    writer = rows.writeStream.foreachBatch(handler).option("checkpointLocation", f"{checkpoint}/offsets")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """The target as this session sees it after a stream wrote to it from its own session."""
    spark.catalog.refreshTable(target)
    return spark.table(target)
