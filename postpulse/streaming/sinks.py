"""Sinks and run helpers for streaming queries.

Append-mode results go to the Parquet file sink, whose commit log makes each
micro-batch exactly-once. Complete-mode results go through ``foreachBatch``
into a folder with a few slots that the epochs take in turn: a retried epoch
overwrites its own slot, a new one that of an old epoch, and readers take the
latest. Results for reading are written as pages of text by the tasks, so none
has to fit in the driver.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from postpulse.sources.tables import read_if_present

SLOTS = 3              # whole results that are kept, so a reader has time to finish
ROWS_PER_PAGE = 1000


def with_trigger(writer, trigger: dict | None):
    """Apply a trigger given as keyword arguments; default: all available data, then stop."""
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_append(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                 partition_by: Sequence[str] = (), name: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()


def page_writer(path: str, rows_per_page: int = ROWS_PER_PAGE):
    """``foreachBatch`` function writing every row of a batch as a line of JSON, untruncated, in files of limited length."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        (batch.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("value"), F.lit(epoch_id).cast("long").alias("epoch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", rows_per_page)
         .partitionBy("epoch").text(path))
    return write


def start_pages(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, mode: str = "append",
                rows_per_page: int = ROWS_PER_PAGE) -> StreamingQuery:
    """Write each micro-batch's output as pages, for watching a live view; :func:`read_pages` gives their lines."""
    writer = (df.writeStream.outputMode(mode).foreachBatch(page_writer(path, rows_per_page))
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def read_pages(spark: SparkSession, path: str, after: int = -1) -> Iterator[tuple[int, str]]:
    """``epoch, line`` of all rows written after an epoch, in order of epochs; the driver holds one part at a time."""
    pages = read_if_present(spark, path, StructType([StructField("value", StringType()), StructField("epoch", LongType())]), "text")
    if pages is not None:
        for epoch in [r[0] for r in pages.where(F.col("epoch") > after).select("epoch").distinct().orderBy("epoch").collect()]:
            for row in pages.where(F.col("epoch") == epoch).toLocalIterator():
                yield epoch, row["value"]


def snapshot_writer(path: str, shape: Callable[[DataFrame], DataFrame] | None = None):
    """``foreachBatch`` function writing each whole result, shaped if wanted, in the place of the oldest one."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        ((shape(batch) if shape else batch).withColumns({"epoch": F.lit(epoch_id).cast("long"), "slot": F.lit(epoch_id % SLOTS)})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("slot").parquet(path))
    return write


def start_snapshots(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                    mode: str = "complete", name: str | None = None,
                    shape: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(snapshot_writer(path, shape))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()


def read_latest_snapshot(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The latest epoch's rows; empty with ``like``'s schema when nothing was written."""
    snaps = read_if_present(spark, path, StructType([*like.schema.fields, StructField("epoch", LongType()), StructField("slot", IntegerType())]))
    if snaps is None:
        return spark.createDataFrame([], like.schema)
    latest = snaps.select(F.max("epoch")).scalar()
    return snaps.where(F.col("epoch") == latest).drop("epoch", "slot")


def read_appended(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Rows committed by a file sink; empty with ``like``'s schema when none were."""
    rows = read_if_present(spark, path, like.schema)
    return spark.createDataFrame([], like.schema) if rows is None else rows


def await_output(query: StreamingQuery, to_the_end: bool, poll_s: float = 0.2) -> None:
    """Wait until a query has stopped or, if that will do, has committed rows in this run."""
    while query.isActive and (to_the_end or not any(p.numInputRows for p in query.recentProgress)):
        time.sleep(poll_s)
    if query.exception() is not None:
        raise query.exception()


def await_queries(spark: SparkSession, queries: Sequence[StreamingQuery], poll_s: float = 0.5) -> None:
    """Wait until every query stops; if one fails, stop the others and raise its error.

    Only these queries are watched: a failure of some other query in the
    session neither raises here nor is cleared.
    """
    pending = list(queries)
    try:
        while pending:
            for q in list(pending):
                if not q.isActive:
                    pending.remove(q)
                    err = q.exception()
                    if err is not None:
                        raise err
            if pending:
                try:
                    pending[0].awaitTermination(poll_s)
                except Exception:
                    # A failed query raises here; the next pass reports its error.
                    continue
    finally:
        for q in pending:
            if q.isActive:
                q.stop()
