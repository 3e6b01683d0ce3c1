"""Latest version of each post, merged from the message stream per micro-batch.

A micro-batch writes only the newest record of each of its ids, as a change
under ``root/changes``. Readers merge the changes with the table under
``root/merged``, and every few batches the merged result becomes that table.
Both folders have a fixed number of slots, taken in turn: a change is replaced
only when a merged table that contains it has been committed, and that table
only by the next but one. A replayed micro-batch overwrites its own change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse import schemas
from postpulse.functions.payload import parse_posts
from postpulse.sources.tables import read_if_present

MERGE_EVERY = 16

SNAPSHOT_FIELDS = schemas.POST_FIELDS + ["last_seen", "messages"]

#: Recency of a message: timestamp, then offset, topic, partition.
_ORDER = T.StructType([
    T.StructField("timestamp", T.TimestampType()), T.StructField("offset", T.LongType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType())])

RECORD = T.StructType([
    *schemas.CANONICAL_POST.fields, T.StructField("order", _ORDER), T.StructField("messages", T.LongType()),
    T.StructField("version", T.LongType()), T.StructField("slot", T.IntegerType())])

COMMITS = T.StructType([T.StructField("version", T.LongType())])


def newest_records(records: DataFrame) -> DataFrame:
    """One record per post id: the fields of its latest message, and the number of all its messages."""
    latest = records.groupBy("id").agg(
        F.max_by(F.struct(*schemas.POST_FIELDS), "order").alias("post"), F.max("order").alias("order"), F.sum("messages").alias("messages"))
    return latest.select("post.*", "order", "messages")


class PostSnapshot:
    def __init__(self, spark: SparkSession, root: str, merge_every: int = MERGE_EVERY):
        self.spark = spark
        self.root = root.rstrip("/")
        self.merge_every = merge_every

    @property
    def changes_path(self) -> str:
        return f"{self.root}/changes"

    @property
    def merged_path(self) -> str:
        return f"{self.root}/merged"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def _merged_version(self) -> int:
        """The last micro-batch that the merged table contains, or -1."""
        commits = read_if_present(self.spark, self.commits_path, COMMITS)
        return -1 if commits is None else commits.agg(F.max("version")).first()[0]

    def _write(self, records: DataFrame, path: str, version: int, slot: int) -> None:
        (records.withColumns({"version": F.lit(version).cast("long"), "slot": F.lit(slot)})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(path))

    def _records(self, merged_version: int) -> DataFrame:
        """The merged table and all later changes; an id may have several records."""
        found = self.spark.createDataFrame([], RECORD)
        for path, wanted in ((self.merged_path, F.col("version") == merged_version), (self.changes_path, F.col("version") > merged_version)):
            records = read_if_present(self.spark, path, RECORD)
            if records is not None:
                found = found.unionByName(records.where(wanted))
        return found

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_posts(batch).where(F.col("id").isNotNull())
        records = parsed.select(*schemas.POST_FIELDS, F.struct(*_ORDER.names).alias("order"), F.lit(1).cast("long").alias("messages"))
        self._write(newest_records(records), self.changes_path, batch_id, batch_id % (2 * self.merge_every))
        merged = self._merged_version()
        if (batch_id + 1) % self.merge_every == 0 and merged < batch_id:
            self._write(newest_records(self._records(merged)), self.merged_path, batch_id, (batch_id + 1) // self.merge_every % 2)
            self.spark.createDataFrame([(batch_id,)], COMMITS).coalesce(1).write.mode("append").parquet(self.commits_path)

    def start(self, messages: DataFrame, trigger: dict | None = None):
        writer = (messages.writeStream.foreachBatch(self.merge_batch)
                  .option("checkpointLocation", self.checkpoint))
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def read(self) -> DataFrame:
        return (newest_records(self._records(self._merged_version()))
                .withColumn("last_seen", F.col("order.timestamp")).select(*SNAPSHOT_FIELDS))
