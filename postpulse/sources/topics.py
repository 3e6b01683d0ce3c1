"""Message topics as streams of envelopes.

Two transports share the envelope schema ``key, value, topic, partition,
offset, timestamp``: a folder of Parquet envelope files (the file
transport), and Kafka through Spark's Kafka source when its connector is on
the classpath.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas

#: So much of a backlog of files at most becomes one micro-batch.
BYTES_PER_TRIGGER = 64 << 30

ENVELOPE_COLUMNS = [f.name for f in schemas.ENVELOPE.fields]


def message_stream(spark: SparkSession, path: str, glob: str | None = None,
                   max_files_per_trigger: int | None = None,
                   topics: Sequence[str] | None = None) -> DataFrame:
    """Stream envelopes from a folder of Parquet files, oldest files first.

    ``glob`` selects files inside the folder (a single table file is streamed
    this way); ``max_files_per_trigger`` bounds each micro-batch. ``topics``
    subscribes to a subset of topics, which Parquet filter pushdown applies
    at the scan.
    """
    reader = spark.readStream.schema(schemas.ENVELOPE).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BYTES_PER_TRIGGER))
    stream = reader.load(path)
    if topics is not None:
        stream = stream.where(F.col("topic").isin(list(topics)))
    return stream


#: A pattern that names the message table itself, so that a stream reads it as one file or as a folder of files.
MESSAGES_TABLE = "post_messages.parque[t]"


@dataclass(frozen=True)
class MessageSource:
    """What a streaming job reads, and how long it runs.

    ``messages_path`` is a folder of envelopes, or any stream of them, such as
    :func:`kafka_stream` gives; by default the data folder's message table is
    read. ``topics`` subscribes to some of its topics. ``trigger`` holds the
    arguments of Spark's trigger: without one the job ends when all messages
    there are have been read, with ``{"processingTime": "10 seconds"}`` it runs
    until its queries are stopped.
    """

    messages_path: str | DataFrame | None = None
    max_files_per_trigger: int | None = None
    topics: Sequence[str] | None = None
    trigger: dict | None = None

    @property
    def ends(self) -> bool:
        """Whether the job ends by itself."""
        return not self.trigger or "processingTime" not in self.trigger and "continuous" not in self.trigger

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        path = self.messages_path
        if isinstance(path, DataFrame):
            return path if self.topics is None else path.where(F.col("topic").isin(list(self.topics)))
        return message_stream(spark, path or f"{data_dir.rstrip('/')}/{MESSAGES_TABLE}",
                              max_files_per_trigger=self.max_files_per_trigger, topics=self.topics)


def kafka_stream(spark: SparkSession, brokers: str, topics: Sequence[str],
                 starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to Kafka topics as one stream of envelopes (needs the Kafka connector)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(int(max_offsets_per_trigger)))
    return reader.load().select(*ENVELOPE_COLUMNS)


def write_envelopes(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write envelopes as a folder table with one subfolder per topic."""
    df.select(*ENVELOPE_COLUMNS).write.mode(mode).partitionBy("topic").parquet(path)
