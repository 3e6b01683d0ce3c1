"""Ingest jobs: publish listings, filter and republish, deduplicate, land by day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse import schemas
from postpulse.functions import keywords as kw
from postpulse.functions.payload import parse_posts, serialize_posts, utc_day
from postpulse.operators.messages import MESSAGE_ID, with_matching_title
from postpulse.operators.posts import current_posts, normalize_posts
from postpulse.operators.ranking import SORTS, default_as_of, rank_posts
from postpulse.streaming.sinks import start_append

FILTERED_TOPIC = "filtered_posts"

OFFSETS_PER_FILE = 1 << 17  # a busy day is dealt to several tasks by ranges of so many offsets

# Folder table written by archive_by_day, read back with these types.
ARCHIVED_MESSAGE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("day", T.DateType()),
])

# Republished envelope with the identity of its source message.
REPUBLISHED = T.StructType([
    T.StructField("source_topic", T.StringType()),
    T.StructField("source_partition", T.IntegerType()),
    T.StructField("source_offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("topic", T.StringType()),
])


def publish_listings(archive: DataFrame, sort: str = "top", limit: int = 100,
                     subreddits: Sequence[str] | DataFrame | None = None, as_of=None) -> DataFrame:
    """Each chosen community's ranked, limited listing as JSON messages, one topic per community.

    A post belongs to the community of its latest fetch. ``subreddits`` is a list
    or a table with that column. ``archive`` is the raw archive; an unknown sort is rejected before any
    data is read. ``limit <= 0`` keeps every post. Values carry every
    canonical field, nulls written explicitly. Rising listings are aged at
    ``as_of`` (default: the latest fetch in ``archive``).
    """
    if sort not in SORTS:
        raise ValueError(f"unknown sort {sort!r}; expected one of {', '.join(SORTS)}")
    # Posts are ranked from their narrow columns; text is read for the kept fetches only.
    posts = current_posts(archive.select("id", "fetched_at", "subreddit", "score", "created_utc", "ups", "downs"))
    if isinstance(subreddits, DataFrame):
        posts = posts.join(subreddits, "subreddit", "left_semi")
    elif subreddits is not None:
        posts = posts.where(F.col("subreddit").isin(list(subreddits)))
    if sort == "rising" and as_of is None:
        as_of = default_as_of(archive)
    ranked = rank_posts(posts.select("id", "subreddit", "score", "created_utc", "ups", "downs"),
                        sort, limit, as_of)
    kept = ranked.select("id", "rank").join(posts.select("id", "fetched_at"), "id")
    fetched = archive.join(kept.select("id", "fetched_at"), ["id", "fetched_at"], "left_semi").dropDuplicates(["id"])
    joined = normalize_posts(fetched, keep_fetched_at=False).join(kept.select("id", "rank"), "id")
    return joined.select(F.col("subreddit").alias("topic"), "id", F.col("rank").cast("int"),
                         serialize_posts(joined).alias("value"))


def write_topics(messages: DataFrame, path: str, brokers: str | None = None) -> None:
    """Write ``topic, value`` messages: to Kafka when ``brokers`` is given, else a folder per topic."""
    if brokers:
        (messages.select("topic", F.col("value").cast("binary").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", brokers).save())
        return
    messages.write.mode("errorifexists").partitionBy("topic").parquet(path)


def filtered_posts(messages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Parsed messages whose title matches any keyword; identity columns kept."""
    return parse_posts(with_matching_title(messages, keywords))


def republish_envelopes(filtered: DataFrame, topic: str = FILTERED_TOPIC) -> DataFrame:
    """Passing posts as envelopes on ``topic``: JSON with explicit nulls, source identity kept."""
    return filtered.select(
        F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"), F.lit(None).cast("binary").alias("key"),
        serialize_posts(filtered).cast("binary").alias("value"), "timestamp",
        F.lit(topic).alias("topic"))


def start_filter_stream(spark: SparkSession, messages: DataFrame, keywords: Sequence[str],
                        path: str, checkpoint: str, trigger: dict | None = None,
                        brokers: str | None = None, topic: str = FILTERED_TOPIC):
    """Start the keyword filter: parse, match, republish to ``topic``.

    The pattern is checked before the query starts. Offsets and output are
    tied to ``checkpoint``, so a restart resumes without loss or repeat.
    """
    kw.check_keywords(spark, keywords)
    out = republish_envelopes(filtered_posts(messages, keywords), topic)
    if brokers:
        writer = (out.select("key", "value").writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", brokers).option("topic", topic)
                  .option("checkpointLocation", checkpoint))
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    return start_append(out, path, checkpoint, trigger, partition_by=["topic"])


def read_republished(spark: SparkSession, path: str) -> DataFrame:
    """Republished posts parsed back, with the identity of their source messages."""
    env = spark.read.schema(REPUBLISHED).parquet(path)
    parsed = parse_posts(env.withColumn("topic", F.col("source_topic")),
                         keep=("source_topic", "source_partition", "source_offset"))
    return parsed.select(F.col("source_topic").alias("topic"), F.col("source_partition").alias("partition"),
                         F.col("source_offset").alias("offset"), *schemas.POST_FIELDS)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``; later copies are dropped however late.

    The seen-message state has no watermark, so copies any distance apart
    are caught; it grows with the number of distinct messages.
    """
    return messages.dropDuplicates(list(MESSAGE_ID))


def start_archive_by_day(messages: DataFrame, path: str, checkpoint: str,
                         trigger: dict | None = None):
    """Land distinct messages in a folder table partitioned by topic and UTC day of message time.

    Messages of one topic and day are brought together first, so that a
    micro-batch writes few files for each day and not one from every task.
    """
    out = (deduplicate_messages(messages)
           .select("partition", "offset", "timestamp", "value", "topic",
                   utc_day(F.col("timestamp")).alias("day"))
           .repartition("topic", "day", F.floor(F.col("offset") / OFFSETS_PER_FILE)))
    return start_append(out, path, checkpoint, trigger, partition_by=["topic", "day"])


def read_archive_by_day(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(ARCHIVED_MESSAGE).parquet(path)
            .select("topic", "day", "partition", "offset", "timestamp", "value"))
