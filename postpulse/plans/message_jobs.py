"""Batch jobs over the raw message table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.payload import decode_payload, extract_title, parse_posts, utc_hour
from postpulse.operators import approx, messages
from postpulse.plans.common import DUCKDB_MESSAGES_CTE, DUCKDB_POSTS_CTE, DUCKDB_SCORER_CTE
from postpulse.sources.tables import read_table


def raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_messages")


def parse_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its payload parsed into the canonical post fields."""
    return parse_posts(raw_messages(spark, data_dir))


def decode_payload_job(spark: SparkSession, data_dir: str,
                       topics: Sequence[str] | None = None) -> DataFrame:
    """Raw view of the chosen topics (all by default): envelope and payload text."""
    msgs = raw_messages(spark, data_dir)
    if topics is not None:
        msgs = msgs.where(F.col("topic").isin(list(topics)))
    return msgs.select("topic", "partition", "offset", "timestamp",
                       decode_payload(F.col("value")).alias("text"))


def extract_title_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title text of every message; one space when there is no usable title."""
    return raw_messages(spark, data_dir).select(
        "topic", "partition", "offset", extract_title(F.col("value")).alias("title_text"))


def rejected_message_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the staging writer would reject, per topic and reason."""
    return messages.rejected_report(raw_messages(spark, data_dir).select("topic", "value"))


def offset_gap_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset range and missing offsets per topic partition."""
    return messages.offset_gaps(raw_messages(spark, data_dir).select("topic", "partition", "offset"))


def late_message_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages older than a message at a lower offset of their topic partition."""
    return messages.late_messages(raw_messages(spark, data_dir))


def ingest_lag_by_subreddit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after creation posts reach the message stream, per community."""
    return messages.ingest_lag(parse_posts(raw_messages(spark, data_dir)))


def hourly_sentiment_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community and UTC hour of message time: labelled messages per label and their share.

    Every message with a title counts, repeats included, as the live views
    count them; the share is of the community's labelled messages in that hour.
    """
    from pyspark.sql import Window
    from postpulse.functions.sentiment import with_sentiment
    from postpulse.plans.common import lexicon
    parsed = parse_posts(raw_messages(spark, data_dir)).select("timestamp", "subreddit", "title")
    labelled = with_sentiment(parsed, lexicon(spark, data_dir)).where(F.col("title").isNotNull())
    counts = labelled.groupBy("subreddit", utc_hour(F.col("timestamp")).alias("hour"), "sentiment").agg(
        F.count(F.lit(1)).alias("messages"))
    per_hour = Window.partitionBy("subreddit", "hour")
    return counts.withColumn("share", F.col("messages") / F.sum("messages").over(per_hour))


def approx_ingest_lag_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact message count and approximate median and 95th percentile lag per topic."""
    parsed = parse_posts(raw_messages(spark, data_dir)).where(F.col("created_utc").isNotNull())
    lag = messages.lag_seconds(parsed)
    return approx.approx_percentiles(parsed.withColumn("__lag", lag), "topic", F.col("__lag"),
                                     [0.5, 0.95], ["p50_lag_seconds", "p95_lag_seconds"], "messages")


# -- reference SQL (DuckDB) for checking results -----------------------------

DECODED_PAYLOADS_SQL = """SELECT topic, partition, "offset", timestamp, decode(value) AS text FROM post_messages"""

OFFSET_GAPS_SQL = """SELECT topic, partition, count(DISTINCT "offset") AS messages,
  min("offset") AS min_offset, max("offset") AS max_offset,
  max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM post_messages GROUP BY 1, 2"""

LATE_MESSAGES_SQL = """WITH d AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM post_messages),
s AS (SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM d)
SELECT topic, partition, "offset", timestamp,
  (epoch_us(prev_max) - epoch_us(timestamp)) / 1e6 AS lateness_seconds
FROM s WHERE timestamp < prev_max"""

TITLE_TEXT_SQL = """SELECT topic, partition, "offset",
  coalesce(CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN json_extract_string(t, '$.title') END, ' ')
  AS title_text
FROM (SELECT topic, partition, "offset", decode(value) AS t FROM post_messages)"""

REJECTION_COUNTS_SQL = "WITH " + DUCKDB_MESSAGES_CTE + """,
r AS (SELECT topic, CASE WHEN o IS NULL THEN 'not_object'
  WHEN NOT list_contains(json_keys(o), 'id') THEN 'missing_id'
  WHEN NOT list_contains(json_keys(o), 'title') THEN 'missing_title'
  WHEN NOT list_contains(json_keys(o), 'selftext') THEN 'missing_selftext'
  WHEN NOT list_contains(json_keys(o), 'num_comments') THEN 'missing_num_comments'
  WHEN NOT list_contains(json_keys(o), 'ups') THEN 'missing_ups'
  WHEN NOT list_contains(json_keys(o), 'downs') THEN 'missing_downs' END AS reason FROM obj)
SELECT topic, reason, count(*) AS messages FROM r WHERE reason IS NOT NULL GROUP BY 1, 2"""

_PARSED_POSTS = "WITH " + DUCKDB_MESSAGES_CTE + ",\n" + DUCKDB_POSTS_CTE

PARSED_POSTS_SQL = _PARSED_POSTS + """
SELECT topic, partition, "offset", timestamp, title, selftext, url, score, authorName, id, created_utc, permalink,
  ups, downs, num_comments, subreddit FROM pp"""

INGEST_LAG_SQL = _PARSED_POSTS + """
SELECT subreddit, count(*) AS messages,
  min((epoch_us(timestamp) - epoch_us(created_utc)) / 1e6) AS min_lag_seconds,
  avg((epoch_us(timestamp) - epoch_us(created_utc)) / 1e6) AS avg_lag_seconds,
  max((epoch_us(timestamp) - epoch_us(created_utc)) / 1e6) AS max_lag_seconds
FROM pp WHERE created_utc IS NOT NULL GROUP BY 1"""

_SCORED_MESSAGES = ("WITH " + DUCKDB_MESSAGES_CTE + ",\nsrc AS (SELECT key, title AS text FROM parsed),\n"
                    + DUCKDB_SCORER_CTE)

HOURLY_SHARE_SQL = _SCORED_MESSAGES + """,
c AS (SELECT p.subreddit, date_trunc('hour', p.timestamp AT TIME ZONE 'UTC') AS hour, l.sentiment,
  count(*) AS messages FROM parsed p JOIN labelled l ON l.key = p.key
  WHERE p.title IS NOT NULL GROUP BY 1, 2, 3)
SELECT subreddit, hour, sentiment, messages,
  messages / sum(messages) OVER (PARTITION BY subreddit, hour) AS share FROM c"""
