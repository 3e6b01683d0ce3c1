"""Live views of a message stream: feed, running totals, minute counts.

Every function here is a plain DataFrame transformation, so the same code
runs on a stream (with the output modes noted) and on a batch table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import keywords as kw
from postpulse.functions.payload import parse_posts, title_preview, utc_day, utc_hour
from postpulse.functions.sentiment import Lexicon, with_sentiment
from postpulse.operators.engagement import engagement_totals
from postpulse.operators.messages import with_matching_title

MINUTE = "1 minute"


def labelled_posts(messages: DataFrame, lexicon: Lexicon,
                   keywords: Sequence[str] | None = None) -> DataFrame:
    """Parse envelopes, optionally keep keyword matches, and label each title once."""
    if keywords is not None:
        messages = with_matching_title(messages, keywords)
    return with_sentiment(parse_posts(messages), lexicon)


def sentiment_feed(labelled: DataFrame) -> DataFrame:
    """Per-message feed row: identity, message time, 50-character title, label, engagement.

    The label was computed on the full title, so a scored word after the
    50th character still decides it. Stateless: append mode.
    """
    return labelled.select("topic", "partition", "offset", "timestamp",
                           title_preview(F.col("title")).alias("title"),
                           "sentiment", "ups", "downs", "num_comments")


def running_totals(labelled: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Posts and engagement per label (and keys); complete mode re-emits every row."""
    return engagement_totals(labelled.select(*keys, "title", "sentiment", "ups", "downs", "num_comments"), keys)


def minute_counts(messages: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Messages per tumbling UTC minute of message time (and keys).

    Windows are ``[start, start + 1 minute)``; with no watermark a late
    message is counted in its own window however late it arrives.
    """
    agg = messages.groupBy(F.window("timestamp", MINUTE).alias("w"), *keys).agg(
        F.count(F.lit(1)).alias("count"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *keys, "count")


def watermarked_minute_counts(messages: DataFrame, allowed_delay: str = "10 minutes") -> DataFrame:
    """Minute counts with bounded state: windows close once the watermark passes them.

    Messages later than ``allowed_delay`` behind the latest message time are
    dropped; in append mode each window is emitted once, when it closes.
    """
    agg = (messages.withWatermark("timestamp", allowed_delay)
           .groupBy(F.window("timestamp", MINUTE).alias("w"))
           .agg(F.count(F.lit(1)).alias("count")))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")


def hourly_messages(messages: DataFrame) -> DataFrame:
    """Messages per topic and UTC hour of message time."""
    return messages.groupBy("topic", utc_hour(F.col("timestamp")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"))


def with_spikes(hours: DataFrame, factor: float = 3.0) -> DataFrame:
    """Add each hour's ``baseline`` and whether it is a ``spike``.

    The baseline is the mean of the 24 hours before, empty ones included. A
    topic's first 24 hours have no full day before them and are no spikes.
    """
    by_hour = Window.partitionBy("topic").orderBy("hour")
    day_before = F.coalesce(F.sum("messages").over(by_hour.rangeBetween(-24, -1)), F.lit(0))
    first = F.min("hour").over(Window.partitionBy("topic"))
    spike = (F.col("hour") >= F.col("first") + 24) & (F.col("messages") * 24 > F.col("before") * F.lit(factor))
    return (hours.withColumn("hour", F.expr("unix_seconds(hour_start) div 3600"))
            .withColumns({"before": day_before, "first": first})
            .select("topic", "hour_start", "messages", (F.col("before") / 24).alias("baseline"), spike.alias("spike")))


def keyword_day_hits(parsed: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Messages per keyword and UTC day of message time whose title matches that keyword."""
    words = kw.distinct_keywords(keywords)
    hits = F.array(*[F.when(kw.title_matches(F.col("title"), [w]), F.lit(w)) for w in words])
    exploded = parsed.select(F.explode(F.array_compact(hits)).alias("keyword"),
                             utc_day(F.col("timestamp")).alias("day"))
    return exploded.groupBy("keyword", "day").agg(F.count(F.lit(1)).alias("messages"))
