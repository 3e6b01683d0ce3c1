"""Message-stream quality reports over envelopes and parsed posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.keywords import title_matches
from postpulse.functions.payload import from_payload, payload_title
from postpulse.operators.ranking import prefix_max_before

# Keys the staging writer needs, in the order they are checked.
REQUIRED_KEYS = ("id", "title", "selftext", "num_comments", "ups", "downs")
MESSAGE_ID = ("topic", "partition", "offset")


def missing_key(post: Column) -> Column:
    """``missing_<key>`` for the first required key that a payload's object lacks, or null; an object that is null is ``not_object``."""
    reason = F.when(post.isNull(), F.lit("not_object"))
    for k in REQUIRED_KEYS:
        reason = reason.when(post[k].isNull(), F.lit(f"missing_{k}"))
    return reason


def rejection_reason(value: Column) -> Column:
    """Why the staging writer would reject a payload, or null when it is accepted.

    ``not_object`` when the payload is not a JSON object; otherwise
    ``missing_<key>`` for the first required key absent in exact case. A key
    present with a null value counts as present.
    """
    return from_payload(value, REQUIRED_KEYS, missing_key)


def with_matching_title(messages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Messages whose title matches any keyword; nothing else of the payload is read for it."""
    return messages.where(title_matches(payload_title(F.col("value")), list(keywords)))


def rejected_report(messages: DataFrame) -> DataFrame:
    """Messages per topic and rejection reason; accepted messages are not counted."""
    # Accepted messages have no reason to count; a filter on the reason would parse every payload twice.
    return (messages.select("topic", rejection_reason(F.col("value")).alias("reason"))
            .groupBy("topic", "reason").agg(F.count("reason").alias("messages"))
            .where(F.col("messages") > 0))


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Offset range and missing offsets per topic partition; copies count once."""
    agg = messages.groupBy("topic", "partition").agg(
        F.count_distinct("offset").alias("messages"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))
    return agg.withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages"))


def late_messages(messages: DataFrame) -> DataFrame:
    """Messages older than some message at a lower offset of the same topic partition.

    ``lateness_seconds`` is the greatest earlier timestamp minus the message's
    own. Copies of a message count once. The running maximum is a skew-safe
    prefix scan, so a topic partition holding most messages is still split
    across tasks.
    """
    distinct = messages.select(*MESSAGE_ID, "timestamp").dropDuplicates(list(MESSAGE_ID))
    scanned = prefix_max_before(distinct, ["topic", "partition"], "offset", "timestamp", "__prev_max")
    late = scanned.where(F.col("timestamp") < F.col("__prev_max"))
    lateness = (F.unix_micros("__prev_max") - F.unix_micros("timestamp")) / F.lit(1e6)
    return late.select(*MESSAGE_ID, "timestamp", lateness.alias("lateness_seconds"))


def lag_seconds(parsed: DataFrame) -> Column:
    """Message time minus post creation time, in seconds with fractions."""
    return (F.unix_micros("timestamp") - F.unix_micros("created_utc")) / F.lit(1e6)


def ingest_lag(parsed: DataFrame, group: str = "subreddit") -> DataFrame:
    """Min, mean and max lag per group over messages with a creation time."""
    lagged = parsed.where(F.col("created_utc").isNotNull()).withColumn("__lag", lag_seconds(parsed))
    return lagged.groupBy(group).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("__lag").alias("min_lag_seconds"),
        F.avg("__lag").alias("avg_lag_seconds"),
        F.max("__lag").alias("max_lag_seconds"))
