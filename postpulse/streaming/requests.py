"""Saved requests served by one running stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.keywords import pattern_column
from postpulse.functions.payload import parse_posts
from postpulse.functions.sentiment import Lexicon, with_sentiment
from postpulse.operators.engagement import engagement_totals
from postpulse.operators.sizing import broadcast_if_small

#: Up to so many topics are named in the scan's filter; the join alone picks out more.
NAMED_TOPICS = 10_000


def served_topics(requests: DataFrame, validation: DataFrame, communities: DataFrame) -> DataFrame:
    """``request_id, topic, pattern``: which topics each valid request listens to, and its keywords as one pattern."""
    valid = requests.join(validation.where("valid").select("request_id"), "request_id", "left_semi")
    named = valid.select("request_id", pattern_column(F.col("keywords")).alias("pattern"), F.explode("subreddits").alias("subreddit"))
    return named.join(communities.select("subreddit", "topic"), "subreddit").select("request_id", "topic", "pattern").distinct()


def matched_totals(messages: DataFrame, served: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Engagement per topic, pattern and label over a stream of messages; complete mode.

    Requests that agree on a topic and a pattern share these totals. A message
    is labelled once, and only if some pattern of its topic matches its title.
    """
    patterns = served.groupBy("topic").agg(F.collect_set("pattern").alias("patterns"))
    topics = [r["topic"] for r in patterns.select("topic").limit(NAMED_TOPICS + 1).collect()]
    if len(topics) <= NAMED_TOPICS:
        messages = messages.where(F.col("topic").isin(topics))
    matches = lambda pattern: F.regexp("title", pattern)
    posts = (parse_posts(messages, keep=("topic",)).select("topic", "title", "ups", "downs", "num_comments")
             .join(broadcast_if_small(patterns, NAMED_TOPICS), "topic").where(F.exists("patterns", matches)))
    each = with_sentiment(posts, lexicon).withColumn("pattern", F.explode(F.filter("patterns", matches)))
    return engagement_totals(each, ["topic", "pattern"])


def totals_per_request(matched: DataFrame, served: DataFrame) -> DataFrame:
    """Totals per request and label from those per topic and pattern."""
    sums = [c for c in matched.columns if c not in ("topic", "pattern", "sentiment")]
    return (matched.join(served, ["topic", "pattern"]).groupBy("request_id", "sentiment")
            .agg(*[F.sum(c).alias(c) for c in sums]))
