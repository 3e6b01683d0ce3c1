"""The staging table checked against its messages, and cleaned for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.messages import MESSAGE_ID
from postpulse.streaming.ingest import FILTERED_TOPIC

#: Columns of the staging table and the message fields that they copy.
COPIED = {"reddit_id": "id", "title": "title", "selftext": "selftext", "subreddit": "subreddit",
          "num_comments": "num_comments", "ups": "ups", "downs": "downs"}


def audit_stored(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Messages whose stored rows are wrong: ``topic, partition, offset, problem, stored_rows``.

    ``expected`` are parsed messages that should be stored once each; ``stored``
    names the message of each row. The first that applies is reported:
    ``unexpected``, ``missing``, ``altered`` or ``repeated``.
    """
    keys = list(MESSAGE_ID)
    messages = expected.dropDuplicates(keys).select(
        *keys, F.struct(*[F.col(field).alias(c) for c, field in COPIED.items()]).alias("sent"))
    rows = stored.select(*keys, F.struct(*COPIED).alias("kept"))
    found = messages.join(rows, keys, "full_outer").groupBy(*keys).agg(
        F.count("kept").alias("stored_rows"), F.max(F.col("sent").isNotNull()).alias("expected"),
        F.max(~F.col("sent").eqNullSafe(F.col("kept"))).alias("differs"))
    problem = (F.when(~F.col("expected"), "unexpected").when(F.col("stored_rows") == 0, "missing")
               .when(F.col("differs"), "altered").when(F.col("stored_rows") > 1, "repeated"))
    return found.select(*keys, problem.alias("problem"), "stored_rows").where(F.col("problem").isNotNull())


def repaired(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Exactly one stored row for each message that should be stored, as the message has it.

    A row keeps the smallest ``local_id`` that names its message; restored ones
    get new ids above all there are. ``change`` is ``kept`` when the row with that
    id was right, else ``corrected``, or ``restored`` when there was none. Other
    rows are dropped.
    """
    keys = list(MESSAGE_ID)
    messages = expected.dropDuplicates(keys).select(
        *keys, F.struct(*[F.col(field).alias(c) for c, field in COPIED.items()]).alias("sent"))
    first = stored.groupBy(*keys).agg(F.min("local_id").alias("local_id"), F.min_by(F.struct(*COPIED), "local_id").alias("kept"))
    top = stored.agg(F.max("local_id")).first()[0] or 0
    change = (F.when(F.col("local_id").isNull(), "restored").when(F.col("sent").eqNullSafe(F.col("kept")), "kept")
              .otherwise("corrected"))
    return messages.join(first, keys, "left").select(
        F.coalesce("local_id", F.monotonically_increasing_id() + (top + 1)).alias("local_id"), *keys, "sent.*", change.alias("change"))


def clean_posts(stored: DataFrame, posts: DataFrame) -> DataFrame:
    """One row per stored post: its latest values, its community, and the number of stored copies.

    The writer stored the filtered topic's name for some rows instead of the
    community. The archive's current post gives the community, else the latest
    stored row that has one.
    """
    latest = ["title", "selftext", "num_comments", "ups", "downs"]
    named = F.when(F.col("subreddit") != FILTERED_TOPIC, F.col("local_id"))
    merged = stored.where(F.col("reddit_id").isNotNull()).groupBy("reddit_id").agg(
        F.max_by(F.struct(*latest), "local_id").alias("r"), F.max_by("subreddit", named).alias("named"),
        F.count(F.lit(1)).alias("copies"))
    known = posts.select(F.col("id").alias("reddit_id"), "subreddit")
    return merged.join(known, "reddit_id", "left").select(
        "reddit_id", "r.title", "r.selftext", F.coalesce("subreddit", "named").alias("subreddit"),
        "r.num_comments", "r.ups", "r.downs", "copies")
