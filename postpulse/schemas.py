"""Declared schemas. Nothing in the library infers a schema from data."""

from __future__ import annotations

from pyspark.sql import types as T

# Message envelope, with the column names a message bus gives.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Canonical post: the eleven wire fields in wire order, then the community.
POST_FIELDS = ["title", "selftext", "url", "score", "authorName", "id", "created_utc",
               "permalink", "ups", "downs", "num_comments", "subreddit"]

CANONICAL_POST = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("authorName", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("created_utc", T.TimestampType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("ups", T.IntegerType()),
    T.StructField("downs", T.IntegerType()),
    T.StructField("num_comments", T.IntegerType()),
    T.StructField("subreddit", T.StringType()),
])

# Payload as parsed from JSON: created_utc is kept as a variant and decoded
# later, since it may be an integer epoch, a fractional epoch or ISO-8601 text.
PAYLOAD = T.StructType([
    f if f.name != "created_utc" else T.StructField("created_utc", T.VariantType())
    for f in CANONICAL_POST.fields
])

POST_ARCHIVE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("author", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("ups", T.IntegerType()),
    T.StructField("downs", T.IntegerType()),
    T.StructField("num_comments", T.IntegerType()),
    T.StructField("upvote_ratio", T.DoubleType()),
    T.StructField("over_18", T.BooleanType()),
    T.StructField("stickied", T.BooleanType()),
    T.StructField("link_flair_text", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

POST_COMMENTS = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("id", T.StringType()),
    T.StructField("is_more", T.BooleanType()),
    T.StructField("body", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("ups", T.IntegerType()),
    T.StructField("downs", T.IntegerType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("permalink", T.StringType()),
])

# Canonical comment, as nested under a post.
CANONICAL_COMMENT = T.StructType([
    T.StructField("body", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("created_utc", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("ups", T.IntegerType()),
    T.StructField("downs", T.IntegerType()),
    T.StructField("author", T.StringType()),
])

STORED_POST = T.StructType([
    T.StructField("local_id", T.LongType()),
    T.StructField("reddit_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("num_comments", T.IntegerType()),
    T.StructField("ups", T.IntegerType()),
    T.StructField("downs", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
])

# A staging table whose rows also name the message that they came from.
TRACED_POST = T.StructType([
    *STORED_POST.fields,
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

COMMUNITIES = T.StructType([
    T.StructField("subreddit", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("num_partitions", T.IntegerType()),
    T.StructField("subscribers", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("description", T.StringType()),
])

LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("kind", T.StringType()),
])

JOB_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("subreddits", T.ArrayType(T.StringType())),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("post_limit", T.IntegerType()),
    T.StructField("sort", T.StringType()),
    T.StructField("time_frame", T.IntegerType()),
    T.StructField("stream_interval", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

TITLE_RATINGS = T.StructType([
    T.StructField("rating_id", T.LongType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("rater", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("rated_at", T.TimestampType()),
])

TABLES = {
    "post_messages": ENVELOPE,
    "post_archive": POST_ARCHIVE,
    "post_comments": POST_COMMENTS,
    "stored_posts": STORED_POST,
    "traced_posts": TRACED_POST,
    "communities": COMMUNITIES,
    "lexicon": LEXICON,
    "job_requests": JOB_REQUESTS,
    "title_ratings": TITLE_RATINGS,
}
