"""Community, author and post activity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.payload import fill_deleted, utc_day_of_epoch


def daily_activity(posts: DataFrame) -> DataFrame:
    """Per community and UTC day of creation: posts, score, comments, distinct authors."""
    dated = (posts.where(F.col("created_utc").isNotNull())
             .withColumn("day", utc_day_of_epoch(F.col("created_utc"))))
    return dated.groupBy("subreddit", "day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.coalesce(F.sum("score"), F.lit(0)).cast("long").alias("total_score"),
        F.coalesce(F.sum("num_comments"), F.lit(0)).cast("long").alias("total_comments"),
        F.count_distinct("author").alias("authors"))


def author_activity(posts: DataFrame) -> DataFrame:
    """Per author name (a missing author is ``Deleted``): posts, communities, total score."""
    named = posts.withColumn("authorName", fill_deleted(F.col("author")))
    return named.groupBy("authorName").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("subreddit").alias("communities"),
        F.coalesce(F.sum("score"), F.lit(0)).cast("long").alias("total_score"))


def vote_growth(archive: DataFrame) -> DataFrame:
    """Growth of ups and comments between the first and last fetch of each post.

    A fetch is a distinct ``(id, fetched_at)``; copies of a fetch are equal
    rows, so they change neither the first nor the last values.
    """
    per_post = archive.groupBy("id").agg(
        F.max_by("subreddit", "fetched_at").alias("subreddit"),
        F.count_distinct("fetched_at").alias("fetches"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        (F.max_by("ups", "fetched_at") - F.min_by("ups", "fetched_at")).cast("int").alias("ups_growth"),
        (F.max_by("num_comments", "fetched_at") - F.min_by("num_comments", "fetched_at"))
        .cast("int").alias("comments_growth"))
    return per_post.where(F.col("fetches") >= 2)


def comment_reconciliation(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Reported comment count against distinct comments present, per post."""
    per_post = (comments.dropDuplicates(["id"])
                .groupBy(F.col("post_id").alias("id"))
                .agg(F.count(F.when(~F.col("is_more"), F.lit(1))).alias("comments_present"),
                     F.count(F.when(F.col("is_more"), F.lit(1))).alias("placeholders")))
    joined = posts.select("id", "num_comments").join(per_post, "id", "left")
    present = F.coalesce(F.col("comments_present"), F.lit(0)).cast("long")
    return joined.select(
        "id", "num_comments", present.alias("comments_present"),
        F.coalesce(F.col("placeholders"), F.lit(0)).cast("long").alias("placeholders"),
        (F.col("num_comments").cast("long") - present).alias("difference"))
