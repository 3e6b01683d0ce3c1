"""Post and comment shaping: current posts, canonical fields, nested comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.payload import epoch_to_timestamp, fill_deleted


def current_posts(archive: DataFrame) -> DataFrame:
    """One row per post id: the row of its latest fetch.

    ``row_number() = 1`` over ``id`` lets Spark insert a partial window-group
    limit before the shuffle, so each map task sends at most one row per id.
    Rows equal in ``id`` and ``fetched_at`` are copies, so ties are harmless.
    """
    w = Window.partitionBy("id").orderBy(F.col("fetched_at").desc())
    return (archive.withColumn("__latest", F.row_number().over(w))
            .where(F.col("__latest") == 1).drop("__latest"))


def normalize_posts(archive: DataFrame, keep_fetched_at: bool = True) -> DataFrame:
    """Canonical post fields from archive rows.

    ``authorName`` is the author or ``Deleted``; ``created_utc`` becomes the
    instant of its epoch seconds. Everything else is copied unchanged.
    """
    cols = []
    for name in schemas.POST_FIELDS:
        if name == "authorName":
            cols.append(fill_deleted(F.col("author")).alias("authorName"))
        elif name == "created_utc":
            cols.append(epoch_to_timestamp(F.col("created_utc")).alias("created_utc"))
        else:
            cols.append(F.col(name))
    if keep_fetched_at:
        cols.append(F.col("fetched_at"))
    return archive.select(*cols)


def normalize_comments(comments: DataFrame) -> DataFrame:
    """Canonical comments without load-more placeholders.

    A null or empty body and a null author become ``Deleted``; ``[deleted]``
    and ``[removed]`` bodies stay as written. Replies are not traversed.
    """
    return (comments.where(~F.col("is_more"))
            .select("post_id", "position",
                    fill_deleted(F.col("body"), empty_too=True).alias("body"),
                    "score",
                    epoch_to_timestamp(F.col("created_utc")).alias("created_utc"),
                    "id", "permalink", "ups", "downs",
                    fill_deleted(F.col("author")).alias("author")))


def distinct_comments(comments: DataFrame) -> DataFrame:
    """One row per comment id; rows equal in id are copies."""
    return comments.dropDuplicates(["id"])


def nest_comments(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Attach each post's comments, ordered by position then id, as an array.

    ``comments`` are canonical comments with ``post_id`` and ``position``.
    A post without comments gets an empty array; comments of unknown posts
    are dropped by the left join.
    """
    fields = [f.name for f in schemas.CANONICAL_COMMENT.fields]
    per_post = (comments
                .groupBy("post_id")
                .agg(F.sort_array(F.collect_list(F.struct("position", "id", *[
                    F.col(c).alias(f"c_{c}") for c in fields]))).alias("__c")))
    per_post = per_post.select(
        F.col("post_id").alias("id"),
        F.transform("__c", lambda c: F.struct(*[c[f"c_{f}"].alias(f) for f in fields])).alias("comments"))
    empty = F.array().cast(schemas.T.ArrayType(schemas.CANONICAL_COMMENT))
    return (posts.join(per_post, "id", "left")
            .withColumn("comments", F.coalesce(F.col("comments"), empty))
            .select(*posts.columns, "comments"))
