"""People across communities: shared audiences, and who draws attention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.session import work_dir

DAMPING = 0.85
#: Influence is settled once a step changes nobody's by more than this share.
SETTLED = 5e-4


def participants(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """``author, subreddit``: everyone who posted or commented in a community, once each.

    Deleted authors, placeholders and comments on unknown posts are left out.
    """
    said = comments.where(~F.col("is_more") & F.col("author").isNotNull()).select("post_id", "author").distinct()
    under = said.join(posts.select(F.col("id").alias("post_id"), "subreddit"), "post_id")
    return (posts.select("author", "subreddit").unionByName(under.select("author", "subreddit"))
            .where(F.col("author").isNotNull()).distinct())


def audience_overlap(people: DataFrame) -> DataFrame:
    """Communities that share people: ``subreddit_a, subreddit_b, shared, either, overlap``.

    People who take part in exactly the same communities are counted first, so
    each combination of communities is turned into pairs once.
    """
    sizes = people.groupBy("subreddit").agg(F.count(F.lit(1)).alias("size"))
    combined = (people.groupBy("author").agg(F.array_sort(F.collect_set("subreddit")).alias("all"))
                .where(F.size("all") > 1).groupBy("all").agg(F.count(F.lit(1)).alias("people")))
    pairs = (combined.select("people", "all", F.posexplode("all").alias("at", "subreddit_a"))
             .select("people", "subreddit_a", F.explode(F.expr("slice(all, at + 2, size(all))")).alias("subreddit_b"))
             .groupBy("subreddit_a", "subreddit_b").agg(F.sum("people").alias("shared")))
    sized = (pairs.join(sizes.select(F.col("subreddit").alias("subreddit_a"), F.col("size").alias("a")), "subreddit_a")
             .join(sizes.select(F.col("subreddit").alias("subreddit_b"), F.col("size").alias("b")), "subreddit_b"))
    either = F.col("a") + F.col("b") - F.col("shared")
    return sized.select("subreddit_a", "subreddit_b", "shared", either.alias("either"),
                        (F.col("shared") / either).alias("overlap"))


def influence(posts: DataFrame, comments: DataFrame, damping: float = DAMPING, settled: float = SETTLED) -> DataFrame:
    """``author, comments_received, influence`` of everyone who posts or comments.

    Each commenter hands their own influence on to the authors they comment on,
    in proportion to the comments. The influence of people who comment on
    nobody is spread over everyone, which only scales all values alike; so it
    is left out of the steps, and the result is scaled to the sum 1 at the end.
    Only people who receive comments change from step to step.
    """
    work_dir(posts.sparkSession)
    under = (comments.where(~F.col("is_more")).dropDuplicates(["id"]).select("post_id", F.col("author").alias("source"))
             .join(posts.select(F.col("id").alias("post_id"), F.col("author").alias("target")), "post_id"))
    people = (posts.select("author").union(under.select("source"))
              .where(F.col("author").isNotNull()).distinct())
    links = (under.where(F.col("source") != F.col("target")).groupBy("source", "target")
             .agg(F.count(F.lit(1)).alias("comments")))
    given = links.groupBy("source").agg(F.sum("comments").alias("given"))
    links = links.join(given, "source").withColumn("share", F.col("comments") / F.col("given")).checkpoint()
    now = links.groupBy("target").agg(F.sum("comments").alias("comments_received"), F.lit(1.0).alias("value"),
                                      F.lit(1.0).alias("change")).checkpoint()
    while (now.agg(F.max("change")).first()[0] or 0.0) > settled:
        handed = (links.select("source", "target", "share")
                  .join(now.select(F.col("target").alias("source"), "value"), "source", "left")
                  .groupBy("target").agg((1 + damping * F.sum(F.col("share") * F.coalesce("value", F.lit(1.0)))).alias("new")))
        now = (now.join(handed, "target")
               .select("target", "comments_received", F.col("new").alias("value"),
                       (F.abs(F.col("new") - F.col("value")) / F.col("new")).alias("change")).checkpoint())
    valued = people.join(now.withColumnRenamed("target", "author"), "author", "left").select(
        "author", F.coalesce("comments_received", F.lit(0)).cast("long").alias("comments_received"),
        F.coalesce("value", F.lit(1.0)).alias("value"))
    total = valued.agg(F.sum("value")).first()[0] or 1.0
    return valued.select("author", "comments_received", (F.col("value") / total).alias("influence"))
