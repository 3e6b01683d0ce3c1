"""Title term statistics per community: exact top terms and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.keywords import title_matches
from postpulse.functions.text import lower_tokens
from postpulse.operators.ranking import rank_within


def term_counts(posts: DataFrame, group: str = "subreddit") -> DataFrame:
    """Occurrences of each lower-cased title token per group.

    Tokens are exploded row-locally and counted with a partial aggregation,
    so a hot community is pre-reduced on every map task.
    """
    return (posts.select(group, F.explode(lower_tokens("title")).alias("term"))
            .groupBy(group, "term").agg(F.count(F.lit(1)).alias("occurrences")))


def top_terms(posts: DataFrame, k: int = 10, group: str = "subreddit") -> DataFrame:
    """The ``k`` most frequent terms per group; ties by term in code-point order."""
    counts = term_counts(posts, group)
    # Spark orders strings by UTF-8 bytes, which is code-point order.
    order = [F.col("occurrences").desc(), F.col("term").asc()]
    return rank_within(counts, [group], order, k).select(group, "rank", "term", "occurrences")


def related_terms(posts: DataFrame, keywords: Sequence[str], k: int = 20) -> DataFrame:
    """The ``k`` title terms that set posts matching the keywords apart from all others.

    ``lift`` is the share of matching titles with the term minus the share of
    other titles with it. Terms that the keywords match themselves are left out.
    """
    titles = posts.where(F.col("title").isNotNull()).select(
        title_matches(F.col("title"), keywords).alias("hit"), F.array_distinct(lower_tokens("title")).alias("terms"))
    matching, others = titles.agg(F.count_if("hit"), F.count_if(~F.col("hit"))).first()
    counts = (titles.select("hit", F.explode("terms").alias("term")).where(~title_matches(F.col("term"), keywords))
              .groupBy("term").agg(F.count_if("hit").alias("matching_posts"), F.count_if(~F.col("hit")).alias("other_posts")))
    lift = F.round(F.col("matching_posts") / F.lit(max(1, matching)) - F.col("other_posts") / F.lit(max(1, others)), 7)
    order = [F.desc("lift"), F.asc("term")]
    best = counts.withColumn("lift", lift).where(F.col("lift") > 0).orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "term", "matching_posts", "other_posts", "lift")


def heavy_hitters(posts: DataFrame, report_above: float = 0.015, max_items: int = 4096,
                  candidates: int = 200, group: str = "subreddit") -> DataFrame:
    """Frequent title terms per group from a bounded-memory frequent-items sketch.

    ``approx_top_k`` keeps at most ``max_items`` counters per group and is
    merged partial-then-final, so memory is fixed per group however many
    tokens it has, and a hot group is pre-reduced on every map task. With
    ``max_items = 4096`` a count is off by well under 0.1% of the group's
    token total ``T``. Terms whose estimate exceeds ``report_above * T`` are
    reported; at most ``1 / report_above`` terms can, so ``candidates``
    covers them all.
    """
    tokens = posts.select(group, F.explode(lower_tokens("title")).alias("term"))
    sketch = tokens.groupBy(group).agg(
        F.count(F.lit(1)).alias("__total"),
        F.expr(f"approx_top_k(term, {int(candidates)}, {int(max_items)})").alias("__top"))
    items = sketch.select(group, "__total", F.explode("__top").alias("__it"))
    return (items.where(F.col("__it.count") > F.lit(report_above) * F.col("__total"))
            .select(group, F.col("__it.item").alias("term"),
                    F.col("__it.count").cast("long").alias("est_count")))
