"""Saved job requests: validation, and running every valid request at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.keywords import is_valid_regex, pattern_column
from postpulse.functions.sentiment import Lexicon, with_sentiment
from postpulse.operators.engagement import engagement_totals
from postpulse.operators.ranking import SORTS, sort_order, rank_within, stack_sort_keys
from postpulse.operators.sizing import broadcast_if_small
from postpulse.session import work_dir

DEFAULT_LIMIT = 100


def validate_requests(requests: DataFrame, communities: DataFrame) -> DataFrame:
    """``request_id, valid, problem``: the first problem that applies, in order.

    ``no_subreddits``, ``unknown_subreddit`` (a name not exactly a known
    community), ``unknown_sort`` (exact case), ``invalid_keyword`` (not a
    valid Java regular expression, checked in the executors' JVM).
    """
    known = broadcast_if_small(communities.select(F.col("subreddit").alias("__known")).distinct(), 100_000)
    names = requests.select("request_id", F.explode("subreddits").alias("__name"))
    unknown = (names.join(known, F.col("__name") == F.col("__known"), "left_anti")
               .select("request_id").distinct().withColumn("__unknown", F.lit(True)))
    checked = requests.join(unknown, "request_id", "left")
    bad_keyword = F.exists("keywords", lambda k: ~is_valid_regex(k) | k.isNull())
    problem = (F.when(F.size("subreddits") == 0, F.lit("no_subreddits"))
               .when(F.coalesce(F.col("__unknown"), F.lit(False)), F.lit("unknown_subreddit"))
               .when(~F.col("sort").isin(list(SORTS)) | F.col("sort").isNull(), F.lit("unknown_sort"))
               .when(bad_keyword, F.lit("invalid_keyword")))
    return checked.select("request_id", problem.isNull().alias("valid"), problem.alias("problem"))


def run_requests(requests: DataFrame, validation: DataFrame, posts: DataFrame, lexicon: Lexicon,
                 as_of=None) -> DataFrame:
    """Totals per request and label over its ranked, limited, keyword-filtered posts.

    Ranks depend only on the community and the sort, so all requests share
    them. Posts of the requested communities are labelled once, then stacked
    as one row per sort in use with that sort's key, and ranked in a single
    window over ``(subreddit, sort)``, only as deep as the largest limit (a
    partial top-N runs before the shuffle). A request without a limit keeps
    every post of its communities (for rising, every recent one) and needs
    no ranking. The limit applies before the keyword filter, whose pattern
    is a per-row column. Requests that agree on a community, sort, limit and
    pattern share one evaluation, and only its totals are joined to them.
    """
    valid = requests.join(validation.where("valid").select("request_id"), "request_id", "left_semi")
    limit = F.coalesce(F.col("post_limit"), F.lit(DEFAULT_LIMIT))
    req = valid.select("request_id", "sort", limit.alias("__limit"),
                       pattern_column(F.col("keywords")).alias("__pattern"),
                       F.explode(F.array_distinct("subreddits")).alias("subreddit"))
    req = broadcast_if_small(req, 1_000_000)
    plan = req.groupBy("sort").agg(F.max("__limit").alias("n"), F.min("__limit").alias("m")).collect()
    if not plan:
        empty = posts.select(F.lit(None).cast("long").alias("request_id"), "ups", "downs", "num_comments",
                             F.lit(None).cast("string").alias("sentiment")).where(F.lit(False))
        return engagement_totals(empty, ["request_id"])
    sorts = sorted(r["sort"] for r in plan)
    depth = max((r["n"] for r in plan if r["n"] > 0), default=1)
    listing = ["subreddit", "sort", "__limit", "__pattern"]
    listings = req.select(*listing).distinct()

    wanted = req.select("subreddit").distinct()
    base = with_sentiment(
        posts.join(broadcast_if_small(wanted, 1_000_000), "subreddit", "left_semi")
        .select("id", "subreddit", "score", "created_utc", "ups", "downs", "num_comments", "title"),
        lexicon)
    stacked = stack_sort_keys(base, sorts, as_of, keep=["title", "sentiment", "ups", "downs", "num_comments"])
    order = sort_order()
    limited = any(r["n"] > 0 for r in plan)
    unlimited = any(r["m"] <= 0 for r in plan)
    if limited and unlimited:
        # Both branches read the scored rows; write them rather than score twice.
        work_dir(posts.sparkSession)
        stacked = stacked.checkpoint()
    cols = [*listing, "title", "sentiment", "ups", "downs", "num_comments"]
    parts = []
    if limited:
        ranked = rank_within(stacked, ["subreddit", "sort"], order, depth)
        parts.append(ranked.join(listings.where(F.col("__limit") > 0), ["subreddit", "sort"])
                     .where(F.col("rank") <= F.col("__limit")).select(*cols))
    if unlimited:
        parts.append(stacked.join(listings.where(F.col("__limit") <= 0), ["subreddit", "sort"]).select(*cols))
    chosen = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    hits = chosen.where(F.col("title").isNotNull() & F.regexp(F.col("title"), F.col("__pattern")))
    totals = engagement_totals(hits, listing)
    sums = [c for c in totals.columns if c not in (*listing, "sentiment")]
    return (totals.join(req, listing).groupBy("request_id", "sentiment")
            .agg(*[F.sum(c).alias(c) for c in sums]))
