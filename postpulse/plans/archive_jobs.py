"""Batch jobs over the post archive: shaping, ranking, filtering, sentiment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions import keywords as kw
from postpulse.functions.payload import serialize_posts, title_preview, utc_day_of_epoch
from postpulse.functions.sentiment import register_sentiment_function, with_sentiment
from postpulse.functions.text import lower_tokens
from postpulse.operators import activity, approx, ranking, terms
from postpulse.operators.engagement import engagement_totals
from postpulse.operators.posts import (distinct_comments, nest_comments, normalize_comments,
                                       normalize_posts)
from postpulse.plans.common import DUCKDB_SCORER_CTE, archive, current, engagement_sql, lexicon
from postpulse.sources.tables import read_table

BY_KEYWORD_DEFAULT = ("spark", "kafka", "python", "football", "space")


# -- shaping -----------------------------------------------------------------

def normalize_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived row projected to the canonical post fields plus ``fetched_at``."""
    return normalize_posts(archive(spark, data_dir))


def normalize_comments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-placeholder comment row with deleted bodies and authors filled."""
    return normalize_comments(read_table(spark, data_dir, "post_comments"))


def title_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 50 code points of each current post's title."""
    return current(spark, data_dir).select("id", title_preview(F.col("title")).alias("title_preview"))


def serialize_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current post as one JSON object with explicit nulls."""
    posts = normalize_posts(current(spark, data_dir), keep_fetched_at=False)
    return posts.select("id", serialize_posts(posts).alias("value"))


def posts_with_comments_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current posts with their top-level comments nested, written as one table.

    Comments are deduplicated by id, placeholders dropped, and ordered by
    position then id. The nested table is written to ``out_dir`` (a fresh
    folder under the session's work folder by default) and read back.
    """
    from postpulse.session import run_dir
    posts = normalize_posts(current(spark, data_dir), keep_fetched_at=False)
    comments = normalize_comments(distinct_comments(read_table(spark, data_dir, "post_comments")))
    nested = nest_comments(posts, comments)
    target = out_dir or run_dir(spark, "posts_with_comments")
    nested.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# -- ranking -----------------------------------------------------------------

def rank_job(sort: str):
    def job(spark: SparkSession, data_dir: str, n: int = 0, as_of=None) -> DataFrame:
        arch = archive(spark, data_dir)
        posts = ranking_input(arch)
        if sort == "rising" and as_of is None:
            as_of = ranking.default_as_of(arch)
        elif as_of is not None and not hasattr(as_of, "_jc"):
            as_of = F.lit(as_of).cast("timestamp")
        return ranking.rank_posts(posts, sort, n, as_of)
    job.__name__ = f"rank_{sort}_job"
    job.__doc__ = f"Current posts of each community ranked by the {sort} order; N <= 0 keeps all."
    return job


def ranking_input(arch: DataFrame) -> DataFrame:
    cols = ["id", "subreddit", "score", "created_utc", "ups", "downs"]
    from postpulse.operators.posts import current_posts
    return current_posts(arch.select(*cols, "fetched_at")).select(*cols)


rank_top_job = rank_job("top")
rank_hot_job = rank_job("hot")
rank_new_job = rank_job("new")
rank_controversial_job = rank_job("controversial")
rank_rising_job = rank_job("rising")


def listing_snapshot_job(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """First ``n`` posts of every community under each of the five sorts, as one table.

    The five keys are stacked as rows and ranked in one window over
    ``(subreddit, sort)``, so the archive is shuffled once for all sorts.
    """
    arch = archive(spark, data_dir)
    stacked = ranking.stack_sort_keys(ranking_input(arch), ranking.SORTS, ranking.default_as_of(arch))
    ranked = ranking.rank_within(stacked, ["subreddit", "sort"], ranking.sort_order(), n)
    return ranked.select("subreddit", "sort", "rank", "id")


def top_posts_per_day_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Highest-scoring current posts of each UTC day of creation, across communities."""
    from postpulse.functions.payload import utc_day_of_epoch
    posts = (current(spark, data_dir).where(F.col("created_utc").isNotNull())
             .withColumn("day", utc_day_of_epoch(F.col("created_utc"))))
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    return ranking.rank_within(posts, ["day"], order, k).select("day", "rank", "id", "subreddit", "score")


# -- keywords ----------------------------------------------------------------

def filter_keywords_job(spark: SparkSession, data_dir: str,
                        keywords: Sequence[str] = kw.DEFAULT_KEYWORDS) -> DataFrame:
    """Current posts whose title matches any keyword (case-sensitive, unanchored)."""
    return kw.filter_keywords(current(spark, data_dir), keywords).select("id", "subreddit", "title")


def keyword_match_rate_job(spark: SparkSession, data_dir: str,
                           keywords: Sequence[str] = kw.DEFAULT_KEYWORDS) -> DataFrame:
    """Per community: current posts, those passing the keyword filter, and the share."""
    hit = F.coalesce(kw.title_matches(F.col("title"), list(keywords)), F.lit(False))
    agg = current(spark, data_dir).groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("posts"), F.count(F.when(hit, F.lit(1))).alias("matching"))
    return agg.withColumn("match_share", F.col("matching") / F.col("posts"))


# -- sentiment ---------------------------------------------------------------

def score_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound sentiment score of each current post's title."""
    posts = current(spark, data_dir).select("id", "title")
    scored = with_sentiment(posts, lexicon(spark, data_dir), compound_col="compound")
    return scored.select("id", "compound")


def label_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment label of each current post's title."""
    posts = current(spark, data_dir).select("id", "title")
    return with_sentiment(posts, lexicon(spark, data_dir)).select("id", "sentiment")


def sentiment_sql_function_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels computed by the SQL function ``sentiment(text)`` from a SQL query."""
    register_sentiment_function(spark, lexicon(spark, data_dir))
    current(spark, data_dir).select("id", "title").createOrReplaceTempView("current_posts")
    return spark.sql("SELECT id, sentiment(title) AS sentiment FROM current_posts")


def keyword_sentiment_report_job(spark: SparkSession, data_dir: str,
                                 keywords: Sequence[str] = kw.DEFAULT_KEYWORDS) -> DataFrame:
    """Posts and engagement per sentiment label over current posts matching the keywords."""
    posts = kw.filter_keywords(current(spark, data_dir), keywords) \
        .select("title", "ups", "downs", "num_comments")
    return engagement_totals(with_sentiment(posts, lexicon(spark, data_dir)))


def sentiment_totals_by_subreddit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and engagement per community and sentiment label."""
    posts = current(spark, data_dir).select("subreddit", "title", "ups", "downs", "num_comments")
    return engagement_totals(with_sentiment(posts, lexicon(spark, data_dir)), ["subreddit"])


def sentiment_totals_by_keyword_job(spark: SparkSession, data_dir: str,
                                    keywords: Sequence[str] = BY_KEYWORD_DEFAULT) -> DataFrame:
    """Per keyword separately: matching current posts and engagement per label.

    Each title is scored once; the keyword memberships become an array of
    matching keywords that is exploded, so a post counts under every keyword
    it matches.
    """
    words = kw.distinct_keywords(keywords)
    posts = current(spark, data_dir).select("title", "ups", "downs", "num_comments")
    labelled = with_sentiment(posts, lexicon(spark, data_dir))
    hits = F.array(*[F.when(kw.title_matches(F.col("title"), [w]), F.lit(w)) for w in words])
    exploded = labelled.withColumn("keyword", F.explode(F.array_compact(hits)))
    return engagement_totals(exploded, ["keyword"])


def lexicon_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community: title tokens, those the lexicon knows, and the share."""
    lex = lexicon(spark, data_dir)
    posts = current(spark, data_dir).select("subreddit", lower_tokens("title").alias("tk"))
    if lex.table is not None:
        # A lexicon too large to inline: count known tokens through a join.
        words = read_table(spark, data_dir, "lexicon").select(F.lower("word").alias("term")).distinct()
        toks = posts.select("subreddit", F.explode("tk").alias("term"))
        known_per = toks.join(words, "term", "left_semi").groupBy("subreddit").agg(
            F.count(F.lit(1)).alias("known_count"))
        totals = posts.groupBy("subreddit").agg(F.sum(F.size("tk")).cast("long").alias("token_count"))
        agg = totals.join(known_per, "subreddit", "left").select(
            "subreddit", "token_count", F.coalesce("known_count", F.lit(0)).cast("long").alias("known_count"))
        return agg.withColumn("known_share", F.when(F.col("token_count") > 0,
                                                    F.col("known_count") / F.col("token_count")))

    per_post = posts.select(
        "subreddit", F.size("tk").alias("n"),
        F.size(F.expr(f"filter(tk, t -> {lex.known_sql('t')})")).alias("k"))
    agg = per_post.groupBy("subreddit").agg(
        F.sum("n").cast("long").alias("token_count"), F.sum("k").cast("long").alias("known_count"))
    return agg.withColumn("known_share", F.when(F.col("token_count") > 0,
                                                F.col("known_count") / F.col("token_count")))


def sentiment_vs_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion table of human rating labels against predicted title labels."""
    posts = with_sentiment(current(spark, data_dir).select("id", "title"), lexicon(spark, data_dir))
    posts = posts.where(F.col("title").isNotNull()).select(F.col("id").alias("post_id"), "sentiment")
    ratings = read_table(spark, data_dir, "title_ratings").select("post_id", "label")
    return (ratings.join(posts, "post_id")
            .groupBy(F.col("label").alias("rated"), F.col("sentiment").alias("predicted"))
            .agg(F.count(F.lit(1)).alias("ratings")))


def comment_sentiment_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post and label of the comment body: comments and their votes."""
    comments = normalize_comments(distinct_comments(read_table(spark, data_dir, "post_comments")))
    labelled = with_sentiment(comments.select("post_id", "body", "ups", "downs"),
                              lexicon(spark, data_dir), text_col="body")
    out = engagement_totals(labelled, ["post_id"], with_comments=False, text_col="body")
    return out.withColumnRenamed("sentiment_count", "comment_count")


def author_sentiment_profile_job(spark: SparkSession, data_dir: str, min_posts: int = 3) -> DataFrame:
    """Per author with at least ``min_posts`` labelled current posts: posts per label and share.

    A missing author is ``Deleted``, as in the canonical post. One
    aggregation gives the per-label counts as columns, so a prolific author
    is reduced on the map side like any other key.
    """
    from postpulse.functions.payload import fill_deleted
    posts = current(spark, data_dir).where(F.col("title").isNotNull()).select(
        fill_deleted(F.col("author")).alias("authorName"), "title")
    labelled = with_sentiment(posts, lexicon(spark, data_dir))
    agg = labelled.groupBy("authorName").agg(
        F.count(F.lit(1)).alias("posts"),
        *[F.count(F.when(F.col("sentiment") == lab, F.lit(1))).alias(lab) for lab in ("good", "neutral", "bad")])
    agg = agg.where(F.col("posts") >= min_posts)
    return agg.select("authorName", "posts", "good", "neutral", "bad",
                      *[(F.col(lab) / F.col("posts")).alias(f"{lab}_share") for lab in ("good", "neutral", "bad")])


def sentiment_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community and day, the share of good titles and its change since the last active day."""
    posts = current(spark, data_dir).where(F.col("title").isNotNull() & F.col("created_utc").isNotNull())
    labelled = with_sentiment(posts.select("subreddit", "created_utc", "title"), lexicon(spark, data_dir))
    days = labelled.groupBy("subreddit", utc_day_of_epoch(F.col("created_utc")).alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), F.avg((F.col("sentiment") == "good").cast("double")).alias("good_share"))
    before = F.lag("good_share").over(Window.partitionBy("subreddit").orderBy("day"))
    return days.withColumn("change", F.col("good_share") - before)


# -- terms and sketches ------------------------------------------------------

def suggest_related_keywords_job(spark: SparkSession, data_dir: str,
                                 keywords: Sequence[str] = kw.DEFAULT_KEYWORDS, k: int = 20) -> DataFrame:
    """Title words that set posts matching the keywords apart, as suggestions for further keywords."""
    kw.check_keywords(spark, keywords)
    return terms.related_terms(current(spark, data_dir).select("title"), keywords, k)


def top_title_terms_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent lower-cased title tokens of each community."""
    return terms.top_terms(current(spark, data_dir).select("subreddit", "title"), k)


def heavy_hitter_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent title terms of each community from a bounded-memory sketch."""
    return terms.heavy_hitters(current(spark, data_dir).select("subreddit", "title"))


def approx_distinct_authors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct non-null authors per community over every archived row."""
    return approx.approx_distinct(archive(spark, data_dir), "subreddit", "author", "approx_authors")


def approx_score_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current post scores per community."""
    return approx.approx_percentiles(current(spark, data_dir), "subreddit", F.col("score"),
                                     [0.5, 0.9, 0.99], ["p50", "p90", "p99"], "posts")


# -- activity ----------------------------------------------------------------

def daily_subreddit_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community and UTC day of creation: posts, score, comments, distinct authors."""
    return activity.daily_activity(current(spark, data_dir))


def author_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: current posts, communities and total score."""
    return activity.author_activity(current(spark, data_dir))


def vote_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ups and comment growth between first and last fetch, for posts fetched twice or more."""
    return activity.vote_growth(archive(spark, data_dir))


def comment_count_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported comment counts of current posts against comments present."""
    return activity.comment_reconciliation(current(spark, data_dir),
                                           read_table(spark, data_dir, "post_comments"))


# -- reference SQL (DuckDB) for checking results -----------------------------

CURRENT_POSTS_SQL = """WITH cur AS (SELECT * FROM post_archive
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)"""

NORMALIZED_POSTS_SQL = """SELECT title, selftext, url, score, coalesce(author, 'Deleted') AS authorName, id,
  to_timestamp(created_utc) AS created_utc, permalink, ups, downs, num_comments, subreddit, fetched_at
FROM post_archive"""

NORMALIZED_COMMENTS_SQL = """SELECT post_id, position,
  CASE WHEN body IS NULL OR body = '' THEN 'Deleted' ELSE body END AS body, score,
  to_timestamp(created_utc) AS created_utc, id, permalink, ups, downs,
  coalesce(author, 'Deleted') AS author
FROM post_comments WHERE NOT is_more"""

TOP_RANKS_SQL = CURRENT_POSTS_SQL + """
SELECT subreddit, id, CAST(row_number() OVER (PARTITION BY subreddit
  ORDER BY score DESC NULLS LAST, id ASC) AS INTEGER) AS rank FROM cur"""

NEW_RANKS_SQL = CURRENT_POSTS_SQL + """
SELECT subreddit, id, CAST(row_number() OVER (PARTITION BY subreddit
  ORDER BY created_utc DESC NULLS LAST, id ASC) AS INTEGER) AS rank FROM cur"""

HOT_RANKS_SQL = CURRENT_POSTS_SQL + """,
k AS (SELECT subreddit, id, round(sign(score) * log10(greatest(abs(score), 1))
  + created_utc / 45000.0, 7) AS hot FROM cur)
SELECT subreddit, id, CAST(row_number() OVER (PARTITION BY subreddit
  ORDER BY hot DESC NULLS LAST, id ASC) AS INTEGER) AS rank, hot FROM k"""

CONTROVERSIAL_RANKS_SQL = CURRENT_POSTS_SQL + """,
k AS (SELECT subreddit, id, CASE WHEN ups > 0 AND downs > 0
  THEN round(pow(CAST(ups + downs AS DOUBLE),
                 CAST(least(ups, downs) AS DOUBLE) / greatest(ups, downs)), 7)
  ELSE 0.0 END AS controversial FROM cur)
SELECT subreddit, id, CAST(row_number() OVER (PARTITION BY subreddit
  ORDER BY controversial DESC NULLS LAST, id ASC) AS INTEGER) AS rank, controversial FROM k"""

RISING_RANKS_SQL = CURRENT_POSTS_SQL + """,
a AS (SELECT *, (epoch((SELECT max(fetched_at) FROM post_archive)) - created_utc) / 3600.0 AS age FROM cur),
k AS (SELECT subreddit, id, round(score / greatest(age, 1.0), 7) AS rising FROM a
  WHERE age BETWEEN 0 AND 24)
SELECT subreddit, id, CAST(row_number() OVER (PARTITION BY subreddit
  ORDER BY rising DESC NULLS LAST, id ASC) AS INTEGER) AS rank, rising FROM k"""

TOP_POSTS_PER_DAY_SQL = CURRENT_POSTS_SQL + """,
d AS (SELECT CAST(to_timestamp(created_utc) AT TIME ZONE 'UTC' AS DATE) AS day, id, subreddit, score
  FROM cur WHERE created_utc IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC NULLS LAST, id ASC)
  AS INTEGER) AS rank FROM d)
SELECT day, rank, id, subreddit, score FROM r WHERE rank <= 10"""

TITLE_PREVIEW_SQL = CURRENT_POSTS_SQL + """
SELECT id, substring(title, 1, 50) AS title_preview FROM cur"""

KEYWORD_MATCHES_SQL = CURRENT_POSTS_SQL + """
SELECT id, subreddit, title FROM cur WHERE regexp_matches(title, '(spark)|(kafka)')"""

KEYWORD_MATCH_RATE_SQL = CURRENT_POSTS_SQL + """
SELECT subreddit, count(*) AS posts,
  count(*) FILTER (WHERE regexp_matches(title, '(spark)|(kafka)')) AS matching,
  count(*) FILTER (WHERE regexp_matches(title, '(spark)|(kafka)')) / count(*) AS match_share
FROM cur GROUP BY subreddit"""

DAILY_ACTIVITY_SQL = CURRENT_POSTS_SQL + """
SELECT subreddit, CAST(to_timestamp(created_utc) AT TIME ZONE 'UTC' AS DATE) AS day,
  count(*) AS posts, CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score,
  CAST(coalesce(sum(num_comments), 0) AS BIGINT) AS total_comments,
  count(DISTINCT author) AS authors
FROM cur WHERE created_utc IS NOT NULL GROUP BY 1, 2"""

AUTHOR_ACTIVITY_SQL = CURRENT_POSTS_SQL + """
SELECT coalesce(author, 'Deleted') AS authorName, count(*) AS posts,
  count(DISTINCT subreddit) AS communities, CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score
FROM cur GROUP BY 1"""

VOTE_GROWTH_SQL = """WITH f AS (SELECT DISTINCT id, fetched_at, subreddit, ups, num_comments FROM post_archive),
g AS (SELECT id, count(*) AS fetches, min(fetched_at) AS first_fetched_at,
  max(fetched_at) AS last_fetched_at FROM f GROUP BY id HAVING count(*) >= 2)
SELECT g.id, l.subreddit, g.fetches, g.first_fetched_at, g.last_fetched_at,
  CAST(l.ups - s.ups AS INTEGER) AS ups_growth,
  CAST(l.num_comments - s.num_comments AS INTEGER) AS comments_growth
FROM g JOIN f s ON s.id = g.id AND s.fetched_at = g.first_fetched_at
JOIN f l ON l.id = g.id AND l.fetched_at = g.last_fetched_at"""

COMMENT_RECONCILIATION_SQL = CURRENT_POSTS_SQL + """,
c AS (SELECT DISTINCT id, post_id, is_more FROM post_comments),
p AS (SELECT post_id, count(*) FILTER (WHERE NOT is_more) AS present,
  count(*) FILTER (WHERE is_more) AS ph FROM c GROUP BY post_id)
SELECT cur.id, cur.num_comments, coalesce(p.present, 0) AS comments_present,
  coalesce(p.ph, 0) AS placeholders,
  CAST(cur.num_comments AS BIGINT) - coalesce(p.present, 0) AS difference
FROM cur LEFT JOIN p ON p.post_id = cur.id"""

TITLE_TERMS_SQL = CURRENT_POSTS_SQL + """,
t AS (SELECT subreddit, lower(x) AS term FROM (SELECT subreddit,
  unnest(list_filter(list_transform(string_split_regex(title, '\\s+'),
    lambda w: regexp_replace(w, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')), lambda w: length(w) >= 2)) AS x
  FROM cur WHERE title IS NOT NULL)),
c AS (SELECT subreddit, term, count(*) AS occurrences FROM t GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY subreddit ORDER BY occurrences DESC, term ASC)
  AS INTEGER) AS rank FROM c)
SELECT subreddit, rank, term, occurrences FROM r WHERE rank <= 10"""

LEXICON_COVERAGE_SQL = CURRENT_POSTS_SQL + """,
t AS (SELECT subreddit, lower(x) AS term FROM (SELECT subreddit,
  unnest(list_filter(list_transform(string_split_regex(title, '\\s+'),
    lambda w: regexp_replace(w, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')), lambda w: length(w) >= 2)) AS x
  FROM cur WHERE title IS NOT NULL)),
s AS (SELECT DISTINCT subreddit FROM cur),
k AS (SELECT subreddit, count(*) AS n,
  count(*) FILTER (WHERE term IN (SELECT lower(word) FROM lexicon)) AS known FROM t GROUP BY 1)
SELECT s.subreddit, coalesce(k.n, 0) AS token_count, coalesce(k.known, 0) AS known_count,
  CASE WHEN coalesce(k.n, 0) > 0 THEN k.known / k.n END AS known_share
FROM s LEFT JOIN k ON k.subreddit = s.subreddit"""

_SCORED_CURRENT = (CURRENT_POSTS_SQL + ",\nk AS (SELECT id AS key, * FROM cur),\n"
                   "src AS (SELECT key, title AS text FROM k),\n" + DUCKDB_SCORER_CTE)

COMPOUND_SCORES_SQL = _SCORED_CURRENT + "\nSELECT key AS id, compound FROM labelled"

TITLE_LABELS_SQL = _SCORED_CURRENT + "\nSELECT key AS id, sentiment FROM labelled"

KEYWORD_SENTIMENT_SQL = (CURRENT_POSTS_SQL + ",\nk AS (SELECT id AS key, * FROM cur "
                         "WHERE regexp_matches(title, '(spark)|(kafka)')),\n"
                         "src AS (SELECT key, title AS text FROM k),\n" + DUCKDB_SCORER_CTE + "\n"
                         + engagement_sql("", "k"))

SUBREDDIT_SENTIMENT_SQL = _SCORED_CURRENT + "\n" + engagement_sql("p.subreddit", "k")

PER_KEYWORD_SENTIMENT_SQL = _SCORED_CURRENT + """
SELECT w.keyword, l.sentiment, count(*) AS sentiment_count,
  CAST(coalesce(sum(p.ups), 0) AS BIGINT) AS total_ups, CAST(coalesce(sum(p.downs), 0) AS BIGINT) AS total_downs,
  CAST(coalesce(sum(p.num_comments), 0) AS BIGINT) AS total_num_comments
FROM k p JOIN labelled l ON l.key = p.key
JOIN (SELECT unnest(['spark', 'kafka', 'python', 'football', 'space']) AS keyword) w
  ON regexp_matches(p.title, '(' || w.keyword || ')')
WHERE l.sentiment IS NOT NULL GROUP BY 1, 2"""

COMMENT_SENTIMENT_SQL = """WITH c AS (SELECT DISTINCT * FROM post_comments WHERE NOT is_more),
k AS (SELECT id AS key, post_id, ups, downs,
  CASE WHEN body IS NULL OR body = '' THEN 'Deleted' ELSE body END AS body FROM c),
src AS (SELECT key, body AS text FROM k),
""" + DUCKDB_SCORER_CTE + """
SELECT p.post_id, l.sentiment, count(*) AS comment_count, CAST(coalesce(sum(p.ups), 0) AS BIGINT) AS total_ups,
  CAST(coalesce(sum(p.downs), 0) AS BIGINT) AS total_downs
FROM k p JOIN labelled l ON l.key = p.key WHERE l.sentiment IS NOT NULL GROUP BY 1, 2"""

RATINGS_CONFUSION_SQL = _SCORED_CURRENT + """
SELECT r.label AS rated, l.sentiment AS predicted, count(*) AS ratings
FROM title_ratings r JOIN labelled l ON l.key = r.post_id WHERE l.sentiment IS NOT NULL GROUP BY 1, 2"""

AUTHOR_PROFILE_SQL = (CURRENT_POSTS_SQL + ",\nk AS (SELECT id AS key, coalesce(author, 'Deleted') AS authorName, "
                      "title FROM cur WHERE title IS NOT NULL),\nsrc AS (SELECT key, title AS text FROM k),\n"
                      + DUCKDB_SCORER_CTE + """,
c AS (SELECT p.authorName, count(*) AS posts,
  count(*) FILTER (WHERE l.sentiment = 'good') AS good,
  count(*) FILTER (WHERE l.sentiment = 'neutral') AS neutral,
  count(*) FILTER (WHERE l.sentiment = 'bad') AS bad
  FROM k p JOIN labelled l ON l.key = p.key GROUP BY 1 HAVING count(*) >= 3)
SELECT authorName, posts, good, neutral, bad, good / posts AS good_share, neutral / posts AS neutral_share,
  bad / posts AS bad_share FROM c""")

SENTIMENT_DRIFT_SQL = _SCORED_CURRENT + """,
d AS (SELECT k.subreddit, CAST(to_timestamp(k.created_utc) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS posts,
  count(*) FILTER (WHERE l.sentiment = 'good') / count(*) AS good_share
  FROM k JOIN labelled l ON l.key = k.key WHERE l.sentiment IS NOT NULL AND k.created_utc IS NOT NULL GROUP BY 1, 2)
SELECT subreddit, day, posts, good_share,
  good_share - lag(good_share) OVER (PARTITION BY subreddit ORDER BY day) AS change FROM d"""

RELATED_TERMS_SQL = CURRENT_POSTS_SQL + """,
t AS (SELECT id, regexp_matches(title, '(spark)|(kafka)') AS hit, string_split_regex(title, '[ \\t\\n\\v\\f\\r]+') AS words
  FROM cur WHERE title IS NOT NULL),
w AS (SELECT DISTINCT id, hit, lower(x) AS term FROM (SELECT id, hit, unnest(list_filter(list_transform(words,
    lambda w: regexp_replace(w, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')), lambda w: length(w) >= 2)) AS x FROM t)),
c AS (SELECT term, count(*) FILTER (WHERE hit) AS matching_posts, count(*) FILTER (WHERE NOT hit) AS other_posts
  FROM w WHERE NOT regexp_matches(term, '(spark)|(kafka)') GROUP BY 1),
l AS (SELECT *, round(matching_posts / greatest(1, (SELECT count(*) FROM t WHERE hit))
  - other_posts / greatest(1, (SELECT count(*) FROM t WHERE NOT hit)), 7) AS lift FROM c)
SELECT row_number() OVER (ORDER BY lift DESC, term) AS rank, term, matching_posts, other_posts, lift
FROM l WHERE lift > 0 ORDER BY lift DESC, term LIMIT 20"""

LISTING_SNAPSHOT_SQL = CURRENT_POSTS_SQL + """,
k AS (SELECT subreddit, id, score, created_utc, ups, downs FROM cur),
keys AS (
  SELECT subreddit, id, 'top' AS sort, CAST(score AS DOUBLE) AS key FROM k
  UNION ALL SELECT subreddit, id, 'new', created_utc FROM k
  UNION ALL SELECT subreddit, id, 'hot',
    round(sign(score) * log10(greatest(abs(score), 1)) + created_utc / 45000.0, 7) FROM k
  UNION ALL SELECT subreddit, id, 'controversial', CASE WHEN ups > 0 AND downs > 0
    THEN round(pow(CAST(ups + downs AS DOUBLE), CAST(least(ups, downs) AS DOUBLE) / greatest(ups, downs)), 7)
    ELSE 0.0 END FROM k
  UNION ALL SELECT subreddit, id, 'rising', round(score / greatest(age, 1.0), 7)
    FROM (SELECT *, (epoch((SELECT max(fetched_at) FROM post_archive)) - created_utc) / 3600.0 AS age FROM k)
    WHERE age BETWEEN 0 AND 24),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY subreddit, sort ORDER BY key DESC NULLS LAST, id ASC)
  AS INTEGER) AS rank FROM keys)
SELECT subreddit, sort, rank, id FROM r WHERE rank <= 25"""
