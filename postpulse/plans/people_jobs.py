"""Batch jobs about people: shared audiences, influence, human raters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import people
from postpulse.operators.ratings import agreement_per_rater
from postpulse.plans.archive_jobs import CURRENT_POSTS_SQL
from postpulse.plans.common import current
from postpulse.sources.tables import read_table


def community_audience_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people every two communities share."""
    posts = current(spark, data_dir).select("id", "subreddit", "author")
    return people.audience_overlap(people.participants(posts, read_table(spark, data_dir, "post_comments")))


def author_influence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """People ranked by the attention that people with attention give them."""
    posts = current(spark, data_dir).select("id", "author")
    return people.influence(posts, read_table(spark, data_dir, "post_comments"))


def rating_agreement_per_rater_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each rater agrees with the majority label of the post."""
    return agreement_per_rater(read_table(spark, data_dir, "title_ratings"))


# -- reference SQL (DuckDB) for checking results -----------------------------

AUDIENCE_OVERLAP_SQL = CURRENT_POSTS_SQL + """,
p AS (SELECT author, subreddit FROM cur WHERE author IS NOT NULL
  UNION SELECT c.author, cur.subreddit FROM post_comments c JOIN cur ON cur.id = c.post_id
  WHERE NOT c.is_more AND c.author IS NOT NULL),
n AS (SELECT subreddit, count(*) AS size FROM p GROUP BY 1),
s AS (SELECT a.subreddit AS subreddit_a, b.subreddit AS subreddit_b, count(*) AS shared
  FROM p a JOIN p b ON a.author = b.author AND a.subreddit < b.subreddit GROUP BY 1, 2)
SELECT subreddit_a, subreddit_b, shared, x.size + y.size - shared AS either,
  shared / (x.size + y.size - shared) AS overlap
FROM s JOIN n x ON x.subreddit = subreddit_a JOIN n y ON y.subreddit = subreddit_b"""

RATER_AGREEMENT_SQL = """WITH c AS (SELECT post_id, label, count(*) AS n FROM title_ratings GROUP BY 1, 2),
m AS (SELECT post_id, label AS majority FROM c QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY n DESC,
  CASE label WHEN 'neutral' THEN 1 WHEN 'bad' THEN 2 WHEN 'good' THEN 3 ELSE 4 END, label) = 1)
SELECT rater, count(*) AS ratings, count(*) FILTER (WHERE label = majority) AS agreeing,
  count(*) FILTER (WHERE label = majority) / count(*) AS agreement
FROM title_ratings JOIN m USING (post_id) GROUP BY 1"""
