"""Batch jobs that compare the archive, the message table and the staging tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse import schemas
from postpulse.functions import keywords as kw
from postpulse.functions.payload import parse_posts, serialize_posts
from postpulse.operators import history, staged
from postpulse.operators.messages import with_matching_title
from postpulse.operators.posts import normalize_posts
from postpulse.plans.archive_jobs import CURRENT_POSTS_SQL
from postpulse.plans.common import DUCKDB_MESSAGES_CTE, DUCKDB_POSTS_CTE, archive, current
from postpulse.session import run_dir
from postpulse.sources.tables import read_if_present, read_table

PUBLISHED = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
])


def parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_posts(read_table(spark, data_dir, "post_messages"))


def build_post_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of every post with the time in which each was valid."""
    return history.post_versions(history.observations(archive(spark, data_dir), parsed_messages(spark, data_dir)))


def backfill_unpublished_posts_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the current posts whose id no message has, each on its community's topic.

    Messages go to one folder per topic under ``out_dir``. A run with the same
    ``out_dir`` adds only posts that are not there yet. Returns them parsed back.
    """
    path = f"{out_dir or run_dir(spark, 'backfill_unpublished_posts')}/topics"
    known = parsed_messages(spark, data_dir).select("id")
    before = read_if_present(spark, path, PUBLISHED)
    if before is not None:
        known = known.unionByName(before.select("id"))
    posts = normalize_posts(current(spark, data_dir), keep_fetched_at=False)
    missing = posts.join(known.where(F.col("id").isNotNull()).distinct(), "id", "left_anti")
    (missing.select("id", serialize_posts(missing).alias("value"), F.col("subreddit").alias("topic"))
     .write.mode("append").partitionBy("topic").parquet(path))
    published = read_if_present(spark, path, PUBLISHED)
    return parse_posts(published, keep=("topic",))


def filtered_messages(spark: SparkSession, data_dir: str, keywords: Sequence[str]) -> DataFrame:
    return parse_posts(with_matching_title(read_table(spark, data_dir, "post_messages"), keywords))


def audit_stored_messages_job(spark: SparkSession, data_dir: str,
                              keywords: Sequence[str] = kw.DEFAULT_KEYWORDS) -> DataFrame:
    """Filtered messages that were lost, stored twice or changed, and stored rows that should not be there."""
    return staged.audit_stored(filtered_messages(spark, data_dir, keywords), read_table(spark, data_dir, "traced_posts"))


def repair_stored_messages_job(spark: SparkSession, data_dir: str, keywords: Sequence[str] = kw.DEFAULT_KEYWORDS,
                               out_dir: str | None = None) -> DataFrame:
    """Write a repaired copy of the staging table, one right row per filtered message, and read it back."""
    path = out_dir or run_dir(spark, "repaired_posts")
    fixed = staged.repaired(filtered_messages(spark, data_dir, keywords), read_table(spark, data_dir, "traced_posts"))
    fixed.write.mode("errorifexists").parquet(path)
    return spark.read.schema(fixed.schema).parquet(path)


def publish_clean_posts_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the staging table's posts as a clean table, one row each, and read it back."""
    path = out_dir or run_dir(spark, "clean_posts")
    posts = current(spark, data_dir).select("id", "subreddit")
    clean = staged.clean_posts(read_table(spark, data_dir, "stored_posts"), posts)
    clean.write.mode("errorifexists").parquet(path)
    return spark.read.schema(clean.schema).parquet(path)


# -- reference SQL (DuckDB) for checking results -----------------------------

_PARSED = DUCKDB_MESSAGES_CTE + ",\n" + DUCKDB_POSTS_CTE

POST_VERSIONS_SQL = "WITH " + _PARSED + """,
o AS (SELECT id, fetched_at AS seen_at, title, subreddit, ups, downs, num_comments, -1 AS o, '' AS t, 0 AS p FROM post_archive
  UNION ALL SELECT id, timestamp, title, subreddit, ups, downs, num_comments, "offset", topic, partition FROM pp
  WHERE id IS NOT NULL),
s AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY id, seen_at ORDER BY o DESC, t DESC, p DESC) = 1),
c AS (SELECT *, row(title, subreddit, ups, downs, num_comments) AS seen FROM s),
d AS (SELECT *, lag(seen) OVER w AS last, row_number() OVER w AS n FROM c WINDOW w AS (PARTITION BY id ORDER BY seen_at))
SELECT id, row_number() OVER w AS version, seen_at AS valid_from, lead(seen_at) OVER w AS valid_to,
  title, subreddit, ups, downs, num_comments
FROM d WHERE n = 1 OR seen IS DISTINCT FROM last WINDOW w AS (PARTITION BY id ORDER BY seen_at)"""

UNPUBLISHED_POSTS_SQL = "WITH " + _PARSED + ",\n" + CURRENT_POSTS_SQL.removeprefix("WITH ") + """
SELECT subreddit AS topic, title, selftext, url, score, coalesce(author, 'Deleted') AS authorName, id,
  to_timestamp(created_utc) AS created_utc, permalink, ups, downs, num_comments, subreddit
FROM cur WHERE id NOT IN (SELECT id FROM pp WHERE id IS NOT NULL)"""

STORED_AUDIT_SQL = "WITH " + _PARSED + """,
e AS (SELECT * FROM pp WHERE regexp_matches(title, '(spark)|(kafka)')
  QUALIFY row_number() OVER (PARTITION BY topic, partition, "offset") = 1),
j AS (SELECT coalesce(e.topic, s.topic) AS topic, coalesce(e.partition, s.partition) AS partition,
  coalesce(e."offset", s."offset") AS "offset", e.topic IS NOT NULL AS expected, s.local_id,
  row(e.id, e.title, e.selftext, e.subreddit, e.num_comments, e.ups, e.downs) IS DISTINCT FROM
  row(s.reddit_id, s.title, s.selftext, s.subreddit, s.num_comments, s.ups, s.downs) AS differs
  FROM e FULL JOIN traced_posts s ON e.topic = s.topic AND e.partition = s.partition AND e."offset" = s."offset"),
g AS (SELECT topic, partition, "offset", count(local_id) AS stored_rows, CASE WHEN NOT bool_or(expected) THEN 'unexpected'
  WHEN count(local_id) = 0 THEN 'missing' WHEN bool_or(differs) THEN 'altered' WHEN count(local_id) > 1 THEN 'repeated' END
  AS problem FROM j GROUP BY 1, 2, 3)
SELECT topic, partition, "offset", problem, stored_rows FROM g WHERE problem IS NOT NULL"""

CLEAN_POSTS_SQL = CURRENT_POSTS_SQL + """,
l AS (SELECT *, count(*) OVER (PARTITION BY reddit_id) AS copies FROM stored_posts WHERE reddit_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reddit_id ORDER BY local_id DESC) = 1),
n AS (SELECT reddit_id, subreddit FROM stored_posts WHERE subreddit <> 'filtered_posts'
  QUALIFY row_number() OVER (PARTITION BY reddit_id ORDER BY local_id DESC) = 1)
SELECT l.reddit_id, l.title, l.selftext, coalesce(cur.subreddit, n.subreddit) AS subreddit, l.num_comments, l.ups,
  l.downs, l.copies
FROM l LEFT JOIN cur ON cur.id = l.reddit_id LEFT JOIN n ON n.reddit_id = l.reddit_id"""
