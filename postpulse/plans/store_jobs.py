"""Batch jobs over the staging table of stored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.sentiment import with_sentiment
from postpulse.operators.engagement import engagement_totals
from postpulse.plans.common import DUCKDB_SCORER_CTE, engagement_sql, lexicon
from postpulse.sources.tables import read_table


def stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_posts")


def label_stored(rows: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    return with_sentiment(rows, lexicon(spark, data_dir))


def sentiment_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows and their engagement per sentiment label; every row counts."""
    rows = stored(spark, data_dir).select("title", "ups", "downs", "num_comments")
    return engagement_totals(label_stored(rows, spark, data_dir))


def stored_sentiment_by_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement per sentiment label for each micro-batch written to the table."""
    rows = stored(spark, data_dir).select("batch_id", "title", "ups", "downs", "num_comments")
    return engagement_totals(label_stored(rows, spark, data_dir), ["batch_id"])


def label_stored_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment label of every stored row."""
    rows = stored(spark, data_dir).select("local_id", "title")
    return label_stored(rows, spark, data_dir).select("local_id", "sentiment")


def list_stored_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifying and text columns of every stored row, unchanged."""
    return stored(spark, data_dir).select("local_id", "reddit_id", "title", "selftext", "subreddit")


def count_stored_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored rows (one row; 0 for an empty table)."""
    return stored(spark, data_dir).agg(F.count(F.lit(1)).alias("post_count"))


def repeated_stored_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids stored more than once, with copies and first and last local ids."""
    rows = stored(spark, data_dir).where(F.col("reddit_id").isNotNull())
    agg = rows.groupBy("reddit_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("local_id").alias("first_local_id"), F.max("local_id").alias("last_local_id"))
    return agg.where(F.col("copies") >= 2)


# -- reference SQL (DuckDB) for checking results -----------------------------

STORED_COUNT_SQL = "SELECT count(*) AS post_count FROM stored_posts"

STORED_LISTING_SQL = "SELECT local_id, reddit_id, title, selftext, subreddit FROM stored_posts"

REPEATED_STORED_SQL = """SELECT reddit_id, count(*) AS copies, min(local_id) AS first_local_id,
  max(local_id) AS last_local_id
FROM stored_posts WHERE reddit_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

_SCORED_STORED = ("WITH k AS (SELECT local_id AS key, * FROM stored_posts),\n"
                  "src AS (SELECT key, title AS text FROM k),\n" + DUCKDB_SCORER_CTE)

STORED_TOTALS_SQL = _SCORED_STORED + "\n" + engagement_sql("", "k")

STORED_BATCH_TOTALS_SQL = _SCORED_STORED + "\n" + engagement_sql("p.batch_id", "k")

STORED_LABELS_SQL = _SCORED_STORED + "\nSELECT key AS local_id, sentiment FROM labelled"
