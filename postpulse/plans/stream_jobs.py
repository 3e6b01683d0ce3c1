"""Streaming jobs over the message table.

Every job takes the options of a :class:`MessageSource`: where the messages
come from, which topics, how many at once, and the trigger. By default it reads
the message table until the available input is processed; with a trigger of its
own it runs until its queries are stopped. It returns its committed output read
back. Checkpoints and outputs go to a fresh folder under the session's work
folder unless ``out_dir`` is given; running a job again with the same
``out_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import keywords as kw
from postpulse.functions.payload import parse_posts
from postpulse.operators.requests import validate_requests
from postpulse.plans.common import (DUCKDB_MESSAGES_CTE, DUCKDB_POSTS_CTE, DUCKDB_SCORER_CTE, archive,
                                    engagement_sql, lexicon)
from postpulse.session import run_dir
from postpulse.sources.tables import read_if_present, read_table
from postpulse.sources.topics import MessageSource
from postpulse.streaming import ingest, live
from postpulse.streaming.replay import number_backlog, replay
from postpulse.streaming.requests import matched_totals, served_topics, totals_per_request
from postpulse.streaming.sinks import (await_output, await_queries, read_appended, read_latest_snapshot,
                                       start_append, start_pages, start_snapshots)
from postpulse.streaming.snapshot import PostSnapshot
from postpulse.streaming.staging import StagingStore

DASHBOARD_KEYWORDS = ("spark", "kafka")


def messages(spark: SparkSession, data_dir: str, **source) -> DataFrame:
    """The stream of messages that the options of a :class:`MessageSource` describe."""
    return MessageSource(**source).stream(spark, data_dir)


def _complete(spark: SparkSession, result: DataFrame, label: str, out_dir: str | None,
              trigger: dict | None = None) -> DataFrame:
    root = out_dir or run_dir(spark, label)
    q = start_snapshots(result, f"{root}/result", f"{root}/checkpoint", trigger)
    await_queries(spark, [q])
    return read_latest_snapshot(spark, f"{root}/result", result)


def _append(spark: SparkSession, result: DataFrame, label: str, out_dir: str | None,
            trigger: dict | None = None) -> DataFrame:
    root = out_dir or run_dir(spark, label)
    q = start_append(result, f"{root}/result", f"{root}/checkpoint", trigger)
    await_queries(spark, [q])
    return read_appended(spark, f"{root}/result", result)


# -- live views --------------------------------------------------------------

def posts_per_minute_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, **source) -> DataFrame:
    """Messages per UTC minute of message time, every row counted; complete mode."""
    stream = messages(spark, data_dir, **source)
    return _complete(spark, live.minute_counts(stream.select("timestamp")), "posts_per_minute", out_dir, source.get("trigger"))


def posts_per_minute_by_subreddit_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, **source) -> DataFrame:
    """Messages per UTC minute and parsed community; complete mode."""
    parsed = parse_posts(messages(spark, data_dir, **source))
    return _complete(spark, live.minute_counts(parsed, ["subreddit"]), "posts_per_minute_by_subreddit", out_dir, source.get("trigger"))


def sentiment_per_minute_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, **source) -> DataFrame:
    """Labelled messages per UTC minute and sentiment label; complete mode."""
    lab = live.labelled_posts(messages(spark, data_dir, **source),
                              lexicon(spark, data_dir))
    counts = live.minute_counts(lab.where(F.col("title").isNotNull()), ["sentiment"])
    return _complete(spark, counts, "sentiment_per_minute", out_dir, source.get("trigger"))


def posts_per_minute_watermarked_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                     allowed_delay: str = "10 minutes", **source) -> DataFrame:
    """Minute counts with bounded state, in append mode: closed windows only.

    A message more than ``allowed_delay`` behind the latest message time seen
    is dropped, and each window is emitted once, after the watermark passes
    its end. Windows still open when the input ends are not emitted.
    """
    stream = messages(spark, data_dir, **source)
    return _append(spark, live.watermarked_minute_counts(stream.select("timestamp"), allowed_delay),
                   "posts_per_minute_watermarked", out_dir, source.get("trigger"))


def running_sentiment_totals_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, **source) -> DataFrame:
    """Posts and engagement per label since the stream began; complete mode."""
    lab = live.labelled_posts(messages(spark, data_dir, **source),
                              lexicon(spark, data_dir))
    return _complete(spark, live.running_totals(lab), "running_sentiment_totals", out_dir, source.get("trigger"))


def running_totals_by_subreddit_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                    state_partitions: int | None = None, **source) -> DataFrame:
    """Posts and engagement per community and label; complete mode.

    The number of state partitions is fixed by the first checkpoint, so it is
    set (``state_partitions``, default the session's shuffle partitions)
    before the query starts, and put back when it ends.
    """
    before = spark.conf.get("spark.sql.shuffle.partitions")
    lab = live.labelled_posts(messages(spark, data_dir, **source),
                              lexicon(spark, data_dir))
    spark.conf.set("spark.sql.shuffle.partitions", str(int(state_partitions or before)))
    try:
        return _complete(spark, live.running_totals(lab, ["subreddit"]), "running_totals_by_subreddit", out_dir, source.get("trigger"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def sentiment_feed_job(spark: SparkSession, data_dir: str, keywords: Sequence[str] = DASHBOARD_KEYWORDS,
                       out_dir: str | None = None, **source) -> DataFrame:
    """Per-message feed of keyword-matching messages; append mode, each message once."""
    kw.check_keywords(spark, keywords)
    lab = live.labelled_posts(messages(spark, data_dir, **source),
                              lexicon(spark, data_dir), keywords)
    return _append(spark, live.sentiment_feed(lab), "sentiment_feed", out_dir, source.get("trigger"))


def keyword_hits_per_day_job(spark: SparkSession, data_dir: str,
                             keywords: Sequence[str] = ("spark", "kafka", "python", "football", "space"),
                             out_dir: str | None = None, **source) -> DataFrame:
    """Messages per keyword and UTC day of message time; complete mode."""
    parsed = parse_posts(messages(spark, data_dir, **source))
    return _complete(spark, live.keyword_day_hits(parsed, keywords), "keyword_hits_per_day", out_dir, source.get("trigger"))


def activity_spike_alerts_job(spark: SparkSession, data_dir: str, factor: float = 3.0, out_dir: str | None = None,
                              **source) -> DataFrame:
    """Hours in which a topic has more than ``factor`` times the messages of a mean hour of the day before.

    Every trigger writes all hours anew with their spikes marked, so a late
    message can add or withdraw an earlier alert.
    """
    root = out_dir or run_dir(spark, "activity_spike_alerts")
    stream = messages(spark, data_dir, **source)
    hours = live.hourly_messages(ingest.deduplicate_messages(stream.select("topic", "partition", "offset", "timestamp")))
    q = start_snapshots(hours, f"{root}/hours", f"{root}/checkpoint", source.get("trigger"), shape=lambda h: live.with_spikes(h, factor))
    await_queries(spark, [q])
    like = live.with_spikes(spark.createDataFrame([], hours.schema), factor)
    return read_latest_snapshot(spark, f"{root}/hours", like).where("spike").drop("spike")


def live_sentiment_dashboard_job(spark: SparkSession, data_dir: str,
                                 keywords: Sequence[str] = DASHBOARD_KEYWORDS,
                                 out_dir: str | None = None, pages: bool = False, **source) -> DataFrame:
    """Feed, running totals and minute counts of the filtered stream, as three queries.

    The feed reads and scores the messages; the other two read the committed
    feed, so nothing is parsed or scored again. Each output has its own
    checkpoint; if any query fails the others are stopped and the error is
    raised. Returns the running totals; the feed and minute counts are under
    ``out_dir``'s ``feed`` and ``minutes``. With ``pages`` each trigger's rows of
    the feed are also written as pages of text, for reading along.
    """
    kw.check_keywords(spark, keywords)
    root = out_dir or run_dir(spark, "live_sentiment_dashboard")
    trigger = source.get("trigger")
    feed = live.sentiment_feed(live.labelled_posts(messages(spark, data_dir, **source), lexicon(spark, data_dir), keywords))
    writing = start_append(feed, f"{root}/feed", f"{root}/checkpoints/feed", trigger)
    await_output(writing, to_the_end=MessageSource(**source).ends)
    if read_if_present(spark, f"{root}/feed", feed.schema) is None:
        return spark.createDataFrame([], live.running_totals(feed).schema)

    def committed():
        return spark.readStream.schema(feed.schema).parquet(f"{root}/feed")

    totals = live.running_totals(committed())
    queries = [
        writing,
        start_snapshots(totals, f"{root}/totals", f"{root}/checkpoints/totals", trigger),
        start_snapshots(live.minute_counts(committed().select("timestamp")), f"{root}/minutes", f"{root}/checkpoints/minutes", trigger),
    ]
    if pages:
        queries.append(start_pages(committed(), f"{root}/pages", f"{root}/checkpoints/pages", trigger))
    await_queries(spark, queries)
    return read_latest_snapshot(spark, f"{root}/totals", totals)


def serve_saved_requests_live_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, **source) -> DataFrame:
    """Posts and engagement per label of every valid saved request, in one running stream.

    The stream reads only the topics of the requests' communities. A message
    counts once in each request that names its topic and whose keywords its
    title matches. Every trigger writes all totals anew.
    """
    root = out_dir or run_dir(spark, "saved_requests_live")
    requests, communities = (read_table(spark, data_dir, name) for name in ("job_requests", "communities"))
    served = served_topics(requests, validate_requests(requests, communities), communities).persist()
    matched = matched_totals(messages(spark, data_dir, **source), served, lexicon(spark, data_dir))
    q = start_snapshots(matched, f"{root}/totals", f"{root}/checkpoint", source.get("trigger"),
                        shape=lambda totals: totals_per_request(totals, served))
    await_queries(spark, [q])
    return read_latest_snapshot(spark, f"{root}/totals", totals_per_request(spark.createDataFrame([], matched.schema), served))


# -- ingest ------------------------------------------------------------------

def keyword_filter_stream_job(spark: SparkSession, data_dir: str,
                              keywords: Sequence[str] = kw.DEFAULT_KEYWORDS,
                              out_dir: str | None = None, **source) -> DataFrame:
    """Filter raw topics by keyword and republish matches to ``filtered_posts``.

    Returns the republished messages parsed back, with their source identity.
    """
    root = out_dir or run_dir(spark, "keyword_filter_stream")
    stream = messages(spark, data_dir, **source)
    q = ingest.start_filter_stream(spark, stream, keywords, f"{root}/topics", f"{root}/checkpoint", source.get("trigger"))
    await_queries(spark, [q])
    try:
        return ingest.read_republished(spark, f"{root}/topics")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        empty = ingest.filtered_posts(spark.createDataFrame([], stream.schema), keywords)
        return empty.select("topic", "partition", "offset", *[c for c in empty.columns
                                                              if c not in ("topic", "partition", "offset", "timestamp")])


def dedupe_message_stream_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, **source) -> DataFrame:
    """Distinct messages by (topic, partition, offset); append mode, each emitted once."""
    stream = messages(spark, data_dir, **source)
    out = ingest.deduplicate_messages(stream).select("topic", "partition", "offset", "timestamp", "value")
    return _append(spark, out, "dedupe_message_stream", out_dir, source.get("trigger"))


def archive_messages_by_day_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, **source) -> DataFrame:
    """Distinct messages landed in a folder table partitioned by topic and UTC day."""
    root = out_dir or run_dir(spark, "archive_messages_by_day")
    stream = messages(spark, data_dir, **source)
    q = ingest.start_archive_by_day(stream, f"{root}/table", f"{root}/checkpoint", source.get("trigger"))
    await_queries(spark, [q])
    return ingest.read_archive_by_day(spark, f"{root}/table")


def ingest_listings_to_topics_job(spark: SparkSession, data_dir: str, subreddits: Sequence[str] | None = None,
                                  sort: str = "top", limit: int = 100, out_dir: str | None = None,
                                  brokers: str | None = None) -> DataFrame:
    """Publish each chosen community's ranked, limited listing on its own topic.

    ``subreddits`` defaults to every community in the communities table.
    Returns the published messages read back from their topic folders.
    """
    from postpulse.operators import ranking
    from postpulse.operators.ranking import SORTS
    if sort not in SORTS:
        raise ValueError(f"unknown sort {sort!r}; expected one of {', '.join(SORTS)}")
    arch = archive(spark, data_dir)
    as_of = ranking.default_as_of(arch) if sort == "rising" else None
    if subreddits is None:
        subreddits = read_table(spark, data_dir, "communities").select("subreddit")
    published = ingest.publish_listings(arch, sort, limit, subreddits, as_of)
    root = out_dir or run_dir(spark, "ingest_listings_to_topics")
    ingest.write_topics(published, f"{root}/topics", brokers)
    if brokers:
        return published
    back = spark.read.schema(published.schema).parquet(f"{root}/topics")
    return back.select("topic", "id", "rank", "value")


# -- store and snapshot ------------------------------------------------------

def stage_posts_to_table_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             table: str | None = None, **source) -> DataFrame:
    """Validate messages and append accepted posts to the staging table with new ids."""
    root = out_dir or run_dir(spark, "staging")
    name = table or "staged_posts_" + root.rsplit("-", 1)[-1].replace("/", "_")
    store = StagingStore(spark, root, name).create()
    q = store.start(messages(spark, data_dir, **source), source.get("trigger"))
    await_queries(spark, [q])
    return store.read()


def upsert_post_snapshot_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, **source) -> DataFrame:
    """Latest version of each post id, merged per micro-batch into a bucketed table."""
    root = out_dir or run_dir(spark, "post_snapshot")
    snap = PostSnapshot(spark, root)
    q = snap.start(messages(spark, data_dir, **source), source.get("trigger"))
    await_queries(spark, [q])
    return snap.read()


def rate_limited_replay_job(spark: SparkSession, data_dir: str, max_per_trigger: int = 1000,
                            interval: str = "10 seconds", out_dir: str | None = None) -> DataFrame:
    """Admit the message backlog at most ``max_per_trigger`` rows per trigger."""
    root = out_dir or run_dir(spark, "rate_limited_replay")
    backlog = read_table(spark, data_dir, "post_messages")
    total = number_backlog(backlog, f"{root}/backlog")
    query, done = replay(spark, f"{root}/backlog", total, f"{root}/admitted", f"{root}/checkpoint",
                         max_per_trigger, interval)
    try:
        while query.isActive and not done():
            time.sleep(0.2)
        if query.exception() is not None:
            raise query.exception()
    finally:
        query.stop()
    admitted = spark.read.parquet(f"{root}/admitted")
    return admitted.select("topic", "partition", "offset", "timestamp", "value",
                           F.col("batch_id").cast("long").alias("batch_id"))


# -- reference SQL (DuckDB) for checking results -----------------------------

MINUTE_COUNTS_SQL = """SELECT date_trunc('minute', timestamp AT TIME ZONE 'UTC') AS window_start,
  date_trunc('minute', timestamp AT TIME ZONE 'UTC') + INTERVAL 1 MINUTE AS window_end,
  count(*) AS count
FROM post_messages GROUP BY 1, 2"""

SPIKE_HOURS_SQL = """WITH d AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM post_messages),
h AS (SELECT topic, date_trunc('hour', timestamp AT TIME ZONE 'UTC') AS hour_start, count(*) AS messages FROM d GROUP BY 1, 2),
b AS (SELECT *, min(hour_start) OVER (PARTITION BY topic) AS first, coalesce(sum(messages) OVER (PARTITION BY topic
  ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0) AS before FROM h)
SELECT topic, hour_start, messages, before / 24 AS baseline FROM b
WHERE hour_start >= first + INTERVAL 24 HOURS AND messages * 24 > 3 * before"""

DISTINCT_MESSAGES_SQL = """SELECT DISTINCT topic, partition, "offset", timestamp, value FROM post_messages"""

MESSAGES_BY_DAY_SQL = """SELECT DISTINCT topic, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
  partition, "offset", timestamp, value FROM post_messages"""

_JSON_OBJECT = "json_valid(t) AND json_type(t) = 'OBJECT'"

KEYWORD_DAY_HITS_SQL = f"""WITH m AS (SELECT timestamp, decode(value) AS t FROM post_messages),
p AS (SELECT timestamp, CASE WHEN {_JSON_OBJECT} THEN json_extract_string(t, '$.title') END AS title FROM m),
k AS (SELECT unnest(['spark', 'kafka', 'python', 'football', 'space']) AS keyword)
SELECT keyword, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS messages
FROM p JOIN k ON regexp_matches(p.title, '(' || k.keyword || ')') GROUP BY 1, 2"""

MINUTE_COUNTS_BY_SUBREDDIT_SQL = f"""WITH m AS (SELECT topic, timestamp, decode(value) AS t FROM post_messages),
s AS (SELECT timestamp, coalesce(CASE WHEN {_JSON_OBJECT} THEN json_extract_string(t, '$.subreddit') END,
  topic) AS subreddit FROM m)
SELECT date_trunc('minute', timestamp AT TIME ZONE 'UTC') AS window_start,
  date_trunc('minute', timestamp AT TIME ZONE 'UTC') + INTERVAL 1 MINUTE AS window_end, subreddit, count(*) AS count
FROM s GROUP BY 1, 2, 3"""

_SCORED_MESSAGES = ("WITH " + DUCKDB_MESSAGES_CTE + ",\nsrc AS (SELECT key, title AS text FROM parsed),\n"
                    + DUCKDB_SCORER_CTE)

MESSAGE_SENTIMENT_TOTALS_SQL = _SCORED_MESSAGES + "\n" + engagement_sql("", "parsed")

SUBREDDIT_MESSAGE_TOTALS_SQL = _SCORED_MESSAGES + "\n" + engagement_sql("p.subreddit", "parsed")

LABEL_MINUTE_COUNTS_SQL = _SCORED_MESSAGES + """
SELECT date_trunc('minute', p.timestamp AT TIME ZONE 'UTC') AS window_start,
  date_trunc('minute', p.timestamp AT TIME ZONE 'UTC') + INTERVAL 1 MINUTE AS window_end,
  l.sentiment, count(*) AS count
FROM parsed p JOIN labelled l ON l.key = p.key WHERE l.sentiment IS NOT NULL GROUP BY 1, 2, 3"""

_SCORED_FILTERED = ("WITH " + DUCKDB_MESSAGES_CTE + ",\n"
                    "f AS (SELECT * FROM parsed WHERE regexp_matches(title, '(spark)|(kafka)')),\n"
                    "src AS (SELECT key, title AS text FROM f),\n" + DUCKDB_SCORER_CTE)

FILTERED_SENTIMENT_TOTALS_SQL = _SCORED_FILTERED + "\n" + engagement_sql("", "f")

FEED_ROWS_SQL = _SCORED_FILTERED + """
SELECT p.topic, p.partition, p."offset", p.timestamp, substring(p.title, 1, 50) AS title, l.sentiment,
  p.ups, p.downs, p.num_comments
FROM f p JOIN labelled l ON l.key = p.key"""

_PARSED_POSTS = "WITH " + DUCKDB_MESSAGES_CTE + ",\n" + DUCKDB_POSTS_CTE

FILTERED_POSTS_SQL = _PARSED_POSTS + """
SELECT topic, partition, "offset", title, selftext, url, score, authorName, id, created_utc, permalink,
  ups, downs, num_comments, subreddit FROM pp WHERE regexp_matches(title, '(spark)|(kafka)')"""

LATEST_POSTS_SQL = _PARSED_POSTS + """,
g AS (SELECT id, arg_max(pp, (timestamp, "offset", topic, partition)) AS r, count(*) AS messages
  FROM pp WHERE id IS NOT NULL GROUP BY id)
SELECT r.title, r.selftext, r.url, r.score, r.authorName, r.id, r.created_utc, r.permalink, r.ups, r.downs,
  r.num_comments, r.subreddit, r.timestamp AS last_seen, messages FROM g"""
