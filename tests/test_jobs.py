"""Batch jobs against their DuckDB reference SQL, and every job on the odd tables."""

import pytest
from pyspark.sql import functions as F

from postpulse.plans import archive_jobs as A
from postpulse.plans import message_jobs as M
from postpulse.plans import store_jobs as S
from postpulse.plans import stream_jobs as T
from tests.conftest import assert_same

CHECKED = [
    (A.normalize_posts_job, A.NORMALIZED_POSTS_SQL),
    (A.normalize_comments_job, A.NORMALIZED_COMMENTS_SQL),
    (A.rank_top_job, A.TOP_RANKS_SQL),
    (A.rank_new_job, A.NEW_RANKS_SQL),
    (A.rank_hot_job, A.HOT_RANKS_SQL),
    (A.rank_controversial_job, A.CONTROVERSIAL_RANKS_SQL),
    (A.rank_rising_job, A.RISING_RANKS_SQL),
    (A.top_posts_per_day_job, A.TOP_POSTS_PER_DAY_SQL),
    (A.title_preview_job, A.TITLE_PREVIEW_SQL),
    (A.filter_keywords_job, A.KEYWORD_MATCHES_SQL),
    (A.keyword_match_rate_job, A.KEYWORD_MATCH_RATE_SQL),
    (A.daily_subreddit_activity_job, A.DAILY_ACTIVITY_SQL),
    (A.author_activity_job, A.AUTHOR_ACTIVITY_SQL),
    (A.vote_growth_job, A.VOTE_GROWTH_SQL),
    (A.comment_count_reconciliation_job, A.COMMENT_RECONCILIATION_SQL),
    (A.top_title_terms_job, A.TITLE_TERMS_SQL),
    (A.lexicon_coverage_job, A.LEXICON_COVERAGE_SQL),
    (M.decode_payload_job, M.DECODED_PAYLOADS_SQL),
    (M.offset_gap_report_job, M.OFFSET_GAPS_SQL),
    (M.late_message_report_job, M.LATE_MESSAGES_SQL),
    (S.count_stored_posts_job, S.STORED_COUNT_SQL),
    (S.list_stored_posts_job, S.STORED_LISTING_SQL),
    (S.repeated_stored_posts_job, S.REPEATED_STORED_SQL),
    (T.posts_per_minute_job, T.MINUTE_COUNTS_SQL),
    (T.dedupe_message_stream_job, T.DISTINCT_MESSAGES_SQL),
    (T.archive_messages_by_day_job, T.MESSAGES_BY_DAY_SQL),
    (T.keyword_hits_per_day_job, T.KEYWORD_DAY_HITS_SQL),
    (T.posts_per_minute_by_subreddit_job, T.MINUTE_COUNTS_BY_SUBREDDIT_SQL),
    (M.extract_title_job, M.TITLE_TEXT_SQL),
    (M.rejected_message_report_job, M.REJECTION_COUNTS_SQL),
    (A.score_sentiment_job, A.COMPOUND_SCORES_SQL),
    (A.label_sentiment_job, A.TITLE_LABELS_SQL),
    (A.sentiment_sql_function_job, A.TITLE_LABELS_SQL),
    (A.keyword_sentiment_report_job, A.KEYWORD_SENTIMENT_SQL),
    (A.sentiment_totals_by_subreddit_job, A.SUBREDDIT_SENTIMENT_SQL),
    (A.sentiment_totals_by_keyword_job, A.PER_KEYWORD_SENTIMENT_SQL),
    (A.comment_sentiment_totals_job, A.COMMENT_SENTIMENT_SQL),
    (A.sentiment_vs_ratings_job, A.RATINGS_CONFUSION_SQL),
    (S.sentiment_totals_job, S.STORED_TOTALS_SQL),
    (S.stored_sentiment_by_batch_job, S.STORED_BATCH_TOTALS_SQL),
    (S.label_stored_posts_job, S.STORED_LABELS_SQL),
    (T.running_sentiment_totals_job, T.MESSAGE_SENTIMENT_TOTALS_SQL),
    (T.running_totals_by_subreddit_job, T.SUBREDDIT_MESSAGE_TOTALS_SQL),
    (T.sentiment_per_minute_job, T.LABEL_MINUTE_COUNTS_SQL),
    (T.live_sentiment_dashboard_job, T.FILTERED_SENTIMENT_TOTALS_SQL),
    (T.sentiment_feed_job, T.FEED_ROWS_SQL),
    (M.parse_posts_job, M.PARSED_POSTS_SQL),
    (M.ingest_lag_by_subreddit_job, M.INGEST_LAG_SQL),
    (T.keyword_filter_stream_job, T.FILTERED_POSTS_SQL),
    (T.upsert_post_snapshot_job, T.LATEST_POSTS_SQL),
    (A.author_sentiment_profile_job, A.AUTHOR_PROFILE_SQL),
    (M.hourly_sentiment_share_job, M.HOURLY_SHARE_SQL),
    (A.listing_snapshot_job, A.LISTING_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,sql", CHECKED, ids=[j.__name__ for j, _ in CHECKED])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CHECKED, ids=[j.__name__ for j, _ in CHECKED])
def test_job_matches_reference_sql_on_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_sentiment_totals_summed_over_batches_equal_totals(spark, sf001):
    by_batch = S.stored_sentiment_by_batch_job(spark, sf001).groupBy("sentiment").agg(
        *[F.sum(c).alias(c) for c in ("sentiment_count", "total_ups", "total_downs", "total_num_comments")])
    assert sorted(map(tuple, by_batch.collect())) == sorted(map(tuple, S.sentiment_totals_job(spark, sf001).collect()))


def test_sql_function_equals_label_job(spark, sf001):
    a = sorted(map(tuple, A.sentiment_sql_function_job(spark, sf001).collect()), key=str)
    b = sorted(map(tuple, A.label_sentiment_job(spark, sf001).collect()), key=str)
    assert a == b


def test_keyword_report_equals_by_keyword_for_one_keyword(spark, sf001):
    one = A.sentiment_totals_by_keyword_job(spark, sf001, keywords=["spark"]).drop("keyword")
    rep = A.keyword_sentiment_report_job(spark, sf001, keywords=["spark"])
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, rep.collect()))


def test_subreddit_totals_sum_to_label_totals(spark, sf001):
    by_sub = A.sentiment_totals_by_subreddit_job(spark, sf001).groupBy("sentiment").agg(
        F.sum("sentiment_count").alias("n"))
    labels = A.label_sentiment_job(spark, sf001).where("sentiment IS NOT NULL").groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("n"))
    assert sorted(map(tuple, by_sub.collect())) == sorted(map(tuple, labels.collect()))


def test_hourly_sentiment_share(spark, sf001):
    from postpulse.plans import message_jobs as M
    from postpulse.streaming import live
    from postpulse.functions.sentiment import Lexicon
    from postpulse.sources.tables import read_table
    out = M.hourly_sentiment_share_job(spark, sf001)
    shares = out.groupBy("subreddit", "hour").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in shares)
    lex = Lexicon.from_table(read_table(spark, sf001, "lexicon"))
    lab = live.labelled_posts(read_table(spark, sf001, "post_messages"), lex).where("title IS NOT NULL")
    assert out.agg(F.sum("messages")).first()[0] == lab.count()


def test_author_sentiment_profile(spark, sf001):
    out = {r["authorName"]: r for r in A.author_sentiment_profile_job(spark, sf001, min_posts=1).collect()}
    labels = A.label_sentiment_job(spark, sf001).where("sentiment IS NOT NULL")
    authors = A.current(spark, sf001).select("id", F.coalesce("author", F.lit("Deleted")).alias("a"))
    want = {}
    for r in labels.join(authors, "id").collect():
        want.setdefault(r["a"], {"good": 0, "neutral": 0, "bad": 0})[r["sentiment"]] += 1
    assert set(out) == set(want)
    for a, c in want.items():
        assert (out[a]["good"], out[a]["neutral"], out[a]["bad"]) == (c["good"], c["neutral"], c["bad"])


def test_listing_snapshot_equals_each_rank_job(spark, sf001):
    got = sorted(map(tuple, A.listing_snapshot_job(spark, sf001, n=25).collect()))
    want = []
    for sort in ("hot", "top", "new", "controversial", "rising"):
        ranked = getattr(A, f"rank_{sort}_job")(spark, sf001, n=25)
        want += [(r["subreddit"], sort, r["rank"], r["id"]) for r in ranked.collect()]
    assert got == sorted(want)
