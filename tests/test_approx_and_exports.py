"""Approximate queries within their stated bounds; nested export and published listings."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postpulse.functions.text import lower_tokens
from postpulse.plans import archive_jobs as A
from postpulse.plans import stream_jobs as T
from postpulse.plans.common import current
from postpulse.sources.tables import read_table


def test_distinct_authors_within_five_percent(spark, sf001):
    exact = {r[0]: r[1] for r in read_table(spark, sf001, "post_archive").groupBy("subreddit")
             .agg(F.count_distinct("author")).collect()}
    got = {r[0]: r[1] for r in A.approx_distinct_authors_job(spark, sf001).collect()}
    assert set(got) == set(exact)
    for sub, n in exact.items():
        assert abs(got[sub] - n) <= 0.05 * n


def test_score_percentiles_rank_error(spark, sf001):
    scores = {}
    for r in current(spark, sf001).where("score IS NOT NULL").select("subreddit", "score").collect():
        scores.setdefault(r[0], []).append(r[1])
    for r in A.approx_score_percentiles_job(spark, sf001).collect():
        xs = sorted(scores[r["subreddit"]])
        assert r["posts"] == len(xs)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in xs
            exact = next(x for x in xs if sum(1 for y in xs if y <= x) >= q * len(xs))
            if len(xs) < 100:
                assert v == exact
            else:
                share = sum(1 for y in xs if y <= v) / len(xs)
                assert abs(share - q) <= 0.01 or v == exact


def test_heavy_hitters_bounds(spark, sf001):
    toks = current(spark, sf001).select("subreddit", F.explode(lower_tokens("title")).alias("t")).collect()
    counts, totals = {}, Counter()
    for sub, t in toks:
        counts.setdefault(sub, Counter())[t] += 1
        totals[sub] += 1
    got = {(r[0], r[1]): r[2] for r in A.heavy_hitter_terms_job(spark, sf001).collect()}
    for sub, c in counts.items():
        total = totals[sub]
        for term, n in c.items():
            if n > 0.02 * total:
                assert (sub, term) in got
            if n < 0.01 * total:
                assert (sub, term) not in got
    for (sub, term), est in got.items():
        assert abs(est - counts[sub][term]) <= 0.005 * totals[sub]


def test_posts_with_comments_export(spark, sf001):
    out = {r["id"]: r for r in A.posts_with_comments_job(spark, sf001).collect()}
    posts = {r["id"] for r in current(spark, sf001).select("id").collect()}
    assert set(out) == posts
    comments = {}
    for r in read_table(spark, sf001, "post_comments").dropDuplicates(["id"]).where("NOT is_more").collect():
        comments.setdefault(r["post_id"], []).append(r)
    for pid, row in out.items():
        want = sorted(comments.get(pid, []), key=lambda c: (c["position"], c["id"]))
        assert [c["id"] for c in row["comments"]] == [c["id"] for c in want]
        for have, c in zip(row["comments"], want):
            assert have["body"] == (c["body"] if c["body"] else "Deleted")
            assert have["author"] == (c["author"] if c["author"] is not None else "Deleted")


def test_published_listing(spark, sf001):
    pub = T.ingest_listings_to_topics_job(spark, sf001, sort="hot", limit=5)
    ranks = A.rank_hot_job(spark, sf001, n=5).select(F.col("subreddit").alias("topic"), "id", "rank")
    assert sorted(map(tuple, pub.select("topic", "id", "rank").collect())) == sorted(map(tuple, ranks.collect()))
    keys = ["title", "selftext", "url", "score", "authorName", "id", "created_utc", "permalink", "ups", "downs",
            "num_comments", "subreddit"]
    for r in pub.limit(50).collect():
        obj = json.loads(r["value"])
        assert list(obj) == keys and obj["id"] == r["id"] and obj["subreddit"] == r["topic"]


def test_unknown_sort_fails_before_reading(spark):
    with pytest.raises(ValueError):
        T.ingest_listings_to_topics_job(spark, "/nonexistent", sort="best")
