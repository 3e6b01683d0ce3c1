"""Saved requests: validation against a Python check, totals against a per-request brute force."""

import re

import pytest
from pyspark.sql import functions as F

from postpulse.plans import archive_jobs as A
from postpulse.plans import request_jobs as R
from postpulse.plans.common import current
from postpulse.sources.tables import read_table

SORTS = ("hot", "top", "new", "controversial", "rising")


def expected_problem(req, known):
    if not req["subreddits"]:
        return "no_subreddits"
    if any(s not in known for s in req["subreddits"]):
        return "unknown_subreddit"
    if req["sort"] not in SORTS:
        return "unknown_sort"
    for k in req["keywords"]:
        try:
            re.compile(k)
        except re.error:
            return "invalid_keyword"
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation(spark, folder):
    from tests.conftest import sf_dir
    d = sf_dir(folder)
    known = {r[0] for r in read_table(spark, d, "communities").select("subreddit").collect()}
    want = {r["request_id"]: expected_problem(r, known) for r in read_table(spark, d, "job_requests").collect()}
    got = {r["request_id"]: (r["valid"], r["problem"]) for r in R.validate_job_requests_job(spark, d).collect()}
    assert got == {k: (v is None, v) for k, v in want.items()}


def brute_force(spark, d):
    requests = read_table(spark, d, "job_requests").collect()
    valid = {r["request_id"] for r in R.validate_job_requests_job(spark, d).where("valid").collect()}
    posts = current(spark, d).select("id", "title", "ups", "downs", "num_comments")
    labels = A.label_sentiment_job(spark, d)
    out = {}
    for req in requests:
        if req["request_id"] not in valid:
            continue
        limit = 100 if req["post_limit"] is None else req["post_limit"]
        ranked = getattr(A, f"rank_{req['sort']}_job")(spark, d, n=limit)
        pattern = "|".join(f"({k})" for k in req["keywords"]) if req["keywords"] else "()"
        kept = (ranked.where(F.col("subreddit").isin(list(set(req["subreddits"])))).select("id")
                .join(posts, "id").join(labels, "id")
                .where(F.col("title").rlike(pattern) & F.col("sentiment").isNotNull()))
        for r in kept.groupBy("sentiment").agg(
                F.count(F.lit(1)), F.coalesce(F.sum("ups"), F.lit(0)), F.coalesce(F.sum("downs"), F.lit(0)),
                F.coalesce(F.sum("num_comments"), F.lit(0))).collect():
            out[(req["request_id"], r[0])] = tuple(int(x) for x in r[1:])
    return out


def test_run_saved_requests_equals_brute_force(spark, sf001):
    got = {(r["request_id"], r["sentiment"]): (r["sentiment_count"], r["total_ups"], r["total_downs"],
                                               r["total_num_comments"])
           for r in R.run_saved_requests_job(spark, sf001).collect()}
    assert got == brute_force(spark, sf001)
