"""Message jobs against a Python brute force over the decoded payloads."""

import datetime as dt
import json

import pytest

from postpulse.plans import message_jobs as M
from postpulse.sources.tables import read_table

UTC = dt.timezone.utc
INT_FIELDS = ("score", "ups", "downs", "num_comments")
STR_FIELDS = ("title", "selftext", "url", "authorName", "id", "permalink")
REQUIRED = ("id", "title", "selftext", "num_comments", "ups", "downs")


def load(text):
    try:
        obj = json.loads(text)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def as_int(v):
    if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31:
        return v
    return None


def as_instant(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=round(v * 1_000_000))
    if isinstance(v, str):
        try:
            t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
        except ValueError:
            return None
        if t.tzinfo is None:
            return None
        return t.astimezone(UTC).replace(tzinfo=None)
    return None


def expected_post(topic, text):
    obj = load(text) if text is not None else None
    obj = obj or {}
    out = {f: (obj.get(f) if isinstance(obj.get(f), str) else None) for f in STR_FIELDS}
    out.update({f: as_int(obj.get(f)) for f in INT_FIELDS})
    out["created_utc"] = as_instant(obj.get("created_utc"))
    sub = obj.get("subreddit")
    out["subreddit"] = sub if isinstance(sub, str) else topic
    return out


@pytest.fixture(scope="module")
def raw(spark, sf001):
    rows = read_table(spark, sf001, "post_messages").collect()
    return [(r["topic"], r["partition"], r["offset"], r["timestamp"],
             None if r["value"] is None else bytes(r["value"]).decode("utf-8")) for r in rows]


def naive(t):
    return None if t is None else (t.astimezone(UTC).replace(tzinfo=None) if t.tzinfo else t)


def test_parse_posts(spark, sf001, raw):
    got = {}
    for r in M.parse_posts_job(spark, sf001).collect():
        d = r.asDict()
        d["created_utc"] = naive(d["created_utc"])
        got.setdefault((r["topic"], r["partition"], r["offset"]), []).append(d)
    mismatches = []
    for topic, part, off, _, text in raw:
        want = expected_post(topic, text)
        have = got[(topic, part, off)][0]
        diff = {k: (have[k], v) for k, v in want.items() if have[k] != v}
        if diff:
            mismatches.append((text, diff))
    assert not mismatches, mismatches[:3]


def test_extract_title(spark, sf001, raw):
    got = {(r[0], r[1], r[2]): r[3] for r in M.extract_title_job(spark, sf001).collect()}
    for topic, part, off, _, text in raw:
        obj = load(text) if text is not None else None
        title = obj.get("title") if obj else None
        want = title if isinstance(title, str) else (" " if title is None else json.dumps(title))
        assert got[(topic, part, off)] == want, text


def test_rejected_report(spark, sf001, raw):
    want = {}
    for topic, _, _, _, text in raw:
        obj = load(text) if text is not None else None
        if obj is None:
            reason = "not_object"
        else:
            reason = next((f"missing_{k}" for k in REQUIRED if k not in obj), None)
        if reason:
            want[(topic, reason)] = want.get((topic, reason), 0) + 1
    got = {(r[0], r[1]): r[2] for r in M.rejected_message_report_job(spark, sf001).collect()}
    assert got == want


def test_ingest_lag(spark, sf001, raw):
    lags = {}
    for topic, _, _, ts, text in raw:
        post = expected_post(topic, text)
        if post["created_utc"] is None:
            continue
        lag = (naive(ts) - post["created_utc"]).total_seconds()
        lags.setdefault(post["subreddit"], []).append(lag)
    got = {r["subreddit"]: r for r in M.ingest_lag_by_subreddit_job(spark, sf001).collect()}
    assert set(got) == set(lags)
    for sub, xs in lags.items():
        r = got[sub]
        assert r["messages"] == len(xs)
        assert r["min_lag_seconds"] == pytest.approx(min(xs))
        assert r["max_lag_seconds"] == pytest.approx(max(xs))
        assert r["avg_lag_seconds"] == pytest.approx(sum(xs) / len(xs))


def test_lag_percentiles_within_rank_error(spark, sf001, raw):
    lags = {}
    for topic, _, _, ts, text in raw:
        post = expected_post(topic, text)
        if post["created_utc"] is not None:
            lags.setdefault(topic, []).append((naive(ts) - post["created_utc"]).total_seconds())
    for r in M.approx_ingest_lag_percentiles_job(spark, sf001).collect():
        xs = sorted(lags[r["topic"]])
        assert r["messages"] == len(xs)
        for q, v in ((0.5, r["p50_lag_seconds"]), (0.95, r["p95_lag_seconds"])):
            share = sum(1 for x in xs if x <= v + 1e-9) / len(xs)
            assert abs(share - q) <= 0.01 or (share >= q and sum(1 for x in xs if x < v - 1e-9) / len(xs) < q)
