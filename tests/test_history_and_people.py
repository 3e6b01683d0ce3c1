"""Histories, audits, clean tables and reports about people, against reference SQL and their own laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.operators.people import influence
from postpulse.plans import archive_jobs as A
from postpulse.plans import history_jobs as H
from postpulse.plans import people_jobs as P
from postpulse.plans import stream_jobs as T
from postpulse.sources.tables import read_table
from tests.conftest import assert_same, sf_dir

CHECKED = [
    (H.build_post_history_job, H.POST_VERSIONS_SQL),
    (H.backfill_unpublished_posts_job, H.UNPUBLISHED_POSTS_SQL),
    (H.audit_stored_messages_job, H.STORED_AUDIT_SQL),
    (H.publish_clean_posts_job, H.CLEAN_POSTS_SQL),
    (P.community_audience_overlap_job, P.AUDIENCE_OVERLAP_SQL),
    (P.rating_agreement_per_rater_job, P.RATER_AGREEMENT_SQL),
    (A.sentiment_drift_job, A.SENTIMENT_DRIFT_SQL),
    (A.suggest_related_keywords_job, A.RELATED_TERMS_SQL),
    (T.activity_spike_alerts_job, T.SPIKE_HOURS_SQL),
]


@pytest.mark.parametrize("job,sql", CHECKED, ids=[j.__name__ for j, _ in CHECKED])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_same(job(spark, folder), sql, folder)


def test_a_second_backfill_publishes_nothing_again(spark, sf0001, scratch):
    first = H.backfill_unpublished_posts_job(spark, sf0001, out_dir=scratch).count()
    again = H.backfill_unpublished_posts_job(spark, sf0001, out_dir=scratch)
    assert again.count() == first == again.select("id").distinct().count()


def test_influence_solves_its_equation(spark):
    people = ["ann", "bob", "cy", "dee", "eve"]
    posts = spark.createDataFrame([("p1", "ann"), ("p2", "bob"), ("p3", None), ("p4", "cy")], "id string, author string")
    said = [("p1", "c1", "bob"), ("p1", "c2", "cy"), ("p1", "c2", "cy"), ("p2", "c3", "ann"), ("p2", "c4", "dee"),
            ("p1", "c5", "dee"), ("p1", "c6", "dee"), ("p3", "c7", "eve"), ("p1", "c8", "ann"), ("p4", "c9", None)]
    comments = spark.createDataFrame(said, "post_id string, id string, author string").withColumn("is_more", F.lit(False))
    got = {r.author: r for r in influence(posts, comments).collect()}
    w = np.zeros((5, 5))
    for a, b, n in [("bob", "ann", 1), ("cy", "ann", 1), ("ann", "bob", 1), ("dee", "bob", 1), ("dee", "ann", 2)]:
        w[people.index(a), people.index(b)] = n
    spread = np.where(w.sum(axis=1, keepdims=True) > 0, w / np.maximum(w.sum(axis=1, keepdims=True), 1), 1 / 5)
    want = np.linalg.solve(np.eye(5) - 0.85 * spread.T, np.full(5, 0.15 / 5))
    assert set(got) == set(people)
    assert np.allclose([got[p].influence for p in people], want, rtol=0.01)
    assert [got[p].comments_received for p in people] == w.sum(axis=0).tolist()


def test_influence_sums_to_one(spark, sf001):
    rows = P.author_influence_job(spark, sf001).toPandas()
    assert abs(rows.influence.sum() - 1) < 0.01
    quiet = rows[rows.comments_received == 0].influence
    assert np.allclose(quiet, rows.influence.min())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_a_repaired_staging_table_has_no_problems_and_stays_as_it_is(spark, folder):
    from postpulse.operators import staged
    source = sf_dir(folder)
    expected = H.filtered_messages(spark, source, ["spark", "kafka"])
    stored = read_table(spark, source, "traced_posts")
    fixed = H.repair_stored_messages_job(spark, source).cache()
    assert fixed.count() == fixed.select("local_id").distinct().count() == expected.select("topic", "partition", "offset").distinct().count()
    assert staged.audit_stored(expected, fixed).count() == 0
    again = staged.repaired(expected, fixed.drop("change"))
    assert {tuple(r) for r in again.collect()} == {(*tuple(r)[:-1], "kept") for r in fixed.collect()}
    problems = {(r.topic, r.partition, r.offset): r.problem for r in staged.audit_stored(expected, stored).collect()}
    top = stored.agg({"local_id": "max"}).first()[0]
    for r in fixed.collect():
        problem = problems.get((r.topic, r.partition, r.offset))
        assert (r.change == "restored") == (problem == "missing") == (r.local_id > top)
        assert r.change != "corrected" or problem == "altered"
        assert problem is not None or r.change == "kept"
