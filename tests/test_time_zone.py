"""Day and hour buckets are UTC whatever the session time zone."""

from postpulse.plans import archive_jobs as A
from postpulse.plans import stream_jobs as T
from tests.conftest import assert_same


def test_days_are_utc_in_another_session_zone(spark, sf001, scratch):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(A.daily_subreddit_activity_job(spark, sf001), A.DAILY_ACTIVITY_SQL, sf001)
        assert_same(A.top_posts_per_day_job(spark, sf001), A.TOP_POSTS_PER_DAY_SQL, sf001)
        assert_same(T.archive_messages_by_day_job(spark, sf001), T.MESSAGES_BY_DAY_SQL, sf001)
        value = A.serialize_posts_job(spark, sf001).first()["value"]
        assert '"created_utc":null' in value or 'Z"' in value
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
