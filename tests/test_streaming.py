"""Streams over several micro-batches equal the same job run as a batch, also after a restart."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import normalized
from postpulse.functions.payload import parse_posts
from postpulse.functions.sentiment import Lexicon, with_sentiment
from postpulse.operators.engagement import engagement_totals
from postpulse.plans import stream_jobs as T
from postpulse.sources.tables import read_table
from postpulse.streaming import live

PARTS = 4


@pytest.fixture(scope="module")
def messages(spark, sf0001):
    return read_table(spark, sf0001, "post_messages")


@pytest.fixture(scope="module")
def lexicon(spark, sf0001):
    return Lexicon.from_table(read_table(spark, sf0001, "lexicon"))


def stage(messages, folder, parts=PARTS, mode="errorifexists"):
    """Split the message table into ``parts`` files, one per micro-batch."""
    messages.repartition(parts).write.mode(mode).parquet(folder)
    return folder


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_running_totals_equal_batch(spark, sf0001, messages, lexicon, scratch):
    src = stage(messages, os.path.join(scratch, "src"))
    got = T.running_sentiment_totals_job(spark, sf0001, out_dir=os.path.join(scratch, "out"),
                                         messages_path=src, max_files_per_trigger=1)
    want = engagement_totals(with_sentiment(parse_posts(messages), lexicon))
    assert rows(got) == rows(want)


def test_minute_counts_equal_batch_and_subreddits_sum_to_total(spark, sf0001, messages, scratch):
    src = stage(messages, os.path.join(scratch, "src"))
    got = T.posts_per_minute_job(spark, sf0001, out_dir=os.path.join(scratch, "a"),
                                 messages_path=src, max_files_per_trigger=1)
    assert rows(got) == rows(live.minute_counts(messages))
    by_sub = T.posts_per_minute_by_subreddit_job(spark, sf0001, out_dir=os.path.join(scratch, "b"),
                                                 messages_path=src, max_files_per_trigger=1)
    summed = by_sub.groupBy("window_start", "window_end").agg(F.sum("count").alias("count"))
    assert rows(summed) == rows(got)


def test_restart_neither_loses_nor_repeats(spark, sf0001, messages, lexicon, scratch):
    src = os.path.join(scratch, "src")
    first, second = messages.randomSplit([0.5, 0.5], seed=3)
    stage(first, src, parts=2)
    out = os.path.join(scratch, "out")
    T.running_sentiment_totals_job(spark, sf0001, out_dir=out, messages_path=src, max_files_per_trigger=1)
    stage(second, src, parts=2, mode="append")
    got = T.running_sentiment_totals_job(spark, sf0001, out_dir=out, messages_path=src,
                                         max_files_per_trigger=1)
    want = engagement_totals(with_sentiment(parse_posts(messages), lexicon))
    assert rows(got) == rows(want)


def test_dedupe_and_archive_emit_each_message_once(spark, sf0001, messages, scratch):
    src = stage(messages.union(messages.limit(50)), os.path.join(scratch, "src"))
    got = T.dedupe_message_stream_job(spark, sf0001, out_dir=os.path.join(scratch, "d"),
                                      messages_path=src, max_files_per_trigger=1)
    want = messages.select("topic", "partition", "offset", "timestamp", "value").distinct()
    assert got.count() == want.count() == got.select("topic", "partition", "offset").distinct().count()
    archived = T.archive_messages_by_day_job(spark, sf0001, out_dir=os.path.join(scratch, "a"),
                                             messages_path=src, max_files_per_trigger=1)
    assert archived.count() == want.count()
    assert archived.where(F.col("day") != F.to_date("timestamp")).count() == 0


def test_archive_has_one_file_for_each_topic_and_day_of_a_batch(spark, sf0001):
    archived = T.archive_messages_by_day_job(spark, sf0001)
    assert len(archived.inputFiles()) == archived.select("topic", "day").distinct().count()


def test_feed_and_filter_stream_equal_batch(spark, sf0001, messages, lexicon, scratch):
    src = stage(messages, os.path.join(scratch, "src"))
    feed = T.sentiment_feed_job(spark, sf0001, out_dir=os.path.join(scratch, "f"),
                                messages_path=src, max_files_per_trigger=1)
    want = live.sentiment_feed(live.labelled_posts(messages, lexicon, ["spark", "kafka"]))
    assert rows(feed) == rows(want)
    filtered = T.keyword_filter_stream_job(spark, sf0001, out_dir=os.path.join(scratch, "k"),
                                           messages_path=src, max_files_per_trigger=1)
    batch = parse_posts(messages).where(F.col("title").rlike("(spark)|(kafka)")).drop("timestamp")
    assert rows(filtered) == rows(batch)


def test_invalid_keyword_is_rejected_before_start(spark, sf0001, scratch):
    with pytest.raises(ValueError):
        T.keyword_filter_stream_job(spark, sf0001, keywords=["(unclosed"], out_dir=os.path.join(scratch, "k"))


def test_dashboard_outputs_equal_their_own_jobs(spark, sf0001, messages, lexicon, scratch):
    src = stage(messages, os.path.join(scratch, "src"))
    out = os.path.join(scratch, "dash")
    totals = T.live_sentiment_dashboard_job(spark, sf0001, out_dir=out, messages_path=src,
                                            max_files_per_trigger=1)
    lab = live.labelled_posts(messages, lexicon, ["spark", "kafka"])
    assert rows(totals) == rows(live.running_totals(lab))
    feed = spark.read.parquet(os.path.join(out, "feed"))
    assert feed.count() == lab.count()


def test_snapshot_equals_batch_and_replay_changes_nothing(spark, sf0001, messages, scratch):
    src = stage(messages, os.path.join(scratch, "src"))
    out = os.path.join(scratch, "snap")
    got = T.upsert_post_snapshot_job(spark, sf0001, out_dir=out, messages_path=src, max_files_per_trigger=1)
    parsed = parse_posts(messages).where(F.col("id").isNotNull())
    order = F.struct("timestamp", "offset", "topic", "partition")
    want = parsed.groupBy("id").agg(F.max_by("title", order).alias("title"),
                                    F.max_by("ups", order).alias("ups"),
                                    F.max("timestamp").alias("last_seen"),
                                    F.count(F.lit(1)).alias("messages"))
    assert rows(got.select("id", "title", "ups", "last_seen", "messages")) == rows(want)
    again = T.upsert_post_snapshot_job(spark, sf0001, out_dir=out, messages_path=src, max_files_per_trigger=1)
    assert rows(again) == rows(got)


def test_rate_limited_replay_laws(spark, sf0001, messages, scratch):
    got = T.rate_limited_replay_job(spark, sf0001, max_per_trigger=300, interval="0 seconds",
                                    out_dir=os.path.join(scratch, "replay"))
    sizes = [r["count"] for r in got.groupBy("batch_id").count().collect()]
    assert max(sizes) <= 300
    assert got.count() == messages.count()
    cols = ["topic", "partition", "offset", "timestamp", "value"]
    assert rows(got.select(*cols)) == rows(messages.select(*cols))
    from pyspark.sql import Window
    w = Window.partitionBy("topic", "partition").orderBy("offset")
    inverted = got.withColumn("prev", F.lag("batch_id").over(w)).where(F.col("prev") > F.col("batch_id"))
    assert inverted.count() == 0


def test_replayed_snapshot_batch_changes_nothing(spark, messages, scratch):
    from postpulse.streaming.snapshot import PostSnapshot
    snap = PostSnapshot(spark, os.path.join(scratch, "snap"))
    snap.merge_batch(messages.limit(300), 0)
    snap.merge_batch(messages, 1)
    once = rows(snap.read())
    snap.merge_batch(messages, 1)
    assert rows(snap.read()) == once


def test_dedupe_and_archive_across_a_restart(spark, sf0001, messages, scratch):
    src = os.path.join(scratch, "src")
    first, second = messages.randomSplit([0.5, 0.5], seed=11)
    stage(first.union(second.limit(40)), src, parts=2)
    d_out, a_out = os.path.join(scratch, "d"), os.path.join(scratch, "a")
    T.dedupe_message_stream_job(spark, sf0001, out_dir=d_out, messages_path=src, max_files_per_trigger=1)
    T.archive_messages_by_day_job(spark, sf0001, out_dir=a_out, messages_path=src, max_files_per_trigger=1)
    stage(second.union(first.limit(40)), src, parts=2, mode="append")
    got = T.dedupe_message_stream_job(spark, sf0001, out_dir=d_out, messages_path=src, max_files_per_trigger=1)
    archived = T.archive_messages_by_day_job(spark, sf0001, out_dir=a_out, messages_path=src,
                                             max_files_per_trigger=1)
    want = messages.select("topic", "partition", "offset", "timestamp", "value").distinct()
    assert rows(got) == rows(want)
    assert rows(archived.drop("day")) == rows(want.select("topic", "partition", "offset", "timestamp", "value")
                                              .select("topic", "partition", "offset", "timestamp", "value"))


def test_watermarked_minutes_drop_only_too_late_messages(spark, sf0001, scratch):
    import datetime as dt
    from postpulse import schemas

    def envelopes(times, first_offset):
        # Made-up messages for the test: only their times matter.
        return spark.createDataFrame(
            [(None, b"{}", "t", 0, first_offset + i, dt.datetime(2026, 5, 1, h, m, s)) for i, (h, m, s) in
             enumerate(times)], schemas.ENVELOPE)

    src = os.path.join(scratch, "src")
    envelopes([(10, 0, 5), (10, 0, 50), (10, 1, 10), (10, 30, 0)], 0).coalesce(1).write.parquet(src)
    out = os.path.join(scratch, "out")
    T.posts_per_minute_watermarked_job(spark, sf0001, out_dir=out, allowed_delay="10 minutes",
                                       messages_path=src, max_files_per_trigger=1)
    # 09:00 is more than ten minutes behind 10:30 and is dropped; 10:25 is within the delay.
    envelopes([(9, 0, 0), (10, 25, 0), (10, 50, 0)], 10).coalesce(1).write.mode("append").parquet(src)
    got = T.posts_per_minute_watermarked_job(spark, sf0001, out_dir=out, allowed_delay="10 minutes",
                                             messages_path=src, max_files_per_trigger=1)
    counts = {r["window_start"].strftime("%H:%M"): r["count"] for r in got.collect()}
    assert counts.get("10:00") == 2 and counts.get("10:01") == 1 and counts.get("10:25") == 1
    assert "09:00" not in counts
    assert got.count() == got.select("window_start").distinct().count()


def test_a_failing_output_stops_the_others_and_raises(spark, scratch):
    from postpulse.streaming.sinks import await_queries

    def explode(batch, batch_id):
        raise RuntimeError("output failed")

    ticks = spark.readStream.format("rate").option("rowsPerSecond", "5").load()
    failing = (ticks.writeStream.foreachBatch(explode)
               .option("checkpointLocation", os.path.join(scratch, "cp1")).start())
    endless = (ticks.writeStream.format("noop").trigger(processingTime="1 second")
               .option("checkpointLocation", os.path.join(scratch, "cp2")).start())
    with pytest.raises(Exception, match="output failed"):
        await_queries(spark, [failing, endless])
    assert not endless.isActive and not failing.isActive


def test_saved_requests_live_equal_each_request_alone_also_after_a_restart(spark, sf0001, messages, lexicon, scratch):
    from postpulse.functions.keywords import filter_keywords
    from postpulse.operators.requests import validate_requests
    requests, communities = (read_table(spark, sf0001, t) for t in ("job_requests", "communities"))
    valid = {r["request_id"] for r in validate_requests(requests, communities).where("valid").collect()}
    topic_of = {r["subreddit"]: r["topic"] for r in communities.collect()}
    parsed = parse_posts(messages).cache()
    want = []
    for r in requests.collect():
        if r["request_id"] in valid:
            own = parsed.where(F.col("topic").isin([topic_of[s] for s in r["subreddits"]]))
            totals = engagement_totals(with_sentiment(filter_keywords(own, r["keywords"]), lexicon))
            want += [(r["request_id"], *t) for t in totals.collect()]
    halves = messages.randomSplit([0.5, 0.5], 3)
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "live")
    for half in halves:
        stage(half, src, parts=2, mode="append")
        got = T.serve_saved_requests_live_job(spark, sf0001, out_dir=out, messages_path=src, max_files_per_trigger=1)
    assert want and rows(got) == normalized(want)


def test_any_job_takes_topics_and_runs_until_stopped(spark, sf0001, messages, scratch):
    import threading
    topic = messages.groupBy("topic").count().orderBy(F.desc("count")).first()["topic"]
    src, out = stage(messages, os.path.join(scratch, "src"), parts=1), os.path.join(scratch, "live")
    before = {q.id for q in spark.streams.active}
    found = []
    job = threading.Thread(target=lambda: found.append(T.posts_per_minute_job(
        spark, sf0001, out_dir=out, messages_path=src, topics=[topic], trigger={"processingTime": "0 seconds"})))
    job.start()

    def after_batches(n):
        for _ in range(600):
            own = [q for q in spark.streams.active if q.id not in before]
            if own and sum(p.numInputRows > 0 for p in own[0].recentProgress) >= n:
                return own[0]
            job.join(0.1)
        raise AssertionError("the stream read too little")

    n = messages.where(F.col("topic") == topic).count()
    after_batches(1)
    stage(messages, src, parts=1, mode="append")
    assert job.is_alive()
    after_batches(2).stop()
    job.join(60)
    assert found[0].agg(F.sum("count")).first()[0] == 2 * n


def test_old_results_make_room_and_pages_hold_every_row(spark, scratch):
    from postpulse.streaming import sinks
    source = os.path.join(scratch, "numbers")
    for _ in range(5):
        spark.range(1500).withColumn("text", F.repeat(F.lit("long "), 30)).coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema("id long, text string").option("maxFilesPerTrigger", 1).parquet(source)
    totals = stream.groupBy("id").count()
    sinks.await_queries(spark, [
        sinks.start_snapshots(totals, f"{scratch}/totals", f"{scratch}/checkpoint"),
        sinks.start_pages(stream, f"{scratch}/pages", f"{scratch}/page-checkpoint", rows_per_page=400)])
    assert sinks.read_latest_snapshot(spark, f"{scratch}/totals", totals).where("count = 5").count() == 1500
    assert spark.read.parquet(f"{scratch}/totals").select("epoch").distinct().count() == sinks.SLOTS
    lines = list(sinks.read_pages(spark, f"{scratch}/pages"))
    assert len(lines) == 7500 and [e for e, _ in lines] == sorted(e for e, _ in lines)
    assert all(line.endswith('long "}') for _, line in lines)
    assert spark.read.text(f"{scratch}/pages/epoch=0").groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] == 400
    assert {e for e, _ in sinks.read_pages(spark, f"{scratch}/pages", after=2)} == {3, 4}


def test_dashboard_restarts_without_loss_or_repeat(spark, sf0001, messages, lexicon, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "dashboard")
    half, rest = messages.randomSplit([0.5, 0.5], 4)
    for part in (half, rest, rest.limit(0)):
        stage(part, src, parts=1, mode="append")
        got = T.live_sentiment_dashboard_job(spark, sf0001, out_dir=out, messages_path=src)
    labelled = live.labelled_posts(messages, lexicon, ["spark", "kafka"])
    assert rows(got) == rows(live.running_totals(labelled))
    assert spark.read.parquet(f"{out}/feed").count() == labelled.count()


def test_snapshot_merges_now_and_then_and_survives_replays(spark, messages, scratch):
    from postpulse.streaming.snapshot import PostSnapshot
    snap = PostSnapshot(spark, os.path.join(scratch, "snap"), merge_every=2)
    parts = messages.randomSplit([1.0] * 7, 5)
    for i, part in enumerate(parts):
        snap.merge_batch(part, i)
        if i in (0, 3, 4):
            snap.merge_batch(part, i)
    whole = PostSnapshot(spark, os.path.join(scratch, "whole"))
    whole.merge_batch(messages, 0)
    assert rows(snap.read()) == rows(whole.read())
    assert {r[0] for r in spark.read.parquet(snap.changes_path).select("version").distinct().collect()} == {3, 4, 5, 6}
    assert {r[0] for r in spark.read.parquet(snap.merged_path).select("version").distinct().collect()} == {3, 5}
