"""Readers: archives in Parquet or JSON lines, envelope folders streamed back per topic."""

import os

from pyspark.sql import functions as F

from postpulse.sources.tables import read_posts, read_table, table_path
from postpulse.sources.topics import message_stream, write_envelopes
from postpulse.streaming.sinks import await_queries


def test_read_posts_parquet_and_json(spark, sf0001, scratch):
    chosen = ["bytes_and_banter", "sparkcrew"]
    direct = read_table(spark, sf0001, "post_archive").where(F.col("subreddit").isin(chosen))
    via_parquet = read_posts(spark, table_path(sf0001, "post_archive"), subreddits=chosen)
    assert sorted(map(str, direct.collect())) == sorted(map(str, via_parquet.collect()))
    folder = os.path.join(scratch, "json")
    direct.write.json(folder)
    via_json = read_posts(spark, folder, fmt="json", subreddits=chosen)
    assert via_json.count() == direct.count()
    assert via_json.select("id", "fetched_at", "score").exceptAll(direct.select("id", "fetched_at", "score")).count() == 0


def test_envelope_folder_streams_back_chosen_topics(spark, sf0001, scratch):
    messages = read_table(spark, sf0001, "post_messages")
    folder = os.path.join(scratch, "topics")
    write_envelopes(messages, folder)
    topics = [r[0] for r in messages.select("topic").distinct().limit(3).collect()]
    stream = message_stream(spark, folder, topics=topics)
    q = (stream.writeStream.format("parquet").option("path", os.path.join(scratch, "out"))
         .option("checkpointLocation", os.path.join(scratch, "cp")).trigger(availableNow=True).start())
    await_queries(spark, [q])
    got = spark.read.parquet(os.path.join(scratch, "out"))
    assert got.count() == messages.where(F.col("topic").isin(topics)).count()
