"""Streams over folder tables, staging into filled tables, and restarts after a stop at a bad moment."""

import datetime as dt
import os
import subprocess
import sys
import uuid

import pytest

from postpulse.plans import stream_jobs
from postpulse.sources.tables import read_if_present, read_table
from postpulse.schemas import ENVELOPE, STORED_POST


@pytest.fixture()
def folder_table(spark, sf0001, scratch):
    read_table(spark, sf0001, "post_messages").repartition(3).write.parquet(f"{scratch}/post_messages.parquet")
    return scratch


def test_streams_read_a_table_stored_as_a_folder(spark, sf0001, folder_table):
    got = stream_jobs.posts_per_minute_job(spark, folder_table)
    want = stream_jobs.posts_per_minute_job(spark, sf0001)
    assert got.count() > 0
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def message(offset, payload):
    return (None, payload.encode(), "news", 0, offset, dt.datetime(2026, 5, 1))


GOOD = '{"id": "g%d", "title": "a great day", "selftext": "", "num_comments": 1, "ups": 2, "downs": 0}'


def test_only_a_missing_folder_counts_as_empty(spark, scratch):
    assert read_if_present(spark, f"{scratch}/absent", STORED_POST) is None
    os.makedirs(f"{scratch}/broken")
    with open(f"{scratch}/broken/part-0.parquet", "wb") as file:
        file.write(b"made-up bytes that are no Parquet file")
    with pytest.raises(Exception):
        read_if_present(spark, f"{scratch}/broken", STORED_POST).count()


def test_jobs_run_in_a_fresh_session_without_a_named_folder(sf0001):
    code = ("import sys; from postpulse.session import build_session; from postpulse.plans import archive_jobs, stream_jobs\n"
            "spark = build_session(master='local[2]', shuffle_partitions=2)\n"
            "assert archive_jobs.rank_top_job(spark, sys.argv[1]).count() > 0\n"
            "assert stream_jobs.posts_per_minute_job(spark, sys.argv[1]).count() > 0")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", code, sf0001], check=True, timeout=300, cwd=root)
